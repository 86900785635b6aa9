"""Corpus operators against brute-force versions on small tables built here, odd rows included.

All texts are made up for the tests.
"""

import bisect
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from inboxlens.llm import (exact_dedup, language, line_quality, line_runs, mixing, near_dedup, packing, passages,
                           quality_rules, sharding)
from inboxlens.llm.queries import vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, kept string, score string, digest string, slot string"


def prose(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    r = random.Random(seed)
    return [f"{r.choice('abcdefgh')}{r.randrange(vocabulary)}e" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base, passage = prose(1, 300), prose(2, 70)
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(10, 130, 10)]
    copies = ["Same TEXT here", "same text HERE", "same text here", "Same text here "] * 4
    odd = [None, "", "", " ", "# *a* $5 & 6% | <b>",  "\n\n", "one", "É é", "é é", "a\x1fb c d", "x " * 3000, "0 1 2", "İstanbul I i"]
    shared = [" ".join(prose(10 + k, 40) + passage[k:] + prose(40 + k, 30)) for k in range(8)]
    lines = ["\n".join([*(" ".join(prose(90 + k, 6)) for k in range(12)), f"tail {j}"]) for j in range(5)]
    return near + copies + odd + shared + lines + [" ".join(prose(200 + k, 60)) for k in range(30)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns clash with names that the operators add."""
    rows = [(i, t, ["en", "de", None][i % 3], [None, "a", "b"][min(i % 7, 2)], "k", "s", "d", "t") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def split(text):
    return (text or "").encode().split()


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    model = language.fit_languages(none)
    for result in (exact_dedup.exact_duplicates(none), near_dedup.near_duplicates(none), mixing.mix_sources(none),
                   passages.drop_repeated_passages(none), line_runs.drop_repeated_runs(none),
                   quality_rules.judge_quality(none), packing.pack_documents(none, vocabulary_path()),
                   sharding.assign_shards(none, ["a", "b"]), language.predict_languages(none, model),
                   line_quality.score_quality(none, None)):
        assert result.count() == 0


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.length(text) % 3])
def test_exact_duplicates_even_with_a_weak_digest(docs, texts, digest):
    lower = [(t or "").translate({c: c + 32 for c in range(65, 91)}) for t in texts]
    for r in exact_dedup.exact_duplicates(docs, digest=digest).collect():
        group = [i for i, t in enumerate(lower) if t == lower[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))


@pytest.mark.parametrize("members", [200, 2])
def test_near_duplicates_in_blocks_of_any_size(docs, texts, members, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", members)
    sets = [set(zip(w, w[1:])) or ({tuple(w)} if w else set()) for w in ((t or "").encode().lower().split() for t in texts)]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    found = near_dedup.near_duplicates(docs, shingle_words=2).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == [
        (i, len(s), label[i], label[i] == i) for i, s in enumerate(sets)]


def test_every_two_blocks_of_a_bucket_meet_once(spark):
    rows = [(bucket, count, k, [f"{bucket}-{k}"]) for bucket, count in ((7, 1), (8, 4)) for k in range(count)]
    blocks = spark.createDataFrame(rows, "bucket long, blocks long, block long, members array<string>")
    met = sorted((r.left[0], r.right[0]) for r in near_dedup.facing_blocks(blocks).collect())
    assert met == [("7-0", "7-0"), *((f"8-{i}", f"8-{j}") for i in range(4) for j in range(i, 4))]


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).where("a != 200")
    assert {(r.component, r["count"]) for r in near_dedup.components(links).groupBy("component").count().collect()} == {
        (0, 201), (201, 100)}


def test_repeated_passages(docs, texts):
    first, want = {}, []
    for i, words in enumerate(map(split, texts)):
        gone = set()
        for p in range(len(words) - 49):
            if first.setdefault(tuple(words[p:p + 50]), i) < i:
                gone.update(range(p, p + 50))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        want.append((i, len(words), kept if gone else None))
    found = passages.drop_repeated_passages(docs).collect()
    assert sorted((r.doc_id, r.n_words, r.kept_text) for r in found) == want
    assert sum(kept is not None for *_, kept in want) > 8
    assert all(r.words_sha256 == hashlib.sha256(b" ".join(split(texts[r.doc_id]))).hexdigest() for r in found)


def test_passages_of_a_row_without_an_id(spark):
    passage = prose(7, 55)
    texts = [" ".join([*prose(300 + k, 40), *passage, *prose(400 + k, 40)]) for k in range(4)]
    rows = [(None, texts[0]), *enumerate(texts)]
    found = passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    alone = [" ".join([*prose(300 + k, 40), *prose(400 + k, 40)]) for k in range(4)]
    assert {r.doc_id: r.kept_text for r in found} == {None: None, 0: None, 1: alone[1], 2: alone[2], 3: alone[3]}


def without_repeated_runs(texts):
    """Text and number of removed lines of each document, from one dictionary of line pairs."""
    first, result = {}, []
    for i, text in enumerate(texts):
        lines, gone = (text or "").split("\n"), set()
        full = [k for k, line in enumerate(lines) if split(line)]
        for a, b in zip(full, full[1:]):
            doc, *kept = first.setdefault("\n".join(lines[a:b + 1]), (i, a, b))
            if (doc, *kept) != (i, a, b):
                gone.update(k for k in range(a, b + 1) if doc < i or not kept[0] <= k <= kept[1])
        result.append(("\n".join(line for k, line in enumerate(lines) if k not in gone), len(lines), len(gone)))
    return result


def test_repeated_runs_of_lines(docs, texts):
    want = without_repeated_runs(texts)
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in line_runs.drop_repeated_runs(docs).collect()}
    assert found == dict(enumerate(want))
    assert sum(n for *_, n in want) == 4 * 12  # all shared lines of the documents that end in "tail"


def test_short_and_long_runs_go_whole(spark):
    line = [f"made up line {k}" for k in range(60)]
    texts = ["\n".join(line), *("\n".join([f"top {k} {n}", *line[k:k + n], f"end {k} {n}"]) for k in range(0, 40, 3) for n in (1, 2, 3, 20)),
             "a\n \n\nb\n\nc", "\n\na\n \n\nb\n\n\nc\n", "\nc", "\nc", "x\nx\nx\nx\ny", "x\n\nx\n\nx", "x\n\nx", "p\nq\np\nq\np"]
    rows = [*enumerate(texts), (None, texts[0]), (None, "top 0 1\nmade up line 0"), (3, texts[3])]
    found = line_runs.drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = without_repeated_runs(texts)
    assert want[2] == ("top 0 2\nend 0 2", 4, 2) and want[4] == ("top 0 20\nend 0 20", 22, 20)
    assert sorted((r.doc_id, r.text, r.n_lines, r.n_removed) for r in found if r.doc_id is not None) == sorted(
        [(i, *w) for i, w in enumerate(want)] + [(3, *want[3])])
    assert sorted((r.text, r.n_removed) for r in found if r.doc_id is None) == sorted((t, 0) for i, t in rows if i is None)


def test_quality_counts_and_adaptive_cutoffs(spark, docs, texts):
    for r in quality_rules.text_counts(docs).collect():
        words = [w.decode() for w in split(texts[r.doc_id])]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often = {w for w in windows if windows.count(w) > 1} if len(set(windows)) < len(windows) else set()
        covered = {k + j for k, w in enumerate(windows) if w in often for j in range(8)}
        lines = [x for x in (texts[r.doc_id] or "").split("\n") if split(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum((texts[r.doc_id] or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))
    # One language has longer words; only texts that are odd for their own language go.
    rows = [(i, " ".join(w * (1 + i % 2) for w in prose(i, 80)), "xy"[i % 2], "s") for i in range(600)]
    rows += [(600 + i, " ".join(w * 2 for w in prose(i, 80)), "x", "s") for i in range(5)]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert sorted(r.doc_id for r in judged.where("not kept").collect()) == [600, 601, 602, 603, 604]


def test_cutoffs_move_little_with_one_more_document(spark):
    rates = {name: 0.0 for name in quality_rules.RATES}
    small = [("x", "small", {**rates, "word_length": 5 + k % 7 / 10}) for k in range(200)]
    others = [("x", "large", {**rates, "word_length": 8 + k % 7 / 10}) for k in range(900)]

    def upper(n):
        rows = [(lang, source, *values.values()) for lang, source, values in small[:n] + others]
        ranges = quality_rules._ranges(spark.createDataFrame(rows, ["lang", "source", *rates]), 6.0)
        return ranges.where("of_source = 'small'").first()["word_length_to"]

    at = [upper(n) for n in (10, 11, 199, 200)]
    assert abs(at[1] - at[0]) < 0.5 and abs(at[3] - at[2]) < 0.05 and at[0] > at[2]


def test_kept_entries_have_their_real_counts_in_all_languages(spark):
    rows = [("x", "often " * 50 + "rare " * 3 + "other " * 40), ("y", "rare " * 90 + "often " * 2 + "last"), (None, "often " * 99)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    small = language.fit_languages(docs, words_kept=2, grams_kept=8)
    assert set(small.words) == {"often", "rare"}
    want = {"often": [50.5 / 94, 2.5 / 94], "rare": [3.5 / 94, 90.5 / 94]}
    assert all(np.allclose(np.exp(small.scores[small.words[w]]), p) for w, p in want.items())
    whole = language.fit_languages(docs, words_kept=None, grams_kept=None)
    assert set(whole.words) == {"often", "rare", "other", "last"}
    assert np.allclose(np.exp(whole.scores[whole.words["last"]]), [0.5 / 94, 1.5 / 94])


def test_token_scores_add_up_over_words_and_cleared_caches(monkeypatch):
    monkeypatch.setattr(language, "CACHED_TOKENS", 8)
    scores = np.array([[-1, -2], [-4, -3], [-5, -7], [-6, -8]], np.float32)
    model = language.LanguageModel(["x", "y"], {"one": 0, "two": 1}, {"_z": 2, "z_": 3}, scores)
    # "z" is unknown and takes the mean of its two bigrams; digits and signs have no word.
    text = "One,two one-ONE 12 z! (two) -- z a b c d e one two/z"
    total = language.TokenScores(model).total(language.tokens_of(text))
    assert total.tolist() == [4 * -1 + 3 * -4 + 3 * -5.5, 4 * -2 + 3 * -3 + 3 * -7.5, 4 + 3 + 3 + 5]


def test_shards_are_even_and_stable(docs):
    names = [f"s{k}" for k in range(20)]
    before, after = sharding.lookup_table(names), sharding.lookup_table(names[:-1])
    assert np.ptp(np.bincount(before)) <= 1 and np.ptp(np.bincount(after)) <= 1
    assert (before != after).mean() < 0.12  # a twentieth has to move
    placed = sharding.assign_shards(docs, names).collect()
    assert len(placed) == docs.count() and all(r.shard == names[before[r.slot]] for r in placed)


def test_lookup_table_by_plain_turns():
    names, slots, owner = ["b", "a", "long name", "é"], 251, {}
    orders = {}
    for name in names:
        seed = hashlib.sha256(name.encode()).digest()
        start, step = int.from_bytes(seed[:8], "big") % slots, int.from_bytes(seed[8:16], "big") % (slots - 1) + 1
        orders[name] = [(start + k * step) % slots for k in range(slots)]
    while len(owner) < slots:
        for name in sorted(names):
            if free := [slot for slot in orders[name] if slot not in owner]:
                owner[free[0]] = name
    assert [names[i] for i in sharding.lookup_table(names, slots)] == [owner[k] for k in range(slots)]


def test_mix_by_one_plain_queue(spark):
    r = random.Random(4)
    rows = [(i, " ".join("w" * r.choice([1, 3, 40])), r.choice(["a", "a", "a", "b", "c", None])) for i in range(200)]
    found = {x.doc_id: x for x in mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    order = spark.createDataFrame([(i, x.size) for i, x in found.items()], "doc_id long, size long").select(
        "doc_id", F.xxhash64(F.lit(11), "doc_id", "size").alias("at")).collect()
    weights, ahead, queue = dict(zip(["a", "b", "c", None], (5, 2, 1, 5))), {}, []
    for doc_id, _ in sorted(order, key=lambda x: x.at):
        x = found[doc_id]
        before = ahead.get(x.source, 0)
        ahead[x.source] = before + x.size
        queue += [((k * x.source_size + before + x.size / 2) / weights[x.source], doc_id) for k in range(3)]
    budget, taken = sum(x.size for x in found.values()), {}
    for _, doc_id in sorted(queue):
        budget -= found[doc_id].size
        if budget < 0:
            break
        taken[doc_id] = taken.get(doc_id, 0) + 1
    assert {i: x.copies for i, x in found.items() if x.copies} == taken


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 9)), [None, "a", "b", "c"][0 if i < 700 else 1 + i % 3]) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(table).toPandas()
    by = mixed.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by.target.sum() - by["size"].sum()) < 1e-6 and (by.target <= 3 * by["size"] + 1e-6).all()
    assert ((by.taken - by.target).abs() <= 9).all() and mixed.copies.max() <= 3
    again = mixing.mix_sources(table.repartition(7)).toPandas()
    assert again.set_index("doc_id").taken.to_dict() == mixed.set_index("doc_id").taken.to_dict()


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    rows = packing.pack_documents(docs, vocabulary_path()).collect()
    for r in rows:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert len(part) == r.length and zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
    assert sum(r.length for r in rows) == sum(map(len, ids))
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 1024
    free = []  # best fit, longest piece first
    for length in sorted((r.length for r in rows), reverse=True):
        fitting = [room for room in free if room >= length]
        if fitting:
            free.remove(min(fitting))
        free.append((min(fitting) if fitting else 1024) - length)
    assert len(sequences) <= len(free)


def test_long_white_space_keeps_its_token_ids():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoding = packing.load_encoding(vocabulary_path())
    for text in ("", "a" + " " * 1_200_000 + "b", "a  b" + "\n" * 60_000 + " c" + "\t" * 60_000, " " * 50_000 + "x " * 3):
        assert packing.token_ids(encoding, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_plan_uses_every_piece_once():
    histogram = np.random.default_rng(5).integers(0, 300, 257)
    histogram[0] = 0
    used = np.zeros(257, int)
    for lengths, times in packing.plan_sequences(histogram):
        assert sum(lengths) <= 256
        np.add.at(used, lengths, times)
    assert (used == histogram).all()
    free, best_fit = [], 0  # rooms left by best-fit decreasing, in order
    for n in np.repeat(np.arange(257), histogram)[::-1]:
        k = bisect.bisect_left(free, n)
        best_fit += k == len(free)
        bisect.insort(free, (free.pop(k) if k < len(free) else 256) - n)
    assert sum(t for _, t in packing.plan_sequences(histogram)) <= 1.03 * best_fit


def test_languages_by_a_plain_version(spark):
    rows = [("x", "abba baab acab"), ("x", "abba Abba dab"), ("y", "zyz yzy abba"), ("y", "zzyz yy 12"), (None, "qq")]
    model = language.fit_languages(spark.createDataFrame(rows, "lang string, text string"))
    known = {lang: [w for of, text in rows if of == lang for w in text.lower().split() if w.isalpha()] for lang in "xy"}

    def grams(word, n):
        return [f"_{word}_"[k:k + n] for k in range(len(word) + 3 - n)]

    def score(word, lang):
        if any(word in words for words in known.values()):
            return np.log((known[lang].count(word) + 0.5) / (len(known[lang]) + 1))
        for n in (4, 3, 2, 1):
            of = {k: [g for w in words for g in grams(w, n)] for k, words in known.items()}
            if seen := [g for g in grams(word, n) if any(g in x for x in of.values())]:
                return np.mean([np.log((of[lang].count(g) + 0.5) / (len(of[lang]) + 1)) for g in seen])
        return 0

    texts = ["abba", "zyz zyz", "abab, zyzz", "baabaa dabba", "yzzzy? yes", "a", "qqq"]
    for r in language.predict_languages(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect():
        x, y = (sum(score(w, lang) for w in "".join(c if c.isalpha() else " " for c in r.text).split()) for lang in "xy")
        assert r.lang_pred == ("y" if y > x + 1e-9 else "x")
        assert np.isclose(r.score, 1 / (1 + np.exp(-abs(x - y))), atol=1e-4)


def test_languages_held_out(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    model = language.fit_languages(docs.where("doc_id % 4 != 2"))
    found = language.predict_languages(docs.where("doc_id % 4 = 2"), model)
    assert found.where("lang_pred = lang").count() >= 0.98 * found.count()
    odd = language.predict_languages(spark.createDataFrame([(None,), ("12 !",), ("",)], "text string"), model)
    assert {(r.lang_pred, r.score) for r in odd.collect()} == {("und", 0.0)}


def test_line_quality_held_out(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    model = line_quality.fit_line_quality(docs.where("doc_id % 3 != 1"))
    found = line_quality.score_quality(docs.where("doc_id % 3 = 1 and quality is not null"), model)
    assert found.where("predicted = quality").count() >= 0.95 * found.count()
    assert found.where("score < 0 or score > 1 or score is null").count() == 0


def test_training_ids_are_chosen_without_texts(spark, docs):
    labelled = docs.withColumn("quality", F.col("doc_id") % 2).union(docs.limit(9).withColumn("quality", F.lit(1)))
    lines = line_quality.training_lines(labelled, "text", "quality", "doc_id", 20)
    rows = lines.collect()
    assert len(rows) == 20 and all(r.features for r in rows)
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    limit = plan.index("GlobalLimit")
    assert "text" not in plan[limit:plan.index("\n", plan.index("Sort", limit))]
    assert lines.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_chain_marginals_match_enumeration():
    push, ties = np.array([[0.3, -1.2, 0.8]]), np.array([[0.5, -0.2], [0.1, 0.9]])
    paths = {(a, b, c): np.exp(push[0] @ [a, b, c] + ties[a, b] + ties[b, c]) for a in (0, 1) for b in (0, 1) for c in (0, 1)}
    total = sum(paths.values())
    good, pairs = line_quality.chain_marginals(push, np.array([3]), ties)
    assert np.allclose(good[0], [sum(v for p, v in paths.items() if p[k]) / total for k in range(3)])
    assert np.isclose(pairs[1, 1], sum(v * (p[0] * p[1] + p[1] * p[2]) for p, v in paths.items()) / total)
