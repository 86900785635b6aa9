"""The whole pipeline over a small stored table."""

import corpus_pipeline


def test_pipeline_keeps_clean_documents_and_drops_copies(spark, tmp_path):
    words = [[f"w{k}x{j}" for j in range(40)] for k in range(30)]  # made-up words, another set for each text
    clean = [" ".join("".join(chr(97 + int(c)) if c.isdigit() else c for c in w) for w in text) for text in words]
    texts = [*clean, clean[0].upper(), clean[1] + " extra", None, "", "12 34"]
    rows = [(i, t, "en", f"s{i % 2}") for i, t in enumerate(texts)] + [(5, clean[5], "en", "s1")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(
        str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs, columns = spark.read.parquet(str(tmp_path / name)), docs.columns
        assert docs.columns == columns
        kept[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
    assert kept["language_id"] == sorted([*range(32), 5])
    assert kept["exact_dedup"] == list(range(1, 32))
    assert kept["near_dedup"] == list(range(1, 31))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} <= set(kept["near_dedup"])


SCHEMA = "doc_id long, text string, lang string, source string"


def made_up_texts(n):
    return [" ".join("abcdefghij"[int(c)] * 3 for c in str(7 ** (60 + k))) for k in range(n)]


def test_unlabelled_documents_stay(spark):
    texts = [*made_up_texts(3), "é", None, "", "12 34 !"]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3]


def test_documents_without_an_id_stay(spark, tmp_path):
    a, b, c, d, e = made_up_texts(5)
    rows = [(None, a), (None, b), (None, b.upper()), (None, c), (7, c), (8, d), (None, d + " more"), (None, e), (None, e + " more")]
    spark.createDataFrame([(i, t, "en", "s") for i, t in rows], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept.append(sorted((r.doc_id or 0, r.text.lower().replace(" more", "")) for r in docs.collect()))
    exact, near, mixed = kept
    assert exact == sorted([(0, a), (0, b), (7, c), (8, d), (0, d), (0, e), (0, e)])
    assert near == sorted([(0, a), (0, b), (7, c), (8, d), (0, e)])
    assert set(mixed) <= set(near) and {i for i, _ in mixed} >= {0}
    assert corpus_pipeline.run(spark, str(tmp_path)).where("doc_id is null").count() > 0


def test_columns_of_the_documents_come_back_unchanged(spark, tmp_path):
    names = ["score", "lang_pred", "_row", "_key", "_copy", "row", "key", "copies", "in_text", "component_id", "digest", "a.b"]
    rows = [(i, t, "en", "s", *(f"{name} {i}" for name in names)) for i, t in enumerate(made_up_texts(12))]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert set(map(tuple, docs.collect())) <= set(rows) and docs.count() >= 11
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= 11
