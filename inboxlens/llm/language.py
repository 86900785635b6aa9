"""Language identification by words first and character n-grams for words never seen.

Training counts every word of every labelled document per language; n-gram
counts come from the same word counts.  A known word adds its log frequency in
each language.  An unseen word is scored by the longest character n-grams of it
that are known, from four characters down to one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.tables import stored

LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
GRAMS = (4, 3, 2, 1)
#: Entries of the model, shared evenly by the languages: words, and n-grams of each length.
WORDS_KEPT, GRAMS_KEPT = 200_000, 60_000
#: Tokens, and characters of them, that a task remembers the scores of.
CACHED_TOKENS, CACHED_CHARACTERS = 300_000, 10_000_000
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Log frequencies per language (columns of ``scores``); ``words`` and ``grams`` give an entry's row."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray


def tokens_of(text: str | None) -> list[str]:
    """Lower-case text cut at white space; words never span it, so each distinct token is searched for words once."""
    return (text or "").lower().split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens: dict[str, Counter] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            tokens.setdefault(lang, Counter()).update(tokens_of(text.as_py()))
        for lang, found in tokens.items():
            words = Counter()
            for token, n in found.items():
                for word in LETTERS.findall(token):
                    words[word] += n
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), pa.array(words, pa.string()),
                                              pa.array(words.values(), pa.int64())], ["lang", "entry", "n"])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, Counter] = {}
        for lang, word, n in zip(*(batch.column(k).to_pylist() for k in range(3))):
            of, edged = counts.setdefault(lang, Counter()), f"_{word}_"
            for size in GRAMS:
                for k in range(len(edged) - size + 1):
                    of[edged[k:k + size]] += n
        for lang, grams in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.string()),
                                              pa.array(grams.values(), pa.int64())], ["lang", "entry", "n"])


def _most_frequent(counts: DataFrame, kind: Column, kept: int | None) -> list[tuple[str, int, str, int, int]]:
    """(language, kind, entry, count, total) of at most ``kept`` entries of each kind, or of all.

    An entry that is frequent enough in one language comes with its counts in all
    of them.  The least count is found through a histogram, where entries with
    one count stay or go together, so no task has to sort a vocabulary.
    """
    counts = counts.withColumn("kind", kind).withColumn("level", F.floor(F.log2("n") * 16))
    levels = counts.groupBy("lang", "kind", "level").agg(F.count(F.lit(1)).alias("entries"), F.sum("n").alias("n"))
    found = levels.collect()  # some hundreds of levels for each language and kind
    share = math.inf if kept is None else kept // max(1, len({r["lang"] for r in found}))
    least, totals, room = {}, Counter(), {}
    for r in sorted(found, key=lambda r: -r["level"]):
        key = r["lang"], r["kind"]
        totals[key] += r["n"]
        room[key] = room.get(key, share) - r["entries"]
        if room[key] >= 0:
            least[key] = r["level"]
    if not least:
        return []
    limits = counts.sparkSession.createDataFrame([(*k, v) for k, v in least.items()], "lang string, kind int, least long")
    chosen = counts.join(F.broadcast(limits), ["lang", "kind"]).where("level >= least").select("kind", "entry").distinct()
    rows = counts.join(chosen, ["kind", "entry"], "left_semi").select("lang", "kind", "entry", "n")
    return [(r["lang"], r["kind"], r["entry"], r["n"], totals[r["lang"], r["kind"]]) for r in rows.toLocalIterator()]


def fit_languages(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                  words_kept: int | None = WORDS_KEPT, grams_kept: int | None = GRAMS_KEPT) -> LanguageModel:
    """Learn from all rows whose language is not null.

    Counts cover whole texts; ``words_kept`` and ``grams_kept`` bound the size of
    the model, never the rows it is learnt from.  With None it holds every word or
    n-gram, which takes as much memory on each worker.
    """
    known = docs.where(F.col(lang_column).isNotNull()).select(lang_column, text_column)
    words = stored(known.mapInArrow(_count_words, "lang string, entry string, n long")
                   .groupBy("lang", "entry").agg(F.sum("n").alias("n")))
    grams = (words.mapInArrow(_count_grams, "lang string, entry string, n long")
             .groupBy("lang", "entry").agg(F.sum("n").alias("n")))
    known_words = _most_frequent(words, F.lit(0), words_kept)
    known_grams = _most_frequent(stored(grams), F.char_length("entry"), grams_kept)
    languages = sorted({lang for lang, *_ in known_words + known_grams})
    column = {lang: k for k, lang in enumerate(languages)}
    tables, places, offset = [], [], 0
    for entries in (known_words, known_grams):
        rows = {entry: offset + k for k, entry in enumerate(sorted({entry for _, _, entry, *_ in entries}))}
        totals = {(lang, kind): total for lang, kind, _, _, total in entries}
        table = np.zeros((len(rows), len(languages)), np.float32)
        for kind, entry in {(kind, entry) for _, kind, entry, *_ in entries}:
            # An entry that a language lacks counts as half an occurrence there.
            table[rows[entry] - offset] = [-math.log(2 * totals.get((lang, kind), 0) + 2) for lang in languages]
        for lang, _, entry, n, total in entries:
            table[rows[entry] - offset, column[lang]] = math.log((n + 0.5) / (total + 1))
        tables.append(table)
        places.append(rows)
        offset += len(rows)
    return LanguageModel(languages, *places, np.concatenate(tables))


class TokenScores(dict):
    """Row of each token in a growing score table; a token gets its row when it first comes up.

    The last column counts the token's words, the others hold their summed scores.
    """

    def __init__(self, model: LanguageModel) -> None:
        super().__init__()
        self.model = model
        self.table = np.zeros((CACHED_TOKENS, len(model.languages) + 1), np.float32)
        self.characters = 0

    def __missing__(self, token: str) -> int:
        at, words = len(self), LETTERS.findall(token)
        self.table[at] = 0
        for word in words:
            self.table[at, :-1] += self.score(word)
        self.table[at, -1] = len(words)
        self.characters += len(token)
        self[token] = at
        return at

    def score(self, word: str) -> np.ndarray | float:
        model = self.model
        if word in model.words:
            return model.scores[model.words[word]]
        edged = f"_{word}_"
        for n in GRAMS:
            if known := [model.grams[g] for k in range(len(edged) - n + 1) if (g := edged[k:k + n]) in model.grams]:
                return model.scores.take(known, 0).sum(0) / len(known)
        return 0.0

    def total(self, tokens: list[str]) -> np.ndarray:
        """Summed rows of a text, in runs that the table has room for."""
        result = np.zeros(self.table.shape[1])
        for k in range(0, len(tokens), CACHED_TOKENS // 4):
            run = tokens[k:k + CACHED_TOKENS // 4]
            if len(self) + len(run) > CACHED_TOKENS or self.characters > CACHED_CHARACTERS:
                self.clear()
                self.characters = 0
            result += self.table[list(map(self.__getitem__, run))].sum(0, dtype=np.float64)
        return result


def predict_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1) to every row; columns of those names are replaced.

    Texts that are null or have no letter get ``und`` with score 0, as does
    everything when the model knows no language.  Equal scores go to the first
    language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by words_kept and grams_kept
    kept = docs.drop("lang_pred", "score")
    place = kept.columns.index(text_column)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = TokenScores(shared.value)
        for batch in batches:
            names, values = [], []
            for text in batch.column(place):
                *total, words = scores.total(tokens_of(text.as_py()))
                if not words or not total:
                    names.append(UNKNOWN)
                    values.append(0.0)
                    continue
                total = np.array(total)
                best = int(total.argmax())
                names.append(shared.value.languages[best])
                values.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(values, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])

    schema = kept.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)}).schema
    return kept.mapInArrow(predict, schema)
