"""Rule-based quality filter whose cutoffs adapt to every language and source.

Each document gets a few rates (word length, symbols, repetition).  Quantile
sketches of the rates, one for each language and source, give the ordinary
range there; a document far outside it goes.  The sketches are merged for each
language and for the whole corpus, and the fewer documents a group has, the more
these wider ranges count in its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.tables import SPACES, WORD, let, stored

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
#: Judged rates, each with the least spread that counts, so that a group of near-equal values still has some room.
RATES = {"word_length": 0.35, "symbol_rate": 0.05, "dup_line_rate": 0.05, "repeat_rate": 0.05, "stutter_rate": 0.02}
#: The wider range counts as this many documents beside those of a group.
WIDER_DOCS = 20


def _repeated_words(marks: Column) -> Column:
    """Words covered by windows that occur at least twice; ``marks`` are hashes of the windows by position."""
    def repeated(placed: Column) -> Column:
        same = F.filter(placed, lambda p, k: F.coalesce(p["mark"] == F.get(placed, k - 1)["mark"], F.lit(False))
                        | F.coalesce(p["mark"] == F.get(placed, k + 1)["mark"], F.lit(False)))
        return F.array_sort(F.transform(same, lambda p: p["at"]))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda a, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - a, F.lit(WINDOW)))),
                           F.lit(0), lambda total, n: total + n)

    placed = F.array_sort(F.transform(marks, lambda m, k: F.struct(m.alias("mark"), k.alias("at"))))
    return F.when(F.size(F.array_distinct(marks)) == F.size(marks), 0).otherwise(
        let(placed, lambda p: let(repeated(p), covered)))


def text_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_stutters; the text column goes.

    Null counts as empty.  ``n_repeat_words`` counts words in windows of eight
    words that the text holds at least twice, the first one included, and
    ``n_stutters`` words equal to the word before.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    split = docs.withColumns({
        "_words": F.array_remove(F.split(text, SPACES), ""),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }).drop(text_column)
    hashes = F.transform("_words", lambda w: F.xxhash64(w))
    windows = F.when(F.size("_words") < WINDOW, F.array().cast("array<bigint>")).otherwise(let(hashes, lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)), lambda k: F.xxhash64(F.slice(h, k, WINDOW)))))
    return split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_stutters": F.size(F.filter("_words", lambda w, k: F.coalesce(w == F.get("_words", k - 1), F.lit(False)))).cast("long"),
        "n_repeat_words": let(windows, _repeated_words).cast("long"),
    }).drop("_words")


def _ranges(rated: DataFrame, reach: float) -> DataFrame:
    """Per language and source: the lowest and highest ordinary value of each rate."""
    sketches = stored(rated.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("rows"), *[F.kll_sketch_agg_double(r).alias(r) for r in RATES]))
    merged = [F.sum("rows").alias("rows"), *[F.kll_merge_agg_double(r).alias(r) for r in RATES]]
    by_lang, whole = sketches.groupBy("lang").agg(*merged), sketches.agg(*merged)
    wider = (sketches.alias("own").join(by_lang.alias("lang"), F.col("own.lang").eqNullSafe(F.col("lang.lang")))
             .join(whole.alias("whole"), F.lit(True)))

    def quantile(rate: str, q: float) -> Column:
        own, lang, corpus = (F.kll_sketch_get_quantile_double(F.col(f"{of}.{rate}"), F.lit(q)) for of in ("own", "lang", "whole"))
        share, lang_share = (F.col(f"{of}.rows") / (F.col(f"{of}.rows") + WIDER_DOCS) for of in ("own", "lang"))
        return share * own + (1 - share) * (lang_share * lang + (1 - lang_share) * corpus)

    columns = []
    for rate, least in RATES.items():
        low, middle, high = (quantile(rate, q) for q in (0.25, 0.5, 0.75))
        columns += [(middle - reach * F.greatest(middle - low, F.lit(least))).alias(f"{rate}_from"),
                    (middle + reach * F.greatest(high - middle, F.lit(least))).alias(f"{rate}_to")]
    return wider.select(F.col("own.lang").alias("of_lang"), F.col("own.source").alias("of_source"), *columns)


def judge_quality(docs: DataFrame, reach: float = 6.0, id_column: str = "doc_id", text_column: str = "text",
                  lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """One row per document: doc_id, the counts of ``text_counts`` but n_stutters, base_failed and kept.

    ``base_failed``: fewer than 20 words, or over 30% of them repeated.  Others
    are kept if every rate lies within ``reach`` half-spreads of its group's
    median.  A null language or source is a group of its own; repeated rows are
    judged alike; an empty table gives no rows.
    """
    rows = text_counts(docs.select(F.col(id_column).alias("doc_id"), F.col(lang_column).alias("lang"),
                                   F.col(source_column).alias("source"), F.col(text_column).alias("text")))
    words = F.col("n_words")
    counted = stored(rows.withColumn("base_failed", (words < MIN_WORDS)
                                     | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * words)))
    rated = counted.where("not base_failed").withColumns({
        "word_length": F.col("word_chars") / words, "symbol_rate": F.col("n_symbols") / words,
        "dup_line_rate": F.col("n_dup_lines") / words, "repeat_rate": F.col("n_repeat_words") / words,
        "stutter_rate": F.col("n_stutters") / words})
    judged = rated.join(_ranges(rated, reach), F.col("lang").eqNullSafe(F.col("of_lang"))
                        & F.col("source").eqNullSafe(F.col("of_source")))
    ordinary = F.lit(True)
    for rate in RATES:
        ordinary = ordinary & F.col(rate).between(F.col(f"{rate}_from"), F.col(f"{rate}_to"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(*columns, ordinary.alias("kept")).union(
        counted.where("base_failed").select(*columns, F.lit(False).alias("kept")))
