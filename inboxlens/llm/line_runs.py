"""Removal of runs of lines that an earlier document already holds, however short or long they are.

Every line with words is looked up together with the next one.  A repeated run
of any length is a chain of such pairs, so it goes from its first line to its
last, wherever it starts in either document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.llm.exact_dedup import sha256
from inboxlens.llm.tables import WORD, let, stored

#: A line feed before a line with words.
BEFORE_WORDS = r"\n(?=[\x20\x09\x0B-\x0D]*+[^\x20\x09-\x0D])"


def line_parts(text: Column) -> Column:
    """The text in turns of a line with words and the blank lines after it, null where there are none.

    Only the first line may lack words.  Joined by line feeds, the parts give the text back.
    """
    return F.flatten(F.transform(F.split(text, BEFORE_WORDS), lambda part: let(
        F.split(part, "\n", 2), lambda p: F.array(F.get(p, F.lit(0)), F.get(p, F.lit(1))))))


def line_pairs(text: Column) -> Column:
    """At the place of each line with words in ``line_parts``: the text from it to the next such line; else null."""
    return let(line_parts(text), lambda parts: F.transform(parts, lambda part, k: F.when(
        (k % 2 == 0) & F.get(parts, k + 2).isNotNull() & ((k > 0) | part.rlike(WORD)),
        F.concat_ws("\n", part, F.get(parts, k + 1), F.get(parts, k + 2)))))


def _flags(places: Column) -> Column:
    """An array that is true at the given places, which are in order, and ends with the last of them."""
    return F.flatten(F.transform(places, lambda at, k: F.concat(
        F.array_repeat(F.lit(False), at - F.coalesce(F.get(places, k - 1), F.lit(-1)) - 1), F.array(F.lit(True)))))


def drop_repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, text without repeated runs of lines, n_lines, n_removed.

    A run has at least two lines with words and goes if the same bytes stand in
    a document with a smaller id or further up in the same one.  Blank lines
    inside it go too, those around it stay.  Runs are judged on the input.  Null
    counts as an empty text, which has one line.  Ids are unique up to repeated
    rows; those are all returned, and cut alike.  A row without an id keeps its
    lines and takes none from others.  An empty table gives no rows.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    pairs = stored(docs.where("doc_id is not null").select("doc_id", F.posexplode(line_pairs(F.col("text"))).alias("at", "pair"))
                   .where("pair is not null").select("doc_id", "at", sha256(F.col("pair")).alias("digest")))
    # Stored, so that the join has a shuffle of its own and Spark can split a pair found everywhere.
    repeated = stored(pairs.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    # Dealt by document before the window, so that a pair found everywhere does not stay in one task.
    found = pairs.join(repeated, "digest").repartition("doc_id").withColumn(
        "first_at", F.min("at").over(Window.partitionBy("doc_id", "digest")))
    # Of three equal lines in a row, the second belongs to the pair that stays.
    begin = F.col("at") + F.when(F.expr("doc_id = keep_id and at = first_at + 2"), 1).otherwise(0)
    gone = (found.where("doc_id > keep_id or at > first_at").select("doc_id", F.explode(F.sequence(begin, F.col("at") + 2)).alias("part"))
            .groupBy("doc_id").agg(F.array_sort(F.collect_set("part")).alias("gone")))

    kept = let(_flags(F.col("gone")), lambda flags: F.filter(
        line_parts(F.col("text")), lambda part, k: part.isNotNull() & ~F.coalesce(F.get(flags, k), F.lit(False))))
    cut = docs.join(gone, "doc_id", "left").select(
        "doc_id", "text", F.when(F.col("gone").isNull(), F.array("text")).otherwise(kept).alias("kept"))

    def lines(text: Column) -> Column:
        return (F.regexp_count(text, F.lit("\n")) + 1).cast("long")

    joined = F.array_join("kept", "\n")
    return cut.select("doc_id", joined.alias("text"), lines(F.col("text")).alias("n_lines"),
                      (lines(F.col("text")) - F.when(F.size("kept") > 0, lines(joined)).otherwise(0)).alias("n_removed"))
