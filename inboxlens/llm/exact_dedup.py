"""Exact deduplication that stays even when one text makes up a third of the corpus.

Copies collapse in three steps, each of which groups by the full text: inside
each task, inside each salted digest group, then over the salts.  A hot text so
reaches the last step as one row per salt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.tables import ascii_lower, stored


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def group_by_content(rows: DataFrame, digest: Callable[[Column], Column], keep: Callable[[str], Column],
                     salts: int = 16) -> DataFrame:
    """Add digest, keep_id and group_size to rows of doc_id, body and any short columns; ``body`` goes.

    Rows with equal bodies make a group and ``keep`` (minimum or maximum)
    chooses its id.  ``digest`` may be weak: bodies that share a digest are told
    apart by content.
    """
    rows = rows.withColumn("digest", digest(F.col("body")))
    salted = (rows.groupBy("digest", "body", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
              .agg(keep("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    bodies = (salted.repartition("digest").groupBy("digest", "body")
              .agg(keep("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    groups = stored(bodies.groupBy("digest").agg(
        F.count(F.lit(1)).alias("bodies"), keep("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))

    found = rows.drop("body").join(groups.where("bodies = 1").drop("bodies"), "digest")
    clashes = groups.where("bodies > 1").select("digest")
    if clashes.isEmpty():
        return found
    unclear = rows.join(clashes, "digest", "left_semi")
    by_body = unclear.groupBy("digest", "body").agg(keep("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return found.unionByName(unclear.join(by_body, ["digest", "body"]).drop("body"))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, digest.

    Texts are equal when identical after lower-casing A to Z; null counts as
    the empty text.  The largest id of equal texts stays (``keep_id``).  Repeated
    rows of one id count in ``group_size`` and share ``kept``; a null id never
    stays unless its whole group has none.  An empty table gives no rows.  Other
    columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), ascii_lower(F.col(text_column)).alias("body"))
    return group_by_content(rows, digest, F.max).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
