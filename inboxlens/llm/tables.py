"""Helpers that several corpus operators share: stored intermediate tables, word counts, running totals."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.session import checkpoint_root

#: A word is a run of characters other than space, tab, \n, \v, \f and \r.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later stages then start from files that every executor can read, so a lost
    executor costs only its own tasks, and nothing is computed twice.
    """
    path = f"{checkpoint_root(df.sparkSession)}/inboxlens-corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case the letters A to Z only; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # lower() is fast and exact on pure ASCII; only other texts need the letter-by-letter form.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_total(rows: DataFrame, group: list[str], block: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all earlier rows of the group, in the order (block, *order).

    Rows are summed inside their block, and the totals of the blocks before it
    are added; a huge group thus spreads over as many tasks as it has blocks.
    """
    inside = Window.partitionBy(*group, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    keys = [*group, block]
    starts = (rows.groupBy(*keys).agg(F.sum(value).alias("_sum"))
              .withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
              .select(*[F.col(k).alias(f"_{k}") for k in keys], "_start"))
    joined = rows.join(starts, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    total = F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return joined.select(*rows.columns, total.alias(out))
