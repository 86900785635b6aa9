"""Keyed random draws.

Every random value is a pure function of a seed, a tag naming the draw and the
row's key columns:

    u = (first 8 hex digits of md5("seed|tag|key1|key2|...") + 0.5) / 2**32

so a draw never depends on partitioning, task order or retries, and the same
formula can be evaluated by any SQL engine that has ``md5``.  One md5 digest
holds four independent 32-bit lanes; ``lane`` picks one of them so that
several draws keyed alike share one hash (Spark evaluates the common
sub-expression once).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0
NULL_KEY = "\\N"


def _key(c: Column | str | int) -> Column:
    col = F.col(c) if isinstance(c, str) else (F.lit(c) if isinstance(c, (int, float)) else c)
    return F.coalesce(col.cast("string"), F.lit(NULL_KEY))


def key_digest(seed: int, tag: str, *keys: Column | str | int) -> Column:
    """md5 hex digest of ``seed|tag|keys...``; a null key is written as ``\\N``."""
    parts = [F.lit(str(seed)), F.lit(tag)] + [_key(k) for k in keys]
    return F.md5(F.concat_ws("|", *parts))


def lane_uniform(digest: Column, lane: int = 0) -> Column:
    """A uniform draw in (0, 1) from lane ``lane`` (0 to 3) of a hex digest column."""
    if not 0 <= lane <= 3:
        raise ValueError("lane must be between 0 and 3")
    digits = F.substring(digest, 1 + 8 * lane, 8)
    return (F.conv(digits, 16, 10).cast("long") + F.lit(0.5)) / F.lit(TWO_POW_32)


def uniform(seed: int, tag: str, *keys: Column | str | int, lane: int = 0) -> Column:
    """A uniform draw in (0, 1) from lane ``lane`` (0 to 3) of the keyed digest."""
    return lane_uniform(key_digest(seed, tag, *keys), lane)


def fine_uniform(seed: int, tag: str, *keys: Column | str | int) -> Column:
    """A uniform draw in (0, 1) of 52 bits, for choices among very many members."""
    digits = F.substring(key_digest(seed, tag, *keys), 1, 13)
    return (F.conv(digits, 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 52))
