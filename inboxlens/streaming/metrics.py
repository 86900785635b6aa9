"""Daily campaign metrics maintained incrementally from an event stream.

Two streaming aggregations keep their running values in Spark's state store:

* day totals: the six type counts per (UTC day, campaign);
* first clicks: per (campaign, contact) that clicked, the earliest click time
  and whether a click without a timestamp was seen (which ranks first).

No watermark is set, so late rows, even weeks late, are counted in their own
day and a late click earlier than a known first click moves that unique
click to the earlier day; nothing is dropped for lateness.  Both run in
update mode, so each micro-batch emits only the keys it changed, with their
full current values.  The sink overwrites the batch's own partition of a table
with those rows, so a batch replayed after a failure leaves them once.  The
newest row of each key is its current value; the totals and the first clicks
per day are then joined.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.functions.columns import event_day, utc_day
from inboxlens.operators.metrics import DAILY_COLUMNS, TYPE_TOTALS, type_count
from inboxlens.streaming.ingest import event_stream

TOTALS = [name for name, _ in TYPE_TOTALS]
COUNT_KEYS = ["date", "compaign_id"]
FIRST_KEYS = ["compaign_id", "contact_id"]


def day_totals(events: DataFrame) -> DataFrame:
    """Running six type totals per (UTC day, campaign)."""
    return (events.groupBy(event_day(events).alias("date"), "compaign_id")
            .agg(*[type_count(t).alias(n) for n, t in TYPE_TOTALS]))


def click_firsts(events: DataFrame) -> DataFrame:
    """Running earliest click per (campaign, contact), with a flag for clicks without time."""
    return (events.where(F.col("event_type") == "click").groupBy(*FIRST_KEYS)
            .agg(F.min("event_date").alias("first_click"),
                 F.max(F.col("event_date").isNull()).alias("null_click")))


def keep_changes(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that puts a batch's changed rows in their own partition of the table folder."""
    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id}"))

    return write


def latest_values(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The newest row of each key in a table of changes."""
    changes = spark.read.parquet(table)
    values = [c for c in changes.columns if c not in [*keys, "batch"]]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_newest"))
    return newest.select(*keys, "_newest.*")


def daily_from_state(counts: DataFrame, firsts: DataFrame) -> DataFrame:
    """Daily metrics per (date, campaign) from day totals and first clicks."""
    first_day = F.when(F.col("null_click"), F.lit(None).cast("date")).otherwise(utc_day(F.col("first_click")))
    rows = counts.select(*COUNT_KEYS, *TOTALS, F.lit(0).cast("long").alias("unique_clicks"))
    firsts_rows = firsts.select(first_day.alias("date"), "compaign_id",
                                *[F.lit(0).cast("long").alias(c) for c in TOTALS],
                                F.lit(1).cast("long").alias("unique_clicks"))
    merged = rows.unionByName(firsts_rows).groupBy(*COUNT_KEYS).agg(
        *[F.sum(c).cast("long").alias(c) for c in TOTALS + ["unique_clicks"]])
    return merged.select(*DAILY_COLUMNS)


def latest_metrics(spark: SparkSession, state_root: str) -> DataFrame:
    """The daily metrics as of the last completed micro-batch."""
    return daily_from_state(latest_values(spark, os.path.join(state_root, "day_totals"), COUNT_KEYS),
                            latest_values(spark, os.path.join(state_root, "first_clicks"), FIRST_KEYS))


def metrics_daily_stream(spark: SparkSession, source: str, state_root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every event file now under ``source`` and return the up-to-date daily metrics."""
    events = event_stream(spark, source, max_files_per_trigger)
    queries = []
    for name, frame in (("day_totals", day_totals(events)), ("first_clicks", click_firsts(events))):
        queries.append(frame.writeStream.outputMode("update")
                       .foreachBatch(keep_changes(os.path.join(state_root, name)))
                       .option("checkpointLocation", os.path.join(checkpoint, name))
                       .trigger(availableNow=True)
                       .start())
    for q in queries:
        q.awaitTermination()
    return latest_metrics(spark, state_root)
