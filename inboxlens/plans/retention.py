"""An event table with a retention date, whose daily metrics stay right after old events are gone.

Events arrive in numbered batches.  What metrics need of a batch is stored apart
from its events: counts by day and campaign, and the day of everyone's first
click on a campaign.  Old events can then be dropped, a day's partition at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens import schemas
from inboxlens.functions.columns import event_day
from inboxlens.operators import metrics
from inboxlens.plans import catalog

EVENTS, COUNTS, FIRST_CLICKS, DAILY = "events", "event_counts", "first_clicks", "daily_metrics"
COMMENTS = {EVENTS: "Events not yet past their retention date", COUNTS: "Event totals of each batch by day and campaign",
            FIRST_CLICKS: "Day of each contact's first click on a campaign in each batch; null for an undated one"}


def _replace_batch(rows: DataFrame, table: str, batch: int, comment: str, days: str = "") -> None:
    """Write the rows as the table's partition of this batch, in place of an earlier attempt at it."""
    spark, name = rows.sparkSession, catalog.quote_name(table)
    columns = ", ".join(f"{catalog.quote_name(f.name)} {f.dataType.simpleString()}" for f in rows.schema.fields)
    parts = ["batch", *([days] if days else [])]
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, batch BIGINT) USING parquet "
              f"PARTITIONED BY ({', '.join(parts)}) COMMENT {catalog.sql_string(comment)}")
    # Rebalancing keeps a day's events together in files of a good size, also when one day has very many.
    rows = rows.hint("rebalance", days) if days else rows
    target = ", ".join([f"batch = {int(batch)}", *parts[1:]])
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({target}) SELECT * FROM {{rows}}", rows=rows)


def add_events(events: DataFrame, namespace: str, batch: int) -> DataFrame:
    """Add a batch of events to the tables of the namespace and return the daily metrics of all batches.

    Adding a batch again under its number replaces it, so nothing counts twice.
    """
    spark = events.sparkSession
    catalog.create_namespace(spark, namespace)
    events = catalog.conform_schema(events, schemas.EVENTS)
    firsts = metrics.first_clicks(events).select("compaign_id", "contact_id", "first_day")
    _replace_batch(metrics.event_type_counts(events), f"{namespace}.{COUNTS}", batch, COMMENTS[COUNTS])
    _replace_batch(firsts, f"{namespace}.{FIRST_CLICKS}", batch, COMMENTS[FIRST_CLICKS])
    _replace_batch(events.withColumn("day", event_day(events)), f"{namespace}.{EVENTS}", batch, COMMENTS[EVENTS], "day")
    return catalog.persist_table(stored_metrics(spark, namespace), f"{namespace}.{DAILY}", "Daily metrics of each campaign over all events ever added")


def stored_metrics(spark: SparkSession, namespace: str) -> DataFrame:
    """Daily metrics by campaign from the stored counts and first clicks alone."""
    totals = [name for name, _ in metrics.TYPE_TOTALS]
    undated = F.bool_or(F.col("first_day").isNull())
    firsts = (spark.table(f"{namespace}.{FIRST_CLICKS}").groupBy("compaign_id", "contact_id")
              .agg(F.when(~undated, F.min("first_day")).alias("date"))
              .select("date", "compaign_id", F.lit(1).alias("unique_clicks"), *[F.lit(0).alias(name) for name in totals]))
    counts = spark.table(f"{namespace}.{COUNTS}").select("date", "compaign_id", F.lit(0).alias("unique_clicks"), *totals)
    return (counts.unionByName(firsts).groupBy("date", "compaign_id")
            .agg(*[F.sum(name).alias(name) for name in ("unique_clicks", *totals)]).select(*metrics.DAILY_COLUMNS))


def expire_events(spark: SparkSession, namespace: str, keep_from: str) -> None:
    """Drop the events dated before ``keep_from`` from the events table; undated ones stay.

    Whole days are dropped, so no file is read or written anew.
    """
    name = catalog.quote_name(f"{namespace}.{EVENTS}")
    parts = spark.sql(f"SHOW PARTITIONS {name}").select(
        F.regexp_extract("partition", r"batch=(\d+)/", 1).alias("batch"), F.regexp_extract("partition", r"/day=(\d+-\d+-\d+)$", 1).alias("day"))
    old = [f"PARTITION (batch = {p.batch}, day = DATE '{p.day}')"
           for p in parts.where((F.col("day") != "") & (F.col("day") < F.lit(keep_from))).collect()]
    if old:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(old)}")
