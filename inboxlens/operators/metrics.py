"""Daily campaign metrics.

The daily metrics count six event types per (UTC day, campaign) and add
``unique_clicks``: the number of (campaign, contact) pairs whose *first ever*
click on the campaign fell on that day.  A pair counts once over all history,
so filtering by date must happen after the first clicks are found.

Plan shape.  Ranking every event with a window (partition by type, campaign
and contact, order by time) would shuffle and sort the whole event log only to
use the rank of clicks.  Instead the first click of each pair is an ordinary
aggregate over click rows (``min`` with a null-first rule), which Spark
combines map-side before the shuffle; the per-day counts are a second
map-side-combined aggregate over all rows.  Both meet in one final aggregate.
A null timestamp ranks first, exactly like ``ORDER BY event_date`` with
Spark's default null ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inboxlens.functions.columns import event_day, utc_day

# (output column, event type) in the order the counts are computed.
TYPE_TOTALS = [
    ("total_sent", "sent"),
    ("total_delivered", "delivered"),
    ("total_spam", "spam"),
    ("total_opens", "html_open"),
    ("total_clicks", "click"),
    ("total_optouts", "optout_click"),
]

DAILY_COLUMNS = ["date", "compaign_id", "unique_clicks", "total_delivered", "total_sent",
                 "total_opens", "total_clicks", "total_optouts", "total_spam"]


def type_count(event_type: str, column: str = "event_type"):
    """Rows whose type equals ``event_type`` exactly (case and spaces matter)."""
    return F.count_if(F.col(column) == F.lit(event_type))


def rank_contact_events(events: DataFrame) -> DataFrame:
    """Add ``contact_rn``: the event's position in time within (type, campaign, contact).

    Null timestamps come first; ties are broken by ``event_id`` so that the
    numbering is repeatable.  Events without a contact form one group per type
    and campaign, which may be huge: they are ranked within each day, and the
    counts of the earlier days are added.
    """
    group = ["event_type", "compaign_id"]
    order = [F.col("event_date").asc_nulls_first(), F.col("event_id").asc_nulls_first()]
    known = events.where(F.col("contact_id").isNotNull()).withColumn(
        "contact_rn", F.row_number().over(Window.partitionBy(*group, "contact_id").orderBy(*order)))

    unknown = events.where(F.col("contact_id").isNull()).withColumn("_day", event_day(events))
    earlier = Window.partitionBy(*group).orderBy(F.col("_day").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    days = (unknown.groupBy(*group, "_day").agg(F.count(F.lit(1)).alias("_n"))
            .select(*[F.col(c).alias(f"_of_{c}") for c in group], F.col("_day").alias("_of_day"),
                    F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    same_day = F.col("_day").eqNullSafe(F.col("_of_day"))
    for c in group:
        same_day = same_day & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    in_day = F.row_number().over(Window.partitionBy(*group, "_day").orderBy(*order))
    ranked = unknown.withColumn("_rn", in_day).join(days, same_day).withColumn(
        "contact_rn", (F.col("_before") + F.col("_rn")).cast("int"))
    return known.unionByName(ranked.select(*events.columns, "contact_rn"))


def event_type_counts(events: DataFrame) -> DataFrame:
    """Per (date, campaign): the six type totals, zero when absent."""
    return (events
            .groupBy(event_day(events).alias("date"), F.col("compaign_id"))
            .agg(*[type_count(t).alias(name) for name, t in TYPE_TOTALS]))


def first_clicks(events: DataFrame) -> DataFrame:
    """One row per (campaign, contact) that clicked: the time and UTC day of its first click.

    A null timestamp counts as earliest, so a pair with one gets a null day.
    """
    clicks = events.where(F.col("event_type") == "click")
    first_ts = F.min("event_date")
    has_null = F.max(F.col("event_date").isNull().cast("int")) > 0
    dtype = events.schema["event_date"].dataType
    return (clicks.groupBy("compaign_id", "contact_id")
            .agg(F.when(has_null, F.lit(None)).otherwise(first_ts).alias("first_click"),
                 has_null.alias("_null_first"))
            .select("compaign_id", "contact_id", "first_click",
                    F.when(F.col("_null_first"), F.lit(None).cast("date"))
                    .otherwise(utc_day(F.col("first_click"), dtype)).alias("first_day")))


def _daily_union(events: DataFrame, period: tuple[str, str] | None = None) -> DataFrame:
    """Event rows and first-click rows as one relation keyed by (date, campaign).

    With ``period`` the event rows are restricted to it by a plain timestamp
    range (which Parquet can use to skip row groups); first clicks are still
    found over all history and only then restricted to the period.
    """
    rows = events
    if period is not None:
        rows = rows.where(_in_period(rows, *period))
    rows = rows.select(event_day(rows).alias("date"), "compaign_id", "event_type",
                       F.lit(False).alias("is_first_click"))
    firsts = first_clicks(events).select(
        F.col("first_day").alias("date"), "compaign_id",
        F.lit(None).cast("string").alias("event_type"), F.lit(True).alias("is_first_click"))
    if period is not None:
        firsts = firsts.where(_day_between(F.col("date"), *period))
    return rows.unionByName(firsts)


def _day_between(day, first_day: str, last_day: str):
    return day.between(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))


def _in_period(events: DataFrame, first_day: str, last_day: str):
    """Rows whose UTC day lies in the period, as a range on the raw timestamp plus the exact day test."""
    dtype = events.schema["event_date"].dataType
    ts = F.col("event_date")
    if isinstance(dtype, T.TimestampNTZType):
        lo = F.to_timestamp_ntz(F.lit(f"{first_day} 00:00:00"))
        hi = F.to_timestamp_ntz(F.lit(f"{last_day} 00:00:00")) + F.expr("INTERVAL 1 DAY")
    else:
        lo = F.timestamp_seconds(F.unix_date(F.to_date(F.lit(first_day))).cast("long") * 86400)
        hi = F.timestamp_seconds((F.unix_date(F.to_date(F.lit(last_day))).cast("long") + 1) * 86400)
    return (ts >= lo) & (ts < hi) & _day_between(event_day(events), first_day, last_day)


def _aggregate_daily(union: DataFrame) -> DataFrame:
    agg = (union.groupBy("date", "compaign_id")
           .agg(F.count_if("is_first_click").alias("unique_clicks"),
                *[type_count(t).alias(name) for name, t in TYPE_TOTALS]))
    return agg.select(*DAILY_COLUMNS)


def metrics_daily_by_campaign(events: DataFrame) -> DataFrame:
    """Daily metrics with the campaign kept: one row per (date, campaign) with any event."""
    return _aggregate_daily(_daily_union(events))


def metrics_daily_rolling(events: DataFrame, keep_campaign: bool = False) -> DataFrame:
    """The daily metrics view: as ``metrics_daily_by_campaign`` with the campaign dropped.

    Dates, and whole rows, may repeat (one per campaign) and are never merged.
    """
    daily = metrics_daily_by_campaign(events)
    if keep_campaign:
        return daily
    return daily.drop("compaign_id")


def unique_clicks(events: DataFrame) -> DataFrame:
    """Per (date, campaign) with any event: pairs whose first ever click fell there."""
    return (_daily_union(events)
            .groupBy("date", "compaign_id")
            .agg(F.count_if("is_first_click").alias("unique_clicks")))


def metrics_for_period(events: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Daily metrics for ``first_day`` to ``last_day``, first clicks judged over all history.

    Event rows are restricted to the period before they are counted (with a
    timestamp range the Parquet scan can prune on); first clicks are found over
    the whole history and only then restricted.
    """
    return _aggregate_daily(_daily_union(events, (first_day, last_day)))


def daily_totals(events: DataFrame) -> DataFrame:
    """Per date, the daily metrics summed over campaigns, with the number of campaign groups."""
    daily = metrics_daily_by_campaign(events)
    cols = ["unique_clicks", "total_sent", "total_delivered", "total_opens",
            "total_clicks", "total_optouts", "total_spam"]
    return (daily.groupBy("date")
            .agg(F.count(F.lit(1)).alias("campaigns"), *[F.sum(c).alias(c) for c in cols]))


def _click_rows(events: DataFrame) -> DataFrame:
    return events.where((F.col("event_type") == "click") & F.col("compaign_id").isNotNull()
                        & F.col("contact_id").isNotNull())


def daily_distinct_clickers(events: DataFrame) -> DataFrame:
    """Per (date, campaign): distinct contacts who clicked that day."""
    clicks = _click_rows(events)
    return (clicks.groupBy(event_day(clicks).alias("date"), "compaign_id")
            .agg(F.count_distinct("contact_id").alias("distinct_clickers")))


def approx_daily_distinct_clickers(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of ``daily_distinct_clickers`` with bounded memory per group."""
    clicks = _click_rows(events)
    return (clicks.groupBy(event_day(clicks).alias("date"), "compaign_id")
            .agg(F.approx_count_distinct("contact_id", rsd).alias("approx_clickers")))


def metrics_trailing_week(events: DataFrame, days: int = 7) -> DataFrame:
    """Per campaign and day with any event: event totals and distinct clickers over the ``days`` days ending then.

    Totals slide over the daily ones.  A contact counts from a day with a click
    until ``days`` days later or its next such day; the starts and stops of these
    spans add up to the number of distinct contacts, whose ids are never gathered.
    """
    dated = events.where(F.col("compaign_id").isNotNull() & F.col("event_date").isNotNull())
    daily = event_type_counts(dated).withColumns({"has_events": F.lit(True), "change": F.lit(0)})
    clicks = dated.where("event_type = 'click' and contact_id is not null")
    clicked = clicks.select(event_day(clicks).alias("date"), "compaign_id", "contact_id").distinct()
    later = F.lead("date").over(Window.partitionBy("compaign_id", "contact_id").orderBy("date"))
    spans = clicked.withColumn("until", F.least(later, F.date_add("date", days)))
    changes = spans.select("compaign_id", F.inline(F.array(
        F.struct("date", F.lit(1).alias("change")), F.struct(F.col("until").alias("date"), F.lit(-1).alias("change")))))
    totals = [name for name, _ in TYPE_TOTALS]
    both = (daily.unionByName(changes, allowMissingColumns=True).groupBy("compaign_id", "date")
            .agg(F.sum("change").alias("change"), F.max("has_events").alias("has_events"), *[F.sum(c).alias(c) for c in totals]))
    by_day = Window.partitionBy("compaign_id").orderBy(F.unix_date("date"))
    week = by_day.rangeBetween(1 - days, 0)
    return both.select("date", "compaign_id", F.sum("change").over(by_day).alias("unique_clickers"),
                       *[F.sum(c).over(week).alias(c) for c in totals], "has_events").where("has_events").drop("has_events")
