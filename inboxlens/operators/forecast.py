"""Forecast of who will click: past click rates by place on the mailing list, applied to the planned campaign days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.columns import event_day
from inboxlens.operators.audience import list_positions

#: Clicks, observed and expected, that count in favour of the usual rate.
PRIOR_CLICKS = 3.0


def _overlap(first: Column, last: Column) -> Column:
    """Days of a campaign between two days, both included.  Exchanged dates are put right; a missing one means a single day."""
    return F.greatest(F.datediff(F.least(last, F.greatest("start_date", "end_date")),
                                 F.greatest(first, F.least("start_date", "end_date"))) + 1, F.lit(0))


def forecast_clickers(contacts: DataFrame, campaigns: DataFrame, events: DataFrame, as_of: str, horizon_days: int = 30) -> DataFrame:
    """For each contact the chance, from 0 to 1, that it clicks in the ``horizon_days`` after ``as_of``.

    A day's mailing stops after the first opt-out, so the chance of a click falls
    with the place on the list: the usual rate is learned for bands of places
    that widen down the list.  Each campaign's own rate, and then each person's,
    moves away from it as evidence grows.  Only events up to ``as_of`` are used;
    start, end and list of a campaign are plans that are known before.
    """
    today = F.to_date(F.lit(as_of))
    planned = campaigns.select(
        "compaign_id", _overlap(F.least("start_date", "end_date"), today).alias("past"),
        _overlap(F.date_add(today, 1), F.date_add(today, horizon_days)).alias("coming"))
    day = event_day(events)
    clicks = (events.where((F.col("event_type") == "click") & (day <= today)).groupBy("compaign_id", "contact_id")
              .agg(F.count_distinct(day).alias("clicks")))
    # Checkpointed, as each rate below is learned from all entries.
    entries = (list_positions(campaigns).join(planned.where("past + coming > 0"), "compaign_id")
               .join(clicks, ["compaign_id", "contact_id"], "left")
               .select("compaign_id", "contact_id", F.floor(4 * F.log1p("position")).alias("band"), "past", "coming",
                       F.when(F.col("past") > 0, F.coalesce("clicks", F.lit(0))).otherwise(0).alias("clicks")).checkpoint())
    usual = entries.groupBy("band").agg(F.try_divide(F.sum("clicks"), F.sum("past")).alias("rate"))
    expected = entries.join(usual, "band").withColumn("rate", F.coalesce("rate", F.lit(0.0)))

    def evidence(rate: str) -> Column:
        return (F.sum("clicks") + PRIOR_CLICKS) / (F.sum(F.col("past") * F.col(rate)) + PRIOR_CLICKS)

    by_campaign = expected.groupBy("compaign_id").agg(evidence("rate").alias("factor"))
    own = expected.join(by_campaign, "compaign_id").withColumn("own_rate", F.col("rate") * F.col("factor"))
    people = own.groupBy("contact_id").agg((F.sum(F.col("coming") * F.col("own_rate")) * evidence("own_rate")).alias("clicks"))
    return contacts.select("contact_id").join(people, "contact_id", "left").select(
        "contact_id", F.coalesce(1 - F.exp(-F.col("clicks")), F.lit(0.0)).alias("click_probability"))
