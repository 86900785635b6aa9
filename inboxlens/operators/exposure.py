"""Who is mailed how much: peaks per contact, overlap of campaigns, evidence for complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.functions.columns import event_day
from inboxlens.operators.expand import recipients

SPAN_DAYS = 7
#: Campaigns are looked up by periods of this many days.
PERIOD_DAYS = 30


def contact_mail_pressure(events: DataFrame, days: int = SPAN_DAYS) -> DataFrame:
    """Per mailed contact: its mails and campaigns, and the most mails within ``days`` consecutive UTC days.

    ``peak_start`` is the earliest mail day that begins such a span.  Copies of
    an event count once.  Mails are first counted per contact, day and campaign,
    so the sliding frame sees few rows even for a contact who gets very many.
    """
    sent = events.where("event_type = 'sent' and contact_id is not null and event_date is not null")
    daily = (sent.groupBy("contact_id", event_day(sent).alias("day"), "compaign_id")
             .agg(F.count_distinct("event_id").alias("n")))
    span = Window.partitionBy("contact_id").orderBy(F.unix_date("day")).rangeBetween(0, days - 1)
    return (daily.withColumn("span", F.sum("n").over(span)).groupBy("contact_id")
            .agg(F.sum("n").alias("sends"), F.count_distinct("compaign_id").alias("campaigns"),
                 F.max("span").alias("peak_sends"), F.min(F.struct((-F.col("span")).alias("below"), "day")).alias("peak"))
            .select("contact_id", "sends", "campaigns", "peak_sends", F.col("peak.day").alias("peak_start")))


def campaign_overlap(campaigns: DataFrame) -> DataFrame:
    """Pairs of campaigns that share mailing days and contacts, with how many of both they share.

    The mailing lists are looked up by contact and period, so only campaigns that
    run at about the same time meet; a pair meets in the first period that both reach.
    """
    running = campaigns.where("start_date <= end_date").select(
        "compaign_id", "start_date", "end_date", F.array_distinct(F.array_compact("mailing_list")).alias("contacts"))
    periods = [F.floor(F.unix_date(day) / PERIOD_DAYS) for day in ("start_date", "end_date")]
    entries = (running.select("compaign_id", "start_date", "end_date", F.size("contacts").alias("n"),
                              periods[0].alias("first"), F.explode(F.sequence(*periods)).alias("period"), "contacts")
               .withColumn("contact_id", F.explode("contacts")).drop("contacts"))
    a, b = entries.alias("a"), entries.alias("b")
    met = a.join(b, (F.col("a.contact_id") == F.col("b.contact_id")) & (F.col("a.period") == F.col("b.period"))
                 & (F.col("a.period") == F.greatest("a.first", "b.first")) & (F.col("a.compaign_id") < F.col("b.compaign_id"))
                 & (F.col("a.start_date") <= F.col("b.end_date")) & (F.col("b.start_date") <= F.col("a.end_date")))
    days = F.datediff(F.least("a.end_date", "b.end_date"), F.greatest("a.start_date", "b.start_date")) + 1
    pairs = met.groupBy(F.col("a.compaign_id").alias("compaign_id"), F.col("b.compaign_id").alias("other_id"),
                        days.alias("common_days"), F.least("a.n", "b.n").alias("fewer")).agg(F.count(F.lit(1)).alias("shared_contacts"))
    return pairs.select("compaign_id", "other_id", "common_days", "shared_contacts",
                        (F.col("shared_contacts") / F.col("fewer")).alias("shared_share"))


def complaint_evidence(issues: DataFrame, campaigns: DataFrame, events: DataFrame) -> DataFrame:
    """For each campaign and contact that complained about it: how the contact was mailed, also after opting out.

    Only mails and opt-outs of complaining contacts are kept before anything is
    counted.  An opt-out of any campaign counts, and copies of an event count once.
    """
    types = F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.collect_set("complaint_type")))))
    pairs = issues.where("contact_id is not null").groupBy("compaign_id", "contact_id").agg(types.alias("complaint_types"))
    listed = (recipients(campaigns).select("compaign_id", "contact_id").join(pairs, ["compaign_id", "contact_id"], "left_semi")
              .distinct().withColumn("on_list", F.lit(True)))

    mails = (events.where("event_type in ('sent', 'optout_click') and event_date is not null")
             .join(pairs.select("contact_id").distinct(), "contact_id", "left_semi")
             .groupBy("contact_id", "compaign_id", "event_date", (F.col("event_type") == "sent").alias("sent"))
             .agg(F.count_distinct("event_id").alias("n")))
    optout = F.min(F.when(~F.col("sent"), F.col("event_date"))).over(Window.partitionBy("contact_id"))
    sent = mails.withColumn("first_optout", optout).withColumn("sends", F.when(F.col("sent"), F.col("n")).otherwise(0))
    by_campaign = sent.groupBy("contact_id", "compaign_id").agg(
        F.sum("sends").alias("campaign_sends"), F.max(F.when(F.col("sent"), F.col("event_date"))).alias("last_sent"),
        F.first("first_optout").alias("first_optout"),
        F.sum(F.when(F.col("event_date") > F.col("first_optout"), F.col("sends")).otherwise(0)).alias("sends_after_optout"))
    by_contact = by_campaign.groupBy("contact_id").agg(
        F.sum("campaign_sends").alias("all_sends"), F.max("last_sent").alias("last_sent"),
        F.first("first_optout").alias("first_optout"), F.sum("sends_after_optout").alias("sends_after_optout"))
    none = F.lit(0).cast("long")
    return (pairs.join(listed, ["compaign_id", "contact_id"], "left").join(by_contact, "contact_id", "left")
            .join(by_campaign.select("contact_id", "compaign_id", "campaign_sends"), ["compaign_id", "contact_id"], "left")
            .select("compaign_id", "contact_id", "complaint_types", F.coalesce("on_list", F.lit(False)).alias("on_list"),
                    F.coalesce("campaign_sends", none).alias("campaign_sends"), F.coalesce("all_sends", none).alias("all_sends"),
                    "last_sent", "first_optout", F.coalesce("sends_after_optout", none).alias("sends_after_optout")))
