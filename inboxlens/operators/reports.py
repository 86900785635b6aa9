"""Campaign reports: totals, rates, breakdowns by recipient attributes, replies and complaints.

Joins with the dimension tables happen after the events are pre-aggregated
to one row per contact (or per campaign), so the event log is combined
map-side and never shuffled row by row to meet a dimension.  Broadcast
decisions are left to adaptive execution, which measures the aggregated
sides at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.functions import vocab
from inboxlens.functions.columns import event_day, metadata_entry_col, strip_ws
from inboxlens.operators.expand import expand_date_range
from inboxlens.operators.metrics import TYPE_TOTALS, type_count

TOTALS = [name for name, _ in TYPE_TOTALS]

# Canonical spellings of the recipient devices.
DEVICE_NAMES = [name for name, _ in vocab.DEVICES]


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den)


def _is(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


def per_contact_totals(events: DataFrame) -> DataFrame:
    """Six type totals per non-null contact over all campaigns."""
    return (events.where(F.col("contact_id").isNotNull())
            .groupBy("contact_id")
            .agg(*[type_count(t).alias(name) for name, t in TYPE_TOTALS]))


def campaign_totals(events: DataFrame) -> DataFrame:
    """All-time totals, distinct clickers and first and last event day per campaign."""
    ev = events.where(F.col("compaign_id").isNotNull())
    day = event_day(ev)
    return (ev.groupBy("compaign_id")
            .agg(*[type_count(t).alias(name) for name, t in TYPE_TOTALS],
                 F.count_distinct(F.when(_is("click"), F.col("contact_id"))).alias("unique_clickers"),
                 F.min(day).alias("first_day"), F.max(day).alias("last_day")))


def campaign_rates(events: DataFrame) -> DataFrame:
    """Delivery, spam, open, click-through and opt-out rates per campaign; null on a zero denominator."""
    t = campaign_totals(events)
    return t.select(
        "compaign_id",
        _ratio(F.col("total_delivered"), F.col("total_sent")).alias("delivery_rate"),
        _ratio(F.col("total_spam"), F.col("total_delivered")).alias("spam_rate"),
        _ratio(F.col("total_opens"), F.col("total_delivered")).alias("open_rate"),
        _ratio(F.col("unique_clickers"), F.col("total_delivered")).alias("click_rate"),
        _ratio(F.col("total_optouts"), F.col("total_delivered")).alias("optout_rate"),
    )


def unique_clickers_per_campaign(events: DataFrame) -> DataFrame:
    clicks = events.where(_is("click") & F.col("compaign_id").isNotNull() & F.col("contact_id").isNotNull())
    return clicks.groupBy("compaign_id").agg(F.count_distinct("contact_id").alias("unique_clickers"))


def cost_per_unique_click(campaigns: DataFrame, events: DataFrame) -> DataFrame:
    """Campaign cost over distinct clicking contacts; null without cost or clickers."""
    clickers = unique_clickers_per_campaign(events)
    joined = campaigns.select("compaign_id", "cost").join(clickers, "compaign_id", "left")
    uc = F.coalesce(F.col("unique_clickers"), F.lit(0)).cast("long")
    return joined.select("compaign_id", "cost", uc.alias("unique_clickers"),
                         F.when(uc > 0, F.col("cost") / uc).alias("cost_per_unique_click"))


def _sum_totals(names=TOTALS):
    return [F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names]


def funnel_by_industry(events: DataFrame, contacts: DataFrame, prospects: DataFrame) -> DataFrame:
    """Event totals by the industry of the recipient's company (known contacts and companies only)."""
    companies = prospects.select("prospect_id", "industry").dropDuplicates(["prospect_id"])
    people = contacts.select("contact_id", "prospect_id").join(companies, "prospect_id")
    return (per_contact_totals(events).join(people, "contact_id")
            .groupBy("industry").agg(*_sum_totals()))


def funnel_by_department(events: DataFrame, contacts: DataFrame) -> DataFrame:
    """Event totals and clicking contacts by the recipient's department."""
    joined = per_contact_totals(events).join(contacts.select("contact_id", "department"), "contact_id")
    return (joined.groupBy("department")
            .agg(*_sum_totals(), F.count_if(F.col("total_clicks") > 0).alias("unique_clickers")))


def normalize_device(device: Column | str) -> Column:
    """Device in its canonical spelling, ignoring case and surrounding white space; null otherwise."""
    key = F.lower(strip_ws(device))
    expr = None
    for name in DEVICE_NAMES:
        cond = key == F.lit(name.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def funnel_by_device(events: DataFrame, contacts: DataFrame) -> DataFrame:
    """Event totals by the recipient's normalised primary device."""
    people = contacts.select("contact_id", normalize_device("device").alias("device"))
    return (per_contact_totals(events).join(people, "contact_id")
            .groupBy("device").agg(*_sum_totals()))


def funnel_by_template(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Campaign counts, event totals and open rate by mail template."""
    names = ["total_sent", "total_delivered", "total_opens", "total_clicks"]
    per_campaign = (events.where(F.col("compaign_id").isNotNull()).groupBy("compaign_id")
                    .agg(*[type_count(t).alias(n) for n, t in TYPE_TOTALS if n in names]))
    joined = campaigns.select("compaign_id", "template").join(per_campaign, "compaign_id", "left")
    out = joined.groupBy("template").agg(F.count(F.lit(1)).alias("campaigns"), *_sum_totals(names))
    return out.withColumn("open_rate", _ratio(F.col("total_opens"), F.col("total_delivered")))


def complaints_by_campaign(issues: DataFrame) -> DataFrame:
    """Complaints and distinct complainants per (campaign, complaint type); each array element counts."""
    items = (issues.select("compaign_id", "contact_id", F.explode("complaint_type").alias("complaint_type"))
             .where(F.col("complaint_type").isNotNull()))
    return (items.groupBy("compaign_id", "complaint_type")
            .agg(F.count(F.lit(1)).alias("complaints"),
                 F.count_distinct("contact_id").alias("distinct_contacts")))


def feedback_by_campaign(feedbacks: DataFrame) -> DataFrame:
    """Non-empty and empty replies, distinct repliers and mean reply length per campaign."""
    fb = feedbacks.where(F.col("compaign_id").isNotNull())
    reply = strip_ws("feedbacks")
    nonempty = reply.isNotNull() & (F.length(reply) > 0)
    return (fb.groupBy("compaign_id")
            .agg(F.count_if(nonempty).alias("replies"),
                 F.count_if(~F.coalesce(nonempty, F.lit(False))).alias("empty_replies"),
                 F.count_distinct(F.when(nonempty, F.col("contact_id"))).alias("distinct_contacts"),
                 F.avg(F.when(nonempty, F.length(reply))).alias("avg_chars")))


def top_click_targets(events: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most clicked targets per campaign; ties go to the smaller target string.

    The rank bound is a literal, so Spark inserts a per-partition group limit
    before the shuffle and a hot campaign never sends all its targets to one task.
    """
    clicks = (events.where(_is("click") & F.col("compaign_id").isNotNull())
              .select("compaign_id", metadata_entry_col("metadata", "target").alias("target"))
              .where(F.col("target").isNotNull()))
    counted = clicks.groupBy("compaign_id", "target").agg(F.count(F.lit(1)).alias("clicks"))
    w = Window.partitionBy("compaign_id").orderBy(F.col("clicks").desc(), F.col("target").asc())
    return (counted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("compaign_id", "rank", "target", "clicks"))


def cta_clicks(events: DataFrame) -> DataFrame:
    """Clicks, campaigns and clickers by call-to-action type (null when absent)."""
    clicks = events.where(_is("click")).select("compaign_id", "contact_id",
                                               metadata_entry_col("metadata", "cta").alias("cta"))
    return (clicks.groupBy("cta")
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("compaign_id").alias("campaigns"),
                 F.count_distinct("contact_id").alias("clickers")))


def _complete(events: DataFrame) -> DataFrame:
    return events.where(F.col("compaign_id").isNotNull() & F.col("contact_id").isNotNull()
                        & F.col("event_date").isNotNull())


def first_click_delay(events: DataFrame) -> DataFrame:
    """Per (campaign, contact) that clicked: first send, first click and whole minutes between."""
    ev = _complete(events)
    per_pair = (ev.groupBy("compaign_id", "contact_id")
                .agg(F.min(F.when(_is("sent"), F.col("event_date"))).alias("first_sent"),
                     F.min(F.when(_is("click"), F.col("event_date"))).alias("first_click"))
                .where(F.col("first_click").isNotNull()))
    micros = F.unix_micros("first_click") - F.unix_micros("first_sent")
    minutes = (micros / F.lit(60_000_000)).cast("long")
    return per_pair.select("compaign_id", "contact_id", "first_sent", "first_click",
                           minutes.alias("minutes_to_click"))


def prospect_engagement(prospects: DataFrame, contacts: DataFrame, events: DataFrame) -> DataFrame:
    """Per company: its contacts and how many were mailed, clicked, opted out or reported spam."""
    companies = prospects.select("prospect_id").distinct()
    flags = (events.where(F.col("contact_id").isNotNull()).groupBy("contact_id")
             .agg(F.max(_is("sent")).alias("mailed"), F.max(_is("click")).alias("clicked"),
                  F.max(_is("optout_click")).alias("opted_out"), F.max(_is("spam")).alias("spammed")))
    people = contacts.select("contact_id", "prospect_id").join(companies, "prospect_id")
    per_company = (people.join(flags, "contact_id", "left").groupBy("prospect_id")
                   .agg(F.count(F.lit(1)).alias("contacts"),
                        *[F.count_if(F.coalesce(F.col(c), F.lit(False))).alias(c)
                          for c in ["mailed", "clicked", "opted_out", "spammed"]]))
    out = companies.join(per_company, "prospect_id", "left")
    return out.select("prospect_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                       for c in ["contacts", "mailed", "clicked", "opted_out", "spammed"]])


def optout_flag_mismatch(contacts: DataFrame, events: DataFrame) -> DataFrame:
    """Contacts who clicked an opt-out link but whose stored flag is not true."""
    optouts = (events.where(_is("optout_click") & F.col("contact_id").isNotNull())
               .groupBy("contact_id")
               .agg(F.count(F.lit(1)).alias("optout_clicks"),
                    F.count_distinct("compaign_id").alias("campaigns"),
                    F.min("event_date").alias("first_optout")))
    flagged = contacts.select("contact_id", "opted_out").where(~F.coalesce(F.col("opted_out"), F.lit(False)))
    return (flagged.join(optouts, "contact_id")
            .select("contact_id", "opted_out", "optout_clicks", "campaigns", "first_optout"))


def sends_after_optout(events: DataFrame) -> DataFrame:
    """Per (campaign, contact): mails sent strictly after the contact's first opt-out."""
    ev = _complete(events)
    firsts = (ev.where(_is("optout_click")).groupBy("compaign_id", "contact_id")
              .agg(F.min("event_date").alias("first_optout")))
    sends = ev.where(_is("sent")).select("compaign_id", "contact_id", "event_date")
    later = sends.join(firsts, ["compaign_id", "contact_id"]).where(F.col("event_date") > F.col("first_optout"))
    return (later.groupBy("compaign_id", "contact_id", "first_optout")
            .agg(F.count(F.lit(1)).alias("sends_after"),
                 F.max("event_date").alias("last_sent")))


def active_campaigns_per_day(campaigns: DataFrame) -> DataFrame:
    """Per calendar day: campaigns mailing that day and the sum of their list lengths."""
    valid = campaigns.select("compaign_id", "start_date", "end_date",
                             F.coalesce(F.size("mailing_list"), F.lit(0)).alias("_entries"))
    days = expand_date_range(valid, "start_date", "end_date")
    return (days.groupBy("day")
            .agg(F.count(F.lit(1)).alias("active_campaigns"), F.sum("_entries").cast("long").alias("list_entries")))


OUTCOME_ORDER = [("opt-out", "optout_click"), ("click", "click"), ("open only", "html_open"),
                 ("spam", "spam"), ("unopened", "delivered")]


def send_outcomes(events: DataFrame) -> DataFrame:
    """Label each send (campaign, contact, day) with the deepest funnel outcome its events reached.

    ``sends`` counts distinct ``sent`` event ids, so redelivered copies change nothing.
    """
    known = events.where(F.col("event_type").isin(
        "sent", "delivered", "spam", "html_open", "optout_click", "click"))
    ev = _complete(known)
    grouped = ev.groupBy("compaign_id", "contact_id", event_day(ev).alias("date")).agg(
        *[F.max(_is(t)).alias(f"_{i}") for i, (_, t) in enumerate(OUTCOME_ORDER)],
        F.count_distinct(F.when(_is("sent"), F.col("event_id"))).alias("sends"))
    outcome = None
    for i, (label, _) in enumerate(OUTCOME_ORDER):
        cond = F.col(f"_{i}")
        outcome = F.when(cond, F.lit(label)) if outcome is None else outcome.when(cond, F.lit(label))
    return grouped.select("compaign_id", "contact_id", "date",
                          outcome.otherwise(F.lit("undelivered")).alias("outcome"), "sends")


def campaign_summary(campaigns: DataFrame, events: DataFrame, issues: DataFrame, feedbacks: DataFrame) -> DataFrame:
    """One dashboard row per campaign: attributes, list size, all-time funnel, complaints and replies.

    Every fact table is aggregated to one row per campaign before the joins,
    so the joins only ever see campaign-sized inputs.
    """
    totals = campaign_totals(events).drop("first_day", "last_day")
    complaints = (issues.where(F.col("compaign_id").isNotNull()).groupBy("compaign_id")
                  .agg(F.count(F.lit(1)).alias("complaints")))
    reply = strip_ws("feedbacks")
    replies = (feedbacks.where(F.col("compaign_id").isNotNull()).groupBy("compaign_id")
               .agg(F.count_if(reply.isNotNull() & (F.length(reply) > 0)).alias("replies")))
    base = campaigns.select("compaign_id", "campaign_name", "template", "start_date", "end_date",
                            F.coalesce(F.size("mailing_list"), F.lit(0)).cast("int").alias("list_size"), "cost")
    joined = base.join(totals, "compaign_id", "left").join(complaints, "compaign_id", "left") \
        .join(replies, "compaign_id", "left")
    zero = ["total_sent", "total_delivered", "total_opens", "total_clicks", "unique_clickers", "total_optouts",
            "total_spam", "complaints", "replies"]
    uc = F.coalesce(F.col("unique_clickers"), F.lit(0))
    return joined.select(
        "compaign_id", "campaign_name", "template", "start_date", "end_date", "list_size", "cost",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in zero],
        F.when(uc > 0, F.col("cost") / uc).alias("cost_per_unique_click"))


def contact_journey(events: DataFrame) -> DataFrame:
    """Per (campaign, contact): the deepest outcome of each mailing day, in date order.

    Built on ``send_outcomes``; a journey holds at most one entry per calendar
    day, so its length is bounded by the campaign's duration, not by the
    number of events.
    """
    daily = send_outcomes(events)
    per_pair = daily.groupBy("compaign_id", "contact_id").agg(
        F.array_sort(F.collect_list(F.struct("date", "outcome"))).alias("_days"),
        F.sum("sends").cast("long").alias("sends"),
        F.min("date").alias("first_day"), F.max("date").alias("last_day"))
    return per_pair.select("compaign_id", "contact_id", "sends", "first_day", "last_day",
                           F.transform("_days", lambda d: d["outcome"]).alias("journey"),
                           F.element_at("_days", -1)["outcome"].alias("last_outcome"))


#: Words that make a reply positive or negative, in lower case.
POSITIVE_WORDS = ("good", "great", "clear", "useful", "loved", "super", "buena", "merci")
NEGATIVE_WORDS = ("bad", "poor", "broken", "never", "too", "above", "demasiados", "pas")


def feedback_sentiment_by_campaign(feedbacks: DataFrame, positive: tuple[str, ...] = POSITIVE_WORDS,
                                   negative: tuple[str, ...] = NEGATIVE_WORDS) -> DataFrame:
    """Share of positive, neutral and negative replies per campaign.

    A reply is positive if it has more positive than negative words, and neutral
    if it has as many.  Words are runs of letters and combining marks of any
    script, compared without case.  Blank replies don't count.
    """
    words = F.regexp_extract_all(F.lower("feedbacks"), F.lit(r"([\p{L}\p{M}]+)"), F.lit(1))
    replies = feedbacks.where(F.col("compaign_id").isNotNull() & F.col("feedbacks").rlike(r"[^ \t\r\n]")).select(
        "compaign_id", F.aggregate(words, F.lit(0), lambda score, w: score + F.when(w.isin(*positive), 1).when(w.isin(*negative), -1).otherwise(0))
        .alias("score"))
    score = F.col("score")
    return replies.groupBy("compaign_id").agg(
        F.count(F.lit(1)).alias("replies"), F.avg((score > 0).cast("int")).alias("positive_share"),
        F.avg((score == 0).cast("int")).alias("neutral_share"), F.avg((score < 0).cast("int")).alias("negative_share"))
