"""Whom to mail next and how people bear it: suppression, the next list, list positions, interest, opt-outs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.operators.cleaning import plain_type
from inboxlens.operators.metrics import type_count

BAND = 10
GAP_DAYS = 7
#: Totals of an engagement report and the event type that each counts.
ENGAGEMENT = {"total_sent": "sent", "total_opens": "html_open", "total_clicks": "click", "total_optouts": "optout_click"}
GROUNDS = ["opted_out", "reported_spam", "complained"]


def suppression_list(contacts: DataFrame, events: DataFrame, issues: DataFrame) -> DataFrame:
    """Contacts that must not be mailed again, with the grounds: opted_out, reported_spam, complained.

    The stored flag, an opt-out or unsubscribe event, a spam event or any
    complaint suffices, of whatever campaign and date.  Event types count in any
    spelling.  All three sources meet in one map-side-combined aggregate.
    """
    kind = plain_type("event_type")

    def grounds(rows: DataFrame, **given: Column) -> DataFrame:
        return rows.select("contact_id", *[given.get(name, F.lit(False)).alias(name) for name in GROUNDS])

    found = (grounds(contacts.where("opted_out"), opted_out=F.lit(True))
             .unionByName(grounds(events.where(kind.isin("optout_click", "unsubscribe", "spam")), opted_out=kind != "spam", reported_spam=kind == "spam"))
             .unionByName(grounds(issues, complained=F.lit(True))))
    return found.where("contact_id is not null").groupBy("contact_id").agg(*[F.bool_or(name).alias(name) for name in GROUNDS])


def next_mailing_list(contacts: DataFrame, events: DataFrame, issues: DataFrame) -> DataFrame:
    """Everyone who may be mailed, numbered from 0: latest click first, people without one last, then by id.

    The order is made by range partitions, however many contacts there are.
    Each contact gets its place inside its partition, and the sizes of the
    partitions before it are added.  The sorted rows are checkpointed, so that
    both steps see the same partitions.
    """
    clicks = events.where(plain_type("event_type") == "click").groupBy("contact_id").agg(F.max("event_date").alias("last_click"))
    allowed = (contacts.select("contact_id").join(suppression_list(contacts, events, issues), "contact_id", "left_anti")
               .join(clicks, "contact_id", "left"))
    order = [F.col("last_click").desc_nulls_last(), F.col("contact_id")]
    # The id holds the partition above 33 bits that number the rows inside it.
    placed = (allowed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
              .withColumns({"part": F.shiftright("place", 33), "place": F.col("place").bitwiseAND((1 << 33) - 1)}).checkpoint())
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
              .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    return placed.join(starts, "part").select((F.col("start") + F.col("place")).alias("list_pos"), "contact_id", "last_click")


def list_positions(campaigns: DataFrame) -> DataFrame:
    """(compaign_id, contact_id, position): the first place, from 0, that each contact has on each mailing list."""
    return (campaigns.select("compaign_id", F.posexplode("mailing_list").alias("position", "contact_id"))
            .where("contact_id is not null").groupBy("compaign_id", "contact_id").agg(F.min("position").alias("position")))


def list_position_engagement(campaigns: DataFrame, events: DataFrame, band: int = BAND) -> DataFrame:
    """People listed, sends, opens, clicks and opt-outs for each band of mailing-list positions.

    Events of people who are not on the campaign's list are left out.  Events are
    counted per campaign and contact first, so a list entry meets one row at most.
    """
    counts = (events.where(F.col("event_type").isin(*ENGAGEMENT.values())).groupBy("compaign_id", "contact_id")
              .agg(*[type_count(kind).alias(name) for name, kind in ENGAGEMENT.items()]))
    start = (F.floor(F.col("position") / band) * band).cast("int")
    return (list_positions(campaigns).join(counts, ["compaign_id", "contact_id"], "left").groupBy(start.alias("band_start"))
            .agg(F.count(F.lit(1)).alias("listed"), *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ENGAGEMENT]))


def company_interest_periods(contacts: DataFrame, events: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Periods in which a company's people clicked with pauses of at most ``gap_days`` times 24 hours.

    Copies of an event count once.  Clicks are first put into slots as long as the
    gap: those of one slot always belong together, so only the first and last
    click of each slot have to be put in order, however many clicks a company has.
    """
    gap = gap_days * 86_400_000_000
    at = F.unix_micros(F.col("event_date").cast("timestamp"))
    clicks = (events.where("event_type = 'click' and event_date is not null").dropDuplicates(["event_id"])
              .join(contacts.select("contact_id", "prospect_id"), "contact_id")
              .select("prospect_id", "contact_id", "compaign_id", "event_date", F.floor(at / gap).alias("slot")))
    slots = clicks.groupBy("prospect_id", "slot").agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    in_order = Window.partitionBy("prospect_id").orderBy("slot")
    pause = F.unix_micros(F.col("first").cast("timestamp")) - F.unix_micros(F.lag("last").over(in_order).cast("timestamp"))
    periods = (slots.withColumn("begins", F.when(pause.isNull() | (pause > gap), F.col("first")))
               .select("prospect_id", "slot", F.last("begins", ignorenulls=True).over(in_order).alias("first_click")))
    return (clicks.join(periods, ["prospect_id", "slot"]).groupBy("prospect_id", "first_click")
            .agg(F.max("event_date").alias("last_click"), F.count(F.lit(1)).alias("clicks"),
                 F.count_distinct("contact_id").alias("people"), F.count_distinct("compaign_id").alias("campaigns")))


def optout_survival(events: DataFrame) -> DataFrame:
    """The share of people still subscribed after their first, second and every further mail (Kaplan-Meier).

    A person's mails are those of all campaigns up to the first opt-out of any.
    Copies of an event count once.  The last steps see one row for each number
    of mails, never one for each person.
    """
    known = events.where("event_type in ('sent', 'optout_click') and contact_id is not null and event_date is not null")
    optouts = known.where("event_type = 'optout_click'").groupBy("contact_id").agg(F.min("event_date").alias("optout"))
    mails = known.where("event_type = 'sent'").groupBy("contact_id", "event_date").agg(F.count_distinct("event_id").alias("n"))
    people = (mails.join(optouts, "contact_id", "left").where("optout is null or event_date <= optout")
              .groupBy("contact_id").agg(F.sum("n").alias("mails"), F.max("optout").isNotNull().alias("left")))
    ended = people.groupBy("mails").agg(F.count(F.lit(1)).alias("people"), F.count_if("left").alias("optouts"))
    # A number of mails that nobody ended with still has a row: it follows the next smaller one.
    up_to, from_here = (Window.orderBy("mails").rowsBetween(*span) for span in
                        ((Window.unboundedPreceding, Window.currentRow), (Window.currentRow, Window.unboundedFollowing)))
    risk = ended.withColumns({"at_risk": F.sum("people").over(from_here), "before": F.coalesce(F.lag("mails").over(Window.orderBy("mails")), F.lit(0))})
    share = risk.withColumn("share", F.product(1 - F.col("optouts") / F.col("at_risk")).over(up_to))
    steps = share.withColumn("share_before", F.coalesce(F.lag("share").over(Window.orderBy("mails")), F.lit(1.0))).withColumn(
        "mail_number", F.explode(F.sequence(F.col("before") + 1, F.col("mails"))))
    ends = F.col("mail_number") == F.col("mails")
    return steps.select("mail_number", "at_risk", F.when(ends, F.col("optouts")).otherwise(0).alias("optouts"),
                        F.when(ends, F.col("share")).otherwise(F.col("share_before")).alias("remaining_share"))
