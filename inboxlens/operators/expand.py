"""Row expansion: child slots, date ranges, mailing lists and send schedules.

All of these are narrow ``Generate`` operators: each output row is produced in
the task that holds its parent row, with no shuffle.  Because one parent can
expand into many rows (a long campaign with a long list), the callers that feed
heavy downstream work spread the parents over partitions first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.columns import child_id, log_scaled, round_half_up


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fan_out(df: DataFrame, count: Column | str, ordinal: str = "ordinal") -> DataFrame:
    """``count`` child rows per parent row, numbered from 0; a count below 1 or null gives none.

    ``sequence(0, -1)`` would count down, so non-positive counts are filtered first.
    """
    n = _col(count)
    return (df.where(n >= 1)
            .withColumn(ordinal, F.explode(F.sequence(F.lit(0), (n - 1).cast("int")))))


def expand_date_range(df: DataFrame, start: Column | str, end: Column | str, day: str = "day") -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included.

    Null ends or a reversed range give no rows (``sequence`` would count down).
    """
    s, e = _col(start), _col(end)
    return (df.where(s.isNotNull() & e.isNotNull() & (s <= e))
            .withColumn(day, F.explode(F.sequence(s, e))))


def contact_count(employees: Column | str) -> Column:
    """Contacts of a company: ``round(10 ln employees)``; null below one employee."""
    return round_half_up(log_scaled(employees, 10.0)).cast("long")


def prospect_slots(prospects: DataFrame) -> DataFrame:
    """Numbered contact slots ``(prospect_id, ordinal)`` of each distinct prospect."""
    distinct = prospects.select("prospect_id", "employees").dropDuplicates(["prospect_id"])
    return (fan_out(distinct.withColumn("_n", contact_count("employees")), "_n")
            .select("prospect_id", F.col("ordinal").cast("int").alias("ordinal")))


def recipients(campaigns: DataFrame) -> DataFrame:
    """The mailing lists in long form: ``(compaign_id, list_pos, contact_id)``.

    Positions start at 0 in stored order; repeats give several rows and null
    elements a null contact; empty and null lists give none.
    """
    return campaigns.select("compaign_id", F.posexplode("mailing_list").alias("list_pos", "contact_id"))


def pack_mailing_lists(entries: DataFrame) -> DataFrame:
    """Pack ``(compaign_id, list_pos, contact_id)`` entries into one ordered array per campaign.

    The whole list of a campaign lands in one row, as the stored schema
    requires; long-form ``recipients`` is what the operators work on.
    """
    packed = entries.groupBy("compaign_id").agg(
        F.array_sort(F.collect_list(F.struct("list_pos", "contact_id"))).alias("_entries"))
    return packed.select("compaign_id",
                         F.transform("_entries", lambda e: e["contact_id"]).alias("mailing_list"))


def campaign_days(campaigns: DataFrame) -> DataFrame:
    """Every mailing day ``(compaign_id, day)`` of every campaign."""
    return expand_date_range(campaigns.select("compaign_id", "start_date", "end_date"),
                             "start_date", "end_date").select("compaign_id", "day")


def send_schedule(campaigns: DataFrame, partitions: int | None = None, keep: list[str] | None = None) -> DataFrame:
    """Every campaign day paired with every list entry: ``(compaign_id, day, list_pos, contact_id)``.

    The list entries are hash-spread over ``partitions`` tasks before the days
    are expanded, so each entry travels once, and neither a long campaign nor a
    long list lands in one task.
    Columns named in ``keep`` are carried along.
    """
    keep = keep or []
    src = campaigns.select("compaign_id", "start_date", "end_date", "mailing_list", *keep)
    entries = src.select("compaign_id", "start_date", "end_date",
                         F.posexplode("mailing_list").alias("list_pos", "contact_id"), *keep)
    if partitions:
        entries = entries.repartition(partitions, "compaign_id", "list_pos")
    return expand_date_range(entries, "start_date", "end_date").select(
        "compaign_id", "day", "list_pos", "contact_id", *keep)


def contact_counts(prospects: DataFrame) -> DataFrame:
    """Contacts each distinct prospect gets: ``round(10 ln employees)``."""
    distinct = prospects.select("prospect_id", "employees").dropDuplicates(["prospect_id"])
    return distinct.select("prospect_id", contact_count("employees").alias("n_contacts"))


def contact_slot_ids(prospects: DataFrame) -> DataFrame:
    """Each contact slot with its id: the digits of the prospect id, then of the ordinal."""
    return prospect_slots(prospects).withColumn("contact_id", child_id("prospect_id", "ordinal"))
