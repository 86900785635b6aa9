"""Row-level repair of the campaign tables: usable events, removal of people."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.columns import empty_map
from inboxlens.operators.metrics import TYPE_TOTALS

EDGES = r"^[ \t\r\n]+|[ \t\r\n]+$"


def plain_type(column: str) -> Column:
    """An event type in lower case, without the white space around it."""
    return F.lower(F.regexp_replace(column, EDGES, ""))


def clean_events(events: DataFrame, contacts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row per event id, its type in plain spelling, with ``problem`` for those that cannot be used.

    ``problem`` is the first that applies: ``type`` (not one that metrics count),
    ``missing`` (no campaign, contact or time), ``campaign`` or ``contact`` (an
    unknown one); null for a usable event.  Copies are told by their id alone.
    """
    once = events.dropDuplicates(["event_id"]).withColumns({
        "event_type": plain_type("event_type"), "metadata": F.coalesce("metadata", empty_map())})
    known = {"compaign_id": campaigns, "contact_id": contacts}
    for column, table in known.items():
        ids = table.select(F.col(column).alias(f"_known_{column}")).where(F.col(f"_known_{column}").isNotNull()).distinct()
        once = once.join(ids, F.col(column) == F.col(f"_known_{column}"), "left")
    usable_type = F.coalesce(F.col("event_type").isin([t for _, t in TYPE_TOTALS]), F.lit(False))
    missing = F.col("compaign_id").isNull() | F.col("contact_id").isNull() | F.col("event_date").isNull()
    problem = (F.when(~usable_type, "type").when(missing, "missing").when(F.col("_known_compaign_id").isNull(), "campaign")
               .when(F.col("_known_contact_id").isNull(), "contact"))
    return once.select(*events.columns, problem.alias("problem"))


def people_to_erase(issues: DataFrame, complaint: str = "GDPR") -> DataFrame:
    """Distinct contacts with a complaint of the given type."""
    return issues.where(F.col("contact_id").isNotNull() & F.array_contains("complaint_type", complaint)).select("contact_id").distinct()


def without_people(rows: DataFrame, people: DataFrame) -> DataFrame:
    """The rows of a table that name none of the people; rows without a contact stay."""
    return rows.join(people, "contact_id", "left_anti").select(rows.columns)


def listed_people(campaigns: DataFrame, people: DataFrame) -> DataFrame:
    """(compaign_id, contact_id) of the people on each mailing list, once for each place they have there."""
    return campaigns.select("compaign_id", F.explode("mailing_list").alias("contact_id")).join(people, "contact_id", "left_semi")


def lists_without_people(campaigns: DataFrame, people: DataFrame) -> DataFrame:
    """All campaigns, with the people taken off the mailing lists; the other places keep their order.

    Only the people found on a list travel to it, never the whole set.
    """
    found = (listed_people(campaigns, people).groupBy(F.col("compaign_id").alias("_of"))
             .agg(F.collect_set("contact_id").alias("_found")))
    stay = F.filter("mailing_list", lambda c: c.isNull() | ~F.array_contains("_found", c))
    return campaigns.join(found, F.col("compaign_id").eqNullSafe(F.col("_of")), "left").withColumn(
        "mailing_list", F.when(F.col("_found").isNull(), F.col("mailing_list")).otherwise(stay)).select(campaigns.columns)
