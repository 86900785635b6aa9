"""Upkeep of published tables: cleaned events with a quarantine, erasure of people from all tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inboxlens import schemas
from inboxlens.operators import cleaning
from inboxlens.plans import catalog

CLEAN, QUARANTINE = "clean_events", "quarantined_events"
PROBLEM = T.StructField("problem", T.StringType(), True, {"comment": "Why the event cannot be used; null if it can"})


def publish_clean_events(spark: SparkSession, namespace: str, events: DataFrame, contacts: DataFrame,
                         campaigns: DataFrame) -> DataFrame:
    """Publish the usable events and, in a quarantine table, the others; return both together.

    Both tables are cut from one published result and replaced as a whole, so a
    rerun over the same input leaves the same rows.
    """
    schema = T.StructType([*schemas.EVENTS.fields, PROBLEM])
    catalog.create_namespace(spark, namespace)
    judged = catalog.persist_table(
        catalog.conform_schema(cleaning.clean_events(events, contacts, campaigns), schema), f"{namespace}.judged_events",
        "Every event once, with the problem of those that cannot be used")
    catalog.persist_table(catalog.conform_schema(judged.where("problem is null"), schemas.EVENTS), f"{namespace}.{CLEAN}",
                          "Usable events, one row each")
    catalog.persist_table(judged.where("problem is not null"), f"{namespace}.{QUARANTINE}", "Events that cannot be used, with the reason")
    spark.sql(f"DROP TABLE {catalog.quote_name(f'{namespace}.judged_events')}")
    clean = spark.table(f"{namespace}.{CLEAN}").withColumn("problem", F.lit(None).cast("string"))
    return clean.unionByName(spark.table(f"{namespace}.{QUARANTINE}"))


def erase_contacts(spark: SparkSession, namespace: str, tables: dict[str, DataFrame], complaint: str = "GDPR") -> DataFrame:
    """Publish versions of the given tables without the people who made such a complaint, and report the change.

    ``tables`` holds ``compaigns``, ``issues`` and any others with a
    ``contact_id``.  Every row that names such a person goes, and campaigns lose
    them from their mailing lists.  The written tables are read back; finding
    one of the people there raises an error.  One row per table: table_name,
    rows_before, rows_after and removed (rows, or places on mailing lists).
    """
    catalog.create_namespace(spark, namespace)
    people = catalog.persist_table(cleaning.people_to_erase(tables["issues"], complaint), f"{namespace}.erased_people",
                                   "Contacts to erase; dropped when all tables are written")
    report = []
    for name, table in tables.items():
        lists, key = name == "compaigns", "events" if name == "email_events" else name
        kept = (cleaning.lists_without_people if lists else cleaning.without_people)(table, people)
        written = catalog.persist_table(catalog.conform_schema(kept, schemas.TABLES[key]), f"{namespace}.{key}", schemas.TABLE_COMMENTS[key])
        left = cleaning.listed_people(written, people) if lists else written.join(people, "contact_id", "left_semi")
        if not left.isEmpty():
            raise RuntimeError(f"{namespace}.{key} still names people who were to be erased")
        size = F.coalesce(F.sum(F.greatest(F.size("mailing_list"), F.lit(0))), F.lit(0)) if lists else F.count(F.lit(1))
        (before, held), (after, holds) = (tuple(t.agg(F.count(F.lit(1)), size).first()) for t in (table, written))
        report.append((name, before, after, held - holds))
    spark.sql(f"DROP TABLE {catalog.quote_name(f'{namespace}.erased_people')}")
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_after long, removed long")
