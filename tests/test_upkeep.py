"""Cleaned events and erased people, against reference SQL and hand-made rows (made up for the tests)."""

import datetime as dt

import pytest

from inboxlens import schemas
from inboxlens.operators import cleaning
from inboxlens.operators.sql import load
from inboxlens.plans import jobs, upkeep

from .oracle import assert_same, duck, spark_rows

DAY = dt.datetime(2026, 1, 5, 8, 0)


@pytest.mark.parametrize("name", ["clean_events", "erase_contacts"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql_and_reruns(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    for _ in range(2 if folder == "odd" else 1):
        assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), load(name))


def test_events_are_repaired_or_set_aside(spark):
    rows = [("a", 1, 7, "Click", DAY, None), ("a", 1, 7, "Click", DAY, None), ("b", 1, 7, "\tsent \n", DAY, {"cta": "x"}),
            ("c", None, 7, "bounce", None, {}), ("d", None, 7, "sent", DAY, {}), ("e", 1, None, "sent", DAY, {}),
            ("f", 2, 8, "sent", DAY, {}), ("g", 1, 8, "spam", DAY, {}), ("h", 1, 7, "spam", None, {}), ("i", 1, 7, None, DAY, {})]
    events = spark.createDataFrame(rows, schemas.EVENTS)
    contacts, campaigns = spark.createDataFrame([(7,), (None,)], "contact_id long"), spark.createDataFrame([(1,), (None,)], "compaign_id long")
    both = upkeep.publish_clean_events(spark, "upkeep_test_clean", events, contacts, campaigns)
    assert {r.event_id: (r.event_type, r.problem) for r in both.collect()} == {
        "a": ("click", None), "b": ("sent", None), "c": ("bounce", "type"), "d": ("sent", "missing"), "e": ("sent", "missing"),
        "f": ("sent", "campaign"), "g": ("spam", "contact"), "h": ("spam", "missing"), "i": (None, "type")}
    clean = spark.table("upkeep_test_clean.clean_events")
    assert sorted((r.event_id, r.metadata) for r in clean.collect()) == [("a", {}), ("b", {"cta": "x"})]
    assert spark_rows(cleaning.clean_events(clean, contacts, campaigns).drop("problem")) == spark_rows(clean)
    assert {t.name for t in spark.catalog.listTables("upkeep_test_clean")} == {"clean_events", "quarantined_events"}


def test_people_go_from_rows_and_lists(spark):
    def table(name, rows):
        return spark.createDataFrame([tuple(row.get(f.name) for f in schemas.TABLES[name].fields) for row in rows], schemas.TABLES[name])

    tables = {
        "contacts": table("contacts", [{"contact_id": k} for k in (1, 2, 3)]),
        "compaigns": table("compaigns", [{"compaign_id": 1, "mailing_list": [3, 1, None, 2, 1, 3]}, {"compaign_id": 2, "mailing_list": [2]},
                                         {"compaign_id": 3, "mailing_list": None}]),
        "issues": table("issues", [{"compaign_id": 1, "contact_id": 1, "complaint_type": ["Other", "GDPR"]},
                                   {"compaign_id": 1, "contact_id": None, "complaint_type": ["GDPR"]},
                                   {"compaign_id": 1, "contact_id": 1, "complaint_type": None},
                                   {"compaign_id": 1, "contact_id": 3, "complaint_type": ["Other"]}]),
    }
    report = upkeep.erase_contacts(spark, "upkeep_test_erased", tables)
    assert {tuple(r) for r in report.collect()} == {("contacts", 3, 2, 1), ("compaigns", 3, 3, 2), ("issues", 4, 2, 2)}
    written = {name: spark.table(f"upkeep_test_erased.{name}") for name in tables}
    assert {r.compaign_id: r.mailing_list for r in written["compaigns"].collect()} == {1: [3, None, 2, 3], 2: [2], 3: None}
    assert {r.contact_id for r in written["issues"].collect()} == {None, 3}
    again = upkeep.erase_contacts(spark, "upkeep_test_again", written)
    assert {r.removed for r in again.collect()} == {0}
