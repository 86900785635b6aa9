import datetime as dt

import pytest
from pyspark.sql import functions as F

from inboxlens.operators import checks, expand
from inboxlens.plans import jobs
from inboxlens.schemas import CAMPAIGNS, EVENTS

from .oracle import duck

ORACLE_JOBS = ["check_event_windows", "check_send_prefixes", "check_funnel_inequalities", "check_click_metadata",
               "check_unique_keys", "check_mailing_lists", "contact_id_collisions", "contact_count_per_prospect",
               "fan_out_contacts", "contact_ids", "recipients", "pack_mailing_lists", "expand_campaign_days",
               "send_schedule"]


def test_foreign_keys_brute_force(spark, odd):
    got = {r.reference: (r.checked, r.unresolved, r.null_ids) for r in jobs.check_foreign_keys(spark, odd).collect()}
    con = duck(odd)

    def ref(child_sql, parent_sql):
        return con.execute(f"""
            WITH c AS ({child_sql}), p AS ({parent_sql})
            SELECT count(id), count_if(id IS NOT NULL AND id NOT IN (SELECT k FROM p WHERE k IS NOT NULL)),
                   count_if(id IS NULL) FROM c""").fetchone()
    want = {
        "contacts.prospect_id": ref("SELECT prospect_id AS id FROM contacts", "SELECT prospect_id AS k FROM prospects"),
        "compaigns.mailing_list": ref("SELECT unnest(mailing_list) AS id FROM compaigns",
                                      "SELECT contact_id AS k FROM contacts"),
        "email_events.compaign_id": ref("SELECT compaign_id AS id FROM email_events",
                                        "SELECT compaign_id AS k FROM compaigns"),
        "email_events.contact_id": ref("SELECT contact_id AS id FROM email_events",
                                       "SELECT contact_id AS k FROM contacts"),
        "feedbacks.compaign_id": ref("SELECT compaign_id AS id FROM feedbacks",
                                     "SELECT compaign_id AS k FROM compaigns"),
        "feedbacks.contact_id": ref("SELECT contact_id AS id FROM feedbacks", "SELECT contact_id AS k FROM contacts"),
        "issues.compaign_id": ref("SELECT compaign_id AS id FROM issues", "SELECT compaign_id AS k FROM compaigns"),
        "issues.contact_id": ref("SELECT contact_id AS id FROM issues", "SELECT contact_id AS k FROM contacts"),
    }
    assert got == {k: tuple(v) for k, v in want.items()}


def test_collision_example(spark):
    prospects = spark.createDataFrame([(3234, 100000), (32341, 100)], "prospect_id long, employees long")
    got = {(r.contact_id, r.slots, tuple(r.prospect_ids)) for r in checks.contact_id_collisions(prospects).collect()}
    assert (323410, 2, (3234, 32341)) in got


def test_boundaries(spark):
    prospects = spark.createDataFrame([(1, 100), (2, 1000), (3, 100000), (4, 1), (5, None), (5, None)],
                                      "prospect_id long, employees long")
    counts = {r.prospect_id: r.n_contacts for r in expand.contact_counts(prospects).collect()}
    assert counts == {1: 46, 2: 69, 3: 115, 4: 0, 5: None}
    slots = expand.prospect_slots(prospects).groupBy("prospect_id").count().collect()
    assert {r.prospect_id: r["count"] for r in slots} == {1: 46, 2: 69, 3: 115}
    ids = {(r.prospect_id, r.ordinal): r.contact_id for r in expand.contact_slot_ids(prospects).collect()}
    assert ids[(3, 10)] == 310 and ids[(1, 0)] == 10
    d = dt.date
    camps = spark.createDataFrame([
        (1, "n", "d", "s", "Template 1", 1.0, d(2024, 2, 28), d(2024, 3, 1), [1, 2]),
        (2, "n", "d", "s", "Template 1", 1.0, d(2024, 2, 28), d(2024, 2, 28), [1]),
        (3, "n", "d", "s", "Template 1", 1.0, d(2024, 3, 1), d(2024, 2, 28), [1]),
        (4, "n", "d", "s", "Template 1", 1.0, d(2024, 3, 1), None, []),
    ], CAMPAIGNS)
    days = {r.compaign_id: r["count"] for r in expand.campaign_days(camps).groupBy("compaign_id").count().collect()}
    assert days == {1: 3, 2: 1}
    assert expand.send_schedule(camps, 4).count() == 7


def test_pack_round_trip(spark, odd):
    camps = spark.read.parquet(f"{odd}/compaigns.parquet")
    packed = expand.pack_mailing_lists(expand.recipients(camps))
    joined = camps.where(F.size("mailing_list") > 0).join(packed.withColumnRenamed("mailing_list", "p"), "compaign_id")
    assert joined.where(F.col("mailing_list") != F.col("p")).count() == 0
    assert joined.count() == camps.where(F.size("mailing_list") > 0).count()


def test_distribution_report_shape(spark, sf001):
    rows = jobs.check_distributions(spark, sf001).collect()
    checks_seen = {r.check for r in rows}
    assert {"contacts.source", "contacts.device", "email_events.outcome"} <= checks_seen
    assert all(0.0 <= r.observed <= 1.0 for r in rows)


def test_event_windows_match_long_lists_without_a_join(spark):
    d, t = dt.date, dt.datetime
    campaigns = spark.createDataFrame([
        (1, "n", "d", "s", "Template 1", 1.0, d(2024, 3, 1), d(2024, 3, 2), [7, 8, 8, None]),
        (2, "n", "d", "s", "Template 1", 1.0, d(2024, 3, 1), None, None),
        (3, "n", "d", "s", "Template 1", 1.0, d(2024, 3, 1), d(2024, 3, 2), [7]),
    ], CAMPAIGNS)
    events = spark.createDataFrame([
        ("a", 1, 7, "sent", t(2024, 3, 1, 9), {}), ("b", 1, 8, "sent", t(2024, 3, 3, 9), {}),
        ("c", 1, 9, "sent", None, {}), ("d", 1, None, "sent", t(2024, 3, 2, 9), {}),
        ("e", 2, 7, "sent", t(2024, 5, 1, 9), {}), ("f", 2, 7, "sent", t(2024, 2, 1, 9), {}),
        ("g", 4, 7, "sent", t(2024, 3, 1, 9), {}), ("h", None, 7, "sent", t(2024, 3, 1, 9), {}),
    ], EVENTS)
    report = checks.check_event_windows(events, campaigns)
    assert {tuple(r) for r in report.collect()} == {(1, 4, 1, 1, 1, 1), (2, 2, 1, 0, 2, 0)}
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "contact_id" in line]
