"""Interest periods, opt-out survival, list places, click forecast and retention on hand-made rows (made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from inboxlens import schemas
from inboxlens.operators import audience, forecast, metrics
from inboxlens.plans import retention

from .oracle import spark_rows

DAY = dt.datetime(2025, 12, 1, 8, 0)


def events(spark, rows):
    """(contact, type, days after DAY or None) as events of campaign 1, each with an id of its own."""
    return spark.createDataFrame([(f"e{k}", 1, who, kind, None if at is None else DAY + dt.timedelta(days=at), {})
                                  for k, (who, kind, at) in enumerate(rows)], schemas.EVENTS)


def test_a_pause_as_long_as_the_gap_does_not_end_a_period(spark):
    contacts = spark.createDataFrame([(1, 10), (2, 10), (3, 11)], "contact_id long, prospect_id long")
    second = 1 / 86400
    log = events(spark, [(1, "click", 0), (2, "click", 7), (1, "click", 14 + second), (3, "click", 3), (9, "click", 1), (1, "click", None)])
    found = audience.company_interest_periods(contacts, log.union(log)).orderBy("prospect_id", "first_click").collect()
    assert [(r.prospect_id, r.first_click, r.clicks, r.people, r.campaigns) for r in found] == [
        (10, DAY, 2, 2, 1), (10, DAY + dt.timedelta(days=14, seconds=1), 1, 1, 1), (11, DAY + dt.timedelta(days=3), 1, 1, 1)]


def test_survival_has_a_row_for_every_mail(spark):
    log = events(spark, [(1, "sent", 0), (1, "optout_click", 0), (1, "sent", 1), *[(2, "sent", k) for k in range(4)], (2, "optout_click", 3),
                         *[(3, "sent", k) for k in range(4)], (4, "optout_click", 0), (4, "sent", 1), (None, "sent", 0)])
    found = audience.optout_survival(log).orderBy("mail_number").collect()
    assert [(r.mail_number, r.at_risk, r.optouts, round(r.remaining_share, 9)) for r in found] == [
        (1, 3, 1, round(2 / 3, 9)), (2, 2, 0, round(2 / 3, 9)), (3, 2, 0, round(2 / 3, 9)), (4, 2, 1, round(1 / 3, 9))]


def test_nulls_take_up_a_place_on_the_list(spark):
    campaigns = spark.createDataFrame([(1, [None, 5, None, 7, 5]), (2, None), (3, [])], "compaign_id long, mailing_list array<long>")
    assert {(r.contact_id, r.position) for r in audience.list_positions(campaigns).collect()} == {(5, 1), (7, 3)}


def test_people_who_clicked_before_are_likelier_to_click(spark):
    contacts = spark.createDataFrame([(k,) for k in range(5)], "contact_id long")
    day = DAY.date()
    campaigns = spark.createDataFrame([(1, day, day + dt.timedelta(days=60), [0, 1, 2, 3]), (2, None, None, [4])],
                                      "compaign_id long, start_date date, end_date date, mailing_list array<long>")
    log = [(2, "click", k) for k in range(20)] + [(1, "click", 3)]
    chances = {r.contact_id: r.click_probability for r in forecast.forecast_clickers(contacts, campaigns, events(spark, log), "2025-12-31").collect()}
    assert chances[4] == 0 and 1 >= chances[2] > max(chances[k] for k in (0, 1, 3))
    later = events(spark, log + [(3, "click", 31), (3, "click", 45), (3, "click", None)])
    assert chances == {r.contact_id: r.click_probability for r in forecast.forecast_clickers(contacts, campaigns, later, "2025-12-31").collect()}


def test_metrics_outlive_expired_events(spark):
    log = events(spark, [(1, "click", 0), (1, "click", 40), (2, "sent", 40), (2, "click", None), (2, "click", 2), (3, "click", 41), (3, "click", 1)])
    early, late = log.where("event_id < 'e5'"), log.where("event_id >= 'e5'")
    for rows, batch in ((early, 0), (late, 1), (late, 1)):
        daily = retention.add_events(rows, "retention_test", batch)
        retention.expire_events(spark, "retention_test", "2026-01-01")
    assert spark_rows(daily) == spark_rows(metrics.metrics_daily_by_campaign(log))
    left = spark.table("retention_test.events")
    assert {r.event_id for r in left.collect()} == {"e1", "e2", "e3", "e5"}
    assert left.where(F.col("event_date") < "2026-01-01").isEmpty()
