import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from inboxlens.operators import metrics
from inboxlens.operators.sql import load
from inboxlens.plans import jobs
from inboxlens.schemas import EVENTS

from .oracle import assert_same, duck

ORACLE_JOBS = ["event_type_counts", "daily_distinct_clickers", "rank_contact_events"]


@pytest.mark.parametrize("name", ORACLE_JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, duck(data_dir), load(name))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_daily_metrics_match_a_plain_loop(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts, firsts = Counter(), {}
    for e in spark.read.parquet(f"{data_dir}/email_events.parquet").select(
            "compaign_id", "contact_id", "event_type", F.unix_micros("event_date").alias("at")).toLocalIterator():
        day = None if e.at is None else dt.date(1970, 1, 1) + dt.timedelta(days=e.at // 86_400_000_000)
        counts[day, e.compaign_id, e.event_type] += 1
        if e.event_type == "click":
            at = (-1, None) if e.at is None else (e.at, day)
            firsts[e.compaign_id, e.contact_id] = min(at, firsts.get((e.compaign_id, e.contact_id), at), key=lambda x: x[0])
    unique = Counter((day, campaign) for (campaign, _), (_, day) in firsts.items())
    types = ["delivered", "sent", "html_open", "click", "optout_click", "spam"]
    want = {(day, c): (unique[day, c], *(counts[day, c, t] for t in types)) for day, c, _ in counts}
    got = jobs.metrics_daily_by_campaign(spark, data_dir).collect()
    names = ["unique_clicks", "total_delivered", "total_sent", "total_opens", "total_clicks", "total_optouts", "total_spam"]
    assert {(r.date, r.compaign_id): tuple(r[n] for n in names) for r in got} == want and len(got) == len(want)
    assert Counter((r.date, *(r[n] for n in names)) for r in jobs.metrics_daily_rolling(spark, data_dir).collect()) == Counter(
        (day, *v) for (day, _), v in want.items())
    first, last = map(dt.date.fromisoformat, jobs.PERIOD)
    assert Counter((r.date, *(r[n] for n in names)) for r in jobs.metrics_for_period(spark, data_dir).collect()) == Counter(
        (day, *v) for (day, _), v in want.items() if day and first <= day <= last)
    totals = {r.date: r.total_clicks for r in jobs.daily_totals(spark, data_dir).collect()}
    clicks = Counter()
    for (day, _), v in want.items():
        clicks[day] += v[4]
    assert totals == clicks
    assert jobs.unique_clicks(spark, data_dir).agg(F.sum("unique_clicks")).first()[0] == len(firsts)


def _ts(s):
    return None if s is None else dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def _events(spark, rows):
    data = [(eid, cid, ctid, et, _ts(ts), {}) for eid, cid, ctid, et, ts in rows]
    return spark.createDataFrame(data, EVENTS)


# Hand-built events covering ties, per-campaign uniqueness, a later click,
# an opt-out that is not a click and an unknown event type.
HAND_EVENTS = [
    ("e01", 100, 1, "sent", "2024-01-01 00:01:00"),
    ("e02", 100, 1, "delivered", "2024-01-01 00:12:00"),
    ("e03", 100, 1, "html_open", "2024-01-01 00:20:00"),
    ("e04", 100, 1, "click", "2024-01-01 09:00:00"),
    ("e05", 100, 1, "click", "2024-01-01 09:00:00"),
    ("e06", 100, 2, "sent", "2024-01-01 00:02:00"),
    ("e07", 100, 2, "delivered", "2024-01-01 00:15:00"),
    ("e08", 100, 2, "spam", "2024-01-01 00:15:00"),
    ("e09", 101, 1, "click", "2024-01-01 10:00:00"),
    ("e10", 100, 1, "click", "2024-01-02 08:00:00"),
    ("e11", 100, 3, "optout_click", "2024-01-02 00:16:00"),
    ("e12", 100, 3, "html_open", "2024-01-02 00:30:00"),
    ("e13", 100, 4, "bounce", "2024-01-03 00:05:00"),
]


def test_hand_events_by_campaign(spark):
    got = {tuple(r) for r in metrics.metrics_daily_by_campaign(_events(spark, HAND_EVENTS)).collect()}
    d = dt.date
    assert got == {
        (d(2024, 1, 1), 100, 1, 2, 2, 1, 2, 0, 1),
        (d(2024, 1, 1), 101, 1, 0, 0, 0, 1, 0, 0),
        (d(2024, 1, 2), 100, 0, 0, 0, 1, 1, 1, 0),
        (d(2024, 1, 3), 100, 0, 0, 0, 0, 0, 0, 0),
    }
    rolling = metrics.metrics_daily_rolling(_events(spark, HAND_EVENTS))
    assert rolling.columns == ["date", "unique_clicks", "total_delivered", "total_sent", "total_opens",
                               "total_clicks", "total_optouts", "total_spam"]
    assert rolling.count() == 4


def test_null_timestamp_ranks_first(spark):
    rows = [("a", 100, 1, "click", None), ("b", 100, 1, "click", "2024-01-01 09:00:00")]
    got = {(r.date, r.unique_clicks, r.total_clicks)
           for r in metrics.metrics_daily_rolling(_events(spark, rows)).collect()}
    assert got == {(None, 1, 1), (dt.date(2024, 1, 1), 0, 1)}


def test_period_keeps_all_history_first_clicks(spark):
    rows = [("a", 100, 1, "click", "2024-12-30 09:00:00"), ("b", 100, 1, "click", "2025-01-02 09:00:00"),
            ("c", 100, 2, "click", "2025-01-02 10:00:00")]
    got = metrics.metrics_for_period(_events(spark, rows), "2025-01-01", "2025-03-31").collect()
    assert [(r.date, r.unique_clicks, r.total_clicks) for r in got] == [(dt.date(2025, 1, 2), 1, 2)]


def test_utc_day_ignores_session_zone(spark):
    rows = [("a", 100, 1, "sent", "2024-01-01 23:30:00")]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = metrics.event_type_counts(_events(spark, rows)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got[0].date == dt.date(2024, 1, 1)


def test_rank_numbers_each_group_from_one(spark, sf001):
    ranked = jobs.rank_contact_events(spark, sf001)
    bad = (ranked.groupBy("event_type", "compaign_id", "contact_id")
           .agg(F.count("*").alias("n"), F.max("contact_rn").alias("mx"), F.min("contact_rn").alias("mn"))
           .where((F.col("n") != F.col("mx")) | (F.col("mn") != 1)))
    assert bad.count() == 0


def test_approx_distinct_within_error(spark, sf001):
    exact = jobs.daily_distinct_clickers(spark, sf001)
    approx = jobs.approx_daily_distinct_clickers(spark, sf001)
    joined = exact.join(approx, ["date", "compaign_id"], "full_outer").collect()
    assert all(r.distinct_clickers is not None and r.approx_clickers is not None for r in joined)
    assert all(abs(r.approx_clickers - r.distinct_clickers) <= 0.3 * r.distinct_clickers + 2 for r in joined)
    close = sum(abs(r.approx_clickers - r.distinct_clickers) <= max(2, 0.1 * r.distinct_clickers) for r in joined)
    assert close >= 0.99 * len(joined)


def test_events_without_contact_are_ranked_across_days(spark):
    from datetime import datetime, timedelta

    from inboxlens.operators.metrics import rank_contact_events
    start = datetime(2024, 1, 1, 20)
    rows = [(f"e{k:02d}", None, kind, camp, start + timedelta(hours=7 * k) if k % 5 else None)
            for k in range(20) for kind in ("click", None) for camp in (1, None)]
    events = spark.createDataFrame(
        rows, "event_id string, contact_id long, event_type string, compaign_id long, event_date timestamp")
    found = rank_contact_events(events).collect()
    assert len(found) == len(rows)
    for kind in ("click", None):
        for camp in (1, None):
            group = [r for r in found if r.event_type == kind and r.compaign_id == camp]
            order = sorted(group, key=lambda r: (r.event_date is not None, r.event_date or start, r.event_id))
            assert [r.contact_rn for r in order] == list(range(1, 21))
