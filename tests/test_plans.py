"""Plan-shape checks for the large-data design of the main queries."""

from inboxlens.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_metrics_do_not_rank_every_event(spark, sf001):
    plan = _plan(jobs.metrics_daily_by_campaign(spark, sf001))
    assert "Window" not in plan
    assert "EqualTo(event_type,click)" in plan
    assert "partial_count" in plan and "partial_min" in plan


def test_period_restriction_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.metrics_for_period(spark, sf001))
    assert "GreaterThanOrEqual(event_date" in plan and "LessThan(event_date" in plan


def test_top_targets_limit_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.top_click_targets(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.funnel_by_industry(spark, sf001))
    assert "ReadSchema: struct<contact_id:bigint,event_type:string>" in plan


def test_key_profile_shuffles_digests_only(spark, sf001):
    plan = _plan(jobs.check_unique_keys(spark, sf001))
    assert "Join" not in plan
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "metadata" in line]
