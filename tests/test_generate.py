import math

import pytest

from inboxlens.functions import vocab
from inboxlens.operators import metrics

from .oracle import same_rows


def within_five_se(count, n, p):
    return abs(count / n - p) <= 5 * math.sqrt(p * (1 - p) / n)


def test_complaint_and_cta_weights_listed():
    assert [v for v, _ in vocab.COMPLAINT_TYPES] == ["CAN-SPAM Act", "GDPR", "Other"]
    assert sum(w for _, w in vocab.CTAS) == 100


def test_generate_and_publish_round_trip(spark, sf0001):
    from inboxlens.plans import jobs
    view = jobs.generate_and_publish(spark, sf0001)
    ns = jobs.job_namespace(spark, "generated", sf0001)
    expected = metrics.metrics_daily_rolling(spark.table(f"{ns}.events"))
    assert same_rows(view, expected)
    sizes = {name: spark.table(f"{ns}.{name}").count() for name in ["prospects", "compaigns", "feedbacks", "issues"]}
    src = {name: spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ["prospects", "compaigns", "feedbacks", "issues"]}
    assert sizes["prospects"] == src["prospects"].select("prospect_id").distinct().count()
    assert sizes["compaigns"] == src["compaigns"].count()
    assert sizes["feedbacks"] == src["feedbacks"].count()
    assert sizes["issues"] == src["issues"].count()


def test_schedule_moves_list_entries_not_lists(spark, sf0001):
    from inboxlens.plans import jobs
    plan = jobs.send_schedule(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Generate explode" in plan.split("Exchange")[0] and "Generate posexplode" in plan.split("Exchange")[1]
