import pytest
from pyspark.sql import functions as F

from inboxlens.operators.sql import load
from inboxlens.plans import jobs

from .oracle import assert_same, duck

ORACLE_JOBS = ["campaign_totals", "campaign_rates", "cost_per_unique_click", "funnel_by_industry",
               "funnel_by_department", "funnel_by_device", "funnel_by_template", "complaints_by_campaign",
               "feedback_by_campaign", "top_click_targets", "cta_clicks", "first_click_delay",
               "prospect_engagement", "optout_flag_mismatch", "sends_after_optout",
               "active_campaigns_per_day", "send_outcomes", "campaign_summary", "contact_journey",
               "metrics_trailing_week", "contact_mail_pressure", "campaign_overlap", "complaint_evidence",
               "feedback_sentiment_by_campaign", "suppression_list", "next_mailing_list", "list_position_engagement",
               "company_interest_periods", "optout_survival"]


@pytest.mark.parametrize("name", ORACLE_JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, duck(data_dir), load(name))


def test_device_groups_merge_spellings(spark):
    from inboxlens.operators.reports import normalize_device
    df = spark.createDataFrame([("mobile ",), ("Mobile",), (" E-READER\t",), ("Fax",), (None,)], "device string")
    got = [r[0] for r in df.select(normalize_device("device")).collect()]
    assert got == ["Mobile", "Mobile", "E-reader", None, None]


def test_active_days_sum_to_campaign_days(spark, odd):
    df = jobs.active_campaigns_per_day(spark, odd)
    total = df.agg(F.sum("active_campaigns")).first()[0]
    c = spark.read.parquet(f"{odd}/compaigns.parquet").where("start_date <= end_date")
    assert total == c.agg(F.sum(F.datediff("end_date", "start_date") + 1)).first()[0]
