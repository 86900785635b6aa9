"""Runnable jobs: each reads the tables of one data folder and returns a DataFrame.

A data folder holds one Parquet file per table: ``prospects``, ``contacts``,
``compaigns``, ``email_events``, ``feedbacks`` and ``issues``.  Every job takes
``(spark, data_dir)`` and returns a lazy DataFrame; nothing is collected to
the driver.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.operators import audience, checks, drawn, expand, exposure, forecast, funnel, metrics, reports, sampling, text
from inboxlens import schemas
from inboxlens.plans import catalog, upkeep
from inboxlens.session import app_folder, checkpoint_root, run_key
from inboxlens.sources import generate
from inboxlens.streaming import ingest
from inboxlens.streaming import metrics as stream_metrics
from inboxlens.sources.files import read_parquet_table, table_path

SEED = 42
AS_OF = "2026-06-30"
FORECAST_FROM = "2025-12-31"
PERIOD = ("2025-01-01", "2025-03-31")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "email_events")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, name)


# --- daily metrics -------------------------------------------------------

def metrics_daily_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metrics_daily_rolling(_events(spark, data_dir))


def metrics_daily_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metrics_daily_by_campaign(_events(spark, data_dir))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.event_type_counts(_events(spark, data_dir))


def unique_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.unique_clicks(_events(spark, data_dir))


def rank_contact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.rank_contact_events(_events(spark, data_dir))


def metrics_for_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metrics_for_period(_events(spark, data_dir), *PERIOD)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_totals(_events(spark, data_dir))


def daily_distinct_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_distinct_clickers(_events(spark, data_dir))


def approx_daily_distinct_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_daily_distinct_clickers(_events(spark, data_dir))


def metrics_trailing_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metrics_trailing_week(_events(spark, data_dir))


# --- reports -------------------------------------------------------------

def campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.campaign_totals(_events(spark, data_dir))


def campaign_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.campaign_rates(_events(spark, data_dir))


def cost_per_unique_click(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cost_per_unique_click(_table(spark, data_dir, "compaigns"), _events(spark, data_dir))


def funnel_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.funnel_by_industry(_events(spark, data_dir), _table(spark, data_dir, "contacts"),
                                      _table(spark, data_dir, "prospects"))


def funnel_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.funnel_by_department(_events(spark, data_dir), _table(spark, data_dir, "contacts"))


def funnel_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.funnel_by_device(_events(spark, data_dir), _table(spark, data_dir, "contacts"))


def funnel_by_template(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.funnel_by_template(_events(spark, data_dir), _table(spark, data_dir, "compaigns"))


def complaints_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.complaints_by_campaign(_table(spark, data_dir, "issues"))


def feedback_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feedback_by_campaign(_table(spark, data_dir, "feedbacks"))


def top_click_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_click_targets(_events(spark, data_dir))


def cta_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cta_clicks(_events(spark, data_dir))


def first_click_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.first_click_delay(_events(spark, data_dir))


def prospect_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.prospect_engagement(_table(spark, data_dir, "prospects"), _table(spark, data_dir, "contacts"),
                                       _events(spark, data_dir))


def optout_flag_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.optout_flag_mismatch(_table(spark, data_dir, "contacts"), _events(spark, data_dir))


def sends_after_optout(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sends_after_optout(_events(spark, data_dir))


def active_campaigns_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.active_campaigns_per_day(_table(spark, data_dir, "compaigns"))


def send_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.send_outcomes(_events(spark, data_dir))


def contact_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.contact_journey(_events(spark, data_dir))


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.campaign_summary(_table(spark, data_dir, "compaigns"), _events(spark, data_dir),
                                    _table(spark, data_dir, "issues"), _table(spark, data_dir, "feedbacks"))


def feedback_sentiment_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feedback_sentiment_by_campaign(_table(spark, data_dir, "feedbacks"))


def contact_mail_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.contact_mail_pressure(_events(spark, data_dir))


def campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.campaign_overlap(_table(spark, data_dir, "compaigns"))


def complaint_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.complaint_evidence(_table(spark, data_dir, "issues"), _table(spark, data_dir, "compaigns"),
                                       _events(spark, data_dir))


def suppression_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.suppression_list(*_people(spark, data_dir))


def next_mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.next_mailing_list(*_people(spark, data_dir))


def list_position_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.list_position_engagement(_table(spark, data_dir, "compaigns"), _events(spark, data_dir))


def company_interest_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.company_interest_periods(_table(spark, data_dir, "contacts"), _events(spark, data_dir))


def optout_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.optout_survival(_events(spark, data_dir))


def forecast_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_clickers(_table(spark, data_dir, "contacts"), _table(spark, data_dir, "compaigns"),
                                      _events(spark, data_dir), FORECAST_FROM)


def _people(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [_table(spark, data_dir, name) for name in ("contacts", "email_events", "issues")]


# --- data-quality checks -------------------------------------------------

def check_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_event_windows(_events(spark, data_dir), _table(spark, data_dir, "compaigns"))


def check_send_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_send_prefixes(_events(spark, data_dir), _table(spark, data_dir, "compaigns"))


def check_funnel_inequalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_funnel_inequalities(_events(spark, data_dir))


def check_click_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_click_metadata(_events(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_unique_keys(_table(spark, data_dir, "prospects"), _table(spark, data_dir, "contacts"),
                                    _table(spark, data_dir, "compaigns"), _events(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_foreign_keys(
        _table(spark, data_dir, "prospects"), _table(spark, data_dir, "contacts"),
        _table(spark, data_dir, "compaigns"), _events(spark, data_dir),
        _table(spark, data_dir, "feedbacks"), _table(spark, data_dir, "issues"))


def check_mailing_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_mailing_lists(_table(spark, data_dir, "compaigns"), _table(spark, data_dir, "contacts"))


def contact_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.contact_id_collisions(_table(spark, data_dir, "prospects"))


def check_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_distributions(_table(spark, data_dir, "contacts"), _table(spark, data_dir, "compaigns"),
                                      _events(spark, data_dir), _table(spark, data_dir, "issues"))


# --- row expansion ---------------------------------------------------------

def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def contact_count_per_prospect(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand.contact_counts(_table(spark, data_dir, "prospects"))


def fan_out_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand.prospect_slots(_table(spark, data_dir, "prospects"))


def contact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand.contact_slot_ids(_table(spark, data_dir, "prospects"))


def recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand.recipients(_table(spark, data_dir, "compaigns"))


def pack_mailing_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand.pack_mailing_lists(expand.recipients(_table(spark, data_dir, "compaigns")))


def expand_campaign_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand.campaign_days(_table(spark, data_dir, "compaigns"))


def send_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand.send_schedule(_table(spark, data_dir, "compaigns"), _partitions(spark))


# --- seeded draws ----------------------------------------------------------

def weighted_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    return drawn.draw_sources(_table(spark, data_dir, "contacts"), SEED)


def uniform_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    return drawn.draw_templates(_table(spark, data_dir, "compaigns"), SEED)


def draw_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return drawn.draw_revenue(_table(spark, data_dir, "prospects"), SEED)


def random_date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return drawn.draw_date_spans(_table(spark, data_dir, "compaigns"), AS_OF, SEED)


def row_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    return drawn.fresh_event_ids(_events(spark, data_dir), SEED)


# --- sampling --------------------------------------------------------------

def sample_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    campaigns = _table(spark, data_dir, "compaigns")
    groups = campaigns.select("compaign_id", F.coalesce(F.size("mailing_list"), F.lit(0)).alias("k"))
    return sampling.sample_per_group(groups, _table(spark, data_dir, "contacts"), "compaign_id", "k",
                                     "contact_id", SEED, partitions=_partitions(spark))


def assign_random_key(spark: SparkSession, data_dir: str) -> DataFrame:
    issues = sampling.copy_number(_table(spark, data_dir, "issues"))
    keyed = issues.withColumn("_row", sampling.row_key(issues, ["compaign_id", "complaint_type", "contact_id"]))
    drawn_rows = sampling.assign_random_key(keyed, _table(spark, data_dir, "contacts"), "contact_id", SEED,
                                            "issue_contact", ["_row", "copy_no"])
    return drawn_rows.select("compaign_id", "complaint_type", "contact_id")


# --- funnel ------------------------------------------------------------------

def funnel_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    schedule = expand.send_schedule(_table(spark, data_dir, "compaigns"), _partitions(spark))
    return funnel.funnel_outcome(schedule, SEED)


def emit_funnel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    campaigns = funnel.with_click_assets(_table(spark, data_dir, "compaigns"), SEED)
    schedule = expand.send_schedule(campaigns, _partitions(spark), keep=["n_targets", "cta"])
    return funnel.emit_funnel_events(funnel.funnel_outcome(schedule, SEED), SEED)


def truncate_after_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.truncate_after_first(_events(spark, data_dir))


# --- generators ----------------------------------------------------------------

def gen_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return generate.gen_contacts(_table(spark, data_dir, "prospects"), SEED)


def gen_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return generate.gen_campaigns(_table(spark, data_dir, "contacts"), AS_OF, 100, SEED,
                                  partitions=_partitions(spark))


def gen_click_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.gen_click_assets(_table(spark, data_dir, "compaigns"), SEED)


def gen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.gen_events(_table(spark, data_dir, "compaigns"), SEED, _partitions(spark))


def gen_feedbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    return generate.gen_feedbacks(_table(spark, data_dir, "contacts"), 15, SEED)


def gen_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return generate.gen_issues(_table(spark, data_dir, "contacts"), 24, SEED)


def generate_subject_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    campaigns = _table(spark, data_dir, "compaigns").select("compaign_id")
    generated = text.generate_and_store(campaigns, text.SUBJECT_PROMPT, "subject_line", ["compaign_id"],
                                        text.OfflineBackend(SEED), single_line=True)
    return generated.select("compaign_id", "subject_line")


def generate_feedback_text(spark: SparkSession, data_dir: str) -> DataFrame:
    feedbacks = sampling.copy_number(_table(spark, data_dir, "feedbacks"))
    generated = text.generate_and_store(feedbacks, text.FEEDBACK_PROMPT, "feedbacks",
                                        ["compaign_id", "contact_id", "copy_no"], text.OfflineBackend(SEED))
    return generated.select("compaign_id", "feedbacks", "contact_id")


def _dataset_sizes(spark: SparkSession, data_dir: str) -> generate.DatasetSizes:
    """Sizes matching the tables of ``data_dir``: as many companies, campaigns, replies and complaints."""
    return generate.DatasetSizes(
        prospects=_table(spark, data_dir, "prospects").select("prospect_id").distinct().count(),
        campaigns=_table(spark, data_dir, "compaigns").count(),
        feedbacks=_table(spark, data_dir, "feedbacks").count(),
        issues=_table(spark, data_dir, "issues").count())


def generate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and store a dataset sized like ``data_dir``'s tables; return the rows of each stored table."""
    tables = generate.generate_dataset(spark, SEED, AS_OF, _dataset_sizes(spark, data_dir),
                                       partitions=_partitions(spark))
    folder = os.path.join(checkpoint_root(spark), "inboxlens", f"dataset-{uuid.uuid4().hex}")
    parts = []
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, name))
        parts.append(spark.read.schema(df.schema).parquet(os.path.join(folder, name))
                     .select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")))
    return reduce(DataFrame.unionByName, parts)


# --- catalog -------------------------------------------------------------------

def job_namespace(spark: SparkSession, purpose: str, data_dir: str) -> str:
    """A catalog namespace private to this application, job and data folder."""
    return f"inboxlens_{purpose}_{run_key(spark, data_dir)}"


def _raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "email_events"))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.conform_schema(_raw_events(spark, data_dir), schemas.EVENTS)


def _publish_events(spark: SparkSession, data_dir: str, purpose: str) -> str:
    ns = job_namespace(spark, purpose, data_dir)
    catalog.create_namespace(spark, ns)
    catalog.persist_table(catalog.conform_schema(_raw_events(spark, data_dir), schemas.EVENTS),
                          f"{ns}.events", schemas.TABLE_COMMENTS["events"])
    return ns


def persist_table(spark: SparkSession, data_dir: str) -> DataFrame:
    ns = _publish_events(spark, data_dir, "persist")
    return spark.table(f"{ns}.events")


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    ns = _publish_events(spark, data_dir, "describe")
    return catalog.describe_table(spark, f"{ns}.events")


def create_metrics_view(spark: SparkSession, data_dir: str) -> DataFrame:
    ns = _publish_events(spark, data_dir, "view")
    return catalog.create_metrics_view(spark, ns)


def _source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(table_path(data_dir, name)) for name in schemas.TABLES}


def comment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    ns = job_namespace(spark, "comment", data_dir)
    catalog.create_namespace(spark, ns)
    rows = []
    for name, df in _source_tables(spark, data_dir).items():
        table = f"{ns}.{name}"
        catalog.persist_table(catalog.conform_schema(df, schemas.TABLES[name]), table, schemas.TABLE_COMMENTS[name])
        rows.append(spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:t)", args={"t": table})
                    .where(F.col("col_name") == "Comment")
                    .select(F.lit(name).alias("table_name"), F.col("data_type").alias("comment")))
    return reduce(DataFrame.unionByName, rows)


def publish_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    ns = job_namespace(spark, "publish", data_dir)
    return catalog.publish_dataset(spark, ns, _source_tables(spark, data_dir))


def generate_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a dataset sized like ``data_dir``'s tables, publish it, and read the metrics view."""
    ns = job_namespace(spark, "generated", data_dir)
    tables = generate.generate_dataset(spark, SEED, AS_OF, _dataset_sizes(spark, data_dir),
                                       partitions=_partitions(spark))
    catalog.publish_dataset(spark, ns, tables)
    return spark.table(f"{ns}.{schemas.METRICS_VIEW}")


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return upkeep.publish_clean_events(spark, job_namespace(spark, "clean", data_dir), _events(spark, data_dir),
                                       _table(spark, data_dir, "contacts"), _table(spark, data_dir, "compaigns"))


def erase_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["contacts", "compaigns", "email_events", "feedbacks", "issues"]
    return upkeep.erase_contacts(spark, job_namespace(spark, "erased", data_dir),
                                 {name: _table(spark, data_dir, name) for name in names})


# --- streaming -------------------------------------------------------------------

def event_files(data_dir: str) -> str:
    """The event files of a data folder as a stream source: the table file and any later arrivals."""
    return os.path.join(data_dir, "email_events*.parquet")


def ingest_events_stream(spark: SparkSession, data_dir: str, namespace: str | None = None,
                         progress: str | None = None) -> DataFrame:
    """Append new event files to the ``events`` table of a namespace.

    Without names, both belong to this application.  To go on in a later
    application, pass the same ``namespace`` and ``progress`` folder again.
    """
    namespace = namespace or job_namespace(spark, "ingest", data_dir)
    catalog.create_namespace(spark, namespace)
    return ingest.ingest_events_stream(spark, event_files(data_dir), f"{namespace}.events",
                                       progress or app_folder(spark, "ingest-checkpoint", data_dir))


def metrics_daily_stream(spark: SparkSession, data_dir: str, progress: str | None = None) -> DataFrame:
    """Daily metrics with all new event files counted; pass the same ``progress`` folder to go on in a later application."""
    progress = progress or app_folder(spark, "metrics", data_dir)
    return stream_metrics.metrics_daily_stream(spark, event_files(data_dir), os.path.join(progress, "state"),
                                               os.path.join(progress, "checkpoint"))
