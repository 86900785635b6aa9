import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from inboxlens.operators import metrics
from inboxlens.operators.sql import load
from inboxlens.plans import jobs
from inboxlens.streaming import metrics as stream_metrics

from .oracle import assert_same, duck, same_rows


def test_ingest_matches_reference_sql(spark, sf001):
    assert_same(jobs.ingest_events_stream(spark, sf001), duck(sf001), load("ingest_events_stream"))


def _arrivals(spark, data_dir, parts):
    """Split the event file into ``parts`` files, newest days first so that later files hold late rows."""
    events = spark.read.parquet(f"{data_dir}/email_events.parquet")
    bucket = F.pmod(F.dayofyear(F.coalesce("event_date", F.lit("2020-01-01").cast("timestamp"))), F.lit(parts))
    out = tempfile.mkdtemp(prefix="arrivals-")
    paths = []
    for i in range(parts):
        p = os.path.join(out, f"part-{i}")
        events.where(bucket == (parts - 1 - i)).write.parquet(p)
        paths.append(p)
    return events, paths


def _land(paths, source, upto):
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(source, f"{os.path.basename(p)}-{f}")):
                os.link(os.path.join(p, f), os.path.join(source, f"{os.path.basename(p)}-{f}"))


def test_stream_metrics_with_late_rows_and_restart(spark, odd):
    events, paths = _arrivals(spark, odd, 4)
    work = tempfile.mkdtemp(prefix="stream-metrics-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    state, ckpt = os.path.join(work, "state"), os.path.join(work, "checkpoint")
    _land(paths, source, 1)
    stream_metrics.metrics_daily_stream(spark, source, state, ckpt, max_files_per_trigger=1)
    _land(paths, source, 4)
    result = stream_metrics.metrics_daily_stream(spark, source, state, ckpt, max_files_per_trigger=1)
    assert same_rows(result, metrics.metrics_daily_by_campaign(events))


def test_replayed_batch_is_idempotent(spark, odd):
    events = spark.read.parquet(f"{odd}/email_events.parquet")
    is_early = F.coalesce(F.col("event_date") < F.lit("2025-06-01").cast("timestamp"), F.lit(False))
    early, late = events.where(is_early), events.where(~is_early)
    state = tempfile.mkdtemp(prefix="state-")
    totals = stream_metrics.keep_changes(os.path.join(state, "day_totals"))
    firsts = stream_metrics.keep_changes(os.path.join(state, "first_clicks"))
    # batch 0 sees the late half, later ones everything; batch 10 is written twice as after a failure
    for batch, rows in ((0, late), (9, late), (10, events), (10, events)):
        totals(stream_metrics.day_totals(rows), batch)
        firsts(stream_metrics.click_firsts(rows), batch)
    assert same_rows(stream_metrics.latest_metrics(spark, state), metrics.metrics_daily_by_campaign(events))
    assert early.count() + late.count() == events.count()


def test_jobs_rerun_in_one_application(spark, sf0001):
    first = jobs.ingest_events_stream(spark, sf0001).count()
    again = jobs.ingest_events_stream(spark, sf0001).count()
    assert first == again == spark.read.parquet(f"{sf0001}/email_events.parquet").count()
    a = jobs.metrics_daily_stream(spark, sf0001)
    b = jobs.metrics_daily_stream(spark, sf0001)
    assert same_rows(a, b)
