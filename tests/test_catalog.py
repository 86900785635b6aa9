import pytest

from inboxlens import schemas
from inboxlens.operators.sql import load
from inboxlens.plans import jobs

from .oracle import assert_same, duck, same_rows


def _events(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/email_events.parquet")


@pytest.mark.parametrize("name", ["persist_table", "describe_table", "conform_schema"])
def test_jobs_match_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, duck(sf001), load(name))


def test_publish_dataset_rerun(spark, odd):
    listing = jobs.publish_dataset(spark, odd).collect()
    again = jobs.publish_dataset(spark, odd).collect()
    assert sorted(map(tuple, listing)) == sorted(map(tuple, again))
    tables = {r.table_name for r in listing}
    assert tables == set(schemas.TABLES) | {"metrics_daily_rolling"}
    assert all(r.comment for r in listing)
    ns = jobs.job_namespace(spark, "publish", odd)
    for name in schemas.TABLES:
        src = spark.read.parquet(f"{odd}/{'email_events' if name == 'events' else name}.parquet")
        assert same_rows(spark.table(f"{ns}.{name}"), src)
    from inboxlens.sources.files import read_table
    assert read_table(spark, ns, "events").count() == spark.read.parquet(f"{odd}/email_events.parquet").count()
    events_cols = [(r.position, r.col_name) for r in listing if r.table_name == "events"]
    assert sorted(events_cols) == list(enumerate([f.name for f in schemas.EVENTS.fields], start=1))


def test_comment_table_reads_back(spark, sf0001):
    got = {r.table_name: r.comment for r in jobs.comment_table(spark, sf0001).collect()}
    assert got == schemas.TABLE_COMMENTS
