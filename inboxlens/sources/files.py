"""Readers for the campaign tables stored as Parquet files or catalog tables.

Files are read with the declared schema, so Spark never samples them to infer
types, and column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from inboxlens import schemas

# File stem of each stored table inside a data folder.
FILE_NAMES = {
    "prospects": "prospects",
    "contacts": "contacts",
    "compaigns": "compaigns",
    "events": "email_events",
    "email_events": "email_events",
    "feedbacks": "feedbacks",
    "issues": "issues",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{FILE_NAMES.get(name, name)}.parquet")


def read_parquet_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one campaign table from ``data_dir`` with its declared schema."""
    key = "events" if name == "email_events" else name
    schema = schemas.TABLES[key]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Scan a catalog table under a configurable namespace."""
    return spark.table(f"{namespace}.{name}")


class Tables:
    """Lazy accessors for the six tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in ("prospects", "contacts", "compaigns", "events", "email_events", "feedbacks", "issues"):
            return read_parquet_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
