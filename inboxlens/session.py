"""Session helpers."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def local_session(app_name: str = "inboxlens", cores: int | str = "*", shuffle_partitions: int = 8,
                  warehouse_dir: str | None = None) -> SparkSession:
    """A local session configured like the tests and examples use it.

    On a cluster, build the session with the cluster's own settings instead;
    the library only relies on standard configuration.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    value = (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
             or spark.sparkContext.getConf().get("spark.checkpoint.dir", None))
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
    return value


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; only when none is configured, use ``fallback``.

    Meant for local runs and tests; on a cluster ``spark.checkpoint.dir`` names a shared folder.
    """
    current = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir()


def run_key(spark: SparkSession, source: str = "") -> str:
    """A name part unique to this application and, when given, to a source path."""
    import hashlib
    import re
    app = re.sub(r"[^A-Za-z0-9]", "_", spark.sparkContext.applicationId).lower()
    if not source:
        return app
    return f"{app}_{hashlib.md5(os.path.abspath(source).encode()).hexdigest()[:8]}"


def app_folder(spark: SparkSession, purpose: str, source: str = "") -> str:
    """A folder under the checkpoint root owned by this application, purpose and source.

    Calling a job twice in one application on the same source finds the same
    folder, so streaming jobs resume from their checkpoint instead of starting over.
    """
    return os.path.join(checkpoint_root(spark), "inboxlens", f"{purpose}-{run_key(spark, source)}")
