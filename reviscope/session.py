"""Spark session settings and the shared working folder of a job."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "reviscope", extra: dict | None = None) -> SparkSession:
    """Session tuned for the event study.

    Adaptive execution re-plans joins at run time: it broadcasts a side only
    after measuring it, splits skewed join partitions (one issuer can hold a
    large share of all rows) and coalesces small shuffle partitions.  The master and
    the number of shuffle partitions are the cluster's own unless given.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    given = {"spark.master": master, "spark.sql.shuffle.partitions": shuffle_partitions}
    for key, value in ({k: v for k, v in given.items() if v is not None} | (extra or {})).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def workspace_dir(spark: SparkSession) -> str:
    """Shared folder for written tables, lineage cuts and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without one gets a fresh temporary folder, because every task of a local
    session sees the same disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="reviscope-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
