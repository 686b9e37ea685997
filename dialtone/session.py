"""Session helpers: time zone, shuffle sizing and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def as_of_timestamp(text: str) -> datetime:
    """Parse an `as_of` given as 'YYYY-MM-DD HH:MM:SS' in UTC."""
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


def configure(spark: SparkSession) -> SparkSession:
    """Settings every job relies on: UTC session time and adaptive execution.

    Adaptive execution coalesces small shuffle partitions, turns joins whose
    measured side is small into broadcast joins and splits skewed join
    partitions, which matters because one toll-free number can hold a large
    share of all listing rows.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # JSON documents in which an object repeats a key are read, and its last value counts.
    conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Arrow batches handed to the page parser: fetched pages run up to a few
    # hundred KB, so smaller batches bound a Python worker's memory.
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    return spark


def local_session(app: str = "dialtone", cores: str = "*") -> SparkSession:
    """A local session for tests and single-machine runs."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # checkpoints of intermediate tables are removed once nothing refers to them
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # tables of a local session live in a folder of their own, not under the working directory
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="dialtone-warehouse-"))
        .getOrCreate()
    )
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    A cluster names a folder that every executor can reach; only when the
    setting is absent (a local run) is a private temporary folder chosen.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        current = tempfile.mkdtemp(prefix="dialtone-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint root for one run's intermediate table."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def materialized(df: DataFrame) -> DataFrame:
    """`df` written once to the shared checkpoint folder and read back.

    For results that later steps read more than once, such as observations
    or links extracted from HTML, so that pages are parsed once.  A reliable
    checkpoint also survives the loss of executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
