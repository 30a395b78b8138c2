"""Session construction and the shared locations jobs write to.

Every location is derived from the session: tables written by jobs live under the
warehouse directory (``spark.sql.warehouse.dir``) and lineage-cutting checkpoints
and streaming checkpoints live under the checkpoint directory
(``spark.checkpoint.dir``).  On a cluster both name shared storage; a session
that has no checkpoint directory gets one below the warehouse directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

APP_FOLDER = "forecourt"


def build_session(
    master: str | None = None,
    app_name: str = "forecourt",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time zone, adaptive execution with partition coalescing and skew
    join handling, and ANSI mode left on so that bad casts fail loudly where a job
    asks for strictness.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse directory, without a trailing slash."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory named by the session.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    SparkContext).  Only when neither is set does it choose one, below the
    warehouse directory, and register it on the SparkContext.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        configured = f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def table_path(spark: SparkSession, *parts: str) -> str:
    """Location of a table written by a job: ``<warehouse>/forecourt/<parts...>``."""
    return "/".join([warehouse_root(spark), APP_FOLDER, *parts])


def new_run_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh folder below the checkpoint directory for one run's state."""
    return "/".join([checkpoint_root(spark), APP_FOLDER, *parts, uuid.uuid4().hex])


def new_table_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh table location below the warehouse for one run of a job."""
    return table_path(spark, *parts, uuid.uuid4().hex)
