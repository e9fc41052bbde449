"""Session construction and the shared output folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def make_session(master: str = "local[*]", shuffle_partitions: int = 8,
                 app_name: str = "basketlab") -> SparkSession:
    """A session with the settings every job here assumes.

    UTC session time, ANSI arithmetic, adaptive execution with partition
    coalescing and skew-join splitting, no web UI.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("BASKETLAB_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context). When neither is set, a local session gets a fresh folder;
    on a cluster that is an error, since executors would not share it.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")
    local = tempfile.mkdtemp(prefix="basketlab-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/basketlab/{job}/{uuid.uuid4().hex}"
