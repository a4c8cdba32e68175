"""Spark session and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ordersight", driver_memory: str = "8g") -> SparkSession:
    """A session tuned for the jobs of this package.

    Adaptive execution re-plans joins by measured size (broadcasting only
    sides that turn out small), splits skewed join partitions and coalesces
    small shuffle partitions.  On a cluster, pass the cluster's master and a
    partition count sized so one shuffle partition stays near 128-256 MB.
    ``driver_memory`` only takes effect when this call starts the JVM (in
    local mode the driver also runs the tasks).
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Tasks fill the cores already; more threads inside one only get in the way.
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` when the cluster names one.  Only a
    local session without one gets a fresh private folder; a cluster session
    without one is an error, since a machine-local folder is not shared by
    executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for "
                "checkpoints and intermediate tables")
        configured = tempfile.mkdtemp(prefix="ordersight-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut_lineage(df):
    """Write ``df`` once to the shared checkpoint folder and continue from
    the written copy: later plans start from that copy, so their size (and
    the cost of planning and describing them) no longer grows with the steps
    before, and a lost executor does not force recomputing those steps."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder, unique per call."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"
