"""Spark session settings the jobs rely on, and the shared state folder.

Timestamps in every table are UTC wall-clock values without a zone, so the
session time zone is pinned to UTC.  Adaptive execution re-plans joins and
partition counts at run time and splits skewed shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (seen metering hours, watermarked windows) lives in RocksDB,
    # so it can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "ledgerlens",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(SESSION_SETTINGS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared ``spark.checkpoint.dir``; jobs refuse to run without it
    rather than fall back to a machine-local folder."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def state_dir(spark: SparkSession, name: str) -> str:
    """A folder for durable job state (stream progress, stored results)."""
    return f"{checkpoint_root(spark)}/ledgerlens/{name}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's stored tables, under :func:`state_dir`."""
    import uuid

    return f"{state_dir(spark, name)}/run-{uuid.uuid4().hex[:12]}"
