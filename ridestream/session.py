"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: event time is read and written in UTC and
# adaptive execution re-plans joins and partition counts from runtime sizes.
# Shuffles start wide and are coalesced to about 128 MB per partition, skewed
# join partitions are split, and scans read at most 256 MB per task.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ridestream", master: str | None = None,
                  shuffle_partitions: int = 200, conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    ``shuffle_partitions`` is the starting width of every shuffle; adaptive
    execution merges small partitions afterwards.  On large inputs set it to
    about the largest shuffle's size divided by 128 MB (some thousands for
    tens of terabytes), so that no partition outgrows executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**DEFAULT_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC; trip timestamps are UTC instants."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster in spark.checkpoint.dir.

    Streaming checkpoints and staged tables go below it, so that a lost
    executor or a restarted job finds them again.  The setting is read from the
    session; there is no machine-local fallback.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
