"""Session settings the jobs rely on, and a builder for local use."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job needs.  Duplicate JSON keys must resolve to the last
# value (as JSON readers commonly do) instead of failing the whole document.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings recommended for large runs: adaptive execution re-plans joins at
# runtime (broadcast only when the measured side is small, split skewed
# partitions of hot goods or chats, coalesce small shuffle partitions).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    # per-good streaming state grows with the catalogue; keep it off-heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for k, v in REQUIRED_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(_base_dir(spark), "pricewatch", "checkpoints"))
    return spark


def build_session(master: str = "local[*]", app_name: str = "pricewatch",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build a session with the required and recommended settings.

    On a cluster, pass the cluster's master (or none via spark-submit) and a
    shuffle partition count sized for the data; AQE coalesces it at runtime.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf.update(REQUIRED_CONF)
    conf.update({
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    })
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return configure(spark)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder on the cluster's shared storage for this library's own tables.

    Jobs that cut lineage, keep streaming state or write intermediate tables
    put them here: under ``spark.checkpoint.dir`` when it is set, else under
    the session's warehouse directory.  Both are shared by all executors.
    """
    return os.path.join(_base_dir(spark), "pricewatch", *parts)


def _base_dir(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        # the session's warehouse is the cluster's shared table storage
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under :func:`work_dir` for one job run."""
    return work_dir(spark, *parts, uuid.uuid4().hex)
