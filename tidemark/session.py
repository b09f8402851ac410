"""Session construction and the shared folder jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the pipeline is tuned for.  Adaptive execution coalesces small
# shuffles and splits skewed join partitions at run time; with
# requireAllClusterKeysForCoPartition off, a join on (symbol, date) can reuse
# a partitioning by symbol that a window already produced.  Streams keep every
# article seen, so their state lives in RocksDB rather than executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tidemark",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the pipeline's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir.

    Jobs that cut lineage or publish tables write below it, so the folder must
    be reachable from every executor (HDFS, object store, shared mount).
    A local session that names none gets a folder inside the SQL warehouse
    directory; on a cluster that is an error, as the folder may be local.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    if not checkpoint_dir:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            configured = f"{warehouse}/_tidemark_work"
        sc.setCheckpointDir(configured)
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
