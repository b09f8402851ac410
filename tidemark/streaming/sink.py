"""Exactly-once output for micro-batches and the reads that fold it.

Each micro-batch is written to its own partition batch_id=N with dynamic
partition overwrite, so a batch replayed after a failure replaces its own
earlier attempt instead of adding rows.  Update-mode results are folded at
read time by taking, per key, the row of the greatest batch.

Batches lie in segments of SEGMENT batches.  When a segment is full, a foldable log merges it
and everything before into one row per key; readers take the newest merge and the segments after it,
so they read as much after many batches as after a few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import store

SEGMENT = 50


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("segment", F.lit(batch_id // SEGMENT).cast("long"))
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("segment", "batch_id")
        .parquet(path)
    )


def batch_log_writer(path: str, columns: str, keys: list[str]):
    """A foreachBatch function appending each batch idempotently to path, with
    one row per key kept of all full segments."""
    def write(df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % SEGMENT == 0:
            merge_batches(df.sparkSession, path, columns, keys, batch_id // SEGMENT)
        write_batch(df, path, batch_id)
    return write


def merge_batches(spark: SparkSession, path: str, columns: str, keys: list[str], segment: int) -> None:
    """Publish the newest row per key of all segments before `segment`; a merge that exists stays."""
    if _merged_segments(spark, path) >= segment:
        return
    log = read_log(spark, path, columns).where(F.col("batch_id") < segment * SEGMENT)
    values = [c for c in log.columns if c not in keys]
    store.publish(fold_latest(log, keys, values), f"{path}-merged", version=f"{segment:020d}-{store.new_version()}")


def _merged_segments(spark: SparkSession, path: str) -> int:
    """How many segments the newest merge covers."""
    version = store.current_version(spark, f"{path}-merged")
    return 0 if version is None else int(version.split("-")[0])


def read_log(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The newest merge and all later batches written to path, or no rows if there is none yet."""
    schema = f"{columns}, batch_id bigint"
    merged = store.read_published(spark, f"{path}-merged")
    later = store.read_if_there(lambda: spark.read.schema(f"{schema}, segment bigint").parquet(path))
    parts = [part for part in (
        merged, later if later is None else later.where(F.col("segment") >= _merged_segments(spark, path)).drop("segment")
    ) if part is not None]
    if not parts:
        return spark.createDataFrame([], schema)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def fold_latest(log: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per key, the columns of the row written by the greatest batch."""
    return (
        log.groupBy(*keys)
        .agg(F.max_by(F.struct(*columns), "batch_id").alias("r"))
        .select(*keys, *[F.col(f"r.{c}").alias(c) for c in columns if c not in keys])
    )
