"""Table storage on plain Parquet: appends and atomically published versions.

Plain Parquet has no transactions, so a published table is a folder of
immutable versions.  A version becomes visible only after its data write has
committed and a one-row commit marker naming it has been written; readers
take the newest marked version.  A failed run leaves the previous version in
place, and a rerun simply publishes another complete version.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def append_rows(df: DataFrame, path: str, schema: StructType | None = None) -> None:
    """Append rows to a Parquet table, creating it if absent.  Columns are
    cast to the declared schema first so every append has the same types."""
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    df.write.mode("append").parquet(path)


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, table_dir: str, version: str | None = None) -> str:
    """Write df as a new version of the table and mark it current; of several versions the greatest name counts."""
    spark = df.sparkSession
    version = version or new_version()
    df.write.mode("errorifexists").parquet(f"{table_dir}/data/{version}")
    marker = spark.createDataFrame([(version,)], "version string")
    marker.coalesce(1).write.mode("errorifexists").json(f"{table_dir}/commits/{version}")
    return version


def read_if_there(reader: Callable[[], DataFrame]) -> DataFrame | None:
    """What the reader returns, or None if its path doesn't exist; any other error is raised."""
    try:
        return reader()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


MARKER = "relation string, version string, bucket int"


def commit_run(spark: SparkSession, warehouse: str, relations: list[str], version: str, buckets: list[int] | None = None) -> None:
    """Make one version of several relations current at once, by one file; of only some `buckets` of theirs, if given."""
    rows = [(relation, version, bucket) for relation in relations for bucket in ([None] if buckets is None else buckets)]
    marker = spark.createDataFrame(rows, MARKER)
    marker.coalesce(1).write.mode("errorifexists").json(f"{warehouse}/commits/{version}")


def current_version(spark: SparkSession, table_dir: str, relation: str | None = None) -> str | None:
    """The newest committed version of a published table, or None.  With
    `relation`, table_dir is the folder of a run's shared commits."""
    markers = read_if_there(
        lambda: spark.read.schema(MARKER)
        .option("recursiveFileLookup", "true")
        .json(f"{table_dir}/commits")
    )
    if markers is None:
        return None
    if relation is not None:
        markers = markers.where(F.col("relation") == relation).where("bucket is null")
    return markers.agg(F.max("version").alias("v")).first()["v"]


def read_published(spark: SparkSession, table_dir: str) -> DataFrame | None:
    version = current_version(spark, table_dir)
    if version is None:
        return None
    return spark.read.parquet(f"{table_dir}/data/{version}")


def current_buckets(spark: SparkSession, warehouse: str, relation: str, since: str) -> dict[int, str]:
    """The newest version of every bucket that was replaced after version `since` of the whole relation."""
    markers = spark.read.schema(MARKER).option("recursiveFileLookup", "true").json(f"{warehouse}/commits")
    markers = markers.where((F.col("relation") == relation) & F.col("bucket").isNotNull() & (F.col("version") > since))
    return {row["bucket"]: row["v"] for row in markers.groupBy("bucket").agg(F.max("version").alias("v")).collect()}
