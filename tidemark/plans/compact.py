"""Merging the raw tables' many loads into one row per key, while new loads keep landing.

A merge writes one new version: the kept rows, the others as an archive, and the names of the files that both came from.
One commit marker then makes all three tables' versions current at once.  Until then readers see the tables as they were; from
then on they see the kept rows and whatever files have landed since.  No file is removed or changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import article_fields, article_key
from tidemark.operators.facts import earliest_copy
from tidemark.schemas import TABLES
from tidemark.sources import store
from tidemark.sources.tables import table_path

RAW_TABLES = ["raw_prices", "raw_news", "raw_earnings"]


def _identity(name: str) -> tuple[list[str], list[Column], Column]:
    """The columns that a row needs to be merged, what tells its key, and which row of a key comes first."""
    if name == "raw_news":
        article = article_key(article_fields("raw_payload")["id"], "raw_payload")
        return ["symbol", "published_at"], [F.col("symbol"), F.to_date("published_at"), article], earliest_copy()
    columns = ["symbol", "ts" if name == "raw_prices" else "report_date"]
    return columns, [F.col(c) for c in columns], F.desc("load_ts")


def _version_path(warehouse: str, version: str, name: str) -> str:
    return f"{warehouse}/compacted/data/{version}/{name}"


def _current(spark: SparkSession, root: str, warehouse: str, name: str) -> tuple[DataFrame, DataFrame]:
    """The table's rows now, and the names of all files that they came from."""
    landed = spark.read.schema(TABLES[name]).parquet(table_path(root, name))
    files = landed.select(F.col("_metadata.file_path").alias("file")).distinct()
    version = store.current_version(spark, f"{warehouse}/compacted", name)
    if version is None:
        return landed, files
    path = _version_path(warehouse, version, name)
    merged = spark.read.schema("file string").parquet(f"{path}/files")
    fresh = landed.withColumn("_file", F.col("_metadata.file_path")).join(merged, F.col("_file") == F.col("file"), "left_anti").drop("_file")
    return spark.read.schema(TABLES[name]).parquet(f"{path}/rows/kept=true").unionByName(fresh), files.union(merged).distinct()


def read_compacted(spark: SparkSession, root: str, warehouse: str, name: str) -> DataFrame:
    """A raw table of `root` as merged in `warehouse`, with all rows that have landed since."""
    return _current(spark, root, warehouse, name)[0]


def read_archive(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """The rows that merges have taken out of a raw table, for queries that compare loads."""
    markers = spark.read.schema(store.MARKER).option("recursiveFileLookup", "true").json(f"{warehouse}/compacted/commits")
    versions = [row.version for row in markers.where(F.col("relation") == name).collect()]  # one for each merge
    parts = [spark.read.schema(f"{_ddl(name)}, kept boolean").parquet(f"{_version_path(warehouse, v, name)}/rows") for v in versions]
    return reduce(DataFrame.unionByName, parts).where("not kept").drop("kept")


def _ddl(name: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLES[name].fields)


def compact_raw_tables(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Merge all three raw tables; returns how many rows of each load date there were and how many were kept.

    Of a bar or an earnings report the newest load stays, of an article (per symbol and publication date) the
    earliest.  Rows that lack a part of their key all stay.  The features are the same before and after.
    """
    version = store.new_version()
    reports = []
    for name in RAW_TABLES:
        rows, files = _current(spark, root, warehouse, name)
        needed, key, order = _identity(name)
        keyless = reduce(Column.__or__, [F.col(c).isNull() for c in needed])
        # Rows without a key are spread by their content, so that they don't meet in one task.
        per_key = Window.partitionBy(*key, F.when(keyless, F.xxhash64(*rows.columns))).orderBy(order)
        path = _version_path(warehouse, version, name)
        rows.withColumn("kept", keyless | (F.row_number().over(per_key) == 1)).write.partitionBy("kept").parquet(f"{path}/rows")
        files.write.parquet(f"{path}/files")
        written = spark.read.schema(f"{_ddl(name)}, kept boolean").parquet(f"{path}/rows")
        reports.append(written.groupBy(F.lit(name).alias("table_name"), F.to_date("load_ts").alias("load_date")).agg(
            F.count("*").alias("n_rows"), F.count_if("kept").alias("n_kept")
        ))
    store.commit_run(spark, f"{warehouse}/compacted", RAW_TABLES, version)
    return reduce(DataFrame.unionByName, reports)
