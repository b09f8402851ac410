"""Scans of the stored tables below one or several folders (one Parquet dataset each)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import TABLES
from tidemark.sources.store import append_rows, read_if_there

# The model logs, which can be cleared.
LOGS = ["ml_model_metrics", "ml_predictions_daily"]
CLEARED = "log string, file string"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str | Sequence[str], name: str) -> DataFrame:
    """Scan one declared table with its explicit schema.

    With several folders, the table is all rows of that name in them; a folder
    may lack it.  Rows of a log that clear_logs has emptied are left out.
    Column pruning and filter pushdown reach the Parquet reader because the
    scan is a plain DataFrame that later operators narrow.
    """
    folders = [root] if isinstance(root, str) else list(root)

    def scan(folder: str) -> DataFrame:
        rows = spark.read.schema(TABLES[name]).parquet(table_path(folder, name))
        if cleared is None:
            return rows
        rows = rows.withColumn("_file", F.col("_metadata.file_path"))
        return rows.join(cleared, F.col("_file") == F.col("file"), "left_anti").drop("_file")

    cleared = _cleared_files(spark, folders, name) if name in LOGS else None
    parts = [scan(folders[0])] if len(folders) == 1 else [read_if_there(lambda f=f: scan(f)) for f in folders]
    return reduce(DataFrame.unionByName, [p for p in parts if p is not None] or [scan(folders[0])])


def logged_files(spark: SparkSession, root: str | Sequence[str]) -> list[tuple[str, str]]:
    """The files that both model logs consist of now, for clear_logs: a few for each night."""
    folders = [root] if isinstance(root, str) else list(root)
    files = [(name, read_if_there(lambda f=f, n=name: spark.read.schema(TABLES[n]).parquet(table_path(f, n)))) for name in LOGS for f in folders]
    return [(name, row[0]) for name, rows in files if rows is not None for row in rows.select("_metadata.file_path").distinct().collect()]


def clear_logs(spark: SparkSession, folder: str, files: list[tuple[str, str]]) -> None:
    """Leave the rows in these files of the model logs out from now on; no file is removed."""
    append_rows(spark.createDataFrame(files, CLEARED), table_path(folder, "logs_cleared"))


def _cleared_files(spark: SparkSession, folders: list[str], name: str) -> DataFrame | None:
    marks = [read_if_there(lambda f=f: spark.read.schema(CLEARED).parquet(table_path(f, "logs_cleared"))) for f in folders]
    marks = [m.where(F.col("log") == name).select("file") for m in marks if m is not None]
    return reduce(DataFrame.unionByName, marks) if marks else None
