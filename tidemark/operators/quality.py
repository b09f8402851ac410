"""Declared checks on the staging and mart relations, and the gate built on them.

Each relation's not-null checks are one aggregation (count_if per column);
a uniqueness check is a grouped count on the key.  The report is a small
union of those results.  The nightly run counts NULLs while it writes the relations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

STAGING = "staging"
MART = "mart"


@dataclass(frozen=True)
class Check:
    layer: str
    relation: str
    kind: str  # "not_null" or "unique"
    columns: tuple[str, ...]


# The declared checks, in report order: not-null per key column, unique per key.
DECLARED_CHECKS = [
    Check(STAGING, "stg_prices", "not_null", ("symbol",)),
    Check(STAGING, "stg_prices", "not_null", ("trade_time",)),
    Check(STAGING, "stg_prices", "unique", ("symbol", "trade_time")),
    Check(STAGING, "stg_news", "not_null", ("symbol",)),
    Check(STAGING, "stg_news", "not_null", ("published_at",)),
    Check(STAGING, "stg_earnings", "not_null", ("symbol",)),
    Check(STAGING, "stg_earnings", "not_null", ("report_date",)),
    Check(MART, "fct_prices_daily", "not_null", ("symbol",)),
    Check(MART, "fct_prices_daily", "not_null", ("date",)),
    Check(MART, "fct_news_daily", "not_null", ("symbol",)),
    Check(MART, "fct_news_daily", "not_null", ("date",)),
    Check(MART, "fct_earnings", "not_null", ("symbol",)),
    Check(MART, "fct_earnings", "not_null", ("date",)),
    Check(MART, "features_daily", "not_null", ("symbol",)),
    Check(MART, "features_daily", "not_null", ("date",)),
    Check(MART, "features_daily", "unique", ("symbol", "date")),
]


class QualityGateError(RuntimeError):
    """Raised when a selected check counts failures; the run stops."""


def null_counts(df: DataFrame, relation: str, columns: list[str]) -> DataFrame:
    """(relation, column_name, failures) for each column, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(
        F.lit(relation).alias("relation"),
        F.expr(f"stack({len(columns)}, {stack}) as (column_name, failures)"),
    ).select("relation", "column_name", F.col("failures").cast("bigint"))


def count_nulls_on_write(df: DataFrame, relation: str) -> tuple[DataFrame, Observation]:
    """`df` and an observation of the NULLs in its declared not-null columns,
    which is taken while the rows pass by on their way to storage."""
    columns = [c.columns[0] for c in DECLARED_CHECKS if c.relation == relation and c.kind == "not_null"]
    seen = Observation()
    return df.observe(seen, *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]), seen


def repeated_keys(df: DataFrame, columns: list[str]) -> DataFrame:
    """Key values occurring more than once (NULL grouped like a value)."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def check_not_null(relations: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every declared not-null column of the given relations."""
    parts = []
    for relation, df in relations.items():
        cols = [c.columns[0] for c in DECLARED_CHECKS if c.relation == relation and c.kind == "not_null"]
        if cols:
            parts.append(null_counts(df, relation, cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(relations: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys of stg_prices (symbol, trade_time) and features_daily
    (symbol, date), with key_time a timestamp (the date at midnight)."""
    parts = []
    if "stg_prices" in relations:
        parts.append(
            repeated_keys(relations["stg_prices"], ["symbol", "trade_time"]).select(
                F.lit("stg_prices").alias("relation"), "symbol", F.col("trade_time").alias("key_time"), "n_rows"
            )
        )
    if "features_daily" in relations:
        parts.append(
            repeated_keys(relations["features_daily"], ["symbol", "date"]).select(
                F.lit("features_daily").alias("relation"),
                "symbol",
                F.col("date").cast("timestamp_ntz").alias("key_time"),
                "n_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(
    relations: dict[str, DataFrame], layers: tuple[str, ...] = (MART,), nulls: dict[str, dict[str, int]] | None = None
) -> DataFrame:
    """One row per declared check of the chosen layers:
    (relation, check, columns, failures, passed).  `nulls` may hold NULL counts
    by relation and column that are known already; those relations are not scanned for them."""
    parts = []
    for relation in dict.fromkeys(c.relation for c in DECLARED_CHECKS if c.layer in layers):
        df = relations[relation]
        checks = [c for c in DECLARED_CHECKS if c.relation == relation]
        nn_cols = [c.columns[0] for c in checks if c.kind == "not_null"]
        if nn_cols:
            counts = null_counts(df, relation, nn_cols) if relation not in (nulls or {}) else df.sparkSession.createDataFrame(
                [(relation, c, nulls[relation][c]) for c in nn_cols], "relation string, column_name string, failures bigint"
            )
            parts.append(
                counts.select(
                    "relation", F.lit("not_null").alias("check"), F.col("column_name").alias("columns"), "failures"
                )
            )
        for c in checks:
            if c.kind == "unique":
                failures = repeated_keys(df, list(c.columns)).agg(F.count(F.lit(1)).alias("failures"))
                parts.append(
                    failures.select(
                        F.lit(relation).alias("relation"),
                        F.lit("unique").alias("check"),
                        F.lit(",".join(c.columns)).alias("columns"),
                        F.col("failures").cast("bigint"),
                    )
                )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def enforce(report: DataFrame) -> list[tuple]:
    """Collect the (small) report and raise if any check failed."""
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        detail = "; ".join(f"{r['relation']} {r['check']}({r['columns']}): {r['failures']}" for r in failed)
        raise QualityGateError(f"quality checks failed: {detail}")
    return rows
