"""Approximate summaries: per-day distinct symbols, return quartiles and the
symbols that dominate the article stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import finite_or_null


def news_symbols_per_day(raw_news: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct symbols with news per UTC publication date, from a
    HyperLogLog++ sketch per date (mergeable partial aggregates)."""
    rows = raw_news.where(F.col("symbol").isNotNull() & F.col("published_at").isNotNull())
    return rows.groupBy(F.to_date("published_at").alias("date")).agg(
        F.approx_count_distinct("symbol", rsd).cast("bigint").alias("est_symbols")
    )


def return_quantiles(prices_fct: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per date, the count of finite ret_d1 values and their approximate
    quartiles (each an actual value of that date), from Greenwald-Khanna
    summaries merged across partitions."""
    rows = prices_fct.select("date", finite_or_null("ret_d1").alias("r")).where(F.col("r").isNotNull())
    q = F.percentile_approx("r", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("date").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "date", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def heavy_news_symbols(raw_news: DataFrame, share: float = 0.01) -> DataFrame:
    """Symbols holding at least `share` of all raw article rows, with counts.

    Per-symbol counts are combined map-side, so each task ships at most one
    row per symbol; the counts are exact, which meets any approximation
    bound, and the total is a scalar subquery over the same scan.
    """
    rows = raw_news.where(F.col("symbol").isNotNull()).select("symbol")
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= F.lit(share) * total)
