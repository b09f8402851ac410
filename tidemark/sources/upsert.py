"""Merges of tonight's responses into the stored histories.

Each merge is a union of the stored rows and the incoming rows followed by
one grouped aggregation on the natural key that picks the winning row, so it
is deterministic, needs no MERGE support from the storage layer, and gives
the same table when rerun on its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import nan_to_null, ntz_literal
from tidemark.operators.facts import news_articles
from tidemark.sources.ingest import earnings_quarters, news_articles_from_responses, price_bars

PRICE_VALUES = ["open", "high", "low", "close", "volume"]
EARNINGS_VALUES = ["actual_eps", "consensus_eps", "surprise_pct"]
MERGED_PRICES = ["symbol", "ts", *PRICE_VALUES, "load_ts"]
MERGED_EARNINGS = ["symbol", "report_date", *EARNINGS_VALUES, "load_ts"]
MERGED_NEWS = ["symbol", "article_id", "published_at", "headline", "first_load_ts"]


def latest_response_per_symbol(responses: DataFrame) -> DataFrame:
    """Each symbol's response with the greatest fetched_at (copies agree)."""
    return (
        responses.groupBy("symbol")
        .agg(F.max_by(F.struct("payload", "fetched_at"), "fetched_at").alias("r"))
        .select("symbol", "r.payload", "r.fetched_at")
    )


def merge_prices(history: DataFrame, responses: DataFrame, load_ts) -> DataFrame:
    """One row per (symbol, ts): an incoming bar from the symbol's newest
    response replaces the stored one and carries load_ts; otherwise the
    stored row with the greatest load_ts stays.  history has at least the
    MERGED_PRICES columns (a raw table or an earlier merge result)."""
    stored = history.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull()).select(
        "symbol", "ts", *[nan_to_null(c).alias(c) for c in PRICE_VALUES], "load_ts",
        F.lit(0).alias("_src"), F.lit(0).alias("_pos"),
    )
    incoming_bars = price_bars(latest_response_per_symbol(responses))
    incoming = incoming_bars.where(F.col("ts").isNotNull()).select(
        "symbol", "ts", *PRICE_VALUES, ntz_literal(load_ts).alias("load_ts"),
        F.lit(1).alias("_src"), F.col("pos").alias("_pos"),
    )
    both = stored.unionByName(incoming)
    winner = F.max_by(F.struct(*PRICE_VALUES, "load_ts"), F.struct("_src", "load_ts", "_pos"))
    return both.groupBy("symbol", "ts").agg(winner.alias("w")).select(
        "symbol", "ts", *[F.col(f"w.{c}").alias(c) for c in PRICE_VALUES], F.col("w.load_ts").alias("load_ts")
    )


def merge_earnings(history: DataFrame, responses: DataFrame, load_ts) -> DataFrame:
    """One row per (symbol, report_date); an incoming quarter from the
    symbol's newest response wins (the later element if listed twice)."""
    stored = history.where(F.col("symbol").isNotNull() & F.col("report_date").isNotNull()).select(
        "symbol", "report_date", *EARNINGS_VALUES, "load_ts", F.lit(0).alias("_src"), F.lit(0).alias("_pos"),
    )
    quarters = earnings_quarters(latest_response_per_symbol(responses))
    incoming = quarters.where(F.col("report_date").isNotNull()).select(
        "symbol", "report_date", *EARNINGS_VALUES, ntz_literal(load_ts).alias("load_ts"),
        F.lit(1).alias("_src"), F.col("pos").alias("_pos"),
    )
    both = stored.unionByName(incoming)
    winner = F.max_by(F.struct(*EARNINGS_VALUES, "load_ts"), F.struct("_src", "load_ts", "_pos"))
    return both.groupBy("symbol", "report_date").agg(winner.alias("w")).select(
        "symbol", "report_date", *[F.col(f"w.{c}").alias(c) for c in EARNINGS_VALUES],
        F.col("w.load_ts").alias("load_ts"),
    )


def news_history_from_raw(raw_news: DataFrame) -> DataFrame:
    """Raw news rows as merge candidates (symbol, article_id, published_at,
    headline, first_load_ts); rows without a provider id are left out."""
    arts = news_articles(raw_news, require_time=False).where(F.col("article_id").isNotNull())
    return arts.select("symbol", "article_id", "published_at", "headline", F.col("load_ts").alias("first_load_ts"))


def merge_news(history: DataFrame, responses: DataFrame, load_ts) -> DataFrame:
    """One row per (symbol, article id): the earliest-loaded candidate over
    the stored articles and every article of tonight's responses.  history
    has the MERGED_NEWS columns (use news_history_from_raw for a raw table)."""
    incoming = news_articles_from_responses(responses).where(F.col("article_id").isNotNull()).select(
        "symbol", "article_id", "published_at", "headline", ntz_literal(load_ts).alias("first_load_ts")
    )
    both = history.select(*MERGED_NEWS).unionByName(incoming)
    return both.groupBy("symbol", "article_id").agg(
        F.min_by(F.struct("published_at", "headline"), "first_load_ts").alias("w"),
        F.min("first_load_ts").alias("first_load_ts"),
    ).select("symbol", "article_id", "w.published_at", "w.headline", "first_load_ts")
