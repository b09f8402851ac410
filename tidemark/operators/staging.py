"""Staging views: typed projections of the raw tables, one row per raw row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import epoch_to_utc, nan_to_null

PRICE_VALUES = ["open", "high", "low", "close", "volume"]


def stg_prices(raw_prices: DataFrame) -> DataFrame:
    """Epoch seconds become a zone-free UTC trade time; prices and volume are
    kept with NaN as NULL; payload and load time are dropped."""
    return raw_prices.select(
        "symbol",
        epoch_to_utc("ts").alias("trade_time"),
        *[nan_to_null(c).alias(c) for c in PRICE_VALUES],
    )


def stg_news(raw_news: DataFrame) -> DataFrame:
    """Symbol, publication time, headline (unchanged) and sentiment."""
    return raw_news.select("symbol", "published_at", "headline", "sentiment")


def stg_earnings(raw_earnings: DataFrame) -> DataFrame:
    """The five typed earnings columns."""
    return raw_earnings.select("symbol", "report_date", "actual_eps", "consensus_eps", "surprise_pct")
