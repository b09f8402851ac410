"""The feature table: one row per symbol and trading day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.facts import by_symbol_in_date_order, fct_earnings, fct_news_daily, fct_prices_daily

FEATURE_COLUMNS = [
    "date", "symbol", "close", "ret_d1", "ret_5d", "vol_20d",
    "articles_1d", "articles_3d", "surprise_pct", "label_up_next_day",
]


def next_day_label(prices: DataFrame) -> DataFrame:
    """label_up_next_day = 1 when the symbol's next row closes strictly
    higher, else 0 (the last row, equal closes and NULL closes give 0).

    It is computed on the price fact before any join, so duplicate keys on the
    joined side could never shift it.
    """
    nxt = F.lead("close").over(by_symbol_in_date_order())
    return prices.withColumn(
        "label_up_next_day", F.when(nxt > F.col("close"), F.lit(1)).otherwise(F.lit(0))
    )


def join_features(prices: DataFrame, news: DataFrame, earnings: DataFrame) -> DataFrame:
    """Left-join the price fact to news and earnings on exact (symbol, date).

    Missing news counts become 0; a missing surprise stays NULL; nothing is
    carried forward from an earlier date.
    """
    labelled = next_day_label(prices)
    news_cols = news.select("symbol", "date", "articles_1d", "articles_3d")
    earn_cols = earnings.select("symbol", "date", "surprise_pct")
    joined = labelled.join(news_cols, ["symbol", "date"], "left").join(earn_cols, ["symbol", "date"], "left")
    return joined.select(
        "date", "symbol", "close", "ret_d1", "ret_5d", "vol_20d",
        F.coalesce("articles_1d", F.lit(0).cast("bigint")).alias("articles_1d"),
        F.coalesce("articles_3d", F.lit(0).cast("bigint")).alias("articles_3d"),
        "surprise_pct",
        F.col("label_up_next_day").cast("int").alias("label_up_next_day"),
    )


def features_daily(raw_prices: DataFrame, raw_news: DataFrame, raw_earnings: DataFrame) -> DataFrame:
    """Per symbol and trading day: close, returns, volatility, news counts,
    earnings surprise and the next-day up label."""
    return join_features(fct_prices_daily(raw_prices), fct_news_daily(raw_news), fct_earnings(raw_earnings))
