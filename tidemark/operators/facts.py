"""Daily facts: current bars with returns, news counts and earnings surprises.

Shape of the work at scale: raw tables are first reduced on their natural key
with a partial (map-side) aggregation, so reloads and retries of one hot
symbol never reach a single task unreduced.  Only the reduced rows, bounded
per symbol by the trading calendar, are windowed per symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import article_fields, article_key, nan_to_null, utc_date_of_epoch

PRICE_VALUES = ["open", "high", "low", "close", "volume"]


def by_symbol_in_date_order() -> Window:
    return Window.partitionBy("symbol").orderBy("date")


def current_bars(raw_prices: DataFrame) -> DataFrame:
    """One current row per (symbol, ts): the latest load wins.

    Rows equal in (symbol, ts, load_ts) are copies, so each value of
    the greatest load_ts belongs to one bar; apart from each other they need
    no sort before the first reduction.  NaN becomes NULL and
    date is the UTC calendar date of ts.
    """
    latest = (
        raw_prices.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull())
        .groupBy("symbol", "ts")
        .agg(*[F.max_by(c, "load_ts").alias(c) for c in PRICE_VALUES], F.max("load_ts").alias("load_ts"))
    )
    return latest.select(
        "symbol",
        "ts",
        utc_date_of_epoch("ts").alias("date"),
        *[nan_to_null(c).alias(c) for c in PRICE_VALUES],
        "load_ts",
    )


def daily_bars(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, UTC date): the bar with the greatest ts that day.

    Done as a window over the symbol's bars in ts order rather than a second
    grouped aggregation, so the returns below reuse the same partitioning by
    symbol and the bars are shuffled only once after deduplication.
    """
    w = Window.partitionBy("symbol").orderBy("ts")
    last_of_day = F.lead("date").over(w)
    return bars.withColumn("_next_date", last_of_day).where(
        F.col("_next_date").isNull() | (F.col("_next_date") != F.col("date"))
    ).drop("_next_date")


def with_returns(daily: DataFrame, period: int = 5, vol_rows: int = 20) -> DataFrame:
    """Add ret_d1, ret_5d and vol_20d over each symbol's rows in date order.

    ret_d1 = close / previous close - 1 and ret_5d the same against `period`
    rows back; a missing or zero predecessor gives NULL.  vol_20d is the mean
    absolute ret_d1 over this row and the `vol_rows - 1` before it, NULLs
    skipped: a mean absolute return, not a standard deviation.
    """
    w = by_symbol_in_date_order()
    ret_d1 = F.try_divide(F.col("close"), F.lag("close", 1).over(w)) - F.lit(1.0)
    ret_nd = F.try_divide(F.col("close"), F.lag("close", period).over(w)) - F.lit(1.0)
    with_ret = daily.withColumn("ret_d1", ret_d1).withColumn("ret_5d", ret_nd)
    return with_ret.withColumn(
        "vol_20d", F.avg(F.abs("ret_d1")).over(w.rowsBetween(-(vol_rows - 1), 0))
    )


def fct_prices_daily(raw_prices: DataFrame) -> DataFrame:
    """Daily price fact per symbol with one-day and five-bar returns and the
    20-bar mean absolute return."""
    daily = daily_bars(current_bars(raw_prices))
    return with_returns(daily).select(
        "symbol", "date", *PRICE_VALUES, "ret_d1", "ret_5d", "vol_20d"
    )


def news_articles(raw_news: DataFrame, require_time: bool = True) -> DataFrame:
    """Raw article rows with a symbol (and, by default, a publication time),
    plus the parsed payload fields `a`, the provider `article_id` and the
    article identity `article` (provider id, else the whole payload)."""
    present = F.col("symbol").isNotNull()
    if require_time:
        present = present & F.col("published_at").isNotNull()
    parsed = raw_news.where(present).withColumn("a", article_fields("raw_payload"))
    return parsed.withColumn("article_id", F.col("a.id")).withColumn(
        "article", article_key("article_id", "raw_payload")
    )


def earliest_copy() -> Column:
    """Ordering of an article's copies: earliest load first, then the most
    complete copy (headline, then publication time present), then payload
    text, so the chosen copy is deterministic even when copies disagree."""
    return F.struct(
        F.col("load_ts"),
        F.col("headline").isNull(),
        F.col("published_at").isNull(),
        F.col("raw_payload"),
    )


def news_daily_counts(raw_news: DataFrame) -> DataFrame:
    """Distinct articles per symbol and UTC publication date.

    Reloads and retries repeat an article; it counts once per symbol.  The
    distinct count runs as partial aggregations keyed by (symbol, date,
    article), so a hot symbol spreads over many keys and its repeats are
    removed map-side before they are shuffled.
    """
    arts = news_articles(raw_news).select(
        "symbol", F.to_date("published_at").alias("date"), "article"
    )
    return arts.groupBy("symbol", "date").agg(F.count_distinct("article").alias("articles_1d"))


def with_rolling_news(daily_counts: DataFrame, news_days: int = 3) -> DataFrame:
    """articles_3d: the sum over this news day and the two before it.

    News days, not calendar days: the window may span weeks.
    """
    w = by_symbol_in_date_order().rowsBetween(-(news_days - 1), 0)
    return daily_counts.withColumn("articles_3d", F.sum("articles_1d").over(w))


def fct_news_daily(raw_news: DataFrame) -> DataFrame:
    """Daily news fact: per symbol and news day, the count and 3-day sum."""
    return with_rolling_news(news_daily_counts(raw_news)).select(
        "symbol", "date", "articles_1d", "articles_3d"
    )


def current_earnings(raw_earnings: DataFrame) -> DataFrame:
    """Per (symbol, report_date), the row of the latest load."""
    vals = ["actual_eps", "consensus_eps", "surprise_pct"]
    return (
        raw_earnings.where(F.col("symbol").isNotNull() & F.col("report_date").isNotNull())
        .groupBy("symbol", "report_date")
        .agg(F.max_by(F.struct(*vals, "load_ts"), "load_ts").alias("v"))
        .select("symbol", "report_date", *[F.col(f"v.{c}").alias(c) for c in vals], F.col("v.load_ts").alias("load_ts"))
    )


def earnings_surprise(actual, consensus, provider_surprise):
    """The provider's surprise if present; else (actual - consensus) /
    consensus * 100 for a non-NULL, non-zero consensus; else NULL.

    The denominator is the signed consensus: beating a negative estimate
    gives a negative surprise.
    """
    computed = F.when(
        actual.isNotNull() & consensus.isNotNull() & (consensus != F.lit(0.0)),
        (actual - consensus) / consensus * F.lit(100.0),
    )
    return F.coalesce(provider_surprise, computed)


def fct_earnings(raw_earnings: DataFrame) -> DataFrame:
    """Earnings fact per symbol and period, keyed by date = report_date."""
    cur = current_earnings(raw_earnings)
    return cur.select(
        "symbol",
        F.col("report_date").alias("date"),
        "actual_eps",
        "consensus_eps",
        earnings_surprise(F.col("actual_eps"), F.col("consensus_eps"), F.col("surprise_pct")).alias("surprise_pct"),
    )
