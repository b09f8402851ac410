"""Data-quality diagnostics and coverage reports over the raw and fact tables."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import hours_between
from tidemark.operators.facts import earliest_copy, news_daily_counts


def price_bar_violations(raw_prices: DataFrame) -> DataFrame:
    """One row per (raw row, violation): null_key, null_close, nan_value,
    zero_close, high_below_low.  A narrow, shuffle-free scan."""
    values = ["open", "high", "low", "close", "volume"]
    any_nan = F.lit(False)
    for c in values:
        any_nan = any_nan | F.coalesce(F.isnan(c), F.lit(False))
    checks = [
        ("null_key", F.col("symbol").isNull() | F.col("ts").isNull()),
        ("null_close", F.col("close").isNull()),
        ("nan_value", any_nan),
        ("zero_close", F.col("close") == F.lit(0.0)),
        ("high_below_low", F.col("high").isNotNull() & F.col("low").isNotNull() & (F.col("high") < F.col("low"))),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return raw_prices.select(
        "symbol", "ts", "load_ts", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("violation")
    )


def retry_duplicates(raw_prices: DataFrame, articles: DataFrame, raw_earnings: DataFrame) -> DataFrame:
    """Per raw table and symbol: rows, distinct natural keys, the excess
    rows and the number of distinct loads.  `articles` is facts.news_articles
    over raw_news (the key is the payload id)."""
    def summarise(df: DataFrame, name: str, key_cols: list[str]) -> DataFrame:
        present = F.col("symbol").isNotNull()
        for c in key_cols:
            present = present & F.col(c).isNotNull()
        keyed = df.where(present)
        per_key = keyed.groupBy("symbol", *key_cols).agg(F.count(F.lit(1)).alias("n"))
        keys = per_key.groupBy("symbol").agg(
            F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_keys")
        )
        loads = keyed.groupBy("symbol", "load_ts").agg(F.lit(1).alias("one")).groupBy("symbol").agg(
            F.count(F.lit(1)).alias("n_loads")
        )
        return keys.join(loads, "symbol").select(
            F.lit(name).alias("table_name"),
            "symbol",
            F.col("n_rows").cast("bigint").alias("n_rows"),
            "n_keys",
            (F.col("n_rows") - F.col("n_keys")).cast("bigint").alias("extra_rows"),
            "n_loads",
        )

    news = articles.select("symbol", "article_id", "load_ts")
    return (
        summarise(raw_prices, "raw_prices", ["ts"])
        .unionByName(summarise(news, "raw_news", ["article_id"]))
        .unionByName(summarise(raw_earnings, "raw_earnings", ["report_date"]))
    )


def first_loads(articles: DataFrame) -> DataFrame:
    """Per (symbol, article id): the earliest-loaded copy's fields and the
    first load time."""
    return (
        articles.where(F.col("article_id").isNotNull())
        .groupBy("symbol", "article_id")
        .agg(
            F.min_by(F.struct("published_at", "headline"), earliest_copy()).alias("r"),
            F.min("load_ts").alias("first_load_ts"),
        )
        .select("symbol", "article_id", "r.published_at", "r.headline", "first_load_ts")
    )


def late_news_arrivals(articles: DataFrame, min_delay_days: float = 7) -> DataFrame:
    """Articles whose first load came more than min_delay_days after
    publication; delay in hours."""
    first = first_loads(articles)
    delay = hours_between("published_at", "first_load_ts")
    return first.select(
        "symbol", "article_id", "published_at", "first_load_ts", delay.alias("delay_hours")
    ).where(F.col("delay_hours") > F.lit(24.0 * min_delay_days))


def unmatched_earnings(earnings_fct: DataFrame, prices_fct: DataFrame) -> DataFrame:
    """Earnings periods with no bar of the symbol on that exact date, with
    the ISO weekday (1 = Monday)."""
    bars = prices_fct.select("symbol", "date")
    return earnings_fct.join(bars, ["symbol", "date"], "left_anti").select(
        "symbol", "date", "surprise_pct", (F.weekday("date") + F.lit(1)).cast("int").alias("weekday")
    )


def symbol_coverage(prices_fct: DataFrame, news_fct: DataFrame, earnings_fct: DataFrame) -> DataFrame:
    """Per symbol with bars: date span, bars, articles, reports, surprises
    that reach the features and whether it trades on the latest date."""
    bars = prices_fct.groupBy("symbol").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_bars")
    )
    news = news_fct.groupBy("symbol").agg(F.sum("articles_1d").alias("n_articles"))
    reports = earnings_fct.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_reports"))
    surprises = (
        earnings_fct.where(F.col("surprise_pct").isNotNull())
        .join(prices_fct.select("symbol", "date"), ["symbol", "date"], "left_semi")
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n_surprises"))
    )
    latest = prices_fct.select(F.max("date")).scalar()
    return (
        bars.join(news, "symbol", "left")
        .join(reports, "symbol", "left")
        .join(surprises, "symbol", "left")
        .select(
            "symbol", "first_date", "last_date", "n_bars",
            F.coalesce("n_articles", F.lit(0)).cast("bigint").alias("n_articles"),
            F.coalesce("n_reports", F.lit(0)).cast("bigint").alias("n_reports"),
            F.coalesce("n_surprises", F.lit(0)).cast("bigint").alias("n_surprises"),
            (F.col("last_date") == latest).alias("on_latest_date"),
        )
    )


def normalise_headline_text(text: str | None) -> str | None:
    """NFKC, case-folded, trimmed, inner white space runs made one space."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).casefold()
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def normalise_headline(s: pd.Series) -> pd.Series:
    return s.map(normalise_headline_text, na_action="ignore")


def duplicate_headlines(articles: DataFrame) -> DataFrame:
    """Distinct articles of a symbol and UTC day sharing a normalised
    headline (at least two).

    Headlines are normalised once per distinct (symbol, day, article,
    headline) after a partial aggregation, so reloads never reach the
    Python step.
    """
    distinct_rows = (
        articles.where(F.col("article_id").isNotNull())
        .select("symbol", F.to_date("published_at").alias("date"), "article_id", "headline")
        .distinct()
    )
    normed = distinct_rows.withColumn("norm_headline", normalise_headline("headline")).where(
        F.col("norm_headline").isNotNull() & (F.col("norm_headline") != F.lit(""))
    )
    return (
        normed.groupBy("symbol", "date", "norm_headline")
        .agg(F.count_distinct("article_id").alias("n_articles"))
        .where(F.col("n_articles") >= 2)
    )


def dedupe_news_articles(raw_news: DataFrame) -> DataFrame:
    """One row per provider article id across loads and symbols."""
    from tidemark.functions import article_fields

    rows = raw_news.withColumn("a", article_fields("raw_payload")).where(F.col("a.id").isNotNull())
    first = F.struct("published_at", "headline", F.col("a.source").alias("source"), F.col("a.url").alias("url"))
    return (
        rows.groupBy(F.col("a.id").alias("article_id"))
        .agg(
            F.min_by(first, earliest_copy()).alias("r"),
            F.sort_array(F.collect_set("symbol")).alias("symbols"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min("load_ts").alias("first_load_ts"),
        )
        .select("article_id", "r.published_at", "r.headline", "r.source", "r.url", "symbols", "n_rows", "first_load_ts")
    )


def top_news_symbols(raw_news: DataFrame, as_of: dt.date, days: int = 30, k: int = 10) -> DataFrame:
    """The k symbols with the most distinct articles dated as_of - days to
    as_of; ties by symbol.  The date range is pushed to the scan."""
    start = F.date_sub(F.lit(as_of), days)
    end = F.date_add(F.lit(as_of), 1)
    recent = raw_news.where(
        (F.col("published_at") >= start.cast("timestamp_ntz")) & (F.col("published_at") < end.cast("timestamp_ntz"))
    )
    totals = news_daily_counts(recent).groupBy("symbol").agg(F.sum("articles_1d").alias("n_articles"))
    order = [F.col("n_articles").desc(), F.col("symbol").asc()]
    top = totals.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
        "symbol",
        F.col("n_articles").cast("bigint").alias("n_articles"),
    )


def earnings_surprise_reaction(prices_fct: DataFrame, earnings_fct: DataFrame) -> DataFrame:
    """Per surprise that reaches the features: the same-day ret_d1 and the
    next bar's ret_d1."""
    nxt = F.lead("ret_d1").over(Window.partitionBy("symbol").orderBy("date"))
    px = prices_fct.select("symbol", "date", "ret_d1").withColumn("next_ret_d1", nxt)
    surprises = earnings_fct.where(F.col("surprise_pct").isNotNull()).select("symbol", "date", "surprise_pct")
    return surprises.join(px, ["symbol", "date"]).select("symbol", "date", "surprise_pct", "ret_d1", "next_ret_d1")


def feature_staleness(prices: DataFrame, news: DataFrame, earnings: DataFrame) -> DataFrame:
    """Per symbol with bars: days from its last bar, article and report to the
    latest bar date over all symbols; NULL where it has none by then.  It
    shows which models would be fed stale inputs."""
    latest = prices.select(F.max("date")).scalar()
    out = prices.groupBy("symbol").agg(F.max("date").alias("bar"))
    for name, fact in (("article", news), ("report", earnings)):
        last = fact.where(F.col("date") <= latest).groupBy("symbol").agg(F.max("date").alias(name))
        out = out.join(last, "symbol", "left")
    days = [F.date_diff(latest, name).alias(f"days_since_{name}") for name in ("bar", "article", "report")]
    return out.select("symbol", latest.alias("date"), *days)


def prediction_drift(preds: DataFrame) -> DataFrame:
    """Per symbol, mean p_up under the last two model versions and its change.

    Versions are in order of their first insertion, then name.  A rerun of a
    date replaces the earlier probability; it counts for nothing if it is NULL
    or NaN.
    """
    order = F.struct(F.min("inserted_at").alias("first"), "model_version")
    versions = preds.where(F.col("model_version").isNotNull()).groupBy("model_version").agg(order.alias("v"))
    # Two aggregates over one row per version; no list of versions is built.
    latest = versions.agg(F.max("v").alias("latest"))
    both = versions.crossJoin(F.broadcast(latest)).agg(  # one row
        F.max(F.when(F.col("v") < F.col("latest"), F.col("v"))).getField("model_version").alias("previous_version"),
        F.max("latest").getField("model_version").alias("latest_version"),
    )
    current = preds.groupBy("symbol", "date", "model_version").agg(F.max_by("p_up", "inserted_at").alias("p_up"))
    counted = current.where(F.col("p_up").isNotNull() & ~F.isnan("p_up")).join(F.broadcast(both))
    sides = {side: F.when(F.col("model_version") == F.col(f"{side}_version"), F.col("p_up")) for side in ("previous", "latest")}
    means = counted.where(F.coalesce(*sides.values()).isNotNull()).groupBy("symbol", "previous_version", "latest_version").agg(
        *[F.count(p).alias(f"n_{side}") for side, p in sides.items()], *[F.avg(p).alias(f"{side}_mean") for side, p in sides.items()]
    )
    return means.withColumn("drift", F.col("latest_mean") - F.col("previous_mean"))


def missing_bars(prices: DataFrame) -> DataFrame:
    """Runs of trading days on which a symbol has no bar between its first and its last, as ranges to fetch again.

    Symbols with the same ending (from the last "." on, or none) share an exchange.  Its trading days are those on which
    at least half of its symbols listed by then have a bar, so a holiday is no gap.  They are numbered once per exchange;
    the distance between the numbers of a symbol's successive bars tells what is missing, without listing every day.
    """
    exchange = F.when(F.contains("symbol", F.lit(".")), F.substring_index("symbol", ".", -1))
    by_symbol = Window.partitionBy("symbol").orderBy("date")
    bars = prices.select(
        "symbol", "date", F.coalesce(F.concat(F.lit("."), exchange), F.lit("")).alias("exchange"),
        F.lag("date").over(by_symbol).isNull().alias("is_first"), F.lead("date").over(by_symbol).isNull().alias("is_last"),
    )

    # One row per exchange and date, so these windows are as long as the calendar.
    so_far = Window.partitionBy("exchange").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("exchange").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    days = bars.groupBy("exchange", "date").agg(F.count("*").alias("n_bars"), F.count_if("is_first").alias("n_first"), F.count_if("is_last").alias("n_last"))
    listed = F.sum("n_first").over(so_far) - F.coalesce(F.sum("n_last").over(before), F.lit(0))
    trading_date = F.when(F.col("trades"), F.col("date"))
    days = days.withColumn("trades", 2 * F.col("n_bars") >= listed).select(
        "exchange", "date", "trades", F.count(trading_date).over(so_far).alias("n_until"), F.coalesce(F.count(trading_date).over(before), F.lit(0)).alias("n_before"),
        F.max(trading_date).over(before).alias("previous_day"), F.min(trading_date).over(after).alias("next_day"),
    )

    # A bar on another day doesn't end a gap, unless the listing starts or ends with it.
    ends = bars.join(days, ["exchange", "date"]).where("trades or is_first or is_last")
    gaps = ends.select(
        "symbol", F.col("next_day").alias("from_date"), F.lead("previous_day").over(by_symbol).alias("to_date"),
        (F.lead("n_before").over(by_symbol) - F.col("n_until")).cast("int").alias("n_missing"),
    )
    return gaps.where("n_missing > 0")
