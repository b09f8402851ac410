"""Dashboard queries over the prediction and metric logs.

Latest-row selections are grouped aggregations (partial aggregation first),
not windows over a whole symbol's log, so a symbol with a very long log never
lands unreduced on one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import band_of, finite_or_null, percent_2dp, round_half_even_2dp
from tidemark.operators.facts import earliest_copy

QC_COLUMNS = ["date", "symbol", "p_up", "pred_label", "auc", "accuracy", "n_rows", "model_version"]
DEFAULT_MIN_AUC = 0.65

# p_up_pct has two decimals and p_up is a probability, so there are at most
# 100 * 100 + 1 distinct non-NULL values: the bound that lets the rank table
# be broadcast.
MAX_DISTINCT_PERCENT_VALUES = 10_001


def latest_predictions(preds: DataFrame) -> DataFrame:
    """Per symbol, the row with the newest date, then the newest insertion."""
    row = F.struct("date", "p_up", "pred_label", "model_version")
    order = F.struct("date", "inserted_at")
    return (
        preds.groupBy("symbol")
        .agg(F.max_by(row, order).alias("r"))
        .select("r.date", "symbol", "r.p_up", "r.pred_label", "r.model_version")
    )


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """Each symbol's rows at its greatest non-NULL trained_at, ties kept."""
    newest = metrics.groupBy("symbol").agg(F.max("trained_at").alias("trained_at"))
    return metrics.join(newest, ["symbol", "trained_at"], "left_semi").select(
        "trained_at", "symbol", "auc", "accuracy", "n_rows", "model_version"
    )


def predictions_with_qc(preds: DataFrame, metrics: DataFrame) -> DataFrame:
    """Latest prediction per symbol beside its latest run's metrics.

    The join is on symbol alone; k tied metric rows give k rows.  The
    prediction's model_version is kept.
    """
    lp = latest_predictions(preds)
    lm = latest_metrics(metrics).select("symbol", "auc", "accuracy", "n_rows")
    return lp.join(lm, "symbol", "left").select(*QC_COLUMNS)


def passes_min_auc(min_auc: float = DEFAULT_MIN_AUC):
    """AUC with NULL or NaN read as 0, compared inclusively."""
    auc = F.coalesce(F.nanvl(F.col("auc"), F.lit(0.0)), F.lit(0.0))
    return auc >= F.lit(float(min_auc))


def quality_filter(qc: DataFrame, min_auc: float = DEFAULT_MIN_AUC) -> DataFrame:
    return qc.where(passes_min_auc(min_auc))


def confidence_band(qc: DataFrame) -> DataFrame:
    return qc.withColumn("band", band_of("p_up"))


def symbol_snapshot(qc: DataFrame, symbol: str) -> DataFrame:
    """One symbol's latest signal with its band, filter or not: the row with
    the greatest AUC, then accuracy (NULL lowest)."""
    rows = confidence_band(qc).where(F.col("symbol") == F.lit(symbol))
    return (
        rows.orderBy(F.col("auc").desc_nulls_last(), F.col("accuracy").desc_nulls_last())
        .limit(1)
        .select("symbol", "date", "p_up", "pred_label", "auc", "accuracy", "model_version", "band")
    )


def signal_kpis(qc: DataFrame, min_auc: float = DEFAULT_MIN_AUC) -> DataFrame:
    """One row: symbols covered, symbols passing, percent of passing rows
    calling a rise, mean finite AUC of passing rows."""
    passing = passes_min_auc(min_auc)
    n_pass_rows = F.count(F.when(passing, F.lit(1)))
    n_up = F.count(F.when(passing & (F.col("pred_label") == 1), F.lit(1)))
    return qc.agg(
        F.count_distinct("symbol").alias("n_symbols"),
        F.count_distinct(F.when(passing, F.col("symbol"))).alias("n_passing"),
        F.when(n_pass_rows > 0, F.lit(100.0) * n_up / n_pass_rows).alias("pct_up"),
        F.avg(F.when(passing, finite_or_null("auc"))).alias("mean_auc"),
    )


def list_symbols(preds: DataFrame) -> DataFrame:
    return preds.select("symbol").distinct().orderBy("symbol")


def signal_leaderboard(qc: DataFrame, min_auc: float = DEFAULT_MIN_AUC) -> DataFrame:
    """Passing signals with band and p_up as a two-decimal percentage,
    ranked by that rounded value (ties share a rank, NULL last).

    rank_no = 1 + rows with a strictly greater value.  Counts per distinct
    value are tiny (see MAX_DISTINCT_PERCENT_VALUES), so the running total
    over them is computed on that small table and broadcast back.
    """
    rows = confidence_band(quality_filter(qc, min_auc)).withColumn("p_up_pct", percent_2dp("p_up"))
    per_value = rows.where(F.col("p_up_pct").isNotNull()).groupBy("p_up_pct").agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.col("p_up_pct").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(
        "p_up_pct", (F.lit(1) + F.coalesce(F.sum("n").over(above), F.lit(0))).cast("int").alias("rank_no")
    )
    n_valued = rows.where(F.col("p_up_pct").isNotNull()).select(F.count(F.lit(1))).scalar()
    ranked = rows.join(F.broadcast(ranks), "p_up_pct", "left").withColumn(
        "rank_no", F.coalesce(F.col("rank_no"), (F.lit(1) + n_valued).cast("int"))
    )
    return ranked.select(
        "rank_no", "symbol", "date", "p_up_pct", "pred_label", "band", "auc", "accuracy", "n_rows", "model_version"
    ).orderBy("rank_no", "symbol")


def prediction_history(preds: DataFrame, symbol: str, as_of: dt.date, days: int = 180) -> DataFrame:
    """One symbol's predictions since as_of - days, reruns kept, oldest first."""
    rows = preds.where((F.col("symbol") == F.lit(symbol)) & (F.col("date") >= F.date_sub(F.lit(as_of), days)))
    return rows.select(
        "date", "symbol", "p_up", percent_2dp("p_up").alias("p_up_pct"), "pred_label", "model_version", "inserted_at"
    ).orderBy("date", "inserted_at")


def metrics_history(metrics: DataFrame, symbol: str | None = None, limit: int = 300) -> DataFrame:
    """The newest `limit` metric rows, all symbols or one; pos 1 = newest,
    returned oldest first for a trend line."""
    rows = metrics if symbol is None else metrics.where(F.col("symbol") == F.lit(symbol))
    order = [
        F.col("trained_at").desc_nulls_last(),
        F.col("symbol").asc_nulls_last(),
        F.col("auc").desc_nulls_last(),
        F.col("accuracy").desc_nulls_last(),
    ]
    top = rows.orderBy(*order).limit(limit)
    # The window runs over at most `limit` rows.
    numbered = top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(
        "pos", "trained_at", "symbol", "auc", "accuracy", "n_rows", "model_version"
    ).orderBy(F.col("pos").desc())


def recent_news(
    articles: DataFrame,
    as_of: dt.date,
    symbol: str | None = None,
    days: int = 60,
    limit: int = 200,
) -> DataFrame:
    """The newest distinct articles since midnight of as_of - days.

    `articles` is the output of facts.news_articles.  One row per (symbol,
    article id), from the earliest-loaded copy.  The date bound applies to that copy, as
    a later one may carry another publication time.
    """
    since = F.date_sub(F.lit(as_of), days).cast("timestamp_ntz")
    rows = articles.where(F.col("article_id").isNotNull())
    if symbol is not None:
        rows = rows.where(F.col("symbol") == F.lit(symbol))
    first = rows.groupBy("symbol", "article_id").agg(
        F.min_by(
            F.struct("published_at", "headline", F.col("a.source").alias("source"), F.col("a.url").alias("url")),
            earliest_copy(),
        ).alias("r")
    )
    return (
        first.select("r.published_at", "symbol", "article_id", "r.source", "r.headline", "r.url")
        .where(F.col("published_at") >= since)
        .orderBy(F.col("published_at").desc(), F.col("symbol").asc(), F.col("article_id").desc())
        .limit(limit)
    )


def recent_earnings(fct: DataFrame, symbol: str | None = None, lookback_quarters: int = 8) -> DataFrame:
    """The newest lookback_quarters * 20 earnings rows, surprise to 2 places."""
    rows = fct if symbol is None else fct.where(F.col("symbol") == F.lit(symbol))
    return (
        rows.orderBy(F.col("date").desc(), F.col("symbol").asc())
        .limit(lookback_quarters * 20)
        .select(
            F.col("date").alias("report_date"),
            "symbol",
            round_half_even_2dp("surprise_pct").alias("surprise_pct"),
            F.col("actual_eps").alias("eps_actual"),
            F.col("consensus_eps").alias("eps_estimate"),
        )
    )


def metric_trend(metrics: DataFrame) -> DataFrame:
    """Per symbol, the AUC of its latest run against the run before it.

    A run is one distinct trained_at; its AUC is the mean of its non-NULL
    values.  Runs per symbol are bounded by the training calendar.
    """
    runs = metrics.where(F.col("trained_at").isNotNull()).groupBy("symbol", "trained_at").agg(F.avg("auc").alias("auc"))
    w = Window.partitionBy("symbol").orderBy(F.col("trained_at").desc())
    ranked = runs.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 2)
    out = ranked.groupBy("symbol").agg(
        F.max(F.when(F.col("rn") == 1, F.col("trained_at"))).alias("latest_at"),
        F.max(F.when(F.col("rn") == 1, F.col("auc"))).alias("latest_auc"),
        F.max(F.when(F.col("rn") == 2, F.col("trained_at"))).alias("previous_at"),
        F.max(F.when(F.col("rn") == 2, F.col("auc"))).alias("previous_auc"),
    )
    return out.withColumn("delta", F.col("latest_auc") - F.col("previous_auc"))


def logged_calls(preds: DataFrame) -> DataFrame:
    """The newest insertion per (symbol, date), dropped if its label is NULL."""
    return (
        preds.groupBy("symbol", "date")
        .agg(F.max_by(F.struct("p_up", "pred_label"), "inserted_at").alias("c"))
        .select("symbol", "date", "c.p_up", "c.pred_label")
        .where(F.col("pred_label").isNotNull())
    )


def realized_calls(preds: DataFrame, prices_fct: DataFrame) -> DataFrame:
    """Logged calls with their realized next-bar outcome.

    up = 1 when the symbol's next daily bar closes strictly higher;
    calls with no bar that day, no next bar, or a NULL close are unscored.
    """
    nxt = F.lead("close").over(Window.partitionBy("symbol").orderBy("date"))
    outcomes = (
        prices_fct.select("symbol", "date", "close")
        .withColumn("next_close", nxt)
        .where(F.col("close").isNotNull() & F.col("next_close").isNotNull())
        .select("symbol", "date", F.when(F.col("next_close") > F.col("close"), 1).otherwise(0).alias("up"))
    )
    return logged_calls(preds).join(outcomes, ["symbol", "date"])


def realized_prediction_accuracy(calls: DataFrame) -> DataFrame:
    return calls.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count(F.when(F.col("pred_label") == F.col("up"), F.lit(1))).alias("n_hits"),
    ).withColumn("hit_rate", F.col("n_hits") / F.col("n_scored"))


def band_calibration(calls: DataFrame) -> DataFrame:
    """Realized hit rate of logged calls per confidence band: whether
    STRONG calls come true more often than MODERATE and WEAK ones.  `calls`
    is realized_calls output; calls with a NULL probability have no band
    and are left out."""
    banded = calls.withColumn("band", band_of("p_up")).where(F.col("band").isNotNull())
    return banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count(F.when(F.col("pred_label") == F.col("up"), F.lit(1))).alias("n_hits"),
        F.avg("up").alias("up_rate"),
    ).withColumn("hit_rate", F.col("n_hits") / F.col("n_scored"))
