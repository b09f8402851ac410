"""What the model would have called in the past, and what following its calls would have earned.

Each symbol's feature rows, at most one a trading day, form one group.  The training sets of
successive months overlap, so they are slices of that group, never copies of its rows, and each
month's fit starts from the last one's solution.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import nan_to_null
from tidemark.operators import facts, model
from tidemark.operators.facts import PRICE_VALUES, by_symbol_in_date_order
from tidemark.operators.features import join_features
from tidemark.operators.serving import logged_calls
from tidemark.schemas import FEATURES


def walk_forward_backtest(
    features: DataFrame, lookback_days: int = model.DEFAULT_LOOKBACK_DAYS, min_rows: int = model.DEFAULT_MIN_ROWS,
    threshold: float = model.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Every symbol's days scored by a model that knew only the months before.

    A month's model is trained on the symbol's rows of the `lookback_days` before the month's first day
    whose next row, which their label depends on, is dated before it too.  With fewer than `min_rows` of
    them, or one label only, the month has no rows.  `up` is 1 if the next row closes strictly higher, else 0; NULL
    if there is none or a close is missing.
    """
    following = F.lead("close").over(by_symbol_in_date_order())
    up = F.when(following.isNotNull() & F.col("close").isNotNull(), (following > F.col("close")).cast("int"))
    rows = features.select("symbol", "date", *model.inputs_and_label(), up.alias("up"))

    def backtest(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("date")
        days = group["date"].to_numpy("datetime64[D]")
        x, y = group[FEATURES].to_numpy(np.float64), group["label"].to_numpy(np.float64)
        p_up = np.full(len(days), np.nan)
        start = None
        for first in np.unique(days.astype("datetime64[M]")).astype("datetime64[D]"):
            begin, now, end = np.searchsorted(days, [first - lookback_days, first, (first.astype("datetime64[M]") + 1).astype("datetime64[D]")])
            known = slice(begin, max(begin, now - 1))  # the last row before the month has its next row in it
            n, n_up = len(y[known]), y[known].sum()
            if n < min_rows or n_up in (0, n):
                continue
            weights = np.where(y[known] == 1, n / (2 * n_up), n / (2 * (n - n_up)))
            coef, intercept = model.fit_logistic(x[known], y[known], weights, start=start)
            start = np.append(coef, intercept)
            p_up[now:end] = 0.5 * (1 + np.tanh(0.5 * (x[now:end] @ coef + intercept)))
        group = group.assign(p_up=p_up, pred_label=(p_up >= threshold).astype(np.int32))
        return group.loc[~np.isnan(p_up), ["symbol", "date", "p_up", "pred_label", "up"]].astype({"up": "Int32"})

    return rows.groupBy("symbol").applyInPandas(backtest, "symbol string, date date, p_up double, pred_label int, up int")


def signal_returns(preds: DataFrame, prices: DataFrame) -> DataFrame:
    """Per date, the mean next-bar return of the symbols called up and of all called symbols.

    `growth` is what one unit grew to by following the up calls of all dates so far, without trading costs.
    A call counts if its symbol has a bar on that date and a return on its next bar.
    """
    earned = prices.select("symbol", "date", F.lead("ret_d1").over(by_symbol_in_date_order()).alias("ret")).where("ret is not null")
    up = F.when(F.col("pred_label") == 1, F.col("ret"))
    daily = logged_calls(preds).join(earned, ["symbol", "date"]).groupBy("date").agg(
        F.count("*").alias("n_calls"), F.count(up).alias("n_up"), F.avg(up).alias("up_return"), F.avg("ret").alias("all_return")
    )
    # One row per date, so this window is as long as the calendar.
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("growth", F.product(F.lit(1.0) + F.coalesce("up_return", F.lit(0.0))).over(so_far))


# Within a replay, each night's knowledge of a symbol is a series of its own, named by the night and the symbol.
def _night() -> Column:
    return F.to_date(F.left("symbol", F.lit(10)))


def _symbol() -> Column:
    return F.expr("substr(symbol, 12)")


def _known_each_night(versions: DataFrame, key: list[str], nights: Column) -> DataFrame:
    """Every version of a key's row, once for each night from its `load_date` on until the next version's."""
    until = F.lead("load_date").over(Window.partitionBy(*key).orderBy("load_date"))
    known = F.filter("nights", lambda night: (night >= F.col("load_date")) & (F.col("until").isNull() | (night < F.col("until"))))
    shown = versions.withColumn("until", until).withColumn("nights", nights).withColumn("night", F.explode(known))
    return shown.withColumn("symbol", F.concat(F.col("night").cast("string"), F.lit("|"), "symbol")).drop("until", "nights", "night", "load_date")


def features_each_night(raw_prices: DataFrame, raw_news: DataFrame, raw_earnings: DataFrame) -> DataFrame:
    """The features as they were on every night that prices were loaded, from the rows loaded by its end.

    Loads are first reduced to what each of them changed by the end of its day; only then are rows repeated for the nights
    that they were current in.  So the raw tables are read once, not once for each night.
    """
    nights = raw_prices.select(F.array_sort(F.collect_set(F.to_date("load_ts")))).scalar()  # one date for each night

    def last_of_day(raw: DataFrame, key: list[str], values: list[str]) -> DataFrame:
        row = F.max_by(F.struct(*values, "load_ts"), "load_ts").alias("r")
        rows = raw.dropna(subset=key).groupBy(*key, F.to_date("load_ts").alias("load_date")).agg(row)
        return _known_each_night(rows.select(*key, "load_date", "r.*"), key, nights)

    prices = facts.fct_prices_daily(last_of_day(raw_prices, ["symbol", "ts"], PRICE_VALUES))
    earnings = facts.fct_earnings(last_of_day(raw_earnings, ["symbol", "report_date"], ["actual_eps", "consensus_eps", "surprise_pct"]))

    articles = facts.news_articles(raw_news).groupBy("symbol", F.to_date("published_at").alias("date"), "article").agg(F.min(F.to_date("load_ts")).alias("load_date"))
    added = articles.groupBy("symbol", "date", "load_date").agg(F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("symbol", "date").orderBy("load_date")).alias("articles_1d")
    counts = _known_each_night(added.select("symbol", "date", "load_date", so_far), ["symbol", "date"], nights)
    return join_features(prices, facts.with_rolling_news(counts), earnings)


def replay_nights(features: DataFrame, preds: DataFrame, lookback_days: int = model.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Every past night's signals, trained and scored on what was known then, beside the probability that was logged.

    `features` are those of features_each_night.  Rows loaded later never change a night's signals, so a logged call that
    differs was made from other inputs or by another model.
    """
    latest = features.groupBy(_night().alias("night")).agg(F.max("date").alias("latest"))
    rows = features.withColumn("night", _night()).join(latest, "night").where(F.col("date") >= F.date_sub("latest", lookback_days))
    rows = rows.select("symbol", "date", "latest", *model.inputs_and_label())
    models = model.fit_per_symbol(model.time_split(rows.drop("latest")))
    signals = model.score_rows(rows.where("date = latest"), models).select(_night().alias("night"), _symbol().alias("symbol"), "date", "p_up", "pred_label")
    logged = preds.groupBy("symbol", "date").agg(nan_to_null(F.max_by("p_up", "inserted_at")).alias("logged_p_up"))
    return signals.join(logged, ["symbol", "date"], "left").select("night", "symbol", "date", "p_up", "pred_label", "logged_p_up")
