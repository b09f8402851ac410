"""Per-symbol next-day direction models, trained for all symbols at once.

The feature rows are shuffled by symbol once; eligibility, the time split and
the class weights are window aggregates over that partitioning, and the fit
is a grouped pandas function over the same groups.  A group is one symbol's
rows inside the lookback window, so its size is bounded by the window length
(one row per trading day), not by the size of the table.  Scoring and the
hold-out metrics run back in the JVM from the fitted coefficients.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import sigmoid, utc_date_of_epoch
from tidemark.schemas import FEATURES

DEFAULT_LOOKBACK_DAYS = 730
DEFAULT_MIN_ROWS = 12
DEFAULT_TRAIN_FRACTION_TENTHS = 9
DEFAULT_THRESHOLD = 0.55
DEFAULT_C = 1.0
DEFAULT_MAX_ITER = 500

MODEL_SCHEMA = "symbol string, coef array<double>, intercept double, n_train bigint"


def inputs_and_label() -> list[Column]:
    """The six features as doubles, NULL or NaN read as 0.0, and the next-day label, from feature rows."""
    imputed = [F.nanvl(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)).alias(c) for c in FEATURES]
    return [*imputed, F.col("label_up_next_day").cast("int").alias("label")]


def training_window(
    features: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS, raw_prices: DataFrame | None = None
) -> DataFrame:
    """Feature rows on or after D - lookback_days, D the latest date over all
    symbols, with the six features as doubles and NULL or NaN read as 0.0.

    D is an uncorrelated scalar subquery: Spark computes it once and filters
    the rows with the constant.  Given the raw bars that unstored features come
    from, it is taken from them in one scan.
    """
    if raw_prices is None:
        latest = features.select(F.max("date")).scalar()
    else:
        bars = raw_prices.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull())
        latest = bars.select(F.max(utc_date_of_epoch("ts"))).scalar()
    kept = features.where(F.col("date") >= F.date_sub(latest, lookback_days))
    return kept.select("symbol", "date", *inputs_and_label())


def _symbol_window() -> Window:
    return Window.partitionBy("symbol")


def with_eligibility(window_rows: DataFrame, min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """Add n_rows, n_up and eligible (enough rows and both labels)."""
    w = _symbol_window()
    return (
        window_rows.withColumn("n_rows", F.count(F.lit(1)).over(w))
        .withColumn("n_up", F.sum("label").over(w))
        .withColumn(
            "eligible",
            (F.col("n_rows") >= F.lit(min_rows)) & (F.col("n_up") > 0) & (F.col("n_up") < F.col("n_rows")),
        )
    )


def eligible_symbols(window_rows: DataFrame, min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """Symbols that get a model: at least min_rows window rows, both labels."""
    return (
        window_rows.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("label").cast("bigint").alias("n_up"))
        .where((F.col("n_rows") >= min_rows) & (F.col("n_up") > 0) & (F.col("n_up") < F.col("n_rows")))
    )


def time_split(
    window_rows: DataFrame,
    min_rows: int = DEFAULT_MIN_ROWS,
    train_tenths: int = DEFAULT_TRAIN_FRACTION_TENTHS,
) -> DataFrame:
    """Eligible symbols' window rows with row_no (1-based, date order) and
    is_train.

    The first k = max(1, floor(n * tenths / 10)) rows train and the rest are
    held out, unless those k rows share one label; then all rows train.
    Integer arithmetic keeps k exact for any n.
    """
    elig = with_eligibility(window_rows, min_rows).where("eligible")
    ordered = Window.partitionBy("symbol").orderBy("date")
    k = F.greatest(F.lit(1), F.floor(F.col("n_rows") * F.lit(train_tenths) / F.lit(10)))
    w = _symbol_window()
    with_rn = elig.withColumn("row_no", F.row_number().over(ordered)).withColumn("k", k.cast("bigint"))
    in_prefix = F.col("row_no") <= F.col("k")
    split = with_rn.withColumn(
        "prefix_up", F.sum(F.when(in_prefix, F.col("label"))).over(w)
    ).withColumn(
        "is_train",
        in_prefix | (F.col("prefix_up") == F.lit(0)) | (F.col("prefix_up") == F.col("k")),
    )
    return split.drop("eligible", "k", "prefix_up")


def class_weights(split: DataFrame) -> DataFrame:
    """Balanced weights n_train / (2 * n_c) per symbol and present label,
    from the training side only."""
    train = split.where("is_train")
    counts = train.groupBy("symbol", "label").agg(F.count(F.lit(1)).alias("n_label"))
    return counts.withColumn("n_train", F.sum("n_label").over(_symbol_window())).select(
        "symbol",
        F.col("label").cast("int").alias("label"),
        "n_label",
        (F.col("n_train") / (F.lit(2.0) * F.col("n_label"))).alias("weight"),
    )


def fit_logistic(x: np.ndarray, y: np.ndarray, sample_weight: np.ndarray, c: float = DEFAULT_C,
                 max_iter: int = DEFAULT_MAX_ITER, tol: float = 1e-10, start: np.ndarray | None = None) -> tuple[np.ndarray, float]:
    """Minimise 0.5 |coef|^2 + c * sum_i w_i logloss(y_i, coef . x_i + b).

    Newton's method with backtracking; the intercept is not penalised and
    the features are not scaled.  The objective is strictly convex when both
    labels are present, so the optimum is unique and doesn't depend on
    `start`, the coefficients and intercept to set out from.
    """
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    penal = np.ones(d + 1)
    penal[-1] = 0.0
    theta = np.zeros(d + 1) if start is None else start.copy()

    def objective(t):
        z = xa @ t
        return 0.5 * np.sum(penal * t * t) + c * np.sum(sample_weight * (np.logaddexp(0.0, z) - y * z))

    f = objective(theta)
    for _ in range(max_iter):
        z = xa @ theta
        p = 0.5 * (1.0 + np.tanh(0.5 * z))
        grad = penal * theta + c * (xa.T @ (sample_weight * (p - y)))
        if np.max(np.abs(grad)) <= tol * max(1.0, np.sum(sample_weight)):
            break
        hess = np.diag(penal) + c * (xa.T * (sample_weight * p * (1.0 - p))) @ xa
        try:
            step = np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(hess, grad, rcond=None)[0]
        slope = grad @ step
        t = 1.0
        while True:
            cand = theta - t * step
            f_cand = objective(cand)
            if f_cand <= f - 1e-4 * t * slope or t < 1e-12:
                break
            t *= 0.5
        if abs(f - f_cand) <= 1e-16 * max(1.0, abs(f)) and np.max(np.abs(t * step)) < 1e-14:
            theta, f = cand, f_cand
            break
        theta, f = cand, f_cand
    return theta[:-1], float(theta[-1])


def _fit_group(c: float, max_iter: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="mergesort")
        x = pdf[FEATURES].to_numpy(dtype=np.float64)
        y = pdf["label"].to_numpy(dtype=np.float64)
        n = len(y)
        n_up = y.sum()
        weights = np.where(y == 1.0, n / (2.0 * n_up), n / (2.0 * (n - n_up)))
        coef, intercept = fit_logistic(x, y, weights, c=c, max_iter=max_iter)
        return pd.DataFrame({
            "symbol": [pdf["symbol"].iloc[0]],
            "coef": [coef.tolist()],
            "intercept": [intercept],
            "n_train": [n],
        })
    return fit


def fit_per_symbol(split: DataFrame, c: float = DEFAULT_C, max_iter: int = DEFAULT_MAX_ITER) -> DataFrame:
    """One weighted, L2-regularised logistic regression per symbol, fitted
    on its training rows: (symbol, coef in feature order, intercept, n_train)."""
    train = split.where("is_train").select("symbol", "date", *FEATURES, "label")
    return train.groupBy("symbol").applyInPandas(_fit_group(c, max_iter), MODEL_SCHEMA)


def linear_score(coef: str = "coef", intercept: str = "intercept"):
    """coef . x + b over the six feature columns, as a JVM expression."""
    z = F.col(intercept)
    for i, name in enumerate(FEATURES):
        z = z + F.col(coef)[i] * F.col(name)
    return z


def score_rows(rows: DataFrame, models: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Join rows to their symbol's model and add p_up and pred_label."""
    scored = rows.join(models.select("symbol", "coef", "intercept"), "symbol")
    p_up = sigmoid(linear_score())
    return scored.withColumn("p_up", p_up).withColumn(
        "pred_label", F.when(F.col("p_up") >= F.lit(threshold), 1).otherwise(0).cast("int")
    ).drop("coef", "intercept")


def rank_auc(scored: DataFrame, group: str, score: str, label: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per group: P(score of a positive > score of a negative), ties half,
    and the accuracy of calling scores from the threshold on positive.

    Rows are first reduced to (group, score) counts, then each distinct score
    adds pos * (negatives below + half the negatives tied).  NULL when the
    group lacks either label.  Returns (group, n, n_pos, auc, accuracy).
    """
    per_score = scored.groupBy(group, score).agg(
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.sum((F.lit(1) - F.col(label)).cast("long")).alias("neg"),
    )
    below = Window.partitionBy(group).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    with_below = per_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    agg = with_below.groupBy(group).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.lit(0.5) * F.col("neg"))).alias("u"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        F.sum(F.when(F.col(score) >= threshold, F.col("pos")).otherwise(F.col("neg"))).alias("n_right"),
    )
    return agg.select(
        group,
        (F.col("n_pos") + F.col("n_neg")).alias("n"),
        "n_pos",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("u") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
        (F.col("n_right") / (F.col("n_pos") + F.col("n_neg"))).alias("accuracy"),
    )


def holdout_metrics(split: DataFrame, models: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per eligible symbol: hold-out AUC, accuracy at the threshold and n_rows.

    AUC is NULL when the hold-out is empty or has one label, and accuracy is
    NULL whenever AUC is.
    """
    held = split.where(~F.col("is_train")).select("symbol", *FEATURES, "label")
    scored = score_rows(held, models, threshold)
    rates = rank_auc(scored, "symbol", "p_up", "label", threshold)
    n_rows = split.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        n_rows.join(rates, "symbol", "left")
        .select(
            "symbol",
            "auc",
            F.when(F.col("auc").isNotNull(), F.col("accuracy")).alias("accuracy"),
            "n_rows",
        )
    )


def score_latest(window_rows: DataFrame, models: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Score each modelled symbol's row on the latest window date over all
    symbols; symbols without a row that day get nothing."""
    latest = window_rows.select(F.max("date")).scalar()
    today = window_rows.where(F.col("date") == latest)
    return score_rows(today, models, threshold).select("date", "symbol", "p_up", "pred_label")
