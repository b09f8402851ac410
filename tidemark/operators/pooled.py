"""What all symbols together can tell: one model for those too young for their own, and what logged probabilities are worth."""

from __future__ import annotations

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import sigmoid
from tidemark.operators import model
from tidemark.operators.serving import latest_predictions
from tidemark.schemas import FEATURES


def fit_pooled(train: DataFrame, c: float = model.DEFAULT_C, max_steps: int = 100) -> tuple[np.ndarray, float] | None:
    """The per-symbol models' objective, minimised over all training rows at once: coefficients and intercept.

    Each Newton step is one aggregation of the rows to the loss, its gradient and its curvature, so the rows stay
    where they are.  Returns None if there are no rows with both labels.
    """
    n, n_up = train.agg(F.count("*"), F.sum("label")).first()
    if not n or n_up in (0, n):
        return None
    inputs = [*FEATURES, "one"]
    upper = np.triu_indices(len(inputs))
    weight = F.when(F.col("label") == 1, n / (2 * n_up)).otherwise(n / (2 * (n - n_up)))
    rows = train.select(*FEATURES, F.lit(1.0).alias("one"), "label", weight.alias("w"))
    penalty = np.array([1.0] * len(FEATURES) + [0.0])

    def measure(theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        z = sum((F.lit(float(t)) * F.col(x) for t, x in zip(theta, inputs, strict=True)), F.lit(0.0))
        scored = rows.withColumn("z", z).withColumn("p", sigmoid("z"))
        loss = F.col("w") * (F.log1p(F.exp(-F.abs("z"))) + F.greatest("z", F.lit(0.0)) - F.col("label") * F.col("z"))
        scored = scored.select(*inputs, loss.alias("loss"), (F.col("w") * (F.col("p") - F.col("label"))).alias("slope"), (F.col("w") * F.col("p") * (1 - F.col("p"))).alias("bend"))
        sums = scored.agg(
            F.sum("loss"), *[F.sum(F.col("slope") * F.col(x)) for x in inputs],
            *[F.sum(F.col("bend") * F.col(inputs[i]) * F.col(inputs[j])) for i, j in zip(*upper, strict=True)],
        ).first()
        curvature = np.zeros((len(inputs), len(inputs)))
        curvature[upper] = sums[1 + len(inputs):]
        curvature = np.triu(curvature) + np.triu(curvature, 1).T
        return 0.5 * penalty @ theta**2 + c * sums[0], penalty * theta + c * np.array(sums[1:1 + len(inputs)]), np.diag(penalty) + c * curvature

    theta = np.zeros(len(inputs))
    value, gradient, curvature = measure(theta)
    for _ in range(max_steps):
        step = np.linalg.solve(curvature, gradient)
        gain = gradient @ step
        if gain <= 1e-10 * max(1.0, value):  # so near that this step ends within rounding errors
            theta = theta - step
            break
        size = 1.0
        while (tried := measure(theta - size * step))[0] > value - 1e-4 * size * gain and size > 1e-9:
            size /= 2
        theta, (value, gradient, curvature) = theta - size * step, tried
    return theta[:-1], float(theta[-1])


def pooled_signals(window_rows: DataFrame, split: DataFrame, threshold: float = model.DEFAULT_THRESHOLD) -> DataFrame:
    """The latest day of every symbol, scored by one model trained on all eligible symbols' training rows.

    Symbols too young for a model of their own get a signal as well.  For the others, `pooled_auc` and `own_auc`
    compare both models on the symbol's held-out rows.  Without an eligible symbol there are no rows.
    """
    fitted = fit_pooled(split.where("is_train"))
    coef, intercept = fitted or (np.zeros(len(FEATURES)), 0.0)
    symbols = window_rows.where(F.lit(fitted is not None)).select("symbol").distinct()
    pooled = symbols.select("symbol", F.lit([float(x) for x in coef]).alias("coef"), F.lit(intercept).alias("intercept"))
    pooled_auc = model.holdout_metrics(split, pooled, threshold).select("symbol", F.col("auc").alias("pooled_auc"))
    own_auc = model.holdout_metrics(split, model.fit_per_symbol(split), threshold).select("symbol", F.col("auc").alias("own_auc"))
    signals = model.score_latest(window_rows, pooled, threshold).select("symbol", "date", "p_up", "pred_label")
    return signals.join(pooled_auc, "symbol", "left").join(own_auc, "symbol", "left")


def calibration_points(calls: DataFrame) -> DataFrame:
    """Per logged probability, the share of its calls (of serving.realized_calls) that rose, and their number."""
    known = calls.where(F.col("p_up").isNotNull() & ~F.isnan("p_up"))
    return known.groupBy("p_up").agg(F.avg("up").alias("rose"), F.count("*").cast("double").alias("n"))


def recalibrated_signals(preds: DataFrame, points: DataFrame) -> DataFrame:
    """Each latest signal with `p_true`, the share of calls like it that really rose.

    The curve from p_up to that share is the never falling one nearest to the outcomes (isotonic regression),
    straight between known probabilities and level beyond them.  NULL without a p_up or any scored call.
    """
    latest = latest_predictions(preds).select("symbol", "date", "p_up")
    if points.isEmpty():
        return latest.withColumn("p_true", F.lit(None).cast("double"))
    curve = IsotonicRegression(featuresCol="known", labelCol="rose", weightCol="n", predictionCol="rate").fit(points.withColumnRenamed("p_up", "known"))
    has_one = F.col("p_up").isNotNull() & ~F.isnan("p_up")
    rated = curve.transform(latest.withColumn("known", F.when(has_one, F.col("p_up")).otherwise(0.0)))
    return rated.select("symbol", "date", "p_up", F.when(has_one, F.col("rate")).alias("p_true"))
