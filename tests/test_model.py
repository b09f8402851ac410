"""Eligibility, split, class weights, the fit and the hold-out metrics."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators import model
from tidemark.schemas import FEATURES

START = dt.date(2024, 1, 1)


def _window(spark, label_strings):
    rows = []
    for sym, labels in label_strings.items():
        for i, ch in enumerate(labels):
            x = [float(i), 0.0, 0.0, 0.0, 0.0, 0.0]
            rows.append((sym, START + dt.timedelta(days=i), *x, int(ch)))
    schema = "symbol string, date date, " + ", ".join(f"{f} double" for f in FEATURES) + ", label int"
    return spark.createDataFrame(rows, schema)


CASES = {
    "S11": "01010101010",
    "ONE": "000000000000",
    "PRE": "000000000010",
    "HO1": "010101010100",
    "OK2": "010101010110",
}


def test_eligibility_and_split(spark):
    w = _window(spark, CASES)
    elig = {r["symbol"]: (r["n_rows"], r["n_up"]) for r in model.eligible_symbols(w).collect()}
    assert elig == {"PRE": (12, 1), "HO1": (12, 5), "OK2": (12, 6)}
    split = model.time_split(w).groupBy("symbol").agg(
        F.sum(F.col("is_train").cast("int")).alias("train"), F.count(F.lit(1)).alias("n")
    )
    got = {r["symbol"]: (r["train"], r["n"]) for r in split.collect()}
    assert got == {"PRE": (12, 12), "HO1": (10, 12), "OK2": (10, 12)}


def test_holdout_metrics_null_branches(spark):
    split = model.time_split(_window(spark, CASES))
    metrics = {r["symbol"]: r for r in model.holdout_metrics(split, model.fit_per_symbol(split)).collect()}
    assert metrics["PRE"]["auc"] is None and metrics["PRE"]["accuracy"] is None
    assert metrics["HO1"]["auc"] is None and metrics["HO1"]["accuracy"] is None
    assert metrics["OK2"]["auc"] is not None and metrics["OK2"]["accuracy"] is not None
    assert {r["n_rows"] for r in metrics.values()} == {12}


def test_class_weights_from_training_rows(spark):
    split = model.time_split(_window(spark, {"OK2": "010101010110"}))
    got = {r["label"]: (r["n_label"], r["weight"]) for r in model.class_weights(split).collect()}
    assert got == {0: (5, 1.0), 1: (5, 1.0)}


def test_fit_matches_worked_example():
    x = np.array([[-2.0], [-1.0], [0.0], [1.0], [2.0], [3.0]])
    y = np.array([0, 0, 1, 0, 0, 1], dtype=float)
    w = np.where(y == 1, 1.5, 0.75)
    coef, b = model.fit_logistic(x, y, w)
    assert math.isclose(coef[0], 0.443479, abs_tol=1e-6)
    assert math.isclose(b, -0.334026, abs_tol=1e-6)
    p = 1 / (1 + np.exp(-(x[:, 0] * coef[0] + b)))
    assert np.allclose(p[[0, 2, 5]], [0.227763, 0.417261, 0.730352], atol=1e-6)


def test_fit_per_symbol_in_spark(spark):
    rows = [("AAA", START + dt.timedelta(days=i), float(x), 0.0, 0.0, 0.0, 0.0, 0.0, lab, True)
            for i, (x, lab) in enumerate(zip([-2, -1, 0, 1, 2, 3], [0, 0, 1, 0, 0, 1]))]
    schema = "symbol string, date date, " + ", ".join(f"{f} double" for f in FEATURES) + ", label int, is_train boolean"
    m = model.fit_per_symbol(spark.createDataFrame(rows, schema)).collect()[0]
    assert m["n_train"] == 6
    assert math.isclose(m["coef"][0], 0.443479, abs_tol=1e-6)
    assert math.isclose(m["intercept"], -0.334026, abs_tol=1e-6)


def test_rank_auc_and_accuracy_example(spark):
    scores = [0.1, 0.4, 0.4, 0.55, 0.8, 0.9]
    labels = [0, 0, 1, 1, 0, 1]
    df = spark.createDataFrame([("A", s, l) for s, l in zip(scores, labels)], "symbol string, p double, y int")
    auc = model.rank_auc(df, "symbol", "p", "y").collect()[0]["auc"]
    assert math.isclose(auc, 0.722222, abs_tol=1e-6)
    acc = np.mean([(s >= 0.55) == (l == 1) for s, l in zip(scores, labels)])
    assert math.isclose(acc, 0.666667, abs_tol=1e-6)


def _objective_gradient(x, y, w, coef, b):
    z = x @ coef + b
    p = 1 / (1 + np.exp(-z))
    return np.concatenate([coef + x.T @ (w * (p - y)), [np.sum(w * (p - y))]])


def test_fit_on_real_window_has_zero_gradient_and_matches_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    feats = jobs.features_daily(spark, root)
    split = model.time_split(model.training_window(feats)).toPandas()
    models = {r["symbol"]: r for r in model.fit_per_symbol(model.time_split(model.training_window(feats))).collect()}
    metrics = {r["symbol"]: r for r in jobs.train_per_symbol(spark, root).collect()}
    assert set(models) == set(split["symbol"]) == set(metrics)
    for sym, g in split.groupby("symbol"):
        g = g.sort_values("date")
        train = g[g["is_train"]]
        x, y = train[FEATURES].to_numpy(float), train["label"].to_numpy(float)
        w = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
        m = models[sym]
        grad = _objective_gradient(x, y, w, np.array(m["coef"]), m["intercept"])
        assert np.max(np.abs(grad)) < 1e-6, sym
        held = g[~g["is_train"]]
        p = 1 / (1 + np.exp(-(held[FEATURES].to_numpy(float) @ np.array(m["coef"]) + m["intercept"])))
        yh = held["label"].to_numpy()
        if len(yh) and 0 < yh.sum() < len(yh):
            pos, neg = p[yh == 1], p[yh == 0]
            auc = np.mean([(a > b_) + 0.5 * (a == b_) for a in pos for b_ in neg])
            assert math.isclose(metrics[sym]["auc"], auc, abs_tol=1e-9)
            assert math.isclose(metrics[sym]["accuracy"], np.mean((p >= 0.55) == (yh == 1)), abs_tol=1e-12)
        else:
            assert metrics[sym]["auc"] is None and metrics[sym]["accuracy"] is None
        assert metrics[sym]["n_rows"] == len(g)


def test_fit_agrees_with_mllib(spark, data_dir):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    feats = jobs.features_daily(spark, f"{data_dir}/sf0.01")
    split = model.time_split(model.training_window(feats))
    sym = split.select("symbol").orderBy("symbol").first()["symbol"]
    train = split.where((F.col("symbol") == sym) & F.col("is_train"))
    n = train.count()
    n_up = train.agg(F.sum("label")).first()[0]
    weighted = train.withColumn(
        "w", F.when(F.col("label") == 1, F.lit(n / (2.0 * n_up))).otherwise(F.lit(n / (2.0 * (n - n_up))))
    )
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(weighted)
    lr = LogisticRegression(labelCol="label", weightCol="w", regParam=1.0 / n, elasticNetParam=0.0,
                            standardization=False, maxIter=1000, tol=1e-12)
    fitted = lr.fit(data)
    ours = model.fit_per_symbol(split.where(F.col("symbol") == sym)).collect()[0]
    x = data.select(*FEATURES).toPandas().to_numpy(float)
    p_ml = 1 / (1 + np.exp(-(x @ fitted.coefficients.toArray() + fitted.intercept)))
    p_us = 1 / (1 + np.exp(-(x @ np.array(ours["coef"]) + ours["intercept"])))
    assert np.max(np.abs(p_ml - p_us)) < 1e-5


def test_score_latest_uses_global_latest_date(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scored = jobs.score_latest(spark, root).collect()
    window = jobs.training_window(spark, root)
    latest = window.agg(F.max("date")).first()[0]
    assert scored and all(r["date"] == latest for r in scored)
    assert all(r["pred_label"] == (1 if r["p_up"] >= 0.55 else 0) for r in scored)
