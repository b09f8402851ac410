"""Serving queries over small made-up logs."""

import datetime as dt
import math

from tidemark.operators import serving
from tidemark.operators.facts import news_articles
from tidemark.schemas import ML_MODEL_METRICS, ML_PREDICTIONS_DAILY, RAW_NEWS

D1, D2 = dt.date(2024, 3, 28), dt.date(2024, 4, 1)


def _ts(day, minute):
    return dt.datetime(day.year, day.month, day.day, 22, minute)


def _logs(spark, ccc_tie=False):
    preds = [
        (D2, "AAA", 0.40, 0, "v1", _ts(D2, 0)),
        (D2, "AAA", 0.70, 1, "v1", _ts(D2, 30)),
        (D1, "AAA", 0.90, 1, "v1", _ts(D2, 45)),
        (D2, "BBB", 0.60, 1, "v1", _ts(D2, 0)),
        (D1, "CCC", 0.05, 0, "v1", _ts(D1, 0)),
        (D2, "DDD", 0.55, 1, "v2", _ts(D2, 0)),
    ]
    metrics = [
        (_ts(D1, 0), "AAA", 0.90, 0.6, 100, "v1"),
        (_ts(D2, 0), "AAA", 0.65, 0.5, 100, "v1"),
        (_ts(D1, 0), "BBB", 0.80, 0.6, 100, "v1"),
        (_ts(D2, 0), "BBB", None, None, 100, "v1"),
        (_ts(D2, 0), "CCC", 0.75, 0.7, 100, "v1"),
        (None, "CCC", 0.99, 0.9, 100, "v1"),
    ]
    if ccc_tie:
        metrics.append((_ts(D2, 0), "CCC", 0.70, 0.6, 90, "v1"))
    return spark.createDataFrame(preds, ML_PREDICTIONS_DAILY), spark.createDataFrame(metrics, ML_MODEL_METRICS)


def test_latest_prediction_and_band(spark):
    preds, metrics = _logs(spark)
    rows = {r["symbol"]: r for r in serving.confidence_band(serving.predictions_with_qc(preds, metrics)).collect()}
    assert (rows["AAA"]["p_up"], rows["AAA"]["auc"], rows["AAA"]["band"]) == (0.70, 0.65, "STRONG")
    assert (rows["BBB"]["p_up"], rows["BBB"]["auc"], rows["BBB"]["band"]) == (0.60, None, "MODERATE")
    assert (rows["CCC"]["p_up"], rows["CCC"]["auc"], rows["CCC"]["band"]) == (0.05, 0.75, "WEAK")
    assert (rows["DDD"]["p_up"], rows["DDD"]["auc"], rows["DDD"]["band"]) == (0.55, None, "WEAK")
    passing = {r["symbol"] for r in serving.quality_filter(serving.predictions_with_qc(preds, metrics)).collect()}
    assert passing == {"AAA", "CCC"}


def test_kpis(spark):
    preds, metrics = _logs(spark)
    k = serving.signal_kpis(serving.predictions_with_qc(preds, metrics)).collect()[0]
    assert (k["n_symbols"], k["n_passing"], k["pct_up"]) == (4, 2, 50.0)
    assert math.isclose(k["mean_auc"], 0.70)


def test_kpis_when_nothing_passes(spark):
    preds, metrics = _logs(spark)
    k = serving.signal_kpis(serving.predictions_with_qc(preds, metrics), min_auc=0.99).collect()[0]
    assert (k["n_symbols"], k["n_passing"], k["pct_up"], k["mean_auc"]) == (4, 0, None, None)


def test_tied_metric_rows_duplicate_the_prediction(spark):
    preds, metrics = _logs(spark, ccc_tie=True)
    rows = [r for r in serving.predictions_with_qc(preds, metrics).collect() if r["symbol"] == "CCC"]
    assert sorted(r["auc"] for r in rows) == [0.70, 0.75]
    snap = serving.symbol_snapshot(serving.predictions_with_qc(preds, metrics), "CCC").collect()
    assert len(snap) == 1 and snap[0]["auc"] == 0.75


def test_leaderboard_ranks_on_rounded_value(spark):
    preds = spark.createDataFrame([
        (D2, "AAA", 0.123451, 0, "v1", _ts(D2, 0)),
        (D2, "BBB", 0.123449, 0, "v1", _ts(D2, 0)),
        (D2, "CCC", 0.9, 1, "v1", _ts(D2, 0)),
        (D2, "DDD", None, None, "v1", _ts(D2, 0)),
    ], ML_PREDICTIONS_DAILY)
    metrics = spark.createDataFrame([(_ts(D2, 0), s, 0.8, 0.6, 10, "v1") for s in ["AAA", "BBB", "CCC", "DDD"]],
                                    ML_MODEL_METRICS)
    board = {r["symbol"]: (r["rank_no"], r["p_up_pct"]) for r in
             serving.signal_leaderboard(serving.predictions_with_qc(preds, metrics)).collect()}
    assert board == {"CCC": (1, 90.0), "AAA": (2, 12.35), "BBB": (3, 12.34), "DDD": (4, None)}


def test_half_even_rounding_of_percentages(spark):
    from tidemark.functions import percent_2dp, round_half_even_2dp
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1.015,), (0.125,)], "x double")
    assert [r[0] for r in df.select(round_half_even_2dp("x")).collect()] == [1.01, 0.12]
    assert df.select(percent_2dp(F.lit(0.5))).first()[0] == 50.0


def test_an_articles_first_copy_decides_whether_it_is_recent(spark):
    # Made-up articles: the first was loaded with an old date, then with a new one; the second the other way round.
    copies = [(1, dt.datetime(2024, 1, 1), 1), (1, dt.datetime(2024, 12, 30), 2), (2, dt.datetime(2024, 12, 30), 1), (2, dt.datetime(2024, 1, 1), 2)]
    rows = [("AAA", at, f"h{i}", None, f'{{"id": {i}, "source": "wire"}}', dt.datetime(2024, 12, 31, load)) for i, at, load in copies]
    found = serving.recent_news(news_articles(spark.createDataFrame(rows, RAW_NEWS)), dt.date(2024, 12, 31)).collect()
    assert [(r.article_id, r.headline, r.source) for r in found] == [(2, "h2", "wire")]
