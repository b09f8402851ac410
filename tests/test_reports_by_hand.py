"""Reports over one small made-up history, with results worked out by hand."""

import datetime as dt
import json

import pytest

from tidemark.operators import diagnostics, facts, serving
from tidemark.schemas import ML_MODEL_METRICS, ML_PREDICTIONS_DAILY, RAW_EARNINGS, RAW_NEWS, RAW_PRICES

FIRST, SECOND = dt.datetime(2024, 6, 1, 22), dt.datetime(2024, 6, 2, 22)
MAY = [None, *(dt.date(2024, 5, d) for d in range(1, 32))]


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture(scope="module")
def raw(spark):
    bars = [("AAA", 1, 100.0, FIRST), ("AAA", 2, 110.0, FIRST), ("AAA", 3, 99.0, FIRST), ("AAA", 3, 99.0, SECOND), ("BBB", 1, 50.0, FIRST), ("BBB", 2, 50.0, FIRST)]
    prices = [(s, 86_400 * (19_843 + d), c, c, c, c, 1.0, "{}", load) for s, d, c, load in bars]
    articles = [("AAA", 1, 2, FIRST), ("AAA", 2, 31, FIRST), ("AAA", 1, 2, SECOND), ("BBB", 1, 2, SECOND)]
    news = [(s, dt.datetime(2024, 5, d, 10), f"headline {i}", None, json.dumps({"id": i, "source": "wire"}), load) for s, i, d, load in articles]
    earnings = [("AAA", MAY[2], 1.0, 1.0, 5.0, "{}", FIRST), ("AAA", MAY[4], 1.0, 3.0, None, "{}", FIRST)]
    return spark.createDataFrame(prices, RAW_PRICES), spark.createDataFrame(news, RAW_NEWS), spark.createDataFrame(earnings, RAW_EARNINGS)


@pytest.fixture(scope="module")
def daily(raw):
    return facts.fct_prices_daily(raw[0]), facts.fct_news_daily(raw[1]), facts.fct_earnings(raw[2])


@pytest.fixture(scope="module")
def preds(spark):
    rows = [(MAY[1], "AAA", 0.6, 1, "v1", FIRST), (MAY[2], "AAA", 0.8, 1, "v1", FIRST), (MAY[1], "BBB", 0.5, 1, "v1", FIRST), (MAY[2], "AAA", 0.2, 0, "v2", SECOND)]
    return spark.createDataFrame(rows, ML_PREDICTIONS_DAILY)


def test_coverage_and_staleness(daily):
    assert _rows(diagnostics.symbol_coverage(*daily), "symbol") == [("AAA", MAY[1], MAY[3], 3, 2, 2, 1, True), ("BBB", MAY[1], MAY[2], 2, 1, 0, 0, False)]
    # News and reports after the latest bar don't count.
    assert _rows(diagnostics.feature_staleness(*daily), "symbol") == [("AAA", MAY[3], 0, 1, 1), ("BBB", MAY[3], 1, 1, None)]


def test_surprises_with_their_returns(daily):
    (row,) = _rows(diagnostics.earnings_surprise_reaction(daily[0], daily[2]), "date")
    assert row == ("AAA", MAY[2], 5.0, pytest.approx(0.1), pytest.approx(-0.1))
    newest = [tuple(r) for r in serving.recent_earnings(daily[2]).collect()]
    assert newest == [(MAY[4], "AAA", -66.67, 1.0, 3.0), (MAY[2], "AAA", 5.0, 1.0, 1.0)]


def test_repeated_loads(raw):
    found = diagnostics.retry_duplicates(raw[0], facts.news_articles(raw[1], require_time=False), raw[2])
    assert _rows(found, "table_name", "symbol") == [
        ("raw_earnings", "AAA", 2, 2, 0, 1), ("raw_news", "AAA", 3, 2, 1, 2), ("raw_news", "BBB", 1, 1, 0, 1),
        ("raw_prices", "AAA", 4, 3, 1, 2), ("raw_prices", "BBB", 2, 2, 0, 1),
    ]


def test_news_reports(raw):
    published = dt.datetime(2024, 5, 2, 10)
    late = _rows(diagnostics.late_news_arrivals(facts.news_articles(raw[1])), "symbol")
    assert late == [("AAA", 1, published, FIRST, 732.0), ("BBB", 1, published, SECOND, 756.0)]
    once = _rows(diagnostics.dedupe_news_articles(raw[1]), "article_id")
    assert once[0] == (1, published, "headline 1", "wire", None, ["AAA", "BBB"], 3, FIRST) and once[1][5:7] == (["AAA"], 1)
    assert _rows(diagnostics.top_news_symbols(raw[1], MAY[31], 30), "rank_no") == [(1, "AAA", 2), (2, "BBB", 1)]
    assert _rows(diagnostics.top_news_symbols(raw[1], MAY[31], 28), "rank_no") == [(1, "AAA", 1)]


def test_bars_that_cannot_be_right(spark):
    nan = float("nan")
    bars = [(None, 1, 1.0, 2.0, 1.0, 0.0), ("AAA", 2, 1.0, 1.0, 2.0, None), ("AAA", 3, nan, None, 1.0, 1.0), ("AAA", 4, 1.0, 1.0, 1.0, 1.0)]
    raw_prices = spark.createDataFrame([(*b, 1.0, "{}", FIRST) for b in bars], RAW_PRICES)
    found = _rows(diagnostics.price_bar_violations(raw_prices).select("ts", "violation"), "ts", "violation")
    assert found == [(1, "null_key"), (1, "zero_close"), (2, "high_below_low"), (2, "null_close"), (3, "nan_value")]


def test_calls_against_what_happened(preds, daily):
    calls = serving.realized_calls(preds, daily[0])
    # An unchanged close is no rise, and the rerun of 2 May replaces the first call.
    assert _rows(serving.realized_prediction_accuracy(calls), "symbol") == [("AAA", 2, 2, 1.0), ("BBB", 1, 0, 0.0)]
    assert _rows(serving.band_calibration(calls), "band") == [("MODERATE", 1, 1, 1.0, 1.0), ("WEAK", 2, 1, 0.0, 0.5)]


def test_prediction_logs(preds):
    drift = _rows(diagnostics.prediction_drift(preds).select("symbol", "previous_version", "latest_version", "n_previous", "n_latest", "drift"), "symbol")
    assert drift == [("AAA", "v1", "v2", 2, 1, pytest.approx(-0.5)), ("BBB", "v1", "v2", 1, 0, None)]
    history = serving.prediction_history(preds, "AAA", MAY[4], 2).collect()
    assert [(r.date, r.p_up_pct, r.model_version) for r in history] == [(MAY[2], 80.0, "v1"), (MAY[2], 20.0, "v2")]


def test_metric_logs(spark):
    rows = [(FIRST, "AAA", 0.5), (SECOND, "AAA", None), (SECOND, "AAA", 0.6), (None, "AAA", 0.9), (FIRST, "BBB", None)]
    metrics = spark.createDataFrame([(*r, 0.5, 20, "v1") for r in rows], ML_MODEL_METRICS)
    assert _rows(serving.metric_trend(metrics), "symbol") == [("AAA", SECOND, 0.6, FIRST, 0.5, pytest.approx(0.1)), ("BBB", FIRST, None, None, None, None)]
    newest = serving.metrics_history(metrics, limit=3).collect()
    assert [(r.pos, r.trained_at, r.auc) for r in newest] == [(3, FIRST, 0.5), (2, SECOND, None), (1, SECOND, 0.6)]
