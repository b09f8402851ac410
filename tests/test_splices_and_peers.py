"""Adjusted prices, missing bars and correlated symbols, on small cases worked out by hand."""

import datetime as dt

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tidemark import jobs
from tidemark.operators import correlation, diagnostics, moves
from tidemark.schemas import RAW_PRICES

LOAD = dt.datetime(2024, 6, 1, 22)
LATER = LOAD + dt.timedelta(days=1)


def _prices(spark, bars):
    rows = [(s, 86_400 * (19_844 + day), c, c, c, c, 1.0, "{}", load) for s, day, c, load in bars]
    return spark.createDataFrame(rows, RAW_PRICES)


def _spliced(spark, bars):
    return [tuple(r)[2:5] for r in moves.spliced_prices_daily(_prices(spark, bars)).orderBy("symbol", "date").collect()]


def test_return_across_a_restatement_comes_from_one_load(spark):
    # The later load halves all prices, but no longer holds the first two bars.
    bars = [("AAA", 0, 100.0, LOAD), ("AAA", 1, 110.0, LOAD), ("AAA", 2, 121.0, LOAD), ("AAA", 2, 60.5, LATER), ("AAA", 3, 60.5, LATER)]
    expected = [(100.0, 50.0, None), (110.0, 55.0, 0.1), (60.5, 60.5, 0.1), (60.5, 60.5, 0.0)]
    got = _spliced(spark, bars + bars)
    assert [r[:2] for r in got] == [pytest.approx(r[:2]) for r in expected]
    assert [r[2] for r in got] == [r[2] and pytest.approx(r[2]) for r in expected]
    scaled = _spliced(spark, [(s, d, 3 * c, load) for s, d, c, load in bars])
    assert [r[2] for r in scaled[1:]] == pytest.approx([r[2] for r in got[1:]])


def test_closes_without_a_common_load_or_value(spark):
    bars = [("AAA", 0, 100.0, LOAD), ("AAA", 1, 0.0, LOAD), ("AAA", 2, None, LOAD), ("AAA", 3, float("nan"), LOAD), ("AAA", 4, 50.0, LATER)]
    assert _spliced(spark, bars) == [(100.0, 100.0, None), (50.0, 50.0, -0.5)]
    assert _spliced(spark, []) == []


def test_gaps_span_holidays_and_stop_at_the_listing(spark):
    listed = {
        "A": [0, 1, 3, 5],  # its bar on day 3, a holiday, doesn't end the gap
        "B": [0, 1, 2, 4, 5], "C": [0, 1, 2, 4, 5], "D": [0, 1, 2, 4, 5],
        "E": [4, 5],  # listed late
        "A.TO": [0, 5],  # its exchange trades on these days only
        "F.V": [0, 1, 2, 3], "G.V": [0, 3],  # half of the exchange is enough
    }
    prices = spark.createDataFrame([(s, dt.date(2024, 5, 1) + dt.timedelta(days=d)) for s, days in listed.items() for d in days], "symbol string, date date")
    got = [(r.symbol, r.from_date.day, r.to_date.day, r.n_missing) for r in diagnostics.missing_bars(prices).orderBy("symbol").collect()]
    assert got == [("A", 3, 5, 2), ("G.V", 2, 3, 2)]


def test_blocks_of_symbols_give_the_same_peers(spark, data_dir, monkeypatch):
    whole = jobs.correlated_symbols(spark, f"{data_dir}/sf0.01").toPandas()
    monkeypatch.setattr(correlation, "BLOCK", 3)
    assert_same_rows(jobs.correlated_symbols(spark, f"{data_dir}/sf0.01").toPandas(), whole)


def test_constant_and_short_series_have_no_peers(spark):
    random = np.random.default_rng(3).normal(size=30)
    returns = {"up": random, "twice": 2 * random, "down": -random, "flat": np.full(30, 0.1), "short": random[:9]}
    rows = [(s, dt.date(2024, 5, 1) + dt.timedelta(days=i), float(r)) for s, values in returns.items() for i, r in enumerate(values)]
    # Apart from one day that no other symbol has, this one is constant too.
    rows += [("once", dt.date(2024, 5, 1) + dt.timedelta(days=i), 0.1 if i < 30 else 9.0) for i in range(31)]
    found = correlation.correlated_symbols(spark.createDataFrame(rows, "symbol string, date date, ret_d1 double"), days=60, min_days=10, k=1)
    got = {r.symbol: (r.rank_no, r.peer, r.n_days, r.correlation) for r in found.collect()}
    assert got == {"up": (1, "twice", 30, 1.0), "twice": (1, "up", 30, 1.0), "down": (1, "twice", 30, -1.0)}
