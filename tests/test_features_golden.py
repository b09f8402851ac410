"""Small hand-built cases for the price, news, earnings and feature facts."""

import datetime as dt
import json
import math

import pytest

from tidemark.operators import facts, features, staging
from tidemark.schemas import RAW_EARNINGS, RAW_NEWS, RAW_PRICES

LOAD = dt.datetime(2024, 4, 2, 22, 0, 0)
BARS = [
    (1710993600, 100.0), (1711080000, 110.0), (1711339200, 99.0), (1711425600, 99.0),
    (1711512000, 108.9), (1711598400, 120.0), (1711944000, 90.0),
]
# date, close, ret_d1, ret_5d, vol_20d, articles_1d, articles_3d, surprise_pct, label
EXPECTED = [
    ("2024-03-21", 100.0, None, None, None, 2, 2, None, 1),
    ("2024-03-22", 110.0, 0.1, None, 0.1, 0, 0, None, 0),
    ("2024-03-25", 99.0, -0.1, None, 0.1, 3, 6, None, 0),
    ("2024-03-26", 99.0, 0.0, None, 0.066667, 0, 0, 10.0, 1),
    ("2024-03-27", 108.9, 0.1, None, 0.075, 0, 0, -50.0, 1),
    ("2024-03-28", 120.0, 0.101928, 0.2, 0.080386, 1, 5, None, 0),
    ("2024-04-01", 90.0, -0.25, -0.181818, 0.108655, 0, 0, 7.5, 0),
]


def _prices(spark, rows):
    return spark.createDataFrame(
        [(s, ts, c, c, c, c, 1000.0, json.dumps({"t": ts, "c": c}), lt) for s, ts, c, lt in rows], RAW_PRICES
    )


def _news(spark, rows):
    out = []
    for sym, when, article_id, load in rows:
        payload = json.dumps({"id": article_id, "datetime": int(when.replace(tzinfo=dt.timezone.utc).timestamp()),
                              "headline": f"headline {article_id}"})
        out.append((sym, when, f"headline {article_id}", None, payload, load))
    return spark.createDataFrame(out, RAW_NEWS)


def _earnings(spark, rows):
    return spark.createDataFrame(
        [(s, dt.date.fromisoformat(d), a, c, p, "{}", LOAD) for s, d, a, c, p in rows], RAW_EARNINGS
    )


@pytest.fixture
def golden(spark):
    prices = _prices(spark, [("AAA", ts, c, LOAD) for ts, c in BARS])
    days = {"2024-03-21": 2, "2024-03-23": 1, "2024-03-25": 3, "2024-03-28": 1}
    news_rows, aid = [], 1
    for day, n in days.items():
        for _ in range(n):
            when = dt.datetime.fromisoformat(day) + dt.timedelta(hours=15)
            news_rows.append(("AAA", when, aid, LOAD))
            # A reload of the same article counts once.
            news_rows.append(("AAA", when, aid, LOAD + dt.timedelta(days=1)))
            aid += 1
    news = _news(spark, news_rows)
    earnings = _earnings(spark, [
        ("AAA", "2024-03-26", 1.1, 1.0, None),
        ("AAA", "2024-03-27", -0.5, -1.0, None),
        ("AAA", "2024-03-28", 0.3, 0.0, None),
        ("AAA", "2024-03-31", 1.05, 1.0, 5.0),
        ("AAA", "2024-04-01", 2.0, 1.0, 7.5),
    ])
    return prices, news, earnings


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=5e-7)


def test_features_golden_case(spark, golden):
    rows = features.features_daily(*golden).orderBy("date").collect()
    assert len(rows) == len(EXPECTED)
    for row, exp in zip(rows, EXPECTED):
        date, close, r1, r5, vol, a1, a3, surprise, label = exp
        assert str(row["date"]) == date
        assert row["symbol"] == "AAA"
        for got, want in [(row["close"], close), (row["ret_d1"], r1), (row["ret_5d"], r5), (row["vol_20d"], vol),
                          (row["surprise_pct"], surprise)]:
            assert _close(got, want), (date, got, want)
        assert (row["articles_1d"], row["articles_3d"], row["label_up_next_day"]) == (a1, a3, label)


def test_news_fact_counts_news_days(spark, golden):
    rows = facts.fct_news_daily(golden[1]).orderBy("date").collect()
    assert [(str(r["date"]), r["articles_1d"], r["articles_3d"]) for r in rows] == [
        ("2024-03-21", 2, 2), ("2024-03-23", 1, 3), ("2024-03-25", 3, 6), ("2024-03-28", 1, 5)
    ]


def test_windows_do_not_cross_symbols_and_frame_slides(spark):
    bars = [("AAA", 1704153600 + 86400 * i, 100.0 + i, LOAD) for i in range(30)]
    bars += [("BBB", 1704153600 + 86400 * i, 50.0 * (1 + (i % 2)), LOAD) for i in range(3)]
    fct = {(r["symbol"], r["date"]): r for r in facts.fct_prices_daily(_prices(spark, bars)).collect()}
    first_b = fct[("BBB", dt.date(2024, 1, 2))]
    assert first_b["ret_d1"] is None and first_b["vol_20d"] is None
    # Row 26 of AAA: mean |ret_d1| over rows 7..26 only.
    rets = [(101.0 + i) / (100.0 + i) - 1 for i in range(30 - 1)]
    last = fct[("AAA", dt.date(2024, 1, 2) + dt.timedelta(days=25))]
    assert math.isclose(last["vol_20d"], sum(rets[5:25]) / 20, rel_tol=1e-12)


def test_zero_and_nan_close(spark):
    bars = [("ZZZ", 1704153600, 10.0, LOAD), ("ZZZ", 1704240000, 0.0, LOAD), ("ZZZ", 1704326400, 5.0, LOAD),
            ("ZZZ", 1704412800, float("nan"), LOAD)]
    rows = facts.fct_prices_daily(_prices(spark, bars)).orderBy("date").collect()
    assert rows[1]["ret_d1"] == -1.0
    assert rows[2]["ret_d1"] is None  # previous close is zero
    assert rows[3]["close"] is None and rows[3]["ret_d1"] is None  # NaN read as NULL


def test_latest_load_wins_and_one_bar_per_utc_day(spark):
    bars = [
        ("AAA", 1704153600, 10.0, LOAD),
        ("AAA", 1704153600, 11.0, LOAD + dt.timedelta(days=1)),  # reload with an adjusted close
        ("AAA", 1704153600 + 3600, 12.0, LOAD),  # a later bar on the same UTC date wins the day
    ]
    cur = facts.current_bars(_prices(spark, bars)).orderBy("ts").collect()
    assert [r["close"] for r in cur] == [11.0, 12.0]
    fct = facts.fct_prices_daily(_prices(spark, bars)).collect()
    assert [(str(r["date"]), r["close"]) for r in fct] == [("2024-01-02", 12.0)]


def test_trade_time_is_zone_free(spark):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    df = _prices(spark, [("AAA", 1704153600, 1.0, LOAD), ("AAA", 1678588200, 1.0, LOAD)])
    times = sorted(r["trade_time"] for r in staging.stg_prices(df).collect())
    assert times == [dt.datetime(2023, 3, 12, 2, 30), dt.datetime(2024, 1, 2, 0, 0)]


def test_staging_turns_nan_into_null(spark):
    df = _prices(spark, [("AAA", 1704153600, float("nan"), LOAD)])
    row = staging.stg_prices(df).collect()[0]
    assert row["close"] is None and row["open"] is None


def test_unmatched_periods_never_join(spark, golden):
    prices, _, earnings = golden
    from tidemark.operators.diagnostics import unmatched_earnings

    rows = unmatched_earnings(facts.fct_earnings(earnings), facts.fct_prices_daily(prices)).collect()
    assert [(str(r["date"]), r["weekday"], r["surprise_pct"]) for r in rows] == [("2024-03-31", 7, 5.0)]
