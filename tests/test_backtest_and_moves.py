"""Backtests, signal returns, explained moves and restated returns, on small cases worked out by hand."""

import datetime as dt
import json

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tidemark import jobs
from tidemark.operators import backtest, facts, features, model, moves
from tidemark.schemas import FEATURES, ML_PREDICTIONS_DAILY, RAW_EARNINGS, RAW_NEWS, RAW_PRICES
from tidemark.sources.tables import read_table

DAY = 86_400
LOAD = dt.datetime(2024, 6, 1, 22)


def _epoch(day: str) -> int:
    return int(dt.datetime.fromisoformat(f"{day}T00:00:00+00:00").timestamp())


def _prices(spark, bars):
    return spark.createDataFrame([(s, _epoch(d), c, c, c, c, 1.0, "{}", load) for s, d, c, load in bars], RAW_PRICES)


def _features(spark, n, change_from=None):
    """Made-up feature rows of one symbol on successive days; those from change_from on differ."""
    random = np.random.default_rng(5)
    rows, schema = [], "symbol string, date date, close double, ret_d1 double, ret_5d double, vol_20d double, articles_1d bigint, articles_3d bigint, surprise_pct double, label_up_next_day int"
    closes = 100 + random.normal(size=n + 1).cumsum()
    for i in range(n):
        day = dt.date(2024, 1, 10) + dt.timedelta(days=i)
        changed = change_from is not None and day >= change_from
        x = random.normal(size=3) * (5 if changed else 1)
        up = int(closes[i + 1] > closes[i]) if i < n - 1 else 0
        rows.append(("AAA", day, float(closes[i]), *map(float, x), int(i % 4), int(i % 7), None, 1 - up if changed else up))
    return spark.createDataFrame(rows, schema)


def test_backtest_trains_on_earlier_months_only(spark):
    rows = {r.date: r for r in backtest.walk_forward_backtest(_features(spark, 100), lookback_days=40).collect()}
    # January has no earlier month; all days from February on are scored.
    assert sorted(rows) == [dt.date(2024, 2, 1) + dt.timedelta(days=i) for i in range(78)]
    known = _features(spark, 100).toPandas()
    first = dt.date(2024, 3, 1)
    days = known["date"]
    train = known[(days >= first - dt.timedelta(days=40)) & (days < dt.date(2024, 2, 29))].fillna({"surprise_pct": 0.0})
    x, y = train[FEATURES].to_numpy(float), train["label_up_next_day"].to_numpy(float)
    weights = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    coef, intercept = model.fit_logistic(x, y, weights)
    for row in known[days.between(first, dt.date(2024, 3, 31))].fillna({"surprise_pct": 0.0}).to_dict("records"):
        p_up = 1 / (1 + np.exp(-(np.array([row[f] for f in FEATURES], float) @ coef + intercept)))
        assert rows[row["date"]].p_up == pytest.approx(p_up, abs=1e-7)
        assert rows[row["date"]].pred_label == int(p_up >= 0.55)
    assert rows[max(rows)].up is None and rows[first].up == known[days == first]["label_up_next_day"].item()


def test_later_rows_never_change_an_earlier_call(spark):
    change = dt.date(2024, 3, 20)
    before, after = ({r.date: r.p_up for r in backtest.walk_forward_backtest(_features(spark, 120, c)).collect()} for c in (None, change))
    assert len(before) == len(after) and {d: p for d, p in before.items() if d < change} == {d: p for d, p in after.items() if d < change}
    assert before[dt.date(2024, 4, 2)] != after[dt.date(2024, 4, 2)]


def test_backtest_skips_months_without_both_labels_or_enough_rows(spark):
    flat = _features(spark, 60).selectExpr("* EXCEPT (label_up_next_day)", "1 AS label_up_next_day")
    assert backtest.walk_forward_backtest(flat).count() == 0
    assert backtest.walk_forward_backtest(_features(spark, 60), min_rows=22).agg({"date": "min"}).first()[0] == dt.date(2024, 3, 1)


def test_backtest_covers_the_stored_tables(spark, data_dir):
    rows = jobs.walk_forward_backtest(spark, f"{data_dir}/odd").toPandas()
    assert len(rows) and not rows.duplicated(["symbol", "date"]).any() and rows["p_up"].between(0, 1).all()


def test_growth_of_followed_calls(spark):
    bars = [(s, d, c, LOAD) for s, closes in {"AAA": [100, 110, 99, 99], "BBB": [50, 50, 40, 60]}.items()
            for d, c in zip(["2024-05-01", "2024-05-02", "2024-05-03", "2024-05-06"], map(float, closes), strict=True)]
    at = dt.datetime(2024, 5, 1, 22)
    calls = [("2024-05-01", "AAA", 1, at), ("2024-05-01", "BBB", 0, at), ("2024-05-02", "AAA", 0, at), ("2024-05-02", "BBB", 0, at),
             ("2024-05-03", "AAA", 0, at), ("2024-05-03", "BBB", 1, at), ("2024-05-06", "BBB", 1, at), ("2024-05-04", "AAA", 1, at),
             # The newest insertion decides, also if it has no label.
             ("2024-05-03", "AAA", None, at + dt.timedelta(hours=1))]
    preds = spark.createDataFrame([(dt.date.fromisoformat(d), s, 0.5, label, "v1", t) for d, s, label, t in calls], ML_PREDICTIONS_DAILY)
    got = backtest.signal_returns(preds.union(preds), facts.fct_prices_daily(_prices(spark, bars))).orderBy("date").collect()
    assert [(str(r.date), r.n_calls, r.n_up) for r in got] == [("2024-05-01", 2, 1), ("2024-05-02", 2, 0), ("2024-05-03", 1, 1)]
    assert [r.up_return for r in got] == [pytest.approx(0.1), None, pytest.approx(0.5)]
    assert [r.all_return for r in got] == pytest.approx([0.05, -0.15, 0.5])
    assert [r.growth for r in got] == pytest.approx([1.1, 1.1, 1.65])


def test_weekend_news_explains_mondays_move(spark):
    bars = [("AAA", d, c, LOAD) for d, c in [("2024-05-02", 100.0), ("2024-05-03", 101.0), ("2024-05-06", 120.0), ("2024-05-07", 90.0)]]
    when = {1: "2024-05-03T23:59", 2: "2024-05-04T00:00", 3: "2024-05-06T23:00", 4: "2024-05-07T00:00"}
    # Made-up headlines; the second article is loaded twice, once without its headline.
    news = [("AAA", dt.datetime.fromisoformat(t), f"h{i}", None, json.dumps({"id": i}), LOAD) for i, t in when.items()]
    news += [("AAA", dt.datetime(2024, 5, 4), None, None, json.dumps({"id": 2}), LOAD), ("BBB", dt.datetime(2024, 5, 6), "other", None, json.dumps({"id": 9}), LOAD)]
    earnings = [("AAA", dt.date(2024, 5, d), 1.0, 1.0, float(d), "{}", LOAD) for d in (3, 4, 5)]
    found = moves.explain_moves(_prices(spark, bars), spark.createDataFrame(news, RAW_NEWS), spark.createDataFrame(earnings, RAW_EARNINGS))
    got = [(str(r.date), r.n_articles, r.headlines, r.report_date and r.report_date.day, r.surprise_pct) for r in found.orderBy("date").collect()]
    assert got == [("2024-05-06", 2, ["h2", "h3"], 5, 5.0), ("2024-05-07", 1, ["h4"], None, None)]


def test_returns_within_one_load_survive_its_scaling(spark):
    later = LOAD + dt.timedelta(days=1)
    bars = [("AAA", "2024-05-02", 100.0, LOAD), ("AAA", "2024-05-03", 110.0, LOAD), ("AAA", "2024-05-06", 110.0, LOAD)]

    def found(factor):
        reload = [("AAA", "2024-05-03", 110.0 * factor, later), ("AAA", "2024-05-06", 110.0 * factor, later)]
        return {str(r.date): tuple(r)[2:] for r in moves.restated_returns(_prices(spark, bars + reload + reload)).collect()}

    assert found(1.0) == {}
    # The return of 3 May spans two loads, of which only the first holds both bars.
    assert found(0.5) == {"2024-05-03": (pytest.approx(-0.45), 1, pytest.approx(-0.45), pytest.approx(0.1))}


def test_replayed_nights_know_only_what_was_loaded(spark, data_dir):
    root = f"{data_dir}/odd"
    raw = [read_table(spark, root, name) for name in ("raw_prices", "raw_news", "raw_earnings")]
    got = jobs.replay_nights(spark, root).toPandas()
    nights = sorted(r[0] for r in raw[0].selectExpr("date(load_ts)").distinct().collect())
    assert sorted(got["night"].unique()) == nights and not got.duplicated(["night", "symbol"]).any()
    for night in (nights[1], nights[-1]):
        known = [rows.where(f"load_ts < date'{night}' + interval 1 day") for rows in raw]
        window_rows = model.training_window(features.features_daily(*known), raw_prices=known[0]).cache()
        expected = model.score_latest(window_rows, model.fit_per_symbol(model.time_split(window_rows))).toPandas()
        columns = ["symbol", "date", "p_up", "pred_label"]
        assert_same_rows(got.loc[got["night"] == night, columns].round({"p_up": 7}), expected[columns].round({"p_up": 7}))
    log = {(r.symbol, r.date): r.p_up for r in read_table(spark, root, "ml_predictions_daily").orderBy("inserted_at").collect()}
    for r in got.itertuples():
        logged = log.get((r.symbol, r.date))
        assert r.logged_p_up == logged or np.isnan(r.logged_p_up) and (logged is None or np.isnan(logged))
