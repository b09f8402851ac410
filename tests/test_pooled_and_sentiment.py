"""The pooled model, recalibrated probabilities and headline sentiment against plain computations."""

import datetime as dt
import unicodedata
from collections import defaultdict

import numpy as np
import pytest

from tidemark import jobs
from tidemark.operators import diagnostics, facts, model, pooled, sentiment
from tidemark.schemas import FEATURES, ML_PREDICTIONS_DAILY, RAW_NEWS
from tidemark.sources.tables import read_table

AT = dt.datetime(2024, 5, 1, 22)


def _window(spark):
    """Made-up model inputs of two grown symbols and one with three days only; returns are small, surprises large."""
    random = np.random.default_rng(11)
    rows = []
    for symbol, n in (("AAA", 60), ("BBB", 45), ("NEW", 3)):
        for i in range(n):
            x = random.normal(size=6) * [0.02, 0.05, 0.01, 2, 5, 80]
            up = int(x[0] * 40 + x[5] / 80 + random.normal() > 0.3)
            rows.append((symbol, dt.date(2024, 5, 1) - dt.timedelta(days=n - 1 - i), *map(float, x), up))
    return spark.createDataFrame(rows, "symbol string, date date, " + ", ".join(f"{f} double" for f in FEATURES) + ", label int")


def test_pooled_fit_equals_the_single_machine_fit(spark):
    window_rows = _window(spark)
    split = model.time_split(window_rows).cache()
    train = split.where("is_train").toPandas()
    x, y = train[FEATURES].to_numpy(float), train["label"].to_numpy(float)
    weights = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    coef, intercept = model.fit_logistic(x, y, weights)
    found = pooled.fit_pooled(split.where("is_train"))
    assert found[0] == pytest.approx(coef, abs=1e-8) and found[1] == pytest.approx(intercept, abs=1e-8)

    got = {r.symbol: r for r in pooled.pooled_signals(window_rows, split).collect()}
    own = {r.symbol: r.auc for r in model.holdout_metrics(split, model.fit_per_symbol(split)).collect()}
    assert set(got) == {"AAA", "BBB", "NEW"} and got["NEW"].pooled_auc is None and got["NEW"].own_auc is None
    assert {s: got[s].own_auc for s in own} == own
    for row in window_rows.where("date = '2024-05-01'").collect():
        p_up = 1 / (1 + np.exp(-(np.array([row[f] for f in FEATURES]) @ coef + intercept)))
        assert got[row.symbol].p_up == pytest.approx(p_up, abs=1e-8) and got[row.symbol].pred_label == int(p_up >= 0.55)
    held = split.where("not is_train and symbol = 'AAA'").toPandas()
    score = held[FEATURES].to_numpy(float) @ coef
    rose, fell = score[held["label"] == 1], score[held["label"] == 0]
    assert got["AAA"].pooled_auc == (pytest.approx(np.mean(rose[:, None] > fell)) if len(rose) and len(fell) else None)


def test_no_pooled_signals_without_an_eligible_symbol(spark):
    young = _window(spark).where("symbol = 'NEW'")
    assert pooled.pooled_signals(young, model.time_split(young)).count() == 0


def _recalibrated(spark, latest, outcomes):
    calls = spark.createDataFrame([(p, up) for p, up in outcomes], "p_up double, up int")
    preds = [(dt.date(2024, 5, 1), f"S{i}", p, 1, "v1", AT) for i, p in enumerate(latest)]
    found = pooled.recalibrated_signals(spark.createDataFrame(preds, ML_PREDICTIONS_DAILY), pooled.calibration_points(calls))
    return [r.p_true for r in found.orderBy("symbol").collect()]


def test_calibration_curve(spark):
    outcomes = [(0.2, 0), (0.4, 1), (0.6, 0), (0.8, 1), (None, 1), (float("nan"), 0)]
    assert _recalibrated(spark, [0.1, 0.3, 0.5, 0.7, 0.9, None, float("nan")], outcomes) == pytest.approx([0, 0.25, 0.5, 0.75, 1, None, None])
    assert _recalibrated(spark, [0.5], []) == [None]


def test_calibration_curve_is_the_best_never_falling_one(spark):
    random = np.random.default_rng(2)
    p = np.sort(random.integers(0, 40, 300)) / 40
    up = (random.random(300) < 0.3 + 0.3 * p).astype(int)
    points = np.unique(p)
    sums, counts = (np.concatenate([[0], np.cumsum([f(up[p == x]) for x in points])]) for f in (np.sum, len))

    def mean(i, j):
        return (sums[j + 1] - sums[i]) / (counts[j + 1] - counts[i])

    n = len(points)
    best = [max(min(mean(i, j) for j in range(at, n)) for i in range(at + 1)) for at in range(n)]
    found = _recalibrated(spark, [float(x) for x in points], [(float(x), int(y)) for x, y in zip(p, up, strict=True)])
    order = np.argsort([f"S{i}" for i in range(n)])  # results come in order of their names
    assert found == pytest.approx([best[i] for i in order])


def _words(headline):
    text = unicodedata.normalize("NFKC", headline or "").casefold()
    return set("".join(c if unicodedata.category(c)[0] in "LM" else " " for c in text).split())


def test_sentiment_equals_a_plain_count(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    prices = jobs.fct_prices_daily(spark, root).select("symbol", "date", "ret_d1").orderBy("date").collect()
    bars = defaultdict(list)
    for r in prices:
        bars[r.symbol].append((r.date, r.ret_d1))
    articles = diagnostics.first_loads(facts.news_articles(read_table(spark, root, "raw_news"))).collect()
    moves = [next((b for b in bars[a.symbol] if b[0] >= a.published_at.date()), (dt.date.max, None)) for a in articles]
    got = {(r.symbol, r.article_id): r for r in jobs.news_sentiment(spark, root, min_articles=5).collect()}
    assert len(got) == len(articles) and any(r.n_words for r in got.values())
    by_word = defaultdict(list)
    for a, (date, ret) in zip(articles, moves, strict=True):
        for word in _words(a.headline) if ret is not None else ():
            by_word[word].append((date, ret))
    for a in articles:
        first = a.published_at.date().replace(day=1)
        known = [[ret for date, ret in by_word[w] if date < first] for w in _words(a.headline)]
        scores = [np.mean(rets) for rets in known if len(rets) >= 5]
        row = got[a.symbol, a.article_id]
        assert row.n_words == len(scores) and row.sentiment == (pytest.approx(np.mean(scores), abs=1e-12) if scores else None)


def test_words_count_once_whatever_their_form(spark):
    # Made-up headlines: full-width and upper-case letters, an accent of its own, digits between letters.
    headlines = ["Ｒise rise RISE", "Café 2x rise", None, "12 - 34", "cafÉ"]
    days = [dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 3), dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 1)]
    news = [("AAA", day, text, None, f'{{"id": {i}}}', AT) for i, (day, text) in enumerate(zip(days, headlines, strict=True))]
    news.append(("AAA", dt.datetime(2024, 2, 2), "Rise of x", None, '{"id": 9}', AT))
    prices = spark.createDataFrame([("AAA", dt.date(2024, 1, 4), 0.1), ("AAA", dt.date(2024, 2, 5), 0.7)], "symbol string, date date, ret_d1 double")
    found = sentiment.news_sentiment(spark.createDataFrame(news, RAW_NEWS), prices, min_articles=1)
    got = {r.article_id: (r.n_words, r.sentiment) for r in found.collect()}
    assert got == {0: (0, None), 1: (0, None), 2: (0, None), 3: (0, None), 4: (1, pytest.approx(0.1)), 9: (2, pytest.approx(0.1))}
