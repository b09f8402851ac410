"""Merges of new responses into stored histories, with results worked out by hand.

All payloads and stored rows are made up for the tests.
"""

import datetime as dt
import json

from tidemark.schemas import RESPONSES
from tidemark.sources import upsert

OLD, FETCH, NEW = (dt.datetime(2025, 1, day, 23) for day in (1, 2, 3))


def _responses(spark, *rows):
    return spark.createDataFrame([(symbol, json.dumps(payload), at) for symbol, payload, at in rows], RESPONSES)


def _candles(times, closes):
    same = [1.0] * len(times)
    return {"s": "ok", "t": times, "o": same, "h": same, "l": same, "c": closes, "v": same}


def test_incoming_bars_replace_stored_ones(spark):
    schema = "symbol string, ts bigint, open double, high double, low double, close double, volume double, load_ts timestamp_ntz"
    stored = spark.createDataFrame([("AAA", ts, 1.0, 1.0, 1.0, close, 1.0, OLD) for ts, close in ((100, 10.0), (200, 20.0))], schema)
    responses = _responses(
        spark,
        ("AAA", _candles([200, 300], [99.0, 99.0]), FETCH - dt.timedelta(hours=1)),  # an earlier try, which doesn't count
        ("AAA", _candles([200, 400, 400], [21.0, 40.0, 41.0]), FETCH),
    )
    found = upsert.merge_prices(stored, responses, NEW).orderBy("ts").collect()
    assert [(r.ts, r.close, r.load_ts) for r in found] == [(100, 10.0, OLD), (200, 21.0, NEW), (400, 41.0, NEW)]


def test_incoming_quarters_replace_stored_ones(spark):
    schema = "symbol string, report_date date, actual_eps double, consensus_eps double, surprise_pct double, load_ts timestamp_ntz"
    june, september = dt.date(2024, 6, 30), dt.date(2024, 9, 30)
    stored = spark.createDataFrame([("AAA", june, 1.0, 1.0, 0.0, OLD), ("AAA", september, None, 2.0, None, OLD)], schema)
    payload = [{"period": "2024-09-30", "actual": 3.0, "estimate": 2.0, "surprisePercent": 50.0}]
    found = upsert.merge_earnings(stored, _responses(spark, ("AAA", payload, FETCH)), NEW).orderBy("report_date").collect()
    assert [(r.report_date, r.actual_eps, r.surprise_pct, r.load_ts) for r in found] == [(june, 1.0, 0.0, OLD), (september, 3.0, 50.0, NEW)]


def test_stored_articles_stay_and_new_ones_join_them(spark):
    schema = "symbol string, article_id string, published_at timestamp_ntz, headline string, first_load_ts timestamp_ntz"
    stored = spark.createDataFrame([("AAA", "1", dt.datetime(1970, 1, 1), "first wording", OLD)], schema)
    payload = [{"id": 1, "datetime": 0, "headline": "second wording"}, {"id": 2, "datetime": 60, "headline": "new"}]
    found = upsert.merge_news(
        stored.withColumn("article_id", stored.article_id.cast("bigint")), _responses(spark, ("AAA", payload, FETCH)), NEW
    ).orderBy("article_id").collect()
    assert [(int(r.article_id), r.headline, r.first_load_ts) for r in found] == [(1, "first wording", OLD), (2, "new", NEW)]
