"""Malformed responses, both table layouts, and merges, worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidemark import jobs
from tidemark.sources import store, upsert
from tidemark.sources.tables import read_table
from tidemark.streaming import queries as streams

FETCHED = dt.datetime(2025, 1, 2, 22)
# Invented responses, some of them broken on purpose.
CANDLES = '{"s":"ok","t":[1,2],"o":[1,1],"h":[2,2],"l":[1,NaN],"c":[1.5,1.5],"v":[9,9]}'


def _responses(spark, *payloads):
    return spark.createDataFrame([("AAA", p, FETCHED) for p in payloads], "symbol string, payload string, fetched_at timestamp_ntz")


def test_merge_takes_the_later_of_a_repeated_bar(spark):
    stored = spark.createDataFrame(
        [("AAA", t, 1.0, 1.0, 1.0, 1.0, 1.0, FETCHED - dt.timedelta(days=3)) for t in (7, 8)],
        "symbol string, ts bigint, open double, high double, low double, close double, volume double, load_ts timestamp_ntz",
    )
    payload = json.dumps({"s": "ok", "t": [7, 7], **{k: [2.0, 3.0] for k in "ohlcv"}})
    got = {r.ts: (r.close, r.load_ts) for r in upsert.merge_prices(stored, _responses(spark, payload), FETCHED).collect()}
    assert got == {7: (3.0, FETCHED), 8: (1.0, FETCHED - dt.timedelta(days=3))}


@pytest.mark.parametrize("query", ["stream_latest_predictions", "stream_price_responses", "stream_news_responses"])
def test_streams_read_folders_of_part_files(spark, data_dir, scratch, query):
    name = {"stream_latest_predictions": "ml_predictions_daily"}.get(query, query.removeprefix("stream_"))
    read_table(spark, f"{data_dir}/sf0.001", name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    run = getattr(jobs, query)
    got = run(spark, scratch).toPandas()
    assert len(got)
    assert_same_rows(got, run(spark, f"{data_dir}/sf0.001").toPandas())


def test_stream_without_output_is_an_empty_table(spark, scratch):
    assert streams.read_news_daily_counts(spark, scratch).count() == 0


def test_only_a_missing_path_means_not_published(spark, scratch):
    assert store.current_version(spark, scratch) is None
    with pytest.raises(Exception, match="UNRESOLVED"):
        store.read_if_there(lambda: spark.range(1).select("nothing"))


def test_plans_reduce_before_sorting_and_push_the_symbol(spark, data_dir):
    plan = jobs.current_bars(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan
    plan = jobs.latest_predictions(spark, f"{data_dir}/sf0.001").where(F.col("symbol") == "QVX")
    assert "EqualTo(symbol,QVX)" in plan._jdf.queryExecution().executedPlan().toString()
