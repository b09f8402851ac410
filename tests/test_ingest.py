"""Loads of landed responses, the quarantine, packing and merges.

All payloads below are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators import quality
from tidemark.plans import nightly
from tidemark.schemas import RESPONSES
from tidemark.sources import store, upsert
from tidemark.sources.tables import read_table

FETCH = dt.datetime(2025, 1, 2, 22, 0, 0)
LOAD = dt.datetime(2025, 1, 2, 23, 0, 0)


def _responses(spark, rows):
    return spark.createDataFrame([(s, p, FETCH + dt.timedelta(minutes=i)) for i, (s, p) in enumerate(rows)], RESPONSES)


def test_merges_are_idempotent(spark, data_dir):
    root = f"{data_dir}/odd"
    prices = read_table(spark, root, "price_responses")
    once = upsert.merge_prices(read_table(spark, root, "raw_prices"), prices, LOAD)
    twice = upsert.merge_prices(once, prices, LOAD)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.groupBy("symbol", "ts").count().where("count > 1").count() == 0

    news = read_table(spark, root, "news_responses")
    n1 = upsert.merge_news(upsert.news_history_from_raw(read_table(spark, root, "raw_news")), news, LOAD)
    n2 = upsert.merge_news(n1, news, LOAD)
    assert n1.exceptAll(n2).count() == 0 and n2.exceptAll(n1).count() == 0

    earn = read_table(spark, root, "earnings_responses")
    e1 = upsert.merge_earnings(read_table(spark, root, "raw_earnings"), earn, LOAD)
    e2 = upsert.merge_earnings(e1, earn, LOAD)
    assert e1.exceptAll(e2).count() == 0 and e2.exceptAll(e1).count() == 0


def test_upsert_job_rerun_gives_same_table(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    first = jobs.upsert_raw_prices(spark, root, warehouse=scratch).collect()
    second = jobs.upsert_raw_prices(spark, root, warehouse=scratch).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)


def test_two_loads_keep_both(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    jobs.ingest_news_responses(spark, root, load_ts=LOAD, warehouse=scratch)
    jobs.ingest_news_responses(spark, root, load_ts=LOAD + dt.timedelta(days=1), warehouse=scratch)
    table = spark.read.parquet(f"{scratch}/raw_news.parquet")
    assert table.select("load_ts").distinct().count() == 2


def test_gate_stops_publication_and_keeps_previous_tables(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    raw = [read_table(spark, root, t) for t in ("raw_prices", "raw_news", "raw_earnings")]
    published = nightly.nightly_transform(*raw, scratch)
    version = store.current_version(spark, scratch, "features_daily")
    # Staged prices repeat every reloaded bar, so the staging checks fail.
    try:
        nightly.nightly_transform(*raw, scratch, gate_layers=(quality.STAGING, quality.MART))
        raise AssertionError("the gate should have stopped the run")
    except quality.QualityGateError:
        pass
    assert store.current_version(spark, scratch, "features_daily") == version
    assert nightly.published_features(spark, scratch).count() == published.count()


def test_quality_report_counts_planted_problems(spark):
    from tidemark.schemas import RAW_PRICES
    from tidemark.operators import staging

    rows = [("AAA", 1704153600, 1.0, 1.0, 1.0, 1.0, 1.0, "{}", LOAD)] * 2 + [
        (None, 1704240000, 1.0, 1.0, 1.0, 1.0, 1.0, "{}", LOAD)]
    stg = staging.stg_prices(spark.createDataFrame(rows, RAW_PRICES))
    nn = {r["column_name"]: r["failures"] for r in quality.check_not_null({"stg_prices": stg}).collect()}
    assert nn == {"symbol": 1, "trade_time": 0}
    dup = quality.check_unique({"stg_prices": stg}).collect()
    assert [(d["symbol"], d["n_rows"]) for d in dup] == [("AAA", 2)]
    report = {(r["check"], r["columns"]): r["failures"] for r in
              quality.quality_report({"stg_prices": stg, "stg_news": stg.select("symbol", F.lit(None).alias("published_at")),
                                      "stg_earnings": stg.select("symbol", F.lit(None).alias("report_date"))},
                                     (quality.STAGING,)).collect()}
    assert report[("unique", "symbol,trade_time")] == 1
