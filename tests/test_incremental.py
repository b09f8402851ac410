"""Refreshing some symbols of the published feature table."""

import datetime as dt
from pathlib import Path

from tests.compare import assert_same_rows
from tidemark.operators import quality
from tidemark.operators.features import features_daily
from tidemark.plans import nightly
from tidemark.sources.tables import read_table

SINCE = dt.datetime(2025, 1, 2)


def _reloaded(raw, symbols):
    """Made-up reload: tonight, the newest bars of some symbols close at twice the price."""
    bars = raw.where(raw.symbol.isin(symbols) & (raw.ts > 1735000000))
    return bars.selectExpr("symbol", "ts", "open", "high", "low", "close * 2 AS close", "volume", "raw_payload", "timestamp_ntz'2025-01-02 23:00:00' AS load_ts")


def test_only_touched_buckets_are_replaced(spark, data_dir, scratch):
    raw, news, earnings = [read_table(spark, f"{data_dir}/sf0.01", t) for t in ("raw_prices", "raw_news", "raw_earnings")]
    nightly.nightly_transform(raw, news, earnings, scratch)
    files = nightly.published_features(spark, scratch).inputFiles()
    symbols = [r.symbol for r in raw.where("symbol is not null and ts > 1735000000").groupBy("symbol").count().orderBy("symbol").limit(3).collect()]
    for n in (1, 3):  # the second refresh finds buckets of two versions
        raw = raw.unionByName(_reloaded(raw, symbols[:n]))
        fresh = nightly.incremental_features(raw, news, earnings, SINCE, scratch)
        assert {r.symbol for r in fresh.select("symbol").distinct().collect()} == set(symbols[:n])
        assert_same_rows(nightly.published_features(spark, scratch).toPandas(), features_daily(raw, news, earnings).toPandas())
    left = set(files) & set(nightly.published_features(spark, scratch).inputFiles())
    written = {path for path in Path(scratch).glob("mart/features_daily/data/*/bucket=*")}
    assert len(left) >= len(files) - 3 and len(written) <= len(files) + 4


def test_no_touched_symbols_change_nothing(spark, data_dir, scratch):
    tables = [read_table(spark, f"{data_dir}/sf0.001", t) for t in ("raw_prices", "raw_news", "raw_earnings")]
    nightly.nightly_transform(*tables, scratch)
    files = nightly.published_features(spark, scratch).inputFiles()
    assert nightly.incremental_features(*tables, dt.datetime(2030, 1, 1), scratch).count() == 0
    assert nightly.published_features(spark, scratch).inputFiles() == files


def test_nulls_are_counted_while_writing(spark, scratch):
    rows = spark.createDataFrame([("A", None), (None, None), ("B", dt.date(2024, 1, 1))], "symbol string, date date")
    counted, seen = quality.count_nulls_on_write(rows, "fct_earnings")
    counted.write.parquet(f"{scratch}/rows")
    report = quality.quality_report({r: rows for r in nightly.MART_RELATIONS}, nulls={"fct_earnings": seen.get})
    found = {r["columns"]: r["failures"] for r in report.where("relation = 'fct_earnings'").collect()}
    assert found == {"symbol": 1, "date": 2}
