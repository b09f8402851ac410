"""Streaming jobs reach their batch results, across several micro-batches and
a stop and restart."""

import datetime as dt
import os
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from tests.compare import assert_same_rows
from tidemark import jobs
from tidemark.operators import facts, serving
from tidemark.schemas import RAW_NEWS
from tidemark.sources.tables import read_table
from tidemark.streaming import price_state, sink
from tidemark.streaming import queries as streams


def _land_in_parts(src: str, folder: str, name: str, parts: int, start: int = 0, stop: int | None = None) -> None:
    """Split a table into `parts` files and land files start..stop-1."""
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    # Land the newest rows first in one part so later parts arrive out of order.
    order = list(range(parts))[::-1]
    for k in order[start:stop]:
        pq.write_table(table.slice(bounds[k], bounds[k + 1] - bounds[k]), os.path.join(folder, f"{name}-{k:03d}.parquet"))


def _run(start, spark, folder, out):
    q = start(spark, folder, out, available_now=True, max_files_per_trigger=1)
    q.awaitTermination()


def test_news_counts_restart_and_late_rows(spark, data_dir, scratch):
    src = f"{data_dir}/odd/raw_news.parquet"
    folder, out = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(folder)
    _land_in_parts(src, folder, "raw_news", 4, 0, 2)
    _run(streams.start_news_daily_counts, spark, folder, out)
    _land_in_parts(src, folder, "raw_news", 4, 2, 4)
    # Land one part again: a retried load must not double count.
    pq.write_table(pq.read_table(os.path.join(folder, "raw_news-000.parquet")), os.path.join(folder, "raw_news-retry.parquet"))
    _run(streams.start_news_daily_counts, spark, folder, out)
    got = streams.read_news_daily_counts(spark, out).toPandas()
    want = facts.news_daily_counts(read_table(spark, f"{data_dir}/odd", "raw_news")).toPandas()
    assert_same_rows(got[list(want.columns)], want)


def test_latest_predictions_stream(spark, data_dir, scratch):
    src = f"{data_dir}/odd/ml_predictions_daily.parquet"
    folder, out = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(folder)
    _land_in_parts(src, folder, "ml_predictions_daily", 3, 0, 1)
    _run(streams.start_latest_predictions, spark, folder, out)
    _land_in_parts(src, folder, "ml_predictions_daily", 3, 1, 3)
    _run(streams.start_latest_predictions, spark, folder, out)
    got = streams.read_latest_predictions(spark, out).toPandas()
    want = serving.latest_predictions(read_table(spark, f"{data_dir}/odd", "ml_predictions_daily")).toPandas()
    assert_same_rows(got, want)


def test_price_returns_stream_handles_late_and_corrected_bars(spark, data_dir, scratch):
    src = f"{data_dir}/odd/raw_prices.parquet"
    folder, out = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(folder)
    _land_in_parts(src, folder, "raw_prices", 3, 0, 2)
    _run(streams.start_price_returns, spark, folder, out)
    _land_in_parts(src, folder, "raw_prices", 3, 2, 3)
    _run(streams.start_price_returns, spark, folder, out)
    got = streams.read_price_returns(spark, out).toPandas()
    want = facts.fct_prices_daily(read_table(spark, f"{data_dir}/odd", "raw_prices")).select(
        *streams.PRICE_FACT_COLUMNS).toPandas()
    assert_same_rows(got, want)


def test_a_batch_reads_only_the_blocks_near_its_bars():
    """Made-up bars of one symbol, landing in pieces, against the whole history worked out at once."""
    random = np.random.default_rng(2)
    ts = np.arange(0, 900, dtype=np.int64)[random.random(900) < 0.7] * price_state.DAY
    bars = np.rec.fromarrays([ts, random.uniform(1, 2, len(ts)), np.zeros(len(ts), np.int64)], dtype=price_state.BAR)
    blocks, numbers, reads, found = {}, [], [], {}
    processor = price_state.PriceReturns()
    processor.blocks = SimpleNamespace(getValue=lambda key: (reads.append(key), blocks[key][0])[1:], updateValue=blocks.__setitem__)
    processor.numbers = SimpleNamespace(exists=lambda: bool(numbers), get=lambda: numbers[-1], update=numbers.append)

    def land(part):
        reads.clear()
        for out in processor.handleInputRows(("AAA",), iter([pd.DataFrame({c: part[c] for c in price_state.BAR.names})]), None):
            assert not out["date"].duplicated().any()
            found.update({row["date"]: row for row in out.to_dict("records")})
            return len(out)

    late = random.random(len(ts)) < 0.1
    land(bars[~late])
    for part in np.array_split(bars[late], 7):
        land(part)
    corrected = bars[300:301].copy()
    corrected["close"], corrected["load_ts"] = 9.0, 5
    assert land(corrected) == 21 and len(set(reads)) <= 5
    assert land(corrected) == 0 and land(bars[300:301]) == 0  # a copy and an older load change nothing
    want = price_state.fact_rows(price_state.latest(np.concatenate((bars, corrected))))
    got = pd.DataFrame([found[day] for day in sorted(found)])
    assert len(got) == len(want)
    for column in ("close", "ret_d1", "ret_5d", "vol_20d"):
        np.testing.assert_allclose(got[column], want[column], rtol=1e-12)


def test_full_segments_are_merged(spark, scratch):
    keys, columns = ["k"], "k string, v bigint"
    write = sink.batch_log_writer(f"{scratch}/log", columns, keys)
    for batch in (0, 1, sink.SEGMENT - 1, sink.SEGMENT, sink.SEGMENT, 3 * sink.SEGMENT, 3 * sink.SEGMENT + 1):
        write(spark.createDataFrame([("all", batch), (f"k{batch % 4}", batch)], columns), batch)
    log = sink.read_log(spark, f"{scratch}/log", columns)
    # Of the batches before the last full segment one row per key is left.
    assert sorted(r.v for r in log.where(f"batch_id < {3 * sink.SEGMENT}").collect()) == [0, 49, 50, 50]
    assert {r.k: r.v for r in sink.fold_latest(log, keys, ["v"]).collect()} == {"all": 151, "k0": 0, "k1": 49, "k2": 150, "k3": 151}


def test_an_article_counts_on_each_of_its_dates(spark, scratch):
    # Made-up copies of one article that disagree on its date.
    rows = [("AAA", dt.datetime(2024, 5, day), "h", None, '{"id": 1}', dt.datetime(2024, 5, 9, day)) for day in (1, 2, 2)]
    os.makedirs(f"{scratch}/landing")
    spark.createDataFrame(rows, RAW_NEWS).write.parquet(f"{scratch}/landing/raw_news.parquet")
    _run(streams.start_news_daily_counts, spark, f"{scratch}/landing", f"{scratch}/out")
    got = streams.read_news_daily_counts(spark, f"{scratch}/out").orderBy("date").collect()
    assert [(r.date.day, r.articles_1d) for r in got] == [(1, 1), (2, 1)]
