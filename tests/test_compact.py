"""Merging the loads of the raw tables."""

import datetime as dt

import pytest

from tests.compare import assert_same_rows
from tidemark.operators.features import features_daily
from tidemark.plans import compact
from tidemark.schemas import TABLES
from tidemark.sources import store
from tidemark.sources.tables import read_table, table_path


@pytest.fixture
def landed(spark, data_dir, scratch):
    """A copy of the raw tables that a test may append to."""
    for name in compact.RAW_TABLES:
        store.append_rows(read_table(spark, f"{data_dir}/odd", name), table_path(scratch, name))
    return scratch


def _tables(spark, root, warehouse):
    return [compact.read_compacted(spark, root, warehouse, name) for name in compact.RAW_TABLES]


def test_merging_loses_no_row_and_changes_no_feature(spark, landed):
    warehouse = f"{landed}/warehouse"
    before = features_daily(*[read_table(spark, landed, name) for name in compact.RAW_TABLES]).toPandas()
    report = compact.compact_raw_tables(spark, landed, warehouse).toPandas()
    merged = _tables(spark, landed, warehouse)
    assert (report["n_kept"] < report["n_rows"]).any()
    assert_same_rows(features_daily(*merged).toPandas(), before)
    for name, kept in zip(compact.RAW_TABLES, merged, strict=True):
        assert kept.count() == report.loc[report["table_name"] == name, "n_kept"].sum()
        all_rows, original = kept.union(compact.read_archive(spark, warehouse, name)), read_table(spark, landed, name)
        assert all_rows.exceptAll(original).isEmpty() and original.exceptAll(all_rows).isEmpty()
    again = compact.compact_raw_tables(spark, landed, warehouse).toPandas()
    assert (again["n_kept"] == again["n_rows"]).all() and again["n_rows"].sum() == report["n_kept"].sum()


def test_loads_after_a_merge_are_read_and_merged(spark, landed):
    warehouse, night = f"{landed}/warehouse", dt.datetime(2025, 1, 2, 23)
    compact.compact_raw_tables(spark, landed, warehouse)
    kept = _tables(spark, landed, warehouse)[0].where("symbol is not null and ts is not null")
    n_kept, path = kept.count(), table_path(landed, "raw_prices")
    reloaded = kept.orderBy("symbol", "ts").limit(7).selectExpr("* except (close, load_ts)", "1.5 AS close", f"timestamp_ntz'{night}' AS load_ts")
    store.append_rows(reloaded, path, TABLES["raw_prices"])
    assert _tables(spark, landed, warehouse)[0].where("symbol is not null and ts is not null").count() == n_kept + 7
    report = {r.load_date: (r.n_rows, r.n_kept) for r in compact.compact_raw_tables(spark, landed, warehouse).where("table_name = 'raw_prices'").collect()}
    assert report[night.date()] == (7, 7)
    merged = _tables(spark, landed, warehouse)[0].where("symbol is not null and ts is not null")
    assert merged.count() == n_kept and merged.where("close = 1.5").count() == 7


def test_a_merge_that_stops_halfway_changes_nothing(spark, landed, monkeypatch):
    warehouse = f"{landed}/warehouse"

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "commit_run", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        compact.compact_raw_tables(spark, landed, warehouse)
    for name, rows in zip(compact.RAW_TABLES, _tables(spark, landed, warehouse), strict=True):
        assert rows.count() == read_table(spark, landed, name).count()
