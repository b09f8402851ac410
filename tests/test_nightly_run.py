"""A whole night's run, whose later steps and queries read what it wrote."""

import datetime as dt
from tidemark import jobs
from tidemark.schemas import RESPONSES
from tidemark.sources.tables import read_table

RUN = dt.datetime(2025, 1, 2, 23)


def test_a_night_feeds_the_dashboard(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    signals = jobs.nightly_run(spark, root, warehouse=scratch)
    both = [root, scratch]
    new = read_table(spark, scratch, "ml_predictions_daily").collect()
    assert new and {(r.inserted_at, r.date) for r in new} == {(RUN, max(r.date for r in new))}
    assert max(r.date for r in new) == dt.date(2025, 1, 2)  # a day that only tonight's responses have
    assert {r.trained_at for r in read_table(spark, scratch, "ml_model_metrics").collect()} == {RUN}
    assert spark.read.json(f"{scratch}/commits/*").select("version").distinct().count() == 1

    latest = {r.symbol: r.p_up for r in signals.collect()}
    assert all(latest[r.symbol] == r.p_up for r in new)
    assert set(latest) == {r.symbol for r in read_table(spark, both, "ml_predictions_daily").collect()}
    assert {r.symbol for r in jobs.signal_leaderboard(spark, both, min_auc=0.0).collect()} & {r.symbol for r in new}
    assert jobs.features_daily(spark, both).where("date = '2025-01-02'").count() > 0

    # A second run under the same stamp replaces the logs, too.
    cleared = jobs.nightly_run(spark, root, model_version="v9", clear_logs=True, warehouse=scratch)
    assert {r.symbol for r in cleared.collect()} == {r.symbol for r in new}
    for log in ("ml_predictions_daily", "ml_model_metrics"):
        assert {r.model_version for r in read_table(spark, both, log).collect()} == {"v9"}
        assert read_table(spark, root, log).count() > 0


def test_listing_bad_responses_keeps_the_loads_own_lists(spark, scratch):
    # Made-up responses: one of each kind is missing.
    for kind in ("price", "news", "earnings"):
        spark.createDataFrame([("AAA", None, RUN), ("BBB", "null", RUN)], RESPONSES).write.parquet(f"{scratch}/landed/{kind}_responses.parquet")
    jobs.ingest_news_responses(spark, f"{scratch}/landed", warehouse=scratch)
    for _ in range(2):
        assert jobs.quarantine_bad_responses(spark, f"{scratch}/landed", warehouse=scratch).where("symbol = 'AAA'").count() == 3
    assert [(r.source, r.symbol) for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == [("news", "AAA")]
