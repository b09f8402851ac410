"""Runnable queries: each takes a session and the folder holding the tables.

Every function reads the stored tables it needs from `root`, composes the
operators into one lazy plan and returns the result DataFrame.  Parameters
default to the values the dashboard and the nightly jobs use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import ntz_literal
from tidemark.operators import approx, backtest, correlation, diagnostics, facts, features, model, moves, pooled, quality, sentiment, serving, staging
from tidemark.plans import compact, nightly
from tidemark.schemas import RAW_EARNINGS, RAW_NEWS, RAW_PRICES, TABLES
from tidemark.session import new_workspace, shared_dir
from tidemark.sources import ingest, landing, store, upsert
from tidemark.sources.tables import clear_logs as clear_model_logs
from tidemark.sources.tables import logged_files, read_table, table_path
from tidemark.streaming import queries as streams

DEFAULT_AS_OF = dt.date(2024, 12, 31)
DEFAULT_SYMBOL = "QVX"


def _raw(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "raw_prices"),
        read_table(spark, root, "raw_news"),
        read_table(spark, root, "raw_earnings"),
    )


def _facts(spark: SparkSession, root: str):
    raw_prices, raw_news, raw_earnings = _raw(spark, root)
    return (
        facts.fct_prices_daily(raw_prices),
        facts.fct_news_daily(raw_news),
        facts.fct_earnings(raw_earnings),
    )


def _features(spark: SparkSession, root: str) -> DataFrame:
    return features.features_daily(*_raw(spark, root))


def _training_window(spark: SparkSession, root: str, **options) -> DataFrame:
    return model.training_window(_features(spark, root), raw_prices=read_table(spark, root, "raw_prices"), **options)


def _qc(spark: SparkSession, root: str) -> DataFrame:
    return serving.predictions_with_qc(
        read_table(spark, root, "ml_predictions_daily"), read_table(spark, root, "ml_model_metrics")
    )


# --- staging and facts -------------------------------------------------------

def stg_prices(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_prices(read_table(spark, root, "raw_prices"))


def stg_news(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_news(read_table(spark, root, "raw_news"))


def stg_earnings(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_earnings(read_table(spark, root, "raw_earnings"))


def current_bars(spark: SparkSession, root: str) -> DataFrame:
    return facts.current_bars(read_table(spark, root, "raw_prices"))


def fct_prices_daily(spark: SparkSession, root: str) -> DataFrame:
    return facts.fct_prices_daily(read_table(spark, root, "raw_prices"))


def news_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return facts.news_daily_counts(read_table(spark, root, "raw_news"))


def fct_news_daily(spark: SparkSession, root: str) -> DataFrame:
    return facts.fct_news_daily(read_table(spark, root, "raw_news"))


def fct_earnings(spark: SparkSession, root: str) -> DataFrame:
    return facts.fct_earnings(read_table(spark, root, "raw_earnings"))


def features_daily(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root)


# --- model -------------------------------------------------------------------

def training_window(spark: SparkSession, root: str, lookback_days: int = model.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    return _training_window(spark, root, lookback_days=lookback_days)


def eligible_symbols(spark: SparkSession, root: str, min_rows: int = model.DEFAULT_MIN_ROWS) -> DataFrame:
    return model.eligible_symbols(_training_window(spark, root), min_rows)


def time_split(spark: SparkSession, root: str) -> DataFrame:
    split = model.time_split(_training_window(spark, root))
    return split.select("symbol", "date", "row_no", "is_train")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return model.class_weights(model.time_split(_training_window(spark, root)))


def fit_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    return model.fit_per_symbol(model.time_split(_training_window(spark, root)))


def _checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise df in the shared checkpoint folder and cut its lineage,
    so the fit and the evaluation do not each rebuild the features."""
    shared_dir(spark)
    return df.checkpoint(eager=True)


def train_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    split = _checkpointed(spark, model.time_split(_training_window(spark, root)))
    return model.holdout_metrics(split, model.fit_per_symbol(split))


def score_latest(spark: SparkSession, root: str) -> DataFrame:
    window_rows = _checkpointed(spark, _training_window(spark, root))
    models = model.fit_per_symbol(model.time_split(window_rows))
    return model.score_latest(window_rows, models)


def walk_forward_backtest(spark: SparkSession, root: str) -> DataFrame:
    return backtest.walk_forward_backtest(_features(spark, root))


def replay_nights(spark: SparkSession, root: str) -> DataFrame:
    known = _checkpointed(spark, backtest.features_each_night(*_raw(spark, root)))
    return backtest.replay_nights(known, read_table(spark, root, "ml_predictions_daily"))


def pooled_model(spark: SparkSession, root: str) -> DataFrame:
    window_rows = _checkpointed(spark, _training_window(spark, root))
    return pooled.pooled_signals(window_rows, _checkpointed(spark, model.time_split(window_rows)))


# --- quality -----------------------------------------------------------------

def _relations(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    raw_prices, raw_news, raw_earnings = _raw(spark, root)
    px = facts.fct_prices_daily(raw_prices)
    nw = facts.fct_news_daily(raw_news)
    er = facts.fct_earnings(raw_earnings)
    return {
        "stg_prices": staging.stg_prices(raw_prices),
        "stg_news": staging.stg_news(raw_news),
        "stg_earnings": staging.stg_earnings(raw_earnings),
        "fct_prices_daily": px,
        "fct_news_daily": nw,
        "fct_earnings": er,
        "features_daily": features.join_features(px, nw, er),
    }


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_relations(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(_relations(spark, root))


def quality_report(spark: SparkSession, root: str, layers: tuple[str, ...] = (quality.MART,)) -> DataFrame:
    """The report of the declared checks; raises QualityGateError if any of them fails."""
    report = quality.quality_report(_relations(spark, root), layers)
    return spark.createDataFrame(quality.enforce(report), report.schema)


# --- serving -----------------------------------------------------------------

def latest_predictions(spark: SparkSession, root: str) -> DataFrame:
    return serving.latest_predictions(read_table(spark, root, "ml_predictions_daily"))


def latest_metrics(spark: SparkSession, root: str) -> DataFrame:
    return serving.latest_metrics(read_table(spark, root, "ml_model_metrics"))


def predictions_with_qc(spark: SparkSession, root: str) -> DataFrame:
    return _qc(spark, root).orderBy("symbol")


def quality_filter(spark: SparkSession, root: str, min_auc: float = serving.DEFAULT_MIN_AUC) -> DataFrame:
    return serving.quality_filter(_qc(spark, root), min_auc)


def confidence_band(spark: SparkSession, root: str) -> DataFrame:
    return serving.confidence_band(_qc(spark, root))


def symbol_snapshot(spark: SparkSession, root: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    return serving.symbol_snapshot(_qc(spark, root), symbol)


def signal_kpis(spark: SparkSession, root: str, min_auc: float = serving.DEFAULT_MIN_AUC) -> DataFrame:
    return serving.signal_kpis(_qc(spark, root), min_auc)


def list_symbols(spark: SparkSession, root: str) -> DataFrame:
    return serving.list_symbols(read_table(spark, root, "ml_predictions_daily"))


def signal_leaderboard(spark: SparkSession, root: str, min_auc: float = serving.DEFAULT_MIN_AUC) -> DataFrame:
    return serving.signal_leaderboard(_qc(spark, root), min_auc)


def prediction_history(
    spark: SparkSession, root: str, symbol: str = DEFAULT_SYMBOL, as_of: dt.date = DEFAULT_AS_OF, days: int = 180
) -> DataFrame:
    return serving.prediction_history(read_table(spark, root, "ml_predictions_daily"), symbol, as_of, days)


def metrics_history(spark: SparkSession, root: str, symbol: str | None = None, limit: int = 300) -> DataFrame:
    return serving.metrics_history(read_table(spark, root, "ml_model_metrics"), symbol, limit)


def recent_news(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, symbol: str | None = None,
    days: int = 60, limit: int = 200,
) -> DataFrame:
    articles = facts.news_articles(read_table(spark, root, "raw_news"))
    return serving.recent_news(articles, as_of, symbol, days, limit)


def recent_earnings(spark: SparkSession, root: str, symbol: str | None = None, lookback_quarters: int = 8) -> DataFrame:
    return serving.recent_earnings(facts.fct_earnings(read_table(spark, root, "raw_earnings")), symbol, lookback_quarters)


def metric_trend(spark: SparkSession, root: str) -> DataFrame:
    return serving.metric_trend(read_table(spark, root, "ml_model_metrics"))


def _realized_calls(spark: SparkSession, root: str) -> DataFrame:
    return serving.realized_calls(
        read_table(spark, root, "ml_predictions_daily"), facts.fct_prices_daily(read_table(spark, root, "raw_prices"))
    )


def realized_prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return serving.realized_prediction_accuracy(_realized_calls(spark, root))


def band_calibration(spark: SparkSession, root: str) -> DataFrame:
    return serving.band_calibration(_realized_calls(spark, root))


def realized_auc(spark: SparkSession, root: str) -> DataFrame:
    calls = _realized_calls(spark, root).where(F.col("p_up").isNotNull())
    return model.rank_auc(calls, "symbol", "p_up", "up").select(
        "symbol", F.col("n").alias("n_scored"), "auc"
    )


def recalibrated_signals(spark: SparkSession, root: str) -> DataFrame:
    points = _checkpointed(spark, pooled.calibration_points(_realized_calls(spark, root)))
    return pooled.recalibrated_signals(read_table(spark, root, "ml_predictions_daily"), points)


def signal_returns(spark: SparkSession, root: str) -> DataFrame:
    prices = facts.fct_prices_daily(read_table(spark, root, "raw_prices"))
    return backtest.signal_returns(read_table(spark, root, "ml_predictions_daily"), prices)


# --- diagnostics ---------------------------------------------------------------

def price_bar_violations(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.price_bar_violations(read_table(spark, root, "raw_prices"))


def retry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    raw_prices, raw_news, raw_earnings = _raw(spark, root)
    return diagnostics.retry_duplicates(raw_prices, facts.news_articles(raw_news, require_time=False), raw_earnings)


def late_news_arrivals(spark: SparkSession, root: str, min_delay_days: float = 7) -> DataFrame:
    return diagnostics.late_news_arrivals(facts.news_articles(read_table(spark, root, "raw_news")), min_delay_days)


def unmatched_earnings(spark: SparkSession, root: str) -> DataFrame:
    px, _, er = _facts(spark, root)
    return diagnostics.unmatched_earnings(er, px)


def symbol_coverage(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.symbol_coverage(*_facts(spark, root))


def duplicate_headlines(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.duplicate_headlines(facts.news_articles(read_table(spark, root, "raw_news")))


def dedupe_news_articles(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.dedupe_news_articles(read_table(spark, root, "raw_news"))


def top_news_symbols(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, days: int = 30, k: int = 10
) -> DataFrame:
    return diagnostics.top_news_symbols(read_table(spark, root, "raw_news"), as_of, days, k)


def earnings_surprise_reaction(spark: SparkSession, root: str) -> DataFrame:
    px, _, er = _facts(spark, root)
    return diagnostics.earnings_surprise_reaction(px, er)


def explain_moves(spark: SparkSession, root: str, min_move: float = 0.05) -> DataFrame:
    return moves.explain_moves(*_raw(spark, root), min_move)


def restated_returns(spark: SparkSession, root: str, min_diff: float = 0.001) -> DataFrame:
    return moves.restated_returns(read_table(spark, root, "raw_prices"), min_diff)


def spliced_prices_daily(spark: SparkSession, root: str) -> DataFrame:
    return moves.spliced_prices_daily(read_table(spark, root, "raw_prices"))


def missing_bars(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.missing_bars(fct_prices_daily(spark, root))


def correlated_symbols(spark: SparkSession, root: str, days: int = 365, min_days: int = 60, k: int = 5) -> DataFrame:
    return correlation.correlated_symbols(fct_prices_daily(spark, root), days, min_days, k)


def news_sentiment(spark: SparkSession, root: str, min_articles: int = 20) -> DataFrame:
    return sentiment.news_sentiment(read_table(spark, root, "raw_news"), fct_prices_daily(spark, root), min_articles)


# --- approximate summaries -------------------------------------------------------

def approx_top_news_symbols(spark: SparkSession, root: str) -> DataFrame:
    return approx.heavy_news_symbols(read_table(spark, root, "raw_news"))


def approx_news_symbols_per_day(spark: SparkSession, root: str) -> DataFrame:
    return approx.news_symbols_per_day(read_table(spark, root, "raw_news"))


def feature_staleness(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.feature_staleness(*_facts(spark, root))


def prediction_drift(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.prediction_drift(read_table(spark, root, "ml_predictions_daily"))


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.return_quantiles(facts.fct_prices_daily(read_table(spark, root, "raw_prices")))


# --- loads, merges and landing views ------------------------------------------------

DEFAULT_LOAD_TS = dt.datetime(2025, 1, 2, 23, 0, 0)
DEFAULT_SINCE = dt.datetime(2024, 12, 30, 0, 0, 0)


def _load(spark: SparkSession, root: str, kind: str, load_ts, warehouse: str | None) -> DataFrame:
    """Append one kind of landed responses to its raw table in `warehouse`
    (a fresh run folder by default), writing the quarantine beside it, and
    return the rows appended by this load."""
    warehouse = warehouse or new_workspace(spark, f"load-{kind}")
    responses = read_table(spark, root, f"{kind}_responses")
    if kind == "price":
        rows, problems, schema = ingest.ingest_price_responses(responses, load_ts), ingest.price_problems(responses), RAW_PRICES
    elif kind == "news":
        rows, problems, schema = ingest.ingest_news_responses(responses, load_ts), ingest.news_problems(responses), RAW_NEWS
    else:
        rows, problems, schema = ingest.ingest_earnings_responses(responses, load_ts), ingest.earnings_problems(responses), RAW_EARNINGS
    table = {"price": "raw_prices", "news": "raw_news", "earnings": "raw_earnings"}[kind]
    store.append_rows(problems.withColumn("load_ts", ntz_literal(load_ts)), f"{warehouse}/quarantine")
    store.append_rows(rows, table_path(warehouse, table), schema)
    return read_table(spark, warehouse, table).where(F.col("load_ts") == ntz_literal(load_ts))


def ingest_price_responses(spark: SparkSession, root: str, load_ts=DEFAULT_LOAD_TS, warehouse: str | None = None) -> DataFrame:
    return _load(spark, root, "price", load_ts, warehouse)


def ingest_news_responses(spark: SparkSession, root: str, load_ts=DEFAULT_LOAD_TS, warehouse: str | None = None) -> DataFrame:
    return _load(spark, root, "news", load_ts, warehouse)


def ingest_earnings_responses(spark: SparkSession, root: str, load_ts=DEFAULT_LOAD_TS, warehouse: str | None = None) -> DataFrame:
    return _load(spark, root, "earnings", load_ts, warehouse)


def quarantine_bad_responses(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """List unusable responses and write the list beside the raw tables, apart from those that the loads append to."""
    warehouse = warehouse or new_workspace(spark, "quarantine")
    q = ingest.quarantine(
        read_table(spark, root, "price_responses"),
        read_table(spark, root, "news_responses"),
        read_table(spark, root, "earnings_responses"),
    )
    path = f"{warehouse}/quarantine-lists/{store.new_version()}"
    q.write.parquet(path)
    return spark.read.parquet(path)


def pack_candles(spark: SparkSession, root: str) -> DataFrame:
    return landing.pack_candles(read_table(spark, root, "raw_prices"))


def news_window(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, days_back: int = 30) -> DataFrame:
    return landing.news_window(read_table(spark, root, "raw_news"), as_of, days_back)


def _merge(spark: SparkSession, table_dir: str, merged: DataFrame) -> DataFrame:
    store.publish(merged, table_dir)
    return store.read_published(spark, table_dir)


def upsert_raw_prices(spark: SparkSession, root: str, load_ts=DEFAULT_LOAD_TS, warehouse: str | None = None) -> DataFrame:
    """Merge tonight's candles into the price history and publish it; the
    stored history is the last published merge, else the raw table."""
    table_dir = f"{warehouse or new_workspace(spark, 'upsert')}/prices_current"
    history = store.read_published(spark, table_dir)
    if history is None:
        history = read_table(spark, root, "raw_prices")
    merged = upsert.merge_prices(history, read_table(spark, root, "price_responses"), load_ts)
    return _merge(spark, table_dir, merged)


def upsert_raw_earnings(spark: SparkSession, root: str, load_ts=DEFAULT_LOAD_TS, warehouse: str | None = None) -> DataFrame:
    table_dir = f"{warehouse or new_workspace(spark, 'upsert')}/earnings_current"
    history = store.read_published(spark, table_dir)
    if history is None:
        history = read_table(spark, root, "raw_earnings")
    merged = upsert.merge_earnings(history, read_table(spark, root, "earnings_responses"), load_ts)
    return _merge(spark, table_dir, merged)


def upsert_raw_news(spark: SparkSession, root: str, load_ts=DEFAULT_LOAD_TS, warehouse: str | None = None) -> DataFrame:
    table_dir = f"{warehouse or new_workspace(spark, 'upsert')}/news_articles"
    history = store.read_published(spark, table_dir)
    if history is None:
        history = upsert.news_history_from_raw(read_table(spark, root, "raw_news"))
    merged = upsert.merge_news(history, read_table(spark, root, "news_responses"), load_ts)
    return _merge(spark, table_dir, merged)


def compact_raw_tables(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return compact.compact_raw_tables(spark, root, warehouse or new_workspace(spark, "warehouse"))


# --- nightly plans -----------------------------------------------------------------------

def nightly_transform(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    warehouse = warehouse or new_workspace(spark, "warehouse")
    return nightly.nightly_transform(*_raw(spark, root), warehouse)


def train_and_predict(
    spark: SparkSession, root: str, run_ts=DEFAULT_LOAD_TS, model_version: str = "v1", warehouse: str | None = None
) -> DataFrame:
    """Transform (gated by the mart checks), then train and append both logs."""
    warehouse = warehouse or new_workspace(spark, "warehouse")
    return _train_and_log(nightly.nightly_transform(*_raw(spark, root), warehouse), warehouse, run_ts, model_version)


def _train_and_log(feats: DataFrame, warehouse: str, run_ts, model_version: str) -> DataFrame:
    run_dir = f"{warehouse}/runs/{store.new_version()}-{model_version}"
    logs = [table_path(warehouse, name) for name in ("ml_model_metrics", "ml_predictions_daily")]
    return nightly.train_and_predict(feats, run_dir, *logs, run_ts, model_version)


def nightly_run(
    spark: SparkSession, root: str, run_ts=DEFAULT_LOAD_TS, model_version: str = "v1", clear_logs: bool = False,
    warehouse: str | None = None,
) -> DataFrame:
    """The whole night: load the landed responses, rebuild and check the
    features, train, log, and return the latest signals with their metrics.

    New rows go to tables of the same names in `warehouse`, which may be
    `root` itself; any query reads both when given [root, warehouse].  A failed
    check raises before anything is trained or logged.  With clear_logs, what
    both logs held before this run no longer counts.
    """
    warehouse = warehouse or new_workspace(spark, "night")
    folders = list(dict.fromkeys([root, warehouse]))
    responses = [read_table(spark, root, f"{kind}_responses") for kind in ("price", "news", "earnings")]
    store.append_rows(ingest.quarantine(*responses).withColumn("load_ts", ntz_literal(run_ts)), f"{warehouse}/quarantine")
    for name, rows in ingest.tonights_rows(*responses, run_ts).items():
        store.append_rows(rows, table_path(warehouse, name), TABLES[name])
    before = logged_files(spark, folders) if clear_logs else []
    _train_and_log(nightly.nightly_transform(*_raw(spark, folders), warehouse), warehouse, run_ts, model_version)
    if before:
        clear_model_logs(spark, warehouse, before)
    return _qc(spark, folders)


def incremental_features(spark: SparkSession, root: str, since=DEFAULT_SINCE, warehouse: str | None = None) -> DataFrame:
    """Publish a full rebuild if none exists, then refresh touched symbols."""
    warehouse = warehouse or new_workspace(spark, "warehouse")
    raw = _raw(spark, root)
    if nightly.published_features(spark, warehouse) is None:
        nightly.nightly_transform(*raw, warehouse)
    return nightly.incremental_features(*raw, since, warehouse)


# --- streaming ---------------------------------------------------------------------------------

def _run_stream(spark: SparkSession, start, read, root: str, name: str) -> DataFrame:
    """Run a streaming job over everything that has landed, then read it."""
    out_dir = new_workspace(spark, f"stream-{name}")
    query = start(spark, root, out_dir, available_now=True)
    query.awaitTermination()
    return read(spark, out_dir)


def stream_news_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return _run_stream(spark, streams.start_news_daily_counts, streams.read_news_daily_counts, root, "news-counts")


def stream_latest_predictions(spark: SparkSession, root: str) -> DataFrame:
    return _run_stream(spark, streams.start_latest_predictions, streams.read_latest_predictions, root, "latest-predictions")


def stream_news_responses(spark: SparkSession, root: str) -> DataFrame:
    return _run_stream(spark, streams.start_news_responses, streams.read_news_responses, root, "news-responses")


def stream_price_responses(spark: SparkSession, root: str) -> DataFrame:
    return _run_stream(spark, streams.start_price_responses, streams.read_price_responses, root, "price-responses")


def stream_price_returns(spark: SparkSession, root: str) -> DataFrame:
    return _run_stream(spark, streams.start_price_returns, streams.read_price_returns, root, "price-returns")
