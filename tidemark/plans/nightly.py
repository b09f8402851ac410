"""The nightly plans.

Intermediate results are written to the run's folder in shared storage and
read back, which cuts lineage (an executor lost late in the run does not
replay the whole pipeline) and lets the quality gate inspect exactly the rows
that will be published.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import ntz_literal
from tidemark.operators import facts, features, model, quality, staging
from tidemark.schemas import ML_MODEL_METRICS, ML_PREDICTIONS_DAILY
from tidemark.sources import store

STAGING_RELATIONS = ["stg_prices", "stg_news", "stg_earnings"]
MART_RELATIONS = ["fct_prices_daily", "fct_news_daily", "fct_earnings", "features_daily"]


# The published feature table lies in this many parts by symbol, which can be replaced one by one.
FEATURE_BUCKETS = 64
BUCKET = f"int(pmod(xxhash64(symbol), {FEATURE_BUCKETS}))"


def _write_version(df: DataFrame, table_dir: str, version: str) -> DataFrame:
    path = f"{table_dir}/data/{version}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _by_bucket(features_table: DataFrame) -> DataFrame:
    """The rows with their bucket, dealt so that each bucket is written as one file."""
    return features_table.withColumn("bucket", F.expr(BUCKET)).repartition("bucket")


def _write_buckets(rows: DataFrame, warehouse: str, version: str) -> DataFrame:
    """Write rows of _by_bucket as a version of the feature table, and read them back without the bucket."""
    path = f"{relation_dir(warehouse, 'features_daily')}/data/{version}"
    rows.write.partitionBy("bucket").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).drop("bucket")


def relation_dir(warehouse: str, relation: str) -> str:
    layer = "staging" if relation in STAGING_RELATIONS else "mart"
    return f"{warehouse}/{layer}/{relation}"


def nightly_transform(
    raw_prices: DataFrame,
    raw_news: DataFrame,
    raw_earnings: DataFrame,
    warehouse: str,
    gate_layers: tuple[str, ...] = (quality.MART,),
) -> DataFrame:
    """Rebuild staging, facts and features from the raw tables, check them
    and publish every relation as a new version (full refresh).

    All relations are written as uncommitted versions first, counting NULLs on
    the way; the other checks of `gate_layers` run on the written rows; only if every check
    passes are the versions marked current.  On a failure QualityGateError
    is raised and the previously published tables stay current.
    """
    spark = raw_prices.sparkSession
    version = store.new_version()
    written: dict[str, DataFrame] = {}
    seen: dict[str, Observation] = {}
    for name, df in [
        ("stg_prices", staging.stg_prices(raw_prices)),
        ("stg_news", staging.stg_news(raw_news)),
        ("stg_earnings", staging.stg_earnings(raw_earnings)),
        ("fct_prices_daily", facts.fct_prices_daily(raw_prices)),
        ("fct_news_daily", facts.fct_news_daily(raw_news)),
        ("fct_earnings", facts.fct_earnings(raw_earnings)),
    ]:
        df, seen[name] = quality.count_nulls_on_write(df, name)
        written[name] = _write_version(df, relation_dir(warehouse, name), version)
    feats = features.join_features(written["fct_prices_daily"], written["fct_news_daily"], written["fct_earnings"])
    feats, seen["features_daily"] = quality.count_nulls_on_write(_by_bucket(feats), "features_daily")
    written["features_daily"] = _write_buckets(feats, warehouse, version)

    nulls = {name: observation.get for name, observation in seen.items()}
    quality.enforce(quality.quality_report(written, gate_layers, nulls))

    store.commit_run(spark, warehouse, STAGING_RELATIONS + MART_RELATIONS, version)
    return written["features_daily"]


def published_features(spark: SparkSession, warehouse: str) -> DataFrame | None:
    """The newest full version, with the buckets that were replaced since in place of its own."""
    rows = _published_buckets(spark, warehouse)
    return None if rows is None else rows.drop("bucket")


def _published_buckets(spark: SparkSession, warehouse: str) -> DataFrame | None:
    version = store.current_version(spark, warehouse, "features_daily")
    if version is None:
        return None
    current = {bucket: version for bucket in range(FEATURE_BUCKETS)} | store.current_buckets(spark, warehouse, "features_daily", version)
    parts = []
    for version in sorted(set(current.values())):  # at most one for each bucket
        rows = spark.read.parquet(f"{relation_dir(warehouse, 'features_daily')}/data/{version}")
        parts.append(rows.where(F.col("bucket").isin([bucket for bucket, newest in current.items() if newest == version])))
    return reduce(DataFrame.unionByName, parts)


def train_and_predict(
    features_table: DataFrame,
    run_dir: str,
    metrics_log: str,
    predictions_log: str,
    run_ts,
    model_version: str = "v1",
    lookback_days: int = model.DEFAULT_LOOKBACK_DAYS,
    min_rows: int = model.DEFAULT_MIN_ROWS,
) -> DataFrame:
    """Train every eligible symbol, append its metrics to the metrics log and
    the latest-date predictions to the prediction log, both stamped run_ts.

    The split rows and the models are written to run_dir and read back, so
    the fit runs once although metrics and scoring both use it.  Returns the
    appended prediction rows.
    """
    spark = features_table.sparkSession
    window_rows = model.training_window(features_table, lookback_days)
    window_rows.write.mode("overwrite").parquet(f"{run_dir}/window")
    window_rows = spark.read.parquet(f"{run_dir}/window")

    split = model.time_split(window_rows, min_rows)
    split.write.mode("overwrite").parquet(f"{run_dir}/split")
    split = spark.read.parquet(f"{run_dir}/split")

    model.fit_per_symbol(split).write.mode("overwrite").parquet(f"{run_dir}/models")
    models = spark.read.parquet(f"{run_dir}/models")

    stamp = ntz_literal(run_ts)
    metrics = model.holdout_metrics(split, models).select(
        stamp.alias("trained_at"), "symbol", "auc", "accuracy", "n_rows", F.lit(model_version).alias("model_version")
    )
    store.append_rows(metrics, metrics_log, ML_MODEL_METRICS)

    preds = model.score_latest(window_rows, models).select(
        "date", "symbol", "p_up", "pred_label", F.lit(model_version).alias("model_version"), stamp.alias("inserted_at")
    )
    preds.write.mode("overwrite").parquet(f"{run_dir}/predictions")
    appended = spark.read.parquet(f"{run_dir}/predictions")
    store.append_rows(appended, predictions_log, ML_PREDICTIONS_DAILY)
    return appended


def touched_symbols(raw_prices: DataFrame, raw_news: DataFrame, raw_earnings: DataFrame, since) -> DataFrame:
    """Symbols with any raw row loaded after `since`."""
    cut = ntz_literal(since)
    parts = [t.where(F.col("load_ts") > cut).where(F.col("symbol").isNotNull()).select("symbol")
             for t in (raw_prices, raw_news, raw_earnings)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


def incremental_features(
    raw_prices: DataFrame,
    raw_news: DataFrame,
    raw_earnings: DataFrame,
    since,
    warehouse: str,
) -> DataFrame:
    """Recompute the features of symbols touched after `since` from all
    their raw rows and replace those symbols' rows in the published table.

    The semi-join on the touched symbols is applied to the raw scans, so
    untouched symbols are never windowed or joined.  Only the buckets of touched
    symbols are written again; all other files of the table stay as they are.  Returns the
    recomputed rows (identical to a full rebuild for those symbols).
    """
    spark = raw_prices.sparkSession
    table_dir, version = relation_dir(warehouse, "features_daily"), store.new_version()
    # Written once: a load that lands during the run must not change which symbols are replaced.
    touched = _write_version(touched_symbols(raw_prices, raw_news, raw_earnings, since), f"{table_dir}/touched", version)
    only = [t.join(touched, "symbol", "left_semi") for t in (raw_prices, raw_news, raw_earnings)]
    fresh = _write_version(features.features_daily(*only), f"{table_dir}/delta", version)

    buckets = [row[0] for row in touched.select(F.expr(BUCKET)).distinct().collect()]
    previous = _published_buckets(spark, warehouse)
    if previous is None:
        _write_buckets(_by_bucket(fresh), warehouse, version)
        store.commit_run(spark, warehouse, ["features_daily"], version)
    elif buckets:
        kept = previous.where(F.col("bucket").isin(buckets)).drop("bucket").join(touched, "symbol", "left_anti")
        _write_buckets(_by_bucket(kept.unionByName(fresh)), warehouse, version)
        store.commit_run(spark, warehouse, ["features_daily"], version, buckets)
    return fresh
