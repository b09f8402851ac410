"""Streaming jobs over tables that grow by appended files.

Sources are folders of Parquet files read with an explicit schema; the
checkpoint folder records which files each micro-batch consumed and the
state of the stateful operators, so a stopped query restarts where it left
off.  Every job's final result equals its batch counterpart over the whole
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tidemark.functions import ntz_epoch_micros
from tidemark.operators.facts import news_articles
from tidemark.schemas import TABLES
from tidemark.streaming.price_state import OUTPUT, PriceReturns
from tidemark.streaming.sink import batch_log_writer, fold_latest, read_log, write_batch


# Columns of the logs that the streams write, besides batch_id.
NEWS_COUNTS = "symbol string, date date, articles_1d bigint"
LATEST_PREDICTIONS = "symbol string, date date, p_up double, pred_label int, model_version string"
ARTICLES = "symbol string, article_id bigint, published_at timestamp_ntz, headline string, first_fetched_at timestamp_ntz"
BARS = "symbol string, ts bigint, open double, high double, low double, close double, volume double, load_ts timestamp_ntz"

# Keyed state that is read in parts needs a store with column families.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table `name` in `folder`: name.parquet, which
    may be a file or a folder of part files, and files name-<anything>.parquet."""
    reader: DataStreamReader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{name}{{.parquet,-*.parquet}}")


def _start(df: DataFrame, write, checkpoint: str, available_now: bool, mode: str = "update") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- news counts -------------------------------------------------------------------

def start_news_daily_counts(
    spark: SparkSession, folder: str, out_dir: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Distinct articles per symbol and UTC date, updated as rows arrive.

    Streaming deduplication on (symbol, date, article) keeps every seen article in
    the checkpointed state, so reloads, retries and late copies count once;
    the aggregation re-emits only the (symbol, date) counts that changed,
    including past dates reached by late articles.
    """
    arts = news_articles(stream_table(spark, folder, "raw_news", max_files_per_trigger)).select(
        "symbol", F.to_date("published_at").alias("date"), "article"
    )
    counts = arts.dropDuplicates(["symbol", "date", "article"]).groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("articles_1d")
    )
    return _start(counts, batch_log_writer(f"{out_dir}/log", NEWS_COUNTS, ["symbol", "date"]), f"{out_dir}/_checkpoint", available_now)


def read_news_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return fold_latest(read_log(spark, f"{out_dir}/log", NEWS_COUNTS), ["symbol", "date"], ["articles_1d"])


# --- latest predictions ----------------------------------------------------------------

def start_latest_predictions(
    spark: SparkSession, folder: str, out_dir: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Each symbol's newest prediction (date, then insertion), kept current
    by a streaming max over the ordered struct, whatever the arrival order."""
    preds = stream_table(spark, folder, "ml_predictions_daily", max_files_per_trigger)
    best = preds.groupBy("symbol").agg(
        F.max(F.struct("date", "inserted_at", "p_up", "pred_label", "model_version")).alias("r")
    ).select("symbol", "r.date", "r.p_up", "r.pred_label", "r.model_version")
    return _start(best, batch_log_writer(f"{out_dir}/log", LATEST_PREDICTIONS, ["symbol"]), f"{out_dir}/_checkpoint", available_now)


def read_latest_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    log = read_log(spark, f"{out_dir}/log", LATEST_PREDICTIONS)
    folded = fold_latest(log, ["symbol"], ["date", "p_up", "pred_label", "model_version"])
    return folded.select("date", "symbol", "p_up", "pred_label", "model_version")


# --- news responses -----------------------------------------------------------------------


def read_news_responses(spark: SparkSession, out_dir: str) -> DataFrame:
    return fold_latest(
        read_log(spark, f"{out_dir}/log", ARTICLES), ["symbol", "article_id"], ["published_at", "headline", "first_fetched_at"]
    )


# --- price responses ------------------------------------------------------------------------


def read_price_responses(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_log(spark, f"{out_dir}/bars", BARS).drop("batch_id")


# --- price returns ------------------------------------------------------------------------------

PRICE_FACT_COLUMNS = ["symbol", "date", "close", "ret_d1", "ret_5d", "vol_20d"]


def start_price_returns(
    spark: SparkSession, folder: str, out_dir: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep the daily price fact current as bars land.

    Every symbol's bars are kept in the checkpointed state.  A batch computes the rows whose returns
    or windows its bars change, late and corrected ones included, and logs them.
    """
    bars = stream_table(spark, folder, "raw_prices", max_files_per_trigger).where("symbol is not null and ts is not null")
    bars = bars.select("symbol", "ts", "close", ntz_epoch_micros("load_ts").alias("load_ts"))
    fact = bars.groupBy("symbol").transformWithStateInPandas(PriceReturns(), OUTPUT, "Update", "None")
    write = batch_log_writer(f"{out_dir}/fact", OUTPUT, ["symbol", "date"])
    before = spark.conf.get(STATE_STORE[0], None)
    spark.conf.set(*STATE_STORE)  # a query keeps the settings that it is started with
    try:
        return _start(fact, write, f"{out_dir}/_checkpoint", available_now)
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE[0])
        else:
            spark.conf.set(STATE_STORE[0], before)


def read_price_returns(spark: SparkSession, out_dir: str) -> DataFrame:
    return fold_latest(read_log(spark, f"{out_dir}/fact", OUTPUT), ["symbol", "date"], PRICE_FACT_COLUMNS[2:]).select(*PRICE_FACT_COLUMNS)
