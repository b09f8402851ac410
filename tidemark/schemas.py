"""Explicit schemas of every stored table; nothing is inferred at read time.

Timestamps are zone-free (timestamp_ntz) and hold UTC wall-clock time, so
results never depend on the session time zone.
"""

from pyspark.sql import types as T

RAW_PRICES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("raw_payload", T.StringType()),
    T.StructField("load_ts", T.TimestampNTZType()),
])

RAW_NEWS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("headline", T.StringType()),
    T.StructField("sentiment", T.DoubleType()),
    T.StructField("raw_payload", T.StringType()),
    T.StructField("load_ts", T.TimestampNTZType()),
])

RAW_EARNINGS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("actual_eps", T.DoubleType()),
    T.StructField("consensus_eps", T.DoubleType()),
    T.StructField("surprise_pct", T.DoubleType()),
    T.StructField("raw_payload", T.StringType()),
    T.StructField("load_ts", T.TimestampNTZType()),
])

RESPONSES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

ML_MODEL_METRICS = T.StructType([
    T.StructField("trained_at", T.TimestampNTZType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("auc", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("model_version", T.StringType()),
])

ML_PREDICTIONS_DAILY = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("p_up", T.DoubleType()),
    T.StructField("pred_label", T.IntegerType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("inserted_at", T.TimestampNTZType()),
])

TABLES = {
    "raw_prices": RAW_PRICES,
    "raw_news": RAW_NEWS,
    "raw_earnings": RAW_EARNINGS,
    "price_responses": RESPONSES,
    "news_responses": RESPONSES,
    "earnings_responses": RESPONSES,
    "ml_model_metrics": ML_MODEL_METRICS,
    "ml_predictions_daily": ML_PREDICTIONS_DAILY,
}

# Fields read from a news article's JSON.  Integers must be JSON integers:
# a float or quoted id does not count as a provider article id.
ARTICLE_FIELDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("datetime", T.LongType()),
    T.StructField("headline", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("url", T.StringType()),
])

# The six model inputs, in the order the coefficients follow.
FEATURES = ["ret_d1", "ret_5d", "vol_20d", "articles_1d", "articles_3d", "surprise_pct"]
