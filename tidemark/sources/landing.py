"""Provider-shaped views of stored data: packed candles and the news fetch window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import ntz_literal
from tidemark.operators.facts import current_bars


def pack_candles(raw_prices: DataFrame) -> DataFrame:
    """Each symbol's current bars as one candle payload of parallel arrays,
    ts ascending, NaN written as NULL.

    One group per symbol holds that symbol's distinct bars, a number bounded
    by its trading calendar; the bars are deduplicated (with map-side
    partial aggregation) before they are grouped.
    """
    bars = current_bars(raw_prices)
    packed = bars.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("ts", "open", "high", "low", "close", "volume"))).alias("b")
    )
    return packed.select(
        "symbol",
        F.lit("ok").alias("status"),
        F.col("b.ts").alias("t"),
        F.col("b.open").alias("o"),
        F.col("b.high").alias("h"),
        F.col("b.low").alias("l"),
        F.col("b.close").alias("c"),
        F.col("b.volume").alias("v"),
    )


def candles_as_responses(packed: DataFrame, fetched_at) -> DataFrame:
    """Packed candles rendered as landed responses (symbol, payload,
    fetched_at), the input the price load reads."""
    payload = F.to_json(
        F.struct(F.col("status").alias("s"), "t", "o", "h", "l", "c", "v"), {"ignoreNullFields": "false"}
    )
    return packed.select("symbol", payload.alias("payload"), ntz_literal(fetched_at).alias("fetched_at"))


def news_window(raw_news: DataFrame, as_of: dt.date, days_back: int = 30) -> DataFrame:
    """Raw news rows whose UTC publication date lies from as_of - days_back
    to as_of inclusive, unchanged and with repeats.  Expressed as a range on
    published_at so the bound reaches the Parquet scan."""
    start = F.date_sub(F.lit(as_of), days_back).cast("timestamp_ntz")
    end = F.date_add(F.lit(as_of), 1).cast("timestamp_ntz")
    return raw_news.where((F.col("published_at") >= start) & (F.col("published_at") < end))
