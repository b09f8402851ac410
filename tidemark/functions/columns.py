"""Scalar column helpers.

Each helper returns a Column built from Spark's built-in functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schemas import ARTICLE_FIELDS

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_utc(seconds: Column | str) -> Column:
    """Epoch seconds as a zone-free UTC timestamp, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", _col(seconds), epoch)


def utc_date_of_epoch(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds, by integer day arithmetic."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86400)).cast("int"))


def ntz_literal(value) -> Column:
    """A zone-free timestamp literal from a datetime, an ISO string or a
    Column.  A Python datetime is written out as text first: F.lit on a
    datetime would pass through the session time zone."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def ntz_epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-free timestamp,
    computed from its calendar fields so no session zone (and no daylight
    saving gap) is involved."""
    t = _col(ts)
    day_micros = F.unix_date(F.to_date(t)).cast("long") * F.lit(86_400_000_000)
    clock = (F.hour(t) * 3600 + F.minute(t) * 60).cast("long") * F.lit(1_000_000)
    seconds = (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")
    return day_micros + clock + seconds


def hours_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in hours as a double, for zone-free timestamps."""
    return (ntz_epoch_micros(end) - ntz_epoch_micros(start)) / F.lit(3.6e9)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value passes unchanged."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def finite_or_null(c: Column | str) -> Column:
    """NULL for NaN and for positive or negative infinity."""
    x = _col(c)
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(x)


def round_half_even_2dp(c: Column | str) -> Column:
    """Round a double to 2 decimals, halves to even on the binary value.

    rint(x * 100) / 100 rounds the scaled double the way NumPy does, so
    1.015 becomes 1.01 and 0.125 becomes 0.12.
    """
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0)


def percent_2dp(p: Column | str) -> Column:
    """A probability shown as a percentage with two decimals."""
    return round_half_even_2dp(_col(p) * F.lit(100.0))


# Confidence bands of a probability of a rise, from the highest threshold down.
BAND_THRESHOLDS = [("STRONG", 0.70), ("MODERATE", 0.60)]
BAND_FLOOR = "WEAK"


def band_of(p: Column | str) -> Column:
    """STRONG, MODERATE or WEAK by probability of a rise; NULL for NULL or NaN.

    Bands are one-sided: a confident call of a fall is still WEAK.
    """
    x = _col(p)
    expr = F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string"))
    for name, threshold in BAND_THRESHOLDS:
        expr = expr.when(x >= F.lit(threshold), F.lit(name))
    return expr.otherwise(F.lit(BAND_FLOOR))


def sigmoid(z: Column | str) -> Column:
    """Logistic function 1 / (1 + exp(-z)); saturates to 0 or 1 without error."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(z)))


def article_fields(payload: Column | str) -> Column:
    """The article JSON's id, datetime, headline, source and url as a struct.

    Malformed JSON or a field of the wrong JSON type gives NULL for that field.
    """
    return F.from_json(_col(payload), ARTICLE_FIELDS)


def article_key(article_id: Column | str, payload: Column | str) -> Column:
    """Identity of an article within a symbol: its provider id, or the whole
    payload when the id is missing."""
    aid = _col(article_id)
    return F.struct(
        aid.alias("id"),
        F.when(aid.isNull(), _col(payload)).alias("payload"),
    )
