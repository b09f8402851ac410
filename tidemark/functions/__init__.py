"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from tidemark.functions.columns import (
    article_fields,
    article_key,
    band_of,
    epoch_to_utc,
    finite_or_null,
    hours_between,
    nan_to_null,
    ntz_epoch_micros,
    ntz_literal,
    percent_2dp,
    round_half_even_2dp,
    sigmoid,
    utc_date_of_epoch,
)
