"""Joins findings to documents by a digest of the text, which needs no unique document ids."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import plain


def text_id(text: bytes) -> bytes:
    return xxhash.xxh3_128_digest(text)


def join_by_text(
    docs: DataFrame, text: str, findings: DataFrame, key: Callable[[bytes], bytes] = text_id, keep: list[str] | None = None, name: str | None = None
) -> DataFrame:
    """`docs`, or its columns `keep`, with a last column `_found`: the `found` of each text's `text_id`, or null.

    `key` makes the id of a text, which stays as column `name` if that is given.  A null text counts as empty.  Many rows may have one text;
    `findings` has each id once.
    """
    keep = docs.columns if keep is None else keep

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = plain(batch.column(batch.schema.get_field_index(text)), pa.binary())
            ids = pa.array([key(row) for row in rows.to_pylist()], pa.binary())
            kept = batch.select(keep)
            yield pa.RecordBatch.from_arrays([*kept.columns, ids], [*keep, "_text_id"])

    schema = T.StructType([*[docs.schema[name] for name in keep], T.StructField("_text_id", T.BinaryType())])
    # Spark deals the rows of a frequent text to several tasks only if both sides are shuffled for this join.
    # Findings grouped by text_id would not be; the substring, which is the whole id, hides that grouping.
    found = findings.select(F.expr("substring(text_id, 1)").alias("_text_id"), F.col("found").alias("_found"))
    joined = docs.mapInArrow(named, schema).join(found, "_text_id", "left")
    return joined.select(*[f"`{column}`" for column in keep], *([F.col("_text_id").alias(name)] if name else []), "_found")
