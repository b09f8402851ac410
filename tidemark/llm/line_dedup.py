"""Removal of lines that many documents share.

Two Bloom filters find the keys that may occur in more than one document.  Only the
occurrences of these keys are shuffled, where they are counted exactly; the texts are
then joined with the digests of the lines that they lose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import plain
from tidemark.llm.by_text import join_by_text, text_id
from tidemark.llm.repeats import twice_seen

EDGES = b" \t\n\x0b\x0c\r"
PARTS = 32


def _keys(text: bytes) -> list[bytes]:
    return [line.strip(EDGES) for line in text.lower().split(b"\n")]


def _digests(text: bytes) -> np.ndarray:
    """A digest for each line; 0 where nothing is left of it."""
    return np.array([xxhash.xxh3_64_intdigest(key) if key else 0 for key in _keys(text)], np.uint64)


def drop_common_lines(
    docs: DataFrame, text: str = "text", min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """`docs` without the lines whose key is found in at least `min_documents` rows.

    A line's key is the line without white space at both ends, A-Z in lower case; lines with an
    empty key stay.  With `keep_first` the text whose digest is least keeps its first copy of a line.
    `text` holds the remaining lines, `n_lines` and `n_dropped` the lines before and those lost.
    A null text counts as one empty line.  Every row is a document, also one that
    repeats another; rows with equal texts are treated alike.
    """
    docs = docs.drop("n_lines", "n_dropped")
    texts = docs.select(F.col(text).alias("text"))

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.unique(_digests(row)) for row in plain(batch.column(0), pa.binary()).to_pylist()]
            yield _lists("digests", [row[row > 0] for row in rows])

    suspected = docs.sparkSession.sparkContext.broadcast(twice_seen(texts, find=distinct))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = plain(batch.column(0), pa.binary()).to_pylist()
            ids, digests = [], []
            for row in rows:
                found = np.unique(_digests(row))
                found = found[found > 0]
                digests.append(found[suspected.value(found)])
                ids.append(text_id(row))
            counts = [len(x) for x in digests]
            flat = np.concatenate([*digests, np.zeros(0, np.uint64)]).view(np.int64)
            at = np.repeat(np.arange(len(rows)), counts)
            columns = [pa.array(ids, pa.binary()).take(pa.array(at)), pa.array(flat)]
            yield pa.RecordBatch.from_arrays(columns, ["text_id", "digest"])

    found = texts.mapInArrow(suspects, "text_id binary, digest bigint")
    found = found.groupBy("digest", "text_id").agg(F.count("*").alias("n"))  # copies of a text are alike
    common = found.groupBy("digest").agg(F.sum("n").alias("documents"), F.min("text_id").alias("first"))
    common = common.where(F.col("documents") >= min_documents)
    # One line may be in a large share of all texts, so its occurrences are dealt to several tasks.
    found = found.withColumn("part", F.expr(f"pmod(xxhash64(text_id), {PARTS})"))
    common = common.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(PARTS - 1).cast("bigint"))))
    lost = found.join(common, ["digest", "part"]).groupBy("text_id")
    keeps = F.col("first") == F.col("text_id") if keep_first else F.lit(False)
    lost = lost.agg(F.collect_list(F.struct("digest", keeps.alias("kept"))).alias("_lost"))

    joined = join_by_text(docs, text, lost.select("text_id", F.col("_lost").alias("found")))
    fields = [T.StructField(f.name, T.StringType()) if f.name == text else f for f in docs.schema.fields]
    schema = T.StructType([*fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    return joined.mapInArrow(_without_lost(text), schema)


def _lists(name: str, rows: list[np.ndarray]) -> pa.RecordBatch:
    offsets = np.cumsum([0, *map(len, rows)])
    flat = np.concatenate([*rows, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))], [name])


def _without_lost(text: str):
    def cut(row: bytes, lost: list[dict]) -> tuple[bytes, int, int]:
        lines = row.split(b"\n")
        if not lost:
            return row, len(lines), 0
        kept = {x["digest"] for x in lost if x["kept"]}
        gone = {x["digest"] for x in lost}
        left = []
        for line, digest in zip(lines, _digests(row).view(np.int64).tolist(), strict=True):
            if digest not in gone or digest in kept:
                left.append(line)
                kept.discard(digest)
        return b"\n".join(left), len(lines), len(lines) - len(left)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            rows = plain(batch.column(at), pa.binary()).to_pylist()
            results = [cut(row, lost) for row, lost in zip(rows, batch.column(batch.num_columns - 1).to_pylist(), strict=True)]
            columns = batch.columns[:-1]
            columns[at] = pa.array([r[0] for r in results], pa.binary()).cast(pa.string())
            counts = [pa.array([r[i] for r in results], pa.int64()) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays([*columns, *counts], [*batch.schema.names[:-1], "n_lines", "n_dropped"])

    return run
