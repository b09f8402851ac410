"""Packing documents into sequences of a fixed length without conflicts.

Each document goes to the fullest sequence that still has room and holds neither its source
nor a copy of it.  Open sequences are kept in order of the room left and carry bitmaps of
their sources and copy groups; the search goes on from the tightest fit until one is free of
conflicts.  Documents are dealt to shards at random and every shard is packed by itself.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import plain
from tidemark.llm.licenses import words_of
from tidemark.llm.similarity import sequence_id

SHARD_PIECES = 4096


def _bits(values: list) -> list[int]:
    """One bit for each value that occurs more than once; 0 for others and for null."""
    several = {value: 0 for value, n in Counter(values).items() if n > 1 and value is not None}
    several = {value: 1 << place for place, value in enumerate(several)}
    return [several.get(value, 0) for value in values]


def _pack(pieces: list[tuple[int, int, int]], length: int) -> list[tuple[int, int]]:
    """Sequence and offset for each piece (its length, bit of its source, bit of its copies), longest first."""
    rooms: list[tuple[int, int]] = []
    sources, groups, out = [], [], []
    for size, source, group in pieces:
        i = bisect_left(rooms, (size, -1))
        while i < len(rooms) and (sources[rooms[i][1]] & source or groups[rooms[i][1]] & group):
            i += 1
        if i < len(rooms):
            room, number = rooms.pop(i)
        else:
            room, number = length, len(sources)
            sources.append(0)
            groups.append(0)
        sources[number] |= source
        groups[number] |= group
        out.append((number, length - room))
        if room > size:
            insort(rooms, (room - size, number))
    return out


def pack_documents(docs: DataFrame, length: int = 2048, text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """Where each piece of every text goes: `key`, `piece`, `words`, `sequence`, `offset`.

    Lengths are counted in words.  A text longer than a sequence fills whole sequences with its
    first pieces and its last piece is packed with others; a text without words, or a null one,
    is a piece of length 0.  A sequence never holds two texts with equal words or, of the
    pieces packed, two of one source; a null source conflicts with nothing.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = plain(batch.column(0), pa.binary()).to_pylist()
            new = [pa.array([len(words_of(row)) for row in rows], pa.int64()), pa.array(map(sequence_id, rows), pa.binary())]
            yield pa.RecordBatch.from_arrays([*new, *batch.columns[1:]], ["total", "copies", "key", "source"])

    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(text).alias("text"), F.col(key).alias("key"), F.col(source).cast("string").alias("source"))
    sized = texts.mapInArrow(measure, f"total bigint, copies binary, key {kind}, source string")
    shards = docs.count() // SHARD_PIECES + 1
    sized = sized.withColumn("shard", F.expr(f"pmod(xxhash64(key, copies, 7), {shards})"))
    last = sized.withColumn("words", F.expr(f"if(total = 0, 0, (total - 1) % {length} + 1)"))

    def run(shard: pa.Table) -> pa.Table:
        rows = shard.sort_by([("words", "descending"), ("copies", "ascending"), ("key", "ascending")])
        sources, groups = [_bits(rows[name].to_pylist()) for name in ("source", "copies")]
        places = _pack(list(zip(rows["words"].to_pylist(), sources, groups, strict=True)), length)
        first = shard["shard"][0].as_py() << 32 if len(shard) else 0
        placed = rows.select(["key", "total", "words"]).append_column("sequence", pa.array([first + n for n, _ in places], pa.int64()))
        return placed.append_column("offset", pa.array([offset for _, offset in places], pa.int64()))

    schema = f"key {kind}, total bigint, words bigint, sequence bigint, offset bigint"
    packed = last.groupBy("shard").applyInArrow(run, schema)
    before = F.expr(f"(total - words) div {length}")
    ends = packed.select("key", before.alias("piece"), "words", F.col("sequence").cast("string"), "offset")
    whole = last.where("total > words").withColumn("piece", F.explode(F.sequence(F.lit(0), before - 1)))
    name = F.concat_ws("-", F.lower(F.hex("copies")), F.xxhash64("key").cast("string"), F.col("piece").cast("string"))
    whole = whole.select("key", "piece", F.lit(length).cast("bigint").alias("words"), name.alias("sequence"), F.lit(0).cast("bigint").alias("offset"))
    return ends.unionByName(whole).withColumnRenamed("key", key)
