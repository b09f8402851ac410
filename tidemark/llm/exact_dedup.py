"""Exact duplicates against a growing history of texts.

The history is an index of distinct digests, dealt into shards by their first bytes.  In each
shard a minimal perfect hash gives every digest a slot of its own, which holds the full digest,
where its winning copy is and how many copies there are.  New texts are reduced to distinct
digests before they are looked up; the bytes in the slot tell a repeat from a stranger.  Strangers
were grouped on the way and simply join the groups of the history.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import mix, plain, text_slices
from tidemark.llm.storage import stored

SHARD_DIGESTS = 50_000
WORDS = 4  # a SHA-256 digest as 64-bit words
GROUPS = "digest binary, place bigint, row bigint, copies bigint"
INDEX = "shard bigint, levels array<binary>, digests binary, places array<bigint>, rows array<bigint>, copies array<bigint>"


class PerfectHash:
    """Gives each of n distinct digests a number of its own below n.

    On every level the remaining digests are thrown at about twice as many places; those that are
    alone in theirs keep it, the others go on.  A digest's number counts the kept places before it.
    """

    def __init__(self, levels: list[bytes]) -> None:
        self.kept = [np.unpackbits(np.frombuffer(level, np.uint8)) for level in levels]
        self.before = [np.cumsum(kept, dtype=np.int64) - kept for kept in self.kept]
        self.first = np.cumsum([0, *[int(kept.sum(dtype=np.int64)) for kept in self.kept]])

    @staticmethod
    def build(digests: np.ndarray) -> list[bytes]:
        """The levels for distinct digests, each a row of WORDS numbers: one bit for each place."""
        levels, left = [], digests
        while len(left):
            places = 8 * (len(left) // 4 + 1)
            place = _places(left, len(levels), places)
            alone = np.bincount(place, minlength=places) == 1
            levels.append(np.packbits(alone).tobytes())
            left = left[~alone[place]]
        return levels

    def __call__(self, digests: np.ndarray) -> np.ndarray:
        """The number of each digest; for digests that the hash was not built for, -1 or that of another."""
        found = np.full(len(digests), -1, np.int64)
        left = np.arange(len(digests))
        for level, kept in enumerate(self.kept):
            place = _places(digests[left], level, len(kept))
            hit = kept[place] == 1
            found[left[hit]] = self.first[level] + self.before[level][place[hit]]
            left = left[~hit]
        return found


def _places(digests: np.ndarray, level: int, places: int) -> np.ndarray:
    return (mix(digests[:, level % WORDS] + np.uint64(level)) % np.uint64(places)).astype(np.int64)


def with_digests(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`docs`, or its columns `keep`, with `digest`: SHA-256 of the text with A-Z in lower case; null counts as empty."""
    keep = [c for c in (docs.columns if keep is None else keep) if c != "digest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = plain(batch.column(batch.num_columns - 1), pa.binary())
            digests = [sha256(row.lower()).digest() for i, j in text_slices(rows) for row in rows[i:j].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(digests, pa.binary())], [*keep, "digest"])

    schema = T.StructType([*[docs.schema[name] for name in keep], T.StructField("digest", T.BinaryType())])
    return docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`")).mapInArrow(run, schema)


def group_digests(rows: DataFrame) -> DataFrame:
    """One row for each `digest` of `rows`: its winner, which has the greatest `place`, and its number of copies."""
    winner = F.coalesce(F.max_by("row", "place"), F.max("row"))
    return rows.groupBy("digest").agg(F.max("place").alias("place"), winner.alias("row"), F.count("*").alias("copies"))


def build_index(groups: DataFrame, shards: int) -> DataFrame:
    """The index of distinct digests: one row for each of the shards that has any, about as large as the next."""

    def build(table: pa.Table) -> pa.Table:
        digests = _words(table["digest"])
        levels = PerfectHash.build(digests)
        order = np.argsort(PerfectHash(levels)(digests))
        slots = table.take(pa.array(order))
        rows = [[slots[name].to_pylist()] for name in ("place", "row", "copies")]
        shard = [int(_shards(digests[:1], shards)[0])]
        return pa.table([shard, [levels], [digests[order].tobytes()], *rows], ["shard", "levels", "digests", "places", "rows", "copies"])

    dealt = groups.select(_shard_of("digest", shards).alias("shard"), "digest", "place", "row", "copies")
    return dealt.groupBy("shard").applyInArrow(build, INDEX)


def add_to_history(groups: DataFrame, index: DataFrame, shards: int, arrivals: int) -> DataFrame:
    """The groups of the history and of `groups` together, each digest once.

    `shards` is what the index was built with.  `arrivals` bounds the rows of `groups`: if there are more
    than the shards suit, each shard is read by several tasks, which share its digests.
    """
    parts = 1 + arrivals // (shards * SHARD_DIGESTS)

    def merge(key: tuple, known: pa.Table, new: pa.Table) -> pa.Table:
        part = key[1].as_py()
        digests, out = _words(new["digest"]), [new.select(["digest", "place", "row", "copies"])]
        if not known.num_rows:
            return out[0]
        slots = np.frombuffer(known["digests"][0].as_buffer(), np.uint64).reshape(-1, WORDS)
        slot = PerfectHash(known["levels"][0].as_py())(digests)
        repeats = (slot >= 0) & (slots[slot] == digests).all(1)
        old = {name: known[column].combine_chunks().flatten() for name, column in (("place", "places"), ("row", "rows"), ("copies", "copies"))}
        old = pa.table([pa.array([row.tobytes() for row in slots], pa.binary()), *old.values()], ["digest", *old])
        met = np.zeros(len(slots), bool)
        met[slot[repeats]] = True
        alone = ~met & (_shards(slots, shards, parts) == part)
        both = zip(old.take(pa.array(slot[repeats])).to_pylist(), out[0].filter(pa.array(repeats)).to_pylist(), strict=True)
        merged = [_merged(a, b) for a, b in both]
        return pa.concat_tables([
            old.filter(pa.array(alone)), out[0].filter(pa.array(~repeats)), pa.Table.from_pylist(merged, out[0].schema),
        ])

    new = groups.withColumn("shard", _shard_of("digest", shards)).withColumn("part", _shard_of("digest", shards, parts))
    old = index.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))
    return old.groupBy("shard", "part").cogroup(new.groupBy("shard", "part")).applyInArrow(merge, GROUPS)


def _merged(a: dict, b: dict) -> dict:
    winner = max(a, b, key=lambda group: (group["place"] is not None, group["place"] or 0, group["row"]))
    return winner | {"copies": a["copies"] + b["copies"]}


def _words(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, WORDS)


def _shards(digests: np.ndarray, shards: int, parts: int | None = None) -> np.ndarray:
    """The shard of each digest; its part of the shard, if the number of parts is given."""
    first = digests[:, 0].astype("<u8").view("<u4")[::2].byteswap().astype(np.int64)
    return first % shards if parts is None else first // shards % parts


def _shard_of(digest: str, shards: int, parts: int | None = None) -> F.Column:
    first = F.conv(F.hex(F.substring(digest, 1, 4)), 16, 10).cast("bigint")
    return first % shards if parts is None else F.floor(first / shards) % parts


def mark_copies(docs: DataFrame, text: str = "text", place: str = "doc_id", keep: list[str] | None = None) -> DataFrame:
    """`docs`, or its columns `keep`, with `keep_id`, `group_size`, `kept` and `digest`.

    Texts are equal if they are identical after A-Z is lower-cased; null counts as empty.  Of equal texts the
    row with the greatest `place`, a bigint, stays: `kept` is true for it alone, and every row's `keep_id` is its
    place.  Null places come last; of rows that share the greatest place, one stays.  Rows in the upper half of
    places are taken as the history, whose winners seldom change; the others then arrive.
    """
    added = ["keep_id", "group_size", "kept", "digest"]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added]
    named = docs.select(F.struct(*[f"`{c}`" for c in keep]).alias("kept"), F.col(f"`{place}`").cast("bigint").alias("place"), F.col(f"`{text}`").alias("text"))
    # Stored, so that a row keeps its number when a lost executor's work is done again.
    rows = stored(with_digests(named, keep=["kept", "place"]).withColumn("row", F.monotonically_increasing_id()))
    size = rows.agg(F.count("*").alias("n"), F.expr("min(place) + (max(place) - min(place)) div 2").alias("middle")).first()
    shards = 1 + size.n // 2 // SHARD_DIGESTS
    recent = F.coalesce(F.col("place") >= F.lit(size.middle).cast("bigint"), F.lit(False))
    index = build_index(group_digests(rows.where(recent)), shards)
    groups = add_to_history(group_digests(rows.where(~recent)), index, shards, size.n)
    winners = groups.where("copies > 1").select("digest", F.col("place").alias("keep_id"), F.col("row").alias("winner"), "copies")
    found = rows.join(winners, "digest", "left")
    alone = F.col("winner").isNull()
    return found.select(
        *[F.col("kept")[c].alias(c) for c in keep],
        F.when(alone, F.col("place")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1).cast("bigint")).alias("group_size"),
        (alone | (F.col("winner") == F.col("row"))).alias("kept"),
        "digest",
    )
