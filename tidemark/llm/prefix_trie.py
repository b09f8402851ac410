"""The trie of all conversations: which of them begin alike, and for how many turns.

Conversations are sorted by their turns' digests, so those with a common beginning adjoin.  Each task
has one stretch of that order.  There the longest common prefixes (LCP) of neighbours are put into a
sparse table, whose range minima let every prefix search for its left and right ends by itself.  All
figures of a node are sums over its interval; nodes that reach into the next stretch are added up after.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import plain, within
from tidemark.llm.storage import stored

TURN = 16
STRETCH = 50_000
NODES = (
    "node binary, parent binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


class RangeMinimum:
    """Least values of a sequence's ranges, by a table of the minima of all ranges of 2^k values."""

    def __init__(self, values: np.ndarray) -> None:
        self.table = [values]
        while 2 << len(self.table) - 1 <= len(values):
            last, half = self.table[-1], 1 << len(self.table) - 1
            self.table.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The least value from each start up to before its stop, which lies behind it."""
        level = np.frexp((stop - start).astype(np.float64))[1] - 1
        out = np.empty(len(start), self.table[0].dtype)
        for k in np.unique(level).tolist():
            at = level == k
            out[at] = np.minimum(self.table[k][start[at]], self.table[k][stop[at] - (1 << k)])
        return out

    def right(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first place from each start on whose value is below `least`; the length if none is."""
        at = start.copy()
        for k in reversed(range(len(self.table))):
            inside = np.flatnonzero(at + (1 << k) <= len(self.table[0]))
            at[inside[self.table[k][at[inside]] >= least[inside]]] += 1 << k
        return at

    def left(self, stop: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The last place up to each stop whose value is below `least`; -1 if none is."""
        at = stop + 1
        for k in reversed(range(len(self.table))):
            inside = np.flatnonzero(at >= 1 << k)
            at[inside[self.table[k][at[inside] - (1 << k)] >= least[inside]]] -= 1 << k
        return at - 1


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, turn: str = "turn", stretch: int = STRETCH) -> DataFrame:
    """One row for every distinct sequence of first turns, the root's being empty.

    `turns` has `conv_id`, a bigint, `role`, `text` and the order `turn` (null first; ties by the turns' digests);
    `conversations` may name further conversations that have no turns.  Null roles and texts count as empty; rows without a
    conv_id are left out.  A node's members are the conversations that begin with it; it is named by the
    least of them, `conv_id`, and by its `depth` in turns.  `parent_conv_id` names the parent (null for the root), `n_convs`
    counts members, `n_children` the nodes below it by one turn, `n_leaves` the childless nodes in its subtree, itself
    included, and `ends_sha256` is the digest of the members that have no further turn, in ascending order with commas.
    `saved_tokens` is what storing every turn of the subtree once saves, in code points.

    A task works on about `stretch` sequences at a time.  Without conversations there is no row.
    Texts stay where they are; a conversation is one row of 24 bytes a turn.
    """
    sequences = _sequences(turns, conversations, turn)
    count = sequences.count()
    parts = 1 + count // stretch
    dealt = stored(sequences.repartitionByRange(parts, "key").withColumn("part", F.spark_partition_id()))
    ends = dealt.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    # One row for each stretch, as many as the sort itself has bounds for.
    ends = ends.selectExpr("part", "lag(last) OVER (ORDER BY part) AS before", "lead(first) OVER (ORDER BY part) AS after")
    nodes = stored(dealt.groupBy("part").cogroup(ends.groupBy("part")).applyInArrow(_nodes_of_stretch, NODES))

    edge = nodes.where("node is not null").groupBy("node").agg(
        *[F.max(c).alias(c) for c in ("parent", "depth", "parent_conv_id", "ends_sha256")], F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS]
    )
    edge = stored(edge)
    both = nodes.where("node is null").unionByName(edge)
    # A node may have most others as its children: the substring hides how its row was dealt, so that Spark can split them.
    parents = edge.select(F.expr("substring(node, 1)").alias("parent"), F.col("conv_id").alias("named"))
    return both.join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "named").alias("parent_conv_id"), *SUMS[:3], "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"),
    )


def _sequences(turns: DataFrame, conversations: DataFrame | None, turn: str) -> DataFrame:
    """The distinct sequences of turns: `key`, the turns' digests; `chars`, their lengths; members' number, least one and digest."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = (plain(column, pa.string()).to_pylist() for column in batch.columns[2:])
            keys = [xxhash.xxh3_128_digest(f"{len(role)} {role}{text}") for role, text in zip(roles, texts, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(keys, pa.binary()), pa.array(map(len, texts), pa.int64())], ["conv_id", "turn", "key", "chars"])

    kind = turns.schema[turn].dataType.simpleString()
    short = turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), turn, "role", "text")
    short = short.mapInArrow(digests, f"conv_id bigint, turn {kind}, key binary, chars bigint")
    convs = short.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "key", "chars"))).alias("turns"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint")).distinct()
        convs = named.join(convs, "conv_id", "full")
    convs = convs.select("conv_id", F.expr("coalesce(turns.key, array())").alias("keys"), F.expr("coalesce(turns.chars, array())").alias("chars"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [b"".join(row) for row in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.binary()), batch.column(2)], ["conv_id", "key", "chars"])

    convs = convs.mapInArrow(joined, "conv_id bigint, key binary, chars array<bigint>")
    # Copies of one conversation may be many, so their ids are put in order and joined in pieces before one task hashes them.
    pieces = convs.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    pieces = pieces.mapInArrow(_pieces, "key binary, chars array<bigint>, conv_id bigint, n bigint, ids string")
    pieces = pieces.repartition("key").sortWithinPartitions("key", "conv_id")
    return stored(pieces.mapInArrow(_hashed, "key binary, chars array<bigint>, conv_id bigint, n bigint, ends string"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of equal neighbours in each batch as one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(1).to_pylist()
        starts = [0, *[i for i in range(1, len(keys)) if keys[i] != keys[i - 1]]]
        stops = [*starts[1:], len(keys)]
        ids = batch.column(0).to_pylist()
        first = batch.take(pa.array(starts))
        texts = [",".join(map(str, ids[i:j])) for i, j in zip(starts, stops, strict=True)]
        counts = pa.array([j - i for i, j in zip(starts, stops, strict=True)], pa.int64())
        columns = [first.column(1), first.column(2), first.column(0), counts, pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["key", "chars", "conv_id", "n", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each key, whose pieces follow one another; only the state of its digest is kept."""
    open_row: dict | None = None
    names = ["key", "chars", "conv_id", "n", "ends"]

    def closed(rows: list[dict]) -> pa.RecordBatch:
        out = [row | {"ends": row["ends"].hexdigest()} for row in rows]
        kinds = [pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([row[c] for row in out], k) for c, k in zip(names, kinds, strict=True)], names)

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            ids = row.pop("ids").encode()
            if open_row is not None and open_row["key"] == row["key"]:
                open_row["ends"].update(b"," + ids)
                open_row["n"] += row["n"]
                continue
            if open_row is not None:
                done.append(open_row)
            open_row = row | {"ends": sha256(ids)}
        yield closed(done)
    yield closed([open_row] if open_row is not None else [])


def _common(a: bytes, b: bytes) -> int:
    """How many turns two sequences have in common at their beginning."""
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * TURN] == b[: middle * TURN] else (low, middle - 1)
    return low


def _nodes_of_stretch(table: pa.Table, ends: pa.Table) -> pa.Table:
    """The nodes of one stretch of sequences.  Those that may reach beyond it carry the digest `node` of
    their turns, and their children that of their `parent`, as their names are not known yet."""
    table = table.sort_by("key")
    keys, n = table["key"].to_pylist(), table.num_rows
    before, after = ends["before"][0].as_py(), ends["after"][0].as_py()
    length = np.array([len(key) // TURN for key in keys])
    # lcp[i]: what sequence i has in common with the one before it; -1 if there is none.
    lcp = np.array([-1 if before is None else _common(before, keys[0]), *map(_common, keys, keys[1:]), -1 if after is None else _common(keys[-1], after)])
    inner = lcp.copy()
    inner[[0, -1]] = -1
    shared = RangeMinimum(inner)

    members = np.cumsum([0, *table["n"].to_pylist()])
    leaf = np.cumsum([0, *(lcp[1:] < length)])
    least = RangeMinimum(table["conv_id"].combine_chunks().to_numpy())
    copies = np.diff(members)
    # chars[starts[i] + d]: code points of the first d turns of sequence i.
    starts = np.cumsum([0, *(length + 1)])
    flat = np.zeros(starts[-1], np.int64)
    flat[within(length + 1) > 0] = table["chars"].combine_chunks().flatten().to_numpy()
    chars = np.cumsum(flat)
    chars -= np.repeat(chars[starts[:-1]], length + 1)
    whole = chars[starts[1:] - 1]
    stored_once = whole - np.where(lcp[:-1] >= 0, chars[starts[:-1] + np.maximum(lcp[:-1], 0)], 0)
    sent, once = np.cumsum([0, *(whole * copies)]), np.cumsum([0, *stored_once])

    # Every node begins at one sequence: with all depths beyond what that has in common with the one before.
    new = length - inner[:-1]
    row = np.repeat(np.arange(n), new)
    depth = within(new) + np.repeat(inner[:-1] + 1, new)
    stop = shared.right(row + 1, depth)
    above = chars[starts[row] + np.maximum(depth - 1, 0)]
    # Of the first sequence of the interval all turns from this depth on count, unless a stretch before counted them.
    known = np.where(row == 0, np.maximum(depth - 1, np.minimum(lcp[0], length[0])), depth - 1)
    first = whole[row] - chars[starts[row] + np.maximum(known, 0)]
    saved = sent[stop] - sent[row] - above * (members[stop] - members[row]) - first - (once[stop] - once[row + 1])
    name = least(row, stop)

    parent_row = shared.left(row, depth - 1 + (depth == 0))
    parent = np.where(depth > 0, np.cumsum([0, *new])[parent_row] + depth - 2 - inner[parent_row], -1)
    begins = (depth > 0) & ~((row == 0) & (depth <= lcp[0]))
    children = np.bincount(parent[begins], minlength=len(row))

    edge = ((row == 0) & (depth <= lcp[0])) | ((stop == n) & (depth <= lcp[-1]))
    ids = np.full(len(row), None, object)
    for at in np.flatnonzero(edge).tolist():
        ids[at] = xxhash.xxh3_128_digest(keys[row[at]][: depth[at] * TURN])
    below_edge = (depth > 0) & edge[parent]
    sums = [members[stop] - members[row], children, leaf[stop] - leaf[row], saved]
    ended = pa.array(np.where((depth == length[row]), row, 0), mask=depth != length[row])
    return pa.table([
        pa.array(ids, pa.binary()), pa.array(np.where(below_edge, ids[parent], None), pa.binary()), pa.array(depth), pa.array(name),
        pa.array(name[parent], mask=(depth == 0) | below_edge), *map(pa.array, sums), table["ends"].take(ended),
    ], [part.split()[0] for part in NODES.split(", ")])
