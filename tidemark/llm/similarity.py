"""Near-duplicate documents: a similarity join on sets of word n-grams.

Equal word sequences form one set.  In every run the sets are split by shared n-grams: by
the least one under a random order, then those parts by the least under another, and so on.
Only parts seen twice are kept; large ones are split further within their task, and reduced
before the shuffle to sets that others hang on; small ones are compared by brute force.  As a pair of the wanted similarity may be split apart, runs
are repeated until the target recall.  Sets that hang together in this way are compared
exactly, in blocks, which gives every set's number of links and the final classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import mix, plain, text_slices
from tidemark.llm.by_text import join_by_text
from tidemark.llm.components import connected_components
from tidemark.llm.licenses import words_of
from tidemark.llm.repeats import twice_seen
from tidemark.llm.storage import stored

ORDERS = 64
DEPTH = 3
SMALL = 128
BLOCK = 1000
SALTS = mix(np.arange(1001, 1001 + ORDERS, dtype=np.uint64))
WEIGHTS = mix(np.arange(2001, 2001 + ORDERS, dtype=np.uint64)) | np.uint64(1)


def sequence_id(text: bytes) -> bytes:
    """One id for all texts with the same words in the same order."""
    return xxhash.xxh3_128_digest(b" ".join(words_of(text)))


def ngrams(texts: list[bytes], n: int) -> list[np.ndarray]:
    """Digests of the n-grams of each text, with repeats; of all its words, if it has fewer than n."""
    out = []
    for text in texts:
        words = words_of(text)
        digests = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(n, len(words))
        found = np.zeros(len(words) - width + 1 if width else 0, np.uint64)
        for i in range(width):
            found = mix(found) + digests[i : i + len(found)]
        out.append(found)
    return out


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For every set its least element under each of the random orders; all ones without elements."""
    out = np.full((len(sets), ORDERS), np.iinfo(np.uint32).max, np.uint32)
    some = [i for i, x in enumerate(sets) if len(x)]
    if some:
        flat = np.concatenate([sets[i] for i in some])
        starts = np.cumsum([0, *[len(sets[i]) for i in some[:-1]]])
        for k in range(ORDERS):
            out[some, k] = np.minimum.reduceat(((flat ^ SALTS[k]) * WEIGHTS[k] >> np.uint64(32)).astype(np.uint32), starts)
    return out


def _labels(linked: np.ndarray) -> np.ndarray:
    """The least member that each row of a symmetric link matrix hangs together with."""
    labels = np.arange(len(linked), dtype=np.int32)
    while True:
        new = np.where(linked, labels[None], np.int32(len(linked))).min(1, initial=len(linked))
        new = np.minimum(labels, new)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def near_duplicates(
    docs: DataFrame, text: str = "text", similarity: float = 0.8, n: int = 5, recall: float = 0.995, keep: list[str] | None = None
) -> DataFrame:
    """`docs`, or its columns `keep`, with the near-duplicate class of every text.

    Words are runs of digits, letters and characters beyond ASCII, A-Z in lower case; a text of
    fewer than n words has one n-gram of all of them.  Two texts are linked if their sets of
    n-grams have a Jaccard similarity of at least `similarity`.  `class_id` is the same for
    texts joined by links, `n_links` counts the other word sequences that a text is linked to,
    and `sequence_id` is the same for texts with equal words.  Null texts and texts without
    words form one class.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("class_id", "n_links", "sequence_id")]
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(text).alias("text"))
    # A pair stays together through about DEPTH + 1 splits with this chance.
    runs = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** (DEPTH + 1)))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            rows = plain(batch.column(0), pa.binary())
            for start, stop in text_slices(rows, 1 << 20):
                part = {sequence_id(row): row for row in rows[start:stop].to_pylist()}
                part = {key: row for key, row in part.items() if key not in seen}
                seen.update(part)
                signatures = _signatures(ngrams(list(part.values()), n))
                columns = [pa.array(list(part), pa.binary()), pa.array([s.tobytes() for s in signatures], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "signature"])

    sets = stored(texts.mapInArrow(sketch, "key binary, signature binary").dropDuplicates(["key"]))

    def paths_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        signatures = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, ORDERS)
        paths = np.zeros((len(signatures), runs), np.uint64)
        for run in range(runs):
            paths[:, run] = run + 1
            for step in range(DEPTH):
                paths[:, run] = mix(paths[:, run]) + signatures[:, (run * DEPTH + step) % ORDERS]
        return signatures, paths

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = paths_of(batch)[1]
            offsets = pa.array(np.arange(len(found) + 1) * runs, pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(found.ravel().view(np.int64)))], ["paths"])

    shared = context.broadcast(twice_seen(sets, find=paths))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures, found = paths_of(batch)
            row, run = np.nonzero(shared.value(found.ravel()).reshape(found.shape))
            yield _reduce_large_parts(batch, found[row, run], row, signatures, similarity - 0.2)

    parted = sets.mapInArrow(parts, "path bigint, key binary, signature binary, leader binary").repartition("path")
    near = connected_components(parted.mapInArrow(_compare_parts(similarity - 0.2), "a binary, b binary"))
    near = stored(near)

    asked = context.broadcast(twice_seen(near.select("node"), find=_as_members))

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            rows = plain(batch.column(0), pa.binary())
            for start, stop in text_slices(rows, 1 << 20):
                part = {sequence_id(row): row for row in rows[start:stop].to_pylist()}
                part = {key: row for key, row in part.items() if key not in seen}
                held = asked.value(_short(list(part)))
                part = {key: row for (key, row), here in zip(part.items(), held.tolist(), strict=True) if here}
                seen.update(part)
                grams = [np.unique(x).tobytes() for x in ngrams(list(part.values()), n)]
                yield pa.RecordBatch.from_arrays([pa.array(list(part), pa.binary()), pa.array(grams, pa.binary())], ["node", "grams"])

    # Joined by an aggregate, not the grouping column: only then can Spark deal a large component to several tasks.
    sizes = near.groupBy("component").agg(F.min("component").alias("of"), F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks = near.join(sizes.select(F.col("of").alias("component"), "blocks"), "component")
    blocks = blocks.withColumn("own", F.expr("int(pmod(xxhash64(node), blocks))"))
    blocks = blocks.withColumn("other", F.explode(F.expr("sequence(0, int(blocks) - 1)")))
    blocks = blocks.select("node", "component", "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    grams = texts.mapInArrow(contents, "node binary, grams binary").dropDuplicates(["node"])
    pairs = grams.join(blocks, "node").repartition("component", "a", "b").sortWithinPartitions("component", "a", "b")
    links = stored(pairs.mapInArrow(_compare_blocks(similarity), "node binary, links bigint, least binary"))

    classes = connected_components(links.select(F.col("node").alias("a"), F.col("least").alias("b")))
    found = links.groupBy("node").agg(F.sum("links").alias("links")).join(classes, "node")
    found = found.select(F.col("node").alias("text_id"), F.struct("component", "links").alias("found"))
    joined = join_by_text(docs, text, found, sequence_id, keep, "sequence_id")
    return joined.select(
        *[f"`{column}`" for column in keep],
        F.lower(F.hex(F.coalesce("_found.component", "sequence_id"))).alias("class_id"),
        F.coalesce("_found.links", F.lit(0)).alias("n_links"),
        F.lower(F.hex("sequence_id")).alias("sequence_id"),
    )


def _short(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join([key[:8] for key in keys]), np.uint64)


def _as_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every key twice, so that the filter of repeats tells members."""
    for batch in batches:
        keys = np.repeat(_short(batch.column(0).to_pylist()), 2).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), pa.array(keys))], ["keys"])


def _leads(signatures: np.ndarray, least: float) -> np.ndarray:
    """For each set of a part the first one that it hangs together with; linked signatures agree in at least the share `least`."""
    lead = np.arange(len(signatures))

    def split(rows: np.ndarray, step: int) -> Iterator[np.ndarray]:
        if len(rows) > SMALL and step < ORDERS:
            values = signatures[rows, (step * 29 + 41) % ORDERS]
            order = np.argsort(values, kind="stable")
            for group in np.split(rows[order], np.flatnonzero(np.diff(values[order])) + 1):
                yield from split(group, step + 1)
            return
        for i in range(0, len(rows), SMALL):  # sets that no order tells apart are nearly equal
            yield np.union1d(rows[:1], rows[i : i + SMALL])

    for group in split(lead.copy(), 0):
        if len(group) > 1:
            agree = (signatures[group][:, None] == signatures[group][None]).mean(2) >= least
            lead[group] = np.minimum(lead[group], group[_labels(agree)])
    return lead


def _reduce_large_parts(batch: pa.RecordBatch, path: np.ndarray, row: np.ndarray, signatures: np.ndarray, least: float) -> pa.RecordBatch:
    """The members of each part; of a large one only those that lead others, and a link to its leader for each of the rest.

    Links take a path of their own, so that they are spread over all tasks.
    """
    part, counts = np.unique(path, return_inverse=True, return_counts=True)[1:]
    lead = np.arange(len(path))
    by_part = np.argsort(part, kind="stable")
    ends = np.cumsum(counts)
    for i in np.flatnonzero(counts > SMALL).tolist():
        members = by_part[ends[i] - counts[i] : ends[i]]
        lead[members] = members[_leads(signatures[row[members]], least)]
    led = lead != np.arange(len(path))
    path = np.where(led, mix(path + row.astype(np.uint64)), path)
    keys, texts = batch.column(0), pa.array(row)
    columns = [
        pa.array(path.view(np.int64)),
        keys.take(texts),
        batch.column(1).take(pa.array(row, mask=led)),
        keys.take(pa.array(row[lead], mask=~led)),
    ]
    return pa.RecordBatch.from_arrays(columns, ["path", "key", "signature", "leader"])


def _compare_parts(least: float):
    """Links between the sets of each part whose signatures agree in at least the share `least`.

    Of what earlier batches held, a small part is kept whole for comparison, and of a large one the leaders.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, dict[bytes, bytes]] = {}
        for batch in batches:
            parts: dict[int, dict[bytes, bytes]] = {}
            links = []
            for path, key, signature, leader in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if leader is None:
                    parts.setdefault(path, {})[key] = signature
                else:
                    links.append((key, leader))
            for path, members in parts.items():
                members = {**kept.get(path, {}), **members}
                kept[path] = members
                if len(members) < 2:
                    continue
                keys = list(members)
                lead = _leads(np.frombuffer(b"".join(members.values()), np.uint32).reshape(len(keys), ORDERS), least).tolist()
                links += [(keys[i], keys[j]) for i, j in enumerate(lead) if i != j]
                if len(keys) > SMALL:
                    kept[path] = {keys[i]: members[keys[i]] for i in sorted(set(lead))}
            columns = zip(*links, strict=True) if links else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in columns], ["a", "b"])

    return run


def _compare_blocks(similarity: float):
    """For every set of a pair of blocks, how many it is linked to and the least that it hangs together with."""

    def compare(rows: list[dict]) -> Iterator[tuple]:
        sizes = np.array([len(r["grams"]) // 8 for r in rows], np.float32)
        grams = np.frombuffer(b"".join([r["grams"] for r in rows]), np.uint64)
        owner = np.repeat(np.arange(len(rows)), sizes.astype(np.int64))
        column, counts = np.unique(grams, return_inverse=True, return_counts=True)[1:]
        shared = counts[column] > 1  # the others are in no intersection
        number = np.cumsum(counts > 1) - 1
        owner, column = owner[shared], number[column[shared]]
        common = np.zeros((len(rows), len(rows)), np.float32)
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        for first in range(0, int((counts > 1).sum()), 4096):
            i, j = np.searchsorted(column, (first, first + 4096))
            held = np.zeros((len(rows), 4096 if len(rows) > 64 else int(column[j - 1]) - first + 1), np.float32)
            held[owner[i:j], column[i:j] - first] = 1
            common += held @ held.T
        union = sizes[:, None] + sizes[None] - common
        linked = common >= np.float32(similarity) * union - 1e-3
        linked &= union > 0
        np.fill_diagonal(linked, False)
        if rows[0]["a"] != rows[0]["b"]:
            own = np.array([r["own"] for r in rows])
            linked &= own[:, None] != own[None]
        labels = _labels(linked)
        for r, n, label in zip(rows, linked.sum(1).tolist(), labels.tolist(), strict=True):
            yield r["node"], n, rows[label]["node"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(out: list[tuple]) -> pa.RecordBatch:
            columns = zip(*out, strict=True) if out else ([], [], [])
            kinds = [pa.binary(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["node", "links", "least"])

        # One pair of blocks follows the other, so no more than one is held.
        rows, out = (row for batch in batches for row in batch.to_pylist()), []
        for _, group in groupby(rows, lambda row: (row["component"], row["a"], row["b"])):
            group = list(group)
            out += compare(group) if len(group) > 1 else ()
            if len(out) >= 10_000:
                yield batch_of(out)
                out = []
        yield batch_of(out)

    return run
