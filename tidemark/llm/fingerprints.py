"""Document fingerprints that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table: each paragraph digest is added to one cell
of each of three tables.  Subtracting two fingerprints leaves the paragraphs that only one
version has; cells with a single one give them away, and taking these out frees further
cells.  Where this gets stuck, the versions are compared again in larger tables.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import mix, plain, text_slices, within

# Long lines are cut into pieces of eight words, so that one edit changes few pieces.
PARAGRAPH = re.compile(rb"\S+(?:[^\S\n]+\S+){0,7}")
TABLES = 3
CELLS = 8
NEIGHBOURS = 1024


def paragraph_digests(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all texts' paragraphs and their number by text; repeats in a text are told apart."""
    rows = [PARAGRAPH.findall(text) for text in texts]
    counts = np.array([len(row) for row in rows], np.int64)
    digests = np.fromiter((xxhash.xxh3_64_intdigest(p) for row in rows for p in row), np.uint64, int(counts.sum()))
    owner = np.repeat(np.arange(len(rows)), counts)
    order = np.lexsort((digests, owner))
    new = np.append(True, (digests[order][1:] != digests[order][:-1]) | (owner[order][1:] != owner[order][:-1]))[: len(order)]
    starts = np.flatnonzero(new)
    repeat = np.zeros(len(order), np.uint64)
    repeat[order] = within(np.diff(np.append(starts, len(order)))).astype(np.uint64)
    return mix(digests + repeat * np.uint64(0x9E3779B97F4A7C15)), counts


class Sketches:
    """The tables of many texts: how many paragraphs a cell holds, and the sums of their digests and checks."""

    def __init__(self, digests: np.ndarray, counts: np.ndarray, cells: int) -> None:
        self.cells, self.size = cells, len(counts)
        self.count = np.zeros(self.size * TABLES * cells, np.int64)
        self.sums = np.zeros((2, len(self.count)), np.uint64)
        self.add(np.repeat(np.arange(self.size), counts), digests, np.ones(len(digests), np.int64))

    def add(self, owner: np.ndarray, digests: np.ndarray, sign: np.ndarray) -> None:
        signed = sign.astype(np.uint64)
        for table in range(TABLES):
            cell = (mix(digests + np.uint64(table * 977 + self.cells)) % np.uint64(self.cells)).astype(np.int64)
            at = (owner * TABLES + table) * self.cells + cell
            np.add.at(self.count, at, sign)
            np.add.at(self.sums[0], at, digests * signed)
            np.add.at(self.sums[1], at, mix(~digests) * signed)

    def packed(self) -> list[str]:
        """One string for each text."""
        rows = np.stack((self.count.astype(np.uint64), self.sums[0], self.sums[1]), 1).reshape(self.size, -1, 3)
        short = np.concatenate((rows[:, :, 0].astype("<u2").view(np.uint8), rows[:, :, 1].astype("<u8").view(np.uint8)), 1)
        return [base64.b64encode(row.tobytes()).decode() for row in short]

    def subtract(self, other: Sketches) -> None:
        self.count -= other.count
        self.sums -= other.sums

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Take out what single cells give away: owner, digest and sign of each; and which texts are done."""
        found: list[tuple] = []
        while True:
            at = np.flatnonzero(np.abs(self.count) == 1)
            sign = self.count[at]
            digests = self.sums[0][at] * sign.astype(np.uint64)
            pure = mix(~digests) * sign.astype(np.uint64) == self.sums[1][at]
            owner, digests, sign = at[pure] // (TABLES * self.cells), digests[pure], sign[pure]
            if not len(owner):
                break
            order = np.lexsort((digests, owner))
            owner, digests, sign = owner[order], digests[order], sign[order]
            new = np.append(True, (owner[1:] != owner[:-1]) | (digests[1:] != digests[:-1]))
            found.append((owner[new], digests[new], sign[new]))
            self.add(owner[new], digests[new], -sign[new])
        done = ~((self.count != 0) | (self.sums != 0).any(0)).reshape(self.size, -1).any(1)
        parts = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, k) for k in (np.int64, np.uint64, np.int64)]
        return *parts, done


def differences(old: tuple[np.ndarray, np.ndarray], new: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The paragraphs that only one version of each text has: text, digest, and 1 (old) or -1 (new)."""
    texts, out, cells = np.arange(len(old[1])), [], CELLS
    while len(texts):
        tables = Sketches(*old, cells)
        tables.subtract(Sketches(*new, cells))
        owner, digests, sign, done = tables.peel()
        kept = done[owner]
        out.append((texts[owner[kept]], digests[kept], sign[kept]))
        old, new = [(d[np.repeat(~done, n)], n[~done]) for d, n in (old, new)]
        texts, cells = texts[~done], cells * 4
    empty = (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
    return tuple(map(np.concatenate, zip(empty, *out, strict=True)))


def _likeness(old: tuple[np.ndarray, np.ndarray], new: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Twice the shared paragraphs over all paragraphs of both versions; 1 if neither has any."""
    total = old[1] + new[1]
    differ = np.bincount(differences(old, new)[0], minlength=len(total))
    return np.where(total > 0, (total - differ) / np.maximum(total, 1), 1.0)


def compare_versions(docs: DataFrame, text: str, others: dict[str, str], prints: dict[str, str]) -> DataFrame:
    """`docs` without its text columns, with fingerprints and how alike the versions are.

    `others` names a text column and the column for its likeness to `text` (0 to 1, by the share
    of common paragraphs); `prints` names text columns and the columns for their fingerprints.
    Null texts count as empty.
    """
    texts = [text, *others]
    rest = [field for field in docs.schema.fields if field.name not in texts]
    names = [*prints.values(), *others.values()]
    added = [T.StructField(n, T.StringType() if n in prints.values() else T.DoubleType()) for n in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: plain(batch.column(batch.schema.get_field_index(name)), pa.binary()) for name in texts}
            for start, stop in text_slices(columns[text], 1 << 20):
                found = {name: paragraph_digests(column[start:stop].to_pylist()) for name, column in columns.items()}
                new = [pa.array(Sketches(*found[name], CELLS).packed()) for name in prints]
                new += [pa.array(_likeness(found[text], found[name])) for name in others]
                part = batch.slice(start, stop - start).select([field.name for field in rest])
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, *names])

    return docs.mapInArrow(run, T.StructType([*rest, *added]))


def with_next_text(docs: DataFrame, order: str = "doc_id", text: str = "text") -> DataFrame:
    """`order`, `text` and `next_text`, the text of the next row by descending `order`; the last row's is the first's.

    Rows without a value of `order` are followed by the first row.  Texts are shuffled once, in
    blocks of neighbouring numbers; only the edges of the blocks are joined with each other.
    """
    rows = docs.select(F.col(order).alias("at"), F.coalesce(text, F.lit("")).alias("text"))
    blocks = rows.withColumn("block", F.expr(f"at div {NEIGHBOURS}"))
    # The joins below need the second condition; stated here, all parts read one shuffle of the texts.
    known = blocks.where("at is not null and block is not null")
    along = Window.partitionBy("block").orderBy(F.desc("at"), "text")
    placed = known.select(
        "*", F.lead("text").over(along).alias("next_text"), F.lead("at").over(along).alias("next"), F.lag("at").over(along).alias("previous")
    )
    inner = placed.where("next is not null").select("at", "text", "next_text")
    ranked = known.select("block").distinct().orderBy(F.desc("block")).rdd.map(lambda row: row.block).zipWithIndex()
    ranked = ranked.toDF("block bigint, rank bigint")
    heads = placed.where("previous is null").select("block", F.col("text").alias("next_text")).join(ranked, "block")
    count = ranked.count()
    ends = placed.where("next is null").select("at", "text", "block").join(ranked, "block").drop("block")
    ends = ends.unionByName(blocks.where("at is null").select("at", "text", F.lit(count - 1).cast("bigint").alias("rank")))
    ends = ends.withColumn("rank", F.expr(f"(rank + 1) % {max(count, 1)}"))
    edges = ends.join(heads.select("rank", "next_text"), "rank", "left").select("at", "text", "next_text")
    return inner.unionByName(edges).withColumnsRenamed({"at": order, "text": text})
