"""Byte-level BPE: encoding texts into token ids and decoding them again.

Pieces of text are merged by a rank queue.  Every merge rank has a bucket of positions
in a linked list of tokens; a hierarchical bitmap finds the lowest rank whose bucket is
not empty.  Entries that earlier merges made stale are skipped when their bucket is
emptied, so a piece of n bytes takes about n steps, however long it is.  All new pieces
of a batch share one queue, with barriers between them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.llm.batches import plain, text_slices

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 300_000
NO_TOKEN = (1 << 20) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their merge ranks, one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class FirstSet:
    """A set of small integers that finds its least member through three levels of 64-bit words."""

    def __init__(self) -> None:
        self.top, self.middle, self.low = 0, {}, {}

    def add(self, n: int) -> None:
        a, b = n >> 12, n >> 6
        self.top |= 1 << a
        self.middle[a] = self.middle.get(a, 0) | 1 << (b & 63)
        self.low[b] = self.low.get(b, 0) | 1 << (n & 63)

    def pop(self) -> int:
        a = (self.top & -self.top).bit_length() - 1
        word = self.middle[a]
        b = a << 6 | (word & -word).bit_length() - 1
        bits = self.low[b]
        n = b << 6 | (bits & -bits).bit_length() - 1
        self.low[b] = bits = bits & (bits - 1)
        if not bits:
            self.middle[a] = word = word & (word - 1)
            if not word:
                self.top &= self.top - 1
        return n


class Encoder:
    """Encodes text by merge ranks, each match of the split pattern by itself."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)])
        halves = [
            (left << 20 | right, rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None
        ]
        keys, found = np.array(halves).T
        self.slots, self.shift = np.zeros((2, 1 << 21), np.int64) - 1, np.uint64(43)
        self.place(keys, found)
        self.known: dict[str, bytes] = {}
        # The standard library matches explicit classes faster; they cover the Latin blocks.
        latin = [chr(i) for i in range(0x250)]
        letters = "".join(c for c in latin if regex.match(r"\p{L}", c))
        numbers = "".join(c for c in latin if regex.match(r"\p{N}", c))
        spaces = "".join(re.escape(c) for c in latin if regex.match(r"\s", c))
        own = SPLIT.replace(r"[^\s\p{L}\p{N}]", f"[^{spaces}{letters}{numbers}]").replace(r"\p{L}", f"[{letters}]")
        own = own.replace(r"\p{N}", f"[{numbers}]").replace(r"\s", f"[{spaces}]").replace(r"\S", f"[^{spaces}]")
        self.latin, self.general, self.beyond = re.compile(own), regex.compile(SPLIT), re.compile("[^\u0000-ɏ]")

    def place(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        """Fill an open-addressed table from pairs of token ids to the rank of their merge."""
        slot = self.slot(keys)
        while len(keys):
            free = self.slots[0][slot] < 0
            self.slots[0][slot[free]] = keys[free]
            own = free & (self.slots[0][slot] == keys)
            self.slots[1][slot[own]] = ranks[own]
            keys, ranks, slot = keys[~own], ranks[~own], (slot[~own] + 1) & (self.slots.shape[1] - 1)

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which two neighbouring tokens merge, or -1."""
        keys = left << 20 | right
        slot = self.slot(keys)
        held = self.slots[0][slot]
        out = np.where(held == keys, self.slots[1][slot], -1)
        open_ = np.flatnonzero((held != keys) & (held >= 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (self.slots.shape[1] - 1)
            held = self.slots[0][slot[open_]]
            hit = held == keys[open_]
            out[open_[hit]] = self.slots[1][slot[open_[hit]]]
            open_ = open_[~hit & (held >= 0)]
        return out

    def split(self, text: str) -> list[str]:
        return (self.general if self.beyond.search(text) else self.latin).findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text as packed 32-bit integers."""
        pieces = [self.split(text) for text in texts]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        known = self.known
        new = list({piece for row in pieces for piece in row if piece not in known})
        known.update(zip(new, self.merge([piece.encode() for piece in new]), strict=True))
        return [b"".join(map(known.__getitem__, row)) for row in pieces]

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of each piece."""
        ranks = self.ranks
        whole = [ranks.get(piece) for piece in pieces]
        longer = [piece for piece, rank in zip(pieces, whole, strict=True) if rank is None]
        merged = iter(self.merge_all(longer) if longer else ())
        return [next(merged) if rank is None else rank.to_bytes(4, "little") for rank in whole]

    def merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """Merge the pieces in one linked list over their joined bytes; a newline on either side is a barrier."""
        data = np.frombuffer(b"\n" + b"\n".join(pieces) + b"\n", np.uint8)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        barriers = np.cumsum(np.append(0, lengths + 1))
        token = self.bytes[data]
        token[barriers] = NO_TOKEN
        alive = np.ones(len(data), bool)
        alive[barriers] = False
        after, before = np.arange(1, len(data) + 1), np.arange(-1, len(data))
        rank_at = np.append(self.pair_ranks(token[:-1], token[1:]), -1)

        order = np.argsort(rank_at, kind="stable")
        order = order[np.searchsorted(rank_at[order], 0) :]
        found, cuts = np.unique(rank_at[order], return_index=True)
        starts, cuts = order.tolist(), [*cuts.tolist(), len(order)]
        buckets = {rank: starts[i:j] for rank, i, j in zip(found.tolist(), cuts, cuts[1:], strict=False)}
        queue = FirstSet()
        for rank in buckets:
            queue.add(rank)

        def push(starts: np.ndarray, ranks: np.ndarray) -> None:
            known = ranks >= 0
            for start, rank in zip(starts[known].tolist(), ranks[known].tolist(), strict=True):
                if rank in buckets:
                    buckets[rank].append(start)
                else:
                    buckets[rank] = [start]
                    queue.add(rank)

        while queue.top:
            rank = queue.pop()
            a = np.array(buckets.pop(rank))
            a.sort()
            fresh = rank_at[a] == rank
            fresh[1:] &= a[1:] != a[:-1]
            candidates = a = a[fresh]
            b = after[a]
            overlaps = np.flatnonzero(b[:-1] == a[1:])
            if len(overlaps):  # the leftmost pair goes first
                keep = np.ones(len(a), bool)
                for i in (overlaps + 1).tolist():
                    keep[i] = not keep[i - 1]
                a, b = a[keep], b[keep]
            n, c, left = len(a), after[b], before[a]
            merged = np.full(n, rank)
            new = self.pair_ranks(np.concatenate((token[left], merged)), np.concatenate((merged, token[c])))
            touching = np.flatnonzero(c[:-1] == a[1:])
            if len(touching):
                twice = self.pair_ranks(merged[:1], merged[:1])[0]
            lower = (new >= 0) & (new < rank)
            if lower.any() or len(touching) and 0 <= twice < rank:
                # A lower rank opens, which has its turn before the later pairs of the same piece.
                piece = np.searchsorted(barriers, a)
                later = np.append(False, piece[1:] == piece[:-1])
                if later.any():
                    rest = np.setdiff1d(candidates, a[~later])
                    push(rest, np.full(len(rest), rank))
                    now = np.tile(~later, 2)
                    a, b, c, left, new, touching = a[~later], b[~later], c[~later], left[~later], new[now], touching[:0]
                    n = len(a)
            if len(touching):
                left[touching + 1] = a[touching]
                new[touching + 1] = new[touching + n] = twice
            after[a], before[c], token[a] = c, a, rank
            alive[b], rank_at[b] = False, -1
            changed = np.concatenate((left, a))
            rank_at[changed] = new
            push(changed, new)

        ids = token[alive].astype(np.int32).tobytes()
        ends = (np.cumsum(alive)[barriers[1:]] * 4).tolist()
        return [ids[i:j] for i, j in zip([0, *ends], ends, strict=False)]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids") -> DataFrame:
    """`docs` with the token ids of `text` in `ids`, replacing a column of that name.

    A null or empty text has no ids.  Special tokens are ordinary text.
    """
    docs = docs.drop(ids)
    schema = T.StructType([*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            texts = plain(batch.column(batch.schema.get_field_index(text)), pa.string())
            for start, stop in text_slices(texts):
                rows = encoder.encode(texts[start:stop].to_pylist())
                offsets = np.cumsum([0, *map(len, rows)]) // 4
                flat = pa.array(np.frombuffer(b"".join(rows), np.int32))
                column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, ids])

    return docs.mapInArrow(run, schema)


def decode_ids(docs: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """`docs` with the bytes that `ids` stand for in `decoded`, in place of `ids`' column order; null ids give no bytes."""
    docs = docs.drop(decoded)
    schema = T.StructType([*docs.schema.fields, T.StructField(decoded, T.BinaryType(), False)])
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in shared.value.items()}.__getitem__
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(ids))
            texts = [b"".join(map(tokens, row.values.to_numpy().tolist())) if row.is_valid else b"" for row in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, decoded])

    return docs.mapInArrow(run, schema)
