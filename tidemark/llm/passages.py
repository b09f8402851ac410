"""Removal of long passages that occur more than once, anywhere in the corpus.

Equal passages must meet in one task without comparing everything with everything.  Every
string of `min_length` bytes is filed under the least digest of its short substrings, so
equal strings share a file, and neighbouring ones mostly do too: a document falls into runs
of neighbouring strings with one value.  Two Bloom filters drop the runs whose value occurs
once.  Within a task the suffixes of the remaining runs are put in order; suffixes with an
equal prefix of `min_length` bytes then adjoin, so the previous and next positions of such a
run tell whether the longest earlier or later factor reaches `min_length`.  Lengths are
counted in bytes or in words; for words, a digest of each takes the place of a byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import mix, packed, plain, text_slices, within
from tidemark.llm.by_text import join_by_text, text_id
from tidemark.llm.licenses import WORD_BYTES
from tidemark.llm.repeats import twice_seen
from tidemark.llm.storage import stored

GRAM = 32
CHUNK = 1 << 18
PLACE = np.uint64((1 << 20) - 1)
SHARE_RUNS = 50_000
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
# Odd multipliers, one for each doubling of the length that a digest covers.
FACTORS = mix(np.arange(301, 311, dtype=np.uint64)) | np.uint64(3)
# In longer runs without a gap, characters from U+0800 on count as words, as many scripts there set no spaces.
LONGEST_WORD = 60
LETTERS = np.frombuffer(WORD_BYTES, np.uint8)
WORD_FACTORS = np.cumprod(np.full(64, FACTORS[0]))


def _word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and stops; every Chinese or Japanese character is a word."""
    inside = LETTERS[data] != 32
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    begins[rows] = inside[rows]
    alone = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
    begins[alone] = True
    after = alone[alone + 3 < len(data)] + 3
    begins[after] = inside[after]

    def places() -> tuple[np.ndarray, np.ndarray]:
        return np.flatnonzero(begins), np.flatnonzero(inside & np.append(~inside[1:] | begins[1:], True)[: len(data)]) + 1

    starts, stops = places()
    long = np.flatnonzero(stops - starts > LONGEST_WORD)
    for a, b in zip(starts[long].tolist(), stops[long].tolist(), strict=True):
        begins[a + 1 : b] |= data[a + 1 : b] >= 0xE0
    return places() if len(long) else (starts, stops)


def _units(data: np.ndarray, offsets: np.ndarray, words: bool) -> tuple[np.ndarray, np.ndarray]:
    """The bytes, or a digest of each word, and the offsets of the rows in them."""
    if not words:
        return data, offsets
    starts, stops = _word_places(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    letters, sizes = LETTERS[data], stops - starts
    codes = BYTE_CODES[letters[letters != 32]] * WORD_FACTORS[within(sizes) % len(WORD_FACTORS)]
    return mix(np.add.reduceat(codes, np.cumsum(sizes) - sizes)), np.searchsorted(starts, offsets)


def _digests(data: np.ndarray, length: int) -> np.ndarray:
    """A digest of the `length` bytes or words from every position on."""
    found, covered, level = BYTE_CODES[data] if data.dtype == np.uint8 else data, 1, 0
    while covered < length:
        step = min(covered, length - covered)
        found = found[:-step] * FACTORS[level] + found[step:]
        covered, level = covered + step, level + 1
    return found


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the `width` values from every position on."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values, covered = np.minimum(values[:-step], values[step:]), covered + step
    return values


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one value: value, first start, count, and whether it may repeat within."""
    out, gram = [], max(min(GRAM, length // 6), 1)
    for begin in range(0, len(data) - length + 1, CHUNK):
        part = data[begin : begin + CHUNK + length - 1]
        grams = mix(_digests(part, gram)) & ~PLACE
        place = np.arange(len(grams), dtype=np.uint64)
        left = _least(grams | place, length - gram + 1)
        right = _least(grams | (PLACE - place), length - gram + 1)
        value = left & ~PLACE
        whole = np.ones(len(value) + 1, bool)
        whole[-1] = False
        for end in offsets[np.searchsorted(offsets, begin, "right") : np.searchsorted(offsets, begin + len(part))] - begin:
            whole[max(end - length + 1, 0) : end] = False
        cuts = np.flatnonzero((value[1:] != value[:-1]) | (whole[1:-1] != whole[:-2])) + 1
        starts, stops = np.append(0, cuts), np.append(cuts, len(value))
        starts, stops = starts[whole[starts]], stops[whole[starts]]
        several = (left[starts] & PLACE) != PLACE - (right[stops - 1] & PLACE)
        out.append((value[starts], starts + begin, stops - starts, several))
    empty = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))
    return tuple(map(np.concatenate, zip(empty, *out, strict=True)))


def remove_repeats(
    docs: DataFrame, text: str = "text", min_length: int = 400, keep_first: bool = False, words: bool = False
) -> DataFrame:
    """`docs` without the bytes covered by a string of `min_length` bytes that also starts elsewhere.

    Strings are taken from the texts as given, as UTF-8, within one text; overlapping ones count.
    `kept` holds the remaining bytes (a cut may fall within a character), `n_bytes`, `n_removed`
    and `n_spans` the bytes before, those removed and the runs that they form.  With `keep_first`
    one place stays, that in the text with the least digest, and there the first.  Rows with equal
    texts are treated alike; a null text is empty.  With `words`, `min_length` counts words, which
    are equal whatever their case and the marks and spaces between them; cuts fall between words.
    """
    added = [("kept", T.BinaryType()), ("n_bytes", T.LongType()), ("n_removed", T.LongType()), ("n_spans", T.LongType())]
    docs = docs.drop(*[name for name, _ in added])
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(text).alias("text"))

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = plain(batch.column(0), pa.binary()), []
            for start, stop in text_slices(rows, CHUNK):
                value, _, _, several = _runs(*_units(*packed(rows[start:stop]), words), min_length)
                found += [value, value[several]]
            flat = np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), pa.array(flat))], ["values"])

    filed = stored(texts.mapInArrow(values, "values array<bigint>"))
    suspected = context.broadcast(twice_seen(filed))
    # At most 100,000 values have more runs than this.
    most = max(SHARE_RUNS, (filed.agg(F.sum(F.size("values"))).first()[0] or 0) // 100_000)
    counts = filed.select(F.explode("values").alias("value")).groupBy("value").count()
    shares = context.broadcast({r.value: -(-r["count"] // SHARE_RUNS) for r in counts.where(F.col("count") > most).collect()})

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        large = np.array(sorted(shares.value), np.int64)
        for batch in batches:
            rows = plain(batch.column(0), pa.binary())
            for first, last in text_slices(rows, CHUNK):
                part = rows[first:last]
                ids = [text_id(row.as_buffer()) for row in part]
                data, offsets = _units(*packed(part), words)
                value, start, count, _ = _runs(data, offsets, min_length)
                doc = np.searchsorted(offsets, start, "right") - 1
                again = np.zeros(len(ids), bool)  # this task has sent an equal text already
                for i, name in enumerate(ids):
                    again[i] = name in seen
                    seen.add(name)
                copies = np.flatnonzero(again & (np.diff(offsets) >= min_length) & (not keep_first))
                kept = np.flatnonzero(suspected.value(value) & ~again[doc])
                value, start, count, doc = value[kept].view(np.int64), start[kept], count[kept], doc[kept]
                share = np.zeros(len(value), np.int32)
                for i in np.flatnonzero(np.isin(value, large)).tolist():
                    share[i] = 1 + (int.from_bytes(ids[doc[i]][:4], "little") + int(start[i])) % shares.value[int(value[i])]
                raw, size = data.tobytes(), data.itemsize
                pieces = [raw[a * size : (a + n + min_length - 1) * size] for a, n in zip(start.tolist(), count.tolist(), strict=True)]
                whole = np.diff(offsets)[copies] - min_length + 1
                doc, nothing = np.concatenate((doc, copies)), np.zeros(len(copies), np.int64)
                columns = [
                    pa.array(np.concatenate((value, copies))),
                    pa.array(np.concatenate((share, nothing.astype(np.int32)))),
                    pa.array(ids, pa.binary()).take(pa.array(doc)),
                    pa.array(np.concatenate((start - offsets[doc[: len(start)]], nothing))),
                    pa.array(np.concatenate((count, whole))),
                    pa.array([*pieces, *[None] * len(copies)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["value", "share", "text_id", "start", "n", "piece"])

    runs = texts.mapInArrow(suspects, "value bigint, share int, text_id binary, start bigint, n bigint, piece binary")
    matched = runs.repartition("value", "share").mapInArrow(
        _matches(min_length, keep_first, np.uint64 if words else np.uint8), "text_id binary, start bigint, stop bigint, digest bigint"
    )
    spans = matched
    if shares.value:  # strings of the largest files also meet across their shares
        matched = stored(matched)
        across = matched.where("digest is not null")
        again = across.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("text_id", "start")).alias("first"))
        across = across.join(again.where("n > 1"), "digest")
        if keep_first:
            across = across.where(F.struct("text_id", "start") != F.col("first"))
            near = (F.col("text_id") == F.col("first.text_id")) & (F.col("start") < F.col("first.start") + min_length)
            across = across.withColumn("start", F.when(near, F.col("first.start") + min_length).otherwise(F.col("start")))
        spans = matched.where("digest is null").unionByName(across.select(*matched.columns))
    found = spans.groupBy("text_id").agg(F.collect_set(F.struct("start", "stop")).alias("found"))  # copies of a text have equal spans

    schema = T.StructType([*docs.schema.fields, *[T.StructField(name, kind) for name, kind in added]])
    return join_by_text(docs, text, found).mapInArrow(_cut(text, min_length, words), schema)


def _matches(length: int, keep_first: bool, kind: type):
    """Spans of string starts that have a partner; in shares also the first of each string, with its digest.

    A span from `start` to `stop` stands for the text up to the end of the string that starts last.  Where
    a string overlaps the place of it that stays, `start` is the end of that place.
    """

    def block(rows: list[dict]) -> Iterator[tuple]:
        rows.sort(key=lambda r: (r["text_id"], r["start"]))
        counts = np.array([r["n"] for r in rows])
        sizes = counts + length - 1
        digests = _digests(np.frombuffer(b"".join([r["piece"] for r in rows]), kind), length)
        row, place = np.repeat(np.arange(len(rows)), counts), within(counts)
        digests = digests[(np.cumsum(sizes) - sizes)[row] + place]
        order = np.argsort(digests, kind="stable")  # suffix order as far as `length` bytes, then position
        ordered = digests[order]
        same = ordered[1:] == ordered[:-1]
        previous, following = np.append(False, same), np.append(same, False)
        gone = np.zeros(len(order), bool)
        firsts = order[~previous]
        start = np.array([r["start"] for r in rows])[row] + place
        cut = start.copy()  # where the removed text begins
        if keep_first:
            first = firsts[np.cumsum(~previous) - 1]
            names = np.unique([r["text_id"].hex() for r in rows], return_inverse=True)[1][row]
            gone[order] = previous & ((names[order] != names[first]) | (start[order] != start[first]))
            near = (names[order] == names[first]) & (start[order] < start[first] + length)
            cut[order] = np.where(near, start[first] + length, start[order])
        else:
            gone[order] = previous | following
        edge = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0])).astype(np.int8)) != 0)
        edges = np.union1d(edge, np.append(0, np.cumsum(counts)))  # spans end where their run does
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if gone[a]:
                r = rows[row[a]]
                yield r["text_id"], int(cut[a:b].min()), int(start[a]) + b - a, None
        for i in firsts[np.array([r["share"] > 0 for r in rows])[row[firsts]]].tolist():
            r = rows[row[i]]
            yield r["text_id"], r["start"] + int(place[i]), r["start"] + int(place[i]) + 1, int(digests[i].view(np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if held is None:
            return
        done = held.filter(held["piece"].is_null())
        out = [(r["text_id"], r["start"], r["start"] + r["n"], None) for r in done.to_pylist()]
        held = held.filter(held["piece"].is_valid())
        parts = held.nbytes // (4 << 20) + 1
        part = mix(held["value"].to_numpy().view(np.uint64)) % np.uint64(parts)
        for i in range(parts):
            rows = held.filter(pa.array(part == i)).to_pylist()
            out += block(rows) if rows else ()
        names, kinds = ["text_id", "start", "stop", "digest"], [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        for i in range(0, len(out), 100_000):
            columns = zip(*out[i : i + 100_000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return run


def _cut(text: str, length: int, words: bool):
    def cut(row: bytes, found: list[dict] | None) -> tuple[bytes, int, int, int]:
        spans: list[tuple[int, int]] = []
        for start, stop in sorted((x["start"], x["stop"] + length - 1) for x in found or ()):
            if spans and start <= spans[-1][1]:
                start, stop = spans[-1][0], max(spans.pop()[1], stop)
            spans.append((start, stop))
        if words and spans:
            starts, stops = _word_places(np.frombuffer(row, np.uint8), np.array([0, len(row)]))
            spans = [(int(starts[a]), int(stops[b - 1])) for a, b in spans]
        edges = [0, *(edge for span in spans for edge in span), len(row)]
        kept = b"".join(row[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
        return kept, len(row), len(row) - len(kept), len(spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = plain(batch.column(batch.schema.get_field_index(text)), pa.binary()).to_pylist()
            results = [cut(row, found) for row, found in zip(rows, batch.column(batch.num_columns - 1).to_pylist(), strict=True)]
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array([r[i] for r in results], kind) for i, kind in enumerate(kinds)]
            names = [*batch.schema.names[:-1], "kept", "n_bytes", "n_removed", "n_spans"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names)

    return run
