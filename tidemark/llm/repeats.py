"""Which digests occur more than once: two Bloom filters over all digests of a table.

Digests are dealt by their high bits, so every task owns one stretch of both filters.
A digest whose bits are all set in the once-seen filter has its bits set in the twice-seen
filter; the latter is returned.  Its size is fixed: a table with more digests than it suits
only gives more false suspects, which callers resolve exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import mix

STRETCH_BITS = 19


class TwiceSeen:
    """Tells for 64-bit digests whether they may have been seen twice; never misses one that was."""

    def __init__(self, stretches: np.ndarray) -> None:
        self.bits = stretches

    def __call__(self, digests: np.ndarray) -> np.ndarray:
        stretch, first, second = _places(digests, len(self.bits))
        return _test(self.bits, stretch, first) & _test(self.bits, stretch, second)


def _places(digests: np.ndarray, stretches: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    spread = mix(digests)
    stretch = (spread >> np.uint64(40)).astype(np.int64) % stretches
    low = np.uint64((1 << STRETCH_BITS) - 1)
    return stretch, (spread & low).astype(np.int64), ((spread >> np.uint64(20)) & low).astype(np.int64)


def _test(bits: np.ndarray, stretch: np.ndarray | int, place: np.ndarray) -> np.ndarray:
    return (bits[stretch, place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _set(bits: np.ndarray, place: np.ndarray) -> None:
    np.bitwise_or.at(bits, place >> 3, np.left_shift(1, place & 7).astype(np.uint8))


def twice_seen(
    digests: DataFrame, stretches: int = 256, find: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None
) -> TwiceSeen:
    """The filter of digests that occur in at least two rows.

    `digests` has one column of arrays of bigints, each array without repeats, or `find` makes such
    batches of its rows; that takes one Python worker a task, where mapInArrow before would take a second.  The filter takes
    `stretches` x 64 KB (16 MB by default), which is all that reaches the driver.
    """

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if find is None else find(batches):
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            stretch = _places(values, stretches)[0]
            order = np.argsort(stretch, kind="stable")
            values, stretch = values[order], stretch[order]
            found, cuts = np.unique(stretch, return_index=True)
            parts = [x.tobytes() for x in np.split(values, cuts[1:])] if len(found) else []
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(parts, pa.binary())], ["stretch", "digests"])

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, np.ndarray] = {}
        for batch in batches:
            for stretch, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                once, twice = filters.setdefault(stretch, np.zeros((2, 1 << STRETCH_BITS - 3), np.uint8))
                values, counts = np.unique(np.frombuffer(part.as_buffer(), np.uint64), return_counts=True)
                _, first, second = _places(values, stretches)
                seen = _test(once[None], 0, first) & _test(once[None], 0, second) | (counts > 1)
                for place in (first, second):
                    _set(once, place)
                    _set(twice, place[seen])
        rows = [pa.array(list(filters), pa.int32()), pa.array([f[1].tobytes() for f in filters.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(rows, ["stretch", "bits"])

    parts = digests.mapInArrow(dealt, "stretch int, digests binary")
    bits = np.zeros((stretches, 1 << STRETCH_BITS - 3), np.uint8)
    for row in parts.repartition(F.col("stretch")).mapInArrow(marked, "stretch int, bits binary").collect():
        bits[row.stretch] |= np.frombuffer(row.bits, np.uint8)
    return TwiceSeen(bits)
