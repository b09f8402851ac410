"""Quality classifier: histogram gradient-boosted trees over statistics of whole texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.llm.batches import plain

STATISTICS = (
    "log_bytes", "words_per_byte", "distinct_words", "repeated_next", "distinct_lines", "lines_per_word",
    "upper", "lower", "digits", "beyond_ascii", "exclamation", "bars", "stops", "other_marks", "longest_word", "one_letter",
)


def statistics(text: bytes) -> list[float]:
    """The statistics of one text, in the order of STATISTICS; an empty text has zeros."""
    n = len(text)
    if not n:
        return [0.0] * len(STATISTICS)
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), text.split(b"\n")
    many = max(len(words), 1)
    marks = count[33:48].sum() + count[58:65].sum() + count[91:97].sum() + count[123:127].sum()
    shares = [count[65:91].sum(), count[97:123].sum(), count[48:58].sum(), count[128:].sum(), count[33], count[124], count[46]]
    return [
        float(np.log1p(n)), len(words) / n, len(set(words)) / many, sum(map(eq, words, words[1:])) / many,
        len(set(lines)) / len(lines), len(lines) / many, *(float(s) / n for s in shares),
        float(marks - count[33] - count[124] - count[46]) / n,
        float(np.log1p(max(map(len, words), default=0))), sum(len(w) == 1 for w in words) / many,
    ]


@dataclass
class Trees:
    """Boosted trees of one depth as arrays: split statistic and limit of each inner node, value of each leaf."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        total = np.full(len(x), self.base)
        inner, rows = self.feature.shape[1], np.arange(len(x))
        for feature, limit, value in zip(self.feature, self.limit, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:  # all rows are at the same depth
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15) -> Trees:
    """Fit the trees to the logistic loss, choosing splits from histograms of gradients; both classes weigh the same."""
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0) if len(x) else np.zeros((bins - 1, x.shape[1]))
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f], "left") for f in range(x.shape[1])], 1)
    both = np.bincount(y, minlength=2)
    weight = np.where(both[y] > 0, len(y) / (2 * np.maximum(both[y], 1)), 0)
    inner, columns = 2**depth - 1, x.shape[1]
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), 0.0)
    total = np.zeros(len(x))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, curve = weight * (y - chance), weight * chance * (1 - chance)
        node = np.zeros(len(x), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * columns + np.arange(columns)) * bins + binned
            sums = [
                np.bincount(cell.ravel(), np.repeat(v, columns), width * columns * bins).reshape(width, columns, bins).cumsum(2)
                for v in (gradient, curve)
            ]
            (g, h), (all_g, all_h) = sums, [s[:, :, -1:] for s in sums]
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            gain[(h < 1) | (all_h - h < 1)] = 0
            gain[:, :, -1] = 0
            best = gain.reshape(width, -1).argmax(1)
            feature, cut = best // bins, best % bins
            useful = gain.reshape(width, -1).max(1) > 1e-6
            out.feature[tree, first : first + width] = feature
            out.limit[tree, first : first + width] = np.where(useful, edges[np.minimum(cut, bins - 2), feature], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(x)), out.feature[tree, node]] > out.limit[tree, node])
        leaf = node - inner
        steps = np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        out.value[tree] = rate * steps
        total += out.value[tree][leaf]
    return out


def _statistics_of(texts: pa.Array) -> np.ndarray:
    rows = [statistics(row) for row in plain(texts, pa.binary()).to_pylist()]
    return np.array(rows).reshape(-1, len(STATISTICS))


def fit_quality(sample: DataFrame) -> Trees:
    """Fit to `text` and `label` (0 or 1) of a bounded sample; only the statistics reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(list(_statistics_of(batch.column(0))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([found, batch.column(1).cast(pa.int32())], ["x", "y"])

    rows = sample.select("text", "label").mapInArrow(run, "x array<double>, y int").collect()
    rows.sort()
    x = np.array([row.x for row in rows]).reshape(-1, len(STATISTICS))
    return fit_trees(x, np.array([row.y for row in rows], np.int64))


def score_quality(docs: DataFrame, model: Trees, text: str = "text", score: str = "score") -> DataFrame:
    """`docs` with the chance that `text` is of good quality in `score`; a null text counts as empty."""
    docs = docs.drop(score)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.scores(_statistics_of(batch.column(batch.schema.get_field_index(text))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, score])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())]))
