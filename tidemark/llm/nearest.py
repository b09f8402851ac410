"""Approximate nearest neighbours by inner product, from balanced posting lists.

Centroids fitted to a bounded sample are linked into a graph that fits into memory.  Every
vector is filed under its nearest centroid and, near a boundary, under others that are hardly
farther.  Lists that grow beyond a limit are split, so no task holds an unbounded one.  A query
reads the nearest lists that hold enough vectors and others that are hardly farther, the more of
them the more lists there are.  Equal vectors are filed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

LIST_SIZE = 256
MOST_LISTS = 1 << 16
SAMPLE_PER_LIST = 8
SPLIT_ABOVE = 2048
LINKS = 24
COPIES, COPY_RATIO = 6, 1.15
PROBES, PROBE_RATIO = 48, 1.5
# With this times lists ** (2 / 3), recall stays near 0.99 up to a million vectors.
PROBE_GROWTH = 1.1


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


class CentroidGraph:
    """Centroids with links to their nearest ones, searched best first from a few entry points."""

    def __init__(self, sample: np.ndarray, lists: int, longest: float) -> None:
        self.longest = longest
        x = self.lifted(sample)
        centres = x[:: max(len(x) // lists, 1)][:lists].copy()
        for _ in range(6):
            nearest = np.concatenate([self._closeness(x[i : i + 4096], centres).argmax(1) for i in range(0, len(x), 4096)])
            count = np.bincount(nearest, minlength=len(centres))
            order = np.argsort(nearest, kind="stable")
            starts = np.cumsum(count) - count
            some = count > 0
            centres[some] = np.add.reduceat(x[order], starts[some]) / count[some, None]
        self.centres = centres
        n = min(LINKS, len(centres))
        links = [np.argpartition(-self._closeness(centres[i : i + 1024], centres), n - 1)[:, :n] for i in range(0, len(centres), 1024)]
        # A few far links besides the near ones keep the graph in one piece.
        far = (np.arange(len(centres))[:, None] * 7919 + np.arange(1, 5) * 104729) % len(centres)
        self.links = np.hstack((np.concatenate(links), far))

    def lifted(self, x: np.ndarray) -> np.ndarray:
        """One more component gives all vectors one length, so that the nearest have the largest inner product."""
        return np.hstack((x, np.sqrt(np.maximum(self.longest**2 - (x**2).sum(1), 0))[:, None]))

    @staticmethod
    def _closeness(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return x @ centres.T - (centres**2).sum(1) / 2

    def search(self, x: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """For each lifted vector the `most` nearest centroids found, nearest first, and their distances.

        Where fewer could be reached, the rest have an infinite distance.
        """
        width, rows = min(2 * most, len(self.centres)), np.arange(len(x))[:, None]
        half = (self.centres**2).sum(1) / 2
        seen = np.zeros((len(x), len(self.centres)), bool)
        entries = np.unique(np.linspace(0, len(self.centres) - 1, 16).astype(int))
        beam = np.tile(entries, (len(x), 1))
        close = x @ self.centres[entries].T - half[entries]
        seen[:, entries] = True
        open_ = np.ones(beam.shape, bool)
        while open_.any():
            step = min(max(4, width // 16), beam.shape[1])
            best = np.argpartition(-np.where(open_, close, -np.inf), step - 1, axis=1)[:, :step]
            usable = np.take_along_axis(open_, best, 1)
            np.put_along_axis(open_, best, False, 1)
            new = np.where(usable[:, :, None], self.links[np.take_along_axis(beam, best, 1)], 0).reshape(len(x), -1)
            new.sort(axis=1)
            fresh = ~seen[rows, new]
            fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
            seen[rows, new] = True
            found = np.where(fresh, np.einsum("rd,rnd->rn", x, self.centres[new]) - half[new], -np.inf)
            beam, close, open_ = np.hstack((beam, new)), np.hstack((close, found)), np.hstack((open_, fresh))
            if beam.shape[1] > width:
                top = np.argpartition(-close, width - 1, axis=1)[:, :width]
                beam, close, open_ = (np.take_along_axis(a, top, 1) for a in (beam, close, open_))
            open_ &= np.isfinite(close)
        order = np.argsort(-close, axis=1)[:, :most]
        beam, close = np.take_along_axis(beam, order, 1), np.take_along_axis(close, order, 1)
        return beam, np.sqrt(np.maximum((x**2).sum(1)[:, None] - 2 * close, 0))

    def lists_to_file_in(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each lifted vector the nearest list and those hardly farther: row and centroid."""
        found, distance = self.search(x, COPIES)
        row, place = np.nonzero(distance <= COPY_RATIO * distance[:, :1] + 1e-9)
        return row, found[row, place]

    def lists_to_read(self, x: np.ndarray, held: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """For each lifted query the lists to read: row and centroid.

        They are the nearest lists that together hold `least` vectors, and more within PROBE_RATIO of the
        farthest of these; `held` is the number in each list.  The very nearest is no measure: a
        query may coincide with the centroid of a small list.  If the lists found hold too few, more are searched for, in the end all.
        """
        most = max(PROBES, math.ceil(PROBE_GROWTH * len(self.centres) ** (2 / 3)))
        while most < len(self.centres):
            found, distance = self.search(x, most)
            usable = np.isfinite(distance)
            if ((held[found] * usable).sum(1) >= least).all():
                break
            most *= 4
        else:  # all lists: nothing to search for
            close = self._closeness(x, self.centres)
            found = np.argsort(-close, axis=1)
            distance = np.sqrt(np.maximum((x**2).sum(1)[:, None] - 2 * np.take_along_axis(close, found, 1), 0))
            usable = np.ones(found.shape, bool)
        needed = np.cumsum(held[found], axis=1) - held[found] < least
        near = distance <= PROBE_RATIO * np.take_along_axis(distance, needed.sum(1)[:, None] - 1, 1) + 1e-9
        row, place = np.nonzero((near | needed) & usable)
        return row, found[row, place]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """`vec_id`, `embedding` of vectors that aren't null or zero and hold only finite numbers, without repeated rows."""
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    some = F.exists("embedding", lambda v: v != 0)
    return vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & sound & some).distinct()


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The `k` vectors with the largest inner product found for each query: `query_id`, `rank`, `vec_id`, `score`.

    Both tables have `vec_id` and `embedding`; all embeddings have one length.  A query's own
    vec_id is no candidate; ties go to the smaller vec_id.  Unusable vectors take no part.
    """
    vectors, queries = usable_vectors(vectors), usable_vectors(queries)
    spark = vectors.sparkSession
    # Of equal vectors only the k + 1 smallest ids can be among a query's nearest.
    least = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    filed = vectors.withColumn("n", least).where(F.col("n") <= k + 1)
    filed = stored(filed.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, v: a + v.cast("double") * v))
    total, longest = filed.agg(F.count("*"), F.max(norm)).first()
    lists = min(total // LIST_SIZE + 1, MOST_LISTS)
    sample = filed.select("embedding").orderBy(F.xxhash64("embedding"), "embedding").limit(lists * SAMPLE_PER_LIST).toArrow()
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if not total:
        return spark.createDataFrame([], result)
    graph = spark.sparkContext.broadcast(CentroidGraph(_matrix(sample["embedding"].combine_chunks()), lists, longest))

    def place(held: Broadcast | None = None):
        """Lists to file vectors in or, given how many each list holds, to read for queries."""
        step = min(512, (1 << 21) // lists)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(0, len(batch), step):
                    part = batch.slice(i, step)
                    x = _matrix(part["embedding"])
                    if held:  # a query's direction alone decides what is nearest
                        x = np.hstack((x / np.sqrt((x**2).sum(1))[:, None] * graph.value.longest, np.zeros((len(x), 1))))
                        # A vector is in at most COPIES lists, so these hold twice as many different ones as needed.
                        row, centre = graph.value.lists_to_read(x, held.value, COPIES * 2 * (k + 1))
                    else:
                        row, centre = graph.value.lists_to_file_in(graph.value.lifted(x))
                    yield pa.RecordBatch.from_arrays([pa.array(centre, pa.int32()), *part.take(pa.array(row)).columns], ["list", *part.schema.names])

        return run

    kind = vectors.schema["embedding"].dataType.simpleString()
    postings = stored(filed.mapInArrow(place(), f"list int, embedding {kind}, ids array<bigint>"))
    counts = postings.groupBy("list").count().collect()  # one row for each of at most MOST_LISTS centroids
    held = np.zeros(len(graph.value.centres), np.int64)
    held[[r.list for r in counts]] = [r["count"] for r in counts]
    sizes = F.broadcast(spark.createDataFrame([(r.list, -(-r["count"] // SPLIT_ABOVE)) for r in counts], "list int, parts int"))
    postings = postings.join(sizes, "list").withColumn("part", F.expr("int(pmod(xxhash64(ids[0]), parts))")).drop("parts")
    asked = queries.mapInArrow(place(spark.sparkContext.broadcast(held)), f"list int, vec_id bigint, embedding {kind}")
    asked = asked.join(sizes, "list").withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).drop("parts")

    def compare(held: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if len(held) and len(asked):
            x, q = _matrix(held["embedding"].combine_chunks()), _matrix(asked["embedding"].combine_chunks())
            for i in range(0, len(q), 1024):
                products = q[i : i + 1024] @ x.T
                n = min(k + 1, len(x))
                limit = -np.partition(-products, n - 1, axis=1)[:, n - 1]
                out.append(np.stack(np.nonzero(products >= limit[:, None] - 1e-12)) + np.array([[i], [0]]))
        row, column = np.concatenate([np.zeros((2, 0), int), *out], 1)
        score = np.zeros(len(row))
        if len(row):
            for d in range(x.shape[1]):  # in one order, so that equal vectors have equal scores
                score += q[row, d] * x[column, d]
        ids = held["ids"].combine_chunks().take(pa.array(column))
        return pa.table({"query_id": asked["vec_id"].combine_chunks().take(pa.array(row)), "ids": ids, "score": score})

    found = asked.groupBy("list", "part").cogroup(postings.groupBy("list", "part"))
    found = found.applyInArrow(lambda a, b: compare(b, a), "query_id bigint, ids array<bigint>, score double")
    found = found.select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
