"""Words that are spelling variants of a much more frequent word.

Words one edit apart are found by pivotal grams.  Of a word's bigrams in order of rarity, the first
three make up its prefix; its pivots are two disjoint ones among them.  One edit spoils one pivot at
most, so of two near words one has a pivot that stands whole in the other's prefix.  The letters on one
side of it are then equal in both, and on the other side either the next few or the rest.  These
letters and the pivot's position make the join key, so that few pairs are left to verify.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import plain, text_slices
from tidemark.llm.storage import stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
PREFIX = 3
NEXT = 3


def document_words(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`word` and `n`, how often it occurs, for every row of `docs`, beside the row's columns `keep`.

    A word is a longest run of letters up to U+00FF; only A-Z are lower-cased.  A null text has none.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("word", "n")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain(batch.column(batch.num_columns - 1), pa.binary())
            for start, stop in text_slices(texts, 1 << 20):
                rows, words, counts = [], [], []
                for row, value in enumerate(texts[start:stop].to_pylist(), start):
                    value = value.lower().decode()
                    found = Counter(WORD.findall(value) if len(value) < 1 << 20 else (m.group() for m in WORD.finditer(value)))
                    rows += [row] * len(found)
                    words += found
                    counts += found.values()
                kept = [column.take(pa.array(rows, pa.int64())) for column in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(words, pa.string()), pa.array(counts, pa.int64())], [*keep, "word", "n"])

    schema = T.StructType([*[docs.schema[c] for c in keep], T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
    return docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`")).mapInArrow(run, schema)


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """For every word of `words` (`word`, `n`; repeats add up) the frequent word that it is a variant of.

    Words of fewer than `min_length` (at least 4) code points or `min_count` occurrences take no part.  Two words
    are near if one inserted, deleted or replaced code point makes them equal; `n_near` counts a word's near
    words.  `form` is the one of largest `n`, `form_n` (ties: the first in code-point order), if it is at least `ratio` times
    as frequent, else null.  `root` is where following the forms ends; the word itself if it has none.
    """
    if min_length < 4:
        raise ValueError("words of fewer than 4 letters have no two disjoint bigrams in every prefix")
    long = words.where(F.char_length("word") >= min_length)
    counted = stored(long.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
    # One row for each pair of letters that adjoin somewhere: bounded by the alphabet, not by the data.
    grams = counted.select(F.explode(F.array_distinct(F.expr("transform(sequence(1, char_length(word) - 1), i -> substring(word, i, 2))"))).alias("gram"))
    rarity = counted.sparkSession.sparkContext.broadcast({row.gram: (row["count"], row.gram) for row in grams.groupBy("gram").count().collect()})

    def keys(pivots: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [[xxhash.xxh3_64_intdigest(key) - (1 << 63) for key in gram_keys(word, rarity.value, pivots)] for word in batch.column(0).to_pylist()]
                at = pa.array([i for i, row in enumerate(found) for _ in row], pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([x for row in found for x in row], pa.int64()), *batch.take(at).columns], ["key", *batch.schema.names])

        return run

    asking = counted.select("word").mapInArrow(keys(True), "key bigint, word string")
    asked = counted.select(F.col("word").alias("other"), F.col("n").alias("other_n")).mapInArrow(keys(False), "key bigint, other string, other_n bigint")
    pairs = asking.join(asked, "key").where("word != other and abs(char_length(word) - char_length(other)) <= 1")
    pairs = pairs.where(F.levenshtein("word", "other", 1) == 1)
    pairs = pairs.selectExpr("inline(array(struct(word, other), struct(other AS word, word AS other)))").distinct()
    near = pairs.join(counted.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    # The greatest n, then the least word.
    best = F.min(F.struct((-F.col("other_n")).alias("minus"), "other"))
    near = near.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.minus") >= F.lit(ratio) * F.col("n")
    formed = stored(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(frequent, F.col("best.other")).alias("form"), F.when(frequent, -F.col("best.minus")).alias("form_n"),
    ))
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select("word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n")


def gram_keys(word: str, rarity: dict[str, tuple], pivots: bool) -> set[str]:
    """The keys under which a word's pivots look for near words, or under which its prefix is found."""
    grams = sorted((*rarity[word[i : i + 2]], i) for i in range(len(word) - 1))
    # A gram that occurs again later in the word belongs to the prefix with all its places.
    prefix = [gram for gram in grams if gram[:2] <= grams[PREFIX - 1][:2]]
    chosen = _pivots(prefix) if pivots else [gram[2] for gram in prefix]
    keys = set()
    for side, letters in (("<", word), (">", word[::-1])):
        for place in chosen:
            start = place if side == "<" else len(word) - place - 2
            end = start + 2 + NEXT
            keys.add(f"{side}{start} {letters[:end]}")  # the edit lies behind the next few letters
            for shift in (0,) if pivots else (-1, 0, 1):  # or among them, and the rest is equal
                keys.add(f"{side}{start} {letters[: start + 2]} {letters[end + shift :]}")
    return keys


def _pivots(prefix: list[tuple]) -> tuple[int, int]:
    """The places of the two disjoint grams that are rarest together: the best pair that ends at each gram, from left to right."""
    by_place = sorted(prefix, key=lambda gram: gram[2])
    best, chosen, first, free = None, None, None, 0
    for count, _, place in by_place:
        while by_place[free][2] <= place - 2:  # the rarest gram that ends before this one
            if first is None or by_place[free][0] < first[0]:
                first = by_place[free][0], by_place[free][2]
            free += 1
        if first is not None and (best is None or first[0] + count < best):
            best, chosen = first[0] + count, (first[1], place)
    return chosen


def _roots(links: DataFrame) -> DataFrame:
    """`word`, `root`: where the links from each word end.  Every round doubles how far a row reaches."""
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        # Many words may share a root, so its row is joined by a column that hides how it was dealt.
        farther = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = farther.select("word", "root")
        if farther.where("moved").isEmpty():
            return links
