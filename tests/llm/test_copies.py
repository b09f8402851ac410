"""Exact copies against grouping in Python."""

import os

import numpy as np
import pytest

from tidemark.llm import exact_dedup, queries

SCHEMA = "doc_id bigint, text string, group_size string"


def _marked(spark, rows, **options):
    return exact_dedup.mark_copies(spark.createDataFrame(rows, SCHEMA), **options).collect()


def test_greatest_id_of_equal_texts_stays(spark):
    rows = [(1, "Some text", "x"), (2, "some TEXT", "x"), (3, "some text ", "x"), (4, None, "x"), (5, "", "x"), (6, "Ä", "x"), (7, "ä", "x")]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in _marked(spark, rows)}
    assert got == {1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (5, 2, False), 5: (5, 2, True), 6: (6, 1, True), 7: (7, 1, True)}


def test_repeated_rows_and_missing_ids_keep_one(spark):
    got = _marked(spark, [(9, "a", ""), (9, "a", ""), (None, "a", ""), (None, "b", ""), (None, "b", "")])
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in got) == [(0, 2, False), (0, 2, True), (9, 3, False), (9, 3, False), (9, 3, True)]


def test_empty_table(spark):
    assert _marked(spark, []) == []


def test_many_shards_give_the_same_groups(spark, monkeypatch):
    rows = [(i, f"text {i % 700 if i % 3 else i}", "") for i in range(2000)]
    want = {}
    for i, text, _ in rows:
        want.setdefault(text, []).append(i)
    for size in (7, 50_000):
        monkeypatch.setattr(exact_dedup, "SHARD_DIGESTS", size)
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in _marked(spark, rows)}
        assert got == {i: (max(want[text]), len(want[text]), i == max(want[text])) for i, text, _ in rows}


def test_more_arrivals_than_the_history_has_shards_for(spark):
    docs = spark.createDataFrame([(i, f"text {i % 900}", "") for i in range(1000)], SCHEMA)
    rows = exact_dedup.with_digests(docs).withColumnsRenamed({"doc_id": "place"}).selectExpr("digest", "place", "place AS row")
    old, new = (exact_dedup.group_digests(rows.where(f"place {side} 950")) for side in (">=", "<"))
    index = exact_dedup.build_index(old, 3)
    got = exact_dedup.add_to_history(new, index, 3, arrivals=500_000).collect()
    assert sorted((r.place, r.copies) for r in got) == [(i, 1) for i in range(100, 900)] + [(i, 2) for i in range(900, 1000)]


def test_perfect_hash_is_minimal():
    digests = np.random.default_rng(1).integers(0, 1 << 63, (5000, 4)).astype(np.uint64)
    numbers = exact_dedup.PerfectHash(exact_dedup.PerfectHash.build(digests))(digests)
    assert sorted(numbers.tolist()) == list(range(5000))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_documents(spark, folder):
    root = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    groups = {}
    for doc_id, text in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect():
        groups.setdefault((text or "").encode().lower(), []).append(doc_id)
    want = sorted((i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids)
    got = queries.documents_with_copies(spark, root).collect()
    assert sorted(tuple(row)[:4] for row in got) == want
