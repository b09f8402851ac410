"""Spelling variants and the words they are found in."""

import random

import pytest

from tidemark.llm import spelling

COLUMNS = ["word", "n", "form", "root", "n_near", "form_n"]


def _variants(spark, words, **options):
    table = spark.createDataFrame(words, "word string, n bigint")
    return {row.word: tuple(row)[1:] for row in spelling.spelling_variants(table, **options).select(*COLUMNS).collect()}


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Ab, ab_AB Äb\nx1y", "n"), (2, None, "n"), (3, "", "n"), (4, "łab", "n")], "doc_id bigint, text string, n string")
    got = spelling.document_words(docs).where("word != ''").select("doc_id", "word", "n").collect()
    assert sorted(map(tuple, got)) == [(1, "ab", 3), (1, "x", 1), (1, "y", 1), (1, "Äb", 1), (4, "ab", 1)]


def test_forms_and_roots(spark):
    words = [("parlour", 1000), ("parlor", 200), ("parlr", 5), ("parlors", 40), ("parlorz", 8), ("garden", 9), ("gardens", 9), ("shed", 4)]
    got = _variants(spark, words, min_length=5)
    assert got["parlour"] == (1000, None, "parlour", 1, None)
    assert got["parlor"] == (200, "parlour", "parlour", 4, 1000)
    assert got["parlorz"] == (8, "parlor", "parlour", 2, 200)
    assert got["gardens"] == (9, None, "gardens", 1, None)
    assert "shed" not in got


def test_ties_take_the_first_word(spark):
    got = _variants(spark, [("aaaaaa", 5), ("aaaaab", 25), ("aaaaac", 20), ("aaaaac", 5)])
    assert got["aaaaaa"] == (5, "aaaaab", "aaaaab", 2, 25)


def test_no_words(spark):
    assert _variants(spark, []) == {}


def test_two_disjoint_grams_are_needed(spark):
    with pytest.raises(ValueError):
        _variants(spark, [], min_length=3)


@pytest.mark.parametrize("letters", ["ab", "abcdé", "abcdefghijkl"])
def test_finds_every_pair_one_edit_apart(spark, letters):
    # Few letters make words whose grams repeat.
    pick = random.Random(letters)
    words = {"".join(pick.choices(letters, k=pick.randint(4, 9))) for _ in range(250)}
    words |= {w[:i] + pick.choice(letters) + w[i + pick.randint(0, 1) :] for w in list(words) for i in [pick.randint(0, len(w))]}
    words = sorted(w for w in words if len(w) >= 4)
    got = _variants(spark, [(w, 5) for w in words], min_length=4)
    assert {w: row[3] for w, row in got.items()} == {w: sum(_near(w, other) for other in words) for w in words}
