"""The trie of conversations against one built node by node."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tidemark.llm.prefix_trie import prefix_trie

TURNS = "conv_id bigint, turn int, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _expected(conversations):
    members, ended = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ended[turns].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    rows = []
    for node, found in members.items():
        below = [other for other in members if other[: len(node)] == node]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        rows.append((found[0], len(node), members[node[:-1]][0] if node else None, len(found), children[node],
                     sum(other not in children for other in below), saved, sha256(",".join(map(str, ended[node])).encode()).hexdigest()))
    return sorted(rows, key=str)


def _found(spark, conversations, **options):
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = prefix_trie(spark.createDataFrame(rows, TURNS), ids, **options).select(*COLUMNS).collect()
    return sorted(map(tuple, found), key=str)


@pytest.mark.parametrize("stretch", [1, 7, 50_000])
def test_matches_a_plain_trie(spark, stretch):
    # Made-up turns of one letter, so that many conversations begin alike or are equal.
    pick = random.Random(3)
    conversations = {i: tuple(("user", pick.choice("abé") * pick.randint(0, 2)) for _ in range(pick.randint(0, 5))) for i in range(120)}
    conversations |= {i: (("user", "a"),) * 40 for i in range(200, 230)}
    assert _found(spark, conversations, stretch=stretch) == _expected(conversations)


def test_missing_values_and_order(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, None), (2, 0, "", ""), (2, 5, "user", "b"), (None, 0, "user", "lost")]
    got = sorted(tuple(r) for r in prefix_trie(spark.createDataFrame(rows, TURNS)).select("conv_id", "depth", "n_convs", "saved_tokens").collect())
    assert got == [(1, 0, 2, 1), (1, 1, 2, 1), (1, 2, 2, 1)]


def test_role_and_text_do_not_run_together(spark):
    rows = [(1, 0, "user", "x"), (2, 0, "use", "rx")]
    assert prefix_trie(spark.createDataFrame(rows, TURNS)).count() == 3


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_only_turnless_conversations(spark):
    assert _found(spark, {5: (), 3: ()}) == _expected({5: (), 3: ()})
