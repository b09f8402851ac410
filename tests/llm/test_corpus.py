"""Corpus operators against brute force, on small rows with nulls, empty and long texts, ties and repeated rows."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import byte_bpe, fingerprints, licenses, line_dedup, nearest, packing, passages, quality, similarity, toxicity
from tidemark.llm.by_text import join_by_text
from tidemark.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, source string, n_words string, kept int"


def _words(rnd, n):
    return " ".join("".join(rnd.choice("abcdeghiklmnorstu") for _ in range(rnd.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: a shared passage, near copies, common lines, periodic and multi-byte text, nulls and repeats."""
    rnd = random.Random(7)
    base, passage = _words(rnd, 300), _words(rnd, 90)
    texts = [None, "", "one", "one", "\n\n \t\n", "ab" * 2000, "é日😀 " * 300, _words(rnd, 20_000), base, base]
    for i in range(12):
        words = base.split()
        words[i * 20] = "changed"
        texts.append(" ".join(words))
        texts.append(f"{_words(rnd, 60)}\n  Common LINE \n{passage}\n{_words(rnd, 50)}")
    found = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "clash", 1) for i, t in enumerate(texts)]
    return [*found, found[8], (None, "no number", "s1", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_tokens_equal_the_library_and_decode(spark, docs, rows):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).collect():
        assert r.token_ids == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_ranks_opened_by_a_merge_come_first():
    ranks = {bytes([i]): 1000 + i for i in range(256)} | {b"bc": 5, b"abc": 1, b"ab": 9, b"cab": 2, b"aa": 7, b"aaa": 3}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(3)
    texts = ["".join(rnd.choice("abc") for _ in range(rnd.randint(1, 60))) for _ in range(500)]
    found = [np.frombuffer(x, np.int32).tolist() for x in byte_bpe.Encoder(ranks).encode(texts)]
    assert found == [library.encode_ordinary(t) for t in texts]


@pytest.mark.parametrize("keep_first", [False, True])
def test_common_lines(docs, rows, keep_first):
    key = lambda line: re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line).lower()
    common = {k for k, n in Counter(k for r in rows for k in {key(x) for x in (r[1] or "").split("\n")}).items() if k and n >= 10}
    assert "common line" in common
    kept = 0
    for r in line_dedup.drop_common_lines(docs.withColumnRenamed("text", "body"), "body", 10, keep_first).collect():
        lines = (next(x[1] for x in rows if x[0] == r.doc_id) or "").split("\n")
        kept += sum(key(x) in common for x in r.body.split("\n"))
        left = [x for x in lines if key(x) not in common]
        assert [x for x in r.body.split("\n") if key(x) not in common] == left or (r.body == "" and not left)
        assert r.n_lines == len(lines)
    assert kept == len(common) * keep_first


@pytest.mark.parametrize("share", [passages.SHARE_RUNS, 3])
def test_repeated_passages(docs, rows, share, monkeypatch):
    monkeypatch.setattr(passages, "SHARE_RUNS", share)
    length, starts = 400, Counter()
    texts = [(r[1] or "").encode() for r in rows]
    for t in texts:
        starts.update(t[i : i + length] for i in range(len(t) - length + 1))
    want = Counter()
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if starts[t[i : i + length]] > 1:
                gone[i : i + length] = True
        left = np.frombuffer(t, np.uint8)[~gone].tobytes()
        want[left, len(t), int(gone.sum()), int((np.diff(np.append(0, gone.astype(int))) == 1).sum())] += 1
    found = passages.remove_repeats(docs, min_length=length).collect()
    assert Counter((bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found) == want


def test_one_place_of_a_passage_can_stay(spark):
    rnd = random.Random(5)
    passage = _words(rnd, 100)
    texts = [f"{_words(rnd, 30)} {passage} {_words(rnd, 30)}" for _ in range(4)]
    docs = spark.createDataFrame(enumerate(texts), "doc_id bigint, text string")
    kept = [bytes(r.kept).decode() for r in passages.remove_repeats(docs, keep_first=True).collect()]
    assert sum(passage in text for text in kept) == 1


def test_passages_counted_in_words(spark):
    rnd = random.Random(6)
    # Made-up passages of short words, far below 400 bytes; copies differ in case and line breaks.
    long, short = (" ".join(rnd.choice("abcdefghij") + rnd.choice("klmnop") for _ in range(n)) for n in (51, 50))
    chinese = "".join(chr(rnd.randrange(0x4E00, 0x9000)) for _ in range(60))
    texts = [f"{_words(rnd, 40)}. {p} ({_words(rnd, 40)}é)" for p in (long, long.upper().replace(" ", "\n"), short, short, chinese, chinese)]
    docs = spark.createDataFrame(enumerate(texts), "doc_id bigint, text string").repartition(3)
    found = passages.remove_repeats(docs, min_length=51, keep_first=True, words=True).orderBy("doc_id").collect()
    kept = [bytes(r.kept).decode() for r in found]
    assert sorted(r.n_removed for r in found[:2]) == [0, len(long)]
    assert kept[2:4] == texts[2:4]
    assert sorted(r.n_removed for r in found[4:]) == [0, len(chinese.encode())]
    assert all(k == t or k == t[: t.index(". ") + 2] + t[t.index(" (") :] for k, t in zip(kept, texts, strict=True))


@pytest.mark.parametrize("share", [passages.SHARE_RUNS, 3])
def test_the_place_that_stays_is_whole_where_copies_overlap(spark, share, monkeypatch):
    monkeypatch.setattr(passages, "SHARE_RUNS", share)
    docs = spark.createDataFrame([("ha ho " * 400,)], "text string")
    assert [bytes(r.kept).decode() for r in passages.remove_repeats(docs, keep_first=True).collect()] == [("ha ho " * 400)[:400]]


def test_the_corpus_keeps_one_copy_of_a_shared_passage(spark):
    rnd = random.Random(8)
    passage = " ".join(rnd.choice("abcdefghij") + rnd.choice("klmnop") for _ in range(55))
    rows = [(i, f"{_words(rnd, 30)} {passage} {_words(rnd, 30)}") for i in range(3)]
    kept = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert sum(passage in r.text for r in kept) == 1


def test_near_duplicates_lose_no_link(docs, rows):
    def grams(text):
        words = licenses.words_of((text or "").encode())
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    found = similarity.near_duplicates(docs).collect()
    sets = {r.sequence_id: grams(r.text) for r in found}
    links = defaultdict(set)
    for a, x in sets.items():
        for b, y in sets.items():
            if a != b and x | y and len(x & y) >= 0.8 * len(x | y):
                links[a].add(b)
    classes = {r.sequence_id: r.class_id for r in found}
    assert len(found) == len(rows)
    for r in found:
        assert r.n_links == len(links[r.sequence_id])
        assert all(classes[other] == r.class_id for other in links[r.sequence_id])
    assert len(set(classes.values())) == len(classes) - 12  # the base text and its twelve edits are one class


def test_components_of_a_long_path(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    random.Random(2).shuffle(pairs)
    found = connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()
    assert {(r.node, r.component) for r in found} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_next_text_and_fingerprints(spark):
    texts = {n: f"{n} " * (n % 50) + "\nlast" for n in [*range(0, 3000, 40), 10**12, -5]}
    docs = spark.createDataFrame([*texts.items(), (None, None)], "doc_id bigint, text string")
    order = sorted(texts, reverse=True)
    want = {n: texts[order[(i + 1) % len(order)]] for i, n in enumerate(order)} | {None: texts[order[0]]}
    following = fingerprints.with_next_text(docs)
    assert {r.doc_id: r.next_text for r in following.collect()} == want
    same = following.withColumn("copy", F.col("text"))
    found = fingerprints.compare_versions(same, "text", {"copy": "alike", "next_text": "near"}, {"text": "a", "copy": "b"}).collect()
    assert all(r.a == r.b and r.alike == 1.0 and 0 <= r.near < 1 or r.doc_id is None for r in found)


def test_differences_are_recovered():
    rnd = random.Random(4)
    old = ["\n".join(_words(rnd, 5) for _ in range(n)).encode() for n in (0, 1, 30, 900)]
    new = [b"fresh", *[b"fresh\n" + text.partition(b"\n")[2] for text in old[1:]]]
    text, _, sign = fingerprints.differences(fingerprints.paragraph_digests(old), fingerprints.paragraph_digests(new))
    assert Counter(zip(text.tolist(), sign.tolist(), strict=True)) == {(0, -1): 1, **{(i, s): 1 for i in (1, 2, 3) for s in (1, -1)}}


def test_packing_holds_all_words_without_conflicts(docs, rows):
    placed = packing.pack_documents(docs, 500).collect()
    assert sum(r.words for r in placed) == sum(len(licenses.words_of((r[1] or "").encode())) for r in rows)
    source, text = {r[0]: r[2] for r in rows}, {r[0]: r[1] for r in rows}
    bins = defaultdict(list)
    for r in placed:
        bins[r.sequence].append(r)
    for held in bins.values():
        assert sum(r.words for r in held) <= 500
        spans = sorted((r.offset, r.offset + r.words) for r in held)
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:], strict=False))
        sources = [s for r in held if (s := source[r.doc_id])]
        assert len(sources) == len(set(sources)) and len({text[r.doc_id] for r in held}) == len(held)


def test_licence_phrases(spark):
    texts = ["CC by, cc-BY and éCC by", "All rights\nreserved. GNU General Public License", None, "cc all rights", "Released under the MIT license!"]
    found = licenses.scan_licenses(spark.createDataFrame(enumerate(texts), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found] == [
        (7, 2, 0, 2, ["cc-by"]), (7, 2, 0, 4, ["gpl", "reserved"]), (0, 0, None, None, []), (3, 0, None, None, []), (5, 0, None, None, [])
    ]
    assert found[4].labels == ["mit"] and found[0].score == 1.0 and found[2].score == 0.0


def test_a_notice_in_every_document_counts(spark):
    notice = "This program is licensed under the GNU General Public License, version 2."
    docs = spark.createDataFrame([(notice,), (f"{notice} More.",)], "text string")
    for table in (docs, docs.limit(1)):
        assert all(r.labels == ["gpl", "gpl-2.0"] and r.score == 1.0 for r in licenses.scan_licenses(table).collect())


def test_nearest_vectors(spark):
    rnd = np.random.default_rng(1)
    x = rnd.normal(size=(1500, 12)).astype(np.float32)
    x[100:400] = x[100]  # equal vectors: ties go to the smaller id
    table = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5020, [0.0] * 12), (5040, [float("nan")] * 12), (3, x[3].tolist())]
    vectors = spark.createDataFrame(table, "vec_id bigint, embedding array<float>")
    found = nearest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20).collect()
    got, hits = defaultdict(dict), 0
    for r in found:
        got[r.query_id][r.rank] = r
    assert set(got) == set(range(0, 1500, 20))
    exact = x.astype(np.float64)
    for query, ranks in got.items():
        score = exact @ exact[query]
        score[query] = -np.inf
        want = np.lexsort((np.arange(len(x)), -score.round(12)))[:20]
        assert sorted(ranks) == list(range(1, 21))
        assert all(abs(r.score - score[r.vec_id]) < 1e-9 for r in ranks.values())
        hits += len({r.vec_id for r in ranks.values()} & set(want.tolist()))
    assert hits / (20 * len(got)) >= 0.9
    assert nearest.nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_queries_in_small_tight_groups_get_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_SIZE", 8)
    rnd = np.random.default_rng(2)
    x = np.repeat(rnd.normal(size=(60, 16)), 10, axis=0) + 1e-4 * rnd.normal(size=(600, 16))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    found = Counter(r.query_id for r in nearest.nearest_vectors(vectors, vectors.where("vec_id % 10 = 0"), 20).collect())
    assert found == dict.fromkeys(range(0, 600, 10), 20)


def test_recall_holds_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_SIZE", 4)
    x = np.random.default_rng(3).normal(size=(8000, 24))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    found = nearest.nearest_vectors(vectors, vectors.where("vec_id % 80 = 0"), 20).collect()
    best = {i: set(np.argsort(-(x @ x[i]))[1:21].tolist()) for i in range(0, 8000, 80)}
    assert sum(r.vec_id in best[r.query_id] for r in found) / 2000 >= 0.95


def test_classifiers_on_held_out_texts(spark):
    rnd = random.Random(9)

    def text(bad):
        words = _words(rnd, 60).split()
        if bad:  # an invented insult, often with a letter too many
            insult = "zuqwapf"
            cut = rnd.randrange(1, 6)
            words.insert(rnd.randrange(60), insult if rnd.random() < 0.6 else insult[:cut] + "x" + insult[cut:])
        return " ".join(words) + "."

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(900)]
    table = spark.createDataFrame([*rows, (900, None, None)], "doc_id int, text string, label int")
    model = toxicity.fit_toxicity(table.where("doc_id < 600"))
    scored = toxicity.score_toxicity(table.where("doc_id >= 600"), model).collect()
    assert sum((r.score >= 0.5) == bool(r.label) for r in scored) / len(scored) > 0.97
    assert all(0 <= r.score <= 1 for r in scored)
    junk = spark.createDataFrame([(t if i % 3 else f"{t[:9]} " * 40, int(i % 3 > 0)) for i, t, _ in rows], "text string, label int")
    scored = quality.score_quality(junk.union(spark.createDataFrame([(None, None)], junk.schema)), quality.fit_quality(junk.limit(500))).collect()
    assert sum((r.score >= 0.5) == bool(r.label) for r in scored) / len(scored) > 0.97
    assert quality.score_quality(junk, quality.fit_quality(junk.limit(0))).count() == 900


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for found in (
        line_dedup.drop_common_lines(empty), passages.remove_repeats(empty), similarity.near_duplicates(empty), packing.pack_documents(empty),
        licenses.scan_licenses(empty), fingerprints.with_next_text(empty), toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty.selectExpr("text", "1 AS label"))),
    ):
        assert found.count() == 0


def test_large_groups_of_near_copies_are_reduced_before_the_shuffle(spark):
    rnd = random.Random(11)
    base = _words(rnd, 400).split()
    # Made-up copies with one changed word each, and texts of their own between them.
    texts = [" ".join([*base[:i], f"new{i}", *base[i + 1 :]]) for i in range(300)] + [_words(rnd, 40) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(2)
    found = similarity.near_duplicates(docs).collect()
    classes = Counter(r.class_id for r in found)
    assert sorted(classes.values()) == [1] * 100 + [300]
    assert all(r.n_links == (299 if r.doc_id < 300 else 0) for r in found)


def test_rows_of_a_frequent_text_can_be_dealt_to_several_tasks(spark):
    hot = F.col("id") % 3 > 0
    docs = spark.range(20_000).select("id", F.when(hot, "copy").otherwise(F.col("id").cast("string")).alias("text"), F.sha2(F.col("id").cast("string"), 512))
    ids = spark.range(100).select(F.expr("unhex(md5(string(id)))").alias("text_id"), "id")
    findings = ids.groupBy("text_id").agg(F.max("id").alias("found"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = join_by_text(docs.repartition(8), "text", findings)
        assert len(joined.collect()) == 20_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_long_runs_count_by_script(spark):
    rnd = random.Random(11)
    checksum = "".join(rnd.choice("0123456789abcdef") for _ in range(64))
    thai = "".join(chr(rnd.randint(0x0E01, 0x0E2E)) for _ in range(70))  # made-up text without spaces
    texts = [f"{_words(rnd, 20)} {shared} {_words(rnd, 20)}" for shared in (checksum, thai) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [r.n_spans for r in passages.remove_repeats(docs, min_length=51, words=True).orderBy("doc_id").collect()]
    assert got == [0, 0, 1, 1]


def test_landmarks_are_found_in_long_and_joined_words():
    machine = toxicity.Machine([b"grumbol"], np.eye(1), np.ones(1), bias=-0.5)
    found = machine.margins([t.encode() for t in (
        "x" * 20 + "grumbol" + "y" * 20, "grum-bol", "one-grumbol_two", "g-r-u-m-b-o-l", "a" * 47, "")])
    assert (found > -0.5).tolist() == [True, True, True, True, False, False]


def test_kernel_counts_common_subsequences():
    def plain(a, b):
        places = [[(i, j, k) for i in range(len(w)) for j in range(i) for k in range(j)] for w in (a, b)]
        return sum(toxicity.DECAY ** (p[0] - p[2] + q[0] - q[2] + 2) for p in places[0] for q in places[1]
                   if [a[i] for i in p] == [b[i] for i in q])

    for a, b in [("abcab", "acbab"), ("grumbol", "grxumbol"), ("abc", "abd"), ("aaaa", "aaa")]:
        letters = [toxicity._letters([w.encode()], len(w)) for w in (a, b)]
        assert toxicity._common(*letters)[0] == pytest.approx(plain(a, b), rel=1e-5)
