"""License scan: finds licence phrases in documents through a positional index of rare words.

Each phrase is indexed under its rarest word, by the word's place in the phrase.  A first pass
counts in how many documents each phrase word occurs; the second looks up the rare words of
a document and intersects the places of the other words relative to them.  Longer notices
also need their mandatory key phrase and most of their words in place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import plain

# Short phrases that count wherever their words stand one after another, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Usual notices: label, words, and the key phrase without which the notice doesn't count.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2.0", "this program is licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc0", "released to the public domain under cc0 1 0 universal", "public domain under cc0"),
]
# A word is a run of digits, letters and characters beyond ASCII; anything else separates words.
WORD_BYTES = bytes(b if chr(b).isdigit() and b < 128 or 97 <= b <= 122 or b >= 128 else 32 for b in (c + 32 if 65 <= c <= 90 else c for c in range(256)))
NOTICE_SHARE = 0.8


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def word_frequencies(docs: DataFrame, text: str, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many rows each word of the vocabulary occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = dict.fromkeys(vocabulary, 0)
        for batch in batches:
            for row in plain(batch.column(0), pa.binary()).to_pylist():
                for word in vocabulary.intersection(words_of(row)):
                    found[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "word binary, n bigint")
    return {bytes(row.word): row.n for row in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


class PhraseIndex:
    """Postings of the rarest word of each template: (template, place of the word in it)."""

    def __init__(self, frequencies: dict[bytes, int], documents: int) -> None:
        # Words that every document holds keep some weight, so that a whole notice always has a share of 1.
        self.idf = {w: 1 + math.log((1 + documents) / (1 + n)) for w, n in frequencies.items()}
        self.templates = [(label, phrase.encode().split(), None) for phrase, label in PHRASES.items()]
        self.templates += [(label, notice.encode().split(), key.encode().split()) for label, notice, key in NOTICES]
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        for number, (_, words, key) in enumerate(self.templates):
            rare = max(key or words, key=lambda w: (self.idf[w], w))
            for place in (i for i, w in enumerate(words) if w == rare):
                self.postings.setdefault(rare, []).append((number, place))

    def scan(self, text: bytes) -> tuple:
        """Words, base places with the first and last, base labels, all labels, and the score."""
        words, postings = words_of(text), self.postings
        starts, base, labels, score = [], set(), set(), 0.0
        rare = [i for i, w in enumerate(words) if w in postings] if not postings.keys().isdisjoint(words) else []
        for i in rare:
            for number, place in postings[words[i]]:
                label, template, key = self.templates[number]
                start = i - place
                if key is None:
                    if start >= 0 and words[start : start + len(template)] == template:
                        starts.append(start)
                        base.add(label)
                        score = 1.0
                    continue
                there = [0 <= start + k < len(words) and words[start + k] == w for k, w in enumerate(template)]
                weight = sum(self.idf[w] for w in template)
                share = sum(self.idf[w] for w, hit in zip(template, there, strict=True) if hit) / weight
                around = words[max(start, 0) : start + len(template)]
                if share >= NOTICE_SHARE and any(around[k : k + len(key)] == key for k in range(len(around))):
                    labels.add(label)
                    score = max(score, min(share, 1.0))
        ends = (min(starts), max(starts)) if starts else (None, None)
        return len(words), len(starts), *ends, base, labels | base, score


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the licence phrases found in `text`.

    Adds `n_words`, `n_base` (places of base phrases), `first_word` and `last_word` (their least
    and greatest start, counted in words from 0, null without any), `base_labels` and `labels`
    (sorted lists) and `score` (0 to 1: the best match).  A null text has no words.  Columns of
    these names are replaced.
    """
    added = T._parse_datatype_string(
        "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels array<string>, labels array<string>, score double"
    )
    docs = docs.drop(*added.names)
    templates = [*PHRASES, *(notice for _, notice, _ in NOTICES), *(key for *_, key in NOTICES)]
    frequencies = word_frequencies(docs, text, {w for phrase in templates for w in phrase.encode().split()})
    index = PhraseIndex(frequencies, max([docs.count(), *frequencies.values()]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = plain(batch.column(batch.schema.get_field_index(text)), pa.binary()).to_pylist()
            found = [(*x[:4], sorted(x[4]), sorted(x[5]), x[6]) for x in map(index.scan, rows)]
            kinds = [*[pa.int64()] * 4, *[pa.list_(pa.string())] * 2, pa.float64()]
            columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added.names])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *added.fields]))
