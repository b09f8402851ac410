"""Toxicity classifier: a support vector machine on a string subsequence kernel.

The kernel compares words by their common subsequences of three letters, which weigh less
the more they are stretched, so a word with a letter inserted, swapped or left out stays
close to the original.  Landmark words give every sentence a short vector (Nystrom's
approximation); the machine is trained on labelled sentences and a text is as toxic as its
worst sentence.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.llm.batches import plain

DECAY = 0.7
LONGEST = 24
NEAR = 0.5
SHORT, LONG = 4, 10
CACHED_WORDS = 400_000
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".!?")
SENTENCE = re.compile(rb"[.!?]+(?=\s|$)|\n")
# Letters set apart one by one, as in "a b c d", are read as one word.
SPACED = re.compile(rb"(?<![^\s])\w(?: \w){2,}(?![^\s])")


def sentences(text: bytes) -> list[list[bytes]]:
    """The words of each sentence, in lower case and without punctuation marks.

    A word of more than LONGEST bytes is given as windows of that length, each with half of the one before.
    """
    text = SPACED.sub(lambda m: m[0].replace(b" ", b""), text.lower().translate(None, MARKS))
    rows = [part.replace(b".", b"").replace(b"!", b"").replace(b"?", b"").split() for part in SENTENCE.split(text)]
    return [row if max(map(len, row), default=0) <= LONGEST else [piece for word in row for piece in _windows(word)] for row in rows]


def _windows(word: bytes) -> list[bytes]:
    half = LONGEST // 2
    return [word[i : i + LONGEST] for i in range(0, max(len(word) - half, 1), half)]


def _letters(words: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Weight of the common subsequences of three letters of each row of `a` and of `b` (or its only row)."""
    same = ((a[:, :, None] == b[:, None, :]) & (a[:, :, None] > 0)).astype(np.float32) * np.float32(DECAY**2)
    gaps = [np.tril(np.float32(DECAY) ** np.subtract.outer(range(n), range(n)).clip(0), -1) / np.float32(DECAY) for n in same.shape[1:]]
    ending = same
    for _ in range(2):
        ending = same * (gaps[0] @ ending @ gaps[1].T)
    return ending.sum((1, 2))


@dataclass
class Machine:
    """Landmark stems, the map from kernel values to vectors, and the fitted weights."""

    landmarks: list[bytes]
    spread: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0
    known: dict[bytes, np.ndarray | None] = field(default_factory=dict)

    def learn_words(self, words: set[bytes]) -> None:
        """Remember which share of each landmark's subsequences a word has, and None for words far from all."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        self.known.update(dict.fromkeys(new))
        groups: dict[int, list[bytes]] = defaultdict(list)
        for w in new:
            if 3 <= len(w) <= LONGEST:
                groups[-(-len(w) // 4) * 4].append(w)
        own = np.array([_common(x, x)[0] for x in (_letters([m], len(m)) for m in self.landmarks)])
        for width, group in groups.items():
            for i in range(0, len(group), 4096):
                part = group[i : i + 4096]
                letters = _letters(part, width)
                kernel = np.stack([_common(letters, _letters([m], len(m))) for m in self.landmarks], 1)
                kernel = (np.minimum(kernel / own, 1) - NEAR).clip(0) / (1 - NEAR)
                for k in np.flatnonzero(kernel.max(1)).tolist():
                    self.known[part[k]] = kernel[k]

    def vectors(self, rows: list[list[bytes]]) -> np.ndarray:
        """The vectors of those sentences that have a word near a landmark: its greatest kernel values."""
        known, out = self.known, []
        for words in rows:
            found = [v for w in words if (v := known.get(w)) is not None]
            if found:
                out.append(np.max(found, axis=0))
        return np.array(out).reshape(-1, len(self.landmarks)) @ self.spread

    def margins(self, texts: list[bytes]) -> np.ndarray:
        """The margin of each text's worst sentence; sentences far from all landmarks have the bias."""
        rows = [sentences(text) for text in texts]
        self.learn_words({w for row in rows for words in row for w in words})
        return np.array([max([self.bias, *(self.vectors(row) @ self.weights + self.bias)]) for row in rows])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.offset, -50, 50)))


def _short_stems(word: bytes) -> set[bytes]:
    return {word[i : i + SHORT] for i in range(len(word) - SHORT + 1)}


def _stems_around(word: bytes, short: set[bytes]) -> set[bytes]:
    """The stems of a word, up to LONG bytes, that contain one of the short stems."""
    marks = [i for i in range(len(word) - SHORT + 1) if word[i : i + SHORT] in short]
    return {
        word[a:b]
        for i in marks
        for a in range(max(i + SHORT - LONG, 0), i + 1)
        for b in range(i + SHORT, min(a + LONG, len(word)) + 1)
    }


def _landmarks(texts: list[tuple[bytes, int]], most: int) -> list[bytes]:
    """Word stems that toxic texts share and others hardly ever use, each for toxic texts that those before don't cover."""
    toxic, others = [[text for text, y in texts if y == label] for label in (1, 0)]
    least, share = max(3, len(toxic) // 200), len(toxic) / max(len(others), 1)

    def words(text: bytes) -> set[bytes]:
        return {w for row in sentences(text) for w in row if len(w) <= LONGEST}

    def telling(stems: Callable[[bytes], set[bytes]], ratio: float) -> set[bytes]:
        used = Counter(stem for text in toxic for stem in set().union(*map(stems, words(text))))
        used = {stem: n for stem, n in used.items() if n >= least}
        elsewhere = Counter(stem for text in others for stem in used.keys() & set().union(*map(stems, words(text))))
        return {stem for stem, n in used.items() if n > ratio * share * elsewhere[stem]}

    # The short stems are few; longer ones are only looked for around telling ones.
    short = telling(_short_stems, 3)
    used = telling(lambda word: _stems_around(word, short), 20)
    found, places = defaultdict(set), defaultdict(set)
    for number, text in enumerate(toxic):
        for row in sentences(text):
            for before, word in zip([b"", *row], row, strict=False):
                for stem in used & _stems_around(word, short) if len(word) <= LONGEST else ():
                    found[stem].add(number)
                    places[stem].add((before, word))
    # Copies of a text use a stem in one place only.
    left = {stem: numbers for stem, numbers in found.items() if 2 * len(places[stem]) > len(numbers)}
    chosen: list[bytes] = []
    while left and len(chosen) < most:
        top = max(map(len, left.values()))
        if top < max(3, len(toxic) // 1000):
            break
        best = max((stem for stem in left if len(left[stem]) >= 0.95 * top), key=lambda stem: (len(stem), len(left[stem]), stem))
        chosen.append(best)
        covered = left.pop(best)
        left = {stem: rest for stem, numbers in left.items() if (rest := numbers - covered)}
    return sorted(chosen)


def fit_toxicity(sample: DataFrame, landmarks: int = 48) -> Machine:
    """Fit to `text` and `label` (1: toxic) of a bounded sample, which is brought to the driver.

    Without toxic words to learn from, every text gets the score 0.
    """
    texts = sorted((bytes((row.text or "").encode()), int(row.label)) for row in sample.select("text", "label").collect())
    words = _landmarks(texts, landmarks)
    if not words:
        return Machine([b"..."], np.eye(1), np.zeros(1), offset=-50.0)
    machine = Machine(words, np.eye(len(words)), np.zeros(len(words)))
    machine.learn_words(set(words))
    between = np.array([machine.known[w] for w in words])
    values, axes = np.linalg.eigh((between + between.T) / 2)
    machine.spread = axes / np.sqrt(np.maximum(values, 0.3)) @ axes.T
    parts = []
    for i in range(0, len(texts), 200):
        rows = [sentences(text) for text, _ in texts[i : i + 200]]
        machine.learn_words({w for row in rows for words in row for w in words})
        parts += map(machine.vectors, rows)
    x = np.concatenate([np.zeros((1, len(words))), *parts])
    y = np.concatenate([[-1.0], *[np.full(len(p), 2.0 * label - 1) for p, (_, label) in zip(parts, texts, strict=True)]])
    cost = np.where(y > 0, 1.0, (y > 0).sum() / max((y < 0).sum(), 1))
    cost[0] = (y > 0).sum()  # stands for all sentences far from the landmarks
    x = np.hstack((x, np.ones((len(x), 1))))
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps on the squared hinge loss
        inside = y * (x @ w) < 1
        held = x[inside] * cost[inside, None]
        new = np.linalg.solve(held.T @ x[inside] + 0.1 * np.eye(len(w)), held.T @ y[inside])
        if np.allclose(new, w):
            break
        w = new
    machine.weights, machine.bias = w[:-1], float(w[-1])

    margin = np.concatenate([machine.margins([t for t, _ in texts[i : i + 200]]) for i in range(0, len(texts), 200)])
    label = np.array([label for _, label in texts])
    design, fitted = np.stack((margin, np.ones(len(margin))), 1), np.zeros(2)
    for _ in range(25):  # a chance for each margin, by logistic regression
        chance = 1 / (1 + np.exp(-np.clip(design @ fitted, -30, 30)))
        curve = design.T @ (design * (chance * (1 - chance))[:, None]) + 0.1 * np.eye(2)
        fitted = fitted + np.linalg.solve(curve, design.T @ (label - chance) - 0.1 * fitted)
    machine.slope, machine.offset = map(float, fitted)
    machine.known = {}
    return machine


def score_toxicity(docs: DataFrame, model: Machine, text: str = "text", score: str = "score") -> DataFrame:
    """`docs` with the chance that `text` is toxic in `score`; a null text counts as empty."""
    docs = docs.drop(score)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain(batch.column(batch.schema.get_field_index(text)), pa.binary())
            found = [model.scores(texts[i : i + 500].to_pylist()) for i in range(0, len(texts), 500)]
            column = pa.array(np.concatenate([*found, np.zeros(0)]))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, score])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())]))
