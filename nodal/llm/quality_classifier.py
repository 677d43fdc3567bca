"""Text quality by averaged subword vectors.

Every word and every short character sequence in it has a learned vector, kept
under its hash. A document is the average of its words; a softmax layer turns
it into the probability of good text. A word that repeats the one before it
also counts as a pair with a vector of its own.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodal.llm.labelled import in_fold, labelled_sample

BUCKETS = 1 << 16
SAMPLE_ROWS = 2000
FOLDS, HELD_OUT_FOLD = 5, 0
#: Texts scoring at least this are predicted to be good.
THRESHOLD = 0.3
_REPEAT, _EMPTY = 0, 1
_MOST_WORDS = 500_000


def subwords(word: str) -> list[int]:
    """Buckets of a word and of its sequences of four bytes, word ends marked."""
    marked = f"<{word}>".encode()
    return [2 + zlib.crc32(part) % (BUCKETS - 2) for part in (marked, *(marked[i : i + 4] for i in range(len(marked) - 3)))]


def repeats(words: list[str]) -> int:
    """Number of words equal to the word before them."""
    return sum(map(str.__eq__, words[1:], words))


@dataclass(frozen=True)
class Model:
    """What each bucket adds to the log odds of good text, and the log odds of an average text."""

    weights: np.ndarray
    bias: float


_sampled_subwords = lru_cache(maxsize=200_000)(subwords)


def _document(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a document and their shares in its average."""
    words = text.split()
    if not words:
        return np.array([_EMPTY]), np.ones(1)
    same, total = repeats(words), len(words)
    share = np.zeros(BUCKETS)
    share[_REPEAT] = same / (total + same)
    for word, n in Counter(words).items():
        parts = _sampled_subwords(word)
        np.add.at(share, parts, n / (total + same) / len(parts))
    used = np.flatnonzero(share)
    return used, share[used]


def fit(documents: Iterator[tuple[str, int]], size: int = 16, steps: int = 4000, rate: float = 4.0, seed: int = 1) -> Model:
    """Learn vectors and softmax layer by stochastic gradient descent, one document at a time."""
    samples = [(*_document(text), int(label)) for text, label in documents]
    if len({label for *_, label in samples}) < 2:
        good = sum(label for *_, label in samples)
        return Model(np.zeros(BUCKETS), 0.0 if not samples else 4.0 if good else -4.0)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, size)) / size
    layer, bias = np.zeros((size, 2)), np.zeros(2)
    for step in range(steps):
        if step % len(samples) == 0:
            order = rng.permutation(len(samples))
        used, share, label = samples[order[step % len(samples)]]
        hidden = share @ vectors[used]
        odds = hidden @ layer + bias
        slope = np.exp(odds - odds.max())
        slope /= -slope.sum()
        slope[label] += 1
        pace = rate * (1 - step / steps)
        back = layer @ slope
        layer += 0.1 * pace * np.outer(hidden, slope)
        bias += 0.01 * pace * slope
        vectors[used] += pace * share[:, None] * back
    difference = layer[:, 1] - layer[:, 0]
    return Model(vectors @ difference, float(bias[1] - bias[0]))


class WordScores(dict):
    """The log odds that each word adds, worked out when it first occurs."""

    def __init__(self, model: Model) -> None:
        super().__init__()
        self.weights, self.bias = model.weights.tolist(), model.bias

    def __missing__(self, word: str) -> float:
        if len(self) > _MOST_WORDS:
            self.clear()
        parts = subwords(word)
        self[word] = value = sum(map(self.weights.__getitem__, parts)) / len(parts)
        return value

    def score(self, text: str) -> float:
        """Probability that a whole text is good."""
        words = text.split()
        if words:
            same = repeats(words)
            odds = (sum(map(self.__getitem__, words)) + same * self.weights[_REPEAT]) / (len(words) + same)
        else:
            odds = self.weights[_EMPTY]
        return float(1 / (1 + np.exp(-np.clip(odds + self.bias, -500, 500))))


@lru_cache(maxsize=1)
def _word_scores(weights: bytes, bias: float) -> WordScores:
    """One store of word scores for all tasks that a worker process runs with the same model."""
    return WordScores(Model(np.frombuffer(weights), bias))


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Fit on labelled documents outside the held-out fold and score every whole text.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good text; other values
    than 0 and 1 are ignored). At most ``sample_rows`` of its documents are
    used. Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``.
    Without labels of both kinds all scores are equal.
    """
    held_out = in_fold(FOLDS, HELD_OUT_FOLD)
    sample = labelled_sample(docs, labels, "quality", held_out, sample_rows).orderBy("doc_id")
    model = fit((r["text"], r["label"]) for r in sample.toLocalIterator())
    weights, bias = model.weights.tobytes(), model.bias

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_scores(weights, bias)
        for batch in batches:
            scores = [words.score(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    scored = texts.mapInArrow(run, "doc_id bigint, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
