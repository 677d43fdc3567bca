"""Toxic text, disguised words included.

Words written with digits or signs for letters, with repeated letters or with
gaps between letters are restored first: every character offers the letters it
may stand for, and a character language model of the whole corpus picks the
likeliest way through them. The restored words are then looked up among the
words and word beginnings that mark toxic documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodal.llm.labelled import in_fold, labelled_sample
from nodal.llm.storage import stored

SAMPLE_ROWS = 10_000
FOLDS, HELD_OUT_FOLD = 3, 1
#: Texts scoring at least this are predicted to be toxic.
THRESHOLD = 0.7
#: Lengths of the word beginnings that are learned; longer words count as beginnings of 32 letters and as a whole.
PREFIXES = range(3, 33)
#: Letters that digits and signs stand for.
LEET = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l"}
#: So many marks of a toxic document are learned from it.
EXPLANATIONS = 8
#: A text of so many words is taken to hold a mark by chance as often as the weights say, a longer one more often.
USUAL_WORDS = 50
_GAPS = ".-_*~'"
_EDGE = ".,;:!?\"'()[]{}<>|*#$%&-_~"
_OPENING = _EDGE.replace("$", "").replace("|", "")
_SYMBOLS = 64
_SWAP, _DROP = -1.0, -0.5
#: Log odds from which a gap between words is possible.
_GAP = -5.0
_MOST_WORDS = 500_000
_TRIPLE = re.compile(r"(.)\1\1")
_STRETCHED = re.compile(r"(.)\1{3,}")
_DISGUISED = re.compile(
    r"[^\W\d_][^\w\s]*[\d@$!|+€£.\-_*~']"
    r"|\d[^\w\s]*+[^\W\d_]"
    r"|(?<![^\w\s])[^\w\s@$!|+€£]*+[@$!|+€£][^\w\s]*+[^\W\d_]"
    r"|([^\W\d_])\1\1"
)


def _symbols() -> np.ndarray:
    """Number of each character up to U+FFFF: letters a-z, other letters in shared groups, and 0 for the rest."""
    table = np.zeros(1 << 16, np.int64)
    for code in range(1 << 16):
        letter = chr(code).lower()
        if letter.isalpha():
            table[code] = ord(letter) - 96 if "a" <= letter <= "z" else 27 + ord(letter[0]) % 37
    return table


SYMBOL = _symbols()


def _numbers(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return SYMBOL[np.minimum(codes, (1 << 16) - 1)]


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each symbol after any two others, counted over every whole text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SYMBOLS**3, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                s = _numbers(f"  {text.as_py()} ")
                np.add.at(total, (s[:-2] * _SYMBOLS + s[1:-1]) * _SYMBOLS + s[2:], 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["cell", "uses"])

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(count, "cell bigint, uses bigint").groupBy("cell").agg(F.sum("uses").alias("uses")).collect()
    table = np.full(_SYMBOLS**3, 0.1)
    for row in counted:
        table[row["cell"]] += row["uses"]
    table = table.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    return np.log(table / table.sum(axis=2, keepdims=True))


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest plain word behind a disguised one.

    The search keeps the best way to each pair of last letters. A character
    may stand for itself, for a letter it looks like, or, as a gap or a
    repeated letter, for nothing.
    """
    number = lambda c: int(SYMBOL[min(ord(c), (1 << 16) - 1)])
    # Each way is a chain of its letters, last one first, so that long words take no longer per letter.
    best: dict[str, tuple[float, tuple]] = {"  ": (0.0, ())}
    before = ""
    for c in word.lower():
        ways: dict[str, tuple[float, tuple]] = {}
        choices = [(x, _SWAP) for x in LEET.get(c, "")] + ([(c, 0.0)] if c.isalpha() or c not in LEET and c not in _GAPS else [])
        for last, (score, text) in best.items():
            options = [(score + cost + model[number(last[0]), number(last[1]), number(x)], last[1] + x, (text, x)) for x, cost in choices]
            if c in _GAPS or c == before or not choices or c in "!|+":
                options.append((score + _DROP, last, text))
            for value, key, out in options:
                if key not in ways or value > ways[key][0]:
                    ways[key] = value, out
        best, before = ways, c
    end = lambda last, score: score + model[number(last[0]), number(last[1]), 0]
    text = best[max(best, key=lambda last: (end(last, best[last][0]), last))][1]
    letters = []
    while text:
        text, letter = text
        letters.append(letter)
    return "".join(reversed(letters))


def _starts(run: str, model: np.ndarray) -> list[int]:
    """Places in a run of single characters where a word may start.

    The language model weighs a gap between words against none, from the two
    letters on each side; a digit or sign counts as the letters it may stand
    for. The likeliest gaps alone would miss words that are rare in the
    corpus, so a place stays open unless a gap is unlikely there.
    """
    letters = [[0], *([int(SYMBOL[min(ord(x), (1 << 16) - 1)]) for x in LEET.get(c, c)] for c in run.lower()), [0]]

    def gain(a: int, b: int, c: int, d: int) -> float:
        return model[a, b, 0] + model[b, 0, c] + model[0, c, d] - model[a, b, c] - model[b, c, d]

    return [0, *(i for i in range(1, len(run)) if max(gain(*x) for x in product(*letters[i - 1 : i + 3])) > _GAP)]


def spaced_words(words: list[str], model: np.ndarray) -> list[str]:
    """Words written with gaps: three or more single characters in a row, joined.

    Such a run may hold several words, so what follows each place where the
    language model allows a gap is given, as far as word beginnings are looked
    up and with at most three of a letter in a row.
    """
    if sum(map((1).__eq__, map(len, words))) < 3:
        return []
    found: set[str] = set()
    for run in {_STRETCHED.sub(r"\1\1\1", "".join(run)) for single, run in groupby(words, key=lambda w: len(w) == 1) if single}:
        if len(run) > 2:
            found.update(run[start : start + PREFIXES[-1]] for start in _starts(run, model))
    return sorted(found)


def plain_forms(word: str, model: np.ndarray) -> list[str]:
    """A word without case and outer signs; if it looks disguised, also what it stands for."""
    plain = word.lower().lstrip(_OPENING).rstrip(_EDGE)
    if plain.isalpha() and not _TRIPLE.search(plain) or not _DISGUISED.search(plain):
        return [plain]
    restored = restore(plain, model)
    return [plain, restored, "".join(c for c, _ in groupby(restored))]


def marks(word: str, model: np.ndarray) -> list[str]:
    """The plain forms of a word and their beginnings, under which it is looked up."""
    return [x for form in plain_forms(word, model) if form for x in (f"{form} ", *(form[:n] for n in PREFIXES if len(form) >= n))]


class ToxicWords(dict):
    """The strongest toxic mark of each word, or an empty string."""

    def __init__(self, weights: dict[str, float], prior: float, model: np.ndarray) -> None:
        super().__init__()
        self.weights, self.prior, self.model = weights, prior, model

    def __missing__(self, word: str) -> str:
        if len(self) > _MOST_WORDS:
            self.clear()
        known = self.weights.keys() & marks(word, self.model)
        self[word] = mark = max(sorted(known), key=self.weights.__getitem__) if known else ""
        return mark

    def score(self, text: str) -> float:
        """Probability that a text is toxic, from its three strongest marks and its length."""
        words = text.split()
        found = set(map(self.__getitem__, words))
        found.update(map(self.__getitem__, spaced_words(words, self.model)))
        found.discard("")
        odds = self.prior + sum(sorted((self.weights[m] for m in found), reverse=True)[:3])
        odds -= np.log(len(words) / USUAL_WORDS) if found else 0.0
        return float(1 / (1 + np.exp(-odds)))


def _surprise(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """How unlikely so one-sided a use is by chance, as a log likelihood ratio; 0 where it is not toxic-sided."""
    uses = np.maximum(toxic + clean, 1)
    rate = toxic / uses
    gain = toxic * np.log(np.maximum(rate, 1e-9) / share) + clean * np.log(np.maximum(1 - rate, 1e-9) / (1 - share))
    return np.where(rate > share, gain, 0.0)


def choose_marks(names: list[str], documents: list[list[int]], clean: np.ndarray, share: float, least: float) -> list[int]:
    """The marks that explain toxic documents, strongest first.

    A mark counts only the documents that ``EXPLANATIONS`` stronger marks have
    not already explained, so the other words of a much-copied toxic text prove nothing.
    Of a word and its beginnings only the strongest is taken.
    """
    mark = np.array([m for found in documents for m in found], np.int64)
    document = np.repeat(np.arange(len(documents)), [len(found) for found in documents])
    open_, chosen = np.full(len(documents), EXPLANATIONS), []
    used = np.zeros(len(clean), bool)
    while len(mark):
        gain = _surprise(np.bincount(mark[open_[document] > 0], minlength=len(clean)), clean, share)
        gain[used] = 0
        best = int(np.argmax(gain))
        if gain[best] <= least:
            break
        chosen.append(best)
        stem = names[best].strip()
        used |= np.array([name.startswith(stem) or stem.startswith(name.strip()) for name in names])
        open_[document[mark == best]] -= 1
    return chosen


def _document_marks(text: str, known: dict[str, list[str]], model: np.ndarray) -> set[str]:
    words = text.split()
    words = {*words, *spaced_words(words, model)}
    for word in words - known.keys():
        known[word] = marks(word, model)
    found = {m for word in words for m in known[word]}
    if len(known) > _MOST_WORDS:
        known.clear()
    return found


def learn_marks(sample: DataFrame, model: np.ndarray) -> tuple[dict[str, float], float]:
    """Words and beginnings that mark toxic documents, with their log likelihood ratios.

    A mark is kept when fewer than one of all words that stand in three or
    more documents would look as one-sided by chance; beginnings of words are
    no tests of their own. Also returns the log odds that a sampled document
    is toxic.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[str]] = {}
        for batch in batches:
            uses: dict[str, list[int]] = {}
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                for mark in _document_marks(text, known, model):
                    uses.setdefault(mark, [0, 0])[int(label)] += 1
            columns = [pa.array(list(uses), pa.string()), *(pa.array([u[k] for u in uses.values()], pa.int64()) for k in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["mark", "clean", "toxic"])

    sample = stored(sample.select("text", "label"), "toxicity_sample")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    prior = float(np.log((toxic + 0.5) / (clean + 0.5))) if toxic + clean else -2.0
    if not toxic or not clean:
        return {}, prior
    share = toxic / (toxic + clean)
    uses = sample.mapInArrow(count, "mark string, clean bigint, toxic bigint").groupBy("mark").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    uses = stored(uses.filter("clean + toxic > 2"), "toxic_marks")
    least = float(np.log(max(1, uses.filter(F.col("mark").endswith(" ")).count())))
    one_sided = uses.filter(F.col("toxic") * (1 - share) > F.col("clean") * share).toPandas()
    one_sided = one_sided[_surprise(one_sided["toxic"].to_numpy(), one_sided["clean"].to_numpy(), share) > least]
    # Among equally strong marks, long beginnings come first and whole words last.
    one_sided = one_sided.sort_values("mark", key=lambda marks: marks.map(lambda m: (m[-1] == " ", -len(m), m)))
    names = one_sided["mark"].tolist()
    number = {m: k for k, m in enumerate(names)}

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[str]] = {}
        for batch in batches:
            found = [sorted(number[m] for m in _document_marks(text, known, model) & number.keys()) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], ["marks"])

    documents = [r["marks"] for r in sample.filter("label = 1").mapInArrow(explain, "marks array<int>").collect()]
    chosen = one_sided.iloc[choose_marks(names, documents, one_sided["clean"].to_numpy(), share, least)]
    ratio = np.log((chosen["toxic"] + share) / (toxic + 1)) - np.log((chosen["clean"] + 1 - share) / (clean + 1))
    return dict(zip(chosen["mark"], ratio.astype(float))), prior


@lru_cache(maxsize=1)
def _toxic_words(weights: tuple[tuple[str, float], ...], prior: float, model: bytes) -> ToxicWords:
    """One store of word marks for all tasks that a worker process runs with the same model."""
    return ToxicWords(dict(weights), prior, np.frombuffer(model).reshape((_SYMBOLS,) * 3))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Learn from labelled documents outside the held-out fold and score every whole text.

    ``labels`` has ``doc_id`` and ``toxic`` (1 for toxic text; other values
    than 0 and 1 are ignored). At most ``sample_rows`` of its documents are
    used; the language model counts every text. Returns ``doc_id``,
    ``held_out``, ``score`` and ``predicted``. A text without toxic marks,
    such as an empty one, scores the share of toxic documents.
    """
    held_out = in_fold(FOLDS, HELD_OUT_FOLD)
    model = character_model(docs)
    weights, prior = learn_marks(labelled_sample(docs, labels, "toxic", held_out, sample_rows), model)
    known = tuple(sorted(weights.items())), prior, model.tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _toxic_words(*known)
        for batch in batches:
            scores = [words.score(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    scored = texts.mapInArrow(run, "doc_id bigint, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
