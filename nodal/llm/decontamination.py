"""Finding benchmark passages in documents, small edits included.

A passage of ``length`` characters that stands in a text with at most ``k``
edits shares at least ``length - q + 1 - k * q`` of its ``q``-character
sequences with it, all on nearly the same diagonal (place in the text minus
place in the item). Where a text reaches this bound, each exact match is
extended in both directions by alignment, so a passage may start and end
anywhere in an item. An item is present when the passage is long enough.

Sequences that many items share, such as those of a common instruction, say
nothing about any one item: they are neither searched nor measured.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 12
EDIT_SHARE = 1 / 16
#: So long a passage shows that an item is present, however long the item is.
PASSAGE_CHARS = 60
#: Of shorter items half is enough, but no less than this or the whole item.
SHORT_PASSAGE_CHARS = 30
#: Characters of sequences that stand in more different items than this do not count.
COMMON_ITEMS = 10
#: Characters that an exact match is extended by in each direction, and the edits on the way.
REACH = 120
MOST_EDITS = 7
#: Benchmark characters that are searched in one pass over the documents.
BLOCK_CHARS = 2_000_000
_CHUNK_CHARS = 1_000_000
_TABLE_BITS = 22
_P = 0x9E3779B1
_ENDS = ".!?。！？．｡ "
_SENTENCE = re.compile(r"[.!?。！？．｡]+")
#: Several words, or several characters of a script that writes words without spaces.
_PHRASE = re.compile(r"\w \W*\w|[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]{3}")


def plain(text: str) -> str:
    """Lower case, one space between words."""
    return " ".join(text.lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _edits(length: np.ndarray) -> np.ndarray:
    """Edits that a passage may have: few enough that it still shares a sequence of twelve characters."""
    return np.clip(np.minimum((length * EDIT_SHARE).astype(np.int64), (length - GRAM) // GRAM), 0, None)


def _gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 32-bit hash of every sequence of twelve characters."""
    if len(codes) < GRAM:
        return np.empty(0, np.uint32)
    join = lambda a, b, n: a[: len(b)] * np.uint32(pow(_P, n, 1 << 32)) + b
    two = join(codes, codes[1:], 1)
    four = join(two, two[2:], 2)
    eight = join(four, four[4:], 4)
    return join(eight, four[8:], 4)


class BenchmarkIndex:
    """The letters of a block of benchmark items and where their character sequences stand."""

    def __init__(self, items: Sequence[tuple[int, str]]) -> None:
        same: dict[str, list[int]] = {}
        for item_id, text in items:
            same.setdefault(plain(text or ""), []).append(item_id)
        self.ids = [ids for text, ids in same.items() if len(text) >= GRAM]
        letters = [_codes(text) for text in same if len(text) >= GRAM]
        length = np.array([len(x) for x in letters], np.int64)
        self.end = np.cumsum(length)
        self.start = self.end - length
        self.letters = np.concatenate(letters) if letters else np.empty(0, np.uint32)
        grams = [_gram_hashes(x) for x in letters]
        hashes = np.concatenate(grams) if grams else np.empty(0, np.uint32)
        item = np.repeat(np.arange(len(letters)), [len(g) for g in grams])
        place = np.concatenate([a + np.arange(len(g)) for a, g in zip(self.start, grams)]) if grams else item
        common = self._shared_by_many(hashes, item)
        # Letters of an item that count, up to each place.
        cover = np.zeros(len(self.letters) + 1, np.int64)
        np.add.at(cover, place[common], 1)
        np.add.at(cover, place[common] + GRAM, -1)
        self.own = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) == 0)])
        own = self.own[self.end] - self.own[self.start]
        self.least = np.minimum(own, np.clip(own // 2, SHORT_PASSAGE_CHARS, PASSAGE_CHARS))
        self.short: dict[str, list[int]] = {}
        telling = own >= np.minimum(length, SHORT_PASSAGE_CHARS)
        unusual = dict(zip((text for text in same if len(text) >= GRAM), telling))
        for text, ids in same.items():
            if not unusual.get(text) and _PHRASE.search(phrase := text.strip(_ENDS)):
                self.short.setdefault(phrase, []).extend(ids)
        searched = ~common & telling[item]
        hashes, item, place = hashes[searched], item[searched], place[searched]
        lengths = np.arange(REACH + 1)
        shared = lengths - GRAM + 1 - GRAM * _edits(lengths)
        self.needed = np.array([shared[a : max(a, min(b, REACH)) + 1].min() for a, b in zip(self.least, own)], np.int64)
        self.needed[~telling] = REACH
        order = np.argsort(hashes, kind="stable")
        self.item, self.place = item[order], place[order]
        self.grams, self.begin = np.unique(hashes[order], return_index=True)
        self.count = np.diff(self.begin, append=len(hashes))
        self.seen = np.zeros(1 << _TABLE_BITS, bool)
        self.seen[self.grams >> (32 - _TABLE_BITS)] = True

    @staticmethod
    def _shared_by_many(hashes: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Which sequences stand in more than ``COMMON_ITEMS`` different items."""
        pairs = np.unique(hashes.astype(np.uint64) << np.uint64(32) | item.astype(np.uint64))
        values, items = np.unique(pairs >> np.uint64(32), return_counts=True)
        return np.isin(hashes, values[items > COMMON_ITEMS])

    def _hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the text, and entries of ``grams``, where enough shared sequences lie close together."""
        at = np.flatnonzero(self.seen[hashes >> (32 - _TABLE_BITS)])
        entry = np.searchsorted(self.grams, hashes[at])
        entry[entry == len(self.grams)] = 0
        same = self.grams[entry] == hashes[at]
        at, entry = at[same], entry[same]
        least, span = int(self.needed.min()), REACH + MOST_EDITS
        if len(at) < least:
            return at[:0], entry[:0]
        dense = np.flatnonzero(at[least - 1 :] - at[: len(at) - least + 1] <= span)
        marks = np.zeros(len(at) + 1, np.int64)
        np.add.at(marks, dense, 1)
        np.add.at(marks, dense + least, -1)
        keep = np.cumsum(marks[:-1]) > 0
        return at[keep], entry[keep]

    def _runs(self, at: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text place, item place, item and length of the longest exact matches, where enough of them lie on near diagonals."""
        times = self.count[entry]
        source = np.repeat(self.begin[entry] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, place, at = self.item[source], self.place[source], np.repeat(at, times)
        diagonal = at - place + len(self.letters)
        band = diagonal // (2 * MOST_EDITS + 1)
        keys = np.concatenate([item << 40 | band, item << 40 | np.maximum(band - 1, 0)])
        regions, region, shared = np.unique(keys, return_inverse=True, return_counts=True)
        enough = (shared >= self.needed[regions >> 40])[region]
        keep = np.flatnonzero(enough[: len(at)] | enough[len(at) :])
        keep = keep[np.lexsort((at[keep], diagonal[keep], item[keep]))]
        item, place, at, diagonal = item[keep], place[keep], at[keep], diagonal[keep]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(diagonal) != 0) | (np.diff(item) != 0)
        first = np.flatnonzero(new)
        return at[first], place[first], item[first], np.diff(first, append=len(at)) + GRAM - 1

    def _reach(self, codes: np.ndarray, at: np.ndarray, text_room: np.ndarray, place: np.ndarray, item_room: np.ndarray, way: int) -> np.ndarray:
        """Item letters from ``place`` on that align with the text from ``at`` on, for each number of edits.

        ``way`` is 1 to read onwards and -1 to read backwards; the rooms are
        the letters left in that direction.
        """
        steps = np.arange(-MOST_EDITS, MOST_EDITS + 1)
        reach = np.zeros((len(at), MOST_EDITS + 1), np.int64)
        cost = np.tile(np.where(steps >= 0, steps, MOST_EDITS + 1), (len(at), 1))
        rows = np.arange(len(at))
        for i in range(REACH):
            open_ = (cost.min(axis=1) <= MOST_EDITS) & (item_room[rows] > i)
            rows, cost = rows[open_], cost[open_]
            if not len(rows):
                break
            ahead = i + steps
            inside = (ahead >= 0) & (ahead < text_room[rows][:, None])
            text = codes[np.clip(at[rows][:, None] + way * ahead, 0, len(codes) - 1)]
            change = cost + ~(inside & (text == self.letters[place[rows] + way * i][:, None]))
            change[:, :-1] = np.minimum(change[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(change - steps, axis=1) + steps
            reach[rows] += cost.min(axis=1)[:, None] <= np.arange(MOST_EDITS + 1)
        return reach

    def search_short(self, text: str) -> list[int]:
        """Ids of the items without enough characters of their own that are a whole line or sentence of a text."""
        if not self.short:
            return []
        lines = text.splitlines()
        parts = {plain(part).strip(_ENDS) for line in lines for part in (line, *_SENTENCE.split(line)) if part}
        return sorted({i for part in parts & self.short.keys() for i in self.short[part]})

    def search(self, texts: Sequence[str]) -> list[list[int]]:
        """Ids of the items of which a long enough passage stands in each of some texts."""
        found: list[list[int]] = [[] for _ in texts]
        if not len(self.grams):
            return found
        codes = _codes("\0".join(texts))
        at, entry = self._hits(_gram_hashes(codes))
        if not len(at):
            return found
        at, place, item, run = self._runs(at, entry)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        document = np.searchsorted(ends, at)
        starts = ends - [len(t) for t in texts]
        before = self._reach(codes, at - 1, at - starts[document], place - 1, place - self.start[item], -1)
        after = self._reach(codes, at + run, ends[document] - at - run, place + run, self.end[item] - place - run, 1)
        length = self.own[(place + run)[:, None, None] + after[:, None, :]] - self.own[place[:, None, None] - before[:, :, None]]
        edits = np.add.outer(np.arange(MOST_EDITS + 1), np.arange(MOST_EDITS + 1))
        match = ((length >= self.least[item][:, None, None]) & (edits <= _edits(length))).any(axis=(1, 2))
        for d, i in sorted(set(zip(document[match].tolist(), item[match].tolist()))):
            found[d].extend(self.ids[i])
        return found


def _search_batch(index: BenchmarkIndex, texts: list[str | None]) -> list[list[int]]:
    out: list[list[int]] = []
    chunk: list[str] = []
    size = 0
    for text in texts:
        chunk.append(plain(text or ""))
        size += len(chunk[-1])
        if size >= _CHUNK_CHARS:
            out += index.search(chunk)
            chunk, size = [], 0
    out += index.search(chunk) if chunk else []
    return [[*found, *index.search_short(text or "")] for found, text in zip(out, texts)]


def _indexes(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """The benchmark in blocks of bounded size, one after the other."""
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").alias("text")).filter("text is not null")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield BenchmarkIndex([tuple(row) for row in part.collect()])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id`` and ``item_ids``, the benchmark items that stand in each document, for every row.

    An item stands in a document when a passage of at least sixty characters of
    it does, or half of a shorter item. Case and the kind of white space do not
    matter. Sequences of characters that more than ``COMMON_ITEMS`` different
    items share do not count towards a passage. Items of fewer than twelve
    characters, and those made of shared sequences, count only as a whole line
    or sentence, and single words among them not at all, since ordinary text
    holds them by chance.
    """

    def find(index: BenchmarkIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                items = _search_batch(index, batch.column("text").to_pylist())
                both = [[*a, *b] for a, b in zip(batch.column("item_ids").to_pylist(), items)]
                yield batch.set_column(2, "item_ids", pa.array(both, pa.list_(pa.int64())))

        return run

    found = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.array().cast("array<bigint>").alias("item_ids"))
    for index in _indexes(benchmark):
        found = found.mapInArrow(find(index), "doc_id bigint, text string, item_ids array<bigint>")
    return found.select("doc_id", F.array_sort("item_ids").alias("item_ids"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""

    def clean(index: BenchmarkIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                items = _search_batch(index, batch.column("text").to_pylist())
                yield batch.filter(pa.array([not i for i in items], pa.bool_()))

        return run

    for index in _indexes(benchmark):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs
