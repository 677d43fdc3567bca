"""Exact removal of repeated passages: word windows that occur earlier in the corpus.

A window is a run of consecutive words. Consecutive windows that share a
minimiser (the smallest hash among the short word sequences in the window)
travel together as one packed string. Equal windows have equal minimisers, so
no window around a minimiser that occurs once in the corpus is repeated, and
only runs whose minimiser recurs are packed at all. Copies of a packed string are
merged before the shuffle; the windows of the distinct strings of a bucket are
sorted and compared as text, which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodal.llm.storage import stored

WINDOW_WORDS = 20
_SEED_WORDS = 5
_CROWDED = 1000
_BUCKET_RUNS = 5000
_PACKED_WINDOWS = 1000
_BATCH_BYTES = 16_000_000
_NULL_ID = -(1 << 63)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_RUN = ["minimiser", "start", "n", "uses"]


def minimiser_runs(words: list[bytes], window: int = WINDOW_WORDS) -> tuple[np.ndarray, ...]:
    """Runs of windows that share a minimiser.

    Returns the minimiser, the first window, the number of windows, and 2
    where the minimiser occurs more than once inside the run, else 1.
    """
    n = len(words) - window + 1
    if n < 1:
        return (np.empty(0, np.int64), *(np.empty(0, np.int32) for _ in range(3)))
    one = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(_SEED_WORDS, window)
    seeds = one[: len(one) - size + 1].copy()
    for i in range(1, size):
        seeds = seeds * _MULTIPLIER + one[i : len(one) - size + 1 + i]
    seeds ^= seeds >> np.uint64(29)
    seeds *= _MULTIPLIER
    span, covered, least = window - size + 1, 1, seeds
    while covered < span:
        step = min(covered, span - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    minimisers, counts = least[starts], np.diff(starts, append=n)
    inside = np.arange(span)
    first = starts + np.argmax(seeds[starts[:, None] + inside] == minimisers[:, None], axis=1)
    ends = starts + counts + span - 2
    last = ends - np.argmax(seeds[ends[:, None] - inside] == minimisers[:, None], axis=1)
    return minimisers.view(np.int64), starts.astype(np.int32), counts.astype(np.int32), 1 + (first != last).astype(np.int32)


def _texts(docs: DataFrame) -> DataFrame:
    """Documents under a key: rows that agree in id and text are one document."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID)).alias("id"), F.hash(text).alias("version"), text.cast("binary").alias("text"))


def _find_runs(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [minimiser_runs(text.as_py().split(), window) for text in batch.column("text")]
            sizes = [len(x[0]) for x in found]
            if not sum(sizes):
                continue
            keys = [np.repeat(batch.column(c).to_numpy(), sizes) for c in ("id", "version")]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*keys, *map(np.concatenate, zip(*found)))], ["id", "version", *_RUN])

    return run


def _pack(window: int, buckets: int):
    """The packed strings of every run, each of at most ``_PACKED_WINDOWS`` windows.

    Runs of a crowded minimiser are cut into single windows with buckets of
    their own. Strings are handed on before they take much memory.
    """
    names = ["bucket", "packed", "id", "version", "start"]
    types = (pa.int32(), pa.binary(), pa.int64(), pa.int32(), pa.int32())
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for i, v, text, runs in zip(*(batch.column(c).to_pylist() for c in ("id", "version", "text", "runs"))):
                words = text.split()
                for r in runs:
                    end, step = r["start"] + r["n"], 1 if r["crowded"] else _PACKED_WINDOWS
                    for at in range(r["start"], end, step):
                        packed = b" ".join(words[at : min(at + step, end) + window - 1])
                        bucket = (xxhash.xxh64_intdigest(packed) if r["crowded"] else r["minimiser"]) % buckets
                        rows.append((bucket, packed, i, v, at))
                        size += len(packed) + 100
                        if size > _BATCH_BYTES:
                            yield batch_of(rows)
                            rows, size = [], 0
        if rows:
            yield batch_of(rows)

    return run


def _first_windows(window: int):
    """Of the distinct packed strings of a bucket, the windows that occur nowhere earlier."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        windows = []
        for packed, i, v, start in zip(group["packed"], group["id"], group["version"], group["start"]):
            words = packed.split(b" ")
            windows += [(b" ".join(words[k : k + window]), i, start + k, v) for k in range(len(words) - window + 1)]
        windows.sort()
        firsts = [w[1:] for k, w in enumerate(windows) if not k or windows[k - 1][0] != w[0]]
        return pd.DataFrame(firsts, columns=["id", "start", "version"])[["id", "version", "start"]]

    return run


def _remove(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for i, text, runs, firsts in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "runs", "firsts"))):
                words = text.split()
                kept = words
                if runs:
                    repeated = np.zeros(len(words) + 1, np.int64)
                    for r in runs:
                        repeated[r["start"] : r["start"] + r["n"]] = 1
                    repeated[firsts or []] = 0
                    cover = np.cumsum(repeated)
                    cover[window:] -= cover[:-window].copy()
                    kept = [w for w, c in zip(words, cover.tolist()) if not c]
                out.append((None if i == _NULL_ID else i, len(words), len(words) - len(kept), b" ".join(kept)))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), types)], ["doc_id", "n_words", "n_removed", "kept"])

    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word inside a window of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or earlier in the
    same document; a null id comes first. Windows are judged on the input, not
    on what is left. Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept`` (the kept words as UTF-8 bytes, one space between them) for every
    row. Texts shorter than a window keep all words. Rows equal in id and text
    are one document and keep the same words.
    """
    texts = _texts(docs)
    runs = stored(texts.mapInArrow(_find_runs(window), "id bigint, version int, minimiser bigint, start int, n int, uses int"), "window_runs")
    recurring = runs.groupBy("minimiser").agg(F.sum("uses").alias("total")).filter("total > 1")
    place = F.struct("minimiser", "start", "n", (F.col("total") > _CROWDED).alias("crowded"))
    marked = stored(runs.drop("uses").join(recurring, "minimiser").groupBy("id", "version").agg(F.collect_set(place).alias("runs")), "recurring_runs")
    buckets = 1 + (marked.agg(F.sum(F.size("runs"))).first()[0] or 0) // _BUCKET_RUNS

    packed = texts.join(marked, ["id", "version"]).mapInArrow(_pack(window, buckets), "bucket int, packed binary, id bigint, version int, start int")
    distinct = packed.groupBy("bucket", "packed").agg(F.min(F.struct("id", "start", "version")).alias("at"))
    firsts = (
        distinct.select("bucket", "packed", "at.id", "at.version", "at.start")
        .groupBy("bucket")
        .applyInPandas(_first_windows(window), "id bigint, version int, start int")
        .groupBy("id", "version")
        .agg(F.collect_list("start").alias("firsts"))
    )
    found = marked.join(firsts, ["id", "version"], "left")
    return texts.join(found, ["id", "version"], "left").mapInArrow(_remove(window), "doc_id bigint, n_words bigint, n_removed bigint, kept binary")


def kept_digest(result: DataFrame) -> DataFrame:
    """The result with the kept words as a SHA-256 digest instead of text."""
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
