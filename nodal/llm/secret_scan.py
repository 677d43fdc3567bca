"""Finding passwords, access keys and other secrets in texts.

Well-formed ones are found by their patterns. Beyond them, strings that look
random are found by their entropy: a window slides over each long string of
one character class, and the places where its characters are spread too evenly
for words or numbers are added, unless they are known to be harmless.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
WINDOW = 20
Span = tuple[str, int, int]

_ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")


class CharacterClass(NamedTuple):
    """Strings of one alphabet, and the bits per character from which a window of them counts as random."""

    strings: re.Pattern[str]
    bits: float


CLASSES = (
    CharacterClass(re.compile(rf"[0-9a-fA-F]{{{WINDOW},}}"), 3.0),
    CharacterClass(re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"), 3.7),
)

#: Harmless random strings: identifiers of rows, and digests or commits that are named as such.
ALLOWED = re.compile(
    r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|(?:\b(?:md5|sha-?(?:1|256|384|512)|etag|checksum|digest|commit|revision)\b[\"']?[ :=-]{1,3}[\"']?)[A-Za-z0-9+/=]+",
    re.ASCII | re.IGNORECASE,
)
_WORDS_BEFORE = re.compile(r"(?:[A-Za-z][a-z]{2,}[/_=-]+)*+")
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
#: Parts of words and numbers are this long on average, those of random strings shorter.
_WORD_LENGTH = 3.7
_WEIGHT = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def well_formed(text: str) -> list[Span]:
    """Leftmost spans of each kind that match its pattern and are long enough."""
    found = [("assign", *m.span()) for m in _ASSIGNED.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS_KEY.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def random_places(string: str, bits: float) -> list[tuple[int, int]]:
    """Stretches of ``string`` covered by windows with at least ``bits`` of entropy per character.

    The entropy of a window is log2(w) - sum(n log2 n) / w over the counts n of
    its characters; one step of the window changes two counts.
    """
    most = WINDOW * (math.log2(WINDOW) - bits) + 1e-9
    counts = dict.fromkeys(string, 0)
    total, places = 0.0, []
    for end, entering in enumerate(string, 1):
        if end > WINDOW:
            n = counts[string[end - 1 - WINDOW]]
            counts[string[end - 1 - WINDOW]] = n - 1
            total += _WEIGHT[n - 1] - _WEIGHT[n]
        n = counts[entering]
        counts[entering] = n + 1
        total += _WEIGHT[n + 1] - _WEIGHT[n]
        if end >= WINDOW and total <= most:
            if places and end - WINDOW <= places[-1][1]:
                places[-1] = (places[-1][0], end)
            else:
                places.append((end - WINDOW, end))
    return places


def _like_words(string: str) -> bool:
    """Whether a string is made of words and numbers, as names of files, pages and variables are."""
    parts = _PART.findall(string)
    return sum(map(len, parts)) >= _WORD_LENGTH * len(parts)


def random_strings(text: str) -> list[tuple[int, int]]:
    """Random-looking stretches with letters and digits, grown to whole runs of letters and digits; classes may overlap."""
    found = []
    for strings, bits in CLASSES:
        for m in strings.finditer(text):
            string, reach = m[0], 0
            if string.isalpha() or string.isdigit():
                continue
            for first, last in random_places(string, bits):
                first = max(first, reach)
                while first > reach and string[first - 1].isalnum():
                    first -= 1
                while last < len(string) and string[last].isalnum():
                    last += 1
                reach = max(reach, last)
                first = _WORDS_BEFORE.match(string, first, last).end()
                place = string[first:last]
                if place and not (place.isalpha() or place.isdigit() or _like_words(place)):
                    found.append((m.start() + first, m.start() + last))
    return sorted(found)


def _outside(spans: list[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those of the sorted ``spans`` that touch neither a taken place nor the span kept before them."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(taken):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    kept: list[tuple[int, int]] = []
    for start, end in spans:
        before = joined[bisect_left(joined, (end,)) - 1] if joined and joined[0][0] < end else (0, 0)
        if start >= before[1] and (not kept or start >= kept[-1][1]):
            kept.append((start, end))
    return kept


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Kind, start, end (exclusive, in code points) and whether well formed, of all secrets in a text, by start."""
    certain = well_formed(text)
    more = random_strings(text)
    if more:
        more = _outside(more, [s[1:] for s in certain] + [m.span() for m in ALLOWED.finditer(text)])
    spans = [(*s, True) for s in certain] + [("random", *s, False) for s in more]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every whole text, one row for each row of ``docs``.

    ``first`` and ``last`` count code points, ``last`` exclusive; ``certain``
    marks well-formed spans, which are always there, also where an entropy
    span would be suppressed. A null text has no spans. Time grows with the
    length of a text, however it is made up.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int32()), ("last", pa.int32()), ("certain", pa.bool_())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "first", "last", "certain"), s)) for s in find_spans(text.as_py())] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, spans array<struct<kind string, first int, last int, certain boolean>>")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of well-formed spans by kind, a digest of them, and all spans as text (``kind:start:end``, comma-joined)."""
    certain = F.filter("spans", lambda s: s["certain"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")
    number = lambda kind: F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("bigint")
    counts = [number(kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    return find_secrets(docs).select(
        "doc_id", *counts, F.sha2(written(certain).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )
