"""Finding e-mail addresses, IP addresses, payment cards and phone numbers.

Well-formed ones are found by their patterns. Beyond them, generous patterns
propose further spans, such as spelled-out addresses and phone numbers without
a country code; boosted trees judge each by its format and the words before
it, and those above their kind's threshold are added.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodal.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        before = text[end:at]
        name = len(before) - len(before.rstrip(_LOCAL))
        if name and (domain := _DOMAIN.match(text, at)):
            end = domain.end()
            yield at - name, end
        at = text.find("@", max(at + 1, end))


def well_formed(text: str) -> list[Span]:
    """Leftmost spans of each kind that match its pattern and pass its check."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() < 38 and 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]


_AT = re.compile(r" ?(?:@|[(\[]at[)\]]) ?| at (?=[\w-]+ dot )")
_NAME = re.compile(r"[\w.%+-]{1,64}\Z")
_HOST = re.compile(r"[\w-]{1,63}(?:(?: ?[(\[]dot[)\]] ?| dot |\.)[\w-]{1,63})+")
_NUMBERS = re.compile(r"(?<!\w)[+(]?[0-9](?:[ ().\-/]{0,2}[0-9])++")
_GROUP = re.compile(r"[+(]?[0-9]+")
_BEFORE = re.compile(r"(?P<digits>[0-9]{1,5})(?P<gap>[ ().\-/]{1,2})\Z")
_AFTER = re.compile(r"(?P<gap>[ ().\-/]{1,2})(?P<digits>[0-9]{1,5})")
_CLUES = (
    re.compile(r"call|phone|tel|mobile|fax|dial|ring|sms|whatsapp|appel|anruf|llam", re.I),
    re.compile(r"card|visa|credit|debit|carte|karte|tarjeta|pay", re.I),
    re.compile(r"\bip\b|server|host|address|login|client", re.I),
    re.compile(r"mail|contact|write|reach|escrib|schreib|écri", re.I),
    re.compile(r"order|invoice|version|isbn|serial|part|total|id\b|no\.|ref|page|release|date|population|ticket", re.I),
)


def proposals(text: str) -> list[Span]:
    """Spans that might be personal data, under every kind that they might be; they may overlap."""
    found: list[Span] = []
    for at in _AT.finditer(text):
        name = _NAME.search(text[max(0, at.start() - 64) : at.start()])
        host = _HOST.match(text, at.end())
        if name and host:
            found.append(("email", at.start() - len(name[0]), host.end()))
    for numbers in _NUMBERS.finditer(text):
        groups = [(m.start(), m.end(), len(_digits(m[0]))) for m in _GROUP.finditer(text, *numbers.span())]
        for k, (start, _, _) in enumerate(groups):
            n = 0
            for _, end, digits in groups[k:]:
                n += digits
                if n > 19:
                    break
                kinds = [("card", n >= 13), ("phone", 7 <= n <= 15), ("ip", 7 <= n <= 12 and text.count(".", start, end) == 3)]
                found += [(kind, start, end) for kind, fits in kinds if fits]
    return found


def _neighbour(number: re.Match[str] | None) -> tuple[int, int]:
    """Length of the group of digits next to a span, and whether only white space parts them."""
    return (min(len(number["digits"]), 5), int(number["gap"].isspace())) if number else (0, 0)


def features(text: str, span: Span) -> list[int]:
    """Format of a proposed span and clues from the text around it, as small whole numbers."""
    kind, start, end = span
    body, before = text[start:end], text[max(0, start - 300) : start]
    # The words before a list of numbers speak for each of them.
    words = before.rstrip(string.digits + " ().-/+")[-30:]
    groups = re.findall(r"[0-9]+", body)
    digits = "".join(groups)
    return [
        KINDS.index(kind),
        min(len(digits), 20),
        min(len(groups), 8),
        min(max(map(len, groups), default=0), 20),
        min(min(map(len, groups), default=0), 5),
        min(len(groups[0]), 5) if groups else 0,
        min(len(groups[-1]), 5) if groups else 0,
        len(set(re.findall(r"(?<=[0-9])[ ().\-/]+(?=[0-9])", body))),
        *_neighbour(_BEFORE.search(before)),
        *_neighbour(_AFTER.match(text, end)),
        body.count("."),
        body.count("-"),
        body.count("/"),
        body.count(" "),
        int("(" in body),
        int(body[:1] == "+"),
        int(kind == "card" and passes_luhn(digits)),
        int(len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups)),
        int("@" in body),
        int(bool(re.search(r"dot|\.[A-Za-z]{2,}\Z", body))),
        int(text[end : end + 1].isalnum()),
        *(int(bool(clue.search(words))) for clue in _CLUES),
    ]


def _example(rng: random.Random) -> tuple[str, list[Span]]:
    """A made-up phrase with or without personal data, and the spans that hold it; phone numbers may come in lists."""
    number = lambda n: "".join(rng.choice(string.digits) for _ in range(n))
    word = lambda: "".join(rng.choice(string.ascii_lowercase) for _ in range(rng.randint(2, 9)))
    sep = rng.choice(["-", " ", "."])
    style = rng.randrange(4)
    dial = lambda: [f"({number(3)}) {number(3)}-{number(4)}", sep.join([number(3), number(3), number(4)]), f"0{number(2)} {number(4)} {number(4)}", f"00{number(2)} {number(9)}"][style]
    phone = dial()
    card = number(15)
    card += next(d for d in string.digits if passes_luhn(card + d))
    card = rng.choice([card, "/".join(card[i : i + 4] for i in range(0, 16, 4)), ". ".join(card[i : i + 4] for i in range(0, 16, 4))])
    at, dot = rng.choice([("(at)", "(dot)"), (" at ", " dot "), (" [at] ", "."), (" @ ", ".")])
    email = f"{word()}{at}{word()}{dot}{rng.choice(['com', 'org', 'net', 'de'])}"
    octets = ".".join(str(rng.randint(0, 255)) for _ in range(4))
    clues = {"phone": "call phone tel mobile fax dial appel anruf", "card": "card visa credit carte tarjeta", "email": "mail contact write reach", "ip": "ip server host client"}
    dull = "order invoice version isbn serial part total id ref page release date population ticket"
    if rng.random() < 0.5:
        kind, body = rng.choice([("phone", phone), ("card", card), ("email", email), ("ip", octets)])
        clue = rng.choice(clues[kind].split()) if kind not in ("email", "phone") or rng.random() < 0.5 else word()
    else:
        day = f"{number(4)}-{number(2)}-{number(2)}"
        kind, body = "", rng.choice([number(rng.randint(7, 19)), f"{day} {number(2)}", f"{number(3)}-{number(10)}", f"{number(2)}.{number(3)}.{number(3)}", phone, f"{phone}-{number(2)}", f"{number(1)}/{number(4)}/{number(4)}", f"{word()} @ {number(1)}.{number(2)}"])
        clue = rng.choice([word(), rng.choice(dull.split())]) if not body.startswith(phone) else rng.choice(dull.split())
    text = f"{word()} {clue}{rng.choice([' ', ': ', ' is '])}"
    spans = []
    for part in [body, *(dial() for _ in range(rng.choice([0, 0, 1, 2]) if body == phone else 0))]:
        text += " " * bool(spans)
        spans.append((kind, len(text), len(text) + len(part)))
        text += part
    return f"{text} {word()}", spans if kind else []


@lru_cache(maxsize=1)
def trained(examples: int = 6000, precision: float = 0.99) -> tuple[BoostedTrees, np.ndarray]:
    """The trees and each kind's threshold, fitted to made-up phrases.

    Half of the phrases fit the trees. On the other half the threshold of a
    kind is the lowest from which ``precision`` of the chosen spans are right.
    """
    rng = random.Random(7)
    sets = []
    for _ in range(2):
        rows, right = [], []
        for _ in range(examples // 2):
            text, truth = _example(rng)
            for span in proposals(text):
                rows.append(features(text, span))
                right.append(any(span[0] == kind and abs(span[1] - start) < 2 and abs(span[2] - end) < 2 for kind, start, end in truth))
        sets.append((np.array(rows), np.array(right, float)))
    trees = BoostedTrees().fit(*sets[0])
    x, y = sets[1]
    p = trees.predict(x)
    thresholds = np.ones(len(KINDS))
    for k in range(len(KINDS)):
        order = np.argsort(-p[x[:, 0] == k])
        good = np.cumsum(y[x[:, 0] == k][order]) / np.arange(1, len(order) + 1) >= precision
        if good.any():
            thresholds[k] = max(0.5, p[x[:, 0] == k][order][np.flatnonzero(good)[-1]])
    return trees, thresholds


def _worth_reading(text: str) -> bool:
    return bool(re.search("[0-9@]", text)) or "at)" in text or "at]" in text or " dot " in text


def find_spans(texts: list[str]) -> list[list[tuple[str, int, int, bool]]]:
    """Kind, start, end (exclusive, in code points) and whether well formed, of all personal data in each text."""
    trees, thresholds = trained()
    # Marks the characters of spans already found, so that a further one is compared with those characters only.
    taken: dict[int, bytearray] = {}
    out: list[list[tuple[str, int, int, bool]]] = [[] for _ in texts]
    more = []
    for k, text in enumerate(texts):
        if _worth_reading(text):
            taken[k] = bytearray(len(text))
            for kind, start, end in well_formed(text):
                out[k].append((kind, start, end, True))
                taken[k][start:end] = b"\1" * (end - start)
            more += [(k, s) for s in proposals(text) if taken[k].find(1, s[1], s[2]) < 0]
    if more:
        rows = np.array([features(texts[k], span) for k, span in more])
        p = trees.predict(rows)
        for i in np.argsort(-p, kind="stable"):
            k, (kind, start, end) = more[i]
            if p[i] >= thresholds[KINDS.index(kind)] and taken[k].find(1, start, end) < 0:
                out[k].append((kind, start, end, False))
                taken[k][start:end] = b"\1" * (end - start)
    return [sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])) for spans in out]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every whole text: by kind as listed in ``KINDS``, then by start.

    ``first`` and ``last`` count code points, ``last`` exclusive; ``certain``
    marks well-formed spans, which are always there. A null text has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int32()), ("last", pa.int32()), ("certain", pa.bool_())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "first", "last", "certain"), s)) for s in found] for found in find_spans(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, spans array<struct<kind string, first int, last int, certain boolean>>")


def span_report(docs: DataFrame) -> DataFrame:
    """Counts of well-formed spans by kind, a digest of them, and all spans as text (``kind:start:end``, comma-joined)."""
    spans = find_personal_data(docs)
    certain = F.filter("spans", lambda s: s["certain"])
    written = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["first"], x["last"])), ",")
    number = lambda kind: F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("bigint")
    counts = [number(kind).alias(f"n_{kind}") for kind in KINDS]
    return spans.select("doc_id", *counts, F.sha2(written(certain).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
