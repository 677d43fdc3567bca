"""Documents made up for the tests, with the odd rows that real corpora hold."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, row string, start string"


def texts(seed: int = 1, n: int = 60) -> list[str | None]:
    """Random prose from a small vocabulary, with shared passages, copies, long texts and odd white space."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("aeioulnrstéß") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    prose = lambda k: " ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ",", ".", ".\n"]) for _ in range(k))
    shared = [prose(30), prose(21), prose(14)]
    out: list[str | None] = [prose(rng.randint(1, 90)) for _ in range(n)]
    for i in range(0, n, 4):
        out[i] = f"{prose(rng.randint(0, 25))} {rng.choice(shared)} {prose(rng.randint(0, 25))}"
    out[1] = out[2] = out[3]
    out += [None, "", "   ", " \n\t ", "one", "two words", "a  b   c ", "  x y", "no no " * 60, prose(4000), "The END <|endoftext|> </s> ▁ it's 12.5", out[5] + " tail"]
    return out


def documents(spark: SparkSession, rows: list[str | None] | None = None) -> DataFrame:
    rows = texts() if rows is None else rows
    sources = ["b", "a", "a", "a", "c", None]
    return spark.createDataFrame([(7 * i % 1009, t, "en", sources[i % 6], len(t or ""), "x", "y", "z") for i, t in enumerate(rows)], SCHEMA)


def odd_rows(spark: SparkSession) -> DataFrame:
    """Null ids, repeated rows and one id with two texts."""
    rows = [(None, "a b c"), (None, None), (1, "x " * 50), (1, "x " * 50), (2, "x " * 50), (2, "other text"), (3, None), (3, "")]
    return spark.createDataFrame([(i, t, None, None, None, None, None, None) for i, t in rows], SCHEMA)
