"""Rule-based quality filter, written with built-in column functions only.

A document is judged by its own counts (words, repeated word sequences) and by
what is left of it once lines that many documents of its host carry are gone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodal.llm.storage import stored, with_new_text

WORD_BREAKS = " \t\n\x0b\f\r"
PHRASE_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: A line is boilerplate when more than this share of the documents of its host carry it, and more than a few.
MAX_LINE_PERCENT = 5
MAX_LINE_TEXTS = 5
#: A document is depleted when less than this share of its words is outside boilerplate lines.
MIN_OWN_PERCENT = 10
COUNTS = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(WORD_BREAKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _repeat_words(words: Column) -> Column:
    """Number of words inside five-word phrases that occur twice or more in the text."""
    n = F.size(words) - (PHRASE_WORDS - 1)

    def repeated(phrases: Column) -> Column:
        placed = F.sort_array(F.transform(phrases, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            same = lambda e, k: (F.get(s, k - 1)["h"] == e["h"]) | (F.get(s, k + 1)["h"] == e["h"])
            return F.sort_array(F.transform(F.filter(s, lambda e, k: F.coalesce(same(e, k), F.lit(False))), lambda e: e["i"]))

        covered = lambda at: F.aggregate(
            at,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda s, i: F.struct((s["n"] + PHRASE_WORDS - F.greatest(s["end"] - i, F.lit(0))).alias("n"), (i + PHRASE_WORDS).alias("end")),
        )["n"]
        return F.when(F.size(F.array_distinct(phrases)) == F.size(phrases), 0).otherwise(_let(_let(placed, places), covered))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    phrases = _let(hashes, lambda h: F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(PHRASE_WORDS)))))
    return F.when(n < 2, 0).otherwise(_let(phrases, repeated))


def document_counts(docs: DataFrame, *keep: str) -> DataFrame:
    """Counts over whole texts: words, their characters, symbols, repeated lines and words in repeated phrases.

    Words are runs of characters other than ASCII white space. A null text has
    no words. ``keep`` names columns of ``docs`` to carry along.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WORD_BREAKS)) != "")
    base = docs.select("doc_id", *keep, text.alias("_text"), _words(text).alias("_words"), lines.alias("_lines"))
    return base.select(
        "doc_id",
        *keep,
        "_text",
        "_lines",
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        (F.length("_text") - F.length(F.regexp_replace("_text", "[#*$%&|<>]", ""))).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        _repeat_words(F.col("_words")).cast("bigint").alias("n_repeat_words"),
    )


def _line_hash(line: Column) -> Column:
    """A line within its host, in lower case, with runs of digits alike and one space between words."""
    plain = F.regexp_replace(F.lower(F.btrim(line, F.lit(WORD_BREAKS))), "[0-9]+", "0")
    return F.xxhash64("source", F.regexp_replace(plain, r"[\x20\x09-\x0D]+", " "))


def _row_name() -> Column:
    """A hash that names a row; repeated rows share it."""
    return F.xxhash64("doc_id", "source", F.coalesce("text", F.lit("")))


def judge_documents(docs: DataFrame, max_line_texts: int = MAX_LINE_TEXTS, min_own_percent: int = MIN_OWN_PERCENT, max_line_percent: int = MAX_LINE_PERCENT) -> DataFrame:
    """Counts and verdict for every document.

    ``base_failed``: fewer than ten words, or more than a fifth of the words
    in repeated phrases. ``kept`` is false for those, and for documents
    depleted by boilerplate: fewer than ``min_own_percent`` of their words
    stand outside boilerplate lines. A line is boilerplate when more than
    ``max_line_percent`` of the documents of its host (``source``; null is a
    host of its own) carry it, and more than ``max_line_texts`` of them. Exact
    copies under other ids count as documents; repeated rows count once and get
    the same verdict. The document with the smallest id that carries a line
    keeps it, so no line disappears from the corpus. ``n_boilerplate_words``
    counts the words of removed lines.
    """
    return _judged(docs, max_line_texts, min_own_percent, max_line_percent).drop("_row", "_boilerplate")


def _judged(docs: DataFrame, max_line_texts: int, min_own_percent: int, max_line_percent: int) -> DataFrame:
    """The verdicts with the name of each row and the hashes of its boilerplate lines (null: none)."""
    counted = document_counts(docs, "source")
    lines = F.transform("_lines", lambda line: F.struct(_line_hash(line).alias("line"), F.size(_words(line)).alias("size")))
    facts = stored(
        counted.select(*COUNTS, lines.alias("_lines"), F.xxhash64("source").alias("_host"), F.xxhash64("doc_id", "source", "_text").alias("_row")),
        "document_counts",
    )
    carried = facts.dropDuplicates(["_row"]).select("doc_id", "_row", "_host", F.inline("_lines"))
    hosts = facts.select("_host", "_row").distinct().groupBy("_host").agg(F.count("*").alias("host_texts"))
    boilerplate = (
        carried.groupBy("line")
        .agg(F.count_distinct("_row").alias("texts"), F.min("doc_id").alias("first_id"), F.min("_host").alias("_host"))
        .filter(F.col("texts") > max_line_texts)
        .join(hosts, "_host")
        .filter(100 * F.col("texts") > max_line_percent * F.col("host_texts"))
        .select("line", "first_id")
    )
    removed = (
        carried.drop("_host")
        .join(boilerplate, "line")
        .filter(~F.col("doc_id").eqNullSafe(F.col("first_id")))
        .groupBy("_row")
        .agg(F.sum("size").alias("n_boilerplate_words"), F.collect_set("line").alias("_boilerplate"))
    )
    judged = facts.join(removed, "_row", "left").withColumn("n_boilerplate_words", F.coalesce("n_boilerplate_words", F.lit(0).cast("bigint")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    own = F.col("n_words") - F.col("n_boilerplate_words")
    depleted = 100 * own < min_own_percent * F.col("n_words")
    return judged.select(*COUNTS, failed.alias("base_failed"), (~failed & ~depleted).alias("kept"), "n_boilerplate_words", "_row", "_boilerplate")


def keep_good_documents(docs: DataFrame, max_line_texts: int = MAX_LINE_TEXTS, min_own_percent: int = MIN_OWN_PERCENT, max_line_percent: int = MAX_LINE_PERCENT) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns.

    Boilerplate lines are taken out of their texts; ``n_chars``, if there is
    such a column, is then the new length. Other texts stay as they are.
    """
    good = _judged(docs, max_line_texts, min_own_percent, max_line_percent).filter("kept").select("_row", "_boilerplate").dropDuplicates(["_row"])
    rows = docs.select(_row_name().alias("_row"), "source", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc")).join(good, "_row")
    own = F.filter(F.split("_doc.text", "\n"), lambda line: ~F.array_contains("_boilerplate", _line_hash(line)))
    text = F.when(F.col("_boilerplate").isNull(), F.col("_doc.text")).otherwise(F.array_join(own, "\n"))
    return with_new_text(rows, "_doc", text, docs)
