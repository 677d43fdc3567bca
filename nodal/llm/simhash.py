"""Near duplicates by 64-bit SimHash fingerprints that differ in at most two bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodal.llm.components import connected_components
from nodal.llm.storage import stored

MAX_BITS = 2
HASH_SEED = 42
_SLICE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of the word shingles of a UTF-8 text, as a signed 64-bit number.

    Letters A-Z are lower-cased. A text with fewer words than a shingle is one
    shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
        n = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _SLICE):
        part = hashes[at : at + _SLICE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks, pa.int64())], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _signatures(marks: DataFrame) -> DataFrame:
    """64 signatures per fingerprint: each 32-bit half with each of its bits left out in turn.

    Of two halves, one holds at most one of two differing bits, so linked
    fingerprints share the signature that leaves that bit out.
    """
    half = "(shiftrightunsigned(fingerprint, if(slot < 32, 0, 32)) & 4294967295L)"
    # Few small tasks may hold all fingerprints; their 64-fold rows need all tasks.
    tasks = int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return marks.repartition(tasks, "fingerprint").select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("slot")).select(
        "fingerprint", F.expr(f"shiftleft(cast(slot as bigint), 32) | ({half} & ~shiftleft(1L, slot % 32))").alias("signature")
    )


def _links(marks: DataFrame) -> DataFrame:
    """Links that join all distinct fingerprints within two bits of each other, directly or over others.

    A signature held by two fingerprints gives one pair to verify. Where more
    share one, their pairs are not listed: each of them is indexed under itself
    and its 64 one-bit neighbours instead. Two fingerprints are within two bits
    exactly when they share such an entry, an entry has at most 65 holders, and
    one link to its smallest holder joins them all.
    """
    signatures = _signatures(marks)
    held = signatures.groupBy("signature").agg(
        F.count(F.lit(1)).alias("holders"), F.min("fingerprint").alias("root"), F.max("fingerprint").alias("node")
    )
    held = stored(held.filter("holders > 2 or (holders = 2 and bit_count(node ^ root) <= 2)"), "signatures")
    pairs = held.filter("holders = 2").select("node", "root")
    crowded = signatures.join(held.filter("holders > 2").select("signature"), "signature", "left_semi").select("fingerprint").distinct()
    near = crowded.select("fingerprint", F.explode(F.sequence(F.lit(-1), F.lit(63))).alias("bit")).select(
        "fingerprint", F.expr("if(bit < 0, fingerprint, fingerprint ^ shiftleft(1L, greatest(bit, 0)))").alias("entry")
    )
    entries = near.groupBy("entry").agg(F.min("fingerprint").alias("root"), F.collect_set("fingerprint").alias("nodes"))
    stars = entries.filter(F.size("nodes") > 1).select(F.explode("nodes").alias("node"), "root").filter("node > root")
    return pairs.unionByName(stars)


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Returns ``doc_id``, ``fingerprint`` (bigint) and ``component_id``, the
    smallest ``doc_id`` of the group, for every row of ``docs``. Texts without
    words share fingerprint zero and so a group. Rows with a null ``doc_id``
    are grouped too but never name a group; a group of only such rows has a
    null name. Equal fingerprints are merged before anything is compared.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    marks = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(_links(marks))
    named = marks.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = named.join(names, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The row of ``docs`` with the smallest id of each near-duplicate group, with all its columns.

    Rows that repeat an id are reduced to one. Rows without an id cannot name
    a group and all stay.
    """
    first = near_duplicates(docs, shingle_words).filter("doc_id = component_id").select("doc_id").distinct()
    named = docs.filter("doc_id is not null").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionByName(docs.filter("doc_id is null"))
