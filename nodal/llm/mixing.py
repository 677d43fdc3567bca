"""Mixing sources to target weights by drawing fixed-length blocks of words.

Each source is packed into one stream of words, cut into blocks of equal
length. Output shards draw how many blocks they take of each source; the
drawn slots of a source walk through a pseudorandom permutation of its block
numbers, so no block is taken twice before all were taken once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nodal.llm.storage import stored, with_new_text

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 512
SHARDS = 64
#: Rounds of the block permutation; each may swap a place with its partner of that round.
ROUNDS = 32
_BUCKET_DOCS = 20_000
_SLOTS_A_ROW = 10_000
_SLOTS_A_TASK = 50_000
_MOST_TASKS = 20_000


def target_words(sizes: Sequence[int], weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_repeats: float = MAX_REPEATS) -> list[float]:
    """Words to take of each source: ``share`` of all words by repeating weights, at most ``max_repeats`` times a source.

    What a full source cannot take is shared among the others by weight.
    """
    targets = [0.0] * len(sizes)
    open_ = {i: weights[i % len(weights)] for i, n in enumerate(sizes) if n}
    left = share * sum(sizes)
    while open_:
        unit = left / sum(open_.values())
        full = [i for i, w in open_.items() if unit * w > max_repeats * sizes[i]]
        for i in full or list(open_):
            targets[i] = max_repeats * sizes[i] if full else unit * open_[i]
            left -= targets[i]
            del open_[i]
    return targets


@dataclass(frozen=True)
class SourcePlan:
    """How the slots of one source map to its blocks: slot ``j`` takes block ``permuted(j % blocks, blocks, rounds)``.

    Each round has a ``pivot`` and a ``mask``, which differ by source.
    """

    blocks: int
    slots: int
    rounds: list[tuple[int, int]]
    last_words: int


def permuted(place: int, blocks: int, rounds: Iterable[tuple[int, int]]) -> int:
    """Where a swap-or-not shuffle of ``blocks`` places moves ``place``.

    In each round a place and its partner, which add up to the pivot, are
    swapped if a hash of the greater one says so. A round undoes itself, so the
    rounds in reverse order give the inverse.
    """
    for pivot, mask in rounds:
        partner = (pivot - place) % blocks
        if xxhash.xxh64_intdigest((max(place, partner) ^ mask).to_bytes(8, "little"), 42) & 1:
            place = partner
    return place


def _permuted(place: Column) -> Column:
    """``permuted`` over the columns ``blocks`` and ``rounds``."""

    def swap(at: Column, r: Column) -> Column:
        partner = F.pmod(r["pivot"] - at, F.col("blocks"))
        return F.when(F.xxhash64(F.greatest(at, partner).bitwiseXOR(r["mask"])).bitwiseAND(F.lit(1)) == 1, partner).otherwise(at)

    return F.aggregate("rounds", place, swap)


def plan_source(words: int, target: float, block_words: int, seed: int) -> SourcePlan:
    """Slots that take ``target`` words in total; the last slot takes only ``last_words`` of its block.

    The last block of a source may be short, so its place in the permutation
    decides how many slots the final pass needs.
    """
    blocks = math.ceil(words / block_words)
    rng = np.random.default_rng(seed)
    rounds = list(zip(rng.integers(blocks, size=ROUNDS).tolist(), rng.integers(1 << 62, size=ROUNDS).tolist()))
    passes, rest = divmod(round(target), words)
    if not rest:
        return SourcePlan(blocks, passes * blocks, rounds, block_words)
    missing = blocks * block_words - words
    short_at = permuted(blocks - 1, blocks, reversed(rounds))
    slots = math.ceil(rest / block_words)
    before = (slots - 1) * block_words
    if slots - 1 >= short_at and rest > before + block_words - missing or slots - 1 > short_at:
        slots = math.ceil((rest + missing) / block_words)
        before = (slots - 1) * block_words - (missing if slots - 1 > short_at else 0)
    return SourcePlan(blocks, passes * blocks + slots, rounds, rest - before)


def draw_shards(slots: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Slots of each source in each shard: multinomial draws from what is left, which add up to ``slots``."""
    rng = np.random.default_rng(seed)
    left = np.array(slots, np.int64)
    drawn = np.zeros((shards, len(left)), np.int64)
    for shard in range(shards):
        need = -(-int(left.sum()) // (shards - shard))
        while need:
            counts = np.minimum(rng.multinomial(need, left / left.sum()), left)
            drawn[shard] += counts
            left -= counts
            need -= int(counts.sum())
    return drawn


def _sized(docs: DataFrame) -> DataFrame:
    """Size of each document. Rows that agree in id, source and text share ``row`` and are told apart by ``copy``."""
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.xxhash64("doc_id", "source", text).alias("row"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("size"),
    )
    copies = sized.groupBy("doc_id", "source", "row", "size").agg(F.count(F.lit(1)).alias("copies"))
    return copies.select("doc_id", "source", "row", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")).alias("copy"), "size")


def _placed(sized: DataFrame) -> DataFrame:
    """Each document's first word in the stream of its source.

    Documents are packed by bucket of their hash, so that a running sum never
    orders a whole source in one task.
    """
    buckets = 1 + sized.count() // _BUCKET_DOCS
    docs = sized.withColumn("bucket", F.pmod(F.xxhash64("row", "copy"), F.lit(buckets)))
    inside = Window.partitionBy("source", "bucket").orderBy("row", "copy").rowsBetween(Window.unboundedPreceding, -1)
    docs = docs.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    sums = docs.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("of"), F.col("bucket").alias("at"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    both = docs.join(sums, docs["source"].eqNullSafe(sums["of"]) & (docs["bucket"] == sums["at"]))
    return both.select("row", "copy", "source", "size", (F.col("before") + F.col("inside")).alias("start"))


def draw_words(docs: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Draw the mix. Returns the sized documents and the pieces of them that were drawn.

    Documents: ``doc_id``, ``source``, ``row`` (a hash that names the row),
    ``copy`` (its number among equal rows), ``size``, ``source_size`` and
    ``target``. Pieces: ``row``, ``copy``, ``shard``, ``turn`` (0 for the
    first time that words are taken) and the word range ``first`` to ``last``,
    end exclusive. Sources are ordered by code point, null last. Repeated rows
    are documents of their own.
    """
    spark = docs.sparkSession
    sized = stored(_sized(docs), "document_sizes")
    placed = stored(_placed(sized), "document_places")
    totals = {r["source"]: r["words"] for r in placed.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    targets = target_words([totals[s] for s in names])
    plans = {
        k: plan_source(totals[s], targets[k], block_words, zlib.crc32(f"{seed}:{s}".encode()))
        for k, s in enumerate(names)
        if round(targets[k])
    }
    sources = spark.createDataFrame(
        [(k, s, totals[s], float(targets[k]), *((p.blocks, p.slots, p.rounds, p.last_words) if (p := plans.get(k)) else (0, 0, [], 0))) for k, s in enumerate(names)],
        "number int, name string, source_size bigint, target double, blocks bigint, slots bigint, rounds array<struct<pivot: bigint, mask: bigint>>, last_words bigint",
    )
    drawn = draw_shards([p.slots for p in plans.values()], shards, seed) if plans else np.zeros((0, 0), np.int64)
    ends = np.cumsum(drawn, axis=0)
    ranges = [(int(k), shard, int(ends[shard, i] - drawn[shard, i]), int(ends[shard, i])) for i, k in enumerate(plans) for shard in range(len(drawn)) if drawn[shard, i]]
    rows = spark.createDataFrame(ranges, "number int, shard int, first_slot bigint, end_slot bigint")
    # Few rows stand for many slots, so the number of tasks follows the slots, not the size of the rows.
    tasks = min(1 + sum(p.slots for p in plans.values()) // _SLOTS_A_TASK, _MOST_TASKS)
    slots = (
        rows.select("*", F.explode(F.sequence("first_slot", F.col("end_slot") - 1, F.lit(_SLOTS_A_ROW))).alias("low"))
        .repartition(tasks, "number", "shard", "low")
        .select("number", "shard", F.explode(F.sequence("low", F.least(F.col("low") + _SLOTS_A_ROW, "end_slot") - 1)).alias("slot"))
        .join(sources.drop("name"), "number")
        .select(
            "number",
            "shard",
            _permuted(F.expr("slot % blocks")).alias("block"),
            F.expr("cast(slot div blocks as int)").alias("turn"),
            F.expr(f"if(slot = slots - 1, last_words, {block_words})").alias("words"),
        )
    )
    numbered = placed.filter("size > 0").join(sources.select("number", "name"), placed["source"].eqNullSafe(F.col("name")))
    covers = F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}"))
    pieces = (
        numbered.select("number", "row", "copy", "start", "size", F.explode(covers).alias("block"))
        .join(slots, ["number", "block"])
        .select(
            "row",
            "copy",
            "shard",
            "turn",
            F.expr(f"greatest(block * {block_words} - start, 0)").alias("first"),
            F.expr(f"least(block * {block_words} + words - start, size)").alias("last"),
        )
        .filter("last > first")
    )
    facts = sized.join(sources.select("name", "source_size", "target"), sized["source"].eqNullSafe(F.col("name"))).drop("name")
    return facts, pieces


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: ``size``, its source's ``source_size`` and ``target``, and ``taken``, the words drawn, repeats counted."""
    facts, pieces = draw_words(docs)
    taken = pieces.groupBy("row", "copy").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    return facts.join(taken, ["row", "copy"], "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("bigint")).alias("taken"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents with the columns of ``docs``.

    A document appears once for each turn in which words of it were drawn.
    Where all its words were, the text is unchanged; otherwise it holds the
    drawn words with one space between them, and ``n_chars``, if there is
    such a column, its new length.
    """
    _, pieces = draw_words(docs)
    ranges = pieces.groupBy("row", "copy", "turn").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("_ranges"), F.sum(F.col("last") - F.col("first")).alias("_taken"))
    text = F.coalesce("text", F.lit(""))
    packed = docs.select(F.xxhash64("doc_id", "source", text).alias("row"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"))
    rows = packed.dropDuplicates(["row"]).join(ranges, "row")
    words = F.split(F.btrim("_doc.text", F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")
    part = F.transform(F.array(words), lambda w: F.array_join(F.flatten(F.transform("_ranges", lambda r: F.slice(w, (r["first"] + 1).cast("int"), (r["last"] - r["first"]).cast("int")))), " "))[0]
    return with_new_text(rows, "_doc", F.when(F.size(words) == F.col("_taken"), F.col("_doc.text")).otherwise(part), docs)
