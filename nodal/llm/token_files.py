"""Token ids as compact binary files.

Ids are replaced by their rank in the corpus, most frequent first, and each
rank takes one to four bytes. The lengths stand apart from the data, two bits
each, so that a block of ids is decoded with one table lookup and a few array
operations. A folder holds ``shards`` (one row per document, in ascending
``doc_id`` order over the shards) and ``ranks`` (the id of each rank).
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nodal.llm.storage import stored
from nodal.session import run_folder

END_ID = 2
_MOST_WORDS = 500_000
_ROWS_AT_ONCE = 1000
#: Signs that a tokenizer parts from the word they follow.
_SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Stands for the end of a text; no word holds a line feed.
_END_MARK = "\n"
#: Byte lengths of the four ids that one control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of an array of ranks below 2**32."""
    ranks = np.ascontiguousarray(ranks, "<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    codes = np.zeros((len(ranks) + 3) // 4 * 4, np.uint8)
    codes[: len(ranks)] = extra
    control = np.bitwise_or.reduce(codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8), axis=1)
    return control.astype(np.uint8).tobytes(), data.tobytes()


def unpack_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks behind control and data bytes."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    ends = np.cumsum(lengths, dtype=np.int64)
    raw = np.frombuffer(data + bytes(3), np.uint8)
    starts = ends - lengths
    ranks = raw[starts].astype(np.uint32)
    for byte in range(1, int(lengths.max(initial=1))):
        longer = np.flatnonzero(lengths > byte)
        ranks[longer] |= raw[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranks


class WordIds(dict):
    """Ids of each word as little-endian bytes, encoded by the tokenizer when the word first occurs.

    Words are runs of characters other than space and line feed. A tokenizer
    that drops white space before it merges gives each word the same ids alone
    as in its text. Plain Latin words go to the merge model directly, which
    skips the costly steps that leave them as they are.
    """

    def __init__(self, model: str) -> None:
        self.tokenizer = Tokenizer.from_str(model)
        self.merges = self.tokenizer.model
        apart = [self.tokenizer.encode(x, add_special_tokens=False).ids for x in ("a", "b", "a b\nb")]
        if apart[0] + apart[1] + apart[1] != apart[2]:
            raise ValueError("words cannot be encoded alone: this tokenizer keeps the white space before them")
        self.type = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.code = "H" if self.type == "<u2" else "I"
        latin = [chr(c) for c in range(0x41, 0x130) if chr(c).isalpha()]
        self.plain = frozenset(latin)
        self.bytes_of = {ord(c): self._written(c) for c in latin}

    def _written(self, letter: str) -> str:
        normal = self.tokenizer.normalizer.normalize_str(letter) if self.tokenizer.normalizer else letter
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.code}", *ids)

    def __missing__(self, word: str) -> bytes:
        if len(self) > _MOST_WORDS:
            for old in list(islice(self, _MOST_WORDS // 2, None)):
                del self[old]
        core = word.rstrip(_SIGNS)
        if core != word and self.plain.issuperset(core) and core:
            ids = self[core] + self[word[len(core) :]]
        elif word and self.plain.issuperset(word):
            ids = self._packed([t.id for t in self.merges.tokenize(word.translate(self.bytes_of))])
        else:
            ids = self._packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Packed ids of each text followed by ``end_id``.

        Each different word is looked up once and its ids are copied to all its places.
        """
        split = pc.split_pattern(pc.binary_join_element_wise(pc.replace_substring(texts, "\n", " "), _END_MARK, " "), " ")
        words = split.flatten().dictionary_encode()
        packed = [self._packed([end_id]) if word == _END_MARK else self[word] for word in words.dictionary.to_numpy(zero_copy_only=False)]
        ids = np.frombuffer(b"".join(packed), self.type)
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // ids.itemsize
        places = words.indices.to_numpy()
        n = sizes[places]
        ends = np.cumsum(n)
        shift = (np.cumsum(sizes) - sizes)[places] - (ends - n)
        flat = ids[np.repeat(shift, n) + np.arange(n.sum())]
        last_words = np.cumsum(pc.list_value_length(split).to_numpy()) - 1
        bounds = np.concatenate([[0], ends[last_words]]).astype(np.int64) * ids.itemsize
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(bounds), pa.py_buffer(flat)]).cast(pa.binary())


@lru_cache(maxsize=1)
def _word_ids(model: str) -> WordIds:
    return WordIds(model)


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> tuple[DataFrame, str]:
    """``doc_id`` and ``ids`` (packed array) of every whole text plus ``end_id``, and the type of the packed ids."""
    model = Path(tokenizer_path).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(model)
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(first, _ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), words.encode(part.column("text"), end_id)], ["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, ids binary"), _word_ids(model).type


def _count_ids(kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                found = np.bincount(np.frombuffer(ids.as_buffer(), kind))
                if len(found) > len(total):
                    found[: len(total)] += total
                    total = found
                else:
                    total[: len(found)] += found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["id", "uses"])

    return run


def _write_shard(kind: str, rank_of: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = []
            for ids in batch.column("ids"):
                ranks = rank_of[np.frombuffer(ids.as_buffer(), kind)]
                rows.append((shard, offset, len(ranks), *pack_ranks(ranks)))
                offset += len(ranks)
            if rows:
                types = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
                columns = [pa.array(x, t) for x, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "shard", "offset", "n_tokens", "control", "data"])

    return run


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID, shuffled: bool = False) -> None:
    """Encode every document and write the shards and the rank table to a new ``folder``.

    Null ids come first; documents that share an id keep no set order. A null
    text is an empty one and holds only ``end_id``. With ``shuffled`` the
    documents stand in a pseudorandom order instead of that of their ids, the
    same in every run, so each stretch of the files holds all kinds of them.
    """
    encoded, kind = encode_documents(docs, tokenizer_path, end_id)
    encoded = stored(encoded, "encoded_documents")
    uses = encoded.mapInArrow(_count_ids(kind), "id bigint, uses bigint").groupBy("id").agg(F.sum("uses").alias("uses"))
    ranked = [r["id"] for r in uses.orderBy(F.desc("uses"), "id").collect()]
    rank_of = np.zeros(max(ranked, default=0) + 1, np.uint32)
    rank_of[ranked] = np.arange(len(ranked))
    docs.sparkSession.createDataFrame(list(enumerate(ranked)), "rank bigint, id bigint").write.parquet(f"{folder}/ranks")
    order = [F.xxhash64("doc_id", "ids")] if shuffled else []
    shards = encoded.repartitionByRange(*order, "doc_id").sortWithinPartitions(*order, "doc_id").mapInArrow(
        _write_shard(kind, rank_of), "doc_id bigint, shard int, offset bigint, n_tokens bigint, control binary, data binary"
    )
    shards.write.option("compression", "zstd").parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, and ``ids`` as little-endian unsigned 32-bit integers."""
    id_of = np.zeros(spark.read.parquet(f"{folder}/ranks").count(), "<u4")
    for row in spark.read.parquet(f"{folder}/ranks").collect():
        id_of[row["rank"]] = row["id"]
    shards = spark.read.parquet(f"{folder}/shards")
    sizes = shards.groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect()
    starts = dict(zip([r["shard"] for r in sizes], np.cumsum([0, *(r["n"] for r in sizes)]).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begins = [starts[s] + o for s, o in zip(batch.column("shard").to_pylist(), batch.column("offset").to_pylist())]
            ids = [id_of[unpack_ranks(c.as_py(), d.as_py(), n.as_py())].tobytes() for c, d, n in zip(batch.column("control"), batch.column("data"), batch.column("n_tokens"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(begins, pa.int64()), batch.column("n_tokens"), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return shards.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_file_report(docs: DataFrame, tokenizer_path: str, shuffled: bool = False) -> DataFrame:
    """Write the documents as token files under the shared folder and report what the files hold, with a CRC-32 of each document's ids."""
    folder = run_folder(docs.sparkSession, "token_files")
    write_token_files(docs, tokenizer_path, folder, shuffled=shuffled)
    return read_token_files(docs.sparkSession, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
