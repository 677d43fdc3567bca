"""Counting the tokens of a SentencePiece model without merging most words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_PIECES = re.compile(" *[^ ]+| +$")
_MOST_WORDS = 400_000


class WordTokens(dict):
    """Tokens of each word with the space before it.

    Starts with the words that the vocabulary holds and that provably encode
    as one token; other words are encoded when they first occur. The store is
    emptied to its start when it is full, which costs time but no accuracy.
    """

    def __init__(self, model: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("words cannot be counted alone: a token of this model spans a space between words")
        words = [piece[1:] for piece in pieces if piece[:1] == SPACE and len(piece) > 1 and piece[1] != SPACE]
        self.whole = {word: 1 for word, ids in zip(words, self.processor.encode(words)) if len(ids) == 1}
        super().__init__(self.whole)

    def __missing__(self, word: str) -> int:
        if len(self) > _MOST_WORDS:
            self.clear()
            self.update(self.whole)
        self[word] = n = len(self.processor.encode(word))
        return n

    def count(self, text: str) -> int:
        """Number of tokens of ``text``. Tokens never span the end of a word and the space after it, so words add up."""
        if not text:
            return 0
        if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
            pieces = _PIECES.findall(" " + text.replace(SPACE, " "))
            return sum(1 if piece == " " else self[piece[1:]] for piece in pieces)
        return sum(map(self.__getitem__, text.split(" ")))


@lru_cache(maxsize=1)
def _counter(model: bytes) -> WordTokens:
    return WordTokens(model)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every whole text.

    Counts are those of the SentencePiece model in ``model_path``, without
    begin or end tokens. Models whose tokens span words are refused.
    """
    model = Path(model_path).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text"))
    counted = texts.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
