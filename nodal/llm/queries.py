"""The operators applied to the tables of a folder, with production parameters.

Each function takes ``(spark, tables_dir)`` and returns one row per document or vector.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodal.llm import (
    centroids,
    decontamination,
    mixing,
    personal_data,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    substring_dedup,
    token_counts,
    token_files,
    toxicity,
)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts, a digest of the well-formed spans, and all spans."""
    return personal_data.span_report(_documents(spark, tables_dir))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned quality score of each document."""
    return quality_classifier.score_quality(_documents(spark, tables_dir), _labels(spark, tables_dir))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in each document."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontamination.find_benchmark_items(_documents(spark, tables_dir), benchmark)
    return found.select("doc_id", (F.size("item_ids") > 0).alias("contaminated"), "item_ids")


def document_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned toxicity score of each document."""
    return toxicity.score_toxicity(_documents(spark, tables_dir), _labels(spark, tables_dir))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left in each document once passages of 20 or more words that occur earlier are removed."""
    return substring_dedup.kept_digest(substring_dedup.remove_repeated_passages(_documents(spark, tables_dir)))


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as binary token files and read back."""
    return token_files.token_file_report(_documents(spark, tables_dir), _tokenizer("word_bpe_49k.json"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and keep-or-reject verdict of the rule-based quality filter."""
    return quality_rules.judge_documents(_documents(spark, tables_dir))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per document, and whether it exceeds a context of 4,096 tokens."""
    return token_counts.count_tokens(_documents(spark, tables_dir), _tokenizer("piece_bpe_32k.model"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash fingerprint."""
    groups = simhash.near_duplicates(_documents(spark, tables_dir))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the weighted mix of sources takes from each document."""
    return mixing.mix_report(_documents(spark, tables_dir))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts, a digest of the well-formed spans, and all spans."""
    return secret_scan.secret_report(_documents(spark, tables_dir))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings in 16 clusters, with each cluster's spread."""
    return centroids.cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
