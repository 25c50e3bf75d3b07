"""One job per corpus operator over a folder of Parquet tables.

Each takes ``(spark, folder)``, applies its operator to the whole ``documents``
table with production parameters, and returns one digest row per document or
piece. Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.llm import decontamination, language, lines, packing, quality, sanitization, sharding, simhash, substrings, token_counts, token_files
from caregrid.llm.storage import shared_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to ORC files, read them back, and digest each document's ids."""
    path = shared_folder(spark)
    token_files.write_token_files(_table(spark, folder, "documents"), path, _tokenizer(), end_id=2)
    tokens = token_files.read_token_files(spark, path)
    return tokens.select("doc_id", "start", "n_tokens", token_files.ids_crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer(), end_id=0, capacity=2048)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer(), limit=512)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document's 3-word shingles, and its group of documents linked at 2 or fewer bits."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal identifiers, and the terms that reveal them, in every document."""
    return sanitization.find_personal_data(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether rules with risk-controlled cutoffs keep it."""
    return quality.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the three in four that are not held out."""
    return language.identify_languages(_table(spark, folder, "documents"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in every document once passages of 35 words that occur elsewhere are removed."""
    found = substrings.remove_repeated_passages(_table(spark, folder, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that repeat, exactly or nearly, a line kept elsewhere."""
    return lines.find_repeated_lines(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that every document holds."""
    return decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 24 shards of equal length and mixture."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"), shards=24)
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
