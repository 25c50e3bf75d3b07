"""Token counts of whole texts: Arrow batches in, only lengths out."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.llm.tokens import encoded


def token_count(text: Column | str, tokenizer: str) -> Column:
    """Number of tokens that the tokenizer file gives for a text column (null: 0).

    Texts are batched by size, long ones are cut where no token can cross, and
    no special tokens are added.
    """

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([len(ids) // 4 for ids in encoded(tokenizer, texts)], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every document.

    One row per input row, repeated rows included; null and empty texts count
    zero; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), token_count("text", tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
