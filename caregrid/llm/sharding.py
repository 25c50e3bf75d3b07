"""Shards that all have the corpus' mixture of sources.

The rows of each source are shuffled by a seeded hash and get their fractional
rank, which runs evenly from 0 to 1 however large the source is. Sorting all rows
by it interleaves the sources in proportion, and cutting that order into equal
runs gives every shard its share of every source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.llm.ranks import ranked
from caregrid.llm.storage import stored


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _placed(docs: DataFrame, shards: int, seed: int, source: str, *columns: Column) -> DataFrame:
    """The given columns of every row, with its ``shard`` and ``slot``."""
    rows = docs.select(
        F.struct(*columns).alias("row"),
        F.coalesce(F.concat(F.lit("1"), F.col(source).cast("string")), F.lit("0")).alias("stratum"),
        F.xxhash64(F.lit(seed), "doc_id", _text()).alias("draw"),
    )
    within = ranked(stored(rows), "stratum", "draw")
    fraction = (F.col("rank") + 0.5) / F.col("in_group")
    mixed = ranked(within.select("row", "stratum", "draw", fraction.alias("fraction"), F.lit(0).alias("all")), "all", "fraction", "stratum", "draw")
    # Shard s holds the ranks from s * rows / shards on, rounded down.
    dealt = mixed.withColumn("shard", F.expr(f"((rank + 1) * {shards} - 1) div in_group").cast("int"))
    return dealt.select("row.*", "shard", F.expr(f"rank - (shard * in_group) div {shards}").alias("slot"))


def assign_shards(docs: DataFrame, shards: int, seed: int = 0, source: str = "source") -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``, ``shard`` and ``slot`` of every row.

    Shards differ by at most one row; slots run from 0 without gaps. A null
    ``source`` is a source of its own and a null text an empty one. Repeated rows
    each get a place. The same ids, texts, sources and seed always give the same
    shards. Only ids, sizes and hashes are shuffled, never texts.
    """
    size = (F.octet_length(_text()) + 8).cast("bigint").alias("size")
    return _placed(docs, shards, seed, source, F.col("doc_id"), size, F.crc32(_text()).alias("text_crc32"))


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0, source: str = "source") -> None:
    """Write all rows, unchanged, to Parquet under ``path``: one folder ``shard_id=N`` for each shard, rows in slot order.

    Shards are those of :func:`assign_shards`. Large ones are cut into several files that follow each other. ``path`` must be new.
    """
    placed = _placed(docs, shards, seed, source, F.struct("*").alias("doc"))
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.select("doc.*", F.col("shard").alias("shard_id")).write.partitionBy("shard_id").parquet(path)
