"""Grouping operators: newest version per key, counts, completeness, exact money summaries.

All of them aggregate map-side before the shuffle (partial aggregation, or a
per-task group limit for the newest-version pick), so a key holding a large
share of the rows sends at most one partial row per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregrid.functions.money import exact_avg, exact_sum, round_money


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column] = (),
    ordered: Sequence[str] = (),
) -> DataFrame:
    """One row per key: the first in ``order_by`` (naming columns ``ordered``).

    Rows that tie on the order are told apart by every remaining column
    ascending, so the survivor never depends on partitioning or arrival order.
    Spark evaluates the rank filter with a per-task group limit before the
    shuffle, so a key's rows are reduced to one per task before they move.
    """
    skip = set(keys) | set(ordered)
    rest = [F.asc_nulls_first(_q(c)) for c in df.columns if c not in skip]
    w = Window.partitionBy(*[_q(k) for k in keys]).orderBy(*order_by, *rest)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def newest_version(df: DataFrame, key: str) -> DataFrame:
    """Newest delivered version of each id: greatest ``_batch_id``, then smallest ``_record_hash``."""
    return dedupe_by_key(
        df, [key], [F.col("_batch_id").desc(), F.col("_record_hash").asc()], ("_batch_id", "_record_hash")
    )


def count_rows(df: DataFrame, alias: str) -> DataFrame:
    """One row with the row count (0 on empty input)."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def column_completeness(
    df: DataFrame,
    column: str,
    total: str = "total_records",
    filled: str = "valid_records",
    missing: str | None = "null_records",
) -> DataFrame:
    """Total rows, rows with ``column`` not NULL and, optionally, their difference, in one pass."""
    out = df.agg(F.count(F.lit(1)).alias(total), F.count(_q(column)).alias(filled))
    if missing:
        out = out.withColumn(missing, F.col(total) - F.col(filled))
    return out


def total_and_average(df: DataFrame, measure: str, total: str | None, average: str | None) -> DataFrame:
    """Exact total and mean of the non-NULL values, rounded to cents; NULL on no values."""
    aggs = []
    if total:
        aggs.append(round_money(exact_sum(_q(measure))).alias(total))
    if average:
        aggs.append(round_money(exact_avg(_q(measure))).alias(average))
    return df.agg(*aggs)


def count_by(df: DataFrame, keys: Sequence[str], alias: str) -> DataFrame:
    """Row count per key combination; NULL is a group of its own."""
    return df.groupBy(*[_q(k) for k in keys]).agg(F.count(F.lit(1)).alias(alias))


def summarize_by(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    count: str,
    total: str | None,
    average: str | None,
    count_measure: str | None = None,
) -> DataFrame:
    """Per group: row count (or count of non-NULL ``count_measure``), exact total and mean in cents."""
    counted = F.count(F.lit(1)) if count_measure is None else F.count(_q(count_measure))
    aggs = [counted.alias(count)]
    if total:
        aggs.append(round_money(exact_sum(_q(measure))).alias(total))
    if average:
        aggs.append(round_money(exact_avg(_q(measure))).alias(average))
    return df.groupBy(*[_q(k) for k in keys]).agg(*aggs)


def duplicate_keys(df: DataFrame, keys: Sequence[str], alias: str = "record_count") -> DataFrame:
    """Key combinations occurring more than once, with their number of rows."""
    return count_by(df, keys, alias).where(F.col(alias) > 1)
