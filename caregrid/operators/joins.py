"""Equi-joins of the warehouse.

None carries a broadcast hint except the calendar join, whose size is fixed by
its bounds. Every other side grows with the data, so Spark's adaptive execution
decides at run time: it broadcasts a side whose measured size is below the
broadcast threshold and otherwise sort-merges, splitting skewed partitions
(the one very active patient) across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.functions.calendar import date_key, utc_date


def attach_lineage(
    df: DataFrame,
    bronze: DataFrame,
    key: str,
    source_key: str,
    columns: Sequence[str] = ("_batch_id", "_source_file", "_ingest_timestamp"),
) -> DataFrame:
    """Left-join lineage columns of every bronze row whose ``source_key`` equals ``key``.

    One output row per matching bronze row: a key delivered k times gives k rows.
    """
    right = bronze.select(F.col(f"`{source_key}`").alias("__lineage_key"), *columns)
    joined = df.join(right, df[key] == right["__lineage_key"], "left")
    return joined.drop("__lineage_key")


def missing_references(keys: DataFrame, parent: DataFrame) -> DataFrame:
    """The distinct values of the one column of ``keys`` that ``parent`` has no row for, NULL apart."""
    key = keys.columns[0]
    # Only keys are shuffled, which costs less than sending all parents through Spark's driver.
    return keys.where(F.col(key).isNotNull()).distinct().join(parent.select(key).hint("merge"), key, "left_anti")


def enforce_reference(
    child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None, missing: DataFrame | None = None
) -> DataFrame:
    """Keep child rows whose ``key`` equals some parent key exactly (a semi join).

    A child row is kept once however many parent rows match it, and a NULL key
    never matches. The key becomes the first column. ``missing``, a stored result
    of :func:`missing_references` for at least these rows, gives the same rows:
    it is mostly small, so that neither rows nor parents have to move.
    """
    pk = parent_key or key
    if missing is None:
        kept = child.join(parent.select(F.col(pk).alias(key)), on=key, how="left_semi")
    else:
        kept = child.where(F.col(key).isNotNull()).join(missing, on=key, how="left_anti")
    return kept.select(key, *[c for c in kept.columns if c != key])


def lookup_surrogate_key(
    df: DataFrame, dim: DataFrame, key: str = "patient_id", surrogate: str = "patient_key"
) -> DataFrame:
    """Add the dimension's surrogate key; rows without a dimension row are dropped."""
    return df.join(dim.select(surrogate, key), on=key, how="inner")


def find_orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose ``key`` is NULL or equals no parent key (an anti join)."""
    pk = parent_key or key
    keys = parent.select(F.col(pk).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return child.join(keys, child[key] == keys["__parent_key"], "left_anti")


def calendar_key(ts: Column, is_date: bool = False) -> Column:
    """``yyyyMMdd`` key of the UTC calendar day of a time column."""
    from pyspark.sql import types as T

    return date_key(utc_date(ts, T.DateType() if is_date else None))


def join_calendar(df: DataFrame, dim_date: DataFrame, ts: str, is_date: bool = False) -> DataFrame:
    """Place rows on the date dimension by the UTC day of ``ts``.

    An inner join: NULL times and days outside the calendar drop out. The
    calendar is broadcast; its row count is fixed by its bounds, not by the data.
    """
    keyed = df.withColumn("__date_key", calendar_key(F.col(ts), is_date))
    joined = keyed.join(F.broadcast(dim_date), keyed["__date_key"] == dim_date["date_key"], "inner")
    return joined.drop("__date_key")
