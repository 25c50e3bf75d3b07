"""Sorts, previews and top-k lists with deterministic tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, by: Sequence[Column]) -> DataFrame:
    """Total sort by the given orderings (a range exchange, then a sort per partition)."""
    return df.orderBy(*by)


def limit_rows(
    df: DataFrame, n: int = 10, columns: Sequence[str] | None = None, order_by: Sequence[Column] = ()
) -> DataFrame:
    """A preview of ``n`` rows, optionally projected; ``order_by`` makes it repeatable."""
    out = df.select(*columns) if columns else df
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)


def top_k(df: DataFrame, measure: str, k: int = 10, tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (NULL last), ties by ``tie_break`` ascending, NULL last.

    Spark plans this as a per-task top-k followed by a final merge, never a full sort.
    """
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return df.orderBy(*order).limit(k)
