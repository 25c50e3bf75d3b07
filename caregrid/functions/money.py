"""Exact money arithmetic.

Costs are stored as doubles. Summing doubles depends on the order of the rows,
so totals and means are computed on each stored value's decimal text form as an
exact decimal, then rounded half away from zero to cents and returned as double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Exact type of one stored cost: 20 integer digits and 8 decimals.
MONEY = T.DecimalType(28, 8)


def exact_sum(col: Column) -> Column:
    """Exact decimal sum of the non-NULL values; NULL when there is none."""
    return F.sum(col.cast(MONEY))


def exact_avg(col: Column) -> Column:
    """Exact decimal mean of the non-NULL values; NULL when there is none."""
    return F.avg(col.cast(MONEY))


def round_money(col: Column, scale: int = 2) -> Column:
    """Round an exact decimal half away from zero and return it as double."""
    return F.round(col, scale).cast("double")
