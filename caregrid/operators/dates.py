"""Calendar generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str, name: str = "full_date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, generated in parallel."""
    first = dt.date.fromisoformat(start) if isinstance(start, str) else start
    last = dt.date.fromisoformat(end) if isinstance(end, str) else end
    days = (last - first).days
    if days < 0:
        return spark.range(0).select(F.lit(first).alias(name))
    return spark.range(0, days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias(name))


def date_spine_from(df: DataFrame, day: str, name: str = "full_date") -> DataFrame:
    """One row per day from the least to the greatest non-NULL value of the date column ``day``."""
    bounds = df.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 DAY"))).alias(name)
    )
