"""Ranks within groups, computed in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregrid.llm.storage import stored


def ranked(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``rank``, the place (from 0) in its ``group`` by ``order``, and ``in_group``, the group's size.

    Rows are range-partitioned by group and order, so a large group spreads over
    many tasks. What joins the pieces is one row per group and partition it touches.
    Rows equal in ``order`` are ranked as they come.
    """
    keys = [group, *order, "__row"]
    dealt = rows.withColumn("__row", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The upper bits of the new id hold the partition, the lower 33 bits the place in it.
    placed = stored(dealt.drop("__row").withColumn("__at", F.monotonically_increasing_id()).withColumn("__part", F.shiftright("__at", 33)))
    pieces = placed.groupBy(group, "__part").agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__n"))
    whole = Window.partitionBy(group)
    before = F.sum("__n").over(whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("__n")
    shift, size = (before - F.col("__first")).alias("__shift"), F.sum("__n").over(whole).alias("in_group")
    pieces = pieces.select(F.col(group).alias("__group"), F.col("__part").alias("__of"), shift, size)
    joined = placed.join(pieces, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__part") == F.col("__of")))
    return joined.withColumn("rank", F.col("__at") + F.col("__shift")).select(*rows.columns, "rank", "in_group")
