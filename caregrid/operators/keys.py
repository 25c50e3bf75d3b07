"""Gap-free surrogate keys computed in parallel.

A global ``row_number()`` over an unpartitioned window moves every row into one
task. Instead the rows are range-partitioned and sorted by the natural key once,
each row records its partition and its position inside it, and that result is
materialized so that both passes below see the very same partitioning. A tiny
table of per-partition counts (one row per partition) then gives each
partition's offset, which is broadcast back. The key of a row is
``offset + position + 1``: the rank of its natural key in ascending binary
order, whatever the partition count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def assign_surrogate_key(
    df: DataFrame,
    key: str,
    name: str,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = rank (1..N) of ``key`` in ascending order; ``key`` must be unique.

    ``materialize`` persists a DataFrame to shared storage and returns it read
    back (by default a reliable checkpoint in the session's checkpoint folder).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(key).asc()).sortWithinPartitions(key)
    tagged = ranged.withColumns(
        {"__part": F.spark_partition_id(), "__row_id": F.monotonically_increasing_id()}
    )
    # The row id holds the partition index in its upper bits and the row's
    # position in the sorted partition in its lower 33 bits.
    tagged = tagged.withColumn(
        "__pos", F.col("__row_id") - F.shiftleft(F.col("__part").cast("long"), 33)
    ).drop("__row_id")
    fixed = (materialize or _checkpoint)(tagged)

    counts = fixed.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    keyed = fixed.join(F.broadcast(offsets), "__part").withColumn(
        name, (F.col("__offset") + F.col("__pos") + 1).cast("int")
    )
    return keyed.drop("__part", "__pos", "__offset")
