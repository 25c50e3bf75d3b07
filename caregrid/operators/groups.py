"""Groups of rows that are connected through shared keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def connect_by_keys(
    members: DataFrame, member: str, key: str, root: str, materialize: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """``member`` and ``root``, the smallest member reachable over shared keys, for all that share a key with another.

    Every member points to a smaller one of its group, itself at first. In each round the
    smallest pointer among a key's members is passed to all of them and to those
    they point to, and pointers skip one step, so a chain of any length is joined in few
    rounds. A key costs one row per member, however many share it; pairs are never formed.

    ``members`` may repeat rows; NULL members and keys connect nothing. ``materialize``
    persists a DataFrame to shared storage (by default a reliable checkpoint).
    """
    keep = materialize or _checkpoint
    named = members.select(F.col(member).alias("m"), F.col(key).alias("k")).dropna().distinct()
    shared = named.groupBy("k").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("k")
    links = keep(named.join(shared, "k"))
    points = keep(links.select("m", F.col("m").alias("to")).distinct())
    before = None
    while True:
        further = points.select(F.col("m").alias("to"), F.col("to").alias("next"))
        ahead = points.join(further, "to").select("m", "to", "next")
        least = links.join(ahead, "m").groupBy("k").agg(F.min("next").alias("least"))
        heard = links.join(least, "k").groupBy("m").agg(F.min("least").alias("least"))
        told = ahead.join(heard, "m")
        targets = F.array(F.col("m"), F.col("to"))
        smaller = told.select(F.explode(targets).alias("m"), F.least("to", "next", "least").alias("to"))
        points = keep(smaller.groupBy("m").agg(F.min("to").alias("to")))
        state = points.agg(F.sum(F.xxhash64("m", "to").cast("decimal(38,0)"))).first()[0]
        if state == before:
            return points.select(F.col("m").alias(member), F.col("to").alias(root))
        before = state
