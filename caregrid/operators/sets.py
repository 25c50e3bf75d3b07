"""Set operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_labeled(frames: Sequence[tuple[str, DataFrame]], label: str = "table_name") -> DataFrame:
    """``UNION ALL`` of frames with the same columns, each prefixed by a label column."""
    labelled = [df.select(F.lit(name).alias(label), *df.columns) for name, df in frames]
    return reduce(DataFrame.unionByName, labelled)
