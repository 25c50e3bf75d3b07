"""Row-wise operators: projection, renaming, lineage stamps, hashing, text rules, filters.

None of these shuffles; Catalyst collapses chains of them into one projection
and pushes their filters into the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caregrid.functions.calendar import utc_date
from caregrid.functions.hashing import record_hash_expr
from caregrid.functions.text import ascii_trim


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep exactly ``columns``, in that order."""
    return df.select(*[_q(c) for c in columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``mapping`` in one projection; other columns keep their names."""
    return df.select(*[_q(c).alias(mapping.get(c, c)) for c in df.columns])


def _clock(now: dt.datetime | None) -> Column:
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def stamp_ingest(
    df: DataFrame,
    batch_id: str | Column,
    now: dt.datetime | None = None,
    source_file: Column | None = None,
) -> DataFrame:
    """Add ``_ingest_timestamp``, ``_ingest_date`` (its UTC day), ``_source_file`` and ``_batch_id``.

    ``now`` pins the load time (the query's clock otherwise); ``source_file``
    defaults to the path of the file each row was read from.
    """
    ts = _clock(now)
    label = F.lit(batch_id) if isinstance(batch_id, str) else batch_id
    source = F.col("_metadata.file_path") if source_file is None else source_file
    return df.withColumns(
        {
            "_ingest_timestamp": ts,
            "_ingest_date": utc_date(ts),
            "_source_file": source,
            "_batch_id": label.cast("string"),
        }
    )


def record_hash(df: DataFrame, schema: T.StructType, name: str = "_record_hash") -> DataFrame:
    """Add the record hash of the source columns listed in ``schema`` (see :mod:`caregrid.functions.hashing`)."""
    return df.withColumn(name, record_hash_expr(schema))


def standardize_text(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Apply per-column text rules: ``trim``, ``upper`` (trim then upper) or ``lower``.

    Only ASCII spaces are trimmed; NULL stays NULL.
    """
    exprs: dict[str, Column] = {}
    for column, rule in rules.items():
        trimmed = ascii_trim(_q(column))
        if rule == "trim":
            exprs[column] = trimmed
        elif rule == "upper":
            exprs[column] = F.upper(trimmed)
        elif rule == "lower":
            exprs[column] = F.lower(trimmed)
        else:
            raise ValueError(f"unknown text rule {rule!r} for {column}")
    return df.withColumns(exprs) if exprs else df


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``columns``."""
    if not columns:
        return df
    cond = None
    for c in columns:
        term = _q(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.filter(cond)


def require_not_blank(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows whose value is NULL, empty or only ASCII spaces; kept values are not trimmed."""
    cond = None
    for c in columns:
        term = ascii_trim(_q(c)) != F.lit("")
        cond = term if cond is None else cond & term
    return df.filter(cond) if cond is not None else df


def stamp_processed(
    df: DataFrame, now: dt.datetime | None = None, name: str = "silver_processed_timestamp"
) -> DataFrame:
    """Add the processing time of the cleaning job."""
    return df.withColumn(name, _clock(now))
