"""Calendar placement of event times.

Event times are instants; they are placed on their UTC calendar day whatever the
session time zone is, so monthly figures do not move with the reader's clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def utc_wall_clock(col: Column) -> Column:
    """The UTC wall clock of an instant, as a timestamp without a zone: clock changes of the session's zone don't touch it."""
    seconds = F.unix_micros(col).cast("decimal(24,0)") / 1_000_000
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def utc_date(col: Column, dtype: T.DataType | None = None) -> Column:
    """UTC calendar day of a timestamp; a date column is returned as it is."""
    if isinstance(dtype, T.DateType):
        return col
    return F.to_date(utc_wall_clock(col))


def date_key(day: Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date, the join key of the date dimension."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")
