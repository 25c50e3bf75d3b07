"""Record hash of a delivered row.

The hash is the lower-case hex SHA-256 of the source columns' text forms in feed
order joined by ``||``; NULL values are skipped without a separator, so
``(a, NULL, b)`` and ``(a, b, NULL)`` hash alike and the hash is no key. Text
forms are Spark's own casts to string, with timestamps rendered in UTC:
dates ``yyyy-MM-dd``, timestamps ``yyyy-MM-dd HH:mm:ss`` plus a fraction only
when it is non-zero, ints as digits, doubles as ``12.5`` or ``1.0E7``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caregrid.functions.calendar import utc_wall_clock

#: Separator between the text forms of the hashed columns.
HASH_SEPARATOR = "||"


def text_form(name: str, dtype: T.DataType) -> Column:
    """Text form of one source column as the record hash uses it."""
    col = F.col(name)
    if isinstance(dtype, T.TimestampType):
        return utc_wall_clock(col).cast("string")
    if isinstance(dtype, T.StringType):
        return col
    return col.cast("string")


def record_hash_expr(schema: T.StructType) -> Column:
    """SHA-256 hex of the text forms of every column of ``schema``, in order."""
    parts = [text_form(f.name, f.dataType) for f in schema.fields]
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *parts), 256)
