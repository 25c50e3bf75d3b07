"""Delivered feed files.

A landing area holds one folder per feed, and in it one folder per delivery
named ``batch_id=<label>``, holding one or more headered comma-separated files::

    <landing>/patients/batch_id=batch_001/part-0000.csv
    <landing>/patients/batch_id=batch_002/part-0000.csv
    <landing>/encounters/batch_id=batch_001/...

Cells bind by position to the feed's fixed schema (the header names are not
used), an unparsable or empty cell becomes NULL and its row stays (a quoted
empty text stays an empty text), short rows
are NULL-padded and extra cells are dropped. The delivery label is read from the
folder name, so it is never a column of the file.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caregrid.sources.paths import join_path, list_dir

#: Folder-name prefix of one delivery inside a feed folder.
DELIVERY_PREFIX = "batch_id="

#: Stands for a quoted empty text while a file is parsed, because Spark reads both that and an empty cell as NULL.
EMPTY_TEXT = "\x00empty\x00"

#: Reader options of the delivered files: RFC 4180 quoting, permissive parsing,
#: and padding kept exactly as delivered.
CSV_OPTIONS: Mapping[str, str] = {
    "header": "true",
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": EMPTY_TEXT,
}


def text_cells(schema: T.StructType) -> list[Column]:
    """The columns of ``schema`` as parsed with ``CSV_OPTIONS``, with quoted empty texts put back."""

    def cell(field: T.StructField) -> Column:
        col = F.col(f"`{field.name}`")
        if not isinstance(field.dataType, T.StringType):
            return col
        return F.when(col == EMPTY_TEXT, F.lit("")).otherwise(col).alias(field.name)

    return [cell(f) for f in schema.fields]


def read_typed_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Scan headered delimited files with a fixed schema and permissive parsing.

    Extra reader options (for instance ``enforceSchema=false`` to reject a file
    whose header does not match) are passed through to Spark's CSV reader.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if options:
        reader = reader.options(**options)
    return reader.schema(schema).csv(paths).select(*text_cells(schema))


def feed_dir(landing: str, feed: str) -> str:
    return join_path(landing, feed)


def delivery_dir(landing: str, feed: str, batch_id: str) -> str:
    return join_path(landing, feed, f"{DELIVERY_PREFIX}{batch_id}")


def list_deliveries(spark: SparkSession, landing: str, feed: str) -> list[str]:
    """Delivery labels present for a feed, in ascending order."""
    names = [n for n, is_dir in list_dir(spark, feed_dir(landing, feed)) if is_dir]
    return sorted(n[len(DELIVERY_PREFIX):] for n in names if n.startswith(DELIVERY_PREFIX))


def read_deliveries(
    spark: SparkSession,
    landing: str,
    feed: str,
    schema: T.StructType,
    batch_ids: Iterable[str] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rows of the chosen deliveries of a feed (all when ``batch_ids`` is None).

    The result has the feed's source columns plus ``_delivery`` (the batch
    label from the folder name) and ``_source_file`` (the file's path). All
    deliveries are read by one scan, split across tasks by file.
    """
    base = feed_dir(landing, feed)
    if batch_ids is None:
        paths: list[str] = [base]
    else:
        paths = [delivery_dir(landing, feed, b) for b in batch_ids]
        if not paths:
            return spark.createDataFrame([], _with_delivery(schema))
    merged = dict(options or {})
    merged["basePath"] = base
    merged["recursiveFileLookup"] = "false"
    # Declaring the folder column keeps labels such as "007" as text.
    read_schema = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.StringType())])
    raw = read_typed_csv(spark, paths, read_schema, merged)
    return raw.select(
        *[F.col(f"`{f.name}`") for f in schema.fields],
        F.col("batch_id").alias("_delivery"),
        F.col("_metadata.file_path").alias("_source_file"),
    )


def _with_delivery(schema: T.StructType) -> T.StructType:
    return T.StructType(
        list(schema.fields)
        + [T.StructField("_delivery", T.StringType()), T.StructField("_source_file", T.StringType())]
    )
