"""Continuous bronze ingest of feed files as they arrive.

One Structured Streaming query per feed watches the feed's folder of the
arrivals area (laid out as the landing area: ``<feed>/batch_id=<label>/*.csv``)
and appends every new file's rows to the streamed part of the feed's bronze
table, with the same lineage and record hash as a batch load. The file source records which files
it has taken, and the Parquet file sink commits each micro-batch in its own log
together with the source offsets, so after any stop or restart every file is
loaded exactly once; a file that appears again under the same name is not
reloaded. Readers of the table see only committed micro-batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from caregrid.entities import ENTITIES, Entity
from caregrid.plans.bronze import BRONZE, PARTITION, stamp_bronze, streamed_table
from caregrid.sources.feeds import CSV_OPTIONS, text_cells
from caregrid.sources.paths import join_path
from caregrid.sources.tables import CODEC, Warehouse


def read_feed_stream(
    spark: SparkSession, arrivals: str, feed: Entity, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming rows of newly arrived files of one feed, with ``_delivery`` and ``_source_file``."""
    schema = T.StructType(list(feed.schema.fields) + [T.StructField("batch_id", T.StringType())])
    # Without this, files a week older than the newest one would be skipped.
    reader = spark.readStream.options(**CSV_OPTIONS).schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.csv(join_path(arrivals, feed.name))
    return raw.select(
        *text_cells(feed.schema),
        F.col("batch_id").alias("_delivery"),
        F.col("_metadata.file_path").alias("_source_file"),
    )


def start_bronze_stream(
    spark: SparkSession,
    wh: Warehouse,
    arrivals: str,
    checkpoint_root: str,
    feed: Entity,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    now: dt.datetime | None = None,
) -> StreamingQuery:
    """Start the ingest query of one feed; its progress lives under ``checkpoint_root/<feed>``.

    ``available_now`` takes every file present and stops; otherwise the query
    keeps running and polls every ``processing_time``.
    """
    rows = stamp_bronze(read_feed_stream(spark, arrivals, feed, max_files_per_trigger), feed, now)
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", join_path(checkpoint_root, feed.name))
        .option("compression", CODEC)
        .partitionBy(*PARTITION)
        .queryName(f"bronze_stream_{wh.prefix}_{feed.name}")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(wh.table_path(BRONZE, streamed_table(feed)))


def ingest_available(
    spark: SparkSession,
    wh: Warehouse,
    arrivals: str,
    checkpoint_root: str,
    feeds: Sequence[Entity] = ENTITIES,
    now: dt.datetime | None = None,
) -> None:
    """Take every file that has arrived for the feeds, then stop (one restartable run)."""
    queries = [start_bronze_stream(spark, wh, arrivals, checkpoint_root, f, now=now) for f in feeds]
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"bronze stream {q.name} failed: {q.exception()}")


def stream_load_report(spark: SparkSession, wh: Warehouse, feeds: Sequence[Entity] = ENTITIES) -> DataFrame:
    """``table_name, _batch_id, records`` over the committed rows of the streamed bronze tables."""
    from caregrid.plans.bronze import read_bronze

    parts = [
        read_bronze(wh, f).groupBy("_batch_id").agg(F.count(F.lit(1)).alias("records"))
        .select(F.lit(f.name).alias("table_name"), "_batch_id", "records")
        for f in feeds
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
