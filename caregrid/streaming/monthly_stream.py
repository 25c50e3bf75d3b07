"""Monthly encounter counts and claim costs kept current as encounter deliveries stream in.

Each micro-batch appends the newest version it holds of every encounter (greatest
``_batch_id``, then smallest ``_record_hash``, then the remaining columns) to a
version table. No other state is kept, which every micro-batch would write again. The month
totals take the newest version of each encounter from there, drop encounters
without a silver patient, and are computed like the monthly encounters mart. So a
resend moves an encounter between months or removes it, a late row updates an old
month, and an encounter counts as soon as its patient is known. A micro-batch
costs what its own rows cost, and one that Spark replays after a failure only
appends versions again that are there already.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from caregrid.entities import ENCOUNTERS
from caregrid.operators.joins import enforce_reference
from caregrid.operators.transforms import require_not_null
from caregrid.plans.bronze import stamp_bronze
from caregrid.plans.gold import CALENDAR_END, CALENDAR_START, dim_date
from caregrid.plans.marts import monthly_encounters
from caregrid.plans.silver import conform
from caregrid.sources.paths import exists
from caregrid.streaming.bronze_stream import read_feed_stream

#: The columns that tell apart versions of one delivery and hash, in order.
VERSION_COLUMNS = [f.silver for f in ENCOUNTERS.fields if f.silver not in (None, "encounter_id")]

VERSIONS = T.StructType(
    [
        T.StructField("encounter_id", T.StringType()),
        T.StructField(
            "version",
            T.StructType(
                [T.StructField("age", T.StringType()), T.StructField("_record_hash", T.StringType())]
                + [T.StructField(c, ENCOUNTERS.silver_types[c]) for c in VERSION_COLUMNS]
            ),
        ),
    ]
)


def _descending(text: str) -> Column:
    """Text that sorts in the opposite order of column ``text``."""
    return F.concat(F.translate(F.hex(F.encode(text, "UTF-8")), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))


def newest_versions(bronze: DataFrame) -> DataFrame:
    """``encounter_id`` and its newest ``version``, in bronze encounters."""
    rows = require_not_null(conform(bronze, ENCOUNTERS), ENCOUNTERS.required)
    version = F.struct(_descending("_batch_id").alias("age"), "_record_hash", *VERSION_COLUMNS)
    return rows.groupBy("encounter_id").agg(F.min(version).alias("version"))


def start_monthly_encounter_stream(
    spark: SparkSession,
    versions: str,
    arrivals: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream from the encounter files under ``arrivals`` to the table in folder ``versions``."""
    rows = stamp_bronze(read_feed_stream(spark, arrivals, ENCOUNTERS, max_files_per_trigger), ENCOUNTERS)
    writer = (
        rows.writeStream.foreachBatch(lambda batch, _: newest_versions(batch).write.mode("append").parquet(versions))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def monthly_totals(
    spark: SparkSession,
    versions: str,
    patients: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """The month totals of all encounters streamed so far, in the layout of the monthly encounters mart."""
    seen = spark.read.schema(VERSIONS).parquet(versions) if exists(spark, versions) else spark.createDataFrame([], VERSIONS)
    newest = seen.groupBy("encounter_id").agg(F.min("version").alias("version")).select("encounter_id", "version.*")
    known = enforce_reference(newest, patients, "patient_id")
    return monthly_encounters(known, dim_date(spark, start, end)).orderBy("year", "month")
