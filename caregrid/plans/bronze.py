"""Bronze layer: every delivered row, typed, with ingest lineage and a record hash.

Nothing is filtered, trimmed or deduplicated here; repeated and defective rows
stay so that later layers and the audits can see them. Each bronze table is
partitioned by ``_batch_id``: a load appends whole deliveries, one scan and one
write job per feed whatever the number of deliveries, and a reload of one
delivery replaces just its partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caregrid.entities import ENTITIES, LINEAGE_COLUMNS, PATIENTS, Entity, entity
from caregrid.functions.calendar import utc_date
from caregrid.functions.hashing import record_hash_expr
from caregrid.operators.aggregates import count_by
from caregrid.plans.concurrent import run_all
from caregrid.sources.feeds import list_deliveries, read_deliveries
from caregrid.sources.paths import exists
from caregrid.sources.tables import Warehouse

BRONZE = "bronze"
PARTITION = ("_batch_id",)

LOAD_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("_batch_id", T.StringType()),
        T.StructField("records", T.LongType()),
    ]
)


def stamp_bronze(raw: DataFrame, feed: Entity, now: dt.datetime | None = None) -> DataFrame:
    """Bronze rows from delivered rows carrying ``_delivery`` and ``_source_file``.

    Adds the ingest time (``now``, or the query's clock), its UTC date, the
    delivery label as ``_batch_id`` and the record hash; columns in bronze order.
    """
    ts = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    stamped = raw.withColumns(
        {
            "_ingest_timestamp": ts,
            "_ingest_date": utc_date(ts),
            "_batch_id": F.col("_delivery"),
            "_record_hash": record_hash_expr(feed.schema),
        }
    )
    return stamped.select(*[F.col(f"`{c}`") for c in feed.raw_columns], *LINEAGE_COLUMNS)


def bronze_rows(
    spark: SparkSession,
    landing: str,
    feed: Entity,
    batch_ids: Iterable[str] | None = None,
    now: dt.datetime | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Typed rows of the chosen deliveries of one feed, in bronze's column order."""
    raw = read_deliveries(spark, landing, feed.name, feed.schema, batch_ids, options)
    return stamp_bronze(raw, feed, now)


def streamed_table(feed: Entity) -> str:
    """Name of the part of a bronze table that streams write.

    Spark reads a folder that a stream has written by the stream's own log
    alone, so batch loads need another folder.
    """
    return f"{feed.bronze_table}_stream"


def read_bronze(wh: Warehouse, feed: Entity | str, batch_ids: Sequence[str] | None = None) -> DataFrame:
    """The bronze table of a feed, or the rows of some deliveries, batch loads and streamed files together.

    A file that both a stream and a batch load have taken counts once. Nothing loaded yet gives no rows.
    """
    spec = entity(feed) if isinstance(feed, str) else feed
    loaded = wh.read_partitioned(BRONZE, spec.bronze_table, spec.bronze_schema)
    streamed = _streamed(wh, spec)
    if batch_ids is not None:
        chosen = F.col("_batch_id").isin(list(batch_ids))
        loaded, streamed = loaded.where(chosen), streamed and streamed.where(chosen)
    if streamed is None:
        return loaded
    loaded, streamed = _each_file_once(loaded, streamed)
    return loaded.union(streamed)


def _streamed(wh: Warehouse, feed: Entity) -> DataFrame | None:
    """What streams have written of a bronze table, None without any."""
    if not exists(wh.spark, wh.table_path(BRONZE, streamed_table(feed))):
        return None
    return wh.read_partitioned(BRONZE, streamed_table(feed), feed.bronze_schema)


def _each_file_once(loaded: DataFrame, streamed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables without the files that the other one has more fully; of equal ones the streamed file counts.

    Delivery and name tell a file, whatever folder it was read from.
    """
    file = [F.col("_batch_id").alias("__batch"), F.substring_index("_source_file", "/", -1).alias("__name")]
    sides = loaded.select(*file, F.lit(1).alias("l"), F.lit(0).alias("s")).union(streamed.select(*file, F.lit(0), F.lit(1)))
    files = sides.groupBy("__batch", "__name").agg(F.sum("l").alias("l"), F.sum("s").alias("s")).where("l > 0 AND s > 0")

    def without(rows: DataFrame, condition: str) -> DataFrame:
        same = (F.col("_batch_id") == F.col("__batch")) & (F.substring_index("_source_file", "/", -1) == F.col("__name"))
        return rows.join(files.where(condition), same, "left_anti")

    return without(loaded, "s >= l"), without(streamed, "s < l")


def load_feed(
    spark: SparkSession,
    wh: Warehouse,
    landing: str,
    feed: Entity,
    batch_ids: Sequence[str] | None = None,
    now: dt.datetime | None = None,
) -> dict[str, int]:
    """Append the chosen deliveries (all present when None) of one feed; return rows appended per delivery.

    The counts are the growth of the deliveries' partitions, which Parquet
    footers answer, so their cost does not depend on the number of deliveries.
    One load at a time may write a feed.
    """
    batches = list(batch_ids) if batch_ids is not None else list_deliveries(spark, landing, feed.name)
    if not batches:
        return {}

    def stored() -> dict[str, int]:
        loaded = wh.read_partitioned(BRONZE, feed.bronze_table, feed.bronze_schema)
        counts = loaded.where(F.col("_batch_id").isin(batches)).groupBy("_batch_id").count()
        return {r["_batch_id"]: r["count"] for r in counts.collect()}

    before = stored()
    wh.append(bronze_rows(spark, landing, feed, batches, now), BRONZE, feed.bronze_table, PARTITION)
    after = stored()
    return {b: after.get(b, 0) - before.get(b, 0) for b in batches}


def load_report(spark: SparkSession, counts: dict[str, dict[str, int]]) -> DataFrame:
    rows = [(feed, b, n) for feed, per in counts.items() for b, n in sorted(per.items())]
    return spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)


def audit_patient_loads(wh: Warehouse) -> None:
    """Store how many patient rows every delivery, day and file brought."""
    audit = count_by(read_bronze(wh, PATIENTS), ["_batch_id", "_ingest_date", "_source_file"], "records")
    wh.overwrite(audit, BRONZE, "patient_load_audit")


def bronze_load(
    spark: SparkSession,
    wh: Warehouse,
    landing: str,
    feeds: Sequence[Entity] = ENTITIES,
    batch_ids: Sequence[str] | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Load deliveries of the nine feeds into bronze: ``table_name, _batch_id, records`` appended.

    Loading a delivery again appends it again; use :func:`resume_bronze_load`
    to complete an interrupted load without doubling rows. An audit of all
    patient loads (rows per delivery, day and file) is stored as ``patient_load_audit``.
    """
    wh.create_namespaces([BRONZE])
    loaded = run_all([(lambda f=f: load_feed(spark, wh, landing, f, batch_ids, now)) for f in feeds])
    if PATIENTS in feeds:
        audit_patient_loads(wh)
    return load_report(spark, {f.name: n for f, n in zip(feeds, loaded)})


def _fingerprint(df: DataFrame, feed: Entity) -> tuple[int, int]:
    """Row count and order-independent checksum of ``df`` over all source columns, NULL apart from every value."""
    columns = [F.col(f"`{c}`") for c in feed.raw_columns]
    # Hashes skip NULLs, so which columns are NULL is hashed too.
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.xxhash64(*columns, *[c.isNull() for c in columns]).cast(T.DecimalType(38, 0))), F.lit(0)).alias("s"),
    ).first()
    return int(row["n"]), int(row["s"])


def resume_bronze_load(
    spark: SparkSession,
    wh: Warehouse,
    landing: str,
    batch_id: str,
    feeds: Sequence[Entity] = ENTITIES,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Finish a load of delivery ``batch_id`` that stopped part-way.

    Files that a stream has already taken are left out. For each feed the bronze partition of the delivery is compared with the
    delivered files by row count and a checksum of all rows. A feed that
    already matches is left alone; any other has exactly that partition
    replaced by the whole delivery, so no row ends up missing or doubled and
    other deliveries are untouched. Running it again changes nothing.
    Returns ``table_name, _batch_id, records`` = bronze rows of the delivery afterwards.
    """
    wh.create_namespaces([BRONZE])

    this = F.col("_batch_id") == F.lit(batch_id)

    def resume(feed: Entity) -> int:
        if batch_id in list_deliveries(spark, landing, feed.name):
            loaded = wh.read_partitioned(BRONZE, feed.bronze_table, feed.bronze_schema).where(this)
            delivered = bronze_rows(spark, landing, feed, [batch_id], now)
            streamed = _streamed(wh, feed)
            if streamed is not None:
                loaded, delivered = (_each_file_once(rows, streamed.where(this))[0] for rows in (loaded, delivered))
            before = _fingerprint(loaded, feed)
            if before[0] == 0 or before != _fingerprint(delivered, feed):
                wh.replace_partitions(delivered, BRONZE, feed.bronze_table, PARTITION)
        return read_bronze(wh, feed, [batch_id]).count()

    records = run_all([(lambda f=f: resume(f)) for f in feeds])
    return load_report(spark, {f.name: {batch_id: n} for f, n in zip(feeds, records)})


def bronze_table_loader(feed_name: str):
    """A loader for one feed: ``(spark, wh, landing, batch_ids=None, now=None) -> bronze table``."""
    spec = entity(feed_name)

    def load(spark: SparkSession, wh: Warehouse, landing: str, batch_ids=None, now=None) -> DataFrame:
        wh.create_namespaces([BRONZE])
        load_feed(spark, wh, landing, spec, batch_ids, now)
        return read_bronze(wh, spec)

    load.__name__ = spec.bronze_table
    load.__doc__ = (
        f"Load deliveries of the {spec.name} feed into bronze and return the table: "
        f"{len(spec.fields)} typed source columns, ingest lineage and record hash."
    )
    return load


brz_patients = bronze_table_loader("patients")
brz_encounters = bronze_table_loader("encounters")
brz_conditions = bronze_table_loader("conditions")
brz_medications = bronze_table_loader("medications")
brz_observations = bronze_table_loader("observations")
brz_procedures = bronze_table_loader("procedures")
brz_allergies = bronze_table_loader("allergies")
brz_immunizations = bronze_table_loader("immunizations")
brz_careplans = bronze_table_loader("careplans")
