"""One job per layer, each reading the tables the layer before it wrote.

``warehouse_full_run`` chains them: the nine feeds' deliveries into bronze, then
silver with its quality summary, then the gold dimensions and facts, then the
analytics marts. Every layer job writes whole tables (a barrier that also cuts
the query lineage) and returns its row counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caregrid.entities import CHILD_ENTITIES, ENCOUNTERS, ENTITIES, FACT_ENTITIES, PATIENTS, Entity
from caregrid.plans import gold as G
from caregrid.plans import marts as M
from caregrid.plans import quality as Q
from caregrid.plans import silver as S
from caregrid.plans.concurrent import run_all
from caregrid.plans.bronze import BRONZE, bronze_load, read_bronze
from caregrid.sources.tables import LAYERS, Warehouse

SILVER, GOLD, ANALYTICS = "silver", "gold", "analytics"
GOLD_TABLES = (
    "dim_patient", "dim_date", "fact_encounter", "fact_condition", "fact_medication",
    "fact_observation", "fact_procedure", "fact_immunization",
)
MART_TABLES = ("healthcare_kpis", "monthly_encounters", "top_conditions", "top_medications")

#: Feeds with few rows for each patient.
SPARSE_FEEDS = ("allergies", "careplans", "conditions", "immunizations", "procedures")

COUNT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("records", T.LongType())]
)


def _count_report(spark: SparkSession, counts: Sequence[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(list(counts), COUNT_SCHEMA)


def _counts(tables: Mapping[str, DataFrame]) -> list[tuple[str, int]]:
    """Row counts of stored tables (Parquet footers answer them), counted concurrently."""
    names = list(tables)
    return list(zip(names, run_all([tables[n].count for n in names])))


# -- readers of stored layers ------------------------------------------------------


class Tables(Mapping[str, DataFrame]):
    """The tables of one layer by name, each opened on first access."""

    def __init__(self, names: Sequence[str], open_table: Callable[[str], DataFrame]):
        self._names = tuple(names)
        self._open = open_table
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = self._open(name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def bronze_tables(wh: Warehouse) -> Tables:
    return Tables([e.name for e in ENTITIES], lambda n: read_bronze(wh, n))


def silver_tables(wh: Warehouse) -> Tables:
    return Tables([e.name for e in ENTITIES], lambda n: wh.read(SILVER, f"slv_{n}"))


def gold_tables(wh: Warehouse) -> Tables:
    return Tables(GOLD_TABLES, lambda t: wh.read(GOLD, t))


def mart_tables(wh: Warehouse) -> Tables:
    return Tables(MART_TABLES, lambda t: wh.read(ANALYTICS, t))


def _to_join(patients: DataFrame, feed: Entity) -> DataFrame:
    """Patients for a join with a feed's rows.

    Shuffling a sparse feed costs less than sending every patient through Spark's driver to all executors.
    """
    return patients.hint("merge") if feed.name in SPARSE_FEEDS else patients


# -- layer jobs ----------------------------------------------------------------------


def silver_refresh(
    spark: SparkSession, wh: Warehouse, now: dt.datetime | None = None, rebuild_patients: bool = True
) -> DataFrame:
    """Rebuild the nine silver tables from bronze, patients first, then the quality summary and the integrity checks.

    With ``rebuild_patients=False`` the stored silver patients (for instance
    after a merge) are kept and only the other tables are rebuilt against them.
    Returns ``table_name, records`` per silver table.
    """
    wh.create_namespaces([SILVER])
    if rebuild_patients:
        wh.overwrite(S.slv_patients(read_bronze(wh, PATIENTS), now), SILVER, PATIENTS.silver_table)
    patients = wh.read(SILVER, PATIENTS.silver_table)

    def refresh(feed: Entity) -> None:
        bronze = read_bronze(wh, feed)
        unknown = _scratch(wh, SILVER, f"_unknown_{feed.name}")(S.unknown_patients(bronze, patients))
        wh.overwrite(S.slv_child(bronze, patients, feed, unknown), SILVER, feed.silver_table)

    run_all([(lambda e=e: refresh(e)) for e in CHILD_ENTITIES])
    check_silver(wh)
    return _count_report(spark, _counts(silver_tables(wh)))


def check_silver(wh: Warehouse) -> None:
    """Store the quality summary of the silver tables, and their repeated ids and unknown patients."""
    silver = silver_tables(wh)
    wh.overwrite(Q.silver_quality_summary(silver), SILVER, "silver_quality_summary")
    wh.overwrite(Q.silver_integrity(silver), SILVER, "silver_integrity")


def build_patient_dimension(wh: Warehouse, label: str | None = None) -> None:
    """Write the patient dimension from silver patients."""
    patients = wh.read(SILVER, PATIENTS.silver_table)
    wh.overwrite(G.dim_patient(patients, _scratch(wh, GOLD, "_dim_patient_ranked")), GOLD, "dim_patient", label)


def merge_patients_delivery(
    spark: SparkSession, wh: Warehouse, batch_id: str, now: dt.datetime | None = None
) -> DataFrame:
    """Merge one newer patients delivery (already in bronze) into silver, then rebuild what depends on it.

    The delivery's versions replace stored patients and new ids are added. With
    a new id, child rows that named a then-unknown patient may now be valid and
    patient keys renumber: the other silver tables, the dimensions and every fact
    are rebuilt. Without one, only the patient dimension and the checks of silver
    are. Returns the merged silver patients.
    """
    batch = read_bronze(wh, PATIENTS).where(F.col("_batch_id") == F.lit(batch_id))
    current = wh.read(SILVER, PATIENTS.silver_table)
    known = current.count()
    wh.overwrite(S.upsert_patients(current, batch, now), SILVER, PATIENTS.silver_table)
    if wh.read(SILVER, PATIENTS.silver_table).count() > known:
        silver_refresh(spark, wh, now, rebuild_patients=False)
        gold_refresh(spark, wh)
    else:
        check_silver(wh)
        build_patient_dimension(wh)
    return wh.read(SILVER, PATIENTS.silver_table)


def merge_encounters_delivery(spark: SparkSession, wh: Warehouse, batch_id: str) -> DataFrame:
    """Merge one encounters delivery (already in bronze) into silver encounters; returns them.

    Every encounter that the delivery names gets its newest version in bronze, so
    deliveries may be merged in any order and an older one changes nothing newer.
    """
    bronze = read_bronze(wh, ENCOUNTERS)
    named = bronze.where(F.col("_batch_id") == F.lit(batch_id)).select("id")
    patients = wh.read(SILVER, PATIENTS.silver_table)
    current = wh.read(SILVER, ENCOUNTERS.silver_table)
    merged = S.upsert_encounters(current, bronze.join(named, "id", "left_semi"), patients)
    wh.overwrite(merged, SILVER, ENCOUNTERS.silver_table)
    return wh.read(SILVER, ENCOUNTERS.silver_table)


def _scratch(wh: Warehouse, layer: str, name: str):
    """Persist a DataFrame as an unregistered work table and return it read back."""

    def materialize(df: DataFrame) -> DataFrame:
        scratch = Warehouse(wh.spark, wh.root, wh.prefix, register=False)
        scratch.overwrite(df, layer, name)
        return scratch.read(layer, name)

    return materialize


def gold_refresh(
    spark: SparkSession,
    wh: Warehouse,
    start: dt.date | str = G.CALENDAR_START,
    end: dt.date | str = G.CALENDAR_END,
) -> DataFrame:
    """Rebuild both dimensions, then the six facts against the new patient keys.

    Returns ``table_name, records`` per gold table.
    """
    wh.create_namespaces([GOLD])
    run_all(
        [
            lambda: build_patient_dimension(wh),
            lambda: wh.overwrite(G.dim_date(spark, start, end), GOLD, "dim_date"),
        ]
    )
    dim = wh.read(GOLD, "dim_patient")
    run_all(
        [
            (lambda e=e: wh.overwrite(G.fact(wh.read(SILVER, e.silver_table), _to_join(dim, e), e), GOLD, e.fact))
            for e in FACT_ENTITIES
        ]
    )
    return _count_report(spark, _counts(gold_tables(wh)))


def analytics_refresh(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Replace the four marts from gold; returns ``table_name, records`` per mart."""
    wh.create_namespaces([ANALYTICS])
    gold = gold_tables(wh)
    builds = {
        "healthcare_kpis": lambda: M.healthcare_kpis(gold),
        "monthly_encounters": lambda: M.monthly_encounters(gold["fact_encounter"], gold["dim_date"]),
        "top_conditions": lambda: M.top_conditions(gold["fact_condition"]),
        "top_medications": lambda: M.top_medications(gold["fact_medication"]),
    }
    run_all([(lambda t=t, b=b: wh.overwrite(b(), ANALYTICS, t)) for t, b in builds.items()])
    return _count_report(spark, _counts(mart_tables(wh)))


def warehouse_full_run(
    spark: SparkSession,
    wh: Warehouse,
    landing: str,
    now: dt.datetime | None = None,
    start: dt.date | str = G.CALENDAR_START,
    end: dt.date | str = G.CALENDAR_END,
) -> DataFrame:
    """Load every delivery once, then refresh silver, gold and analytics.

    Returns ``layer, table_name, records`` for the 31 tables written.
    """
    wh.create_namespaces(LAYERS)
    bronze_load(spark, wh, landing, ENTITIES, None, now)
    silver_refresh(spark, wh, now)
    gold_refresh(spark, wh, start, end)
    analytics_refresh(spark, wh)

    tables: list[tuple[str, str, DataFrame]] = []
    tables += [(BRONZE, e.bronze_table, read_bronze(wh, e)) for e in ENTITIES]
    tables += [(SILVER, e.silver_table, wh.read(SILVER, e.silver_table)) for e in ENTITIES]
    tables.append((SILVER, "silver_quality_summary", wh.read(SILVER, "silver_quality_summary")))
    tables += [(GOLD, t, wh.read(GOLD, t)) for t in GOLD_TABLES]
    tables += [(ANALYTICS, t, wh.read(ANALYTICS, t)) for t in MART_TABLES]
    sizes = run_all([df.count for _, _, df in tables])
    counts = [(layer, name, n) for (layer, name, _), n in zip(tables, sizes)]
    schema = T.StructType(
        [
            T.StructField("layer", T.StringType()),
            T.StructField("table_name", T.StringType()),
            T.StructField("records", T.LongType()),
        ]
    )
    return spark.createDataFrame(counts, schema)

