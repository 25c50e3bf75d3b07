"""Data-quality checks and audits across the layers.

Each check is a small aggregate over whole tables. The orphan, duplicate and
completeness checks can also run on rows that were not cleaned yet, so they
can find real defects, not only confirm that silver removed them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregrid.entities import CHILD_ENTITIES, ENTITIES
from caregrid.operators.aggregates import column_completeness, count_by, count_rows, duplicate_keys
from caregrid.operators.joins import find_orphans
from caregrid.operators.sets import union_labeled


def bronze_record_counts(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, record_count`` for the nine bronze tables, labelled by feed name."""
    return union_labeled([(e.name, count_rows(bronze[e.name], "record_count")) for e in ENTITIES])


def ingest_batch_audit(brz_patients: DataFrame) -> DataFrame:
    """Bronze patient rows per load batch, ingest date and source file."""
    return count_by(brz_patients, ["_batch_id", "_ingest_date", "_source_file"], "records")


def patient_id_completeness(slv_patients: DataFrame) -> DataFrame:
    """``total_patients`` and ``patients_with_id`` of silver patients."""
    return column_completeness(slv_patients, "patient_id", "total_patients", "patients_with_id", None)


def duplicate_patients(slv_patients: DataFrame) -> DataFrame:
    """Patient ids occurring more than once (empty after a correct deduplication)."""
    return duplicate_keys(slv_patients, ["patient_id"], "record_count")


def duplicate_encounters(slv_encounters: DataFrame) -> DataFrame:
    """Encounter ids occurring more than once (empty after a correct deduplication)."""
    return duplicate_keys(slv_encounters, ["encounter_id"], "record_count")


def orphan_count(child: DataFrame, patients: DataFrame, alias: str, key: str = "patient_id") -> DataFrame:
    """One count: child rows whose patient is NULL or not a patient (repeats count each time)."""
    return count_rows(find_orphans(child, patients, key, "patient_id"), alias)


def orphan_conditions(slv_conditions: DataFrame, slv_patients: DataFrame) -> DataFrame:
    return orphan_count(slv_conditions, slv_patients, "orphan_conditions")


def orphan_medications(slv_medications: DataFrame, slv_patients: DataFrame) -> DataFrame:
    return orphan_count(slv_medications, slv_patients, "orphan_medications")


def orphan_observations(slv_observations: DataFrame, slv_patients: DataFrame) -> DataFrame:
    return orphan_count(slv_observations, slv_patients, "orphan_observations")


def orphan_encounters(slv_encounters: DataFrame, slv_patients: DataFrame) -> DataFrame:
    return orphan_count(slv_encounters, slv_patients, "orphan_encounters")


def silver_integrity(silver: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, records``: repeated patient and encounter ids, and each child table's rows without a known patient."""
    patients = silver["patients"]
    repeated = [
        ("duplicate_patients", count_rows(duplicate_patients(patients), "records")),
        ("duplicate_encounters", count_rows(duplicate_encounters(silver["encounters"]), "records")),
    ]
    orphans = [(f"orphan_{e.name}", orphan_count(silver[e.name], patients, "records")) for e in ENTITIES if e.name != "patients"]
    return union_labeled(repeated + orphans)


def silver_quality_summary(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Per silver table: total rows and rows whose checked id or code column is filled."""
    frames = [(e.name, column_completeness(silver[e.name], e.checked)) for e in ENTITIES]
    return union_labeled(frames)


def gold_record_counts(gold: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, records`` for the eight gold tables."""
    order = ("dim_patient", "dim_date", "fact_encounter", "fact_condition", "fact_medication",
             "fact_observation", "fact_procedure", "fact_immunization")
    return union_labeled([(t, count_rows(gold[t], "records")) for t in order])


def bronze_orphan_report(bronze: Mapping[str, DataFrame], slv_patients: DataFrame) -> DataFrame:
    """Per child feed in bronze: rows, and rows whose patient is NULL or not a silver patient.

    One pass per feed: a left join to the (unique) patient ids flags unknown
    references, so totals and orphans come from the same aggregate.
    """
    known = slv_patients.select(F.col("patient_id").alias("__pid"), F.lit(True).alias("__known"))
    frames = []
    for e in CHILD_ENTITIES:
        df = bronze[e.name]
        flagged = df.select("patient").join(known, F.col("patient") == F.col("__pid"), "left")
        frames.append(
            (
                e.name,
                flagged.agg(
                    F.count(F.lit(1)).alias("total_records"),
                    F.count_if(F.col("__known").isNull()).alias("orphan_records"),
                ),
            )
        )
    return union_labeled(frames)


def bronze_duplicate_report(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Per bronze table: rows, distinct record hashes and their difference."""
    frames = []
    for e in ENTITIES:
        agg = bronze[e.name].agg(
            F.count(F.lit(1)).alias("total_records"),
            F.count_distinct("_record_hash").alias("distinct_records"),
        )
        frames.append((e.name, agg.withColumn("repeated_records", F.col("total_records") - F.col("distinct_records"))))
    return union_labeled(frames)


def completeness_profile(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, non-NULL values and NULLs of every column of every silver table (one pass per table)."""
    frames = []
    for e in ENTITIES:
        df = silver[e.name]
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("__total"), *[F.count(F.col(f"`{c}`")).alias(f"__c{i}") for i, c in enumerate(cols)])
        stacked = agg.select(
            F.lit(e.name).alias("table_name"),
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.col("__total").alias("total_records"),
                            F.col(f"__c{i}").alias("non_null_records"),
                        )
                        for i, c in enumerate(cols)
                    ]
                )
            ).alias("r"),
        )
        frames.append(
            stacked.select(
                "table_name",
                "r.column_name",
                "r.total_records",
                "r.non_null_records",
                (F.col("r.total_records") - F.col("r.non_null_records")).alias("null_records"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


#: Feeds with an own id whose deliveries :func:`record_change_detection` compares.
CHANGE_TRACKED = ("patients", "encounters", "careplans")


def record_change_detection(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Classify each delivery of each id as ``new``, ``changed`` or ``unchanged`` by record hash.

    For an id and delivery, H is the set of its distinct record hashes and P
    that of the id's previous delivery. H equals P when both have the same size
    and every hash of H is in P. The sets are never collected: the window that
    finds the previous delivery runs over one row per (id, delivery), and the
    membership test is an equi-join on (id, delivery, hash), so even an id with
    very many distinct versions is spread over many tasks.
    """
    frames = []
    for name in CHANGE_TRACKED:
        df = bronze[name]
        versions = (
            df.where(F.col("id").isNotNull())
            .select(F.col("id").alias("record_id"), "_batch_id", "_record_hash")
            .distinct()
        )
        deliveries = versions.groupBy("record_id", "_batch_id").agg(F.count(F.lit(1)).alias("__n"))
        order = Window.partitionBy("record_id").orderBy("_batch_id")
        with_prev = deliveries.select(
            "record_id",
            "_batch_id",
            "__n",
            F.lag("_batch_id").over(order).alias("__prev"),
            F.lag("__n").over(order).alias("__n_prev"),
        )
        earlier = versions.select(
            "record_id", F.col("_batch_id").alias("__prev"), "_record_hash", F.lit(True).alias("__seen")
        )
        common = (
            versions.join(with_prev.select("record_id", "_batch_id", "__prev"), ["record_id", "_batch_id"])
            .join(earlier, ["record_id", "__prev", "_record_hash"], "left_semi")
            .groupBy("record_id", "_batch_id")
            .agg(F.count(F.lit(1)).alias("__common"))
        )
        joined = with_prev.join(common, ["record_id", "_batch_id"], "left")
        change = (
            F.when(F.col("__prev").isNull(), F.lit("new"))
            .when(
                (F.col("__n") == F.col("__n_prev")) & (F.coalesce(F.col("__common"), F.lit(0)) == F.col("__n")),
                F.lit("unchanged"),
            )
            .otherwise(F.lit("changed"))
        )
        frames.append(
            joined.select(F.lit(name).alias("table_name"), "record_id", "_batch_id", change.alias("change_type"))
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def patient_lineage_trace(slv_patients: DataFrame, brz_patients: DataFrame) -> DataFrame:
    """Every bronze row carrying each silver patient's id, flagged when it is from the survivor's delivery."""
    silver = slv_patients.select("patient_id", F.col("_batch_id").alias("__survivor_batch"))
    bronze = brz_patients.select(
        F.col("id").alias("patient_id"), "_batch_id", "_source_file", "_ingest_timestamp", "_record_hash"
    )
    joined = silver.join(bronze, "patient_id", "inner")
    return joined.select(
        "patient_id", "_batch_id", "_source_file", "_ingest_timestamp", "_record_hash",
        (F.col("_batch_id") == F.col("__survivor_batch")).alias("is_survivor"),
    )


def patient_encounters(slv_patients: DataFrame, slv_encounters: DataFrame) -> DataFrame:
    """Every silver encounter with its patient's first and last name (one-to-many listing)."""
    people = slv_patients.select("patient_id", "first_name", "last_name")
    visits = slv_encounters.select(
        "patient_id", "encounter_id", "encounter_class", "start_datetime", "encounter_description"
    )
    joined = people.join(visits, "patient_id", "inner")
    return joined.select(
        "patient_id", "first_name", "last_name", "encounter_id", "encounter_class",
        "start_datetime", "encounter_description",
    )


def silver_counts(silver: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, records`` per silver table."""
    return union_labeled([(e.name, count_rows(silver[e.name], "records")) for e in ENTITIES])

