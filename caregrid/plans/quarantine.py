"""Where every delivered row went: into silver, or set aside for a stated reason."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.entities import ENTITIES, PATIENTS, Entity
from caregrid.operators.sets import union_labeled
from caregrid.plans.bronze import read_bronze
from caregrid.plans.concurrent import run_all
from caregrid.plans.pipeline import _scratch
from caregrid.plans.silver import surviving_rows, unknown_patients, usable
from caregrid.sources.tables import Warehouse

SILVER = "silver"


def _defect(spec: Entity) -> Column:
    """The first required column that a row lacks, as ``missing id``, ``missing patient`` or ``missing code``; else NULL."""
    raw = {silver: name for name, silver in spec.renames.items()}
    missing = [F.when(~usable(raw[c], spec), F.lit(f"missing {raw[c]}")) for c in spec.required]
    return F.coalesce(*missing, F.lit(None))


def set_aside(bronze: DataFrame, slv_patients: DataFrame, spec: Entity, keep: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """The bronze rows that silver does not hold, all columns, with their ``outcome``.

    In this order: a required column is missing; a newer version of the id
    exists, or an equal copy was taken (``superseded``); the patient is not in
    ``slv_patients`` (``unknown patient``). ``keep`` stores a table by name and
    returns it read back: ids that were sent again and unknown patients are mostly
    few, so whole rows needn't be shuffled to find theirs.
    """
    judged = bronze.withColumn("outcome", _defect(spec))
    out, rows = judged.where("outcome IS NOT NULL"), judged.where("outcome IS NULL").drop("outcome")
    if spec is not PATIENTS:
        unknown = keep(f"_unknown_{spec.name}", unknown_patients(rows, slv_patients)).withColumnRenamed("patient_id", "patient")
    if spec.key:
        key = next(f.raw for f in spec.fields if f.silver == spec.key)
        repeated = keep(f"_repeated_{spec.name}", rows.groupBy(key).count().where("count > 1").select(key))
        versions = rows.join(repeated, key, "left_semi").select(bronze.columns)
        survivors = surviving_rows(versions, spec).select(bronze.columns)
        # Grouped by whole rows, so many versions or copies of one id spread over many tasks.
        out = out.unionByName(versions.exceptAll(survivors).withColumn("outcome", F.lit("superseded")))
    if spec is not PATIENTS:
        lost = rows.join(unknown, "patient", "left_semi")
        if spec.key:
            lost = lost.join(repeated, key, "left_anti").unionByName(survivors.join(unknown, "patient", "left_semi"))
        out = out.unionByName(lost.select(bronze.columns).withColumn("outcome", F.lit("unknown patient")))
    return out


def silver_quarantine(wh: Warehouse) -> DataFrame:
    """Rows per feed (``table_name``), delivery and ``outcome``, from stored bronze and silver patients.

    Rows not accepted are stored in silver's ``quarantine_<feed>`` tables, which
    this replaces. What a delivery has beyond them was accepted.
    """
    patients = wh.read(SILVER, PATIENTS.silver_table)

    def account(spec: Entity) -> DataFrame:
        bronze = read_bronze(wh, spec)
        keep = lambda name, rows: _scratch(wh, SILVER, f"_quarantine{name}")(rows)
        wh.overwrite(set_aside(bronze, patients, spec, keep), SILVER, f"quarantine_{spec.name}")
        aside = wh.read(SILVER, f"quarantine_{spec.name}").groupBy("_batch_id", "outcome").agg(F.count(F.lit(1)).alias("records"))
        total = bronze.groupBy("_batch_id").agg(F.count(F.lit(1)).alias("records"))
        rest = total.select("_batch_id", F.lit("accepted").alias("outcome"), "records")
        rest = rest.unionByName(aside.select("_batch_id", F.lit("accepted").alias("outcome"), (-F.col("records")).alias("records")))
        accepted = rest.groupBy("_batch_id", "outcome").agg(F.sum("records").alias("records")).where("records > 0")
        return aside.unionByName(accepted)

    return union_labeled(list(zip([e.name for e in ENTITIES], run_all([(lambda e=e: account(e)) for e in ENTITIES]))))
