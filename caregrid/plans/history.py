"""The patient dimension with history: one row per version of each patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregrid.entities import DIM_PATIENT_COLUMNS, PATIENTS
from caregrid.operators.aggregates import dedupe_by_key
from caregrid.operators.transforms import require_not_blank, require_not_null, standardize_text
from caregrid.plans.silver import conform, text_rules

#: Attributes whose change starts a new version.
ATTRIBUTES = DIM_PATIENT_COLUMNS[2:]


def dim_patient_history(brz_patients: DataFrame) -> DataFrame:
    """Versions of every usable patient id, with the deliveries between which each was valid.

    Each delivery counts with the row that silver would keep of it. A delivery
    whose attributes equal those of the patient's delivery before continues the
    version. The windows see one row per patient and delivery, however often a
    delivery repeats a patient.
    """
    usable = require_not_blank(require_not_null(conform(brz_patients, PATIENTS), ["patient_id"]), ["patient_id"])
    delivered = dedupe_by_key(usable, ["patient_id", "_batch_id"], [F.col("_record_hash").asc()], ("_record_hash",))
    cleaned = standardize_text(delivered, text_rules(PATIENTS))
    in_order = Window.partitionBy("patient_id").orderBy("_batch_id")
    attributes = F.struct(*ATTRIBUTES)
    starts = cleaned.withColumn("__before", F.lag(attributes).over(in_order)).where(~attributes.eqNullSafe(F.col("__before")))
    next_start = F.lead("_batch_id").over(in_order)
    return starts.select(
        "patient_id",
        F.row_number().over(in_order).alias("version"),
        F.col("_batch_id").alias("valid_from_batch"),
        next_start.alias("valid_to_batch"),
        next_start.isNull().alias("is_current"),
        *ATTRIBUTES,
    )
