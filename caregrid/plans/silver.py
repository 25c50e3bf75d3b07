"""Silver layer: cleaned feeds under business names.

Each feed is renamed and projected, rows missing a required column are dropped,
feeds with an own id keep the newest delivered version of each id, text rules
are applied, and every child row must name a known silver patient. The rules
differ per feed on purpose (see :mod:`caregrid.entities`): for instance
procedure descriptions are not trimmed and observation codes may be NULL.

The newest version of an id is the row of its greatest ``_batch_id``; among
distinct rows of that delivery the one with the smallest ``_record_hash``. The
patient check runs after that pick, so a newest version naming an unknown
patient removes the id even when an older version was valid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.entities import PATIENT_LINEAGE, PATIENTS, Entity, entity
from caregrid.operators.aggregates import newest_version
from caregrid.operators.joins import enforce_reference, missing_references
from caregrid.operators.transforms import (
    rename_columns,
    require_not_blank,
    require_not_null,
    select_columns,
    stamp_processed,
    standardize_text,
)

#: Lineage kept through cleaning until the newest version has been picked.
_VERSION_COLUMNS = ("_batch_id", "_record_hash", "_source_file", "_ingest_timestamp")

SLV_PATIENTS_COLUMNS = tuple(PATIENTS.silver_columns) + ("silver_processed_timestamp",) + PATIENT_LINEAGE


def text_rules(spec: Entity) -> dict[str, str]:
    rules = {c: "trim" for c in spec.trim}
    rules.update({c: "upper" for c in spec.upper})
    rules.update({c: "lower" for c in spec.lower})
    return rules


def conform(bronze: DataFrame, spec: Entity) -> DataFrame:
    """Kept source columns under business names, plus the lineage that tells versions apart.

    Patients also keep the file and time that their silver rows name. In other
    feeds these could only decide between equal rows, so they needn't be moved.
    """
    kept = [f.raw for f in spec.fields if f.silver is not None]
    lineage = _VERSION_COLUMNS if spec is PATIENTS else _VERSION_COLUMNS[:2]
    projected = select_columns(bronze, [*kept, *lineage])
    return rename_columns(projected, spec.renames)


def usable(column: str, spec: Entity) -> Column:
    """Whether a required source column is filled; a patient's own id must also hold more than spaces."""
    filled = F.col(column).isNotNull()
    return filled & (F.trim(column) != "") if spec is PATIENTS else filled


def surviving_rows(bronze: DataFrame, spec: Entity) -> DataFrame:
    """The bronze row, with all its source columns, behind each row of a silver table that has an own id.

    Child rows are picked before their patient is checked.
    """
    kept = [f.raw for f in spec.fields if f.silver is not None]
    raw = {f.silver: f.raw for f in spec.fields}
    # Silver breaks ties by its own columns first.
    ordered = bronze.select(*kept, *_VERSION_COLUMNS, *[c for c in bronze.columns if c not in {*kept, *_VERSION_COLUMNS}])
    for column in spec.required:
        ordered = ordered.where(usable(raw[column], spec))
    return newest_version(ordered, raw[spec.key])


def slv_patients(bronze: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """One row per usable patient id, newest version, with gender, state and race cleaned.

    Ids that are NULL or blank are dropped; kept ids are not trimmed, so ``' x'``
    and ``'x'`` are two patients. The survivor's ``_batch_id``, ``_source_file``
    and ``_ingest_timestamp`` are carried.
    """
    df = conform(bronze, PATIENTS)
    df = require_not_null(df, ["patient_id"])
    df = require_not_blank(df, ["patient_id"])
    df = newest_version(df, "patient_id")
    df = standardize_text(df, text_rules(PATIENTS))
    df = stamp_processed(df, now)
    return select_columns(df, SLV_PATIENTS_COLUMNS)


def clean_child(bronze: DataFrame, spec: Entity) -> DataFrame:
    """Rules of a child feed before the patient check: required columns, newest version, text."""
    df = conform(bronze, spec)
    df = require_not_null(df, spec.required)
    if spec.key:
        df = newest_version(df, spec.key)
    return standardize_text(df, text_rules(spec))


def unknown_patients(bronze: DataFrame, patients: DataFrame) -> DataFrame:
    """``patient_id`` of every patient that bronze rows of a child feed name and silver does not have."""
    return missing_references(bronze.select(F.col("patient").alias("patient_id")), patients)


def slv_child(
    bronze: DataFrame, patients: DataFrame, spec: Entity | str, unknown: DataFrame | None = None
) -> DataFrame:
    """Silver table of a child feed: cleaned rows of known silver patients, ``patient_id`` first.

    With ``unknown``, stored :func:`unknown_patients`, rows are checked against those.
    """
    spec = entity(spec) if isinstance(spec, str) else spec
    cleaned = clean_child(bronze, spec)
    checked = enforce_reference(cleaned, patients, "patient_id", missing=unknown)
    return select_columns(checked, spec.silver_columns)


def slv_encounters(bronze: DataFrame, patients: DataFrame) -> DataFrame:
    """One row per encounter id, newest version, class trimmed and lower-cased, known patients only."""
    return slv_child(bronze, patients, "encounters")


def slv_conditions(bronze: DataFrame, patients: DataFrame) -> DataFrame:
    """Diagnoses with a patient and a code, descriptions trimmed, known patients only; no dedupe."""
    return slv_child(bronze, patients, "conditions")


def slv_medications(bronze: DataFrame, patients: DataFrame) -> DataFrame:
    """Prescriptions with a patient and a code, descriptions trimmed, known patients only; no dedupe."""
    return slv_child(bronze, patients, "medications")


def slv_observations(bronze: DataFrame, patients: DataFrame) -> DataFrame:
    """Observations of known patients, category, description and units trimmed; NULL codes stay."""
    return slv_child(bronze, patients, "observations")


def slv_procedures(bronze: DataFrame, patients: DataFrame) -> DataFrame:
    """Procedures with a patient and a code, known patients only; nothing trimmed, no dedupe."""
    return slv_child(bronze, patients, "procedures")


def slv_allergies(bronze: DataFrame, patients: DataFrame) -> DataFrame:
    """Allergies with a patient and a code, descriptions trimmed, known patients only; no dedupe."""
    return slv_child(bronze, patients, "allergies")


def slv_immunizations(bronze: DataFrame, patients: DataFrame) -> DataFrame:
    """Vaccinations with a patient and a code, known patients only; nothing trimmed, no dedupe."""
    return slv_child(bronze, patients, "immunizations")


def slv_careplans(bronze: DataFrame, patients: DataFrame) -> DataFrame:
    """One row per care plan id, newest version, known patients only; NULL codes stay, nothing trimmed."""
    return slv_child(bronze, patients, "careplans")


def _require_newer(current: DataFrame, batch: DataFrame) -> None:
    """Refuse to merge a delivery that is not newer than every merged one."""
    newest_merged = current.agg(F.max("_batch_id")).first()[0]
    incoming = batch.agg(F.min("_batch_id")).first()[0]
    if newest_merged is not None and incoming is not None and incoming < newest_merged:
        raise ValueError(f"delivery {incoming} is older than merged delivery {newest_merged}")


def upsert_patients(current: DataFrame, bronze_batch: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Merge one newer patients delivery into silver patients.

    The delivery's rows are cleaned by the silver rules; its version of an id
    replaces the stored one and new ids are added. Equal to rebuilding silver
    from all deliveries; merging the same delivery twice changes nothing. The
    stored table is filtered by an anti join against the delivery's ids only,
    which Spark broadcasts when the delivery is small.
    """
    _require_newer(current, bronze_batch)
    fresh = slv_patients(bronze_batch, now)
    kept = current.join(fresh.select("patient_id"), "patient_id", "left_anti")
    return select_columns(kept, SLV_PATIENTS_COLUMNS).unionByName(fresh)


def upsert_encounters(current: DataFrame, bronze_batch: DataFrame, patients: DataFrame) -> DataFrame:
    """Merge bronze rows of some encounters into silver encounters.

    The newest of the given versions of an encounter replaces the stored one and
    is then kept only if its patient is a silver patient, so an update naming
    an unknown patient deletes the encounter. Equal to a full rebuild against
    the same patients; merging the same delivery twice changes nothing.
    """
    spec = entity("encounters")
    fresh = clean_child(bronze_batch, spec)
    replaced = fresh.select("encounter_id")
    kept = current.join(replaced, "encounter_id", "left_anti")
    valid = select_columns(enforce_reference(fresh, patients, "patient_id"), spec.silver_columns)
    return select_columns(kept, spec.silver_columns).unionByName(valid)
