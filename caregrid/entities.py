"""The nine clinical feeds, described once as data.

Every feed is a headered delimited file whose cells bind by position to a fixed
schema. Each spec says how a feed becomes its silver table (business names,
text rules, required columns, own key) and, where one exists, which columns
its gold fact keeps. The generic operators in :mod:`caregrid.operators` and the
layer jobs in :mod:`caregrid.plans` read these specs instead of repeating one
recipe per feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STRING = T.StringType()
DATE = T.DateType()
TIMESTAMP = T.TimestampType()
DOUBLE = T.DoubleType()
INT = T.IntegerType()

#: Lineage columns that bronze appends after the source columns, in order.
LINEAGE_COLUMNS = ("_ingest_timestamp", "_ingest_date", "_source_file", "_batch_id", "_record_hash")
LINEAGE_TYPES = (TIMESTAMP, DATE, STRING, STRING, STRING)

#: Lineage that silver patients carry from the surviving bronze row.
PATIENT_LINEAGE = ("_batch_id", "_source_file", "_ingest_timestamp")


@dataclass(frozen=True)
class Field:
    """One source column: its feed name, type and silver name (None when dropped)."""

    raw: str
    dtype: T.DataType
    silver: str | None


@dataclass(frozen=True)
class Entity:
    """Spec of one feed and of the silver and gold tables built from it."""

    name: str
    fields: tuple[Field, ...]
    #: Silver columns that must be non-NULL for a row to be kept.
    required: tuple[str, ...]
    #: Silver column holding the feed's own id; silver keeps its newest version only.
    key: str | None = None
    #: Silver columns trimmed of ASCII spaces; ``upper`` / ``lower`` also fold case.
    trim: tuple[str, ...] = ()
    upper: tuple[str, ...] = ()
    lower: tuple[str, ...] = ()
    #: Silver column whose non-NULL share the quality summary reports.
    checked: str = "patient_id"
    #: Name of the gold fact and its columns in order, or None when there is no fact.
    fact: str | None = None
    fact_columns: tuple[str, ...] = ()
    #: Time column of the fact that the calendar places.
    fact_time: str | None = None

    @property
    def bronze_table(self) -> str:
        return f"brz_{self.name}"

    @property
    def silver_table(self) -> str:
        return f"slv_{self.name}"

    @property
    def raw_columns(self) -> list[str]:
        return [f.raw for f in self.fields]

    @property
    def schema(self) -> T.StructType:
        """Fixed schema of the delivered file, in feed order."""
        return T.StructType([T.StructField(f.raw, f.dtype, True) for f in self.fields])

    @property
    def bronze_schema(self) -> T.StructType:
        return T.StructType(
            list(self.schema.fields)
            + [T.StructField(n, t, True) for n, t in zip(LINEAGE_COLUMNS, LINEAGE_TYPES)]
        )

    @property
    def renames(self) -> dict[str, str]:
        """Feed name to business name, for kept columns only."""
        return {f.raw: f.silver for f in self.fields if f.silver is not None}

    @property
    def silver_columns(self) -> list[str]:
        """Business columns of silver: ``patient_id`` first, then feed order."""
        kept = [f.silver for f in self.fields if f.silver is not None]
        return ["patient_id"] + [c for c in kept if c != "patient_id"]

    @property
    def silver_types(self) -> dict[str, T.DataType]:
        return {f.silver: f.dtype for f in self.fields if f.silver is not None}


def _fields(*spec: tuple[str, T.DataType, str | None]) -> tuple[Field, ...]:
    return tuple(Field(r, t, s) for r, t, s in spec)


PATIENTS = Entity(
    name="patients",
    fields=_fields(
        ("id", STRING, "patient_id"),
        ("birthdate", DATE, "birth_date"),
        ("deathdate", DATE, "death_date"),
        ("ssn", STRING, None),
        ("drivers", STRING, None),
        ("passport", STRING, None),
        ("prefix", STRING, None),
        ("first", STRING, "first_name"),
        ("middle", STRING, "middle_name"),
        ("last", STRING, "last_name"),
        ("suffix", STRING, None),
        ("maiden", STRING, None),
        ("marital", STRING, "marital_status"),
        ("race", STRING, "race"),
        ("ethnicity", STRING, "ethnicity"),
        ("gender", STRING, "gender"),
        ("birthplace", STRING, None),
        ("address", STRING, None),
        ("city", STRING, "city"),
        ("state", STRING, "state"),
        ("county", STRING, "county"),
        ("zip", STRING, "zip_code"),
        ("lat", DOUBLE, "latitude"),
        ("lon", DOUBLE, "longitude"),
        ("healthcare_expenses", DOUBLE, "healthcare_expenses"),
        ("healthcare_coverage", DOUBLE, "healthcare_coverage"),
        ("income", INT, "income"),
    ),
    required=("patient_id",),
    key="patient_id",
    trim=("race",),
    upper=("gender", "state"),
    checked="patient_id",
)

ENCOUNTERS = Entity(
    name="encounters",
    fields=_fields(
        ("id", STRING, "encounter_id"),
        ("start", TIMESTAMP, "start_datetime"),
        ("stop", TIMESTAMP, "end_datetime"),
        ("patient", STRING, "patient_id"),
        ("organization", STRING, "organization_id"),
        ("provider", STRING, "provider_id"),
        ("payer", STRING, "payer_id"),
        ("encounterclass", STRING, "encounter_class"),
        ("code", STRING, "encounter_code"),
        ("description", STRING, "encounter_description"),
        ("base_encounter_cost", DOUBLE, "base_encounter_cost"),
        ("total_claim_cost", DOUBLE, "total_claim_cost"),
        ("payer_coverage", DOUBLE, "payer_coverage"),
        ("reasoncode", STRING, "reason_code"),
        ("reasondescription", STRING, "reason_description"),
    ),
    required=("encounter_id", "patient_id"),
    key="encounter_id",
    lower=("encounter_class",),
    checked="encounter_id",
    fact="fact_encounter",
    fact_columns=(
        "encounter_id", "patient_key", "patient_id", "start_datetime", "end_datetime",
        "organization_id", "provider_id", "payer_id", "encounter_class", "encounter_code",
        "encounter_description", "base_encounter_cost", "total_claim_cost", "payer_coverage",
        "reason_code", "reason_description",
    ),
    fact_time="start_datetime",
)

CONDITIONS = Entity(
    name="conditions",
    fields=_fields(
        ("start", DATE, "condition_start_date"),
        ("stop", DATE, "condition_end_date"),
        ("patient", STRING, "patient_id"),
        ("encounter", STRING, "encounter_id"),
        ("code", STRING, "condition_code"),
        ("description", STRING, "condition_description"),
    ),
    required=("patient_id", "condition_code"),
    trim=("condition_description",),
    checked="condition_code",
    fact="fact_condition",
    fact_columns=(
        "patient_id", "patient_key", "encounter_id", "condition_start_date", "condition_end_date",
        "condition_code", "condition_description",
    ),
    fact_time="condition_start_date",
)

MEDICATIONS = Entity(
    name="medications",
    fields=_fields(
        ("start", TIMESTAMP, "medication_start_datetime"),
        ("stop", TIMESTAMP, "medication_end_datetime"),
        ("patient", STRING, "patient_id"),
        ("payer", STRING, "payer_id"),
        ("encounter", STRING, "encounter_id"),
        ("code", STRING, "medication_code"),
        ("description", STRING, "medication_description"),
        ("base_cost", DOUBLE, "base_cost"),
        ("payer_coverage", DOUBLE, "payer_coverage"),
        ("dispenses", DOUBLE, "dispenses"),
        ("totalcost", DOUBLE, "total_cost"),
        ("reasoncode", STRING, "reason_code"),
        ("reasondescription", STRING, "reason_description"),
    ),
    required=("patient_id", "medication_code"),
    trim=("medication_description",),
    checked="medication_code",
    fact="fact_medication",
    fact_columns=(
        "patient_id", "patient_key", "encounter_id", "payer_id", "medication_start_datetime",
        "medication_end_datetime", "medication_code", "medication_description", "base_cost",
        "payer_coverage", "dispenses", "total_cost", "reason_code", "reason_description",
    ),
    fact_time="medication_start_datetime",
)

OBSERVATIONS = Entity(
    name="observations",
    fields=_fields(
        ("date", TIMESTAMP, "observation_datetime"),
        ("patient", STRING, "patient_id"),
        ("encounter", STRING, "encounter_id"),
        ("category", STRING, "category"),
        ("code", STRING, "observation_code"),
        ("description", STRING, "observation_description"),
        ("value", STRING, "observation_value"),
        ("units", STRING, "units"),
        ("type", STRING, "value_type"),
    ),
    required=("patient_id",),
    trim=("category", "observation_description", "units"),
    checked="observation_code",
    fact="fact_observation",
    fact_columns=(
        "patient_id", "patient_key", "encounter_id", "observation_datetime", "category",
        "observation_code", "observation_description", "observation_value", "units", "value_type",
    ),
    fact_time="observation_datetime",
)

PROCEDURES = Entity(
    name="procedures",
    fields=_fields(
        ("start", TIMESTAMP, "procedure_start_datetime"),
        ("stop", TIMESTAMP, "procedure_end_datetime"),
        ("patient", STRING, "patient_id"),
        ("encounter", STRING, "encounter_id"),
        ("code", STRING, "procedure_code"),
        ("description", STRING, "procedure_description"),
        ("base_cost", DOUBLE, "base_cost"),
        ("reasoncode", STRING, "reason_code"),
        ("reasondescription", STRING, "reason_description"),
    ),
    required=("patient_id", "procedure_code"),
    checked="procedure_code",
    fact="fact_procedure",
    fact_columns=(
        "patient_id", "patient_key", "encounter_id", "procedure_start_datetime",
        "procedure_end_datetime", "procedure_code", "procedure_description", "base_cost",
        "reason_code", "reason_description",
    ),
    fact_time="procedure_start_datetime",
)

ALLERGIES = Entity(
    name="allergies",
    fields=_fields(
        ("start", DATE, "allergy_start_date"),
        ("stop", DATE, "allergy_end_date"),
        ("patient", STRING, "patient_id"),
        ("encounter", STRING, "encounter_id"),
        ("code", STRING, "allergy_code"),
        ("description", STRING, "allergy_description"),
    ),
    required=("patient_id", "allergy_code"),
    trim=("allergy_description",),
    checked="allergy_code",
)

IMMUNIZATIONS = Entity(
    name="immunizations",
    fields=_fields(
        ("date", TIMESTAMP, "immunization_datetime"),
        ("patient", STRING, "patient_id"),
        ("encounter", STRING, "encounter_id"),
        ("code", STRING, "immunization_code"),
        ("description", STRING, "immunization_description"),
        ("base_cost", DOUBLE, "base_cost"),
    ),
    required=("patient_id", "immunization_code"),
    checked="immunization_code",
    fact="fact_immunization",
    fact_columns=(
        "patient_id", "patient_key", "encounter_id", "immunization_datetime", "immunization_code",
        "immunization_description", "base_cost",
    ),
    fact_time="immunization_datetime",
)

CAREPLANS = Entity(
    name="careplans",
    fields=_fields(
        ("id", STRING, "careplan_id"),
        ("start", DATE, "careplan_start_date"),
        ("stop", DATE, "careplan_end_date"),
        ("patient", STRING, "patient_id"),
        ("encounter", STRING, "encounter_id"),
        ("code", STRING, "careplan_code"),
        ("description", STRING, "careplan_description"),
        ("reasoncode", STRING, "reason_code"),
        ("reasondescription", STRING, "reason_description"),
    ),
    required=("careplan_id", "patient_id"),
    key="careplan_id",
    checked="careplan_id",
)

#: All feeds in load order: patients first, since every other feed refers to them.
ENTITIES: tuple[Entity, ...] = (
    PATIENTS, ENCOUNTERS, CONDITIONS, MEDICATIONS, OBSERVATIONS,
    PROCEDURES, ALLERGIES, IMMUNIZATIONS, CAREPLANS,
)
BY_NAME: dict[str, Entity] = {e.name: e for e in ENTITIES}
CHILD_ENTITIES: tuple[Entity, ...] = ENTITIES[1:]
FACT_ENTITIES: tuple[Entity, ...] = tuple(e for e in ENTITIES if e.fact)

#: Columns of the patient dimension after its surrogate key, in order.
DIM_PATIENT_COLUMNS = (
    "patient_key", "patient_id", "birth_date", "death_date", "first_name", "middle_name",
    "last_name", "marital_status", "race", "ethnicity", "gender", "city", "state", "county",
    "zip_code", "latitude", "longitude", "healthcare_expenses", "healthcare_coverage", "income",
)


def entity(name: str) -> Entity:
    """Look up a feed spec by feed name (``'patients'``) or table name (``'brz_patients'``)."""
    for prefix in ("brz_", "slv_"):
        if name.startswith(prefix):
            name = name[len(prefix):]
    return BY_NAME[name]
