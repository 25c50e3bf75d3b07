"""Gold layer: the patient and date dimensions and six facts.

``dim_patient`` numbers silver patients 1..N in ascending binary order of their
id, computed in parallel (see :mod:`caregrid.operators.keys`). Keys are
renumbered on every rebuild, so the facts are always rebuilt with it. Facts
copy silver rows and add the patient's surrogate key; they store no date key,
which queries derive from the event time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.entities import DIM_PATIENT_COLUMNS, Entity, entity
from caregrid.functions.calendar import date_key
from caregrid.operators.dates import date_spine
from caregrid.operators.joins import lookup_surrogate_key
from caregrid.operators.keys import assign_surrogate_key
from caregrid.operators.transforms import select_columns

#: Default calendar bounds of the date dimension, both days included.
CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

DIM_DATE_COLUMNS = (
    "full_date", "date_key", "year", "quarter", "month", "month_name",
    "week_of_year", "day", "day_of_week", "day_name",
)


def dim_patient(
    slv_patients: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Patient dimension: ``patient_key`` (1..N in id order) and 19 attributes; lineage dropped."""
    attributes = select_columns(slv_patients, DIM_PATIENT_COLUMNS[1:])
    keyed = assign_surrogate_key(attributes, "patient_id", "patient_key", materialize)
    return select_columns(keyed, DIM_PATIENT_COLUMNS)


def dim_date(
    spark: SparkSession, start: dt.date | str = CALENDAR_START, end: dt.date | str = CALENDAR_END
) -> DataFrame:
    """One row per calendar day with its key, parts and English month and day names."""
    days = date_spine(spark, start, end, "full_date")
    d = F.col("full_date")
    return days.select(
        d,
        date_key(d).alias("date_key"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
    )


def fact(silver: DataFrame, dim: DataFrame, spec: Entity | str) -> DataFrame:
    """Fact of a feed: every silver row with the patient's surrogate key, columns in fact order."""
    spec = entity(spec) if isinstance(spec, str) else spec
    if not spec.fact:
        raise ValueError(f"feed {spec.name} has no fact table")
    return select_columns(lookup_surrogate_key(silver, dim), spec.fact_columns)


def fact_encounter(slv: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per silver encounter with its patient's key; three cost measures."""
    return fact(slv, dim, "encounters")


def fact_condition(slv: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per recorded diagnosis with its patient's key."""
    return fact(slv, dim, "conditions")


def fact_medication(slv: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per prescription with its patient's key; four measures."""
    return fact(slv, dim, "medications")


def fact_observation(slv: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per observation with its patient's key."""
    return fact(slv, dim, "observations")


def fact_procedure(slv: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per procedure with its patient's key and base cost."""
    return fact(slv, dim, "procedures")


def fact_immunization(slv: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per vaccination with its patient's key and base cost."""
    return fact(slv, dim, "immunizations")
