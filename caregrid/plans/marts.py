"""Stored analytics marts built from gold.

Each mart replaces its analytics table, data and schema, on every refresh.
A stored table keeps no row order, so the readers below sort when they read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.functions.money import exact_sum, round_money
from caregrid.operators.aggregates import count_by, summarize_by
from caregrid.operators.joins import join_calendar

#: Names of the headline figures, in report order.
KPI_NAMES = (
    "Total Patients",
    "Total Encounters",
    "Total Conditions",
    "Total Medications",
    "Total Procedures",
    "Total Immunizations",
    "Total Healthcare Cost",
)


def healthcare_kpis(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Seven named headline figures as ``kpi_name, kpi_value`` (double).

    Counts of the patient dimension and five facts, and the exact total claim
    cost in cents, 0 when there is none. The encounter count and the cost come
    from one pass over the encounter fact.
    """
    def counted(name: str, table: str) -> DataFrame:
        return gold[table].agg(F.count(F.lit(1)).cast("double").alias("kpi_value")).select(
            F.lit(name).alias("kpi_name"), "kpi_value"
        )

    enc = gold["fact_encounter"].agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.coalesce(round_money(exact_sum(F.col("total_claim_cost"))), F.lit(0.0)).alias("cost"),
    )
    enc_rows = enc.select(
        F.explode(
            F.array(
                F.struct(F.lit("Total Encounters").alias("kpi_name"), F.col("n").alias("kpi_value")),
                F.struct(F.lit("Total Healthcare Cost").alias("kpi_name"), F.col("cost").alias("kpi_value")),
            )
        ).alias("r")
    ).select("r.kpi_name", "r.kpi_value")
    parts = [
        counted("Total Patients", "dim_patient"),
        enc_rows,
        counted("Total Conditions", "fact_condition"),
        counted("Total Medications", "fact_medication"),
        counted("Total Procedures", "fact_procedure"),
        counted("Total Immunizations", "fact_immunization"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def monthly_encounters(fact_encounter: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per calendar month: encounters, exact total and mean claim cost in cents."""
    placed = join_calendar(fact_encounter, dim_date, "start_datetime")
    return summarize_by(
        placed, ["year", "month", "month_name"], "total_claim_cost",
        "total_encounters", "total_cost", "average_cost", count_measure="encounter_id",
    )


def top_conditions(fact_condition: DataFrame) -> DataFrame:
    """Diagnoses per condition code and description, every group."""
    return count_by(fact_condition, ["condition_code", "condition_description"], "condition_count")


def top_medications(fact_medication: DataFrame) -> DataFrame:
    """Prescriptions and exact total medication cost per code and description, every group."""
    return summarize_by(
        fact_medication, ["medication_code", "medication_description"], "total_cost",
        "medication_count", "total_medication_cost", None,
    )


def read_monthly_encounters(df: DataFrame) -> DataFrame:
    return df.orderBy("year", "month")


def read_top_conditions(df: DataFrame) -> DataFrame:
    return df.orderBy(
        F.col("condition_count").desc(),
        F.col("condition_code").asc_nulls_last(),
        F.col("condition_description").asc_nulls_last(),
    )


def read_top_medications(df: DataFrame) -> DataFrame:
    return df.orderBy(
        F.col("medication_count").desc(),
        F.col("medication_code").asc_nulls_last(),
        F.col("medication_description").asc_nulls_last(),
    )


def read_healthcare_kpis(df: DataFrame) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(n) for n in KPI_NAMES]), F.col("kpi_name"))
    return df.orderBy(order)
