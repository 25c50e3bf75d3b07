"""Utilization, cost and demographic KPIs over the gold tables.

Counts are exact. Money totals and means are exact decimal aggregates of the
stored doubles rounded half away from zero to cents (NULL when there is no
value). Ranked lists break ties by the group value ascending with NULL last, so
results never depend on partitioning. Monthly and yearly figures place an event
on the UTC day of its time and keep it only if the date dimension holds that
day, so events outside the calendar drop out (:func:`calendar_gap_report`
counts them).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caregrid.entities import FACT_ENTITIES
from caregrid.functions.calendar import utc_date
from caregrid.functions.money import MONEY, exact_sum, round_money
from caregrid.operators.aggregates import count_by, count_rows, summarize_by, total_and_average
from caregrid.operators.joins import join_calendar
from caregrid.operators.ordering import top_k
from caregrid.operators.sets import union_labeled


def _by_count(df: DataFrame, key: str, measure: str) -> DataFrame:
    return df.orderBy(F.col(measure).desc(), F.col(key).asc_nulls_last())


def kpi_total_patients(dim_patient: DataFrame) -> DataFrame:
    """``total_patients``: rows of the patient dimension."""
    return count_rows(dim_patient, "total_patients")


def kpi_total_encounters(fact_encounter: DataFrame) -> DataFrame:
    """``total_encounters``: rows of the encounter fact, out-of-calendar ones included."""
    return count_rows(fact_encounter, "total_encounters")


def kpi_encounters_by_class(fact_encounter: DataFrame) -> DataFrame:
    """Encounters per class, most frequent first."""
    counts = count_by(fact_encounter, ["encounter_class"], "total_encounters")
    return _by_count(counts, "encounter_class", "total_encounters")


def kpi_total_cost(fact_encounter: DataFrame) -> DataFrame:
    """``total_healthcare_cost``: exact total claim cost in cents; NULL without costs."""
    return total_and_average(fact_encounter, "total_claim_cost", "total_healthcare_cost", None)


def kpi_average_encounter_cost(fact_encounter: DataFrame) -> DataFrame:
    """``avg_encounter_cost``: mean of the non-NULL claim costs in cents."""
    return total_and_average(fact_encounter, "total_claim_cost", None, "avg_encounter_cost")


def kpi_cost_by_class(fact_encounter: DataFrame) -> DataFrame:
    """Encounters, total and average claim cost per class, highest total first."""
    summary = summarize_by(
        fact_encounter, ["encounter_class"], "total_claim_cost", "encounters", "total_cost", "average_cost"
    )
    return summary.orderBy(F.col("total_cost").desc_nulls_last(), F.col("encounter_class").asc_nulls_last())


def _top_descriptions(fact: DataFrame, column: str, alias: str, k: int) -> DataFrame:
    counts = count_by(fact, [column], alias)
    return top_k(counts, alias, k, [column])


def kpi_top_conditions(fact_condition: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent condition descriptions (codes merged)."""
    return _top_descriptions(fact_condition, "condition_description", "condition_count", k)


def kpi_top_medications(fact_medication: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most prescribed medication descriptions, by rows (not dispenses)."""
    return _top_descriptions(fact_medication, "medication_description", "prescription_count", k)


def kpi_top_procedures(fact_procedure: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent procedure descriptions; padded variants stay apart."""
    return _top_descriptions(fact_procedure, "procedure_description", "procedure_count", k)


def kpi_top_patients_by_expenses(dim_patient: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` patients with the highest healthcare expenses, NULL last, ties by id."""
    cols = dim_patient.select("patient_id", "first_name", "last_name", "healthcare_expenses")
    return top_k(cols, "healthcare_expenses", k, ["patient_id"])


def kpi_top_patients_by_encounters(fact_encounter: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` patients with the most encounters, ties by id."""
    counts = count_by(fact_encounter, ["patient_id"], "encounter_count")
    return top_k(counts, "encounter_count", k, ["patient_id"])


def kpi_monthly_encounters(fact_encounter: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Encounters per calendar month, in time order; months without encounters are absent."""
    placed = join_calendar(fact_encounter, dim_date, "start_datetime")
    monthly = placed.groupBy("year", "month", "month_name").agg(
        F.count("encounter_id").alias("total_encounters")
    )
    return monthly.orderBy("year", "month")


def kpi_yearly_encounters(fact_encounter: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Encounters per calendar year, in time order."""
    placed = join_calendar(fact_encounter, dim_date, "start_datetime")
    return placed.groupBy("year").agg(F.count("encounter_id").alias("total_encounters")).orderBy("year")


def _patients_by(dim_patient: DataFrame, column: str) -> DataFrame:
    counts = count_by(dim_patient, [column], "patient_count")
    return _by_count(counts, column, "patient_count")


def kpi_patients_by_gender(dim_patient: DataFrame) -> DataFrame:
    """Patients per gender, most frequent first."""
    return _patients_by(dim_patient, "gender")


def kpi_patients_by_race(dim_patient: DataFrame) -> DataFrame:
    """Patients per race, most frequent first."""
    return _patients_by(dim_patient, "race")


def kpi_patients_by_ethnicity(dim_patient: DataFrame) -> DataFrame:
    """Patients per ethnicity, most frequent first; ethnicity is never trimmed."""
    return _patients_by(dim_patient, "ethnicity")


def monthly_encounters_by_class(fact_encounter: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Encounters, total and average claim cost per calendar month and class."""
    placed = join_calendar(fact_encounter, dim_date, "start_datetime")
    summary = summarize_by(
        placed, ["year", "month", "encounter_class"], "total_claim_cost",
        "total_encounters", "total_cost", "average_cost",
    )
    return summary.orderBy("year", "month", F.col("encounter_class").asc_nulls_last())


def approx_distinct_patients_by_month(fact_encounter: DataFrame, dim_date: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Distinct patients seen per calendar month, within 5% of the exact count.

    One pass: every month gets a HyperLogLog sketch with ``2**log2_buckets``
    buckets (0.8% standard error), merged across tasks, so a month's patients
    are never gathered in one place. Small months are exact, because a sketch
    keeps few values as they are.
    """
    placed = join_calendar(fact_encounter, dim_date, "start_datetime")
    sketch = F.hll_sketch_agg("patient_id", F.lit(log2_buckets))
    return placed.groupBy("year", "month").agg(F.hll_sketch_estimate(sketch).alias("patients")).orderBy("year", "month")


def claim_cost_quantiles_by_class(fact_encounter: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile claim cost per class from mergeable quantile sketches.

    Each value is a stored cost whose rank is within ``costed / accuracy`` of
    the exact rank; all three are NULL for a class without costs.
    """
    q = F.percentile_approx("total_claim_cost", [0.5, 0.9, 0.99], accuracy)
    agg = fact_encounter.groupBy("encounter_class").agg(
        F.count("total_claim_cost").alias("costed"), q.alias("__q")
    )
    return agg.select(
        "encounter_class",
        "costed",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"),
    ).orderBy(F.col("encounter_class").asc_nulls_last())


#: Facts counted per patient by :func:`patient_360`, with their output column.
PATIENT_360_KINDS = (
    ("encounters", "fact_encounter"),
    ("conditions", "fact_condition"),
    ("medications", "fact_medication"),
    ("observations", "fact_observation"),
    ("procedures", "fact_procedure"),
    ("immunizations", "fact_immunization"),
)


def patient_360(dim_patient: DataFrame, facts: Mapping[str, DataFrame]) -> DataFrame:
    """Per patient: rows in each fact, total claim cost, first and last encounter time.

    The six facts are narrowed to ``patient_key`` plus one indicator column
    each and unioned, so a single aggregation (partial before the shuffle)
    counts them all; the very active patient is reduced map-side like any other.
    """
    kinds = [k for k, _ in PATIENT_360_KINDS]
    parts = []
    for kind, table in PATIENT_360_KINDS:
        df = facts[table]
        is_enc = kind == "encounters"
        parts.append(
            df.select(
                "patient_key",
                *[F.lit(1 if k == kind else 0).cast("long").alias(k) for k in kinds],
                (F.col("total_claim_cost") if is_enc else F.lit(None).cast("double")).alias("__cost"),
                (F.col("start_datetime") if is_enc else F.lit(None).cast(T.TimestampType())).alias("__start"),
            )
        )
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    per_patient = events.groupBy("patient_key").agg(
        *[F.sum(k).alias(k) for k in kinds],
        round_money(exact_sum(F.col("__cost"))).alias("total_claim_cost"),
        F.min("__start").alias("first_encounter"),
        F.max("__start").alias("last_encounter"),
    )
    joined = dim_patient.select("patient_key", "patient_id").join(per_patient, "patient_key", "left")
    return joined.select(
        "patient_key",
        "patient_id",
        *[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in kinds],
        "total_claim_cost",
        "first_encounter",
        "last_encounter",
    )


#: Dated facts and the time column the calendar places them by.
CALENDAR_FACTS = tuple((e.fact, e.fact_time) for e in FACT_ENTITIES)


def calendar_gap_report(facts: Mapping[str, DataFrame], start, end) -> DataFrame:
    """Per dated fact: rows with a NULL time, before, after and inside the calendar bounds."""
    frames = []
    for table, column in CALENDAR_FACTS:
        df = facts[table]
        day = utc_date(F.col(column), df.schema[column].dataType)
        frames.append(
            (
                table,
                df.agg(
                    F.count(F.lit(1)).alias("total_records"),
                    F.count_if(day.isNull()).alias("null_time"),
                    F.count_if(day < F.lit(start)).alias("before_calendar"),
                    F.count_if(day > F.lit(end)).alias("after_calendar"),
                    F.count_if((day >= F.lit(start)) & (day <= F.lit(end))).alias("in_calendar"),
                ),
            )
        )
    return union_labeled(frames, "table_name")


def payer_cost_share(fact_encounter: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per payer and calendar year: encounters, claim cost, payer coverage and the patients' share.

    All money is exact: the share is total claim cost minus payer coverage over
    the encounters that have both values, in cents.
    """
    placed = join_calendar(fact_encounter, dim_date, "start_datetime")
    both = F.col("total_claim_cost").isNotNull() & F.col("payer_coverage").isNotNull()
    share = F.when(both, F.col("total_claim_cost").cast(MONEY) - F.col("payer_coverage").cast(MONEY))
    out = placed.groupBy("payer_id", "year").agg(
        F.count(F.lit(1)).alias("encounters"),
        round_money(exact_sum(F.col("total_claim_cost"))).alias("total_claim_cost"),
        round_money(exact_sum(F.col("payer_coverage"))).alias("payer_coverage"),
        round_money(F.sum(share)).alias("patient_share"),
    )
    return out.orderBy(F.col("payer_id").asc_nulls_last(), "year")


def provider_utilization(fact_encounter: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per provider and calendar month: encounters, distinct patients (exact) and total claim cost.

    Distinct patients are counted exactly with a two-level aggregation:
    (provider, month, patient) pairs are deduplicated map-side first, so the
    very active patient adds one pair per task, not one row per visit.
    """
    placed = join_calendar(fact_encounter, dim_date, "start_datetime")
    per_patient = placed.groupBy("provider_id", "year", "month", "patient_id").agg(
        F.count(F.lit(1)).alias("__n"), exact_sum(F.col("total_claim_cost")).alias("__cost")
    )
    out = per_patient.groupBy("provider_id", "year", "month").agg(
        F.sum("__n").alias("encounters"),
        F.count(F.lit(1)).alias("patients"),
        round_money(F.sum("__cost")).alias("total_claim_cost"),
    )
    return out.orderBy(F.col("provider_id").asc_nulls_last(), "year", "month")


#: Exact type of a parsed numeric observation value.
MEASURE = T.DecimalType(30, 6)


def observation_numeric_profile(fact_observation: DataFrame) -> DataFrame:
    """Per observation code and units of numeric observations: rows, parsed values, min, max, exact mean.

    Values stay text in the warehouse; here those of rows typed ``numeric`` are
    parsed as exact decimals, and text that does not parse is counted but not
    averaged. The mean is rounded half away from zero to 4 decimals.
    """
    numeric = fact_observation.where(F.col("value_type") == F.lit("numeric"))
    parsed = numeric.withColumn("__v", F.expr(f"try_cast(trim(observation_value) AS {MEASURE.simpleString()})"))
    out = parsed.groupBy("observation_code", "units").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count("__v").alias("parsed_values"),
        F.min("__v").cast("double").alias("min_value"),
        F.max("__v").cast("double").alias("max_value"),
        F.round(F.avg("__v"), 4).cast("double").alias("mean_value"),
    )
    return out.orderBy(F.col("observation_code").asc_nulls_last(), F.col("units").asc_nulls_last())


def medication_cost_by_year(fact_medication: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per medication code and calendar year of the prescription start: prescriptions, dispenses, exact total cost.

    Dispenses and costs are exact decimal sums rounded half away from zero to 2
    decimals; prescriptions outside the calendar drop out.
    """
    placed = join_calendar(fact_medication, dim_date, "medication_start_datetime")
    out = placed.groupBy("medication_code", "year").agg(
        F.count(F.lit(1)).alias("prescriptions"),
        round_money(exact_sum(F.col("dispenses"))).alias("dispenses"),
        round_money(exact_sum(F.col("total_cost"))).alias("total_cost"),
    )
    return out.orderBy(F.col("medication_code").asc_nulls_last(), "year")


def cost_cube(fact_encounter: DataFrame) -> DataFrame:
    """Encounters, distinct patients and exact claim cost by class, payer and year, with every subtotal and the grand total.

    ``by_class``, ``by_payer`` and ``by_year`` tell a subtotal over all values from
    the group of a NULL value. Encounters are first reduced to one row per group
    and patient, which is all that the subtotals need.
    """
    year = F.year(utc_date(F.col("start_datetime"))).alias("year")
    cells = fact_encounter.groupBy("encounter_class", "payer_id", year, "patient_id")
    cells = cells.agg(F.count(F.lit(1)).alias("n"), exact_sum(F.col("total_claim_cost")).alias("cost"))
    figures = [F.sum("n").alias("encounters"), F.countDistinct("patient_id").alias("patients"), F.sum("cost").alias("cost")]
    keys = {"by_class": "encounter_class", "by_payer": "payer_id", "by_year": "year"}
    flags = [(F.grouping(c) == 0).alias(flag) for flag, c in keys.items()]
    subtotals = cells.cube(*keys.values()).agg(*flags, *figures).where("by_class OR by_payer OR by_year")
    # Without grouping columns there is a row even if there are no encounters.
    nothing = [F.lit(False).alias(flag) for flag in keys]
    grand = cells.agg(*figures).select(*nothing, F.coalesce("encounters", F.lit(0)).alias("encounters"), "patients", "cost")
    both = subtotals.unionByName(grand, allowMissingColumns=True)
    return both.select(*keys, *keys.values(), "encounters", "patients", round_money(F.col("cost")).alias("total_cost"))
