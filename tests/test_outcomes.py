"""Care outcomes on small hand-made gold rows."""

import datetime as dt

from pyspark.sql import functions as F

from caregrid.plans import outcomes as O
from caregrid.plans.gold import dim_date


def _patients(spark):
    rows = [(1, "a", dt.date(1950, 6, 15)), (2, "b", dt.date(1950, 1, 1)), (3, "c", None)]
    return spark.createDataFrame(rows, "patient_key int, patient_id string, birth_date date")


def test_readmissions_within_thirty_days(spark):
    rows = [
        ("e1", "a", "inpatient", "2020-01-01 00:00:00", "2020-01-05 00:00:00"),
        ("e2", "a", "inpatient", "2020-02-04 00:00:00", "2020-02-05 00:00:00"),  # exactly 30 days after e1
        ("e3", "a", "inpatient", "2020-03-06 00:00:01", None),  # a second more than 30 days after e2
        ("e4", "b", "inpatient", "2020-01-10 00:00:00", "2020-01-10 00:00:00"),
        ("e5", "b", "inpatient", "2020-01-10 00:00:00", "2020-01-09 00:00:00"),  # ends before it starts
        ("e6", "b", "ambulatory", "2020-01-11 00:00:00", "2020-01-11 00:00:00"),
    ]
    facts = spark.createDataFrame(rows, "encounter_id string, patient_id string, encounter_class string, s string, e string")
    facts = facts.select("*", F.to_timestamp("s").alias("start_datetime"), F.to_timestamp("e").alias("end_datetime"))
    got = O.inpatient_readmissions(facts, dim_date(spark)).collect()
    assert [tuple(r) for r in got] == [(2020, 1, 2, 1, 0.5), (2020, 2, 1, 0, 0.0)]


def test_prevalence_counts_a_patient_once_per_band(spark):
    day = dt.date
    rows = [(1, "a", "x", day(1960, 6, 14)), (1, "a", "x", day(1960, 6, 15)), (1, "a", "x", day(1961, 1, 1)),
            (2, "b", "x", day(2040, 1, 1)), (2, "b", "x", day(1949, 1, 1)), (3, "c", "x", day(2000, 1, 1))]
    facts = spark.createDataFrame(rows, "patient_key int, patient_id string, condition_code string, condition_start_date date")
    got = {(r.condition_code, r.age_band): r.patients for r in O.condition_prevalence_by_age_band(facts, _patients(spark)).collect()}
    assert got == {("x", "0-9"): 1, ("x", "10-19"): 1, ("x", "90+"): 1, ("x", None): 2}


def test_coverage_lists_codes_that_a_cohort_lacks(spark):
    facts = spark.createDataFrame([(1, "flu"), (1, "flu"), (3, "tet")], "patient_key int, immunization_code string")
    got = {tuple(r) for r in O.immunization_coverage_by_cohort(facts, _patients(spark)).collect()}
    assert got == {(1950, "flu", 2, 1, 0.5), (1950, "tet", 2, 0, 0.0), (None, "flu", 1, 0, 0.0), (None, "tet", 1, 1, 1.0)}


def test_adherence_counts_overlapping_days_once(spark):
    rows = [("a", "m", "2020-01-01", "2020-01-10"), ("a", "m", "2020-01-03", "2020-01-05"), ("a", "m", "2020-01-08", "2020-01-12"),
            ("a", "m", "2020-01-19", None), ("a", "m", "2020-02-01", None), ("a", "n", "2020-01-05", "2020-01-04")]
    facts = spark.createDataFrame(rows, "patient_id string, medication_code string, s string, e string")
    facts = facts.select("*", F.to_timestamp("s").alias("medication_start_datetime"), F.to_timestamp("e").alias("medication_end_datetime"))
    got = O.medication_adherence(facts, dt.date(2020, 1, 20)).collect()
    assert [tuple(r) for r in got] == [("a", "m", dt.date(2020, 1, 1), dt.date(2020, 1, 20), 14, 0.7)]
