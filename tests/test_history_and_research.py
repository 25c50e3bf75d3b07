"""Patient history and the research export on small hand-made rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from caregrid.entities import PATIENTS
from caregrid.plans.bronze import bronze_rows
from caregrid.plans.history import dim_patient_history
from caregrid.plans.research import anonymity_groups, export_encounters, k_anonymous_encounters
from helpers import patient_row, write_delivery


def test_history_has_a_version_per_change_of_attributes(spark, workdir):
    deliveries = {
        "b1": [patient_row("p", city="Ulm", address="1"), patient_row("p", city="Ulm", address="1"), patient_row(" ", city="x"), patient_row("q", gender=" f ")],
        "b2": [patient_row("p", city="Ulm", address="2")],  # only a dropped column changed
        "b3": [patient_row("p", city="Bonn"), patient_row("q", gender="F")],
        "b5": [patient_row("p", city="Ulm")],  # a return to earlier values
    }
    for batch, rows in deliveries.items():
        write_delivery(workdir, "patients", batch, rows)
    got = dim_patient_history(bronze_rows(spark, workdir, PATIENTS)).orderBy("patient_id", "version").collect()
    assert [tuple(r)[:5] + (r.city, r.gender) for r in got] == [
        ("p", 1, "b1", "b3", False, "Ulm", None),
        ("p", 2, "b3", "b5", False, "Bonn", None),
        ("p", 3, "b5", None, True, "Ulm", None),
        ("q", 1, "b1", None, True, None, "F"),
    ]


def test_research_export_links_encounters_but_not_patients(spark, workdir):
    day = dt.date
    people = [("a", day(1950, 6, 15)), ("b", day(1900, 1, 1)), ("c", day(2030, 1, 1)), ("d", None)]
    patients = spark.createDataFrame(people, "patient_id string, birth_date date")
    patients = patients.select("*", *[F.lit("x").alias(c) for c in ("first_name", "gender", "race", "ethnicity", "state", "city")])
    rows = [("e1", "a", "2020-06-14 23:59:59"), ("e2", "a", "2001-01-01 00:00:00"), ("e3", "b", "2020-01-01 00:00:00"), ("e4", "c", "2020-01-01 00:00:00"), ("e5", "d", None)]
    facts = spark.createDataFrame(rows, "encounter_id string, patient_id string, s string").withColumn("start_datetime", F.to_timestamp("s"))
    facts = facts.select("*", *[F.lit("y").alias(c) for c in ("encounter_class", "encounter_code", "reason_code")], F.lit(1.5).alias("total_claim_cost"))
    got = export_encounters(facts, patients, f"{workdir}/export")
    assert got.columns == ["research_id", "start_year", "age", "gender", "race", "ethnicity", "state", "encounter_class", "encounter_code", "reason_code", "total_claim_cost"]
    found = got.collect()
    assert sorted((r.start_year or 0, r.age or -1) for r in found) == [(0, -1), (2001, 69), (2020, -1), (2020, 69), (2020, 90)]
    ids = {r.research_id for r in found}
    assert len(ids) == 4 and len({r.research_id for r in found if r.age == 69}) == 1
    plain = {r[0] for r in patients.select(F.sha2("patient_id", 256)).collect()}
    assert not ids & plain


def test_anonymity_groups_are_large_enough_and_cannot_be_cut(spark):
    rng = random.Random(3)
    ages, words = [None, *range(20, 60)], [None, "", "A", "a", "B", "é"]
    people = [(i, rng.choice(ages), rng.choice(words[:4]), rng.choice(words), "X" if i % 3 else rng.choice(words)) for i in range(300)]
    table = spark.createDataFrame(people, "patient_id int, age int, gender string, race string, state string")
    shown = {tuple(r)[:4]: (r.age_from, r.age_to, tuple(r.genders), tuple(r.races), tuple(r.states)) for r in anonymity_groups(table, 10).collect()}
    groups = {}
    for _, *traits in people:
        groups.setdefault(shown[tuple(traits)], []).append(traits)
    rank = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    for (low, high, *sets), members in groups.items():
        assert len(members) >= 10
        columns = [sorted(c, key=rank) for c in zip(*members)]
        assert (low, high) == (columns[0][0], columns[0][-1])
        assert [list(s) for s in sets] == [sorted(set(c), key=rank) for c in columns[1:]]
        assert not any(c[i - 1] != c[i] for c in columns for i in range(10, len(c) - 9))
    assert len(groups) > 10
    assert anonymity_groups(table.limit(9), 10).count() == 0 and anonymity_groups(table.limit(0), 10).count() == 0


def test_anonymous_export_keeps_every_encounter(spark):
    patients = spark.range(25).select(F.col("id").cast("string").alias("patient_id"), F.expr("date_add(DATE'1950-01-01', cast(id * 400 as int))").alias("birth_date"))
    patients = patients.select("*", *[F.lit("x").alias(c) for c in ("gender", "race", "ethnicity")], F.lit(None).cast("string").alias("state"))
    facts = spark.range(100).select((F.col("id") % 25).cast("string").alias("patient_id"), F.to_timestamp(F.lit("2020-06-01 00:00:00")).alias("start_datetime"))
    facts = facts.select("*", *[F.lit("y").alias(c) for c in ("encounter_class", "encounter_code", "reason_code")], F.lit(1.5).alias("total_claim_cost"))
    found = k_anonymous_encounters(facts, patients).collect()
    assert len(found) == 100 and len({r.research_id for r in found}) == 25
    assert {(r.age_from, r.age_to) for r in found} in ({(44, 56), (57, 70)}, {(44, 57), (58, 70)}, {(44, 55), (56, 70)})
    assert all(r.states == [None] and r.genders == ["x"] for r in found)
