"""Silver tables, checks and figures on a few made-up rows whose results were worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from caregrid.entities import ENTITIES
from caregrid.operators.ordering import limit_rows, sort_rows
from caregrid.operators.transforms import stamp_ingest, stamp_processed
from caregrid.plans import bronze as B
from caregrid.plans import gold as G
from caregrid.plans import kpis as K
from caregrid.plans import marts as M
from caregrid.plans import quality as Q
from caregrid.plans import silver as S
from caregrid.sources.tables import Warehouse

from helpers import row, write_delivery

NOW = dt.datetime(2024, 5, 6, 23, 30, tzinfo=dt.timezone(dt.timedelta(hours=-2)))


def rows(df):
    return [tuple(r) for r in df.collect()]


def silver(spark, workdir, feed, delivered, patients=("p1", "p2")):
    for batch, cells in delivered.items():
        write_delivery(workdir, feed, batch, [row(feed, **c) for c in cells])
    spec = next(e for e in ENTITIES if e.name == feed)
    known = spark.createDataFrame([(p,) for p in patients], "patient_id string")
    return S.slv_child(B.bronze_rows(spark, workdir, spec), known, spec)


def test_silver_medications(spark, workdir):
    kept = {"patient": "p1", "code": "m", "description": "  Drug a ", "base_cost": "1.5", "start": "2020-01-01T00:00:00Z"}
    got = silver(spark, workdir, "medications", {"b1": [kept, kept, {"patient": "p1"}, {"code": "m"}, {"patient": "x", "code": "m"}]})
    assert rows(got.select("patient_id", "medication_code", "medication_description", "base_cost")) == [("p1", "m", "Drug a", 1.5)] * 2


def test_silver_allergies_are_trimmed_and_immunizations_are_not(spark, workdir):
    cells = {"b1": [{"patient": "p2", "code": "c", "description": " nuts "}, {"patient": "p2", "description": "d"}, {"patient": "x", "code": "c"}]}
    allergies = silver(spark, f"{workdir}/a", "allergies", cells)
    assert rows(allergies.select("patient_id", "allergy_code", "allergy_description")) == [("p2", "c", "nuts")]
    immunizations = silver(spark, f"{workdir}/i", "immunizations", cells)
    assert rows(immunizations.select("patient_id", "immunization_code", "immunization_description")) == [("p2", "c", " nuts ")]


def test_silver_care_plans_keep_the_newest_version_of_known_patients(spark, workdir):
    first = [{"id": "1", "patient": "p1", "description": "old"}, {"id": "2", "patient": "p1"}, {"id": "3", "patient": "x"}, {"patient": "p1"}, {"id": "4"}]
    second = [{"id": "1", "patient": "p2", "description": " new "}, {"id": "2", "patient": "x"}]
    got = silver(spark, workdir, "careplans", {"b1": first, "b2": second})
    assert rows(got.select("careplan_id", "patient_id", "careplan_description", "careplan_code")) == [("1", "p2", " new ", None)]


def test_facts_of_medications_procedures_and_immunizations(spark):
    dim = spark.createDataFrame([(7, "p1")], "patient_key int, patient_id string")
    for spec in ENTITIES:
        if spec.name in ("medications", "procedures", "immunizations"):
            values = {c: F.lit(None).cast(t) for c, t in spec.silver_types.items()}
            values |= {"patient_id": F.lit("p1"), "base_cost": F.lit(2.5), spec.required[1]: F.lit("c")}
            slv = spark.range(1).select(*[values[c].alias(c) for c in spec.silver_columns])
            fact = G.fact(slv, dim, spec)
            assert fact.columns == list(spec.fact_columns)
            assert rows(fact.select("patient_key", "patient_id", "base_cost", spec.required[1])) == [(7, "p1", 2.5, "c")]


def test_stamps(spark):
    df = spark.range(1)
    got = stamp_ingest(df, "b9", NOW, F.lit("file")).first()
    assert (got._ingest_date, got._source_file, got._batch_id) == (dt.date(2024, 5, 7), "file", "b9")
    seconds = stamp_processed(df, NOW).select(F.unix_timestamp("silver_processed_timestamp")).first()[0]
    assert seconds == NOW.timestamp() == stamp_ingest(df, "b9", NOW, F.lit("file")).select(F.unix_timestamp("_ingest_timestamp")).first()[0]


def test_query_results_are_stored_and_replaced(spark, workdir):
    wh = Warehouse(spark, workdir, prefix="t_hand")
    assert rows(wh.materialize_query("SELECT 1 AS a", "analytics", "t")) == [(1,)]
    assert rows(wh.materialize_query("SELECT a + 1 AS b, 'x' AS c FROM t_hand_analytics.t", "analytics", "t")) == [(2, "x")]
    assert rows(spark.table("t_hand_analytics.t")) == [(2, "x")]


def test_sorting_and_limits(spark):
    df = spark.createDataFrame([(2,), (None,), (3,), (1,)], "v int")
    assert [v for v, in rows(sort_rows(df, [F.col("v").desc_nulls_last()]))] == [3, 2, 1, None]
    assert [v for v, in rows(limit_rows(df, 2, order_by=[F.col("v").asc_nulls_last()]))] == [1, 2]


def test_checks_of_every_layer(spark):
    patients = spark.createDataFrame([("p1", "Ann", "A"), ("p2", "Bob", "B")], "patient_id string, first_name string, last_name string")
    children = spark.createDataFrame([("p1",), ("p1",), ("x",), (None,)], "patient_id string")
    orphans = [Q.orphan_medications, Q.orphan_observations, Q.orphan_encounters]
    assert [rows(count(children, patients)) for count in orphans] == [[(2,)]] * 3
    visits = spark.createDataFrame([("e1", "p1"), ("e1", "p1"), ("e2", "p1"), ("e3", "x")], "encounter_id string, patient_id string")
    assert rows(Q.duplicate_encounters(visits)) == [("e1", 2)]
    listed = visits.withColumns({c: F.lit(c) for c in ("encounter_class", "start_datetime", "encounter_description")})
    names = Q.patient_encounters(patients, listed).select("patient_id", "first_name", "last_name", "encounter_id")
    assert sorted(rows(names)) == [("p1", "Ann", "A", "e1"), ("p1", "Ann", "A", "e1"), ("p1", "Ann", "A", "e2")]
    sizes = {e.name: spark.range(n) for n, e in enumerate(ENTITIES)}
    assert rows(Q.bronze_record_counts(sizes)) == [(e.name, n) for n, e in enumerate(ENTITIES)]
    gold = {name: spark.range(n) for n, name in enumerate(["dim_patient", "dim_date", *[e.fact for e in ENTITIES if e.fact]])}
    assert dict(rows(Q.gold_record_counts(gold))) == {name: n for n, name in enumerate(gold)}


def test_quality_summary_counts_filled_ids_and_codes(spark):
    def table(spec, n):
        return spark.range(n + 2).select(F.when(F.col("id") > 0, F.lit("v")).alias(spec.checked))

    summary = Q.silver_quality_summary({e.name: table(e, n) for n, e in enumerate(ENTITIES)})
    assert [r[:3] for r in rows(summary)] == [(e.name, n + 2, n + 1) for n, e in enumerate(ENTITIES)]


def test_ranked_lists(spark):
    drugs = spark.createDataFrame([("b",), ("a",), ("c",), ("b",), (None,), ("a",)], "medication_description string")
    assert rows(K.kpi_top_medications(drugs, 3)) == [("a", 2), ("b", 2), ("c", 1)]
    steps = spark.createDataFrame([("b ",), ("b",), ("b",), ("a",)], "procedure_description string")
    assert rows(K.kpi_top_procedures(steps, 2)) == [("b", 2), ("a", 1)]
    schema = "patient_id string, first_name string, last_name string, healthcare_expenses double, gender string, race string, ethnicity string"
    people = [("p3", "c", "c", None, "F", "w", " x"), ("p2", "b", "b", 5.0, "M", None, "x"), ("p1", "a", "a", 5.0, "F", "w", "x"), ("p4", "d", "d", 9.0, None, None, "x")]
    dim = spark.createDataFrame(people, schema)
    assert [r.patient_id for r in K.kpi_top_patients_by_expenses(dim, 3).collect()] == ["p4", "p1", "p2"]
    assert rows(K.kpi_total_patients(dim)) == [(4,)]
    assert rows(K.kpi_patients_by_gender(dim)) == [("F", 2), ("M", 1), (None, 1)]
    assert rows(K.kpi_patients_by_race(dim)) == [("w", 2), (None, 2)]
    assert rows(K.kpi_patients_by_ethnicity(dim)) == [("x", 3), (" x", 1)]
    visits = spark.createDataFrame([("p2", "1"), ("p1", "2"), ("p3", "3"), ("p3", "4")], "patient_id string, encounter_id string")
    assert rows(K.kpi_top_patients_by_encounters(visits, 2)) == [("p3", 2), ("p1", 1)]


def test_medication_mart_adds_exact_costs_per_code_and_description(spark):
    sold = [("m", "a", 0.1), ("m", "a", 0.2), ("m", "b", None), (None, "a", 1.005)]
    facts = spark.createDataFrame(sold, "medication_code string, medication_description string, total_cost double")
    assert rows(M.read_top_medications(M.top_medications(facts))) == [("m", "a", 2, 0.3), ("m", "b", 1, None), (None, "a", 1, 1.01)]
