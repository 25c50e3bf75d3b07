"""Bronze, silver and gold jobs on small delivered files built by the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from caregrid.entities import ENCOUNTERS, PATIENTS, entity
from caregrid.operators.joins import enforce_reference, lookup_surrogate_key
from caregrid.plans import bronze as B
from caregrid.plans import gold as G
from caregrid.plans import pipeline as P
from caregrid.plans import silver as S
from caregrid.sources.tables import Warehouse

from helpers import patient_row, row, write_delivery

NOW = dt.datetime(2024, 5, 6, 7, 8, 9, tzinfo=dt.timezone.utc)


def _landing(workdir):
    landing = f"{workdir}/landing"
    # made-up patients: blank and padded ids, dirty gender/state/race text
    write_delivery(landing, "patients", "b1", [
        patient_row("", first="blank"),
        patient_row(" ", first="spaces"),
        patient_row(" p1", first="padded", gender=" m", state="ma ", race=" White", ethnicity=" x"),
        patient_row("p1", first="first", city="old", gender="F "),
        patient_row("p2", first="two", income="12"),
    ])
    write_delivery(landing, "patients", "b2", [patient_row("p1", first="first", city="new", gender="f")])
    write_delivery(landing, "encounters", "b1", [
        row("encounters", id="e1", patient="p1", encounterclass=" Wellness ", total_claim_cost="10.00"),
        row("encounters", id="e2", patient="p2", encounterclass="wellness", total_claim_cost="10.01"),
        row("encounters", id="e3", patient="p2"),
        row("encounters", id="", patient="p1"),
        row("encounters", id="e4", patient=""),
        row("encounters", id="e5", patient="nobody"),
    ])
    # a resend of e3 names an unknown patient: the encounter disappears
    write_delivery(landing, "encounters", "b2", [row("encounters", id="e3", patient="ghost")])
    write_delivery(landing, "conditions", "b1", [
        row("conditions", patient="p1", code="c1", description=" X "),
        row("conditions", patient="p1", code="c1", description=" X "),
        row("conditions", patient="p1", code="", description="no code"),
        row("conditions", patient="p2", code="c2", encounter="unknown-encounter"),
    ])
    write_delivery(landing, "procedures", "b1", [row("procedures", patient="p1", code="9", description=" X ")])
    write_delivery(landing, "observations", "b1", [row("observations", patient="p2", description=" X ", units=" mg")])
    return landing


def _build(spark, workdir):
    landing = _landing(workdir)
    wh = Warehouse(spark, f"{workdir}/wh", prefix="t_layers")
    report = B.bronze_load(spark, wh, landing, now=NOW)
    return landing, wh, report


def test_bronze_keeps_every_row_with_lineage(spark, workdir):
    _, wh, report = _build(spark, workdir)
    got = {(r.table_name, r._batch_id): r.records for r in report.collect()}
    assert got[("patients", "b1")] == 5 and got[("patients", "b2")] == 1 and got[("encounters", "b1")] == 6
    brz = B.read_bronze(wh, PATIENTS)
    assert brz.columns == PATIENTS.raw_columns + ["_ingest_timestamp", "_ingest_date", "_source_file", "_batch_id",
                                                  "_record_hash"]
    first = brz.where(F.col("_batch_id") == "b2").first()
    assert first._ingest_timestamp == NOW.replace(tzinfo=None) and first._ingest_date == dt.date(2024, 5, 6)
    assert first._source_file.endswith(".csv")
    assert brz.where(F.col("id").isNull()).count() == 1  # the empty id cell reads back as NULL


def test_silver_rules(spark, workdir):
    _, wh, _ = _build(spark, workdir)
    pats = S.slv_patients(B.read_bronze(wh, PATIENTS), NOW)
    by_id = {r.patient_id: r for r in pats.collect()}
    assert set(by_id) == {" p1", "p1", "p2"}
    assert (by_id[" p1"].gender, by_id[" p1"].state, by_id[" p1"].race, by_id[" p1"].ethnicity) == ("M", "MA", "White", " x")
    assert by_id["p1"].city == "new" and by_id["p1"]._batch_id == "b2" and by_id["p1"].gender == "F"
    assert by_id["p2"].income == 12
    enc = S.slv_encounters(B.read_bronze(wh, ENCOUNTERS), pats)
    assert enc.columns[:2] == ["patient_id", "encounter_id"]
    got = {r.encounter_id: r.encounter_class for r in enc.collect()}
    assert got == {"e1": "wellness", "e2": "wellness"}
    cond = S.slv_conditions(B.read_bronze(wh, "conditions"), pats)
    assert sorted((r.condition_code, r.condition_description) for r in cond.collect()) == [
        ("c1", "X"), ("c1", "X"), ("c2", None)]
    proc = S.slv_procedures(B.read_bronze(wh, "procedures"), pats).first()
    assert proc.procedure_description == " X "
    obs = S.slv_observations(B.read_bronze(wh, "observations"), pats).first()
    assert (obs.observation_code, obs.observation_description, obs.units) == (None, "X", "mg")


def test_patient_upsert_equals_rebuild(spark, workdir):
    _, wh, _ = _build(spark, workdir)
    brz = B.read_bronze(wh, PATIENTS)
    before = S.slv_patients(brz.where("_batch_id = 'b1'"), NOW)
    merged = S.upsert_patients(before, brz.where("_batch_id = 'b2'"), NOW)
    again = S.upsert_patients(merged, brz.where("_batch_id = 'b2'"), NOW)
    full = S.slv_patients(brz, NOW)
    cols = [c for c in full.columns if c not in ("_source_file",)]
    assert merged.select(cols).exceptAll(full.select(cols)).count() == 0
    assert again.count() == full.count() == merged.count()


def test_encounter_upsert_deletes_when_update_names_unknown_patient(spark, workdir):
    _, wh, _ = _build(spark, workdir)
    pats = S.slv_patients(B.read_bronze(wh, PATIENTS), NOW)
    brz = B.read_bronze(wh, ENCOUNTERS)
    before = S.slv_encounters(brz.where("_batch_id = 'b1'"), pats)
    assert "e3" in {r.encounter_id for r in before.collect()}
    merged = S.upsert_encounters(before, brz.where("_batch_id = 'b2'"), pats)
    full = S.slv_encounters(brz, pats)
    assert sorted(r.encounter_id for r in merged.collect()) == sorted(r.encounter_id for r in full.collect()) == ["e1", "e2"]


def test_gold_dimension_and_facts(spark, workdir):
    _, wh, _ = _build(spark, workdir)
    pats = S.slv_patients(B.read_bronze(wh, PATIENTS), NOW)
    dim = G.dim_patient(pats)
    assert [(r.patient_id, r.patient_key) for r in dim.orderBy("patient_key").collect()] == [
        (" p1", 1), ("p1", 2), ("p2", 3)]
    assert dim.columns[:4] == ["patient_key", "patient_id", "birth_date", "death_date"]
    enc = S.slv_encounters(B.read_bronze(wh, ENCOUNTERS), pats)
    fe = G.fact_encounter(enc, dim)
    assert fe.columns[:3] == ["encounter_id", "patient_key", "patient_id"] and fe.count() == 2
    day = G.dim_date(spark).where("full_date = DATE'2010-01-01'").first()
    assert tuple(day)[1:] == (20100101, 2010, 1, 1, "January", 53, 1, 6, "Friday")


def test_resume_after_partial_load_loads_each_row_once(spark, workdir):
    landing = _landing(workdir)
    write_delivery(landing, "encounters", "b2", [row("encounters", id="e9", patient="p1")], name="part-0001.csv")
    wh = Warehouse(spark, f"{workdir}/wh2", prefix="t_resume")
    B.load_feed(spark, wh, landing, ENCOUNTERS, ["b1"])
    partial = B.bronze_rows(spark, landing, ENCOUNTERS, ["b2"]).where(F.col("_source_file").endswith("part-0000.csv"))
    wh.append(partial, "bronze", ENCOUNTERS.bronze_table, ["_batch_id"])
    wh.append(partial, "bronze", ENCOUNTERS.bronze_table, ["_batch_id"])  # a retried half: doubled rows
    report = {r.table_name: r.records for r in B.resume_bronze_load(spark, wh, landing, "b2").collect()}
    assert report["encounters"] == 2 and report["patients"] == 1 and report["conditions"] == 0
    enc = B.read_bronze(wh, ENCOUNTERS)
    assert enc.where("_batch_id = 'b2'").count() == 2 and enc.where("_batch_id = 'b1'").count() == 6
    again = {r.table_name: r.records for r in B.resume_bronze_load(spark, wh, landing, "b2").collect()}
    assert again == report


def test_merging_a_patients_delivery_equals_a_full_rebuild_downstream(spark, workdir):
    from caregrid.plans import pipeline as PL

    _, wh, _ = _build(spark, workdir)
    brz = B.read_bronze(wh, PATIENTS)
    wh.overwrite(S.slv_patients(brz.where("_batch_id = 'b1'"), NOW), "silver", "slv_patients")
    PL.silver_refresh(spark, wh, NOW, rebuild_patients=False)
    PL.gold_refresh(spark, wh)
    merged = PL.merge_patients_delivery(spark, wh, "b2", NOW)

    full = Warehouse(spark, f"{workdir}/full", prefix="t_full")
    B.bronze_load(spark, full, f"{workdir}/landing", now=NOW)
    PL.silver_refresh(spark, full, NOW)
    PL.gold_refresh(spark, full)
    lineage = ["_source_file", "_ingest_timestamp", "silver_processed_timestamp"]
    want = full.read("silver", "slv_patients").drop(*lineage)
    assert merged.drop(*lineage).exceptAll(want).count() == 0 and want.exceptAll(merged.drop(*lineage)).count() == 0
    for t in ("dim_patient", "fact_encounter", "fact_condition"):
        a, b = wh.read("gold", t), full.read("gold", t)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, t


def test_encounter_deliveries_merge_in_any_order(spark, workdir):
    landing = f"{workdir}/landing"
    wh = Warehouse(spark, f"{workdir}/wh", prefix="t_any_order")
    write_delivery(landing, "patients", "b1", [patient_row("p1")])
    write_delivery(landing, "encounters", "b1", [row("encounters", id="e1", patient="p1", code="old"), row("encounters", id="e2", patient="p1", code="only")])
    write_delivery(landing, "encounters", "b2", [row("encounters", id="e1", patient="p1", code="new")])
    report = B.bronze_load(spark, wh, landing, [PATIENTS, ENCOUNTERS])
    assert {(r.table_name, r._batch_id): r.records for r in report.collect()} == {("patients", "b1"): 1, ("encounters", "b1"): 2, ("encounters", "b2"): 1}
    patients = S.slv_patients(B.read_bronze(wh, PATIENTS))
    wh.overwrite(patients, "silver", "slv_patients")
    wh.overwrite(S.slv_encounters(B.read_bronze(wh, ENCOUNTERS).limit(0), patients), "silver", "slv_encounters")
    for batch in ("b2", "b1"):
        merged = P.merge_encounters_delivery(spark, wh, batch)
    assert sorted((r.encounter_id, r.encounter_code) for r in merged.collect()) == [("e1", "new"), ("e2", "only")]


def test_a_patients_delivery_without_new_ids_leaves_facts_alone(spark, workdir):
    landing = f"{workdir}/landing"
    wh = Warehouse(spark, f"{workdir}/wh", prefix="t_no_new_ids")
    write_delivery(landing, "patients", "b1", [patient_row("p1", gender="f"), patient_row("p2", gender="m")])
    write_delivery(landing, "encounters", "b1", [row("encounters", id="e1", patient="p2")])
    P.warehouse_full_run(spark, wh, landing)
    facts = wh.read("gold", "fact_encounter").inputFiles()
    write_delivery(landing, "patients", "b2", [patient_row("p2", gender="x")])
    B.bronze_load(spark, wh, landing, [PATIENTS], ["b2"])
    P.merge_patients_delivery(spark, wh, "b2")
    assert {r.patient_id: r.gender for r in wh.read("gold", "dim_patient").collect()} == {"p1": "F", "p2": "X"}
    assert wh.read("gold", "fact_encounter").inputFiles() == facts


def test_tables_are_stored_compactly(spark, workdir):
    wh = Warehouse(spark, workdir, register=False)
    wh.overwrite(spark.range(3), "silver", "replaced")
    wh.append(spark.range(3).selectExpr("id", "'b1' AS day"), "bronze", "grown", ["day"])
    files = [f for _, _, names in os.walk(workdir) for f in names if f.endswith(".parquet")]
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_sparse_feeds_meet_patients_without_a_broadcast(spark):
    patients = spark.createDataFrame([("p1", 1), ("p2", 2)], "patient_id string, patient_key int")
    rows = spark.createDataFrame([("p1",), ("p3",), (None,)], "patient_id string")
    for feed in P.SPARSE_FEEDS:
        known = P._to_join(patients, entity(feed))
        for joined in (enforce_reference(rows, known, "patient_id"), lookup_surrogate_key(rows, known)):
            assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
            assert [r.patient_id for r in joined.collect()] == ["p1"]


def test_rows_are_not_shuffled_to_check_their_patients(spark, workdir):
    """Made-up conditions of known, unknown and missing patients; patients count as too many to broadcast."""
    rows = [row("conditions", patient=p, code="c") for p in ("p1", "p2", "p2", "nobody", "")]
    write_delivery(workdir, "patients", "b1", [patient_row("p1"), patient_row("p2")])
    write_delivery(workdir, "conditions", "b1", rows)
    wh = Warehouse(spark, f"{workdir}/wh", register=False)
    patients = S.slv_patients(B.bronze_rows(spark, workdir, PATIENTS), NOW)
    bronze = B.bronze_rows(spark, workdir, entity("conditions"))
    unknown = P._scratch(wh, "silver", "_unknown")(S.unknown_patients(bronze, patients))
    assert [r.patient_id for r in unknown.collect()] == ["nobody"]
    checked = S.slv_child(bronze, patients, "conditions", unknown)
    assert "Exchange hashpartitioning" not in checked._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.patient_id for r in checked.collect()) == ["p1", "p2", "p2"]
    assert sorted(checked.collect()) == sorted(S.slv_child(bronze, patients, "conditions").collect())
