"""KPIs, marts and quality checks on small hand-built gold and silver rows."""

import datetime as dt


from caregrid.plans import gold as G
from caregrid.plans import kpis as K
from caregrid.plans import marts as M
from caregrid.plans import quality as Q

UTC = dt.timezone.utc
FE_SCHEMA = ("encounter_id string, patient_key int, patient_id string, start_datetime timestamp, "
             "encounter_class string, total_claim_cost double")


def _fe(spark, rows):
    return spark.createDataFrame(rows, FE_SCHEMA)


def test_calendar_drops_outside_and_null_starts(spark):
    starts = [dt.datetime(2009, 12, 31, 23, 0, tzinfo=UTC), dt.datetime(2010, 1, 1, tzinfo=UTC),
              dt.datetime(2031, 1, 1, tzinfo=UTC), None]
    fe = _fe(spark, [(f"e{i}", 1, "p", s, "x", 1.0) for i, s in enumerate(starts)])
    dd = G.dim_date(spark)
    assert K.kpi_total_encounters(fe).first()[0] == 4
    assert [tuple(r) for r in K.kpi_yearly_encounters(fe, dd).collect()] == [(2010, 1)]
    assert [tuple(r) for r in K.kpi_monthly_encounters(fe, dd).collect()] == [(2010, 1, "January", 1)]
    facts = {t: spark.createDataFrame([], f"{c} timestamp") for t, c in K.CALENDAR_FACTS}
    facts["fact_condition"] = spark.createDataFrame([], "condition_start_date date")
    facts["fact_encounter"] = fe
    gaps = K.calendar_gap_report(facts, G.CALENDAR_START, G.CALENDAR_END)
    row = gaps.where("table_name = 'fact_encounter'").first()
    assert tuple(row)[1:] == (4, 1, 1, 1, 1)


def test_utc_day_ignores_session_zone(spark):
    fe = _fe(spark, [("e", 1, "p", dt.datetime(2015, 3, 31, 23, 30, tzinfo=UTC), "x", 1.0)])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert [tuple(r)[:2] for r in K.kpi_monthly_encounters(fe, G.dim_date(spark)).collect()] == [(2015, 3)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_cost_kpis_and_empty_input(spark):
    fe = _fe(spark, [("a", 1, "p", None, "c", 10.00), ("b", 1, "p", None, "c", 10.01), ("c", 1, "p", None, "c", None)])
    assert [tuple(r) for r in K.kpi_cost_by_class(fe).collect()] == [("c", 3, 20.01, 10.01)]
    empty = fe.limit(0)
    assert K.kpi_total_encounters(empty).first()[0] == 0
    assert K.kpi_total_cost(empty).first()[0] is None
    assert K.kpi_average_encounter_cost(empty).first()[0] is None
    gold = {t: spark.createDataFrame([], "x int") for t in
            ("dim_patient", "fact_condition", "fact_medication", "fact_procedure", "fact_immunization")}
    gold["fact_encounter"] = empty
    kpis = {r.kpi_name: r.kpi_value for r in M.healthcare_kpis(gold).collect()}
    assert kpis["Total Healthcare Cost"] == 0.0 and kpis["Total Encounters"] == 0.0 and len(kpis) == 7


def test_ties_and_description_under_two_codes(spark):
    rows = [("p", 1, None, None, None, f"c{i}", chr(ord("k") - i)) for i in range(11)]
    rows += [("p", 1, None, None, None, "z1", "Same"), ("p", 1, None, None, None, "z2", "Same")]
    fc = spark.createDataFrame(rows, "patient_id string, patient_key int, encounter_id string, "
                                     "condition_start_date date, condition_end_date date, condition_code string, "
                                     "condition_description string")
    top = [r.condition_description for r in K.kpi_top_conditions(fc).collect()]
    assert top[0] == "Same" and top[1:] == [chr(ord("a") + i) for i in range(9)]
    same = M.top_conditions(fc).where("condition_description = 'Same'").count()
    assert same == 2


def test_change_detection_classifies_each_delivery(spark):
    # made-up deliveries of one id: new, unchanged resend, changed, then a set change
    rows = [("x", "b1", "h1"), ("x", "b1", "h1"), ("x", "b2", "h1"), ("x", "b3", "h2"),
            ("x", "b4", "h2"), ("x", "b4", "h3"), ("y", "b2", "h9"), (None, "b1", "h0")]
    df = spark.createDataFrame(rows, "id string, _batch_id string, _record_hash string")
    out = Q.record_change_detection({"patients": df, "encounters": df.limit(0), "careplans": df.limit(0)})
    got = {(r.record_id, r._batch_id): r.change_type for r in out.collect()}
    assert got == {("x", "b1"): "new", ("x", "b2"): "unchanged", ("x", "b3"): "changed",
                   ("x", "b4"): "changed", ("y", "b2"): "new"}


def test_checks_find_planted_defects(spark):
    patients = spark.createDataFrame([("p1",), ("p1",), ("p2",)], "patient_id string")
    assert [tuple(r) for r in Q.duplicate_patients(patients).collect()] == [("p1", 2)]
    child = spark.createDataFrame([("p1",), ("nobody",), (None,), ("nobody",)], "patient_id string")
    assert Q.orphan_conditions(child, patients).first()[0] == 3
    silver = {name: spark.createDataFrame([("a", None), ("", "b")], "patient_id string, x string")
              for name in ("patients",)}
    assert Q.patient_id_completeness(silver["patients"]).first().asDict() == {"total_patients": 2, "patients_with_id": 2}


def test_quantiles_and_distinct_estimates(spark):
    rows = [(f"e{i}", 1, f"p{i % 37}", dt.datetime(2015, 1, 1 + i % 28, tzinfo=UTC), "amb", float(i)) for i in range(1, 1001)]
    rows.append(("n", 1, "p", None, "none", None))
    fe = _fe(spark, rows)
    q = {r.encounter_class: r for r in K.claim_cost_quantiles_by_class(fe).collect()}
    assert q["amb"].costed == 1000 and abs(q["amb"].p50 - 500) <= 10 and abs(q["amb"].p99 - 990) <= 10
    assert q["none"].costed == 0 and q["none"].p50 is None
    est = K.approx_distinct_patients_by_month(fe, G.dim_date(spark)).collect()
    assert [(r.year, r.month) for r in est] == [(2015, 1)] and abs(est[0].patients - 37) <= 37 * 0.05


def test_numeric_profile_parses_exactly_and_counts_unparsed(spark):
    obs = spark.createDataFrame(
        [("c", "mg", "numeric", " 12.5"), ("c", "mg", "numeric", "7.5"), ("c", "mg", "numeric", "not recorded"),
         ("c", "mg", "text", "9"), ("d", None, "numeric", None)],
        "observation_code string, units string, value_type string, observation_value string")
    got = {r.observation_code: tuple(r)[2:] for r in K.observation_numeric_profile(obs).collect()}
    assert got == {"c": (3, 2, 7.5, 12.5, 10.0), "d": (1, 0, None, None, None)}


def test_payer_share_and_provider_patients(spark):
    rows = [("e1", 1, "hot", dt.datetime(2015, 1, 2, tzinfo=UTC), 10.00, 4.00, "pay", "prov"),
            ("e2", 1, "hot", dt.datetime(2015, 1, 3, tzinfo=UTC), 10.01, None, "pay", "prov"),
            ("e3", 2, "p2", dt.datetime(2015, 1, 4, tzinfo=UTC), None, 1.00, "pay", "prov")]
    fe = spark.createDataFrame(rows, "encounter_id string, patient_key int, patient_id string, start_datetime timestamp, "
                                     "total_claim_cost double, payer_coverage double, payer_id string, provider_id string")
    dd = G.dim_date(spark)
    share = K.payer_cost_share(fe, dd).first()
    assert tuple(share) == ("pay", 2015, 3, 20.01, 5.0, 6.0)
    util = K.provider_utilization(fe, dd).first()
    assert tuple(util) == ("prov", 2015, 1, 3, 2, 20.01)
