"""Physical plans stay on the JVM, spread work across tasks and push filters into scans."""

import datetime as dt

from caregrid.plans import gold as G
from caregrid.plans import kpis as K
from caregrid.sources.tables import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_workers_in_the_warehouse_plans(spark, workdir):
    pats = spark.createDataFrame([(f"p{i}", "b1", f"h{i}") for i in range(50)], "id string, _batch_id string, _record_hash string")
    fe = spark.createDataFrame([("e", 1, "p1", dt.datetime(2015, 1, 1), "x", 1.0)],
                               "encounter_id string, patient_key int, patient_id string, start_datetime timestamp, "
                               "encounter_class string, total_claim_cost double")
    for df in (K.kpi_cost_by_class(fe), K.kpi_monthly_encounters(fe, G.dim_date(spark)), K.patient_360(
            spark.createDataFrame([(1, "p1")], "patient_key int, patient_id string"),
            {t: fe.selectExpr("patient_key", "total_claim_cost", "start_datetime") for _, t in K.PATIENT_360_KINDS})):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert pats.count() == 50


def test_calendar_is_broadcast(spark):
    fe = spark.createDataFrame([("e", dt.datetime(2015, 1, 1))], "encounter_id string, start_datetime timestamp")
    plan = _plan(K.kpi_yearly_encounters(fe, G.dim_date(spark)))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_surrogate_keys_never_move_patient_rows_into_one_task(spark, workdir):
    wh = Warehouse(spark, workdir, prefix="t_plan")
    ids = spark.range(0, 2000).selectExpr("concat('p', CAST(id AS STRING)) AS patient_id")
    attrs = ids.selectExpr("patient_id", *[f"CAST(NULL AS STRING) AS {c}" for c in (
        "first_name", "middle_name", "last_name", "marital_status", "race", "ethnicity", "gender", "city", "state",
        "county", "zip_code")], "CAST(NULL AS DATE) AS birth_date", "CAST(NULL AS DATE) AS death_date",
        "CAST(NULL AS DOUBLE) AS latitude", "CAST(NULL AS DOUBLE) AS longitude",
        "CAST(NULL AS DOUBLE) AS healthcare_expenses", "CAST(NULL AS DOUBLE) AS healthcare_coverage",
        "CAST(NULL AS INT) AS income")
    seen = []

    def materialize(df):
        seen.append(_plan(df))
        wh.overwrite(df, "gold", "_ranked")
        return wh.read("gold", "_ranked")

    dim = G.dim_patient(attrs, materialize)
    assert "SinglePartition" not in seen[0] and "rangepartitioning" in seen[0].lower()
    final = _plan(dim)
    # the only single-partition step is the window over per-partition counts, which is broadcast
    assert "Window" in final and "BroadcastExchange" in final
    assert sorted(r.patient_key for r in dim.collect()) == list(range(1, 2001))


def test_filters_reach_the_parquet_scan(spark, workdir):
    wh = Warehouse(spark, workdir, prefix="t_push")
    wh.overwrite(spark.createDataFrame([("e1", "p1", "b1", "h")], "id string, patient string, _batch_id string, _record_hash string"),
                 "bronze", "x")
    df = wh.read("bronze", "x").where("patient IS NOT NULL").select("id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(patient)]" in plan and "ReadSchema: struct<id:string,patient:string>" in plan



def test_hot_patient_is_split_across_tasks_in_fact_joins(spark):
    """With broadcasting off (as for a dimension too large to broadcast), the fact join
    splits the partition of a patient holding most rows instead of giving it to one task."""
    from caregrid.operators import lookup_surrogate_key

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        facts = spark.range(0, 20000).selectExpr(
            "CASE WHEN id % 3 = 0 THEN CAST(id % 50 AS STRING) ELSE 'hot' END AS patient_id", "id AS v")
        dim = spark.range(0, 50).selectExpr("CAST(id AS STRING) AS patient_id", "CAST(id AS INT) AS patient_key") \
            .union(spark.createDataFrame([("hot", 99)], "patient_id string, patient_key int"))
        joined = lookup_surrogate_key(facts, dim)
        assert len(joined.collect()) == 20000
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan and "SortMergeJoin" in plan
        assert "skew=true" in plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
