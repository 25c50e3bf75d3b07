"""Warehouse invariants over the sample feed tables, written out as delivered files by the test."""

import os

import pytest
from pyspark.sql import functions as F

from caregrid.entities import ENTITIES
from caregrid.plans import gold as G
from caregrid.plans import kpis as K
from caregrid.plans import pipeline as PL
from caregrid.sources.tables import Warehouse

WRITE = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
         "ignoreTrailingWhiteSpace": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@pytest.fixture(scope="module")
def landing(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landing"))
    for e in ENTITIES:
        src = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{e.name}.parquet"))
        src.select(*e.raw_columns, "batch_id").write.options(**WRITE).partitionBy("batch_id").csv(f"{root}/{e.name}")
    return root


def _run(spark, landing, root, partitions):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        wh = Warehouse(spark, root, prefix=f"inv{partitions}")
        PL.warehouse_full_run(spark, wh, landing)
        return wh
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_invariants_hold_and_do_not_depend_on_partitioning(spark, landing, tmp_path):
    wh = _run(spark, landing, str(tmp_path / "a"), 3)
    silver, gold = PL.silver_tables(wh), PL.gold_tables(wh)
    assert silver["patients"].groupBy("patient_id").count().where("count > 1").count() == 0
    assert silver["encounters"].groupBy("encounter_id").count().where("count > 1").count() == 0
    assert silver["careplans"].groupBy("careplan_id").count().where("count > 1").count() == 0
    keys = sorted(r.patient_key for r in gold["dim_patient"].select("patient_key").collect())
    assert keys == list(range(1, silver["patients"].count() + 1))
    for e in ENTITIES:
        if e.fact:
            assert gold[e.fact].count() == silver[e.name].count(), e.fact
    fe, dd = gold["fact_encounter"], gold["dim_date"]
    total = K.kpi_total_encounters(fe).first()[0]
    assert K.kpi_encounters_by_class(fe).agg(F.sum("total_encounters")).first()[0] == total
    yearly = K.kpi_yearly_encounters(fe, dd).agg(F.sum("total_encounters")).first()[0]
    gaps = K.calendar_gap_report(gold, G.CALENDAR_START, G.CALENDAR_END).where("table_name = 'fact_encounter'").first()
    assert yearly == gaps.in_calendar and gaps.in_calendar + gaps.null_time + gaps.before_calendar + gaps.after_calendar == total
    monthly = K.kpi_monthly_encounters(fe, dd).agg(F.sum("total_encounters")).first()[0]
    assert monthly == yearly

    other = _run(spark, landing, str(tmp_path / "b"), 7)
    g2 = PL.gold_tables(other)
    for t in ("dim_patient", "fact_encounter", "fact_observation"):
        assert g2[t].exceptAll(gold[t]).count() == 0 and gold[t].exceptAll(g2[t]).count() == 0, t
    m1 = PL.mart_tables(wh)["monthly_encounters"]
    m2 = PL.mart_tables(other)["monthly_encounters"]
    assert m1.exceptAll(m2).count() == 0 and m2.exceptAll(m1).count() == 0
