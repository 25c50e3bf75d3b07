"""Taking deliveries one by one against full runs, on small deliveries made up for the tests."""

from collections import Counter

import pytest

from caregrid.entities import CHILD_ENTITIES, ENCOUNTERS, ENTITIES
from caregrid.plans import bronze as B
from caregrid.plans.pipeline import GOLD_TABLES, MART_TABLES, warehouse_full_run
from caregrid.sources import tables
from caregrid.sources.tables import Warehouse
from caregrid.streaming.bronze_stream import ingest_available

from helpers import patient_row, row, write_delivery

CLOCK = {"silver_processed_timestamp", "_source_file", "_ingest_timestamp"}
TABLES = [("silver", e.silver_table) for e in ENTITIES] + [("silver", "silver_quality_summary"), ("silver", "silver_integrity")]
TABLES += [("gold", t) for t in GOLD_TABLES if t != "dim_date"] + [("analytics", t) for t in MART_TABLES]

#: Per delivery: patients with their city, encounters with patient and cost, and the patients of the other feeds' rows.
DELIVERIES = {
    "b1": ([("p1", "A"), ("p5", "A")], [("e1", "p1", 10), ("e2", "p2", 5), ("e3", "nobody", 1)], ["p1", "p2", "p2", ""]),
    # no new patient: keys stay; a resend names a patient who is not known yet
    "b2": ([("p1", "B")], [("e1", "ghost", 20), ("e4", "p5", 7)], ["p5", "ghost"]),
    "b3": ([("p2", "C"), ("ghost", "C"), ("", "C")], [("e2", "p2", 6)], ["p1"]),
    # an old delivery that arrives last
    "b0": ([("p1", "Z"), ("p0", "Z")], [("e1", "p1", 99), ("e0", "p0", 3)], ["p0", "nobody"]),
}


def deliver(landing, batch):
    patients, encounters, others = DELIVERIES[batch]
    write_delivery(landing, "patients", batch, [patient_row(p, city=c) for p, c in patients])
    visits = [row("encounters", id=e, patient=p, total_claim_cost=cost, start="2015-01-02T00:00:00Z") for e, p, cost in encounters]
    write_delivery(landing, "encounters", batch, visits)
    for e in CHILD_ENTITIES:
        if e is not ENCOUNTERS:
            key = {"id": f"{batch}x"} if e.key else {}
            write_delivery(landing, e.name, batch, [row(e.name, patient=p, code="c", **key) for p in others])


def contents(wh, layer, table):
    df = wh.read(layer, table)
    return Counter(map(tuple, df.select(sorted(set(df.columns) - CLOCK)).collect()))


def assert_equal_tables(wh, full):
    for layer, table in TABLES:
        assert contents(wh, layer, table) == contents(full, layer, table), table


def test_a_stopped_load_and_a_stream_of_the_same_delivery_count_once(spark, workdir):
    """In either order, and with rows whose record hashes are equal because NULLs are skipped."""
    visits = [row("encounters", id="e1", patient="p"), row("encounters", id="e2", code="x"), row("encounters", id="e2", description="x")]
    for first in ("load", "stream"):
        landing, wh = f"{workdir}/{first}/landing", Warehouse(spark, f"{workdir}/{first}/wh", register=False)
        write_delivery(landing, "encounters", "b1", visits[:1], "1.csv")
        write_delivery(landing, "encounters", "b1", visits[1:], "2.csv")
        stopped = B.bronze_rows(spark, landing, ENCOUNTERS).where("_source_file LIKE '%/1.csv'")
        if first == "load":
            wh.append(stopped, B.BRONZE, ENCOUNTERS.bronze_table, B.PARTITION)
        ingest_available(spark, wh, landing, f"{workdir}/{first}/ckpt", [ENCOUNTERS])
        if first == "stream":
            wh.append(stopped, B.BRONZE, ENCOUNTERS.bronze_table, B.PARTITION)
        for _ in range(2):
            got = B.read_bronze(wh, ENCOUNTERS).select("id", "code", "description").collect()
            assert Counter(map(tuple, got)) == Counter([("e1", None, None), ("e2", "x", None), ("e2", None, "x")])
            assert [r.records for r in B.resume_bronze_load(spark, wh, landing, "b1", [ENCOUNTERS]).collect()] == [3]


def test_additions_are_read_with_their_version_and_folded_in_time(spark, workdir, monkeypatch):
    monkeypatch.setattr(tables, "MOST_ADDITIONS", 3)
    wh = Warehouse(spark, workdir, prefix="t_additions")
    wh.overwrite(spark.range(1), "silver", "t")
    for i in range(1, 8):
        wh.add(spark.range(i, i + 1), "silver", "t", f"b{i}")
        assert sorted(r.id for r in wh.read("silver", "t").collect()) == list(range(i + 1))
        assert spark.table("t_additions_silver.t").count() == i + 1
        assert wh.has_label("silver", "t", f"b{i}") and not wh.has_label("silver", "t", "b0")
        assert [r.id for r in wh.read_latest_addition("silver", "t").collect()] == [i]
    assert len(wh.current_folders("silver", "t")) <= 5
    wh.overwrite(spark.range(2), "silver", "t")
    assert spark.table("t_additions_silver.t").count() == 2
