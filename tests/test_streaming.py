"""The streaming jobs: per-encounter version tracking and exactly-once ingest."""


import os

from pyspark.sql import functions as F

from caregrid.entities import ENCOUNTERS
from caregrid.plans import bronze as B
from caregrid.plans import silver as S
from caregrid.sources.tables import Warehouse
from caregrid.streaming import monthly_stream as M
from caregrid.streaming.bronze_stream import ingest_available, stream_load_report

from helpers import row, write_delivery


def test_versions_move_retract_and_ignore_older_rows(spark, workdir):
    patients = spark.createDataFrame([("p",)], "patient_id string")
    steps = [
        ("b1", "p", "2015-01-02T00:00:00Z", "10.00", [(2015, 1, 1, 10.0)]),
        # a resend in a later delivery moves the encounter to another month
        ("b2", "p", "2015-03-02T00:00:00Z", "12.50", [(2015, 3, 1, 12.5)]),
        # a late row of an older delivery does not replace the newer version
        ("b1", "p", "2016-01-02T00:00:00Z", "1.00", [(2015, 3, 1, 12.5)]),
        # an update naming an unknown patient removes the encounter
        ("b3", "ghost", "2015-03-02T00:00:00Z", "3.00", []),
        # the same version again changes nothing
        ("b3", "ghost", "2015-03-02T00:00:00Z", "3.00", []),
    ]
    for number, (batch, patient, start, cost, expected) in enumerate(steps):
        landing = f"{workdir}/landing-{number}"
        write_delivery(landing, "encounters", batch, [row("encounters", id="e1", patient=patient, start=start, total_claim_cost=cost)])
        M.newest_versions(B.bronze_rows(spark, landing, ENCOUNTERS)).write.mode("append").parquet(f"{workdir}/versions")
        got = M.monthly_totals(spark, f"{workdir}/versions", patients).collect()
        assert [(r.year, r.month, r.total_encounters, r.total_cost) for r in got] == expected


def test_streamed_versions_are_ordered_like_silver(spark, workdir):
    rows = [(batch, cost) for batch in ("b1", "b10", "b2", "b", "ä") for cost in ("1.00", "2.00", "3.00")]
    for size in range(1, len(rows) + 1, 3):
        landing = f"{workdir}/landing-{size}"
        for number, (batch, cost) in enumerate(rows[:size]):
            write_delivery(landing, "encounters", batch, [row("encounters", id="e", patient="p", total_claim_cost=cost)], f"{number}.csv")
        bronze = B.bronze_rows(spark, landing, ENCOUNTERS)
        silver = S.clean_child(bronze, ENCOUNTERS).first()
        streamed = M.newest_versions(bronze).select("version.*").first()
        assert (streamed._record_hash, streamed.total_claim_cost) == (silver._record_hash, silver.total_claim_cost)


def test_stream_ingest_loads_each_file_once_across_restarts(spark, workdir):
    arrivals = f"{workdir}/arrivals"
    wh = Warehouse(spark, f"{workdir}/wh", prefix="t_stream")
    write_delivery(arrivals, "encounters", "b1", [row("encounters", id="e1", patient="p1"), row("encounters", id="e1", patient="p1")])
    ingest_available(spark, wh, arrivals, f"{workdir}/ck", [ENCOUNTERS])
    write_delivery(arrivals, "encounters", "b2", [row("encounters", id="e2", patient="p2")])
    # the first delivery's file arrives again under the same name
    write_delivery(arrivals, "encounters", "b1", [row("encounters", id="e1", patient="p1"), row("encounters", id="e1", patient="p1")])
    ingest_available(spark, wh, arrivals, f"{workdir}/ck", [ENCOUNTERS])
    got = {r._batch_id: r.records for r in stream_load_report(spark, wh, [ENCOUNTERS]).collect()}
    assert got == {"b1": 2, "b2": 1}
    brz = B.read_bronze(wh, ENCOUNTERS)
    assert brz.where(F.col("_record_hash").isNull()).count() == 0 and brz.count() == 3


def test_monthly_stream_equals_batch_totals(spark, workdir):
    arrivals = f"{workdir}/arrivals"
    patients = spark.createDataFrame([("p1",), ("p2",)], "patient_id string")
    versions = f"{workdir}/versions"
    write_delivery(arrivals, "encounters", "b1", [
        row("encounters", id="e1", patient="p1", start="2015-01-02T00:00:00Z", total_claim_cost="10.00"),
        row("encounters", id="e2", patient="p2", start="2015-01-05T00:00:00Z", total_claim_cost="5.01"),
    ])
    q = M.start_monthly_encounter_stream(spark, versions, arrivals, f"{workdir}/ck")
    q.awaitTermination()
    write_delivery(arrivals, "encounters", "b2", [
        row("encounters", id="e1", patient="p1", start="2015-02-02T00:00:00Z", total_claim_cost="7.00"),
        row("encounters", id="e2", patient="ghost", start="2015-01-05T00:00:00Z"),
    ])
    q = M.start_monthly_encounter_stream(spark, versions, arrivals, f"{workdir}/ck")
    q.awaitTermination()
    write_delivery(arrivals, "encounters", "b10", [
        row("encounters", id="e1", patient="p1", start="2015-03-02T00:00:00Z", total_claim_cost="9.00"),
    ])
    M.start_monthly_encounter_stream(spark, versions, arrivals, f"{workdir}/ck").awaitTermination()
    # b10 sorts before b2, so e1 keeps its version of b2
    assert [tuple(r) for r in M.monthly_totals(spark, versions, patients).collect()] == [(2015, 2, "February", 1, 7.0, 7.0)]
    later = patients.union(spark.createDataFrame([("ghost",)], "patient_id string"))
    months = [(r.month, r.total_encounters) for r in M.monthly_totals(spark, versions, later).collect()]
    assert months == [(1, 1), (2, 1)]


def test_monthly_stream_keeps_no_second_copy_of_all_encounters(spark, workdir):
    """A micro-batch writes its own encounters only, once."""
    for batch in ("b1", "b2"):
        write_delivery(f"{workdir}/arrivals", "encounters", batch, [row("encounters", id=f"{batch}-e", patient="p1"), row("encounters", id=f"{batch}-e", patient="p1")])
        M.start_monthly_encounter_stream(spark, f"{workdir}/versions", f"{workdir}/arrivals", f"{workdir}/ck").awaitTermination()
    assert sorted(r[0] for r in spark.read.parquet(f"{workdir}/versions").select("encounter_id").collect()) == ["b1-e", "b2-e"]
    assert not os.path.exists(f"{workdir}/ck/state")


def test_batch_and_stream_loads_share_a_bronze_table_and_late_files_count(spark, workdir):
    landing, arrivals = f"{workdir}/landing", f"{workdir}/arrivals"
    wh = Warehouse(spark, f"{workdir}/wh", prefix="t_mixed")
    write_delivery(landing, "encounters", "b1", [row("encounters", id="e1"), row("encounters", id="e2")])
    B.bronze_load(spark, wh, landing, [ENCOUNTERS])
    write_delivery(arrivals, "encounters", "b2", [row("encounters", id="e3")])
    write_delivery(arrivals, "encounters", "b3", [row("encounters", id="e4")])
    for folder, _, files in os.walk(f"{arrivals}/encounters/batch_id=b3"):
        for name in files:
            os.utime(f"{folder}/{name}", (0, 10**9))
    ingest_available(spark, wh, arrivals, f"{workdir}/ckpt", [ENCOUNTERS])
    # the streamed delivery lands again, with one more row
    write_delivery(landing, "encounters", "b2", [row("encounters", id="e3"), row("encounters", id="e5")])
    for _ in range(2):
        report = B.resume_bronze_load(spark, wh, landing, "b2", [ENCOUNTERS])
        assert [r.records for r in report.collect()] == [2]
    assert sorted(r.id for r in B.read_bronze(wh, ENCOUNTERS).collect()) == ["e1", "e2", "e3", "e4", "e5"]
