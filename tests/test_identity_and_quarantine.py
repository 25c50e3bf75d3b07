"""Persons behind patient ids, and the whereabouts of every delivered row, on rows made up for the tests."""

import random
from collections import Counter

from pyspark.sql import functions as F

from caregrid.entities import ENCOUNTERS, ENTITIES
from caregrid.plans import bronze as B
from caregrid.plans.identity import patient_identity_clusters
from caregrid.plans.pipeline import silver_refresh
from caregrid.plans.quarantine import set_aside, silver_quarantine
from caregrid.sources.tables import Warehouse

from helpers import patient_row, row, write_delivery


def persons(spark, landing, rows):
    """``rows``: id, birth date, made-up ssn, first and last name."""
    cells = [patient_row(i, birthdate=b or "", ssn=s or "", first=f or "", last=n or "") for i, b, s, f, n in rows]
    write_delivery(landing, "patients", "b1", cells)
    found = patient_identity_clusters(B.bronze_rows(spark, landing, next(e for e in ENTITIES if e.name == "patients"))).collect()
    assert len(found) == len({r.patient_id for r in found})
    return {r.patient_id: (r.person_id, r.id_count) for r in found}


def by_hand(rows):
    group = {r[0]: r[0] for r in rows}
    clean = lambda v: (v or "").strip(" ").lower()
    for a in rows:
        for b in rows:
            ssn = clean(a[2]) and clean(a[2]) == clean(b[2])
            name = clean(a[3]) and clean(a[4]) and (clean(a[3]), clean(a[4])) == (clean(b[3]), clean(b[4]))
            if a[1] and a[1] == b[1] and (ssn or name):
                pair = {group[a[0]], group[b[0]]}
                group = {k: min(pair) if v in pair else v for k, v in group.items()}
    sizes = Counter(group.values())
    return {k: (v, sizes[v]) for k, v in group.items()}


def test_persons_match_comparing_all_pairs(spark, workdir):
    rng = random.Random(3)
    pick = lambda *values: rng.choice(values)
    rows = [
        (f"p{i:03}", pick("2000-01-01", "2000-01-02", None), pick(None, *[f"s{rng.randrange(60)}"] * 2), pick("Ann", " ann ", "Änn", None), f"n{rng.randrange(40)}")
        for i in range(120)
    ]
    got = persons(spark, workdir, rows)
    assert got == by_hand(rows) and len({p for p, _ in got.values()}) not in (1, 120)


def test_a_chain_of_a_thousand_ids_and_a_very_common_name(spark, workdir):
    day = "1990-05-05"
    chain = [(f"c{i:04}", day, f"s{i // 2}", f"f{(i + 1) // 2}", "x") for i in range(1000)]
    common = [(f"d{i:04}", day, None, "Kim", "Lee") for i in range(1500)]
    got = persons(spark, workdir, chain + common + [("e", None, "s1", "Kim", "Lee")])
    assert all(got[c[0]] == ("c0000", 1000) for c in chain) and all(got[d[0]] == ("d0000", 1500) for d in common)
    assert got["e"] == ("e", 1)


def test_every_delivered_row_is_accounted_for(spark, workdir):
    landing = f"{workdir}/landing"
    for e in ENTITIES:
        if e.name not in ("patients", "encounters", "conditions"):
            write_delivery(landing, e.name, "b1", [])
    write_delivery(landing, "patients", "b1", [patient_row("p1"), patient_row("p2"), patient_row("p2"), patient_row("  "), patient_row("")])
    write_delivery(landing, "patients", "b2", [patient_row("p1", city="new")])
    visits = [("e1", "p1"), ("e2", "ghost"), ("", "p1"), ("e3", ""), ("", ""), ("e4", "p2"), ("e4", "p2"), ("e4", "p2")]
    write_delivery(landing, "encounters", "b1", [row("encounters", id=i, patient=p) for i, p in visits])
    write_delivery(landing, "encounters", "b2", [row("encounters", id="e1", patient="ghost")])
    found = [("p1", "c"), ("p1", "c"), ("", "c"), ("p1", ""), ("ghost", "c"), ("", "")]
    write_delivery(landing, "conditions", "b1", [row("conditions", patient=p, code=c) for p, c in found])
    wh = Warehouse(spark, f"{workdir}/wh", register=False)
    B.bronze_load(spark, wh, landing)
    silver_refresh(spark, wh)
    got = {(r.table_name, r._batch_id, r.outcome): r.records for r in silver_quarantine(wh).collect()}
    assert got == {
        ("patients", "b1", "missing id"): 2,
        ("patients", "b1", "superseded"): 2,
        ("patients", "b1", "accepted"): 1,
        ("patients", "b2", "accepted"): 1,
        ("encounters", "b1", "missing id"): 2,
        ("encounters", "b1", "missing patient"): 1,
        ("encounters", "b1", "superseded"): 3,
        ("encounters", "b1", "unknown patient"): 1,
        ("encounters", "b1", "accepted"): 1,
        ("encounters", "b2", "unknown patient"): 1,
        ("conditions", "b1", "missing patient"): 2,
        ("conditions", "b1", "missing code"): 1,
        ("conditions", "b1", "unknown patient"): 1,
        ("conditions", "b1", "accepted"): 2,
    }
    stored = wh.read("silver", "quarantine_encounters")
    assert stored.count() == 8 and stored.where(F.col("outcome") == "superseded").select("id", "_record_hash").count() == 3
    for e in ENTITIES:
        assert sum(n for (t, _, o), n in got.items() if (t, o) == (e.name, "accepted")) == wh.read("silver", e.silver_table).count()


def test_rows_sent_once_are_not_shuffled_to_be_accounted_for(spark, workdir):
    """However many columns a row has, only its id and patient travel to find what silver left out."""
    bronze = spark.createDataFrame([], ENCOUNTERS.bronze_schema)
    patients = spark.createDataFrame([], "patient_id string")
    small = {"_unknown_encounters": "patient_id string", "_repeated_encounters": "id string"}
    kept = []

    def keep(name, rows):
        kept.append(name)
        assert set(rows.columns) <= {"id", "patient_id"}
        return spark.createDataFrame([], small[name])

    assert set_aside(bronze, patients, ENCOUNTERS, keep).columns == [*bronze.columns, "outcome"]
    assert sorted(kept) == ["_repeated_encounters", "_unknown_encounters"]
