import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from caregrid.operators import (
    assign_surrogate_key,
    attach_lineage,
    date_spine,
    dedupe_by_key,
    duplicate_keys,
    enforce_reference,
    find_orphans,
    newest_version,
    require_not_blank,
    standardize_text,
    summarize_by,
    top_k,
    union_labeled,
)


def test_standardize_text_trims_ascii_spaces_only(spark):
    df = spark.createDataFrame([(" m", "ma ", " White", " x", "a "), (None, None, None, None, None)],
                               "g string, s string, r string, e string, t string")
    out = standardize_text(df, {"g": "upper", "s": "upper", "r": "trim", "t": "lower"}).collect()
    assert tuple(out[0]) == ("M", "MA", "White", " x", "a ")
    assert tuple(out[1]) == (None,) * 5


def test_require_not_blank_keeps_values_untrimmed(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), (" p1",), ("p1",), ("\t",)], "id string")
    assert sorted(r.id for r in require_not_blank(df, ["id"]).collect()) == ["\t", " p1", "p1"]


def test_newest_version_prefers_later_batch_then_smaller_hash(spark):
    df = spark.createDataFrame(
        [("k", "b1", "aa", "old"), ("k", "b2", "ff", "new-big-hash"), ("k", "b2", "0a", "new"),
         ("j", "b1", "zz", "only")],
        "id string, _batch_id string, _record_hash string, v string",
    )
    got = {r.id: r.v for r in newest_version(df, "id").collect()}
    assert got == {"k": "new", "j": "only"}


def test_dedupe_tie_is_independent_of_partitioning(spark):
    rows = [("k", "b1", "h", str(i)) for i in range(20)]
    df = spark.createDataFrame(rows, "id string, _batch_id string, _record_hash string, v string")
    picks = {newest_version(df.repartition(n), "id").first().v for n in (1, 3, 7)}
    assert picks == {"0"}
    assert dedupe_by_key(df, ["id"]).count() == 1


def test_semi_join_keeps_each_child_once(spark):
    child = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "patient_id string, v int")
    parent = spark.createDataFrame([("a",), ("a",)], "patient_id string")
    kept = enforce_reference(child, parent, "patient_id")
    assert kept.columns[0] == "patient_id"
    assert sorted(r.v for r in kept.collect()) == [1, 2]
    assert sorted(r.v for r in find_orphans(child, parent, "patient_id").collect()) == [3, 4]


def test_attach_lineage_gives_one_row_per_bronze_match(spark):
    df = spark.createDataFrame([("p1",)], "patient_id string")
    bronze = spark.createDataFrame([("p1", "b1", "f1", None), ("p1", "b2", "f2", None)],
                                   "Id string, _batch_id string, _source_file string, _ingest_timestamp timestamp")
    assert attach_lineage(df, bronze, "patient_id", "Id").count() == 2


def test_surrogate_keys_follow_binary_order_at_any_partition_count(spark):
    ids = ["p1", "p10", "p2", " x", "X", "x"]
    df = spark.createDataFrame([(i,) for i in ids], "patient_id string")
    for n in (1, 2, 5):
        got = {r.patient_id: r.k for r in assign_surrogate_key(df.repartition(3), "patient_id", "k", partitions=n).collect()}
        assert got == {" x": 1, "X": 2, "p1": 3, "p10": 4, "p2": 5, "x": 6}


def test_surrogate_keys_equal_a_global_row_number(spark):
    rnd = random.Random(7)
    ids = list({"".join(rnd.choice("aAbB 9é") for _ in range(rnd.randint(1, 6))) for _ in range(3000)})
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = assign_surrogate_key(df, "id", "k", partitions=6)
    want = df.withColumn("k", F.row_number().over(Window.orderBy("id")))
    assert got.count() == len(ids)
    assert got.exceptAll(want.select("id", F.col("k").cast("int"))).count() == 0
    keys = sorted(r.k for r in got.collect())
    assert keys == list(range(1, len(ids) + 1))


def test_summaries_and_top_k(spark):
    df = spark.createDataFrame([("c", 10.0), ("c", 10.01), ("c", None), (None, 5.0)], "cls string, x double")
    got = {r.cls: tuple(r)[1:] for r in summarize_by(df, ["cls"], "x", "n", "total", "avg").collect()}
    assert got == {"c": (3, 20.01, 10.01), None: (1, 5.0, 5.0)}
    words = spark.createDataFrame([(chr(ord("k") - i), 1) for i in range(11)] + [(None, 1)], "w string, n long")
    assert [r.w for r in top_k(words, "n", 10, ["w"]).collect()] == [chr(ord("a") + i) for i in range(10)]


def test_duplicates_union_and_spine(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "k string")
    assert [tuple(r) for r in duplicate_keys(df, ["k"]).collect()] == [("a", 2)]
    u = union_labeled([("x", df.limit(1)), ("y", df.limit(1))])
    assert u.columns == ["table_name", "k"] and u.count() == 2
    assert date_spine(spark, "2010-01-01", "2030-12-31").count() == 7670
