import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from caregrid.sources.feeds import list_deliveries, read_deliveries, read_typed_csv
from caregrid.sources.tables import Warehouse


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


SCHEMA = T.StructType(
    [T.StructField("d", T.DateType()), T.StructField("x", T.DoubleType()), T.StructField("i", T.IntegerType()),
     T.StructField("s", T.StringType())]
)


def test_permissive_parsing_keeps_rows(spark, workdir):
    path = os.path.join(workdir, "f.csv")
    _write(path, "D,X,I,S\nbad,x,7.5, keep \n2020-01-02,1.5,3\n2020-01-03,2.5,4,a,extra\n,,,\"\"\n")
    rows = read_typed_csv(spark, path, SCHEMA).collect()
    assert len(rows) == 4
    assert tuple(rows[0]) == (None, None, None, " keep ")
    assert tuple(rows[1]) == (dt.date(2020, 1, 2), 1.5, 3, None)  # short row padded
    assert tuple(rows[2]) == (dt.date(2020, 1, 3), 2.5, 4, "a")  # extra cell dropped
    assert tuple(rows[3]) == (None, None, None, "")  # empty cells are NULL, a quoted empty text is none


def test_columns_bind_by_position(spark, workdir):
    path = os.path.join(workdir, "g.csv")
    _write(path, "x,extra,y\n1,E,2\n")
    schema = T.StructType([T.StructField("x", T.StringType()), T.StructField("y", T.StringType())])
    assert tuple(read_typed_csv(spark, path, schema).first()) == ("1", "E")
    with pytest.raises(Exception):
        read_typed_csv(spark, path, schema, {"enforceSchema": "false"}).collect()


def test_deliveries_carry_their_label(spark, workdir):
    schema = T.StructType([T.StructField("a", T.StringType())])
    _write(os.path.join(workdir, "feed", "batch_id=007", "p.csv"), "A\nx\ny\n")
    _write(os.path.join(workdir, "feed", "batch_id=b2", "p.csv"), "A\nz\n")
    assert list_deliveries(spark, workdir, "feed") == ["007", "b2"]
    rows = read_deliveries(spark, workdir, "feed", schema).collect()
    assert sorted((r["a"], r["_delivery"]) for r in rows) == [("x", "007"), ("y", "007"), ("z", "b2")]
    only = read_deliveries(spark, workdir, "feed", schema, ["b2"]).collect()
    assert [(r["a"], r["_delivery"]) for r in only] == [("z", "b2")]
    assert only[0]["_source_file"].endswith("p.csv")


def test_versioned_tables_replace_and_allow_self_read(spark, workdir):
    wh = Warehouse(spark, workdir, prefix="t_versions")
    wh.overwrite(spark.createDataFrame([(1,), (2,)], "v int"), "silver", "t")
    cur = wh.read("silver", "t")
    wh.overwrite(cur.where("v > 1").selectExpr("v * 10 AS v"), "silver", "t")
    assert [r.v for r in wh.read("silver", "t").collect()] == [20]
    assert [r.v for r in spark.table("t_versions_silver.t").collect()] == [20]


def test_partitioned_append_and_partition_replace(spark, workdir):
    wh = Warehouse(spark, workdir, prefix="t_parts")
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("_batch_id", T.StringType())])
    wh.append(spark.createDataFrame([("x", "b1"), ("y", "b2")], schema), "bronze", "t", ["_batch_id"])
    wh.append(spark.createDataFrame([("y", "b2")], schema), "bronze", "t", ["_batch_id"])
    assert sorted(tuple(r) for r in wh.read_partitioned("bronze", "t", schema).collect()) == [
        ("x", "b1"), ("y", "b2"), ("y", "b2")]
    wh.replace_partitions(spark.createDataFrame([("z", "b2")], schema), "bronze", "t", ["_batch_id"])
    assert sorted(tuple(r) for r in wh.read_partitioned("bronze", "t", schema).collect()) == [
        ("x", "b1"), ("z", "b2")]


def test_uncommitted_version_is_ignored_and_skipped(spark, workdir):
    wh = Warehouse(spark, workdir, prefix="t_commit")
    wh.overwrite(spark.createDataFrame([(1,)], "v int"), "gold", "t")
    # a write that died before its job committed leaves a folder without a success marker
    crashed = os.path.join(workdir, "gold", "t", "v-000002")
    os.makedirs(crashed)
    open(os.path.join(crashed, "part-00000.parquet"), "wb").close()
    assert wh.current_version("gold", "t") == "v-000001"
    assert [r.v for r in wh.read("gold", "t").collect()] == [1]
    wh.overwrite(spark.createDataFrame([(3,)], "v int"), "gold", "t")
    assert wh.current_version("gold", "t") == "v-000003"
    assert [r.v for r in wh.read("gold", "t").collect()] == [3]
    assert os.path.exists(os.path.join(crashed, "part-00000.parquet"))
