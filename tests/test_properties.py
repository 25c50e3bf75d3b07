"""Property tests: operators agree with a plain-Python model on random inputs."""

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from caregrid.functions.hashing import record_hash_expr
from caregrid.operators import assign_surrogate_key, newest_version

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
TEXT = st.text(alphabet=st.sampled_from(["a", "B", " ", "\t", " ", "é", "ß", "9", "|"]), max_size=4)

ROWS = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.sampled_from(["b1", "b2", "b3"]),
              st.sampled_from(["h1", "h2"]), st.one_of(st.none(), TEXT)),
    min_size=1, max_size=40,
)


def _py_newest(rows):
    best = {}
    for r in rows:
        key = (tuple(-ord(c) for c in r[1]), r[2], (r[3] is not None, r[3] or ""))
        if r[0] not in best or key < best[r[0]][0]:
            best[r[0]] = (key, r)
    return sorted(v[1] for v in best.values())


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 5))
def test_newest_version_matches_model(spark, rows, parts):
    df = spark.createDataFrame(rows, "id string, _batch_id string, _record_hash string, v string").repartition(parts)
    got = sorted(tuple(r) for r in newest_version(df, "id").collect())
    assert got == _py_newest(rows)


@SETTINGS
@given(ids=st.sets(TEXT.filter(lambda s: s != ""), min_size=1, max_size=60), parts=st.integers(1, 6))
def test_surrogate_keys_match_code_point_order(spark, ids, parts):
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r.id: r.k for r in assign_surrogate_key(df, "id", "k", partitions=parts).collect()}
    assert got == {s: n + 1 for n, s in enumerate(sorted(ids))}


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), TEXT), st.one_of(st.none(), TEXT)), min_size=1, max_size=20))
def test_record_hash_matches_model(spark, rows):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    got = [r[0] for r in spark.createDataFrame(rows, schema).select(record_hash_expr(schema)).collect()]
    want = [hashlib.sha256("||".join(x for x in r if x is not None).encode("utf-8")).hexdigest() for r in rows]
    assert got == want
