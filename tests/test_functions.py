import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from caregrid.functions.hashing import record_hash_expr
from caregrid.functions.money import exact_avg, exact_sum, round_money

ABC = T.StructType([T.StructField(c, T.StringType()) for c in "abc"])


def test_hash_skips_nulls_so_null_position_collides(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], ABC)
    hashes = [r[0] for r in df.select(record_hash_expr(ABC)).collect()]
    assert hashes[0] == hashes[1] == "23360994fdaa608ee91c88e2901c2e83d5322dc145fafebe06e4d9036d5d1e28"


def test_hash_text_forms(spark):
    schema = T.StructType(
        [T.StructField("d", T.DateType()), T.StructField("t", T.TimestampType()),
         T.StructField("x", T.DoubleType()), T.StructField("i", T.IntegerType()), T.StructField("s", T.StringType())]
    )
    row = (dt.date(2020, 1, 2), dt.datetime(2020, 1, 2, 3, 4, 5, 120000, tzinfo=dt.timezone.utc), 1.0e7, 7, " x\t")
    df = spark.createDataFrame([row], schema)
    got = df.select(record_hash_expr(schema)).first()[0]
    want = df.select(F.sha2(F.lit("2020-01-02||2020-01-02 03:04:05.12||1.0E7||7|| x\t"), 256)).first()[0]
    assert got == want


def test_hash_renders_timestamps_in_utc_whatever_the_session_zone(spark):
    schema = T.StructType([T.StructField("t", T.TimestampType())])
    df = spark.createDataFrame([(dt.datetime(2020, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc),)], schema)
    want = df.select(F.sha2(F.lit("2020-01-02 03:04:05"), 256)).first()[0]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(record_hash_expr(schema)).first()[0] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_money_rounds_half_away_from_zero_on_exact_decimals(spark):
    df = spark.createDataFrame([(10.00,), (10.01,), (None,)], "x double")
    row = df.agg(round_money(exact_sum(F.col("x"))).alias("s"), round_money(exact_avg(F.col("x"))).alias("a")).first()
    assert (row.s, row.a) == (20.01, 10.01)
    # 1.005 as a stored double is 1.00499999...; its decimal text form rounds up
    assert df.sparkSession.createDataFrame([(1.005,)], "x double").agg(
        round_money(exact_sum(F.col("x")))).first()[0] == 1.01
    empty = spark.createDataFrame([], "x double")
    assert empty.agg(round_money(exact_sum(F.col("x")))).first()[0] is None


def test_utc_text_in_an_hour_that_a_clock_change_skips(spark):
    from caregrid.functions.calendar import utc_wall_clock

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = spark.sql("SELECT timestamp_micros(1583634600000000) AS t, timestamp_micros(-1) AS u")
        got = at.select(utc_wall_clock(at.t).cast("string"), utc_wall_clock(at.u).cast("string")).first()
        assert tuple(got) == ("2020-03-08 02:30:00", "1969-12-31 23:59:59.999999")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
