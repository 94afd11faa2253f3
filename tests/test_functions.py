import datetime as dt

import pytest
from pyspark.sql import functions as F

from vaultline.functions.columns import cast_as, from_epoch_micros, parse_boolean, units_between
from vaultline.functions.dates import calendar


def test_epoch_micros_ignore_session_zone(spark):
    df = spark.createDataFrame([("1704419936287000",), ("999999999999999",), (None,)], "m string")
    got = [r[0] for r in df.select(from_epoch_micros("m")).collect()]
    assert got == [dt.datetime(2024, 1, 5, 1, 58, 56, 287000), dt.datetime(2001, 9, 9, 1, 46, 39, 999999), None]


def test_epoch_micros_in_a_dst_gap(spark):
    # 2024-03-10 02:30 does not exist in New York; a zoneless instant keeps it.
    m = str((dt.datetime(2024, 3, 10, 2, 30) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1))
    got = spark.createDataFrame([(m,)], "m string").select(from_epoch_micros("m")).first()[0]
    assert got == dt.datetime(2024, 3, 10, 2, 30)


@pytest.mark.parametrize(
    "a,b,unit,expected",
    [
        ("2024-01-01 10:00:59", "2024-01-01 10:01:00", "minute", 1),
        ("2024-01-01 10:01:00", "2024-01-01 10:00:59", "minute", -1),
        ("2024-01-01 09:00:00", "2024-01-01 10:30:00", "minute", 90),
        ("2024-01-01 10:59:00", "2024-01-01 11:00:00", "hour", 1),
        ("2024-01-01 23:59:59", "2024-01-02 00:00:00", "day", 1),
        ("2024-03-10 01:30:00", "2024-03-10 03:30:00", "hour", 2),
    ],
)
def test_units_between_counts_boundaries(spark, a, b, unit, expected):
    df = spark.createDataFrame([(a, b)], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
    )
    assert df.select(units_between("a", "b", unit)).first()[0] == expected


def test_units_between_null(spark):
    df = spark.createDataFrame([(None, "2024-01-01 00:00:00")], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
    )
    assert df.select(units_between("a", "b", "minute")).first()[0] is None


def test_boolean_text(spark):
    df = spark.createDataFrame([("TRUE",), ("False",), ("1",), ("0",), (None,)], "v string")
    assert [r[0] for r in df.select(parse_boolean("v")).collect()] == [True, False, True, False, None]
    bad = spark.createDataFrame([("yes",)], "v string")
    with pytest.raises(Exception):
        bad.select(parse_boolean("v")).collect()
    assert bad.select(parse_boolean("v", strict=False)).first()[0] is None


def test_varchar_length_guard(spark):
    df = spark.createDataFrame([("abc",), ("abcdef",)], "v string")
    with pytest.raises(Exception):
        df.select(cast_as("v", "VARCHAR(5)")).collect()
    assert [r[0] for r in df.select(cast_as("v", "VARCHAR(5)", strict=False)).collect()] == ["abc", None]
    assert [r[0] for r in df.select(cast_as("v", "varchar")).collect()] == ["abc", "abcdef"]


def test_calendar(spark):
    cal = {r["date"]: r for r in calendar(spark).collect()}
    assert len(cal) == 1461
    assert min(cal) == dt.date(2024, 1, 1) and max(cal) == dt.date(2027, 12, 31)
    d = cal[dt.date(2024, 12, 30)]
    assert (d["year"], d["week"], d["day_name"], d["month_name"], d["day_of_week"]) == (2024, 1, "Mon", "Dec", 1)
    sunday = cal[dt.date(2024, 1, 7)]
    assert sunday["day_of_week"] == 0 and sunday["is_weekend"] and not sunday["is_holiday"]
    assert cal[dt.date(2024, 1, 6)]["is_weekend"] and not cal[dt.date(2024, 1, 5)]["is_weekend"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_micros_between_ignores_clock_changes(spark, zone):
    from vaultline.functions.columns import micros_between

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("select timestamp_ntz'2024-03-10 02:30:00' a, timestamp_ntz'2024-03-10 04:00:00.000001' b")
        assert tuple(df.select(micros_between("a", "b"), micros_between("b", "a")).first()) == (5_400_000_001, -5_400_000_001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
