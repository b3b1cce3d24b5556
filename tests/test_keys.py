"""Row-key expressions: validity, record keys, partitions and time-zone independence."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellflow.functions import keys as K
from cellflow.functions import text as X

# Made-up keys covering every defect kind the validator must catch.
KEYS = [
    (b"2024-01-31 23:59:59", True),
    (b"2024-02-29 00:00:00", True),
    (b"2023-02-29 00:00:00", False),
    (b"2024-02-30 10:00:00", False),
    (b"2024-01-01 24:00:00", False),
    (b"2024-01-01T10:00:00", False),
    (b"2024-01-01 10:00:00.5", False),
    (b"2024-01-01 10:00:00#x", False),
    (b"2024-1-01 10:00:00", False),
    (b"2024-01-01 10:00:00 ", False),
    (b"2024-01-01 10:00:00\n", False),
    ("２024-01-01 10:00:00".encode(), False),
    (b"2024-01-01 10:00:0\xff", False),
    (b"", False),
]


def test_key_validity(spark):
    df = spark.createDataFrame([(bytearray(k),) for k, _ in KEYS], "raw binary")
    out = df.select(K.is_valid_key(X.decode_utf8(F.col("raw"))).alias("ok")).collect()
    assert [r.ok for r in out] == [ok for _, ok in KEYS]


def test_bad_key_reasons(spark):
    rows = [(bytearray(b"2024-01-01 10:00:0\xff"),), (bytearray(b"2024-01-01T10:00:00"),), (bytearray(b"2024-02-30 10:00:00"),), (bytearray(b"2024-02-28 10:00:00"),)]
    df = spark.createDataFrame(rows, "raw binary")
    out = df.select(K.bad_key_reason(F.col("raw"), X.decode_utf8(F.col("raw"))).alias("r")).collect()
    assert [r.r for r in out] == ["not_utf8", "bad_shape", "bad_value", None]


def test_record_key_and_partition(spark):
    df = spark.createDataFrame([("2024-01-31 23:59:59",)], "k string")
    row = df.select(
        K.record_key(F.col("k")).alias("rk"),
        K.partition_path(F.col("k")).alias("m"),
        K.partition_path(F.col("k"), "day").alias("d"),
    ).first()
    assert (row.rk, row.m, row.d) == ("2024-01-31_23-59-59", "2024-01", "2024-01-31")
    with pytest.raises(ValueError):
        K.partition_path(F.col("k"), "week")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_key_ts_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00",)], "k string")
        got = df.select(K.key_ts(F.col("k")).alias("t")).first().t
        assert got == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_bounds_in_task_zone(spark, zone):
    from cellflow.operators import tasks as T

    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        tasks = spark.createDataFrame(
            [
                (1, dt.datetime(2024, 3, 10, 7, 30, 0, 999999, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 10, 12, 0, tzinfo=dt.timezone.utc), "America/New_York"),
                (2, dt.datetime(2024, 1, 1, 0, 0, 1, 500000, tzinfo=dt.timezone.utc), dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc), None),
            ],
            "task_id long, range_start timestamp, range_end timestamp, zone string",
        )
        got = {r.task_id: (r.start_key, r.end_key) for r in T.format_row_keys(tasks).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[1] == ("2024-03-10 03:30:00", "2024-03-10 08:00:00")
    assert got[2] == ("2024-01-01 00:00:01", "2024-01-02 00:00:00")


def test_decode_replaces_each_invalid_run(spark):
    df = spark.createDataFrame([(bytearray(b"a\xffb"),), (bytearray(b"25\xb0C"),), (bytearray(b""),), (bytearray("é ✓".encode()),)], "v binary")
    out = df.select(X.decode_utf8(F.col("v")).alias("t"), X.invalid_byte_count(F.col("v")).alias("n")).collect()
    assert [r.t for r in out] == ["a�b", "25�C", "", "é ✓"]
    assert [r.n for r in out] == [1, 1, 0, 0]


def test_numeric_values(spark):
    vals = [" 12.5\n", "-3e2", "NaN", "1,5", "", "+.5", "007"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    out = [r.x for r in df.select(X.numeric_value(F.col("t")).alias("x")).collect()]
    assert out == [12.5, -300.0, None, None, None, None, 7.0]
