"""Periods of unchanged value, readings side by side, changed rows and shared targets, on small made-up tables."""

import datetime as dt

from cellflow.operators import audits as A
from cellflow.operators import series as P
from test_audits import ROWS, SOURCE, TARGETS, _cells, _tasks

READINGS = "source_table string, family string, qualifier string, row_key string, value double"


def _at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_periods_reach_over_days_and_gaps(spark):
    seen = [(1, 0, "on"), (1, 5, "on"), (2, 0, "on"), (5, 0, "on"), (5, 1, "off"), (6, 0, "off"), (6, 2, "on"), (6, 3, "off"), (7, 0, " off")]
    rows = [(f"2024-01-0{d} 0{h}:00:00", "a", 2, v) for d, h, v in seen]
    # Neither an older version, nor a repeated row, nor a bad key ends a period.
    rows += [("2024-01-02 00:00:00", "a", 1, "off"), rows[0], ("2024-01-02T00:00:00", "a", 1, "off")]
    got = P.value_periods(_cells(spark, rows)).collect()
    assert sorted(tuple(r)[3:] for r in got) == [
        (_at(1), _at(5, 1), _at(5), "on", 4),
        (_at(5, 1), _at(6, 2), _at(6), "off", 2),
        (_at(6, 2), _at(6, 3), _at(6, 2), "on", 1),
        (_at(6, 3), _at(7), _at(6, 3), "off", 1),
        (_at(7), None, _at(7), " off", 1),
    ]


def test_moments_see_the_last_reading_of_any_earlier_day(spark):
    readings = [("m", "f", "a", "2024-01-02 06:00:00", 1.0), ("m", "f", "a", "2024-01-04 06:00:00", 2.0), ("m", "f", "b", "2024-01-09 00:00:00", 3.0)]
    keys = ["2024-01-02 05:59:59", "2024-01-02 06:00:00", "2024-01-04 05:00:00", "2024-01-04 07:00:00", "2024-01-08 00:00:00"]
    moments = spark.createDataFrame([(k,) for k in keys + keys[:2]], "row_key string")
    got = P.last_known(moments, spark.createDataFrame(readings, READINGS)).collect()
    assert sorted((r.row_key, r.qualifier, r.value, r.read_at, r.age_s) for r in got) == [
        (keys[1], "a", 1.0, _at(2, 6), 0),
        (keys[2], "a", 1.0, _at(2, 6), 47 * 3600),
        (keys[3], "a", 2.0, _at(4, 6), 3600),
        (keys[4], "a", 2.0, _at(4, 6), 90 * 3600),
    ]
    assert P.last_known(moments.limit(0), spark.createDataFrame(readings, READINGS)).count() == 0


def test_repair_deletes_only_within_the_ranges_of_tasks(spark):
    tasks, fields = _tasks(spark, [(1, 1, 5, ["a", "b.c"])])
    targets = spark.createDataFrame([("d", "t", ["a", "b.c"])], TARGETS)
    stored = [
        ("d", "t", "2024-01", "2024-01-02_00-00-00", "2024-01-02 00:00:00", ["new"]),
        ("d", "t", "2024-01", "2024-01-03_00-00-00", "2024-01-03 00:00:00", [None, "z"]),
        ("d", "t", "2024-01-04", "2024-01-04_12-00-00", "2024-01-04 12:00:00", ["y", None]),
        ("d", "t", "2024-01", "2024-01-05_00-00-00", "2024-01-05 00:00:00", ["outside", None]),
        ("d", "unlisted", "2024-01", "2024-01-04_12-00-00", "2024-01-04 12:00:00", ["y", None]),
    ]
    repair = lambda held: A.repair_targets(_cells(spark, SOURCE), tasks, fields, targets, held)
    once = repair(spark.createDataFrame(stored, ROWS))
    assert sorted(tuple(r)[2:] for r in once.drop("rowKey").collect()) == [
        ("2024-01", "2024-01-02_00-00-00", ["new", None], "kept"),
        ("2024-01", "2024-01-03_00-00-00", ["", "x"], "replaced"),
        ("2024-01", "2024-01-04_12-00-00", ["y", None], "inserted"),
        ("2024-01", "2024-01-05_00-00-00", ["outside", None], "kept"),
    ]
    assert {r.action for r in repair(once).collect()} == {"kept"}
    # A source without cells says nothing about what its targets should hold.
    lost = A.repair_targets(_cells(spark, SOURCE).limit(0), tasks, fields, targets, spark.createDataFrame(stored, ROWS))
    assert lost.count() == 4
