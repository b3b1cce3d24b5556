"""Cell and run jobs on made-up rows with results worked out by hand."""

import datetime as dt

import pytest

from cellflow.operators import cells as C
from cellflow.operators import quality as Q
from cellflow.operators import tasks as T
from cellflow.plans import cell_jobs as CJ
from cellflow.sources.catalog import CELL_SCHEMA

TASK = "task_id long, source_table string, range_start timestamp, range_end timestamp, target_datasource string, target_table string, zone string, deburring boolean, created_at timestamp"
FIELD = "field_id long, task_id long, position int, column_family string, column_field string"


def _cells(spark, rows):
    """Made-up cells of table s:t from (key, family, qualifier, version, value)."""
    return spark.createDataFrame([("s:t", bytearray(k.encode()), f, q, v, bytearray(c.encode())) for k, f, q, v, c in rows], CELL_SCHEMA)


def _tasks(spark, rows):
    """Made-up tasks from (id, source, target, day of creation), all over January 2024."""
    start, end = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    return spark.createDataFrame([(i, s, start, end, "ods", t, None, None, dt.datetime(2024, 3, day)) for i, s, t, day in rows], TASK)


def _fields(spark, lists):
    listed = [(i, pos, q) for i, names in lists.items() for pos, q in enumerate(names)]
    return spark.createDataFrame([(n, i, pos, "m", q) for n, (i, pos, q) in enumerate(listed)], FIELD)


def test_conformed_rows_have_the_fields_in_order(spark):
    rows = spark.createDataFrame([("k1", 5, "b", "unused")], "rowKey string, second int, first string, other string")
    got = C.conform_schema(rows, ["first", "absent", "second"])
    assert got.schema.simpleString() == "struct<rowKey:string,first:string,absent:string,second:string>"
    assert [tuple(r) for r in got.collect()] == [("k1", "b", None, "5")]


def test_pivot_keeps_fields_that_differ_in_case(spark, scratch):
    day = "2024-01-01 00:00:00"
    rows = [(day, "m", "value", 1, "low"), (day, "m", "Value", 1, "old"), (day, "m", "Value", 2, "high"), (day, "m", "rowKey", 1, "r")]
    _cells(spark, rows).write.parquet(f"{scratch}/cell_dump.parquet")
    got = CJ.wide_pivot_all(spark, scratch, source="s:t")
    assert got.columns == ["record_key", "partition_path", "rowKey", "m:Value", "m:rowKey", "m:value"]
    assert [tuple(r) for r in got.collect()] == [("2024-01-01_00-00-00", "2024-01", day, "high", "r", "low")]


def test_range_scan_reads_only_the_months_of_its_range(spark, scratch):
    keys = ["2023-12-31 23:59:59", "2024-01-01 00:00:00", "2024-01-31 10:00:00", "2024-02-01 00:00:00", "2024-03-01 00:00:00"]
    _cells(spark, [(k, "m", "v", 1, "x") for k in keys]).write.parquet(f"{scratch}/cell_dump.parquet")
    clean = CJ.load_cells(spark, scratch)
    for start, stop, want in [(keys[1], keys[3], keys[1:3]), (keys[0], keys[2], keys[:2]), ("2024", "2024-02-01 00:00:01", keys[1:4])]:
        assert sorted(r.row_key for r in C.range_scan(clean, "s:t", start, stop).collect()) == want
    scan = C.range_scan(clean, "s:t", keys[1], keys[2])._jdf.queryExecution().executedPlan().collectLeaves().head()
    filters = scan.partitionFilters().mkString("\n")
    assert "partition_path" in filters and ">= 2024-01)" in filters and "<= 2024-01-31 10:00:00)" in filters


def test_value_quantiles_of_few_values_are_exact(spark):
    rows = [(f"2024-01-01 00:00:{n:02d}", "m", "v", 1, str(n)) for n in range(50)]
    rows += [("2024-01-01 00:00:49", "m", "v", 2, "1000"), ("2024-01-02 00:00:00", "m", "v", 1, "text"), ("no time", "m", "v", 1, "7")]
    assert [tuple(r) for r in Q.approx_value_quantiles(_cells(spark, rows)).collect()] == [("s:t", "m", "v", 50, 0.0, 24.0, 1000.0)]


def test_mismatch_counts_later_valid_lists_only(spark):
    # Task 1 has no source, so task 2 creates the target; 4 has no source either, 5 repeats a name.
    tasks = _tasks(spark, [(1, "none", "t", 1), (2, "s:t", "t", 2), (3, "s:t", "t", 3), (4, "none", "t", 4), (5, "s:t", "t", 5)])
    fields = _fields(spark, {1: ["b"], 2: ["a"], 3: ["a"], 4: ["b"], 5: ["b", "B"]})
    sources = spark.createDataFrame([("s:t",)], "source_table string")
    assert [tuple(r) for r in T.schema_mismatch(tasks, fields, sources).collect()] == [(4, ["a"], ["b"])]
