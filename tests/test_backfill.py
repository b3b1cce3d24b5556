"""Backfill runs: ledger events, failures, empty ranges, reruns and clamping."""

import datetime as dt
import os

import pytest
from cellflow.plans import run_jobs as RJ

CELLS = "source_table string, row_key binary, family string, qualifier string, version long, cell_value binary"


def _cells(spark):
    # Made-up cells: two valid keys with two versions, one bad key, a value that is not UTF-8.
    rows = [
        ("s:t", b"2024-01-01 00:00:00", "m", "value", 1, b"1"),
        ("s:t", b"2024-01-01 00:00:00", "m", "value", 5, b"2"),
        ("s:t", b"2024-01-01 00:00:00", "d", "status", 2, b"ok"),
        ("s:t", b"2024-01-01 05:59:59", "m", "value", 3, b"\xff7"),
        ("s:t", b"2024-01-01 06:00:00", "m", "value", 4, b"9"),
        ("s:t", b"2024-01-01 01:00:00#x", "m", "value", 6, b"bad"),
        ("s:t", b"2024-02-01 00:00:00", "m", "value", 7, b"feb"),
    ]
    return spark.createDataFrame([(s, bytearray(k), f, q, v, bytearray(c)) for s, k, f, q, v, c in rows], CELLS)


FLOW = "task_id long, source_table string, range_start timestamp, range_end timestamp, target_datasource string, target_table string, zone string, deburring boolean, created_at timestamp"
FIELD = "field_id long, task_id long, position int, column_family string, column_field string"


def _config(spark, tasks, fields):
    """Made-up task tables; ``tasks`` has (task_id, target_table, zone), ``fields`` (task_id, family, qualifier)."""
    rows = [(i, "s:t", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 6), "ods", t, z, None, dt.datetime(2024, 3, 1)) for i, t, z in tasks]
    listed = [(n, i, n, f, q) for n, (i, f, q) in enumerate(fields)]
    return spark.createDataFrame(rows, FLOW), spark.createDataFrame(listed, FIELD)


def test_configured_task_runs_in_its_zone_and_field_order(spark, scratch):
    # 2024-01-01 00:00 UTC is 05:00 on the wall clock of this zone.
    tasks, fields = _config(spark, [(4, "t", "Asia/Tashkent"), (5, "u", None)], [(4, "d", "status"), (4, "m", "value"), (5, "m", "value")])
    tasks.write.parquet(f"{scratch}/flow_tasks.parquet")
    fields.write.parquet(f"{scratch}/task_fields.parquet")
    _cells(spark).write.parquet(f"{scratch}/cell_dump.parquet")
    rows = sorted(tuple(r) for r in RJ.run_configured(spark, scratch).collect())
    assert rows == [
        ("2024-01", "2024-01-01_05-59-59", "2024-01-01 05:59:59", ["status", "value"], [None, "\ufffd7"]),
        ("2024-01", "2024-01-01_06-00-00", "2024-01-01 06:00:00", ["status", "value"], [None, "9"]),
    ]
    assert len(RJ.run_configured(spark, scratch, task_id=5).collect()) == 2
    with pytest.raises(KeyError):
        RJ.run_configured(spark, scratch, task_id=99)
