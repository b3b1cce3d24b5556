"""Task planning: validation, slices and the adaptive halving split, against brute force."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from cellflow.operators import cells as C
from cellflow.operators import tasks as T

UTC = dt.timezone.utc
TASKS = "task_id long, source_table string, range_start timestamp, range_end timestamp, zone string, target_datasource string, target_table string, created_at timestamp"
FIELDS = "field_id long, task_id long, position int, column_family string, column_field string"


def _cells(spark, keys, family="m", qualifier="v", source="s:t"):
    rows = [(source, bytearray(k.encode()), family, qualifier, 1, bytearray(b"1")) for k in keys]
    return spark.createDataFrame(rows, "source_table string, row_key binary, family string, qualifier string, version long, cell_value binary")


def _task(spark, start, end, task_id=1):
    return spark.createDataFrame([(task_id, "s:t", start, end, None, "ds", "tb", start)], TASKS)


def test_validate_task_fields(spark):
    tasks = spark.createDataFrame([(i, "s:t", dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 2, tzinfo=UTC), None, "d", "t", dt.datetime(2024, 1, 1, tzinfo=UTC)) for i in range(1, 6)], TASKS)
    fields = spark.createDataFrame(
        [
            (1, 1, 0, "m", "value"), (2, 1, 1, "d", "status"),
            (3, 2, 0, "m", "RowKey"),
            (4, 3, 0, "m", "value"), (5, 3, 1, "d", "Value"),
            (6, 4, 0, "m", " value"), (7, 4, 1, "m", "value"),
        ],
        FIELDS,
    )
    got = {r.task_id: (r.field_count, r.is_valid, r.reason) for r in T.validate_task_fields(tasks, fields).collect()}
    assert got == {
        1: (2, True, None),
        2: (1, False, "reserved_name"),
        3: (2, False, "duplicate_name"),
        4: (2, True, None),
        5: (0, False, "no_fields"),
    }


def test_slice_plan_clamps_last_slice(spark):
    tasks = _task(spark, dt.datetime(2024, 1, 1, 1, 30, tzinfo=UTC), dt.datetime(2024, 1, 2, 3, 0, tzinfo=UTC))
    rows = T.slice_plan(tasks).orderBy("slice_id").collect()
    assert len(rows) == 5
    assert rows[0].slice_start == dt.datetime(2024, 1, 1, 1, 30)
    assert rows[-1].slice_end == dt.datetime(2024, 1, 2, 7, 30)
    assert rows[-1].clamped_end == dt.datetime(2024, 1, 2, 3, 0)
    empty = _task(spark, dt.datetime(2024, 1, 2, tzinfo=UTC), dt.datetime(2024, 1, 1, tzinfo=UTC))
    assert T.slice_plan(empty).count() == 0


def _brute_halving(offsets, length, max_rows):
    out = []

    def split(lo, hi):
        n = sum(1 for o in offsets if lo <= o < hi)
        if n > max_rows and hi - lo > 1:
            mid = lo + (hi - lo) // 2
            split(lo, mid)
            split(mid, hi)
        else:
            out.append((lo, hi, n))

    split(0, length)
    return out


@pytest.mark.parametrize("max_rows", [50, 3, 1])
def test_adaptive_slices_match_brute_force(spark, max_rows):
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    end = dt.datetime(2024, 1, 1, 6, tzinfo=UTC)
    # Made-up series: a dense burst, a sparse tail and two keys in the same second region.
    offsets = list(range(0, 120)) + list(range(7000, 7003)) + [21599]
    keys = [(dt.datetime(2024, 1, 1) + dt.timedelta(seconds=o)).strftime("%Y-%m-%d %H:%M:%S") for o in offsets]
    keys += ["2024-01-01T00:00:05", "2024-01-01 05:00:00 "]
    cells = C.decode_cells(_cells(spark, keys))
    fields = spark.createDataFrame([(1, 1, 0, "m", "v")], FIELDS)
    got = T.adaptive_slices(_task(spark, start, end), fields, cells, max_rows=max_rows).orderBy("slice_id").collect()
    want = _brute_halving(offsets, 6 * 3600, max_rows)
    base = dt.datetime(2024, 1, 1)
    assert [(r.slice_start, r.slice_end, r.rows) for r in got] == [
        (base + dt.timedelta(seconds=lo), base + dt.timedelta(seconds=hi), n) for lo, hi, n in want
    ]
    assert [r.slice_id for r in got] == list(range(len(want)))


def test_keys_in_ranges_matches_brute_force(spark):
    keys = ["2024-01-01 00:00:00", "2024-01-01 23:59:59", "2024-01-02 00:00:00", "2024-01-05 12:00:00", "2024-1-3 x", "zzz", "2024-02-30 00:00:00"]
    keyed = spark.createDataFrame([("s", k) for k in keys], "source_table string, k string")
    ranges = spark.createDataFrame(
        [(1, "s", "2024-01-01 00:00:00", "2024-01-02 00:00:00"), (2, "s", "2024-01-01 12:00:00", "2024-01-06 00:00:00"), (3, "s", "2024-01-03 00:00:00", "2024-01-01 00:00:00")],
        "task_id long, source_table string, lo string, hi string",
    )
    got = sorted((r.task_id, r.k) for r in T.keys_in_ranges(keyed, ranges).collect())
    want = sorted((t, k) for t, _, lo, hi in [(1, "s", "2024-01-01 00:00:00", "2024-01-02 00:00:00"), (2, "s", "2024-01-01 12:00:00", "2024-01-06 00:00:00")] for k in keys if lo <= k < hi)
    assert got == want


def test_task_range_overlaps_brute_force(spark):
    d = lambda *a: dt.datetime(*a, tzinfo=UTC)
    spec = [(1, d(2024, 1, 1), d(2024, 1, 3)), (2, d(2024, 1, 2), d(2024, 1, 4)), (3, d(2024, 1, 4), d(2024, 1, 5)), (4, d(2024, 1, 5), d(2024, 1, 1)), (5, d(2024, 1, 2, 12), d(2024, 1, 2, 13))]
    tasks = spark.createDataFrame([(i, "s", a, b, None, "ds", "tb", a) for i, a, b in spec], TASKS)
    got = sorted((r.task_a, r.task_b) for r in T.task_range_overlaps(tasks).collect())
    want = sorted((i, j) for i, a, b in spec for j, c, e in spec if i < j and a < b and c < e and max(a, c) < min(b, e))
    assert got == want


def test_last_clamped_slice_ends_with_the_range(spark):
    tasks = _task(spark, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 8))
    source = tasks.first().source_table
    keys = spark.createDataFrame([(source, "2024-01-01 07:00:00")], "source_table string, row_key string").selectExpr("*", "cast(row_key as timestamp_ntz) key_ts")
    assert [str(r.slice_end) for r in T.time_slices(tasks, keys).collect()] == ["2024-01-01 08:00:00"]
    assert [str(r.slice_end) for r in T.time_slices(tasks, keys, clamp=False).collect()] == ["2024-01-01 12:00:00"]


def _never(*args, **kwargs):
    raise AssertionError("keys must not be paired with tasks")


def _hour_of_cells(spark):
    keys = [f"2024-01-01 {hour:02}:00:0{s}" for hour in (0, 6, 23) for s in range(3)]
    return C.decode_cells(_cells(spark, keys).unionByName(_cells(spark, keys[:2], qualifier="w")))


def test_halving_does_not_pair_keys_with_tasks(spark, monkeypatch):
    monkeypatch.setattr(T, "keys_in_ranges", _never)
    task = _task(spark, dt.datetime(2023, 12, 31, 12, tzinfo=UTC), dt.datetime(2024, 1, 1, 12, tzinfo=UTC))
    fields = spark.createDataFrame([(1, 1, 0, "m", "v"), (2, 1, 1, "m", "w")], FIELDS)
    got = T.adaptive_slices(task, fields, _hour_of_cells(spark), max_rows=5).orderBy("slice_id").collect()
    assert [(str(r.slice_start), r.rows) for r in got] == [("2023-12-31 12:00:00", 0), ("2024-01-01 00:00:00", 3), ("2024-01-01 06:00:00", 3)]


def test_slice_counts_do_not_pair_keys_with_tasks(spark, monkeypatch):
    monkeypatch.setattr(T, "keys_in_ranges", _never)
    task = _task(spark, dt.datetime(2023, 12, 31, 21, tzinfo=UTC), dt.datetime(2024, 1, 1, 6, 0, 2, tzinfo=UTC))
    fields = spark.createDataFrame([(1, 1, 0, "m", "v"), (2, 1, 1, "m", "w")], FIELDS)
    got = {r.slice_id: r.rows for r in T.slice_row_counts(task, fields, _hour_of_cells(spark)).collect()}
    assert got == {0: 3, 1: 2}
