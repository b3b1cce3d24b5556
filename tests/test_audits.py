"""Coverage and audit of migrations, record histories, hourly series and runs over existing targets, on small made-up tables."""

import datetime as dt

from cellflow.operators import audits as A
from cellflow.operators import lake as L

CELLS = "source_table string, row_key binary, family string, qualifier string, version long, cell_value binary"
TASKS = (
    "task_id long, source_table string, range_start timestamp, range_end timestamp, target_datasource string, "
    "target_table string, zone string, deburring boolean, created_at timestamp"
)
FIELDS = "field_id long, task_id long, position int, column_family string, column_field string"
EVENTS = "task_id long, task_uuid string, execute_state int"
TARGETS = "target_datasource string, target_table string, fields array<string>"
ROWS = (
    "target_datasource string, target_table string, partition_path string, record_key string, rowKey string, "
    "field_values array<string>"
)


def _day(n, hour=0):
    return dt.datetime(2024, 1, n, hour, tzinfo=dt.timezone.utc)


def _cells(spark, rows):
    return spark.createDataFrame([("s", k.encode(), "f", q, v, x.encode()) for k, q, v, x in rows], CELLS)


def _tasks(spark, spans):
    """One task per (id, first day, last day, fields), all on target d/t, created in the order given."""
    tasks = [(i, "s", _day(a), _day(b), "d", "t", None, None, _day(1, n)) for n, (i, a, b, _) in enumerate(spans)]
    fields = [(i * 10 + p, i, p, "f", q) for i, _, _, names in spans for p, q in enumerate(names)]
    return spark.createDataFrame(tasks, TASKS), spark.createDataFrame(fields, FIELDS)


SOURCE = [
    ("2024-01-02 00:00:00", "a", 1, "old"),
    ("2024-01-02 00:00:00", "a", 2, "new"),
    ("2024-01-03 00:00:00", "a", 1, ""),
    ("2024-01-03 00:00:00", "b.c", 1, "x"),
    ("2024-01-04 12:00:00", "a", 1, "y"),
    ("2024-01-04T12:00:00", "a", 1, "bad key"),
]


def test_coverage_counts_keys_once_and_only_of_clean_runs(spark):
    # Tasks 1 and 2 overlap on the 2nd; task 3 failed before it was logged as done.
    tasks, fields = _tasks(spark, [(1, 1, 3, ["a"]), (2, 2, 3, ["a"]), (3, 1, 9, ["a"]), (4, 1, 9, ["b.c", "B.C"])])
    events = [(1, "r1", 1), (1, "r1", 2), (2, "r2", 2), (3, "r3", 3), (3, "r3", 2), (4, "r4", 2)]
    got = A.migration_coverage(_cells(spark, SOURCE), tasks, fields, spark.createDataFrame(events, EVENTS)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("s", "f", "a", "2024-01", 3, 1, "2024-01-03 00:00:00"),
        ("s", "f", "b.c", "2024-01", 1, 0, "2024-01-03 00:00:00"),
    ]


def test_audit_tells_missing_extra_and_outdated_rows(spark):
    # The later task on the 3rd has the same fields; the task with other fields writes nothing.
    tasks, fields = _tasks(spark, [(1, 1, 5, ["a", "b.c"]), (2, 3, 4, ["a", "b.c"]), (3, 1, 9, ["b.c", "a"])])
    targets = spark.createDataFrame([("d", "t", ["a", "b.c"])], TARGETS)
    stored = [
        ("d", "t", "2024-01", "2024-01-02_00-00-00", "2024-01-02 00:00:00", ["new"]),
        ("d", "t", "2024-01", "2024-01-03_00-00-00", "2024-01-03 00:00:00", [None, "z"]),
        ("d", "t", "2024-01-04", "2024-01-04_12-00-00", "2024-01-04 12:00:00", ["y", None]),
        ("d", "unlisted", "2024-01", "2024-01-04_12-00-00", "2024-01-04 12:00:00", ["y", None]),
    ]
    got = A.audit_targets(_cells(spark, SOURCE), tasks, fields, targets, spark.createDataFrame(stored, ROWS)).collect()
    assert sorted(tuple(r)[2:] for r in got) == [
        ("2024-01", "2024-01-03_00-00-00", "outdated", ["a", "b.c"]),
        ("2024-01", "2024-01-04_12-00-00", "missing", []),
        ("2024-01-04", "2024-01-04_12-00-00", "extra", []),
    ]


def test_history_prolongs_repeats_and_splits_returns(spark):
    log = [
        ("t", c, "p", "k", "K", v, None, "u", None)
        for c, v in [("1", "a"), ("1", "a"), ("2", "a"), ("3", None), ("4", None), ("5", "a")]
    ]
    names = "target_table, commit_time, partition_path, record_key, rowKey, value, status, unit, props"
    df = spark.createDataFrame(log, ", ".join(f"{n} string" for n in names.split(", ")))
    got = L.record_history(df).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.value) for r in got] == [("1", "3", "a"), ("3", "5", None), ("5", None, "a")]
    plan = L.record_history(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
