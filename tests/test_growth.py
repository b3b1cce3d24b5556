"""Larger tables take more tasks, not larger ones, and what tasks have in common is shuffled once."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from cellflow.operators import audits as A
from cellflow.operators import cells as C
from cellflow.operators import quality as Q
from cellflow.operators import tasks as T
from cellflow.plans import cell_jobs

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up cells of one source, and two tasks that copy them."""
    keys = [f"2024-01-01 00:{i // 60:02}:{i % 60:02}" for i in range(300)]
    cells = spark.createDataFrame([("s", bytearray(k.encode()), "m", "v", 1, bytearray(b"1")) for k in keys], C_SCHEMA)
    day = lambda n: dt.datetime(2024, 1, n, tzinfo=UTC)
    tasks = spark.createDataFrame(
        [(i, "s", day(1), day(3), None, "ds", "tb", day(i)) for i in (1, 2)],
        "task_id long, source_table string, range_start timestamp, range_end timestamp, zone string, target_datasource string, target_table string, created_at timestamp",
    )
    fields = spark.createDataFrame([(i, i, 0, "m", "v") for i in (1, 2)], "field_id long, task_id long, position int, column_family string, column_field string")
    return cells, tasks, fields


C_SCHEMA = "source_table string, row_key binary, family string, qualifier string, version long, cell_value binary"


def shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange hashpartitioning\((.*?)\), [A-Z]", plan)


def shuffled_by(df, *names):
    return any(all(re.search(rf"\b{name}#", keys) for name in names) for keys in shuffles(df))


def test_a_key_costs_no_time_arithmetic_per_slice(tables):
    cells, tasks, _ = tables
    out = T.time_slices(tasks, Q.valid_keys(cells))
    paired, _, _ = out._jdf.queryExecution().optimizedPlan().toString().partition("Join")
    assert "timestamp" not in paired
    assert out.count() == 600


def _coverage(cells, tasks, fields):
    events = cells.sparkSession.createDataFrame([(1, "a", 2)], "task_id long, task_uuid string, execute_state int")
    return A.migration_coverage(cells, tasks, fields, events)


def _families(cells, tasks, fields):
    return C.list_families(cells.select("source_table", "family"), cells)


def sorts_to_join(df):
    return "SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_rows_that_pass_through_other_tasks_stay_whole_and_together(spark):
    rows = spark.range(900).selectExpr("id", "id % 100 as place", "if(id % 7 = 0, null, id % 3) as part")
    out = C.gather(rows, 201, "place", "part").withColumn("task", F.spark_partition_id())
    assert out.columns == ["id", "place", "part", "task"]
    assert sorted(r.id for r in out.select("id").collect()) == list(range(900))
    assert out.groupBy("place", "part").agg(F.count_distinct("task").alias("tasks")).where("tasks > 1").count() == 0


def test_loading_groups_more_cells_in_more_tasks(spark, tables, monkeypatch, scratch):
    counted = []
    monkeypatch.setattr(C, "grouping_tasks", lambda cells: counted.append(cells.count()) or 4)
    tables[0].write.parquet(f"{scratch}/cell_dump.parquet")
    assert cell_jobs.load_cells(spark, scratch, f"{scratch}/out").count() == 300
    assert counted == [300]
