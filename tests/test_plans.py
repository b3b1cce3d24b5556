"""Plan shape: filters reach the Parquet scan, the flagship extract shuffles once, no Python runs in plans."""

import os
import re

import pytest

from cellflow.plans import cell_jobs as CJ
from cellflow.plans import lake_jobs as LJ
from cellflow.plans import quality_jobs as QJ
from cellflow.plans import task_jobs as TJ


def _plan(df):
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_extract_range_pushes_filters_and_shuffles_once(spark, sf001):
    plan = _plan(CJ.extract_kiln_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(source_table), IsNotNull(row_key), EqualTo(source_table,plant_n:kiln_07)" in plan
    assert "GreaterThanOrEqual(row_key" in plan and "LessThan(row_key" in plan
    assert "In(qualifier" in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(QJ.bad_keys_by_defect(spark, sf001))
    assert "ReadSchema: struct<source_table:string,row_key:binary,family:string,qualifier:string,version:bigint>" in plan


@pytest.mark.parametrize(
    "job",
    [CJ.extract_kiln_range, CJ.newest_cells, LJ.current_snapshot, QJ.field_fill_rates, TJ.rows_per_slice, TJ.halved_slices],
    ids=lambda j: j.__name__,
)
def test_no_python_in_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_pulls_read_only_later_commits(spark, sf001):
    assert "GreaterThan(commit_time" in _plan(LJ.changes_since(spark, sf001))


def test_extract_keeps_raw_bad_keys(spark, sf001):
    shared = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(shared)) if os.path.isdir(shared) else set()
    CJ.extract_kiln_range(spark, sf001)
    new = [f for f in os.listdir(shared) if f.startswith("extract-quarantine") and f not in before]
    assert len(new) == 1
    bad = spark.read.parquet(os.path.join(shared, new[0]))
    assert bad.count() > 0 and dict(bad.dtypes)["row_key"] == "binary"
