"""Keyed Parquet tables: first load, upsert semantics, idempotence and partition isolation."""

import glob
import os

import pytest

from pyspark.sql import functions as F

from cellflow.sources import tables as T
from cellflow.sources.tables import SchemaMismatch, merge_batches, read_keyed, replaced_folders, upsert, write_partitioned

SCHEMA = "partition_path string, record_key string, value string, status string"


def _files(path, part):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{path}/upsert_batch=*/partition_path={part}/*.parquet")}


def _rows(spark, path):
    return sorted(tuple(r) for r in read_keyed(spark, path).collect())


def test_first_load_leaves_existing_table(spark, scratch):
    path = f"{scratch}/t"
    a = spark.createDataFrame([("2024-01", "k1", "1", "ok")], SCHEMA)
    b = spark.createDataFrame([("2024-01", "k1", "2", "ok")], SCHEMA)
    assert write_partitioned(a, path)
    assert not write_partitioned(b, path)
    assert _rows(spark, path) == [("2024-01", "k1", "1", "ok")]


def test_empty_first_load_reads_back(spark, scratch):
    path = f"{scratch}/empty"
    write_partitioned(spark.createDataFrame([], SCHEMA), path)
    df = read_keyed(spark, path)
    assert df.columns == ["partition_path", "record_key", "value", "status"]
    assert df.count() == 0


def test_upsert_replaces_whole_rows_and_keeps_others(spark, scratch):
    path = f"{scratch}/t"
    base = spark.createDataFrame(
        [("2024-01", "k1", "1", "ok"), ("2024-01", "k2", "2", "ok"), ("2024-02", "k3", "3", "ok"), ("2024-02", "k1", "9", "x")],
        SCHEMA,
    )
    write_partitioned(base, path)
    untouched = _files(path, "2024-02")
    batch = spark.createDataFrame([("2024-01", "k1", None, "new"), ("2024-03", "k4", "4", None)], SCHEMA)
    upsert(batch, path)
    assert _rows(spark, path) == sorted(
        [
            ("2024-01", "k1", None, "new"),
            ("2024-01", "k2", "2", "ok"),
            ("2024-02", "k3", "3", "ok"),
            ("2024-02", "k1", "9", "x"),
            ("2024-03", "k4", "4", None),
        ]
    )
    assert _files(path, "2024-02") == untouched != {}
    before = _rows(spark, path)
    upsert(batch, path)
    assert _rows(spark, path) == before
    upsert(spark.createDataFrame([], SCHEMA), path)
    assert _rows(spark, path) == before


def test_upsert_refuses_bad_batches(spark, scratch):
    path = f"{scratch}/t"
    write_partitioned(spark.createDataFrame([("2024-01", "k1", "1", "ok")], SCHEMA), path)
    dup = spark.createDataFrame([("2024-01", "k1", "1", "a"), ("2024-01", "k1", "2", "b")], SCHEMA)
    with pytest.raises(ValueError):
        upsert(dup, path)
    other = spark.createDataFrame([("2024-01", "k1", "1")], "partition_path string, record_key string, value string")
    with pytest.raises(SchemaMismatch):
        upsert(other, path)
    assert _rows(spark, path) == [("2024-01", "k1", "1", "ok")]


def test_ordered_upsert_keeps_newest(spark, scratch):
    path = f"{scratch}/t"
    schema = "partition_path string, record_key string, value string, seq long"
    upsert(spark.createDataFrame([("d", "k", "new", 5)], schema), path, order=["seq"])
    upsert(spark.createDataFrame([("d", "k", "old", 3), ("d", "j", "a", 1), ("d", "j", "b", 2)], schema), path, order=["seq"])
    assert _rows(spark, path) == [("d", "j", "b", 2), ("d", "k", "new", 5)]


def test_upsert_over_ten_thousand_partitions_of_two_columns(spark, scratch):
    path, parts = f"{scratch}/wide", ["source", "day"]
    ids = spark.range(10_000).selectExpr("cast(id % 100 as string) source", "cast(id div 100 as string) day", "'k' record_key", "'new' value")
    write_partitioned(ids.where("source = '1' and day = '1'").selectExpr("source", "day", "'old' record_key", "'old' value"), path, parts)
    upsert(ids, path, partition_by=parts)
    assert read_keyed(spark, path).groupBy("value").count().orderBy("value").collect() == [("new", 10_000), ("old", 1)]


def _all_files(path):
    found = glob.glob(f"{path}/**/*.parquet", recursive=True)
    return {f: os.path.getmtime(f) for f in found}


def test_a_write_that_stops_halfway_changes_nothing(spark, scratch, monkeypatch):
    path = f"{scratch}/t"
    write_partitioned(spark.createDataFrame([("2024-01", "k1", "1", "ok"), ("2024-02", "k2", "2", "ok")], SCHEMA), path)
    before, files = _rows(spark, path), _all_files(path)
    batch = spark.createDataFrame([("2024-01", "k1", "9", "new"), ("2024-02", "k3", "9", "new")], SCHEMA)

    # One task has written its rows when another one fails.
    broken = batch.withColumn("value", F.when(F.col("record_key") == "k3", F.raise_error(F.lit("made up: lost disk"))).otherwise(F.col("value")))
    with pytest.raises(Exception, match="lost disk"):
        upsert(broken, path)
    assert _rows(spark, path) == before

    # All rows are written, but the process ends before they are moved into place.
    def stop(*_):
        raise OSError("made up: process ended")

    with monkeypatch.context() as m:
        m.setattr(T, "move_folder", stop)
        with pytest.raises(OSError):
            upsert(batch, path)
        for _ in range(3):
            assert _rows(spark, path) == before
        with pytest.raises(OSError):
            write_partitioned(batch, f"{scratch}/new")
    assert {f: t for f, t in _all_files(path).items() if f in files} == files
    assert not T.table_exists(spark, f"{scratch}/new")

    upsert(batch, path)
    assert _rows(spark, path) == [("2024-01", "k1", "9", "new"), ("2024-02", "k2", "2", "ok"), ("2024-02", "k3", "9", "new")]


def test_first_load_ignores_what_an_interrupted_one_left(spark, scratch, monkeypatch):
    path = f"{scratch}/t"
    with monkeypatch.context() as m:
        m.setattr(T, "write_text", lambda *_: (_ for _ in ()).throw(OSError("made up: process ended")))
        with pytest.raises(OSError):
            write_partitioned(spark.createDataFrame([("2024-01", "left over", "1", "ok")], SCHEMA), path)
    assert write_partitioned(spark.createDataFrame([("2024-01", "k1", "1", "ok")], SCHEMA), path)
    assert _rows(spark, path) == [("2024-01", "k1", "1", "ok")]


def test_merging_keeps_rows_and_rewrites_only_full_partitions(spark, scratch):
    path = f"{scratch}/t"
    write_partitioned(spark.createDataFrame([("2024-02", "k", "first", None)], SCHEMA), path)
    want = {}
    for n in range(T.BATCHES_PER_PARTITION + 3):
        upsert(spark.createDataFrame([("2024-01", f"k{n % 4}", str(n), None)], SCHEMA), path)
        want[f"k{n % 4}"] = str(n)
        got = {r.record_key: r.value for r in read_keyed(spark, path).where("partition_path = '2024-01'").collect()}
        assert got == want
    old = _files(path, "2024-02")
    assert len(old) == 1 and replaced_folders(spark, path)
    merge_batches(spark, path, most=1)
    assert merge_batches(spark, path, most=1) == 0
    assert {r.record_key: r.value for r in read_keyed(spark, path).where("partition_path = '2024-01'").collect()} == want
    assert _files(path, "2024-02") == old


def test_labelled_batch_is_stored_once(spark, scratch):
    path = f"{scratch}/t"
    assert upsert(spark.createDataFrame([("2024-01", "k1", "1", "ok")], SCHEMA), path, label="feed-0")
    assert upsert(spark.createDataFrame([("2024-01", "k1", "2", "ok")], SCHEMA), path, label="feed-1")
    files = _all_files(path)
    assert not upsert(spark.createDataFrame([("2024-01", "k1", "1", "ok")], SCHEMA), path, label="feed-0")
    assert _all_files(path) == files
    assert _rows(spark, path) == [("2024-01", "k1", "2", "ok")]


def test_filters_on_keys_and_partitions_reach_the_scan_of_merged_reads(spark, scratch):
    path = f"{scratch}/t"
    for n in range(2):
        upsert(spark.createDataFrame([("2024-01", "k1", str(n), "ok"), ("2024-02", "k1", "x", "ok")], SCHEMA), path)
    plan = read_keyed(spark, path).where("partition_path = '2024-01' and record_key = 'k1'")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(record_key), EqualTo(record_key,k1)]" in plan
    assert "(partition_path#" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]


def test_partition_values_of_any_text(spark, scratch):
    path = f"{scratch}/t"
    odd = ["a/b=c", "100%", "\u00e9 x", None]
    for value in ("1", "2"):
        upsert(spark.createDataFrame([(p, "k", value, None) for p in odd], SCHEMA), path)
    assert {r.partition_path: r.value for r in read_keyed(spark, path).collect()} == dict.fromkeys(odd, "2")
