"""Streaming jobs equal their batch counterparts for any batch cutting, and survive restarts."""

import glob
import os

from pyspark.sql import functions as F

from cellflow.operators import cells as C
from cellflow.operators import trips as TR
from cellflow.plans import cell_jobs as CJ
from cellflow.sources.catalog import CELL_SCHEMA, read_cells, read_table
from cellflow.streaming import jobs as SJ
from helpers import rows_of


def _split(df, folder, name, parts):
    """Write a table as several files in arrival order, the way a stream would find them."""
    out = os.path.join(folder, f"{name}.parquet")
    df.repartitionByRange(parts, *df.columns[:1]).write.parquet(out)
    return folder


def test_stream_upsert_equals_batch_and_restarts(spark, sf001, scratch):
    feed = read_table(spark, sf001, "trip_feed")
    tables = _split(feed.orderBy("feed_offset"), os.path.join(scratch, "in"), "trip_feed", 4)
    root = os.path.join(scratch, "out")
    first = SJ.stream_trip_table(spark, tables, root=root, files_per_batch=2)
    want = rows_of(TR.current_trips(feed).collect())
    assert rows_of(first.collect()) == want
    again = SJ.stream_trip_table(spark, tables, root=root, files_per_batch=1)
    assert rows_of(again.collect()) == want


def test_stream_extract_equals_batch(spark, sf001, scratch):
    cells = read_cells(spark, sf001)
    tables = _split(cells, os.path.join(scratch, "in"), "cell_dump", 3)
    got = SJ.stream_extract(spark, tables, root=os.path.join(scratch, "out"))
    rows, _ = C.extract_range(cells, CJ.KILN, list(CJ.KILN_FIELDS), "0000", "9999")
    assert rows_of(got.collect()) == rows_of(rows.collect())


def test_stream_ledger_and_counts(spark, sf001, scratch):
    from cellflow.operators import runs as R

    events = read_table(spark, sf001, "run_events")
    tables = _split(events.orderBy(F.rand(7)), os.path.join(scratch, "in"), "run_events", 3)
    got = SJ.stream_run_ledger(spark, tables, root=os.path.join(scratch, "ledger"))
    assert rows_of(got.collect()) == rows_of(R.run_ledger(events).collect())

    feed = read_table(spark, sf001, "trip_feed")
    tables = _split(feed, os.path.join(scratch, "feed"), "trip_feed", 3)
    counts = SJ.stream_trip_counts(spark, tables, root=os.path.join(scratch, "counts"))
    want = feed.groupBy("partition_path").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_distinct("uuid").alias("distinct_trips"), F.max("commit_time").alias("last_commit")
    )
    assert rows_of(counts.collect()) == rows_of(want.collect())


def test_replayed_batch_rewrites_no_file(spark, sf001, scratch):
    feed = read_table(spark, sf001, "trip_feed")
    tables = _split(feed, os.path.join(scratch, "in"), "trip_feed", 3)
    root = os.path.join(scratch, "out")
    want = rows_of(SJ.stream_trip_table(spark, tables, root=root, files_per_batch=1).collect())
    files = {f: os.path.getmtime(f) for f in glob.glob(f"{root}/trips/**/*", recursive=True)}
    assert len(glob.glob(f"{root}/trips/upsert_batch=*")) == 3

    # The process ended after the last batch was stored and before the checkpoint said so.
    commits = sorted(glob.glob(f"{root}/_checkpoint/commits/[0-9]*"), key=lambda f: int(os.path.basename(f)))
    os.remove(commits[-1])
    os.remove(os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc"))
    assert rows_of(SJ.stream_trip_table(spark, tables, root=root, files_per_batch=1).collect()) == want
    assert {f: os.path.getmtime(f) for f in glob.glob(f"{root}/trips/**/*", recursive=True)} == files


def test_latest_cells_and_quarantine_after_a_restart(spark, scratch):
    # Made-up cells: a second version, a repeat, a key that is no time, and one that is not UTF-8.
    schema = CELL_SCHEMA
    key, bad = bytearray(b"2024-01-01 00:00:00"), bytearray(b"2024-02-30 00:00:00")
    first = [("s:t", key, "m", "v", 5, bytearray(b"new")), ("s:t", bad, "m", "v", 1, bytearray(b"x"))]
    second = [("s:t", key, "m", "v", 2, bytearray(b"old")), ("s:t", bad, "m", "v", 1, bytearray(b"x")), ("s:t", bytearray(b"\xff"), "m", "v", 1, None)]
    folder = f"{scratch}/in/cell_dump.parquet"
    for rows in (first, second):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        latest = SJ.stream_latest_cells(spark, f"{scratch}/in", root=f"{scratch}/latest").collect()
        diverted = SJ.stream_quarantine(spark, f"{scratch}/in", root=f"{scratch}/bad").collect()
    assert sorted((bytes(r.row_key), r.version, r.cell_value and bytes(r.cell_value)) for r in latest) == [
        (b"2024-01-01 00:00:00", 5, b"new"), (b"2024-02-30 00:00:00", 1, b"x"), (b"\xff", 1, None)
    ]
    assert sorted((bytes(r.row_key), r.reason) for r in diverted) == [(b"2024-02-30 00:00:00", "bad_value"), (b"\xff", "not_utf8")]
