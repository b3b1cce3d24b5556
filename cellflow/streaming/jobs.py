"""Streaming jobs: keep keyed tables current from input tables read as streams.

Each job takes ``(spark, tables_dir)``, reads its input as a file stream,
processes everything available (``trigger(availableNow=True)``), and returns
the table it maintains, read back. Output folders and checkpoints are fresh
sub-folders of the shared folder named by ``spark.checkpoint.dir`` unless a
root is given; restarting a job on the same root resumes from its checkpoint.

Every sink is an idempotent keyed upsert, and every "latest" rule is decided
by a column of the data (``feed_offset``, ``version``, ``seq``/``event_id``),
never by arrival order, so results do not depend on how the input is cut into
batches, on replays, or on restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cellflow.functions import keys as K
from cellflow.functions.text import decode_utf8
from cellflow.operators import cells as C
from cellflow.operators import trips as TR
from cellflow.plans import cell_jobs as CJ
from cellflow.plans.backfill import EVENT_SCHEMA, target_schema
from cellflow.sources.catalog import CELL_SCHEMA, new_work_dir, read_stream
from cellflow.sources.folders import remove_own_folder
from cellflow.sources.tables import ensure_table, read_keyed, upsert
from cellflow.streaming.upserts import batch_label, run_to_end, upsert_batches

TRIP_SCHEMA = StructType(
    [
        StructField("feed_offset", LongType()),
        StructField("commit_time", StringType()),
        StructField("ts", LongType()),
        StructField("uuid", StringType()),
        StructField("rider", StringType()),
        StructField("driver", StringType()),
        StructField("begin_lat", DoubleType()),
        StructField("begin_lon", DoubleType()),
        StructField("end_lat", DoubleType()),
        StructField("end_lon", DoubleType()),
        StructField("fare", DoubleType()),
        StructField("partition_path", StringType()),
    ]
)

# Runs are spread over this many ledger partitions by task id.
LEDGER_BUCKETS = 64

CELL_KEY = ("row_key", "family", "qualifier")
QUARANTINE_COLUMNS = ("source_table", "row_key", "family", "qualifier", "version", "cell_value", "reason")


def _root(spark: SparkSession, root: str | None, label: str) -> str:
    return root or new_work_dir(spark, label)


def _input_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    return read_stream(spark, tables_dir, name, schema, files_per_batch)


# ---------------------------------------------------------------- trips


def upsert_trip_stream(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Upsert arriving trip rows into a table keyed by (partition_path, uuid), partitioned by day.

    The table keeps ``feed_offset``, so the latest arrival wins even when a batch
    is replayed or files arrive out of order.
    """
    columns = [*TR.TRIP_COLUMNS, "feed_offset"]
    on_batch = upsert_batches(
        path, keys=["uuid"], partition_by="partition_path", order=["feed_offset"], prepare=lambda b: b.select(*columns)
    )
    run_to_end(stream, on_batch, checkpoint)


def stream_trip_table(spark: SparkSession, tables_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep the day-partitioned trip table current from the trip feed; return it read back."""
    base = _root(spark, root, "trip-stream")
    path = f"{base}/trips"
    stream = _input_stream(spark, tables_dir, "trip_feed", TRIP_SCHEMA, files_per_batch)
    upsert_trip_stream(stream, path, f"{base}/_checkpoint")
    return read_keyed(spark, path).select(*TR.TRIP_COLUMNS)


# DuckDB statements of the final tables, over the whole input.
STREAM_TRIP_TABLE_SQL = f"""
SELECT DISTINCT ON (partition_path, uuid) {", ".join(TR.TRIP_COLUMNS)}
FROM trip_feed ORDER BY partition_path, uuid, feed_offset DESC
"""


def count_trip_arrivals(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Running arrivals and last commit per (day, trip), kept by Spark's streaming state.

    The stateful aggregation emits the updated running totals of the groups a
    batch touches; they replace the stored rows whole, so a replayed batch
    writes the same totals again.
    """
    totals = stream.groupBy("partition_path", "uuid").agg(
        F.count(F.lit(1)).alias("arrivals"), F.max("commit_time").alias("last_commit")
    )
    on_batch = upsert_batches(path, keys=["uuid"], partition_by="partition_path")
    run_to_end(totals, on_batch, checkpoint, output_mode="update")


def stream_trip_counts(spark: SparkSession, tables_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per day: feed rows arrived, distinct trips, and the last commit seen."""
    base = _root(spark, root, "trip-counts")
    path = f"{base}/per_trip"
    stream = _input_stream(spark, tables_dir, "trip_feed", TRIP_SCHEMA, files_per_batch)
    count_trip_arrivals(stream, path, f"{base}/_checkpoint")
    return (
        read_keyed(spark, path)
        .groupBy("partition_path")
        .agg(
            F.sum("arrivals").cast("bigint").alias("arrivals"),
            F.count(F.lit(1)).alias("distinct_trips"),
            F.max("last_commit").alias("last_commit"),
        )
    )


STREAM_TRIP_COUNTS_SQL = """
SELECT partition_path, count(*) AS arrivals, count(DISTINCT uuid) AS distinct_trips, max(commit_time) AS last_commit
FROM trip_feed GROUP BY partition_path
"""


# ---------------------------------------------------------------- run ledger


def fold_run_events(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Keep one row per run, the event with the highest (seq, event_id) winning."""

    def prepare(batch: DataFrame) -> DataFrame:
        return batch.select(
            F.pmod(F.col("task_id"), F.lit(LEDGER_BUCKETS)).cast("int").alias("run_bucket"),
            "task_id", "task_uuid", "seq", "event_id", "execute_state", "execute_time", "complete_time",
        )

    on_batch = upsert_batches(
        path, keys=["task_id", "task_uuid"], partition_by="run_bucket", order=["seq", "event_id"], prepare=prepare
    )
    run_to_end(stream, on_batch, checkpoint)


def stream_run_ledger(spark: SparkSession, tables_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The run ledger maintained from status events read as a stream."""
    base = _root(spark, root, "ledger-stream")
    path = f"{base}/ledger"
    stream = _input_stream(spark, tables_dir, "run_events", EVENT_SCHEMA, files_per_batch)
    fold_run_events(stream, path, f"{base}/_checkpoint")
    return read_keyed(spark, path).select("task_id", "task_uuid", "execute_state", "execute_time", "complete_time")


# ---------------------------------------------------------------- cells


def _key_partition(raw_key: Column) -> Column:
    """Partition of a raw cell key: its month when valid, 'invalid' otherwise."""
    text = decode_utf8(raw_key)
    return F.when(K.is_valid_key(text), K.partition_path(text)).otherwise(F.lit("invalid"))


def keep_latest_cells(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Keep the highest version of every cell; lower versions and repeats change nothing."""

    def prepare(batch: DataFrame) -> DataFrame:
        return batch.withColumn("key_partition", _key_partition(F.col("row_key")))

    on_batch = upsert_batches(
        path, keys=list(CELL_KEY), partition_by=["source_table", "key_partition"], order=["version"], prepare=prepare
    )
    run_to_end(stream, on_batch, checkpoint)


def stream_latest_cells(spark: SparkSession, tables_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The newest version of every cell, maintained from the cell export read as a stream."""
    base = _root(spark, root, "latest-cells")
    path = f"{base}/cells"
    stream = _input_stream(spark, tables_dir, "cell_dump", CELL_SCHEMA, files_per_batch)
    keep_latest_cells(stream, path, f"{base}/_checkpoint")
    return read_keyed(spark, path).select(*CELL_SCHEMA.fieldNames())


STREAM_LATEST_CELLS_SQL = CJ.NEWEST_CELLS_SQL


def bad_key_cells(batch: DataFrame) -> DataFrame:
    """Cells of a batch whose key is not a valid wall-clock second, with raw bytes and reason, once each."""
    text = decode_utf8(F.col("row_key"))
    marked = batch.withColumn("reason", K.bad_key_reason(F.col("row_key"), text))
    return marked.where(F.col("reason").isNotNull()).dropDuplicates(list(C.CELL_COORDINATE)).select(*QUARANTINE_COLUMNS)


STREAM_QUARANTINE_SQL = f"""
SELECT DISTINCT source_table, row_key, family, qualifier, version, cell_value, reason FROM (
  SELECT *, CASE WHEN try(decode(row_key)) IS NULL THEN 'not_utf8'
    WHEN NOT regexp_full_match(try(decode(row_key)), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN 'bad_shape'
    WHEN try_strptime(try(decode(row_key)), '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_value' END AS reason
  FROM cell_dump) WHERE reason IS NOT NULL
"""


def quarantine_batch(batch: DataFrame, path: str, label: str | None = None) -> None:
    upsert(
        bad_key_cells(batch),
        path,
        keys=["row_key", "family", "qualifier", "version"],
        partition_by="source_table",
        unique_batch=True,
        label=label,
    )


def divert_bad_keys(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Write every cell with a malformed key to the quarantine table at ``path``, once per cell."""
    run_to_end(stream, lambda batch, n: quarantine_batch(batch, path, batch_label(batch, n)), checkpoint)


def stream_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The quarantine of malformed-key cells, maintained from the cell export read as a stream."""
    base = _root(spark, root, "quarantine-stream")
    path = f"{base}/quarantine"
    stream = _input_stream(spark, tables_dir, "cell_dump", CELL_SCHEMA, files_per_batch)
    divert_bad_keys(stream, path, f"{base}/_checkpoint")
    return read_keyed(spark, path).select(*QUARANTINE_COLUMNS)


def extract_batch(
    batch: DataFrame,
    source: str,
    fields: Sequence[tuple[str, str]],
    state_path: str,
    table_path: str,
    quarantine_path: str,
    label: str | None = None,
) -> None:
    """Apply one batch of raw cells to the wide table of ``source`` for ``fields``.

    Selected cells with bad keys go to the quarantine. Valid ones are upserted
    into a long table of the newest version per (key, field); the wide rows of
    the keys the batch touched are then rebuilt from it and upserted whole, so
    a late cell changes only its own column and a lower version changes nothing.
    ``label`` names the batch, so that each of the three tables stores it once.
    """
    spark = batch.sparkSession
    selected = C.select_columns(batch.where(F.col("source_table") == source), list(fields))
    quarantine_batch(selected, quarantine_path, label)
    text = decode_utf8(F.col("row_key"))
    good = selected.where(K.is_valid_key(text)).select(
        K.record_key(text).alias("record_key"),
        K.partition_path(text).alias("partition_path"),
        text.alias("row_key"),
        "family",
        "qualifier",
        "version",
        decode_utf8(F.col("cell_value")).alias("cell_value"),
    )
    staged = new_work_dir(spark, "extract-batch")
    good.write.parquet(staged)
    good = spark.read.schema(good.schema).parquet(staged)
    upsert(good, state_path, keys=["record_key", "family", "qualifier"], partition_by="partition_path", order=["version"], label=label)
    touched = good.select("partition_path", "record_key").distinct()
    months = [r[0] for r in touched.select("partition_path").distinct().collect()]
    if not months:
        remove_own_folder(spark, staged)
        return
    state = read_keyed(spark, state_path).where(F.col("partition_path").isin(months))
    cells = state.join(touched, ["partition_path", "record_key"], "left_semi")
    names = [q for _, q in fields]
    wide = C.key_columns(C.pivot_latest(cells, names))
    upsert(wide, table_path, keys=["record_key"], partition_by="partition_path", unique_batch=True, label=label)
    remove_own_folder(spark, staged)


def stream_extract(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    source: str = CJ.KILN,
    fields: Sequence[tuple[str, str]] = CJ.KILN_FIELDS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the keyed wide table of ``source`` for ``fields`` current from the cell export stream."""
    base = _root(spark, root, "extract-stream")
    table_path, state_path, quarantine_path = f"{base}/table", f"{base}/_cells", f"{base}/_quarantine"
    names = [q for _, q in fields]
    ensure_table(spark, table_path, target_schema(names))
    stream = _input_stream(spark, tables_dir, "cell_dump", CELL_SCHEMA, files_per_batch)
    run_to_end(
        stream,
        lambda batch, n: extract_batch(batch, source, fields, state_path, table_path, quarantine_path, batch_label(batch, n)),
        f"{base}/_checkpoint",
    )
    return read_keyed(spark, table_path).select("record_key", "partition_path", "rowKey", *names)
