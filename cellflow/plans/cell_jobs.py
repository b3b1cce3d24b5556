"""Named jobs over the cell export: scan, select, decode, validate, pivot, load.

Each job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
DataFrame. ``tables_dir`` holds one Parquet dataset per input table. Jobs that
write take their output folder from the shared folder named by
``spark.checkpoint.dir`` (a fresh sub-folder per run) and return what they
wrote, read back.

Beside a job, a ``*_SQL`` constant states the same result as a DuckDB query
over the input tables registered as views under their names; tests compare
the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.functions import keys as K
from cellflow.functions.text import decode_utf8
from cellflow.operators import cells as C
from cellflow.operators import properties as J
from cellflow.operators import quality as Q
from cellflow.plans import duck as D
from cellflow.sources.catalog import new_work_dir, read_cells, read_table, staged
from cellflow.sources.tables import read_keyed, write_partitioned

KILN = "plant_n:kiln_07"
KILN_FIELDS = (("m", "value"), ("m", "temp"), ("d", "status"), ("d", "props"))
KILN_START = "2024-01-05 01:30:00"
KILN_STOP = "2024-01-20 10:00:00"
GATEWAY = "fleet:gw_0017"
GATEWAY_FIELDS = (("m", "value"), ("m", "user_id"), ("d", "event_type"), ("d", "props"))

_DK = D.decode("row_key")
_DV = D.decode("cell_value")


def scan_key_range(
    spark: SparkSession, tables_dir: str, source: str = KILN, start: str = KILN_START, stop: str = KILN_STOP
) -> DataFrame:
    """Cells of one source whose raw key bytes lie in [start, stop)."""
    return C.range_scan(read_cells(spark, tables_dir), source, start, stop)


SCAN_KEY_RANGE_SQL = f"""
SELECT * FROM cell_dump
WHERE source_table = '{KILN}'
  AND row_key >= encode('{KILN_START}') AND row_key < encode('{KILN_STOP}')
"""


def first_task_with_fields(spark: SparkSession, tables_dir: str) -> int:
    """The smallest task id that has a field list: the default task of the examples."""
    row = read_table(spark, tables_dir, "task_fields").agg(F.min("task_id")).first()
    return int(row[0])


def select_task_columns(spark: SparkSession, tables_dir: str, task_id: int | None = None) -> DataFrame:
    """Cells whose (family, qualifier) is in a task's field list (default: the first task with fields)."""
    fields = read_table(spark, tables_dir, "task_fields")
    tid = first_task_with_fields(spark, tables_dir) if task_id is None else task_id
    wanted = fields.where(F.col("task_id") == tid).select(
        F.col("column_family").alias("family"), F.col("column_field").alias("qualifier")
    )
    return C.select_columns(read_cells(spark, tables_dir), wanted)


SELECT_TASK_COLUMNS_SQL = """
SELECT c.* FROM cell_dump c
WHERE EXISTS (
  SELECT 1 FROM task_fields f
  WHERE f.task_id = (SELECT min(task_id) FROM task_fields)
    AND f.column_family = c.family AND f.column_field = c.qualifier)
"""


def decode_all_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exported cell with key and value decoded as UTF-8 (U+FFFD for invalid bytes)."""
    return C.decode_cells(read_cells(spark, tables_dir))


DECODE_ALL_CELLS_SQL = f"""
SELECT source_table, {_DK} AS row_key, family, qualifier, version, {_DV} AS cell_value FROM cell_dump
"""


def parse_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct decoded row key with the wall-clock time it names, NULL when invalid."""
    return C.parse_row_keys(read_cells(spark, tables_dir))


PARSE_KEYS_SQL = f"""
SELECT source_table, k AS row_key, {D.key_ts('k')} AS key_ts
FROM (SELECT DISTINCT source_table, {_DK} AS k FROM cell_dump)
"""


def mark_bad_keys(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Decoded cells with ``is_valid``; the invalid side is also written to a quarantine folder."""
    decoded = C.decode_cells(read_cells(spark, tables_dir))
    marked = C.mark_valid_keys(decoded)
    good, bad = C.quarantine_bad_keys(decoded)
    out = quarantine_dir or new_work_dir(spark, "quarantine")
    bad.write.mode("overwrite").parquet(out)
    return marked


MARK_BAD_KEYS_SQL = f"""
SELECT source_table, k AS row_key, family, qualifier, version, v AS cell_value,
       coalesce({D.valid_key('k')}, false) AS is_valid
FROM (SELECT *, {_DK} AS k, {_DV} AS v FROM cell_dump)
"""


def newest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of every cell, raw bytes kept."""
    return C.latest_cells(read_cells(spark, tables_dir))


NEWEST_CELLS_SQL = """
SELECT DISTINCT ON (source_table, row_key, family, qualifier) *
FROM cell_dump ORDER BY source_table, row_key, family, qualifier, version DESC
"""


def gateway_rows(
    spark: SparkSession, tables_dir: str, source: str = GATEWAY, fields: Sequence[tuple[str, str]] = GATEWAY_FIELDS
) -> DataFrame:
    """Wide rows of one source: newest value of each field per decoded key; keys not validated."""
    cells = read_cells(spark, tables_dir).where(F.col("source_table") == source)
    chosen = C.decode_cells(C.select_columns(cells, list(fields)))
    return C.pivot_latest(chosen, [q for _, q in fields])


def _pivot_sql(source: str, fields, key_filter: str = "TRUE") -> str:
    cond = " OR ".join(f"(family = '{f}' AND qualifier = '{q}')" for f, q in fields)
    cols = ", ".join(f"max_by(v, version) FILTER (WHERE qualifier = '{q}') AS \"{q}\"" for _, q in fields)
    return (
        f"SELECT k AS row_key, {cols} FROM (SELECT *, {_DK} AS k, {_DV} AS v FROM cell_dump "
        f"WHERE source_table = '{source}' AND ({cond})) WHERE {key_filter} GROUP BY k"
    )


GATEWAY_ROWS_SQL = _pivot_sql(GATEWAY, GATEWAY_FIELDS)


def conform_task_rows(spark: SparkSession, tables_dir: str, task_id: int | None = None) -> DataFrame:
    """A task's source pivoted to its fields and given its schema: rowKey, then the fields in order.

    Default task: the first valid one. A field the cells never hold is an all-NULL column.
    """
    from cellflow.operators import tasks as T

    tasks = read_table(spark, tables_dir, "flow_tasks")
    fields = read_table(spark, tables_dir, "task_fields")
    if task_id is None:
        valid = T.validate_task_fields(tasks, fields).where("is_valid")
        task_id = int(valid.agg(F.min("task_id")).first()[0])
    task = tasks.where(F.col("task_id") == task_id).select("source_table").first()
    flist = [(r[0], r[1]) for r in fields.where(F.col("task_id") == task_id).orderBy("position", "field_id").select("column_family", "column_field").collect()]
    cells = read_cells(spark, tables_dir).where(F.col("source_table") == task["source_table"])
    chosen = C.decode_cells(C.select_columns(cells, flist))
    wide = C.pivot_latest(chosen, [q for _, q in flist]).withColumnRenamed("row_key", "rowKey")
    return C.conform_schema(wide, [q for _, q in flist])


def families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared and present column families per source table, with distinct cell counts."""
    return C.list_families(read_table(spark, tables_dir, "source_catalog"), read_cells(spark, tables_dir))


FAMILIES_SQL = """
WITH d AS (SELECT DISTINCT source_table, family FROM source_catalog),
c AS (SELECT source_table, family, count(*) AS n FROM (SELECT DISTINCT source_table, row_key, family, qualifier, version FROM cell_dump) GROUP BY ALL)
SELECT coalesce(d.source_table, c.source_table) AS source_table, coalesce(d.family, c.family) AS family,
       d.family IS NOT NULL AS declared, coalesce(c.n, 0)::BIGINT AS cell_count
FROM d FULL OUTER JOIN c ON d.source_table = c.source_table AND d.family = c.family
"""


def extract_kiln_range(
    spark: SparkSession,
    tables_dir: str,
    source: str = KILN,
    fields: Sequence[tuple[str, str]] = KILN_FIELDS,
    start: str = KILN_START,
    stop: str = KILN_STOP,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Keyed, month-labelled wide rows of a source's key range.

    Cells in the range with a bad key are written to ``quarantine_dir``, by default a
    new folder ``extract-quarantine-*`` of the shared folder.
    """
    rows, bad = C.extract_range(read_cells(spark, tables_dir), source, list(fields), start, stop)
    bad.write.mode("overwrite").parquet(quarantine_dir or new_work_dir(spark, "extract-quarantine"))
    return rows


def _extract_sql(source, fields, start, stop) -> str:
    inner = _pivot_sql(source, fields, f"k >= '{start}' AND k < '{stop}' AND {D.valid_key('k')}")
    names = ", ".join(f'"{q}"' for _, q in fields)
    return (
        f"SELECT replace(replace(row_key, ' ', '_'), ':', '-') AS record_key, substr(row_key, 1, 7) AS partition_path, "
        f"row_key AS \"rowKey\", {names} FROM ({inner})"
    )


EXTRACT_KILN_RANGE_SQL = _extract_sql(KILN, KILN_FIELDS, KILN_START, KILN_STOP)

# The kiln fields over every key of the source, as a stream of the whole export leaves them.
EXTRACT_KILN_ALL_SQL = _extract_sql(KILN, KILN_FIELDS, "", "\uffff")


def record_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake record key of each distinct valid row key."""
    keys = Q.valid_keys(read_cells(spark, tables_dir))
    return keys.select("source_table", "row_key", K.record_key(F.col("row_key")).alias("record_key"))


RECORD_KEYS_SQL = f"""
SELECT source_table, k AS row_key, replace(replace(k, ' ', '_'), ':', '-') AS record_key
FROM (SELECT DISTINCT source_table, {_DK} AS k FROM cell_dump) WHERE {D.valid_key('k')}
"""


def partition_paths(spark: SparkSession, tables_dir: str, grain: str = "month") -> DataFrame:
    """Month (or day) partition of each distinct valid row key, from its own wall clock."""
    keys = Q.valid_keys(read_cells(spark, tables_dir))
    return keys.select("source_table", "row_key", K.partition_path(F.col("row_key"), grain).alias("partition_path"))


PARTITION_PATHS_SQL = f"""
SELECT source_table, k AS row_key, substr(k, 1, 7) AS partition_path
FROM (SELECT DISTINCT source_table, {_DK} AS k FROM cell_dump) WHERE {D.valid_key('k')}
"""


CLEAN_CELL_COLUMNS = ("source_table", "row_key", "family", "qualifier", "version", "cell_value", "key_ts", "partition_path")


def load_cells(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw export into a clean, deduplicated cell table plus a quarantine of bad keys.

    The export is read with its declared schema (another schema is an error).
    Clean cells are written partitioned by source table and month, bad-key
    cells with raw bytes and reason beside them; rerunning rewrites the same
    rows. Returns the clean table read back.
    """
    out = out_dir or new_work_dir(spark, "cells")
    text_key = decode_utf8(F.col("row_key"))
    cells = C.by_row(read_cells(spark, tables_dir))
    marked = cells.withColumns({"_k": text_key, "_reason": K.bad_key_reason(F.col("row_key"), text_key)})
    clean = marked.where(F.col("_reason").isNull()).dropDuplicates(list(C.CELL_COORDINATE)).select(
        "source_table",
        F.col("_k").alias("row_key"),
        "family",
        "qualifier",
        "version",
        decode_utf8(F.col("cell_value")).alias("cell_value"),
        K.key_ts(F.col("_k")).alias("key_ts"),
        K.partition_path(F.col("_k")).alias("partition_path"),
    )
    clean.hint("rebalance", "source_table", "partition_path").write.mode("overwrite").partitionBy(
        "source_table", "partition_path"
    ).parquet(f"{out}/clean")
    bad = marked.where(F.col("_reason").isNotNull()).dropDuplicates(list(C.CELL_COORDINATE)).select(*C.CELL_COORDINATE, "cell_value", F.col("_reason").alias("reason"))
    bad.write.mode("overwrite").partitionBy("source_table").parquet(f"{out}/quarantine")
    schema = clean.schema
    back = spark.read.schema(schema).option("basePath", f"{out}/clean").parquet(f"{out}/clean")
    return back.select(*CLEAN_CELL_COLUMNS)


LOAD_CELLS_SQL = f"""
SELECT DISTINCT source_table, k AS row_key, family, qualifier, version, {_DV} AS cell_value,
       {D.key_ts('k')} AS key_ts, substr(k, 1, 7) AS partition_path
FROM (SELECT *, {_DK} AS k FROM cell_dump) WHERE {D.valid_key('k')}
"""


def first_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Create ``<root>/ods_plant/kiln_07_hist`` from the kiln range unless it exists; return it read back."""
    base = root or new_work_dir(spark, "lake")
    path = f"{base}/ods_plant/kiln_07_hist"
    write_partitioned(extract_kiln_range(spark, tables_dir), path)
    return read_keyed(spark, path)


def wide_pivot_all(spark: SparkSession, tables_dir: str, source: str = KILN) -> DataFrame:
    """Every field of a source pivoted into one wide row per valid key, columns named family:qualifier.

    For tables with hundreds of fields a pivot expression per field grows the
    plan; instead each key's newest cells are gathered into one map in a single
    aggregation, and columns are read out of it. Only the list of field names
    (one per column) comes to the driver.
    """
    cells = read_cells(spark, tables_dir).where(F.col("source_table") == source)
    newest = C.latest_cells(C.decode_cells(cells))
    valid = newest.where(K.is_valid_key(F.col("row_key"))).withColumn("name", F.concat_ws(":", "family", "qualifier"))
    named = cells.where(K.is_valid_key(decode_utf8(F.col("row_key")))).select(F.concat_ws(":", "family", "qualifier"))
    names = sorted(r[0] for r in named.distinct().collect())
    per_key = valid.groupBy("row_key").agg(F.map_from_entries(F.collect_list(F.struct("name", "cell_value"))).alias("m"))
    # Names can differ only in case, so the columns are never looked up by name again.
    k = F.col("row_key")
    keys = [K.record_key(k).alias("record_key"), K.partition_path(k).alias("partition_path"), k.alias("rowKey")]
    return per_key.select(*keys, *[F.col("m")[n].alias(n) for n in names])


def flat_properties(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """One row per property of the JSON objects that devices send.

    Cells with broken JSON are written to the new folder ``quarantine``.
    """
    rows, broken = J.flatten(staged(spark, J.read_objects(read_cells(spark, tables_dir)), "json-objects"))
    broken.write.parquet(quarantine or f"{new_work_dir(spark, 'broken-json')}/cells")
    return rows
