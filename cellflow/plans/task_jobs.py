"""Named jobs over backfill task configuration (``flow_tasks``, ``task_fields``).

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. They check and
plan task runs before any data is copied: field lists, schemas, bounds, read
slices and how many rows each slice would carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellflow.operators import cells as C
from cellflow.operators import quality as Q
from cellflow.operators import tasks as T
from cellflow.plans import duck as D
from cellflow.sources.catalog import read_cells, read_table, staged


# DuckDB building blocks: task bounds as wall clock in the task zone, and the
# distinct valid decoded keys holding a cell each task selects.
TASK_BOUNDS_SQL = """(SELECT *, CASE WHEN S < E THEN ceil(date_diff('second', S, E) / 21600.0)::BIGINT ELSE 0 END AS n
FROM (SELECT task_id, source_table,
  date_trunc('second', timezone(coalesce(zone, 'UTC'), range_start)) AS S,
  date_trunc('second', timezone(coalesce(zone, 'UTC'), range_end)) AS E FROM flow_tasks))"""
_SELECTED = f"""(SELECT DISTINCT f.task_id, c.source_table, c.k, {D.key_ts('c.k')} AS key_ts
FROM (SELECT DISTINCT source_table, {D.decode('row_key')} AS k, family, qualifier FROM cell_dump) c
JOIN task_fields f ON f.column_family = c.family AND f.column_field = c.qualifier
JOIN flow_tasks t ON t.task_id = f.task_id AND t.source_table = c.source_table
WHERE {D.valid_key('c.k')})"""
_SLICES = f"""(SELECT task_id, i::INT AS slice_id, S + i * INTERVAL 6 HOUR AS slice_start,
  S + (i + 1) * INTERVAL 6 HOUR AS slice_end, least(S + (i + 1) * INTERVAL 6 HOUR, E) AS clamped_end
FROM (SELECT *, unnest(range(n)) AS i FROM {TASK_BOUNDS_SQL} WHERE n > 0))"""


def _tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flow_tasks")


def _fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "task_fields")


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.decode_cells(read_cells(spark, tables_dir))


def field_list_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every task's field count, validity and the reason an invalid list is rejected."""
    return T.validate_task_fields(_tasks(spark, tables_dir), _fields(spark, tables_dir))


FIELD_LIST_CHECKS_SQL = """
WITH f AS (SELECT task_id, count(*) AS n,
             count(*) FILTER (WHERE lower(column_field) IN ('rowkey', 'record_key', 'partition_path')) AS reserved,
             count(DISTINCT lower(column_field)) AS names FROM task_fields GROUP BY task_id),
r AS (SELECT t.task_id, coalesce(n, 0)::INT AS field_count,
        CASE WHEN coalesce(n, 0) = 0 THEN 'no_fields' WHEN reserved > 0 THEN 'reserved_name'
             WHEN names < n THEN 'duplicate_name' END AS reason
      FROM flow_tasks t LEFT JOIN f USING (task_id))
SELECT task_id, field_count, reason IS NULL AS is_valid, reason FROM r
"""


def output_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid task's target columns in order."""
    return T.task_schema(_tasks(spark, tables_dir), _fields(spark, tables_dir))


OUTPUT_COLUMNS_SQL = f"""
WITH v AS ({FIELD_LIST_CHECKS_SQL})
SELECT task_id, ordinal, column_name, 'string' AS data_type, ordinal >= 3 AS nullable FROM (
  SELECT v.task_id, c.ordinal, c.column_name FROM v,
    (VALUES (0, 'record_key'), (1, 'partition_path'), (2, 'rowKey')) c(ordinal, column_name) WHERE v.is_valid
  UNION ALL
  SELECT f.task_id, (row_number() OVER (PARTITION BY f.task_id ORDER BY position, field_id) + 2)::INT, f.column_field
  FROM task_fields f JOIN v ON v.task_id = f.task_id WHERE v.is_valid)
"""


def range_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each task's range bounds as wall-clock row keys in its zone."""
    return T.format_row_keys(_tasks(spark, tables_dir))


RANGE_KEYS_SQL = f"""
SELECT task_id, strftime(S, '%Y-%m-%d %H:%M:%S') AS start_key, strftime(E, '%Y-%m-%d %H:%M:%S') AS end_key FROM {TASK_BOUNDS_SQL}
"""


def read_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every task's 6-hour read slices, with the clamped end of each."""
    return T.slice_plan(_tasks(spark, tables_dir))


READ_SLICES_SQL = f"SELECT * FROM {_SLICES}"


def keys_by_slice(spark: SparkSession, tables_dir: str, clamp: bool = True) -> DataFrame:
    """Each valid key of a task's source within its range, with the slice that reads it."""
    keys = Q.valid_keys(read_cells(spark, tables_dir))
    return T.time_slices(_tasks(spark, tables_dir), keys, clamp=clamp)


KEYS_BY_SLICE_SQL = f"""
SELECT b.task_id, k.k AS row_key, floor(date_diff('second', b.S, k.key_ts) / 21600)::INT AS slice_id,
  b.S + floor(date_diff('second', b.S, k.key_ts) / 21600)::INT * INTERVAL 6 HOUR AS slice_start,
  least(b.S + (floor(date_diff('second', b.S, k.key_ts) / 21600)::INT + 1) * INTERVAL 6 HOUR, b.E) AS slice_end
FROM {TASK_BOUNDS_SQL} b
JOIN (SELECT DISTINCT source_table, {D.decode('row_key')} AS k, {D.key_ts(D.decode('row_key'))} AS key_ts FROM cell_dump) k
  ON k.source_table = b.source_table AND k.key_ts >= b.S AND k.key_ts < b.E
"""


def rows_per_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each clamped slice of each task would copy, empty slices included."""
    return T.slice_row_counts(_tasks(spark, tables_dir), _fields(spark, tables_dir), _decoded(spark, tables_dir))


ROWS_PER_SLICE_SQL = f"""
SELECT s.task_id, s.slice_id, count(DISTINCT k.k) AS rows
FROM {_SLICES} s LEFT JOIN {_SELECTED} k
  ON k.task_id = s.task_id AND k.key_ts >= s.slice_start AND k.key_ts < s.clamped_end
GROUP BY s.task_id, s.slice_id
"""


def overshoot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the unclamped last slice of each task reads past its end."""
    return T.overshoot_rows(_tasks(spark, tables_dir), _fields(spark, tables_dir), _decoded(spark, tables_dir))


OVERSHOOT_SQL = f"""
SELECT b.task_id, b.S + b.n * INTERVAL 6 HOUR AS unclamped_end, count(DISTINCT k.k) AS extra_rows
FROM {TASK_BOUNDS_SQL} b LEFT JOIN {_SELECTED} k
  ON k.task_id = b.task_id AND k.key_ts >= b.E AND k.key_ts < b.S + b.n * INTERVAL 6 HOUR
WHERE b.S < b.E GROUP BY b.task_id, b.S, b.n
"""


def idle_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks that would copy nothing, with the first reason."""
    return T.empty_tasks(_tasks(spark, tables_dir), _fields(spark, tables_dir), _decoded(spark, tables_dir))


IDLE_TASKS_SQL = f"""
SELECT task_id, reason FROM (
  SELECT b.task_id, CASE
    WHEN b.S >= b.E THEN 'empty_range'
    WHEN NOT EXISTS (SELECT 1 FROM cell_dump c WHERE c.source_table = b.source_table) THEN 'no_source'
    WHEN NOT EXISTS (SELECT 1 FROM task_fields f WHERE f.task_id = b.task_id) THEN 'no_fields'
    WHEN NOT EXISTS (SELECT 1 FROM {_SELECTED} k WHERE k.task_id = b.task_id AND k.key_ts >= b.S AND k.key_ts < b.E) THEN 'no_cells'
  END AS reason FROM {TASK_BOUNDS_SQL} b) WHERE reason IS NOT NULL
"""


def missing_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks whose source table holds no cells, and whether it is declared."""
    return T.unknown_source_tables(
        _tasks(spark, tables_dir), read_table(spark, tables_dir, "source_catalog"), read_cells(spark, tables_dir)
    )


MISSING_SOURCES_SQL = """
SELECT t.task_id, t.source_table, EXISTS (SELECT 1 FROM source_catalog c WHERE c.source_table = t.source_table) AS declared
FROM flow_tasks t WHERE NOT EXISTS (SELECT 1 FROM cell_dump d WHERE d.source_table = t.source_table)
"""


def overlapping_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of tasks copying overlapping ranges of one source into one target."""
    return T.task_range_overlaps(_tasks(spark, tables_dir))


OVERLAPPING_RANGES_SQL = """
SELECT a.task_id AS task_a, b.task_id AS task_b, greatest(a.range_start, b.range_start) AS overlap_start,
       least(a.range_end, b.range_end) AS overlap_end
FROM flow_tasks a JOIN flow_tasks b ON a.source_table = b.source_table AND a.target_datasource = b.target_datasource
  AND a.target_table = b.target_table AND a.task_id < b.task_id
WHERE a.range_start < a.range_end AND b.range_start < b.range_end
  AND greatest(a.range_start, b.range_start) < least(a.range_end, b.range_end)
"""


def conflicting_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets shared by tasks with different column lists."""
    return T.shared_target_conflicts(_tasks(spark, tables_dir), _fields(spark, tables_dir))


_LISTS = """(SELECT t.task_id, t.target_datasource, t.target_table, t.created_at,
  coalesce((SELECT list(column_field ORDER BY position, field_id) FROM task_fields f WHERE f.task_id = t.task_id), []) AS columns
FROM flow_tasks t)"""

CONFLICTING_TARGETS_SQL = f"""
SELECT target_datasource, target_table, count(*) AS tasks, count(DISTINCT columns) AS layouts,
  arg_min(task_id, (created_at, task_id)) AS first_task
FROM {_LISTS} GROUP BY ALL HAVING count(DISTINCT columns) > 1
"""


def mismatched_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks with a valid field list whose target an earlier task creates with another one."""
    cells = read_cells(spark, tables_dir)
    return T.schema_mismatch(_tasks(spark, tables_dir), _fields(spark, tables_dir), cells)


MISMATCHED_SCHEMAS_SQL = f"""
WITH v AS ({FIELD_LIST_CHECKS_SQL}),
c AS (SELECT l.*, v.is_valid, v.is_valid AND EXISTS (SELECT 1 FROM cell_dump d WHERE d.source_table = t.source_table) AS creating
      FROM {_LISTS} l JOIN v USING (task_id) JOIN flow_tasks t USING (task_id)),
fixed AS (SELECT target_datasource, target_table, arg_min(columns, (created_at, task_id)) AS expected,
            min((created_at, task_id)) AS creator FROM c WHERE creating GROUP BY ALL)
SELECT c.task_id, fixed.expected, c.columns AS found FROM c JOIN fixed USING (target_datasource, target_table)
WHERE c.is_valid AND (c.created_at, c.task_id) > fixed.creator AND c.columns <> fixed.expected
"""


def halved_slices(spark: SparkSession, tables_dir: str, max_rows: int = 5000) -> DataFrame:
    """Each task's range split by repeated halving until no slice holds more than ``max_rows`` rows."""
    return T.adaptive_slices(
        _tasks(spark, tables_dir),
        _fields(spark, tables_dir),
        _decoded(spark, tables_dir),
        max_rows,
        stage=lambda counts: staged(spark, counts, "halving-nodes"),
    )
