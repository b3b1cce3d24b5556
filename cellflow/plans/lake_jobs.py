"""Named jobs over the lake upsert log (``lake_commits``).

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that write
(compaction, upsert, re-partitioning) write under a fresh folder of the shared
folder named by ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellflow.operators import lake as L
from cellflow.sources.catalog import new_work_dir, read_table
from cellflow.sources.tables import read_keyed, upsert, write_partitioned

AS_OF = "20241012000000000"
SINCE = "20241101000000000"

_SNAPSHOT_COLS = ", ".join(L.SNAPSHOT_COLUMNS)

# DuckDB statement of the current snapshot: newest whole row per record identity.
LATEST_SNAPSHOT_SQL = f"""
SELECT DISTINCT ON (target_table, partition_path, record_key) {_SNAPSHOT_COLS}
FROM lake_commits ORDER BY target_table, partition_path, record_key, commit_time DESC
"""


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lake_commits")


def current_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lake table's current state: the last whole row per (partition_path, record_key)."""
    return L.latest_snapshot(_log(spark, tables_dir))


def snapshot_after(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every lake table as it stood after the commit ``as_of``."""
    return L.snapshot_as_of(_log(spark, tables_dir), as_of)


SNAPSHOT_AFTER_SQL = f"""
SELECT DISTINCT ON (target_table, partition_path, record_key) {_SNAPSHOT_COLS}
FROM lake_commits WHERE commit_time <= '{AS_OF}'
ORDER BY target_table, partition_path, record_key, commit_time DESC
"""


def changes_since(spark: SparkSession, tables_dir: str, since: str = SINCE) -> DataFrame:
    """Latest row of every record written by a commit after ``since``."""
    return L.incremental_changes(_log(spark, tables_dir), since)


CHANGES_SINCE_SQL = f"SELECT * FROM ({LATEST_SNAPSHOT_SQL}) WHERE commit_time > '{SINCE}'"


def merge_last_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lake table, its last commit merged by key into the snapshot of the commits before it."""
    earlier, batch = L.split_last_commit(_log(spark, tables_dir))
    return L.merge_by_key(L.latest_snapshot(earlier), batch)


# Merging the last commit into the snapshot before it gives the current snapshot.
MERGE_LAST_COMMIT_SQL = LATEST_SNAPSHOT_SQL


def change_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct commit row labelled 'insert' or 'update' against the table before it."""
    return L.tag_changes(_log(spark, tables_dir))


CHANGE_TAGS_SQL = """
WITH r AS (SELECT DISTINCT target_table, commit_time, partition_path, record_key FROM lake_commits)
SELECT *, CASE WHEN commit_time = min(commit_time) OVER (PARTITION BY target_table, partition_path, record_key)
          THEN 'insert' ELSE 'update' END AS change FROM r
"""


def commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commit: rows written, inserts, updates, partitions touched and rows with NULL value."""
    return L.commit_summary(_log(spark, tables_dir))


COMMITS_SQL = """
WITH r AS (SELECT DISTINCT ON (target_table, commit_time, partition_path, record_key)
             target_table, commit_time, partition_path, record_key, value FROM lake_commits),
f AS (SELECT *, min(commit_time) OVER (PARTITION BY target_table, partition_path, record_key) AS first_commit FROM r)
SELECT target_table, commit_time, count(*) AS rows,
       count(*) FILTER (WHERE commit_time = first_commit) AS inserts,
       count(*) FILTER (WHERE commit_time > first_commit) AS updates,
       count(DISTINCT partition_path) AS partitions,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM f GROUP BY ALL
"""


def partition_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys stored under more than one partition path of the same lake table."""
    return L.key_partition_conflicts(_log(spark, tables_dir))


PARTITION_CONFLICTS_SQL = """
SELECT target_table, record_key, list_sort(list(DISTINCT partition_path)) AS partitions,
       arg_max(partition_path, (commit_time, partition_path)) AS latest_partition
FROM lake_commits GROUP BY ALL HAVING count(DISTINCT partition_path) > 1
"""


def nulled_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates that replaced a stored non-NULL payload value with NULL."""
    return L.null_overwrites(_log(spark, tables_dir))


NULLED_VALUES_SQL = """
WITH r AS (SELECT DISTINCT ON (target_table, commit_time, partition_path, record_key) * FROM lake_commits),
p AS (SELECT *, lag(value) OVER w AS pv, lag(status) OVER w AS ps, lag(unit) OVER w AS pu, lag(props) OVER w AS pp
      FROM r WINDOW w AS (PARTITION BY target_table, partition_path, record_key ORDER BY commit_time))
SELECT target_table, partition_path, record_key, commit_time, 'value' AS "column", pv AS old_value FROM p WHERE value IS NULL AND pv IS NOT NULL
UNION ALL SELECT target_table, partition_path, record_key, commit_time, 'status', ps FROM p WHERE status IS NULL AND ps IS NOT NULL
UNION ALL SELECT target_table, partition_path, record_key, commit_time, 'unit', pu FROM p WHERE unit IS NULL AND pu IS NOT NULL
UNION ALL SELECT target_table, partition_path, record_key, commit_time, 'props', pp FROM p WHERE props IS NULL AND pp IS NOT NULL
"""


def partition_rewrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commit and partition it writes: batch keys, and the partition's keys before and after."""
    return L.touched_partitions(_log(spark, tables_dir))


PARTITION_REWRITES_SQL = """
WITH r AS (SELECT DISTINCT target_table, commit_time, partition_path, record_key FROM lake_commits),
f AS (SELECT target_table, partition_path, record_key, min(commit_time) AS first_commit FROM r GROUP BY ALL),
c AS (SELECT DISTINCT target_table, commit_time, partition_path FROM r)
SELECT c.target_table, c.commit_time, c.partition_path,
  (SELECT count(*) FROM r WHERE r.target_table = c.target_table AND r.commit_time = c.commit_time AND r.partition_path = c.partition_path) AS batch_rows,
  (SELECT count(*) FROM f WHERE f.target_table = c.target_table AND f.partition_path = c.partition_path AND f.first_commit < c.commit_time) AS rows_before,
  (SELECT count(*) FROM f WHERE f.target_table = c.target_table AND f.partition_path = c.partition_path AND f.first_commit <= c.commit_time) AS rows_after
FROM c
"""


def partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current keys in every partition of every lake table."""
    return L.partition_row_counts(current_snapshot(spark, tables_dir))


PARTITION_COUNTS_SQL = f"""
SELECT target_table, partition_path, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_value_rows,
       max(commit_time) AS last_commit
FROM ({LATEST_SNAPSHOT_SQL}) GROUP BY ALL
"""


def no_op_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that only replayed rows already stored."""
    return L.replayed_commits(_log(spark, tables_dir))


NO_OP_COMMITS_SQL = """
WITH r AS (SELECT DISTINCT ON (target_table, commit_time, partition_path, record_key) * FROM lake_commits),
p AS (SELECT *, lag(commit_time) OVER w IS NOT NULL AS has_prev,
        lag("rowKey") OVER w AS pk, lag(value) OVER w AS pv, lag(status) OVER w AS ps, lag(unit) OVER w AS pu, lag(props) OVER w AS pp
      FROM r WINDOW w AS (PARTITION BY target_table, partition_path, record_key ORDER BY commit_time))
SELECT target_table, commit_time, count(*) AS rows FROM p GROUP BY ALL
HAVING bool_and(has_prev AND "rowKey" IS NOT DISTINCT FROM pk AND value IS NOT DISTINCT FROM pv
  AND status IS NOT DISTINCT FROM ps AND unit IS NOT DISTINCT FROM pu AND props IS NOT DISTINCT FROM pp)
"""


def compact(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Compact every lake table's log into its current snapshot, one table per target.

    Each target is written under ``<root>/target_table=<target_table>/`` partitioned by
    ``partition_path``; rewriting over the same log gives the same rows. Returns
    all compacted tables read back, with a ``target_table`` column.
    """
    base = root or new_work_dir(spark, "compacted")
    snapshot = current_snapshot(spark, tables_dir)
    out = snapshot.hint("rebalance", "target_table", "partition_path").sortWithinPartitions(
        "target_table", "partition_path", "record_key"
    )
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "target_table", "partition_path"
    ).parquet(base)
    back = spark.read.schema(snapshot.schema).option("basePath", base).parquet(base)
    return back.select(*L.SNAPSHOT_COLUMNS)


COMPACT_SQL = LATEST_SNAPSHOT_SQL


def upsert_last_commit(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store each lake table as of its second-to-last commit, then upsert its last commit.

    The stored tables are written under one folder keyed by (target_table,
    partition_path, record_key) and partitioned by (target_table,
    partition_path); the upsert rewrites only the partitions the last commits
    touch. Returns the table after the upsert, read back.
    """
    base = root or new_work_dir(spark, "upserted")
    earlier, batch = L.split_last_commit(_log(spark, tables_dir))
    stored = L.latest_snapshot(earlier)
    parts = ["target_table", "partition_path"]
    write_partitioned(stored, base, parts, ["record_key"])
    upsert(batch, base, keys=["record_key"], partition_by=parts)
    return read_keyed(spark, base).select(*L.SNAPSHOT_COLUMNS)


UPSERT_LAST_COMMIT_SQL = LATEST_SNAPSHOT_SQL


def regrain(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Move every lake table from day to month partitions; the newest row of a key wins whole."""
    base = root or new_work_dir(spark, "regrained")
    moved = L.regrain_to_month(current_snapshot(spark, tables_dir))
    parts = ["target_table", "partition_path"]
    moved.hint("rebalance", *parts).sortWithinPartitions(*parts, "record_key").write.mode("overwrite").partitionBy(
        *parts
    ).parquet(base)
    back = spark.read.schema(moved.schema).option("basePath", base).parquet(base)
    return back.select(*L.SNAPSHOT_COLUMNS)


REGRAIN_SQL = f"""
SELECT DISTINCT ON (target_table, substr(record_key, 1, 7), record_key)
  target_table, substr(record_key, 1, 7) AS partition_path, record_key, commit_time, "rowKey", value, status, unit, props
FROM ({LATEST_SNAPSHOT_SQL})
ORDER BY target_table, substr(record_key, 1, 7), record_key, commit_time DESC
"""


def histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of every lake record with the period it was valid."""
    return L.record_history(_log(spark, tables_dir))


HISTORIES_SQL = """
WITH r AS (SELECT DISTINCT ON (target_table, partition_path, record_key, commit_time) *,
             {'k': rowKey, 'v': value, 's': status, 'u': unit, 'p': props} AS state FROM lake_commits),
m AS (SELECT *, lag(state) OVER (PARTITION BY target_table, partition_path, record_key ORDER BY commit_time) AS before FROM r)
SELECT target_table, partition_path, record_key, commit_time AS valid_from,
  lead(commit_time) OVER (PARTITION BY target_table, partition_path, record_key ORDER BY commit_time) AS valid_to,
  rowKey, value, status, unit, props
FROM m WHERE before IS NULL OR before IS DISTINCT FROM state
"""
