"""Named jobs over task runs: the run ledger and the backfill runs themselves.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. Backfill jobs
write their targets, ledger and quarantine under a fresh root folder of the
shared folder named by ``spark.checkpoint.dir`` unless a root is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.functions.text import quoted
from cellflow.operators import runs as R
from cellflow.operators import tasks as T
from cellflow.plans import backfill as B
from cellflow.plans import cell_jobs as CJ
from cellflow.plans import duck as D
from cellflow.plans import task_jobs as TJ
from cellflow.sources.catalog import new_work_dir, read_cells, read_table
from cellflow.sources.folders import remove_own_folder
from cellflow.sources.tables import read_keyed

STUCK_AS_OF = "2025-01-01 00:00:00"

_LEDGER = """(SELECT DISTINCT ON (task_id, task_uuid) task_id, task_uuid, execute_state, execute_time, complete_time
FROM run_events ORDER BY task_id, task_uuid, seq DESC, event_id DESC)"""


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every run, folded from its status events."""
    return R.run_ledger(read_table(spark, tables_dir, "run_events"))


LEDGER_SQL = f"SELECT * FROM {_LEDGER}"


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task: runs, outcomes and the latest run's state and start."""
    return R.task_run_summary(read_table(spark, tables_dir, "flow_tasks"), read_table(spark, tables_dir, "run_events"))


RUN_HISTORY_SQL = f"""
WITH l AS {_LEDGER},
c AS (SELECT task_id, count(*) AS runs, count(*) FILTER (WHERE execute_state = 2) AS done,
        count(*) FILTER (WHERE execute_state = 3) AS failed, count(*) FILTER (WHERE execute_state = 1) AS running,
        arg_max(execute_state, (execute_time, task_uuid)) AS latest_state, max(execute_time) AS latest_start
      FROM l GROUP BY task_id)
SELECT t.task_id, coalesce(runs, 0) AS runs, coalesce(done, 0) AS done, coalesce(failed, 0) AS failed,
       coalesce(running, 0) AS running, latest_state::INT AS latest_state, latest_start
FROM flow_tasks t LEFT JOIN c USING (task_id)
"""


def stuck(spark: SparkSession, tables_dir: str, as_of: str = STUCK_AS_OF, limit_hours: int = 24) -> DataFrame:
    """Runs still marked running more than ``limit_hours`` after they started, as of a UTC time."""
    return R.stuck_runs(read_table(spark, tables_dir, "run_events"), as_of, limit_hours)


STUCK_SQL = f"""
SELECT task_id, task_uuid, execute_time,
  floor(date_diff('microsecond', execute_time, TIMESTAMPTZ '{STUCK_AS_OF}+00') / 3600000000)::BIGINT AS age_hours
FROM {_LEDGER} WHERE execute_state = 1 AND execute_time < TIMESTAMPTZ '{STUCK_AS_OF}+00' - INTERVAL 24 HOUR
"""


def hidden_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that logged a failure and later reported done."""
    return R.failed_then_done(read_table(spark, tables_dir, "run_events"))


HIDDEN_FAILURES_SQL = """
SELECT task_id, task_uuid,
  arg_min(complete_time, seq) FILTER (WHERE execute_state = 3) AS failed_at,
  arg_max(complete_time, (seq, event_id)) FILTER (WHERE execute_state = 2) AS done_at
FROM run_events GROUP BY ALL
HAVING max(seq) FILTER (WHERE execute_state = 2) > min(seq) FILTER (WHERE execute_state = 3)
"""


def duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate run-duration quantiles per target table."""
    return R.run_duration_quantiles(read_table(spark, tables_dir, "run_events"), read_table(spark, tables_dir, "flow_tasks"))


def run_kiln_task(spark: SparkSession, tables_dir: str, root: str | None = None, clamp: bool = True) -> DataFrame:
    """Back-fill the kiln range (four fields) into ``ods_plant/kiln_07_hist`` and return the target."""
    base = root or new_work_dir(spark, "backfill")
    task = B.Task(
        task_id=1,
        source_table=CJ.KILN,
        fields=tuple(CJ.KILN_FIELDS),
        start_key=CJ.KILN_START,
        end_key=CJ.KILN_STOP,
        target_datasource="ods_plant",
        target_table="kiln_07_hist",
    )
    path = B.run_task(read_cells(spark, tables_dir), task, base, clamp=clamp)
    return read_keyed(spark, path)


RUN_KILN_TASK_SQL = CJ.EXTRACT_KILN_RANGE_SQL


def run_every_task(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run every configured task into its target and report outcome and row counts per task."""
    base = root or new_work_dir(spark, "backfill-all")
    return B.run_tasks(
        read_cells(spark, tables_dir),
        read_table(spark, tables_dir, "flow_tasks"),
        read_table(spark, tables_dir, "task_fields"),
        base,
    )


# Per task: the text range of its keys, and the distinct decoded keys in it holding a selected cell.
_PICKED = f"""(SELECT DISTINCT b.task_id, c.k, {D.valid_key('c.k')} AS is_valid
FROM (SELECT task_id, source_table, strftime(S, '%Y-%m-%d %H:%M:%S') AS lo, strftime(E, '%Y-%m-%d %H:%M:%S') AS hi
      FROM {TJ.TASK_BOUNDS_SQL}) b
JOIN task_fields f ON f.task_id = b.task_id
JOIN (SELECT DISTINCT source_table, {D.decode('row_key')} AS k, family, qualifier FROM cell_dump) c
  ON c.source_table = b.source_table AND c.family = f.column_family AND c.qualifier = f.column_field
WHERE c.k >= b.lo AND c.k < b.hi)"""

def _run_tasks_sql(chosen: str) -> str:
    """DuckDB statement of the run report for the tasks ``chosen`` selects from flow_tasks, run into empty targets."""
    return f"""
WITH v AS ({TJ.FIELD_LIST_CHECKS_SQL}),
l AS (SELECT t.task_id, t.target_datasource, t.target_table, t.created_at,
        coalesce((SELECT list(column_field ORDER BY position, field_id) FROM task_fields f WHERE f.task_id = t.task_id), []) AS columns,
        v.is_valid AND EXISTS (SELECT 1 FROM cell_dump d WHERE d.source_table = t.source_table) AS creating
      FROM ({chosen}) t JOIN v USING (task_id)),
fixed AS (SELECT target_datasource, target_table, arg_min(columns, (created_at, task_id)) AS expected FROM l WHERE creating GROUP BY ALL),
s AS (SELECT l.task_id, CASE WHEN l.creating AND l.columns = fixed.expected THEN 2 ELSE 3 END AS final_state
      FROM l LEFT JOIN fixed USING (target_datasource, target_table)),
p AS (SELECT task_id, count(*) FILTER (WHERE is_valid) AS w, count(*) FILTER (WHERE NOT is_valid) AS q FROM {_PICKED} GROUP BY task_id)
SELECT s.task_id, s.final_state::INT AS final_state,
  CASE WHEN s.final_state = 2 THEN coalesce(p.w, 0) ELSE 0 END::BIGINT AS rows_written,
  CASE WHEN s.final_state = 2 THEN coalesce(p.q, 0) ELSE 0 END::BIGINT AS rows_quarantined
FROM s LEFT JOIN p USING (task_id)
"""


RUN_EVERY_TASK_SQL = _run_tasks_sql("SELECT * FROM flow_tasks")


def run_over_stored_targets(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run every configured task over targets that hold rows of earlier runs; report inserts and replacements too."""
    base = root or new_work_dir(spark, "backfill-over")
    B.load_targets(read_table(spark, tables_dir, "stored_targets"), read_table(spark, tables_dir, "stored_rows"), base)
    return B.run_tasks(
        read_cells(spark, tables_dir),
        read_table(spark, tables_dir, "flow_tasks"),
        read_table(spark, tables_dir, "task_fields"),
        base,
        count_new=True,
    )


RUN_OVER_STORED_TARGETS_SQL = f"""
WITH v AS ({TJ.FIELD_LIST_CHECKS_SQL}),
l AS (SELECT t.task_id, t.target_datasource, t.target_table, t.created_at,
        coalesce((SELECT list(column_field ORDER BY position, field_id) FROM task_fields f WHERE f.task_id = t.task_id), []) AS columns,
        v.is_valid AND EXISTS (SELECT 1 FROM cell_dump d WHERE d.source_table = t.source_table) AS creating
      FROM flow_tasks t JOIN v USING (task_id)),
fixed AS (SELECT target_datasource, target_table, arg_min(columns, (created_at, task_id)) AS expected FROM l WHERE creating GROUP BY ALL),
s AS (SELECT l.*, CASE WHEN l.creating AND l.columns = coalesce(st.fields, fixed.expected) THEN 2 ELSE 3 END AS final_state
      FROM l LEFT JOIN fixed USING (target_datasource, target_table) LEFT JOIN stored_targets st USING (target_datasource, target_table)),
held AS (SELECT DISTINCT target_datasource, target_table, partition_path, record_key, true AS known
         FROM stored_rows SEMI JOIN stored_targets USING (target_datasource, target_table)),
w AS (SELECT s.*, p.k, p.is_valid, k[:7] AS partition_path, translate(k, ' :', '_-') AS record_key,
        row_number() OVER (PARTITION BY target_datasource, target_table, k ORDER BY created_at, task_id) = 1 AS is_first
      FROM {_PICKED} p JOIN s USING (task_id) WHERE s.final_state = 2),
c AS (SELECT task_id, count(*) FILTER (WHERE is_valid) AS written,
        count(*) FILTER (WHERE is_valid AND is_first AND known IS NULL) AS inserted,
        count(*) FILTER (WHERE NOT is_valid) AS quarantined
      FROM w LEFT JOIN held USING (target_datasource, target_table, partition_path, record_key) GROUP BY task_id)
SELECT s.task_id, s.final_state::INT AS final_state, coalesce(written, 0) AS rows_written, coalesce(inserted, 0) AS rows_inserted,
  coalesce(written - inserted, 0) AS rows_replaced, coalesce(quarantined, 0) AS rows_quarantined
FROM s LEFT JOIN c USING (task_id)
"""


def resume_unfinished(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rerun every task whose latest logged run did not finish as done.

    ``root`` holds the targets and the ledger of the earlier runs. Without one, a new folder is filled
    with the targets that a run of all tasks leaves and with the logged events, and the tasks are rerun
    over these. Tasks that finished get no new run.
    """
    base = root or new_work_dir(spark, "backfill-resume")
    if root is None:
        run_every_task(spark, tables_dir, base)
        # Only the targets are wanted: the ledger starts with the runs that were really logged.
        remove_own_folder(spark, B.ledger_path(base))
        B.append_events(spark, base, read_table(spark, tables_dir, "run_events"))
    return B.resume_failed_runs(
        read_cells(spark, tables_dir),
        read_table(spark, tables_dir, "flow_tasks"),
        read_table(spark, tables_dir, "task_fields"),
        read_table(spark, tables_dir, "run_events"),
        base,
    )


def _first_zoned_task(spark: SparkSession, tables_dir: str) -> int | None:
    """The first task that can copy rows, one with a time zone of its own if there is any."""
    tasks, fields = read_table(spark, tables_dir, "flow_tasks"), read_table(spark, tables_dir, "task_fields")
    valid = T.validate_task_fields(tasks, fields).where("is_valid").select("task_id")
    sources = read_cells(spark, tables_dir).select("source_table").distinct()
    able = tasks.where("range_start < range_end").join(valid, "task_id", "left_semi").join(sources, "source_table", "left_semi")
    first = able.orderBy(F.coalesce(F.col("zone") != "UTC", F.lit(False)).desc(), "created_at", "task_id").select("task_id").first()
    return first and first[0]


def run_configured(spark: SparkSession, tables_dir: str, task_id: int | None = None, root: str | None = None) -> DataFrame:
    """Run one configured task by its id into its own target, and return the target read back.

    By default the first task with a valid field list, a source and a range is run, if possible one with
    another zone than UTC. Tasks differ in their columns, so each row has its fields as two arrays: names
    in the task's order, and values. An unknown id raises ``KeyError``.
    """
    chosen = _first_zoned_task(spark, tables_dir) if task_id is None else task_id
    if chosen is None:
        return spark.createDataFrame([], "partition_path string, record_key string, rowKey string, field_names array<string>, field_values array<string>")
    task = B.task_from_config(spark, read_table(spark, tables_dir, "flow_tasks"), read_table(spark, tables_dir, "task_fields"), chosen)
    path = B.run_task(read_cells(spark, tables_dir), task, root or new_work_dir(spark, "backfill-one"))
    names = F.array(*map(F.lit, task.columns))
    return read_keyed(spark, path).select("partition_path", "record_key", "rowKey", names.alias("field_names"), F.array(*map(quoted, task.columns)).alias("field_values"))


def ledger_of_root(spark: SparkSession, root: str) -> DataFrame:
    """The run ledger a backfill root holds: one row per run it logged."""
    return R.run_ledger(B.read_ledger(spark, root))


# Latest run per task by (execute_time, task_uuid); tasks whose latest run is running or failed are rerun.
_UNFINISHED = f"""(SELECT task_id, arg_max(execute_state, (execute_time, task_uuid)) AS previous_state
FROM {_LEDGER} GROUP BY task_id)"""

RESUME_UNFINISHED_SQL = f"""
WITH u AS (SELECT * FROM {_UNFINISHED} WHERE previous_state IN (1, 3)),
r AS ({RUN_EVERY_TASK_SQL})
SELECT r.task_id, u.previous_state::INT AS previous_state, r.final_state, r.rows_written FROM r JOIN u USING (task_id)
"""
