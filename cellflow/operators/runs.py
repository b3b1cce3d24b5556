"""Operators on the run ledger: status events of backfill runs.

A run is (task_id, task_uuid). Its events carry a sequence number; the state
of a run is that of its event with the highest seq, ties (a terminal event
delivered twice) going to the highest event_id. Arrival order plays no part,
so the ledger can be folded from events in any order, in batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.functions import keys as K
from cellflow.sources.tables import latest_by

RUN_KEY = ("task_id", "task_uuid")
RUNNING, DONE, FAILED = 1, 2, 3


def run_ledger(events: DataFrame) -> DataFrame:
    """Current state of every run: state and times of its event with the highest (seq, event_id)."""
    rows = events.select(*RUN_KEY, "seq", "event_id", "execute_state", "execute_time", "complete_time")
    return latest_by(rows, RUN_KEY, ["seq", "event_id"]).select(
        *RUN_KEY, "execute_state", "execute_time", "complete_time"
    )


def latest_runs(ledger: DataFrame) -> DataFrame:
    """Per task, its latest run: greatest execute_time, ties to the greatest task_uuid."""
    newest = F.max_by(F.struct("task_uuid", "execute_state", "execute_time"), F.struct("execute_time", "task_uuid"))
    return ledger.groupBy("task_id").agg(newest.alias("_r")).select(
        "task_id",
        F.col("_r.task_uuid").alias("task_uuid"),
        F.col("_r.execute_state").alias("latest_state"),
        F.col("_r.execute_time").alias("latest_start"),
    )


def task_run_summary(tasks: DataFrame, events: DataFrame) -> DataFrame:
    """Per task: runs, runs done / failed / running, and the latest run's state and start."""
    ledger = run_ledger(events)
    state = F.col("execute_state")
    counts = ledger.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(state == DONE).alias("done"),
        F.count_if(state == FAILED).alias("failed"),
        F.count_if(state == RUNNING).alias("running"),
    )
    t = tasks.select("task_id").join(counts, "task_id", "left").join(latest_runs(ledger), "task_id", "left")
    zero = F.lit(0).cast("bigint")
    return t.select(
        "task_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("runs", "done", "failed", "running")],
        "latest_state",
        "latest_start",
    )


def stuck_runs(events: DataFrame, as_of: str = "2025-01-01 00:00:00", limit_hours: int = 24) -> DataFrame:
    """Runs still in state 1 more than ``limit_hours`` after they started, as of a UTC wall clock."""
    as_of_us = F.timestamp_diff("MICROSECOND", K.epoch_ntz(), F.lit(as_of).cast("timestamp_ntz"))
    age_us = as_of_us - F.unix_micros(F.col("execute_time"))
    hour_us = 3600 * 1_000_000
    return (
        run_ledger(events)
        .where((F.col("execute_state") == RUNNING) & (age_us > limit_hours * hour_us))
        .select(*RUN_KEY, "execute_time", F.floor(age_us / hour_us).cast("bigint").alias("age_hours"))
    )


def failed_then_done(events: DataFrame) -> DataFrame:
    """Runs with a failure event followed (higher seq) by a done event."""
    state = F.col("execute_state")
    per_run = events.groupBy(*RUN_KEY).agg(
        F.min(F.when(state == FAILED, F.col("seq"))).alias("_first_fail"),
        F.max(F.when(state == DONE, F.col("seq"))).alias("_last_done"),
        F.min_by(F.when(state == FAILED, F.col("complete_time")), F.when(state == FAILED, F.struct("seq", "event_id"))).alias(
            "failed_at"
        ),
        F.max_by(F.when(state == DONE, F.col("complete_time")), F.when(state == DONE, F.struct("seq", "event_id"))).alias(
            "done_at"
        ),
    )
    return per_run.where(F.col("_last_done") > F.col("_first_fail")).select(*RUN_KEY, "failed_at", "done_at")


def run_duration_quantiles(events: DataFrame, tasks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact run counts and approximate p50 / p90 / p99 durations per target table.

    ``percentile_approx`` keeps a bounded sketch per group, merged across
    partitions, so a target with very many runs never lands in one list.
    """
    finished = run_ledger(events).where(
        F.col("execute_state").isin(DONE, FAILED) & F.col("complete_time").isNotNull()
    )
    duration = (F.unix_micros("complete_time") - F.unix_micros("execute_time")) / F.lit(1e6)
    joined = finished.join(tasks.select("task_id", "target_datasource", "target_table"), "task_id")
    q = F.percentile_approx(duration, [0.5, 0.9, 0.99], accuracy)
    return joined.groupBy("target_datasource", "target_table").agg(
        F.count(F.lit(1)).alias("runs"), q.alias("_q")
    ).select(
        "target_datasource",
        "target_table",
        "runs",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )
