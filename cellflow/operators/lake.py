"""Operators on the upsert log of lake tables.

The log holds one row per record written by a commit:
``(target_table, commit_time, partition_path, record_key, rowKey, <payload>)``.
``commit_time`` is a 17-digit instant whose text order is time order. Identity
of a stored record is (target_table, partition_path, record_key): the same
record key under a day and a month partition is two records.

Every operator here is a single keyed aggregation or a window over the record
identity, so the log is shuffled once on that identity and no commit or table
is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.sources.tables import latest_by

# Up to so many targets, their last commits are sent to every executor.
BROADCAST_TARGETS = 100_000
TABLE_KEY = ("target_table", "partition_path", "record_key")
COMMIT_ROW = ("target_table", "commit_time", "partition_path", "record_key")
PAYLOAD = ("rowKey", "value", "status", "unit", "props")
SNAPSHOT_COLUMNS = ("target_table", "partition_path", "record_key", "commit_time", *PAYLOAD)


def commit_rows(log: DataFrame) -> DataFrame:
    """One row per (target_table, commit_time, partition_path, record_key).

    Within a commit a key has only exact repeats, so keeping any one is exact.
    """
    return log.dropDuplicates(list(COMMIT_ROW))


def latest_snapshot(log: DataFrame) -> DataFrame:
    """The current state: per record identity, the whole row of its greatest commit_time."""
    rows = log.select(*SNAPSHOT_COLUMNS)
    return latest_by(rows, TABLE_KEY, ["commit_time"])


def snapshot_as_of(log: DataFrame, as_of: str) -> DataFrame:
    """The table as it stood after commit ``as_of`` (commits compared as text)."""
    return latest_snapshot(log.where(F.col("commit_time") <= F.lit(as_of)))


def incremental_changes(log: DataFrame, since: str) -> DataFrame:
    """Latest row of every record written by a commit after ``since``.

    The latest row of a record is among them whenever any of its rows is, so older
    commits are never read.
    """
    return latest_snapshot(log.where(F.col("commit_time") > F.lit(since)))


def split_last_commit(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per target table, (all commits but the last, the last commit's distinct rows)."""
    last = log.groupBy("target_table").agg(F.max("commit_time").alias("_last"))
    # One target can have most of the log; without a shuffle of the log it does no harm.
    if last.limit(BROADCAST_TARGETS + 1).count() <= BROADCAST_TARGETS:
        last = F.broadcast(last)
    marked = log.join(last, "target_table")
    earlier = marked.where(F.col("commit_time") < F.col("_last")).drop("_last")
    batch = commit_rows(marked.where(F.col("commit_time") == F.col("_last")).drop("_last"))
    return earlier, batch.select(*SNAPSHOT_COLUMNS)


def merge_by_key(base: DataFrame, batch: DataFrame, keys=TABLE_KEY) -> DataFrame:
    """Merge ``batch`` into ``base``: the batch row replaces the stored row whole.

    No column is merged one by one, so a NULL in the batch replaces a stored
    value. One anti-join and a union: both sides shuffle once on the key.
    """
    keys = list(keys)
    kept = base.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch.select(*base.columns))


def _first_commit(rows: DataFrame) -> DataFrame:
    """Add ``first_commit``: the earliest commit of the row's record identity."""
    w = Window.partitionBy(*TABLE_KEY)
    return rows.withColumn("first_commit", F.min("commit_time").over(w))


def tag_changes(log: DataFrame) -> DataFrame:
    """Label each distinct commit row 'insert' (first write of its identity) or 'update'."""
    rows = _first_commit(commit_rows(log).select(*COMMIT_ROW))
    change = F.when(F.col("commit_time") == F.col("first_commit"), "insert").otherwise("update")
    return rows.select("target_table", "commit_time", "partition_path", "record_key", change.alias("change"))


def commit_summary(log: DataFrame) -> DataFrame:
    """Per commit: distinct rows, inserts, updates, partitions touched and rows with NULL value."""
    rows = _first_commit(commit_rows(log).select(*COMMIT_ROW, "value"))
    is_insert = F.col("commit_time") == F.col("first_commit")
    return rows.groupBy("target_table", "commit_time").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_insert).alias("inserts"),
        F.count_if(~is_insert).alias("updates"),
        F.count_distinct("partition_path").alias("partitions"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


def key_partition_conflicts(log: DataFrame) -> DataFrame:
    """Record keys stored under two or more partition paths of one lake table."""
    return (
        log.groupBy("target_table", "record_key")
        .agg(
            F.sort_array(F.collect_set("partition_path")).alias("partitions"),
            F.max_by("partition_path", F.struct("commit_time", "partition_path")).alias("latest_partition"),
        )
        .where(F.size("partitions") > 1)
    )


def _with_previous(rows: DataFrame, columns) -> DataFrame:
    """Add ``has_prev`` and ``prev_<c>``: the same identity's row in its previous commit."""
    w = Window.partitionBy(*TABLE_KEY).orderBy("commit_time")
    extra = {f"prev_{c}": F.lag(c).over(w) for c in columns}
    extra["has_prev"] = F.lag(F.lit(True), 1, False).over(w)
    return rows.withColumns(extra)


def null_overwrites(log: DataFrame) -> DataFrame:
    """Updates that replaced a stored non-NULL payload value with NULL, one row per column."""
    columns = ["value", "status", "unit", "props"]
    rows = _with_previous(commit_rows(log).select(*COMMIT_ROW, *columns), columns)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("new"), F.col(f"prev_{c}").alias("old")) for c in columns])
    ).alias("p")
    return (
        rows.select(*TABLE_KEY, "commit_time", pairs)
        .where(F.col("p.new").isNull() & F.col("p.old").isNotNull())
        .select(*TABLE_KEY, "commit_time", F.col("p.column").alias("column"), F.col("p.old").alias("old_value"))
    )


def record_history(log: DataFrame) -> DataFrame:
    """Every state of every record with its period: ``valid_from`` included, ``valid_to`` excluded, NULL while current.

    A commit that repeats the record's payload prolongs the period (NULL equal to NULL); a return to an
    earlier payload starts a new one. The log is shuffled once, on the record identity, before anything else.
    """
    together = log.select(*COMMIT_ROW, *PAYLOAD).repartition(*TABLE_KEY)
    rows = _with_previous(commit_rows(together), PAYLOAD)
    changed = ~F.col("has_prev")
    for c in PAYLOAD:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    next_start = F.lead("commit_time").over(Window.partitionBy(*TABLE_KEY).orderBy("commit_time"))
    return rows.where(changed).select(
        *TABLE_KEY, F.col("commit_time").alias("valid_from"), next_start.alias("valid_to"), *PAYLOAD
    )


def replayed_commits(log: DataFrame) -> DataFrame:
    """Commits whose every row equals the stored row it replaces (NULL equal to NULL)."""
    rows = _with_previous(commit_rows(log).select(*COMMIT_ROW, *PAYLOAD), PAYLOAD)
    same = F.col("has_prev")
    for c in PAYLOAD:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    return (
        rows.groupBy("target_table", "commit_time")
        .agg(F.bool_and(same).alias("_noop"), F.count(F.lit(1)).alias("rows"))
        .where("_noop")
        .drop("_noop")
    )


def touched_partitions(log: DataFrame) -> DataFrame:
    """Per commit and partition it writes: its keys there, and the partition's keys before and after.

    Nothing is ever deleted, so a partition's key count after a commit is the
    number of its keys first written at or before that commit: a running sum of
    first writes over the partition's commits.
    """
    rows = _first_commit(commit_rows(log).select(*COMMIT_ROW))
    per_commit = rows.groupBy("target_table", "partition_path", "commit_time").agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count_if(F.col("commit_time") == F.col("first_commit")).alias("_new"),
    )
    w = Window.partitionBy("target_table", "partition_path").orderBy("commit_time").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    after = F.sum("_new").over(w)
    return per_commit.select(
        "target_table",
        "commit_time",
        "partition_path",
        "batch_rows",
        (after - F.col("_new")).alias("rows_before"),
        after.alias("rows_after"),
    )


def partition_row_counts(snapshot: DataFrame) -> DataFrame:
    """Current keys per partition of every lake table, with NULL-value rows and last commit."""
    return snapshot.groupBy("target_table", "partition_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("null_value_rows"),
        F.max("commit_time").alias("last_commit"),
    )


def regrain_to_month(snapshot: DataFrame) -> DataFrame:
    """Move rows to month partitions (first seven characters of record_key); newest row wins whole."""
    moved = snapshot.withColumn("partition_path", F.substring("record_key", 1, 7))
    return latest_by(moved, TABLE_KEY, ["commit_time"])
