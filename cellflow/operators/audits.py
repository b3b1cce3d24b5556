"""Checks and repair of a migration: what successful runs have copied, and how targets differ from their source.

All follow the rules of a backfill: a task copies the cells of its fields whose
valid row key lies in its range, and a later task's row replaces an earlier one
whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.functions import keys as K
from cellflow.functions.text import decode_utf8
from cellflow.operators import runs as R
from cellflow.operators import tasks as T
from cellflow.operators.cells import gather, grouping_tasks

FIELD = ("source_table", "family", "qualifier")
TARGET = ("target_datasource", "target_table")
STORED_KEY = (*TARGET, "partition_path", "record_key")


def succeeded_tasks(events: DataFrame) -> DataFrame:
    """Ids of tasks with a run that was logged as done and never as failed."""
    state = F.col("execute_state")
    runs = events.groupBy("task_id", "task_uuid").agg(
        F.bool_or(state == R.DONE).alias("_done"), F.bool_or(state == R.FAILED).alias("_failed")
    )
    return runs.where(F.col("_done") & ~F.col("_failed")).select("task_id").distinct()


def migration_coverage(cells: DataFrame, tasks: DataFrame, fields: DataFrame, events: DataFrame) -> DataFrame:
    """Per field and month: its distinct keys, those a successful task copied, and the first key none copied.

    The copied ranges are cut to days and gathered per field and day, so a key meets one row however many
    tasks cover it.
    """
    valid = T.validate_task_fields(tasks, fields).where("is_valid").select("task_id")
    counting = tasks.join(valid, "task_id", "left_semi").join(succeeded_tasks(events), "task_id", "left_semi")
    spans = (
        T.ranges_by_day(T.task_field_ranges(counting, fields))
        .groupBy(*FIELD, "day")
        .agg(F.collect_set(F.struct("lo", "hi")).alias("_spans"))
    )
    keys = cells.select(*FIELD, decode_utf8(F.col("row_key")).alias("k")).where(K.is_valid_key(F.col("k")))
    keys = gather(keys.withColumn("day", F.substring("k", 1, 10)), grouping_tasks(cells), *FIELD, "day").distinct()
    met = keys.join(T.range_side(spans), [*FIELD, "day"], "left")
    covered = F.exists("_spans", lambda s: (F.col("k") >= s["lo"]) & (F.col("k") < s["hi"]))
    marked = met.select(*FIELD, F.substring("k", 1, 7).alias("month"), "k", F.coalesce(covered, F.lit(False)).alias("_copied"))
    return marked.groupBy(*FIELD, "month").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if("_copied").alias("copied"),
        F.min(F.when(~F.col("_copied"), F.col("k"))).alias("first_uncopied"),
    )


def fitting_tasks(tasks: DataFrame, fields: DataFrame, targets: DataFrame) -> DataFrame:
    """Tasks with a valid field list that is exactly that of their target, with the target's ``fields``."""
    valid = T.validate_task_fields(tasks, fields).where("is_valid").select("task_id")
    return (
        tasks.join(valid, "task_id", "left_semi")
        .join(T.column_lists(fields), "task_id")
        .join(targets, list(TARGET))
        .where(F.col("columns") == F.col("fields"))
    )


def expected_rows(cells: DataFrame, tasks: DataFrame, fields: DataFrame, targets: DataFrame) -> DataFrame:
    """Rows that ``targets`` would hold if all tasks with exactly their fields were run into them empty.

    Returns the target, its ``fields``, the row key ``k`` and ``expected``, a map from field to value.
    Picked cells are shuffled once, by target and key, for all three steps from cells to the last task's row.
    """
    fitting = fitting_tasks(tasks, fields, targets)
    ranges = T.task_field_ranges(fitting, fields).join(fitting.select("task_id", "created_at", *TARGET, "fields"), "task_id")
    keyed = cells.select(
        *FIELD, decode_utf8(F.col("row_key")).alias("k"), "version", decode_utf8(F.col("cell_value")).alias("cell_value")
    ).where(K.is_valid_key(F.col("k")))
    row = [*TARGET, "fields", "k"]
    picked = T.keys_in_ranges(keyed, ranges, on=FIELD).repartition(*TARGET, "k")
    values = picked.groupBy(*row, "created_at", "task_id", "qualifier").agg(F.max_by("cell_value", "version").alias("_value"))
    written = values.groupBy(*row, "created_at", "task_id").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "_value"))).alias("_row")
    )
    return written.groupBy(*row).agg(F.max_by("_row", F.struct("created_at", "task_id")).alias("expected"))


def audit_targets(
    cells: DataFrame, tasks: DataFrame, fields: DataFrame, targets: DataFrame, stored: DataFrame
) -> DataFrame:
    """Rows of existing targets that differ from their source: 'missing', 'extra' or 'outdated'.

    ``targets`` lists each target's ``fields``; ``stored`` has its rows with ``field_values`` in that order,
    absent entries being NULL. ``changed_fields`` names the differing fields of outdated rows.
    """
    targets = targets.select(*TARGET, "fields").dropDuplicates(list(TARGET))
    wanted = expected_rows(cells, tasks, fields, targets).select(
        *TARGET, K.partition_path(F.col("k")).alias("partition_path"), K.record_key(F.col("k")).alias("record_key"),
        F.col("fields").alias("_wanted_fields"), "expected",
    )
    held = (
        stored.select(*STORED_KEY, "field_values")
        .dropDuplicates(list(STORED_KEY))
        .join(targets, list(TARGET))
        .withColumn("_held", F.lit(True))
    )
    both = wanted.join(held, list(STORED_KEY), "full_outer")
    differs = lambda name, i: ~F.try_element_at("expected", name).eqNullSafe(F.get("field_values", i))
    is_missing, is_extra = F.col("_held").isNull(), F.col("_wanted_fields").isNull()
    changed = F.when(is_missing | is_extra, F.array().cast("array<string>")).otherwise(F.filter("fields", differs))
    difference = F.when(is_missing, "missing").when(is_extra, "extra").when(F.size("changed_fields") > 0, "outdated")
    return (
        both.withColumn("changed_fields", changed)
        .withColumn("difference", difference)
        .where(F.col("difference").isNotNull())
        .select(*STORED_KEY, "difference", "changed_fields")
    )


def repair_targets(
    cells: DataFrame, tasks: DataFrame, fields: DataFrame, targets: DataFrame, stored: DataFrame
) -> DataFrame:
    """All rows of existing targets as they should be, with the ``action`` that made each so.

    An expected row is 'inserted', 'replaced' or 'kept'. A stored row that the source no longer has is left out
    if its ``rowKey`` lies in the range of one of the target's tasks, and 'kept' otherwise: no task vouches
    for it. Tasks whose source holds no cells count for nothing, so a lost source deletes no rows.
    """
    targets = targets.select(*TARGET, "fields").dropDuplicates(list(TARGET))
    value = lambda name: F.try_element_at("expected", name)
    wanted = expected_rows(cells, tasks, fields, targets).select(
        *TARGET, K.partition_path(F.col("k")).alias("partition_path"), K.record_key(F.col("k")).alias("record_key"), "k",
        F.transform("fields", value).alias("_wanted"),
    )
    held = stored.select(*STORED_KEY, "rowKey", "field_values").dropDuplicates(list(STORED_KEY)).join(targets, list(TARGET))
    held = held.withColumn("_held", F.transform("fields", lambda _, i: F.get("field_values", i))).drop("field_values", "fields")
    both = wanted.join(held, list(STORED_KEY), "full_outer")

    fitting = fitting_tasks(tasks, fields, targets).join(cells.select("source_table").distinct(), "source_table", "left_semi")
    ranges = T.task_ranges(fitting).join(fitting.select("task_id", *TARGET), "task_id").select(*TARGET, "lo", "hi").distinct()
    unexpected = both.where("_wanted is null").select(*STORED_KEY, F.col("rowKey").alias("k"))
    gone = T.keys_in_ranges(unexpected, ranges, on=TARGET).select(*STORED_KEY).distinct()

    action = F.when(F.col("_held").isNull(), "inserted").when(F.col("_wanted").isNull() | (F.col("_wanted") == F.col("_held")), "kept").otherwise("replaced")
    return both.join(gone, list(STORED_KEY), "left_anti").select(
        *STORED_KEY, F.coalesce("k", "rowKey").alias("rowKey"), F.coalesce("_wanted", "_held").alias("field_values"), action.alias("action")
    )
