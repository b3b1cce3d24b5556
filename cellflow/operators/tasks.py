"""Operators on backfill task configuration.

A task copies the cells of one source table whose row keys fall in a time
range, for an ordered list of (family, qualifier) fields, into a target table.
Its bounds are instants; they become wall-clock row keys in the task's zone
(UTC when unset), with fractions of a second dropped. Reads are planned in
6-hour slices anchored at the task start.

Matching row keys against many task ranges is a range join. It is done as an
equi-join on (source table, day) after spreading each task over the days its
range covers, so a source shared by many tasks never pairs each of its keys
with each task; only keys whose text does not start with a real day fall back
to coarser buckets (see :func:`keys_in_ranges`).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellflow.functions import keys as K

SLICE_HOURS = 6
DAY_SECONDS = 86_400
RESERVED_NAMES = ("rowkey", "record_key", "partition_path")
DAY_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
YEAR_SHAPE = r"^[0-9]{4}"
# Most range rows (task x field x day) a key-range join sends whole to every executor, about 25 MB.
BROADCAST_RANGE_ROWS = 200_000


def bound_wall_clock(instant: Column, zone: Column) -> Column:
    """An instant as wall clock (TIMESTAMP_NTZ) in ``zone``, UTC when NULL, fractions dropped.

    Whole seconds are taken from the epoch value before shifting, so the
    result never depends on the session time zone.
    """
    utc = F.timestamp_add("SECOND", F.unix_seconds(instant), K.epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.coalesce(zone, F.lit("UTC")), utc)


def with_bounds(tasks: DataFrame, hours: int = SLICE_HOURS) -> DataFrame:
    """Add S, E (wall clock), their row keys, the slice count and the unclamped end L.

    ``n_slices`` is the number of slices starting before E (0 when S >= E) and
    ``unclamped_end`` is S + n_slices * hours, the first slice boundary at or after E.
    """
    s = bound_wall_clock(F.col("range_start"), F.col("zone"))
    e = bound_wall_clock(F.col("range_end"), F.col("zone"))
    step = hours * 3600
    out = tasks.withColumns({"S": s, "E": e})
    span = F.timestamp_diff("SECOND", F.col("S"), F.col("E"))
    n = F.when(span > 0, F.ceil(span / F.lit(step))).otherwise(F.lit(0)).cast("int")
    out = out.withColumn("n_slices", n)
    return out.withColumns(
        {
            "unclamped_end": F.timestamp_add("SECOND", F.col("n_slices").cast("bigint") * step, F.col("S")),
            "start_key": K.format_key(F.col("S")),
            "end_key": K.format_key(F.col("E")),
        }
    )


def format_row_keys(tasks: DataFrame) -> DataFrame:
    """Each task's range bounds as wall-clock row keys in the task's zone."""
    return with_bounds(tasks).select("task_id", "start_key", "end_key")


def slice_plan(tasks: DataFrame, hours: int = SLICE_HOURS) -> DataFrame:
    """Every task's read slices: start S + hours*i while before E, plain and clamped end."""
    b = with_bounds(tasks, hours)
    i = F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1)).alias("slice_id")
    sliced = b.where(F.col("n_slices") > 0).select("task_id", "S", "E", i)
    start = F.timestamp_add("HOUR", F.col("slice_id") * hours, F.col("S"))
    end = F.timestamp_add("HOUR", (F.col("slice_id") + 1) * hours, F.col("S"))
    return sliced.select(
        "task_id",
        "slice_id",
        start.alias("slice_start"),
        end.alias("slice_end"),
        F.least(end, F.col("E")).alias("clamped_end"),
    )


def _normalised_fields(fields: DataFrame) -> DataFrame:
    return fields.select(
        "task_id", "position", "field_id", F.col("column_family").alias("family"), F.col("column_field").alias("qualifier")
    )


def validate_task_fields(tasks: DataFrame, fields: DataFrame) -> DataFrame:
    """Per task: field count, and why its list is rejected (first reason), or NULL.

    'no_fields' when empty; 'reserved_name' when a qualifier equals rowKey,
    record_key or partition_path ignoring case; 'duplicate_name' when two
    qualifiers are equal ignoring case. Names are not trimmed.
    """
    lower = F.lower(F.col("column_field"))
    per_task = fields.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(lower.isin(*RESERVED_NAMES)).alias("_reserved"),
        F.count_distinct(lower).alias("_names"),
    )
    joined = tasks.select("task_id").join(per_task, "task_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    reason = (
        F.when(n == 0, F.lit("no_fields"))
        .when(F.col("_reserved") > 0, F.lit("reserved_name"))
        .when(F.col("_names") < n, F.lit("duplicate_name"))
    )
    return joined.select(
        "task_id", n.cast("int").alias("field_count"), reason.isNull().alias("is_valid"), reason.alias("reason")
    )


def column_lists(fields: DataFrame) -> DataFrame:
    """Per task, its qualifiers in position order (ties by field id), exactly as stored."""
    ordered = F.sort_array(F.collect_list(F.struct("position", "field_id", "column_field")))
    return fields.groupBy("task_id").agg(ordered.alias("_f")).select(
        "task_id", F.col("_f.column_field").alias("columns")
    )


def task_schema(tasks: DataFrame, fields: DataFrame) -> DataFrame:
    """Output columns of every valid task, in order: the three key columns, then its fields."""
    valid = validate_task_fields(tasks, fields).where("is_valid").select("task_id")
    fixed = F.explode(
        F.array(*[F.struct(F.lit(i).alias("ordinal"), F.lit(n).alias("column_name")) for i, n in enumerate(K.RESERVED_COLUMNS)])
    ).alias("c")
    head = valid.select("task_id", fixed).select(
        "task_id", "c.ordinal", "c.column_name", F.lit("string").alias("data_type"), F.lit(False).alias("nullable")
    )
    w = Window.partitionBy("task_id").orderBy("position", "field_id")
    tail = fields.join(valid, "task_id", "left_semi").select(
        "task_id",
        (F.row_number().over(w) + 2).cast("int").alias("ordinal"),
        F.col("column_field").alias("column_name"),
        F.lit("string").alias("data_type"),
        F.lit(True).alias("nullable"),
    )
    return head.unionByName(tail)


def _day_strings(lo_key: Column, hi_key: Column) -> Column:
    """Day strings yyyy-MM-dd from the day of ``lo_key`` to the day of ``hi_key``."""
    lo = F.to_date(F.substring(lo_key, 1, 10))
    hi = F.to_date(F.substring(hi_key, 1, 10))
    return F.transform(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY")), lambda d: F.date_format(d, "yyyy-MM-dd"))


def _year_strings(lo_key: Column, hi_key: Column) -> Column:
    lo = F.substring(lo_key, 1, 4).cast("int")
    hi = F.substring(hi_key, 1, 4).cast("int")
    return F.transform(F.sequence(lo, hi), lambda y: F.lpad(y.cast("string"), 4, "0"))


def range_side(ranges: DataFrame, max_rows: int = BROADCAST_RANGE_ROWS) -> DataFrame:
    """The bucketed ranges of a key-range join, broadcast only when few enough.

    Ranges come from task configuration (tasks x fields x days), never from the
    cells, so counting them is a small job. Up to ``max_rows`` they are
    broadcast and the cells are matched where they are read; beyond it both
    sides shuffle on the join keys and the hash table is built on the ranges.
    """
    n = ranges.limit(max_rows + 1).count()
    return F.broadcast(ranges) if n <= max_rows else ranges.hint("shuffle_hash")


def keys_in_ranges(keyed: DataFrame, ranges: DataFrame, on=("source_table",)) -> DataFrame:
    """Pair rows of ``keyed`` with every range holding their key ``k`` (text, lo <= k < hi).

    ``keyed`` has the ``on`` columns and ``k``; ``ranges`` has ``task_id``, the
    ``on`` columns, ``lo`` and ``hi`` (row keys). Bounds are valid keys, so a key
    in a range starts with a day of the range or, when its text does not begin
    with a real day, with a year of it. Keys are matched through those buckets:
    the equi-join never pairs a key with ranges of other days. Keys whose first
    four characters are not a year are matched on ``on`` alone; they are rare
    and almost never inside a range.
    """
    on = list(on)
    prefix = F.substring(F.col("k"), 1, 10)
    day_ok = prefix.rlike(DAY_SHAPE + "$") & prefix.try_cast("date").isNotNull()
    year_ok = F.col("k").rlike(YEAR_SHAPE)
    tier = F.when(day_ok, F.lit(0)).when(year_ok, F.lit(1)).otherwise(F.lit(2))
    tagged = keyed.withColumn("_tier", tier).withColumn(
        "_bucket",
        F.when(F.col("_tier") == 0, prefix).when(F.col("_tier") == 1, F.substring("k", 1, 4)).otherwise(F.lit("")),
    )
    r = ranges.where(F.col("lo") < F.col("hi"))
    days = r.select(*r.columns, F.lit(0).alias("_tier"), F.explode(_day_strings(F.col("lo"), F.col("hi"))).alias("_bucket"))
    years = r.select(*r.columns, F.lit(1).alias("_tier"), F.explode(_year_strings(F.col("lo"), F.col("hi"))).alias("_bucket"))
    rest = r.select(*r.columns, F.lit(2).alias("_tier"), F.lit("").alias("_bucket"))
    in_range = (F.col("k") >= F.col("lo")) & (F.col("k") < F.col("hi"))
    buckets = range_side(days.unionByName(years).unionByName(rest))
    matched = tagged.join(buckets, [*on, "_tier", "_bucket"]).where(in_range)
    return matched.drop("_tier", "_bucket")


def ranges_by_day(ranges: DataFrame) -> DataFrame:
    """Ranges cut at midnight: one row per range and ``day`` it reaches, ``lo`` and ``hi`` within that day."""
    days = ranges.where(F.col("lo") < F.col("hi")).withColumn("day", F.explode(_day_strings(F.col("lo"), F.col("hi"))))
    # As text, hour 24 comes after every valid key of the day.
    cut = days.withColumns(
        {
            "lo": F.greatest(F.col("lo"), F.concat("day", F.lit(" 00:00:00"))),
            "hi": F.least(F.col("hi"), F.concat("day", F.lit(" 24:00:00"))),
        }
    )
    return cut.where(F.col("lo") < F.col("hi"))


def task_ranges(tasks: DataFrame, clamp: bool = True) -> DataFrame:
    """(task_id, source_table, lo, hi) as row keys; hi is E, or L when not clamped."""
    b = with_bounds(tasks)
    hi = F.col("end_key") if clamp else K.format_key(F.col("unclamped_end"))
    return b.select("task_id", "source_table", F.col("start_key").alias("lo"), hi.alias("hi"))


def task_field_ranges(tasks: DataFrame, fields: DataFrame, clamp: bool = True) -> DataFrame:
    """One row per task range and distinct field (family, qualifier) of the task."""
    f = _normalised_fields(fields).select("task_id", "family", "qualifier").distinct()
    return task_ranges(tasks, clamp).join(f, "task_id")


def selected_task_keys(tasks: DataFrame, fields: DataFrame, decoded: DataFrame, clamp: bool = True) -> DataFrame:
    """Distinct (task_id, row_key, is_valid) for decoded keys in a task's range with a selected cell.

    Versions and fields of one key collapse in the final distinct, which combines
    before its shuffle, so the cells shuffle once.
    """
    cells = decoded.select("source_table", F.col("row_key").alias("k"), "family", "qualifier")
    pairs = keys_in_ranges(cells, task_field_ranges(tasks, fields, clamp), on=("source_table", "family", "qualifier"))
    return pairs.select("task_id", F.col("k").alias("row_key")).distinct().withColumn(
        "is_valid", K.is_valid_key(F.col("row_key"))
    )


def time_slices(tasks: DataFrame, key_table: DataFrame, clamp: bool = True, hours: int = SLICE_HOURS) -> DataFrame:
    """Assign each valid key of a task's source in range to its slice.

    ``key_table`` has (source_table, row_key, key_ts) for valid keys.

    Slices and keys meet by stretches as long as a slice, two of which hold any slice. All that a slice adds
    to its keys is worked out before, so a pair of a key and a slice takes two comparisons.
    """
    stretch = lambda ts: F.floor(F.timestamp_diff("HOUR", K.epoch_ntz(), F.col(ts)) / hours)
    slices = slice_plan(tasks, hours).select(
        "task_id", "slice_id", "slice_start", F.col("clamped_end" if clamp else "slice_end").alias("slice_end")
    ).join(tasks.select("task_id", "source_table"), "task_id")
    reached = slices.withColumn("stretch", F.explode(F.sequence(stretch("slice_start"), stretch("slice_end"))))
    keyed = key_table.select("source_table", "row_key", "key_ts", stretch("key_ts").alias("stretch"))
    pairs = keyed.join(range_side(reached), ["source_table", "stretch"])
    return pairs.where("key_ts >= slice_start and key_ts < slice_end").select(
        "task_id", "row_key", "slice_id", "slice_start", "slice_end"
    )


def _second_of_day(key: Column) -> Column:
    part = lambda start: F.substring(key, start, 2).cast("int")
    return part(12) * 3600 + part(15) * 60 + part(18)


def _rows_of_day(seconds: pa.Table, slices: pa.Table) -> pa.Table:
    """Count one day's rows of one source per slice: the seconds at which any of the slice's fields has a cell."""
    held = dict(zip(seconds["field"].to_pylist(), seconds["seconds"].combine_chunks()))
    lists = slices["field_list"].combine_chunks().dictionary_encode()
    which = lists.indices.to_numpy()
    start, stop = slices["start"].to_numpy(), slices["stop"].to_numpy()
    rows = np.zeros(len(which), dtype=np.int64)
    order = np.argsort(which, kind="stable")
    for chosen in np.split(order, np.flatnonzero(np.diff(which[order])) + 1) if len(order) else ():
        present = np.zeros(DAY_SECONDS, dtype=bool)
        for field in lists.dictionary[int(which[chosen[0]])].as_py().split(","):
            if int(field) in held:
                present[held[int(field)].values.to_numpy()] = True
        at = np.flatnonzero(present)
        rows[chosen] = np.searchsorted(at, stop[chosen]) - np.searchsorted(at, start[chosen])
    found = rows > 0
    return pa.table({"task_id": slices["task_id"].filter(found), "slice": slices["slice"].filter(found), "rows": rows[found]})


def rows_in_slices(slices: DataFrame, tasks: DataFrame, fields: DataFrame, decoded: DataFrame) -> DataFrame:
    """(task_id, slice, rows): the distinct valid keys in each slice that hold a cell its task selects; none if there are none.

    ``slices`` has ``task_id``, a number ``slice``, and ``start`` and ``stop`` as wall clock.

    Keys are never paired with tasks. The seconds at which a field has cells are gathered per source and day,
    86,400 at most, and the slices of that day look up their bounds among them.
    """
    names = fields.select(F.col("column_family").alias("family"), F.col("column_field").alias("qualifier")).distinct()
    numbered = names.withColumn("field", F.row_number().over(Window.orderBy("family", "qualifier")))
    lists = _normalised_fields(fields).join(numbered, ["family", "qualifier"]).groupBy("task_id").agg(
        F.array_join(F.sort_array(F.collect_set("field")), ",").alias("field_list")
    )
    ranges = slices.select("task_id", "slice", K.format_key(F.col("start")).alias("lo"), K.format_key(F.col("stop")).alias("hi"))
    ranges = ranges_by_day(ranges).join(tasks.select("task_id", "source_table").join(lists, "task_id"), "task_id").select(
        "source_table", "day", "task_id", F.col("slice").cast("bigint").alias("slice"), "field_list",
        _second_of_day(F.col("lo")).alias("start"), _second_of_day(F.col("hi")).alias("stop"),
    )
    key = F.col("row_key")
    seconds = (
        decoded.where(K.is_valid_key(key))
        .join(F.broadcast(numbered), ["family", "qualifier"])
        .groupBy("source_table", F.substring(key, 1, 10).alias("day"), "field")
        .agg(F.collect_set(_second_of_day(key)).alias("seconds"))
    )
    day = ["source_table", "day"]
    counts = seconds.groupBy(*day).cogroup(ranges.groupBy(*day)).applyInArrow(_rows_of_day, "task_id bigint, slice bigint, rows bigint")
    return counts.groupBy("task_id", "slice").agg(F.sum("rows").alias("rows"))


def slice_row_counts(tasks: DataFrame, fields: DataFrame, decoded: DataFrame, hours: int = SLICE_HOURS) -> DataFrame:
    """Rows each clamped slice would copy, empty slices included."""
    plan = slice_plan(tasks, hours)
    slices = plan.select("task_id", F.col("slice_id").alias("slice"), F.col("slice_start").alias("start"), F.col("clamped_end").alias("stop"))
    counts = rows_in_slices(slices, tasks, fields, decoded).withColumnRenamed("slice", "slice_id")
    return plan.join(counts, ["task_id", "slice_id"], "left").select(
        "task_id", "slice_id", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def overshoot_rows(tasks: DataFrame, fields: DataFrame, decoded: DataFrame, hours: int = SLICE_HOURS) -> DataFrame:
    """Rows the unclamped last slice reads past each task's end, for tasks with S < E."""
    b = with_bounds(tasks, hours).where(F.col("S") < F.col("E"))
    extra = b.select(
        "task_id",
        "source_table",
        F.col("end_key").alias("range_start"),
        K.format_key(F.col("unclamped_end")).alias("range_stop"),
    )
    ranges = extra.select("task_id", "source_table", F.col("range_start").alias("lo"), F.col("range_stop").alias("hi"))
    f = _normalised_fields(fields).select("task_id", "family", "qualifier").distinct()
    cells = decoded.select("source_table", F.col("row_key").alias("k"), "family", "qualifier")
    pairs = keys_in_ranges(cells, ranges.join(f, "task_id"), on=("source_table", "family", "qualifier"))
    counts = (
        pairs.where(K.is_valid_key(F.col("k")))
        .select("task_id", "k")
        .distinct()
        .groupBy("task_id")
        .agg(F.count(F.lit(1)).alias("extra_rows"))
    )
    return b.select("task_id", "unclamped_end").join(counts, "task_id", "left").select(
        "task_id", "unclamped_end", F.coalesce(F.col("extra_rows"), F.lit(0)).cast("bigint").alias("extra_rows")
    )


def task_range_overlaps(tasks: DataFrame) -> DataFrame:
    """Pairs of tasks on the same source and target whose non-empty ranges share an instant.

    Of two overlapping ranges, the one starting later (ties by task id) starts
    on a day the other covers. Each task is therefore joined at its own start
    day against the tasks spread over the days they cover, within (source,
    target): every overlapping pair meets exactly once, and a busy target is
    never paired with itself wholesale.
    """
    t = tasks.where(F.col("range_start") < F.col("range_end")).select(
        "task_id", "source_table", "target_datasource", "target_table", "range_start", "range_end"
    )
    days = F.sequence(F.to_date(F.col("range_start")), F.to_date(F.col("range_end")), F.expr("INTERVAL 1 DAY"))
    spread = t.select("*", F.explode(days).alias("_day")).alias("y")
    starts = t.select("*", F.to_date(F.col("range_start")).alias("_day")).alias("x")
    keys = ["source_table", "target_datasource", "target_table", "_day"]
    later = (F.col("x.range_start") > F.col("y.range_start")) | (
        (F.col("x.range_start") == F.col("y.range_start")) & (F.col("x.task_id") > F.col("y.task_id"))
    )
    cond = [F.col(f"x.{k}") == F.col(f"y.{k}") for k in keys] + [later, F.col("x.range_start") < F.col("y.range_end")]
    pairs = starts.join(spread, cond)
    return pairs.select(
        F.least("x.task_id", "y.task_id").alias("task_a"),
        F.greatest("x.task_id", "y.task_id").alias("task_b"),
        F.col("x.range_start").alias("overlap_start"),
        F.least("x.range_end", "y.range_end").alias("overlap_end"),
    )


def creation_order() -> Window:
    return Window.orderBy("created_at", "task_id")


def shared_target_conflicts(tasks: DataFrame, fields: DataFrame) -> DataFrame:
    """Targets written by tasks whose column lists differ."""
    lists = tasks.join(column_lists(fields), "task_id", "left").withColumn(
        "columns", F.coalesce(F.col("columns"), F.array().cast("array<string>"))
    )
    first = F.min_by("task_id", F.struct("created_at", "task_id")).alias("first_task")
    return (
        lists.groupBy("target_datasource", "target_table")
        .agg(F.count(F.lit(1)).alias("tasks"), F.count_distinct("columns").alias("layouts"), first)
        .where(F.col("layouts") > 1)
    )


def target_layouts(tasks: DataFrame, fields: DataFrame, sources: DataFrame) -> DataFrame:
    """Per task: its column list, whether it may run, and the list fixed for its target.

    A task may run when its field list is valid and its source table holds
    cells. The first such task on a target, by (created_at, task_id), fixes the
    target's columns; a later one with another list fails on the mismatch.
    """
    valid = validate_task_fields(tasks, fields).select("task_id", "is_valid", "reason")
    lists = column_lists(fields)
    present = sources.select("source_table").distinct().withColumn("_present", F.lit(True))
    t = (
        tasks.join(valid, "task_id", "left")
        .join(lists, "task_id", "left")
        .join(present, "source_table", "left")
        .withColumn("source_present", F.coalesce(F.col("_present"), F.lit(False)))
        .drop("_present")
    )
    creating = F.col("is_valid") & F.col("source_present")
    fixed = (
        t.where(creating)
        .groupBy("target_datasource", "target_table")
        .agg(
            F.min_by("columns", F.struct("created_at", "task_id")).alias("expected"),
            F.min(F.struct("created_at", "task_id")).alias("creator"),
        )
    )
    out = t.join(fixed, ["target_datasource", "target_table"], "left")
    mismatch = creating & (F.col("columns") != F.col("expected"))
    return out.withColumns({"may_run": creating, "mismatch": F.coalesce(mismatch, F.lit(False))})


def schema_mismatch(tasks: DataFrame, fields: DataFrame, sources: DataFrame) -> DataFrame:
    """Tasks with a valid field list whose target an earlier task creates with another one.

    A task whose source holds no cells creates no target, but its list is checked like any other.
    """
    later = F.struct("created_at", "task_id") > F.col("creator")
    differs = F.col("is_valid") & later & (F.col("columns") != F.col("expected"))
    return target_layouts(tasks, fields, sources).where(differs).select(
        "task_id", "expected", F.col("columns").alias("found")
    )


def empty_tasks(tasks: DataFrame, fields: DataFrame, decoded: DataFrame) -> DataFrame:
    """Tasks that copy no row, with the first reason: empty_range, no_source, no_fields, no_cells."""
    b = with_bounds(tasks)
    sources = decoded.select("source_table").distinct().withColumn("_src", F.lit(True))
    nfields = fields.groupBy("task_id").agg(F.count(F.lit(1)).alias("_nf"))
    copied = (
        selected_task_keys(tasks, fields, decoded).where("is_valid").select("task_id").distinct().withColumn("_rows", F.lit(True))
    )
    t = b.join(sources, "source_table", "left").join(nfields, "task_id", "left").join(copied, "task_id", "left")
    reason = (
        F.when(F.col("S") >= F.col("E"), "empty_range")
        .when(F.col("_src").isNull(), "no_source")
        .when(F.col("_nf").isNull(), "no_fields")
        .when(F.col("_rows").isNull(), "no_cells")
    )
    return t.select("task_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def unknown_source_tables(tasks: DataFrame, catalog: DataFrame, cells: DataFrame) -> DataFrame:
    """Tasks whose source has no cells; ``declared`` tells whether the catalog lists it."""
    declared = catalog.select("source_table").distinct().withColumn("declared", F.lit(True))
    present = cells.select("source_table").distinct()
    t = tasks.select("task_id", "source_table").join(present, "source_table", "left_anti")
    return t.join(declared, "source_table", "left").select(
        "task_id", "source_table", F.coalesce(F.col("declared"), F.lit(False)).alias("declared")
    )


def _halving_step(lo: Column, hi: Column, offset: Column, leaf: int) -> tuple[Column, Column]:
    """The child of node [lo, hi) holding ``offset``, or the node itself once it is no longer than ``leaf``.

    A node splits at lo + floor((hi - lo) / 2).
    """
    mid = lo + F.floor((hi - lo) / 2).cast("bigint")
    splits = hi - lo > leaf
    low_half = offset < mid
    return (
        F.when(splits & ~low_half, mid).otherwise(lo),
        F.when(splits & low_half, mid).otherwise(hi),
    )


def _halves(lo: Column, hi: Column, levels: Column, leaf: int) -> Column:
    """The nodes (lo, hi) that [lo, hi) is halved into until none is longer than ``leaf``, within ``levels`` levels."""
    node = lambda a, b: F.struct(a.cast("bigint").alias("lo"), b.cast("bigint").alias("hi"))

    def halved(n):
        mid = n["lo"] + F.floor((n["hi"] - n["lo"]) / 2)
        return F.when(n["hi"] - n["lo"] > leaf, F.array(node(n["lo"], mid), node(mid, n["hi"]))).otherwise(F.array(node(n["lo"], n["hi"])))

    return F.aggregate(F.sequence(F.lit(1), levels), F.array(node(lo, hi)), lambda nodes, _: F.flatten(F.transform(nodes, halved)))


def _levels(length: Column, leaf: int) -> Column:
    """How many halvings bring a range of ``length`` seconds to slices of at most ``leaf`` seconds."""
    return F.greatest(F.lit(1), (F.ceil(F.log2(length / F.lit(leaf))) + 1).cast("int"))


def _halving_path(length: Column, offset: Column, depth: Column, leaf: int) -> Column:
    """Nodes (lo, hi) of the halving tree over [0, length) that hold ``offset``, root first.

    The path ends at a node no longer than ``leaf``. ``depth`` should be about log2(length / leaf) + 1; extra levels cost time only.
    """
    root = F.array(F.struct(F.lit(0).cast("bigint").alias("lo"), length.cast("bigint").alias("hi")))

    def step(acc, _):
        last = F.element_at(acc, -1)
        lo, hi = _halving_step(last["lo"], last["hi"], offset, leaf)
        return F.when(last["hi"] - last["lo"] > leaf, F.concat(acc, F.array(F.struct(lo.alias("lo"), hi.alias("hi"))))).otherwise(acc)

    return F.aggregate(F.sequence(F.lit(1), depth), root, step)


def adaptive_slices(
    tasks: DataFrame,
    fields: DataFrame,
    decoded: DataFrame,
    max_rows: int = 5000,
    stage: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Split each task's [S, E) by repeated halving until no slice holds more than ``max_rows`` rows.

    A slice with more rows than ``max_rows`` that spans more than one second is
    cut at start + floor(seconds / 2). Row counts only shrink going down the
    halving tree, so the final slices are the children of split slices that do
    not split themselves (or the whole range when it does not split).
    Keys are distinct seconds, so a slice no longer than ``max_rows`` seconds
    never splits and paths stop there, about log2(range / max_rows) levels down.

    The slices where paths stop are known from the range alone. Their rows are counted
    by :func:`rows_in_slices`, and these few nodes are then expanded into their
    ancestors to give every node's count. The split nodes give the final slices, empty
    ones included.

    The node counts are read twice, to find split nodes and to count their
    children; ``stage`` may store them (for example as a table in shared
    storage) so the cells are read and matched once.
    """
    b = with_bounds(tasks).where(F.col("S") < F.col("E"))
    length = F.timestamp_diff("SECOND", F.col("S"), F.col("E"))
    spans = b.select("task_id", "S", length.alias("length"))
    leaf = max(max_rows, 1)
    # Cut to days first, so that no row holds all the slices of a long range.
    longest = max(leaf, DAY_SECONDS)
    halved = spans.select("*", F.explode(_halves(F.lit(0), F.col("length"), _levels(F.col("length"), longest), longest)).alias("n"))
    part = F.col("n.hi") - F.col("n.lo")
    slices = halved.select("task_id", "S", "length", F.explode(_halves(F.col("n.lo"), F.col("n.hi"), _levels(part, leaf), leaf)).alias("n"))
    at = lambda offset: F.timestamp_add("SECOND", F.col(offset), F.col("S"))
    counted = rows_in_slices(slices.select("task_id", F.col("n.lo").alias("slice"), at("n.lo").alias("start"), at("n.hi").alias("stop")), tasks, fields, decoded)
    depth = _levels(F.col("length"), leaf)
    leaves = counted.where(F.col("rows") > 0).join(spans.select("task_id", "length"), "task_id").withColumnRenamed("slice", "lo")
    nodes = leaves.select(
        "task_id", "rows", F.explode(_halving_path(F.col("length"), F.col("lo"), depth, leaf)).alias("n")
    ).where(F.col("n.hi") > F.col("n.lo"))
    counts = stage(
        nodes.groupBy("task_id", F.col("n.lo").alias("lo"), F.col("n.hi").alias("hi")).agg(F.sum("rows").alias("rows"))
    )
    split = counts.where((F.col("rows") > max_rows) & (F.col("hi") - F.col("lo") > 1))
    mid = F.col("lo") + F.floor((F.col("hi") - F.col("lo")) / 2).cast("bigint")
    children = split.select(
        "task_id",
        F.explode(
            F.array(
                F.struct(F.col("lo").alias("lo"), mid.alias("hi")),
                F.struct(mid.alias("lo"), F.col("hi").alias("hi")),
            )
        ).alias("c"),
    ).select("task_id", "c.lo", "c.hi")
    roots = spans.select("task_id", F.lit(0).cast("bigint").alias("lo"), F.col("length").cast("bigint").alias("hi"))
    candidates = roots.unionByName(children).join(split.select("task_id", "lo", "hi"), ["task_id", "lo", "hi"], "left_anti")
    final = candidates.join(counts, ["task_id", "lo", "hi"], "left").join(spans.select("task_id", "S"), "task_id")
    w = Window.partitionBy("task_id").orderBy("lo")
    return final.select(
        "task_id",
        (F.row_number().over(w) - 1).cast("int").alias("slice_id"),
        F.timestamp_add("SECOND", F.col("lo"), F.col("S")).alias("slice_start"),
        F.timestamp_add("SECOND", F.col("hi"), F.col("S")).alias("slice_end"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )
