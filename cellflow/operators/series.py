"""Series of cells over time: periods of unchanged value, and readings of several machines side by side.

A busy series is cut into days, so no task holds more of it than one day. What one day passes on to the
next (its last value, its last change) is worked out from one row per series and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellflow.functions import keys as K
from cellflow.functions.text import decode_utf8
from cellflow.operators.cells import gather, grouping_tasks, tasks_for
from cellflow.operators.signals import SERIES

SERIES_DAY = (*SERIES, "day")


def day_of(key: str) -> Column:
    return F.substring(key, 1, 10)


def newest_texts(cells: DataFrame) -> DataFrame:
    """Newest value of each raw cell with a valid key, as text, with the series, ``day`` and ``row_key``.

    The cells are shuffled once, by series and day, and stay there for later work on days.
    """
    text = cells.select(*SERIES, decode_utf8(F.col("row_key")).alias("row_key"), "version", decode_utf8(F.col("cell_value")).alias("text"))
    by_day = text.where(K.is_valid_key(F.col("row_key"))).withColumn("day", day_of("row_key"))
    by_day = gather(by_day, grouping_tasks(cells), *SERIES_DAY)
    return by_day.groupBy(*SERIES_DAY, "row_key").agg(F.max_by("text", "version").alias("text"))


def value_periods(cells: DataFrame) -> DataFrame:
    """One row per series and period in which neighbouring cells have the same text.

    Returns the series, ``period_start``, ``period_end`` (the start of the next period, null for the last),
    ``last_seen`` (the period's last cell), ``value`` and ``cells``.
    """
    in_day = Window.partitionBy(*SERIES_DAY).orderBy("row_key")
    changes = F.coalesce(F.lag("text").over(in_day) != F.col("text"), F.lit(True))
    numbered = newest_texts(cells).withColumn("_new", changes.cast("int")).withColumn("run", F.sum("_new").over(in_day))
    runs = numbered.groupBy(*SERIES_DAY, "run").agg(
        F.min("row_key").alias("start"), F.max("row_key").alias("last"), F.min("text").alias("value"), F.count(F.lit(1)).alias("cells")
    )

    days = runs.groupBy(*SERIES_DAY).agg(
        F.min_by("value", "run").alias("_first_value"),
        F.max_by("value", "run").alias("_last_value"),
        F.min("start").alias("_first"),
        F.min(F.when(F.col("run") > 1, F.col("start"))).alias("_second"),
        F.max("start").alias("_last"),
    )
    order = Window.partitionBy(*SERIES).orderBy("day")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    goes_on = F.coalesce(F.lag("_last_value").over(order) == F.col("_first_value"), F.lit(False))
    # The first and the last period that start on this day, if any does.
    days = days.withColumn("_goes_on", goes_on).withColumns(
        {
            "_opening": F.when(F.col("_goes_on"), F.col("_second")).otherwise(F.col("_first")),
            "_closing": F.when(~F.col("_goes_on") | F.col("_second").isNotNull(), F.col("_last")),
        }
    )
    days = days.select(
        *SERIES_DAY, "_goes_on",
        F.last("_closing", ignorenulls=True).over(before).alias("_running"),
        F.first("_opening", ignorenulls=True).over(after).alias("_following"),
    )

    placed = runs.withColumn("_next", F.lead("start").over(Window.partitionBy(*SERIES_DAY).orderBy("run"))).join(days, list(SERIES_DAY))
    start = F.when((F.col("run") == 1) & F.col("_goes_on"), F.col("_running")).otherwise(F.col("start"))
    periods = placed.withColumn("_start", start).groupBy(*SERIES, "_start").agg(
        F.max(F.coalesce("_next", "_following")).alias("_end"), F.max("last").alias("_seen"), F.min("value").alias("value"), F.sum("cells").alias("cells")
    )
    return periods.select(
        *SERIES, K.key_ts(F.col("_start")).alias("period_start"), K.key_ts(F.col("_end")).alias("period_end"),
        K.key_ts(F.col("_seen")).alias("last_seen"), "value", "cells",
    )


def last_known(moments: DataFrame, readings: DataFrame) -> DataFrame:
    """For each ``row_key`` of ``moments`` and each series: its newest reading at or before that key.

    ``readings`` has the series, ``row_key`` and ``value``. A series without a reading by then gives no row.
    Every day starts with the last reading of the days before it, so only keys of one day are put in order.
    ``readings`` are read several times, so they should be stored.
    """
    moments = moments.select("row_key").distinct().withColumn("day", day_of("row_key"))
    end, asked_for = moments.agg(F.max("day"), F.count(F.lit(1))).first()
    held, series = readings.agg(F.count(F.lit(1)), F.count_distinct(*SERIES)).first()
    found = readings.select(*SERIES, day_of("row_key").alias("day"), "row_key", F.struct(F.col("row_key").alias("read_at"), "value").alias("reading"))
    found = found.where(F.col("day") <= F.lit(end).cast("string"))

    ends = found.groupBy(*SERIES_DAY).agg(F.max_by("reading", "row_key").alias("reading"))
    order = Window.partitionBy(*SERIES).orderBy("day")
    until = F.coalesce(F.lead("day").over(order), F.lit(end).cast("string")).cast("date")
    following = F.when(F.col("day").cast("date") < until, F.sequence(F.date_add(F.col("day").cast("date"), 1), until)).cast("array<string>")
    carried = ends.withColumn("_days", following).select(*SERIES, F.explode("_days").alias("day"), F.col("reading").alias("earlier"))
    opening = ends.groupBy(*SERIES).agg(F.min("day").alias("day")).withColumn("earlier", F.lit(None).cast(carried.schema["earlier"].dataType))

    asked = carried.unionByName(opening).join(moments, "day").withColumn("_asked", F.lit(True))
    both = asked.unionByName(found, allowMissingColumns=True)
    both = gather(both, tasks_for(readings.sparkSession, held + asked_for * series), *SERIES_DAY)
    # Readings and moments of the same second are peers, so a moment sees the reading of its own second.
    by_now = Window.partitionBy(*SERIES_DAY).orderBy("row_key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = both.withColumn("_known", F.last("reading", ignorenulls=True).over(by_now)).where("_asked")
    return known.withColumn("_known", F.coalesce("_known", "earlier")).where("_known is not null").select(
        "row_key", *SERIES, "_known.value", K.key_ts(F.col("_known.read_at")).alias("read_at"),
        F.timestamp_diff("SECOND", K.key_ts(F.col("_known.read_at")), K.key_ts(F.col("row_key"))).alias("age_s"),
    )
