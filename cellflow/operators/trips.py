"""Operators on the trip feed: arriving trip records in arrival order.

A trip is keyed by (partition_path, uuid); ``partition_path`` is its day as
``yyyy/MM/dd``. Arrival (``feed_offset``) decides which row is current; the
trip's own ``ts`` plays no part. A trip moved to another day sits in both days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.sources.tables import latest_by

TRIP_KEY = ("partition_path", "uuid")
TRIP_COLUMNS = (
    "partition_path", "uuid", "commit_time", "ts", "rider", "driver",
    "begin_lat", "begin_lon", "end_lat", "end_lon", "fare",
)
PAYLOAD = ("ts", "rider", "driver", "begin_lat", "begin_lon", "end_lat", "end_lon", "fare")


def current_trips(feed: DataFrame) -> DataFrame:
    """The upserted trip table: per (partition_path, uuid), the row with the greatest feed_offset."""
    rows = feed.select(*TRIP_COLUMNS, "feed_offset")
    return latest_by(rows, TRIP_KEY, ["feed_offset"]).select(*TRIP_COLUMNS)


def trip_partition_counts(trips: DataFrame) -> DataFrame:
    """Per day: current trips, distinct riders as stored, and the fare total."""
    return trips.groupBy("partition_path").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("rider").alias("riders"),
        F.sum("fare").cast("double").alias("fare_sum"),
    )


def trip_fare_by_day(trips: DataFrame) -> DataFrame:
    """Per day: trips, fare total and mean, fares at or below zero, and trips without ts."""
    return trips.groupBy("partition_path").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare").alias("fare_sum"),
        (F.sum("fare") / F.count(F.lit(1))).alias("avg_fare"),
        F.count_if(F.col("fare") <= 0).alias("zero_or_negative"),
        F.count_if(F.col("ts") == 0).alias("unset_ts"),
    )


def duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Groups of two or more feed rows with an identical trip payload, key and day."""
    return (
        feed.groupBy(*TRIP_KEY, *PAYLOAD)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("feed_offset").alias("first_offset"),
            F.max("feed_offset").alias("last_offset"),
        )
        .where(F.col("copies") >= 2)
        .select("uuid", "partition_path", "copies", "first_offset", "last_offset")
    )


def trip_moves(feed: DataFrame) -> DataFrame:
    """Trips upserted into two or more days, with the day of their latest arrival."""
    return (
        feed.groupBy("uuid")
        .agg(
            F.sort_array(F.collect_set("partition_path")).alias("partitions"),
            F.max_by("partition_path", "feed_offset").alias("latest_partition"),
        )
        .where(F.size("partitions") > 1)
    )


def late_arrivals(feed: DataFrame, min_days: int = 2) -> DataFrame:
    """Feed rows whose commit day is at least ``min_days`` after their trip day."""
    arrived = F.try_to_date(F.substring("commit_time", 1, 8), "yyyyMMdd")
    trip_day = F.try_to_date(F.col("partition_path"), "yyyy/MM/dd")
    lag = F.date_diff(arrived, trip_day)
    return feed.select("feed_offset", "uuid", "partition_path", lag.cast("int").alias("lag_days")).where(
        F.col("lag_days") >= min_days
    )


def fare_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day: exact trip count and approximate median and 95th percentile fare."""
    q = F.percentile_approx("fare", [0.5, 0.95], accuracy)
    return trips.groupBy("partition_path").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")).select(
        "partition_path", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )
