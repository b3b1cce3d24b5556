"""Named jobs over the trip feed (``trip_feed``).

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. The current trip
table is the feed upserted in arrival order: per (partition_path, uuid), the
row with the greatest ``feed_offset``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellflow.operators import trips as TR
from cellflow.sources.catalog import read_table

_CURRENT = """(SELECT DISTINCT ON (partition_path, uuid) * FROM trip_feed ORDER BY partition_path, uuid, feed_offset DESC)"""


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_feed")


def current_trip_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip table after every arrival has been upserted."""
    return TR.current_trips(_feed(spark, tables_dir))


def trips_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current trips, distinct riders and fare total per day partition."""
    return TR.trip_partition_counts(current_trip_table(spark, tables_dir))


TRIPS_PER_DAY_SQL = f"""
SELECT partition_path, count(*) AS trips, count(DISTINCT rider) AS riders, sum(fare)::DOUBLE AS fare_sum
FROM {_CURRENT} GROUP BY partition_path
"""


def redelivered_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip records delivered more than once with the same payload."""
    return TR.duplicate_deliveries(_feed(spark, tables_dir))


REDELIVERED_TRIPS_SQL = """
SELECT uuid, partition_path, count(*) AS copies, min(feed_offset) AS first_offset, max(feed_offset) AS last_offset
FROM trip_feed GROUP BY uuid, partition_path, ts, rider, driver, begin_lat, begin_lon, end_lat, end_lon, fare
HAVING count(*) >= 2
"""


def moved_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips upserted into more than one day partition."""
    return TR.trip_moves(_feed(spark, tables_dir))


MOVED_TRIPS_SQL = """
SELECT uuid, list_sort(list(DISTINCT partition_path)) AS partitions, arg_max(partition_path, feed_offset) AS latest_partition
FROM trip_feed GROUP BY uuid HAVING count(DISTINCT partition_path) > 1
"""


def late_trips(spark: SparkSession, tables_dir: str, min_days: int = 2) -> DataFrame:
    """Trip rows whose commit arrived at least ``min_days`` after their day."""
    return TR.late_arrivals(_feed(spark, tables_dir), min_days)


LATE_TRIPS_SQL = """
SELECT feed_offset, uuid, partition_path,
  date_diff('day', strptime(partition_path, '%Y/%m/%d')::DATE, strptime(substr(commit_time, 1, 8), '%Y%m%d')::DATE)::INT AS lag_days
FROM trip_feed
WHERE date_diff('day', strptime(partition_path, '%Y/%m/%d')::DATE, strptime(substr(commit_time, 1, 8), '%Y%m%d')::DATE) >= 2
"""


def fares_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily fare totals, means and counts from the current trip table."""
    return TR.trip_fare_by_day(current_trip_table(spark, tables_dir))


FARES_PER_DAY_SQL = f"""
SELECT partition_path, count(*) AS trips, sum(fare) AS fare_sum, sum(fare) / count(*) AS avg_fare,
  count(*) FILTER (WHERE fare <= 0) AS zero_or_negative, count(*) FILTER (WHERE ts = 0) AS unset_ts
FROM {_CURRENT} GROUP BY partition_path
"""


def fare_quantiles_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th-percentile fare per day of the current trip table."""
    return TR.fare_quantiles(current_trip_table(spark, tables_dir))
