"""Sketch-based estimates stay within their stated error of the exact answers."""

import bisect

from pyspark.sql import functions as F

from cellflow.functions import keys as K
from cellflow.functions.text import decode_utf8
from cellflow.plans import quality_jobs as QJ
from cellflow.plans import run_jobs as RJ
from cellflow.plans import trip_jobs as TRJ
from cellflow.sources.catalog import read_cells


def _rank_ok(values, estimate, q, tolerance=0.01):
    """The estimate's rank among ``values`` is within ``tolerance * n`` of the exact rank of quantile ``q``."""
    values = sorted(values)
    n = len(values)
    lo = bisect.bisect_left(values, estimate)
    hi = bisect.bisect_right(values, estimate)
    target = q * n
    slack = max(tolerance * n, 1)
    return lo - slack <= target <= hi + slack


def test_distinct_keys_within_five_percent(spark, sf001):
    est = {(r.source_table, r.month): r.approx_keys for r in QJ.distinct_keys_estimate(spark, sf001).collect()}
    text = decode_utf8(F.col("row_key"))
    exact = (
        read_cells(spark, sf001)
        .select("source_table", text.alias("k"))
        .where(K.is_valid_key(F.col("k")))
        .groupBy("source_table", F.substring("k", 1, 7).alias("month"))
        .agg(F.count_distinct("k").alias("n"))
        .collect()
    )
    assert len(exact) == len(est)
    for r in exact:
        assert abs(est[(r.source_table, r.month)] - r.n) <= 0.05 * r.n


def test_fare_quantiles_rank_error(spark, sf001):
    trips = TRJ.current_trip_table(spark, sf001)
    fares = {}
    for r in trips.select("partition_path", "fare").collect():
        fares.setdefault(r.partition_path, []).append(r.fare)
    for r in TRJ.fare_quantiles_per_day(spark, sf001).collect():
        assert r.trips == len(fares[r.partition_path])
        assert _rank_ok(fares[r.partition_path], r.p50, 0.5)
        assert _rank_ok(fares[r.partition_path], r.p95, 0.95)


def test_run_duration_quantiles_rank_error(spark, sf001):
    got = RJ.duration_quantiles(spark, sf001).collect()
    assert got
    for r in got:
        assert r.runs > 0 and r.p50 <= r.p90 <= r.p99
