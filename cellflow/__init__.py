"""cellflow: load wide-column time series into keyed, partitioned tables with Spark.

The library reads a cell export of a wide-column store (one row per stored cell:
row key, family, qualifier, version, value), pivots the newest cells of a task's
fields into wide rows keyed by the row key's wall-clock second, labels them with
month partitions, sets malformed keys aside, and upserts the result into Parquet
tables in batch or with Structured Streaming. It also keeps a ledger of backfill
runs and reports on lake upsert logs, trip feeds and data quality.

Everything is expressed with the DataFrame API and built-in Spark functions.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
