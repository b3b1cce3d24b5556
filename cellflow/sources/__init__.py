"""Reading the input tables and writing keyed, partitioned Parquet tables."""
