"""Named jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet dataset per input table
(``cell_dump.parquet``, ``flow_tasks.parquet`` and so on).
"""
