"""Named data-quality jobs over the cell export, with DuckDB statements of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellflow.operators import quality as Q
from cellflow.plans import duck as D
from cellflow.sources.catalog import read_cells, read_table

_DK = D.decode("row_key")
_DV = D.decode("cell_value")
_VALID_CELLS = f"(SELECT DISTINCT source_table, {_DK} AS row_key, family, qualifier, version, {_DV} AS cell_value FROM cell_dump WHERE {D.valid_key(_DK)})"


def bad_keys_by_defect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad row keys per source table and kind of defect."""
    return Q.bad_key_report(read_cells(spark, tables_dir))


BAD_KEYS_BY_DEFECT_SQL = f"""
WITH c AS (SELECT DISTINCT source_table, row_key, family, qualifier, version FROM cell_dump),
r AS (SELECT *, CASE WHEN try(decode(row_key)) IS NULL THEN 'not_utf8'
                     WHEN NOT regexp_full_match(try(decode(row_key)), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN 'bad_shape'
                     WHEN try_strptime(try(decode(row_key)), '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_value' END AS reason FROM c)
SELECT source_table, reason, count(DISTINCT row_key) AS bad_keys, count(*) AS bad_cells
FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""


def invalid_utf8_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells whose value bytes are not UTF-8, with repaired text and the count of bad bytes."""
    return Q.invalid_utf8_cells(read_cells(spark, tables_dir))


# Bytes that were part of invalid sequences: the raw length minus the valid bytes the repaired text keeps,
# where each inserted U+FFFD (those beyond the ones already encoded in the input) stands for one invalid run.
INVALID_UTF8_VALUES_SQL = f"""
WITH c AS (SELECT DISTINCT source_table, row_key, family, qualifier, version, cell_value FROM cell_dump
           WHERE try(decode(cell_value)) IS NULL),
r AS (SELECT *, {_DV} AS repaired,
        (length(hex(cell_value)) - length(replace(hex(cell_value), 'EFBFBD', ''))) // 6 AS genuine FROM c)
SELECT source_table, {_DK} AS row_key, family, qualifier, version, repaired,
  (octet_length(cell_value) - (strlen(repaired) - 3 * ((length(repaired) - length(replace(repaired, '\ufffd', ''))) - genuine)))::INT AS bad_bytes
FROM r
"""


def duplicated_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell coordinates exported more than once."""
    return Q.duplicate_cells(read_cells(spark, tables_dir))


DUPLICATED_CELLS_SQL = """
SELECT source_table, row_key, family, qualifier, version, count(*) AS copies
FROM cell_dump GROUP BY ALL HAVING count(*) > 1
"""


def versions_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of versions per cell, per table and family, against the declared maximum."""
    return Q.version_depth(read_cells(spark, tables_dir), read_table(spark, tables_dir, "source_catalog"))


VERSIONS_KEPT_SQL = """
WITH v AS (SELECT source_table, row_key, family, qualifier, count(DISTINCT version)::INT AS versions FROM cell_dump GROUP BY ALL),
h AS (SELECT source_table, family, versions, count(*) AS cells FROM v GROUP BY ALL),
d AS (SELECT source_table, family, max(max_versions) AS max_versions FROM source_catalog GROUP BY ALL)
SELECT h.source_table, h.family, h.versions, h.cells, d.max_versions,
       CASE WHEN d.max_versions IS NOT NULL THEN h.versions > d.max_versions END AS over_limit
FROM h LEFT JOIN d USING (source_table, family)
"""


def late_written_cells(spark: SparkSession, tables_dir: str, threshold_ms: int = 86_400_000) -> DataFrame:
    """Cells whose newest version came more than a day after the time their key names."""
    return Q.late_corrections(read_cells(spark, tables_dir), threshold_ms)


LATE_WRITTEN_CELLS_SQL = f"""
SELECT source_table, row_key, family, qualifier, max(version) AS latest_version,
       max(version) - epoch_ms(strptime(row_key, '%Y-%m-%d %H:%M:%S')) AS lag_ms,
       count(DISTINCT version)::INT AS versions
FROM {_VALID_CELLS} GROUP BY source_table, row_key, family, qualifier
HAVING max(version) - epoch_ms(strptime(row_key, '%Y-%m-%d %H:%M:%S')) > 86400000
"""


def family_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families declared but empty, or holding cells but undeclared."""
    return Q.family_drift(read_table(spark, tables_dir, "source_catalog"), read_cells(spark, tables_dir))


FAMILY_DISAGREEMENTS_SQL = """
WITH d AS (SELECT DISTINCT source_table, family FROM source_catalog),
p AS (SELECT DISTINCT source_table, family FROM cell_dump)
SELECT source_table, family, 'declared_empty' AS status FROM (SELECT * FROM d EXCEPT SELECT * FROM p)
UNION ALL
SELECT source_table, family, 'undeclared' AS status FROM (SELECT * FROM p EXCEPT SELECT * FROM d)
"""


def qualifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which qualifiers each table carries: keys, cells, key span and empty latest values."""
    return Q.qualifier_inventory(read_cells(spark, tables_dir))


QUALIFIERS_SQL = f"""
WITH c AS (SELECT source_table, row_key, family, qualifier, count(*) AS n, max_by(cell_value, version) AS latest
           FROM {_VALID_CELLS} GROUP BY ALL)
SELECT source_table, family, qualifier, count(*) AS row_count, sum(n)::BIGINT AS cell_count,
       min(row_key) AS first_key, max(row_key) AS last_key, count(*) FILTER (WHERE latest = '') AS empty_values
FROM c GROUP BY ALL
"""


def column_name_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifiers that would collide, ignoring case, as output column names."""
    return Q.qualifier_name_clashes(read_cells(spark, tables_dir))


COLUMN_NAME_CLASHES_SQL = """
SELECT source_table, name, list_sort(list(family || ':' || qualifier)) AS pairs
FROM (SELECT DISTINCT source_table, family, qualifier, lower(qualifier) AS name FROM cell_dump)
GROUP BY source_table, name
HAVING count(*) > 1 OR name IN ('rowkey', 'record_key', 'partition_path')
"""


def field_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's keys holding each field, per source table."""
    return Q.fill_rates(read_cells(spark, tables_dir))


FIELD_FILL_RATES_SQL = f"""
WITH v AS (SELECT DISTINCT source_table, substr(row_key, 1, 7) AS month, family, qualifier, row_key FROM {_VALID_CELLS}),
r AS (SELECT source_table, month, count(DISTINCT row_key) AS rows FROM v GROUP BY ALL),
p AS (SELECT source_table, month, family, qualifier, count(*) AS present FROM v GROUP BY ALL)
SELECT p.source_table, p.month, family, qualifier, rows, present, present / rows AS fill_rate
FROM p JOIN r USING (source_table, month)
"""


def rows_mixing_versions(spark: SparkSession, tables_dir: str, spread_ms: int = 3_600_000) -> DataFrame:
    """Row keys whose cells' newest versions lie more than an hour apart."""
    return Q.mixed_version_rows(read_cells(spark, tables_dir), spread_ms)


ROWS_MIXING_VERSIONS_SQL = f"""
WITH c AS (SELECT source_table, {_DK} AS row_key, family, qualifier, max(version) AS v FROM cell_dump GROUP BY ALL)
SELECT source_table, row_key, count(*)::INT AS cells, min(v) AS min_version, max(v) AS max_version
FROM c GROUP BY ALL HAVING count(*) >= 2 AND max(v) - min(v) > 3600000
"""


def distinct_keys_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct valid keys per source table and month."""
    return Q.approx_distinct_keys(read_cells(spark, tables_dir))


def numeric_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of numeric latest values per field."""
    return Q.approx_value_quantiles(read_cells(spark, tables_dir))


def key_series_gaps(spark: SparkSession, tables_dir: str, min_gap_s: int = 3600) -> DataFrame:
    """Gaps longer than an hour in each source table's per-second key series."""
    return Q.series_gaps(read_cells(spark, tables_dir), min_gap_s)


KEY_SERIES_GAPS_SQL = f"""
WITH k AS (SELECT DISTINCT source_table, strptime(row_key, '%Y-%m-%d %H:%M:%S')::TIMESTAMP AS ts FROM {_VALID_CELLS}),
g AS (SELECT source_table, lag(ts) OVER (PARTITION BY source_table ORDER BY ts) AS gap_start, ts AS gap_end FROM k)
SELECT source_table, gap_start, gap_end, date_diff('second', gap_start, gap_end) AS gap_s
FROM g WHERE gap_start IS NOT NULL AND date_diff('second', gap_start, gap_end) > 3600
"""


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily keys, cells and write span per source table."""
    return Q.source_table_activity(read_cells(spark, tables_dir))


DAILY_ACTIVITY_SQL = f"""
SELECT source_table, substr(row_key, 1, 10) AS day, count(DISTINCT row_key) AS row_keys, count(*) AS cells,
       min(version) AS first_write, max(version) AS last_write
FROM {_VALID_CELLS} GROUP BY ALL
"""
