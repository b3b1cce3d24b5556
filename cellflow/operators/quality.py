"""Data-quality reports on the raw cell export.

Each report is a few keyed aggregations over the cell coordinate
``(source_table, row_key, family, qualifier, version)``. Exact repeats of a
cell are equal in every column, so reports count distinct coordinates and
never depend on how often a cell was exported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.functions import keys as K
from cellflow.functions.text import decode_utf8, invalid_byte_count, is_utf8, numeric_value, simple_lower
from cellflow.operators.cells import CELL_COORDINATE, by_row, gather, grouping_tasks

CELL_KEY = ("source_table", "row_key", "family", "qualifier")
CLASH_NAMES = ("rowkey", "record_key", "partition_path")


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One row per cell coordinate with version (repeats are whole-row copies)."""
    return cells.dropDuplicates(list(CELL_COORDINATE))


def valid_text_cells(cells: DataFrame) -> DataFrame:
    """Distinct cells with a valid key, key and value decoded, plus ``key_ts``."""
    decoded = cells.withColumns(
        {"row_key": decode_utf8(F.col("row_key")), "cell_value": decode_utf8(F.col("cell_value"))}
    )
    valid = decoded.withColumn("key_ts", K.key_ts(F.col("row_key"))).where(F.col("key_ts").isNotNull())
    # Valid keys are ASCII, so equal texts are equal keys. Later groups of a row's cells stay where they are.
    return distinct_cells(gather(valid, grouping_tasks(cells), "source_table", "row_key"))


def bad_key_report(cells: DataFrame) -> DataFrame:
    """Bad row keys per source table and defect: distinct keys and distinct cells under them."""
    coords = cells.select(*CELL_COORDINATE).distinct()
    reason = K.bad_key_reason(F.col("row_key"), decode_utf8(F.col("row_key")))
    return (
        coords.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("source_table", "reason")
        .agg(F.count_distinct("row_key").alias("bad_keys"), F.count(F.lit(1)).alias("bad_cells"))
    )


def invalid_utf8_cells(cells: DataFrame) -> DataFrame:
    """Distinct cells whose value bytes are not UTF-8, with repaired text and invalid byte count."""
    bad = distinct_cells(cells).where(~is_utf8(F.col("cell_value")))
    return bad.select(
        "source_table",
        decode_utf8(F.col("row_key")).alias("row_key"),
        "family",
        "qualifier",
        "version",
        decode_utf8(F.col("cell_value")).alias("repaired"),
        invalid_byte_count(F.col("cell_value")).alias("bad_bytes"),
    )


def duplicate_cells(cells: DataFrame) -> DataFrame:
    """Cell coordinates exported more than once, with the number of copies."""
    return (
        by_row(cells.select(*CELL_COORDINATE))
        .groupBy(*CELL_COORDINATE)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def version_depth(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """How many cells keep 1, 2, 3... versions, per table and family, against the declared maximum."""
    per_cell = cells.groupBy(*CELL_KEY).agg(F.count_distinct("version").cast("int").alias("versions"))
    hist = per_cell.groupBy("source_table", "family", "versions").agg(F.count(F.lit(1)).alias("cells"))
    declared = catalog.groupBy("source_table", "family").agg(F.max("max_versions").alias("max_versions"))
    out = hist.join(declared, ["source_table", "family"], "left")
    over = F.when(F.col("max_versions").isNotNull(), F.col("versions") > F.col("max_versions"))
    return out.select("source_table", "family", "versions", "cells", "max_versions", over.alias("over_limit"))


def late_corrections(cells: DataFrame, threshold_ms: int = 86_400_000) -> DataFrame:
    """Cells whose newest version was written more than ``threshold_ms`` after their key's time (UTC)."""
    valid = valid_text_cells(cells)
    per_cell = valid.groupBy(*CELL_KEY).agg(
        F.max("version").alias("latest_version"),
        F.count_distinct("version").cast("int").alias("versions"),
        F.first("key_ts").alias("key_ts"),
    )
    lag = F.col("latest_version") - K.key_epoch_ms(F.col("key_ts"))
    return per_cell.select(*CELL_KEY, "latest_version", lag.alias("lag_ms"), "versions").where(
        F.col("lag_ms") > threshold_ms
    )


def family_drift(catalog: DataFrame, cells: DataFrame) -> DataFrame:
    """Families declared without cells ('declared_empty') or holding cells undeclared ('undeclared')."""
    declared = catalog.select("source_table", "family").distinct().withColumn("_d", F.lit(True))
    present = cells.select("source_table", "family").distinct().withColumn("_p", F.lit(True))
    both = declared.join(present, ["source_table", "family"], "full_outer")
    status = F.when(F.col("_p").isNull(), "declared_empty").when(F.col("_d").isNull(), "undeclared")
    return both.select("source_table", "family", status.alias("status")).where(F.col("status").isNotNull())


def qualifier_inventory(cells: DataFrame) -> DataFrame:
    """Per (table, family, qualifier) over valid keys: keys, cells with versions, key span, empty latest values."""
    valid = valid_text_cells(cells)
    per_cell = valid.groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("_versions"),
        F.max_by("cell_value", "version").alias("_latest"),
    )
    return per_cell.groupBy("source_table", "family", "qualifier").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("_versions").cast("bigint").alias("cell_count"),
        F.min("row_key").alias("first_key"),
        F.max("row_key").alias("last_key"),
        F.count_if(F.col("_latest") == "").alias("empty_values"),
    )


def qualifier_name_clashes(cells: DataFrame) -> DataFrame:
    """Qualifiers of one table that collide, ignoring case, as output column names."""
    pairs = cells.select("source_table", "family", "qualifier").distinct()
    grouped = pairs.groupBy("source_table", simple_lower(F.col("qualifier")).alias("name")).agg(
        F.array_sort(F.collect_list(F.concat_ws(":", "family", "qualifier"))).alias("pairs")
    )
    return grouped.where((F.size("pairs") > 1) | F.col("name").isin(*CLASH_NAMES))


def fill_rates(cells: DataFrame) -> DataFrame:
    """Per table, month and field: share of the month's distinct keys that hold the field.

    One aggregation per key gathers the fields it holds (bounded by the table's
    width), and a null field for the key itself. Counting both together gives keys per
    field and keys per month in one pass, so the cells are scanned and shuffled once.
    """
    field = F.struct("family", "qualifier")
    decoded = cells.select("source_table", decode_utf8(F.col("row_key")).alias("row_key"), field.alias("field"))
    per_key = decoded.groupBy("source_table", "row_key").agg(F.collect_set("field").alias("fields")).where(K.is_valid_key(F.col("row_key")))
    fields = F.concat("fields", F.array(F.lit(None).cast(per_key.schema["fields"].dataType.elementType)))
    held = per_key.select("source_table", F.substring("row_key", 1, 7).alias("month"), F.explode(fields).alias("field"))
    counts = held.groupBy("source_table", "month", "field").agg(F.count(F.lit(1)).alias("present"))
    month = Window.partitionBy("source_table", "month")
    return counts.withColumn("rows", F.max(F.when(F.col("field").isNull(), F.col("present"))).over(month)).where(F.col("field").isNotNull()).select(
        "source_table", "month", "field.family", "field.qualifier", "rows", "present",
        (F.col("present") / F.col("rows")).cast("double").alias("fill_rate"),
    )


def mixed_version_rows(cells: DataFrame, spread_ms: int = 3_600_000) -> DataFrame:
    """Row keys whose cells' latest versions lie more than ``spread_ms`` apart."""
    decoded = cells.select("source_table", decode_utf8(F.col("row_key")).alias("row_key"), "family", "qualifier", "version")
    per_cell = decoded.groupBy(*CELL_KEY).agg(F.max("version").alias("_latest"))
    per_key = per_cell.groupBy("source_table", "row_key").agg(
        F.count(F.lit(1)).cast("int").alias("cells"),
        F.min("_latest").alias("min_version"),
        F.max("_latest").alias("max_version"),
    )
    return per_key.where((F.col("cells") >= 2) & (F.col("max_version") - F.col("min_version") > spread_ms))


def valid_keys(cells: DataFrame) -> DataFrame:
    """Distinct (source_table, row_key, key_ts) of valid decoded keys."""
    keys = cells.select("source_table", decode_utf8(F.col("row_key")).alias("row_key")).distinct()
    return keys.withColumn("key_ts", K.key_ts(F.col("row_key"))).where(F.col("key_ts").isNotNull())


def approx_distinct_keys(cells: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct valid keys per table and month (HyperLogLog++, mergeable partials)."""
    keys = cells.select("source_table", decode_utf8(F.col("row_key")).alias("row_key")).where(
        K.is_valid_key(F.col("row_key"))
    )
    return keys.groupBy("source_table", F.substring("row_key", 1, 7).alias("month")).agg(
        F.approx_count_distinct("row_key", rsd).alias("approx_keys")
    )


def approx_value_quantiles(cells: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 1st, 50th and 99th percentiles of numeric latest values per field."""
    latest = (
        valid_text_cells(cells)
        .groupBy(*CELL_KEY)
        .agg(F.max_by("cell_value", "version").alias("cell_value"))
        .withColumn("x", numeric_value(F.col("cell_value")))
        .where(F.col("x").isNotNull())
    )
    q = F.percentile_approx("x", [0.01, 0.5, 0.99], accuracy)
    return latest.groupBy("source_table", "family", "qualifier").agg(
        F.count(F.lit(1)).alias("numeric_cells"), q.alias("_q")
    ).select(
        "source_table", "family", "qualifier", "numeric_cells",
        F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p99"),
    )


def series_gaps(cells: DataFrame, min_gap_s: int = 3600) -> DataFrame:
    """Gaps longer than ``min_gap_s`` between consecutive valid keys of each table.

    Consecutive keys are paired within each (table, day), and across days
    through one summary row per day, so no table's series is sorted in one task.
    """
    keys = valid_keys(cells).withColumn("day", F.substring("row_key", 1, 10))
    in_day = Window.partitionBy("source_table", "day").orderBy("key_ts")
    within = keys.select(
        "source_table", F.lag("key_ts").over(in_day).alias("gap_start"), F.col("key_ts").alias("gap_end")
    ).where(F.col("gap_start").isNotNull())
    days = keys.groupBy("source_table", "day").agg(F.min("key_ts").alias("_first"), F.max("key_ts").alias("_last"))
    across_w = Window.partitionBy("source_table").orderBy("day")
    across = days.select(
        "source_table", F.lag("_last").over(across_w).alias("gap_start"), F.col("_first").alias("gap_end")
    ).where(F.col("gap_start").isNotNull())
    gaps = within.unionByName(across).withColumn("gap_s", F.timestamp_diff("SECOND", F.col("gap_start"), F.col("gap_end")))
    return gaps.where(F.col("gap_s") > min_gap_s)


def source_table_activity(cells: DataFrame) -> DataFrame:
    """Per table and day over valid keys: distinct keys, distinct cells with versions, first and last write."""
    valid = valid_text_cells(cells).withColumn("day", F.substring("row_key", 1, 10))
    return valid.groupBy("source_table", "day").agg(
        F.count_distinct("row_key").alias("row_keys"),
        F.count(F.lit(1)).alias("cells"),
        F.min("version").alias("first_write"),
        F.max("version").alias("last_write"),
    )
