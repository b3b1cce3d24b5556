"""Operators on the long cell table.

A cell row is ``(source_table, row_key, family, qualifier, version, cell_value)``,
binary key and value when raw, strings once decoded. These operators scan,
select, decode, validate, deduplicate and pivot cells into wide rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cellflow.functions import keys as K
from cellflow.functions.text import decode_utf8, quoted

CELL_COORDINATE = ("source_table", "row_key", "family", "qualifier", "version")

# Field lists up to this many pairs are inlined as a literal predicate, which
# reaches the Parquet scan; longer lists are applied with a semi-join.
INLINE_FIELD_LIMIT = 2000

# Cells that one task groups, which takes it some 200 MB.
TASK_CELLS = 500_000
# A task that sends rows to more tasks than these first sorts them all in memory.
DIRECT_TASKS = 200

Field = tuple[str, str]


def _ascii(text: str) -> bool:
    return all(ord(ch) < 128 for ch in text)


def tasks_for(spark: SparkSession, rows: int) -> int:
    """In how many tasks to group so many ``rows``: more rows take more tasks, not larger ones."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // TASK_CELLS))


def grouping_tasks(cells: DataFrame) -> int:
    """In how many tasks to group ``cells``."""
    return tasks_for(cells.sparkSession, cells.count())


def gather(rows: DataFrame, tasks: int, *place: str) -> DataFrame:
    """``rows`` shuffled into ``tasks`` tasks, so that those with equal ``place`` columns lie together.

    A task that reads a large file would sort all its rows in memory to send them to very many tasks. Such
    rows are spread over ``DIRECT_TASKS`` tasks first, and each of these sorts only its share.
    """
    if tasks > DIRECT_TASKS:
        rows = rows.withColumn("_share", F.hash(*place)).repartition(DIRECT_TASKS, "_share").drop("_share")
    return rows.repartition(tasks, *place)


def by_row(cells: DataFrame) -> DataFrame:
    """``cells`` shuffled so that those of one source row lie together, ready to be grouped or made distinct."""
    return gather(cells, grouping_tasks(cells), "source_table", "row_key")


def range_scan(cells: DataFrame, source: str, start: str, stop: str) -> DataFrame:
    """Cells of ``source`` with ``start <= row_key < stop``, compared as unsigned bytes.

    The bounds are UTF-8 encoded. Malformed keys inside the byte range are kept.
    Both predicates are pushed to the Parquet scan. Cells that have a ``partition_path``, the first
    characters of their key, are read from the partitions of the range only.
    """
    decoded = isinstance(cells.schema["row_key"].dataType, StringType)
    lo, hi = (F.lit(bound if decoded else bytearray(bound.encode("utf-8"))) for bound in (start, stop))
    scoped = cells.where((F.col("source_table") == source) & (F.col("row_key") >= lo) & (F.col("row_key") < hi))
    if "partition_path" not in cells.columns:
        return scoped
    # A month is never longer than the key's first seven characters, and a prefix sorts before its key.
    part = F.col("partition_path")
    return scoped.where((part >= start[: len("yyyy-MM")]) & (part <= stop))


def field_predicate(fields: Sequence[Field]) -> Column:
    """True for cells whose (family, qualifier) equals one of ``fields`` exactly."""
    by_family: dict[str, list[str]] = {}
    for family, qualifier in fields:
        names = by_family.setdefault(family, [])
        if qualifier not in names:
            names.append(qualifier)
    if not by_family:
        return F.lit(False)
    predicate = None
    for family, names in by_family.items():
        term = (F.col("family") == family) & F.col("qualifier").isin(names)
        predicate = term if predicate is None else predicate | term
    return predicate


def select_columns(cells: DataFrame, fields: Sequence[Field] | DataFrame) -> DataFrame:
    """Cells whose (family, qualifier) is one of the fields; repeats in the input stay.

    ``fields`` is a list of pairs or a DataFrame with ``family`` and ``qualifier``
    columns. A field listed twice selects its cells once; an empty list selects nothing.
    """
    if isinstance(fields, DataFrame):
        wanted = fields.select("family", "qualifier").distinct()
        return cells.join(wanted, ["family", "qualifier"], "left_semi").select(*cells.columns)
    fields = list(fields)
    if len(fields) > INLINE_FIELD_LIMIT:
        spark = cells.sparkSession
        wanted = spark.createDataFrame(fields, "family string, qualifier string")
        return select_columns(cells, wanted)
    return cells.where(field_predicate(fields))


def decode_cells(cells: DataFrame) -> DataFrame:
    """Decode ``row_key`` and ``cell_value`` as UTF-8, invalid sequences becoming U+FFFD."""
    return cells.withColumns(
        {"row_key": decode_utf8(F.col("row_key")), "cell_value": decode_utf8(F.col("cell_value"))}
    )


def parse_row_keys(cells: DataFrame) -> DataFrame:
    """One row per distinct (source_table, decoded row_key) with its wall-clock ``key_ts``."""
    keys = cells.select("source_table", decode_utf8(F.col("row_key")).alias("row_key")).distinct()
    return keys.withColumn("key_ts", K.key_ts(F.col("row_key")))


def mark_valid_keys(decoded: DataFrame) -> DataFrame:
    """Add ``is_valid``: whether the decoded row key is a real wall-clock second."""
    return decoded.withColumn("is_valid", K.is_valid_key(F.col("row_key")))


def quarantine_bad_keys(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded cells into (good, bad) by their own row key, row by row."""
    marked = mark_valid_keys(decoded)
    good = marked.where(F.col("is_valid")).drop("is_valid")
    bad = marked.where(~F.col("is_valid")).drop("is_valid")
    return good, bad


def latest_cells(cells: DataFrame, cell_key: Iterable[str] = ("source_table", "row_key", "family", "qualifier")) -> DataFrame:
    """The highest version of every cell. Versions are distinct per cell, so there are no ties.

    One aggregation keyed by the cell coordinate; map-side partial aggregation
    collapses versions stored next to each other before the shuffle.
    """
    cell_key = list(cell_key)
    others = [c for c in cells.columns if c not in cell_key and c != "version"]
    newest = F.max_by(F.struct(*others), F.col("version")).alias("_newest")
    return cells.groupBy(*cell_key).agg(F.max("version").alias("version"), newest).select(
        *cell_key, "version", *[F.col("_newest")[c].alias(c) for c in others]
    ).select(*cells.columns)


def pivot_latest(decoded: DataFrame, names: Sequence[str], key_cols: Sequence[str] = ("row_key",)) -> DataFrame:
    """One wide row per key: each name's column holds its cell's highest-version value.

    ``decoded`` must hold only the selected fields, so a qualifier names one field.
    Every column is a conditional ``max_by`` in a single aggregation, which needs
    one shuffle on the key and no second pass to spread the values.
    """
    q = F.col("qualifier")
    aggs = [
        F.max_by(F.when(q == name, F.col("cell_value")), F.when(q == name, F.col("version"))).alias(name)
        for name in names
    ]
    return decoded.groupBy(*key_cols).agg(*aggs)


def conform_schema(rows: DataFrame, names: Sequence[str], key: str = "rowKey") -> DataFrame:
    """Give wide rows a task's schema: the key first, then one nullable string per name in order.

    A name the rows lack becomes an all-NULL string column.
    """
    present = set(rows.columns)
    cols = [F.col(key).cast("string").alias(key)]
    for name in names:
        value = quoted(name).cast("string") if name in present else F.lit(None).cast("string")
        cols.append(value.alias(name))
    return rows.select(*cols)


def key_columns(rows: DataFrame, key: str = "row_key", grain: str = "month") -> DataFrame:
    """Prefix wide rows with ``record_key``, ``partition_path`` and ``rowKey`` from a valid key."""
    k = F.col(key)
    others = [c for c in rows.columns if c != key]
    return rows.select(
        K.record_key(k).alias("record_key"),
        K.partition_path(k, grain).alias("partition_path"),
        k.alias("rowKey"),
        *[quoted(c) for c in others],
    )


def extract_range(
    cells: DataFrame, source: str, fields: Sequence[Field], start: str, stop: str
) -> tuple[DataFrame, DataFrame]:
    """Keyed, month-labelled wide rows of ``source`` for keys in ``[start, stop)``.

    Returns ``(rows, quarantine)``. ``rows`` has ``record_key, partition_path,
    rowKey`` and one string column per field, named by qualifier, holding the
    field's newest value. ``quarantine`` holds the selected cells whose key is
    not a valid wall-clock second, with their raw key and value bytes.

    For ASCII bounds, comparing raw bytes orders keys exactly as comparing the
    decoded text, so the range is applied to the stored bytes and reaches the scan.
    """
    names = [q for _, q in fields]
    if _ascii(start) and _ascii(stop):
        scoped = range_scan(cells, source, start, stop)
        selected = select_columns(scoped, fields)
        text_key = decode_utf8(F.col("row_key"))
    else:
        selected = select_columns(cells.where(F.col("source_table") == source), fields)
        text_key = decode_utf8(F.col("row_key"))
        selected = selected.where((text_key >= F.lit(start)) & (text_key < F.lit(stop)))
    marked = selected.withColumns(
        {
            "raw_row_key": F.col("row_key"),
            "raw_cell_value": F.col("cell_value"),
            "row_key": text_key,
            "cell_value": decode_utf8(F.col("cell_value")),
        }
    ).withColumn("reason", K.bad_key_reason(F.col("raw_row_key"), F.col("row_key")))
    good = marked.where(F.col("reason").isNull())
    quarantine = marked.where(F.col("reason").isNotNull()).select(
        "source_table",
        F.col("raw_row_key").alias("row_key"),
        F.col("row_key").alias("row_key_text"),
        "family",
        "qualifier",
        "version",
        F.col("raw_cell_value").alias("cell_value"),
        "reason",
    )
    rows = key_columns(pivot_latest(good, names))
    return rows, quarantine


def list_families(catalog: DataFrame, cells: DataFrame) -> DataFrame:
    """Every (source_table, family) declared or holding cells, with its distinct cell count."""
    declared = catalog.select("source_table", "family").distinct().withColumn("declared", F.lit(True))
    counts = (
        by_row(cells.select(*CELL_COORDINATE))
        .distinct()
        .groupBy("source_table", "family")
        .agg(F.count(F.lit(1)).alias("cell_count"))
    )
    return declared.join(counts, ["source_table", "family"], "full_outer").select(
        "source_table",
        "family",
        F.coalesce(F.col("declared"), F.lit(False)).alias("declared"),
        F.coalesce(F.col("cell_count"), F.lit(0)).cast("bigint").alias("cell_count"),
    )
