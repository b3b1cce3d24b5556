"""Keyed, partitioned Parquet tables: create, append batches, read the latest rows, and merge files.

A keyed table holds at most one row per (partition, key). Every write adds one folder and changes no
other file::

    <path>/_table                                                   columns, partitioning, keys and order, as JSON
    <path>/upsert_batch=0000000001-<name>/partition_path=2024-01/   rows of the first batch
    <path>/upsert_batch=0000000002-<name>/partition_path=2024-01/   rows of the second one

A batch is written under a name readers skip and renamed once it is complete, so a write that stops
halfway leaves the table as it was. A batch that carries a name of its own, such as a stream's batch
number, is stored once: writing it again changes nothing.

Readers take the latest row per key: the one with the greatest order columns if the table has any, and
among equals the one of the latest batch. Only partitions with several batches need that; the others are
read as they are. :func:`merge_batches` rewrites partitions that have gathered many batches as one. Its
folders end in ``~merged`` and replace all earlier ones of their partitions.

Replaced files are deleted only if this process wrote them, one merge later, so that running readers keep
theirs. Files that earlier processes wrote stay; :func:`replaced_folders` lists them for their owner.

One writer per table is assumed, on storage that renames folders atomically.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cellflow.functions.text import quoted
from cellflow.sources.folders import (
    folder_names,
    move_folder,
    read_text,
    remove_own_folder,
    write_text,
)

TABLE_FILE = "_table"
BATCH_COLUMN = "upsert_batch"
MERGED = "~merged"

# A partition is merged once it has gathered more batches than this.
BATCHES_PER_PARTITION = 8

# Folders this process added to tables. Only these may be deleted once they are replaced.
_written: set[str] = set()

Partitioning = str | Sequence[str]


class SchemaMismatch(ValueError):
    """A batch or task does not have the columns of the table it writes."""


@dataclass(frozen=True)
class TableLayout:
    """What a keyed table declares about itself."""

    schema: StructType
    partition_by: tuple[str, ...]
    keys: tuple[str, ...]
    order: tuple[str, ...] = ()
    # Batches named before this one are left over from an interrupted first load.
    first_batch: str = ""

    @property
    def identity(self) -> list[str]:
        return [*self.partition_by, *self.keys]

    def to_json(self) -> str:
        return json.dumps(
            {
                "schema": self.schema.jsonValue(),
                "partition_by": self.partition_by,
                "keys": self.keys,
                "order": self.order,
                "first_batch": self.first_batch,
            }
        )

    @staticmethod
    def from_json(text: str) -> TableLayout:
        d = json.loads(text)
        schema = StructType.fromJson(d["schema"])
        return TableLayout(schema, tuple(d["partition_by"]), tuple(d["keys"]), tuple(d["order"]), d["first_batch"])


def _parts(partition_by: Partitioning) -> tuple[str, ...]:
    return (partition_by,) if isinstance(partition_by, str) else tuple(partition_by)


def table_layout(spark: SparkSession, path: str) -> TableLayout | None:
    """The declaration of the table at ``path``, or None when there is no table. Runs no Spark job."""
    text = read_text(spark, f"{path.rstrip('/')}/{TABLE_FILE}")
    return None if text is None else TableLayout.from_json(text)


def stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """The declared schema of the table at ``path``, or None when there is no table."""
    layout = table_layout(spark, path)
    return layout and layout.schema


def table_exists(spark: SparkSession, path: str) -> bool:
    return table_layout(spark, path) is not None


# ---------------------------------------------------------------- which folders hold the current rows


def _partition_folders(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """Partition folders below a batch, relative to it."""
    found = folder_names(spark, folder)
    if depth == 1:
        return found
    return [f"{name}/{rest}" for name in found for rest in _partition_folders(spark, f"{folder}/{name}", depth - 1)]


def _batches(spark: SparkSession, path: str, layout: TableLayout | None) -> list[str]:
    """Names of the table's batches, oldest first."""
    prefix = f"{BATCH_COLUMN}="
    names = [n[len(prefix) :] for n in folder_names(spark, path) if n.startswith(prefix)]
    return [n for n in names if layout is None or n >= layout.first_batch]


@dataclass(frozen=True)
class _Contents:
    """Per partition folder, the batches that hold its current rows and those a merge has replaced."""

    live: dict[str, list[str]]
    replaced: list[tuple[str, str]]


def _contents(spark: SparkSession, path: str, layout: TableLayout) -> _Contents:
    live: dict[str, list[str]] = defaultdict(list)
    replaced = []
    for name in _batches(spark, path, layout):
        for part in _partition_folders(spark, f"{path}/{BATCH_COLUMN}={name}", len(layout.partition_by)):
            if MERGED in name:
                replaced += [(old, part) for old in live.pop(part, [])]
            live[part].append(name)
    return _Contents(dict(live), replaced)


def replaced_folders(spark: SparkSession, path: str) -> list[str]:
    """Partition folders a merge has replaced. New readers skip them; their owner may delete them."""
    path = path.rstrip("/")
    layout = table_layout(spark, path)
    if layout is None:
        return []
    return [f"{path}/{BATCH_COLUMN}={name}/{part}" for name, part in _contents(spark, path, layout).replaced]


def _values(part: str) -> str:
    """Partition values of a folder name like ``source=a/day=1``, as :func:`_place` spells them."""
    return "\x01".join(unquote(level.split("=", 1)[1]) for level in part.split("/"))


def _place(columns: Iterable[str]) -> Column:
    """A row's values of partition columns as one text. It prunes folders, as it reads no other column."""
    null = F.lit("__HIVE_DEFAULT_PARTITION__")
    return F.concat_ws("\x01", *[F.coalesce(quoted(c).cast("string"), null) for c in columns])


def _rows_of(spark: SparkSession, path: str, layout: TableLayout, names: Iterable[str]) -> DataFrame:
    """All rows of the given batches, with the batch's name."""
    schema = StructType([*layout.schema.fields, StructField(BATCH_COLUMN, StringType())])
    folders = [f"{path}/{BATCH_COLUMN}={n}" for n in names]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def _latest(rows: DataFrame, layout: TableLayout) -> DataFrame:
    return latest_by(rows, layout.identity, [*layout.order, BATCH_COLUMN])


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The table's current rows: the latest one per (partition, key), with the declared columns.

    Partitions with one batch are scanned directly. A condition on partition or key columns reaches the
    scan of the others too.
    """
    path = path.rstrip("/")
    layout = table_layout(spark, path)
    if layout is None:
        raise FileNotFoundError(f"no keyed table at {path}")
    contents = _contents(spark, path, layout)
    columns = [quoted(c) for c in layout.schema.fieldNames()]
    if not contents.live:
        return spark.createDataFrame([], layout.schema)
    names = sorted({n for batches in contents.live.values() for n in batches})
    rows = _rows_of(spark, path, layout, names)
    old = [f"{name}\x01{_values(part)}" for name, part in contents.replaced if name in names]
    if old:
        rows = rows.where(~_place([BATCH_COLUMN, *layout.partition_by]).isin(old))
    several = [_values(part) for part, batches in contents.live.items() if len(batches) > 1]
    if not several:
        return rows.select(*columns)
    latest = _latest(rows.where(_place(layout.partition_by).isin(several)), layout).select(*columns)
    if len(several) == len(contents.live):
        return latest
    return rows.where(~_place(layout.partition_by).isin(several)).select(*columns).unionByName(latest)


def stored_key_files(spark: SparkSession, paths: Sequence[str], keys: str) -> DataFrame | None:
    """Key columns of many tables partitioned by ``partition_path``, read by one scan; None if none has rows.

    Adds ``table_path``, spelled as :func:`~cellflow.sources.folders.qualified` does, and ``partition_path``.
    A key is listed once for each batch that wrote it.
    """
    folders = []
    for path in paths:
        layout = table_layout(spark, path)
        if layout is not None:
            folders += [f"{path}/{BATCH_COLUMN}={n}" for n in _batches(spark, path, layout)]
    if not folders:
        return None
    rows = spark.read.schema(keys).option("recursiveFileLookup", "true").parquet(*folders)
    place = rf"^(.*)/{BATCH_COLUMN}=[^/]*/partition_path=([^/]*)/"
    file = F.replace(F.col("_metadata.file_path"), F.lit(":///"), F.lit(":/"))
    return rows.select(
        "*",
        F.regexp_extract(file, place, 1).alias("table_path"),
        F.regexp_extract(file, place, 2).alias("partition_path"),
    )


# ---------------------------------------------------------------- writing


def _laid_out(rows: DataFrame, partition_by: Sequence[str], sort_cols: Sequence[str]) -> DataFrame:
    """Cluster rows by partition value without sending a large partition to one task.

    The rebalance hint asks adaptive execution to group rows by the partition
    columns while splitting oversized groups, so one hot month becomes several
    files instead of one straggling task.
    """
    return rows.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by, *sort_cols)


def _check_columns(rows: DataFrame, schema: StructType, path: str) -> None:
    found = [(f.name, f.dataType.simpleString()) for f in rows.schema.fields]
    wanted = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    if sorted(found) != sorted(wanted):
        raise SchemaMismatch(f"table at {path} has columns {wanted}, batch has {found}")


def _next_name(batches: Sequence[str], label: str) -> str:
    last = int(batches[-1][:10]) if batches else 0
    return f"{last + 1:010d}-{label}"


def adopt_batch(spark: SparkSession, folder: str, path: str, label: str | None = None) -> str | None:
    """Move a finished folder of partition folders into the table at ``path`` as its latest batch.

    Returns the batch's name, or None for a folder without rows. Moving runs no Spark job, so one job can
    write the batches of many tables.
    """
    path = path.rstrip("/")
    if not folder_names(spark, folder):
        return None
    name = _next_name(_batches(spark, path, None), label or uuid.uuid4().hex)
    target = f"{path}/{BATCH_COLUMN}={name}"
    move_folder(spark, folder, target)
    _written.add(target)
    return name


def _drafted(rows: DataFrame, path: str, layout: TableLayout) -> str:
    """Write rows by partition to a folder inside the table that readers skip."""
    draft = f"{path}/_draft-{uuid.uuid4().hex}"
    _laid_out(rows, layout.partition_by, layout.keys).write.partitionBy(*layout.partition_by).parquet(draft)
    return draft


def _first_load(rows: DataFrame, path: str, layout: TableLayout, label: str | None = None, check_keys: bool = False) -> None:
    """Store the first batch and then declare the table, so that it exists with all its rows or not at all."""
    spark = rows.sparkSession
    draft = _drafted(rows, path, layout)
    if check_keys:
        _check_keys(spark, draft, path, layout)
    _declare(spark, path, layout, adopt_batch(spark, draft, path, label))
    remove_own_folder(spark, draft)


def _declare(spark: SparkSession, path: str, layout: TableLayout, first_batch: str | None) -> None:
    if BATCH_COLUMN in (c.lower() for c in layout.schema.fieldNames()):
        raise ValueError(f"{BATCH_COLUMN} is reserved for the table's own use")
    first = first_batch or _next_name(_batches(spark, path, None), "")
    declared = TableLayout(layout.schema, layout.partition_by, layout.keys, layout.order, first)
    write_text(spark, f"{path}/{TABLE_FILE}", declared.to_json())


def _check_keys(spark: SparkSession, draft: str, path: str, layout: TableLayout) -> None:
    """Refuse a drafted batch that holds a key twice."""
    if not folder_names(spark, draft):
        return
    rows = spark.read.schema(layout.schema).option("basePath", draft).parquet(draft)
    if rows.groupBy(*layout.identity).count().where(F.col("count") > 1).limit(1).count():
        remove_own_folder(spark, draft)
        raise ValueError(f"batch for {path} holds a key more than once")


def write_partitioned(
    rows: DataFrame,
    path: str,
    partition_by: Partitioning = "partition_path",
    key_cols: Sequence[str] = ("record_key",),
) -> bool:
    """First load: create the table at ``path`` from ``rows`` unless it already exists.

    Returns True when the table was created, False when an existing table was
    left untouched. An empty ``rows`` creates an empty, readable table.
    """
    path = path.rstrip("/")
    if table_exists(rows.sparkSession, path):
        return False
    _first_load(rows, path, TableLayout(rows.schema, _parts(partition_by), tuple(key_cols)))
    return True


def ensure_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_by: Partitioning = "partition_path",
    key_cols: Sequence[str] = ("record_key",),
) -> None:
    """Create an empty table with ``schema`` at ``path`` if none exists; refuse other columns. Runs no Spark job."""
    path = path.rstrip("/")
    existing = stored_schema(spark, path)
    if existing is None:
        _declare(spark, path, TableLayout(schema, _parts(partition_by), tuple(key_cols)), None)
    elif existing.fieldNames() != schema.fieldNames():
        raise SchemaMismatch(f"table at {path} has columns {existing.fieldNames()}, expected {schema.fieldNames()}")


def latest_by(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per key, whole: one aggregation, no window sort.

    ``max_by`` over a struct of the other columns keeps the winning row intact,
    NULLs included, and aggregates partially before the shuffle.
    """
    keys = list(keys)
    others = [c for c in rows.columns if c not in keys]
    order_key = F.struct(*map(quoted, order))
    winner = F.max_by(F.struct(*map(quoted, others)), order_key).alias("_row")
    return rows.groupBy(*map(quoted, keys)).agg(winner).select(
        *map(quoted, keys), *[F.col("_row").getField(c).alias(c) for c in others]
    ).select(*map(quoted, rows.columns))


def upsert(
    batch: DataFrame,
    path: str,
    keys: Sequence[str] = ("record_key",),
    partition_by: Partitioning = "partition_path",
    order: Sequence[str] | None = None,
    schema: StructType | None = None,
    unique_batch: bool = False,
    label: str | None = None,
) -> bool:
    """Add ``batch`` to the keyed table at ``path`` as files of its own; returns whether it added any.

    Identity is (partition, key). Without ``order`` the batch must hold each key
    once and its row replaces the stored one whole, NULLs included. With
    ``order`` the row with the greatest order value wins between batch and table,
    so a late batch never overwrites newer rows. Keys the batch lacks
    stay as they are; nothing is deleted. A missing table is created. A batch
    with other columns, or with a repeated key when no order is given, is refused
    before the table changes; ``unique_batch`` skips that key check for a batch unique by construction.
    A ``label`` names the batch, and one the table already holds is left alone.
    """
    spark = batch.sparkSession
    path = path.rstrip("/")
    existing = table_layout(spark, path)
    wanted = TableLayout(schema or batch.schema, _parts(partition_by), tuple(keys), tuple(order or ()))
    layout = existing or wanted
    _check_columns(batch, layout.schema, path)
    if (layout.partition_by, layout.keys) != (wanted.partition_by, wanted.keys):
        raise ValueError(f"table at {path} is keyed by {layout.identity}, the batch by {wanted.identity}")
    if existing and layout.order != wanted.order:
        raise ValueError(f"table at {path} orders rows by {list(layout.order)}, the batch by {list(wanted.order)}")
    if existing and label is not None and any(n[11:] == label for n in _batches(spark, path, layout)):
        return False
    rows = batch.select(*map(quoted, layout.schema.fieldNames()))
    if layout.order:
        rows = latest_by(rows, layout.identity, layout.order)
    check_keys = not layout.order and not unique_batch
    if existing is None:
        _first_load(rows, path, layout, label, check_keys)
        return True
    draft = _drafted(rows, path, layout)
    if check_keys:
        _check_keys(spark, draft, path, layout)
    if adopt_batch(spark, draft, path, label) is None:
        remove_own_folder(spark, draft)
        return False
    merge_batches(spark, path)
    return True


def merge_batches(spark: SparkSession, path: str, most: int = BATCHES_PER_PARTITION) -> int:
    """Rewrite every partition with more than ``most`` batches as one; returns how many were rewritten.

    The old files stay readable until the merged ones are complete, so a merge that stops halfway changes
    nothing. ``most=1`` merges everything.
    """
    path = path.rstrip("/")
    layout = table_layout(spark, path)
    if layout is None:
        raise FileNotFoundError(f"no keyed table at {path}")
    contents = _contents(spark, path, layout)
    full = {part: names for part, names in contents.live.items() if len(names) > most}
    if not full:
        return 0
    for name, part in contents.replaced:
        if f"{path}/{BATCH_COLUMN}={name}" in _written:
            remove_own_folder(spark, f"{path}/{BATCH_COLUMN}={name}/{part}")
    names = sorted({n for batches in full.values() for n in batches})
    live = [f"{name}\x01{_values(part)}" for part, batches in full.items() for name in batches]
    rows = _rows_of(spark, path, layout, names).where(_place([BATCH_COLUMN, *layout.partition_by]).isin(live))
    # The batch name decides between equal rows, so it must not be part of what is stored.
    draft = _drafted(_latest(rows, layout).drop(BATCH_COLUMN), path, layout)
    adopt_batch(spark, draft, path, f"{uuid.uuid4().hex}{MERGED}")
    return len(full)
