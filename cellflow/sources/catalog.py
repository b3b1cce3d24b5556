"""Reading the input tables, and the shared folder jobs write into.

Input tables live as one Parquet dataset per table under a folder:
``<tables_dir>/cell_dump.parquet``, ``<tables_dir>/flow_tasks.parquet`` and so on.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cellflow.sources.folders import remove_own_folder

# Declared schema of the raw cell export.
CELL_SCHEMA = StructType(
    [
        StructField("source_table", StringType()),
        StructField("row_key", BinaryType()),
        StructField("family", StringType()),
        StructField("qualifier", StringType()),
        StructField("version", LongType()),
        StructField("cell_value", BinaryType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw cell export, refusing a file whose schema differs from the declared one."""
    path = table_path(tables_dir, "cell_dump")
    found = spark.read.parquet(path).schema
    expected = [(f.name, f.dataType) for f in CELL_SCHEMA.fields]
    actual = [(f.name, f.dataType) for f in found.fields]
    if actual != expected:
        raise ValueError(f"cell export at {path} has schema {actual}, expected {expected}")
    return spark.read.schema(CELL_SCHEMA).parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. In local
    mode an unset value is filled with a fresh temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="cellflow-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    base = shared_dir(spark)
    return f"{base}/{label}-{uuid.uuid4().hex}"


def staged(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared folder and read it back.

    Cuts the lineage of a result that later steps read more than once, so its
    inputs are not read and shuffled again for each use, and a lost executor
    recomputes nothing before it.
    """
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    back = spark.read.schema(df.schema).parquet(path)
    _folders[back] = path
    for collected in _collecting:
        collected.append(path)
    return back


# The folder behind each staged result, and those written since each running staged_result began.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_collecting: list[list[str]] = []


def drop_staged(df: DataFrame) -> None:
    """Delete the folder of a result of :func:`staged` that nothing reads any more; leave any other DataFrame alone."""
    path = _folders.pop(df, None)
    if path is not None:
        remove_own_folder(df.sparkSession, path)


def staged_result(spark: SparkSession, build: Callable[[], DataFrame], label: str) -> DataFrame:
    """Stage what ``build`` returns, and delete everything that was staged on the way to it."""
    collected: list[str] = []
    _collecting.append(collected)
    try:
        return staged(spark, build(), label)
    finally:
        _collecting.remove(collected)
        for path in collected[:-1]:
            remove_own_folder(spark, path)


def _local_file(path: str) -> str | None:
    """The local path when ``path`` names a single local file, else None."""
    local = path[len("file:") :] if path.startswith("file:") else path
    if "://" in local:
        return None
    return local if os.path.isfile(local) else None


def read_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Read one input table as a file stream with a fixed schema.

    A batch takes all files that are there, or at most ``files_per_batch``.

    A table stored as a folder of Parquet files is streamed file by file. A table
    stored as one file is streamed from its folder through a file-name filter, as
    Spark's file stream source needs a folder to watch.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    single = _local_file(path)
    if single is not None:
        return reader.option("pathGlobFilter", os.path.basename(single)).parquet(os.path.dirname(single))
    return reader.parquet(path)
