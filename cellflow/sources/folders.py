"""Files and folders of shared storage, reached from Spark's driver through the Hadoop file system.

Only names and small text files pass through here; rows are always read and written by Spark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The path as a Hadoop path, and its file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme, an empty host left out (``file:/data``)."""
    place, fs = _located(spark, path)
    return fs.makeQualified(place).toUri().toString().replace(":///", ":/", 1)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder that Parquet readers don't skip; none for a missing folder."""
    place, fs = _located(spark, path)
    if not fs.exists(place):
        return []
    names = [entry.getPath().getName() for entry in fs.listStatus(place)]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, None when there is none."""
    place, fs = _located(spark, path)
    if not fs.exists(place):
        return None
    stream = fs.open(place)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file whole: it is filled under another name and then renamed."""
    place, fs = _located(spark, path)
    draft, _ = _located(spark, f"{path}-{uuid.uuid4().hex}")
    out = fs.create(draft, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(draft, place):
        fs.delete(draft, False)
        raise OSError(f"{path} could not be written")


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a finished folder; the target's parent folders are made, the target itself must not exist."""
    old, fs = _located(spark, source)
    new, _ = _located(spark, target)
    fs.mkdirs(new.getParent())
    if fs.exists(new) or not fs.rename(old, new):
        raise OSError(f"{source} could not be moved to {target}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the same run (staging and scratch only)."""
    place, fs = _located(spark, path)
    fs.delete(place, True)
