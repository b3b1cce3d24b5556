"""JSON properties that devices store in cells, flattened to one row per property."""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from cellflow.operators.series import newest_texts

CELL = ("source_table", "row_key", "family", "qualifier")
MEMBERS = ArrayType(StructType([StructField(name, StringType()) for name in ("name", "kind", "value")]))
KINDS = {'"': "string", "{": "object", "[": "array", "t": "boolean", "f": "boolean", "n": "null"}

_SPACE = re.compile(r"[ \t\n\r]*")
_STRING_OR_SPACE = re.compile(r'("(?:[^"\\]|\\.)*")|[ \t\n\r]+')
_HALF_PAIR = re.compile("[\ud800-\udfff]")


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# Numbers stay text: they are passed on as written.
_DECODER = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_refuse)


def members(text: str) -> list[dict[str, str | None]] | None:
    """Top-level members (name, kind, value) of a JSON object, or None if the text is not one valid object.

    Of members with the same name the last one counts. Strings are unescaped, halves of surrogate pairs becoming
    U+FFFD; other values are kept as written, without white space. An object nested too deeply to be
    read counts as not valid.
    """
    try:
        if not isinstance(_DECODER.decode(text), dict):
            return None
    except (ValueError, RecursionError):
        return None
    found = {}
    at = _SPACE.match(text, text.index("{") + 1).end()
    while text[at] != "}":
        name, at = _DECODER.raw_decode(text, at)
        at = _SPACE.match(text, text.index(":", at) + 1).end()
        value, end = _DECODER.raw_decode(text, at)
        kind = KINDS.get(text[at], "number")
        if kind == "string":
            value = _HALF_PAIR.sub("�", value)
        else:
            value = None if kind == "null" else _STRING_OR_SPACE.sub(lambda m: m[1] or "", text[at:end])
        found[_HALF_PAIR.sub("�", name)] = (kind, value)
        at = _SPACE.match(text, end).end()
        if text[at] == ",":
            at = _SPACE.match(text, at + 1).end()
    return [{"name": name, "kind": kind, "value": value} for name, (kind, value) in found.items()]


@F.arrow_udf(MEMBERS)
def _members(texts: pa.Array) -> pa.Array:
    fields = pa.struct([("name", pa.string()), ("kind", pa.string()), ("value", pa.string())])
    return pa.array([members(text) for text in texts.to_pylist()], pa.list_(fields))


def read_objects(cells: DataFrame) -> DataFrame:
    """Newest values of raw cells that start like a JSON object, with their ``members``, null for broken ones."""
    objects = newest_texts(cells).where(F.col("text").rlike(r"^\s*\{"))
    return objects.select(*CELL, "text", _members("text").alias("members"))


def flatten(objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``read_objects`` into one row per member, and the broken cells with their text."""
    rows = objects.select(*CELL, F.inline("members"))
    return rows, objects.where("members is null").select(*CELL, F.col("text").alias("cell_value"))
