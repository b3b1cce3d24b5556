"""Byte and text expressions.

All of them are native Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "�"

# Optional sign, digits with an optional '.' fraction, optional exponent.
NUMERIC_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"


def quoted(name: str) -> Column:
    """A column by its exact name, dots, spaces and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def simple_lower(text: Column) -> Column:
    """Lower case character by character, so each character stays one and none depends on its neighbours."""
    one = lambda ch: F.when(ch == "\u0130", "i").otherwise(F.lower(ch))
    return F.array_join(F.transform(F.split(text, ""), one), "")


def decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, each maximal invalid byte sequence becoming U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def is_utf8(raw: Column) -> Column:
    """True when the bytes are valid UTF-8 (empty bytes are valid)."""
    return F.is_valid_utf8(raw.cast("string"))


def invalid_byte_count(raw: Column) -> Column:
    """Number of bytes that belong to invalid UTF-8 sequences.

    Repairing keeps every valid byte and turns each invalid run into one
    three-byte U+FFFD. Counting the replacement characters in the repaired text,
    minus those already present as valid EF BF BD in the input, gives the number
    of invalid runs, and from that the number of valid bytes.
    """
    raw_len = F.octet_length(raw)
    raw_text = raw.cast("string")
    repaired = F.make_valid_utf8(raw_text)
    fffd = F.lit(REPLACEMENT_CHAR)
    genuine = (raw_len - F.octet_length(F.replace(raw_text, fffd, F.lit("")))) / 3
    total = (F.octet_length(repaired) - F.octet_length(F.replace(repaired, fffd, F.lit("")))) / 3
    valid_bytes = F.octet_length(repaired) - (total - genuine) * 3
    return (raw_len - valid_bytes).cast("int")


def numeric_value(text: Column) -> Column:
    """The text as a double when, trimmed of white space, it is a plain decimal number.

    'NaN', infinities, comma decimals and empty strings give NULL.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(NUMERIC_PATTERN), trimmed.try_cast("double"))
