"""Row-key expressions.

A row key names a wall-clock second as ``yyyy-MM-dd HH:mm:ss``. Text order of
valid keys equals time order, so ranges can be tested on the text itself.
None of these expressions depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellflow.functions.text import is_utf8

# Exactly yyyy-MM-dd HH:mm:ss in ASCII digits; \z refuses a trailing newline.
KEY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Column names every target table holds before the task's own fields.
RESERVED_COLUMNS = ("record_key", "partition_path", "rowKey")



def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a wall-clock TIMESTAMP_NTZ."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def key_ts(key: Column) -> Column:
    """The wall-clock time a decoded key names, or NULL when the key is not valid.

    The shape check rejects 'T' separators, fractions, suffixes, padding faults
    and non-ASCII digits; the cast rejects hour 24 and days a month lacks.
    """
    return F.when(key.rlike(KEY_PATTERN), key.try_cast("timestamp_ntz"))


def is_valid_key(key: Column) -> Column:
    """True when the decoded key is a valid wall-clock second."""
    return F.coalesce(key_ts(key).isNotNull(), F.lit(False))


def bad_key_reason(raw_key: Column, key: Column) -> Column:
    """Why a key is quarantined: 'not_utf8', 'bad_shape' or 'bad_value'; NULL if valid."""
    return (
        F.when(~is_utf8(raw_key), F.lit("not_utf8"))
        .when(~key.rlike(KEY_PATTERN), F.lit("bad_shape"))
        .when(key.try_cast("timestamp_ntz").isNull(), F.lit("bad_value"))
    )


def record_key(key: Column) -> Column:
    """Lake record key: ' ' becomes '_' and ':' becomes '-' (2024-01-31_23-59-59)."""
    return F.translate(key, " :", "_-")


def partition_path(key: Column, grain: str = "month") -> Column:
    """Partition of a valid key's own wall clock: yyyy-MM, or yyyy-MM-dd for day grain."""
    if grain == "month":
        return F.substring(key, 1, 7)
    if grain == "day":
        return F.substring(key, 1, 10)
    raise ValueError(f"unknown partition grain {grain!r}; use 'month' or 'day'")


def utc_wall_clock(instant: Column) -> Column:
    """An instant (TIMESTAMP) as its UTC wall clock (TIMESTAMP_NTZ), whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch_ntz())


def wall_clock(instant: Column, zone: Column) -> Column:
    """An instant as wall clock in ``zone`` (UTC when NULL), fractions of a second dropped."""
    local = F.convert_timezone(F.lit("UTC"), F.coalesce(zone, F.lit("UTC")), utc_wall_clock(instant))
    return F.date_trunc("second", local).cast("timestamp_ntz")


def format_key(wall: Column) -> Column:
    """A TIMESTAMP_NTZ as a row key, fractions of a second dropped."""
    return F.substring(wall.cast("string"), 1, 19)


def key_epoch_ms(ts_ntz: Column) -> Column:
    """Epoch milliseconds of a wall-clock time read as UTC."""
    return F.timestamp_diff("MILLISECOND", epoch_ntz(), ts_ntz)
