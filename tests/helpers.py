"""Shared helpers of the tests: canonical rows and DuckDB views over the tables."""

import datetime as dt
import math

import duckdb

TABLES = ("cell_dump", "source_catalog", "flow_tasks", "task_fields", "run_events", "trip_feed", "lake_commits",
          "stored_targets", "stored_rows")


def canon(v):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return "b:" + bytes(v).hex()
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def rows_of(values):
    return sorted((tuple(canon(x) for x in r) for r in values), key=repr)


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def assert_same(df, tables_dir, sql):
    got = rows_of(df.collect())
    want = rows_of(duck(tables_dir, sql))
    assert len(got) == len(want)
    assert got == want
