"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

from tests.conftest import TABLES


def normalise(value):
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def canonical(rows) -> list[tuple]:
    norm = [tuple(normalise(v) for v in row) for row in rows]
    return sorted(norm, key=repr)


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_rows, expected_rows):
    got, exp = canonical(spark_rows), canonical(expected_rows)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"{g} != {e}"
