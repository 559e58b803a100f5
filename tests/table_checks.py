"""Helpers that find the test tables and compare DataFrames with SQL over them."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pytest


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets and the odd set."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every Parquet table of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for entry in sorted(os.listdir(folder)):
        if entry.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {entry[:-8]} AS SELECT * FROM read_parquet('{folder}/{entry}')"
            )
    return con


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


#: Spark's name for each type that the SQL returns.
TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "DATE": "date",
    "BOOLEAN": "boolean",
}


def _order(row):
    return tuple((v is None, str(v)) for v in row)


def as_bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalised tuples, so order does not matter."""
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=_order)


def assert_same_as_sql(df, con, sql: str) -> None:
    """The DataFrame and the SQL give the same columns, of the same types, and the same bag of rows."""
    got = df.collect()
    columns = con.execute(f"DESCRIBE {sql}").fetchall()
    assert [(c.lower(), t) for c, t in df.dtypes] == [(c[0].lower(), TYPES.get(c[1], c[1])) for c in columns]
    want = con.execute(sql).fetchall()
    a, b = as_bag(got), as_bag(want)
    if a != b:
        only_spark = [r for r in a if r not in set(b)][:5]
        only_sql = [r for r in b if r not in set(a)][:5]
        raise AssertionError(
            f"{len(a)} rows against {len(b)}; only in Spark {only_spark}; only in SQL {only_sql}"
        )
