"""Helpers shared by the tests: DuckDB over sample tables, comparable rows."""

from __future__ import annotations

import os

import duckdb


def duck_on(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every parquet table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


def normalise(value):
    """Comparable form of a value from Spark or DuckDB (structs and lists as tuples)."""
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(rows) -> list[tuple]:
    return sorted((normalise(tuple(r)) for r in rows), key=repr)
