"""Reference SQL in DuckDB, and rows in a form that can be compared."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

from cohortlens.schema import REQUIRED_TABLES


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the data-model tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in REQUIRED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    """Rows as sortable tuples with floats rounded, for order-insensitive equality."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)
