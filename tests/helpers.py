"""Comparison helpers for tests: results as order-free bags of plain values."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from tallyline.sources.tables import TABLES, table_path


def plain(value):
    if isinstance(value, decimal.Decimal):
        return value.quantize(decimal.Decimal("0.01"))
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(plain(v) for v in row) for row in rows)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{table_path(tables_dir, name)}'")
    return con.sql(sql).fetchall()
