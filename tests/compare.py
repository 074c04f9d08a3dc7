"""Helpers to compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

RAW_TABLES = (
    "benefit_records",
    "offer_records",
    "jobseeker_records",
    "census_observations",
    "api_pages",
    "landing_objects",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _json_value(text: str):
    """A JSON object's text in one canonical form (key order and 1 vs 1.0 do not matter)."""
    def canonical(v):
        if isinstance(v, dict):
            return {k: canonical(x) for k, x in v.items()}
        if isinstance(v, list):
            return [canonical(x) for x in v]
        if isinstance(v, float) and v.is_integer():
            return int(v)
        return v

    try:
        parsed = json.loads(text)
    except ValueError:
        return None
    return json.dumps(canonical(parsed), sort_keys=True, ensure_ascii=False) if isinstance(parsed, dict) else None


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, str(value))
    if isinstance(value, (int, decimal.Decimal)) and not isinstance(value, bool):
        return (2, float(value))
    if isinstance(value, float):
        if math.isnan(value):
            return (3, "nan")
        return (2, value)
    if isinstance(value, dt.datetime):
        return (4, value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return (4, value.isoformat())
    text = str(value)
    if text.startswith("{"):
        canonical = _json_value(text)
        if canonical is not None:
            return (6, canonical)
    return (5, text)


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns) -> None:
    """Assert two row collections are equal as multisets (floats within 1e-9)."""
    left = sorted(tuple(_norm(v) for v in r) for r in spark_rows)
    right = sorted(tuple(_norm(v) for v in r) for r in duck_rows)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for a, b in zip(left, right):
        if not all(_close(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"rows differ on {columns}:\n spark  {a}\n duckdb {b}")
