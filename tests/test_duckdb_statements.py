"""Every job that has a DuckDB statement returns the same rows as that statement.

Runs on the sf0.01 tables and on the small ``odd`` copy, which holds NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_rows
from conftest import data_dir
from labourlens.plans import jobs
from labourlens.plans.sql import statement_names, duckdb_statement


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", statement_names())
def test_job_matches_duckdb(spark, scale, name):
    tables = data_dir(scale)
    result = getattr(jobs, name)(spark, tables)
    columns, expected = duckdb_rows(tables, duckdb_statement(name))
    assert result.columns == columns
    assert_same_rows([tuple(r) for r in result.collect()], expected, columns)
