"""DuckDB statements that state what some jobs return, used to test them.

Each ``<job>.sql`` file holds the body of one statement; the shared
``staging_ctes.sql`` prefix types the raw tables the same way the staging
layer does (latest delivery, quarantine rules) and derives the models the
marts read.  A body either is a plain ``SELECT`` or continues the ``WITH``
list with ``, name AS (...)`` before its ``SELECT``.  The tables must be
registered as DuckDB views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PREFIX = "staging_ctes"


def statement_names() -> list[str]:
    """Jobs that have a DuckDB statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != _PREFIX)


def duckdb_statement(name: str) -> str:
    """Full DuckDB statement for one job."""
    prefix = (_HERE / f"{_PREFIX}.sql").read_text()
    body = (_HERE / f"{name}.sql").read_text().strip()
    if not body.startswith(","):
        body = ", _body_marker AS (SELECT 1)\n" + body
    return prefix.rstrip() + "\n" + body + "\n"
