"""Each data check passes on clean rows and fires on rows that break it (rows are made up)."""

from __future__ import annotations

import datetime as dt

from builders import rows
from labourlens.operators import quality as q
from labourlens.plans.quality import table_checks


def test_not_null_and_unique(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", None)], "k string, v int")
    assert q.check_not_null(df, "v").count() == 1
    assert rows(q.check_unique(df, "k"), "value", "n_rows") == [("a", 2)]
    assert q.check_unique(df.where("k = 'b'"), "k").count() == 0


def test_accepted_values_with_apostrophes(spark):
    df = spark.createDataFrame([("Offres d'emploi collectées",), ("OFFRES",), ("OFFRES",), (None,)], "t string")
    got = rows(q.check_accepted_values(df, "t", ["Offres d'emploi collectées"]), "value", "n_records")
    assert got == [("OFFRES", 2)]


def test_range_and_sign(spark):
    df = spark.createDataFrame([(0.0,), (50.0,), (50.01,), (-0.1,), (None,)], "rate double")
    assert sorted(r[0] for r in q.check_range(df, "rate", 0, 50).collect()) == [-0.1, 50.01]
    assert [r[0] for r in q.check_non_negative(df, "rate").collect()] == [-0.1]


def test_coverage_fires_on_empty_and_small_tables(spark):
    empty = spark.createDataFrame([], "code_departement string")
    assert q.check_coverage(empty, "code_departement", 96).count() == 1
    full = spark.createDataFrame([(f"{i:02d}",) for i in range(96)] + [(None,)], "code_departement string")
    assert q.check_coverage(full, "code_departement", 96).count() == 0
    assert q.check_coverage(full, "code_departement", 97).count() == 1


def test_month_gaps_ignore_edges_and_nulls(spark):
    d = dt.date
    df = spark.createDataFrame(
        [("01", d(2021, 1, 1)), ("01", d(2021, 2, 1)), ("01", d(2021, 5, 1)), ("01", None), ("02", d(2020, 12, 1)), ("02", d(2021, 1, 1))],
        "code string, month date",
    )
    got = rows(q.check_month_gaps(df, "code", "month", [("month", "asc_nulls_last")]), "code", "month", "mois_precedent")
    assert got == [("01", d(2021, 5, 1), d(2021, 2, 1))]


def test_relationships(spark):
    child = spark.createDataFrame([("01",), ("01",), ("99",), (None,)], "code string")
    parent = spark.createDataFrame([("01",), ("2A",)], "code string")
    assert rows(q.check_relationships(child, "code", parent, "code"), "code", "n_rows") == [("99", 1)]


def test_report_rows_count_violations(spark):
    dim = spark.createDataFrame([("01", "A", "R"), ("01", "B", "R"), ("02", None, "R")], "code_departement string, departement string, region string")
    report = {(r["check_name"], r["column_name"]): (r["n_violations"], r["passed"]) for r in table_checks("dim_territory", dim).collect()}
    assert report[("check_not_null", "departement")] == (1, False)
    assert report[("check_not_null", "region")] == (0, True)
    assert report[("check_unique", "code_departement")] == (1, False)
