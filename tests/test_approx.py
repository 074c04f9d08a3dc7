"""Approximate census profiles and the preview, checked against exact answers from DuckDB."""

from __future__ import annotations

import math

import pytest

from compare import duckdb_rows
from conftest import data_dir
from labourlens.plans import jobs


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def test_distinct_territories_within_five_percent(spark, tables):
    got = {(r["delivery_id"], r["time_period"]): (r["n_geo_approx"], r["n_observations"]) for r in jobs.approx_distinct_geo(spark, tables).collect()}
    _, exact = duckdb_rows(tables, """
        SELECT delivery_id, dimensions.TIME_PERIOD, count(DISTINCT dimensions.GEO), count(*)
        FROM census_observations GROUP BY 1, 2""")
    assert set(got) == {(d, t) for d, t, _, _ in exact}
    for delivery, period, n_geo, n_obs in exact:
        approx, observations = got[(delivery, period)]
        assert observations == n_obs
        assert abs(approx - n_geo) <= 0.05 * n_geo


def test_heavy_hitters_bounds(spark, tables):
    got = {r["geo"]: (r["n_approx"], r["share"]) for r in jobs.approx_geo_heavy_hitters(spark, tables).collect()}
    _, counts = duckdb_rows(tables, "SELECT dimensions.GEO, count(*) FROM census_observations WHERE dimensions.GEO IS NOT NULL GROUP BY 1")
    _, total = duckdb_rows(tables, "SELECT count(*) FROM census_observations")
    n = total[0][0]
    exact = dict(counts)
    for geo, count in exact.items():
        if count >= 0.01 * n:
            assert geo in got
        if count < 0.009 * n:
            assert geo not in got
    for geo, (approx, share) in got.items():
        assert abs(approx - exact[geo]) <= 0.001 * n
        assert share == round(approx / n, 4)


def test_quantile_ranks_within_one_percent(spark, tables):
    got = {r["time_period"]: r for r in jobs.approx_population_quantiles(spark, tables).collect()}
    statement = """
        WITH latest AS (SELECT delivery_id FROM census_observations ORDER BY delivered_at DESC, delivery_id DESC LIMIT 1)
        SELECT dimensions.TIME_PERIOD, list(measures.OBS_VALUE_NIVEAU."value" ORDER BY measures.OBS_VALUE_NIVEAU."value")
        FROM census_observations
        WHERE delivery_id = (SELECT delivery_id FROM latest) AND length(dimensions.GEO) = 5 AND dimensions.AGE = '_T'
          AND dimensions.SEX = '_T' AND dimensions.RP_MEASURE = 'POP' AND measures.OBS_VALUE_NIVEAU."value" IS NOT NULL
        GROUP BY 1"""
    _, exact = duckdb_rows(tables, statement)
    assert set(got) == {t for t, _ in exact}
    for period, values in exact:
        n = len(values)
        row = got[period]
        assert row["n_values"] == n
        for q, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            # Ranks (1-based) that the returned value occupies in the sorted values.
            ranks = [i + 1 for i, v in enumerate(values) if v == row[column]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_preview_rows_come_from_the_records(spark, tables):
    preview = [tuple(r) for r in jobs.landing_preview(spark, tables).collect()]
    assert len(preview) == 10
    from labourlens.feeds import OFFERS
    from labourlens.plans.staging import stage_feed
    from labourlens.sources.raw import read_table

    all_rows = [tuple(r) for r in stage_feed(read_table(spark, tables, OFFERS.table), OFFERS, months_as_text=True).collect()]
    remaining = {}
    for row in all_rows:
        remaining[row] = remaining.get(row, 0) + 1
    for row in preview:
        assert remaining.get(row, 0) > 0
        remaining[row] -= 1
