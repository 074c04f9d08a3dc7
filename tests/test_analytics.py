"""Analyses checked against brute-force Python over small made-up rows."""

from __future__ import annotations

import datetime as dt
import statistics

from builders import rows
from labourlens.plans import analytics

D = dt.date


def test_spikes_against_brute_force(spark):
    data = [("01", D(2021, m, 1), v) for m, v in enumerate([100, 110, 90, 2200, 105, None], start=1)]
    data += [("02", D(2021, 1, 1), 5), ("02", D(2021, 2, 1), 51), (None, D(2021, 1, 1), 10**6)]
    df = spark.createDataFrame(data, "code_departement string, annee_mois date, nb_alloc bigint")
    got = rows(analytics.benefits_claimant_spikes(df), "code_departement", "annee_mois", "nb_alloc")
    expected = []
    for code in {"01", "02"}:
        values = [v for c, _, v in data if c == code and v is not None]
        ordered = sorted(values)
        median = ordered[(len(ordered) + 1) // 2 - 1]  # lower median, as percentile_approx returns
        expected += [(c, m, v) for c, m, v in data if c == code and v is not None and v > 10 * median]
    assert got == sorted(expected)
    assert got == [("01", D(2021, 4, 1), 2200), ("02", D(2021, 2, 1), 51)]
    assert statistics.median_low([100, 110, 90, 2200, 105]) == 105


def test_rolling_twelve_months_against_brute_force(spark):
    months = [D(2020, 1, 1), D(2020, 6, 1), D(2020, 12, 1), D(2021, 1, 1), D(2021, 2, 1), D(2022, 1, 1)]
    data = [("01", m, "Total", i + 1) for i, m in enumerate(months)] + [("01", D(2020, 6, 1), "Total", None)]
    df = spark.createDataFrame(data, "code_departement string, date date, type_d_emploi string, nb_offres_collectees bigint")
    got = rows(analytics.rolling_12m_offers(df), "date", "nb_offres_12m", "n_months")

    def index(d):
        return d.year * 12 + d.month

    per_month = {}
    for _, m, _, v in data:
        per_month.setdefault(m, []).append(v)
    sums = {m: (sum(x for x in vs if x is not None) if any(x is not None for x in vs) else None) for m, vs in per_month.items()}
    expected = []
    for m in sums:
        window = [o for o in sums if 0 <= index(m) - index(o) <= 11]
        values = [sums[o] for o in window if sums[o] is not None]
        expected.append((m, sum(values) if values else None, len(window)))
    assert got == sorted(expected)


def test_rate_rank_and_top_k(spark):
    data = [(D(2021, 1, 1), code, rate, score, 10) for code, rate, score in
            [("01", 8.0, 1.5), ("02", 9.5, 2.5), ("03", 8.0, 2.5), ("04", None, None), ("05", 7.0, 0.5)]]
    df = spark.createDataFrame(data, "annee_mois date, code_departement string, taux_chomage_indemnise double, score_desequilibre double, nb_alloc bigint")
    ranked = rows(analytics.rate_rank_per_month(df), "code_departement", "rank_in_month", "n_in_month", "percentile")
    assert ranked == [("01", 2, 4, 0.6667), ("02", 1, 4, 1.0), ("03", 2, 4, 0.6667), ("05", 4, 4, 0.0)]
    df = df.withColumn("departement", df.code_departement).withColumn("nb_offres", df.nb_alloc)
    top = rows(analytics.imbalance_top_k(df, 2), "rank_in_month", "code_departement")
    assert top == [(1, "02"), (2, "03")]


def test_year_over_year_counts_repeated_rows_once(spark):
    data = [("01", D(2020, 3, 1), 100), ("01", D(2021, 3, 1), 110), ("01", D(2021, 3, 1), 110), ("01", D(2021, 4, 1), 5)]
    df = spark.createDataFrame(data, "code_departement string, annee_mois date, nb_alloc bigint")
    got = rows(analytics.yoy_claimant_change(df), "annee_mois", "nb_alloc", "nb_alloc_year_before", "yoy_pct")
    assert got == [(D(2020, 3, 1), 100, None, None), (D(2021, 3, 1), 110, 100, 10.0), (D(2021, 4, 1), 5, None, None)]
