"""Indicators on small made-up series whose results are known or can be computed another way."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from labourlens.plans import forecast, indicators

BENEFITS = "code_departement string, annee_mois date, nb_alloc long, nb_reprises long"
DENSITY = "code_departement string, date date, type_d_emploi string, qualification string, nb_offres_collectees long"


def month(number: int) -> dt.date:
    return dt.date(2018 + number // 12, number % 12 + 1, 1)


def test_seasonal_adjustment_of_known_series(spark):
    season = [50 + 100 * k / 11 for k in range(12)]  # mean 100
    rows = [("01", month(m), round(season[m % 12] * 10), None) for m in range(48)]
    rows += [("02", *r[1:]) for r in rows if r[1] != month(30)]  # a missing month
    rows += [("03", month(m), 0, None) for m in range(48)] + [("04", month(5), None, None), ("04", None, 7, None), (None, month(5), 7, None)]
    rows += [("01", month(3), 1, None)]  # a repeated month: the greatest figure counts
    got = {(r[0], r[1]): r[2:] for r in indicators.claimants_seasonally_adjusted(spark.createDataFrame(rows, BENEFITS)).collect()}
    assert len(got) == 48 + 47 + 48 + 1
    for m in range(48):
        figure, trend, factor, adjusted, change = got["01", month(m)]
        assert figure == round(season[m % 12] * 10)
        assert (trend is None) == (m < 6 or m > 41) and math.isclose(trend or 1000, 1000, rel_tol=1e-3)
        assert math.isclose(factor, season[m % 12] / 100, rel_tol=2e-3) and math.isclose(adjusted, 1000, rel_tol=3e-3)
        assert change is None if m == 0 else abs(change) < 0.5
    assert got["02", month(31)][-1] is None and got["02", month(26)][1] is None and got["02", month(32)][-1] is not None
    assert got["03", month(20)] == (0, 0.0, None, None, None)
    assert got["04", month(5)] == (None,) * 5


def test_matching_efficiency_equals_a_regression_with_constants(spark):
    rng = random.Random(4)
    benefits, offers, panel = [], [], []
    for code, constant in (("01", 0.1), ("2A", 0.4), ("59", -0.2)):
        for m in range(20):
            a, o = rng.randrange(100, 9000), rng.randrange(10, 900)
            r = round(math.exp(constant + 0.7 * math.log(a) + 0.2 * math.log(o) + rng.gauss(0, 0.1)))
            benefits.append((code, month(m), a, r))
            offers += [(code, month(m), "x", None, o - 5), (code, month(m), None, None, 5)]
            panel.append((code, math.log(a), math.log(o), math.log(r)))
    benefits += [("59", month(30), 0, 5), ("75", month(1), 10, 10)]
    offers += [("59", month(30), "x", None, 5), ("75", month(1), "x", None, 10)]
    codes = sorted({p[0] for p in panel})
    known = np.array([[*(float(p[0] == c) for c in codes), p[1], p[2]] for p in panel])
    fit = np.linalg.lstsq(known, np.array([p[3] for p in panel]), rcond=None)[0]
    result = indicators.matching_efficiency(spark.createDataFrame(benefits, BENEFITS), spark.createDataFrame(offers, DENSITY))
    got = {r[0]: tuple(r)[1:] for r in result.collect()}
    assert sorted(got) == codes
    for code, constant in zip(codes, fit):
        assert got[code] == pytest.approx((20, fit[3], fit[4], math.exp(constant - fit[:3].mean())), rel=1e-6)
    same = [(c, d, 100, r) for c, d, _, r in benefits]  # claimants that never change determine nothing
    assert indicators.matching_efficiency(spark.createDataFrame(same, BENEFITS), spark.createDataFrame(offers, DENSITY)).count() == 0


def test_jobseekers_by_territory_meet_both_sums(spark):
    ages = list(indicators.JOBSEEKER_AGES)
    national = [(month(m), "Données brutes", "Territoire entier", age, 1000 * (k + 1) if m < 2 else 0) for m in range(3) for k, age in enumerate(ages)]
    by_category = spark.createDataFrame(national, "date date, type_de_donnees string, champ string, age_detaille string, cat_abc long")
    claimants = {"01": 100, "2A": 300, "59": 5000, "75": None}
    benefits = spark.createDataFrame([(c, month(m), n, None) for c, n in claimants.items() for m in range(3)], BENEFITS)
    people = [(c, "2018", "_T", band, 10.0 + 7 * i * k) for i, c in enumerate(claimants, 1) for k, band in enumerate(indicators.JOBSEEKER_AGES.values(), 1)]
    population = spark.createDataFrame(people, "geo string, time_period string, sex string, age string, obs_value_niveau double")
    got = {tuple(r)[:3]: r[3] for r in indicators.jobseekers_by_territory(by_category, benefits, population).collect()}
    assert len(got) == 2 * 3 * 3
    for k, age in enumerate(ages):
        assert sum(got[month(0), c, age] for c in ("01", "2A", "59")) == pytest.approx(1000 * (k + 1))
    for code in ("01", "2A", "59"):
        assert sum(got[month(1), code, age] for age in ages) == pytest.approx(6000 * claimants[code] / 5400)
    odds = lambda c, d: got[month(0), c, ages[0]] * got[month(0), d, ages[1]] / got[month(0), c, ages[1]] / got[month(0), d, ages[0]]
    weight = {(p[0], p[3]): p[4] for p in people}
    assert odds("01", "59") == pytest.approx(weight["01", "Y15T24"] * weight["59", "Y25T54"] / weight["01", "Y25T54"] / weight["59", "Y15T24"])


def test_forecast_is_better_than_last_year_and_never_looks_ahead(spark):
    rng = random.Random(2)
    true = lambda code, m: int(code) * 1000 * math.exp(0.2 * math.sin(m / 7) + 0.1 * math.cos(m * math.pi / 6))
    rows = [(f"{c:02d}", month(m), round(true(c, m) * rng.gauss(1, 0.01)), None) for c in range(1, 12) for m in range(60) if rng.random() > 0.02]
    spoilt = [(c, d, n * 20 if rng.random() < 0.02 else n, r) for c, d, n, r in rows]
    spoilt += [("12", month(m), 0, None) for m in range(60)] + [("13", month(3), 500, None)]
    got = [tuple(r) for r in forecast.claimants_forecast(spark.createDataFrame(spoilt, BENEFITS)).collect()]
    assert len(got) == 2 * 12 * 12 == len({r[:3] for r in got}) and {r[0] for r in got} == {month(47), month(59)}
    known = {(c, d): n for c, d, n, _ in rows}
    errors, naive, held = [], [], []
    for origin, when, code, value, low, high in got:
        assert 0 <= low <= value <= high and (code != "12" or value == 0)
        if (code, when) in known and (code, when.replace(year=when.year - 1)) in known:
            figure = known[code, when]
            errors.append(abs(value / figure - 1))
            naive.append(abs(known[code, when.replace(year=when.year - 1)] / figure - 1))
            held.append(low <= figure <= high)
    assert np.median(errors) < 0.5 * np.median(naive) and np.mean(held) > 0.6
    changed = [(c, d, n * 3 if d > month(47) else n, r) for c, d, n, r in spoilt]
    again = forecast.claimants_forecast(spark.createDataFrame(changed, BENEFITS)).collect()
    early = lambda rows: sorted(tuple(r)[1:] for r in rows if r[0] == month(47))
    assert [r[:2] for r in early(again)] == [r[:2] for r in early(got)]
    assert [r[2] for r in early(again)] == pytest.approx([r[2] for r in early(got)])


def test_forecast_of_an_empty_feed(spark):
    assert forecast.claimants_forecast(spark.createDataFrame([], BENEFITS)).collect() == []
