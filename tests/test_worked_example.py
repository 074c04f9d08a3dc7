"""The worked example: NULL, zero and gap cases through staging, models and marts."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import COLLECTED, DURABLE, FILLED, TEMPORARY, benefit, census_rows, offer, raw_records, rows
from labourlens.feeds import BENEFITS, OFFERS
from labourlens.plans import quality
from labourlens.plans.models import FeedModels
from labourlens.plans.staging import stage_census, stage_feed

D = dt.date


def _models(spark, benefits):
    population = census_rows(spark, [
        ("01", "Y15T24", "_T", "2021", 1000.0),
        ("01", "Y25T54", "_T", "2021", 3000.0),
        ("01", "Y55T64", "_T", "2021", 1000.0),
        ("01", "Y20T64", "_T", "2021", 4500.0),  # overlapping band, not summed
        ("01", "Y15T24", "M", "2021", 480.0),  # one sex only, not summed
        ("2A", "Y25T54", "_T", "2021", 0.0),  # zero divisor
    ])
    offers = raw_records(spark, [
        offer("01", "2021-01", COLLECTED, DURABLE, 100),
        offer("01", "2021-01", COLLECTED, TEMPORARY, 50),
        offer("01", "2021-01", COLLECTED, "Total", 150),
        offer("01", "2021-01", COLLECTED, None, 7),
        offer("01", "2021-01", FILLED, DURABLE, 80),
        offer("01", "2021-02", COLLECTED, DURABLE, 0),
        offer("01", "2021-04", COLLECTED, DURABLE, 20),
        offer("2A", "2021-01", COLLECTED, DURABLE, 40),
    ])
    overrides = {
        "stg_benefits": stage_feed(raw_records(spark, benefits), BENEFITS),
        "stg_offers": stage_feed(offers, OFFERS),
        "stg_population": stage_census(population),
    }
    return FeedModels(spark, None, overrides=overrides)


BENEFITS_ROWS = [
    benefit("01", "2021-01", 400),
    benefit("01", "2021-02", 410),
    benefit("01", "2021-04", 0),
    benefit("01", "2022-01", 450),
    benefit("2A", "2021-01", 100),
    benefit("99", "2021-01", 50),  # no offers: in the rates, in no mart
]


@pytest.fixture(scope="module")
def models(spark):
    return _models(spark, BENEFITS_ROWS)


def test_claimant_rate_keeps_every_benefits_row(models):
    got = rows(models.claimant_rate, "code_departement", "annee_mois", "population_active", "taux_chomage_indemnise")
    assert got == [
        ("01", D(2021, 1, 1), 5000.0, 8.0),
        ("01", D(2021, 2, 1), 5000.0, 8.2),
        ("01", D(2021, 4, 1), 5000.0, 0.0),
        ("01", D(2022, 1, 1), None, None),
        ("2A", D(2021, 1, 1), 0.0, None),
        ("99", D(2021, 1, 1), None, None),
    ]


def test_imbalance_score(models):
    got = rows(
        models.imbalance_score, "code_departement", "annee_mois", "nb_alloc", "population_active",
        "taux_chomage_indemnise", "nb_offres", "ratio_demandeurs_offres", "score_desequilibre",
    )
    assert got == [
        ("01", D(2021, 1, 1), 400, 5000.0, 8.0, 150, 2.67, 2.88),
        ("01", D(2021, 2, 1), 410, 5000.0, 8.2, 0, None, None),
        ("01", D(2021, 4, 1), 0, 5000.0, 0.0, 20, 0.0, 0.0),
        ("01", D(2022, 1, 1), 450, None, None, None, None, None),
        ("2A", D(2021, 1, 1), 100, 0.0, None, 40, 2.5, None),
    ]


def test_monthly_evolution(models):
    got = rows(
        models.monthly_evolution, "code_departement", "annee_mois", "offres_pour_1000_actifs",
        "nb_alloc_mois_precedent", "evolution_alloc_pct",
    )
    assert got == [
        ("01", D(2021, 1, 1), 30.0, None, None),
        ("01", D(2021, 2, 1), 0.0, 400, 2.5),
        ("01", D(2021, 4, 1), 4.0, 410, -100.0),
        ("01", D(2022, 1, 1), None, 0, None),
        ("2A", D(2021, 1, 1), None, None, None),
    ]


def test_territory_snapshot_pairs_separate_latest_months(models):
    got = rows(models.territory_snapshot, "code_departement", "derniere_periode", "nb_alloc", "taux_chomage_indemnise", "nb_offres_dernier_mois")
    assert got == [("01", D(2022, 1, 1), 450, None, 20), ("2A", D(2021, 1, 1), 100, None, 40)]


def test_checks_on_the_example(models):
    gaps = rows(quality.month_gaps(models.monthly_evolution), "code_departement", "annee_mois", "mois_precedent")
    assert gaps == [("01", D(2021, 4, 1), D(2021, 2, 1)), ("01", D(2022, 1, 1), D(2021, 4, 1))]
    assert quality.coverage_error(models.territory_snapshot).collect()[0]["erreur"] == 1
    assert quality.rate_range_violations(models.claimant_rate).count() == 0
    assert quality.negative_scores(models.imbalance_score).count() == 0
    unknown = rows(quality.unknown_territories(models.stg_benefits, models.dim_territory), "code_departement", "n_rows")
    assert unknown == [("99", 1)]


def test_repeated_claimant_row_multiplies_offers_in_one_group(spark):
    models = _models(spark, BENEFITS_ROWS + [benefit("01", "2021-01", 400)])
    got = rows(models.imbalance_score.where("code_departement = '01' and annee_mois = '2021-01-01'"), "nb_alloc", "nb_offres")
    assert got == [(400, 300)]
