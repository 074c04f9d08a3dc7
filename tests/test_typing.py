"""Typing rules of the staging layer and quarantine reasons (records are made up)."""

from __future__ import annotations

import datetime as dt

from builders import raw_records, rows
from labourlens.feeds import BENEFITS, JOBSEEKERS, OFFERS
from labourlens.plans.staging import preview_records, quarantine_records, schema_drift, stage_feed, type_records


def _jobseeker(**values):
    record = {"age_detaille": "Tous âges", "categorie": "A", "champ": "Territoire entier", "date": "2021-03",
              "nombre_de_demandeurs_d_emploi": 10, "type_de_donnees": "Données brutes"}
    record.update(values)
    return record


def test_integer_forms_round_half_away_from_zero(spark):
    records = raw_records(spark, [
        _jobseeker(nombre_de_demandeurs_d_emploi=412),
        _jobseeker(nombre_de_demandeurs_d_emploi="412"),
        _jobseeker(nombre_de_demandeurs_d_emploi=12.5),
        _jobseeker(nombre_de_demandeurs_d_emploi=-12.5),
        _jobseeker(nombre_de_demandeurs_d_emploi="12.4"),
        _jobseeker(nombre_de_demandeurs_d_emploi=""),
        _jobseeker(nombre_de_demandeurs_d_emploi=None),
        {k: v for k, v in _jobseeker().items() if k != "nombre_de_demandeurs_d_emploi"},
    ])
    got = sorted(r[0] if r[0] is not None else -999 for r in stage_feed(records, JOBSEEKERS).select("nombre_de_demandeurs_d_emploi").collect())
    assert got == sorted([412, 412, 13, -13, 12, -999, -999, -999])


def test_months_and_strings(spark):
    records = raw_records(spark, [
        _jobseeker(date="2021-03", categorie="B "),
        _jobseeker(date="", categorie="a"),
        _jobseeker(date=None, categorie="Cat. C"),
    ])
    got = rows(stage_feed(records, JOBSEEKERS), "date", "categorie")
    assert got == [(None, "Cat. C"), (None, "a"), (dt.date(2021, 3, 1), "B ")]


def test_quarantine_reasons_in_order(spark):
    records = raw_records(spark, [
        "not json at all",
        "[1, 2]",
        _jobseeker(date="2021-3", nombre_de_demandeurs_d_emploi="abc"),  # month checked before numbers
        _jobseeker(date="03/2021"),
        _jobseeker(date="202103"),
        _jobseeker(date="2021-03-01"),
        _jobseeker(date=202103),
        _jobseeker(nombre_de_demandeurs_d_emploi=True),
        _jobseeker(nombre_de_demandeurs_d_emploi={"v": 1}),
        _jobseeker(nombre_de_demandeurs_d_emploi="12 jobs"),
        _jobseeker(),
    ])
    got = rows(quarantine_records(records, JOBSEEKERS), "record_id", "reason")
    assert got == [
        (1, "bad_json"), (2, "bad_json"), (3, "bad_month"), (4, "bad_month"), (5, "bad_month"),
        (6, "bad_month"), (7, "bad_month"), (8, "bad_number"), (9, "bad_number"), (10, "bad_number"),
    ]
    assert stage_feed(records, JOBSEEKERS).count() == 1


def test_text_months_are_not_rejected_for_their_month(spark):
    records = raw_records(spark, [{"annee_mois": "03/2021", "code_departement": "01", "nb_alloc": "x"},
                                  {"annee_mois": "03/2021", "code_departement": "01", "nb_alloc": 5}])
    staged = stage_feed(records, BENEFITS, months_as_text=True)
    assert rows(staged, "annee_mois", "nb_alloc") == [("03/2021", 5)]


def test_codes_and_names_are_kept_as_delivered(spark):
    records = raw_records(spark, [
        {"code_departement": 1, "code_region": None, "date": "2021-01", "departement": "Côte d'Azur ",
         "nombre_d_offres_d_emploi": "7", "type_d_offre_d_emploi": "OFFRES D'EMPLOI COLLECTÉES"},
        {"code_departement": "2A", "date": "2021-01", "departement": "Corse-du-Sud", "extra": [1, 2]},
    ])
    got = rows(stage_feed(records, OFFERS), "code_departement", "code_region", "departement", "nombre_d_offres_d_emploi", "type_d_offre_d_emploi")
    assert got == [("1", None, "Côte d'Azur ", 7, "OFFRES D'EMPLOI COLLECTÉES"), ("2A", None, "Corse-du-Sud", None, None)]


def test_geometry_keys_are_dropped_and_doubles_typed(spark):
    records = raw_records(spark, [{"annee_mois": "2021-01", "code_departement": "01", "depense": "10413952.54",
                                   "aj_moy": 36.99, "geo_departement": {"type": "Polygon"}, "geo_centre": {"lon": 2.1}}])
    staged = stage_feed(records, BENEFITS)
    assert "geo_departement" not in staged.columns and len(staged.columns) == 20
    assert rows(staged, "depense", "aj_moy") == [(10413952.54, 36.99)]


def test_schema_drift_counts_keys(spark):
    records = raw_records(spark, [
        {"annee_mois": "2021-01", "code_departement": "01", "geo_centre": None, "surprise": 1},
        {"annee_mois": "", "code_departement": "02"},
        "not json",
    ])
    drift = schema_drift(records, BENEFITS)
    got = {r["json_key"]: (r["status"], r["n_records"], r["n_with_key"], r["n_null"]) for r in drift.collect()}
    assert got["annee_mois"] == ("declared", 2, 2, 1)
    assert got["geo_centre"] == ("dropped", 2, 1, 2)
    assert got["surprise"] == ("unknown", 2, 1, 1)
    assert got["nb_alloc"] == ("declared", 2, 0, 2)
    assert len(got) == 22


def test_variant_records_type_like_json_text(spark, sf001):
    """Records kept as VARIANT stage and quarantine exactly like the same records as JSON text."""
    from pyspark.sql import functions as F

    from labourlens.sources.raw import read_table

    extra = raw_records(spark, [_jobseeker(nombre_de_demandeurs_d_emploi=True), _jobseeker(date="2021-3"), "[1, 2]",
                                _jobseeker(nombre_de_demandeurs_d_emploi=12.5)], first_id=10**9)
    for spec in (BENEFITS, OFFERS, JOBSEEKERS):
        text = read_table(spark, sf001, spec.table)
        if spec is JOBSEEKERS:
            text = text.unionByName(extra)
        variant = text.withColumn("raw_data", F.parse_json("raw_data"))
        columns = spec.columns
        assert rows(stage_feed(variant, spec), *columns) == rows(stage_feed(text, spec), *columns)
        quarantined = ("record_id", "reason")
        assert rows(quarantine_records(variant, spec), *quarantined) == rows(quarantine_records(text, spec), *quarantined)


def test_staging_write_routes_rejected_records_to_quarantine(spark):
    import tempfile

    from labourlens.plans.staging import write_staging

    records = raw_records(spark, [_jobseeker(), _jobseeker(date="03/2021"), "not json", _jobseeker(nombre_de_demandeurs_d_emploi="x")])
    out = tempfile.mkdtemp(prefix="labourlens-staging-")
    staged, quarantined = write_staging(records, JOBSEEKERS, f"{out}/stg", f"{out}/quarantine")
    assert staged.count() == 1
    got = rows(quarantined, "feed", "record_id", "reason")
    assert got == [("jobseekers", 2, "bad_month"), ("jobseekers", 3, "bad_json"), ("jobseekers", 4, "bad_number")]
    assert rows(quarantined.where("record_id = 3"), "raw_data") == [("not json",)]


def test_text_after_the_object_and_a_line_break_after_the_month_are_rejected(spark):
    good = '{"date": "2021-03", "categorie": "A"}'  # damaged below for the test
    records = raw_records(spark, [good, good + " trailing", good + " \n", _jobseeker(date="2021-03\n"), _jobseeker(nombre_de_demandeurs_d_emploi="7\n")])
    assert rows(quarantine_records(records, JOBSEEKERS), "record_id", "reason") == [(2, "bad_json"), (4, "bad_month"), (5, "bad_number")]


def test_preview_shows_every_record_with_months_as_delivered(spark):
    records = raw_records(spark, ["[]", _jobseeker(date=""), _jobseeker(date="03/2021"), _jobseeker(nombre_de_demandeurs_d_emploi="many")])
    got = preview_records(records, JOBSEEKERS).select("date", "nombre_de_demandeurs_d_emploi").collect()
    assert [tuple(r) for r in got] == [(None, None), ("", 10), ("03/2021", 10), ("2021-03", None)]


def test_a_replaced_table_gives_its_new_delivery(spark, tmp_path):
    import datetime

    from labourlens.sources.raw import latest_delivery_of_table

    for delivery in (1, 2):
        records = raw_records(spark, [_jobseeker()] * delivery, delivery_id=delivery, delivered_at=datetime.datetime(2024, 1, 1))
        records.toPandas().to_parquet(tmp_path / "records.parquet", coerce_timestamps="us")
        assert latest_delivery_of_table(spark, str(tmp_path), "records").count() == delivery


def test_text_after_the_object_is_rejected(spark):
    # Deliberately damaged for the test: text that goes on after the object's end.
    good = ['{"date": "2021-01", "region": "a}b"}', '{"date": "2021-01", "geo": {"x": [1]}} \n', "{}"]
    bad = ['{"date": "2021-01"} junk}', '{"date": "2021-01"}{"date": "2021-02"}', '{"date": "2021-01"}, {}', "{} {}", '[{"date": "2021-01"}]', "5"]
    typed = type_records(raw_records(spark, good + bad), OFFERS)
    assert rows(typed, "record_id", "reason") == [(i + 1, None if i < len(good) else "bad_json") for i in range(len(good + bad))]


def test_numbers_in_text_columns_are_plain_decimals(spark):
    values = ["12345678.0", "0.00001", "1.5", "7", '"1.2E7"', "-123456789.25", '"1.0E-5 m"', "100000000.0"]
    typed = type_records(raw_records(spark, ['{"date": "2021-01", "region": %s}' % v for v in values]), OFFERS)
    assert [r[1] for r in rows(typed, "record_id", "region")] == [v.strip('"') for v in values]
