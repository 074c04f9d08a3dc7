"""Builders of small raw inputs for the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMA = "record_id bigint, delivery_id bigint, delivered_at timestamp, file_path string, raw_data string"
CENSUS_SCHEMA = (
    "observation_id bigint, delivery_id bigint, delivered_at timestamp, file_path string, "
    "dimensions struct<AGE: string, GEO: string, RP_MEASURE: string, SEX: string, TIME_PERIOD: string>, "
    "measures struct<OBS_VALUE_NIVEAU: struct<value: double>>"
)
COLLECTED = "Offres d'emploi collectées"
FILLED = "Offres d'emploi satisfaites"
DURABLE = "Emplois durables (plus de 6 mois)"
TEMPORARY = "Emplois temporaires (1 à 6 mois)"

T0 = dt.datetime(2024, 1, 2, 10, 0, 0)


def raw_records(spark: SparkSession, records, delivery_id: int = 1, delivered_at: dt.datetime = T0, first_id: int = 1, feed: str = "x") -> DataFrame:
    """Raw rows from dicts (serialised as JSON) or from ready-made JSON text."""
    rows = []
    for i, record in enumerate(records):
        text = record if isinstance(record, str) else json.dumps(record, ensure_ascii=False)
        rows.append((first_id + i, delivery_id, delivered_at, f"raw/{feed}/archive/{feed}.json", text))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def census_rows(spark: SparkSession, observations, delivery_id: int = 1, delivered_at: dt.datetime = T0) -> DataFrame:
    """Census rows from (geo, age, sex, year, value) tuples, measure POP."""
    rows = [
        (i + 1, delivery_id, delivered_at, "raw/census/archive/census.json",
         {"AGE": age, "GEO": geo, "RP_MEASURE": "POP", "SEX": sex, "TIME_PERIOD": year},
         None if value is None else {"OBS_VALUE_NIVEAU": {"value": value}})
        for i, (geo, age, sex, year, value) in enumerate(observations)
    ]
    return spark.createDataFrame(rows, CENSUS_SCHEMA)


def benefit(code: str, month: str, nb_alloc, **extra) -> dict:
    record = {
        "annee_mois": month, "code_departement": code, "departement": f"Dept {code}", "region": "Region",
        "nb_alloc": nb_alloc, "nb_indemnises": nb_alloc, "nb_od": 1, "nb_reprises": 1, "aj_moy": 30.0,
        "depense": 1000.0, "duree_moy": 100,
    }
    record.update(extra)
    return record


def offer(code: str, month: str, kind: str, contract, count, qualification: str = "Cadres", **extra) -> dict:
    record = {
        "code_departement": code, "code_region": "84", "date": month, "departement": f"Dept {code}",
        "nombre_d_offres_d_emploi": count, "qualification": qualification, "region": "Region",
        "type_d_emploi": contract, "type_d_offre_d_emploi": kind, "type_de_donnees": "Données brutes",
    }
    record.update(extra)
    return record


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Rows of selected columns, sorted with NULLs first, as plain tuples."""
    data = [tuple(r) for r in df.select(*columns).collect()]
    return sorted(data, key=lambda r: tuple((v is not None, v) for v in r))
