"""Delivery revisions, the merged offers table and the landing store (inputs are made up)."""

from __future__ import annotations

import datetime as dt

from builders import COLLECTED, DURABLE, benefit, offer, raw_records, rows
from labourlens.plans.revisions import OFFER_CELL_COLUMNS, merge_offer_delivery, offer_cells, offers_upsert_latest, delivery_revisions
from labourlens.sources.landing import ingest_status, object_state

D = dt.date
T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


def test_revisions_between_the_last_two_deliveries(spark):
    old = raw_records(spark, [benefit("01", "2021-01", 10), benefit("02", "2021-01", 20)], delivery_id=1, delivered_at=T1)
    prev = raw_records(spark, [benefit("01", "2021-01", 10), benefit("02", "2021-01", 20), benefit("03", "2021-01", 5),
                               benefit("04", "2021-01", None)], delivery_id=2, delivered_at=T2, first_id=10)
    last = raw_records(spark, [benefit("01", "2021-01", 10), benefit("02", "2021-01", 25), benefit("01", "2021-02", 12),
                               benefit("04", "2021-01", 3)], delivery_id=3, delivered_at=T3, first_id=20)
    got = rows(delivery_revisions(old.unionByName(prev).unionByName(last)),
               "code_departement", "annee_mois", "nb_alloc_previous", "nb_alloc_latest", "status")
    assert got == [
        ("01", D(2021, 2, 1), None, 12, "added"),
        ("02", D(2021, 1, 1), 20, 25, "revised"),
        ("03", D(2021, 1, 1), 5, None, "removed"),
        ("04", D(2021, 1, 1), None, 3, "revised"),
    ]
    assert delivery_revisions(old).count() == 0


def test_offers_merge_keeps_latest_value_per_cell(spark):
    d1 = raw_records(spark, [offer("01", "2021-01", COLLECTED, DURABLE, 5), offer("01", "2021-02", COLLECTED, DURABLE, 7)],
                     delivery_id=1, delivered_at=T1)
    d2 = raw_records(spark, [offer("01", "2021-01", COLLECTED, DURABLE, 6), offer("01", "2021-01", COLLECTED, DURABLE, 9)],
                     delivery_id=2, delivered_at=T2, first_id=10)
    bulk = offers_upsert_latest(d1.unionByName(d2))
    assert rows(bulk, "date", "nombre_d_offres_d_emploi", "delivery_id") == [(D(2021, 1, 1), 9, 2), (D(2021, 2, 1), 7, 1)]
    # One delivery at a time, merging d2 twice and d1 again afterwards: same table.
    step = merge_offer_delivery(None, offer_cells(d1))
    step = merge_offer_delivery(step, offer_cells(d2))
    step = merge_offer_delivery(step, offer_cells(d2))
    step = merge_offer_delivery(step, offer_cells(d1))
    assert rows(step, *OFFER_CELL_COLUMNS) == rows(bulk, *OFFER_CELL_COLUMNS)


def test_landing_object_state_and_ingest_status(spark):
    schema = "object_path string, generation bigint, size_bytes bigint, event_time timestamp, event_type string, content_encoding string"
    events = spark.createDataFrame([
        ("raw/benefits/current/benefits.json", 1, 10, T1, "OBJECT_FINALIZE", None),
        ("raw/benefits/current/benefits.json", 1, 10, T1, "OBJECT_FINALIZE", None),  # repeated notification
        ("raw/benefits/current/benefits.json", 2, 12, T2, "OBJECT_FINALIZE", None),
        ("raw/benefits/archive/b_1.json.gz", 3, 4, T2, "OBJECT_FINALIZE", "gzip"),
        ("raw/offers/archive/o_1.json", 4, 8, T2, "OBJECT_FINALIZE", None),
        ("raw/offers/archive/o_1.json", 4, 0, T2, "OBJECT_DELETE", None),
        ("raw/offers/current/.keep", 5, 0, T1, "OBJECT_FINALIZE", None),
    ], schema)
    state = {r["object_path"]: r for r in object_state(events).collect()}
    current = state["raw/benefits/current/benefits.json"]
    assert (current["generation"], current["n_versions"], current["n_notifications"], current["is_present"]) == (2, 2, 3, True)
    assert state["raw/offers/archive/o_1.json"]["is_present"] is False
    assert state["raw/offers/current/.keep"]["is_placeholder"] is True
    loaded = spark.createDataFrame([("benefits", "raw/benefits/archive/b_1.json", 3)], "feed string, file_path string, n_records bigint")
    got = rows(ingest_status(events, loaded), "object_path", "feed", "n_records", "status")
    assert got == [("raw/benefits/archive/b_1.json.gz", "benefits", 3, "loaded"), ("raw/benefits/current/benefits.json", "benefits", 0, "pending")]
