"""Properties: a repeated delivery changes no mart; results do not depend on partitioning."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os
import tempfile

from builders import COLLECTED, DURABLE, TEMPORARY, benefit, census_rows, offer, raw_records, rows
from labourlens.feeds import BENEFITS, OFFERS
from labourlens.plans.models import FeedModels
from labourlens.plans.staging import stage_census, stage_feed
from labourlens.sources.raw import latest_delivery

T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def _imbalance(spark, benefit_records, offer_records):
    census = census_rows(spark, [("01", "Y25T54", "_T", "2021", 5000.0), ("02", "Y25T54", "_T", "2021", 800.0)])
    return FeedModels(spark, None, overrides={
        "stg_benefits": stage_feed(latest_delivery(benefit_records), BENEFITS),
        "stg_offers": stage_feed(latest_delivery(offer_records), OFFERS),
        "stg_population": stage_census(census),
    }).imbalance_score


def _inputs(spark):
    benefits = [benefit("01", "2021-01", 400), benefit("01", "2021-02", 410), benefit("02", "2021-01", 30)]
    offers = [offer("01", "2021-01", COLLECTED, DURABLE, 100), offer("01", "2021-02", COLLECTED, TEMPORARY, 7),
              offer("02", "2021-01", COLLECTED, DURABLE, 3)]
    return benefits, offers


def test_second_delivery_of_the_same_data_changes_no_mart(spark):
    benefits, offers = _inputs(spark)
    once = _imbalance(spark, raw_records(spark, benefits, 1, T1), raw_records(spark, offers, 1, T1))
    twice = _imbalance(
        spark,
        raw_records(spark, benefits, 1, T1).unionByName(raw_records(spark, benefits, 2, T2, first_id=100)),
        raw_records(spark, offers, 1, T1).unionByName(raw_records(spark, offers, 2, T2, first_id=100)),
    )
    assert rows(twice, *twice.columns) == rows(once, *once.columns)


def test_results_do_not_depend_on_partitioning(spark):
    benefits, offers = _inputs(spark)
    b, o = raw_records(spark, benefits), raw_records(spark, offers)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        single = rows(_imbalance(spark, b.coalesce(1), o.coalesce(1)), *_imbalance(spark, b, o).columns)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows(_imbalance(spark, b.repartition(7), o.repartition(5)), *_imbalance(spark, b, o).columns)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert single == many
