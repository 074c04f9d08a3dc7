"""Round trips through the sinks: NDJSON, partitioned folders, snapshots, JSON arrays, versions."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from builders import rows
from labourlens.sinks import files
from labourlens.sinks.tables import write_clustered, write_partitioned


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="labourlens-sinks-")


def test_ndjson_keeps_nulls_accents_and_dates(spark):
    df = spark.createDataFrame([("Côte d'Or", None, dt.date(2021, 3, 1)), ("Ain", 3, None)], "name string, n bigint, d date")
    out = f"{_scratch()}/ndjson"
    back = files.write_ndjson(df, out)
    assert rows(back, "name", "n", "d") == rows(df, "name", "n", "d")
    lines = [line for f in os.listdir(out) if f.endswith(".json") for line in open(os.path.join(out, f), encoding="utf-8")]
    parsed = [json.loads(line) for line in lines]
    assert {"name": "Côte d'Or", "n": None, "d": "2021-03-01"} in parsed
    assert any("Côte" in line for line in lines)


def test_partitioned_folder_keeps_leading_zeros(spark):
    df = spark.createDataFrame([(1, "2021", "03"), (2, None, None)], "v int, year string, month string")
    out = f"{_scratch()}/parts"
    back = write_partitioned(df, out, ["year", "month"])
    assert rows(back, "v", "year", "month") == [(1, "2021", "03"), (2, None, None)]
    assert os.path.isdir(f"{out}/year=2021/month=03")


def test_snapshot_rewrite_replaces_only_its_snapshot(spark):
    schema = "delivery_id bigint, delivered_at timestamp, v int"
    first = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 10), 1), (2, dt.datetime(2024, 2, 1, 10), 2)], schema)
    store = f"{_scratch()}/store"
    files.write_snapshots(first, store)
    files.write_snapshots(spark.createDataFrame([(2, dt.datetime(2024, 2, 1, 10), 5), (2, dt.datetime(2024, 2, 1, 10), 6)], schema), store)
    catalog = rows(files.read_snapshot_catalog(spark, store, "f"), "delivery_id", "snapshot", "is_current", "n_records")
    assert catalog == [(1, "20240101_100000", False, 1), (2, "20240201_100000", True, 2)]


def test_deliveries_of_the_same_second_are_kept_apart(spark):
    store, at = f"{_scratch()}/store", dt.datetime(2024, 1, 1, 10)
    for delivery, count in ((1, 2), (2, 3), (1, 4)):
        files.write_snapshots(spark.createDataFrame([(delivery, at, 0)] * count, "delivery_id bigint, delivered_at timestamp, v int"), store)
    assert rows(files.read_snapshot_catalog(spark, store, "f"), "delivery_id", "is_current", "n_records") == [(1, False, 4), (2, True, 3)]


def test_json_arrays_are_bounded_and_read_back(spark):
    records = spark.createDataFrame([("a", json.dumps({"i": i, "s": "é"}, ensure_ascii=False)) for i in range(25)], "feed string, record string")
    out = f"{_scratch()}/arrays"
    files.publish_json_arrays(records.repartition(2), out, ["feed"], records_per_file=10)
    back = files.read_json_arrays(spark, out)
    assert sorted(json.loads(r["element"])["i"] for r in back.collect()) == list(range(25))
    for f in os.listdir(f"{out}/feed=a"):
        if f.startswith("part-"):
            content = open(f"{out}/feed=a/{f}", encoding="utf-8").read().strip()
            assert content.startswith("[") and len(json.loads(content)) <= 10


def test_clustered_write_orders_rows(spark):
    df = spark.range(200).select((F.lit(199) - F.col("id")).alias("k"))
    back = write_clustered(df, f"{_scratch()}/clustered", ["k"])
    assert back.count() == 200
    per_file = back.withColumn("f", F.input_file_name()).groupBy("f").agg(F.min("k").alias("lo"), F.max("k").alias("hi")).collect()
    spans = sorted((r["lo"], r["hi"]) for r in per_file)
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_latest_snapshot_reads_only_the_newest_folder(spark):
    from labourlens.sources.raw import latest_snapshot

    schema = "record_id bigint, delivery_id bigint, delivered_at timestamp, raw_data string"
    store = f"{_scratch()}/store"
    files.write_snapshots(spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1, 10), "a"), (2, 2, dt.datetime(2024, 3, 1, 10), "b"),
                                                 (3, 2, dt.datetime(2024, 3, 1, 10), "c")], schema), store)
    latest = latest_snapshot(spark, store)
    assert rows(latest, "record_id", "delivery_id") == [(2, 2), (3, 2)]
    assert "snapshot" not in latest.columns
    assert all("snapshot=20240301_100000" in f for f in latest.inputFiles())


def test_models_over_snapshot_stores_equal_models_over_tables(spark, sf001):
    from labourlens.feeds import RAW_TABLES
    from labourlens.plans.models import FeedModels
    from labourlens.sources.raw import read_table

    root = _scratch()
    for feed, table in RAW_TABLES.items():
        files.write_snapshots(read_table(spark, sf001, table), f"{root}/{feed}")
    from_stores = FeedModels(spark, root).imbalance_score  # the layout is detected
    from_tables = FeedModels(spark, sf001).imbalance_score
    assert rows(from_stores, *from_tables.columns) == rows(from_tables, *from_tables.columns)


def test_a_small_snapshot_is_one_file_however_many_tasks_hold_its_rows(spark):
    root = tempfile.mkdtemp(prefix="labourlens-snapshot-files-")
    rows = spark.range(400).select((F.col("id") % 3).alias("delivery_id"), F.lit(dt.datetime(2024, 1, 1)).alias("delivered_at"), "id")
    files.write_snapshots(rows.repartition(4), root)
    stored = spark.read.parquet(root).select("delivery_id", F.input_file_name().alias("file"))
    stored = stored.groupBy("delivery_id").agg(F.count_distinct("file"), F.count("*"))
    assert sorted(map(tuple, stored.collect())) == [(0, 1, 134), (1, 1, 133), (2, 1, 133)]
