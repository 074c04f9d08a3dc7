"""Structured Streaming jobs over small made-up landing files and delivery files."""

from __future__ import annotations

import datetime as dt
import gzip
import itertools
import json
import os
import tempfile

import pytest

from builders import  rows


def _write(path: str, text: str, gz: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode("utf-8")
    with (gzip.open(path, "wb") if gz else open(path, "wb")) as f:
        f.write(data)


def _delivery_source(spark, folder: str, deliveries, schema: str):
    """Write each delivery once, as its own Parquet folder under ``folder`` (in the given order)."""
    for i, frame in enumerate(deliveries):
        target = f"{folder}/d{i:03d}"
        if not os.path.exists(target):
            frame.coalesce(1).write.parquet(target)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


RAW = "record_id bigint, delivery_id bigint, delivered_at timestamp, file_path string, raw_data string"
T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


def test_landing_listing_skips_placeholders(spark):
    from labourlens.sources.landing import list_landing_files

    root = tempfile.mkdtemp(prefix="labourlens-list-")
    _write(f"{root}/raw/offers/archive/a.json", "[]")
    _write(f"{root}/raw/offers/archive/b.json.gz", "[]", gz=True)
    _write(f"{root}/raw/offers/current/.keep", "")
    names = sorted(r["path"].rsplit("/", 1)[-1] for r in list_landing_files(spark, root, "offers").collect())
    assert names == ["a.json", "b.json.gz"]
