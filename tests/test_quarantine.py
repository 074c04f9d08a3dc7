"""Line-by-line ingestion with damaged lines, large files and failures (all files are made up)."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from labourlens.sinks.tableset import TableSet
from labourlens.streaming.quarantine import LineIngest, numbered_lines


def land(root: str, name: str, lines: list[str]) -> None:
    path = f"{root}/landing/raw/offers/{name}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("".join(f"{line}\n" for line in lines))


def test_every_line_is_stored_once_with_its_number(spark, tmp_path):
    root = str(tmp_path)
    # Deliberately damaged for the test.
    odd = ['{"a": 1}', "", '{"a": ', '  {"a": "é\r"} ', "[1]", '{"a": 1} junk}', "null", '{"a": {"b": 2}}']
    large = [f'{{"a": {i}}}' if i % 7 else f"broken {i} é" for i in range(5000)]
    land(root, "archive/odd.json", odd)
    ingest = LineIngest(TableSet(spark, f"{root}/tables"), f"{root}/landing", "offers")
    real, failures = ingest.write, []

    def fails_once(lines, path):
        if "quarantined" in path and not failures:
            failures.append(path)
            raise OSError("stopped on purpose")
        real(lines, path)

    ingest.write = fails_once
    with pytest.raises(StreamingQueryException):
        ingest.start(f"{root}/checkpoint").awaitTermination()
    assert ingest.read() is None
    ingest.start(f"{root}/checkpoint").awaitTermination()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")  # so that several tasks read the large file
    try:
        land(root, "archive/large.json", large)
        ingest.start(f"{root}/checkpoint").awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    good = lambda line: line.strip().startswith("{") and line.strip().endswith("}") and "junk" not in line
    expected = [
        (f"raw/offers/archive/{name}.json", i, "loaded" if good(line) else "quarantined", line)
        for name, lines in (("large", large), ("odd", odd))
        for i, line in enumerate(lines, 1)
    ]
    assert sorted(tuple(r) for r in ingest.read().collect()) == expected
    ingest.process_batch(spark.createDataFrame([("x", 0, "{}")], "file_path string, start long, content string"), 0)
    assert ingest.read().count() == len(expected)


def test_lines_are_numbered_without_moving_them(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = spark.createDataFrame([("a", 0, "x"), ("a", 0, "y")], "file_path string, start long, content string")
        plan = numbered_lines(lines)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
