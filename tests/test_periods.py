"""Period labels and partition paths, including the two week numberings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from labourlens.functions.periods import FREQUENCIES, partition_path, period_label, snapshot_label


def _labels(spark, ts):
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    return df.select(
        *[period_label(F.col("ts"), f).alias(f"l_{f}") for f in FREQUENCIES],
        *[partition_path(F.col("ts"), f).alias(f"p_{f}") for f in FREQUENCIES],
        snapshot_label(F.col("ts")).alias("snapshot"),
    ).first()


def test_first_of_january_2021(spark):
    row = _labels(spark, dt.datetime(2021, 1, 1, 9, 5, 7))
    assert row["l_hourly"] == "20210101_09"
    assert row["l_daily"] == "20210101"
    assert row["l_weekly"] == "2021_W00"
    assert row["l_monthly"] == "202101"
    assert row["l_quarterly"] == "2021_Q1"
    assert row["l_yearly"] == "2021"
    assert row["p_hourly"] == "year=2021/month=01/day=01/hour=09"
    assert row["p_daily"] == "year=2021/month=01/day=01"
    assert row["p_weekly"] == "year=2021/week=53"
    assert row["p_monthly"] == "year=2021/month=01"
    assert row["p_quarterly"] == "year=2021/quarter=Q1"
    assert row["p_yearly"] == "year=2021"
    assert row["snapshot"] == "20210101_090507"


@pytest.mark.parametrize(
    "day, label",
    [(dt.datetime(2021, 1, 4), "2021_W01"), (dt.datetime(2024, 1, 1), "2024_W01"), (dt.datetime(2023, 12, 31), "2023_W52"),
     (dt.datetime(2022, 1, 2), "2022_W00"), (dt.datetime(2022, 1, 3), "2022_W01")],
)
def test_monday_weeks_match_strftime(spark, day, label):
    assert _labels(spark, day)["l_weekly"] == label
    assert label == day.strftime("%Y_W%W")


def test_unknown_frequency_raises():
    with pytest.raises(ValueError):
        period_label(F.col("ts"), "fortnightly")
