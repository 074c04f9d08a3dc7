"""File labels and partition paths for the six collection frequencies.

A delivery is filed under a label derived from its time stamp, and a
period-partitioned export lays rows out as ``key=value`` folders.  Two week
numberings coexist on purpose:

* labels use the week of the year with Monday as first day, days before the
  first Monday being week 00 (``strftime('%W')``);
* partition folders pair the calendar year with the ISO week, so 2021-01-01
  is ``year=2021/week=53`` but label ``2021_W00``.

Both are plain column expressions, evaluated on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The collection frequencies, shortest first.
FREQUENCIES = ("hourly", "daily", "weekly", "monthly", "quarterly", "yearly")


def _two(value: Column) -> Column:
    return F.lpad(value.cast("string"), 2, "0")


def _year(ts: Column) -> Column:
    return F.lpad(F.year(ts).cast("string"), 4, "0")


def monday_week_of_year(ts: Column) -> Column:
    """Week of the year, Monday first, days before the first Monday in week 0."""
    # weekday() is 0 for Monday; dayofyear() starts at 1.
    return F.floor((F.dayofyear(ts) + F.lit(6) - F.weekday(ts)) / F.lit(7)).cast("int")


def period_label(ts: Column, frequency: str) -> Column:
    """Label of the period holding ``ts`` (``20210101_09``, ``2021_W00``, ``2021_Q1`` ...)."""
    if frequency == "hourly":
        return F.date_format(ts, "yyyyMMdd_HH")
    if frequency == "daily":
        return F.date_format(ts, "yyyyMMdd")
    if frequency == "weekly":
        return F.concat(_year(ts), F.lit("_W"), _two(monday_week_of_year(ts)))
    if frequency == "monthly":
        return F.date_format(ts, "yyyyMM")
    if frequency == "quarterly":
        return F.concat(_year(ts), F.lit("_Q"), F.quarter(ts).cast("string"))
    if frequency == "yearly":
        return _year(ts)
    raise ValueError(f"unknown frequency {frequency!r}; expected one of {FREQUENCIES}")


def partition_keys(ts: Column, frequency: str) -> list[tuple[str, Column]]:
    """Ordered ``(folder key, value)`` pairs for a period-partitioned layout."""
    year = ("year", _year(ts))
    if frequency == "hourly":
        return [year, ("month", _two(F.month(ts))), ("day", _two(F.dayofmonth(ts))), ("hour", _two(F.hour(ts)))]
    if frequency == "daily":
        return [year, ("month", _two(F.month(ts))), ("day", _two(F.dayofmonth(ts)))]
    if frequency == "weekly":
        return [year, ("week", _two(F.weekofyear(ts)))]
    if frequency == "monthly":
        return [year, ("month", _two(F.month(ts)))]
    if frequency == "quarterly":
        return [year, ("quarter", F.concat(F.lit("Q"), F.quarter(ts).cast("string")))]
    if frequency == "yearly":
        return [year]
    raise ValueError(f"unknown frequency {frequency!r}; expected one of {FREQUENCIES}")


def partition_path(ts: Column, frequency: str) -> Column:
    """``year=2021/month=03/...`` folder path of the period holding ``ts``."""
    parts = []
    for i, (key, value) in enumerate(partition_keys(ts, frequency)):
        if i:
            parts.append(F.lit("/"))
        parts.extend([F.lit(f"{key}="), value])
    return F.concat(*parts)


def snapshot_label(ts: Column) -> Column:
    """Label of a delivery snapshot: its time stamp as ``yyyyMMdd_HHmmss``."""
    return F.date_format(ts, "yyyyMMdd_HHmmss")


def month_floor(day: Column) -> Column:
    """First day of the month holding ``day`` (a date; ``date_trunc`` would give a timestamp)."""
    return F.trunc(day, "month")
