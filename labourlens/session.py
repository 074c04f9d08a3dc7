"""Spark session settings that the jobs rely on.

* Adaptive execution re-plans joins and coalesces shuffle partitions from
  run-time sizes, and splits skewed join partitions.
* Time stamps are read and formatted in UTC: delivery labels and period
  folders are defined on UTC.
* The web UI stays off; progress is read from query objects and event logs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "labourlens", conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults (``conf`` overrides them)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
