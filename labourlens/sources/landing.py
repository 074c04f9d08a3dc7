"""The landing store: object notifications, landed files and their load status.

The store notifies at least once per object change (``OBJECT_FINALIZE`` or
``OBJECT_DELETE``); notifications can repeat, and the ``current`` path of a
feed is overwritten by every run.  The raw tables record the landing file
each record came from (``file_path``, without a ``.gz`` suffix).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlens.feeds import RAW_TABLES
from labourlens.operators.relational import ASC_NULLS_LAST, DESC_NULLS_LAST, first_per_key
from labourlens.sources.raw import read_table

FINALIZE, DELETE = "OBJECT_FINALIZE", "OBJECT_DELETE"
# Landing files that are loaded; anything else (``.keep`` placeholders) is skipped.
LOADABLE_SUFFIXES = (".json", ".json.gz")

# Order of a path's notifications, latest first; at equal time and generation a
# deletion ranks before a finalisation ('OBJECT_DELETE' < 'OBJECT_FINALIZE').
_LATEST_FIRST = [("event_time", DESC_NULLS_LAST), ("generation", DESC_NULLS_LAST), ("event_type", ASC_NULLS_LAST)]


def object_state(landing_objects: DataFrame) -> DataFrame:
    """Current state of each object path from its change notifications."""
    distinct = landing_objects.distinct()
    latest = first_per_key(distinct, ["object_path"], _LATEST_FIRST).select(
        "object_path", "generation", "size_bytes", "event_time", "content_encoding",
        (F.col("event_type") == F.lit(FINALIZE)).alias("is_present"),
    )
    versions = distinct.groupBy("object_path").agg(
        F.countDistinct(F.when(F.col("event_type") == F.lit(FINALIZE), F.col("generation"))).alias("n_versions")
    )
    notifications = landing_objects.groupBy("object_path").agg(F.count(F.lit(1)).alias("n_notifications"))
    return (
        latest.join(versions, "object_path")
        .join(notifications, "object_path")
        .select(
            "object_path", "generation", "size_bytes", "event_time", "content_encoding", "is_present",
            F.col("n_versions").cast("bigint"), F.col("n_notifications").cast("bigint"),
            F.col("object_path").endswith(".keep").alias("is_placeholder"),
        )
    )


def is_loadable(path) -> F.Column:
    """True for paths ending in ``.json`` or ``.json.gz``."""
    return reduce(lambda a, b: a | b, [path.endswith(s) for s in LOADABLE_SUFFIXES])


def landed_files(landing_objects: DataFrame) -> DataFrame:
    """Loadable objects whose latest notification is a finalisation: ``object_path, feed, size_bytes``."""
    loadable = landing_objects.where(is_loadable(F.col("object_path"))).distinct()
    latest = first_per_key(loadable, ["object_path"], _LATEST_FIRST)
    return latest.where(F.col("event_type") == F.lit(FINALIZE)).select(
        "object_path",
        F.split("object_path", "/").getItem(1).alias("feed"),
        "size_bytes",
    )


def loaded_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (feed, file_path) over the four raw tables."""
    parts = [
        read_table(spark, tables_dir, table).groupBy("file_path").agg(F.count(F.lit(1)).alias("n_records"))
        .select(F.lit(feed).alias("feed"), "file_path", "n_records")
        for feed, table in RAW_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def ingest_status(landing_objects: DataFrame, loaded: DataFrame) -> DataFrame:
    """For each landed file, the records found in its feed's raw table."""
    files = landed_files(landing_objects).withColumn(
        "_loaded_path", F.regexp_replace("object_path", r"\.gz$", "")
    )
    counts = loaded.select(F.col("feed").alias("_feed"), F.col("file_path").alias("_path"), "n_records")
    condition = (files["feed"] == counts["_feed"]) & (files["_loaded_path"] == counts["_path"])
    joined = files.join(counts, condition, "left")
    n = F.coalesce("n_records", F.lit(0)).cast("bigint")
    return joined.select(
        "object_path", "feed", "size_bytes", n.alias("n_records"),
        F.when(n > 0, F.lit("loaded")).otherwise(F.lit("pending")).alias("status"),
    )


def list_landing_files(spark: SparkSession, landing_root: str, feed: str) -> DataFrame:
    """Loadable files under a feed's landing prefix: ``path, length, modificationTime``.

    Only ``*.json`` and ``*.json.gz`` are listed, so ``.keep`` placeholders
    are skipped; the listing reads file metadata, never file contents.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{json,json.gz}")
        .option("recursiveFileLookup", "true")
        .load(f"{landing_root.rstrip('/')}/raw/{feed}")
        .select("path", "length", "modificationTime")
    )
