"""File sinks: versioned snapshots, NDJSON exports and JSON-array deliveries.

Snapshots
    Each delivery is stored under ``snapshot=<yyyyMMdd_HHmmss>/delivery=<id>`` in a
    feed's folder.  Writes use dynamic partition overwrite, so writing a snapshot
    replaces only that snapshot, and Spark's commit protocol moves the files
    into place at job commit: a snapshot becomes visible only when complete.
    The current snapshot is the latest delivery; every other one is the
    archive.

JSON arrays
    A delivery is published as UTF-8 JSON arrays (accents unescaped, nulls
    kept).  One array per file would force a whole delivery through one
    task, so a delivery is a folder of part files, each holding one array of
    at most ``records_per_file`` records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labourlens.functions.periods import snapshot_label

SNAPSHOT, DELIVERY = "snapshot", "delivery"


def write_snapshots(records: DataFrame, store_path: str) -> None:
    """Store deliveries partitioned by snapshot label, replacing only the snapshots written."""
    # A writing task sorts its rows by folder. Rebalanced, it has a bounded part of
    # one delivery or some small ones, however many rows a file of the input holds.
    labelled = records.withColumn(SNAPSHOT, snapshot_label(F.col("delivered_at"))).withColumn(DELIVERY, F.col("delivery_id"))
    (
        labelled.hint("rebalance", SNAPSHOT, DELIVERY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SNAPSHOT, DELIVERY)
        .parquet(store_path)
    )


def read_snapshot_catalog(spark: SparkSession, store_path: str, feed: str) -> DataFrame:
    """Snapshots of one feed's store: ``feed, delivery_id, snapshot, delivered_at, is_current, n_records``."""
    stored = spark.read.option("basePath", store_path).parquet(store_path)
    per_delivery = stored.groupBy("delivery_id", F.col(SNAPSHOT).cast("string").alias(SNAPSHOT)).agg(
        F.max("delivered_at").alias("delivered_at"), F.count(F.lit(1)).alias("n_records")
    )
    # The current snapshot: one scalar from an aggregate over the catalog.
    newest = per_delivery.agg(F.max(F.struct("delivered_at", "delivery_id")).alias("m")).first()["m"]
    current_id = None if newest is None else newest["delivery_id"]
    return per_delivery.select(
        F.lit(feed).alias("feed"),
        "delivery_id",
        SNAPSHOT,
        "delivered_at",
        (F.col("delivery_id") == F.lit(current_id)).alias("is_current"),
        F.col("n_records").cast("bigint"),
    )


def write_ndjson(df: DataFrame, path: str) -> DataFrame:
    """Write newline-delimited JSON, every column present even when NULL; read it back typed."""
    df.write.mode("overwrite").option("ignoreNullFields", False).option("dateFormat", "yyyy-MM-dd").json(path)
    return df.sparkSession.read.schema(df.schema).option("dateFormat", "yyyy-MM-dd").json(path)


def publish_json_arrays(
    records: DataFrame,
    path: str,
    partition_by: list[str],
    record_column: str = "record",
    records_per_file: int = 10000,
) -> None:
    """Publish JSON-text records as part files, each one JSON array of bounded size.

    Records are chunked within their input partition (consecutive ids), so
    no chunk crosses a task and none exceeds ``records_per_file``.
    """
    chunked = records.withColumn(
        "_chunk", F.floor(F.monotonically_increasing_id() / F.lit(records_per_file))
    )
    arrays = chunked.groupBy(*partition_by, "_chunk").agg(
        F.concat(F.lit("["), F.concat_ws(",", F.collect_list(record_column)), F.lit("]")).alias("value")
    )
    (
        arrays.select(*partition_by, "value")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", 1)
        .partitionBy(*partition_by)
        .text(path)
    )


def read_json_arrays(spark: SparkSession, path: str, element_type: T.DataType = T.StringType()) -> DataFrame:
    """Read files of one-line JSON arrays back, one row per element (with partition columns)."""
    lines = spark.read.option("basePath", path).text(path)
    partition_columns = [c for c in lines.columns if c != "value"]
    return lines.select(
        *partition_columns, F.explode(F.from_json("value", T.ArrayType(element_type))).alias("element")
    )
