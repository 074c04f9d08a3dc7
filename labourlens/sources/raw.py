"""Raw tables and delivery selection.

Every collection run re-delivers a feed's whole history, and the raw tables
are append-only, so one table holds many deliveries.  The staging layer reads
the latest delivery by default: the delivery with the greatest
``delivered_at``, ties broken by the greatest ``delivery_id``.

The latest delivery id is looked up first (an aggregate over two narrow
columns) and applied as a literal filter, so that the filter reaches the
Parquet scan and skips the row groups of older deliveries.  A join against
the aggregate would read every delivery's payload first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LATEST = "latest"
ALL = "all"


def table_path(root: str, name: str) -> str:
    """Location of a table under a tables folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table (a file or a folder of part files)."""
    return spark.read.parquet(table_path(root, name))


def latest_delivery_id(records: DataFrame) -> int | None:
    """Delivery id of the latest delivery (greatest delivered_at, then id)."""
    row = records.agg(F.max(F.struct("delivered_at", "delivery_id")).alias("latest")).first()
    if row is None or row["latest"] is None:
        return None
    return row["latest"]["delivery_id"]


def latest_delivery(records: DataFrame) -> DataFrame:
    """Rows of the latest delivery of a raw table."""
    delivery = latest_delivery_id(records)
    if delivery is None:
        return records.where(F.lit(False))
    return records.where(F.col("delivery_id") == F.lit(delivery))


#: Latest delivery of each stored table, with the files that it was found in.
_found: dict[str, tuple[str, int | None]] = {}


def _files(table: DataFrame) -> str:
    """Path, size and modification time of every file of a table that was just read."""
    return table._jdf.queryExecution().analyzed().relation().location().allFiles().mkString()


def latest_delivery_of_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The latest delivery of a stored raw table as it is now.

    Its id is looked up again only if a file has come, gone or changed.
    """
    records, path = read_table(spark, root, name), table_path(root, name)
    files = _files(records)
    if _found.get(path, ("",))[0] != files:
        _found[path] = (files, latest_delivery_id(records))
    delivery = _found[path][1]
    return records.where(F.lit(False) if delivery is None else F.col("delivery_id") == F.lit(delivery))


def select_deliveries(records: DataFrame, which: str = LATEST) -> DataFrame:
    """``latest`` (default) or ``all`` deliveries of a raw table."""
    if which == LATEST:
        return latest_delivery(records)
    if which == ALL:
        return records
    raise ValueError(f"unknown delivery selection {which!r}; expected 'latest' or 'all'")


def newest_deliveries(records: DataFrame, n: int = 2) -> list[int]:
    """Ids of the ``n`` latest deliveries, newest first (one row per delivery is sorted)."""
    per_delivery = records.groupBy("delivery_id").agg(F.max("delivered_at").alias("delivered_at"))
    top = per_delivery.orderBy(F.col("delivered_at").desc(), F.col("delivery_id").desc()).limit(n).collect()
    return [row["delivery_id"] for row in top]


def latest_snapshot(spark: SparkSession, store_path: str) -> DataFrame:
    """Rows of the latest delivery in a snapshot store (``snapshot=<yyyyMMdd_HHmmss>`` folders).

    The newest label is found from the folder names alone, a metadata
    listing, and only that folder is read; deliveries that share the label
    are then told apart by ``delivered_at`` and ``delivery_id`` within it.
    """
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(store_path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    labels = sorted(
        status.getPath().getName()[len("snapshot="):]
        for status in fs.listStatus(root)
        if status.isDirectory() and status.getPath().getName().startswith("snapshot=")
    )
    if not labels:
        raise ValueError(f"no snapshot under {store_path}")
    newest = spark.read.option("basePath", store_path).parquet(f"{store_path.rstrip('/')}/snapshot={labels[-1]}")
    return latest_delivery(newest).drop("snapshot", "delivery")
