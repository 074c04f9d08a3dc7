"""Table sinks: replace a table whole, or store a mart ordered by its cluster keys.

Marts are range-partitioned and sorted on their cluster keys before they are
written, so each Parquet file covers a narrow key range and readers that
filter on the keys skip whole files and row groups by their statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and scan it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_clustered(df: DataFrame, path: str, cluster_by: Sequence[str]) -> DataFrame:
    """Write ``df`` ordered by ``cluster_by`` (range-partitioned, sorted) and scan it back.

    Range partitioning samples its input to choose the bounds, which would run
    the whole upstream plan twice; the input is persisted for the write so
    both passes read it once.
    """
    from pyspark import StorageLevel

    persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ordered = persisted.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
        ordered.write.mode("overwrite").parquet(path)
    finally:
        persisted.unpersist()
    return df.sparkSession.read.parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as ``key=value`` folders (Parquet, JSON or CSV) and read it back.

    The folder is read back with the written schema, so partition values keep
    their declared type (``month=03`` stays the text ``03``).
    """
    writer = df.write.mode("overwrite").partitionBy(*partition_by).format(fmt)
    reader = df.sparkSession.read.format(fmt).schema(df.schema)
    if fmt == "csv":
        writer = writer.option("header", True)
        reader = reader.option("header", True)
    writer.save(path)
    return reader.load(path).select(*df.columns)
