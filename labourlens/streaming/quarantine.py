"""Ingestion of NDJSON landing files that keeps what it can't read.

Each line of a landing file becomes one row, either of the raw table or of the
quarantine table, with its file and line number.  A damaged record neither blocks
its file nor vanishes.  A micro-batch changes both tables at once and is recorded with
them, so that a batch that failed on the way is repeated whole and one that had
finished is not added again.

A large file is read by several tasks.  The number of a line is its place in its part
of the file plus the lines of the parts before it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from labourlens.functions.typing import is_json_object
from labourlens.sinks.tableset import TableSet
from labourlens.streaming.ingest import LOADABLE_GLOB, ensure_folder, relative_file_path

LOADED, QUARANTINED = "loaded", "quarantined"
_COLUMNS = ["file_path", "line", "content"]


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``file_path, line, content`` of freshly read ``lines (file_path, start, content)``.

    ``start`` is where the part of the file begins that a line was read from.  The
    rows must still be in the order in which they were read.
    """
    read = lines.withColumn("_at", F.monotonically_increasing_id())
    parts = read.groupBy("file_path", "start").agg(F.min("_at").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("file_path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    # One row for each part of a file, so the lines themselves needn't move.
    return read.join(F.broadcast(parts), ["file_path", "start"]).select("file_path", (F.col("_before") + F.col("_at") - F.col("_first") + 1).alias("line"), "content")


class LineIngest:
    """Loads the landing files of one feed, line by line, into two stored tables."""

    def __init__(self, tables: TableSet, landing_root: str, feed: str):
        self.tables, self.landing_root, self.feed = tables, landing_root.rstrip("/"), feed

    def write(self, lines: DataFrame, path: str) -> None:
        lines.select(*_COLUMNS).write.parquet(path)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add the lines of a micro-batch to both tables, unless they are there already."""
        change, label = self.tables.change(), f"batch-{batch_id:012d}"
        if change.holds(LOADED, label):
            return
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            lines = numbered_lines(batch).withColumn("_good", is_json_object(F.col("content")))
            self.write(lines.where("_good"), change.append_to(LOADED, label))
            self.write(lines.where("NOT _good"), change.append_to(QUARANTINED, label))
            change.commit()
        finally:
            batch.unpersist()

    def start(self, checkpoint: str, available_now: bool = True, max_files_per_trigger: int = 1000) -> StreamingQuery:
        """Start the stream; on the same checkpoint it goes on where it stopped."""
        spark: SparkSession = self.tables.spark
        folder = f"{self.landing_root}/raw/{self.feed}"
        ensure_folder(spark, folder)
        reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
        lines = reader.option("pathGlobFilter", LOADABLE_GLOB).option("maxFilesPerTrigger", max_files_per_trigger).load(folder)
        named = lines.select(
            relative_file_path(F.col("_metadata.file_path"), self.landing_root).alias("file_path"),
            F.col("_metadata.file_block_start").alias("start"),
            F.col("value").alias("content"),
        )
        writer = named.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

    def read(self) -> DataFrame | None:
        """Every line of every loaded file: ``file_path, line, status, content``; None before the first."""
        loaded, quarantined = (self.tables.read(name) for name in (LOADED, QUARANTINED))
        if loaded is None:
            return None
        rows = loaded.withColumn("status", F.lit(LOADED)).unionByName(quarantined.withColumn("status", F.lit(QUARANTINED)))
        return rows.select("file_path", "line", "status", "content")
