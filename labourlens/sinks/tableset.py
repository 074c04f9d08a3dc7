"""Stored tables under one folder that change together.

Every write goes to a folder of its own.  A small record lists the folders that
make up each table, and a change shows only once its record is complete.  A run
that stops on the way therefore leaves all tables as they were, and the next run
starts from the last record.  One run at a time may change a folder's tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from labourlens.sinks import versioned

_RECORD = "table string, part string"


class TableSet:
    """The tables under ``root``, as their last complete change left them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _records(self) -> str:
        return f"{self.root}/changes"

    def parts(self) -> dict[str, list[str]]:
        """Folders of each table: one for each delivery or replacement."""
        record = versioned.read_current(self.spark, self._records)
        parts: dict[str, list[str]] = {}
        for row in [] if record is None else record.orderBy("table", "part").collect():
            parts.setdefault(row["table"], []).append(row["part"])
        return parts

    def read(self, table: str) -> DataFrame | None:
        """A table's rows, or None if nothing has written it yet."""
        return self.read_parts(self.parts().get(table, []))

    def read_parts(self, parts: list[str]) -> DataFrame | None:
        return self.spark.read.parquet(*[f"{self.root}/{part}" for part in parts]) if parts else None

    def change(self) -> Change:
        return Change(self)


class Change:
    """Writes that become visible together."""

    def __init__(self, tables: TableSet):
        self.tables = tables
        self.parts = tables.parts()

    def append_to(self, table: str, label: str = "part") -> str:
        """A new folder, named after ``label``, whose rows are added to ``table``."""
        listed = self.parts.setdefault(table, [])
        part = f"{table}/{label}_{uuid.uuid4().hex}"
        listed.append(part)
        return f"{self.tables.root}/{part}"

    def replace(self, table: str) -> str:
        """A new folder that becomes the whole of ``table``."""
        self.parts[table] = []
        return self.append_to(table)

    def holds(self, table: str, label: str) -> bool:
        """Whether a folder with this label is part of ``table``."""
        return any(part.startswith(f"{table}/{label}_") for part in self.parts.get(table, []))

    def read(self, table: str) -> DataFrame | None:
        """A table's rows as they will be after the change."""
        return self.tables.read_parts(self.parts.get(table, []))

    def commit(self) -> None:
        """Make the changes visible, all at once."""
        spark, records = self.tables.spark, self.tables._records
        last = versioned.current_version(spark, records)
        number = int(last.partition("_")[0]) + 1 if last else 1
        rows = [(table, part) for table, parts in self.parts.items() for part in parts]
        versioned.publish(spark.createDataFrame(rows, _RECORD).coalesce(1), records, f"{number:012d}_{uuid.uuid4().hex}")
