"""Arrow batches in and out of Python tasks, and tables written between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from labourlens.workspace import new_run_dir

#: Text bytes that a task works on at a time; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row slices of ``batch`` with about ``most`` bytes in ``column`` each."""
    start = held = 0
    lengths = pc.binary_length(batch.column(column)).to_pylist()
    for row, length in enumerate(lengths):
        if held and held + (length or 0) > most:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += length or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def add_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], list[pa.Array]],
    fields: StructType,
    text: str | None = "text",
) -> DataFrame:
    """``df`` with the columns that ``compute`` derives from slices of its rows.

    An input column that has the name of a new one is replaced.  Without a
    ``text`` column to measure, ``compute`` gets whole batches.
    """
    kept = [f for f in df.schema.fields if f.name not in fields.names]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text) if text else [batch]:
                columns = [part.column(n) for n in names] + compute(part)
                yield pa.RecordBatch.from_arrays(columns, names=names + fields.names)

    return df.mapInArrow(run, StructType(kept + fields.fields))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, which ends its lineage."""
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
