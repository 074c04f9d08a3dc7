"""Generic relational operators over DataFrames.

These are thin, declarative compositions of Spark operators; the models bind
them to feed columns.  Ordering is always explicit about NULL placement,
because the feeds' semantics rank a NULL month as the latest one while Spark
sorts NULL first by default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

ASC_NULLS_LAST = "asc_nulls_last"
ASC_NULLS_FIRST = "asc_nulls_first"
DESC_NULLS_LAST = "desc_nulls_last"
DESC_NULLS_FIRST = "desc_nulls_first"


def order_column(column: str | Column, direction: str = ASC_NULLS_LAST) -> Column:
    """A sort expression with an explicit direction and NULL placement."""
    col = F.col(column) if isinstance(column, str) else column
    return {
        ASC_NULLS_LAST: col.asc_nulls_last,
        ASC_NULLS_FIRST: col.asc_nulls_first,
        DESC_NULLS_LAST: col.desc_nulls_last,
        DESC_NULLS_FIRST: col.desc_nulls_first,
    }[direction]()


def _orderable(data_type: T.DataType) -> bool:
    """Whether Spark can sort on values of this type (maps and variants cannot)."""
    if isinstance(data_type, (T.MapType, T.VariantType)):
        return False
    if isinstance(data_type, T.ArrayType):
        return _orderable(data_type.elementType)
    if isinstance(data_type, T.StructType):
        return all(_orderable(f.dataType) for f in data_type.fields)
    return True


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str | Column, str]],
    rank_column: str = "_rank",
) -> DataFrame:
    """Keep the first row per key under ``order`` (top-1 per group).

    Ties left by ``order`` are broken on the remaining columns, ascending with
    NULL last, so the result does not depend on partitioning.  Spark plans the
    rank filter with a partial ``WindowGroupLimit`` before the shuffle, so a
    hot key sends one row per map task, not all of its rows.
    """
    ordered = [order_column(c, d) for c, d in order]
    named = {c for c, _ in order if isinstance(c, str)}
    rest = [f.name for f in df.schema.fields if f.name not in keys and f.name not in named and _orderable(f.dataType)]
    ordered += [F.col(c).asc_nulls_last() for c in rest]
    window = Window.partitionBy(*keys).orderBy(*ordered)
    return df.withColumn(rank_column, F.row_number().over(window)).where(F.col(rank_column) == 1).drop(rank_column)


def previous_value(value: str, partition: Sequence[str], order: Sequence[tuple[str, str]]) -> Column:
    """Value of the previous row of the same partition (NULL for the first)."""
    window = Window.partitionBy(*partition).orderBy(*[order_column(c, d) for c, d in order])
    return F.lag(value).over(window)


def month_difference(earlier: Column, later: Column) -> Column:
    """Months between two dates, counted as month boundaries crossed."""
    return F.lit(12) * (F.year(later) - F.year(earlier)) + (F.month(later) - F.month(earlier))


def distinct_members(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct tuples of the given columns."""
    return df.select(*columns).distinct()


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, value, n_records`` of each column, from one pass; NULL is a value of its own."""
    named = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    return df.select(F.inline(F.array(*named))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_records"))
