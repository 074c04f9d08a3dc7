"""Data-quality checks: each returns the violating rows; an empty result passes.

Thresholds are parameters.  Counting variants (``count_*``) return a single
number per check from one aggregation, for the quality report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labourlens.operators.relational import month_difference, order_column


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def null_count(column: str) -> Column:
    """Aggregate: rows where ``column`` is NULL."""
    return F.count(F.when(F.col(column).isNull(), 1))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once: ``value, n_rows``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Values outside the accepted list, with their row counts; NULL passes."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Rows whose value lies outside [low, high]; both bounds and NULL pass."""
    value = F.col(column)
    return df.where((value < F.lit(low)) | (value > F.lit(high)))


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is below 0; zero and NULL pass."""
    return df.where(F.col(column) < F.lit(0))


def check_coverage(df: DataFrame, key: str, minimum: int) -> DataFrame:
    """One row ``erreur = 1`` when fewer than ``minimum`` distinct non-NULL keys exist.

    An empty table fires too: the count aggregate always yields one row.
    """
    counted = df.agg(F.countDistinct(key).alias("_n"))
    return counted.where(F.col("_n") < F.lit(minimum)).select(F.lit(1).cast("int").alias("erreur"))


def with_month_gaps(df: DataFrame, key: str, month: str, order: Sequence[tuple[str, str]]) -> DataFrame:
    """``df`` with the month of the key's previous row, ``mois_precedent``, and the months between, ``ecart_mois``."""
    window = Window.partitionBy(key).orderBy(*[order_column(c, d) for c, d in order])
    with_previous = df.withColumn("mois_precedent", F.lag(month).over(window))
    return with_previous.withColumn("ecart_mois", month_difference(F.col("mois_precedent"), F.col(month)))


def check_month_gaps(df: DataFrame, key: str, month: str, order: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows that follow their key's previous row after a gap of more than one month.

    ``order`` is the series order (month first).  NULL months never fire, and
    months missing before the first or after the last row are not seen.
    """
    return with_month_gaps(df, key, month, order).where("ecart_mois > 1").select(key, month, "mois_precedent")


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL child values with no equal parent value: ``<column>, n_rows``."""
    parents = parent.select(F.col(field).alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    counted = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.join(parents, counted[column] == parents["_parent"], "left_anti")
