"""Profiles of the raw layer: load metrics, delivery period labels and census sketches.

The census is the largest table and grows with every run, so its profiles
use sketches where an exact answer would need a full distinct set:
HyperLogLog++ for distinct territories and the Greenwald-Khanna summary
behind ``percentile_approx`` for quantiles.  Counts per territory combine
map-side, so a territory holding a third of all rows is counted exactly
without ever sitting in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlens.feeds import CENSUS_TABLE, MONTHLY_FEEDS
from labourlens.functions.periods import FREQUENCIES, partition_path, period_label
from labourlens.sources.raw import read_table

_MIB = 1048576


def _year_prefix(text) -> F.Column:
    prefix = F.substring(text, 1, 4)
    return F.when(prefix.rlike(r"^[0-9]{4}$"), prefix)


def raw_load_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and payload size per feed, delivery and data year, over all raw rows."""
    parts = []
    for spec in MONTHLY_FEEDS:
        records = read_table(spark, tables_dir, spec.table)
        month = F.from_json("raw_data", f"`{spec.month_key}` string")[spec.month_key]
        parts.append(
            records.select(
                F.lit(spec.name).alias("feed"),
                "delivery_id",
                "delivered_at",
                _year_prefix(month).alias("year"),
                F.octet_length("raw_data").cast("bigint").alias("_bytes"),
            )
        )
    census = read_table(spark, tables_dir, CENSUS_TABLE)
    parts.append(
        census.select(
            F.lit("census").alias("feed"),
            "delivery_id",
            "delivered_at",
            _year_prefix(F.col("dimensions.TIME_PERIOD")).alias("year"),
            F.lit(None).cast("bigint").alias("_bytes"),
        )
    )
    grouped = reduce(DataFrame.unionByName, parts).groupBy("feed", "delivery_id", "year").agg(
        F.max("delivered_at").alias("delivered_at"),
        F.count(F.lit(1)).alias("n_records"),
        F.sum("_bytes").cast("bigint").alias("payload_bytes"),
    )
    return grouped.select(
        "feed", "delivery_id", "year", "delivered_at", "n_records", "payload_bytes",
        F.round(F.col("payload_bytes") / F.lit(_MIB), 3).alias("payload_mib"),
    )


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivery of the four raw tables: ``feed, delivery_id, delivered_at``."""
    tables = [(spec.name, spec.table) for spec in MONTHLY_FEEDS] + [("census", CENSUS_TABLE)]
    parts = [
        read_table(spark, tables_dir, table).groupBy("delivery_id").agg(F.max("delivered_at").alias("delivered_at"))
        .select(F.lit(feed).alias("feed"), "delivery_id", "delivered_at")
        for feed, table in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def period_labels(delivery_rows: DataFrame, frequencies=FREQUENCIES) -> DataFrame:
    """File label and partition path of each delivery for each collection frequency."""
    ts = F.col("delivered_at")
    per_frequency = F.array(
        *[
            F.struct(F.lit(f).alias("frequency"), period_label(ts, f).alias("label"), partition_path(ts, f).alias("partition_path"))
            for f in frequencies
        ]
    )
    return delivery_rows.select("feed", "delivery_id", F.explode(per_frequency).alias("_p")).select(
        "feed", "delivery_id", "_p.frequency", "_p.label", "_p.partition_path"
    )


def approx_distinct_geo(observations: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct territories per census delivery and year (HyperLogLog++)."""
    return observations.groupBy("delivery_id", F.col("dimensions.TIME_PERIOD").alias("time_period")).agg(
        F.approx_count_distinct("dimensions.GEO", relative_sd).cast("bigint").alias("n_geo_approx"),
        F.count(F.lit(1)).alias("n_observations"),
    )


def geo_heavy_hitters(observations: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Territories holding at least ``min_share`` of all census observations.

    Counts per territory are combined map-side before the shuffle, so they
    are exact at the cost of one row per territory and task; the total is a
    single number.
    """
    counts = observations.where(F.col("dimensions.GEO").isNotNull()).groupBy(
        F.col("dimensions.GEO").alias("geo")
    ).agg(F.count(F.lit(1)).alias("n_approx"))
    total = observations.count()
    if total == 0:
        return counts.where(F.lit(False)).withColumn("share", F.lit(None).cast("double"))
    return counts.where(F.col("n_approx") >= F.lit(min_share * total)).select(
        "geo", "n_approx", F.round(F.col("n_approx") / F.lit(float(total)), 4).alias("share")
    )


def commune_population_quantiles(stg_population: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of commune populations per year."""
    communes = stg_population.where(
        (F.char_length("geo") == 5)
        & (F.col("age") == F.lit("_T"))
        & (F.col("sex") == F.lit("_T"))
        & (F.col("rp_measure") == F.lit("POP"))
        & F.col("obs_value_niveau").isNotNull()
    )
    quantiles = F.percentile_approx("obs_value_niveau", [0.5, 0.9, 0.99], accuracy)
    return communes.groupBy("time_period").agg(F.count(F.lit(1)).alias("n_values"), quantiles.alias("_q")).select(
        "time_period",
        "n_values",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def repeated_observations(observations: DataFrame) -> DataFrame:
    """Census observations delivered more than once within one delivery.

    Staging keeps repeated observations and the population sums count each
    copy, so this lists them per delivery with their number of copies and of
    distinct values (1 when the copies agree).  The grouping combines
    map-side, so a hot territory is counted without gathering its rows.
    """
    keys = [F.col(f"dimensions.{k}").alias(k.lower()) for k in ("AGE", "GEO", "RP_MEASURE", "SEX", "TIME_PERIOD")]
    return (
        observations.select("delivery_id", *keys, F.col("measures.OBS_VALUE_NIVEAU.value").alias("value"))
        .groupBy("delivery_id", "age", "geo", "rp_measure", "sex", "time_period")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.countDistinct("value").alias("n_values"))
        .where(F.col("n_copies") > 1)
    )


def delivery_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly-feed delivery: its latest data month and how many months it lags the delivery.

    A feed's latest month is sometimes published one run later; the lag
    shows it.  Months are read as staging types them (other text is ignored).
    """
    from labourlens.functions.periods import month_floor
    from labourlens.functions.typing import month_start
    from labourlens.operators.relational import month_difference

    parts = []
    for spec in MONTHLY_FEEDS:
        records = read_table(spark, tables_dir, spec.table)
        month = month_start(F.from_json("raw_data", f"`{spec.month_key}` string")[spec.month_key])
        parts.append(
            records.groupBy("delivery_id").agg(
                F.max("delivered_at").alias("delivered_at"),
                F.max(month).alias("latest_month"),
                F.count(F.lit(1)).alias("n_records"),
            ).select(F.lit(spec.name).alias("feed"), "delivery_id", "delivered_at", "latest_month", "n_records")
        )
    deliveries_df = reduce(DataFrame.unionByName, parts)
    lag = month_difference(F.col("latest_month"), month_floor(F.col("delivered_at").cast("date")))
    return deliveries_df.withColumn("lag_months", lag.cast("int"))
