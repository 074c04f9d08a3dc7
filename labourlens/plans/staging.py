"""Staging: typed, flat tables from raw JSON records.

Each monthly feed is typed against its declared field list (``feeds.py``);
census observations are flattened from their nested struct.  Records that
cannot be typed go to a quarantine table with the first reason that applies:

``bad_json``    the raw text is not a JSON object;
``bad_month``   the month key holds text other than '' that is not yyyy-MM
                (month 01 to 12), or a non-text value;
``bad_number``  a number column holds text that is neither '' nor a decimal
                number, or a boolean, array or object.

The functions take the raw records already narrowed to the wanted
deliveries (see ``sources.raw``) and stay lazy; repeated records are kept.
``raw_data`` may be JSON text or a ``VARIANT`` (parsed once at ingestion):
fields of a variant are read with ``try_variant_get`` and give the same text
as a parse of the JSON, without tokenizing the record again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labourlens.feeds import CENSUS_FIELDS, DOUBLE, LONG, MONTH, STRING, FeedSpec
from labourlens.functions.typing import (
    blank_to_null,
    delivered_text,
    is_bad_month,
    is_bad_number,
    is_json_object,
    json_fields,
    month_start,
    to_double,
    to_long,
)

REASON = "reason"
BAD_JSON, BAD_MONTH, BAD_NUMBER = "bad_json", "bad_month", "bad_number"


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions) if conditions else F.lit(False)


def type_records(records: DataFrame, spec: FeedSpec, months_as_text: bool | str = False) -> DataFrame:
    """Typed columns of every record, plus its rejection ``reason`` (NULL if kept).

    Keeps ``record_id``, ``delivery_id``, ``delivered_at`` and ``raw_data``
    next to the typed columns, so that callers can route rows to staging or
    to quarantine from one parse.  Months kept as text are NULL where they are
    empty, unless ``months_as_text`` is ``"delivered"``.
    """
    if isinstance(records.schema["raw_data"].dataType, T.VariantType):
        parsed = records.select(
            "record_id",
            "delivery_id",
            "delivered_at",
            F.to_json("raw_data").alias("raw_data"),
            *[F.expr(f"try_variant_get(raw_data, '$.{c}', 'string')").alias(f"_t_{c}") for c in spec.columns],
            F.expr("try_variant_get(raw_data, '$', 'map<string, variant>') IS NOT NULL").alias("_is_object"),
        )
        text = {c: F.col(f"`_t_{c}`") for c in spec.columns}
        is_object = F.col("_is_object")
    else:
        parsed = records.select(
            "record_id",
            "delivery_id",
            "delivered_at",
            "raw_data",
            json_fields(F.col("raw_data"), spec.columns, prefix="_t_"),
        )
        found = {c: F.col(f"`_t_{c}`") for c in spec.columns}
        is_object = is_json_object(F.col("raw_data"), has_fields=_any([v.isNotNull() for v in found.values()]))
        texts = {name for name, kind in spec.fields if kind == STRING}
        text = {c: delivered_text(F.col("raw_data"), c, v) if c in texts else v for c, v in found.items()}

    month_text = text[spec.month_key]
    bad_number = _any([is_bad_number(text[c]) for c in spec.number_columns])
    reason = F.when(~is_object, F.lit(BAD_JSON))
    if not months_as_text:
        reason = reason.when(is_bad_month(month_text), F.lit(BAD_MONTH))
    reason = reason.when(bad_number, F.lit(BAD_NUMBER))

    typed = []
    for name, kind in spec.fields:
        value = blank_to_null(text[name])
        if kind == MONTH and months_as_text == "delivered":
            typed.append(text[name].alias(name))
        elif kind == STRING or (kind == MONTH and months_as_text):
            typed.append(value.alias(name))
        elif kind == MONTH:
            typed.append(month_start(value).alias(name))
        elif kind == LONG:
            typed.append(to_long(value).alias(name))
        elif kind == DOUBLE:
            typed.append(to_double(value).alias(name))
        else:
            raise ValueError(f"unknown field kind {kind!r}")
    return parsed.select("record_id", "delivery_id", "delivered_at", "raw_data", reason.alias(REASON), *typed)


def stage_feed(records: DataFrame, spec: FeedSpec, months_as_text: bool = False) -> DataFrame:
    """Staging table of a monthly feed: declared columns of every accepted record."""
    typed = type_records(records, spec, months_as_text)
    return typed.where(F.col(REASON).isNull()).select(*spec.columns)


def preview_records(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Declared columns of every record, rejected ones included; text that isn't a JSON object gives only NULLs."""
    typed = type_records(records, spec, months_as_text="delivered")
    readable = F.coalesce(F.col(REASON) != BAD_JSON, F.lit(True))
    return typed.select(*[F.when(readable, F.col(c)).alias(c) for c in spec.columns])


def quarantine_records(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rejected records: ``feed, record_id, reason, raw_data``, one row per record id."""
    typed = type_records(records, spec)
    return (
        typed.where(F.col(REASON).isNotNull())
        .select(F.lit(spec.name).alias("feed"), "record_id", REASON, "raw_data")
        .dropDuplicates(["record_id"])
    )


def write_staging(records: DataFrame, spec: FeedSpec, staging_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Type a feed once and write both its staging table and its quarantine table.

    The typed records are persisted for the two writes, so the JSON is
    parsed once; they keep the raw text only on rejected records, so the
    executors never hold a delivery's raw JSON.  Each table is replaced whole
    and scanned back.
    """
    from pyspark import StorageLevel

    from labourlens.sinks.tables import write_table

    rejected_only = F.when(F.col(REASON).isNotNull(), F.col("raw_data"))
    typed = type_records(records, spec).withColumn("raw_data", rejected_only).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        staged = write_table(typed.where(F.col(REASON).isNull()).select(*spec.columns), staging_path)
        rejected = (
            typed.where(F.col(REASON).isNotNull())
            .select(F.lit(spec.name).alias("feed"), "record_id", REASON, "raw_data")
            .dropDuplicates(["record_id"])
        )
        quarantined = write_table(rejected, quarantine_path)
    finally:
        typed.unpersist()
    return staged, quarantined


def stage_census(observations: DataFrame) -> DataFrame:
    """Census staging table: five dimensions and the population measure."""
    return observations.select(*[F.col(path).alias(name) for name, path in CENSUS_FIELDS])


def schema_drift(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Declared and delivered top-level JSON keys of a feed, with their fill counts.

    One row per key that is declared or present in some record: ``status``
    is ``declared``, ``dropped`` (keys removed at collection) or ``unknown``;
    ``n_records`` counts the JSON-object records considered, ``n_with_key``
    those holding the key (even as null), ``n_null`` those where it is
    missing, null or ''.
    """
    spark = records.sparkSession
    objects = records.select("raw_data", F.json_object_keys("raw_data").alias("_keys")).where(
        F.col("_keys").isNotNull()
    )
    # A single number, used as a literal below.
    n_records = objects.count()
    present = objects.select(F.explode("_keys").alias("json_key")).distinct()
    declared = spark.createDataFrame([(k,) for k in spec.columns], "json_key string")
    keys = present.unionByName(declared).distinct()

    # Values of every considered key as text (NULL when missing or JSON null).
    entries = objects.select(
        "raw_data",
        F.from_json("raw_data", "map<string,string>").alias("_map"),
    ).select(F.explode_outer(F.map_entries("_map")).alias("_e"))
    filled = (
        entries.where(F.col("_e").isNotNull())
        .groupBy(F.col("_e.key").alias("json_key"))
        .agg(
            F.count(F.lit(1)).alias("n_with_key"),
            F.count(F.when((F.col("_e.value").isNotNull()) & (F.col("_e.value") != ""), 1)).alias("n_filled"),
        )
    )
    status = (
        F.when(F.col("json_key").isin(*spec.columns), F.lit("declared"))
        .when(F.col("json_key").isin(*spec.dropped_keys) if spec.dropped_keys else F.lit(False), F.lit("dropped"))
        .otherwise(F.lit("unknown"))
    )
    return (
        keys.join(filled, "json_key", "left")
        .select(
            F.lit(spec.name).alias("feed"),
            "json_key",
            status.alias("status"),
            F.lit(n_records).cast("bigint").alias("n_records"),
            F.coalesce("n_with_key", F.lit(0)).cast("bigint").alias("n_with_key"),
            (F.lit(n_records) - F.coalesce("n_filled", F.lit(0))).cast("bigint").alias("n_null"),
        )
    )
