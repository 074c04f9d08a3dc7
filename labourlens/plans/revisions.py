"""Changes between deliveries: revisions of the latest delivery, and a merged offers table.

Later deliveries revise earlier values and add late months.  Two views of
that history:

* ``delivery_revisions`` compares the latest benefits delivery with the one
  before it, per (département, month);
* ``merge_offer_delivery`` upserts one or more deliveries into a current
  offers table keyed by offer cell, where each cell keeps the value of the
  most recent delivery that holds it and nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourlens.feeds import BENEFITS, OFFERS
from labourlens.operators.relational import DESC_NULLS_LAST, first_per_key
from labourlens.plans.staging import REASON, type_records
from labourlens.sources.raw import newest_deliveries


def delivery_revisions(benefit_records: DataFrame) -> DataFrame:
    """Département-months added, removed or revised by the latest benefits delivery.

    Compares the latest delivery L with the previous one P (by delivered_at,
    then delivery_id); both are typed as in staging.  Per key, v is the
    greatest nb_alloc of the delivery's rows.  Unchanged keys are omitted;
    with a single delivery the result is empty.
    """
    # Two delivery ids at most: a bounded lookup.
    last_two = newest_deliveries(benefit_records, 2)
    schema = (
        "code_departement string, annee_mois date, nb_alloc_previous bigint, nb_alloc_latest bigint, status string"
    )
    if len(last_two) < 2:
        return benefit_records.sparkSession.createDataFrame([], schema)
    latest, previous = last_two

    typed = type_records(benefit_records.where(F.col("delivery_id").isin(latest, previous)), BENEFITS)
    rows = typed.where(
        F.col(REASON).isNull() & F.col("code_departement").isNotNull() & F.col("annee_mois").isNotNull()
    )
    in_latest = F.col("delivery_id") == F.lit(latest)
    in_previous = F.col("delivery_id") == F.lit(previous)
    keyed = rows.groupBy("code_departement", "annee_mois").agg(
        F.max(F.when(in_previous, F.col("nb_alloc"))).alias("nb_alloc_previous"),
        F.max(F.when(in_latest, F.col("nb_alloc"))).alias("nb_alloc_latest"),
        F.max(in_latest).alias("_in_latest"),
        F.max(in_previous).alias("_in_previous"),
    )
    status = (
        F.when(F.col("_in_latest") & ~F.col("_in_previous"), F.lit("added"))
        .when(~F.col("_in_latest") & F.col("_in_previous"), F.lit("removed"))
        .when(~F.col("nb_alloc_latest").eqNullSafe(F.col("nb_alloc_previous")), F.lit("revised"))
    )
    return keyed.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "code_departement", "annee_mois", "nb_alloc_previous", "nb_alloc_latest", "status"
    )


OFFER_CELL_KEY = [
    "code_departement",
    "date",
    "type_d_offre_d_emploi",
    "type_d_emploi",
    "qualification",
    "type_de_donnees",
]
OFFER_CELL_COLUMNS = OFFER_CELL_KEY + ["nombre_d_offres_d_emploi", "departement", "code_region", "region", "delivery_id"]


def offer_cells(offer_records: DataFrame) -> DataFrame:
    """One row per (offer cell, delivery): the cell's value in that delivery.

    Deliveries are typed as in staging, quarantined records left out, and
    rows without a département or month dropped.  Within a delivery the
    greatest count and the smallest names (NULL last) represent the cell.
    """
    typed = type_records(offer_records, OFFERS)
    rows = typed.where(F.col(REASON).isNull() & F.col("code_departement").isNotNull() & F.col("date").isNotNull())
    return rows.groupBy(*OFFER_CELL_KEY, "delivery_id", "delivered_at").agg(
        F.max("nombre_d_offres_d_emploi").alias("nombre_d_offres_d_emploi"),
        F.min("departement").alias("departement"),
        F.min("code_region").alias("code_region"),
        F.min("region").alias("region"),
    )


def merge_offer_delivery(current: DataFrame | None, cells: DataFrame) -> DataFrame:
    """Upsert delivery cells into the current table: per cell the latest delivery wins.

    ``current`` and ``cells`` both carry ``delivered_at`` next to the output
    columns.  Merging a delivery that is already merged changes nothing, and
    merging an older delivery keeps the newer values; cells absent from the
    new delivery stay as they were.
    """
    columns = OFFER_CELL_COLUMNS + ["delivered_at"]
    union = cells.select(*columns) if current is None else current.select(*columns).unionByName(cells.select(*columns))
    return first_per_key(
        union,
        OFFER_CELL_KEY,
        [("delivered_at", DESC_NULLS_LAST), ("delivery_id", DESC_NULLS_LAST)],
    ).select(*columns)


def offers_upsert_latest(offer_records: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Merge every offers delivery into one current table keyed by offer cell."""
    merged = merge_offer_delivery(current, offer_cells(offer_records))
    return merged.select(*OFFER_CELL_COLUMNS)
