"""History of the offers feed: every figure that an offer cell has had, and when it was valid.

A stored history takes up deliveries as they arrive.  Stretches that have ended
lie apart from those that still hold, so that merging a delivery rewrites only the
latter.  A delivery that comes late, after newer ones, opens the ended stretches
again from its own place on.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labourlens.feeds import OFFERS
from labourlens.plans.revisions import OFFER_CELL_KEY
from labourlens.plans.staging import REASON, type_records
from labourlens.sinks.tables import write_table
from labourlens.sinks.tableset import TableSet

FIGURE = "nombre_d_offres_d_emploi"
HISTORY_COLUMNS = [*OFFER_CELL_KEY, FIGURE, "delivery_id", "valid_from", "valid_to", "is_current"]
#: Stored tables: stretches that hold, stretches that have ended, merged deliveries, rejected records.
CURRENT, ENDED, MERGED, REJECTED = "offers_current", "offers_ended", "offers_merged", "offers_rejected"


def _in_order(deliveries: DataFrame) -> DataFrame:
    """Deliveries with their number in the order of arrival, from 1, and the next one's time and id.

    There is one row for each delivery, so one task orders them.
    """
    arrival = Window.orderBy("delivered_at", "delivery_id")
    return deliveries.select(
        "delivery_id",
        "delivered_at",
        "is_new",
        F.row_number().over(arrival).alias("number"),
        F.lead("delivered_at").over(arrival).alias("next_at"),
        F.lead("delivery_id").over(arrival).alias("next_id"),
    )


def stretches(figures: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per cell and longest run of consecutive deliveries with the same figure.

    ``figures`` has for each cell and delivery ``number`` the figure, with the
    ``delivery_id`` and ``valid_from`` at which it began as far as is known.
    """
    in_time = Window.partitionBy(*OFFER_CELL_KEY).orderBy("number")
    goes_on = (F.lag("number").over(in_time) == F.col("number") - 1) & F.lag(FIGURE).over(in_time).eqNullSafe(F.col(FIGURE))
    begins = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    numbered = figures.withColumn("_begins", begins).withColumn("_stretch", F.sum("_begins").over(in_time))
    first = lambda column: F.min_by(column, "number").alias(column)
    found = numbered.groupBy(*OFFER_CELL_KEY, "_stretch").agg(
        first(FIGURE), first("delivery_id"), first("valid_from"), F.max("number").alias("number")
    )
    ends = deliveries.select("number", F.col("next_at").alias("valid_to"), F.col("next_id").alias("ended_by"))
    return found.join(ends, "number").select(*OFFER_CELL_KEY, FIGURE, "delivery_id", "valid_from", "valid_to", "ended_by")


def _reopened(stored: DataFrame, deliveries: DataFrame, base: int) -> DataFrame:
    """What stored stretches say about each merged delivery from number ``base`` on: the figures at that time.

    The figure of delivery ``base`` keeps the beginning of its stretch, which may
    lie further back.
    """
    seen = deliveries.where(~F.col("is_new") & (F.col("number") >= base))
    numbers = [row["number"] for row in seen.select("number").collect()]
    at_that_time = F.filter(
        F.array(*[F.lit(n) for n in numbers]), lambda n: (n >= F.col("_start")) & (F.col("_end").isNull() | (n < F.col("_end")))
    )
    figures = stored.withColumn("number", F.explode(at_that_time)).join(
        seen.select("number", F.col("delivery_id").alias("_id"), F.col("delivered_at").alias("_at")), "number"
    )
    own = lambda known, own: F.when(F.col("number") == base, F.col(known)).otherwise(F.col(own)).alias(known)
    return figures.select(*OFFER_CELL_KEY, FIGURE, "number", own("delivery_id", "_id"), own("valid_from", "_at"))


def merge_deliveries(tables: TableSet, records: DataFrame) -> int:
    """Merge the deliveries in ``records`` that the stored history lacks; returns how many there were.

    Records are typed like the offers staging table; rejected ones are stored
    apart.  Rows without a département or month are dropped.  A delivery of which
    nothing is left still ends the stretches before it.
    """
    spark = records.sparkSession
    arrived = records.select("delivery_id", "delivered_at").distinct()
    merged = tables.read(MERGED)
    merged = spark.createDataFrame([], arrived.schema) if merged is None else merged.select("delivery_id", "delivered_at")
    new = arrived.join(merged, "delivery_id", "left_anti")
    change = tables.change()
    deliveries = write_table(
        _in_order(merged.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))), change.replace(MERGED)
    )
    first = F.min(F.when(F.col("is_new"), F.col("number")))
    found = deliveries.agg(F.count_if("is_new").alias("new"), first.alias("first"), F.max(F.when(~F.col("is_new"), F.col("number"))).alias("last")).first()
    if not found["new"]:
        return 0
    base, late = found["first"] - 1, (found["last"] or 0) > found["first"]

    fresh = records.join(deliveries.where("is_new").select("delivery_id"), "delivery_id", "left_semi")
    rejected_text = F.when(F.col(REASON).isNotNull(), F.col("raw_data"))
    typed = type_records(fresh, OFFERS).withColumn("raw_data", rejected_text).persist(StorageLevel.MEMORY_AND_DISK)
    typed.where(F.col(REASON).isNotNull()).select("delivery_id", "record_id", REASON, "raw_data").write.parquet(change.append_to(REJECTED))
    usable = typed.where(F.col(REASON).isNull() & F.col("code_departement").isNotNull() & F.col("date").isNotNull())
    per_cell = usable.groupBy(*OFFER_CELL_KEY, "delivery_id", F.col("delivered_at").alias("valid_from")).agg(F.max(FIGURE).alias(FIGURE))
    figures = per_cell.join(deliveries.select("delivery_id", "number"), "delivery_id")

    untouched = None
    if (stored := tables.read(CURRENT)) is not None:
        if late:
            stored = stored.unionByName(tables.read(ENDED))
        starts = deliveries.select("delivery_id", F.col("number").alias("_start"))
        ends = deliveries.select(F.col("delivery_id").alias("ended_by"), F.col("number").alias("_end"))
        stored = stored.join(starts, "delivery_id").join(ends, "ended_by", "left")
        is_open = F.col("_end").isNull() | (F.col("_end") > base)
        figures = figures.unionByName(_reopened(stored.where(is_open), deliveries, base))
        untouched = stored.where(~is_open).drop("_start", "_end") if late else None

    found_now = stretches(figures, deliveries).persist(StorageLevel.MEMORY_AND_DISK)
    found_now.where("ended_by IS NULL").write.parquet(change.replace(CURRENT))
    over = found_now.where("ended_by IS NOT NULL")
    if untouched is None:
        over.write.parquet(change.append_to(ENDED))
    else:
        over.unionByName(untouched).write.parquet(change.replace(ENDED))
    change.commit()
    found_now.unpersist()
    typed.unpersist()
    return found["new"]


def read_history(tables: TableSet) -> DataFrame | None:
    """Every stretch of the stored history, or None before the first delivery."""
    current, ended = tables.read(CURRENT), tables.read(ENDED)
    if current is None:
        return None
    return current.unionByName(ended).withColumn("is_current", F.col("ended_by").isNull()).select(*HISTORY_COLUMNS)
