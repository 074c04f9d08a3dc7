"""From what the services answer to the imbalance mart, in one set of stored tables.

``publish`` collects the runs that are not known yet and gives each successful run a
file, a folder of JSON arrays.  The last run of a feed has the current one:
``raw/<feed>/current/<feed>.json``.  The file that it replaces moves to the archive
first.  A failed or empty run changes no file, and the report says why it failed.

``refresh`` also adds the new records to the raw tables, once, and rebuilds the
staging tables and the mart from each feed's current run.  All tables change together
at the end, so that a run that stops on the way can simply be started again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labourlens.feeds import CENSUS_TABLE, MONTHLY_FEEDS, RAW_TABLES
from labourlens.functions.periods import snapshot_label
from labourlens.plans.models import MART_CLUSTER_KEYS, FeedModels
from labourlens.plans.staging import stage_census, write_staging
from labourlens.sinks.files import publish_json_arrays
from labourlens.sinks.tables import write_clustered, write_table
from labourlens.sinks.tableset import Change, TableSet
from labourlens.sinks.versioned import move_folder
from labourlens.sources.api_pages import without_geometry
from labourlens.sources.services import collect_runs

#: Stored outcome of every collected run: ``run_id, feed, run_at, n_records, failed_year, reason``.
RUNS = "collection_runs"
FAILED, EMPTY, CURRENT, ARCHIVED = "failed", "empty", "current", "archived"
_CENSUS_RECORD = (
    "struct<dimensions: struct<AGE: string, GEO: string, RP_MEASURE: string, SEX: string, TIME_PERIOD: string>, "
    "measures: struct<OBS_VALUE_NIVEAU: struct<value: double>>>"
)
#: Room for the places of a page's records in their ids.
_PAGE_ROOM = 20


def report(runs: DataFrame) -> DataFrame:
    """What became of each run: ``run_id, feed, run_at, outcome, n_records, failed_year, reason, file_path``."""
    has_file = F.col("reason").isNull() & (F.col("n_records") > 0)
    latest_first = Window.partitionBy("feed", "_has_file").orderBy(F.desc("run_at"), F.desc("run_id"))
    placed = runs.withColumn("_has_file", has_file).withColumn("_place", F.row_number().over(latest_first))
    outcome = (
        F.when(F.col("reason").isNotNull(), FAILED).when(F.col("n_records") == 0, EMPTY).when(F.col("_place") == 1, CURRENT).otherwise(ARCHIVED)
    )
    feed = F.col("feed")
    path = F.when(F.col("outcome") == CURRENT, F.concat(F.lit("raw/"), feed, F.lit("/current/"), feed, F.lit(".json"))).when(
        F.col("outcome") == ARCHIVED,
        F.concat(F.lit("raw/"), feed, F.lit("/archive/"), feed, F.lit("_"), snapshot_label(F.col("run_at")), F.lit(".json")),
    )
    return placed.withColumn("outcome", outcome).select(
        "run_id", "feed", "run_at", "outcome", "n_records", "failed_year", "reason", path.alias("file_path")
    )


def _files(runs: DataFrame | None) -> dict[int, str]:
    """The folder of each run that has a file: one row per delivery."""
    rows = [] if runs is None else report(runs).where("file_path IS NOT NULL").select("run_id", "file_path").collect()
    return {row["run_id"]: f"{row['file_path']}/run_id={row['run_id']}" for row in rows}


def publish(change: Change, runs: DataFrame, answers: DataFrame) -> DataFrame:
    """Collect and file the runs that the tables don't know yet; returns their records.

    A folder that a stopped run has already moved is left where it is.
    """
    tables, known = change.tables, change.read(RUNS)
    new = runs if known is None else runs.join(known.select("run_id"), "run_id", "left_anti")
    failed, records = collect_runs(new, answers)
    records = write_table(records, change.replace("collected_records"))
    counts = records.groupBy("run_id").agg(F.count("*").alias("n_records"))
    outcomes = new.select("run_id", "feed", "run_at").join(failed, "run_id", "left").join(counts, "run_id", "left")
    outcomes = outcomes.withColumn("n_records", F.coalesce("n_records", F.lit(0)))
    before = _files(known)
    outcomes.select("run_id", "feed", "run_at", "n_records", "failed_year", "reason").write.parquet(change.append_to(RUNS))
    after = _files(change.read(RUNS))

    incoming = f"{tables.root}/incoming/{uuid.uuid4().hex}"
    delivered = F.when(F.col("feed") == "benefits", without_geometry("record")).otherwise(F.col("record"))
    publish_json_arrays(records.select("run_id", delivered.alias("record")), incoming, ["run_id"])
    moves = [(before.get(run), run, path) for run, path in after.items() if before.get(run) != path]
    for old, run, path in sorted(moves, key=lambda move: move[0] is None):  # replaced files leave before new ones come
        move_folder(tables.spark, f"{tables.root}/{old}" if old else f"{incoming}/run_id={run}", f"{tables.root}/{path}")
    return records


def publish_collections(tables: TableSet, runs: DataFrame, answers: DataFrame) -> DataFrame:
    """File what the runs collected, and report on every run ever published here."""
    change = tables.change()
    publish(change, runs, answers)
    change.commit()
    return report(tables.read(RUNS))


def _raw_rows(records: DataFrame, feed: str) -> DataFrame:
    """Collected records of a feed as rows of its raw table."""
    record_id = F.shiftleft("answer_id", _PAGE_ROOM) + F.col("position")
    archive = F.concat(F.lit(f"raw/{feed}/archive/{feed}_"), snapshot_label(F.col("run_at")), F.lit(".json"))
    delivery = [F.col("run_id").alias("delivery_id"), F.col("run_at").alias("delivered_at"), archive.alias("file_path")]
    rows = records.where(F.col("feed") == feed)
    if RAW_TABLES[feed] != CENSUS_TABLE:
        return rows.select(record_id.alias("record_id"), *delivery, F.col("record").alias("raw_data"))
    observation = F.from_json("record", _CENSUS_RECORD)
    return rows.select(record_id.alias("observation_id"), *delivery, observation["dimensions"].alias("dimensions"), observation["measures"].alias("measures"))


def refresh(tables: TableSet, runs: DataFrame, answers: DataFrame) -> DataFrame:
    """Collect, file, land and type the new runs, and rebuild the imbalance mart; returns the mart.

    The mart is the table ``imbalance_score`` of ``tables``, replaced whole.
    """
    spark, change = tables.spark, tables.change()
    records = publish(change, runs, answers)
    known = report(change.read(RUNS))
    current = {row["feed"]: row["run_id"] for row in known.where(F.col("outcome") == CURRENT).select("feed", "run_id").collect()}
    latest = {}
    for feed, table in RAW_TABLES.items():
        _raw_rows(records, feed).write.parquet(change.append_to(table))
        latest[feed] = change.read(table).where(F.col("delivery_id") == F.lit(current.get(feed)).cast("bigint"))
    staged = {"stg_population": write_table(stage_census(latest["census"]), change.replace("stg_population"))}
    for spec in MONTHLY_FEEDS:
        name = f"stg_{spec.name}"
        staged[name], _ = write_staging(latest[spec.name], spec, change.replace(name), change.replace(f"quarantine_{spec.name}"))
    mart = FeedModels(spark, None, overrides=staged).imbalance_score
    write_clustered(mart, change.replace("imbalance_score"), MART_CLUSTER_KEYS["imbalance_score"])
    write_table(known.where(F.col("outcome") == FAILED), change.replace("failed_runs"))
    change.commit()
    return tables.read("imbalance_score")
