"""Runnable jobs: each takes a session and a tables folder and returns a DataFrame.

A tables folder holds the raw tables as ``<name>.parquet`` (``benefit_records``,
``offer_records``, ``jobseeker_records``, ``census_observations``,
``api_pages``, ``landing_objects``).  Jobs whose purpose includes writing
(staging tables, marts, exports) write under the shared folder named by
``spark.checkpoint.dir`` and return what they wrote, scanned back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlens.feeds import BENEFITS, CENSUS_TABLE, JOBSEEKERS, MONTHLY_FEEDS, OFFERS, RAW_TABLES
from labourlens.functions.periods import snapshot_label
from labourlens.plans import analytics, builds, forecast, history, indicators, profiles, publication, quality, revisions
from labourlens.plans.models import MART_CLUSTER_KEYS, FeedModels
from labourlens.plans.staging import preview_records, schema_drift, write_staging
from labourlens.sinks import files
from labourlens.sinks.tables import write_clustered, write_partitioned, write_table
from labourlens.sinks.tableset import TableSet
from labourlens.sources import api_pages as api_sources
from labourlens.sources import landing
from labourlens.sources.raw import ALL, read_table
from labourlens.workspace import new_run_dir

# ---------------------------------------------------------------------------
# Staging, models and marts.


def _staging_job(spark: SparkSession, tables_dir: str, spec, name: str) -> DataFrame:
    models = FeedModels(spark, tables_dir)
    out = new_run_dir(spark, name)
    staged, _ = write_staging(models.raw(spec.table), spec, f"{out}/{name}", f"{out}/quarantine_{spec.name}")
    return staged


def stg_benefits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed benefits of the latest delivery; rejected records go to quarantine."""
    return _staging_job(spark, tables_dir, BENEFITS, "stg_benefits")


def stg_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed offers of the latest delivery; rejected records go to quarantine."""
    return _staging_job(spark, tables_dir, OFFERS, "stg_offers")


def stg_jobseekers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed national jobseeker counts of the latest delivery."""
    return _staging_job(spark, tables_dir, JOBSEEKERS, "stg_jobseekers")


def stg_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened census observations of the latest delivery, written as a table."""
    models = FeedModels(spark, tables_dir)
    return write_table(models.stg_population, f"{new_run_dir(spark, 'stg_population')}/stg_population")


def stg_text_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benefits typed as in staging but with months kept as delivered text."""
    return FeedModels(spark, tables_dir).stg_text_months


def raw_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-delivery records of the monthly feeds that cannot be typed, with the reason."""
    models = FeedModels(spark, tables_dir)
    rejected = reduce(DataFrame.unionByName, [models.quarantine(spec) for spec in MONTHLY_FEEDS])
    return write_table(rejected, f"{new_run_dir(spark, 'quarantine')}/raw_record_quarantine")


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered JSON keys of each monthly feed against its declared field list."""
    models = FeedModels(spark, tables_dir)
    return reduce(DataFrame.unionByName, [schema_drift(models.raw(spec.table), spec) for spec in MONTHLY_FEEDS])


def active_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working-age population per territory code and census year."""
    return FeedModels(spark, tables_dir).active_population


def claimant_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claimants with their share of the working-age population, per month and département."""
    return FeedModels(spark, tables_dir).claimant_rate


def offer_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected offers per 1,000 working-age people, per département, month and segment."""
    return FeedModels(spark, tables_dir).offer_density


def dim_territory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Territory dimension derived from every offer row."""
    return FeedModels(spark, tables_dir).dim_territory


def dim_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age dimension, written as a table and returned in display order."""
    models = FeedModels(spark, tables_dir)
    written = write_table(models.dim_age_band, f"{new_run_dir(spark, 'dim_age_band')}/dim_age_band")
    return written.orderBy(F.col("ordre_affichage").asc(), F.col("code_tranche_age").asc_nulls_last())


def _mart_job(spark: SparkSession, models: FeedModels, name: str) -> DataFrame:
    from pyspark import StorageLevel

    # Two inputs are read by two branches each (the territory dimension and the
    # offer density both read the typed offers; the claimant rate and the offer
    # density both read the working-age population): computed once, for the write.
    shared = [models.stg_offers.persist(StorageLevel.MEMORY_AND_DISK),
              models.active_population.persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        mart = getattr(models, name)
        return write_clustered(mart, f"{new_run_dir(spark, name)}/{name}", MART_CLUSTER_KEYS[name])
    finally:
        for frame in shared:
            frame.unpersist()


def territory_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest state of each département, stored ordered by code."""
    return _mart_job(spark, FeedModels(spark, tables_dir), "territory_snapshot")


def imbalance_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claimants per collected offer, weighted by the claimant rate; stored by month and code."""
    return _mart_job(spark, FeedModels(spark, tables_dir), "imbalance_score")


def monthly_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly claimant series with offer density and change; stored by month and code."""
    return _mart_job(spark, FeedModels(spark, tables_dir), "monthly_evolution")


def imbalance_score_all_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The imbalance mart over every delivery of the append-only raw layer."""
    return FeedModels(spark, tables_dir, deliveries=ALL).imbalance_score


# ---------------------------------------------------------------------------
# Analyses over the marts and staging tables.


def regional_monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claimants, offers, population and rate per region and month."""
    return analytics.regional_monthly_rollup(FeedModels(spark, tables_dir).imbalance_score)


def imbalance_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per month, the k départements with the highest imbalance score."""
    return analytics.imbalance_top_k(FeedModels(spark, tables_dir).imbalance_score, k)


def rate_rank_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Départements ranked by claimant rate within each month."""
    return analytics.rate_rank_per_month(FeedModels(spark, tables_dir).imbalance_score)


def yoy_claimant_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claimants against the same month a year earlier."""
    return analytics.yoy_claimant_change(FeedModels(spark, tables_dir).stg_benefits)


def rolling_12m_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected offers over the trailing twelve months."""
    return analytics.rolling_12m_offers(FeedModels(spark, tables_dir).offer_density)


def offer_fill_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers filled against offers collected."""
    return analytics.offer_fill_rate(FeedModels(spark, tables_dir).stg_offers)


def contract_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each contract type among collected offers per year."""
    return analytics.contract_mix(FeedModels(spark, tables_dir).offer_density)


def benefit_spend_per_claimant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly benefit spending per paid claimant-month."""
    return analytics.benefit_spend_per_claimant(FeedModels(spark, tables_dir).stg_benefits)


def benefits_claimant_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benefits rows with a claimant count far above the département's median."""
    return analytics.benefits_claimant_spikes(FeedModels(spark, tables_dir).stg_benefits)


def jobseekers_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National jobseekers per month with one column per category."""
    return analytics.jobseekers_by_category(FeedModels(spark, tables_dir).stg_jobseekers)


def jobseeker_category_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobseeker rows whose category subtotals do not add up."""
    by_category = analytics.jobseekers_by_category(FeedModels(spark, tables_dir).stg_jobseekers)
    return analytics.jobseeker_category_consistency(by_category)


def claimants_seasonally_adjusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly claimants per département without the seasonal pattern."""
    return indicators.claimants_seasonally_adjusted(FeedModels(spark, tables_dir).stg_benefits)


def claimants_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claimants of the next twelve months, and a forecast from a year earlier to judge it by."""
    return forecast.claimants_forecast(FeedModels(spark, tables_dir).stg_benefits)


def jobseekers_per_offer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered jobseekers per collected offer, nationally by month and age."""
    models = FeedModels(spark, tables_dir)
    return indicators.jobseekers_per_offer(analytics.jobseekers_by_category(models.stg_jobseekers), models.offer_density)


def offers_shift_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly change in offers, split into national trend, mix of jobs and own performance."""
    return indicators.offers_shift_share(FeedModels(spark, tables_dir).offer_density)


def matching_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each département brings claimants back to work, given its claimants and offers."""
    models = FeedModels(spark, tables_dir)
    return indicators.matching_efficiency(models.stg_benefits, models.offer_density)


def jobseekers_by_territory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobseekers per département, month and age, estimated from claimants, census and national counts."""
    models = FeedModels(spark, tables_dir)
    by_category = analytics.jobseekers_by_category(models.stg_jobseekers)
    return indicators.jobseekers_by_territory(by_category, models.stg_benefits, models.stg_population)


def population_age_pyramid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population by territory, year, standard age band and sex, with shares."""
    return analytics.population_age_pyramid(FeedModels(spark, tables_dir).stg_population)


def population_yoy_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working-age population against the previous census year."""
    return analytics.population_yoy_change(FeedModels(spark, tables_dir).active_population)


def census_geo_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census territories and observations per geographic level and year."""
    return analytics.census_geo_levels(FeedModels(spark, tables_dir).stg_population)


def commune_rollup_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communes' working-age population summed against the département figure."""
    return analytics.commune_rollup_check(FeedModels(spark, tables_dir).active_population)


def claimant_offer_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per département, months with claimants, offers or both."""
    models = FeedModels(spark, tables_dir)
    return analytics.claimant_offer_overlap(models.claimant_rate, models.offer_density, models.dim_territory)


def territory_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered spelling of each département name and region."""
    models = FeedModels(spark, tables_dir)
    return analytics.territory_name_variants(models.stg_benefits, models.stg_offers, models.dim_territory)


def rate_alert(spark: SparkSession, tables_dir: str, threshold: float = 12.0) -> DataFrame:
    """Départements whose latest claimant rate exceeds the threshold."""
    return analytics.rate_alert(FeedModels(spark, tables_dir).territory_snapshot, threshold)


def year_slice(spark: SparkSession, tables_dir: str, year: int = 2021) -> DataFrame:
    """One data year of the offers, benefits and census feeds."""
    models = FeedModels(spark, tables_dir)
    return analytics.year_slice(models.stg_offers, models.stg_text_months, models.stg_population, year)


def delivery_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Département-months the latest benefits delivery added, removed or revised."""
    return revisions.delivery_revisions(read_table(spark, tables_dir, BENEFITS.table))


def offers_upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every offers delivery merged into one current table by offer cell, written and scanned back."""
    merged = revisions.offers_upsert_latest(read_table(spark, tables_dir, OFFERS.table))
    return write_table(merged, f"{new_run_dir(spark, 'offers_current')}/offers_current")


def offers_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every figure that an offer cell has had and when it was valid.

    ``root`` holds the stored history; deliveries that it lacks are merged into it.
    """
    tables = TableSet(spark, root or new_run_dir(spark, "offers_history"))
    history.merge_deliveries(tables, read_table(spark, tables_dir, "offer_deliveries"))
    return history.read_history(tables)


# ---------------------------------------------------------------------------
# Data checks.


def _check_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    # Every staging table feeds many checks: parse the JSON once.
    models = FeedModels.staged(spark, tables_dir, new_run_dir(spark, "checked_staging"))
    return {name: getattr(models, name) for name in quality.CHECKED_TABLES}


def _coded_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    # Each is read in a single pass, so nothing is stored in between.
    models = FeedModels(spark, tables_dir)
    return {name: getattr(models, name) for name in ("stg_offers", "stg_jobseekers", "stg_population")}


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every required column."""
    return quality.null_counts(_check_tables(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated key values of the dimensions and the snapshot."""
    models = FeedModels.staged(spark, tables_dir, new_run_dir(spark, "checked_staging"), specs=(BENEFITS, OFFERS))
    return quality.repeated_keys({name: getattr(models, name) for name in quality.UNIQUE_COLUMNS})


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the declared code lists."""
    return quality.unaccepted_values(_coded_tables(spark, tables_dir))


def check_rate_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claimant-rate rows with an implausible rate."""
    return quality.rate_range_violations(FeedModels(spark, tables_dir).claimant_rate)


def check_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imbalance rows with a negative score."""
    return quality.negative_scores(FeedModels(spark, tables_dir).imbalance_score)


def check_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row when the territory snapshot covers too few départements."""
    return quality.coverage_error(FeedModels(spark, tables_dir).territory_snapshot)


def check_month_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly series rows after a gap of more than one month."""
    return quality.month_gaps(FeedModels(spark, tables_dir).monthly_evolution)


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benefits territory codes unknown to the territory dimension."""
    models = FeedModels(spark, tables_dir)
    return quality.unknown_territories(models.stg_benefits, models.dim_territory)


def value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count per value of each coded column."""
    return quality.value_frequencies(_coded_tables(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation counts of every declared check over the built tables."""
    return quality.quality_report(_check_tables(spark, tables_dir))


# ---------------------------------------------------------------------------
# Collection runs, landing store and raw-layer profiles.


def _run_labels(api_pages: DataFrame) -> DataFrame:
    """Delivery label of each run: its last request time as yyyyMMdd_HHmmss."""
    return api_pages.groupBy("run_id").agg(snapshot_label(F.max("requested_at")).alias("delivery"))


def collect_monthly_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of complete offset-paged runs, published as JSON-array deliveries.

    Each complete run becomes a delivery folder ``feed=<feed>/delivery=<label>``
    of JSON-array part files; load metrics per run and year are written next
    to it.  Incomplete or empty runs publish nothing.
    """
    api_pages = read_table(spark, tables_dir, "api_pages")
    out = new_run_dir(spark, "collect_monthly_feeds")
    # The records are derived once and recorded; publication and metrics read them.
    records = write_table(api_sources.monthly_records(api_pages), f"{out}/records")
    labelled = records.join(_run_labels(api_pages), "run_id")
    files.publish_json_arrays(labelled, f"{out}/landing", ["feed", "delivery"], "record")
    metrics = labelled.groupBy("feed", "run_id", "delivery", "year").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum(F.octet_length("record")).alias("payload_bytes")
    )
    write_table(metrics, f"{out}/load_metrics")
    return records


def collect_census_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations of complete cursor-paged census runs, published as JSON-array deliveries.

    Runs with a year that reached the page cap without a last page fail: they
    are published nowhere and reported as failed in the load metrics.
    """
    api_pages = read_table(spark, tables_dir, "api_pages")
    out = new_run_dir(spark, "collect_census_feed")
    # The observations are derived once and recorded; publication and metrics read them.
    observations = write_table(api_sources.census_observations_from_pages(api_pages), f"{out}/observations")
    labelled = observations.join(_run_labels(api_pages), "run_id").withColumn("feed", F.lit("census"))
    files.publish_json_arrays(labelled, f"{out}/landing", ["feed", "delivery"], "observation")
    metrics = labelled.groupBy("run_id", "delivery", "year").agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.round(F.sum(F.octet_length("observation")) / F.lit(1048576), 3).alias("payload_mib"),
    )
    status = api_sources.census_run_status(api_pages)
    write_table(metrics.join(status, "run_id", "left"), f"{out}/load_metrics")
    return observations


def publish_collections(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Outcome and file of every collection run; ``root`` holds the current and archived files."""
    tables = TableSet(spark, root or new_run_dir(spark, "collections"))
    return publication.publish_collections(
        tables, read_table(spark, tables_dir, "collection_runs"), read_table(spark, tables_dir, "service_answers")
    )


def refresh_from_services(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The imbalance mart from what the services answer; ``root`` holds all tables on the way to it."""
    tables = TableSet(spark, root or new_run_dir(spark, "services"))
    return publication.refresh(tables, read_table(spark, tables_dir, "collection_runs"), read_table(spark, tables_dir, "service_answers"))


def api_page_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, failures, retries, refetches, records and completeness per collection run."""
    return api_sources.page_audit(read_table(spark, tables_dir, "api_pages"))


def landing_object_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of each landing object from its change notifications."""
    return landing.object_state(read_table(spark, tables_dir, "landing_objects"))


def ingest_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each landed feed file's records are in the raw tables, and how many."""
    objects = read_table(spark, tables_dir, "landing_objects")
    return landing.ingest_status(objects, landing.loaded_record_counts(spark, tables_dir))


def raw_load_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and payload size per feed, delivery and data year."""
    return profiles.raw_load_metrics(spark, tables_dir)


def period_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File labels and partition paths of each delivery for the six frequencies."""
    return profiles.period_labels(profiles.deliveries(spark, tables_dir))


def snapshot_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery stored as a versioned snapshot; the catalog read back from the store."""
    out = new_run_dir(spark, "snapshots")
    catalogs = []
    for feed, table in RAW_TABLES.items():
        store = f"{out}/{feed}"
        files.write_snapshots(read_table(spark, tables_dir, table), store)
        catalogs.append(files.read_snapshot_catalog(spark, store, feed))
    return reduce(DataFrame.unionByName, catalogs)


def landing_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Up to n typed offer rows straight from the raw records, months as delivered.

    Records that staging rejects are shown too, with NULL for what has no type.
    """
    return preview_records(read_table(spark, tables_dir, OFFERS.table).limit(n), OFFERS)


def ndjson_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed offers written as NDJSON with null fields kept, and read back."""
    staged = FeedModels(spark, tables_dir).stg_offers
    return files.write_ndjson(staged, f"{new_run_dir(spark, 'ndjson_export')}/stg_offers")


def period_partitioned_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed benefits written under year=/month= folders, and read back."""
    staged = FeedModels(spark, tables_dir).stg_benefits
    keyed = staged.withColumn("year", F.lpad(F.year("annee_mois").cast("string"), 4, "0")).withColumn(
        "month", F.lpad(F.month("annee_mois").cast("string"), 2, "0")
    )
    written = write_partitioned(keyed, f"{new_run_dir(spark, 'period_export')}/stg_benefits", ["year", "month"])
    return written.select(
        "annee_mois", "code_departement", "departement", "region", "nb_alloc", "nb_indemnises", "depense", "year", "month"
    )


def census_repeated_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census observations delivered more than once within a delivery, with copy counts."""
    return profiles.repeated_observations(read_table(spark, tables_dir, CENSUS_TABLE))


def delivery_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest data month of each monthly-feed delivery and its lag behind the delivery."""
    return profiles.delivery_freshness(spark, tables_dir)


def approx_distinct_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct territories per census delivery and year."""
    return profiles.approx_distinct_geo(read_table(spark, tables_dir, CENSUS_TABLE))


def approx_geo_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Territories holding at least 1% of all census observations."""
    return profiles.geo_heavy_hitters(read_table(spark, tables_dir, CENSUS_TABLE))


def approx_population_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distribution of commune populations per census year."""
    return profiles.commune_population_quantiles(FeedModels(spark, tables_dir).stg_population)


# ---------------------------------------------------------------------------
# Builds.


def monthly_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly build into a fresh warehouse: status and row count per table."""
    return builds.monthly_build(spark, tables_dir, new_run_dir(spark, "warehouse"))


def yearly_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly build into a fresh warehouse: status and row count per rebuilt table."""
    return builds.yearly_build(spark, tables_dir, new_run_dir(spark, "warehouse"))
