"""The feed models: working-age population, rates, dimensions and marts.

Dependency graph (each arrow is a DataFrame function below)::

    stg_benefits   --+--> claimant_rate --+
    stg_population --+--> active_population|--> territory_snapshot
    stg_offers ------+--> offer_density ---+--> imbalance_score
               +------> dim_territory -----+--> monthly_evolution
    stg_population ---> dim_age_band

Design notes
------------
* Offers are summed per (département, month) *before* they meet the claimant
  rows.  The marts group claimant rows by their keys and measures, so n
  identical claimant rows form one group with n times the offers; counting
  the rows of each group and multiplying gives exactly that without a
  one-to-many join.
* Claimants drive the marts: months with offers only vanish, and so do
  départements missing from the territory dimension (inner join), whose
  names replace the delivered ones.
* Population is joined on the exact census year; no year is carried forward.
* Every join side here is bounded by territories x months, not by the number
  of deliveries, so adaptive execution can broadcast them at run time; no
  side is broadcast by hint.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlens.feeds import (
    AGE_BANDS,
    ALL_SEXES,
    BENEFITS,
    CENSUS_TABLE,
    CONTRACT_TOTAL,
    JOBSEEKERS,
    MONTHLY_FEEDS,
    OFFERS,
    OFFERS_COLLECTED,
    OTHER_AGE_RANK,
    RAW_TABLES,
    WORKING_AGE_BANDS,
    FeedSpec,
)
from labourlens.functions.numeric import percent_change, round_half_up, safe_ratio
from labourlens.functions.periods import month_floor
from labourlens.operators.relational import (
    ASC_NULLS_LAST,
    DESC_NULLS_FIRST,
    DESC_NULLS_LAST,
    first_per_key,
    order_column,
)
from labourlens.plans.staging import quarantine_records, stage_census, stage_feed
from labourlens.sources.raw import LATEST, latest_delivery_of_table, latest_snapshot, read_table, select_deliveries

CLAIMANT_RATE_COLUMNS = [
    "annee_mois", "code_departement", "departement", "region", "nb_alloc", "nb_indemnises",
    "nb_od", "nb_reprises", "aj_moy", "depense", "duree_moy", "population_active",
    "taux_chomage_indemnise",
]
OFFER_DENSITY_KEYS = ["date", "code_departement", "departement", "code_region", "region", "type_d_emploi", "qualification"]
TERRITORY_COLUMNS = ["code_departement", "departement", "code_region", "region"]
SNAPSHOT_COLUMNS = [
    "code_departement", "departement", "code_region", "region", "derniere_periode",
    "population_active", "nb_alloc", "nb_indemnises", "taux_chomage_indemnise", "aj_moy",
    "depense", "nb_offres_dernier_mois",
]
IMBALANCE_COLUMNS = [
    "annee_mois", "code_departement", "departement", "code_region", "region", "nb_alloc",
    "nb_offres", "taux_chomage_indemnise", "population_active", "ratio_demandeurs_offres",
    "score_desequilibre",
]
EVOLUTION_COLUMNS = [
    "annee_mois", "code_departement", "departement", "code_region", "region", "nb_alloc",
    "nb_od", "nb_reprises", "taux_chomage_indemnise", "population_active",
    "nb_offres_collectees", "offres_pour_1000_actifs", "nb_alloc_mois_precedent",
    "evolution_alloc_pct",
]
# Cluster keys the marts are stored by.
MART_CLUSTER_KEYS = {
    "territory_snapshot": ["code_departement"],
    "imbalance_score": ["annee_mois", "code_departement"],
    "monthly_evolution": ["annee_mois", "code_departement"],
}


def active_population(stg_population: DataFrame) -> DataFrame:
    """Working-age (15-64) population per territory code and census year.

    Sums the three working-age bands of the all-sexes rows; overlapping
    bands, sex ``T`` and other codes are not counted, and ``rp_measure`` is
    not filtered.  A commune code stays a commune code.
    """
    kept = stg_population.where(F.col("age").isin(*WORKING_AGE_BANDS) & (F.col("sex") == F.lit(ALL_SEXES)))
    return kept.groupBy("geo", "time_period").agg(F.sum("obs_value_niveau").alias("population_active")).select(
        F.col("geo").alias("code_departement"),
        F.col("time_period").try_cast("int").alias("annee"),
        "population_active",
    )


def _with_population(facts: DataFrame, month: str, population: DataFrame) -> DataFrame:
    """Left-join the population of the fact's département and calendar year."""
    pop = population.select(
        F.col("code_departement").alias("_pop_code"),
        F.col("annee").alias("_pop_year"),
        "population_active",
    )
    condition = (facts["code_departement"] == pop["_pop_code"]) & (F.year(facts[month]) == pop["_pop_year"])
    return facts.join(pop, condition, "left").drop("_pop_code", "_pop_year")


def claimant_rate(stg_benefits: DataFrame, population: DataFrame) -> DataFrame:
    """Claimants per month and département, as a percentage of the working-age population."""
    facts = stg_benefits.select(
        *[month_floor(F.col(c)).alias(c) if c == "annee_mois" else F.col(c)
          for c in CLAIMANT_RATE_COLUMNS if c not in ("population_active", "taux_chomage_indemnise")]
    )
    joined = _with_population(facts, "annee_mois", population)
    rate = safe_ratio(F.col("nb_alloc"), F.col("population_active"), 100, 2)
    return joined.withColumn("taux_chomage_indemnise", rate).select(*CLAIMANT_RATE_COLUMNS)


def offer_density(stg_offers: DataFrame, population: DataFrame) -> DataFrame:
    """Collected offers per département, month, contract type and qualification, per 1,000 working-age people."""
    collected = stg_offers.where(
        (F.col("type_d_offre_d_emploi") == F.lit(OFFERS_COLLECTED))
        & F.col("type_d_emploi").isNotNull()
        & (F.col("type_d_emploi") != F.lit(CONTRACT_TOTAL))
    )
    summed = collected.withColumn("date", month_floor(F.col("date"))).groupBy(*OFFER_DENSITY_KEYS).agg(
        F.sum("nombre_d_offres_d_emploi").cast("bigint").alias("nb_offres_collectees")
    )
    joined = _with_population(summed, "date", population)
    density = safe_ratio(F.col("nb_offres_collectees"), F.col("population_active"), 1000, 4)
    return joined.withColumn("offres_pour_1000_actifs", density).select(
        *OFFER_DENSITY_KEYS, "nb_offres_collectees", "population_active", "offres_pour_1000_actifs"
    )


def dim_territory(stg_offers: DataFrame) -> DataFrame:
    """One name and region per département code, from every offer row.

    Among the delivered spellings, keeps the smallest code_region, then
    departement, then region (code-point order, NULL after any text).
    """
    tuples = stg_offers.where(F.col("code_departement").isNotNull()).select(*TERRITORY_COLUMNS)
    return first_per_key(
        tuples,
        ["code_departement"],
        [("code_region", ASC_NULLS_LAST), ("departement", ASC_NULLS_LAST), ("region", ASC_NULLS_LAST)],
    ).select(*TERRITORY_COLUMNS)


def dim_age_band(stg_population: DataFrame) -> DataFrame:
    """Every observed census age code with label, working-age flag and display rank."""
    codes = stg_population.select(F.col("age").alias("code_tranche_age")).distinct()
    code = F.col("code_tranche_age")
    label, active, rank = code, F.lit(False), F.lit(OTHER_AGE_RANK)
    for band, band_label, band_active, band_rank in reversed(AGE_BANDS):
        label = F.when(code == band, F.lit(band_label)).otherwise(label)
        active = F.when(code == band, F.lit(band_active)).otherwise(active)
        rank = F.when(code == band, F.lit(band_rank)).otherwise(rank)
    return codes.select(
        code,
        label.alias("libelle_tranche_age"),
        active.alias("est_population_active"),
        rank.cast("int").alias("ordre_affichage"),
    ).orderBy(F.col("ordre_affichage").asc(), code.asc_nulls_last())


def offers_per_month(offer_density_df: DataFrame) -> DataFrame:
    """Collected offers summed per (département, month): ``code_departement, date, nb_offres``."""
    return (
        offer_density_df.where(F.col("code_departement").isNotNull() & F.col("date").isNotNull())
        .groupBy("code_departement", "date")
        .agg(F.sum("nb_offres_collectees").alias("nb_offres"))
    )


def _claimant_groups_with_offers(claimants: DataFrame, group_keys: list[str], offers: DataFrame) -> DataFrame:
    """Claimant rows grouped on ``group_keys`` with the summed offers of their month.

    Each claimant row takes the offers S of its département and month, and a
    group sums them: n identical rows give n * S, NULL when S is NULL.
    """
    groups = claimants.groupBy(*group_keys).agg(F.count(F.lit(1)).alias("_rows"))
    s = offers.select(
        F.col("code_departement").alias("_s_code"), F.col("date").alias("_s_date"), F.col("nb_offres").alias("_s")
    )
    condition = (groups["code_departement"] == s["_s_code"]) & (groups["annee_mois"] == s["_s_date"])
    return (
        groups.join(s, condition, "left")
        .withColumn("_offers", (F.col("_rows") * F.col("_s")).cast("bigint"))
        .drop("_s_code", "_s_date", "_s", "_rows")
    )


def _with_territory(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Keep rows whose code is in the territory dimension; names come from it."""
    names = dim.select(*TERRITORY_COLUMNS)
    return facts.drop("departement", "code_region", "region").join(names, "code_departement", "inner")


def imbalance_score(claimant_rate_df: DataFrame, offer_density_df: DataFrame, dim: DataFrame) -> DataFrame:
    """Claimants per collected offer by département and month, weighted by the claimant rate."""
    keys = ["annee_mois", "code_departement", "nb_alloc", "taux_chomage_indemnise", "population_active"]
    grouped = _claimant_groups_with_offers(claimant_rate_df, keys, offers_per_month(offer_density_df))
    quotient = F.try_divide(F.col("nb_alloc").cast("double"), F.col("nb_offres").cast("double"))
    weighted = quotient * (F.lit(1.0) + F.col("taux_chomage_indemnise") / F.lit(100.0))
    return (
        _with_territory(grouped.withColumnRenamed("_offers", "nb_offres"), dim)
        .withColumn("ratio_demandeurs_offres", round_half_up(quotient, 2))
        .withColumn("score_desequilibre", round_half_up(weighted, 4))
        .select(*IMBALANCE_COLUMNS)
    )


# Row order of a département's monthly series: month (NULL last), then the measures.
EVOLUTION_ORDER = [
    ("annee_mois", ASC_NULLS_LAST),
    ("nb_alloc", ASC_NULLS_LAST),
    ("nb_od", ASC_NULLS_LAST),
    ("nb_reprises", ASC_NULLS_LAST),
]


def monthly_evolution(claimant_rate_df: DataFrame, offer_density_df: DataFrame, dim: DataFrame) -> DataFrame:
    """Monthly claimant series with offer density and change from the previous row."""
    from pyspark.sql.window import Window

    keys = ["annee_mois", "code_departement", "nb_alloc", "nb_od", "nb_reprises", "taux_chomage_indemnise", "population_active"]
    grouped = _claimant_groups_with_offers(claimant_rate_df, keys, offers_per_month(offer_density_df))
    series = Window.partitionBy("code_departement").orderBy(*[order_column(c, d) for c, d in EVOLUTION_ORDER])
    previous = F.lag("nb_alloc").over(series)
    return (
        _with_territory(grouped.withColumnRenamed("_offers", "nb_offres_collectees"), dim)
        .withColumn(
            "offres_pour_1000_actifs", safe_ratio(F.col("nb_offres_collectees"), F.col("population_active"), 1000, 4)
        )
        .withColumn("nb_alloc_mois_precedent", previous)
        .withColumn("evolution_alloc_pct", percent_change(F.col("nb_alloc"), F.col("nb_alloc_mois_precedent")))
        .select(*EVOLUTION_COLUMNS)
    )


def territory_snapshot(claimant_rate_df: DataFrame, offer_density_df: DataFrame, dim: DataFrame) -> DataFrame:
    """Latest state of each département.

    The claimant row of the latest month (a NULL month counting as the
    latest; ties to the greatest nb_alloc, nb_indemnises, depense, NULL
    last) meets the offer total of the département's own latest offer month;
    the two months may differ.
    """
    latest_claims = first_per_key(
        claimant_rate_df,
        ["code_departement"],
        [
            ("annee_mois", DESC_NULLS_FIRST),
            ("nb_alloc", DESC_NULLS_LAST),
            ("nb_indemnises", DESC_NULLS_LAST),
            ("depense", DESC_NULLS_LAST),
        ],
    )
    offer_totals = offer_density_df.groupBy("code_departement", "date").agg(
        F.sum("nb_offres_collectees").cast("bigint").alias("nb_offres_dernier_mois")
    )
    latest_offers = first_per_key(offer_totals, ["code_departement"], [("date", DESC_NULLS_FIRST)]).select(
        "code_departement", "nb_offres_dernier_mois"
    )
    return (
        _with_territory(latest_claims, dim)
        .withColumnRenamed("annee_mois", "derniere_periode")
        .join(latest_offers, "code_departement", "left")
        .select(*SNAPSHOT_COLUMNS)
    )


def _holds_snapshot_stores(spark: SparkSession, root: str | None) -> bool:
    """True when ``root`` holds per-feed snapshot stores rather than ``<table>.parquet`` tables."""
    if root is None:
        return False
    jvm = spark._jvm
    fs = jvm.org.apache.hadoop.fs.Path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{BENEFITS.table}.parquet")):
        return False
    return fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{BENEFITS.name}"))


class FeedModels:
    """Staging tables and models of one tables folder, built lazily and shared.

    ``deliveries`` is ``"latest"`` (one snapshot per feed, the default) or
    ``"all"`` (every delivery of the append-only raw layer, as delivered).
    Any staging table can be supplied ready-made through ``overrides``, for
    instance when a build reads the tables it has just written.  With
    ``snapshot_store`` (detected when not given), ``root`` holds one
    snapshot store per feed (``<root>/<feed>/snapshot=...``) and the latest
    delivery is found from folder names alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        deliveries: str = LATEST,
        overrides: dict[str, DataFrame] | None = None,
        snapshot_store: bool | None = None,
    ):
        self.spark = spark
        self.root = root
        self.deliveries = deliveries
        self.overrides = dict(overrides or {})
        self.snapshot_store = _holds_snapshot_stores(spark, root) if snapshot_store is None else snapshot_store

    @classmethod
    def staged(
        cls, spark: SparkSession, root: str, out_dir: str, deliveries: str = LATEST, specs: Sequence[FeedSpec] = MONTHLY_FEEDS
    ) -> "FeedModels":
        """Models over the staging tables of the JSON feeds ``specs``, written once to ``out_dir``.

        Several models read the same staging table; writing staging first
        parses every JSON record once, and the models scan Parquet.  The
        census staging is a column projection of Parquet and stays lazy.
        """
        from labourlens.plans.staging import write_staging

        lazy = cls(spark, root, deliveries)
        overrides = {}
        for spec in specs:
            name = f"stg_{spec.name}"
            overrides[name], _ = write_staging(
                lazy.raw(spec.table), spec, f"{out_dir}/{name}", f"{out_dir}/quarantine_{spec.name}"
            )
        return cls(spark, root, deliveries, overrides)

    def raw(self, table: str, deliveries: str | None = None) -> DataFrame:
        which = deliveries or self.deliveries
        if self.snapshot_store:
            feed = {t: f for f, t in RAW_TABLES.items()}[table]
            store = f"{self.root.rstrip('/')}/{feed}"
            if which == LATEST:
                return latest_snapshot(self.spark, store)
            return self.spark.read.option("basePath", store).parquet(store).drop("snapshot", "delivery")
        if which == LATEST:
            return latest_delivery_of_table(self.spark, self.root, table)
        return select_deliveries(read_table(self.spark, self.root, table), which)

    def _get(self, name: str, build):
        if name in self.overrides:
            return self.overrides[name]
        return build()

    @cached_property
    def stg_benefits(self) -> DataFrame:
        return self._get("stg_benefits", lambda: stage_feed(self.raw(BENEFITS.table), BENEFITS))

    @cached_property
    def stg_offers(self) -> DataFrame:
        return self._get("stg_offers", lambda: stage_feed(self.raw(OFFERS.table), OFFERS))

    @cached_property
    def stg_jobseekers(self) -> DataFrame:
        return self._get("stg_jobseekers", lambda: stage_feed(self.raw(JOBSEEKERS.table), JOBSEEKERS))

    @cached_property
    def stg_population(self) -> DataFrame:
        return self._get("stg_population", lambda: stage_census(self.raw(CENSUS_TABLE)))

    @cached_property
    def stg_text_months(self) -> DataFrame:
        return self._get("stg_text_months", lambda: stage_feed(self.raw(BENEFITS.table), BENEFITS, months_as_text=True))

    def quarantine(self, spec) -> DataFrame:
        return quarantine_records(self.raw(spec.table), spec)

    @cached_property
    def active_population(self) -> DataFrame:
        return self._get("active_population", lambda: active_population(self.stg_population))

    @cached_property
    def claimant_rate(self) -> DataFrame:
        return self._get("claimant_rate", lambda: claimant_rate(self.stg_benefits, self.active_population))

    @cached_property
    def offer_density(self) -> DataFrame:
        return self._get("offer_density", lambda: offer_density(self.stg_offers, self.active_population))

    @cached_property
    def dim_territory(self) -> DataFrame:
        return self._get("dim_territory", lambda: dim_territory(self.stg_offers))

    @cached_property
    def dim_age_band(self) -> DataFrame:
        return self._get("dim_age_band", lambda: dim_age_band(self.stg_population))

    @cached_property
    def territory_snapshot(self) -> DataFrame:
        return self._get(
            "territory_snapshot",
            lambda: territory_snapshot(self.claimant_rate, self.offer_density, self.dim_territory),
        )

    @cached_property
    def imbalance_score(self) -> DataFrame:
        return self._get(
            "imbalance_score", lambda: imbalance_score(self.claimant_rate, self.offer_density, self.dim_territory)
        )

    @cached_property
    def monthly_evolution(self) -> DataFrame:
        return self._get(
            "monthly_evolution",
            lambda: monthly_evolution(self.claimant_rate, self.offer_density, self.dim_territory),
        )
