"""Analyses built on the staging tables and marts.

Each function takes the DataFrames it reads and returns a DataFrame; none
collects data to the driver.  Windows are partitioned by month or by
département, after aggregation, so a partition holds at most one row per
département-month; aggregations combine map-side, so a hot territory
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labourlens.feeds import (
    CONTRACT_TOTAL,
    JOBSEEKER_CATEGORIES,
    OFFERS_COLLECTED,
    OFFERS_FILLED,
    STANDARD_AGE_BANDS,
)
from labourlens.functions.numeric import percent_change, round_half_up, safe_ratio

_MONEY = "decimal(38,10)"


def _exact_sum(column: str) -> Column:
    """Sum of a double column through decimals, so the result does not depend on row order."""
    return F.sum(F.col(column).cast(_MONEY)).cast("double")


def regional_monthly_rollup(imbalance: DataFrame) -> DataFrame:
    """Claimants, offers, population and claimant rate per region and month."""
    both = F.col("nb_alloc").isNotNull() & F.col("population_active").isNotNull()
    rolled = imbalance.groupBy("code_region", "region", "annee_mois").agg(
        F.countDistinct("code_departement").alias("n_departements"),
        F.sum("nb_alloc").cast("bigint").alias("nb_alloc"),
        F.sum("nb_offres").cast("bigint").alias("nb_offres"),
        F.sum("population_active").alias("population_active"),
        F.sum(F.when(both, F.col("nb_alloc"))).alias("_alloc_with_pop"),
        F.sum(F.when(both, F.col("population_active"))).alias("_pop_with_alloc"),
    )
    return rolled.select(
        "code_region",
        "region",
        "annee_mois",
        "n_departements",
        "nb_alloc",
        "nb_offres",
        "population_active",
        safe_ratio(F.col("_alloc_with_pop"), F.col("_pop_with_alloc"), 100, 2).alias("taux_region"),
    )


def imbalance_top_k(imbalance: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the k départements with the highest imbalance score."""
    ranked = imbalance.where(F.col("score_desequilibre").isNotNull() & F.col("annee_mois").isNotNull())
    window = Window.partitionBy("annee_mois").orderBy(
        F.col("score_desequilibre").desc(), F.col("code_departement").asc_nulls_last(), F.col("nb_alloc").desc_nulls_last()
    )
    return (
        ranked.withColumn("rank_in_month", F.row_number().over(window))
        .where(F.col("rank_in_month") <= k)
        .select(
            "annee_mois",
            F.col("rank_in_month").cast("int").alias("rank_in_month"),
            "code_departement",
            "departement",
            "nb_alloc",
            "nb_offres",
            "score_desequilibre",
        )
    )


def rate_rank_per_month(imbalance: DataFrame) -> DataFrame:
    """Rank départements by claimant rate within each month (ties share a rank)."""
    rows = imbalance.where(F.col("taux_chomage_indemnise").isNotNull() & F.col("annee_mois").isNotNull())
    by_rate = Window.partitionBy("annee_mois").orderBy(F.col("taux_chomage_indemnise").desc())
    month = Window.partitionBy("annee_mois")
    ranked = rows.withColumn("rank_in_month", F.rank().over(by_rate).cast("int")).withColumn(
        "n_in_month", F.count(F.lit(1)).over(month).cast("bigint")
    )
    percentile = F.when(F.col("n_in_month") == 1, F.lit(1.0)).otherwise(
        safe_ratio(F.col("n_in_month") - F.col("rank_in_month"), F.col("n_in_month") - F.lit(1), 1, 4)
    )
    return ranked.select(
        "annee_mois", "code_departement", "taux_chomage_indemnise", "rank_in_month", "n_in_month",
        percentile.alias("percentile"),
    )


def yoy_claimant_change(stg_benefits: DataFrame) -> DataFrame:
    """Claimants per département and month against the same month a year earlier."""
    monthly = (
        stg_benefits.where(F.col("code_departement").isNotNull() & F.col("annee_mois").isNotNull())
        .distinct()
        .groupBy("code_departement", "annee_mois")
        .agg(F.sum("nb_alloc").cast("bigint").alias("nb_alloc"))
    )
    year_before = monthly.select(
        F.col("code_departement").alias("_code"),
        F.add_months("annee_mois", 12).alias("_month"),
        F.col("nb_alloc").alias("nb_alloc_year_before"),
    )
    condition = (monthly["code_departement"] == year_before["_code"]) & (monthly["annee_mois"] == year_before["_month"])
    return monthly.join(year_before, condition, "left").select(
        "code_departement",
        "annee_mois",
        "nb_alloc",
        "nb_alloc_year_before",
        percent_change(F.col("nb_alloc"), F.col("nb_alloc_year_before")).alias("yoy_pct"),
    )


def _month_index(month: Column) -> Column:
    return F.year(month) * F.lit(12) + F.month(month)


def rolling_12m_offers(offer_density_df: DataFrame) -> DataFrame:
    """Collected offers per département over the trailing twelve calendar months."""
    monthly = (
        offer_density_df.where(F.col("code_departement").isNotNull() & F.col("date").isNotNull())
        .groupBy("code_departement", "date")
        .agg(F.sum("nb_offres_collectees").cast("bigint").alias("nb_offres_mois"))
    )
    trailing = Window.partitionBy("code_departement").orderBy(_month_index(F.col("date"))).rangeBetween(-11, 0)
    return monthly.select(
        "code_departement",
        "date",
        "nb_offres_mois",
        F.sum("nb_offres_mois").over(trailing).cast("bigint").alias("nb_offres_12m"),
        F.count(F.lit(1)).over(trailing).cast("int").alias("n_months"),
    )


def offer_fill_rate(stg_offers: DataFrame) -> DataFrame:
    """Offers filled against offers collected, per département and month."""
    kind = F.col("type_d_offre_d_emploi")
    rows = stg_offers.where(
        F.col("code_departement").isNotNull()
        & F.col("date").isNotNull()
        & F.col("type_d_emploi").isNotNull()
        & (F.col("type_d_emploi") != F.lit(CONTRACT_TOTAL))
        & kind.isin(OFFERS_COLLECTED, OFFERS_FILLED)
    )
    count = F.col("nombre_d_offres_d_emploi")
    totals = rows.groupBy("code_departement", "date").agg(
        F.sum(F.when(kind == F.lit(OFFERS_COLLECTED), count)).cast("bigint").alias("collected"),
        F.sum(F.when(kind == F.lit(OFFERS_FILLED), count)).cast("bigint").alias("filled"),
    )
    return totals.withColumn("fill_rate", safe_ratio(F.col("filled"), F.col("collected"), 1, 4))


def contract_mix(offer_density_df: DataFrame) -> DataFrame:
    """Share of each contract type among collected offers, per département and year."""
    rows = offer_density_df.where(F.col("date").isNotNull() & F.col("code_departement").isNotNull())
    per_type = rows.groupBy("code_departement", F.year("date").alias("annee"), "type_d_emploi").agg(
        F.coalesce(F.sum("nb_offres_collectees"), F.lit(0)).cast("bigint").alias("nb_offres")
    )
    total = F.sum("nb_offres").over(Window.partitionBy("code_departement", "annee"))
    return per_type.select(
        "code_departement",
        F.col("annee").cast("int").alias("annee"),
        "type_d_emploi",
        "nb_offres",
        safe_ratio(F.col("nb_offres"), total, 1, 4).alias("share"),
    )


def benefit_spend_per_claimant(stg_benefits: DataFrame) -> DataFrame:
    """Yearly benefit spending per paid claimant-month, by département."""
    rows = stg_benefits.where(F.col("code_departement").isNotNull() & F.col("annee_mois").isNotNull()).distinct()
    yearly = rows.groupBy("code_departement", F.year("annee_mois").cast("int").alias("annee")).agg(
        F.countDistinct("annee_mois").alias("n_months"),
        _exact_sum("depense").alias("depense"),
        F.sum("nb_indemnises").cast("bigint").alias("nb_indemnises"),
    )
    return yearly.withColumn(
        "spend_per_claimant_month", safe_ratio(F.col("depense"), F.col("nb_indemnises"), 1, 2)
    ).select("code_departement", "annee", F.col("n_months").cast("bigint"), "depense", "nb_indemnises", "spend_per_claimant_month")


def jobseekers_by_category(stg_jobseekers: DataFrame) -> DataFrame:
    """National jobseekers per month, one column per registration category."""
    rows = stg_jobseekers.where(F.col("date").isNotNull()).distinct()
    count = F.col("nombre_de_demandeurs_d_emploi")
    pivots = [
        F.sum(F.when(F.col("categorie") == F.lit(code), count)).cast("bigint").alias(column)
        for code, column in JOBSEEKER_CATEGORIES
    ]
    return rows.groupBy("date", "type_de_donnees", "champ", "age_detaille").agg(*pivots)


def jobseeker_category_consistency(by_category: DataFrame) -> DataFrame:
    """Rows whose category subtotals do not add up (A+B+C vs ABC, ABC+D+E vs ABCDE)."""
    sum_abc = F.col("cat_a") + F.col("cat_b") + F.col("cat_c")
    sum_abcde = F.col("cat_abc") + F.col("cat_d") + F.col("cat_e")
    checked = by_category.withColumn("sum_abc", sum_abc).withColumn("sum_abcde", sum_abcde)
    abc_wrong = F.col("sum_abc").isNotNull() & F.col("cat_abc").isNotNull() & (F.col("cat_abc") != F.col("sum_abc"))
    abcde_wrong = (
        F.col("sum_abcde").isNotNull() & F.col("cat_abcde").isNotNull() & (F.col("cat_abcde") != F.col("sum_abcde"))
    )
    return checked.where(abc_wrong | abcde_wrong).select(
        "date", "type_de_donnees", "champ", "age_detaille", "cat_abc", "sum_abc", "cat_abcde", "sum_abcde"
    )


def population_age_pyramid(stg_population: DataFrame) -> DataFrame:
    """Population by territory, year, standard age band and sex, with each cell's share."""
    rows = stg_population.where(
        (F.col("rp_measure") == F.lit("POP")) & F.col("sex").isin("M", "F") & F.col("age").isin(*STANDARD_AGE_BANDS)
    )
    cells = rows.groupBy("geo", "time_period", "age", "sex").agg(F.sum("obs_value_niveau").alias("population"))
    total = F.sum("population").over(Window.partitionBy("geo", "time_period"))
    return cells.select(
        "geo", "time_period", "age", "sex", "population", safe_ratio(F.col("population"), total, 1, 6).alias("share")
    )


def population_yoy_change(population: DataFrame) -> DataFrame:
    """Working-age population against the previous census year, per territory code."""
    previous = population.select(
        F.col("code_departement").alias("_code"),
        (F.col("annee") + F.lit(1)).alias("_year"),
        F.col("population_active").alias("population_previous"),
    )
    condition = (population["code_departement"] == previous["_code"]) & (population["annee"] == previous["_year"])
    return population.join(previous, condition, "left").select(
        "code_departement",
        "annee",
        "population_active",
        "population_previous",
        percent_change(F.col("population_active"), F.col("population_previous")).alias("change_pct"),
    )


def geo_level(geo: Column) -> Column:
    """``departement`` (2 characters, or 3 starting with 97), ``commune`` (5) or ``other``."""
    length = F.char_length(geo)
    return (
        F.when((length == 2) | ((length == 3) & geo.startswith("97")), F.lit("departement"))
        .when(length == 5, F.lit("commune"))
        .otherwise(F.lit("other"))
    )


def census_geo_levels(stg_population: DataFrame) -> DataFrame:
    """Territories and observations per geographic level and year."""
    return (
        stg_population.withColumn("geo_level", geo_level(F.col("geo")))
        .groupBy("geo_level", "time_period")
        .agg(
            F.countDistinct("geo").alias("n_geo"),
            F.count(F.lit(1)).alias("n_observations"),
            F.count(F.when(F.col("obs_value_niveau").isNull(), 1)).alias("n_null_values"),
        )
    )


def commune_rollup_check(population: DataFrame) -> DataFrame:
    """Working-age population summed over communes against the département figure."""
    code = F.col("code_departement")
    level = geo_level(code)
    departements = population.where(level == F.lit("departement")).groupBy("code_departement", "annee").agg(
        F.sum("population_active").alias("population_departement")
    )
    parent = F.when(code.startswith("97"), F.substring(code, 1, 3)).otherwise(F.substring(code, 1, 2))
    communes = (
        population.where(level == F.lit("commune"))
        .groupBy(parent.alias("code_departement"), "annee")
        .agg(
            F.sum("population_active").alias("population_communes"),
            F.countDistinct("code_departement").alias("n_communes"),
        )
    )
    joined = departements.join(communes, ["code_departement", "annee"], "full_outer")
    return joined.select(
        "code_departement",
        "annee",
        "population_departement",
        "population_communes",
        F.coalesce("n_communes", F.lit(0)).cast("bigint").alias("n_communes"),
        (F.col("population_departement") - F.col("population_communes")).alias("gap"),
    )


def claimant_offer_overlap(claimant_rate_df: DataFrame, offer_density_df: DataFrame, dim: DataFrame) -> DataFrame:
    """Per département, months with claimants, offers, both, and claimant months with a rate."""
    claims = (
        claimant_rate_df.where(F.col("code_departement").isNotNull() & F.col("annee_mois").isNotNull())
        .groupBy("code_departement", F.col("annee_mois").alias("month"))
        .agg(F.max(F.col("taux_chomage_indemnise").isNotNull()).alias("_has_rate"))
        .withColumn("_claims", F.lit(True))
    )
    offers = (
        offer_density_df.where(F.col("code_departement").isNotNull() & F.col("date").isNotNull())
        .select("code_departement", F.col("date").alias("month"))
        .distinct()
        .withColumn("_offers", F.lit(True))
    )
    months = claims.join(offers, ["code_departement", "month"], "full_outer")
    has_c = F.coalesce("_claims", F.lit(False))
    has_o = F.coalesce("_offers", F.lit(False))
    per_code = months.groupBy("code_departement").agg(
        F.count(F.when(has_c, 1)).alias("n_claimant_months"),
        F.count(F.when(has_o, 1)).alias("n_offer_months"),
        F.count(F.when(has_c & has_o, 1)).alias("n_both"),
        F.count(F.when(has_c & ~has_o, 1)).alias("n_claimant_only"),
        F.count(F.when(~has_c & has_o, 1)).alias("n_offer_only"),
        F.count(F.when(has_c & F.coalesce("_has_rate", F.lit(False)), 1)).alias("n_claimant_months_with_rate"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )
    known = dim.select("code_departement", F.lit(True).alias("_known")).distinct()
    return per_code.join(known, "code_departement", "left").select(
        "code_departement",
        F.coalesce("_known", F.lit(False)).alias("in_dim_territory"),
        *[F.col(c).cast("bigint").alias(c) for c in (
            "n_claimant_months", "n_offer_months", "n_both", "n_claimant_only", "n_offer_only",
            "n_claimant_months_with_rate")],
        "first_month",
        "last_month",
    )


def territory_name_variants(stg_benefits: DataFrame, stg_offers: DataFrame, dim: DataFrame) -> DataFrame:
    """Every spelling of each département name and region, per source, with its row count."""
    def spellings(df: DataFrame, source: str) -> DataFrame:
        return df.where(F.col("code_departement").isNotNull()).select(
            "code_departement", F.lit(source).alias("source"), "departement", "region"
        )

    counted = (
        spellings(stg_benefits, "benefits")
        .unionByName(spellings(stg_offers, "offers"))
        .groupBy("code_departement", "source", "departement", "region")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    names = dim.select("code_departement", F.col("departement").alias("_dim_name"))
    return counted.join(names, "code_departement", "left").select(
        "code_departement",
        "source",
        "departement",
        "region",
        "n_rows",
        F.coalesce(F.col("departement") == F.col("_dim_name"), F.lit(False)).alias("is_dimension_name"),
    )


def rate_alert(snapshot: DataFrame, threshold: float = 12.0) -> DataFrame:
    """Départements whose latest claimant rate exceeds ``threshold``, highest first."""
    rate = F.col("taux_chomage_indemnise")
    message = F.concat(F.col("departement"), F.lit(": "), F.format_string("%.1f", round_half_up(rate, 1)), F.lit("%"))
    return (
        snapshot.where(rate > F.lit(float(threshold)))
        .select("departement", "taux_chomage_indemnise", message.alias("message"))
        .orderBy(rate.desc(), F.col("departement").asc_nulls_last())
    )


def year_slice(stg_offers: DataFrame, stg_text_months: DataFrame, stg_population: DataFrame, year: int = 2021) -> DataFrame:
    """One data year of three feeds, whether the month is a date, a month text or a period."""
    y = str(year)
    offers = stg_offers.where(F.year("date") == F.lit(year)).select(
        F.lit("offers").alias("feed"),
        F.col("code_departement").alias("code"),
        F.date_format("date", "yyyy-MM-dd").alias("period"),
        F.col("nombre_d_offres_d_emploi").cast("double").alias("value"),
    )
    benefits = stg_text_months.where(F.col("annee_mois").startswith(y)).select(
        F.lit("benefits").alias("feed"),
        F.col("code_departement").alias("code"),
        F.col("annee_mois").alias("period"),
        F.col("nb_alloc").cast("double").alias("value"),
    )
    census = stg_population.where(F.col("time_period").between(F.lit(y), F.lit(y))).select(
        F.lit("census").alias("feed"),
        F.col("geo").alias("code"),
        F.col("time_period").alias("period"),
        F.col("obs_value_niveau").cast("double").alias("value"),
    )
    return offers.unionByName(benefits).unionByName(census)


def benefits_claimant_spikes(stg_benefits: DataFrame, factor: float = 10.0, accuracy: int = 10000) -> DataFrame:
    """Benefits rows whose claimant count is more than ``factor`` times the département's median.

    The benefits feed now and then reports a count about twenty times too
    large; such a row would inflate every rate built on it.  The median of
    each département's non-NULL counts comes from ``percentile_approx``
    (bounded memory per group; exact while a département has fewer rows
    than ``accuracy``), and is joined back on the département code.
    """
    rows = stg_benefits.where(F.col("code_departement").isNotNull() & F.col("nb_alloc").isNotNull())
    medians = rows.groupBy("code_departement").agg(
        F.percentile_approx("nb_alloc", 0.5, accuracy).cast("double").alias("median_nb_alloc")
    )
    flagged = rows.join(medians, "code_departement").where(
        F.col("nb_alloc") > F.lit(float(factor)) * F.col("median_nb_alloc")
    )
    return flagged.select(
        "code_departement",
        "annee_mois",
        "nb_alloc",
        "median_nb_alloc",
        safe_ratio(F.col("nb_alloc"), F.col("median_nb_alloc"), 1, 2).alias("ratio_to_median"),
    )
