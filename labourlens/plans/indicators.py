"""Indicators that explain the series: seasonal adjustment, tension, and what drives a département's figures.

Windows hold one territory's months or one month's territories, after aggregation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labourlens.feeds import ALL_SEXES
from labourlens.functions.numeric import safe_ratio

#: Ages of the national jobseekers feed and the census bands that stand for them.
JOBSEEKER_AGES = {"Moins de 25 ans": "Y15T24", "Entre 25 et 49 ans": "Y25T54", "50 ans ou plus": "Y55T64"}


def _months(month: Column) -> Column:
    """Number of a month, so that neighbours differ by one."""
    return F.year(month) * 12 + F.month(month)


def monthly_claimants(stg_benefits: DataFrame, *others: str) -> DataFrame:
    """The greatest ``nb_alloc`` (and ``others``) of each département and month, neither NULL."""
    known = stg_benefits.where(F.col("code_departement").isNotNull() & F.col("annee_mois").isNotNull())
    return known.groupBy("code_departement", "annee_mois").agg(*[F.max(c).alias(c) for c in ("nb_alloc", *others)])


def claimants_seasonally_adjusted(stg_benefits: DataFrame) -> DataFrame:
    """Monthly claimants per département without the seasonal pattern.

    The trend is the centred mean over twelve months.  A month of the year has as
    its seasonal factor the median ratio of its figures to the trend, scaled so
    that the twelve factors of a département have mean 1.
    """
    series = Window.partitionBy("code_departement").orderBy("_month")
    at = lambda column, offset: F.max(column).over(series.rangeBetween(offset, offset))
    figures = monthly_claimants(stg_benefits).withColumn("_month", _months(F.col("annee_mois")))
    inner = F.sum("nb_alloc").over(series.rangeBetween(-5, 5))
    known = F.count("nb_alloc").over(series.rangeBetween(-6, 6))
    trend = F.when(known == 13, (inner + (at("nb_alloc", -6) + at("nb_alloc", 6)) / 2.0) / 12.0)
    figures = figures.withColumn("tendance", trend).withColumn("_of_year", F.month("annee_mois"))

    ratio = F.when(F.col("tendance") > 0, F.col("nb_alloc") / F.col("tendance"))
    seasons = figures.groupBy("code_departement", "_of_year").agg(F.median(ratio).alias("_season"))
    of_territory = Window.partitionBy("code_departement")
    mean = F.when(F.count("_season").over(of_territory) == 12, F.avg("_season").over(of_territory))
    factors = seasons.withColumn("coefficient_saisonnier", F.try_divide("_season", mean)).drop("_season")
    adjusted = figures.join(factors, ["code_departement", "_of_year"], "left").withColumn(
        "nb_alloc_cvs", F.try_divide(F.col("nb_alloc").cast("double"), F.col("coefficient_saisonnier"))
    )
    before = at("nb_alloc_cvs", -1)
    return adjusted.withColumn("evolution_cvs_pct", F.try_divide(F.col("nb_alloc_cvs") - before, before) * 100).select(
        "code_departement", "annee_mois", "nb_alloc", "tendance", "coefficient_saisonnier", "nb_alloc_cvs", "evolution_cvs_pct"
    )


def jobseekers_per_offer(by_category: DataFrame, offer_density: DataFrame) -> DataFrame:
    """Registered jobseekers per collected offer, nationally by month and age; offers aren't split by age."""
    offers = offer_density.groupBy("date").agg(F.sum("nb_offres_collectees").cast("bigint").alias("nb_offres"))
    return by_category.join(offers, "date", "left").select(
        "date",
        "type_de_donnees",
        "champ",
        "age_detaille",
        "cat_a",
        "cat_abc",
        "nb_offres",
        safe_ratio(F.col("cat_a"), F.col("nb_offres")).alias("demandeurs_a_par_offre"),
        safe_ratio(F.col("cat_abc"), F.col("nb_offres")).alias("demandeurs_abc_par_offre"),
    )


def offers_shift_share(offer_density: DataFrame) -> DataFrame:
    """Yearly change in collected offers, split into national trend, mix of segments and own performance.

    A segment is a contract type with a qualification.  Only départements with
    offers rows in both months count, nationally too; growth from nothing is 0.
    """
    segment = ["type_d_emploi", "qualification"]
    known = offer_density.where(F.col("code_departement").isNotNull() & F.col("date").isNotNull())
    offers, none = F.coalesce("nb_offres_collectees", F.lit(0)).cast("bigint"), F.lit(0).cast("bigint")
    now = known.select("code_departement", "date", *segment, offers.alias("e1"), none.alias("e0"), F.lit(1).alias("now"), F.lit(0).alias("then"))
    then = known.select("code_departement", F.add_months("date", 12).alias("date"), *segment, none, offers, F.lit(0), F.lit(1))
    cells = now.union(then).groupBy("code_departement", "date", *segment).agg(*[F.sum(c).alias(c) for c in ("e1", "e0", "now", "then")])
    here = Window.partitionBy("code_departement", "date")
    cells = cells.withColumn("_both", (F.max("now").over(here) > 0) & (F.max("then").over(here) > 0)).where("_both")

    def growth(*keys: str) -> Column:
        everywhere = Window.partitionBy(*keys)
        return F.coalesce(F.try_divide(F.sum("e1").over(everywhere).cast("double"), F.sum("e0").over(everywhere).cast("double")) - 1, F.lit(0.0))

    cells = cells.withColumn("g", growth("date")).withColumn("s", growth("date", *segment))
    effect = lambda value, name: F.round(F.sum(value), 6).alias(name)
    return cells.groupBy("code_departement", "date").agg(
        F.sum("e1").alias("nb_offres"),
        F.sum("e0").alias("nb_offres_an_avant"),
        (F.sum("e1") - F.sum("e0")).alias("evolution"),
        effect(F.col("e0") * F.col("g"), "effet_national"),
        effect(F.col("e0") * (F.col("s") - F.col("g")), "effet_structure"),
        effect(F.col("e1") - F.col("e0") * (1 + F.col("s")), "effet_local"),
    )


def matching_efficiency(stg_benefits: DataFrame, offer_density: DataFrame) -> DataFrame:
    """How well each département brings claimants back to work, given its claimants and offers.

    Fits ln(returns) = own constant + b ln(claimants) + c ln(offers) over all months
    with positive figures.  The constants drop out of the fit when each département's
    means are taken off, so that five sums over the panel determine b and c.
    """
    offers = offer_density.where(F.col("code_departement").isNotNull()).groupBy("code_departement", F.col("date").alias("annee_mois"))
    panel = monthly_claimants(stg_benefits, "nb_reprises").join(
        offers.agg(F.sum("nb_offres_collectees").alias("offers")), ["code_departement", "annee_mois"]
    )
    logs = {"r": "nb_reprises", "a": "nb_alloc", "o": "offers"}
    panel = panel.where("nb_reprises > 0 AND nb_alloc > 0 AND offers > 0").select(
        "code_departement", *[F.log(F.col(column).cast("double")).alias(name) for name, column in logs.items()]
    )
    own = Window.partitionBy("code_departement")
    panel = panel.withColumn("n_mois", F.count("*").over(own)).where("n_mois > 1")
    away = panel.select(*[(F.col(c) - F.avg(c).over(own)).alias(c) for c in logs])
    product = lambda x, y: F.coalesce(F.sum(F.col(x) * F.col(y)), F.lit(0.0))
    aa, oo, ao, ar, of_r = away.agg(product("a", "a"), product("o", "o"), product("a", "o"), product("a", "r"), product("o", "r")).first()
    determinant = aa * oo - ao * ao
    # Sums below this are rounding errors: the logarithms of two different counts lie further apart.
    determined = min(aa, oo) > 1e-20 and determinant > 1e-10 * aa * oo
    b, c = ((ar * oo - of_r * ao) / determinant, (of_r * aa - ar * ao) / determinant) if determined else (0.0, 0.0)
    constant = F.avg("r") - b * F.avg("a") - c * F.avg("o")
    fitted = panel.where(F.lit(determined)).groupBy("code_departement").agg(F.count("*").alias("n_mois"), constant.alias("f"))
    # One row per département: the mean constant is taken over all of them.
    mean = fitted.agg(F.avg("f")).first()[0]
    return fitted.select(
        "code_departement",
        "n_mois",
        F.lit(b).alias("elasticite_allocataires"),
        F.lit(c).alias("elasticite_offres"),
        F.exp(F.col("f") - F.lit(mean).cast("double")).alias("efficacite"),
    )


def fit_margins(weights: np.ndarray, row_sums: np.ndarray, column_sums: np.ndarray, precision: float = 1e-10) -> np.ndarray:
    """``weights`` times one factor for each row and one for each column, so that both sums match."""
    table = weights.astype(float)
    while True:
        table = table * (row_sums / table.sum(axis=1))[:, None]
        ratio = column_sums / table.sum(axis=0)
        table = table * ratio
        if np.abs(ratio - 1).max() < precision:
            return table


def jobseekers_by_territory(by_category: DataFrame, stg_benefits: DataFrame, stg_population: DataFrame) -> DataFrame:
    """Jobseekers per département, month and age, estimated from claimants, census and national counts.

    Each age adds up to its national count and each département to its share, by
    claimants, of all jobseekers.  A month's départements are one small group.
    """
    ages = list(JOBSEEKER_AGES)
    in_age = lambda column, values, wanted: F.coalesce(F.sum(F.when(F.col(column) == wanted, F.col(values))), F.lit(0)).cast("double")
    counted = by_category.where("type_de_donnees = 'Données brutes' AND champ = 'Territoire entier'")
    national = counted.groupBy(F.col("date").alias("annee_mois")).agg(*[in_age("age_detaille", "cat_abc", a).alias(f"j{k}") for k, a in enumerate(ages)])
    people = stg_population.where(F.col("sex") == ALL_SEXES).groupBy(F.col("geo").alias("code_departement"), F.col("time_period").try_cast("int").alias("_year"))
    people = people.agg(*[in_age("age", "obs_value_niveau", band).alias(f"p{k}") for k, band in enumerate(JOBSEEKER_AGES.values())])
    claimants = monthly_claimants(stg_benefits).withColumn("_year", F.year("annee_mois"))
    cells = claimants.join(people, ["code_departement", "_year"]).join(national, "annee_mois")
    positive = " AND ".join(f"{c} > 0" for c in ("nb_alloc", *[f"{x}{k}" for x in "jp" for k in range(3)]))

    def estimate(month: pd.DataFrame) -> pd.DataFrame:
        totals = month[["j0", "j1", "j2"]].iloc[0].to_numpy()
        claims = month["nb_alloc"].to_numpy(dtype=float)
        table = fit_margins(month[["p0", "p1", "p2"]].to_numpy(), claims / claims.sum() * totals.sum(), totals)
        keys = month[["annee_mois", "code_departement"]].loc[month.index.repeat(3)].reset_index(drop=True)
        return keys.assign(age_detaille=ages * len(month), nb_demandeurs=table.ravel())

    schema = "annee_mois date, code_departement string, age_detaille string, nb_demandeurs double"
    return cells.where(positive).groupBy("annee_mois").applyInPandas(estimate, schema)
