"""Forecast of benefit claimants per département, for the twelve months after an origin.

The départements move together, so the forecast has two parts: each one's own level,
from the median of its recent months, and the path of the national index, from the
median monthly change of all départements.  Single wrong figures change neither.
Several paths are tried, and the figure of a year ago; what would have done best a
year before the origin is used, with the errors that it made then as its range.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labourlens.plans.indicators import monthly_claimants

YEAR = 12
#: Months from which a département's level is taken.
LEVEL_MONTHS = 6
#: A figure this many times above or below the level is taken for an error of the feed.
SPIKE = 4.0
#: Share of cases that the range around a forecast is meant to hold.
HELD = 0.8
#: Relative range where no earlier forecast can be judged.
FIRST_RANGE = 0.25
#: Earlier months whose changes explain the next one, for each way to carry the national index on.
PATHS = {"steady": (), "cycle": (1, 2), "season": (1, 2, 12)}
OWN = "year_ago"


def carry_on(changes: np.ndarray, lags: tuple[int, ...], months: int = YEAR) -> np.ndarray:
    """Sum of the next ``months`` changes, each a linear function of those ``lags`` before it."""
    if not lags or len(changes) < max(lags) + 2 * len(lags) + 1:
        return np.zeros(months)
    deepest = max(lags)
    known = np.column_stack([np.ones(len(changes) - deepest), *[changes[deepest - lag : len(changes) - lag] for lag in lags]])
    weights = np.linalg.lstsq(known, changes[deepest:], rcond=1e-6)[0]
    carried = list(changes)
    for _ in range(months):
        following = weights[0] + sum(w * carried[-lag] for w, lag in zip(weights[1:], lags))
        carried.append(float(np.clip(following, changes.min(), changes.max())))
    return np.cumsum(carried[len(changes) :])


def claimants_forecast(stg_benefits: DataFrame) -> DataFrame:
    """Forecasts from the last known month and from the one a year earlier, with an 80 % range.

    A département is forecast if it has a figure in the year that ends at the
    origin.  No forecast, choice or range uses figures after the origin.
    """
    spark = stg_benefits.sparkSession
    figures = monthly_claimants(stg_benefits).where("nb_alloc IS NOT NULL").select(
        "code_departement", (F.year("annee_mois") * YEAR + F.month("annee_mois") - 1).alias("month"), F.col("nb_alloc").cast("double").alias("figure")
    )
    before = F.max("figure").over(Window.partitionBy("code_departement").orderBy("month").rangeBetween(-1, -1))
    change = F.when((F.col("figure") > 0) & (before > 0), F.ln(F.col("figure") / before))
    # One number for each month of the feed.
    monthly = {r["month"]: r["change"] or 0.0 for r in figures.withColumn("change", change).groupBy("month").agg(F.median("change").alias("change")).collect()}
    first, last = min(monthly, default=0), max(monthly, default=0)
    changes = np.array([monthly.get(m, 0.0) for m in range(first + 1, last + 1)])
    index = np.concatenate([[0.0], np.cumsum(changes)])
    origins = [o for o in (last, last - YEAR, last - 2 * YEAR) if o >= first]
    paths = [
        (origin, origin + 1 + k, name, float(index[origin - first] + step))
        for origin in origins
        for name, lags in PATHS.items()
        for k, step in enumerate(carry_on(changes[: origin - first], lags))
    ]
    paths = spark.createDataFrame(paths, "origin int, month int, method string, index double")
    national = spark.createDataFrame([(first + k, float(v)) for k, v in enumerate(index)], "month int, index double")

    known = figures.join(national, "month").withColumn("origin", F.explode(F.array(*[F.lit(o) for o in origins])))
    recent = known.where((F.col("month") <= F.col("origin")) & (F.col("month") > F.col("origin") - YEAR))
    above = F.when(F.col("figure") > 0, F.ln("figure") - F.col("index"))
    near = F.when(F.col("month") > F.col("origin") - LEVEL_MONTHS, above)
    levels = recent.groupBy("code_departement", "origin").agg(F.coalesce(F.median(near), F.median(above)).alias("level"))
    # A département whose figures are all 0 stays there.
    value = F.coalesce(F.exp(F.col("level") + F.col("index")), F.lit(0.0))
    made = levels.join(paths, "origin").select("origin", "month", "code_departement", "method", value.alias("value"))
    year_ago = figures.select("code_departement", (F.col("month") + YEAR).alias("month"), F.col("figure").alias("old"))
    own = made.where(F.col("method") == "steady").join(year_ago, ["code_departement", "month"], "left")
    plausible = F.col("old").between(F.col("value") / SPIKE, F.col("value") * SPIKE)
    made = made.unionByName(own.select("origin", "month", "code_departement", F.lit(OWN).alias("method"), F.when(plausible, F.col("old")).otherwise(F.col("value")).alias("value")))

    error = F.abs(F.col("value") - F.col("figure")) / F.col("figure")
    judged = made.join(figures.where("figure > 0"), ["code_departement", "month"]).groupBy("origin", "method")
    scores = judged.agg(F.median(error).alias("error"), F.percentile(error, F.lit(HELD)).alias("range"))
    best = scores.groupBy((F.col("origin") + YEAR).alias("origin")).agg(F.min_by(F.struct("method", "range"), F.struct("error", "method")).alias("best"))
    chosen = made.join(best, "origin", "left").where(F.col("method") == F.coalesce("best.method", F.lit("steady")))
    spread = 1 + F.coalesce("best.range", F.lit(FIRST_RANGE))
    month = lambda number: F.make_date(F.floor(F.col(number) / YEAR).cast("int"), F.col(number) % YEAR + 1, F.lit(1))
    return chosen.where(F.col("origin") > last - 2 * YEAR).select(
        month("origin").alias("origine"),
        month("month").alias("annee_mois"),
        "code_departement",
        F.col("value").alias("nb_alloc_prevu"),
        (F.col("value") / spread).alias("borne_basse"),
        (F.col("value") * spread).alias("borne_haute"),
    )
