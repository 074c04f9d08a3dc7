"""The declared data checks of the feed tables, and the quality report.

The checks are bound to the tables by name.  ``table_checks`` runs every
check declared for one table and returns one report row per check instance
(``table_name, check_name, column_name, n_violations, passed``); the quality
report is the union over all tables.  A table's checks share one or two
aggregations, so the report never moves the checked rows themselves.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourlens.feeds import ACCEPTED_VALUES
from labourlens.operators import quality as q
from labourlens.operators.relational import value_frequencies as frequencies
from labourlens.plans.models import EVOLUTION_ORDER

# Columns each table declares required (never NULL).
REQUIRED_COLUMNS = {
    "stg_benefits": ["annee_mois", "code_departement", "departement", "nb_alloc", "nb_indemnises", "region"],
    "stg_jobseekers": ["age_detaille", "categorie", "date", "nombre_de_demandeurs_d_emploi"],
    "stg_offers": ["code_departement", "date", "departement", "nombre_d_offres_d_emploi", "type_d_offre_d_emploi"],
    "stg_population": ["age", "geo", "rp_measure", "sex", "time_period", "obs_value_niveau"],
    "claimant_rate": ["annee_mois", "code_departement"],
    "offer_density": ["date", "code_departement", "nb_offres_collectees"],
    "dim_territory": ["code_departement", "departement", "region"],
    "dim_age_band": ["code_tranche_age", "libelle_tranche_age"],
    "territory_snapshot": ["code_departement"],
    "imbalance_score": ["annee_mois", "code_departement"],
    "monthly_evolution": ["annee_mois", "code_departement"],
}

# Keys that must be unique.
UNIQUE_COLUMNS = {
    "dim_territory": ["code_departement"],
    "dim_age_band": ["code_tranche_age"],
    "territory_snapshot": ["code_departement"],
}

# Plausible claimant rate in percent, both bounds included.
RATE_LOW, RATE_HIGH = 0.0, 50.0
# Départements a territory snapshot must cover.
MIN_TERRITORIES = 96

# Columns the frequency profile covers.
PROFILED_COLUMNS = (
    ("stg_jobseekers", "categorie"),
    ("stg_offers", "type_d_offre_d_emploi"),
    ("stg_offers", "type_d_emploi"),
    ("stg_offers", "qualification"),
    ("stg_population", "age"),
    ("stg_population", "sex"),
    ("stg_population", "rp_measure"),
)

REPORT_SCHEMA = "table_name string, check_name string, column_name string, n_violations bigint, passed boolean"

# Tables in build order; the checks run on each after it is built.
CHECKED_TABLES = (
    "stg_benefits", "stg_offers", "stg_jobseekers", "stg_population", "claimant_rate", "offer_density",
    "dim_territory", "dim_age_band", "territory_snapshot", "imbalance_score", "monthly_evolution",
)


def rate_range_violations(claimant_rate: DataFrame, low: float = RATE_LOW, high: float = RATE_HIGH) -> DataFrame:
    """Claimant-rate rows whose rate lies outside [low, high]."""
    return q.check_range(claimant_rate, "taux_chomage_indemnise", low, high).select(
        "annee_mois", "code_departement", "nb_alloc", "population_active", "taux_chomage_indemnise"
    )


def negative_scores(imbalance: DataFrame) -> DataFrame:
    """Imbalance rows with a negative score."""
    return q.check_non_negative(imbalance, "score_desequilibre").select(
        "annee_mois", "code_departement", "nb_alloc", "nb_offres", "score_desequilibre"
    )


def coverage_error(snapshot: DataFrame, minimum: int = MIN_TERRITORIES) -> DataFrame:
    """``erreur = 1`` when the snapshot covers fewer than ``minimum`` départements."""
    return q.check_coverage(snapshot, "code_departement", minimum)


def month_gaps(evolution: DataFrame) -> DataFrame:
    """Monthly series rows that follow a gap of more than one month."""
    return q.check_month_gaps(evolution, "code_departement", "annee_mois", EVOLUTION_ORDER)


def unknown_territories(stg_benefits: DataFrame, dim: DataFrame) -> DataFrame:
    """Benefits territory codes the territory dimension does not know."""
    return q.check_relationships(stg_benefits, "code_departement", dim, "code_departement").select(
        "code_departement", "n_rows"
    )


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every required column: ``table_name, column_name, n_null``."""
    parts = []
    for name, columns in REQUIRED_COLUMNS.items():
        counts = tables[name].agg(*[q.null_count(c).alias(c) for c in columns])
        parts.append(
            counts.unpivot([], columns, "column_name", "n_null").select(
                F.lit(name).alias("table_name"), "column_name", F.col("n_null").cast("bigint")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def repeated_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated non-NULL key values: ``table_name, column_name, value, n_rows``."""
    parts = [
        q.check_unique(tables[name], column).select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "value", "n_rows"
        )
        for name, columns in UNIQUE_COLUMNS.items()
        for column in columns
    ]
    return reduce(DataFrame.unionByName, parts)


def _is_unaccepted(table: str) -> Column:
    """True for a value frequency of ``table`` that its column's code list lacks; NULL passes."""
    lists = {column: values for name, column, values in ACCEPTED_VALUES if name == table}
    allowed = reduce(lambda found, c: found.when(F.col("column_name") == c, F.col("value").isin(*lists[c])), lists, F.when(F.lit(False), True))
    return F.col("value").isNotNull() & ~F.coalesce(allowed, F.lit(True))


def _per_table(pairs: Iterable[tuple[str, str]]) -> dict[str, list[str]]:
    columns: dict[str, list[str]] = {}
    for table, column in pairs:
        columns.setdefault(table, []).append(column)
    return columns


def unaccepted_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Values outside the declared code lists: ``table_name, column_name, value, n_records``."""
    parts = [
        frequencies(tables[name], columns).where(_is_unaccepted(name)).select(F.lit(name).alias("table_name"), "column_name", "value", "n_records")
        for name, columns in _per_table((table, column) for table, column, _ in ACCEPTED_VALUES).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def value_frequencies(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per value of each coded column, NULL included."""
    parts = [
        frequencies(tables[name], columns).select(F.lit(name).alias("table_name"), "column_name", "value", "n_records")
        for name, columns in _per_table(PROFILED_COLUMNS).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _report_rows(table: str, counted: DataFrame, counts: dict[tuple[str, str | None], Column]) -> DataFrame:
    """Report rows from one aggregation of ``counted`` with a violation count for each (check, column)."""
    totals = counted.agg(*[count.cast("bigint").alias(f"c{k}") for k, count in enumerate(counts.values())])
    rows = [
        F.struct(F.lit(check).alias("check_name"), F.lit(column).cast("string").alias("column_name"), F.col(f"c{k}").alias("n_violations"))
        for k, (check, column) in enumerate(counts)
    ]
    return totals.select(F.inline(F.array(*rows))).select(
        F.lit(table).alias("table_name"), "check_name", "column_name", "n_violations", (F.col("n_violations") == 0).alias("passed")
    )


def table_checks(name: str, df: DataFrame) -> DataFrame | None:
    """Report rows of every check declared for table ``name`` (None if it has none).

    All checks that look at single rows share one pass over the table, and those that
    compare values share another.
    """
    counts: dict[tuple[str, str | None], Column] = {("check_not_null", c): q.null_count(c) for c in REQUIRED_COLUMNS.get(name, [])}
    if name == "claimant_rate":
        rate = F.col("taux_chomage_indemnise")
        counts["check_rate_range", "taux_chomage_indemnise"] = F.count_if((rate < RATE_LOW) | (rate > RATE_HIGH))
    if name == "imbalance_score":
        counts["check_non_negative", "score_desequilibre"] = F.count_if(F.col("score_desequilibre") < 0)
    if name == "territory_snapshot":
        counts["check_coverage", None] = (F.count_distinct("code_departement") < MIN_TERRITORIES).cast("int")
    if name == "monthly_evolution":
        df = q.with_month_gaps(df, "code_departement", "annee_mois", EVOLUTION_ORDER)
        counts["check_month_gaps", None] = F.count_if(F.col("ecart_mois") > 1)
    parts = [_report_rows(name, df, counts)] if counts else []

    unique = UNIQUE_COLUMNS.get(name, [])
    listed = [column for table, column, _ in ACCEPTED_VALUES if table == name]
    if unique or listed:
        of = lambda column: F.col("column_name") == column
        repeated = F.col("value").isNotNull() & (F.col("n_records") > 1)
        values = {("check_unique", c): F.count_if(of(c) & repeated) for c in unique}
        values |= {("check_accepted_values", c): F.count_if(of(c) & _is_unaccepted(name)) for c in listed}
        parts.append(_report_rows(name, frequencies(df, list(dict.fromkeys(unique + listed))), values))
    return reduce(DataFrame.unionByName, parts) if parts else None


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts of every declared check over the built tables."""
    parts = [table_checks(name, tables[name]) for name in CHECKED_TABLES]
    return reduce(DataFrame.unionByName, [p for p in parts if p is not None])
