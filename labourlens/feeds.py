"""Declared field lists and code lists of the four feeds.

The schema is dynamic in the raw layer (one JSON text per record) and fixed
from staging on.  Each feed declares its staging columns here, in output
order, with a kind: ``string``, ``long``, ``double`` or ``month``.  Keys that
are not declared stay in the raw record and are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

STRING, LONG, DOUBLE, MONTH = "string", "long", "double", "month"


@dataclass(frozen=True)
class FeedSpec:
    """A monthly JSON feed: its raw table, month key and declared columns."""

    name: str
    table: str
    month_key: str
    fields: tuple[tuple[str, str], ...]
    dropped_keys: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def number_columns(self) -> list[str]:
        return [name for name, kind in self.fields if kind in (LONG, DOUBLE)]

    def kind(self, column: str) -> str:
        return dict(self.fields)[column]


BENEFITS = FeedSpec(
    name="benefits",
    table="benefit_records",
    month_key="annee_mois",
    fields=(
        ("aj_moy", DOUBLE),
        ("annee_mois", MONTH),
        ("code_departement", STRING),
        ("departement", STRING),
        ("depense", DOUBLE),
        ("duree_moy", LONG),
        ("fdd", LONG),
        ("montant_indemnisation_net_tous", DOUBLE),
        ("montant_indemnisation_net_travaille", DOUBLE),
        ("montant_indemnisation_net_travaille_pas", DOUBLE),
        ("nb_alloc", LONG),
        ("nb_indemnises", LONG),
        ("nb_indemnises_aref", LONG),
        ("nb_indemnises_asp", LONG),
        ("nb_od", LONG),
        ("nb_od_ini", LONG),
        ("nb_reprises", LONG),
        ("part_travail", DOUBLE),
        ("part_travail_ind", DOUBLE),
        ("region", STRING),
    ),
    # Geometry fields that the feed's users drop at collection time.
    dropped_keys=("geo_departement", "geo_centre"),
)

OFFERS = FeedSpec(
    name="offers",
    table="offer_records",
    month_key="date",
    fields=(
        ("code_departement", STRING),
        ("code_region", STRING),
        ("date", MONTH),
        ("departement", STRING),
        ("nombre_d_offres_d_emploi", LONG),
        ("qualification", STRING),
        ("region", STRING),
        ("type_d_emploi", STRING),
        ("type_d_offre_d_emploi", STRING),
        ("type_de_donnees", STRING),
    ),
)

JOBSEEKERS = FeedSpec(
    name="jobseekers",
    table="jobseeker_records",
    month_key="date",
    fields=(
        ("age_detaille", STRING),
        ("categorie", STRING),
        ("champ", STRING),
        ("date", MONTH),
        ("nombre_de_demandeurs_d_emploi", LONG),
        ("type_de_donnees", STRING),
    ),
)

MONTHLY_FEEDS = (BENEFITS, OFFERS, JOBSEEKERS)
FEEDS_BY_NAME = {spec.name: spec for spec in MONTHLY_FEEDS}

CENSUS_TABLE = "census_observations"

# Census staging columns and the observation paths they read.
CENSUS_FIELDS = (
    ("age", "dimensions.AGE"),
    ("geo", "dimensions.GEO"),
    ("rp_measure", "dimensions.RP_MEASURE"),
    ("sex", "dimensions.SEX"),
    ("time_period", "dimensions.TIME_PERIOD"),
    ("obs_value_niveau", "measures.OBS_VALUE_NIVEAU.value"),
)

# Raw table of each feed, census included.
RAW_TABLES = {
    "benefits": "benefit_records",
    "offers": "offer_records",
    "jobseekers": "jobseeker_records",
    "census": CENSUS_TABLE,
}

# Offer labels used by the models (exact text, accents included).
OFFERS_COLLECTED = "Offres d'emploi collectées"
OFFERS_FILLED = "Offres d'emploi satisfaites"
CONTRACT_TOTAL = "Total"

# Census age bands summed into the working-age (15 to 64) population, and the
# sex code of the all-sexes total.
WORKING_AGE_BANDS = ("Y15T24", "Y25T54", "Y55T64")
ALL_SEXES = "_T"

# The five standard, non-overlapping age bands.
STANDARD_AGE_BANDS = ("Y_LT15", "Y15T24", "Y25T54", "Y55T64", "Y_GE65")

# Age dimension: code, label, working-age flag, display rank.  Any other
# code is labelled with itself, not working age, rank 99.
AGE_BANDS = (
    ("Y_LT15", "Moins de 15 ans", False, 1),
    ("Y15T24", "15 à 24 ans", True, 2),
    ("Y25T54", "25 à 54 ans", True, 3),
    ("Y55T64", "55 à 64 ans", True, 4),
    ("Y_GE65", "65 ans et plus", False, 5),
)
OTHER_AGE_RANK = 99

# Declared code lists (accepted values): (staging table, column, values).
ACCEPTED_VALUES = (
    ("stg_jobseekers", "categorie", ("A", "B", "C", "D", "E", "ABC", "ABCDE")),
    ("stg_offers", "type_d_offre_d_emploi", ("Offres d'emploi collectées", "Offres d'emploi satisfaites")),
    (
        "stg_offers",
        "type_d_emploi",
        (
            "Emplois durables (plus de 6 mois)",
            "Emplois temporaires (1 à 6 mois)",
            "Emplois occasionnels (moins d'1 mois)",
            "Total",
        ),
    ),
    (
        "stg_population",
        "age",
        ("Y_LT15", "Y15T24", "Y25T54", "Y55T64", "Y_GE65", "Y_LT20", "Y20T64", "Y25T39", "Y40T54", "Y65T79", "Y_GE80", "_T"),
    ),
    ("stg_population", "sex", ("M", "F", "T", "_T")),
)

# Registration categories of the jobseekers feed and their pivot columns.
JOBSEEKER_CATEGORIES = (
    ("A", "cat_a"),
    ("B", "cat_b"),
    ("C", "cat_c"),
    ("D", "cat_d"),
    ("E", "cat_e"),
    ("ABC", "cat_abc"),
    ("ABCDE", "cat_abcde"),
)
