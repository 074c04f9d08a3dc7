"""Physical plans of the core queries: pushdown, no cartesian products, no Python, bounded top-1."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import raw_records
from labourlens.feeds import OFFERS
from labourlens.plans import analytics, quality
from labourlens.plans.models import FeedModels
from labourlens.sources.raw import latest_delivery_of_table, read_table

# Cartesian products, Python evaluation, and single-partition exchanges (an
# unpartitioned window or a global sort would gather every row in one task).
FORBIDDEN = (
    "CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF",
    "SinglePartition",
)


def plan_text(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def models(spark, sf001):
    return FeedModels(spark, sf001)


@pytest.mark.parametrize(
    "name",
    ["stg_benefits", "stg_offers", "stg_population", "active_population", "claimant_rate", "offer_density",
     "dim_territory", "territory_snapshot", "imbalance_score", "monthly_evolution"],
)
def test_core_plans_stay_in_the_jvm_without_cartesian_products(models, name):
    text = plan_text(getattr(models, name))
    for operator in FORBIDDEN:
        assert operator not in text, f"{name} plans {operator}"


def test_latest_delivery_filter_reaches_the_scan(models):
    text = plan_text(models.stg_offers)
    assert "PushedFilters: [IsNotNull(delivery_id), EqualTo(delivery_id," in text
    # Only the two columns the typing needs are read.
    assert "ReadSchema: struct<delivery_id:bigint,raw_data:string>" in text


def test_each_record_is_parsed_once(models):
    text = plan_text(models.stg_benefits)
    assert text.count("json_tuple(") == 1
    assert "from_json" not in text


def test_top_one_per_key_limits_rows_before_the_shuffle(models):
    tree = plan_text(models.dim_territory).split("\n\n")[0].splitlines()
    shuffle = next(i for i, line in enumerate(tree) if "Exchange" in line)
    # A partial limit below the shuffle (map side) and the final one above it.
    assert any("WindowGroupLimit" in line for line in tree[shuffle + 1:])
    assert any("WindowGroupLimit" in line for line in tree[:shuffle])


@pytest.mark.parametrize(
    "build",
    [
        lambda m: analytics.rate_rank_per_month(m.imbalance_score),
        lambda m: analytics.imbalance_top_k(m.imbalance_score),
        lambda m: analytics.rolling_12m_offers(m.offer_density),
        lambda m: analytics.population_age_pyramid(m.stg_population),
        lambda m: analytics.yoy_claimant_change(m.stg_benefits),
    ],
)
def test_analysis_windows_are_partitioned(models, build):
    text = plan_text(build(models))
    for operator in FORBIDDEN:
        assert operator not in text


def test_census_aggregation_combines_map_side(models):
    text = plan_text(analytics.census_geo_levels(models.stg_population))
    assert "partial_count" in text or "partial_" in text


def test_checks_of_a_table_share_their_scans(spark, sf001):
    offers = read_table(spark, sf001, OFFERS.table).selectExpr(
        "file_path AS type_d_emploi", "file_path AS type_d_offre_d_emploi", "delivery_id AS code_departement", "delivery_id AS date",
        "delivery_id AS departement", "delivery_id AS nombre_d_offres_d_emploi", "file_path AS qualification",
    )
    scans = lambda frame: frame._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("FileScan")
    assert scans(quality.table_checks("stg_offers", offers)) == 2
    assert scans(quality.frequencies(offers, ["type_d_emploi", "type_d_offre_d_emploi", "qualification"])) == 1


def test_the_latest_delivery_is_looked_up_again_when_a_file_changes(spark, tmp_path):
    path = f"{tmp_path}/offer_records.parquet"
    latest = lambda: latest_delivery_of_table(spark, str(tmp_path), "offer_records").select("delivery_id").distinct().collect()
    for delivery in (1, 2, 3):
        raw_records(spark, [{"a": 1}], delivery, dt.datetime(2024, delivery, 1)).write.mode("append" if delivery < 3 else "overwrite").parquet(path)
        assert [r[0] for r in latest()] == [delivery] == [r[0] for r in latest()]
