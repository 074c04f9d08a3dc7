"""Live collection runs against made-up services."""

from __future__ import annotations

import datetime as dt
import json
import re
import tempfile

from labourlens.plans import publication
from labourlens.sinks.tableset import TableSet
from labourlens.sources.collect import RUNS_SCHEMA, collect_answers


def collect(spark, connect, *runs, root=None):
    """Answers and report of runs ``(run_id, feed, year)``."""
    tables = TableSet(spark, root or tempfile.mkdtemp(prefix="labourlens-run-"))
    table = spark.createDataFrame([(run, feed, dt.datetime(year, 3, 1)) for run, feed, year in runs], RUNS_SCHEMA)
    answers = collect_answers(tables, table, connect, parallel=2, wait=0.0)
    report = publication.publish_collections(tables, table, answers)
    outcomes = {r["run_id"]: (r["outcome"], r["n_records"], r["failed_year"], r["reason"]) for r in report.collect()}
    return tables, answers, outcomes


def offers_service(broken_count: int | None = None):
    """150 offers in 1996 and none in other years; the second page is refused once."""

    def connect(run_id, feed):
        refused = []

        def ask(request):
            year = int(re.search(r"LIKE '([0-9]{4})%'", request).group(1))
            limit, offset = (int(re.search(rf"{name}=([0-9]+)", request).group(1)) for name in ("limit", "offset"))
            if limit == 1 and year == broken_count:
                return 200, "[]"
            if offset == 100 and not refused:
                refused.append(request)
                return 429, None
            records = [{"date": f"{year}-01", "nombre_d_offres_d_emploi": i} for i in range(150 if year == 1996 else 0)]
            return 200, json.dumps({"total_count": len(records), "results": [] if limit == 1 else records[offset : offset + limit]})

        return ask

    return connect


def test_monthly_run_collects_every_record(spark):
    tables, answers, outcomes = collect(spark, offers_service(), (7, "offers", 1997))
    assert outcomes == {7: ("current", 150, None, None)}
    assert answers.where("status = 429").count() == 1
    assert answers.count() == answers.select("answer_id").distinct().count() == 3 + 2 + 1
    values = [json.loads(r["record"])["nombre_d_offres_d_emploi"] for r in tables.read("collected_records").collect()]
    assert sorted(values) == list(range(150))


def test_run_without_a_count_fails(spark):
    _, answers, outcomes = collect(spark, offers_service(broken_count=1995), (7, "offers", 1997))
    assert outcomes == {7: ("failed", 0, 1995, "count")}
    assert answers.where("request LIKE 'limit=1&%1995%'").count() == 3


def test_stored_run_is_not_asked_for_again(spark):
    tables, first, _ = collect(spark, offers_service(), (7, "offers", 1997))
    before = first.count()

    def unreachable(run_id, feed):
        return lambda request: (0, None)

    _, answers, outcomes = collect(spark, unreachable, (7, "offers", 1997), (8, "offers", 1995), root=tables.root)
    assert outcomes == {7: ("current", 150, None, None), 8: ("failed", 0, 1995, "count")}
    assert answers.count() == answers.select("answer_id").distinct().count() == before + 3


def census_service(pages: int):
    def connect(run_id, feed):
        def ask(request):
            number, year = (int(re.search(rf"{name}=([0-9]+)", request).group(1)) for name in ("&page", "startPeriod"))
            observation = {"dimensions": {"GEO": f"{number:03d}", "TIME_PERIOD": str(year)}, "measures": None}
            return 200, json.dumps({"observations": [observation], "paging": {"isLast": number >= pages}})

        return ask

    return connect


def test_census_run_reads_pages_until_the_last(spark):
    _, answers, outcomes = collect(spark, census_service(3), (9, "census", 2021))
    assert outcomes == {9: ("current", 6, None, None)}
    assert answers.count() == 6


def test_census_run_stops_at_the_page_cap_and_fails(spark):
    _, answers, outcomes = collect(spark, census_service(501), (10, "census", 2020))
    assert outcomes == {10: ("failed", 0, 2020, "cap")}
    assert answers.count() == 500


def test_more_runs_make_more_tasks_not_longer_ones(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    runs = spark.createDataFrame([(n, "benefits", dt.datetime(1996, 5, 1)) for n in range(5)], "run_id long, feed string, run_at timestamp")
    answers = collect_answers(tables, runs, lambda run_id, feed: lambda request: (200, '{"total_count": 0}'), parallel=2, wait=0.0)
    assert len(tables.parts()["service_answers"]) == 3
    assert answers.count() == answers.select("answer_id").distinct().count() == 10
