"""Collection, publication and refresh against a collector that asks for one page after the other."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from builders import rows
from conftest import data_dir
from labourlens.feeds import BENEFITS, OFFERS
from labourlens.plans import publication
from labourlens.plans.models import FeedModels
from labourlens.plans.staging import stage_census, stage_feed
from labourlens.sinks import tableset
from labourlens.sources.raw import read_table

FILTERS = {"benefits": "year(annee_mois) = {}", "offers": "date LIKE '{}%'", "jobseekers": "date LIKE '{}%'"}


class Failed(Exception):
    pass


def ask(answers: dict, run: int, request: str, reason: str) -> dict:
    for status, body in answers.get((run, request), [])[:3]:
        try:
            if status == 200 and isinstance(page := json.loads(body), dict):
                return page
        except (TypeError, ValueError):
            pass
    raise Failed(reason)


def collect(answers: dict, run: dict) -> tuple[list, int | None, str | None]:
    """The records of one run, or the year and reason for which it failed."""
    found, feed = [], run["feed"]
    for year in range(run["run_at"].year, (2020 if feed == "census" else 1995) - 1, -1):
        try:
            if feed == "census":
                for number in range(1, 501):
                    page = ask(answers, run["run_id"], f"maxResult=1000&page={number}&startPeriod={year}&endPeriod={year}", "page")
                    found += page.get("observations", [])
                    if page.get("paging", {}).get("isLast", True):
                        break
                else:
                    raise Failed("cap")
            else:
                where = FILTERS[feed].format(year)
                total = ask(answers, run["run_id"], f"limit=1&offset=0&where={where}", "count").get("total_count", 0)
                for offset in range(0, total, 100):
                    found += ask(answers, run["run_id"], f"limit=100&offset={offset}&where={where}", "page").get("results", [])
        except Failed as failure:
            return [], year, str(failure)
    return found, None, None


def collected(tables: str) -> dict[int, tuple]:
    answers: dict[tuple, list] = {}
    for a in sorted(pq.read_table(f"{tables}/service_answers.parquet").to_pylist(), key=lambda a: a["answer_id"]):
        answers.setdefault((a["run_id"], a["request"]), []).append((a["status"], a["body"]))
    return {r["run_id"]: (r, *collect(answers, r)) for r in pq.read_table(f"{tables}/collection_runs.parquet").to_pylist()}


def expected_report(runs: dict[int, tuple]) -> list[tuple]:
    good = [(r["run_at"], i, r["feed"]) for i, (r, found, _, reason) in runs.items() if found and not reason]
    result = []
    for i, (r, found, year, reason) in runs.items():
        feed, outcome, path = r["feed"], "failed" if reason else "empty", None
        if found:
            outcome = "current" if i == max(g for g in good if g[2] == feed)[1] else "archived"
            label = feed if outcome == "current" else f"{feed}_{r['run_at']:%Y%m%d_%H%M%S}"
            path = f"raw/{feed}/{'current' if outcome == 'current' else 'archive'}/{label}.json"
        result.append((i, feed, r["run_at"].replace(tzinfo=None), outcome, len(found), year, reason, path))
    return sorted(result)


def filed(root: str) -> dict[int, int]:
    """Number of records in each run's file below ``root``."""
    found = {}
    for folder, _, names in os.walk(f"{root}/raw"):
        if "run_id=" in folder:
            texts = [open(f"{folder}/{n}", encoding="utf-8").read() for n in names if n.startswith("part-")]
            found[int(folder.rsplit("=", 1)[1])] = sum(len(json.loads(line)) for text in texts for line in text.splitlines())
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_runs_are_published_in_portions_as_a_plain_collector_finds_them(spark, tmp_path, scale):
    tables = data_dir(scale)
    plain = collected(tables)
    runs, answers = read_table(spark, tables, "collection_runs"), read_table(spark, tables, "service_answers")
    store = tableset.TableSet(spark, str(tmp_path))
    for until in (dt.datetime(2025, 1, 1), dt.datetime(2030, 1, 1)):
        known = {i: run for i, run in plain.items() if run[0]["run_at"].replace(tzinfo=None) < until}
        result = publication.publish_collections(store, runs.where(runs["run_at"] < until), answers)
        assert sorted(tuple(r) for r in result.collect()) == expected_report(known)
        assert filed(str(tmp_path)) == {i: len(found) for i, (_, found, _, _) in known.items() if found}
        for i, _, _, outcome, *_, path in expected_report(known):
            assert path is None or os.path.isdir(f"{tmp_path}/{path}/run_id={i}")


def test_a_stopped_refresh_starts_again_and_adds_nothing_twice(spark, tmp_path, monkeypatch):
    tables = data_dir("sf0.01")
    plain = collected(tables)
    runs, answers = read_table(spark, tables, "collection_runs"), read_table(spark, tables, "service_answers")
    store = tableset.TableSet(spark, str(tmp_path))
    with monkeypatch.context() as stopped:
        stopped.setattr(tableset.Change, "commit", lambda self: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            publication.refresh(store, runs, answers)
    assert store.read("imbalance_score") is None
    publication.refresh(store, runs, answers)
    mart = publication.refresh(store, runs, answers)
    raw = {"benefits": "benefit_records", "offers": "offer_records", "jobseekers": "jobseeker_records", "census": "census_observations"}
    for feed, table in raw.items():
        records = store.read(table)
        assert records.count() == sum(len(found) for r, found, _, _ in plain.values() if r["feed"] == feed)
        key = "observation_id" if feed == "census" else "record_id"
        assert records.select(key).distinct().count() == records.count()
    latest = {}
    for run, found, _, _ in sorted(plain.values(), key=lambda p: p[0]["run_at"]):
        if found:
            latest[run["feed"]] = found
    as_raw = lambda feed: spark.createDataFrame([(i, 1, dt.datetime(2024, 1, 1), json.dumps(r)) for i, r in enumerate(latest[feed])],
                                                "record_id long, delivery_id long, delivered_at timestamp, raw_data string")
    census = spark.createDataFrame([(r.get("dimensions"), r.get("measures")) for r in latest["census"]], store.read("census_observations").select("dimensions", "measures").schema)
    staged = {"stg_benefits": stage_feed(as_raw("benefits"), BENEFITS), "stg_offers": stage_feed(as_raw("offers"), OFFERS), "stg_population": stage_census(census)}
    expected = FeedModels(spark, None, overrides=staged).imbalance_score
    assert rows(mart, *mart.columns) == rows(expected, *mart.columns) != []
