"""The command line lists every job that takes (spark, tables_dir)."""

from __future__ import annotations

from labourlens.__main__ import available_jobs, main


def test_every_job_is_available(capsys):
    jobs = available_jobs()
    assert {"imbalance_score", "monthly_build", "stg_benefits", "collect_census_feed", "quality_report"} <= set(jobs)
    assert all(not name.startswith("_") for name in jobs)
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(jobs)
