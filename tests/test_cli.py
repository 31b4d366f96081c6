"""The command line runs the storing jobs."""

from __future__ import annotations

import datetime as dt

from adrank.__main__ import main
from adrank.plans import runs


def test_commands_store_what_the_jobs_store(spark, sf_small, tmp_path):
    results = str(tmp_path / "recs")
    full = main(["--root", sf_small, "backfill", "--results", results, "--overlap", str(tmp_path / "o")])
    assert full["rows"] == runs.backfill_recommendations(spark, sf_small, str(tmp_path / "r2"), str(tmp_path / "o2")).count()
    day = runs.latest_log_day(spark, sf_small)
    one = main(["--root", sf_small, "daily-run", "--results", results, "--staging", str(tmp_path / "s"),
                "--run-date", (day + dt.timedelta(days=1)).isoformat()])
    assert 0 < one["rows"] < full["rows"]
    ingested = main(["--root", sf_small, "ingest", "--out", str(tmp_path / "ingest")])
    assert ingested["rows"] > 0
