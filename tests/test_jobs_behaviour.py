"""How the storing jobs behave: idempotent reruns, day replacement, resume."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adrank import schemas
from adrank.plans import jobs, publishing, runs
from adrank.sources import store
from adrank.sources.tables import read_logs

from tests.compare import spark_rows


def rows_of(df):
    return sorted(spark_rows(df), key=repr)


def test_daily_run_equals_backfill_day_and_rerun_is_stable(spark, sf_small, tmp_path):
    full = runs.backfill_recommendations(spark, sf_small, str(tmp_path / "full"), str(tmp_path / "overlap"))
    day = full.agg(F.max("date")).first()[0] - dt.timedelta(days=3)
    results = str(tmp_path / "daily")
    first = rows_of(runs.daily_run(spark, sf_small, day + dt.timedelta(days=1), results, str(tmp_path / "stage")))
    again = rows_of(runs.daily_run(spark, sf_small, day + dt.timedelta(days=1), results, str(tmp_path / "stage")))
    assert first == again == rows_of(full.where(F.col("date") == day))
    assert len(first) > 0


def test_empty_day_clears_only_that_day(spark, sf_small, tmp_path):
    results = str(tmp_path / "recs")
    runs.backfill_recommendations(spark, sf_small, results, str(tmp_path / "overlap"))
    before = rows_of(store.read_store(spark, results, schemas.RECOMMENDATIONS))
    # A stored day that the logs no longer support (made up for the test).
    ghost = dt.date(2026, 1, 2)
    fake = spark.createDataFrame([(ghost, "ADV", "P", "modelo_1", 1)], schemas.RECOMMENDATIONS)
    store.replace_day(fake, results, ghost)
    runs.daily_run(spark, sf_small, ghost + dt.timedelta(days=1), results, str(tmp_path / "stage"))
    after = store.read_store(spark, results, schemas.RECOMMENDATIONS)
    assert after.where(F.col("date") == ghost).count() == 0
    assert rows_of(after) == before


def test_range_rebuild_leaves_other_days(spark, sf_small, tmp_path):
    results = str(tmp_path / "recs")
    full = rows_of(runs.backfill_recommendations(spark, sf_small, results, str(tmp_path / "overlap")))
    days = sorted({r[0] for r in full})
    first, last = days[3], days[6]
    rebuilt = runs.backfill_range(spark, sf_small, first, last, results)
    assert rows_of(rebuilt) == [r for r in full if first <= r[0] <= last]
    assert rows_of(store.read_store(spark, results, schemas.RECOMMENDATIONS)) == full


def test_resumed_backfill_equals_uninterrupted(spark, sf_small, tmp_path):
    full = rows_of(runs.backfill_recommendations(spark, sf_small, str(tmp_path / "full"), str(tmp_path / "o")))
    results = str(tmp_path / "resumed")
    runs.resume_backfill(spark, sf_small, results, days_per_batch=5, max_batches=2, work_root=str(tmp_path / "w1"))
    done = jobs._done_days(spark, results)
    pending = sorted({r[0] for r in full} - done)
    # A day left half-written by a stop (made-up partial content).
    partial = spark.createDataFrame([(pending[0], "ADV", "P", "modelo_1", 1)], schemas.RECOMMENDATIONS)
    store.replace_day(partial, results, pending[0])
    resumed = runs.resume_backfill(spark, sf_small, results, days_per_batch=5, work_root=str(tmp_path / "w2"))
    assert rows_of(resumed) == full
    again = runs.resume_backfill(spark, sf_small, results, days_per_batch=5, work_root=str(tmp_path / "w3"))
    assert rows_of(again) == full


def test_ingest_is_idempotent_and_complete(spark, odd, tmp_path):
    out = str(tmp_path / "ingest")
    raw = read_logs(spark, odd).ads_views
    first = runs.ingest_ads_views(spark, odd, out).count()
    second = runs.ingest_ads_views(spark, odd, out).count()
    quarantined = jobs.read_quarantine(spark, out)
    assert first == second
    assert first + quarantined.count() == raw.count()
    reasons = {r[0] for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"bad_date", "null_advertiser", "null_product", "null_type"} and "bad_date" in reasons


def test_staging_rerun_replaces_day(spark, sf_small, tmp_path):
    staging = str(tmp_path / "stage")
    day = runs.latest_log_day(spark, sf_small)
    first = rows_of(runs.stage_daily_logs(spark, sf_small, day + dt.timedelta(days=1), staging))
    second = rows_of(runs.stage_daily_logs(spark, sf_small, day + dt.timedelta(days=1), staging))
    assert first == second and len(first) > 0


def test_csv_read_binds_columns_by_name(spark, tmp_path):
    # Made-up export with reordered columns and ids that look like numbers or nulls.
    path = tmp_path / "export"
    path.mkdir()
    (path / "part.csv").write_text(
        ",rank,modelo,product_id,advertiser_id,date\n0,1,modelo_1,007,NA,2023-04-28\n1,2,modelo_1, x ,NA,2023-04-28\n"
    )
    rows = store.read_csv_by_name(spark, str(path), schemas.RECOMMENDATIONS).collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2023, 4, 28), "NA", "007", "modelo_1", 1),
        (dt.date(2023, 4, 28), "NA", " x ", "modelo_1", 2),
    ]


def test_sql_parameters_are_values(spark, sf_small):
    # A made-up parameter that would break SQL if it were pasted into the text.
    evil = "x' OR '1'='1"
    rows = publishing.sql_lookup(spark, sf_small, args={"advertiser_id": evil, "day": dt.date(2025, 10, 1)})
    assert rows.count() == 0
    normal = publishing.sql_lookup(spark, sf_small)
    assert normal.count() >= 1
