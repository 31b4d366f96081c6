"""Refreshing the stored lists batch by batch, stopping and going on."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from adrank import schemas
from adrank.operators import increments, scoring
from adrank.plans import refresh, runs
from adrank.plans import jobs
from adrank.sources import store
from adrank.sources.tables import Logs
from tests.compare import assert_matches, spark_rows
from tests.test_plans import plan_text


@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_matches_reference_sql(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    assert assert_matches(refresh.incremental_refresh(spark, folder, str(tmp_path)), folder, increments.CHANGES_SQL) > 0
    stored = store.read_store(spark, str(tmp_path / "lists"), schemas.RECOMMENDATIONS)
    assert assert_matches(stored, folder, scoring.CONSOLIDATE_SQL) > 0


def made_up_logs(spark, batches: int) -> Logs:
    """Rows of three arrival days, the later ones also for earlier days; only the first ``batches`` have arrived."""
    at = lambda day: dt.datetime(2025, 9, day, 12, tzinfo=dt.timezone.utc)
    ads = [("2025-09-01", "A", "p", "click", at(1)), ("2025-09-01", "A", "q", "impression", at(2)), ("2025-09-02", "A", "p", "conversion", at(2)), ("bad", "A", "p", "click", at(3))]
    views = [("2025-09-01", "A", "p", at(1)), ("2025-09-01", "A", "p", at(2)), ("2025-09-01", "A", "r", at(3)), ("2025-09-03", "Z", "r", at(3))]
    arrived = lambda rows: [row for row in rows if row[-1] <= at(batches)]
    active = spark.createDataFrame([("A",)], schemas.ADVERTISERS)
    return Logs(spark.createDataFrame(arrived(ads), schemas.ADS_VIEWS), spark.createDataFrame(arrived(views), schemas.PRODUCT_VIEWS), active)


EXPECTED = {(1, 1, 2, 2), (2, 1, 2, 1), (2, 2, 1, 1), (3, 1, 1, 1)}


def changed(rows) -> set[tuple]:
    return {(r.batch.day, r.date.day, r.new_rows, r.changed_lists) for r in rows.collect()}


def test_batches_one_by_one_together_and_again(spark, tmp_path):
    single, together = str(tmp_path / "single"), str(tmp_path / "together")
    assert changed(refresh.refresh(spark, made_up_logs(spark, 1), single)) == {(1, 1, 2, 2)}
    logs = made_up_logs(spark, 3)
    assert changed(refresh.refresh(spark, logs, single, max_runs=1)) < EXPECTED
    assert changed(refresh.refresh(spark, logs, single)) == EXPECTED == changed(refresh.refresh(spark, logs, together, batches_at_once=5))
    lists = [sorted(spark_rows(store.read_store(spark, f"{root}/lists", schemas.RECOMMENDATIONS))) for root in (single, together)]
    assert lists[0] == lists[1] and len(lists[0]) == 5
    # Finished batches are not read again: without their rows nothing changes.
    gone = Logs(logs.ads_views.limit(0), logs.product_views.limit(0), logs.advertisers)
    assert changed(refresh.refresh(spark, gone, single)) == EXPECTED


def test_a_batch_stopped_before_its_end_is_done_again(spark, tmp_path, monkeypatch):
    logs, root = made_up_logs(spark, 3), str(tmp_path)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(refresh.store, "append_rows", stop)
        with pytest.raises(RuntimeError):
            refresh.refresh(spark, logs, root)
    assert changed(refresh.refresh(spark, logs, root)) == EXPECTED


def test_a_resumed_backfill_reads_no_ingested_file_again(spark, sf_small, tmp_path, monkeypatch):
    results, work = str(tmp_path / "results"), str(tmp_path / "work")
    runs.resume_backfill(spark, sf_small, results, days_per_batch=31, max_batches=1, work_root=work)
    monkeypatch.setattr(jobs, "ingest_log", lambda *_: pytest.fail("read again"))
    assert assert_matches(runs.resume_backfill(spark, sf_small, results, days_per_batch=31, work_root=work), sf_small, runs.RESUME_BACKFILL_SQL) > 0


def test_lists_by_batch_are_spread_over_more_tasks_as_counts_grow(spark, monkeypatch):
    day = dt.date(2025, 10, 1)
    counts = [(day + dt.timedelta(b), day, f"A{a}", f"p{b}", 1, 1, 1, 1) for b in range(4) for a in range(b + 1)]
    earlier = spark.createDataFrame(counts[:3], increments.INCREMENTS)
    added = spark.createDataFrame(counts[3:], increments.INCREMENTS)
    monkeypatch.setattr(increments, "ROWS_PER_TASK", 2)
    lists = increments.lists_by_batch(earlier, added)
    assert re.search(r"hashpartitioning\(date#\d+, advertiser_id#\d+, 5\)", plan_text(lists))
    found = {(r.batch and (r.batch - day).days, r.advertiser_id): r.products for r in lists.collect() if r.modelo == schemas.VIEWS_MODEL}
    # An advertiser's lists come after each batch with rows for it, and (with no batch) as they were before.
    assert found == {
        (None, "A0"): ["p0", "p1"], (None, "A1"): ["p1"],
        (2, "A0"): ["p0", "p1", "p2"], (2, "A1"): ["p1", "p2"], (2, "A2"): ["p2"],
        (3, "A0"): ["p0", "p1", "p2", "p3"], (3, "A1"): ["p1", "p2", "p3"], (3, "A2"): ["p2", "p3"], (3, "A3"): ["p3"],
    }
