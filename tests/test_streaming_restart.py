"""Streaming jobs fed in several arrivals and restarted between them.

The logs of the smallest folder are cut by ``logged_at`` into arrivals that
land one after another as new files; after each arrival every job is started
again from its checkpoint. The end state must equal the answer over all rows,
with no row counted twice or lost, and a restart with nothing new changes
nothing.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adrank import schemas
from adrank.operators.prepare import active_side
from adrank.plans import stream_runs as R
from adrank.sources.tables import read_logs
from adrank.streaming import jobs as S
from tests.compare import assert_matches, spark_rows

ARRIVALS = 4


def land(log, landing: str, part: int, lo: int, hi: int) -> None:
    # Both logs share the cut points, so rows of both arrive in logged_at order.
    chunk = F.floor((F.unix_micros("logged_at") - F.lit(lo)) * ARRIVALS / F.lit(hi - lo + 1))
    log.where(chunk == part).coalesce(1).write.mode("append").parquet(landing)


@pytest.fixture(scope="module")
def fed(spark, sf_small, tmp_path_factory):
    base = tmp_path_factory.mktemp("stream")
    logs = read_logs(spark, sf_small)
    active = active_side(logs.advertisers)
    work = str(base / "work")

    def run_all():
        ads = S.log_stream(spark, str(base / "ads"), schemas.ADS_VIEWS, max_files_per_trigger=1)
        views = S.log_stream(spark, str(base / "views"), schemas.PRODUCT_VIEWS, max_files_per_trigger=1)
        S.ingest_logs(ads, views, f"{work}/landed", f"{work}/quarantine", f"{work}/ck-ingest")
        S.ctr_counts(ads, active, f"{work}/ctr", f"{work}/ck-ctr")
        S.top_ctr(ads, active, f"{work}/ctr2", f"{work}/top-ctr", f"{work}/ck-top-ctr")
        S.top_product(views, active, f"{work}/views", f"{work}/top-product", f"{work}/ck-top-product")
        S.daily_recommendations(ads, views, active, f"{work}/daily-state", f"{work}/daily", f"{work}/ck-daily")
        S.late_rows(ads, views, f"{work}/late", f"{work}/ck-late")

    times = logs.ads_views.select("logged_at").unionByName(logs.product_views.select("logged_at"))
    lo, hi = times.agg(F.min(F.unix_micros("logged_at")), F.max(F.unix_micros("logged_at"))).first()
    for part in range(ARRIVALS):
        land(logs.ads_views, str(base / "ads"), part, lo, hi)
        land(logs.product_views, str(base / "views"), part, lo, hi)
        run_all()
    return work, run_all


def test_ingest_lands_each_row_once(spark, sf_small, fed):
    work, _ = fed
    assert assert_matches(S.read_landed(spark, f"{work}/landed"), sf_small, R.STREAM_INGEST_LOGS_SQL) > 0


def test_counts_and_lists(spark, sf_small, fed):
    work, _ = fed
    assert_matches(S.read_ctr_stats(spark, f"{work}/ctr"), sf_small, R.STREAM_CTR_STATS_SQL)
    assert_matches(S.read_lists(spark, f"{work}/top-ctr", S.TOP_CTR), sf_small, R.STREAM_TOP_CTR_SQL)
    assert_matches(S.read_lists(spark, f"{work}/top-product", S.TOP_PRODUCT), sf_small, R.STREAM_TOP_PRODUCT_SQL)
    assert_matches(S.read_late_rows(spark, f"{work}/late"), sf_small, R.STREAM_LATE_ROWS_SQL)


def test_days_emitted_once_at_close(spark, sf_small, fed):
    work, _ = fed
    out = S.read_daily_recommendations(spark, f"{work}/daily")
    assert assert_matches(out, sf_small, R.STREAM_DAILY_RECOMMENDATIONS_SQL) > 0


def test_restart_without_new_rows_changes_nothing(spark, fed):
    work, run_all = fed
    before = sorted(spark_rows(S.read_ctr_stats(spark, f"{work}/ctr")), key=repr)
    daily = sorted(spark_rows(S.read_daily_recommendations(spark, f"{work}/daily")), key=repr)
    run_all()
    assert sorted(spark_rows(S.read_ctr_stats(spark, f"{work}/ctr")), key=repr) == before
    assert sorted(spark_rows(S.read_daily_recommendations(spark, f"{work}/daily")), key=repr) == daily


def test_a_backlog_is_landed_in_parts_of_bounded_size(spark, sf_small, tmp_path, monkeypatch):
    logs = read_logs(spark, sf_small)
    logs.ads_views.repartition(3).write.parquet(str(tmp_path / "ads_views.parquet"))
    logs.product_views.repartition(3).write.parquet(str(tmp_path / "product_views.parquet"))
    monkeypatch.setattr(R, "INGEST_BYTES", 1)
    landed = R.stream_ingest_logs(spark, str(tmp_path), str(tmp_path / "work"))
    assert_matches(landed, sf_small, R.STREAM_INGEST_LOGS_SQL)
    assert len(list((tmp_path / "work/checkpoints/landed/commits").glob("[0-9]*"))) == 3
