"""Streaming jobs, run over all arrived rows, against reference SQL."""

from __future__ import annotations

import pytest

from adrank.plans import stream_runs as R
from tests.compare import assert_matches

CASES = [
    (R.stream_ingest_logs, R.STREAM_INGEST_LOGS_SQL),
    (R.stream_ctr_stats, R.STREAM_CTR_STATS_SQL),
    (R.stream_view_counts, R.STREAM_VIEW_COUNTS_SQL),
    (R.stream_top_ctr, R.STREAM_TOP_CTR_SQL),
    (R.stream_top_product, R.STREAM_TOP_PRODUCT_SQL),
    (R.stream_daily_recommendations, R.STREAM_DAILY_RECOMMENDATIONS_SQL),
    (R.stream_late_rows, R.STREAM_LATE_ROWS_SQL),
    (R.stream_active_traffic, R.STREAM_ACTIVE_TRAFFIC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_matches(job(spark, folder), folder, sql) > 0
