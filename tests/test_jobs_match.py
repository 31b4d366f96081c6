"""What the storing jobs return, against reference SQL."""

from __future__ import annotations

import pytest

from adrank.plans import publishing as P
from adrank.plans import runs as J
from tests.compare import assert_matches

CASES = [
    (J.ingest_ads_views, J.INGEST_ADS_VIEWS_SQL),
    (J.ingest_product_views, J.INGEST_PRODUCT_VIEWS_SQL),
    (J.load_active_advertisers, J.LOAD_ACTIVE_ADVERTISERS_SQL),
    (J.import_published_results, J.IMPORT_PUBLISHED_RESULTS_SQL),
    (J.stage_daily_logs, J.STAGE_DAILY_LOGS_SQL),
    (J.latest_daily_run, J.DAILY_RUN_SQL),
    (J.backfill_recommendations, J.BACKFILL_RECOMMENDATIONS_SQL),
    (J.backfill_range, J.BACKFILL_RANGE_SQL),
    (J.resume_backfill, J.RESUME_BACKFILL_SQL),
    (J.rerun_late_days, J.RERUN_LATE_DAYS_SQL),
    (P.export_results, P.EXPORT_RESULTS_SQL),
    (P.register_results_table, P.REGISTER_RESULTS_TABLE_SQL),
    (P.publish_to_database, P.PUBLISH_TO_DATABASE_SQL),
    (P.response_documents, P.RESPONSE_DOCUMENTS_SQL),
    (P.history_documents, P.HISTORY_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_matches(job(spark, folder), folder, sql) > 0
