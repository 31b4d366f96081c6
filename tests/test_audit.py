"""Audits of exported lists and data-quality reports against reference SQL."""

from __future__ import annotations

import pytest

from adrank.operators import audit, quality
from adrank.plans import audit_reports as R
from tests.compare import assert_matches

CASES = [
    (R.advertisers_per_day, audit.ADVERTISERS_PER_DAY_SQL),
    (R.product_recommendation_days, audit.PRODUCT_RECOMMENDATION_DAYS_SQL),
    (R.advertiser_active_days, audit.ADVERTISER_ACTIVE_DAYS_SQL),
    (R.duplicate_result_rows, audit.DUPLICATE_RESULT_ROWS_SQL),
    (R.model_agreement, audit.MODEL_AGREEMENT_SQL),
    (R.product_shared_across_advertisers, audit.PRODUCT_SHARED_ACROSS_ADVERTISERS_SQL),
    (R.advertisers_by_model, audit.ADVERTISERS_BY_MODEL_SQL),
    (R.preview_recommendations, audit.PREVIEW_RECOMMENDATIONS_SQL),
    (R.event_type_report, quality.EVENT_TYPE_REPORT_SQL),
    (R.parse_log_dates, quality.PARSE_LOG_DATES_SQL),
    (R.rejected_log_rows, quality.REJECTED_LOG_ROWS_SQL),
    (R.table_profile, quality.TABLE_PROFILE_SQL),
    (R.late_arrivals, quality.LATE_ARRIVALS_SQL),
    (R.late_days, quality.LATE_DAYS_SQL),
    (R.daily_traffic_summary, quality.DAILY_TRAFFIC_SUMMARY_SQL),
    (R.inactive_advertiser_traffic, quality.INACTIVE_ADVERTISER_TRAFFIC_SQL),
    (R.active_traffic, quality.ACTIVE_TRAFFIC_SQL),
]


# Reports whose answer may be empty on a given folder (no product is shared
# across advertisers in some of the test folders).
MAY_BE_EMPTY = {"product_shared_across_advertisers"}


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_matches_reference_sql(spark, request, which, report, sql):
    folder = request.getfixturevalue(which)
    rows = assert_matches(report(spark, folder), folder, sql)
    assert rows > 0 or report.__name__ in MAY_BE_EMPTY


def test_profile_shows_what_is_stored(spark, tmp_path):
    for name, columns in {"ads_views": "1 AS date, 'x' AS added", "product_views": "1 AS date", "advertisers": "'a' AS advertiser_id", "published_recs": "1L AS row_index"}.items():
        spark.sql(f"SELECT {columns}").write.parquet(f"{tmp_path}/{name}.parquet")
    found = {(r.table_name, r.column_name): r.data_type for r in R.table_profile(spark, str(tmp_path)).collect()}
    assert found["ads_views", "date"] == "int" and found["ads_views", "added"] == "string" and len(found) == 5
