"""List analytics, over exported lists and over lists scored from the logs."""

from __future__ import annotations

import pytest

from adrank.operators import analytics as A
from adrank.operators.scoring import CTR_TREND_RANKING_SQL
from adrank.plans import list_reports as R
from adrank.plans.runs import merge_published_reruns
from adrank.plans.scoring_reports import ctr_trend_ranking
from tests.compare import assert_matches

CASES = [
    (R.recommendation_lists, A.RECOMMENDATION_LISTS_SQL),
    (R.recommendation_lookup, A.RECOMMENDATION_LOOKUP_SQL),
    (R.advertiser_stats, A.ADVERTISER_STATS_SQL),
    (R.model_overlap, A.MODEL_OVERLAP_SQL),
    (R.model_overlap_lookup, A.MODEL_OVERLAP_LOOKUP_SQL),
    (R.model_overlap_sorted, A.MODEL_OVERLAP_SORTED_SQL),
    (R.latest_history, A.RECOMMENDATION_HISTORY_SQL),
    (R.new_products, A.NEW_PRODUCTS_SQL),
    (R.new_products_by_advertiser, A.NEW_PRODUCTS_BY_ADVERTISER_SQL),
    (R.variation_series, A.VARIATION_SERIES_SQL),
    (R.list_turnover, A.LIST_TURNOVER_SQL),
    (R.overlap_counts, A.OVERLAP_COUNTS_SQL),
    (R.recommendation_lists_from_logs, A.RECOMMENDATION_LISTS_FROM_LOGS_SQL),
    (R.model_overlap_from_logs, A.MODEL_OVERLAP_FROM_LOGS_SQL),
    (R.new_products_from_logs, A.NEW_PRODUCTS_FROM_LOGS_SQL),
    (R.variation_series_from_logs, A.VARIATION_SERIES_FROM_LOGS_SQL),
    (R.history_from_logs, A.HISTORY_FROM_LOGS_SQL),
    (R.new_products_ranking, A.NEW_PRODUCTS_RANKING_SQL),
    (R.compare_with_published, A.COMPARED_LISTS_SQL),
    (merge_published_reruns, A.MERGED_RERUNS_SQL),
    (ctr_trend_ranking, CTR_TREND_RANKING_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_matches_reference_sql(spark, request, which, report, sql):
    folder = request.getfixturevalue(which)
    assert assert_matches(report(spark, folder), folder, sql) > 0


def test_history_of_one_advertiser(spark):
    rows = [("2025-09-08", "a'b", "p2", "m", 2), ("2025-09-08", "a'b", "p1", "m", 1), ("2025-09-01", "a'b", "p3", "m", 3), ("2025-08-31", "a'b", "p4", "m", 4)]
    lists = A.published_lists(spark.createDataFrame(rows, "date string, advertiser_id string, product_id string, modelo string, row_index long"))
    found = A.history_lookup(lists, "a'b", "m", "2025-09-08").collect()
    assert [tuple(r) for r in found] == [("a'b", "m", "2025-09-08", {"2025-09-08": ["p1", "p2"], "2025-09-01": ["p3"]})]
    assert [tuple(r) for r in A.history_lookup(lists, "x", "m", "2025-09-08").collect()] == [("x", "m", "2025-09-08", {})]
