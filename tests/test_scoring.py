"""The two models and the consolidated lists against reference SQL."""

from __future__ import annotations

import pytest

from adrank.operators import scoring
from adrank.plans import scoring_reports
from tests.compare import assert_matches

CASES = [
    (scoring_reports.ctr_stats, scoring.CTR_STATS_SQL),
    (scoring_reports.view_counts, scoring.VIEW_COUNTS_SQL),
    (scoring_reports.top_ctr, scoring.TOP_CTR_SQL),
    (scoring_reports.top_product, scoring.TOP_PRODUCT_SQL),
    (scoring_reports.least_viewed_products, scoring.LEAST_VIEWED_PRODUCTS_SQL),
    (scoring_reports.consolidate, scoring.CONSOLIDATE_SQL),
    (scoring_reports.overlap_table, scoring.OVERLAP_TABLE_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_matches_reference_sql(spark, request, which, report, sql):
    folder = request.getfixturevalue(which)
    assert assert_matches(report(spark, folder), folder, sql) > 0
