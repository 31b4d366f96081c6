"""Building-block reports and the CSV log reader against reference SQL."""

from __future__ import annotations

import re

import pytest

from adrank.operators import analytics, scoring
from adrank.plans import list_reports as L
from adrank.plans import scoring_reports as S
from adrank.sources.store import CSV_OPTIONS
from adrank.sources.tables import read_logs_csv, read_table
from tests.compare import assert_matches
from tests.test_plans import plan_text

CASES = [
    (S.previous_day_logs, S.PREVIOUS_DAY_LOGS_SQL),
    (S.active_log_rows, S.ACTIVE_LOG_ROWS_SQL),
    (S.ad_event_counts, scoring.AD_EVENT_COUNTS_SQL),
    (S.sorted_lists, scoring.CONSOLIDATE_SQL),
    (L.lists_of_day, L.LISTS_OF_DAY_SQL),
    (L.list_sizes, analytics.LIST_SIZES_SQL),
    (L.next_list_day, analytics.NEXT_LIST_DAY_SQL),
    (L.split_lists, analytics.SPLIT_LISTS_SQL),
    (L.variation_ranking, analytics.VARIATION_SERIES_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_matches_reference_sql(spark, request, which, report, sql):
    folder = request.getfixturevalue(which)
    assert assert_matches(report(spark, folder), folder, sql) > 0


def test_variation_ranking_is_ordered(spark, sf_mid):
    totals = [r["total_variations"] for r in L.variation_ranking(spark, sf_mid).collect()]
    assert totals == sorted(totals, reverse=True)


@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_csv_logs_round_trip_by_name(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    for name in ("ads_views", "product_views", "advertisers"):
        table = read_table(spark, folder, name)
        table.select(*reversed(table.columns)).write.options(**CSV_OPTIONS).option(
            "timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"
        ).csv(str(tmp_path / name))
    logs = read_logs_csv(spark, str(tmp_path))
    sql = "SELECT date, advertiser_id, product_id, type, logged_at FROM ads_views"
    assert assert_matches(logs.ads_views, folder, sql) > 0
    sql = "SELECT date, advertiser_id, product_id, logged_at FROM product_views"
    assert assert_matches(logs.product_views, folder, sql) > 0


def test_only_finished_series_are_read_again_for_their_order(spark, sf_small):
    shuffles = re.findall(r"Arguments: (\w+)\(([^)]*)\)", plan_text(L.variation_ranking(spark, sf_small)))
    kinds = [(kind, "total_variations" in keys) for kind, keys in shuffles if kind.endswith("partitioning")]
    assert kinds[-2:] == [("hashpartitioning", True), ("rangepartitioning", True)]
