"""Sketch-based reports stay within their stated error bounds of the exact answer."""

from __future__ import annotations

import bisect
import re
from collections import defaultdict

import pytest

from adrank.functions.dates import duckdb_log_day
from adrank.operators import approx
from adrank.operators.scoring import COUNTED_VIEWS_CTE, CTR_STATS_CTE
from adrank.plans import approx_reports as R
from tests.compare import duck_rows
from tests.test_plans import plan_text

DAY = duckdb_log_day("date")


@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_distinct_products_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    _, exact = duck_rows(
        folder,
        f"""SELECT date, advertiser_id, count(DISTINCT product_id) FROM (
              SELECT {DAY} AS date, advertiser_id, product_id FROM product_views) s
            WHERE date IS NOT NULL AND advertiser_id IS NOT NULL AND product_id IS NOT NULL
            GROUP BY ALL""",
    )
    truth = {(d, a): n for d, a, n in exact}
    got = {(r[0], r[1]): r[2] for r in R.approx_distinct_products(spark, folder).collect()}
    assert got.keys() == truth.keys()
    close = sum(abs(got[k] - n) <= max(0.05 * n, 2) for k, n in truth.items())
    assert close >= 0.95 * len(truth)
    assert all(abs(got[k] - n) <= max(0.15 * n, 5) for k, n in truth.items())


@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_distinct_advertisers_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    _, exact = duck_rows(
        folder,
        f"""SELECT date, count(DISTINCT advertiser_id) FROM (
              SELECT {DAY} AS date, advertiser_id FROM ads_views
              UNION ALL SELECT {DAY}, advertiser_id FROM product_views) s
            WHERE date IS NOT NULL AND advertiser_id IS NOT NULL GROUP BY date""",
    )
    truth = dict(exact)
    got = dict(R.approx_distinct_advertisers(spark, folder).collect())
    assert got.keys() == truth.keys()
    for day, n in truth.items():
        assert abs(got[day] - n) <= (2 if n < 40 else 0.05 * n)


@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_top_viewed_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    _, exact = duck_rows(
        folder,
        f"""WITH {COUNTED_VIEWS_CTE}
            SELECT date, advertiser_id, product_id, count(*) FROM counted_views GROUP BY ALL""",
    )
    counts = defaultdict(dict)
    for d, a, p, n in exact:
        counts[(d, a)][p] = n
    returned = defaultdict(dict)
    for d, a, p, est in R.approx_top_viewed(spark, folder).collect():
        returned[(d, a)][p] = est
    assert returned.keys() == counts.keys()
    for group, views in counts.items():
        got = returned[group]
        e = sum(views.values()) / 100
        ranked = sorted(views.values(), reverse=True)
        v20 = ranked[19] if len(ranked) >= 20 else 0
        assert len(got) <= 20
        if len(views) <= 20:
            assert got.keys() == views.keys()
        for p, est in got.items():
            assert views[p] >= v20 - 2 * e
            assert abs(est - views[p]) <= e
        assert all(p in got for p, v in views.items() if v > v20 + 2 * e)


@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_ctr_quantiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    _, exact = duck_rows(folder, f"WITH {CTR_STATS_CTE} SELECT advertiser_id, ctr FROM ctr_stats WHERE impressions > 0")
    values = defaultdict(list)
    for a, c in exact:
        values[a].append(c)
    got = {r[0]: r[1:] for r in R.approx_ctr_quantiles(spark, folder).collect()}
    assert got.keys() == values.keys()
    for adv, vals in values.items():
        vals.sort()
        n = len(vals)
        n_values, p50, p90 = got[adv]
        assert n_values == n
        for q, v in ((0.5, p50), (0.9, p90)):
            lo, hi = bisect.bisect_left(vals, v) + 1, bisect.bisect_right(vals, v)
            assert lo <= hi, f"{v} is not a value of {adv}"
            slack = max(1.0, 0.01 * n)
            assert lo - slack <= q * n <= hi + slack


@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_products_in_ranges_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    _, exact = duck_rows(
        folder,
        f"""WITH seen AS (
              SELECT DISTINCT * FROM (
                SELECT {DAY} AS date, advertiser_id, product_id FROM ads_views
                UNION ALL SELECT {DAY}, advertiser_id, product_id FROM product_views) s
              WHERE date IS NOT NULL AND advertiser_id IS NOT NULL AND product_id IS NOT NULL)
            SELECT d.date, d.advertiser_id, n, count(DISTINCT s.product_id)
            FROM (SELECT DISTINCT date, advertiser_id, unnest([7, 28]) AS n FROM seen) d
            JOIN seen s ON s.advertiser_id = d.advertiser_id AND s.date BETWEEN d.date - CAST(n - 1 AS INTEGER) AND d.date
            GROUP BY ALL""",
    )
    truth = {tuple(row[:3]): row[3] for row in exact}
    got = {tuple(row)[:3]: row.est_products for row in R.approx_products_in_range(spark, folder).collect()}
    assert got.keys() == truth.keys()
    assert sum(abs(got[k] - n) <= max(0.05 * n, 2) for k, n in truth.items()) >= 0.95 * len(truth)
    assert all(abs(got[k] - n) <= max(0.15 * n, 5) for k, n in truth.items())


def test_sketches_are_spread_over_more_tasks_as_views_grow(spark, monkeypatch):
    views = spark.createDataFrame([("2025-10-01", f"A{i % 10}", f"p{i}") for i in range(30)], "date string, advertiser_id string, product_id string")
    monkeypatch.setattr(approx, "VIEWS_PER_TASK", 6)
    found = approx.approx_distinct_products(views)
    assert re.search(r"hashpartitioning\(date#\d+, advertiser_id#\d+, 5\)", plan_text(found))
    assert {r.advertiser_id: r.est_products for r in found.collect()} == {f"A{i}": 3 for i in range(10)}
