"""List analytics equal brute-force statements of their rules on random exports.

The exported lists are made up by hypothesis: a few days with gaps, two
advertisers, three model labels and repeated rows.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adrank.operators import analytics
from adrank.schemas import PUBLISHED_RECS

DAYS = ["2025-10-01", "2025-10-02", "2025-10-04"]
ROW = st.tuples(
    st.sampled_from(DAYS),
    st.sampled_from(["A", "B"]),
    st.sampled_from(["p1", "p2", "p3", "p4"]),
    st.sampled_from(["modelo_1", "modelo_2", "modelo_3"]),
)


def sets_of(rows):
    lists = defaultdict(set)
    for d, a, p, m in rows:
        lists[(dt.date.fromisoformat(d), a, m)].add(p)
    return lists


def brute_turnover(rows):
    lists = sets_of(rows)
    out = {}
    for (day, a, m), products in lists.items():
        before = lists.get((day - dt.timedelta(days=1), a, m), set())
        out[(day, a, m)] = (len(products), len(products - before), len(before - products))
    return out


def brute_variation(rows, model):
    lists = sets_of(rows)
    out = {}
    for a in {a for (_, a, m) in lists if m == model}:
        days = sorted(d for (d, aa, m) in lists if aa == a and m == model)
        diffs = {d.isoformat(): abs(len(lists[(d, a, model)]) - len(lists[(n, a, model)])) for d, n in zip(days, days[1:])}
        out[a] = (diffs, sum(diffs.values()))
    return out


def brute_new(rows, model, day, own):
    lists = sets_of(rows)
    prev = day - dt.timedelta(days=1)
    out = {}
    for (d, a, m), products in lists.items():
        if d != day or m != model:
            continue
        if own:
            before = lists.get((prev, a, model), set())
        else:
            before = set().union(*[p for (dd, _, _), p in lists.items() if dd == prev])
        fresh = len(products - before)
        if fresh:
            out[a] = fresh
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=30))
def test_list_analytics_match_brute_force(spark, rows):
    recs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], PUBLISHED_RECS)
    lists = analytics.published_lists(recs).cache()
    turnover = {(r[0], r[1], r[2]): (r[3], r[4], r[5]) for r in analytics.list_turnover(lists).collect()}
    assert turnover == brute_turnover(rows)
    series = {r[1]: (r[2], r[3]) for r in analytics.variation_series(lists, "modelo_1").collect()}
    assert series == brute_variation(rows, "modelo_1")
    day = dt.date(2025, 10, 2)
    wide = {r[1]: r[2] for r in analytics.new_products(lists, "modelo_1", day).collect()}
    assert wide == brute_new(rows, "modelo_1", day, own=False)
    own = {r[1]: r[2] for r in analytics.new_products_by_advertiser(lists, "modelo_1", day).collect()}
    assert own == brute_new(rows, "modelo_1", day, own=True)
    lists.unpersist()
