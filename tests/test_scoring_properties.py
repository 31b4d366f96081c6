"""Scoring equals a brute-force statement of the ranking rules on random logs.

The logs are made up by hypothesis: a few days, advertisers and products,
with unknown and missing event types, missing ids and repeated rows.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adrank.operators import scoring
from adrank.operators.prepare import active_side
from adrank.schemas import ADS_VIEWS, ADVERTISERS, PRODUCT_VIEWS

TS = dt.datetime(2025, 10, 9)
DAYS = ["2025-10-01", "02/10/2025", "2025-10-02 08:00:00", "2025-09-31", None]
EVENT = st.tuples(
    st.sampled_from(DAYS),
    st.sampled_from(["A", "B", "Z", None]),
    st.sampled_from(["p1", "p2", "p3", "p4", "p10", None]),
    st.sampled_from(["click", "impression", "impression", "conversion", None]),
)
K = 2


def day_of(text):
    return {"2025-10-01": dt.date(2025, 10, 1), "02/10/2025": dt.date(2025, 10, 2),
            "2025-10-02 08:00:00": dt.date(2025, 10, 2)}.get(text)


def brute_force(events, views):
    clicks, imps, seen = Counter(), Counter(), set()
    for d, a, p, t in events:
        if day_of(d) and a in ("A", "B") and p and t:
            key = (day_of(d), a, p)
            seen.add(key)
            clicks[key] += t == "click"
            imps[key] += t == "impression"
    groups = defaultdict(list)
    for key in seen:
        c, i = clicks[key], imps[key]
        ctr = c / i if i else (math.inf if c else None)
        # Higher CTR first, NULL last, then smaller product id.
        groups[key[:2]].append(((ctr is None, -(ctr or 0.0), key[2]), key[2]))
    lists = {(g, "modelo_1"): [p for _, p in sorted(v)[:K]] for g, v in groups.items()}
    counts = Counter((day_of(d), a, p) for d, a, p in views if day_of(d) and a in ("A", "B") and p)
    by_views = defaultdict(list)
    for (day, a, p), n in counts.items():
        by_views[(day, a)].append(((-n, p), p))
    lists.update({(g, "modelo_2"): [p for _, p in sorted(v)[:K]] for g, v in by_views.items()})
    return lists


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(EVENT, max_size=40), views=st.lists(EVENT.map(lambda e: e[:3]), max_size=30))
def test_consolidated_lists_match_brute_force(spark, events, views):
    ads = spark.createDataFrame([(*e, TS) for e in events], ADS_VIEWS)
    pv = spark.createDataFrame([(*v, TS) for v in views], PRODUCT_VIEWS)
    active = active_side(spark.createDataFrame([("A",), ("B",), ("A",)], ADVERTISERS))
    got = defaultdict(list)
    for r in scoring.consolidate(ads, pv, active, k=K).orderBy("rank").collect():
        got[((r["date"], r["advertiser_id"]), r["modelo"])].append(r["product_id"])
    assert dict(got) == brute_force(events, views)
