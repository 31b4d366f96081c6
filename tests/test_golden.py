"""A hand-computed fixture (k = 2) that exercises every ranking rule.

The rows are made up for the test. Day 28 shows an infinite CTR ranked
first and ties broken on the smaller product id; advertiser Z is not listed
and A is listed twice.
"""

from __future__ import annotations

import datetime as dt

import pytest

from adrank.operators import analytics, scoring
from adrank.operators.prepare import active_side
from adrank.schemas import ADS_VIEWS, ADVERTISERS, PRODUCT_VIEWS

TS = dt.datetime(2023, 5, 1)

# (day of April 2023, advertiser, product, clicks, impressions)
ADS = [
    (27, "A", "p1", 1, 2), (27, "A", "p2", 0, 3), (27, "A", "p3", 1, 4), (27, "B", "p4", 1, 1),
    (28, "A", "p1", 1, 2), (28, "A", "p2", 0, 1), (28, "A", "p3", 2, 4), (28, "A", "p4", 1, 0),
    (28, "B", "p4", 0, 2), (28, "Z", "p9", 5, 5),
]
# (day, advertiser, product, views)
VIEWS = [
    (20, "A", "p8", 1), (21, "A", "p7", 1), (27, "A", "p1", 3), (27, "B", "p4", 1),
    (28, "A", "p1", 3), (28, "A", "p2", 2), (28, "A", "p3", 2), (28, "A", "p5", 1),
    (28, "B", "p6", 1), (28, "Z", "p9", 9),
]

EXPECTED = {
    (20, "A", "modelo_2"): ["p8"],
    (21, "A", "modelo_2"): ["p7"],
    (27, "A", "modelo_1"): ["p1", "p3"],
    (27, "A", "modelo_2"): ["p1"],
    (27, "B", "modelo_1"): ["p4"],
    (27, "B", "modelo_2"): ["p4"],
    (28, "A", "modelo_1"): ["p4", "p1"],
    (28, "A", "modelo_2"): ["p1", "p2"],
    (28, "B", "modelo_1"): ["p4"],
    (28, "B", "modelo_2"): ["p6"],
}


def day(d: int) -> dt.date:
    return dt.date(2023, 4, d)


@pytest.fixture(scope="module")
def fixture(spark):
    ads = []
    for d, a, p, clicks, imps in ADS:
        ads += [(f"2023-04-{d}", a, p, "click", TS)] * clicks + [(f"2023-04-{d}", a, p, "impression", TS)] * imps
    views = [(f"{d}/04/2023", a, p, TS) for d, a, p, n in VIEWS for _ in range(n)]
    return (
        spark.createDataFrame(ads, ADS_VIEWS),
        spark.createDataFrame(views, PRODUCT_VIEWS),
        active_side(spark.createDataFrame([("A",), ("B",), ("A",)], ADVERTISERS)),
    )


@pytest.fixture(scope="module")
def lists(fixture):
    ads, views, active = fixture
    return analytics.ranked_lists(scoring.consolidate(ads, views, active, k=2)).cache()


def test_consolidated_lists(lists):
    got = {}
    for r in lists.orderBy("pos").collect():
        got.setdefault((r["date"].day, r["advertiser_id"], r["modelo"]), []).append(r["product_id"])
    assert got == EXPECTED
    assert lists.count() == 13


def test_least_viewed(fixture):
    ads, views, active = fixture
    rows = scoring.least_viewed_products(views, active, k=2).where("advertiser_id = 'A' AND date = '2023-04-28'")
    assert [r["product_id"] for r in rows.orderBy("rank").collect()] == ["p5", "p2"]


def test_overlap_both_forms(lists):
    joined = {(r[0].day, r[1]): r[2] for r in analytics.model_overlap(lists).collect()}
    assert joined == {(27, "A"): "p1", (27, "B"): "p4", (28, "A"): "p1"}
    exact = {(r[0].day, r[1]): list(r[2]) for r in analytics.model_overlap_sorted(lists).collect()}
    assert exact == {(27, "A"): ["p1"], (27, "B"): ["p4"], (28, "A"): ["p1"]}


def test_history(lists):
    rows = analytics.history(lists, day(28)).where("advertiser_id = 'A' AND modelo = 'modelo_2'").collect()
    assert rows[0]["results"] == {"2023-04-21": ["p7"], "2023-04-27": ["p1"], "2023-04-28": ["p1", "p2"]}


def test_new_products(lists):
    assert analytics.new_products(lists, "modelo_1", day(28)).count() == 0
    scoped = {r[1]: r[2] for r in analytics.new_products_by_advertiser(lists, "modelo_1", day(28)).collect()}
    assert scoped == {"A": 1}
    by_views = {r[1]: r[2] for r in analytics.new_products(lists, "modelo_2", day(28)).collect()}
    assert by_views == {"A": 1, "B": 1}


def test_new_products_without_previous_day(lists):
    first = {r[1]: r[2] for r in analytics.new_products(lists, "modelo_2", day(20)).collect()}
    assert first == {"A": 1}


def test_variation_series(lists):
    rows = {r[1]: (r[2], r[3]) for r in analytics.variation_series(lists, "modelo_2").collect()}
    assert rows["A"] == ({"2023-04-20": 0, "2023-04-21": 0, "2023-04-27": 1}, 1)
    assert rows["B"] == ({"2023-04-27": 0}, 0)


def test_advertiser_stats(lists):
    stats = analytics.advertiser_stats(lists).first()
    assert list(stats["advertiser_ids"]) == ["A", "B"] and stats["n_advertisers"] == 2
