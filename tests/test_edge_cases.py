"""Edge cases of the ranking and list rules, on small rows made up for the test."""

from __future__ import annotations

import datetime as dt

from adrank.operators import analytics, scoring
from adrank.operators.prepare import active_side
from adrank.schemas import ADS_VIEWS, ADVERTISERS, PRODUCT_VIEWS, PUBLISHED_RECS

TS = dt.datetime(2025, 10, 2)


def ads(spark, rows):
    return spark.createDataFrame([(d, a, p, t, TS) for d, a, p, t in rows], ADS_VIEWS)


def allow(spark, *ids):
    return active_side(spark.createDataFrame([(i,) for i in ids], ADVERTISERS))


def test_unknown_type_gives_null_ctr_ranked_last(spark):
    rows = [("2025-10-01", "A", "p1", "conversion"), ("2025-10-01", "A", "p2", "impression")]
    out = scoring.top_ctr(ads(spark, rows), allow(spark, "A")).orderBy("rank").collect()
    assert [(r["product_id"], r["clicks"], r["impressions"], r["ctr"]) for r in out] == [
        ("p2", 0, 1, 0.0),
        ("p1", 0, 0, None),
    ]


def test_no_clicks_at_all_gives_zero_ctr(spark):
    rows = [("2025-10-01", "A", p, "impression") for p in ("p1", "p2", "p2")]
    out = scoring.ctr_stats(ads(spark, rows), allow(spark, "A")).collect()
    assert sorted((r["product_id"], r["ctr"]) for r in out) == [("p1", 0.0), ("p2", 0.0)]


def test_rows_with_missing_parts_do_not_count(spark):
    rows = [
        (None, "A", "p1", "click"),
        ("2025-09-31", "A", "p1", "click"),
        ("2025-10-01", None, "p1", "click"),
        ("2025-10-01", "A", None, "click"),
        ("2025-10-01", "A", "p1", None),
        ("2025-10-01", "A ", "p1", "click"),
        ("1/10/2025", "A", "p1", "click"),
        ("2025-10-01 23:59:59", "A", "p1", "impression"),
    ]
    out = scoring.ctr_stats(ads(spark, rows), allow(spark, "A")).collect()
    assert [(r["date"], r["clicks"], r["impressions"]) for r in out] == [(dt.date(2025, 10, 1), 1, 1)]


def test_trailing_blank_makes_another_product(spark):
    views = spark.createDataFrame(
        [("2025-10-01", "A", "p1", TS), ("2025-10-01", "A", "p1 ", TS), ("2025-10-01", "A", "p1", TS)], PRODUCT_VIEWS
    )
    out = scoring.view_counts(views, allow(spark, "A")).collect()
    assert sorted((r["product_id"], r["views"]) for r in out) == [("p1", 2), ("p1 ", 1)]


def published(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], PUBLISHED_RECS)


def test_joined_keys_never_create_overlap(spark):
    recs = published(
        spark,
        [("2025-10-01", "AB", "C", "modelo_1"), ("2025-10-01", "A", "BC", "modelo_2"),
         ("2025-10-01", "AB", "C", "modelo_2")],
    )
    lists = analytics.published_lists(recs)
    rows = {(r["advertiser_id"], r["products"]) for r in analytics.model_overlap(lists).collect()}
    assert rows == {("AB", "C")}


def test_lookup_of_unknown_advertiser_is_one_null_row(spark):
    recs = published(spark, [("2025-10-01", "A", "p1", "modelo_1")])
    rows = analytics.recommendation_lookup(recs, "nobody' OR '1'='1", "2025-10-01", "modelo_1").collect()
    assert [tuple(r) for r in rows] == [("nobody' OR '1'='1", "2025-10-01", "modelo_1", None)]
    none = analytics.model_overlap_lookup(recs, "A", "2025-10-01").collect()
    assert [tuple(r) for r in none] == [("A", "2025-10-01", None)]


def test_stored_copy_disqualifies_exact_overlap_but_not_ordered_overlap(spark):
    recs = published(
        spark,
        [("2025-10-01", "A", "p1", "modelo_1"), ("2025-10-01", "A", "p1", "modelo_2"),
         ("2025-10-01", "A", "p1", "modelo_1")],
    )
    lists = analytics.published_lists(recs)
    assert analytics.model_overlap_sorted(lists).count() == 0
    assert analytics.model_overlap(lists).first()["products"] == "p1,p1"


def test_one_list_day_gives_empty_series(spark):
    recs = published(spark, [("2025-10-01", "A", "p1", "modelo_1"), ("2025-10-01", "A", "p2", "modelo_1")])
    row = analytics.variation_series(analytics.published_lists(recs), "modelo_1").first()
    assert (row["variations"], row["total_variations"]) == ({}, 0)


def test_gap_makes_every_product_new_for_that_advertiser(spark):
    recs = published(
        spark,
        [("2025-10-01", "A", "p1", "modelo_1"), ("2025-10-03", "A", "p1", "modelo_1"),
         ("2025-10-03", "A", "p2", "modelo_1")],
    )
    lists = analytics.published_lists(recs)
    rows = analytics.new_products_by_advertiser(lists, "modelo_1", "2025-10-03").collect()
    assert [(r["advertiser_id"], r["new_products"]) for r in rows] == [("A", 2)]
