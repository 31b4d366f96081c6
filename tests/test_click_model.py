"""The learned chance of a click, and numbering within groups of any size."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from adrank.operators import click_model
from adrank.plans import scoring_reports
from adrank.plans.ranking import numbered
from tests.compare import assert_matches, spark_rows


def test_ranking_predicts_held_out_clicks_better_than_the_overall_share(spark, sf_mid):
    ranking = scoring_reports.learned_click_ranking(spark, sf_mid).persist()
    assert_matches(ranking.select("advertiser_id", "product_id", "test_events", "test_clicks"), sf_mid, click_model.TEST_EVENTS_SQL)
    rows = ranking.collect()
    by_advertiser = defaultdict(list)
    for r in rows:
        by_advertiser[r.advertiser_id].append(r)
    for own in by_advertiser.values():
        best_first = sorted(own, key=lambda r: (-r.p_click, r.product_id))
        assert [r.rank for r in best_first] == [*range(1, len(own) + 1)]
    past = scoring_reports.ctr_stats(spark, sf_mid).where(F.col("date") < dt.date(2025, 10, 25)).agg(F.sum("clicks"), F.sum("impressions")).first()
    share = past[0] / sum(past)
    loss = lambda chance: -sum(r.test_clicks * math.log(chance(r)) + (r.test_events - r.test_clicks) * math.log(1 - chance(r)) for r in rows)
    assert loss(lambda r: r.p_click) < 0.995 * loss(lambda r: share)


def test_types_of_test_events_do_not_matter(spark):
    def chances(clicks, impressions):
        day = lambda d: dt.date(2025, 10, d)
        rows = [(day(1), "A", "p1", 3, 7), (day(1), "A", "p2", 0, 1), (day(2), "B", "p1", 2, 0), (day(9), "A", "p1", clicks, impressions), (day(9), "C", "p3", clicks, impressions)]
        daily = spark.createDataFrame(rows, click_model.DAILY_EVENTS)
        found = click_model.with_click_chance(click_model.product_events(daily, day(3))).collect()
        return {(r.advertiser_id, r.product_id): r.p_click for r in found}

    assert chances(5, 0) == chances(0, 5)
    assert len(chances(5, 0)) == 4 and all(0 < p < 1 for p in chances(5, 0).values())


def test_without_past_events_chances_are_defined(spark):
    daily = spark.createDataFrame([(dt.date(2025, 10, 9), "A", "p", 1, 0)], click_model.DAILY_EVENTS)
    assert click_model.with_click_chance(click_model.product_events(daily, dt.date(2025, 10, 3))).first().p_click == 0.5
    assert click_model.with_click_chance(click_model.product_events(daily.limit(0), dt.date(2025, 10, 3))).count() == 0


def test_groups_spread_over_several_tasks_are_numbered_through(spark):
    rows = spark.range(20000).select(F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("name"), (F.col("id") * 7919 % 20011).alias("value"))
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = spark_rows(numbered(spark, rows, ["name"], [F.desc("value")], "position"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    values = defaultdict(list)
    for name, value in spark_rows(rows):
        values[name].append(value)
    assert sorted(found) == sorted((name, v, i + 1) for name, own in values.items() for i, v in enumerate(sorted(own, reverse=True)))
