"""Physical plans have the shape the operators are designed for, and results
do not depend on how the input is ordered or partitioned."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from adrank import schemas
from adrank.operators import analytics, scoring
from adrank.operators.prepare import active_side, for_raw_day
from adrank.plans import approx_reports, audit_reports, list_reports, scoring_reports
from adrank.sources import store
from adrank.sources.tables import read_logs
from tests.compare import spark_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_top_k_trims_before_the_shuffle_and_broadcasts_the_allow_list(spark, sf_mid):
    plan = plan_text(scoring_reports.top_ctr(spark, sf_mid))
    assert "row_number(), 20, Partial" in plan and "row_number(), 20, Final" in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_large_allow_list_is_not_broadcast(spark, sf_mid):
    # Spark's own size threshold is switched off so only the measured check decides.
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        logs = read_logs(spark, sf_mid)
        plan = plan_text(scoring.top_ctr(logs.ads_views, active_side(logs.advertisers, max_broadcast_bytes=0)))
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
        small = plan_text(scoring.top_ctr(logs.ads_views, active_side(logs.advertisers)))
        assert "BroadcastHashJoin" in small
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_one_day_read_pushes_filters_to_parquet(spark, sf_mid):
    plan = plan_text(for_raw_day(read_logs(spark, sf_mid).ads_views, dt.date(2025, 10, 15)))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "In(date" in pushed and "StringStartsWith(date" in pushed


def test_store_reads_prune_day_folders(spark, sf_small, tmp_path):
    store.replace_all(scoring_reports.consolidate(spark, sf_small), str(tmp_path))
    day = store.read_store(spark, str(tmp_path), schemas.RECOMMENDATIONS).where(F.col("date") == dt.date(2025, 10, 1))
    assert "PartitionFilters: [isnotnull(date" in plan_text(day)


@pytest.mark.parametrize(
    "report",
    [
        scoring_reports.consolidate,
        scoring_reports.ctr_stats,
        list_reports.model_overlap,
        list_reports.recommendation_history,
        list_reports.variation_series,
        audit_reports.daily_traffic_summary,
        audit_reports.rejected_log_rows,
        approx_reports.approx_top_viewed,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_in_plans(spark, sf_small, report):
    plan = plan_text(report(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_input_partitioning_does_not_change_lists(spark, sf_small):
    logs = read_logs(spark, sf_small)
    active = active_side(logs.advertisers)
    base = sorted(spark_rows(scoring.consolidate(logs.ads_views, logs.product_views, active)), key=repr)
    shuffled = scoring.consolidate(
        logs.ads_views.repartition(7).orderBy(F.rand(3)),
        logs.product_views.repartition(5).orderBy(F.rand(5)),
        active,
    )
    assert sorted(spark_rows(shuffled), key=repr) == base


def test_overlap_forms_agree_and_global_novelty_is_smaller(spark, sf_mid):
    lists = list_reports.scored_lists(spark, sf_mid).cache()
    ordered = {(r[0], r[1]): set(r[2].split(",")) for r in analytics.model_overlap(lists).collect()}
    exact = {(r[0], r[1]): set(r[2]) for r in analytics.model_overlap_sorted(lists).collect()}
    assert ordered == exact
    day = list_reports.latest_day(lists)
    wide = {r[1]: r[2] for r in analytics.new_products(lists, schemas.CTR_MODEL, day).collect()}
    own = {r[1]: r[2] for r in analytics.new_products_by_advertiser(lists, schemas.CTR_MODEL, day).collect()}
    assert all(n <= own.get(a, 0) for a, n in wide.items())
    lists.unpersist()


def test_lists_hold_at_most_k_with_ranks_from_one(spark, sf_mid):
    ranks = (
        scoring_reports.consolidate(spark, sf_mid)
        .groupBy("date", "advertiser_id", "modelo")
        .agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("top"), F.countDistinct("rank").alias("d"))
        .collect()
    )
    assert all(r["n"] <= 20 and r["top"] == r["n"] == r["d"] for r in ranks)


def test_scoring_parses_each_day_once(spark, sf_mid):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        scoring_reports.ctr_stats(spark, sf_mid).explain()
    # Three shape patterns, each evaluated once: no second parse in a pushed-down filter.
    assert out.getvalue().count("RLIKE(date") == 3
