"""Approximate reports over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adrank.operators import approx
from adrank.operators.prepare import active_side
from adrank.session import job_folder
from adrank.sources import store
from adrank.sources.tables import read_logs


def approx_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_products(read_logs(spark, root).product_views)


def approx_distinct_advertisers(spark: SparkSession, root: str) -> DataFrame:
    logs = read_logs(spark, root)
    return approx.approx_distinct_advertisers(logs.ads_views, logs.product_views)


def approx_top_viewed(spark: SparkSession, root: str) -> DataFrame:
    logs = read_logs(spark, root)
    return approx.approx_top_viewed(logs.product_views, active_side(logs.advertisers))


def approx_ctr_quantiles(spark: SparkSession, root: str) -> DataFrame:
    logs = read_logs(spark, root)
    return approx.approx_ctr_quantiles(logs.ads_views, active_side(logs.advertisers))


def approx_products_in_range(spark: SparkSession, root: str, summaries_root: str | None = None) -> DataFrame:
    """Store one small summary per day and advertiser, and estimate from these the distinct products of 7 and 28 days."""
    logs = read_logs(spark, root)
    summaries_root = summaries_root or job_folder(spark, "product-summaries")
    store.replace_all(approx.product_summaries(logs.ads_views, logs.product_views), summaries_root)
    return approx.products_in_ranges(store.read_store(spark, summaries_root, approx.SUMMARIES), (7, 28))
