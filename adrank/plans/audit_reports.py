"""Audit and data-quality reports over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adrank import schemas
from adrank.operators import analytics, audit, quality
from adrank.operators.prepare import active_side
from adrank.sources.tables import read_logs, read_published_recs, table_path


def _lists(spark: SparkSession, root: str) -> DataFrame:
    return analytics.published_lists(read_published_recs(spark, root))


def advertisers_per_day(spark: SparkSession, root: str) -> DataFrame:
    return audit.advertisers_per_day(_lists(spark, root))


def product_recommendation_days(spark: SparkSession, root: str) -> DataFrame:
    return audit.product_recommendation_days(_lists(spark, root))


def advertiser_active_days(spark: SparkSession, root: str) -> DataFrame:
    return audit.advertiser_active_days(_lists(spark, root))


def duplicate_result_rows(spark: SparkSession, root: str) -> DataFrame:
    return audit.duplicate_result_rows(read_published_recs(spark, root))


def model_agreement(spark: SparkSession, root: str) -> DataFrame:
    return audit.model_agreement(_lists(spark, root))


def product_shared_across_advertisers(spark: SparkSession, root: str) -> DataFrame:
    return audit.product_shared_across_advertisers(_lists(spark, root))


def advertisers_by_model(spark: SparkSession, root: str) -> DataFrame:
    return audit.advertisers_by_model(read_published_recs(spark, root))


def preview_recommendations(spark: SparkSession, root: str, first_n: int = audit.DEFAULT_PREVIEW_ROWS) -> DataFrame:
    return audit.preview_recommendations(read_published_recs(spark, root), first_n)


def event_type_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.event_type_report(read_logs(spark, root).ads_views)


def parse_log_dates(spark: SparkSession, root: str) -> DataFrame:
    logs = read_logs(spark, root)
    return quality.parse_log_dates(logs.ads_views, logs.product_views)


def rejected_log_rows(spark: SparkSession, root: str) -> DataFrame:
    logs = read_logs(spark, root)
    return quality.rejected_log_rows(logs.ads_views, logs.product_views)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every column as it is stored, so that a changed type or an added column shows."""
    return quality.table_profile({name: spark.read.parquet(table_path(root, name)) for name in schemas.TABLES})


def late_arrivals(spark: SparkSession, root: str, hours: int = schemas.DEFAULT_RUN_HOURS) -> DataFrame:
    logs = read_logs(spark, root)
    return quality.late_arrivals(logs.ads_views, logs.product_views, hours)


def late_days(spark: SparkSession, root: str, hours: int = schemas.DEFAULT_RUN_HOURS) -> DataFrame:
    logs = read_logs(spark, root)
    return quality.late_days(logs.ads_views, logs.product_views, hours)


def daily_traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    logs = read_logs(spark, root)
    return quality.daily_traffic_summary(
        logs.ads_views, logs.product_views, active_side(logs.advertisers, distinct=True)
    )


def inactive_advertiser_traffic(spark: SparkSession, root: str) -> DataFrame:
    logs = read_logs(spark, root)
    return quality.inactive_advertiser_traffic(logs.ads_views, logs.product_views, active_side(logs.advertisers))


def active_traffic(spark: SparkSession, root: str) -> DataFrame:
    logs = read_logs(spark, root)
    return quality.active_traffic(logs.ads_views, logs.product_views, active_side(logs.advertisers))


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    logs = read_logs(spark, root)
    return quality.quarantine_report(logs.ads_views, logs.product_views)
