"""Scoring reports over a folder of raw tables (``<root>/<table>.parquet``).

Each function reads the logs it needs with fixed schemas and returns a lazy
DataFrame; the caller decides whether to collect, write or stream it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank import schemas
from adrank.operators import click_model, scoring, tuning
from adrank.functions.dates import duckdb_log_day
from adrank.operators import prepare
from adrank.operators.prepare import active_side
from adrank.plans.list_reports import NO_DAY, latest_log_day
from adrank.plans.ranking import numbered
from adrank.session import job_folder
from adrank.sources import store
from adrank.sources.tables import read_advertisers, read_ads_views, read_logs, read_product_views


def ctr_stats(spark: SparkSession, root: str) -> DataFrame:
    """Clicks, impressions and CTR per day, active advertiser and product."""
    return scoring.ctr_stats(read_ads_views(spark, root), active_side(read_advertisers(spark, root)))


def view_counts(spark: SparkSession, root: str) -> DataFrame:
    """Page views per day, active advertiser and product."""
    return scoring.view_counts(read_product_views(spark, root), active_side(read_advertisers(spark, root)))


def top_ctr(spark: SparkSession, root: str, k: int = schemas.DEFAULT_K) -> DataFrame:
    """modelo_1 lists with their counts: the k products of highest CTR."""
    return scoring.top_ctr(read_ads_views(spark, root), active_side(read_advertisers(spark, root)), k)


def top_product(spark: SparkSession, root: str, k: int = schemas.DEFAULT_K) -> DataFrame:
    """modelo_2 lists with their view counts: the k most viewed products."""
    return scoring.top_product(read_product_views(spark, root), active_side(read_advertisers(spark, root)), k)


def least_viewed_products(spark: SparkSession, root: str, k: int = schemas.DEFAULT_K) -> DataFrame:
    """The k least viewed of each active advertiser's viewed products per day."""
    return scoring.least_viewed_products(
        read_product_views(spark, root), active_side(read_advertisers(spark, root)), k
    )


def consolidate(spark: SparkSession, root: str, k: int = schemas.DEFAULT_K) -> DataFrame:
    """Both models' lists over every day, labelled by model."""
    logs = read_logs(spark, root)
    return scoring.consolidate(logs.ads_views, logs.product_views, active_side(logs.advertisers), k)


def overlap_table(spark: SparkSession, root: str, k: int = schemas.DEFAULT_K) -> DataFrame:
    """The consolidated lists with the advertiser-product key."""
    return scoring.overlap_table(consolidate(spark, root, k))


def previous_day_logs(spark: SparkSession, root: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Both logs cut to the day before ``run_date`` (default: the day after the latest list day)."""
    logs = read_logs(spark, root)
    if run_date is None:
        run_date = (latest_log_day(spark, root) or NO_DAY) + _dt.timedelta(days=1)
    return prepare.previous_day_logs(logs.ads_views, logs.product_views, run_date)


def active_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row of both logs that belongs to an active advertiser."""
    logs = read_logs(spark, root)
    return prepare.active_log_rows(logs.ads_views, logs.product_views, active_side(logs.advertisers))


def ad_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counted ad events per day, active advertiser, product and type."""
    return scoring.ad_event_counts(read_ads_views(spark, root), active_side(read_advertisers(spark, root)))


def sorted_lists(spark: SparkSession, root: str, k: int = schemas.DEFAULT_K) -> DataFrame:
    """The consolidated lists sorted by day, advertiser, model and rank."""
    return scoring.sorted_lists(consolidate(spark, root, k))


# Reference SQL (DuckDB) of the log preparation reports.
_DAY = duckdb_log_day("date")
_ALLOW = "(SELECT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL)"

PREVIOUS_DAY_LOGS_SQL = f"""WITH {scoring.COUNTED_ADS_CTE},
{scoring.COUNTED_VIEWS_CTE},
params AS (SELECT max(date) AS d FROM (SELECT date FROM counted_ads UNION ALL SELECT date FROM counted_views) u)
SELECT 'ads_views' AS log, d AS date, advertiser_id, product_id, type, logged_at
FROM ads_views, params WHERE {_DAY} = d
UNION ALL
SELECT 'product_views', d, advertiser_id, product_id, CAST(NULL AS VARCHAR), logged_at
FROM product_views, params WHERE {_DAY} = d"""

ACTIVE_LOG_ROWS_SQL = f"""SELECT 'ads_views' AS log, date, advertiser_id, product_id, type, logged_at
FROM ads_views WHERE advertiser_id IN {_ALLOW}
UNION ALL
SELECT 'product_views', date, advertiser_id, product_id, CAST(NULL AS VARCHAR), logged_at
FROM product_views WHERE advertiser_id IN {_ALLOW}"""


def ctr_trend(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Trailing-window CTR per day, active advertiser and product."""
    return scoring.ctr_trend(read_ads_views(spark, root), active_side(read_advertisers(spark, root)), days)


def ctr_trend_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The 20 products of highest trailing seven-day CTR per day and active advertiser."""
    logs = read_logs(spark, root)
    return scoring.top_trend(logs.ads_views, active_side(logs.advertisers))


def backtest_models(spark: SparkSession, root: str) -> DataFrame:
    """How many of the next day's clicks fell on products that each model's lists recommended."""
    logs = read_logs(spark, root)
    return scoring.backtest(logs.ads_views, logs.product_views, active_side(logs.advertisers))


def tune_models(spark: SparkSession, root: str) -> DataFrame:
    """Per advertiser, which model and look-back length would have caught the most clicks of the day after."""
    logs = read_logs(spark, root)
    return tuning.tuned_models(logs.ads_views, logs.product_views, active_side(logs.advertisers))


def learned_click_ranking(spark: SparkSession, root: str, test_days: int = 7) -> DataFrame:
    """Every active advertiser's products by their learned chance of a click.

    Events of the last ``test_days`` days have no part in the learning and are
    counted beside it. The daily counts are stored first, as learning reads them several times.
    """
    logs = read_logs(spark, root)
    folder = job_folder(spark, "daily-events")
    store.replace_all(scoring.ctr_stats(logs.ads_views, active_side(logs.advertisers)).where("clicks + impressions > 0").drop("ctr"), folder)
    daily = store.read_store(spark, folder, click_model.DAILY_EVENTS)
    latest = daily.agg(F.max("date")).first()[0] or NO_DAY
    products = click_model.product_events(daily, latest - _dt.timedelta(days=test_days - 1))
    ranked = numbered(spark, click_model.with_click_chance(products), ["advertiser_id"], [F.desc("p_click"), F.asc("product_id")], "rank")
    return ranked.select("advertiser_id", "product_id", "p_click", "rank", "test_events", "test_clicks")
