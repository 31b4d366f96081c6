"""Reports over recommendation lists, from the exported results or from the logs.

Functions named ``*_from_logs`` score the raw logs first (both models, k = 20)
and then ask the same question of those lists. Parameters left as ``None``
default to the data: the latest day that has lists, and, for lookups, the
list of the export's first row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank import schemas
from adrank.functions.dates import as_date, iso_day, today
from adrank.operators import analytics, audit, scoring
from adrank.operators.prepare import active_periods, active_side, countable_ads, countable_views, keep_active
from adrank.plans.jobs import logs_for_days
from adrank.plans.ranking import numbered
from adrank.sources.tables import read_advertiser_periods, read_logs, read_published_recs


# Stands in for "the latest day" when there are no lists at all, so that
# day-parameterized reports return an empty answer instead of failing.
NO_DAY = _dt.date(1970, 1, 8)


def latest_day(lists: DataFrame) -> _dt.date:
    """The latest day that has a list (one small aggregate), or NO_DAY."""
    return lists.agg(F.max("date")).first()[0] or NO_DAY


def _published(spark: SparkSession, root: str) -> DataFrame:
    return analytics.published_lists(read_published_recs(spark, root))


def scored_lists(spark: SparkSession, root: str, k: int = schemas.DEFAULT_K) -> DataFrame:
    """Both models' lists scored from the raw logs, in the lists shape."""
    logs = read_logs(spark, root)
    recs = scoring.consolidate(logs.ads_views, logs.product_views, active_side(logs.advertisers), k)
    return analytics.ranked_lists(recs)


def latest_log_day(spark: SparkSession, root: str) -> _dt.date | None:
    """The latest day with a countable row of an active advertiser in either log.

    It is the latest day that has a scored list, found by one scan and a
    global max instead of scoring the logs.
    """
    logs = read_logs(spark, root)
    active = active_side(logs.advertisers)
    days = keep_active(countable_ads(logs.ads_views).select("date", "advertiser_id"), active).unionByName(
        keep_active(countable_views(logs.product_views).select("date", "advertiser_id"), active)
    )
    latest = days.agg(F.max("date")).first()[0]
    return latest


def first_export_row(spark: SparkSession, root: str) -> dict:
    """The advertiser_id, date and modelo of the export's first row (empty text if none)."""
    first = read_published_recs(spark, root).orderBy("row_index").select("advertiser_id", "date", "modelo").first()
    return first.asDict() if first is not None else {"advertiser_id": "", "date": "", "modelo": ""}


def recommendation_lists(spark: SparkSession, root: str) -> DataFrame:
    return analytics.recommendation_lists(_published(spark, root))


def recommendation_lookup(
    spark: SparkSession, root: str, advertiser_id: str | None = None, day: str | None = None,
    modelo: str | None = None,
) -> DataFrame:
    if advertiser_id is None or day is None or modelo is None:
        first = first_export_row(spark, root)
        advertiser_id = first["advertiser_id"] if advertiser_id is None else advertiser_id
        day = first["date"] if day is None else day
        modelo = first["modelo"] if modelo is None else modelo
    return analytics.recommendation_lookup(read_published_recs(spark, root), advertiser_id, day, modelo)


def advertiser_stats(spark: SparkSession, root: str) -> DataFrame:
    return analytics.advertiser_stats(read_published_recs(spark, root))


def model_overlap(spark: SparkSession, root: str) -> DataFrame:
    return analytics.model_overlap(_published(spark, root))


def model_overlap_lookup(
    spark: SparkSession, root: str, advertiser_id: str | None = None, day: str | None = None
) -> DataFrame:
    if advertiser_id is None or day is None:
        first = first_export_row(spark, root)
        advertiser_id = first["advertiser_id"] if advertiser_id is None else advertiser_id
        day = first["date"] if day is None else day
    return analytics.model_overlap_lookup(read_published_recs(spark, root), advertiser_id, day)


def model_overlap_sorted(spark: SparkSession, root: str) -> DataFrame:
    return analytics.model_overlap_sorted(_published(spark, root))


def _history_window(published: DataFrame, day: _dt.date, days_back: int) -> DataFrame:
    # Exported days are yyyy-MM-dd text, whose text order is day order, so a
    # text range on the raw column is pushed to the Parquet scan before parsing.
    lo = (day - _dt.timedelta(days=days_back)).isoformat()
    return published.where(F.col("date").between(lo, day.isoformat()))


def recommendation_history(
    spark: SparkSession, root: str, day: _dt.date | str | None = None,
    days_back: int = analytics.DEFAULT_HISTORY_DAYS,
) -> DataFrame:
    """Per advertiser and model, the exported lists of the eight days ending on ``day`` (default: today)."""
    published = read_published_recs(spark, root)
    day = as_date(day) if day is not None else today()
    lists = analytics.published_lists(_history_window(published, day, days_back))
    return analytics.history(lists, day, days_back)


def latest_history(spark: SparkSession, root: str) -> DataFrame:
    """The history that ends on the latest exported day."""
    return recommendation_history(spark, root, latest_day(read_published_recs(spark, root).select(iso_day("date").alias("date"))))


def new_products(
    spark: SparkSession, root: str, modelo: str = schemas.CTR_MODEL, day: _dt.date | str | None = None
) -> DataFrame:
    lists = _published(spark, root)
    return analytics.new_products(lists, modelo, as_date(day) if day is not None else latest_day(lists))


def new_products_by_advertiser(
    spark: SparkSession, root: str, modelo: str = schemas.CTR_MODEL, day: _dt.date | str | None = None
) -> DataFrame:
    lists = _published(spark, root)
    return analytics.new_products_by_advertiser(
        lists, modelo, as_date(day) if day is not None else latest_day(lists)
    )


def variation_series(spark: SparkSession, root: str, modelo: str = schemas.CTR_MODEL) -> DataFrame:
    return analytics.variation_series(_published(spark, root), modelo)


def list_turnover(spark: SparkSession, root: str) -> DataFrame:
    return analytics.list_turnover(_published(spark, root))


def overlap_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.overlap_counts(_published(spark, root))


def recommendation_lists_from_logs(spark: SparkSession, root: str) -> DataFrame:
    return analytics.recommendation_lists(scored_lists(spark, root)).drop("n_products")


def model_overlap_from_logs(spark: SparkSession, root: str) -> DataFrame:
    return analytics.model_overlap(scored_lists(spark, root))


def scored_days(spark: SparkSession, root: str, last: _dt.date | str | None, days_back: int) -> tuple[_dt.date, DataFrame]:
    """``last`` (default: the latest day in the logs) and the lists scored for it and the ``days_back`` days before.

    The days are settled first, so only their rows are read and scored.
    """
    last = as_date(last) if last is not None else latest_log_day(spark, root) or NO_DAY
    logs = read_logs(spark, root)
    days = [last - _dt.timedelta(days=n) for n in range(days_back + 1)]
    recs = scoring.consolidate(logs_for_days(logs.ads_views, days), logs_for_days(logs.product_views, days), active_side(logs.advertisers))
    return last, analytics.ranked_lists(recs)


def new_products_from_logs(
    spark: SparkSession, root: str, modelo: str = schemas.CTR_MODEL, day: _dt.date | str | None = None
) -> DataFrame:
    day, lists = scored_days(spark, root, day, 1)
    return analytics.new_products(lists, modelo, day)


def variation_series_from_logs(spark: SparkSession, root: str, modelo: str = schemas.CTR_MODEL) -> DataFrame:
    return analytics.variation_series(scored_lists(spark, root), modelo)


def history_from_logs(
    spark: SparkSession, root: str, day: _dt.date | str | None = None,
    days_back: int = analytics.DEFAULT_HISTORY_DAYS,
) -> DataFrame:
    day, lists = scored_days(spark, root, day, days_back)
    return analytics.history(lists, day, days_back)


def list_sizes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.list_sizes(_published(spark, root))


def next_list_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.next_list_day(_published(spark, root))


def split_lists(spark: SparkSession, root: str) -> DataFrame:
    return analytics.split_lists(_published(spark, root))


def variation_ranking(spark: SparkSession, root: str, modelo: str = schemas.CTR_MODEL) -> DataFrame:
    return analytics.variation_ranking(_published(spark, root), modelo)


def lists_of_day(spark: SparkSession, root: str, day: _dt.date | str | None = None) -> DataFrame:
    """The exported lists of one day (default: the latest), typed, with explicit rank.

    The day is matched on the raw text first, so Parquet skips other days.
    """
    published = read_published_recs(spark, root)
    day = as_date(day) if day is not None else latest_day(published.select(iso_day("date").alias("date")))
    one_day = published.where(F.col("date") == F.lit(day.isoformat()))
    return audit.import_published_results(one_day).where(F.col("date") == F.lit(day))


LISTS_OF_DAY_SQL = """WITH imported AS (
  SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, advertiser_id, product_id, modelo,
         row_number() OVER (PARTITION BY date, advertiser_id, modelo ORDER BY row_index) AS rank
  FROM published_recs)
SELECT * FROM imported WHERE date = (SELECT max(date) FROM imported)"""


def list_turnover_from_logs(spark: SparkSession, root: str) -> DataFrame:
    """Products entering and leaving each scored list against the previous day's list."""
    return analytics.list_turnover(scored_lists(spark, root))


def model_agreement_from_logs(spark: SparkSession, root: str) -> DataFrame:
    """Per-day agreement of the two models scored from the logs."""
    return audit.model_agreement(scored_lists(spark, root))


def history_lookup(
    spark: SparkSession, root: str, advertiser_id: str, modelo: str, day: _dt.date | str | None = None
) -> DataFrame:
    """One advertiser's exported lists under one model for the eight days ending on ``day`` (default: today)."""
    day = as_date(day) if day is not None else today()
    published = _history_window(read_published_recs(spark, root), day, analytics.DEFAULT_HISTORY_DAYS)
    return analytics.history_lookup(analytics.published_lists(published), advertiser_id, modelo, day)


def first_list_history(spark: SparkSession, root: str) -> DataFrame:
    """The history that ends on the list of the export's first row."""
    first = first_export_row(spark, root)
    return history_lookup(spark, root, first["advertiser_id"], first["modelo"], first["date"] or NO_DAY)


def new_products_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Per day and model, advertisers by their number of products that no list had the day before, most first."""
    counts = analytics.new_product_counts(_published(spark, root))
    ranked = numbered(spark, counts, ["date", "modelo"], [F.desc("new_products"), F.asc("advertiser_id")], "position")
    return ranked.select("date", "modelo", "position", "advertiser_id", "new_products")


def lists_in_force(spark: SparkSession, root: str) -> DataFrame:
    """The exported list to serve to each active advertiser on every day of the export."""
    published = _published(spark, root)
    first, last = published.agg(F.min("date"), F.max("date")).first()
    periods = active_periods(read_advertiser_periods(spark, root))
    # Without any list there is no day to answer for: a range that ends before it starts.
    return analytics.lists_in_force(published, periods, first or NO_DAY, last or NO_DAY - _dt.timedelta(days=1))


def compare_with_published(spark: SparkSession, root: str) -> DataFrame:
    """Each exported list of the two models against the list scored from the logs."""
    published = _published(spark, root).where(F.col("modelo").isin(*schemas.MODELS))
    return analytics.compared_lists(published, scored_lists(spark, root))
