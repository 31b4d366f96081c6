"""Preparing the logs for scoring: typed days, countable rows, active advertisers.

A log row *counts* when it names a day, has a product and (for the ad log) a
type, and its advertiser is on the allow-list exactly as written (case and
blanks count; listing an id twice changes nothing). Every repeated row is a
separate event and counts.

The allow-list is small next to the logs, but it grows with the number of
advertisers, so it is broadcast only after its size has been measured
(:func:`active_side`); above the limit the semi-join stays a shuffle join
(AQE may still convert it at runtime).
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrank import schemas
from adrank.functions.dates import as_date, log_day, raw_day_filter

# Largest allow-list that is broadcast to every task (measured bytes of ids).
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Per-row overhead assumed for a broadcast hash relation entry.
_ROW_OVERHEAD_BYTES = 48

# Reasons a log row cannot be counted, in the order they are checked.
BAD_DATE = "bad_date"
NULL_ADVERTISER = "null_advertiser"
NULL_PRODUCT = "null_product"
NULL_TYPE = "null_type"


def active_side(
    advertisers: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES, distinct: bool = False
) -> DataFrame:
    """The allow-list as the right side of a join, broadcast if it is small.

    Runs one small aggregate over the allow-list to measure it; the result is
    marked for broadcast only when the measured size is within the limit.
    Semi- and anti-joins ignore repeated ids; pass ``distinct=True`` for a
    side that is left-joined to flag activity, so that no row is multiplied.
    """
    ids = advertisers.select("advertiser_id").where(F.col("advertiser_id").isNotNull())
    if distinct:
        ids = ids.distinct()
    return F.broadcast(ids) if allowlist_bytes(ids) <= max_broadcast_bytes else ids


def allowlist_bytes(ids: DataFrame) -> int:
    """Bytes an allow-list takes as a broadcast hash relation, measured anew each time as the list may have grown."""
    measured = ids.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.octet_length("advertiser_id")), F.lit(0)).alias("chars"),
    ).first()
    return int(measured["chars"]) + int(measured["n"]) * _ROW_OVERHEAD_BYTES


def tasks_for(rows_per_task: int, *tables: DataFrame) -> int:
    """How many tasks give each about ``rows_per_task`` rows of ``tables``; stored Parquet is counted by its footers alone."""
    return max(1, math.ceil(sum(table.count() for table in tables) / rows_per_task))


def active_periods(periods: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """The periods in which advertisers are active, as an allow-list that depends on the day.

    ``periods`` (advertiser_id, valid_from, valid_to) includes both bounds; a
    null bound is open. Periods that end before they start cover no day.
    """
    known = periods.select("advertiser_id", "valid_from", "valid_to").where("advertiser_id IS NOT NULL AND (valid_from <= valid_to) IS NOT FALSE").distinct()
    return F.broadcast(known) if allowlist_bytes(known) <= max_broadcast_bytes else known


def keep_active(df: DataFrame, active: DataFrame) -> DataFrame:
    """Rows whose advertiser_id exactly equals an allow-list entry.

    ``active`` comes from :func:`active_side`, or from :func:`active_periods`
    for entries that hold on certain days; then ``df`` has a ``date``. A left
    semi-join never multiplies rows, so repeated and overlapping entries change
    nothing.
    """
    if "valid_from" not in active.columns:
        return df.join(active, "advertiser_id", "left_semi").select(*df.columns)
    listed = active.withColumnRenamed("advertiser_id", "listed_id")
    covered = (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("date"))) & (F.col("valid_to").isNull() | (F.col("date") <= F.col("valid_to")))
    return df.join(listed, (F.col("advertiser_id") == F.col("listed_id")) & covered, "left_semi")


def day_of(log: DataFrame) -> Column:
    """The day of a log row: parsed from raw text, or taken as is once ingested."""
    if isinstance(log.schema["date"].dataType, T.DateType):
        return F.col("date")
    return log_day("date")


def countable_ads(ads_views: DataFrame, require_day: bool = True) -> DataFrame:
    """Ad events that can be counted, with their day (any type text).

    With ``require_day=False`` rows without a day are kept (with a NULL day)
    for a caller that drops them after aggregating (see :func:`with_day`).
    """
    rows = ads_views.select(day_of(ads_views).alias("date"), "advertiser_id", "product_id", "type")
    cond = F.col("advertiser_id").isNotNull() & F.col("product_id").isNotNull() & F.col("type").isNotNull()
    return rows.where(cond & F.col("date").isNotNull() if require_day else cond)


def countable_views(product_views: DataFrame, require_day: bool = True) -> DataFrame:
    """Page views that can be counted, with their day (see :func:`countable_ads`)."""
    rows = product_views.select(day_of(product_views).alias("date"), "advertiser_id", "product_id")
    cond = F.col("advertiser_id").isNotNull() & F.col("product_id").isNotNull()
    return rows.where(cond & F.col("date").isNotNull() if require_day else cond)


def with_day(counts: DataFrame, count_column: str) -> DataFrame:
    """Aggregated counts without the groups of rows that named no day.

    A filter on the day alone would be pushed below the aggregation and would
    parse every row's day a second time. This predicate also reads an
    aggregate result (``count_column``, never negative), so Catalyst keeps it
    above the aggregation and each row's day is parsed once.
    """
    return counts.where(F.when(F.col("date").isNull(), F.lit(False)).otherwise(F.col(count_column) >= 0))


def for_raw_day(log: DataFrame, day: _dt.date | str) -> DataFrame:
    """Rows of a raw log whose date text names ``day``.

    A pushdown-friendly text pre-filter lets Parquet skip row groups of other
    days; the exact parse then keeps only rows that really name ``day``.
    """
    day = as_date(day)
    return log.where(raw_day_filter("date", day)).where(log_day("date") == F.lit(day))


def reject_reason(with_type: bool) -> Column:
    """The first reason a raw log row cannot be counted, or NULL if it can."""
    reason = (
        F.when(log_day("date").isNull(), F.lit(BAD_DATE))
        .when(F.col("advertiser_id").isNull(), F.lit(NULL_ADVERTISER))
        .when(F.col("product_id").isNull(), F.lit(NULL_PRODUCT))
    )
    if with_type:
        reason = reason.when(F.col("type").isNull(), F.lit(NULL_TYPE))
    return reason


def typed_log(log: DataFrame, with_type: bool) -> DataFrame:
    """Raw log rows with their parsed day and rejection reason (NULL = accepted)."""
    cols = [
        log_day("date").alias("day"),
        F.col("date").alias("raw_date"),
        "advertiser_id",
        "product_id",
        F.col("type") if with_type else F.lit(None).cast("string").alias("type"),
        "logged_at",
        reject_reason(with_type).alias("reason"),
    ]
    return log.select(*cols)


def both_logs(ads_views: DataFrame, product_views: DataFrame) -> DataFrame:
    """Both raw logs stacked, tagged with ``log``; views have a NULL type."""
    ads = ads_views.select(
        F.lit(schemas.ADS_LOG).alias("log"), "date", "advertiser_id", "product_id", "type", "logged_at"
    )
    views = product_views.select(
        F.lit(schemas.VIEWS_LOG).alias("log"),
        "date",
        "advertiser_id",
        "product_id",
        F.lit(None).cast("string").alias("type"),
        "logged_at",
    )
    return ads.unionByName(views)


def previous_day_logs(ads_views: DataFrame, product_views: DataFrame, run_date: _dt.date | str) -> DataFrame:
    """Both raw logs cut to the day before ``run_date`` (all advertisers), with typed day."""
    day = as_date(run_date) - _dt.timedelta(days=1)
    rows = both_logs(for_raw_day(ads_views, day), for_raw_day(product_views, day))
    return rows.select("log", F.lit(day).alias("date"), "advertiser_id", "product_id", "type", "logged_at")


def active_log_rows(ads_views: DataFrame, product_views: DataFrame, active: DataFrame) -> DataFrame:
    """Every raw row of both logs whose advertiser is on the allow-list, as stored."""
    return both_logs(keep_active(ads_views, active), keep_active(product_views, active))
