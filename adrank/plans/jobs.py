"""Scheduled and on-demand jobs that store recommendation lists.

* :func:`ingest_log` lands a raw log as a typed, day-partitioned table plus a
  quarantine of rows that cannot be counted (one scan, one write).
* :func:`stage_day` / :func:`daily_run` score one data day (the day before
  the run date) and replace exactly that day's stored lists.
* :func:`rebuild_days` rescores any set of days in one job (late-arrival
  reruns, range backfills), replacing those days and clearing the ones that
  now have no lists.
* :func:`backfill` scores every day at once; :func:`resumable_backfill` does
  it in batches of days and records finished days, so a stopped run resumes
  without missing or doubling a day.

Every job takes its output locations as arguments and is idempotent: a rerun
on unchanged input rewrites the same day folders with the same rows. Stored
outputs are read back from storage, which also cuts the lineage of later
steps, so a lost executor never forces recomputation from the raw logs.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrank import schemas
from adrank.functions.dates import as_date, raw_days_filter
from adrank.operators import scoring
from adrank.operators.prepare import (
    active_side,
    countable_ads,
    countable_views,
    day_of,
    keep_active,
    typed_log,
)
from adrank.sources import store
from adrank.sources.tables import Logs

INGEST_SCHEMA = T.StructType(
    [
        T.StructField("raw_date", T.StringType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)
ACCEPTED = "accepted"
QUARANTINE = "quarantine"
DONE_MARKERS = "_done_days"


# --------------------------------------------------------------------------- ingest


def ingest_log(log: DataFrame, root: str, with_type: bool) -> None:
    """Land a raw log under ``root`` in one pass.

    ``<root>/status=accepted/date=...`` holds countable rows with their typed
    day, other columns unchanged; ``<root>/status=quarantine`` holds the rest
    with their raw date text and the first rejection reason. The whole root is
    replaced, so ingesting the same input again adds no rows.
    """
    typed = typed_log(log, with_type)
    accepted = F.col("reason").isNull()
    landed = typed.select(
        F.when(~accepted, F.col("raw_date")).alias("raw_date"),
        "advertiser_id",
        "product_id",
        "type",
        "logged_at",
        "reason",
        F.when(accepted, F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINE)).alias("status"),
        F.when(accepted, F.col("day")).alias("date"),
    )
    landed.write.mode("overwrite").options(**store.REPLACE_ALL).partitionBy("status", "date").parquet(root)


def read_accepted(spark: SparkSession, root: str, with_type: bool) -> DataFrame:
    """The typed, day-partitioned rows landed by :func:`ingest_log` (empty if none)."""
    schema = schemas.TYPED_ADS_VIEWS if with_type else schemas.TYPED_PRODUCT_VIEWS
    try:
        return store.read_store(spark, f"{root}/status={ACCEPTED}", schema)
    except AnalysisException as error:
        store.raise_unless_missing(error)
        return spark.createDataFrame([], schema)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows of a landed log that cannot be counted, with their reason."""
    schema = T.StructType([f for f in INGEST_SCHEMA.fields if f.name not in ("status", "date")])
    try:
        return spark.read.schema(schema).parquet(f"{root}/status={QUARANTINE}")
    except AnalysisException as error:
        store.raise_unless_missing(error)
        return spark.createDataFrame([], schema)


# --------------------------------------------------------------------------- day selection


def logs_for_days(log: DataFrame, days: Iterable[_dt.date]) -> DataFrame:
    """Log rows of the given days.

    Ingested logs are pruned to those day folders; raw logs get a text
    pre-filter Parquet can push down before the exact day parse.
    """
    days = sorted({as_date(d) for d in days})
    if not days:
        return log.limit(0)
    if isinstance(log.schema["date"].dataType, T.StringType):
        log = log.where(raw_days_filter("date", days))
    return log.where(day_of(log).isin(days))


def list_days(logs: Logs, active: DataFrame) -> list[_dt.date]:
    """Every day that has a countable row of an active advertiser (bounded by the calendar)."""
    days = keep_active(countable_ads(logs.ads_views).select("date", "advertiser_id"), active).unionByName(
        keep_active(countable_views(logs.product_views).select("date", "advertiser_id"), active)
    )
    return sorted(r["date"] for r in days.select("date").distinct().collect())


# --------------------------------------------------------------------------- daily run


def stage_day(spark: SparkSession, logs: Logs, active: DataFrame, day: _dt.date, staging_root: str) -> Logs:
    """Write both logs cut to ``day`` and to active advertisers, and read them back.

    Each log is its own staged dataset, ``<staging_root>/<log>/date=<day>``;
    a rerun replaces that day's folder (also when it is now empty).
    """
    day = as_date(day)
    ads = keep_active(logs_for_days(logs.ads_views, [day]), active).select(
        "advertiser_id", "product_id", "type", "logged_at"
    )
    views = keep_active(logs_for_days(logs.product_views, [day]), active).select(
        "advertiser_id", "product_id", "logged_at"
    )
    store.replace_day(ads, f"{staging_root}/{schemas.ADS_LOG}", day)
    store.replace_day(views, f"{staging_root}/{schemas.VIEWS_LOG}", day)
    staged_ads = store.read_store(spark, f"{staging_root}/{schemas.ADS_LOG}", schemas.TYPED_ADS_VIEWS)
    staged_views = store.read_store(spark, f"{staging_root}/{schemas.VIEWS_LOG}", schemas.TYPED_PRODUCT_VIEWS)
    on_day = F.col("date") == F.lit(day)
    return Logs(staged_ads.where(on_day), staged_views.where(on_day), logs.advertisers)


def staged_rows(staged: Logs) -> DataFrame:
    """Both staged logs as one frame tagged with ``log`` (type NULL for views)."""
    ads = staged.ads_views.select(
        F.lit(schemas.ADS_LOG).alias("log"), "date", "advertiser_id", "product_id", "type", "logged_at"
    )
    views = staged.product_views.select(
        F.lit(schemas.VIEWS_LOG).alias("log"),
        "date",
        "advertiser_id",
        "product_id",
        F.lit(None).cast("string").alias("type"),
        "logged_at",
    )
    return ads.unionByName(views)


def daily_run(
    spark: SparkSession,
    logs: Logs,
    results_root: str,
    staging_root: str,
    run_date: _dt.date | str,
    k: int = schemas.DEFAULT_K,
) -> DataFrame:
    """Score the day before ``run_date`` and replace that day's stored lists.

    The day's filtered logs are staged first; scoring reads the staged rows.
    An empty day clears its earlier results. Returns the stored day.
    """
    day = as_date(run_date) - _dt.timedelta(days=1)
    active = active_side(logs.advertisers)
    staged = stage_day(spark, logs, active, day, staging_root)
    lists = scoring.consolidate(staged.ads_views, staged.product_views, active, k)
    store.replace_day(lists, results_root, day)
    return store.read_store(spark, results_root, schemas.RECOMMENDATIONS).where(F.col("date") == F.lit(day))


def rebuild_days(
    spark: SparkSession, logs: Logs, results_root: str, days: Iterable[_dt.date], k: int = schemas.DEFAULT_K
) -> list[_dt.date]:
    """Rescore the given days in one job, replacing exactly those stored days.

    Days that now have no lists are cleared; all other stored days are left
    as they were. Returns the days rebuilt.
    """
    days = sorted({as_date(d) for d in days})
    if not days:
        return []
    active = active_side(logs.advertisers)
    subset = Logs(logs_for_days(logs.ads_views, days), logs_for_days(logs.product_views, days), logs.advertisers)
    lists = scoring.consolidate(subset.ads_views, subset.product_views, active, k)
    store.replace_days(lists, results_root)
    # A day has lists exactly when it has a countable row of an active
    # advertiser; the other requested days are cleared.
    with_lists = set(list_days(subset, active))
    empty = spark.createDataFrame([], schemas.RECOMMENDATIONS)
    for day in days:
        if day not in with_lists:
            store.replace_day(empty, results_root, day)
    return days


# --------------------------------------------------------------------------- backfills


def backfill(
    spark: SparkSession, logs: Logs, results_root: str, overlap_root: str, k: int = schemas.DEFAULT_K
) -> DataFrame:
    """Score every day with both models; store the lists and their copy keyed
    by advertiser and product, both partitioned by day. Returns the stored lists."""
    lists = scoring.consolidate(logs.ads_views, logs.product_views, active_side(logs.advertisers), k)
    store.replace_all(lists, results_root)
    stored = store.read_store(spark, results_root, schemas.RECOMMENDATIONS)
    store.replace_all(scoring.overlap_table(stored), overlap_root)
    return stored


def _done_days(spark: SparkSession, results_root: str) -> set[_dt.date]:
    schema = T.StructType([T.StructField("date", T.DateType())])
    try:
        done = spark.read.schema(schema).parquet(f"{results_root}/{DONE_MARKERS}")
        return {r["date"] for r in done.distinct().collect()}
    except AnalysisException as error:
        store.raise_unless_missing(error)
        return set()


def resumable_backfill(
    spark: SparkSession,
    logs: Logs,
    results_root: str,
    days_per_batch: int = 7,
    max_batches: int | None = None,
    k: int = schemas.DEFAULT_K,
) -> DataFrame:
    """Backfill in batches of days, recording each finished day.

    Days already recorded as finished are skipped; any other day -- including
    one left half-written by a stop -- is rebuilt whole, replacing its folder.
    ``max_batches`` bounds the work of one invocation; calling again resumes.
    With day-partitioned (ingested) logs each batch reads only its days.
    Returns the stored table.
    """
    active = active_side(logs.advertisers)
    pending = [d for d in list_days(logs, active) if d not in _done_days(spark, results_root)]
    batches = [pending[i : i + days_per_batch] for i in range(0, len(pending), days_per_batch)]
    if max_batches is not None:
        batches = batches[:max_batches]
    marker_schema = T.StructType([T.StructField("date", T.DateType())])
    for batch in batches:
        rebuild_days(spark, logs, results_root, batch, k)
        store.append_rows(spark.createDataFrame([(d,) for d in batch], marker_schema), f"{results_root}/{DONE_MARKERS}")
    return store.read_store(spark, results_root, schemas.RECOMMENDATIONS)
