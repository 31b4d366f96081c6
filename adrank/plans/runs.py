"""Jobs over a folder of raw tables, storing under the session's shared folder.

Each function reads the project tables from ``root`` (``<root>/<table>.parquet``),
runs one job of :mod:`adrank.plans.jobs` or :mod:`adrank.plans.publishing`,
writes under a fresh folder of ``spark.checkpoint.dir`` unless output paths
are given, and returns what it stored, read back from storage.

The daily run is for today unless a run date is given. Other day parameters left
as ``None`` default to the data: the day after the latest day with a countable
row, so the data day is that latest day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrank import schemas
from adrank.functions.dates import as_date, duckdb_log_day, today
from adrank.operators import analytics, audit, quality, scoring
from adrank.operators.scoring import CONSOLIDATE_SQL, COUNTED_ADS_CTE, COUNTED_VIEWS_CTE, LISTS_CTE
from adrank.operators.prepare import active_periods, active_side
from adrank.plans import jobs
from adrank.plans.list_reports import NO_DAY, latest_log_day
from adrank.session import job_folder
from adrank.sources import store
from adrank.sources.tables import Logs, read_advertiser_periods, read_logs, read_published_recs, read_published_reruns


INGESTED = T.StructType([T.StructField("file", T.StringType())])


def _default_run_date(spark: SparkSession, root: str, run_date) -> _dt.date:
    if run_date is not None:
        return as_date(run_date)
    return (latest_log_day(spark, root) or NO_DAY) + _dt.timedelta(days=1)


def ingest_ads_views(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the ad log as typed day partitions plus a quarantine; return the landed rows."""
    out = out or job_folder(spark, "ingest-ads-views")
    jobs.ingest_log(read_logs(spark, root).ads_views, out, with_type=True)
    return jobs.read_accepted(spark, out, with_type=True)


def ingest_product_views(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the page-view log as typed day partitions plus a quarantine; return the landed rows."""
    out = out or job_folder(spark, "ingest-product-views")
    jobs.ingest_log(read_logs(spark, root).product_views, out, with_type=False)
    return jobs.read_accepted(spark, out, with_type=False)


def ingested_logs(spark: SparkSession, root: str, out: str) -> Logs:
    """Ingest both logs under ``out`` and return them typed and day-partitioned.

    The input files of each finished log are recorded. As long as they are the
    same, a later call reads what was ingested instead.
    """
    raw = read_logs(spark, root)
    for name, log, with_type in ((schemas.ADS_LOG, raw.ads_views, True), (schemas.VIEWS_LOG, raw.product_views, False)):
        files, record = sorted(log.inputFiles()), f"{out}/_ingested/{name}"
        if files != sorted(r.file for r in store.read_store(spark, record, INGESTED).collect()):
            jobs.ingest_log(log, f"{out}/{name}", with_type)
            spark.createDataFrame([(f,) for f in files], INGESTED).write.mode("overwrite").parquet(record)
    return Logs(
        jobs.read_accepted(spark, f"{out}/{schemas.ADS_LOG}", with_type=True),
        jobs.read_accepted(spark, f"{out}/{schemas.VIEWS_LOG}", with_type=False),
        raw.advertisers,
    )


def load_active_advertisers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the distinct allow-list with its well-formedness flag; return it.

    ``<out>/active`` holds the ids the scoring jobs use; ``<out>/malformed``
    the ids that do not have the expected form.
    """
    out = out or job_folder(spark, "active-advertisers")
    report = quality.load_active_advertisers(read_logs(spark, root).advertisers)
    report.write.mode("overwrite").parquet(f"{out}/report")
    stored = spark.read.parquet(f"{out}/report")
    stored.select("advertiser_id").write.mode("overwrite").parquet(f"{out}/active")
    stored.where(~F.col("well_formed")).write.mode("overwrite").parquet(f"{out}/malformed")
    return stored


def import_published_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the export as a typed, day-partitioned list table with explicit rank."""
    out = out or job_folder(spark, "published-results")
    store.replace_all(audit.import_published_results(read_published_recs(spark, root)), out)
    return store.read_store(spark, out, schemas.RECOMMENDATIONS)


def merge_published_reruns(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the exported lists brought up to date with later reruns, partitioned by day; return them."""
    out = out or job_folder(spark, "current-results")
    merged = analytics.merged_reruns(analytics.published_lists(read_published_recs(spark, root)), read_published_reruns(spark, root))
    store.replace_all(merged, out)
    return store.read_store(spark, out, merged.schema)


def stage_daily_logs(
    spark: SparkSession, root: str, run_date: _dt.date | str | None = None, staging_root: str | None = None
) -> DataFrame:
    """Stage both logs for the data day before ``run_date``; return the staged rows."""
    run_date = _default_run_date(spark, root, run_date)
    logs = read_logs(spark, root)
    staging_root = staging_root or job_folder(spark, "staging")
    staged = jobs.stage_day(
        spark, logs, active_side(logs.advertisers), run_date - _dt.timedelta(days=1), staging_root
    )
    return jobs.staged_rows(staged)


def daily_run(
    spark: SparkSession,
    root: str,
    run_date: _dt.date | str | None = None,
    results_root: str | None = None,
    staging_root: str | None = None,
) -> DataFrame:
    """Score the day before ``run_date`` (default: today) and store it; return that stored day."""
    return jobs.daily_run(
        spark,
        read_logs(spark, root),
        results_root or job_folder(spark, "recommendations"),
        staging_root or job_folder(spark, "staging"),
        run_date if run_date is not None else today(),
    )


def latest_daily_run(spark: SparkSession, root: str) -> DataFrame:
    """The daily run for the latest day in the logs."""
    return daily_run(spark, root, _default_run_date(spark, root, None))


def backfill_recommendations(
    spark: SparkSession, root: str, results_root: str | None = None, overlap_root: str | None = None
) -> DataFrame:
    """Score every day; store the lists and their advertiser-product copy."""
    return jobs.backfill(
        spark,
        read_logs(spark, root),
        results_root or job_folder(spark, "recommendations"),
        overlap_root or job_folder(spark, "recommendations-overlap"),
    )


def backfill_active_periods(spark: SparkSession, root: str, results_root: str | None = None) -> DataFrame:
    """Score every day for the advertisers that were active on that day; store the lists by day, replacing all earlier ones."""
    logs = read_logs(spark, root)
    results_root = results_root or job_folder(spark, "recommendations")
    active = active_periods(read_advertiser_periods(spark, root))
    store.replace_all(scoring.consolidate(logs.ads_views, logs.product_views, active), results_root)
    return store.read_store(spark, results_root, schemas.RECOMMENDATIONS)


def backfill_range(
    spark: SparkSession,
    root: str,
    first_day: _dt.date | str | None = None,
    last_day: _dt.date | str | None = None,
    results_root: str | None = None,
) -> DataFrame:
    """Rebuild the stored days ``first_day`` .. ``last_day``; return those days.

    The range defaults to the last seven days that end on the latest log day.
    """
    last = as_date(last_day) if last_day is not None else latest_log_day(spark, root) or NO_DAY
    first = as_date(first_day) if first_day is not None else last - _dt.timedelta(days=6)
    results_root = results_root or job_folder(spark, "recommendations")
    days = [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]
    jobs.rebuild_days(spark, read_logs(spark, root), results_root, days)
    stored = store.read_store(spark, results_root, schemas.RECOMMENDATIONS)
    return stored.where(F.col("date").between(F.lit(first), F.lit(last)))


def resume_backfill(
    spark: SparkSession,
    root: str,
    results_root: str | None = None,
    days_per_batch: int = 7,
    max_batches: int | None = None,
    work_root: str | None = None,
) -> DataFrame:
    """Run (or continue) a batched backfill over the ingested logs; return the stored table.

    The logs are ingested once into day partitions so that each batch reads
    only its own days.
    """
    work_root = work_root or job_folder(spark, "backfill-work")
    logs = ingested_logs(spark, root, f"{work_root}/logs")
    return jobs.resumable_backfill(
        spark, logs, results_root or job_folder(spark, "recommendations"), days_per_batch, max_batches
    )


def rerun_late_days(
    spark: SparkSession,
    root: str,
    hours: int = schemas.DEFAULT_RUN_HOURS,
    results_root: str | None = None,
) -> DataFrame:
    """Find days that received rows after their run and rebuild exactly those days.

    Returns the late days with their late rows per log.
    """
    logs = read_logs(spark, root)
    results_root = results_root or job_folder(spark, "recommendations")
    late = quality.late_days(logs.ads_views, logs.product_views, hours)
    report_path = f"{results_root}/_late_days"
    late.write.mode("overwrite").parquet(report_path)
    stored_late = spark.read.schema(late.schema).parquet(report_path)
    days = [r["date"] for r in stored_late.select("date").collect()]
    jobs.rebuild_days(spark, logs, results_root, days)
    return stored_late


# Reference SQL (DuckDB) of what each job stores and returns, with the same
# default parameters (the data day is the latest day with lists).
_DAY = duckdb_log_day("date")
_ALLOW = "(SELECT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL)"

INGEST_ADS_VIEWS_SQL = f"""SELECT * FROM (
  SELECT {_DAY} AS date, advertiser_id, product_id, type, logged_at FROM ads_views) s
WHERE date IS NOT NULL AND advertiser_id IS NOT NULL AND product_id IS NOT NULL AND type IS NOT NULL"""

INGEST_PRODUCT_VIEWS_SQL = f"""SELECT * FROM (
  SELECT {_DAY} AS date, advertiser_id, product_id, logged_at FROM product_views) s
WHERE date IS NOT NULL AND advertiser_id IS NOT NULL AND product_id IS NOT NULL"""

STAGE_DAILY_LOGS_SQL = f"""WITH {COUNTED_ADS_CTE},
{COUNTED_VIEWS_CTE},
params AS (SELECT max(date) AS d FROM (SELECT date FROM counted_ads UNION ALL SELECT date FROM counted_views) u)
SELECT 'ads_views' AS log, d AS date, advertiser_id, product_id, type, logged_at
FROM ads_views, params WHERE {_DAY} = d AND advertiser_id IN {_ALLOW}
UNION ALL
SELECT 'product_views', d, advertiser_id, product_id, CAST(NULL AS VARCHAR), logged_at
FROM product_views, params WHERE {_DAY} = d AND advertiser_id IN {_ALLOW}"""

DAILY_RUN_SQL = f"""WITH {LISTS_CTE},
params AS (SELECT max(date) AS d FROM lists)
SELECT date, advertiser_id, product_id, modelo, rank FROM lists, params WHERE date = d"""

BACKFILL_RANGE_SQL = f"""WITH {LISTS_CTE},
params AS (SELECT max(date) AS d FROM lists)
SELECT date, advertiser_id, product_id, modelo, rank FROM lists, params WHERE date BETWEEN d - 6 AND d"""

BACKFILL_RECOMMENDATIONS_SQL = CONSOLIDATE_SQL
# The same lists with another allow-list: an entry must cover the row's day.
BACKFILL_ACTIVE_PERIODS_SQL = CONSOLIDATE_SQL.replace(
    "advertiser_id IN (SELECT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL)",
    """EXISTS (SELECT 1 FROM advertiser_periods p WHERE p.advertiser_id = s.advertiser_id
        AND s.date >= coalesce(p.valid_from, DATE '0001-01-01') AND s.date <= coalesce(p.valid_to, DATE '9999-12-31'))""",
)
RESUME_BACKFILL_SQL = CONSOLIDATE_SQL
RERUN_LATE_DAYS_SQL = quality.LATE_DAYS_SQL
IMPORT_PUBLISHED_RESULTS_SQL = audit.IMPORT_PUBLISHED_RESULTS_SQL
LOAD_ACTIVE_ADVERTISERS_SQL = quality.LOAD_ACTIVE_ADVERTISERS_SQL
