"""Streaming jobs over a folder of raw tables, run until all arrived rows are processed.

The logs ``<root>/ads_views.parquet`` and ``<root>/product_views.parquet`` are
read as file streams; state, checkpoints and outputs go under a fresh folder
of the session's shared folder unless ``work_root`` is given. Calling a job
again with the same ``work_root`` resumes it from its checkpoint. Each
function returns the stored result once the available input is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adrank import schemas
from adrank.functions.dates import duckdb_log_day
from adrank.operators.prepare import active_side
from adrank.operators.quality import ACTIVE_TRAFFIC_SQL
from adrank.operators.scoring import (
    CTR_STATS_CTE,
    CTR_STATS_SQL,
    TOP_CTR_CTE,
    TOP_PRODUCT_SQL,
    VIEW_COUNTS_SQL,
)
from adrank.session import job_folder
from adrank.sources.tables import is_folder, read_advertisers, table_path
from adrank.streaming import jobs as S


#: Landing sorts each task's rows by day, so a backlog is landed in parts of this size.
INGEST_BYTES = 256 << 20


def _streams(spark: SparkSession, root: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None):
    """Both logs as streams, whether a table is one file or a folder of part files."""

    def stream(name: str, schema):
        path = table_path(root, name)
        if is_folder(spark, path):
            return S.log_stream(spark, path, schema, None, max_files_per_trigger, max_bytes_per_trigger)
        return S.log_stream(spark, root, schema, f"{name}.parquet", max_files_per_trigger, max_bytes_per_trigger)

    return stream("ads_views", schemas.ADS_VIEWS), stream("product_views", schemas.PRODUCT_VIEWS)


def stream_ingest_logs(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    work = work_root or job_folder(spark, "stream-ingest")
    ads, views = _streams(spark, root, max_bytes_per_trigger=INGEST_BYTES)
    S.ingest_logs(ads, views, f"{work}/landed", f"{work}/quarantine", f"{work}/checkpoints")
    return S.read_landed(spark, f"{work}/landed")


def stream_ctr_stats(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    work = work_root or job_folder(spark, "stream-ctr")
    ads, _ = _streams(spark, root)
    S.ctr_counts(ads, active_side(read_advertisers(spark, root)), f"{work}/counts", f"{work}/checkpoint")
    return S.read_ctr_stats(spark, f"{work}/counts")


def stream_view_counts(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    work = work_root or job_folder(spark, "stream-views")
    _, views = _streams(spark, root)
    S.view_counts(views, active_side(read_advertisers(spark, root)), f"{work}/counts", f"{work}/checkpoint")
    return S.read_view_counts(spark, f"{work}/counts")


def stream_top_ctr(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    work = work_root or job_folder(spark, "stream-top-ctr")
    ads, _ = _streams(spark, root)
    S.top_ctr(ads, active_side(read_advertisers(spark, root)), f"{work}/counts", f"{work}/lists", f"{work}/checkpoint")
    return S.read_lists(spark, f"{work}/lists", S.TOP_CTR)


def stream_top_product(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    work = work_root or job_folder(spark, "stream-top-product")
    _, views = _streams(spark, root)
    S.top_product(
        views, active_side(read_advertisers(spark, root)), f"{work}/counts", f"{work}/lists", f"{work}/checkpoint"
    )
    return S.read_lists(spark, f"{work}/lists", S.TOP_PRODUCT)


def stream_daily_recommendations(
    spark: SparkSession, root: str, hours: int = schemas.DEFAULT_RUN_HOURS, work_root: str | None = None
) -> DataFrame:
    work = work_root or job_folder(spark, "stream-daily")
    ads, views = _streams(spark, root)
    S.daily_recommendations(
        ads, views, active_side(read_advertisers(spark, root)), f"{work}/state", f"{work}/out",
        f"{work}/checkpoint", hours,
    )
    return S.read_daily_recommendations(spark, f"{work}/out")


def stream_late_rows(
    spark: SparkSession, root: str, hours: int = schemas.DEFAULT_RUN_HOURS, work_root: str | None = None
) -> DataFrame:
    work = work_root or job_folder(spark, "stream-late")
    ads, views = _streams(spark, root)
    S.late_rows(ads, views, f"{work}/counts", f"{work}/checkpoint", hours)
    return S.read_late_rows(spark, f"{work}/counts")


def stream_active_traffic(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    work = work_root or job_folder(spark, "stream-traffic")
    ads, views = _streams(spark, root)
    S.active_traffic(ads, views, active_side(read_advertisers(spark, root)), f"{work}/counts", f"{work}/checkpoint")
    return S.read_active_traffic(spark, f"{work}/counts")


# Reference SQL (DuckDB): the stored result once every row has arrived.
_DAY = duckdb_log_day("date")


def _run_us(day: str) -> str:
    """Epoch microseconds of a day's run time (00:00 UTC next day + 6 h)."""
    return f"epoch_us(CAST({day} AS TIMESTAMP)) + CAST(86400 + 6 * 3600 AS BIGINT) * 1000000"


_RUN_US = _run_us("date")
_ON_TIME = f"epoch_us(logged_at) < {_run_us(_DAY)}"

STREAM_INGEST_LOGS_SQL = f"""SELECT * FROM (
  SELECT 'ads_views' AS log, {_DAY} AS date, advertiser_id, product_id, type, logged_at FROM ads_views
  WHERE type IS NOT NULL
  UNION ALL
  SELECT 'product_views', {_DAY}, advertiser_id, product_id, CAST(NULL AS VARCHAR), logged_at FROM product_views) s
WHERE date IS NOT NULL AND advertiser_id IS NOT NULL AND product_id IS NOT NULL"""

STREAM_CTR_STATS_SQL = CTR_STATS_SQL
STREAM_VIEW_COUNTS_SQL = VIEW_COUNTS_SQL
STREAM_TOP_PRODUCT_SQL = TOP_PRODUCT_SQL
STREAM_ACTIVE_TRAFFIC_SQL = ACTIVE_TRAFFIC_SQL

STREAM_TOP_CTR_SQL = f"""WITH {CTR_STATS_CTE},
{TOP_CTR_CTE}
SELECT date, advertiser_id, product_id, rank, ctr FROM top_ctr"""

STREAM_LATE_ROWS_SQL = f"""SELECT log, date, count(*) AS late_rows, max(logged_at) AS last_logged_at FROM (
  SELECT 'ads_views' AS log, {_DAY} AS date, logged_at FROM ads_views
  UNION ALL SELECT 'product_views', {_DAY}, logged_at FROM product_views) s
WHERE date IS NOT NULL AND epoch_us(logged_at) >= {_RUN_US}
GROUP BY log, date"""

STREAM_DAILY_RECOMMENDATIONS_SQL = f"""WITH counted_ads AS (
  SELECT * FROM (SELECT {_DAY} AS date, advertiser_id, product_id, type FROM ads_views WHERE {_ON_TIME}) s
  WHERE date IS NOT NULL AND product_id IS NOT NULL AND type IS NOT NULL
    AND advertiser_id IN (SELECT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL)),
counted_views AS (
  SELECT * FROM (SELECT {_DAY} AS date, advertiser_id, product_id FROM product_views WHERE {_ON_TIME}) s
  WHERE date IS NOT NULL AND product_id IS NOT NULL
    AND advertiser_id IN (SELECT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL)),
now AS (SELECT max(epoch_us(logged_at)) AS us FROM (
  SELECT logged_at FROM ads_views UNION ALL SELECT logged_at FROM product_views) t),
c AS (
  SELECT date, advertiser_id, product_id,
         count(*) FILTER (WHERE type = 'click') AS clicks,
         count(*) FILTER (WHERE type = 'impression') AS impressions
  FROM counted_ads GROUP BY ALL),
ctr_stats AS (
  SELECT *, CASE WHEN impressions > 0 THEN clicks::DOUBLE / impressions
                 WHEN clicks > 0 THEN 'inf'::DOUBLE END AS ctr FROM c),
v AS (SELECT date, advertiser_id, product_id, count(*) AS views FROM counted_views GROUP BY ALL),
lists AS (
  SELECT date, advertiser_id, product_id, 'modelo_1' AS modelo, rank FROM (
    SELECT *, row_number() OVER (PARTITION BY date, advertiser_id ORDER BY ctr DESC NULLS LAST, product_id) AS rank
    FROM ctr_stats) a WHERE rank <= 20
  UNION ALL
  SELECT date, advertiser_id, product_id, 'modelo_2', rank FROM (
    SELECT *, row_number() OVER (PARTITION BY date, advertiser_id ORDER BY views DESC, product_id) AS rank
    FROM v) b WHERE rank <= 20)
SELECT date, advertiser_id, product_id, modelo, rank FROM lists, now WHERE {_RUN_US} <= now.us"""
