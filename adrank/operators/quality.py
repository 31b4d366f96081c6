"""Data quality and traffic reports over the raw logs and the allow-list.

These expose what the scoring jobs silently skip: unreadable days, rows that
cannot be counted, event types that count as neither click nor impression,
rows that arrived after their day's run, and advertisers that are not active.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank import schemas
from adrank.functions.dates import (
    day_start_micros,
    duckdb_log_day,
    log_day,
    logged_micros,
    run_time_micros,
)
from adrank.operators.prepare import keep_active, typed_log, with_day

# Well-formed advertiser ids: exactly 20 characters from A-Z and 0-9.
ADVERTISER_ID_PATTERN = r"^[A-Z0-9]{20}\z"


def event_type_report(ads_views: DataFrame) -> DataFrame:
    """Per day (NULL for rows without one) and type text: rows, and whether counted."""
    counts = ads_views.groupBy(log_day("date").alias("date"), "type").agg(F.count(F.lit(1)).alias("rows"))
    counted = F.coalesce(F.col("type").isin(schemas.CLICK, schemas.IMPRESSION), F.lit(False))
    return counts.withColumn("counted", counted)


def parse_log_dates(ads_views: DataFrame, product_views: DataFrame) -> DataFrame:
    """Each distinct raw date text of both logs, how it reads as a day, and its rows.

    Texts are counted first and parsed afterwards, so parsing runs once per
    distinct text rather than once per row.
    """
    texts = ads_views.select(F.col("date").alias("raw"), F.lit(1).alias("a"), F.lit(0).alias("v")).unionByName(
        product_views.select(F.col("date").alias("raw"), F.lit(0).alias("a"), F.lit(1).alias("v"))
    )
    counts = texts.groupBy("raw").agg(
        F.sum("a").cast("bigint").alias("ad_rows"), F.sum("v").cast("bigint").alias("view_rows")
    )
    return counts.select("raw", log_day("raw").alias("day"), "ad_rows", "view_rows")


def rejected_log_rows(ads_views: DataFrame, product_views: DataFrame) -> DataFrame:
    """Every log row the scoring jobs cannot count, with the first reason."""
    def rejected(log: DataFrame, name: str, with_type: bool) -> DataFrame:
        return typed_log(log, with_type).where(F.col("reason").isNotNull()).select(
            F.lit(name).alias("log"), "raw_date", "advertiser_id", "product_id", "type", "logged_at", "reason"
        )

    return rejected(ads_views, schemas.ADS_LOG, True).unionByName(
        rejected(product_views, schemas.VIEWS_LOG, False)
    )


def quarantine_report(ads_views: DataFrame, product_views: DataFrame) -> DataFrame:
    """Per log, arrival day (UTC day of ``logged_at``) and reason: rows that
    cannot be counted, to catch a broken upstream export on the day it lands."""
    arrival = F.date_from_unix_date(F.floor(logged_micros("logged_at") / F.lit(86_400_000_000)).cast("int"))
    rejected = rejected_log_rows(ads_views, product_views)
    return rejected.groupBy("log", arrival.alias("arrival_day"), "reason").agg(F.count(F.lit(1)).alias("rows"))


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: stored type, table rows, non-null and null counts.

    Each table is profiled by one aggregate (a count per column), then
    unpivoted into one row per column.
    """
    profiles = []
    for name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(
            F.count(F.lit(1)).alias("rows"), *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)]
        )
        entries = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                    F.col(f"c{i}").alias("non_null"),
                )
                for i, f in enumerate(fields)
            ]
        )
        profiles.append(
            counts.select(F.lit(name).alias("table_name"), "rows", F.explode(entries).alias("e")).select(
                "table_name",
                "e.column_name",
                "e.data_type",
                "rows",
                "e.non_null",
                (F.col("rows") - F.col("e.non_null")).alias("nulls"),
            )
        )
    result = profiles[0]
    for p in profiles[1:]:
        result = result.unionByName(p)
    return result


def _timed_rows(ads_views: DataFrame, product_views: DataFrame, hours: int) -> DataFrame:
    rows = ads_views.select(F.lit(schemas.ADS_LOG).alias("log"), "date", "logged_at").unionByName(
        product_views.select(F.lit(schemas.VIEWS_LOG).alias("log"), "date", "logged_at")
    )
    typed = rows.select("log", log_day("date").alias("date"), "logged_at")
    return typed.select(
        "log",
        "date",
        "logged_at",
        (logged_micros("logged_at") >= run_time_micros("date", hours)).alias("late"),
        (logged_micros("logged_at") < day_start_micros("date")).alias("early"),
    )


def late_arrivals(
    ads_views: DataFrame, product_views: DataFrame, hours: int = schemas.DEFAULT_RUN_HOURS
) -> DataFrame:
    """Per log and day: rows, rows logged at or after the day's run, rows logged before the day."""
    counts = _timed_rows(ads_views, product_views, hours).groupBy("log", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("late").cast("bigint").alias("late_rows"),
        F.count_if("early").cast("bigint").alias("early_rows"),
    )
    return with_day(counts, "rows")


def late_days(ads_views: DataFrame, product_views: DataFrame, hours: int = schemas.DEFAULT_RUN_HOURS) -> DataFrame:
    """Days with rows logged at or after their run, with late rows per log.

    A row without a day has a NULL ``late`` flag, so the filter drops it.
    """
    late = _timed_rows(ads_views, product_views, hours).where("late")
    return late.groupBy("date").agg(
        F.count_if(F.col("log") == schemas.ADS_LOG).cast("bigint").alias("late_ad_rows"),
        F.count_if(F.col("log") == schemas.VIEWS_LOG).cast("bigint").alias("late_view_rows"),
    )


def load_active_advertisers(advertisers: DataFrame) -> DataFrame:
    """The distinct allow-list ids (kept exactly), times listed, and whether well formed."""
    ids = advertisers.where(F.col("advertiser_id").isNotNull())
    listed = ids.groupBy("advertiser_id").agg(F.count(F.lit(1)).alias("listed"))
    return listed.withColumn("well_formed", F.col("advertiser_id").rlike(ADVERTISER_ID_PATTERN))


def daily_traffic_summary(ads_views: DataFrame, product_views: DataFrame, active_ids: DataFrame) -> DataFrame:
    """Per day and advertiser (active or not): impressions, clicks, views,
    distinct viewed products, and whether the advertiser is active.

    ``active_ids`` must hold each allow-list id once (see
    :func:`adrank.operators.prepare.active_side` with ``distinct=True``), as
    it is left-joined to flag activity.
    """
    events = ads_views.select(
        "date", "advertiser_id", "type", F.lit(None).cast("string").alias("product_id"), F.lit(True).alias("is_ad")
    ).unionByName(
        product_views.select(
            "date", "advertiser_id", F.lit(None).cast("string").alias("type"), "product_id", F.lit(False).alias("is_ad")
        )
    )
    typed = events.withColumn("date", log_day("date")).where(F.col("advertiser_id").isNotNull())
    traffic = typed.groupBy("date", "advertiser_id").agg(
        F.count_if(F.col("is_ad") & (F.col("type") == schemas.IMPRESSION)).cast("bigint").alias("impressions"),
        F.count_if(F.col("is_ad") & (F.col("type") == schemas.CLICK)).cast("bigint").alias("clicks"),
        F.count_if(~F.col("is_ad")).cast("bigint").alias("views"),
        F.countDistinct("product_id").alias("viewed_products"),
    )
    traffic = with_day(traffic, "views")
    flags = active_ids.select("advertiser_id", F.lit(True).alias("is_active"))
    flagged = traffic.join(flags, "advertiser_id", "left")
    return flagged.select(
        "date",
        "advertiser_id",
        F.coalesce(F.col("is_active"), F.lit(False)).alias("active"),
        "impressions",
        "clicks",
        "views",
        "viewed_products",
    )


def inactive_advertiser_traffic(ads_views: DataFrame, product_views: DataFrame, active: DataFrame) -> DataFrame:
    """Advertisers in the logs but not on the allow-list, with rows and day span."""
    rows = ads_views.select("advertiser_id", "date", F.lit(True).alias("is_ad")).unionByName(
        product_views.select("advertiser_id", "date", F.lit(False).alias("is_ad"))
    )
    per_advertiser = (
        rows.where(F.col("advertiser_id").isNotNull())
        .withColumn("day", log_day("date"))
        .groupBy("advertiser_id")
        .agg(
            F.count_if("is_ad").cast("bigint").alias("ad_rows"),
            F.count_if(~F.col("is_ad")).cast("bigint").alias("view_rows"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    return per_advertiser.join(active, "advertiser_id", "left_anti")


def active_traffic(ads_views: DataFrame, product_views: DataFrame, active: DataFrame) -> DataFrame:
    """Per day and active advertiser: impressions, clicks and views (null products allowed)."""
    rows = ads_views.select("date", "advertiser_id", "type", F.lit(True).alias("is_ad")).unionByName(
        product_views.select("date", "advertiser_id", F.lit(None).cast("string").alias("type"), F.lit(False).alias("is_ad"))
    )
    typed = rows.withColumn("date", log_day("date"))
    counts = typed.groupBy("date", "advertiser_id").agg(
        F.count_if(F.col("is_ad") & (F.col("type") == schemas.IMPRESSION)).cast("bigint").alias("impressions"),
        F.count_if(F.col("is_ad") & (F.col("type") == schemas.CLICK)).cast("bigint").alias("clicks"),
        F.count_if(~F.col("is_ad")).cast("bigint").alias("views"),
    )
    return with_day(keep_active(counts, active), "views")


# Reference SQL (DuckDB).
_DAY = duckdb_log_day("date")
_ALLOW = "(SELECT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL)"

EVENT_TYPE_REPORT_SQL = f"""SELECT date, type, count(*) AS rows,
       coalesce(type IN ('click', 'impression'), false) AS counted
FROM (SELECT {_DAY} AS date, type FROM ads_views) s GROUP BY date, type"""

PARSE_LOG_DATES_SQL = f"""WITH texts AS (
  SELECT date, 1 AS a, 0 AS v FROM ads_views UNION ALL SELECT date, 0, 1 FROM product_views)
SELECT date AS raw, {_DAY} AS day, CAST(sum(a) AS BIGINT) AS ad_rows, CAST(sum(v) AS BIGINT) AS view_rows
FROM texts GROUP BY date"""


def _rejected_sql(table: str, with_type: bool) -> str:
    type_col = "type" if with_type else "CAST(NULL AS VARCHAR) AS type"
    type_check = "WHEN type IS NULL THEN 'null_type'" if with_type else ""
    return f"""SELECT * FROM (
  SELECT '{table}' AS log, date AS raw_date, advertiser_id, product_id, {type_col}, logged_at,
         CASE WHEN {_DAY} IS NULL THEN 'bad_date' WHEN advertiser_id IS NULL THEN 'null_advertiser'
              WHEN product_id IS NULL THEN 'null_product' {type_check} END AS reason
  FROM {table}) r WHERE reason IS NOT NULL"""


REJECTED_LOG_ROWS_SQL = f"""{_rejected_sql('ads_views', True)}
UNION ALL
{_rejected_sql('product_views', False)}"""


def _profile_sql() -> str:
    parts = []
    for table, schema in schemas.TABLES.items():
        for field in schema.fields:
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, "
                f"'{field.dataType.simpleString()}' AS data_type, count(*) AS rows, "
                f"count(\"{field.name}\") AS non_null, count(*) - count(\"{field.name}\") AS nulls FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _profile_sql()

_TIMED_SQL = f"""timed AS (
  SELECT log, date, logged_at,
         epoch_us(logged_at) >= epoch_us(CAST(date AS TIMESTAMP)) + CAST(86400 + 6 * 3600 AS BIGINT) * 1000000 AS late,
         epoch_us(logged_at) < epoch_us(CAST(date AS TIMESTAMP)) AS early
  FROM (SELECT 'ads_views' AS log, {_DAY} AS date, logged_at FROM ads_views
        UNION ALL SELECT 'product_views', {_DAY}, logged_at FROM product_views) s
  WHERE date IS NOT NULL)"""

LATE_ARRIVALS_SQL = f"""WITH {_TIMED_SQL}
SELECT log, date, count(*) AS rows, count(*) FILTER (WHERE late) AS late_rows,
       count(*) FILTER (WHERE early) AS early_rows
FROM timed GROUP BY log, date"""

LATE_DAYS_SQL = f"""WITH {_TIMED_SQL}
SELECT date, count(*) FILTER (WHERE log = 'ads_views') AS late_ad_rows,
       count(*) FILTER (WHERE log = 'product_views') AS late_view_rows
FROM timed WHERE late GROUP BY date"""

LOAD_ACTIVE_ADVERTISERS_SQL = """SELECT advertiser_id, count(*) AS listed,
       regexp_full_match(advertiser_id, '[A-Z0-9]{20}') AS well_formed
FROM advertisers WHERE advertiser_id IS NOT NULL GROUP BY advertiser_id"""

DAILY_TRAFFIC_SUMMARY_SQL = f"""WITH events AS (
  SELECT {_DAY} AS date, advertiser_id, type, CAST(NULL AS VARCHAR) AS product_id, true AS is_ad FROM ads_views
  UNION ALL
  SELECT {_DAY}, advertiser_id, NULL, product_id, false FROM product_views)
SELECT date, advertiser_id, advertiser_id IN {_ALLOW} AS active,
       count(*) FILTER (WHERE is_ad AND type = 'impression') AS impressions,
       count(*) FILTER (WHERE is_ad AND type = 'click') AS clicks,
       count(*) FILTER (WHERE NOT is_ad) AS views,
       count(DISTINCT product_id) AS viewed_products
FROM events WHERE date IS NOT NULL AND advertiser_id IS NOT NULL GROUP BY date, advertiser_id"""

INACTIVE_ADVERTISER_TRAFFIC_SQL = f"""WITH events AS (
  SELECT advertiser_id, {_DAY} AS day, true AS is_ad FROM ads_views
  UNION ALL SELECT advertiser_id, {_DAY}, false FROM product_views)
SELECT advertiser_id, count(*) FILTER (WHERE is_ad) AS ad_rows,
       count(*) FILTER (WHERE NOT is_ad) AS view_rows, min(day) AS first_day, max(day) AS last_day
FROM events WHERE advertiser_id IS NOT NULL AND advertiser_id NOT IN {_ALLOW}
GROUP BY advertiser_id"""

ACTIVE_TRAFFIC_SQL = f"""WITH events AS (
  SELECT {_DAY} AS date, advertiser_id, type, true AS is_ad FROM ads_views
  UNION ALL SELECT {_DAY}, advertiser_id, NULL, false FROM product_views)
SELECT date, advertiser_id,
       count(*) FILTER (WHERE is_ad AND type = 'impression') AS impressions,
       count(*) FILTER (WHERE is_ad AND type = 'click') AS clicks,
       count(*) FILTER (WHERE NOT is_ad) AS views
FROM events WHERE date IS NOT NULL AND advertiser_id IN {_ALLOW} GROUP BY date, advertiser_id"""

QUARANTINE_REPORT_SQL = f"""SELECT log, CAST(DATE '1970-01-01' + CAST(epoch_us(logged_at) // 86400000000 AS INTEGER) AS DATE)
         AS arrival_day, reason, count(*) AS rows
FROM ({REJECTED_LOG_ROWS_SQL}) r GROUP BY ALL"""
