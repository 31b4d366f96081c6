"""Audits of recommendation lists: coverage per day, per advertiser and per
product, model agreement, stored copies, and the typed import of an export.

Like :mod:`adrank.operators.analytics`, most operators take the lists shape
(``date, advertiser_id, product_id, modelo, pos``); the ones that inspect the
export as stored (copies, preview, import) take the raw ``published_recs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank.functions.dates import iso_day
from adrank.operators.analytics import PUBLISHED_LISTS_CTE, SCORED_LISTS_CTE, overlap_counts

DEFAULT_PREVIEW_ROWS = 5


def advertisers_per_day(lists: DataFrame) -> DataFrame:
    """Per day and model: advertisers with a list and list rows (copies included)."""
    return lists.groupBy("date", "modelo").agg(
        F.countDistinct("advertiser_id").alias("advertisers"), F.count(F.lit(1)).alias("list_rows")
    )


def product_recommendation_days(lists: DataFrame) -> DataFrame:
    """Per advertiser, model and product: days recommended, first and last day.

    One advertiser and model's rows are its lists over the days (bounded by
    the calendar), so they are placed together once and counted locally.
    """
    return lists.repartition("advertiser_id", "modelo").groupBy("advertiser_id", "modelo", "product_id").agg(
        F.countDistinct("date").alias("days"), F.min("date").alias("first_day"), F.max("date").alias("last_day")
    )


def advertiser_active_days(lists: DataFrame) -> DataFrame:
    """Per advertiser and model: list days, first and last, and days missed between."""
    spans = lists.repartition("advertiser_id", "modelo").groupBy("advertiser_id", "modelo").agg(
        F.countDistinct("date").alias("days"), F.min("date").alias("first_day"), F.max("date").alias("last_day")
    )
    missed = F.datediff("last_day", "first_day") + 1 - F.col("days")
    return spans.withColumn("missed_days", missed.cast("bigint"))


def duplicate_result_rows(published_recs: DataFrame) -> DataFrame:
    """Export rows stored more than once (same day text, ids and model)."""
    keys = ["date", "advertiser_id", "product_id", "modelo"]
    copies = published_recs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"), F.min("row_index").alias("first_row_index")
    )
    return copies.where(F.col("copies") >= 2)


def model_agreement(lists: DataFrame) -> DataFrame:
    """Per day, totals over advertisers of list sizes and products both models share.

    Per-advertiser sizes are computed first (one row per day and advertiser),
    so the per-day totals are a partial aggregate over small rows even though
    a day holds every advertiser.
    """
    per_advertiser = overlap_counts(lists)
    totals = per_advertiser.groupBy("date").agg(
        F.count(F.lit(1)).alias("advertisers"),
        F.count_if((F.col("m1_products") > 0) & (F.col("m2_products") > 0)).cast("bigint").alias("both_models"),
        F.sum("m1_products").cast("bigint").alias("m1_products"),
        F.sum("m2_products").cast("bigint").alias("m2_products"),
        F.sum("shared").cast("bigint").alias("shared_products"),
    )
    agreement = F.when(
        F.col("m1_products") > 0, F.col("shared_products").cast("double") / F.col("m1_products").cast("double")
    )
    return totals.withColumn("agreement", agreement)


def product_shared_across_advertisers(lists: DataFrame) -> DataFrame:
    """Per day, product ids recommended to two or more advertisers (any model)."""
    shared = lists.groupBy("date", "product_id").agg(
        F.countDistinct("advertiser_id").alias("advertisers"), F.count(F.lit(1)).alias("rows")
    )
    return shared.where(F.col("advertisers") >= 2)


def advertisers_by_model(lists: DataFrame) -> DataFrame:
    """Per model: the number of advertisers with any list, and the sorted ids."""
    pairs = lists.select("modelo", "advertiser_id").distinct()
    return pairs.groupBy("modelo").agg(
        F.count(F.lit(1)).alias("advertisers"), F.array_sort(F.collect_list("advertiser_id")).alias("advertiser_ids")
    )


def preview_recommendations(published_recs: DataFrame, first_n: int = DEFAULT_PREVIEW_ROWS) -> DataFrame:
    """The first rows of the export in stored order (a top-n, not a full sort)."""
    return published_recs.orderBy("row_index").limit(first_n)


def import_published_results(published_recs: DataFrame) -> DataFrame:
    """The export as a typed list table whose stored order is an explicit rank.

    A stored copy of a row gets its own, later rank.
    """
    window = Window.partitionBy("date", "advertiser_id", "modelo").orderBy("row_index")
    ranked = published_recs.withColumn("rank", F.row_number().over(window).cast("bigint"))
    return ranked.select(iso_day("date").alias("date"), "advertiser_id", "product_id", "modelo", "rank")


# Reference SQL (DuckDB).
ADVERTISERS_PER_DAY_SQL = f"""WITH {PUBLISHED_LISTS_CTE}
SELECT date, modelo, count(DISTINCT advertiser_id) AS advertisers, count(*) AS list_rows
FROM plists GROUP BY date, modelo"""

PRODUCT_RECOMMENDATION_DAYS_SQL = f"""WITH {PUBLISHED_LISTS_CTE}
SELECT advertiser_id, modelo, product_id, count(DISTINCT date) AS days,
       min(date) AS first_day, max(date) AS last_day
FROM plists GROUP BY advertiser_id, modelo, product_id"""

ADVERTISER_ACTIVE_DAYS_SQL = f"""WITH {PUBLISHED_LISTS_CTE}
SELECT advertiser_id, modelo, count(DISTINCT date) AS days, min(date) AS first_day,
       max(date) AS last_day,
       CAST(max(date) - min(date) + 1 - count(DISTINCT date) AS BIGINT) AS missed_days
FROM plists GROUP BY advertiser_id, modelo"""

DUPLICATE_RESULT_ROWS_SQL = """SELECT date, advertiser_id, product_id, modelo, count(*) AS copies,
       min(row_index) AS first_row_index
FROM published_recs GROUP BY date, advertiser_id, product_id, modelo HAVING count(*) >= 2"""


def model_agreement_sql(lists_cte: str) -> str:
    return f"""WITH {lists_cte},
sets AS (
  SELECT date, advertiser_id, product_id,
         bool_or(modelo = 'modelo_1') AS in1, bool_or(modelo = 'modelo_2') AS in2
  FROM plists WHERE modelo IN ('modelo_1', 'modelo_2') GROUP BY ALL),
per AS (
  SELECT date, advertiser_id, count(*) FILTER (WHERE in1) AS m1, count(*) FILTER (WHERE in2) AS m2,
         count(*) FILTER (WHERE in1 AND in2) AS shared
  FROM sets GROUP BY ALL)
SELECT date, count(*) AS advertisers, count(*) FILTER (WHERE m1 > 0 AND m2 > 0) AS both_models,
       CAST(sum(m1) AS BIGINT) AS m1_products, CAST(sum(m2) AS BIGINT) AS m2_products,
       CAST(sum(shared) AS BIGINT) AS shared_products,
       CASE WHEN sum(m1) > 0 THEN sum(shared) / sum(m1) END AS agreement
FROM per GROUP BY date"""


MODEL_AGREEMENT_SQL = model_agreement_sql(PUBLISHED_LISTS_CTE)
MODEL_AGREEMENT_FROM_LOGS_SQL = model_agreement_sql(SCORED_LISTS_CTE)

PRODUCT_SHARED_ACROSS_ADVERTISERS_SQL = f"""WITH {PUBLISHED_LISTS_CTE}
SELECT date, product_id, count(DISTINCT advertiser_id) AS advertisers, count(*) AS rows
FROM plists GROUP BY date, product_id HAVING count(DISTINCT advertiser_id) >= 2"""

ADVERTISERS_BY_MODEL_SQL = """SELECT modelo, count(DISTINCT advertiser_id) AS advertisers,
       list_sort(list(DISTINCT advertiser_id)) AS advertiser_ids
FROM published_recs GROUP BY modelo"""

PREVIEW_RECOMMENDATIONS_SQL = """SELECT row_index, date, advertiser_id, product_id, modelo
FROM published_recs ORDER BY row_index LIMIT 5"""

IMPORT_PUBLISHED_RESULTS_SQL = """SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, advertiser_id,
       product_id, modelo,
       row_number() OVER (PARTITION BY date, advertiser_id, modelo ORDER BY row_index) AS rank
FROM published_recs"""
