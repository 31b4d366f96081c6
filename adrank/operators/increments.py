"""Counts that grow with each arrival batch, and the lists after each of them.

A batch is the log rows that arrived on one UTC day. Its counts per day,
advertiser and product are stored as an increment; summed up, the increments give
the counts of any day as of any batch without reading the logs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrank import schemas
from adrank.functions.dates import arrival_day, duckdb_log_day
from adrank.functions.lists import ordered_array
from adrank.functions.ratios import ctr
from adrank.operators.prepare import day_of, keep_active, tasks_for
from adrank.operators.scoring import KEYS, LIST_KEYS, top_k

#: Stored counts per task where each is summed up for all later batches.
ROWS_PER_TASK = 25_000
COUNTS = ("events", "clicks", "impressions", "views")
INCREMENTS = T.StructType(
    [T.StructField("batch", T.DateType()), T.StructField("date", T.DateType()), T.StructField("advertiser_id", T.StringType()), T.StructField("product_id", T.StringType())]
    + [T.StructField(name, T.LongType()) for name in COUNTS]
)
CHANGES = T.StructType([T.StructField("batch", T.DateType()), T.StructField("date", T.DateType()), T.StructField("new_rows", T.LongType()), T.StructField("changed_lists", T.LongType())])


def increments(ads_views: DataFrame, product_views: DataFrame, active: DataFrame) -> DataFrame:
    """Per arrival day, day, active advertiser and product: counted ad events, clicks, impressions and page views."""
    is_type = lambda name: F.coalesce(F.col("type") == name, F.lit(False)).cast("bigint")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    columns = lambda log: [arrival_day("logged_at").alias("batch"), day_of(log).alias("date"), "advertiser_id", "product_id"]
    ads = ads_views.where("type IS NOT NULL").select(*columns(ads_views), one.alias("events"), is_type(schemas.CLICK).alias("clicks"), is_type(schemas.IMPRESSION).alias("impressions"), none.alias("views"))
    views = product_views.select(*columns(product_views), none.alias("events"), none.alias("clicks"), none.alias("impressions"), one.alias("views"))
    counted = ads.unionByName(views).where("date IS NOT NULL AND product_id IS NOT NULL")
    summed = counted.groupBy("batch", *KEYS).agg(*[F.sum(c).alias(c) for c in COUNTS])
    return keep_active(summed, active)


def lists_by_batch(earlier: DataFrame, added: DataFrame, k: int = schemas.DEFAULT_K) -> DataFrame:
    """(batch, date, advertiser_id, modelo, products): an advertiser's lists of each day after each batch in ``added`` with rows for them.

    ``earlier`` holds the increments of all batches before those. The lists they
    gave come with a null batch. Counts are summed up within tasks that hold
    whole lists, as many as the number of counts asks for.
    """
    tasks = tasks_for(ROWS_PER_TASK, earlier, added)
    steps = added.select(*LIST_KEYS, "batch").repartition(tasks, *LIST_KEYS).groupBy(*LIST_KEYS).agg(F.collect_set("batch").alias("steps"))
    counts = earlier.drop("batch").withColumn("since", F.lit(None).cast("date")).unionByName(added.withColumnRenamed("batch", "since"))
    later = F.filter(F.coalesce("steps", F.array().cast("array<date>")), lambda step: F.col("since").isNull() | (F.col("since") <= step))
    as_of = F.when(F.col("since").isNull(), F.array_append(later, F.lit(None).cast("date"))).otherwise(later)
    known = counts.repartition(tasks, *LIST_KEYS).join(steps, LIST_KEYS, "left").withColumn("as_of", F.explode(as_of))
    summed = known.groupBy("as_of", *KEYS).agg(*[F.sum(c).alias(c) for c in COUNTS])
    keys = ("as_of", *LIST_KEYS)
    by_ctr = top_k(summed.where("events > 0").withColumn("score", ctr("clicks", "impressions")), "score", k, keys=keys)
    by_views = top_k(summed.where("views > 0").withColumn("score", F.col("views").cast("double")), "score", k, keys=keys)
    ranked = by_ctr.withColumn("modelo", F.lit(schemas.CTR_MODEL)).unionByName(by_views.withColumn("modelo", F.lit(schemas.VIEWS_MODEL)))
    return ranked.groupBy(F.col("as_of").alias("batch"), *LIST_KEYS, "modelo").agg(ordered_array("product_id", "rank").alias("products"))


def changes(lists: DataFrame, added: DataFrame) -> DataFrame:
    """Per batch and day with counted rows in it: their number, and the lists that are new or changed by it."""
    before = F.lag("products").over(Window.partitionBy(*LIST_KEYS, "modelo").orderBy(F.col("batch").asc_nulls_first()))
    changed = lists.withColumn("changed", (~F.col("products").eqNullSafe(before)).cast("bigint")).where("batch IS NOT NULL")
    rows = added.select("batch", "date", (F.col("events") + F.col("views")).alias("new_rows"), F.lit(0).cast("bigint").alias("changed_lists"))
    both = rows.unionByName(changed.select("batch", "date", F.lit(0).cast("bigint").alias("new_rows"), F.col("changed").alias("changed_lists")))
    return both.groupBy("batch", "date").agg(F.sum("new_rows").alias("new_rows"), F.sum("changed_lists").alias("changed_lists"))


def latest_lists(lists: DataFrame) -> DataFrame:
    """The lists after the last batch of each day, one row per product."""
    latest = lists.groupBy(*LIST_KEYS, "modelo").agg(F.max_by("products", F.coalesce("batch", F.lit("0001-01-01").cast("date"))).alias("products"))
    rows = latest.select(*LIST_KEYS, "modelo", F.posexplode("products").alias("place", "product_id"))
    return rows.select("date", "advertiser_id", "product_id", "modelo", (F.col("place") + 1).cast("bigint").alias("rank"))


# Reference SQL (DuckDB): the lists of each day as of each batch that touches it.
_DAY = duckdb_log_day("date")
CHANGES_SQL = f"""WITH counted AS (
  SELECT * FROM (
    SELECT CAST(epoch_ms(epoch_ms(logged_at)) AS DATE) AS batch, {_DAY} AS date, advertiser_id, product_id, type, 0 AS view FROM ads_views WHERE type IS NOT NULL
    UNION ALL
    SELECT CAST(epoch_ms(epoch_ms(logged_at)) AS DATE), {_DAY}, advertiser_id, product_id, NULL, 1 FROM product_views) s
  WHERE date IS NOT NULL AND product_id IS NOT NULL AND advertiser_id IN (SELECT advertiser_id FROM advertisers)),
touched AS (SELECT batch, date, count(*) AS new_rows FROM counted GROUP BY ALL),
counts AS (
  SELECT t.batch, t.date, c.advertiser_id, c.product_id, count(*) FILTER (WHERE view = 0) AS events, sum(view) AS views,
         count(*) FILTER (WHERE type = 'click') AS clicks, count(*) FILTER (WHERE type = 'impression') AS impressions
  FROM touched t JOIN counted c ON c.date = t.date AND c.batch <= t.batch GROUP BY ALL),
scored AS (
  SELECT batch, date, advertiser_id, 'modelo_1' AS modelo, product_id,
         CASE WHEN impressions > 0 THEN clicks::DOUBLE / impressions WHEN clicks > 0 THEN 'inf'::DOUBLE END AS score
  FROM counts WHERE events > 0
  UNION ALL SELECT batch, date, advertiser_id, 'modelo_2', product_id, views FROM counts WHERE views > 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch, date, advertiser_id, modelo ORDER BY score DESC NULLS LAST, product_id) AS rank FROM scored),
lists AS (SELECT batch, date, advertiser_id, modelo, list(product_id ORDER BY rank) AS products FROM ranked WHERE rank <= 20 GROUP BY ALL),
compared AS (
  SELECT batch, date, products IS DISTINCT FROM lag(products) OVER (PARTITION BY date, advertiser_id, modelo ORDER BY batch) AS changed FROM lists)
SELECT t.batch, t.date, t.new_rows, (SELECT count(*) FROM compared c WHERE c.batch = t.batch AND c.date = t.date AND changed) AS changed_lists
FROM touched t"""
