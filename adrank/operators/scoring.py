"""The two recommendation models and the consolidated list table.

* modelo_1 (TopCTR) ranks an advertiser's products of a day by click-through
  rate: clicks / impressions over ad events of type exactly 'click' and
  'impression' (other types count in neither). Clicks without impressions give
  +Infinity and rank first; no clicks and no impressions give NULL, ranked last.
* modelo_2 (TopProduct) ranks them by number of page views.

Both break ties on the smaller product_id (code-point order) and keep ranks
1..k; ties never extend a list.

Plan shape: parse + filter -> broadcast semi-join with the allow-list (when it
is measured small) -> partial aggregate -> shuffle on (day, advertiser,
product) -> final aggregate -> WindowGroupLimit (keeps k rows per day and
advertiser *before* the second shuffle) -> shuffle on (day, advertiser) ->
row_number. Aggregating per product before ranking bounds a hot advertiser's
window by its daily catalogue, and the partial aggregate collapses hot
products map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank import schemas
from adrank.functions.dates import duckdb_log_day
from adrank.functions.lists import concat_key
from adrank.functions.ratios import ctr
from adrank.operators.prepare import countable_ads, countable_views, keep_active, with_day

KEYS = ["date", "advertiser_id", "product_id"]
LIST_KEYS = ["date", "advertiser_id"]


def ctr_counts(counted_ads: DataFrame) -> DataFrame:
    """Clicks and impressions per day, advertiser and product."""
    return counted_ads.groupBy(*KEYS).agg(
        F.count_if(F.col("type") == schemas.CLICK).cast("bigint").alias("clicks"),
        F.count_if(F.col("type") == schemas.IMPRESSION).cast("bigint").alias("impressions"),
    )


def ad_event_counts(ads_views: DataFrame, active: DataFrame) -> DataFrame:
    """Counted ad events per day, active advertiser, product and type text."""
    counted = keep_active(countable_ads(ads_views, require_day=False), active)
    return with_day(counted.groupBy(*KEYS, "type").agg(F.count(F.lit(1)).alias("events")), "events")


def sorted_lists(recommendations: DataFrame) -> DataFrame:
    """The list table in day, advertiser, model and rank order (a range-partitioned sort)."""
    return recommendations.orderBy("date", "advertiser_id", "modelo", "rank")


def ctr_stats(ads_views: DataFrame, active: DataFrame) -> DataFrame:
    """Per day, active advertiser and product: clicks, impressions and CTR.

    ``active`` is the allow-list side from :func:`adrank.operators.prepare.active_side`.
    """
    counts = with_day(keep_active(ctr_counts(countable_ads(ads_views, require_day=False)), active), "clicks")
    return counts.select(*KEYS, "clicks", "impressions", ctr("clicks", "impressions").alias("ctr"))


def view_counts(product_views: DataFrame, active: DataFrame) -> DataFrame:
    """Per day, active advertiser and product: number of page views."""
    counts = countable_views(product_views, require_day=False).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("views"))
    return with_day(keep_active(counts, active), "views")


def ctr_trend(ads_views: DataFrame, active: DataFrame, days: int = 7) -> DataFrame:
    """Per day, active advertiser and product with counted ad events: clicks,
    impressions and CTR over the trailing ``days`` calendar days (that day and
    the ones before it), which smooths the daily CTR of rarely shown products.

    The window runs over one advertiser's product, one row per day with
    events, so its size is bounded by the number of days.
    """
    counts = with_day(keep_active(ctr_counts(countable_ads(ads_views, require_day=False)), active), "clicks")
    window = (
        Window.partitionBy("advertiser_id", "product_id").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    )
    trailing = counts.select(
        *KEYS,
        "clicks",
        "impressions",
        F.sum("clicks").over(window).alias("trailing_clicks"),
        F.sum("impressions").over(window).alias("trailing_impressions"),
    )
    return trailing.withColumn("trailing_ctr", ctr("trailing_clicks", "trailing_impressions"))


def top_trend(ads_views: DataFrame, active: DataFrame, k: int = schemas.DEFAULT_K, days: int = 7) -> DataFrame:
    """modelo_3: per day and active advertiser with counted ad events, the k products of highest trailing CTR.

    Products of the days before compete too. Each day's counts are dealt to the
    days whose window covers it, so no window over a product's history is needed.
    """
    counts = with_day(keep_active(ctr_counts(countable_ads(ads_views, require_day=False)), active), "clicks")
    # Asking for the sums here as well, and joining days null-safely, keeps both uses of the counts
    # equal, so that Spark reads the log once.
    events = F.sum(F.col("clicks") + F.col("impressions")).alias("events")
    listed = counts.groupBy(F.col("date").alias("listed_day"), F.col("advertiser_id").alias("listed_id")).agg(events).where("events >= 0")
    covered = F.explode(F.sequence("date", F.date_add("date", days - 1))).alias("date")
    dealt = counts.select(covered, "advertiser_id", "product_id", "clicks", "impressions")
    of_list = F.col("date").eqNullSafe(F.col("listed_day")) & (F.col("advertiser_id") == F.col("listed_id"))
    trailing = dealt.join(listed, of_list, "left_semi").groupBy(*KEYS).agg(F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"))
    ranked = top_k(trailing.withColumn("ctr", ctr("clicks", "impressions")), "ctr", k)
    return ranked.select(*LIST_KEYS, "product_id", F.lit(schemas.TREND_MODEL).alias("modelo"), "rank", "clicks", "impressions", "ctr")


def top_k(scored: DataFrame, score: str, k: int = schemas.DEFAULT_K, ascending: bool = False, keys: tuple[str, ...] = tuple(LIST_KEYS)) -> DataFrame:
    """The k best rows per list (``keys``) by ``score``, with ``rank``.

    NULL scores rank last in both directions; ties go to the smaller
    product_id. Filtering ``row_number() <= k`` lets Spark insert a
    WindowGroupLimit that trims each group before the shuffle.
    """
    order = F.asc_nulls_last(score) if ascending else F.desc_nulls_last(score)
    window = Window.partitionBy(*keys).orderBy(order, F.asc("product_id"))
    return scored.withColumn("rank", F.row_number().over(window).cast("bigint")).where(F.col("rank") <= k)


def top_ctr(ads_views: DataFrame, active: DataFrame, k: int = schemas.DEFAULT_K) -> DataFrame:
    """modelo_1: per day and active advertiser, the k products of highest CTR."""
    ranked = top_k(ctr_stats(ads_views, active), "ctr", k)
    return ranked.select(*LIST_KEYS, "product_id", "rank", "clicks", "impressions", "ctr")


def top_product(
    product_views: DataFrame, active: DataFrame, k: int = schemas.DEFAULT_K, ascending: bool = False
) -> DataFrame:
    """modelo_2: per day and active advertiser, the k most viewed products.

    ``ascending=True`` selects the k *least* viewed of the viewed products
    instead, as a daily job that sorts the view counts upwards would.
    """
    ranked = top_k(view_counts(product_views, active), "views", k, ascending=ascending)
    return ranked.select(*LIST_KEYS, "product_id", "rank", "views")


def least_viewed_products(product_views: DataFrame, active: DataFrame, k: int = schemas.DEFAULT_K) -> DataFrame:
    """Per day and active advertiser, the k least viewed of its viewed products."""
    return top_product(product_views, active, k, ascending=True)


def consolidate(
    ads_views: DataFrame, product_views: DataFrame, active: DataFrame, k: int = schemas.DEFAULT_K
) -> DataFrame:
    """Both models' daily lists stacked into one table labelled by ``modelo``."""
    by_ctr = top_ctr(ads_views, active, k).select(
        *LIST_KEYS, "product_id", F.lit(schemas.CTR_MODEL).alias("modelo"), "rank"
    )
    by_views = top_product(product_views, active, k).select(
        *LIST_KEYS, "product_id", F.lit(schemas.VIEWS_MODEL).alias("modelo"), "rank"
    )
    return by_ctr.unionByName(by_views)


def backtest(ads_views: DataFrame, product_views: DataFrame, active: DataFrame, k: int = schemas.DEFAULT_K) -> DataFrame:
    """Per day and model: its lists, the next day's clicks of their advertisers, and those that fell on listed products.

    Lists and clicks meet per product, then per advertiser, so each is
    aggregated before it is shuffled and nothing is joined.
    """
    clicks = ctr_stats(ads_views, active).where("clicks > 0")
    shown = clicks.select(F.date_sub("date", 1).alias("date"), "advertiser_id", "product_id", F.lit(None).cast("string").alias("modelo"), "clicks")
    listed = consolidate(ads_views, product_views, active, k).select(*KEYS, "modelo", F.lit(0).cast("bigint").alias("clicks"))
    in_list = {m: F.max(F.coalesce(F.col("modelo") == m, F.lit(False))) for m in schemas.MODELS}
    products = listed.unionByName(shown).repartition(*LIST_KEYS).groupBy(*KEYS).agg(F.sum("clicks").alias("clicks"), *[c.alias(m) for m, c in in_list.items()])
    hits = {m: F.coalesce(F.sum(F.when(F.col(m), F.col("clicks"))), F.lit(0)) for m in schemas.MODELS}
    of_model = [F.struct(F.lit(m).alias("modelo"), F.max(m).alias("listed"), F.sum("clicks").alias("clicks"), hits[m].alias("hits")) for m in schemas.MODELS]
    lists = products.groupBy(*LIST_KEYS).agg(F.array(*of_model).alias("m")).select("date", F.explode("m").alias("m")).where("m.listed")
    total = lists.groupBy("date", "m.modelo").agg(F.count("*").alias("lists"), F.sum("m.clicks").alias("clicks"), F.sum("m.hits").alias("hits"))
    return total.withColumn("hit_rate", F.try_divide("hits", "clicks"))


def overlap_table(recommendations: DataFrame) -> DataFrame:
    """The list table plus ``advertiser_product`` (the two ids, no separator).

    The joined key is ambiguous across advertisers ('AB'+'C' = 'A'+'BC'), so
    the overlap operators join on the separate columns instead.
    """
    return recommendations.withColumn("advertiser_product", concat_key())


# Reference SQL (DuckDB, over the raw tables registered under their own
# names) stating what the queries above return; tests compare against it.
_DAY = duckdb_log_day("date")

COUNTED_ADS_CTE = f"""counted_ads AS (
  SELECT * FROM (SELECT {_DAY} AS date, advertiser_id, product_id, type FROM ads_views) s
  WHERE date IS NOT NULL AND product_id IS NOT NULL AND type IS NOT NULL
    AND advertiser_id IN (SELECT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL))"""

COUNTED_VIEWS_CTE = f"""counted_views AS (
  SELECT * FROM (SELECT {_DAY} AS date, advertiser_id, product_id FROM product_views) s
  WHERE date IS NOT NULL AND product_id IS NOT NULL
    AND advertiser_id IN (SELECT advertiser_id FROM advertisers WHERE advertiser_id IS NOT NULL))"""

CTR_STATS_CTE = f"""{COUNTED_ADS_CTE},
ctr_counts AS (
  SELECT date, advertiser_id, product_id,
         count(*) FILTER (WHERE type = 'click') AS clicks,
         count(*) FILTER (WHERE type = 'impression') AS impressions
  FROM counted_ads GROUP BY date, advertiser_id, product_id),
ctr_stats AS (
  SELECT *, CASE WHEN impressions > 0 THEN clicks::DOUBLE / impressions
                 WHEN clicks > 0 THEN 'inf'::DOUBLE END AS ctr
  FROM ctr_counts)"""

VIEW_COUNTS_CTE = f"""{COUNTED_VIEWS_CTE},
view_counts AS (
  SELECT date, advertiser_id, product_id, count(*) AS views
  FROM counted_views GROUP BY date, advertiser_id, product_id)"""

TOP_CTR_CTE = """top_ctr AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, advertiser_id
                                 ORDER BY ctr DESC NULLS LAST, product_id) AS rank
    FROM ctr_stats) r WHERE rank <= 20)"""

TOP_PRODUCT_CTE = """top_product AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, advertiser_id
                                 ORDER BY views DESC, product_id) AS rank
    FROM view_counts) r WHERE rank <= 20)"""

# The consolidated list table (k = 20) as a CTE named ``lists``.
LISTS_CTE = f"""{CTR_STATS_CTE},
{VIEW_COUNTS_CTE},
{TOP_CTR_CTE},
{TOP_PRODUCT_CTE},
lists AS (
  SELECT date, advertiser_id, product_id, 'modelo_1' AS modelo, rank FROM top_ctr
  UNION ALL
  SELECT date, advertiser_id, product_id, 'modelo_2' AS modelo, rank FROM top_product)"""

CTR_STATS_SQL = f"""WITH {CTR_STATS_CTE}
SELECT date, advertiser_id, product_id, clicks, impressions, ctr FROM ctr_stats"""

VIEW_COUNTS_SQL = f"""WITH {VIEW_COUNTS_CTE}
SELECT date, advertiser_id, product_id, views FROM view_counts"""

TOP_CTR_SQL = f"""WITH {CTR_STATS_CTE},
{TOP_CTR_CTE}
SELECT date, advertiser_id, product_id, rank, clicks, impressions, ctr FROM top_ctr"""

TOP_PRODUCT_SQL = f"""WITH {VIEW_COUNTS_CTE},
{TOP_PRODUCT_CTE}
SELECT date, advertiser_id, product_id, rank, views FROM top_product"""

LEAST_VIEWED_PRODUCTS_SQL = f"""WITH {VIEW_COUNTS_CTE}
SELECT date, advertiser_id, product_id, rank, views FROM (
  SELECT *, row_number() OVER (PARTITION BY date, advertiser_id
                               ORDER BY views ASC, product_id) AS rank
  FROM view_counts) r WHERE rank <= 20"""

CONSOLIDATE_SQL = f"""WITH {LISTS_CTE}
SELECT date, advertiser_id, product_id, modelo, rank FROM lists"""

OVERLAP_TABLE_SQL = f"""WITH {LISTS_CTE}
SELECT date, advertiser_id, product_id, modelo, rank,
       advertiser_id || product_id AS advertiser_product FROM lists"""

AD_EVENT_COUNTS_SQL = f"""WITH {COUNTED_ADS_CTE}
SELECT date, advertiser_id, product_id, type, count(*) AS events
FROM counted_ads GROUP BY date, advertiser_id, product_id, type"""

CTR_TREND_SQL = f"""WITH {CTR_STATS_CTE},
rolling AS (
  SELECT date, advertiser_id, product_id, clicks, impressions,
         CAST(sum(clicks) OVER w AS BIGINT) AS trailing_clicks,
         CAST(sum(impressions) OVER w AS BIGINT) AS trailing_impressions
  FROM ctr_counts
  WINDOW w AS (PARTITION BY advertiser_id, product_id ORDER BY date
               RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))
SELECT *, CASE WHEN trailing_impressions > 0 THEN trailing_clicks::DOUBLE / trailing_impressions
               WHEN trailing_clicks > 0 THEN 'inf'::DOUBLE END AS trailing_ctr
FROM rolling"""

CTR_TREND_RANKING_SQL = f"""WITH {CTR_STATS_CTE},
listed AS (SELECT DISTINCT date, advertiser_id FROM ctr_counts),
summed AS (
  SELECT l.date, l.advertiser_id, c.product_id,
         CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions
  FROM listed l JOIN ctr_counts c ON c.advertiser_id = l.advertiser_id AND c.date BETWEEN l.date - 6 AND l.date
  GROUP BY ALL),
scored AS (
  SELECT *, CASE WHEN impressions > 0 THEN clicks::DOUBLE / impressions WHEN clicks > 0 THEN 'inf'::DOUBLE END AS ctr
  FROM summed)
SELECT date, advertiser_id, product_id, 'modelo_3' AS modelo,
       row_number() OVER (PARTITION BY date, advertiser_id ORDER BY ctr DESC NULLS LAST, product_id) AS rank,
       clicks, impressions, ctr
FROM scored QUALIFY rank <= 20"""

BACKTEST_SQL = f"""WITH {LISTS_CTE},
clicked AS (SELECT date - 1 AS date, advertiser_id, product_id, count(*) AS n FROM counted_ads WHERE type = 'click' GROUP BY ALL),
owners AS (SELECT DISTINCT date, modelo, advertiser_id FROM lists),
counted AS (
  SELECT o.date, o.modelo, count(DISTINCT o.advertiser_id) AS lists, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS clicks,
         CAST(coalesce(sum(c.n) FILTER (WHERE l.rank IS NOT NULL), 0) AS BIGINT) AS hits
  FROM owners o LEFT JOIN clicked c USING (date, advertiser_id)
  LEFT JOIN lists l ON l.date = o.date AND l.modelo = o.modelo AND l.advertiser_id = o.advertiser_id AND l.product_id = c.product_id
  GROUP BY ALL)
SELECT date, modelo, lists, clicks, hits, CASE WHEN clicks > 0 THEN hits / clicks END AS hit_rate FROM counted"""
