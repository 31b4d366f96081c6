"""Which model and which look-back length suit an advertiser best.

Both models' lists can be drawn from one day or from several. Each choice is
judged by the clicks of the day after: how many fell on listed products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank import schemas
from adrank.functions.ratios import ctr
from adrank.operators.prepare import tasks_for
from adrank.operators.scoring import CTR_STATS_CTE, KEYS, LIST_KEYS, VIEW_COUNTS_CTE, ctr_stats, top_k, view_counts

LOOKBACK_DAYS = (1, 3, 7, 14, 28)
#: Log rows per task where each day's counts are dealt to the lists of up to 29 days.
ROWS_PER_TASK = 100_000
#: Days whose lists are drawn together: shorter periods hold less at once, but take each count more often.
PERIOD_DAYS = 14


def tuned_models(
    ads_views: DataFrame,
    product_views: DataFrame,
    active: DataFrame,
    lookbacks: tuple[int, ...] = LOOKBACK_DAYS,
    k: int = schemas.DEFAULT_K,
) -> DataFrame:
    """Per advertiser with clicks, model and look-back length: the clicks its lists of the day before caught.

    Each day's counts are dealt to the days whose lists they take part in, and
    to the day before, whose lists their clicks judge. Only days that are
    followed by clicks are scored, so lists that nothing can judge cost nothing.

    Counts are dealt within tasks that hold some advertisers' lists of one period
    each. There are as many tasks as the logs' rows ask for, so one task's share
    stays the same however long the logs are.
    """
    ads, views = ctr_stats(ads_views, active), view_counts(product_views, active)
    judged = F.collect_set(F.when(F.col("clicks") > 0, F.date_sub("date", 1))).alias("judged")
    # The impressions are asked for so that both uses of the ad counts are equal and the log is read once.
    clicked = ads.groupBy("advertiser_id").agg(F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"), judged)
    clicked = clicked.where("clicks > 0 AND impressions >= 0")

    daily = ads.select(*KEYS, "clicks", "impressions").unionByName(views, allowMissingColumns=True)
    taking_part = F.filter("judged", lambda day: day.between(F.date_sub("date", 1), F.date_add("date", max(lookbacks) - 1)))
    period = lambda day: F.floor(F.unix_date(day) / PERIOD_DAYS)
    days = daily.join(clicked.select("advertiser_id", "judged"), "advertiser_id").withColumn("days", taking_part).drop("judged")
    by_period = days.withColumn("period", F.explode(F.array_distinct(F.transform("days", period))))
    by_period = by_period.withColumn("days", F.filter("days", lambda day: period(day) == F.col("period")))
    placed = by_period.repartition(tasks_for(ROWS_PER_TASK, ads_views, product_views), "advertiser_id", "period")
    aged = placed.withColumn("day", F.explode("days")).withColumn("age", F.date_diff("day", "date"))

    # Null where a product has no counted row in the days of a list, so it isn't ranked there.
    within = lambda count, n: F.sum(F.when(F.col("age").between(0, n - 1), F.col(count)))
    sums = [within(count, n).alias(f"{count}_{n}") for n in lookbacks for count in ("clicks", "impressions", "views")]
    after = F.coalesce(F.sum(F.when(F.col("age") == -1, F.col("clicks"))), F.lit(0)).alias("clicks_after")
    products = aged.groupBy("period", F.col("day").alias("date"), "advertiser_id", "product_id").agg(after, *sums)

    choice = lambda modelo, n, listed, score: F.struct(F.lit(modelo).alias("modelo"), F.lit(n).cast("bigint").alias("lookback_days"), F.col(listed).isNotNull().alias("listed"), score.alias("score"))
    choices = []
    for n in lookbacks:
        choices.append(choice(schemas.CTR_MODEL, n, f"clicks_{n}", ctr(f"clicks_{n}", f"impressions_{n}")))
        choices.append(choice(schemas.VIEWS_MODEL, n, f"views_{n}", F.col(f"views_{n}").cast("double")))
    scored = products.select("period", *KEYS, "clicks_after", F.inline(F.array(*choices))).where("listed")
    lists = top_k(scored, "score", k, keys=("period", *LIST_KEYS, "modelo", "lookback_days"))
    caught = lists.groupBy("advertiser_id", "modelo", "lookback_days").agg(F.sum("clicks_after").alias("hits"))

    settings = F.array(*[F.struct(F.lit(m).alias("modelo"), F.lit(n).cast("bigint").alias("lookback_days")) for m in schemas.MODELS for n in lookbacks])
    every = clicked.select("advertiser_id", "clicks", F.inline(settings))
    hits = every.join(caught, ["advertiser_id", "modelo", "lookback_days"], "left").withColumn("hits", F.coalesce("hits", F.lit(0)))
    best_first = Window.partitionBy("advertiser_id").orderBy(F.desc("hits"), "lookback_days", "modelo")
    return hits.select("advertiser_id", "modelo", "lookback_days", "clicks", "hits", (F.row_number().over(best_first) == 1).alias("best"))


# Reference SQL (DuckDB, over the raw tables).
TUNED_MODELS_SQL = f"""WITH {CTR_STATS_CTE},
{VIEW_COUNTS_CTE},
lookbacks AS (SELECT CAST(unnest([1, 3, 7, 14, 28]) AS BIGINT) AS n),
clicked AS (SELECT date - 1 AS date, advertiser_id, product_id, clicks FROM ctr_counts WHERE clicks > 0),
judged AS (SELECT DISTINCT date, advertiser_id, n FROM clicked, lookbacks),
scored AS (
  SELECT j.date, j.advertiser_id, n, 'modelo_1' AS modelo, product_id,
         CASE WHEN sum(impressions) > 0 THEN sum(clicks) / sum(impressions) WHEN sum(clicks) > 0 THEN 'inf'::DOUBLE END AS score
  FROM judged j JOIN ctr_counts c ON c.advertiser_id = j.advertiser_id AND c.date BETWEEN j.date - CAST(n AS INTEGER) + 1 AND j.date
  GROUP BY ALL
  UNION ALL
  SELECT j.date, j.advertiser_id, n, 'modelo_2', product_id, sum(views)
  FROM judged j JOIN view_counts c ON c.advertiser_id = j.advertiser_id AND c.date BETWEEN j.date - CAST(n AS INTEGER) + 1 AND j.date
  GROUP BY ALL),
lists AS (
  SELECT * FROM scored
  QUALIFY row_number() OVER (PARTITION BY date, advertiser_id, n, modelo ORDER BY score DESC NULLS LAST, product_id) <= 20),
caught AS (SELECT advertiser_id, modelo, n, sum(clicks) AS hits FROM lists JOIN clicked USING (date, advertiser_id, product_id) GROUP BY ALL),
totals AS (SELECT advertiser_id, CAST(sum(clicks) AS BIGINT) AS clicks FROM clicked GROUP BY ALL)
SELECT advertiser_id, modelo, n AS lookback_days, clicks, CAST(coalesce(hits, 0) AS BIGINT) AS hits,
       row_number() OVER (PARTITION BY advertiser_id ORDER BY coalesce(hits, 0) DESC, n, modelo) = 1 AS best
FROM totals CROSS JOIN lookbacks CROSS JOIN (VALUES ('modelo_1'), ('modelo_2')) m(modelo)
LEFT JOIN caught USING (advertiser_id, modelo, n)"""
