"""The table that a recommendation service answers from, built from the stored lists alone.

One row per list holds every answer about it, so that the service looks up a
single row by day, advertiser and model and computes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrank.functions.dates import day_text
from adrank.operators.analytics import DEFAULT_HISTORY_DAYS
from adrank.operators.scoring import LISTS_CTE

SERVING = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("modelo", T.StringType()),
        T.StructField("products", T.ArrayType(T.StringType())),
        T.StructField("shared", T.ArrayType(T.StringType())),
        T.StructField("new_products", T.LongType()),
        T.StructField("history", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
        T.StructField("variation", T.LongType()),
    ]
)


def list_answers(recommendations: DataFrame) -> DataFrame:
    """Per stored list: its products in order, those the other model recommends too, and how many are new.

    A product is new when no list of any advertiser or model had it the calendar day before.
    """
    before = recommendations.select(F.date_add("date", 1).alias("date"), "product_id", F.lit(False).alias("fresh")).distinct()
    dated = recommendations.join(before, ["date", "product_id"], "left")
    # All rows of one advertiser and day meet once, for the window and for both lists.
    of_product = Window.partitionBy("date", "advertiser_id", "product_id")
    models = F.size(F.collect_set("modelo").over(of_product))
    marked = dated.repartition("date", "advertiser_id").withColumn("shared", models > 1)
    ordered = lambda kept=F.lit(True): F.transform(F.array_sort(F.collect_list(F.when(kept, F.struct("rank", "product_id")))), lambda p: p["product_id"])
    return marked.groupBy("date", "advertiser_id", "modelo").agg(
        ordered().alias("products"), ordered(F.col("shared")).alias("shared"), F.count_if(F.col("fresh").isNull()).alias("new_products")
    )


def serving_table(recommendations: DataFrame, days_back: int = DEFAULT_HISTORY_DAYS) -> DataFrame:
    """One row per list with its overlap, new products, history and variation.

    ``history`` maps the days with a list, from ``days_back`` days before through
    the list's own, to their products. ``variation`` is the change in size to
    the advertiser and model's next list, null for the last. Both windows run
    over one advertiser and model's lists, one row per day.
    """
    of_model = Window.partitionBy("advertiser_id", "modelo")
    recent = of_model.orderBy(F.unix_date("date")).rangeBetween(-days_back, 0)
    size = F.size("products").cast("bigint")
    answers = list_answers(recommendations)
    return answers.select(
        "date",
        "advertiser_id",
        "modelo",
        "products",
        "shared",
        "new_products",
        F.map_from_entries(F.collect_list(F.struct(day_text("date").alias("day"), "products")).over(recent)).alias("history"),
        F.abs(size - F.lead(size).over(of_model.orderBy("date"))).alias("variation"),
    )


# Reference SQL (DuckDB) over the raw tables.
SERVING_TABLE_SQL = f"""WITH {LISTS_CTE},
whole AS (
  SELECT date, advertiser_id, modelo, list(product_id ORDER BY rank) AS products,
         coalesce(list(product_id ORDER BY rank) FILTER (WHERE EXISTS (
           SELECT 1 FROM lists o WHERE o.date = l.date AND o.advertiser_id = l.advertiser_id
             AND o.product_id = l.product_id AND o.modelo <> l.modelo)), []) AS shared,
         count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM lists o WHERE o.date = l.date - 1 AND o.product_id = l.product_id)) AS new_products
  FROM lists l GROUP BY ALL)
SELECT w.date, w.advertiser_id, w.modelo, w.products, w.shared, w.new_products,
       (SELECT map(list(strftime(h.date, '%Y-%m-%d') ORDER BY h.date), list(h.products ORDER BY h.date))
        FROM whole h WHERE h.advertiser_id = w.advertiser_id AND h.modelo = w.modelo
          AND h.date BETWEEN w.date - 7 AND w.date) AS history,
       abs(len(w.products) - lead(len(w.products)) OVER (PARTITION BY w.advertiser_id, w.modelo ORDER BY w.date)) AS variation
FROM whole w"""
