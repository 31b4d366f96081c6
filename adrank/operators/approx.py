"""Approximate answers from mergeable sketches, for cheap dashboards at scale.

Each sketch is a partial aggregate: tasks build sketches of their rows and
only the sketches are shuffled and merged, so a hot advertiser or day costs
one bounded sketch instead of a shuffle of per-product counts.

* distinct counts: HyperLogLog++ (``approx_count_distinct``)
* heavy hitters: the frequent-items sketch behind ``approx_top_k``
* quantiles: ``percentile_approx`` (Greenwald-Khanna)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrank import schemas
from adrank.functions.dates import log_day
from adrank.operators.prepare import countable_views, day_of, keep_active, tasks_for, with_day
from adrank.operators.scoring import ctr_stats

# Relative standard deviation of the HLL++ distinct counts. 0.015 gives
# 2^13 registers (about 1.2% error): three deviations stay inside 5%.
PRODUCTS_RSD = 0.015
# A sketch takes six kilobytes, far more than the few rows of most advertisers' days.
VIEWS_PER_TASK = 200_000
# Few groups (one per day), so a finer sketch (2^14 registers) costs little.
ADVERTISERS_RSD = 0.01
# Items the frequent-items sketch tracks per group; its count error is about
# 3.5 / tracked of the group's rows, far inside 1%.
TOP_ITEMS_TRACKED = 10_000
# percentile_approx accuracy: rank error at most 1 / accuracy of the values.
QUANTILE_ACCURACY = 10_000
# Stored daily sketches keep 2^12 buckets: about 1.6% error, two kilobytes at most.
SUMMARY_LOG_BUCKETS = 12
SUMMARIES = T.StructType([T.StructField("date", T.DateType()), T.StructField("advertiser_id", T.StringType()), T.StructField("products", T.BinaryType())])


def product_summaries(ads_views: DataFrame, product_views: DataFrame) -> DataFrame:
    """Per day and advertiser, active or not: a mergeable sketch of the products in ad events or page views."""
    rows = [log.select(day_of(log).alias("date"), "advertiser_id", "product_id") for log in (ads_views, product_views)]
    known = rows[0].unionByName(rows[1]).where("advertiser_id IS NOT NULL AND product_id IS NOT NULL")
    # Sketches of rows without a day are dropped as groups, so that each row's day is parsed once.
    sketches = known.groupBy("date", "advertiser_id").agg(F.hll_sketch_agg("product_id", SUMMARY_LOG_BUCKETS).alias("products"), F.count("*").alias("n"))
    return with_day(sketches, "n").drop("n")


def products_in_ranges(summaries: DataFrame, range_days: Sequence[int]) -> DataFrame:
    """Per summarised day, advertiser and length: estimated distinct products of the days that end on it.

    The window holds one advertiser's sketches, one per day.
    """
    days = Window.partitionBy("advertiser_id").orderBy(F.unix_date("date"))
    estimate = lambda n: F.hll_sketch_estimate(F.hll_union_agg("products").over(days.rangeBetween(1 - n, 0)))
    ranges = F.array(*[F.struct(F.lit(n).cast("bigint").alias("range_days"), estimate(n).alias("est_products")) for n in range_days])
    return summaries.select("date", "advertiser_id", ranges.alias("r")).select("date", "advertiser_id", F.inline("r"))


def approx_distinct_products(product_views: DataFrame, rsd: float = PRODUCTS_RSD) -> DataFrame:
    """Per day and advertiser (active or not): estimated distinct viewed products.

    There are many groups with few rows each, so the rows are shuffled instead of
    sketches, to as many tasks as their number asks for. This bounds the sketches
    that one task holds.
    """
    rows = product_views.select(log_day("date").alias("date"), "advertiser_id", "product_id").where(
        F.col("date").isNotNull() & F.col("advertiser_id").isNotNull() & F.col("product_id").isNotNull()
    )
    placed = rows.repartition(tasks_for(VIEWS_PER_TASK, product_views), "date", "advertiser_id")
    return placed.groupBy("date", "advertiser_id").agg(
        F.approx_count_distinct("product_id", rsd).alias("est_products")
    )


def approx_distinct_advertisers(
    ads_views: DataFrame, product_views: DataFrame, rsd: float = ADVERTISERS_RSD
) -> DataFrame:
    """Per day: estimated distinct advertisers with ad events or page views."""
    rows = ads_views.select("date", "advertiser_id").unionByName(product_views.select("date", "advertiser_id"))
    typed = rows.select(log_day("date").alias("date"), "advertiser_id").where(
        F.col("date").isNotNull() & F.col("advertiser_id").isNotNull()
    )
    return typed.groupBy("date").agg(F.approx_count_distinct("advertiser_id", rsd).alias("est_advertisers"))


def approx_top_viewed(
    product_views: DataFrame,
    active: DataFrame,
    k: int = schemas.DEFAULT_K,
    items_tracked: int = TOP_ITEMS_TRACKED,
) -> DataFrame:
    """Per day and active advertiser: an approximate top-k of viewed products
    with estimated view counts, from one frequent-items sketch per group."""
    counted = keep_active(countable_views(product_views, require_day=False), active)
    sketches = counted.groupBy("date", "advertiser_id").agg(
        F.expr(f"approx_top_k(product_id, {int(k)}, {int(items_tracked)})").alias("top"),
        F.count(F.lit(1)).alias("rows"),
    )
    sketches = with_day(sketches, "rows")
    return sketches.select("date", "advertiser_id", F.explode("top").alias("t")).select(
        "date", "advertiser_id", F.col("t.item").alias("product_id"), F.col("t.count").alias("est_views")
    )


def approx_ctr_quantiles(ads_views: DataFrame, active: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per active advertiser: approximate median and 90th percentile of its daily
    product CTRs (products with impressions only), with the exact value count."""
    rated = ctr_stats(ads_views, active).where(F.col("impressions") > 0)
    quantiles = rated.groupBy("advertiser_id").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("ctr", [0.5, 0.9], accuracy).alias("q"),
    )
    return quantiles.select("advertiser_id", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
