"""How likely each product is to be clicked, learned from past ad events.

A product's own click share is noisy where it was rarely shown. So its events
are joined by a number of made-up ones with its advertiser's click share, and
the advertiser's share is in turn steadied by that of all events. Both numbers
are learned: of several, those win under which each past event is best
predicted from all the others.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrank.operators.scoring import COUNTED_ADS_CTE

#: How many made-up events may steady an advertiser's share and a product's.
ADVERTISER_WEIGHTS = (10, 30, 100, 300, 1000, 3000, 10000)
PRODUCT_WEIGHTS = (3, 10, 30, 100, 300, 1000, 3000, 10000)

#: Events per day, advertiser and product, as they are stored for learning.
DAILY_EVENTS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("impressions", T.LongType()),
    ]
)


def product_events(daily: DataFrame, first_test_day: _dt.date) -> DataFrame:
    """Per product, its events and clicks before ``first_test_day``, those from then on, and those of its advertiser before."""
    events, past = F.col("clicks") + F.col("impressions"), F.col("date") < F.lit(first_test_day)
    total = lambda wanted, count, name: F.coalesce(F.sum(F.when(wanted, count)), F.lit(0)).alias(name)
    products = daily.groupBy("advertiser_id", "product_id").agg(
        total(past, events, "events"), total(past, F.col("clicks"), "clicks"), total(~past, events, "test_events"), total(~past, F.col("clicks"), "test_clicks")
    )
    of_advertiser = products.groupBy("advertiser_id").agg(F.sum("events").alias("all_events"), F.sum("clicks").alias("all_clicks"))
    return products.join(of_advertiser, "advertiser_id")


def click_chance(share: float, weights: tuple[int, int], events: int = 0, clicks: int = 0) -> Column:
    """The chance that an event of a product is a click, after leaving out some ``events`` and ``clicks`` of its own."""
    of_advertiser, of_product = weights
    expected = (F.col("all_clicks") - clicks + of_advertiser * share) / (F.col("all_events") - events + of_advertiser)
    return (F.col("clicks") - clicks + of_product * expected) / (F.col("events") - events + of_product)


def overall_share(products: DataFrame) -> float:
    """The click share of all past events, one click and one impression added, so that it is never 0 or 1."""
    events, clicks = products.agg(F.sum("events"), F.sum("clicks")).first()
    return ((clicks or 0) + 1) / ((events or 0) + 2)


def learned_weights(products: DataFrame, share: float) -> tuple[int, int]:
    """The weights of least log loss when each past event is predicted from all others; one pass over the products."""
    choices = [(a, p) for a in ADVERTISER_WEIGHTS for p in PRODUCT_WEIGHTS]

    def loss(weights: tuple[int, int]) -> Column:
        missed_clicks = F.when(F.col("clicks") > 0, -F.col("clicks") * F.log(click_chance(share, weights, 1, 1))).otherwise(0.0)
        others = F.col("events") - F.col("clicks")
        return missed_clicks + F.when(others > 0, -others * F.log1p(-click_chance(share, weights, 1))).otherwise(0.0)

    losses = products.where("events > 0").agg(*[F.sum(loss(weights)).alias(f"loss_{i}") for i, weights in enumerate(choices)]).first()
    return min(zip(losses, choices), key=lambda scored: scored[0] or 0.0)[1]


def with_click_chance(products: DataFrame) -> DataFrame:
    """``products`` (from :func:`product_events`) with ``p_click``, which test events have no part in."""
    share = overall_share(products)
    chance = click_chance(share, learned_weights(products, share)).alias("p_click")
    return products.select("advertiser_id", "product_id", chance, "test_events", "test_clicks")


# Reference SQL (DuckDB, over the raw tables) for all but the learned columns.
TEST_EVENTS_SQL = f"""WITH {COUNTED_ADS_CTE},
events AS (SELECT * FROM counted_ads WHERE type IN ('click', 'impression')),
latest AS (SELECT max(date) AS day FROM events)
SELECT advertiser_id, product_id, count(*) FILTER (WHERE date > day - 7) AS test_events,
       count(*) FILTER (WHERE date > day - 7 AND type = 'click') AS test_clicks
FROM events, latest GROUP BY ALL"""
