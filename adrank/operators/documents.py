"""JSON documents as the recommendation and history services return them.

One document per list (or per advertiser and model for histories) is built
as a struct and rendered by ``to_json`` with null fields kept, so every key is
always present. Documents are produced for all advertisers at once and can be
written as JSON lines, one file set per day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.dates import day_text
from adrank.functions.lists import ordered_array
from adrank.operators.analytics import DEFAULT_HISTORY_DAYS, PUBLISHED_LISTS_CTE, history

JSON_OPTIONS = {"ignoreNullFields": "false"}


def response_documents(lists: DataFrame) -> DataFrame:
    """Per list: {advertiser_id, date, modelo, products} in list order."""
    per_list = lists.groupBy("date", "advertiser_id", "modelo").agg(
        ordered_array("product_id", "pos").alias("products")
    )
    doc = F.to_json(
        F.struct(
            F.col("advertiser_id"),
            day_text("date").alias("date"),
            F.col("modelo"),
            F.col("products"),
        ),
        JSON_OPTIONS,
    )
    return per_list.select("date", "advertiser_id", "modelo", doc.alias("doc"))


def history_documents(lists: DataFrame, day: _dt.date | str, days_back: int = DEFAULT_HISTORY_DAYS) -> DataFrame:
    """Per advertiser and model: {advertiser_id, modelo, results} over the days ending on ``day``."""
    hist = history(lists, day, days_back)
    doc = F.to_json(F.struct("advertiser_id", "modelo", "results"), JSON_OPTIONS)
    return hist.select("advertiser_id", "modelo", doc.alias("doc"))


# Reference SQL (DuckDB); documents compare as parsed JSON.
RESPONSE_DOCUMENTS_SQL = f"""WITH {PUBLISHED_LISTS_CTE}
SELECT date, advertiser_id, modelo,
       CAST(to_json(struct_pack(advertiser_id := advertiser_id, date := strftime(date, '%Y-%m-%d'),
                                modelo := modelo, products := list(product_id ORDER BY pos))) AS VARCHAR) AS doc
FROM plists GROUP BY date, advertiser_id, modelo"""

HISTORY_DOCUMENTS_SQL = f"""WITH {PUBLISHED_LISTS_CTE},
params AS (SELECT max(date) AS d FROM plists),
per_day AS (
  SELECT advertiser_id, modelo, date, list(product_id ORDER BY pos) AS products
  FROM plists, params WHERE date BETWEEN d - 7 AND d GROUP BY advertiser_id, modelo, date)
SELECT advertiser_id, modelo,
       CAST(to_json(struct_pack(advertiser_id := advertiser_id, modelo := modelo,
            results := map_from_entries(list(struct_pack(k := strftime(date, '%Y-%m-%d'), v := products)))))
            AS VARCHAR) AS doc
FROM per_day GROUP BY advertiser_id, modelo"""
