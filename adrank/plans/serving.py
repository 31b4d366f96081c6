"""Serving the stored lists: the service's table is built from them, never from the logs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank import schemas
from adrank.functions.dates import as_date
from adrank.operators import scoring, serving
from adrank.operators.prepare import active_side
from adrank.session import job_folder
from adrank.sources import store
from adrank.sources.tables import read_logs


def publish_serving_table(spark: SparkSession, results_root: str, serving_root: str) -> DataFrame:
    """Build the serving table from the lists stored at ``results_root``, replace the one at ``serving_root`` and return it."""
    lists = store.read_store(spark, results_root, schemas.RECOMMENDATIONS)
    store.replace_all(serving.serving_table(lists), serving_root, lookup_by="advertiser_id")
    return store.read_store(spark, serving_root, serving.SERVING)


def answer(spark: SparkSession, serving_root: str, advertiser_id: str, day: _dt.date | str, modelo: str) -> DataFrame:
    """The serving table's row for one list, if there is one: one day folder and few row groups are read."""
    rows = store.read_store(spark, serving_root, serving.SERVING)
    return rows.where((F.col("date") == F.lit(as_date(day))) & (F.col("advertiser_id") == F.lit(advertiser_id)) & (F.col("modelo") == F.lit(modelo)))


def serving_table(spark: SparkSession, root: str, results_root: str | None = None, serving_root: str | None = None) -> DataFrame:
    """Store both models' lists of every day, then build the serving table from what is stored."""
    logs = read_logs(spark, root)
    results_root = results_root or job_folder(spark, "recommendations")
    store.replace_all(scoring.consolidate(logs.ads_views, logs.product_views, active_side(logs.advertisers)), results_root)
    return publish_serving_table(spark, results_root, serving_root or job_folder(spark, "serving"))
