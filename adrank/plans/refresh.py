"""Keeping the stored lists current as logs arrive, reading each log row once.

Under one root the job keeps ``counts`` (one increment per day and arrival
batch), ``lists`` (the current lists by day), ``changes`` (what each batch
changed) and ``finished`` (the batches that are done). Batches are finished in
the order of their days. A stop at any point leaves the batch unfinished; the
next run counts it anew, replaces what it had written and goes on.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrank import schemas
from adrank.functions.dates import arrival_day
from adrank.operators import increments
from adrank.operators.prepare import active_side
from adrank.session import job_folder, shared_dir
from adrank.sources import store
from adrank.sources.tables import Logs, read_logs

FINISHED = T.StructType([T.StructField("batch", T.DateType())])


def arrived(log: DataFrame, first: _dt.date | None, last: _dt.date | None = None) -> DataFrame:
    """Rows that arrived on the UTC days ``first`` to ``last``; Parquet skips all others by their time."""
    start = lambda day: F.lit(_dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc))
    log = log if first is None else log.where(F.col("logged_at") >= start(first))
    return log if last is None else log.where(F.col("logged_at") < start(last + _dt.timedelta(days=1)))


def pending_batches(spark: SparkSession, logs: Logs, root: str) -> list[_dt.date]:
    """Arrival days after the last finished batch (bounded by the calendar)."""
    done = store.read_store(spark, f"{root}/finished", FINISHED).agg(F.max("batch")).first()[0]
    first = done + _dt.timedelta(days=1) if done else None
    days = [arrived(log, first).select(arrival_day("logged_at").alias("batch")) for log in (logs.ads_views, logs.product_views)]
    return sorted(r.batch for r in days[0].unionByName(days[1]).distinct().collect() if r.batch)


def apply_batches(spark: SparkSession, logs: Logs, active: DataFrame, batches: list[_dt.date], root: str, k: int = schemas.DEFAULT_K) -> None:
    """Take in the rows of consecutive ``batches``, rescore the days they touch, and record them as finished."""
    rows = [arrived(log, batches[0], batches[-1]) for log in (logs.ads_views, logs.product_views)]
    added = increments.increments(*rows, active)
    written = store.clustered_by_day(added).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    written.partitionBy("date", "batch").parquet(f"{root}/counts")

    counts = store.read_store(spark, f"{root}/counts", increments.INCREMENTS)
    added = counts.where(F.col("batch").between(batches[0], batches[-1]))
    touched = [r.date for r in added.select("date").distinct().collect()]
    earlier = counts.where(F.col("date").isin(touched) & (F.col("batch") < batches[0]))
    lists = increments.lists_by_batch(earlier, added, k).checkpoint()
    changed = increments.changes(lists, added).coalesce(1)
    changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{root}/changes")
    store.replace_days(increments.latest_lists(lists), f"{root}/lists")
    store.append_rows(spark.createDataFrame([(b,) for b in batches], FINISHED).coalesce(1), f"{root}/finished")


def refresh(spark: SparkSession, logs: Logs, root: str, batches_at_once: int = 1, max_runs: int | None = None, k: int = schemas.DEFAULT_K) -> DataFrame:
    """Apply all pending batches and return what every batch so far has changed.

    A backlog is caught up faster with several ``batches_at_once``: the lists
    are then stored once for all of them, and the changes are still counted for
    each. ``max_runs`` bounds the work of one call.
    """
    shared_dir(spark)
    active = active_side(logs.advertisers)
    pending = pending_batches(spark, logs, root)
    groups = [pending[i : i + batches_at_once] for i in range(0, len(pending), batches_at_once)]
    for group in groups[:max_runs]:
        apply_batches(spark, logs, active, group, root, k)
    return store.read_store(spark, f"{root}/changes", increments.CHANGES)


def incremental_refresh(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Take in all arrival days of the logs, a month at a time, and return what each has changed."""
    return refresh(spark, read_logs(spark, root), store_root or job_folder(spark, "refresh"), batches_at_once=31)
