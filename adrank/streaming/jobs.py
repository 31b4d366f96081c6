"""Structured Streaming versions of ingest, counting and list maintenance.

Both logs are read as file streams: files are picked up in arrival order and
rows keep their stored (``logged_at``) order. Every job runs with a
checkpoint folder, so a stopped job restarts where it left off, and every
sink is exactly-once:

* ingest uses Spark's file sink (its commit log lists each file once);
* counts are stored as what each micro-batch adds, in a folder per day and
  batch that a replayed batch replaces; readers sum them up, so the stream
  itself keeps no state that grows;
* list maintenance scores, inside ``foreachBatch``, only the days a micro-batch
  touched, from their stored counts, and replaces those days' lists;
* day-close emission keeps its own clock (the latest ``logged_at`` seen) and
  appends a day's lists once, when the stream passes that day's run time.

``availableNow`` runs process everything that has arrived and stop; pass
``continuous=True`` (or a trigger interval such as ``"30 seconds"``) to keep a
job running on a processing-time trigger. Each trigger with new rows adds a file
per day that they belong to, so choose an interval of minutes for long runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrank import schemas
from adrank.functions.dates import log_day, logged_micros, run_time_micros
from adrank.functions.ratios import ctr
from adrank.operators import scoring
from adrank.operators.prepare import countable_ads, countable_views, keep_active, reject_reason
from adrank.sources import store

KEYS = ["date", "advertiser_id", "product_id"]
LIST_KEYS = ["date", "advertiser_id"]

CTR_COUNTS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("impressions", T.LongType()),
    ]
)
VIEW_COUNTS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("views", T.LongType()),
    ]
)
TRAFFIC = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("views", T.LongType()),
    ]
)
LATE_ROWS = T.StructType(
    [
        T.StructField("log", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("late_rows", T.LongType()),
        T.StructField("last_logged_at", T.TimestampType()),
    ]
)
TOP_CTR = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("rank", T.LongType()),
        T.StructField("ctr", T.DoubleType()),
    ]
)
TOP_PRODUCT = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("rank", T.LongType()),
        T.StructField("views", T.LongType()),
    ]
)
DAY_COUNTS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("ad_rows", T.LongType()),
        T.StructField("views", T.LongType()),
    ]
)
LANDED = T.StructType(
    [
        T.StructField("log", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)


def log_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A log folder read as an unbounded stream of Parquet files, with a fixed schema.

    A backlog is taken in by micro-batches of at most the given number or size
    of files (one file at least); only one of both can be given.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)


def _start(writer, checkpoint: str, continuous: bool | str):
    writer = writer.option("checkpointLocation", checkpoint)
    if not continuous:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=continuous if isinstance(continuous, str) else "1 minute")


def _finish(queries, continuous: bool | str) -> None:
    if not continuous:
        for q in queries:
            q.awaitTermination()


def _tagged(ads: DataFrame, views: DataFrame) -> DataFrame:
    """Both log streams as one, tagged with ``log``; views have a NULL type."""
    a = ads.select(F.lit(schemas.ADS_LOG).alias("log"), "date", "advertiser_id", "product_id", "type", "logged_at")
    v = views.select(
        F.lit(schemas.VIEWS_LOG).alias("log"),
        "date",
        "advertiser_id",
        "product_id",
        F.lit(None).cast("string").alias("type"),
        "logged_at",
    )
    return a.unionByName(v)


# --------------------------------------------------------------------------- ingest


def ingest_logs(
    ads: DataFrame,
    views: DataFrame,
    landed_root: str,
    quarantine_root: str,
    checkpoint_root: str,
    continuous: bool | str = False,
) -> None:
    """Land countable rows of both streams by log and day; quarantine the rest with a reason."""
    rows = _tagged(ads, views)
    is_ad = F.col("log") == schemas.ADS_LOG
    reason = F.when(is_ad, reject_reason(with_type=True)).otherwise(reject_reason(with_type=False))
    typed = rows.select("*", log_day("date").alias("day"), reason.alias("reason"))
    landed = typed.where(F.col("reason").isNull()).select(
        "log", F.col("day").alias("date"), "advertiser_id", "product_id", "type", "logged_at"
    )
    rejected = typed.where(F.col("reason").isNotNull()).select(
        "log", F.col("date").alias("raw_date"), "advertiser_id", "product_id", "type", "logged_at", "reason"
    )
    q1 = _start(landed.writeStream.format("parquet").partitionBy("log", "date"), f"{checkpoint_root}/landed", continuous)
    q2 = _start(rejected.writeStream.format("parquet"), f"{checkpoint_root}/quarantine", continuous)
    _finish([q1.start(landed_root), q2.start(quarantine_root)], continuous)


def read_landed(spark: SparkSession, landed_root: str) -> DataFrame:
    return spark.read.schema(LANDED).parquet(landed_root).select(*LANDED.fieldNames())


# --------------------------------------------------------------------------- running counts


BATCH = "batch_id"


def write_added(rows: DataFrame, root: str, batch_id: int) -> None:
    """Store what one micro-batch adds, by day; a replayed batch replaces its own rows."""
    numbered = store.clustered_by_day(rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")))
    numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date", BATCH).parquet(root)


def read_added(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All that micro-batches have added, with the batch's number."""
    return store.read_store(spark, root, T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]))


def read_totals(spark: SparkSession, root: str, schema: T.StructType, keys: list[str], days: list | None = None) -> DataFrame:
    """Counts (or latest times) per key over all micro-batches; with ``days`` only those days' folders are read."""
    added = read_added(spark, root, schema)
    added = added if days is None else added.where(F.col("date").isin(days))
    total = lambda f: (F.sum if isinstance(f.dataType, T.LongType) else F.max)(f.name).alias(f.name)
    return added.groupBy(*keys).agg(*[total(f) for f in schema if f.name not in keys]).select(*schema.fieldNames())


def _count(
    rows: DataFrame,
    count: Callable[[DataFrame], DataFrame],
    root: str,
    checkpoint: str,
    continuous: bool | str,
    after: Callable[[list], None] | None = None,
) -> None:
    """Store what ``count`` makes of each micro-batch of ``rows``, then call ``after`` with the days it touched."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        added = count(batch).persist()
        write_added(added, root, batch_id)
        # One micro-batch touches a handful of days (today plus late arrivals).
        days = [r["date"] for r in added.select("date").distinct().collect()] if after else []
        added.unpersist()
        if days:
            after(days)

    _finish([_start(rows.writeStream.foreachBatch(handle), checkpoint, continuous).start()], continuous)


def _ctr_counts(ads: DataFrame, active: DataFrame) -> DataFrame:
    counted = keep_active(countable_ads(ads), active)
    return counted.groupBy(*KEYS).agg(
        F.count_if(F.col("type") == schemas.CLICK).cast("bigint").alias("clicks"),
        F.count_if(F.col("type") == schemas.IMPRESSION).cast("bigint").alias("impressions"),
    )


def _view_counts(views: DataFrame, active: DataFrame) -> DataFrame:
    counted = keep_active(countable_views(views), active)
    return counted.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("views"))


def ctr_counts(ads: DataFrame, active: DataFrame, root: str, checkpoint: str, continuous: bool | str = False) -> None:
    """Keep clicks and impressions per day, active advertiser and product up to date."""
    _count(ads, lambda batch: _ctr_counts(batch, active), root, checkpoint, continuous)


def read_ctr_stats(spark: SparkSession, root: str) -> DataFrame:
    counts = read_totals(spark, root, CTR_COUNTS, KEYS)
    return counts.select(*KEYS, "clicks", "impressions", ctr("clicks", "impressions").alias("ctr"))


def view_counts(views: DataFrame, active: DataFrame, root: str, checkpoint: str, continuous: bool | str = False) -> None:
    """Keep page views per day, active advertiser and product up to date."""
    _count(views, lambda batch: _view_counts(batch, active), root, checkpoint, continuous)


def read_view_counts(spark: SparkSession, root: str) -> DataFrame:
    return read_totals(spark, root, VIEW_COUNTS, KEYS)


def active_traffic(
    ads: DataFrame, views: DataFrame, active: DataFrame, root: str, checkpoint: str, continuous: bool | str = False
) -> None:
    """Keep impressions, clicks and views per day and active advertiser up to date."""
    is_ad = F.col("log") == schemas.ADS_LOG

    def traffic(batch: DataFrame) -> DataFrame:
        rows = keep_active(batch.withColumn("date", log_day("date")).where(F.col("date").isNotNull()), active)
        return rows.groupBy("date", "advertiser_id").agg(
            F.count_if(is_ad & (F.col("type") == schemas.IMPRESSION)).cast("bigint").alias("impressions"),
            F.count_if(is_ad & (F.col("type") == schemas.CLICK)).cast("bigint").alias("clicks"),
            F.count_if(~is_ad).cast("bigint").alias("views"),
        )

    _count(_tagged(ads, views), traffic, root, checkpoint, continuous)


def read_active_traffic(spark: SparkSession, root: str) -> DataFrame:
    return read_totals(spark, root, TRAFFIC, LIST_KEYS)


def late_rows(
    ads: DataFrame,
    views: DataFrame,
    root: str,
    checkpoint: str,
    hours: int = schemas.DEFAULT_RUN_HOURS,
    continuous: bool | str = False,
) -> None:
    """Count, per log and day, rows that arrive at or after the day's run time."""

    def late(batch: DataFrame) -> DataFrame:
        rows = batch.withColumn("date", log_day("date")).where(F.col("date").isNotNull())
        after_run = rows.where(logged_micros("logged_at") >= run_time_micros("date", hours))
        return after_run.groupBy("log", "date").agg(F.count(F.lit(1)).alias("late_rows"), F.max("logged_at").alias("last_logged_at"))

    _count(_tagged(ads, views), late, root, checkpoint, continuous)


def read_late_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_totals(spark, root, LATE_ROWS, ["log", "date"])


# --------------------------------------------------------------------------- maintained lists


def top_ctr(
    ads: DataFrame,
    active: DataFrame,
    counts_root: str,
    lists_root: str,
    checkpoint: str,
    k: int = schemas.DEFAULT_K,
    continuous: bool | str = False,
) -> None:
    """Keep each active advertiser's daily top-k by CTR up to date, late events included."""
    spark = ads.sparkSession

    def rerank(days: list) -> None:
        scored = read_totals(spark, counts_root, CTR_COUNTS, KEYS, days).withColumn("ctr", ctr("clicks", "impressions"))
        store.replace_days(scoring.top_k(scored, "ctr", k).select(*TOP_CTR.fieldNames()), lists_root)

    _count(ads, lambda batch: _ctr_counts(batch, active), counts_root, checkpoint, continuous, rerank)


def top_product(
    views: DataFrame,
    active: DataFrame,
    counts_root: str,
    lists_root: str,
    checkpoint: str,
    k: int = schemas.DEFAULT_K,
    continuous: bool | str = False,
) -> None:
    """Keep each active advertiser's daily top-k most viewed products up to date."""
    spark = views.sparkSession

    def rerank(days: list) -> None:
        lists = scoring.top_k(read_totals(spark, counts_root, VIEW_COUNTS, KEYS, days), "views", k)
        store.replace_days(lists.select(*TOP_PRODUCT.fieldNames()), lists_root)

    _count(views, lambda batch: _view_counts(batch, active), counts_root, checkpoint, continuous, rerank)


def read_lists(spark: SparkSession, lists_root: str, schema: T.StructType) -> DataFrame:
    """The current lists of every day."""
    return store.read_store(spark, lists_root, schema)


# --------------------------------------------------------------------------- day-close emission


def daily_recommendations(
    ads: DataFrame,
    views: DataFrame,
    active: DataFrame,
    work_root: str,
    out_root: str,
    checkpoint: str,
    hours: int = schemas.DEFAULT_RUN_HOURS,
    k: int = schemas.DEFAULT_K,
    continuous: bool | str = False,
) -> None:
    """Append each day's lists of both models once, when the stream passes the day's run time.

    Only rows logged before their day's run time count; rows arriving later
    never change an emitted day. Each micro-batch stores its count increments
    and its latest ``logged_at`` under ``work_root``; days whose
    run time the stream has reached are scored from their increments,
    written to ``out_root`` and recorded as emitted. A replayed micro-batch
    rewrites the same counts and the same days.
    """
    spark = ads.sparkSession
    counts_root, clock_root = f"{work_root}/counts", f"{work_root}/clock"
    days_root, emitted_root = f"{work_root}/days", f"{work_root}/emitted"
    clock_schema = T.StructType([T.StructField("date", T.DateType()), T.StructField("seen", T.LongType())])
    emitted_schema = T.StructType([T.StructField("date", T.DateType()), T.StructField("emitted", T.BooleanType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        typed = batch.withColumn("day", log_day("date"))
        on_time = typed.where(
            F.col("day").isNotNull() & (logged_micros("logged_at") < run_time_micros("day", hours))
        )
        ads_part = countable_ads(
            on_time.where(F.col("log") == schemas.ADS_LOG).select(F.col("day").alias("date"), "advertiser_id", "product_id", "type")
        ).select(*KEYS, "type", F.lit(True).alias("is_ad"))
        views_part = countable_views(
            on_time.where(F.col("log") == schemas.VIEWS_LOG).select(F.col("day").alias("date"), "advertiser_id", "product_id")
        ).select(*KEYS, F.lit(None).cast("string").alias("type"), F.lit(False).alias("is_ad"))
        counted = keep_active(ads_part.unionByName(views_part), active)
        increments = counted.groupBy(*KEYS).agg(
            F.count_if(F.col("is_ad") & (F.col("type") == schemas.CLICK)).cast("bigint").alias("clicks"),
            F.count_if(F.col("is_ad") & (F.col("type") == schemas.IMPRESSION)).cast("bigint").alias("impressions"),
            F.count_if("is_ad").cast("bigint").alias("ad_rows"),
            F.count_if(~F.col("is_ad")).cast("bigint").alias("views"),
        )
        write_added(increments, counts_root, batch_id)
        touched = increments.select("date").distinct().withColumn("seen", F.lit(None).cast("bigint"))
        write_added(touched, days_root, batch_id)
        seen = batch.agg(F.max(logged_micros("logged_at")).alias("seen")).select(
            F.lit(None).cast("date").alias("date"), "seen"
        )
        write_added(seen, clock_root, batch_id)
        batch.unpersist()

        up_to_now = F.col(BATCH) <= batch_id
        now = read_added(spark, clock_root, clock_schema).where(up_to_now).agg(F.max("seen")).first()[0]
        if now is None:
            return
        emitted_before = (
            read_added(spark, emitted_root, emitted_schema)
            .where(F.col(BATCH) < batch_id)
            .select("date")
        )
        # Days with counts (one small row per day and batch), not yet emitted,
        # whose run time the stream has reached.
        closing = [
            r["date"]
            for r in read_added(spark, days_root, clock_schema)
            .where(up_to_now & (run_time_micros("date", hours) <= F.lit(now)))
            .select("date")
            .distinct()
            .join(emitted_before, "date", "left_anti")
            .collect()
        ]
        if not closing:
            return
        totals = (
            read_added(spark, counts_root, DAY_COUNTS)
            .where(F.col("date").isin(closing) & (F.col(BATCH) <= batch_id))
            .groupBy(*KEYS)
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("clicks", "impressions", "ad_rows", "views")])
        )
        by_ctr = scoring.top_k(
            totals.where(F.col("ad_rows") > 0).withColumn("ctr", ctr("clicks", "impressions")), "ctr", k
        ).select(*LIST_KEYS, "product_id", F.lit(schemas.CTR_MODEL).alias("modelo"), "rank")
        by_views = scoring.top_k(totals.where(F.col("views") > 0), "views", k).select(
            *LIST_KEYS, "product_id", F.lit(schemas.VIEWS_MODEL).alias("modelo"), "rank"
        )
        store.replace_days(by_ctr.unionByName(by_views), out_root)
        marks = spark.createDataFrame([(d, True) for d in closing], emitted_schema)
        write_added(marks, emitted_root, batch_id)

    writer = _tagged(ads, views).writeStream.foreachBatch(handle)
    _finish([_start(writer, checkpoint, continuous).start()], continuous)


def read_daily_recommendations(spark: SparkSession, out_root: str) -> DataFrame:
    try:
        return store.read_store(spark, out_root, schemas.RECOMMENDATIONS)
    except AnalysisException as error:
        store.raise_unless_missing(error)
        return spark.createDataFrame([], schemas.RECOMMENDATIONS)
