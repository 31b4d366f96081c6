"""Day-partitioned tables and interchange formats (CSV, JDBC, JSON lines).

A *store* is a Parquet folder partitioned by ``date`` (``<root>/date=YYYY-MM-DD``).
Writers replace whole days, never single rows, which makes every job
idempotent: rerunning a day rewrites exactly that day's folder.

* :func:`replace_days` -- dynamic partition overwrite: days present in the
  new rows replace their folders; other days stay as they were.
* :func:`replace_day` -- static overwrite of one day's folder, which also
  clears a day whose new result is empty.

Files are committed by Spark's output committer, so a lost executor only
re-runs its tasks; a job that dies before commit leaves the previous version
of the affected days in place.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrank.functions.dates import as_date


def raise_unless_missing(error: AnalysisException) -> None:
    """Let a path that holds nothing yet pass; any other analysis error is a fault."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


def day_folder(root: str, day: _dt.date | str) -> str:
    return f"{root.rstrip('/')}/date={as_date(day).isoformat()}"


def clustered_by_day(rows: DataFrame) -> DataFrame:
    """Rows range-partitioned by day (and advertiser), ready for a by-day write.

    Without it every task of a plan hashed on other keys writes one small file
    per day; range partitioning gives each task a contiguous run of days, and
    the advertiser key lets one large day spread over several tasks. Meant for
    result tables, which are small next to the logs.
    """
    keys = ["date", "advertiser_id"] if "advertiser_id" in rows.columns else ["date"]
    return rows.repartitionByRange(*keys)


#: Replaces every partition, whatever the session's setting is.
REPLACE_ALL = {"partitionOverwriteMode": "static"}


def replace_days(rows: DataFrame, root: str) -> None:
    """Write rows partitioned by ``date``, replacing only the days they contain."""
    (
        clustered_by_day(rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(root)
    )


def replace_day(rows: DataFrame, root: str, day: _dt.date | str) -> None:
    """Replace one day's folder with ``rows`` (which may be empty)."""
    rows.drop("date").write.mode("overwrite").parquet(day_folder(root, day))


def replace_all(rows: DataFrame, root: str, lookup_by: str | None = None) -> None:
    """Write the whole store afresh, partitioned by ``date``; earlier days don't survive.

    With ``lookup_by`` each file is sorted by that column and has a Bloom filter
    on it, so that a lookup of one value skips the row groups without it.
    """
    clustered = clustered_by_day(rows)
    if lookup_by is not None:
        clustered = clustered.sortWithinPartitions("date", lookup_by)
    written = clustered.write.mode("overwrite").options(**REPLACE_ALL)
    if lookup_by is not None:
        written = written.option(f"parquet.bloom.filter.enabled#{lookup_by}", "true")
    written.partitionBy("date").parquet(root)


def read_store(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """A store read with a fixed schema; filters on ``date`` prune day folders.

    Partition columns come back in the schema's order (Spark appends them). A
    store that nothing has been written to yet reads as empty.
    """
    try:
        return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())
    except AnalysisException as error:
        raise_unless_missing(error)
        return spark.createDataFrame([], schema)


def append_rows(rows: DataFrame, root: str) -> None:
    rows.write.mode("append").parquet(root)


# Text is kept exactly: Spark's CSV writer trims surrounding blanks unless told
# not to, and NULL is written as a control character, which stays apart from an
# empty text. A text that starts with that character gets it twice. Quoted line
# breaks are kept, so that a file can't be split between tasks: written files end
# after some rows instead.
CSV_NULL = "\x01"
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": CSV_NULL,
    "escape": '"',
    "multiLine": "true",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

CSV_FILE_ROWS = 200_000


def csv_texts(rows: DataFrame) -> DataFrame:
    """``rows`` with the text columns as they are written to CSV."""
    texts = [f.name for f in rows.schema if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c).startswith(CSV_NULL), F.concat(F.lit(CSV_NULL), c)).otherwise(F.col(c)) for c in texts})


def from_csv_text(c: Column, kind: T.DataType, date_format: str = "yyyy-MM-dd") -> Column:
    """A CSV field as a value of type ``kind``; one that can't be read is NULL."""
    if isinstance(kind, T.StringType):
        return F.when(c.startswith(CSV_NULL * 2), F.substr(c, F.lit(2))).otherwise(c)
    return F.try_to_date(c, date_format) if isinstance(kind, T.DateType) else c.try_cast(kind)


def write_csv(rows: DataFrame, path: str) -> None:
    """Headed CSV, replacing any earlier export at ``path``."""
    csv_texts(rows).write.mode("overwrite").options(maxRecordsPerFile=CSV_FILE_ROWS, **CSV_OPTIONS).csv(path)


def write_dated_csv(rows: DataFrame, root: str, days: list[_dt.date] | None = None) -> None:
    """Headed CSV by day (``<root>/date=...``), replacing ``days`` whole, or all days if none are given.

    A given day without rows loses its earlier files, too.
    """
    written = csv_texts(clustered_by_day(rows)).write.mode("overwrite").options(maxRecordsPerFile=CSV_FILE_ROWS, **CSV_OPTIONS)
    if days is None:
        written.options(**REPLACE_ALL).partitionBy("date").csv(root)
        return
    written.option("partitionOverwriteMode", "dynamic").partitionBy("date").csv(root)
    filled = {r["date"] for r in rows.select("date").distinct().collect()}
    for day in days:
        if day not in filled:
            rows.drop("date").limit(0).write.mode("overwrite").options(**CSV_OPTIONS).csv(day_folder(root, day))


def read_dated_csv(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """What :func:`write_dated_csv` wrote for rows of ``schema``; filters on ``date`` prune day folders."""
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema if f.name != "date"] + [T.StructField("date", T.DateType())])
    raw = spark.read.schema(texts).options(**CSV_OPTIONS).csv(root)
    return raw.select(*[F.col(f.name) if f.name == "date" else from_csv_text(F.col(f.name), f.dataType).alias(f.name) for f in schema])


def read_csv_by_name(spark: SparkSession, path: str, schema: T.StructType, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Headed CSV read as text and cast by column *name* to ``schema``.

    Spark binds an explicit CSV schema by position; reading every column as
    text and selecting by name survives reordered columns, and keeps ids
    such as '007' or 'NA' as text. A leading unnamed index column is ignored.
    """
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    return raw.select(*[from_csv_text(F.col(f"`{f.name}`"), f.dataType, date_format).alias(f.name) for f in schema])


def write_json_lines_by_day(docs: DataFrame, path: str) -> None:
    """One JSON document per line, one file set per day (``<path>/date=...``).

    The day is partitioned as ``yyyy-MM-dd`` text: the text format takes only
    string columns, which it also checks when there are no rows.
    """
    by_day = docs.select(F.date_format("date", "yyyy-MM-dd").alias("date"), "doc")
    by_day.write.mode("overwrite").options(**REPLACE_ALL).partitionBy("date").text(path)


def read_json_lines_by_day(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines written by :func:`write_json_lines_by_day`: (doc, date)."""
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("date", T.StringType())])
    docs = spark.read.schema(schema).text(path)
    return docs.select(F.col("value").alias("doc"), F.col("date").try_cast("date").alias("date"))


def write_jdbc(rows: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace a database table's contents with ``rows``."""
    rows.write.jdbc(url, table, mode="overwrite", properties=properties)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A database table; filters on the result are pushed into the SQL sent.

    With a numeric ``partition_column``, its ``bounds`` and ``num_partitions``,
    the read is split into that many range queries run by separate tasks
    (the bounds only shape the ranges; no row is left out).
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    lower, upper = bounds
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=num_partitions,
        properties=properties,
    )
