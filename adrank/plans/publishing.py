"""Publishing recommendation lists: CSV exports, a catalog table, a database
table, bound-parameter SQL, and JSON documents.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrank import schemas
from adrank.functions.dates import as_date, iso_day
from adrank.operators import analytics, audit, documents, scoring
from adrank.operators.prepare import active_side
from adrank.plans.list_reports import NO_DAY, first_export_row, latest_day
from adrank.session import job_folder
from adrank.sources import store
from adrank.sources.tables import read_logs, read_published_recs

OVERLAP_SCHEMA = T.StructType(schemas.RECOMMENDATIONS.fields + [T.StructField("advertiser_product", T.StringType())])

# An embedded, in-memory database that only this JVM can reach. Suitable for
# local runs and tests; on a cluster pass the URL of a real database.
LOCAL_DATABASE_URL = "jdbc:derby:memory:adrank;create=true"
LOCAL_DATABASE_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
# Ids stay text of any length in the database, never numbers.
TEXT_COLUMNS = "advertiser_id VARCHAR(32672), product_id VARCHAR(32672), modelo VARCHAR(32672)"

DEFAULT_LOOKUP_SQL = """SELECT date, advertiser_id, modelo,
       listagg(product_id, ',') WITHIN GROUP (ORDER BY rank) AS products, count(*) AS n_products
FROM recommendations
WHERE advertiser_id = :advertiser_id AND date = :day
GROUP BY date, advertiser_id, modelo"""


def export_results(spark: SparkSession, root: str, export_root: str | None = None) -> DataFrame:
    """Export the consolidated lists, then the copy with advertiser_product, as headed CSV.

    Both exports replace earlier ones. The copy is derived from the first
    export read back by column name, and the second export is returned the
    same way.
    """
    export_root = export_root or job_folder(spark, "export")
    logs = read_logs(spark, root)
    lists = scoring.consolidate(logs.ads_views, logs.product_views, active_side(logs.advertisers))
    store.write_csv(lists, f"{export_root}/recommendations")
    first = store.read_csv_by_name(spark, f"{export_root}/recommendations", schemas.RECOMMENDATIONS)
    store.write_csv(scoring.overlap_table(first), f"{export_root}/recommendations_overlap")
    return store.read_csv_by_name(spark, f"{export_root}/recommendations_overlap", OVERLAP_SCHEMA)


def register_results_table(
    spark: SparkSession, root: str, table: str = "recommendations", path: str | None = None
) -> DataFrame:
    """Publish the export as a named table partitioned by date, replacing its contents.

    The name is qualified with the current database, so a temporary view of
    the same name never shadows the table.
    """
    path = path or job_folder(spark, f"table-{table}")
    name = table if "." in table else f"{spark.catalog.currentDatabase()}.{table}"
    typed = audit.import_published_results(read_published_recs(spark, root))
    typed.write.mode("overwrite").options(**store.REPLACE_ALL).partitionBy("date").option("path", path).saveAsTable(name)
    return spark.table(name).select(*schemas.RECOMMENDATIONS.fieldNames())


def publish_to_database(
    spark: SparkSession,
    root: str,
    url: str = LOCAL_DATABASE_URL,
    table: str = "RECOMMENDATIONS",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Replace a database table with the typed export and return it read back."""
    props = {"driver": LOCAL_DATABASE_DRIVER} if url == LOCAL_DATABASE_URL else {}
    props.update(properties or {})
    typed = audit.import_published_results(read_published_recs(spark, root))
    store.write_jdbc(typed, url, table, {**props, "createTableColumnTypes": TEXT_COLUMNS})
    # Read back as parallel range queries on rank (lists hold about k ranks).
    back = store.read_jdbc(spark, url, table, props, "rank", (1, schemas.DEFAULT_K), 4)
    return back.select(*schemas.RECOMMENDATIONS.fieldNames())


def sql_lookup(spark: SparkSession, root: str, sql: str | None = None, args: dict | None = None) -> DataFrame:
    """Run SQL over the typed export (view ``recommendations``) with bound values.

    Values in ``args`` are bound to ``:name`` markers by Spark and are never
    pasted into the SQL text. By default it looks up the lists of the
    export's first advertiser and day.
    """
    audit.import_published_results(read_published_recs(spark, root)).createOrReplaceTempView("recommendations")
    if sql is None:
        sql = DEFAULT_LOOKUP_SQL
        if args is None:
            first = first_export_row(spark, root)
            day = as_date(first["date"]) if first["date"] else NO_DAY
            args = {"advertiser_id": first["advertiser_id"], "day": day}
    return spark.sql(sql, args=args or {})


def response_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One JSON document per exported list, written as JSON lines per day and read back."""
    out = out or job_folder(spark, "response-documents")
    docs = documents.response_documents(analytics.published_lists(read_published_recs(spark, root)))
    store.write_json_lines_by_day(docs, out)
    stored = store.read_json_lines_by_day(spark, out)
    return stored.select(
        "date",
        F.get_json_object("doc", "$.advertiser_id").alias("advertiser_id"),
        F.get_json_object("doc", "$.modelo").alias("modelo"),
        "doc",
    )


def history_documents(
    spark: SparkSession, root: str, day: _dt.date | str | None = None,
    days_back: int = analytics.DEFAULT_HISTORY_DAYS,
) -> DataFrame:
    """One JSON history document per advertiser and model, for the days ending on ``day``."""
    published = read_published_recs(spark, root)
    lists = analytics.published_lists(published)
    day = as_date(day) if day is not None else latest_day(published.select(iso_day("date").alias("date")))
    return documents.history_documents(lists, day, days_back)


# Reference SQL (DuckDB) of what each publishing step returns.
EXPORT_RESULTS_SQL = scoring.OVERLAP_TABLE_SQL
REGISTER_RESULTS_TABLE_SQL = audit.IMPORT_PUBLISHED_RESULTS_SQL
PUBLISH_TO_DATABASE_SQL = audit.IMPORT_PUBLISHED_RESULTS_SQL
RESPONSE_DOCUMENTS_SQL = documents.RESPONSE_DOCUMENTS_SQL
HISTORY_DOCUMENTS_SQL = documents.HISTORY_DOCUMENTS_SQL
