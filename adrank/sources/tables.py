"""Readers of the stored tables, always with fixed schemas.

A table ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder of
part files). Reading with an explicit schema binds columns by name, keeps the
stored types, and lets Parquet prune columns and push filters down.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adrank import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system is a folder; a path that doesn't exist is an error."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(target).isDirectory()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the four project tables, with its fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_ads_views(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ads_views")


def read_product_views(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_views")


def read_advertisers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "advertisers")


def read_published_recs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "published_recs")


def read_published_reruns(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.PUBLISHED_RERUNS).parquet(table_path(root, "published_reruns"))


def read_advertiser_periods(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.ADVERTISER_PERIODS).parquet(table_path(root, "advertiser_periods"))


@dataclass(frozen=True)
class Logs:
    """The three scoring inputs: both logs and the allow-list."""

    ads_views: DataFrame
    product_views: DataFrame
    advertisers: DataFrame


def read_logs(spark: SparkSession, root: str) -> Logs:
    return Logs(
        read_ads_views(spark, root),
        read_product_views(spark, root),
        read_advertisers(spark, root),
    )


def read_logs_csv(spark: SparkSession, folder: str) -> Logs:
    """The three scoring inputs from headed CSV folders ``<folder>/<table>``.

    Columns are bound by name (any order, extra columns ignored) and ids stay
    text; ``logged_at`` is read as a UTC timestamp.
    """
    from adrank.sources.store import read_csv_by_name

    def read(name: str):
        return read_csv_by_name(spark, f"{folder.rstrip('/')}/{name}", schemas.TABLES[name])

    return Logs(read("ads_views"), read("product_views"), read("advertisers"))
