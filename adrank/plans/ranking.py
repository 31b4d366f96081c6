"""Numbering the rows of groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adrank.session import job_folder


def numbered(spark: SparkSession, rows: DataFrame, groups: list[str], order: list[Column], position: str) -> DataFrame:
    """``rows`` plus ``position``: 1, 2, ... within each group, in an order without ties.

    The rows are dealt to tasks by ranges of group and order, and stored with
    the number of their range. Each range is numbered on its own, after the
    rows of the same group in the ranges before it. ``groups`` hold no nulls.
    """
    folder = job_folder(spark, "ranges")
    dealt = rows.repartitionByRange(*groups, *order).withColumn("range", F.spark_partition_id())
    dealt.write.parquet(folder)
    stored = spark.read.schema(dealt.schema).parquet(folder)
    earlier = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy(*groups, "range").agg(F.count("*").alias("size"))
    before = sizes.select(*groups, "range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(*groups, "range").orderBy(*order))
    placed = stored.withColumn("place", place).join(before, [*groups, "range"])
    return placed.select(*rows.columns, (F.col("before") + F.col("place")).alias(position))
