"""Full replacement leaves nothing behind, streams read folders, and CSV keeps every text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adrank import schemas
from adrank.plans import jobs, publishing, runs, stream_runs
from adrank.sources import store
from adrank.sources.tables import read_ads_views, read_published_recs
from tests.compare import spark_rows


@pytest.fixture(params=["dynamic", "static"])
def overwrite_mode(spark, request):
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, request.param)
    yield request.param
    spark.conf.set(key, before)


@pytest.fixture
def one_day(spark, sf_small, tmp_path):
    """The small tables cut to the rows of one day."""
    root = str(tmp_path / "one-day")
    for name in schemas.TABLES:
        table = spark.read.parquet(f"{sf_small}/{name}.parquet")
        (table.filter("date = '2025-09-10'") if "date" in table.columns else table).write.parquet(f"{root}/{name}.parquet")
    return root


def test_smaller_input_replaces_a_larger_one(spark, sf_small, one_day, tmp_path, overwrite_mode):
    landed, lists, copy = (str(tmp_path / name) for name in ("landed", "lists", "copy"))
    for root in (sf_small, one_day):
        jobs.ingest_log(read_ads_views(spark, root), landed, with_type=True)
        backfilled = runs.backfill_recommendations(spark, root, lists, copy)
        table = publishing.register_results_table(spark, root, f"replaced_{overwrite_mode}", str(tmp_path / "table"))
    accepted = jobs.read_accepted(spark, landed, with_type=True)
    assert accepted.select("date").distinct().count() == 1
    assert backfilled.select("date").distinct().count() == 1
    assert table.count() == read_published_recs(spark, one_day).count()
    spark.sql(f"DROP TABLE replaced_{overwrite_mode}")


def test_streams_read_a_folder_of_part_files(spark, sf_small, tmp_path):
    root = str(tmp_path / "parts")
    for name in schemas.TABLES:
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    parts, whole = (sorted(spark_rows(stream_runs.stream_view_counts(spark, r)), key=repr) for r in (root, sf_small))
    assert parts == whole and whole


def test_a_stream_without_its_table_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="not exist"):
        stream_runs.stream_view_counts(spark, str(tmp_path))


def test_csv_keeps_ids_and_outlives_a_bad_timestamp(spark, tmp_path):
    # Ids made up to be awkward in CSV.
    ids = ["a\nb", 'say "x"', "\\N", "", "NA", " 007 ", "a,b", "c\\", None]
    rows = spark.createDataFrame([("2025-09-01", i, f"{n}", None) for n, i in enumerate(ids)], "date string, advertiser_id string, product_id string, logged_at string")
    store.write_csv(rows.withColumn("logged_at", F.when(F.col("product_id") == "3", "not a time").otherwise("2025-09-01 10:00:00")), str(tmp_path / "csv"))
    back = store.read_csv_by_name(spark, str(tmp_path / "csv"), schemas.PRODUCT_VIEWS)
    got = {r.product_id: r for r in back.collect()}
    assert [got[str(n)].advertiser_id for n in range(len(ids))] == ids
    assert [n for n, r in got.items() if r.logged_at is None] == ["3"]
