"""The serving table, backfills by active period, the backtest, and the daily job over CSV files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrank import schemas
from adrank.operators import prepare, scoring, serving
from adrank.plans import runs, scoring_reports
from adrank.plans import serving as serving_jobs
from adrank.sources import store
from tests.compare import assert_matches

CASES = [
    (serving_jobs.serving_table, serving.SERVING_TABLE_SQL),
    (runs.backfill_active_periods, runs.BACKFILL_ACTIVE_PERIODS_SQL),
    (scoring_reports.backtest_models, scoring.BACKTEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_matches(job(spark, folder), folder, sql) > 0


def test_serving_table_is_built_from_stored_lists(spark, tmp_path):
    day = dt.date(2025, 9, 1)
    rows = [(day, "A", p, "modelo_1", r) for r, p in enumerate("zyx", 1)] + [(day, "A", "x", "modelo_2", 1), (day + dt.timedelta(9), "A", "x", "modelo_1", 1), (day + dt.timedelta(1), "B", "x", "modelo_1", 1), (day + dt.timedelta(1), "B", "w", "modelo_1", 2)]
    store.replace_all(spark.createDataFrame(rows, schemas.RECOMMENDATIONS), str(tmp_path / "lists"))
    found = {(r.date.day, r.advertiser_id, r.modelo): r for r in serving_jobs.publish_serving_table(spark, str(tmp_path / "lists"), str(tmp_path / "served")).collect()}
    first = found[1, "A", "modelo_1"]
    assert (first.products, first.shared, first.new_products, first.variation) == (["z", "y", "x"], ["x"], 3, 2)
    assert first.history == {"2025-09-01": ["z", "y", "x"]} and found[10, "A", "modelo_1"].history == {"2025-09-10": ["x"]}
    assert (found[2, "B", "modelo_1"].new_products, found[2, "B", "modelo_1"].shared, found[2, "B", "modelo_1"].variation) == (1, [], None)


def test_a_lookup_skips_most_row_groups(spark, tmp_path):
    day, root = dt.date(2025, 9, 1), str(tmp_path)
    lists = spark.range(40_000).select(F.lit(day).alias("date"), F.sha2(F.col("id").cast("string"), 256).alias("advertiser_id"), F.lit("p").alias("product_id"), F.lit("modelo_1").alias("modelo"), F.lit(1).cast("bigint").alias("rank"))
    spark._jsc.hadoopConfiguration().set("parquet.block.size", "100000")
    try:
        store.replace_all(serving.serving_table(lists), root, lookup_by="advertiser_id")
    finally:
        spark._jsc.hadoopConfiguration().unset("parquet.block.size")
    wanted = lists.orderBy("advertiser_id").offset(20_000).first().advertiser_id
    found = serving_jobs.answer(spark, root, wanted, "2025-09-01", "modelo_1")
    assert [r.products for r in found.collect()] == [["p"]]
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 10_000


def test_csv_days_are_read_by_the_stated_format(spark, tmp_path):
    rows = spark.createDataFrame([("1/9/2025",), ("31/09/2025",), ("2025-09-01",), (None,)], "date string")
    store.write_csv(rows, str(tmp_path / "t"))
    schema = T.StructType([T.StructField("date", T.DateType())])
    found = sorted(str(r.date) for r in store.read_csv_by_name(spark, str(tmp_path / "t"), schema, "d/M/yyyy").collect())
    assert found == ["2025-09-01", "None", "None", "None"]


def test_sorted_lists_come_in_order(spark, sf_small):
    rows = [tuple(r) for r in scoring_reports.sorted_lists(spark, sf_small).select("date", "advertiser_id", "modelo", "rank").collect()]
    assert len(rows) > 1000 and rows == sorted(rows)


def test_overlapping_periods_never_multiply_rows(spark):
    day = dt.date(2025, 9, 10)
    periods = [("A", None, day), ("A", day, None), ("A", day, day), ("B", day, dt.date(2025, 9, 9)), ("C", dt.date(2025, 9, 11), None), (None, None, None)]
    active = prepare.active_periods(spark.createDataFrame(periods, "advertiser_id string, valid_from date, valid_to date"))
    views = spark.createDataFrame([(day, a, "p") for a in "AABC"] + [(day, None, "p")], "date date, advertiser_id string, product_id string")
    assert [(r.advertiser_id, r.views) for r in scoring.view_counts(views, active).collect()] == [("A", 2)]


def test_backtest_of_days_without_clicks(spark):
    ads = [("2025-09-01", "A", "p", "impression"), ("2025-09-02", "A", "p", "click"), ("2025-09-02", "A", "q", "click"), ("2025-09-02", "B", "p", "click")]
    ads = spark.createDataFrame([(*row, None) for row in ads], schemas.ADS_VIEWS)
    active = spark.createDataFrame([("A",), ("B",)], schemas.ADVERTISERS)
    found = scoring.backtest(ads, spark.createDataFrame([], schemas.PRODUCT_VIEWS), active).orderBy("date").collect()
    assert [tuple(r)[1:] for r in found] == [("modelo_1", 1, 2, 1, 0.5), ("modelo_1", 2, 0, 0, None)]


ODD_TEXTS = ["007", " a ", 'say "x", y', "NA", "\\N", "", "\x01", "\x01\x01a", "two\nlines", "cr\r\nlf", None, "back\\slash", "'", "null"]


def write_logs(spark, folder, texts, when="2025-09-01 10:00:00"):
    """Made-up logs as CSV, in which one product per text is viewed and shown once."""
    ads = spark.createDataFrame([("2025-09-01", "A", t, "impression", when) for t in texts], "date string, advertiser_id string, product_id string, type string, logged_at string")
    for name, rows in {"ads_views": ads, "product_views": ads.drop("type"), "advertisers": ads.select("advertiser_id").distinct()}.items():
        store.write_csv(rows.select(*reversed(rows.columns)), f"{folder}/{name}")


def test_csv_files_end_after_some_rows_so_that_tasks_share_them(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "CSV_FILE_ROWS", 10)
    rows = spark.range(95).select(F.lit(dt.date(2025, 10, 1)).alias("date"), F.concat(F.lit("two\nlines "), "id").alias("product_id")).coalesce(1)
    store.write_csv(rows, str(tmp_path / "plain"))
    assert len(list((tmp_path / "plain").glob("*.csv"))) == 10
    assert sorted(store.read_csv_by_name(spark, str(tmp_path / "plain"), rows.schema).collect()) == sorted(rows.collect())
    store.write_dated_csv(rows, str(tmp_path / "dated"))
    assert len(list((tmp_path / "dated").glob("date=2025-10-01/*.csv"))) >= 10
