"""Choosing what to serve: lists in force, and the model and look-back that suit an advertiser."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from adrank import schemas
from adrank.operators import analytics, tuning
from adrank.operators.prepare import active_periods
from adrank.plans import list_reports, scoring_reports
from tests.compare import assert_matches
from tests.test_plans import plan_text

CASES = [
    (list_reports.lists_in_force, analytics.LISTS_IN_FORCE_SQL),
    (scoring_reports.tune_models, tuning.TUNED_MODELS_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_matches_reference_sql(spark, request, which, report, sql):
    folder = request.getfixturevalue(which)
    assert assert_matches(report(spark, folder), folder, sql) > 0


def test_list_in_force_is_the_latest_even_from_an_inactive_day(spark):
    day = lambda d: dt.date(2025, 10, d)
    lists = spark.createDataFrame(
        [(day(1), "A", "p2", "modelo_1", 1), (day(1), "A", "p1", "modelo_1", 2), (day(1), "A", "p2", "modelo_1", 3), (day(3), "A", "p3", "modelo_1", 4), (day(2), "A", "p9", "modelo_3", 5)],
        "date date, advertiser_id string, product_id string, modelo string, pos long",
    )
    periods = spark.createDataFrame([(1, "A", day(2), None), (2, "A", day(2), day(3)), (3, "B", None, day(1)), (4, "B", day(3), day(2))], schemas.ADVERTISER_PERIODS)
    rows = analytics.lists_in_force(lists, active_periods(periods), day(1), day(3)).collect()
    found = {(r.date.day, r.advertiser_id, r.modelo): (r.source_date and r.source_date.day, r.age_days, r.products) for r in rows}
    assert len(rows) == len(found) and found == {
        (2, "A", "modelo_1"): (1, 1, ["p2", "p1"]),
        (3, "A", "modelo_1"): (3, 0, ["p3"]),
        **{key: (None, None, None) for key in [(2, "A", "modelo_2"), (3, "A", "modelo_2"), (1, "B", "modelo_1"), (1, "B", "modelo_2")]},
    }


def test_longer_lookback_catches_clicks_on_products_of_earlier_days(spark):
    ads = [("2025-10-01", "A", "p1", "click"), ("2025-10-03", "A", "p2", "impression"), ("2025-10-04", "A", "p1", "click"), ("2025-10-04", "A", "p1", "conversion")]
    logs = spark.createDataFrame([(*row, dt.datetime(2025, 10, 5)) for row in ads], schemas.ADS_VIEWS)
    views = spark.createDataFrame([], schemas.PRODUCT_VIEWS)
    active = spark.createDataFrame([("A",), ("A",)], schemas.ADVERTISERS).distinct()
    rows = tuning.tuned_models(logs, views, active).collect()
    # The list of the 3rd holds the product clicked on the 4th only if it looks back three days.
    assert {(r.modelo, r.lookback_days): r.hits for r in rows} == {(m, n): int(m == "modelo_1" and n > 1) for m in schemas.MODELS for n in tuning.LOOKBACK_DAYS}
    assert {r.clicks for r in rows} == {2} and [(r.modelo, r.lookback_days) for r in rows if r.best] == [("modelo_1", 3)]


def test_tuning_is_spread_over_more_tasks_as_the_logs_grow(spark, monkeypatch):
    rows = [(f"2025-10-{d:02}", "A", f"p{p}", kind, dt.datetime(2025, 11, 1)) for d in range(1, 31) for p in range(d % 4 + 1) for kind in ("click", "impression")]
    logs = spark.createDataFrame(rows, schemas.ADS_VIEWS)
    views = logs.drop("type")
    active = spark.createDataFrame([("A",)], schemas.ADVERTISERS)
    once = tuning.tuned_models(logs, views, active)
    monkeypatch.setattr(tuning, "ROWS_PER_TASK", len(rows) // 3)
    spread = tuning.tuned_models(logs, views, active)
    assert re.search(r"hashpartitioning\(advertiser_id#\d+, period#\d+L?, 6\)", plan_text(spread))
    assert sorted(once.collect()) == sorted(spread.collect())
