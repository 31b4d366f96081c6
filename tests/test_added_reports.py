"""Reports beyond the exported-list questions, against reference SQL."""

from __future__ import annotations

import pytest

from adrank.operators import analytics, audit, quality, scoring
from adrank.plans import audit_reports as A
from adrank.plans import list_reports as L
from adrank.plans import scoring_reports as S
from tests.compare import assert_matches

CASES = [
    (S.ctr_trend, scoring.CTR_TREND_SQL),
    (L.list_turnover_from_logs, analytics.LIST_TURNOVER_FROM_LOGS_SQL),
    (L.model_agreement_from_logs, audit.MODEL_AGREEMENT_FROM_LOGS_SQL),
    (A.quarantine_report, quality.QUARANTINE_REPORT_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_matches_reference_sql(spark, request, which, report, sql):
    folder = request.getfixturevalue(which)
    assert assert_matches(report(spark, folder), folder, sql) > 0
