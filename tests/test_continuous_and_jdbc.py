"""A continuously triggered stream, and filters pushed into JDBC reads."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from adrank import schemas
from adrank.operators.prepare import active_side
from adrank.operators.scoring import CTR_STATS_SQL
from adrank.plans import publishing
from adrank.sources import store
from adrank.sources.tables import read_advertisers
from adrank.streaming import jobs as S
from tests.compare import assert_matches


def test_continuous_stream_processes_arrivals_and_stops(spark, sf_small, tmp_path):
    before = {q.id for q in spark.streams.active}
    ads = S.log_stream(spark, sf_small, schemas.ADS_VIEWS, "ads_views.parquet")
    active = active_side(read_advertisers(spark, sf_small))
    S.ctr_counts(ads, active, str(tmp_path / "ctr"), str(tmp_path / "ck"), continuous="1 second")
    started = [q for q in spark.streams.active if q.id not in before]
    assert len(started) == 1
    started[0].processAllAvailable()
    started[0].stop()
    assert_matches(S.read_ctr_stats(spark, str(tmp_path / "ctr")), sf_small, CTR_STATS_SQL)


def test_filters_on_database_reads_are_pushed_into_sql(spark, sf_small):
    publishing.publish_to_database(spark, sf_small, table="RECS_PUSHDOWN")
    props = {"driver": publishing.LOCAL_DATABASE_DRIVER}
    first = store.read_jdbc(spark, publishing.LOCAL_DATABASE_URL, "RECS_PUSHDOWN", props).where(F.col("rank") == 1)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        first.explain()
    assert "PushedFilters: [*IsNotNull(rank), *EqualTo(rank,1)]" in out.getvalue()
    assert first.count() > 0
