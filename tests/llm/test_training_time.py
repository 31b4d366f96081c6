"""When documents come up in training, compared with numeric integration of the schedules."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from adrank.llm import mixing


@pytest.mark.parametrize("schedule", mixing.SCHEDULES)
def test_time_inverts_the_integral_of_the_schedule(spark, schedule):
    grid = np.linspace(0, 1, 100_001)
    rates = np.interp(grid, *zip(*schedule))
    used = np.concatenate([[0], np.cumsum((rates[1:] + rates[:-1]) / 2)])
    rows = spark.range(101).select((F.col("id") / 100).alias("share")).select("share", mixing.time_of(F.col("share"), schedule).alias("time")).collect()
    for row in rows:
        assert row.time == pytest.approx(np.interp(row.share * used[-1], used, grid), abs=1e-4)


def test_documents_of_a_source_spread_over_the_whole_training(spark):
    rows = [(i, "word " * 50, "en", ("a", "b", "c")[i % 3], 250) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    shares = mixing.with_shares(mixing.stored(mixing.sized(docs), "sizes")).filter("copies > 0")
    found = shares.select("source", "start", "target", mixing.training_time(F.lit(1)).alias("time")).collect()
    for source, schedule in zip("abc", mixing.SCHEDULES):
        of_source = sorted((r.start, r.time) for r in found if r.source == source)
        assert [t for _, t in of_source] == sorted(t for _, t in of_source) and of_source[0][1] == 0
        # Half of the words are used up earlier by a source that starts fast.
        target = next(r.target for r in found if r.source == source)
        middle = next((t for start, t in of_source if start >= target / 2), None)
        expected = {1.5: 0.38, 1.0: 0.5, 0.5: 0.62}[schedule[0][1]]
        assert middle is None or middle == pytest.approx(expected, abs=0.03)


def test_report_places_every_pass_in_the_order_of_training(spark, tmp_path):
    # Texts made up for the test; the last source is small and comes up three times.
    rows = [(i, "word " * (i % 7 + 1), "en", "c" if i > 95 else "ab"[i % 2], 5) for i in range(100)] + [(100, None, "en", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in mixing.mix_report(spark, str(tmp_path)).collect()}
    places = {place: r.doc_id for r in found.values() for place in r.positions}
    assert sorted(places) == list(range(1, sum(len(r.positions) for r in found.values()) + 1))
    assert [places[p] for p in sorted(places)] == [r.doc_id for r in mixing.training_order(docs).collect()]
    assert all(r.taken == len(r.positions) * r.size for r in found.values())
    assert max(len(r.positions) for r in found.values()) == 3 and found[100].positions == []
