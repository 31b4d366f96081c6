"""Cases that text operators once got wrong."""

from __future__ import annotations

from pyspark.sql import functions as F

from adrank.llm import order_minhash, quality_rules, url_filters


def test_junk_names_block_hosts_and_not_paths(spark):
    # Made-up addresses.
    urls = {
        "http://good.example/js/ads-track.min/a": "allow",
        "http://good.example/ads-track.js": "allow",
        "http://www.ads-track.example": "block",
        "http://my-spam-farm.example/x/y": "block",
        "http://spam-farm/x.y": "allow",
    }
    found = url_filters.with_verdicts(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    assert {r.url: r.verdict for r in found} == urls


def test_order_shows_in_texts_with_more_words_than_places(spark, monkeypatch):
    monkeypatch.setattr(order_minhash, "PLACE_BITS", 8)
    monkeypatch.setattr(order_minhash, "PLACES", 255)
    words = [f"w{i}" for i in range(1000)]
    turned = words[500:] + words[:500]
    rows = spark.createDataFrame([(0, " ".join(words)), (1, " ".join(words)), (2, " ".join(turned))], "n int, text string")
    a, b, c = [r.f for r in order_minhash.with_fingerprint(rows, "text", "f").orderBy("n").collect()]
    share = lambda x, y: sum(p == q for p, q in zip(x, y)) / len(x)
    assert share(a, b) == 1 and 0.2 < share(a, c) < 0.8


def test_quality_report_takes_tables_with_clashing_columns(spark, tmp_path):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), F.lit("en").alias("lang"), F.lit("s").alias("source"), F.lit(7).cast("bigint").alias("n_chars"), F.lit("x").alias("n_words"), F.lit("y").alias("_words"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.select("doc_id", F.lit(1).cast("bigint").alias("quality"), F.lit(0).cast("bigint").alias("toxic")).write.parquet(str(tmp_path / "labels.parquet"))
    assert {r.n_words for r in quality_rules.quality_report(spark, str(tmp_path)).collect()} == {2}
