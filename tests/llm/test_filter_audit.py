"""The filter audit, compared with applying the filters in every order to every text."""

from __future__ import annotations

import itertools
import re

from pyspark.sql import functions as F

from adrank.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, mask string, n string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(rows: list[tuple]) -> dict[int, set[str]]:
    found = {}
    for doc_id, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        tests = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": any((other[1] or "") == text and other[0] < doc_id for other in rows),
        }
        found[doc_id] = {name for name, failed in tests.items() if failed}
    return found


def expected(rows: list[tuple], labels: list[tuple]) -> set[tuple]:
    fails, good, toxic = failures(rows), {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1}
    found = set()
    for part in {row[2] or "" for row in rows}:
        docs = [row[0] for row in rows if (row[2] or "") == part]
        orders = ["".join(order) for order in itertools.permutations("ABCDE")]
        first = {(order, d): next((f for f in order if f in fails[d]), None) for order in orders for d in docs}
        shapley = {f: sum(1 for hit in first.values() if hit == f) for f in "ABCDE"}
        for order in orders:
            for step, name in enumerate(order, 1):
                failing = [d for d in docs if name in fails[d]]
                removed = {d for d in docs if first[order, d] == name}
                kept = sum(first[order, d] is None or order.index(first[order, d]) >= step for d in docs)
                unique = sum(fails[d] == {name} for d in docs)
                found.add((part, order, step, kept, len(removed), len(failing) - len(removed), unique, len(removed & good), len(removed & toxic), shapley[name]))
    return found


def made_up_rows() -> list[tuple]:
    plain = " ".join(f"word{i}" for i in range(120))
    texts = [plain, plain, None, "", "short", "SHORT #", "same " * 150, plain.upper(), plain + " #", plain + " %", "é漢 \x0b" * 200, plain, "x" * 200_000, "short"]
    texts += [f"{plain} {i}" for i in range(60)]
    return [(i * 7 % 101, t, ("en", None, "", "de")[i % 4], "s", None, "x", "y") for i, t in enumerate(texts)]


def test_counts_match_every_order_applied(spark):
    rows = made_up_rows()
    labels = [(row[0], (0, 1, None)[i % 3], (1, 0)[i % 2]) for i, row in enumerate(rows) if i % 5]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = filter_audit.interactions(docs, spark.createDataFrame(labels, "doc_id long, quality long, toxic long")).collect()
    assert set(map(tuple, found)) == expected(rows, labels) and len(found) == 600 * 3


def test_repeated_rows_and_empty_tables(spark):
    rows = [made_up_rows()[0]] * 3
    labels = spark.createDataFrame([], "doc_id long, quality long, toxic long")
    found = filter_audit.interactions(spark.createDataFrame(rows, SCHEMA), labels)
    assert found.agg(F.min("kept"), F.max("removed")).first() == (3, 0)
    assert filter_audit.interactions(spark.createDataFrame([], SCHEMA), labels).collect() == []


def test_filter_clears_unique_texts_and_keeps_all_copies(spark):
    texts = spark.range(20_000).select(F.col("id").alias("doc_id"), F.greatest("id", F.lit(3000)).cast("string").alias("text"))
    rows = filter_audit.with_hash(texts, 5)
    left = [r.doc_id for r in filter_audit.possible_copies(rows, filter_audit.counting_filter(rows)).collect()]
    assert set(range(3001)) <= set(left) and len(left) < 3001 + 600
