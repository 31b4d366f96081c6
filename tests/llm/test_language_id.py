"""The language identifier: its gradients, its reading of whole texts, and its accuracy on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adrank.llm import language_id

SCHEMA = "doc_id long, text string, lang string, held_out boolean, known string, score string"
LETTERS = {"aa": "abcdeé", "bb": "abefgh", "cc": "бвгдеж"}


def weights(size: int, languages: int, seed: int = 3) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    return [rng.normal(0, 0.5, shape).astype(np.float32) for shape in [(3, 256, size), (3, size, size)] * 2 + [(2 * size, languages), (languages,)]]


def test_gradients_match_small_steps():
    rng, w = np.random.default_rng(1), weights(3, 4)
    data, labels = rng.integers(0, 5, (9, 7)).astype(np.uint8), rng.integers(0, 4, 7)
    inside = np.arange(9)[:, None] < rng.integers(1, 10, 7)

    def loss(changed: list[np.ndarray]) -> float:
        found = language_id.probabilities(language_id.states(data, changed), changed)
        return -(np.log(found[labels, :, np.arange(7)].T) * inside).sum() / inside.sum()

    for k, gradient in enumerate(language_id.gradients(data, inside, labels, w)):
        at = tuple(rng.integers(0, min(n, 5)) for n in w[k].shape)
        moved = []
        for change in (0.01, -0.01):
            moved.append([v.copy() for v in w])
            moved[-1][k][at] += change
        assert gradient[at] == pytest.approx((loss(moved[0]) - loss(moved[1])) / 0.02, abs=2e-3, rel=0.05)


def test_pools_every_position_of_whole_texts(monkeypatch):
    monkeypatch.setattr(language_id, "AT_ONCE", 3)
    w, texts = weights(4, 2), [b"", b"a", b"x" * 64, b"", bytes(range(1, 200)) * 3, b"yz" * 40]
    want = np.zeros((len(texts), 2))
    for i, text in enumerate(texts):
        for a in range(0, len(text), language_id.STRETCH):
            data, inside = language_id.in_columns([text[a : a + language_id.STRETCH]])
            want[i] += (language_id.probabilities(language_id.states(data, w), w) * inside).sum(axis=(1, 2))
    offsets = np.cumsum([0, *map(len, texts)])
    found = language_id.pooled(np.frombuffer(b"".join(texts), np.uint8), offsets, w)
    assert np.allclose(found, want, atol=1e-3) and np.allclose(found.sum(axis=1), np.diff(offsets), atol=1e-2)


def made_up_rows(n: int) -> list[tuple]:
    """Texts of three invented languages that share some letters."""
    rng = random.Random(4)
    rows = []
    for i in range(n):
        lang = sorted(LETTERS)[i % 3]
        words = ["".join(rng.choices(LETTERS[lang], k=rng.randint(2, 7))) for _ in range(rng.randint(5, 60))]
        rows.append((i, " ".join(words), lang, i % 4 == 0, "x", "y"))
    return rows


def test_names_the_language_of_held_out_texts(spark):
    odd = [None, "", " 12 !?", "😀", "é", "abcdeé " * 100_000]
    rows = made_up_rows(240) + [(1000 + i, text, None, True, "x", "y") for i, text in enumerate(odd)]
    docs = spark.createDataFrame([*rows, rows[0]], SCHEMA)
    model = language_id.learned(docs.filter("NOT held_out"))
    found = language_id.predicted(docs, model).collect()
    assert len(found) == len(rows) + 1 and model.languages == sorted(LETTERS)
    of_doc = {r.doc_id: r for r in found}
    assert [of_doc[1000 + i].lang_pred for i in range(4)] == ["und"] * 4 and of_doc[1005].lang_pred == "aa"
    assert all(0 <= r.score <= 1 and r.held_out == of_doc[r.doc_id].held_out for r in found)
    held = [of_doc[row[0]].lang_pred == row[2] for row in rows[:240] if row[3]]
    assert sum(held) >= 0.95 * len(held)


def test_nothing_to_learn_from_and_empty_tables(spark):
    docs = spark.createDataFrame(made_up_rows(4), SCHEMA)
    assert language_id.learned(docs.withColumn("lang", F.lit(None).cast("string"))) is None
    assert {r.lang_pred for r in language_id.predicted(docs, None).collect()} == {"und"}
    model = language_id.Model(["aa"], weights(2, 1))
    assert language_id.predicted(docs.limit(0), model).collect() == []
    assert {r.lang_pred for r in language_id.predicted(docs, model).collect()} == {"aa"}
