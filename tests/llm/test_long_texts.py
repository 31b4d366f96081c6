"""Work on texts part by part: the same results as on the whole, in bounded memory."""

from __future__ import annotations

import os
import random
import subprocess
import sys
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import regex

from adrank.llm import byte_pairs, weak_quality, word_hashes

ODD = ["", "a", "don't they'll we'd 've  x", "é ü 漢字 😀\n\n \n b", "'s 'S ''t", "   ", "tok " * 90, "x" * 300, "12ab 3'll4", "   y"]

MEASURE = """
import resource, sys
import pyarrow as pa
from adrank.llm import byte_pairs, near_duplicates
words = " ".join(str(i * 7919 % 99991) for i in range(200_000))
batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [words * (50_000_000 // len(words) + 1)]})
steps = {"words": lambda b: byte_pairs.word_lists(b, 4), "places": byte_pairs.positions, "signatures": lambda b: near_duplicates.signatures(b, 5)}
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
assert sum(out.num_rows for out in steps[sys.argv[1]](iter([batch])))
print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024)
"""


def end_to_end(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [t.encode() for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])


def test_hashes_of_runs_do_not_depend_on_parts(monkeypatch):
    monkeypatch.setattr(word_hashes, "PART_BYTES", 16)
    rng = np.random.default_rng(2)
    data, table = rng.integers(0, 256, 500).astype(np.uint8), word_hashes.byte_numbers(b" ", fold_case=True)
    for starts in (np.array([0]), np.array([3, 4, 17, 32, 33, 200, 499]), np.array([], int)):
        stops = [*starts[1:], len(data)]
        plain = [sum(int(table[b]) * pow(word_hashes.BASE, i, 2**64) for i, b in enumerate(data[a:b_])) % 2**64 for a, b_ in zip(starts, stops)]
        assert word_hashes.run_hashes(data, starts, table).tolist() == word_hashes.mixed(np.array(plain, np.uint64)).tolist()


def test_words_start_where_the_pattern_says_whatever_the_parts(monkeypatch):
    monkeypatch.setattr(byte_pairs, "PART_BYTES", 70)
    rng = random.Random(1)
    for _ in range(40):
        texts = ["".join(rng.choices(ODD, k=rng.randint(0, 6))) for _ in range(5)]
        data, offsets = end_to_end(texts)
        want = [int(offset) + len(text[: m.start()].encode()) for text, offset in zip(texts, offsets) for m in regex.finditer(byte_pairs.PATTERN, text)]
        assert byte_pairs.word_starts(data, offsets).tolist() == want


def test_quality_features_depend_on_the_text_alone(monkeypatch):
    monkeypatch.setattr(weak_quality, "PART_BYTES", 8)
    data, offsets = end_to_end(ODD)
    together = weak_quality.run_buckets(data, offsets[1:])
    split = {i: [] for i in range(len(ODD))}
    for text, buckets in weak_quality.parts(data, offsets):
        split[text] += buckets.tolist()
    for i, text in enumerate(ODD):
        alone = weak_quality.run_buckets(*(end_to_end([text])[0], np.array([len(text.encode())]))).tolist()
        assert alone == together[offsets[i] : offsets[i + 1]].tolist() == split[i]


@pytest.mark.parametrize("step", ["words", "places", "signatures"])
def test_a_text_of_50_megabytes_takes_less_than_800_more(step):
    folder = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    done = subprocess.run([sys.executable, "-c", MEASURE, step], cwd=folder, capture_output=True, text=True, check=True)
    assert int(done.stdout) < 800


@pytest.mark.parametrize("step", ["words", "places"])
def test_many_texts_of_8_megabytes_take_less_than_50_more(step):
    rng = random.Random(3)
    words = [str(rng.randrange(10**5)) for _ in range(4000)]
    texts = [" ".join(rng.choices(words, k=700)) for _ in range(2000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    run = {"words": lambda b: byte_pairs.word_lists(b, 4), "places": byte_pairs.positions}[step]
    assert list(run(iter([batch.slice(0, 1)])))  # fills the tables that all texts share
    tracemalloc.start()
    try:
        assert sum(out.num_rows for out in run(iter([batch])))
        assert tracemalloc.get_traced_memory()[1] < 50 << 20
    finally:
        tracemalloc.stop()
