"""A quality classifier learned from heuristics that nobody has checked.

Simple labellers vote good, bad or nothing on every document. Their accuracies
are estimated from how they agree, by expectation-maximisation over the counts
of vote patterns, without any true label. The resulting probabilities of a
bounded sample then train a linear scorer over hashed runs of characters, which
judges every document, also those on which the labellers are silent.

Null and empty texts have no characters to score and are bad. Results depend on
the rows alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.llm.quality_rules import BLANK_RUN, SYMBOLS
from adrank.llm.tables import read
from adrank.llm.word_hashes import PART_BYTES, PIECE_BYTES, mixed, text_pieces

#: Documents that train the scorer, at most.
SAMPLE = 6000
BUCKETS = 1 << 12
RUN = 3
ROUNDS = 50
GOOD_ABOVE = 0.5


def votes() -> dict[str, Column]:
    """1 for good, -1 for bad, 0 for no opinion."""
    text = F.coalesce("text", F.lit(""))
    n = F.greatest(F.length(text), F.lit(1))
    words = F.size(F.split(text, BLANK_RUN))
    vote = lambda bad, good: F.when(bad, -1).when(good, 1).otherwise(0)
    share = lambda pattern: (F.size(F.split(text, pattern, -1)) - 1) / words
    symbols, shouts = share(SYMBOLS), share("!")
    length = n / words
    lines = F.split(text, "\n")
    repeats = 1 - F.size(F.array_distinct(lines)) / F.size(lines)
    distinct = F.size(F.array_distinct(F.split(text, BLANK_RUN))) / words
    return {
        "size": vote(words < 10, words > 50),
        "symbols": vote(symbols > 0.2, symbols == 0),
        "shouts": vote(shouts > 0.2, shouts < 0.02),
        "word_length": vote((length > 8) | (length < 3), (length > 5) & (length < 7)),
        "lines": vote(repeats > 0.3, F.lit(False)),
        "variety": vote((distinct < 0.2) & (words > 30) & (words < 2000), (distinct > 0.4) & (words > 30)),
    }


def pattern_chances(patterns: pd.DataFrame, names: list[str]) -> np.ndarray:
    """P(good) of each vote pattern, by expectation-maximisation.

    ``patterns`` has one row per pattern with its number of documents ``n``: at
    most 3 to the number of labellers, whatever the size of the corpus.
    """
    v, n = patterns[names].to_numpy(), patterns["n"].to_numpy(float)
    # The first guess distrusts any document that some labeller calls bad.
    good = np.where((v == -1).any(axis=1), 0.1, 0.9)
    for _ in range(ROUNDS):
        prior = np.clip((good * n).sum() / n.sum(), 1e-3, 1 - 1e-3)
        logit = np.full(len(n), np.log(prior / (1 - prior)))
        for value in (-1, 0, 1):
            is_value = v == value
            rate = lambda weight: ((weight * n) @ is_value + 1) / ((weight * n).sum() + 3)
            logit += is_value @ np.log(rate(good) / rate(1 - good))
        good = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return good


def run_buckets(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash bucket of the run of RUN bytes at each place of texts that lie end to end.

    Runs at the end of a text are filled up with zeros, whatever text comes next.
    """
    joined = data.astype(np.uint64)
    for k in range(1, RUN):
        later = np.zeros(len(data), np.uint64)
        later[:-k] = data[k:]
        last = (ends[:, None] - np.arange(1, k + 1)).ravel()
        later[last[last >= 0]] = 0
        joined |= later << np.uint64(8 * k)
    return (mixed(joined) >> np.uint64(64 - 12)).astype(np.int64)


def parts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(text, buckets of its runs) of texts that lie end to end; a very long text comes in several parts."""
    for text, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        for a in range(start, end, PART_BYTES):
            b = min(a + PART_BYTES, end)
            ahead = data[a : min(b + RUN - 1, end)]
            yield text, run_buckets(ahead, np.array([len(ahead)]))[: b - a]


def run_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each bucket occurs in each text, and the text's length: a few kilobytes, however long the text."""
    for batch in batches:
        rows = []
        for _, data, offsets in text_pieces(batch.column("text")):
            counts = np.zeros((len(offsets) - 1, BUCKETS), np.int64)
            for text, buckets in parts(data, offsets):
                counts[text] += np.bincount(buckets, minlength=BUCKETS)
            for row in counts:
                used = np.flatnonzero(row)
                rows.append((used.astype("<u2").tobytes(), row[used].astype("<f4").tobytes()))
        others = batch.drop_columns(["text"])
        buckets, often = (pa.array([row[k] for row in rows], pa.binary()) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([*others.columns, buckets, often], [*others.schema.names, "buckets", "often"])


def trained(buckets: list[bytes], often: list[bytes], chances: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights per bucket and a constant, by gradient descent on the log loss."""
    x = np.zeros((len(buckets), BUCKETS), np.float32)
    for row, (used, counts) in enumerate(zip(buckets, often)):
        counts = np.frombuffer(counts, "<f4")
        x[row, np.frombuffer(used, "<u2")] = counts / max(1, counts.sum())
    scale = 1 / np.maximum(np.sqrt(np.einsum("ij,ij->j", x, x) / len(x)), np.float32(1e-4))
    x *= scale
    weights, constant, moment = np.zeros(BUCKETS, np.float32), 0.0, np.zeros(BUCKETS, np.float32)
    chances = chances.astype(np.float32)
    for _ in range(300):
        error = 1 / (1 + np.exp(-np.clip(x @ weights + np.float32(constant), -30, 30))) - chances
        moment = 0.9 * moment + (error @ x) / len(x) + 1e-4 * weights
        weights -= 0.02 * moment
        constant -= 0.5 * float(error.mean())
    return (weights * scale).astype(float), constant


def scorer(docs: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """Fit the label model on all documents and the linear scorer on at most ``sample`` of them."""
    names = list(votes())
    voted = docs.select(*[v.alias(k) for k, v in votes().items()])
    patterns = voted.groupBy(*names).agg(F.count("*").alias("n")).orderBy(*names).toPandas()
    if patterns.empty:
        return np.zeros(BUCKETS), 0.0
    chance = dict(zip(map(tuple, patterns[names].to_numpy().tolist()), pattern_chances(patterns, names)))
    total = int(patterns["n"].sum())
    # A hash picks the rows. Equal rows are picked together, so a limit keeps the bound.
    turn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30))
    picked = docs.filter(turn < F.lit(min(1.0, 0.9 * sample / total)) * (1 << 30))
    voted = picked.select(F.coalesce("text", F.lit("")).alias("text"), turn.alias("turn"), *[v.alias(k) for k, v in votes().items()])
    counted = voted.mapInArrow(run_counts, ", ".join(["turn long", *[f"{name} int" for name in names], "buckets binary, often binary"]))
    rows = counted.orderBy("turn", "buckets", "often").limit(sample).toPandas()
    if rows.empty:
        return np.zeros(BUCKETS), 0.0
    chances = np.array([chance.get(tuple(r), 0.5) for r in rows[names].to_numpy().tolist()])
    return trained(rows["buckets"].tolist(), rows["often"].tolist(), chances)


def with_quality(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, quality, good) of every document: the scorer's probability, and whether it passes."""
    weights, constant = scorer(docs, sample)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quality = []
            for _, data, offsets in text_pieces(batch.column("text")):
                sizes, sums = np.diff(offsets), np.zeros(len(offsets) - 1)
                if len(data) > PIECE_BYTES:
                    for text, buckets in parts(data, offsets):
                        sums[text] += weights[buckets].sum()
                elif len(data):
                    sums[sizes > 0] = np.add.reduceat(weights[run_buckets(data, offsets[1:])], offsets[:-1][sizes > 0])
                mean = sums / np.maximum(sizes, 1) + constant
                quality.append(np.where(sizes > 0, 1 / (1 + np.exp(-np.clip(mean, -30, 30))), 0.0))
            values = np.concatenate([np.zeros(0), *quality])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values), pa.array(values > GOOD_ABOVE)], ["doc_id", "quality", "kept"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, quality double, kept boolean")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's learned quality and whether it passes."""
    return with_quality(read(spark, root, "documents").select("doc_id", "text"))
