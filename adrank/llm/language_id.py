"""The language of a text, by a bidirectional gated recurrent network over its bytes.

One network reads a stretch of bytes forwards, another backwards. Together they
give each position a probability per language; a text's probabilities are the
means over all of its positions. Texts of any length are read whole, stretch by
stretch.

The networks are trained with numpy on the driver, by backpropagation through
time, on a bounded sample: of each language so many texts at most, and of each
text so many stretches. The sample is drawn by hash, so that training repeats
exactly for the same rows.

A text that is null or has no letter is ``und``, with score 0, and so are all
texts if there is nothing to learn from. Rows without a language are not
learned from. Every row gets its own result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adrank.llm.tables import read
from adrank.llm.word_hashes import text_pieces

UNKNOWN = "und"

#: Bytes that the networks read before they start anew.
STRETCH = 64
#: Size of each network's state.
STATE = 12
#: Stretches that are read at once.
AT_ONCE = 2048

#: The sample: texts per language, and stretches per text.
SAMPLE_TEXTS, SAMPLE_STRETCHES = 500, 8
STEPS, BATCH, RATE = 300, 256, 0.02


class Model(NamedTuple):
    """Names of the languages and weights: per direction what each byte and what the state adds to the three gates, then the output's."""

    languages: list[str]
    weights: list[np.ndarray]


def step(state: np.ndarray, from_byte: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state, and the gates that led to it: kept share, reset, candidate and what the state gives the candidate."""
    from_state = state @ recurrent
    keep, reset = np.tanh((from_byte[:2] + from_state[:2]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
    candidate = np.tanh(from_byte[2] + reset * from_state[2])
    return candidate + keep * (state - candidate), keep, reset, candidate, from_state[2]


def reading_order(length: int, direction: int) -> range:
    return range(length) if direction == 0 else range(length - 1, -1, -1)


def states(data: np.ndarray, weights: list[np.ndarray], trace: dict | None = None) -> np.ndarray:
    """Both networks' states at each position of the stretches ``data`` (position, stretch)."""
    length, n = data.shape
    size = weights[1].shape[-1]
    found = np.empty((length, n, 2 * size), np.float32)
    for direction in (0, 1):
        of_byte, recurrent = weights[2 * direction : 2 * direction + 2]
        state = np.zeros((n, size), np.float32)
        for t in reading_order(length, direction):
            before = state
            state, *gates = step(before, of_byte.take(data[t], axis=1), recurrent)
            found[t, :, direction * size : (direction + 1) * size] = state
            if trace is not None:
                trace[direction, t] = (before, *gates)
    return found


def probabilities(found: np.ndarray, weights: list[np.ndarray]) -> np.ndarray:
    """Of each language (first axis) at each position of each stretch."""
    scores = np.tensordot(weights[4], found, axes=(0, 2)) + weights[5][:, None, None]
    scores = np.exp(scores - scores.max(axis=0))
    return scores / scores.sum(axis=0)


def gradients(data: np.ndarray, inside: np.ndarray, labels: np.ndarray, weights: list[np.ndarray]) -> list[np.ndarray]:
    """Of the mean cross-entropy over all positions ``inside`` a text, by backpropagation through time."""
    trace = {}
    found = states(data, weights, trace)
    length, n, double = found.shape
    size = double // 2
    error = probabilities(found, weights)
    error[labels, :, np.arange(n)] -= 1
    error *= inside / np.float32(inside.sum())
    output = [np.tensordot(found, error, axes=((0, 1), (1, 2))), error.sum(axis=(1, 2))]
    from_output = np.tensordot(error, weights[4], axes=(0, 1))
    order = np.argsort(data, axis=None, kind="stable")
    present, starts = np.unique(data.ravel()[order], return_index=True)
    result = []
    for direction in (0, 1):
        recurrent = weights[2 * direction + 1]
        to_recurrent, to_bytes = np.zeros_like(recurrent), np.empty((length, n, 3, size), np.float32)
        later = np.zeros((n, size), np.float32)
        for t in reversed(reading_order(length, direction)):
            before, keep, reset, candidate, given = trace[direction, t]
            later = later + from_output[t, :, direction * size : (direction + 1) * size]
            to_candidate = later * (1 - keep) * (1 - candidate**2)
            to_keep = later * (before - candidate) * keep * (1 - keep)
            to_reset = to_candidate * given * reset * (1 - reset)
            to_bytes[t] = np.stack([to_keep, to_reset, to_candidate], axis=1)
            to_state = np.stack([to_keep, to_reset, to_candidate * reset])
            to_recurrent += before.T @ to_state
            later = later * keep + (to_state @ recurrent.transpose(0, 2, 1)).sum(axis=0)
        per_byte = np.zeros((256, 3, size), np.float32)
        per_byte[present] = np.add.reduceat(to_bytes.reshape(-1, 3, size)[order], starts)
        result += [per_byte.transpose(1, 0, 2), to_recurrent]
    return result + output


def in_columns(stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Stretches as columns of bytes, filled up with zeros, and which positions lie inside."""
    data = np.frombuffer(b"".join(s.ljust(STRETCH, b"\0") for s in stretches), np.uint8).reshape(-1, STRETCH).T
    return data, np.arange(STRETCH)[:, None] < np.array([len(s) for s in stretches])


def fitted(stretches: list[bytes], labels: np.ndarray, n_labels: int, state: int = STATE, steps: int = STEPS) -> list[np.ndarray]:
    """Weights learned from stretches and the numbers of their languages, each language weighing the same."""
    rng = np.random.default_rng(5)
    shapes = [(3, 256, state), (3, state, state)] * 2 + [(2 * state, n_labels), (n_labels,)]
    weights = [rng.normal(0, 0.3 if len(shape) > 1 else 0, shape).astype(np.float32) for shape in shapes]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    data, inside = in_columns(stretches)
    of_label = [np.flatnonzero(labels == k) for k in range(n_labels)]
    for i in range(1, steps + 1):
        drawn = rng.integers(0, n_labels, BATCH)
        rows = np.array([of_label[k][rng.integers(len(of_label[k]))] for k in drawn])
        rate = RATE * (1 - i / (steps + 1))
        for w, m, s, g in zip(weights, mean, square, gradients(data[:, rows], inside[:, rows], labels[rows], weights)):
            m += (g - m) * 0.1
            s += (g * g - s) * 0.01
            w -= rate * (m / (1 - 0.9**i)) / (np.sqrt(s / (1 - 0.99**i)) + 1e-8)
    return weights


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def learned(docs: DataFrame) -> Model | None:
    """A model of the languages of ``docs`` (text, lang), or none without a labelled text."""
    octets = F.encode("text", "UTF-8")
    places = [F.substring(octets, F.pmod(F.xxhash64("text", F.lit(k)), F.octet_length("text")).cast("int") + 1, F.lit(STRETCH)) for k in range(SAMPLE_STRETCHES)]
    labelled = docs.filter(F.col("lang").isNotNull() & has_letter(F.col("text")))
    first = Window.partitionBy("lang").orderBy("turn", "stretches")
    drawn = labelled.select("lang", F.xxhash64(*[c for c in ("doc_id", "text") if c in docs.columns]).alias("turn"), F.array(*places).alias("stretches"))
    sample = drawn.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= SAMPLE_TEXTS).orderBy("lang", "n").collect()
    if not sample:
        return None
    languages = sorted({row.lang for row in sample})
    number = {name: k for k, name in enumerate(languages)}
    stretches = [bytes(s) for row in sample for s in row.stretches]
    labels = np.array([number[row.lang] for row in sample for _ in row.stretches])
    return Model(languages, fitted(stretches, labels, len(languages)))


def pooled(data: np.ndarray, offsets: np.ndarray, weights: list[np.ndarray]) -> np.ndarray:
    """Per text the sums of its positions' probabilities, for texts that lie end to end."""
    total = np.zeros((len(offsets) - 1, len(weights[5])))
    counts = -(-np.diff(offsets) // STRETCH)
    last = np.cumsum(counts)
    for a in range(0, int(last[-1]) if len(last) else 0, AT_ONCE):
        stretch = np.arange(a, min(a + AT_ONCE, last[-1]))
        text = np.searchsorted(last, stretch, "right")
        start = offsets[text] + (stretch - last[text] + counts[text]) * STRETCH
        at = start + np.arange(STRETCH)[:, None]
        inside = at < offsets[text + 1]
        found = states(np.where(inside, data[np.minimum(at, len(data) - 1)], 0), weights)
        sums = (probabilities(found, weights) * inside).sum(axis=1).T
        first = np.flatnonzero(np.diff(text, prepend=-1))
        total[text[first]] += np.add.reduceat(sums, first)
    return total


def predictions(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = np.concatenate([np.zeros((0, len(model.languages))), *[pooled(data, offsets, model.weights) for _, data, offsets in text_pieces(batch.column("text"))]])
        best = sums.argmax(axis=1) if len(sums) else np.zeros(0, int)
        score = sums[np.arange(len(best)), best] / np.maximum(sums.sum(axis=1), 1e-9)
        known = batch.column("known").to_numpy(zero_copy_only=False)
        names = [model.languages[k] if k_known else UNKNOWN for k, k_known in zip(best, known)]
        yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "held_out"]).columns, pa.array(names, pa.string()), pa.array(np.where(known, np.minimum(score, 1.0), 0.0))], ["doc_id", "held_out", "lang_pred", "score"])


def predicted(docs: DataFrame, model: Model | None) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every row of ``docs`` (doc_id, held_out, text)."""
    if model is None:
        return docs.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = docs.select("doc_id", "held_out", "text", has_letter(F.col("text")).alias("known"))
    return rows.mapInArrow(partial(predictions, model=model), "doc_id long, held_out boolean, lang_pred string, score double")


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is held out."""
    docs = read(spark, root, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    return predicted(docs, learned(docs.filter("NOT held_out").select("doc_id", "text", "lang")))
