"""What each of several filters removes, in every order in which they can be applied.

Each document gets a mask with one bit per filter that it fails. Documents are
counted by mask once; every order of the filters, each step of it, and the fair
share of each filter follow from these few counts by addition.

The last filter removes copies: texts that an earlier document has as well. A
counting Bloom filter finds them cheaply. Each task sketches how often the cells
of its texts' hashes are used, and the sketches are merged. A text with a cell
that no other text uses has no copy. Only the other texts, true copies and the
few that merely share all cells, are shuffled whole, to find the smallest
doc_id of each.

Of the merged sketch one bit for each cell is kept, two bytes a document. It is
sent to all executors up to the bound in ``tables``; above it the join with it
shuffles, with the same result.

Null texts count as empty and are copies of each other; a null language forms
the part with an empty name. Rows that repeat a document, with its doc_id, are
no copies of an earlier one. An empty table has no parts and no rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.llm.quality_rules import words
from adrank.llm.tables import read, sent_if_small, stored

#: The filters' names, in the order of their bits.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

#: Cells of the counting filter per segment and per document. Each text uses three cells of one segment.
SEGMENT_CELLS = 1 << 16
CELLS_PER_TEXT = 16
CELL_SHIFTS = (0, 16, 32)


def failed_rules(text: Column) -> Column:
    """Bits of the filters that look at one text: short, repetitive, upper-case, or with symbols."""
    every = words(text)
    n_words, n_chars = F.size(every), F.length(text)
    upper = F.length(F.regexp_replace(text, "[^A-Z]++", ""))
    rules = (n_words < 100, 100 * F.size(F.array_distinct(every)) < 80 * n_words, 100 * upper > 10 * n_chars, text.rlike("[#$%&*|]"))
    return sum(F.when(rule, 1 << bit).otherwise(0) for bit, rule in enumerate(rules))


def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often texts use each cell, up to twice, for the cells that they use: one row per batch and segment."""
    for batch in batches:
        segments, hashes = (batch.column(name).to_numpy() for name in ("segment", "text_hash"))
        used = np.concatenate([segments * SEGMENT_CELLS + (hashes >> shift & SEGMENT_CELLS - 1) for shift in CELL_SHIFTS])
        cells, counts = np.unique(used, return_counts=True)
        owners, starts = np.unique(cells // SEGMENT_CELLS, return_index=True)
        split = lambda values, kind: pa.array([part.astype(kind).tobytes() for part in np.split(values, starts[1:])][: len(owners)], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(owners), split(cells % SEGMENT_CELLS, "<u2"), split(np.minimum(counts, 2), np.uint8)], ["segment", "cells", "counts"])


def merged(parts: pa.Table) -> pa.Table:
    """A segment's cells that are used more than once, as bits of 64-bit numbers."""
    total = np.zeros(SEGMENT_CELLS, np.int64)
    for cells, counts in zip(parts.column("cells"), parts.column("counts")):
        total[np.frombuffer(cells.as_py(), "<u2")] += np.frombuffer(counts.as_py(), np.uint8)
    shared = np.packbits(total > 1, bitorder="little").view("<i8")
    return pa.table({"segment": parts.column("segment")[:1], "shared": pa.array([shared], pa.list_(pa.int64()))})


def counting_filter(rows: DataFrame) -> DataFrame:
    """(segment, shared) of the merged sketches of ``rows`` (segment, text_hash)."""
    parts = rows.select("segment", "text_hash").mapInArrow(sketches, "segment long, cells binary, counts binary")
    return parts.groupBy("segment").applyInArrow(merged, "segment long, shared array<long>")


def possible_copies(rows: DataFrame, shared: DataFrame) -> DataFrame:
    """The rows whose text uses no cell alone."""
    cells = [F.shiftright("text_hash", shift).bitwiseAND(F.lit(SEGMENT_CELLS - 1)).cast("int") for shift in CELL_SHIFTS]
    taken = [F.getbit(F.get("shared", F.shiftright(cell, 6)), cell.bitwiseAND(F.lit(63))) == 1 for cell in cells]
    other = shared.withColumnRenamed("segment", "of_segment")
    return rows.join(other, (F.col("segment") == F.col("of_segment")) & taken[0] & taken[1] & taken[2], "left_semi")


def with_hash(texts: DataFrame, segments: int) -> DataFrame:
    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    return hashed.withColumn("segment", F.pmod(F.xxhash64("text_hash"), F.lit(segments)).cast("long"))


def masks(docs: DataFrame) -> DataFrame:
    """(doc_id, part, mask, n) whose sum of n per document and mask is 1 for the document's mask and else 0."""
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    segments = max(1, texts.count() * CELLS_PER_TEXT // SEGMENT_CELLS)
    hashed = with_hash(texts, segments)
    rows = stored(hashed.withColumn("mask", failed_rules(F.col("text"))).drop("text"), "filter-masks")
    shared = sent_if_small(stored(counting_filter(rows), "shared-cells"), SEGMENT_CELLS // 8)

    first = possible_copies(hashed, shared).groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    firsts = stored(first.select("doc_id", F.xxhash64("text").alias("text_hash")), "first-copies")
    later = possible_copies(rows, shared).join(sent_if_small(firsts), ["doc_id", "text_hash"], "left_anti")
    # A later copy leaves the count of its mask for that of the mask with the copy bit.
    moves = F.array(F.struct("mask", F.lit(-1).alias("n")), F.struct((F.col("mask") + COPY).alias("mask"), F.lit(1).alias("n")))
    moved = later.select("doc_id", "part", F.explode(moves).alias("m")).select("doc_id", "part", "m.*")
    return rows.select("doc_id", "part", "mask", F.lit(1).alias("n")).unionByName(moved)


def orders(spark: SparkSession) -> DataFrame:
    """(filter_order, step, earlier, own): every step of every order, with the bits of the filters before it and its own."""
    bits = {name: 1 << i for i, name in enumerate(FILTERS)}
    rows = [("".join(order), step + 1, sum(bits[f] for f in order[:step]), bits[order[step]]) for order in itertools.permutations(FILTERS) for step in range(len(order))]
    return spark.createDataFrame(rows, "filter_order string, step int, earlier int, own int")


def interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part (language), order of the filters and step: what the filter removes there, and what it would remove alone.

    ``labels`` (doc_id, quality, toxic) marks the good and the toxic documents among those removed.
    """
    marked = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    known = masks(docs).join(marked, "doc_id", "left")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
    counts = known.groupBy("part", "mask").agg(total("n").alias("n"), total(F.col("n") * F.col("good")).alias("good"), total(F.col("n") * F.col("toxic")).alias("toxic"))

    steps = orders(docs.sparkSession).withColumn("mask", F.explode(F.sequence(F.lit(0), F.lit(2 * COPY - 1))))
    earlier, own, mask = F.col("mask").bitwiseAND(F.col("earlier")), F.col("mask").bitwiseAND(F.col("own")), F.col("mask")
    removed = (earlier == 0) & (own > 0)
    # A document that fails k filters meets each of them first in one of k orders.
    n_orders = F.lit(len(list(itertools.permutations(FILTERS))))
    share = F.when(own > 0, F.col("n") * n_orders / F.bit_count(mask))
    when = lambda condition, value="n": total(F.when(condition, F.col(value)))
    return counts.join(F.broadcast(steps), "mask").groupBy("part", "filter_order", "step").agg(
        when((earlier == 0) & (own == 0)).alias("kept"),
        when(removed).alias("removed"),
        when((earlier > 0) & (own > 0)).alias("redundant"),
        when(mask == F.col("own")).alias("unique_fails"),
        when(removed, "good").alias("good_lost"),
        when(removed, "toxic").alias("toxic_lost"),
        total(share).alias("shapley"),
    )


def interaction_report(spark: SparkSession, root: str) -> DataFrame:
    """How the five filters interact on all documents."""
    return interactions(read(spark, root, "documents"), read(spark, root, "labels"))
