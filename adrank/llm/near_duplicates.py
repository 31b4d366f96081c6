"""Near-duplicate documents by circulant MinHash, confirmed by exact Jaccard.

1. Each text becomes its set of word shingles. Two fixed permutations of a
   large circle make its signature: the first places every shingle on the
   circle, the second, shifted by k places, ranks the places for coordinate k,
   which keeps the least rank. Bands of coordinates become bucket keys.
2. Texts with equal sets are one class. Each bucket is split into cells by size,
   so wide that two classes of enough likeness lie in one cell or in neighbours.
   Every class is linked to the first class of its own cell and of the next,
   never to all others. Linked classes form families, so two classes of enough
   likeness that share a bucket are in one family, whatever else it holds.
3. Only texts of families are read again. Within a family all sets are
   compared exactly, in blocks of a fixed size, so a family of any size is
   spread over tasks. Connected links form the groups of near-duplicates.

With 32 bands of 5 coordinates a link at a likeness of exactly 0.8 is missed
about three times in a million, and less often above.

Texts that are null or hold no words are linked with nothing. Rows without a
doc_id pass through unlinked, with a null component. Rows that repeat a doc_id
each get the component of their own text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.llm.components import connected
from adrank.llm.tables import DOCUMENT_COLUMNS, read, sent_if_small, stored
from adrank.llm.word_hashes import PART_BYTES, byte_numbers, mixed, run_hashes, text_pieces

BANDS, ROWS = 32, 5
CIRCLE = 1 << 20
BLANKS = b" \t\n\x0b\x0c\r"
BLOCK = 1500

SIGNATURE = "doc_id long, n_shingles long, set_id binary, bands array<long>"


@cache
def permutations() -> tuple[np.ndarray, np.ndarray]:
    """The placing permutation, and every run of coordinates of the ranking one."""
    rng = np.random.default_rng(20240229)
    place, rank = rng.permutation(CIRCLE), rng.permutation(CIRCLE).astype(np.uint32)
    return place, np.lib.stride_tricks.sliding_window_view(np.concatenate([rank, rank[: BANDS * ROWS]]), BANDS * ROWS)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``size`` words as sorted hashes.

    A text with fewer words has one shingle of them all; one without words none.
    """
    table = byte_numbers(BLANKS, fold_case=True)
    blank = np.zeros(256, bool)
    blank[list(BLANKS)] = True
    steps = [np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 2**64)) for k in range(size)]
    for _, data, offsets in text_pieces(texts):
        new = ~blank[data]
        first = offsets[:-1][offsets[:-1] < offsets[1:]]
        words_first = first[new[first]]
        new[1:] &= blank[data[:-1]]
        new[words_first] = True
        starts = np.flatnonzero(new)
        words, at = run_hashes(data, starts, table), np.searchsorted(starts, offsets)
        del new, starts
        rolled = np.empty(max(len(words) - size + 1, 0), np.uint64)
        for a in range(0, len(rolled), PART_BYTES):
            b = min(a + PART_BYTES, len(rolled))
            rolled[a:b] = mixed(sum(words[a + k : b + k] * steps[k] for k in range(size)))
        for a, b in zip(at[:-1], at[1:]):
            if b - a >= size:
                yield np.unique(rolled[a : b - size + 1])
            elif b > a:
                yield mixed(np.array([sum(int(w) * (2 * k + 3) for k, w in enumerate(words[a:b])) % 2**64], np.uint64) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least rank of any shingle for each coordinate."""
    place, runs = permutations()
    spots = (place[(shingles[i : i + 4096] >> np.uint64(44)).astype(np.int64)] for i in range(0, len(shingles), 4096))
    return np.min([runs[some].min(axis=0) for some in spots], axis=0)


def set_id(shingles: np.ndarray) -> bytes:
    """128 bits that name a set."""
    parts = [shingles[i : i + PART_BYTES] for i in range(0, len(shingles), PART_BYTES)]
    sums = [[mixed(part ^ np.uint64(salt)).sum(dtype=np.uint64) for part in parts] for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F)]
    return np.array(sums, np.uint64).reshape(2, -1).sum(axis=1, dtype=np.uint64).tobytes()


def signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    steps = np.array([pow(0xA0761D6478BD642F, k + 1, 2**64) for k in range(ROWS)], np.uint64)
    salts = mixed(np.arange(BANDS, dtype=np.uint64))
    for batch in batches:
        counts, ids, keys, lengths = [], [], [], []
        for shingles in shingle_sets(batch.column("text"), size):
            counts.append(len(shingles))
            ids.append(set_id(shingles))
            lengths.append(BANDS if len(shingles) else 0)
            if len(shingles):
                keys.append(mixed((signature(shingles).astype(np.uint64).reshape(BANDS, ROWS) * steps).sum(axis=1) ^ salts))
        offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
        flat = pa.array(np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64))
        columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.binary()), pa.ListArray.from_arrays(offsets, flat)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "bands"])


def sets_of_families(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The shingles of each text that still is the one its class was named for."""
    for batch in batches:
        sets = list(shingle_sets(batch.column("text"), size))
        same = [i for i, (s, named) in enumerate(zip(sets, batch.column("set_id").to_pylist())) if set_id(s) == named]
        rows = batch.select(["family", "one", "other", "node"]).take(pa.array(same, pa.int64()))
        shingles = pa.array([sets[i].view(np.int64) for i in same], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*rows.columns, shingles], ["family", "one", "other", "node", "shingles"])


def exact_links(table: pa.Table, percent: int) -> pa.Table:
    """Links that join the sets of one block, or of two, wherever 100 x common >= percent x all."""
    nodes, first = np.unique(table.column("node").to_numpy(), return_index=True)
    shingles = table.column("shingles").combine_chunks().take(pa.array(first))
    flat, ends = shingles.flatten().to_numpy(), np.cumsum(shingles.value_lengths().to_numpy())
    values, local = np.unique(flat, return_inverse=True)
    sizes, starts = np.diff(ends, prepend=0), np.concatenate([[0], ends[:-1]])
    seen, root, pairs = np.zeros(len(values), np.int32), np.arange(len(nodes)), []
    for i in range(len(nodes) - 1):
        own = local[starts[i] : ends[i]]
        seen[own] = 1
        common = np.add.reduceat(seen[local[ends[i] :]], starts[i + 1 :] - ends[i])
        seen[own] = 0
        near = i + 1 + np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[i + 1 :] - common))
        for j in near:
            if root[i] != root[j]:
                root[root == root[j]] = root[i]
                pairs.append((nodes[i], nodes[j]))
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def candidate_families(classes: DataFrame, percent: int) -> DataFrame:
    """(node, family) of classes that share a bucket with a class of the same or a neighbouring size cell."""
    # Slightly wider than the ratio of sizes that a link allows, against rounding.
    cell = F.floor(F.log("n_shingles") / math.log(100.0001 / percent))
    buckets = classes.select("node", cell.alias("cell"), F.explode("bands").alias("key"))
    heads = buckets.groupBy("key", "cell").agg(F.min("node").alias("first"), F.count("*").alias("n"))
    # The first class of a cell stands there for all of it, and in the cell below for links across.
    below = F.struct((F.col("cell") - 1).alias("cell"), F.lit(0).cast("long").alias("n"))
    offered = heads.select("key", "first", F.explode(F.array(F.struct("cell", "n"), below)).alias("to"))
    firsts = offered.groupBy("key", "to.cell").agg(F.collect_list("first").alias("firsts"), F.sum("to.n").alias("n"))
    shared = firsts.filter("n > 1 OR n = 1 AND size(firsts) > 1").drop("n")
    # All first classes of a class are linked to the least, which keeps the families and leaves few
    # links where many classes share the same buckets.
    near = buckets.join(shared, ["key", "cell"]).groupBy("node").agg(F.flatten(F.collect_set("firsts")).alias("firsts"))
    ends = F.array_distinct(F.array_append("firsts", F.col("node")))
    links = near.select(F.explode(ends).alias("a"), F.array_min(ends).alias("b"))
    return connected(links).toDF("node", "family")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_shingles, component_id and whether it is kept.

    Sets are linked when they share at least ``percent`` of their union;
    component_id is the smallest doc_id that links lead to.
    """
    texts = docs.select("doc_id", "text")
    signed = stored(texts.mapInArrow(partial(signatures, size=shingle_words), SIGNATURE), "shingle-signatures")
    filled = signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    one = filled.groupBy("set_id").agg(F.min("doc_id").alias("first_doc"), *[F.first(c).alias(c) for c in ("n_shingles", "bands")])
    classes = stored(one.withColumn("node", F.monotonically_increasing_id()), "shingle-classes")

    families = stored(candidate_families(classes, percent), "duplicate-families")
    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    member = families.join(blocks, "family").join(classes.select("node", "first_doc", "set_id"), "node")
    own = F.pmod(F.xxhash64("node"), "n_blocks")
    spread = member.withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    wanted = stored(
        spread.select(F.col("first_doc").alias("doc_id"), "set_id", "node", "family", F.least("own", "with").alias("one"), F.greatest("own", "with").alias("other")),
        "duplicate-candidates",
    )
    again = texts.filter("doc_id IS NOT NULL").join(sent_if_small(wanted, 64), "doc_id").select("text", "set_id", "node", "family", "one", "other")
    sets = again.mapInArrow(partial(sets_of_families, size=shingle_words), "family long, one long, other long, node long, shingles array<long>")

    def block_links(sets: pa.Table) -> pa.Table:
        return exact_links(sets, percent)

    links = sets.groupBy("family", "one", "other").applyInArrow(block_links, "a long, b long")

    groups = connected(links).toDF("node", "root").join(classes.select("node", "first_doc", "set_id"), "node")
    least = groups.groupBy("root").agg(F.min("first_doc").alias("group_doc"))
    linked = groups.join(least, "root").select("set_id", "group_doc")
    of_set = classes.select("set_id", "first_doc").join(linked, "set_id", "left")
    found = signed.select("doc_id", "n_shingles", "set_id").join(of_set, "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("group_doc", "first_doc")).otherwise(F.col("doc_id"))
    return found.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def word_pair_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their pairs of neighbouring words."""
    return near_duplicates(read(spark, root, "documents"), shingle_words=2)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, and all without a near-duplicate, with the columns of documents.

    Rows that repeat the kept document exactly share its doc_id and go as well.
    """
    found = stored(near_duplicates(docs), "duplicate-decisions")
    surplus = found.filter("NOT kept").select("doc_id").distinct()
    repeated = found.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    once = docs.select(*DOCUMENT_COLUMNS).join(sent_if_small(stored(surplus, "duplicate-ids")), "doc_id", "left_anti")
    again = sent_if_small(stored(repeated, "repeated-ids"))
    first = once.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.join(again, "doc_id", "left_anti").unionByName(first).select(*DOCUMENT_COLUMNS)
