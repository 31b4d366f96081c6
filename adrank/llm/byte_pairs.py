"""Byte-level BPE in which the cluster encodes each distinct word once.

Texts are split by the pattern of the vocabulary's authors. Each block of
texts keeps, per text, the places of its words in the block's own word list;
the word lists go to the tasks that own the words, by hash. There every
distinct word is encoded once, however many blocks hold it. Its ids return to
the blocks, which put the texts together again by position. Decoding looks up
each id in the table of token bytes.

A block is named by a digest of its texts, and texts are read once for the
words and once for the positions: ``docs`` must read the same both times, as a
stored table does. Otherwise an error is raised.

Null texts count as empty and have no ids. Repeated rows and rows without a
doc_id each get their own result.
"""

from __future__ import annotations

import base64
import hashlib
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.llm.tables import read
from adrank.llm.word_hashes import PART_BYTES, byte_numbers, run_hashes, text_pieces

#: How texts are split before encoding.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
RANKS = "byte_bpe_multi_50k.tiktoken"
#: Pieces of text, of about a megabyte each, that share a word list.
BLOCK_PIECES = 8
#: Bytes around a part that decide where words start in it.
CONTEXT_BYTES = 64

#: Texts with their ids and the bytes decoded from them.
DECODED = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32()), "decoded": pa.binary()})

OTHER, LETTER, NUMBER, SPACE = range(4)


@cache
def kinds() -> np.ndarray:
    """Whether each code point is a letter, a number, white space or another character."""
    table = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return table


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First bytes of the matches of PATTERN in texts that lie end to end.

    Where a match starts depends on a few characters around it, so long data are
    read part by part with some context.
    """
    found = [np.zeros(0, np.int64)]
    for a in range(0, len(data), PART_BYTES):
        low, high = max(a - CONTEXT_BYTES, 0), min(a + PART_BYTES + CONTEXT_BYTES, len(data))
        while low < high and data[low] & 0xC0 == 0x80:
            low += 1
        while high < len(data) and data[high] & 0xC0 == 0x80:
            high += 1
        first, last = np.searchsorted(offsets, low), np.searchsorted(offsets, high, "right")
        starts = part_starts(data[low:high], offsets[first:last] - low) + low
        found.append(starts[np.searchsorted(starts, a) : np.searchsorted(starts, a + PART_BYTES)])
    return np.concatenate(found)


def part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    kind = np.append(kinds()[points], SPACE)
    points = np.append(points, 0)
    edge = np.zeros(len(kind), bool)  # first characters of texts, and the end
    edge[np.searchsorted(at, offsets)] = True
    start = edge.copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white space before other characters stands alone, or joins them if it is a blank.
    run = np.flatnonzero(start[1:] & ~edge[1:] & (kind[:-1] == SPACE)) + 1
    start[run - 1] = True
    start[run[points[run - 1] == 0x20]] = False
    # An apostrophe that starts a word takes a short ending with it.
    quote = np.flatnonzero(start[:-1] & (points[:-1] == ord("'")) & (kind[1:] == LETTER) & ~edge[1:])
    for ending in ENDINGS:
        last = quote + len(ending)
        fits = last < len(points) - 1
        for k, letter in enumerate(ending, 1):
            near = np.minimum(quote + k, len(points) - 1)
            fits &= (points[near] == ord(letter)) & ~edge[near]
        start[quote[fits] + 1] = False
        start[last[fits] + 1] |= kind[last[fits] + 1] == LETTER
    return at[np.flatnonzero(start[:-1])]


def blocks(texts: pa.Array, summary: Callable[..., tuple]) -> Iterator[tuple[int, list[tuple], bytes]]:
    """(first row, pieces, name) of each block.

    Of a piece only (words per text, *summary(bytes, word starts, word hashes)) is kept,
    so that a block takes little more memory than one of its pieces.
    """
    table, waiting, first, name = byte_numbers(b"", fold_case=False), [], 0, hashlib.blake2b(digest_size=8)
    for row, data, offsets in text_pieces(texts):
        if len(waiting) == BLOCK_PIECES:
            yield first, waiting, name.digest()
            waiting, first, name = [], row, hashlib.blake2b(digest_size=8)
        starts = word_starts(data, offsets)
        counts = np.diff(np.searchsorted(starts, offsets))
        name.update(data)
        name.update(counts)
        waiting.append((counts, *summary(data, starts, run_hashes(data, starts, table))))
    if waiting:
        yield first, waiting, name.digest()


def distinct_words(data: np.ndarray, starts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Distinct hashes in ascending order, and their words."""
    distinct, first = np.unique(hashes, return_index=True)
    ends = np.append(starts, len(data)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return distinct, words.take(pa.array(first))


def word_places(data: np.ndarray, starts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in ascending order, each word's place among them, and how often each occurs."""
    distinct, place, often = np.unique(hashes, return_inverse=True, return_counts=True)
    return distinct, place.astype(np.uint32), often


def packed(values: np.ndarray) -> bytes:
    """32-bit numbers, compressed byte plane by byte plane."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def word_lists(batches: Iterator[pa.RecordBatch], owners: int) -> Iterator[pa.RecordBatch]:
    """Each block's distinct words in the order of their hashes, cut by owner."""
    for batch in batches:
        for _, pieces, name in blocks(batch.column("text"), distinct_words):
            distinct, first = np.unique(np.concatenate([hashes for _, hashes, _ in pieces]), return_index=True)
            words = pa.concat_arrays([own for _, _, own in pieces]).take(pa.array(first))
            lengths, raw = pc.binary_length(words).to_numpy(), memoryview(words.buffers()[2] or b"")
            ends = np.cumsum(np.append(0, lengths), dtype=np.int64)
            cuts = np.searchsorted((distinct >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32), np.arange(owners + 1))
            sizes = [packed(lengths[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
            texts = [raw[a:b] for a, b in zip(ends[cuts[:-1]], ends[cuts[1:]])]
            squeezed = [len(t).to_bytes(8, "little") + pa.compress(t, "zstd", asbytes=True) for t in texts]
            yield pa.RecordBatch.from_pydict({"block": [name] * owners, "owner": pa.array(range(owners), pa.int32()), "sizes": sizes, "words": squeezed})


@cache
def vocabulary(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(RANKS, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@cache
def token_bytes(folder: str) -> pa.Array:
    """The bytes that each id stands for."""
    tokens = vocabulary(folder)
    return pa.array([tokens.decode_single_token_bytes(i) for i in range(tokens.n_vocab)], pa.binary())


def encoded_lists(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """The ids of each list's words; a word is encoded when it is first met."""
    pieces, known = vocabulary(folder)._encode_single_piece, {}
    for batch in batches:
        counts, ids = [], []
        for sizes, words in zip(batch.column("sizes").to_pylist(), batch.column("words").to_pylist()):
            raw = pa.decompress(words[8:], int.from_bytes(words[:8], "little"), "zstd", asbytes=True)
            at, found = 0, []
            for size in unpacked(sizes).tolist():
                word = raw[at : at + size]
                at += size
                if word not in known:
                    known[word] = np.array(pieces(word), "<u4").tobytes()
                found.append(known[word])
            counts.append(packed(np.array([len(f) // 4 for f in found])))
            ids.append(packed(np.frombuffer(b"".join(found), "<u4")))
        yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("owner"), pa.array(counts, pa.binary()), pa.array(ids, pa.binary())], ["block", "owner", "counts", "ids"])


def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's texts as places in its word list; common words have small numbers."""
    for batch in batches:
        for row, pieces, name in blocks(batch.column("text"), word_places):
            distinct = np.unique(np.concatenate([hashes for _, hashes, _, _ in pieces]))
            own = [np.searchsorted(distinct, hashes) for _, hashes, _, _ in pieces]
            often = np.zeros(len(distinct), np.int64)
            for at, (_, _, _, times) in zip(own, pieces):
                often[at] += times
            by_use = np.argsort(-often, kind="stable")
            rank = np.empty(len(by_use), np.uint32)
            rank[by_use] = np.arange(len(by_use))
            places = np.concatenate([rank[at][place] for at, (_, _, place, _) in zip(own, pieces)])
            lengths = np.concatenate([counts for counts, *_ in pieces])
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([batch.column("doc_id")[row : row + len(lengths)].to_pylist()], pa.list_(pa.int64())), *[pa.array([packed(v)]) for v in (lengths, by_use, places)]],
                ["block", "doc_ids", "lengths", "by_use", "places"],
            )


def joined(texts: pa.Table, lists: pa.Table) -> pa.Table:
    """doc_id and ids of the texts of one block."""
    owned = {row["owner"]: row for row in lists.to_pylist()}
    if texts.num_rows and not owned:
        raise ValueError("the documents changed between two reads; store them first")
    counts, ids = (np.concatenate([np.zeros(0, np.uint32), *[unpacked(owned[k][name]) for k in sorted(owned)]]) for name in ("counts", "ids"))
    ends, docs, sizes, flat = np.cumsum(counts, dtype=np.int64), [], [], []
    for block in texts.to_pylist():
        words = unpacked(block["by_use"])[unpacked(block["places"])]
        upto = np.zeros(len(words) + 1, np.uint32)
        np.cumsum(counts[words], dtype=np.uint32, out=upto[1:])
        docs += block["doc_ids"]
        sizes.append(np.diff(upto[np.append(0, np.cumsum(unpacked(block["lengths"]), dtype=np.int64))]))
        for a in range(0, len(words), PART_BYTES):
            some = words[a : a + PART_BYTES]
            each = counts[some].astype(np.int64)
            shift = ends[some] - np.cumsum(each)
            flat.append(ids[np.repeat(shift, each) + np.arange(each.sum())].astype(np.int32))
    offsets = np.cumsum(np.concatenate([[0], *sizes])).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.int32), *flat])
    return pa.table({"doc_id": pa.array(docs, pa.int64()), "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))})


def encoded(docs: DataFrame, folder: str, decode: bool = False) -> DataFrame:
    """(doc_id, ids) of every text of ``docs``, by the vocabulary in ``folder``.

    With ``decode``, the column that :func:`decoded` adds comes along. Each block is then
    decoded where it was encoded, which saves a second pass of all ids through Python.
    """
    texts = docs.select("doc_id", "text")
    owners = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = texts.select("text").mapInArrow(partial(word_lists, owners=owners), "block binary, owner int, sizes binary, words binary")
    owned = words.repartition(owners, "owner").mapInArrow(partial(encoded_lists, folder=folder), "block binary, owner int, counts binary, ids binary")
    placed = texts.mapInArrow(positions, "block binary, doc_ids array<long>, lengths binary, by_use binary, places binary")

    def join(texts: pa.Table, lists: pa.Table) -> pa.Table:
        rows = joined(texts, lists)
        return pa.Table.from_batches(decoded_rows(rows.to_batches(), folder), DECODED) if decode else rows

    schema = "doc_id long, ids array<int>" + ", decoded binary" * decode
    return placed.groupBy("block").cogroup(owned.groupBy("block")).applyInArrow(join, schema)


def decoded_rows(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """The tokens of many texts are looked up at once; their bytes then lie end to end."""
    table = token_bytes(folder)
    for batch in batches:
        ends = np.cumsum(np.append(0, pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_numpy()), dtype=np.int64)
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + PART_BYTES, "right")) - 1)
            part = batch.slice(row, stop - row)
            found = table.take(part.column("ids").flatten())
            upto = np.cumsum(np.append(0, pc.binary_length(found).to_numpy()), dtype=np.int32)
            offsets, data = pa.py_buffer(upto[ends[row : stop + 1] - ends[row]]), found.buffers()[2] or pa.py_buffer(b"")
            yield part.append_column("decoded", pa.Array.from_buffers(pa.binary(), part.num_rows, [None, offsets, data]))
            row = stop


def decoded(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` (doc_id, ids) plus ``decoded``, the bytes that the ids stand for."""
    return rows.select("doc_id", "ids").mapInArrow(partial(decoded_rows, folder=folder), "doc_id long, ids array<int>, decoded binary")


def token_digests(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Per document the number of tokens, and digests of its ids and of the text decoded from them.

    ``folder`` holds the vocabulary; the environment variable TOKENIZER_DIR names it by default.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded(docs, folder, decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token digests."""
    return token_digests(read(spark, root, "documents"))
