"""Order MinHash fingerprints: likeness of texts that sees the order of words.

A text's k-mers are its runs of k words. Repeats of a k-mer count as further
k-mers: each is hashed with its number among its equals. All are ordered by hash.
Coordinate j of the fingerprint starts at its own point of that order, which
is a circle, and takes the next two k-mers; they are put back into the order
of the text and hashed together. Two texts agree in a coordinate if they share
the k-mers and their order, so the share of equal coordinates falls with each
insertion, deletion and move.

Everything is built-in SQL functions over one text at a time. Null texts count
as empty. Texts without words share one fingerprint, and texts with fewer than
k words have a single k-mer. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COORDINATES = 64
WORDS = 2
#: Lower bits of a k-mer's number that hold its place in the text.
PLACE_BITS = 24
PLACES = (1 << PLACE_BITS) - 1
BLANKS = " \t\n\x0b\x0c\r"


def with_fingerprint(rows: DataFrame, text: str, fingerprint: str, k: int = WORDS) -> DataFrame:
    """``rows`` plus ``fingerprint``, an array of COORDINATES 32-bit numbers, for the column ``text``."""
    kept = rows.columns
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    words = F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))
    split = rows.select(*kept, words.alias("_words"))

    # In a text with more words than places, neighbours share one.
    place_of = lambda i: F.when(F.size("_words") <= PLACES, i).otherwise(F.floor(i.cast("double") * PLACES / F.size("_words")))

    def numbered(i: Column) -> Column:
        kmer = F.xxhash64(*[F.get("_words", i + j) for j in range(k)])
        return kmer.bitwiseAND(F.lit(~PLACES)).bitwiseOR(place_of(i))

    last = F.greatest(F.size("_words") - k, F.lit(0))
    kmers = F.when(F.size("_words") > 0, F.transform(F.sequence(F.lit(0), last), numbered)).otherwise(F.array().cast("array<bigint>"))
    # Where the coordinates start: marks that are sorted in among the k-mers.
    marks = F.array(*[F.lit(-(1 << 63) + j * ((1 << 64) // COORDINATES) + PLACES) for j in range(COORDINATES)])
    sorted_ = split.select(*kept, F.sort_array(kmers).alias("_sorted"))

    def apart(x: Column, i: Column) -> Column:
        """A k-mer that follows its equal, hashed anew with the number of its equals before it; others as they are."""
        name = x.bitwiseAND(F.lit(~PLACES))
        step = lambda at, size: at + F.when(F.get("_sorted", at + size - 1) < name, size).otherwise(0)
        first = F.aggregate(F.array(*[F.lit(1 << b) for b in range(30, -1, -1)]), F.lit(0), step)
        fresh = F.xxhash64(name, i - first).bitwiseAND(F.lit(~PLACES)).bitwiseOR(x.bitwiseAND(F.lit(PLACES)))
        return F.when(F.get("_sorted", i - 1) >= name, fresh).otherwise(x)

    numbered_apart = sorted_.select(*kept, F.transform("_sorted", apart).alias("_apart"))
    circle = numbered_apart.select(*kept, F.sort_array(F.concat("_apart", marks)).alias("_circle"))
    is_mark = lambda x: x.bitwiseAND(F.lit(PLACES)) == PLACES
    parts = circle.select(
        *kept,
        F.filter("_circle", lambda x: ~is_mark(x)).alias("_kmers"),
        F.array_compact(F.transform("_circle", lambda x, i: F.when(is_mark(x), i))).alias("_marks"),
    )

    def coordinate(mark: Column, j: Column) -> Column:
        n = F.size("_kmers")
        a, b = (F.get("_kmers", F.pmod(mark - j + step, n)) for step in (0, 1))
        place = lambda x: x.bitwiseAND(F.lit(PLACES))
        name = lambda x: F.shiftright(x, PLACE_BITS)
        first, second = F.when(place(a) <= place(b), name(a)).otherwise(name(b)), F.when(place(a) <= place(b), name(b)).otherwise(name(a))
        return F.when(n > 0, F.hash(first, second)).otherwise(0)

    return parts.select(*kept, F.transform("_marks", coordinate).alias(fingerprint))


def likeness(a: str, b: str) -> Column:
    """Share of coordinates in which two fingerprints agree."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / COORDINATES


def as_text(fingerprint: str) -> Column:
    """Eight hexadecimal digits for each coordinate."""
    digits = F.transform(fingerprint, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    return F.lower(F.array_join(digits, ""))
