"""Secrets in texts: known forms, and strings that are too random to be writing.

Known forms are assignments (``token = "..."``), access key ids and long hex
strings. Other long strings are tested for randomness:

* the alphabet of the encoding they seem to use (hex, base32, base64) must fit
  a chi-squared test of uniformity, a runs test and a test of serial
  correlation;
* a model of writing (words, names, paths, numbers) must find the string far less
  likely than even draws from that alphabet do. Writing reaches a ratio r of the
  two with a chance of at most r. Over all candidates of the corpus the
  Benjamini-Hochberg rule picks the cutoff per encoding and length band, so that
  at most a stated share of the strings reported is ordinary writing.

Places are in code points, the end excluded. Null texts hold no secrets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.llm.tables import DOCUMENT_COLUMNS, read

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind: pattern, the group that must be long, and its least length.
KNOWN = {"assign": (ASSIGNMENT, 1, 6), "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]{24,}", 0, 24)}
KINDS = (*KNOWN, "random")

CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: Encodings by the characters they use, the narrowest first.
ALPHABETS = {
    r"^[0-9a-f]+$": "0123456789abcdef",
    r"^[0-9A-F]+$": "0123456789ABCDEF",
    r"^[A-Z2-7]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    r"^[A-Za-z0-9+/]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    r"": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
#: First lengths of the bands within which false discoveries are controlled.
LENGTH_BANDS = (20, 28, 40, 64)
FALSE_DISCOVERIES = 0.01
#: A random string fails one of the three tests of randomness this rarely.
RANDOM_LEVEL = 0.001

#: Letters of writing per thousand, a to z, between English, German, French and Spanish.
LETTERS = (80, 17, 30, 42, 140, 17, 20, 40, 75, 3, 8, 42, 27, 75, 60, 24, 4, 66, 68, 75, 40, 11, 14, 3, 12, 7)
#: Chance that a small letter, capital, digit or sign of writing (rows) is followed by each of these.
FOLLOWERS = ((0.86, 0.04, 0.02, 0.08), (0.15, 0.77, 0.03, 0.05), (0.05, 0.03, 0.72, 0.20), (0.50, 0.15, 0.30, 0.05))

SPAN = "struct<start:int,end:int,value:string>"


def located(text: Column, pattern: str, group: int = 0) -> Column:
    """Matches of ``pattern``, leftmost and apart, as array<struct<start, end, value>>."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    parts = F.arrays_zip(gaps.alias("gap"), whole.alias("size"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + part["gap"]
        end = start + part["size"]
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    zero = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    # The text after the last match comes as a part without a size.
    spans = F.aggregate(F.filter(parts, lambda part: part["size"].isNotNull()), zero, step, lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def with_known(docs: DataFrame) -> DataFrame:
    """``docs`` plus the spans of each known kind and other long strings as candidates."""
    text = F.coalesce("text", F.lit(""))
    found = {kind: F.filter(located(text, p, group), lambda s: F.length(s["value"]) >= least) for kind, (p, group, least) in KNOWN.items()}
    return docs.select("*", *[spans.alias(f"_{kind}") for kind, spans in found.items()], located(text, CANDIDATE).alias("_long"))


def normal_tail(z: Column) -> Column:
    """P(Z > z), by a logistic approximation."""
    return 1 / (1 + F.exp(1.5976 * z + 0.070565 * z * z * z))


def randomness(value: Column) -> Column:
    """The encoding a string seems to use, its log likelihood as writing, and the sums that the tests of randomness need."""
    letters = F.split(value, "")
    n = F.length(value).cast("double")
    encoding = F.lit(len(ALPHABETS) - 1)
    for i, form in reversed([*enumerate(ALPHABETS)][:-1]):
        encoding = F.when(value.rlike(form), i).otherwise(encoding)
    alphabet = F.get(F.array(*map(F.lit, ALPHABETS.values())), encoding)
    size = F.length(alphabet)
    ranks = F.transform(letters, lambda c: (F.position(c, alphabet) - 1) / (size - 1) - 0.5)
    squares = F.aggregate(
        F.array_distinct(letters), F.lit(0.0), lambda total, c: total + F.pow(F.size(F.filter(letters, lambda d: d == c)), F.lit(2.0))
    )
    add = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    follow = lambda f: F.zip_with(F.slice(ranks, 1, F.size(ranks) - 1), F.slice(ranks, 2, F.size(ranks) - 1), f)
    # Small letters, capitals, digits and signs as 0 to 3; the chance of each character within its kind.
    kinds = F.transform(letters, lambda c: F.when(c.rlike("[a-z]"), 0).when(c.rlike("[A-Z]"), 1).when(c.rlike("[0-9]"), 2).otherwise(3))
    common = F.array(*[F.lit(math.log(share / 1000)) for share in LETTERS])
    within = F.transform(letters, lambda c: F.when(c.rlike("[A-Za-z]"), F.get(common, F.ascii(F.lower(c)) - 97)).when(c.rlike("[0-9]"), math.log(0.1)).otherwise(math.log(0.25)))
    chances = F.array(*[F.lit(math.log(chance)) for row in FOLLOWERS for chance in row])
    changes = F.zip_with(F.slice(kinds, 1, F.size(kinds) - 1), F.slice(kinds, 2, F.size(kinds) - 1), lambda a, b: F.get(chances, 4 * a + b))
    return F.struct(
        encoding.alias("encoding"),
        (add(within) + add(changes) + math.log(0.25)).alias("written"),
        n.alias("n"),
        size.alias("size"),
        squares.alias("squares"),
        add(F.transform(ranks, lambda r: (r > 0).cast("double"))).alias("high"),
        add(follow(lambda a, b: ((a > 0) != (b > 0)).cast("double"))).alias("turns"),
        add(follow(lambda a, b: a * b)).alias("products"),
        add(ranks).alias("sum"),
        add(F.transform(ranks, lambda r: r * r)).alias("power"),
    )


def verdicts(m: Column) -> tuple[Column, Column]:
    """From ``randomness``: the log of the chance that writing looks so random, and whether the string may be random."""
    written = F.least(m["written"] + m["n"] * F.log(m["size"]), F.lit(0.0))

    free = m["size"] - 1
    chi = m["squares"] * m["size"] / m["n"] - m["n"]
    uniform = normal_tail((F.pow(chi / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free)))
    low = m["n"] - m["high"]
    runs, crossed = 1 + 2 * m["high"] * low / m["n"], 2 * m["high"] * low
    deviation = F.sqrt(F.greatest(crossed * (crossed - m["n"]) / (m["n"] * m["n"] * (m["n"] - 1)), F.lit(1e-9)))
    even = 2 * normal_tail(F.abs(m["turns"] + 1 - runs) / deviation)
    mean = m["sum"] / m["n"]
    serial = (m["products"] / m["n"] - mean * mean) / F.greatest(m["power"] / m["n"] - mean * mean, F.lit(1e-9))
    free_of_order = 2 * normal_tail(F.abs(serial) * F.sqrt(m["n"]))
    return written, (F.least(uniform, even, free_of_order) > RANDOM_LEVEL / 3)


def with_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``_known`` (kind, start, end) and ``_tested`` candidates apart from them."""
    kept = docs.columns
    known = F.concat(*[F.transform(f"_{kind}", lambda s: F.struct(s["start"].alias("start"), F.lit(k).alias("kind"), s["end"].alias("end"))) for k, kind in enumerate(KNOWN)])
    first = with_known(docs).select(*kept, "_long", known.alias("_known"))
    apart = F.filter("_long", lambda s: ~F.exists("_known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    measured = first.select(*kept, "_known", F.transform(apart, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), randomness(s["value"]).alias("m"))).alias("_measured"))

    def tested(s: Column) -> Column:
        written, random = verdicts(s["m"])
        length = s["end"] - s["start"]
        band = s["m"]["encoding"] * len(LENGTH_BANDS) + sum((length >= least).cast("int") for least in LENGTH_BANDS)
        # In steps of a twentieth of a power of e, rounded up.
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), band.alias("band"), F.ceil(20 * F.greatest(written, F.lit(math.log(1e-40)))).alias("step"), random.alias("random"))

    return measured.select(*kept, "_known", F.transform("_measured", tested).alias("_tested"))


def discovery_steps(scanned: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> Column:
    """The highest chance, in steps, that counts as a discovery, as an array by encoding and length band.

    Chances are counted in at most 1,843 steps per band, whatever the size of
    the corpus, and only one number per band leaves the cluster.
    """
    tests = scanned.select(F.explode("_tested").alias("t")).groupBy("t.band", "t.step").count()
    ranked = tests.selectExpr("band", "step", "sum(count) OVER (PARTITION BY band ORDER BY step) AS rank", "sum(count) OVER (PARTITION BY band) AS n")
    passed = ranked.filter(F.exp(F.col("step") / 20) <= false_discoveries * F.col("rank") / F.col("n")).groupBy("band").agg(F.max("step").alias("step"))
    highest = {row.band: row.step for row in passed.collect()}
    return F.array(*[F.lit(highest.get(band + 1)).cast("long") for band in range(len(ALPHABETS) * len(LENGTH_BANDS))])


def with_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``secrets``: array<struct<start, kind, end>> in order; kind is an index of KINDS.

    The texts are scanned twice, first to settle the cutoffs, and never shuffled.
    """
    scanned = with_candidates(docs)
    steps = discovery_steps(with_candidates(docs.select("text")))
    found = F.filter("_tested", lambda t: t["random"] & (t["step"] <= F.get(steps, t["band"] - 1)))
    random = F.transform(found, lambda t: F.struct(t["start"].alias("start"), F.lit(len(KNOWN)).alias("kind"), t["end"].alias("end")))
    return scanned.select(*docs.columns, F.sort_array(F.concat("_known", random)).alias("secrets"))


def written_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of the known kinds."""
    found = with_secrets(read(spark, root, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s["kind"] < len(KNOWN))
    count = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{kind}") for k, kind in enumerate(KNOWN)],
        F.sha2(written_spans(known), 256).alias("base_sha256"),
        written_spans(F.col("secrets")).alias("spans"),
    )


def without_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Documents with ``mask`` in place of each secret; n_chars follows the new text."""
    found = with_secrets(docs.select(*DOCUMENT_COLUMNS))

    def cut(acc: Column, s: Column) -> Column:
        fresh = F.concat(acc["text"], F.substring(F.col("text"), acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(s["start"] >= acc["at"], fresh).otherwise(acc["text"]).alias("text"))

    zero = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate("secrets", zero, cut, lambda acc: F.concat(acc["text"], F.substring(F.col("text"), acc["at"] + 1, F.length("text"))))
    any_found = F.size("secrets") > 0
    texts = found.select(*docs.select(*DOCUMENT_COLUMNS).columns, any_found.alias("_hit"), F.when(any_found, masked).otherwise(F.col("text")).alias("_text"))
    changed = {"text": F.col("_text"), "n_chars": F.when(F.col("_hit"), F.length("_text").cast("long")).otherwise(F.col("n_chars"))}
    return texts.select(*[changed.get(c, F.col(c)).alias(c) for c in DOCUMENT_COLUMNS])
