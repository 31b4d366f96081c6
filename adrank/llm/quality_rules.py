"""Quality rules whose cutoffs keep false rejection within a stated risk.

Every document is measured (symbols per word, repeated lines, mean word
length). For each language, labelled good documents decide how strict the
cutoffs may be: they are tightened together, step by step, and each step must
pass an exact binomial test that all rules together reject at most the allowed
share of good documents. The first failure ends the sequence, so trying many
cutoffs costs no confidence; the confidence is divided over languages
(Bonferroni). Where too few labels exist to prove anything, fewer than about 230
good ones, the rules reject nothing.

Null texts count as empty. Documents in a language that is not listed, or in
none, form one stratum of their own. Labels without a quality, or for unknown
documents, are ignored; of repeated labels the lowest counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.llm.tables import DOCUMENT_COLUMNS, read, stored

BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
#: Texts of up to 2**28 words can be measured.
PLACE_BITS = 28

LANGUAGES = ("de", "en", "es", "fr")

#: Cutoffs of the rules, which are tightened together, the loosest first. A
#: document fails a rule above its cutoff.
CUTOFFS = {
    "symbol_rate": (3.0, 2.0, 1.0, 0.5, 0.3, 0.2, 0.1),
    "dup_line_rate": (0.9, 0.8, 0.7, 0.5, 0.4, 0.3, 0.2),
    "word_length": (15.0, 12.0, 10.0, 9.0, 8.0, 7.5, 7.0),
}

#: Share of a stratum's good documents that all rules together may reject, and
#: the chance that this bound is missed in any stratum.
MAX_FALSE_REJECTION = 0.02
MAX_MISS_CHANCE = 0.05


def words(text: Column) -> Column:
    """Runs of non-blank characters, in order."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` plus counts of words, symbols, repeated lines and repeated words.

    A word is repeated when it lies in a window of five words that occurs at
    least twice in the text. Windows are compared by 64-bit hashes; only texts
    in which some hash occurs twice are sorted to find the words.
    """
    kept = docs.columns
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    counted = docs.select(
        *kept,
        words(text).alias("_words"),
        lines.alias("_lines"),
        F.when(text.rlike(SYMBOLS), F.size(F.split(text, SYMBOLS, -1)) - 1).otherwise(0).cast("long").alias("n_symbols"),
    )
    window = lambda i: F.xxhash64(*[F.get("_words", i + j) for j in range(WINDOW)])
    n = F.size("_words")
    hashed = counted.select(
        *kept,
        "n_symbols",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(n >= WINDOW, F.transform(F.sequence(F.lit(0), n - WINDOW), window)).alias("_hashes"),
    )
    measured = [*kept, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    # Each hash's upper bits and its place in one number, so that equal windows sort side by side.
    placed = F.transform("_hashes", lambda h, i: F.shiftleft(h, PLACE_BITS).bitwiseOR(i))
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    ordered = hashed.select(*measured, "_hashes", F.when(repeats, F.sort_array(placed)).alias("_sorted"))

    def twice(window: Column, k: Column) -> Column:
        place = lambda w: w.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
        hash_at = lambda j: F.get("_hashes", place(F.get("_sorted", j)))
        same = (hash_at(k + 1) == hash_at(k)) | (hash_at(k - 1) == hash_at(k))
        return F.when(same, place(window))

    found = ordered.select(*measured, F.sort_array(F.array_compact(F.transform("_sorted", twice))).alias("_starts"))
    covered = F.transform("_starts", lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - i, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    return found.select(*measured, F.coalesce(total, F.lit(0).cast("long")).alias("n_repeat_words"))


def rates() -> dict[str, Column]:
    """What each rule compares with its cutoff."""
    return {
        "symbol_rate": F.try_divide("n_symbols", "n_words"),
        "dup_line_rate": F.try_divide("n_dup_lines", "n_lines"),
        "word_length": F.try_divide("word_chars", "n_words"),
    }


def stratum(languages: tuple[str, ...]) -> Column:
    return F.when(F.col("lang").isin(*languages), F.col("lang")).otherwise("other")


def chance_of_at_most(k: Column, n: Column, share: float) -> Column:
    """P(at most ``k`` of ``n``) when each occurs with chance ``share``: the exact binomial sum.

    Above the expected count the chance is no evidence, and 1 stands for it.
    """
    start = n * F.log1p(F.lit(-share))
    step = lambda i: F.log((n - i + 1) / i) + F.log(F.lit(share / (1 - share)))
    total = F.aggregate(
        F.when(k >= 1, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>")),
        F.struct(start.alias("log_term"), F.exp(start).alias("total")),
        lambda acc, i: F.struct(
            (acc["log_term"] + step(i)).alias("log_term"), (acc["total"] + F.exp(acc["log_term"] + step(i))).alias("total")
        ),
        lambda acc: acc["total"],
    )
    return F.when((n > 0) & (k <= n * share), total).otherwise(1.0)


def proven_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    languages: tuple[str, ...] = LANGUAGES,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    max_miss_chance: float = MAX_MISS_CHANCE,
) -> DataFrame:
    """One row per stratum with each rule's cutoff of the strictest proven step, or null.

    Has at most one row per listed language and one for all others.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("quality = 1").select("doc_id")
    rate = rates()
    held_out = measured.select("doc_id", stratum(languages).alias("stratum"), *[c.alias(r) for r, c in rate.items()]).join(good, "doc_id")
    steps = range(len(CUTOFFS["symbol_rate"]))
    rejected = lambda j: F.greatest(*[F.coalesce(F.col(rule) > cuts[j], F.lit(False)) for rule, cuts in CUTOFFS.items()])
    counts = held_out.groupBy("stratum").agg(F.count("*").alias("n"), *[F.count_if(rejected(j)).alias(f"rejected_{j}") for j in steps])
    level = max_miss_chance / (len(languages) + 1)
    proven = F.array(*[chance_of_at_most(F.col(f"rejected_{j}"), F.col("n"), max_false_rejection) <= level for j in steps])
    # The steps before the first without proof; the last of them counts.
    n_proven = counts.select("stratum", (F.array_position(F.array_append(proven, F.lit(False)), F.lit(False)) - 1).cast("int").alias("n_proven"))
    strictest = lambda cuts: F.when(F.col("n_proven") > 0, F.get(F.array(*map(F.lit, cuts)), F.col("n_proven") - 1))
    return n_proven.select("stratum", *[strictest(cuts).alias(f"{rule}_cutoff") for rule, cuts in CUTOFFS.items()])


def judged(measured: DataFrame, cutoffs: DataFrame, languages: tuple[str, ...] = LANGUAGES) -> DataFrame:
    """``measured`` plus ``base_failed`` and ``kept``."""
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    above = F.lit(False)
    for rule, rate in rates().items():
        above = above | F.coalesce(rate > F.col(f"{rule}_cutoff"), F.lit(False))
    joined = measured.withColumn("stratum", stratum(languages)).join(F.broadcast(cutoffs), "stratum", "left")
    return joined.select(*measured.columns, base.alias("base_failed"), (~base & ~above).alias("kept"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures and whether the rules keep it."""
    measured = stored(with_measures(read(spark, root, "documents").select(*DOCUMENT_COLUMNS)).drop("text", "source", "n_chars"), "quality-measures")
    verdicts = judged(measured, proven_cutoffs(measured, read(spark, root, "labels")))
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with the columns of documents."""
    measured = stored(with_measures(docs.select(*DOCUMENT_COLUMNS)), "quality-documents")
    return judged(measured, proven_cutoffs(measured, labels)).filter("kept").select(*DOCUMENT_COLUMNS)
