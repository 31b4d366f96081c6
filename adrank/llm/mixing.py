"""Mixing sources to target weights over a training run.

A source's share of the words to train on follows from its weight; no source
is repeated more than ``max_repeats`` times, and what it can't fill goes to the
others by weight. Each source also has a schedule: how its rate of words
changes from the start of training to the end. The integral of the schedule
says how many of the source's words are due by any time; inverting it gives
each document of the source its time. Sorting all documents by time yields the
order of training.

Within a source documents are taken in the order of a hash, pass after pass,
until its target is met to within half a document. Running sums are built from
sums of small hash ranges, so that a source with any share of all rows is
spread over tasks. Results depend on the rows alone and repeat exactly.

Null texts have no words and are never taken. Documents without a source form
a source of their own, which comes last. Equal rows are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adrank.llm.tables import DOCUMENT_COLUMNS, read, stored
from adrank.plans.ranking import numbered

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
#: Hash ranges per source within which running sums are formed.
RANGES = 4096
#: (time, rate) of a source at the start, the middle and the end of training, by turns.
SCHEDULES = (((0.0, 1.5), (0.5, 1.0), (1.0, 0.5)), ((0.0, 1.0), (1.0, 1.0)), ((0.0, 0.5), (0.5, 1.0), (1.0, 1.5)))

def word_count(text: Column) -> Column:
    """Number of runs of non-blank characters; 0 for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: source_size, target and its turn (place by name, null last).

    All sources' words are shared by weight. Sources that would need more than
    ``max_repeats`` passes get just these, fullest first, and the rest is
    shared among the others. ``sizes`` has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = sizes.withColumn("turn", (F.row_number().over(by_name) - 1).cast("int"))
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod("turn", F.lit(len(weights))))
    full = turn.withColumn("weight", weight).withColumn("most", (max_repeats * F.col("source_size")).cast("double"))
    fullest = Window.orderBy(F.col("most") / F.col("weight"), "turn")
    everything = Window.partitionBy()
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
    level = full.withColumn("level", left / sharing)
    # The first source that its share doesn't overfill sets the level of all later ones.
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    settled = level.withColumn("level", F.first(fits, ignorenulls=True).over(fullest.rowsBetween(Window.unboundedPreceding, 0)))
    target = F.coalesce(F.col("level") * F.col("weight"), F.col("most"))
    return settled.select("source", "source_size", "turn", target.alias("target"))


def time_of(share: Column, schedule: tuple[tuple[float, float], ...]) -> Column:
    """When a source with this schedule has used ``share`` of its words: the inverse of the rates' integral."""
    areas = [(b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(schedule, schedule[1:])]
    time, used = F.lit(schedule[-1][0]), sum(areas)
    for (start, rate), (end, last), area in reversed([*zip(schedule, schedule[1:], areas)]):
        used -= area
        slope = (last - rate) / (end - start)
        words = share * sum(areas) - used
        root = F.sqrt(F.greatest(rate * rate + 2 * slope * words, F.lit(0.0)))
        # The stable root of slope / 2 x t^2 + rate x t = words.
        time = F.when(words <= area, start + F.coalesce(F.try_divide(2 * words, rate + root), F.lit(0.0))).otherwise(time)
    return time


def with_shares(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` (stored, with size and order) plus source_size, target, turn, copies and the words of its source before it."""
    place = F.pmod(F.shiftrightunsigned("order", 20), F.lit(RANGES))
    # A key that is never null, so that the join and the running sums below share one shuffle.
    placed = docs.withColumn("range", place).withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    ranges = stored(placed.groupBy("source", "range").agg(F.sum("size").alias("range_size")), "mixing-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, max_repeats)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0))).drop("range_size")
    known = starts.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source")).select("r.*", "source_size", "target", "turn")
    keyed = known.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    facts = placed.join(keyed, ["key", "range"])
    within = Window.partitionBy("key", "range").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    # Copies: passes in which at least half of the document lies below the target.
    passes = F.floor((F.col("target") - F.col("start") - F.col("size") / 2) / F.col("source_size")) + 1
    copies = F.when(F.col("size") > 0, F.least(F.greatest(passes, F.lit(0)), F.lit(max_repeats))).otherwise(0)
    return facts.withColumn("start", start).withColumn("copies", copies.cast("int")).drop("range", "before", "key")


def sized(docs: DataFrame) -> DataFrame:
    """Documents with their number of words, and a hash of the row that orders them."""
    return docs.withColumn("size", word_count(F.col("text"))).withColumn("order", F.xxhash64("doc_id", "source", "text"))


def training_time(number: Column | int) -> Column:
    """When the given pass over a document is due, from 0 to 1, by the schedule of its source."""
    share = F.least((F.col("start") + (number - 1) * F.col("source_size")) / F.col("target"), F.lit(1.0))
    time = F.lit(None).cast("double")
    for turn, schedule in enumerate(SCHEDULES):
        time = F.when(F.pmod("turn", F.lit(len(SCHEDULES))) == turn, time_of(share, schedule)).otherwise(time)
    return time


def takes(shares: DataFrame) -> DataFrame:
    """One row for each pass over each document that the mix takes, with the pass and its time in training."""
    passes = shares.filter("copies > 0").withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return passes.withColumn("time", training_time(F.col("pass")))


def mix_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target, and when and where it comes up.

    ``positions`` are the document's places in the order of training, from 1 and
    over all sources, one for each pass; ``training_time`` is the time of the first.
    """
    docs = sized(read(spark, root, "documents").select("doc_id", "source", "text")).drop("text")
    shares = stored(with_shares(stored(docs.withColumn("row", F.monotonically_increasing_id()), "mixing-sizes")), "mixing-shares")
    order = [F.col(c) for c in ("time", "order", "doc_id", "row", "pass")]
    placed = numbered(spark, takes(shares).select("time", "order", "doc_id", "row", "pass"), [], order, "position")
    placed = placed.groupBy("row").agg(F.min("time").alias("training_time"), F.sort_array(F.collect_list("position")).alias("positions"))
    found = shares.join(placed, "row", "left").withColumn("positions", F.coalesce("positions", F.array().cast("array<bigint>")))
    taken = (F.size("positions") * F.col("size")).alias("taken")
    return found.select("doc_id", "size", "source_size", "target", taken, "training_time", "positions")


def training_order(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, once for each pass, sorted by their time in training."""
    rows = stored(sized(docs.select(*DOCUMENT_COLUMNS)), "mixing-documents")
    timed = takes(with_shares(rows)).select(*DOCUMENT_COLUMNS, "time", "order")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return timed.repartitionByRange(partitions, "time", "order").sortWithinPartitions("time", "order").select(*DOCUMENT_COLUMNS)
