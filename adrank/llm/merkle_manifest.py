"""A Merkle manifest of a dataset, and proofs that documents still are what it names.

Every document is a leaf: a hash of all its columns. Per source the leaves lie
by doc_id, and each run of three neighbours is hashed into a node, level by
level, until one node stays: the source's subroot. Subroots are joined the same
way, by source, into the root. Whoever knows the root can check any document
from its proof, the siblings on its way up.

Levels are built six at a time: up to 729 neighbouring nodes meet in one row,
whatever the size of their source. The tree is stored as one row per node at
the bottom of such a stretch, with the siblings on its way through it and a
link to the node above it. A recursive query then climbs those links for every
document at once, collects the siblings and folds the document's hash with them.

Documents of a source with the same doc_id lie by their hash, and each has its
own proof. Null columns have a sign of their own; documents without a source
form a source that comes first. An empty table has no root and no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrank.llm.tables import DOCUMENT_COLUMNS, sent_if_small, stored

#: Neighbours that are hashed into one node.
FAN = 3
#: Levels that one stored row leads through.
SPAN = 6
BLOCK = FAN**SPAN
#: Columns that a leaf covers, in order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Number of the tree that joins the subroots.
ROOT_TREE = -1

CLIMB_SQL = """
WITH RECURSIVE climb AS (
  SELECT doc_id, tree, digest AS leaf, parent AS node,
         reduce(path, received, (own, s) -> unhex(sha2(lower(concat(hex(s.before), hex(own), hex(s.after))), 256))) AS folded,
         reduce(path, X'', (all, s) -> concat(all, s.before, s.after)) AS siblings
  FROM {leaves}
  UNION ALL
  SELECT doc_id, climb.tree, leaf, n.parent,
         reduce(n.path, folded, (own, s) -> unhex(sha2(lower(concat(hex(s.before), hex(own), hex(s.after))), 256))),
         reduce(n.path, siblings, (all, s) -> concat(all, s.before, s.after))
  FROM climb JOIN {nodes} n ON climb.node = n.node
)
SELECT doc_id, tree, leaf, unhex(sha2(lower(hex(siblings)), 256)) AS proof, folded FROM climb WHERE node IS NULL
"""


def leaf_hash(*columns: Column) -> Column:
    """SHA-256 over the columns' values, each with its length in bytes; null values are dashes."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in text]), 256)


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` plus ``place``, from 0 in the given order within the group, and ``width``, the group's size.

    Sorted ranges of rows are counted, so a group of any size is spread over tasks.
    """
    ranges = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    parts = stored(ranges.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "manifest-order")
    runs = parts.groupBy(group, "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")
    shifts = stored(runs.select(group, "part", shift, F.sum("n").over(whole).alias("width")), "manifest-runs")
    placed = parts.join(sent_if_small(shifts, 64), [group, "part"]).withColumn("place", F.col("row") + F.col("shift"))
    return placed.drop("part", "row", "shift")


def hex_join(level: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(level, start, length), "")


def with_paths(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place, width, digest, ...) plus ``path``: their siblings on the way up, for SPAN levels at most."""
    own = [c for c in nodes.columns if c not in ("tree", "width")]
    # Nodes are joined while their tree has several on a level.
    steps = sum((F.col("width") > FAN**k).cast("int") for k in range(SPAN))
    blocks = nodes.groupBy("tree", "width", F.floor(F.col("place") / BLOCK).alias("block")).agg(F.sort_array(F.collect_list(F.struct(*own))).alias("members"))
    above = lambda level: F.transform(F.sequence(F.lit(0), F.floor((F.size(level) - 1) / FAN).cast("int")), lambda i: F.sha2(hex_join(level, i * FAN + 1, F.lit(FAN)), 256))
    first = F.array(F.transform("members", lambda m: F.lower(F.hex(m["digest"]))))
    widths = F.slice(F.array(*[F.lit(FAN**k) for k in range(SPAN)]), F.lit(1), steps)
    built = blocks.withColumn("widths", widths).withColumn("levels", F.reduce("widths", first, lambda levels, _: F.array_append(levels, above(F.element_at(levels, -1)))))

    def path(j: Column) -> Column:
        def siblings(width: Column, k: Column) -> Column:
            at = F.floor(j / width).cast("int")
            before, level = F.pmod(at, F.lit(FAN)), F.get("levels", k)
            return F.struct(F.unhex(hex_join(level, at - before + 1, before)).alias("before"), F.unhex(hex_join(level, at + 2, FAN - 1 - before)).alias("after"))

        return F.transform("widths", siblings)

    linked = F.explode(F.transform("members", lambda m, j: F.struct(*[m[c].alias(c) for c in own], path(j).alias("path"))))
    return built.select("tree", "width", linked.alias("m")).select("tree", "width", "m.*")


def stored_tree(nodes: DataFrame, above: Column) -> tuple[list[DataFrame], DataFrame]:
    """The trees over ``nodes``: stored rows per stretch of levels, and each tree's top (tree, digest).

    A tree's top links to ``above``.
    """
    stretches, tops = [], []
    while not stretches or not nodes.isEmpty():
        tier = len(stretches)
        node = lambda tier, place: F.struct(F.col("tree"), F.lit(tier).alias("tier"), place.alias("place"))
        block = F.floor(F.col("place") / BLOCK)
        parent = F.when(F.col("width") > BLOCK, node(tier + 1, block)).otherwise(above)
        rows = stored(with_paths(nodes).withColumns({"node": node(tier, F.col("place")), "parent": parent}), "manifest-nodes")
        stretches.append(rows)
        # The first node of each block leads to the node above all of them.
        hashed = F.reduce("path", F.lower(F.hex("digest")), lambda h, s: F.sha2(F.concat(F.lower(F.hex(s["before"])), h, F.lower(F.hex(s["after"]))), 256))
        heads = rows.filter(F.col("place") % BLOCK == 0).select("tree", block.alias("place"), F.ceil(F.col("width") / BLOCK).alias("width"), F.unhex(hashed).alias("digest"))
        tops.append(heads.filter("width = 1").select("tree", "digest"))
        nodes = heads.filter("width > 1")
    top = tops[0]
    for more in tops[1:]:
        top = top.unionByName(more)
    return stretches, top


def verified(docs: DataFrame, received: str = "received") -> DataFrame:
    """Whether each document, with the text in column ``received`` for its own, still leads to the root.

    Returns doc_id, leaf, subroot, root, proof_sha256 (over all siblings of the
    document, from the leaf upwards), folded_root and verified.
    """
    spark = docs.sparkSession
    known = {c: F.col(c) for c in LEAF_COLUMNS}
    leaf, found = leaf_hash(*known.values()), leaf_hash(*(known | {"text": F.col(received)}).values())
    # A source key that is never null and sorts by bytes, null first.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")
    hashes = docs.select(*{*DOCUMENT_COLUMNS, received}).select("doc_id", key, F.unhex(leaf).alias("digest"), F.when(~F.col(received).eqNullSafe(F.col("text")), F.unhex(found)).alias("changed"))
    leaves = stored(numbered(stored(hashes, "manifest-leaves"), "key", "doc_id", "digest"), "manifest-leaves")
    sources = numbered(leaves.select("key").distinct().withColumn("all", F.lit(0)), "all", "key")
    sources = stored(sources.select("key", F.col("place").alias("tree"), F.col("width").alias("sources")), "manifest-sources")

    of_source = leaves.join(sent_if_small(sources, 256), "key").select("tree", "place", "width", "digest", "doc_id", F.coalesce("changed", "digest").alias("received"))
    in_root_tree = F.struct(F.lit(ROOT_TREE).cast("long").alias("tree"), F.lit(0).alias("tier"), F.col("tree").alias("place"))
    (bottom, *upper), subroots = stored_tree(of_source, in_root_tree)
    subroots = stored(subroots.withColumnRenamed("digest", "subroot"), "manifest-subroots")
    n_sources = F.lit(sources.count()).cast("long")
    joined = subroots.select(F.lit(ROOT_TREE).cast("long").alias("tree"), F.col("tree").alias("place"), n_sources.alias("width"), F.col("subroot").alias("digest"))
    top_stretches, top = stored_tree(joined, F.lit(None))
    root = next((bytes(r.digest).hex() for r in top.collect()), None)

    nodes = top_stretches[0].select("node", "parent", "path")
    for more in [*top_stretches[1:], *upper]:
        nodes = nodes.unionByName(more.select("node", "parent", "path"))
    # By default Spark stops a recursive query at a million rows.
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, -1)
    try:
        climbed = stored(spark.sql(CLIMB_SQL, leaves=bottom, nodes=sent_if_small(nodes, 1024)), "manifest-proofs")
    finally:
        spark.conf.set(limit, before)
    text = lambda c: F.lower(F.hex(c))
    return climbed.join(sent_if_small(subroots, 64), "tree").select(
        "doc_id",
        text("leaf").alias("leaf"),
        text("subroot").alias("subroot"),
        F.lit(root).cast("string").alias("root"),
        text("proof").alias("proof_sha256"),
        text("folded").alias("folded_root"),
        (text("folded") == F.lit(root)).alias("verified"),
    )
