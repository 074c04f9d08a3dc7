"""Merkle manifest of a dataset: one digest for all documents, and for each the proof that it is part of it.

The documents of each group (such as a language) are the leaves of a tree, and
the roots of these trees are the leaves of one more.  A node is the hash of up
to eight consecutive nodes below it.  A proof lists, level by level, the
siblings that turn a leaf back into the root.

Proofs are found by pointer jumping.  At first each inner node knows its
siblings, which lead to the node above it.  A self-join appends to them what
that ancestor knows, which doubles the distance, until every node knows its way
to the root.  The leaves, seven eighths of all nodes, join last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourlens.llm.batches import written

FANOUT = 8
_BITS = 3  # of a node's place among its siblings
#: An ancestor that many nodes ask for is joined in up to this many copies.
_MOST_COPIES = 512
_NO_PROOF = "array<struct<before: string, after: string>>"


def digest_of(*fields: Column) -> Column:
    """Hash of a record: each field as its number of bytes, a colon and its text; NULL as a dash."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that ``digest`` leads to when it is hashed with its siblings of each level."""
    return F.aggregate(proof, digest, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def siblings(proof: Column) -> Column:
    """The digests of a proof as one text, from the leaf's level to the root's, left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def _beside(children: Column, place: Column) -> Column:
    """One level of a proof: the digests before and after ``place`` among ``children``."""
    slot = place.bitwiseAND(FANOUT - 1).cast("int")
    join = lambda start, length: F.array_join(F.slice(children, start, length), "")
    return F.struct(join(F.lit(1), slot).alias("before"), join(slot + 2, F.lit(FANOUT)).alias("after"))


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` written in order (NULL first), with their ``position`` from 0.

    Only the numbers of rows of the partitions meet in one task.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = written(ordered.withColumn("_at", F.monotonically_increasing_id()), "manifest-order")
    placed = placed.withColumn("_part", F.shiftrightunsigned("_at", 33)).withColumn("_at", F.col("_at").bitwiseAND((1 << 33) - 1))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_rows"))
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    return placed.join(starts, "_part").withColumn("position", F.col("_start") + F.col("_at")).drop("_part", "_at", "_start")


def _grow(leaves: DataFrame, largest: int) -> list[DataFrame]:
    """Levels above ``leaves(tree, place, size, digest)``: ``tree, place, size, digest, children``.

    ``size`` is the number of a tree's nodes on the level, at most ``largest``
    on the leaves' own; a tree ends with the level on which it has one.
    """
    levels, below = [], leaves
    while largest > 1:
        runs = below.where("size > 1").groupBy("tree", F.shiftright("place", _BITS).alias("place"))
        listed = runs.agg(F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("children"))
        level = listed.select(
            "tree",
            "place",
            F.shiftright(F.col("size") + (FANOUT - 1), _BITS).alias("size"),
            F.sha2(F.array_join("children.digest", ""), 256).alias("digest"),
            F.col("children.digest").alias("children"),
        )
        below = written(level, "manifest-level")
        levels.append(below)
        largest = -(-largest // FANOUT)
    return levels


def _ways_up(levels: list[DataFrame]) -> DataFrame:
    """``tree, level, place, proof`` of every inner node below a root, with its proof up to that root."""
    known = []
    for level, nodes in enumerate(levels[1:], 1):
        child = nodes.select("tree", "place", "children", F.posexplode("children").alias("slot", "digest"))
        place = F.shiftleft("place", _BITS) + F.col("slot")
        known.append(child.select("tree", F.lit(level).alias("level"), place.alias("place"), F.array(_beside(F.col("children"), place)).alias("proof")))
    ways = reduce(DataFrame.union, known)
    distance = 1
    while distance < len(known):
        ways = written(ways, "manifest-ways")
        copies = min(FANOUT ** (distance - 1), _MOST_COPIES)
        above = ways.where(F.col("level") > distance).select(
            "tree",
            (F.col("level") - distance).alias("level"),
            F.col("place").alias("ancestor"),
            F.col("proof").alias("rest"),
            F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"),
        )
        asked = ways.withColumn("ancestor", F.shiftright("place", _BITS * distance)).withColumn(
            "copy", F.col("place").bitwiseAND(copies - 1).cast("int")
        )
        joined = asked.join(above, ["tree", "level", "ancestor", "copy"], "left")
        further = F.concat("proof", F.coalesce("rest", F.array().cast(_NO_PROOF)))
        ways = joined.select("tree", "level", "place", further.alias("proof"))
        distance *= 2
    return ways


def prove(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Proofs of ``leaves(tree, place, size, digest, ...)`` within their trees, and the roots ``(tree, digest)``.

    ``leaves`` is a written table; ``place`` counts from 0 to ``size - 1`` in
    each tree.  A leaf that is its whole tree is the root and has an empty proof.
    """
    levels = _grow(leaves, leaves.agg(F.max("size")).first()[0] or 0)
    roots = reduce(DataFrame.union, [n.where("size = 1").select("tree", "digest") for n in (leaves, *levels)])
    empty = F.array().cast(_NO_PROOF)
    if not levels:
        return leaves.withColumn("proof", empty), roots
    parents = levels[0].select("tree", F.col("place").alias("parent"), "children")
    if len(levels) > 1:
        ways = _ways_up(levels).where("level = 1").select("tree", F.col("place").alias("parent"), F.col("proof").alias("rest"))
        parents = parents.join(ways, ["tree", "parent"], "left")
    else:
        parents = parents.withColumn("rest", empty)
    joined = leaves.withColumn("parent", F.shiftright("place", _BITS)).join(parents, ["tree", "parent"], "left")
    first = F.array(_beside(F.col("children"), F.col("place")))
    proof = F.when(F.col("children").isNull(), empty).otherwise(F.concat(first, F.coalesce("rest", empty)))
    return joined.withColumn("proof", proof).drop("parent", "children", "rest"), roots


def dataset_manifest(docs: DataFrame, leaf: Column, received: Column | None = None, doc_id: str = "doc_id", group: str = "lang") -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof, folded_root)`` for each row of ``docs``.

    ``leaf`` is the digest of a row (see ``digest_of``).  Leaves are ordered by
    id within their group, and groups by name, NULL first in both; rows that
    share an id are ordered by digest.  ``subroot`` is the root of the group's
    tree and ``root`` that of the dataset.  ``folded_root`` is what the digest
    ``received``, by default the leaf, gives with the row's proof: the root if
    the row arrived as it was.  An empty table gives no rows.
    """
    named = {"name": F.col(group), "doc_id": F.col(doc_id), "digest": leaf, "received": leaf if received is None else received}
    rows = written(docs.select(*[column.alias(name) for name, column in named.items()]), "manifest-leaves")
    placed = in_order(rows, *named)
    # A group's tree is known by the position of its first leaf.
    trees = written(placed.groupBy("name").agg(F.min("position").alias("tree"), F.count("*").alias("size")), "manifest-trees")
    leaves = placed.join(trees.withColumnRenamed("name", "of"), F.col("name").eqNullSafe(F.col("of")))
    leaves = leaves.select("tree", (F.col("position") - F.col("tree")).alias("place"), "size", "digest", "doc_id", "received")
    proofs, subroots = prove(written(leaves, "manifest-placed"))

    groups = in_order(subroots.withColumnRenamed("tree", "group"), "group")
    groups = groups.select(F.lit(0).alias("tree"), F.col("position").alias("place"), F.lit(trees.count()).cast("long").alias("size"), "digest", "group")
    upper, roots = prove(written(groups, "manifest-groups"))
    upper = upper.join(roots.withColumnRenamed("digest", "root"), "tree").select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("proof").alias("rest")
    )
    whole = proofs.join(written(upper, "manifest-groups"), "tree").withColumn("proof", F.concat("proof", "rest"))
    return whole.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", fold(F.col("received"), F.col("proof")).alias("folded_root")
    )
