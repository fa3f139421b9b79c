"""Merkle manifest of a table: one root that vouches for every row, and the proof of each row.

The rows of a group are leaves in key order, every 16 nodes make one node above
them, and the groups' roots are the leaves of one more tree.  A leaf's rank is a
number of hexadecimal digits.  Within a block of 4096 leaves the digits are
grouped away one after the other, each step nesting the nodes below in a
struct, so that one row holds the block's whole subtree.  Exploding it again,
level by level, puts each node beside the digests of its siblings, so a block
needs no join for its proofs.  The roots of the blocks, 4096 times fewer, go
through the same steps as leaves of the next round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traceframe.plans.stage import materialize

BITS = 4                    # a node has up to 2**4 nodes below it
LEVELS = 3                  # levels nested in one row

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NO_PATH = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """Hex SHA-256 of values, each written as its number of UTF-8 bytes, a colon and its text, or as ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``, from 0 by ``order`` within ``tree``, and ``n``, the number of leaves of the tree.

    The rows are sorted in ranges and written with their place in the range.
    What ranges hold of each tree is counted, and the counts of those before
    shift the places, so no task has to hold a whole tree.
    """
    rows = materialize(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                       .withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}))
    tree = Window.partitionBy("tree")
    parts = rows.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("held"))
    parts = parts.select("tree", "part", F.sum("held").over(tree).alias("n"), (
        F.sum("held").over(tree.orderBy("part")) - F.col("held") - F.col("first")).alias("shift"))
    return rows.join(parts, ["tree", "part"]).withColumn("rank", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def _nodes(level: int) -> Column:
    """Number of nodes that a tree of ``n`` leaves has so many levels above them."""
    return F.ceil(F.col("n") / (1 << BITS * level))


def nested(nodes: DataFrame) -> DataFrame:
    """``(tree, n, block, hash, below)``: one row per block of nodes ``(tree, n, rank, hash, item)``."""
    rank, digits = F.col("rank"), [f"digit{i}" for i in range(LEVELS)]
    rows = nodes.select("tree", "n", F.shiftright(rank, BITS * LEVELS).alias("block"), "hash", F.col("item").alias("below"), *[
        F.shiftright(rank, BITS * i).bitwiseAND((1 << BITS) - 1).cast("int").alias(d) for i, d in enumerate(digits)])
    rows = rows.repartition("tree", "block")            # serves all the groupings that follow
    for i, digit in enumerate(digits):
        run = F.array_sort(F.collect_list(F.struct(digit, "hash", "below"))).alias("below")
        rows = rows.groupBy("tree", "n", "block", *digits[i + 1:]).agg(run)
        both = F.sha2(F.array_join(F.col("below.hash"), ""), 256)
        rows = rows.withColumn("hash", F.when(_nodes(i) > 1, both).otherwise(F.col("below")[0]["hash"]))
    return rows


def unnested(blocks: DataFrame) -> DataFrame:
    """``(item, hash, path, top)`` of every node in blocks that know the ``path`` from themselves to the ``top``.

    A path lists, from the node up, the digests before and after it in its run.
    """
    for i in reversed(range(LEVELS)):
        rows = blocks.withColumn("run", F.col("below.hash")).select("n", "path", "top", "run", F.posexplode("below").alias("at", "node"))
        step = F.struct(F.array_join(F.slice("run", F.lit(1), F.col("at")), "").alias("before"),
                        F.array_join(F.slice("run", F.col("at") + 2, F.lit(1 << BITS)), "").alias("after"))
        blocks = rows.select("n", F.when(_nodes(i) > 1, F.concat(F.array(step), "path")).otherwise(F.col("path")).alias("path"),
                             "top", "node.hash", "node.below")
    return blocks.select(F.col("below").alias("item"), "hash", "path", "top")


def _proved(nodes: DataFrame, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """:func:`unnested` nodes of all trees; ``crown`` tells the ``path`` and ``top`` of each tree's last node."""
    blocks = materialize(nested(nodes))
    if blocks.where("block > 0").isEmpty():
        return unnested(blocks.join(crown(blocks.select("tree", "hash")), "tree"))
    above = _proved(blocks.select("tree", _nodes(LEVELS).alias("n"), F.col("block").alias("rank"), "hash",
                                  F.struct("tree", "block").alias("item")), crown)
    return unnested(blocks.join(above.select("item.*", "path", "top"), ["tree", "block"]))


def _over_groups(subroots: DataFrame) -> DataFrame:
    """Paths from the groups' roots to the root over all groups."""
    leaves = ranked(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("group"), "hash"), ["group"])
    found = _proved(leaves.select("tree", "n", "rank", "hash", F.col("group").alias("item")), lambda tops: tops.select(
        "tree", F.array().cast(_NO_PATH).alias("path"), F.col("hash").alias("top")))
    return found.select(F.col("item").alias("tree"), "path", F.struct(F.col("hash").alias("subroot"), F.col("top").alias("root")).alias("top"))


def manifest(rows: DataFrame, key: str, group: str, leaf: Column, claim: Column | None = None) -> DataFrame:
    """``(key, leaf, subroot, root, path, folded_root, verified)`` for every row of ``rows``.

    ``leaf`` is a row's digest (see :func:`row_digest`).  Leaves stand in order
    of ``key``, null first, equal keys by digest; groups stand in order of their
    UTF-8 bytes, null first.  ``claim`` is the digest of what a reader holds in
    place of the row, null where that is unchanged; folded with the row's
    ``path`` it gives ``folded_root``, which is the root only if it equals the
    leaf.  An empty table has no rows and no root.
    """
    tree = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    leaves = materialize(rows.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("hash"),
                                     (F.lit(None).cast("string") if claim is None else claim).alias("claim")))
    found = _proved(ranked(leaves, ["key", "hash"]).select("tree", "n", "rank", "hash", F.struct("key", "claim").alias("item")), _over_groups)
    folded = F.aggregate("path", F.coalesce("item.claim", "hash"), lambda h, p: F.sha2(F.concat(p["before"], h, p["after"]), 256))
    return (found.select(F.col("item.key").alias(key), F.col("hash").alias("leaf"), "top.subroot", "top.root", "path",
                         folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def siblings(path: Column) -> Column:
    """All sibling digests of a path end to end, from the leaf up and from left to right."""
    return F.array_join(F.transform(path, lambda p: F.concat(p["before"], p["after"])), "")
