"""Shards of nearly equal size that never part equal texts.

Equal texts form an atomic group.  Groups stand in the order of their text's
hash; the smallest capacity with which the shards can take them in that order
is found by binary search, checking each capacity greedily, and the order is
cut there.  Everything runs as DataFrame aggregations: the driver sees group
sizes summed over blocks of the order, and asks for the finer blocks only
where a cut may fall.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traceframe.plans.stage import materialize

BLOCK_BITS = 12             # each look refines a block into at most 2 ** BLOCK_BITS
ROWS_PER_CHUNK = 100_000    # rows that one task numbers
LEAST_CHUNKS = 32           # of each shard


@dataclass(frozen=True, order=True)
class Block:
    """Neighbouring groups of the order: those whose hash, shifted right by ``shift``, is ``prefix``."""

    first: int              # least hash in it
    shift: int = field(compare=False)
    prefix: int = field(compare=False)
    size: int = field(compare=False)
    groups: int = field(compare=False)


class Order:
    """Sizes along the order; notes in ``unclear`` the blocks that a look falls into and that hold several groups."""

    def __init__(self, blocks: list[Block]):
        self.blocks = sorted(blocks)
        self.ends = list(accumulate((b.size for b in self.blocks), initial=0))
        self.total = self.ends[-1]
        self.unclear: set[Block] = set()

    def _look(self, x: int, after: bool) -> int:
        i = bisect_right(self.ends, x) - 1
        if self.ends[i] == x:
            return x
        if self.blocks[i].groups > 1:
            self.unclear.add(self.blocks[i])
        return self.ends[i + after]

    def before(self, x: int) -> int:
        """Last place to cut at or before ``x``."""
        return self._look(min(max(x, 0), self.total), False)

    def after(self, x: int) -> int:
        """First place to cut at or after ``x``."""
        return self._look(min(max(x, 0), self.total), True)

    def fits(self, capacity: int, shards: int) -> bool:
        """Whether filling one shard after the other up to ``capacity`` takes everything."""
        at = 0
        for _ in range(shards):
            at = self.before(at + capacity)
        return at == self.total

    def capacity(self, shards: int) -> int:
        """Smallest capacity that fits."""
        low, high = -(-self.total // shards), self.total
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.fits(middle, shards) else (middle + 1, high)
        return low

    def cuts(self, shards: int, capacity: int) -> list[int]:
        """Where the second and later shards begin.

        Each shard ends as near as it can to an equal part of what is left, so
        that one huge group doesn't leave others empty, but is never larger
        than ``capacity``, nor so small that the rest would not fit.
        """
        least = [self.total]
        for _ in range(shards - 1):
            least.append(self.after(least[-1] - capacity))
        out, at = [], 0
        for left in range(shards, 1, -1):
            goal = at + (self.total - at) // left
            low, high = self.before(goal), self.after(goal)
            near = low if goal - low <= high - goal else high
            at = max(least[left - 1], min(near, self.before(at + capacity)))
            out.append(at)
        return out


def _blocks(groups: DataFrame, shift: int, within: Column | None = None) -> list[Block]:
    rows = (groups if within is None else groups.where(within)).groupBy(F.shiftright("group", shift).alias("prefix"))
    return [Block(r.first, shift, r.prefix, r.size, r.groups) for r in
            rows.agg(F.min("group").alias("first"), F.sum("size").alias("size"), F.count("*").alias("groups")).collect()]


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """Least hash of the second and later shards, from one row ``(group, size)`` per group."""
    blocks = _blocks(groups, 64 - BLOCK_BITS)
    while True:
        order = Order(blocks)
        capacity = order.capacity(shards)
        order.unclear.clear()
        order.fits(capacity, shards), order.fits(capacity - 1, shards)
        cuts = order.cuts(shards, capacity)
        if not order.unclear:
            return [order.blocks[bisect_left(order.ends, c)].first for c in cuts if c < order.total]
        blocks = [b for b in order.blocks if b not in order.unclear]
        for shift in {b.shift for b in order.unclear}:
            within = F.shiftright("group", shift).isin([b.prefix for b in order.unclear if b.shift == shift])
            blocks += _blocks(groups, max(0, shift - BLOCK_BITS), within)


def shard_documents(docs: DataFrame, key: str, text: str, shards: int = 8) -> DataFrame:
    """Deal all rows of ``docs`` into ``shards`` shards: ``key``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``size`` is the text's UTF-8 bytes plus 1.  Slots number the rows of a
    shard from 0, in an order that is random in effect.  A null text counts as
    empty; repeated rows and null keys are kept.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = materialize(docs.select(
        F.col(key).alias("key"), (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"), F.xxhash64(content).alias("group")))
    groups = materialize(rows.groupBy("group").agg(F.sum("size").alias("size")))
    cuts = minimax_cuts(groups, shards)
    shard = reduce(lambda a, c: a + (F.col("group") >= c).cast("int"), cuts, F.lit(0))
    chunks = max(LEAST_CHUNKS, rows.count() // (shards * ROWS_PER_CHUNK))
    dealt = rows.withColumn("shard", shard).withColumn("chunk", F.pmod(F.xxhash64("key", "group"), F.lit(chunks)))
    earlier = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("shard", "chunk").agg(F.count("*").alias("held"))
               .select("shard", "chunk", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("offset")))
    inside = Window.partitionBy("shard", "chunk").orderBy("key", "group")
    return (dealt.withColumn("nth", F.row_number().over(inside)).join(offsets, ["shard", "chunk"])
            .select(F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("offset") + F.col("nth") - 1).alias("slot")))
