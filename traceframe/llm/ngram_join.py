"""Documents joined by the word n-grams they share: every pair at least 80 % similar, whatever its size.

Two sets this similar share most of their n-grams, so they also share several
of the smallest hashes of both.  A document is a candidate only where enough of
its smallest hashes occur elsewhere, and since each pair has several in common,
the commonest ones (passages that many documents quote) can be left out without
losing a pair.  Documents connected by the rest are compared in tiles of similar
size: bitmaps of the sets tell the most that two can share, and where that is
enough, the sorted hashes are intersected.  No step estimates: the links are
those of a comparison of all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traceframe.llm.components import components
from traceframe.llm.shingles import shingle_sets, small_batches
from traceframe.plans.stage import materialize

#: N-grams compared in one task: a tile holds this many hashes, or one larger set.
TILE = 1 << 21
#: Candidates are broadcast to the documents up to this many, and joined by a shuffle beyond.
MOST_BROADCAST = 500_000
SALTS = 8                   # tasks that share the copies of one text


def _least_shared(size):
    """Smallest hashes that two sets have in common at least, if the smaller one has this size."""
    return 1 + size // 10


def _least_overlap(size):
    """N-grams that a set shares with any set similar to it: four fifths, rounded up."""
    return -(-4 * size // 5)


def signatures(texts: pa.Array) -> pa.Array:
    """Of each text its number of n-grams, a digest of their set, its smallest hashes, and how many of these any partner shares."""
    sizes, digests, needed, grams = [], [], [], [np.zeros(0, np.uint64)]
    for s in shingle_sets(texts):
        n, least = len(s), _least_overlap(len(s))
        sizes.append(n)
        digests.append(hashlib.md5(s.tobytes()).digest())
        needed.append(_least_shared(least))
        grams.append(s[:n - least + _least_shared(n)] if n else s)
    ends = np.cumsum([len(g) for g in grams])
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(needed, pa.int64()),
         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(grams).view(np.int64)))],
        ["n", "set_id", "needed", "grams"])


def signature_of(text: str) -> Column:
    @F.arrow_udf("struct<n:bigint,set_id:binary,needed:bigint,grams:array<bigint>>")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(signatures, batches)

    return compute(F.col(text))


def grams_of(text: str) -> Column:
    """Hashes of all distinct n-grams of a text, ascending."""
    @F.arrow_udf("array<bigint>")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sets = list(shingle_sets(texts))
            ends = np.cumsum([0, *map(len, sets)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)))

    return compute(F.col(text))


def similar_sets(sets: list[np.ndarray], group: np.ndarray) -> list[tuple[int, int]]:
    """Links between similar sets of different groups, enough of them to connect all that such links connect.

    Each set meets the smaller ones that are large enough.  Bitmaps with a bit
    for at least every n-gram bound what two sets can share; a link joins two
    groups, whose sets need not meet again.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, group = [sets[i] for i in order], group[order].copy()
    size = np.array([len(s) for s in sets])
    links, bits_end = [], 0
    for i in range(len(sets)):
        low = int(np.searchsorted(size, _least_overlap(size[i])))
        if i >= bits_end:       # bitmaps for the next sets up to twice as large, and the smaller ones that they meet
            width = max(64, 1 << int(size[i] - 1).bit_length())
            bits_start, bits_end = low, int(np.searchsorted(size, width, "right"))
            held = np.zeros((bits_end - bits_start, width), bool)
            at = np.repeat(np.arange(len(held)), size[bits_start:bits_end])
            held[at, np.concatenate(sets[bits_start:bits_end]) & np.uint64(width - 1)] = True
            bitmap = np.packbits(held, axis=1).view(np.uint64)
            spare = size[bits_start:bits_end] - held.sum(1)
            del held, at
        own, others = i - bits_start, slice(low - bits_start, i - bits_start)
        most = np.bitwise_count(bitmap[others] & bitmap[own]).sum(1, dtype=np.int64) + np.minimum(spare[others], spare[own])
        near = np.flatnonzero((group[low:i] != group[i]) & (9 * most >= 4 * (size[low:i] + size[i]))) + low
        while len(near):
            j, near = int(near[-1]), near[:-1]
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 9 * shared >= 4 * (size[i] + size[j]):
                links.append((int(order[i]), int(order[j])))
                group[group == group[j]] = group[i]
                near = near[group[near] != group[i]]
    return links


def _tile_links(tiles: DataFrame, *tile: str) -> DataFrame:
    """Links ``(a, b)`` between the ``name``s of similar sets that stand in one tile and not yet in one ``root``."""
    kind = tiles.schema["name"].dataType.simpleString()

    def compare(rows: pa.Table) -> pa.Table:
        grams = rows["grams"].combine_chunks()
        ends, values = grams.offsets.to_numpy(), grams.values.to_numpy().view(np.uint64)
        links = similar_sets([values[a:b] for a, b in zip(ends[:-1], ends[1:])], rows["root"].to_numpy())
        names = rows["name"].combine_chunks()
        return pa.table({side: names.take(pa.array([link[k] for link in links], pa.int64())) for k, side in enumerate("ab")})

    rows = tiles.select(*tile, "name", F.xxhash64("root").alias("root"), "grams")
    return rows.groupBy(*tile).applyInArrow(compare, f"a {kind}, b {kind}")


def candidates(sets: DataFrame) -> DataFrame:
    """``(node, component)`` of sets ``(node, needed, grams)`` that may be similar to others: similar ones share a component."""
    gram = Window.partitionBy("gram")
    posts = (sets.select("node", "needed", F.explode("grams").alias("gram"))
             .withColumn("held", F.count(F.lit(1)).over(gram)).where("held > 1"))
    # Of what a pair must share, each side can do without less than half: it leaves out its commonest hashes.
    kept = (posts.groupBy("node", "needed").agg(F.sort_array(F.collect_list(F.struct("held", "gram")), asc=False).alias("grams"))
            .where(F.size("grams") >= F.col("needed"))
            .select("node", F.explode(F.expr("slice(grams, int((needed - 1) div 2) + 1, size(grams))")).alias("post")))
    star = kept.select("node", "post.gram").withColumn("least", F.min("node").over(gram))
    return components(star.where("node > least").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct())


def _large_groups(rows: DataFrame) -> DataFrame:
    """Links within candidate groups that don't fit into one tile; ``rows`` are their sets with ``band`` and ``part``.

    First each tile is compared in itself and with the least set of its band
    and of the band below, which joins most copies of one text.  Then only sets
    outside the group's largest class, in blocks, meet the tiles of their own and the
    neighbouring bands.
    """
    parts = rows.groupBy("component", "band").agg(F.max("parts").alias("parts"))
    tiles = parts.select("component", "band", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    least = (rows.groupBy("component", "band").agg(F.min_by(F.struct("name", "grams"), "name").alias("set"))
             .select("component", F.explode(F.array(F.col("band"), F.col("band") + 1)).alias("band"), "set.*").join(tiles, ["component", "band"]))
    own = rows.select("component", "band", "part", "name", "grams")
    links = materialize(_tile_links(own.unionByName(least).withColumn("root", F.col("name")), "component", "band", "part"))

    classes = components(links).select(F.col("node").alias("name"), F.col("component").alias("root"))
    rooted = rows.join(classes, "name", "left").withColumn("root", F.coalesce("root", "name"))
    largest = rooted.groupBy("component", "root").count().groupBy("component").agg(F.max_by("root", "count").alias("largest"))
    rooted = materialize(rooted.join(largest, "component"))
    others = rooted.where("root <> largest")
    blocks = others.groupBy("component", "band").agg(F.ceil(F.sum("n") / TILE).cast("int").alias("blocks"))
    others = others.join(blocks, ["component", "band"]).withColumn("block", F.pmod(F.xxhash64("name", F.lit(2)), "blocks").cast("int"))
    meetings = (blocks.select("component", F.col("band").alias("from"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
                .withColumn("band", F.explode(F.array(*[F.col("from") + i for i in (-1, 0, 1)]))).join(tiles, ["component", "band"]))
    place = ["component", "from", "block", "band", "part"]
    met = rooted.join(meetings, ["component", "band", "part"]).select(*place, "name", "root", "grams")
    meeting = (others.select("component", F.col("band").alias("from"), "block", "name", "root", "grams")
               .join(meetings, ["component", "from", "block"]).select(*place, "name", "root", "grams"))
    return links.unionByName(_tile_links(met.unionByName(meeting), *place))


def similar_links(rows: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all similar sets among candidates ``(component, name, n, grams)``."""
    rows = rows.withColumn("band", F.floor(F.log("n") / F.log(F.lit(1.25))).cast("int"))
    group = Window.partitionBy("component")
    bands = rows.groupBy("component", "band").agg(F.sum("n").alias("held")).select(
        "component", "band", F.ceil(F.col("held") / TILE).cast("int").alias("parts"), (F.sum("held").over(group) > TILE).alias("large"))
    rows = rows.join(bands, ["component", "band"]).withColumn("part", F.pmod(F.xxhash64("name", F.lit(1)), "parts").cast("int"))
    links = _tile_links(rows.where("not large").withColumn("root", F.col("name")), "component")
    large = rows.where("large")
    return links if large.isEmpty() else links.unionByName(_large_groups(large))


def join_by_ngrams(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id)`` for every row of ``docs``.

    Two rows are linked if at least 80 % of all runs of five words that one of
    them has are in both; ``component_id`` is the least key that links lead to,
    the row's own included, and null keys come last.  Fewer than five words are
    one run.  A text without words, or null, is linked with nothing, not even
    with its like.
    """
    content = F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    with small_batches(docs.sparkSession):
        rows = materialize(docs.select(F.col(key).alias("key"), content.alias("text_id"), signature_of(text).alias("s"))
                           .select("key", "text_id", "s.*"))
    sets = rows.where("n > 0").withColumn("node", F.xxhash64("set_id"))
    groups = materialize(candidates(sets.groupBy("set_id").agg(*[F.first(c).alias(c) for c in ("node", "needed", "grams")])))

    # One row for each set, named after its least key, so that a class is named after the least key in it.
    name = F.struct(F.col("key").isNull().alias("unkeyed"), "key", "set_id").alias("name")
    named = sets.groupBy("set_id", "node").agg(F.min(F.struct(name, "text_id", "n")).alias("row"), F.count(F.lit(1)).alias("copies"))
    chosen = named.join(groups, "node").select("component", "row.*")
    if groups.count() <= MOST_BROADCAST:
        chosen = F.broadcast(chosen)
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), content.alias("_text_id"))
    with small_batches(docs.sparkSession):
        members = materialize(texts.join(chosen, texts["_key"].eqNullSafe(F.col("name.key")) & (F.col("_text_id") == F.col("text_id")))
                              .dropDuplicates(["name"]).select("component", "name", "n", grams_of("_text").alias("grams")))
        classes = components(similar_links(members))

    known = (named.select("set_id", "copies", F.col("row.name").alias("node")).join(classes, "node", "left").where("copies > 1 or component is not null")
             .select("set_id", F.coalesce("component", "node")["key"].alias("component_id"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    salted = rows.select("key", "n", "set_id", F.pmod(F.xxhash64("key"), F.lit(SALTS)).cast("int").alias("salt"))
    return salted.join(known, ["set_id", "salt"], "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))
