"""Near-duplicate documents: DartMinHash signatures, banded joins and an exact check.

A document is the set of its runs of five words.  Darts thrown at each run by
its hash land in coordinates of a signature, which keeps the earliest of each;
two documents share a coordinate as often as they are similar.  Documents that
agree in a whole band of coordinates become candidates, and only links whose
true similarity reaches the threshold join documents into a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traceframe.llm.components import components
from traceframe.llm.words import blocks, find_words, hash_runs, hash_words, mix, text_udf
from traceframe.plans.stage import materialize

RUN = 5                     # words in a row that make one element
LEAST_SIMILARITY = 0.8      # shared elements by all elements of both documents
BANDS, ROWS = 48, 7         # a pair at the threshold misses all bands once in 80,000 times
ELEMENTS_AT_ONCE = 1 << 19
CELL = 400                  # texts compared with each other in one task
#: Candidates are broadcast to the documents up to this many, and joined by a shuffle beyond.
MOST_BROADCAST = 1_000_000

_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def elements(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """``(text, element, texts)`` of consecutive blocks: hashes of all runs; fewer words than a run make one element."""
    for data, bounds in blocks(texts):
        w = find_words(data, bounds)
        words = hash_words(w)
        runs, at = hash_runs(w, words, RUN)
        short = np.flatnonzero((w.count > 0) & (w.count < RUN))
        own = [mix(np.array([np.bitwise_xor.reduce(mix(words[w.first[i]:w.first[i + 1]] + np.arange(w.count[i], dtype=np.uint64)))]))[0]
               for i in short]
        yield (np.concatenate([w.text[at], short]), np.concatenate([runs, np.array(own, np.uint64)]), len(bounds) - 1)


def dart_minhash(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, n: int, size: int) -> np.ndarray:
    """Signatures of ``n`` weighted sets: for each of ``size`` coordinates, the time and name of its earliest dart.

    Darts hit each unit of an element's weight at random times, one per unit of
    time on average, the same for every set that holds the element.  A set
    waits just long enough to fill its signature, so its cost depends little
    on how many elements it has.  An empty set keeps empty coordinates.
    """
    total = np.bincount(owner, weight, n)
    wait = size * (np.log(size) + 4) / np.maximum(total, 1e-9)
    cells = np.ceil(weight).astype(np.int64)
    index = np.repeat(np.arange(len(owner)), cells)
    cell = np.arange(len(index)) - np.repeat(np.cumsum(cells) - cells, cells)
    seed, of, room = mix(element[index] + cell.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), owner[index], weight[index] - cell
    out = np.full((n, size), _NONE)
    while len(seed):
        time, state, who, left = np.zeros(len(seed)), seed, of, room
        while len(state):
            state = mix(state + np.uint64(0x632BE59BD9B4E019))
            time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53))
            on = time < wait[who]
            time, state, who, left = time[on], state[on], who[on], left[on]
            dart = mix(state ^ np.uint64(0xD6E8FEB86659FD93))
            hit = ((dart >> np.uint64(40)).astype(np.float64) / (1 << 24)) < left
            name = mix(dart)[hit]
            value = time[hit].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | name >> np.uint64(32)
            np.minimum.at(out.reshape(-1), who[hit] * size + (name % np.uint64(size)).astype(np.int64), value)
        open_ = (out == _NONE).any(1) & (total > 0)     # rare: these sets wait twice as long
        wait[open_] *= 2
        keep = open_[of]
        seed, of, room = seed[keep], of[keep], room[keep]
    return out


def band_hashes(texts: pa.Array) -> pa.Array:
    """Hashes of each text's bands; none for a text without words."""
    hashes, counts = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    held: list[tuple[np.ndarray, np.ndarray, int]] = []

    def flush() -> None:
        if not held:
            return
        ahead = np.cumsum([0, *(n for *_, n in held)])
        owner = np.concatenate([t + a for (t, _, _), a in zip(held, ahead)])
        signature = dart_minhash(owner, np.concatenate([e for _, e, _ in held]), np.ones(len(owner)), int(ahead[-1]), BANDS * ROWS)
        full = signature[:, 0] != _NONE
        names = (signature[full] & np.uint64(0xFFFFFFFF)).reshape(-1, BANDS, ROWS)
        band = np.tile(np.arange(BANDS, dtype=np.uint64), (len(names), 1))
        for r in range(ROWS):
            band = mix(band * np.uint64(0x9E3779B97F4A7C15) + names[:, :, r])
        hashes.append(band.reshape(-1).view(np.int64))
        counts.append(full * BANDS)
        held.clear()

    for part in elements(texts):
        held.append(part)
        if sum(len(e) for _, e, _ in held) >= ELEMENTS_AT_ONCE:
            flush()
    flush()
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(hashes)))


def bands_of(text: str) -> Column:
    """Band hashes of the whole text, as an array of longs."""

    @text_udf("array<bigint>")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(band_hashes, batches)

    return compute(F.col(text))


def similar_links(texts: pa.Array, side: np.ndarray | None = None, least: float = LEAST_SIMILARITY) -> list[tuple[int, int]]:
    """Links between texts at least so similar, enough of them to connect all that such links connect.

    With ``side``, only texts of different sides are compared.  Texts already
    reached are not compared again, so a group of copies costs little.
    """
    parts, ahead = [], 0
    for owner, element, n in elements(texts):
        parts.append((owner + ahead, element))
        ahead += n
    _, element = np.unique(np.concatenate([e for _, e in parts]), return_inverse=True)
    pairs = np.unique(np.concatenate([o for o, _ in parts]) << 32 | element)
    owner, element = pairs >> 32, pairs & 0xFFFFFFFF
    size = np.bincount(owner, minlength=len(texts))
    first = np.append(0, np.cumsum(size))
    waiting, links = size > 0, []
    mark = np.zeros(int(element.max(initial=0)) + 1, bool)
    while waiting.any():
        queue = [int(np.flatnonzero(waiting)[0])]
        waiting[queue[0]] = False
        while queue and waiting.any():
            i = queue.pop()
            if waiting[owner].mean() < 0.5:
                owner, element = owner[waiting[owner]], element[waiting[owner]]
            own = pairs[first[i]:first[i + 1]] & 0xFFFFFFFF
            mark[own] = True
            shared = np.bincount(owner[mark[element]], minlength=len(texts))
            mark[own] = False
            near = waiting & (shared >= least * (size + size[i] - shared))
            if side is not None:
                near &= side != side[i]
            found = np.flatnonzero(near).tolist()
            links += [(i, j) for j in found]
            queue += found
            waiting[near] = False
    return links


def _compare(group: pa.Table) -> pa.Table:
    """Links among the texts of one cell: of one block of a candidate group, or between two of its blocks."""
    block = group["block"].to_numpy()
    links = similar_links(group["text"].combine_chunks(), block if block.min() < block.max() else None)
    ids = group["text_id"].combine_chunks()
    a, b = (pa.array([link[k] for link in links], pa.int64()) for k in (0, 1))
    return pa.table({"a": ids.take(a), "b": ids.take(b)})


def near_duplicates(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``(key, text_id, class_id, class_text, class_size)`` for every row of ``docs``.

    Rows are in one class if links of at least ``LEAST_SIMILARITY`` lead from
    one text to the other; ``class_id`` is the least key in it, ``class_text``
    the text id (MD5) of that row, and ``class_size`` its number of rows.  Equal
    texts are always in one class, so all null and empty texts are; a null text
    counts as empty.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = materialize(docs.select(F.col(key).alias("key"), F.md5(content.cast("binary")).alias("text_id"), bands_of(text).alias("bands")))
    bands = (rows.groupBy("text_id").agg(F.first("bands").alias("bands"))
             .select(F.xxhash64("text_id").alias("node"), F.explode("bands").alias("band")))
    shared = bands.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    groups = materialize(components(
        bands.join(shared, "band").where("node > least").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct()))

    # The texts of candidate groups, one row each, in blocks; every two blocks of a group meet in one cell.
    candidates = F.broadcast(groups) if groups.count() <= MOST_BROADCAST else groups
    blocks_ = groups.groupBy("component").agg(F.ceil(F.count("*") / CELL).cast("int").alias("blocks"))
    members = (docs.select(F.md5(content.cast("binary")).alias("text_id"), content.alias("text"))
               .withColumn("node", F.xxhash64("text_id")).join(candidates, "node")
               .groupBy("component", "text_id").agg(F.first("text").alias("text")).join(blocks_, "component")
               .withColumn("block", F.pmod(F.xxhash64("text_id", F.lit(1)), "blocks").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    links = members.select("component", "low", "high", "block", "text_id", "text").groupBy("component", "low", "high").applyInArrow(
        _compare, "a string, b string")
    linked = components(links).select(F.col("node").alias("text_id"), F.col("component").alias("root"))

    rooted = rows.select("key", "text_id").join(linked, "text_id", "left").withColumn("root", F.coalesce("root", "text_id"))
    classes = (rooted.groupBy("root").agg(F.min(F.struct("key", "text_id")).alias("least"), F.count("*").alias("class_size")))
    return rooted.join(classes, "root").select(
        F.col("key").alias(key), "text_id", F.col("least.key").alias("class_id"), F.col("least.text_id").alias("class_text"), "class_size")


def without_near_duplicates(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with one row of each class of :func:`near_duplicates`, the one with the least key.

    The keys of the other rows, not the documents, are shuffled; they are
    broadcast where they are few.
    """
    rows = near_duplicates(docs, key, text)
    first = F.col(key).eqNullSafe(F.col("class_id")) & (F.col("text_id") == F.col("class_text"))
    others = materialize(rows.where(~first).select(F.col(key).alias("_key"), F.col("text_id").alias("_text_id")).distinct())
    repeated = rows.where(first).groupBy(key, "text_id").count().where("count > 1").isEmpty() is False
    content = F.md5(F.coalesce(docs[text], F.lit("")).cast("binary"))
    kept = docs.join(F.broadcast(others) if others.count() <= MOST_BROADCAST else others,
                     docs[key].eqNullSafe(others["_key"]) & (content == others["_text_id"]), "left_anti")
    return kept.dropDuplicates([key, text]) if repeated else kept
