"""Approximate nearest neighbours by inner product, with a permutation index.

Each vector is represented by the order of its nearest pivots.  Pivots have
inverted files that list the vectors near them with the pivot's rank; walking
the files of a query's own pivots gives the footrule distance between its
order and that of every vector, and the vectors nearest by it are ranked again
by the exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 256                # vectors drawn as pivots
ORDER = 64                  # nearest pivots that represent a vector
RERANKED = 0.3              # so many different vectors, nearest by footrule, are ranked again, as a share of all rows
LEAST_RERANKED = 400        # or so many, if more
BLOCK = 8192                # indexed vectors searched in one task
QUERY_BLOCK = 2048          # queries searched in one task


@dataclass
class PermutationIndex:
    """``rows`` holds ``(id, vector, near)`` of every usable vector; ``near`` lists its nearest pivots in order."""

    rows: DataFrame
    pivots: np.ndarray      # with one more component, see ``longer``
    longest: float
    size: int


def usable(vector: str) -> Column:
    """Whether a vector can be compared: not null, not zero, and all components finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.Array, kind: type = np.float64) -> np.ndarray:
    """Vectors of one length as rows."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(kind)
    return flat.reshape(len(vectors), -1)


def longer(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that makes all equally long, so that near ones have large inner products."""
    return np.column_stack([x, np.sqrt(np.maximum(longest ** 2 - (x ** 2).sum(1), 0))])


def nearest_pivots(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The ``ORDER`` nearest pivots of each row, nearest first."""
    near = x @ pivots.T
    keep = min(ORDER, len(pivots))
    chosen = np.argpartition(-near, keep - 1, axis=1)[:, :keep]
    order = np.argsort(-np.take_along_axis(near, chosen, 1), axis=1, kind="stable")
    return np.take_along_axis(chosen, order, 1)


def build_index(vectors: DataFrame, key: str, vector: str) -> list[PermutationIndex]:
    """Index every usable vector among those of its length; an empty list without any.

    Vectors of one length are comparable and have an index of their own, as
    most tables hold one length.
    """
    rows = vectors.where(F.col(key).isNotNull() & usable(vector)).select(
        F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    kinds = rows.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("size"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).alias("longest"))
    return [_index_of(rows.where(F.size("vector") == kind.length), kind.size, kind.longest) for kind in kinds.orderBy("length").collect()]


def _index_of(rows: DataFrame, size: int, longest: float) -> PermutationIndex:
    """Index of vectors of one length.

    Pivots are ``PIVOTS`` vectors drawn by the hash of their key, each vector
    value once.
    """
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(4 * PIVOTS).select("vector").collect()
    pivots = longer(np.array(list(dict.fromkeys(tuple(r.vector) for r in drawn))[:PIVOTS]), longest)

    @F.arrow_udf("array<smallint>")
    def near(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            order = nearest_pivots(longer(matrix(batch), longest), pivots) if len(batch) else np.zeros((0, 1), int)
            ends = pa.array(np.arange(len(batch) + 1) * order.shape[1], pa.int32())
            yield pa.ListArray.from_arrays(ends, pa.array(order.ravel(), pa.int16()))

    return PermutationIndex(rows.withColumn("near", near("vector")), pivots, longest, size)


def different_rows(ids: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Index of one row of each different id and vector, in the order of ids."""
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) != 0).all():
        return order
    value = np.unique(x, axis=0, return_inverse=True)[1].ravel()
    return np.unique(np.column_stack([ids, value]), axis=0, return_index=True)[1]


def search_block(ids: np.ndarray, x: np.ndarray, near: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 query_near: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """The ``k`` nearest vectors of each query in one block, as ``(query, vector, inner product)``; repeated rows count once."""
    asked = different_rows(query_ids, queries)
    query_ids, queries, query_near = query_ids[asked], queries[asked], query_near[asked]
    order = different_rows(ids, x)
    ids, x = ids[order], x[order]
    # Equal vectors are compared by footrule once; ``value`` leads from each row to its vector's place in ``near``.
    _, first, value = np.unique(x, axis=0, return_index=True, return_inverse=True)
    near, value = near[order[first]], value.ravel()
    depth = near.shape[1]
    # The inverted file of pivot p: the vectors that have it in their order, and its rank there.
    by_pivot = np.argsort(near.ravel(), kind="stable")
    begins = np.searchsorted(near.ravel()[by_pivot], np.arange(PIVOTS + 1))
    listed, rank = by_pivot // depth, (by_pivot % depth).astype(np.int32)
    keep = max(LEAST_RERANKED, int(RERANKED * len(ids)))
    out = []
    for name, query, pivots in zip(query_ids, queries, query_near):
        # A pivot that only one of the two orders holds counts as ranked just behind the other order's end.
        distance = np.zeros(len(near), np.int32)
        for r, p in enumerate(pivots):
            held = slice(begins[p], begins[p + 1])
            distance[listed[held]] += np.abs(rank[held] - r) - (depth - rank[held]) - (depth - r)
        chosen = np.arange(len(ids))
        if keep < len(near) - 1:
            # One more, as the query's own vector may be among them.
            ranked = np.zeros(len(near), bool)
            ranked[np.argpartition(distance, keep)[:keep + 1]] = True
            chosen = np.flatnonzero(ranked[value])
        chosen = chosen[ids[chosen] != name]
        score = (x[chosen] * query).sum(1)
        best = np.lexsort((ids[chosen], -score))[:k]
        out += zip([name] * len(best), ids[chosen[best]], score[best])
    return out


def search(indexes: list[PermutationIndex], queries: Column, k: int) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` nearest vectors of its length found for each indexed row that ``queries`` selects.

    Queries and vectors are dealt into blocks by their keys' hashes, and every
    block of queries meets every block of vectors in one task, which hands on
    ``k`` rows for each query.  A query is never its own neighbour; ties go to
    the smaller id.  Rows that repeat an id with its vector count once.
    """
    found = [_found(index, queries, k) for index in indexes]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def _found(index: PermutationIndex, queries: Column, k: int) -> DataFrame:
    """``(query_id, id, score)`` with ``k`` rows from each block of vectors."""
    asked = index.rows.where(queries).select("id", "vector")
    pivots = index.pivots
    blocks, query_blocks = -(-index.size // BLOCK), max(1, -(-asked.count() // QUERY_BLOCK))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = index.rows.withColumn("block", own(blocks)).withColumn("query_block", every(query_blocks))
    right = asked.withColumn("query_block", own(query_blocks)).withColumn("block", every(blocks))

    def compare(vectors: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and wanted.num_rows:
            rows, asked_rows = (matrix(t["vector"].combine_chunks()) for t in (vectors, wanted))
            # A query's length doesn't matter: as one of the longest vectors it has nothing in the added component.
            order = nearest_pivots(longer(asked_rows, 0.0), pivots)
            found = search_block(vectors["id"].to_numpy(), rows, matrix(vectors["near"].combine_chunks(), np.int64),
                                 wanted["id"].to_numpy(), asked_rows, order, k)
        a, b, score = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(a, pa.int64()), "id": pa.array(b, pa.int64()), "score": pa.array(score, pa.float64())})

    return (left.groupBy("block", "query_block").cogroup(right.groupBy("block", "query_block"))
            .applyInArrow(compare, "query_id long, id long, score double"))
