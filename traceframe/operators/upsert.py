"""Upserts: merge partial writes and keep the latest write per key.

Both are one ``groupBy`` with ``max_by``, so partial aggregation combines
writes map-side before the shuffle and replays of the same log give the same
rows (idempotent).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_partial_writes(writes: DataFrame, keys: Sequence[str], order: Sequence[str],
                         cols: Sequence[str]) -> DataFrame:
    """Per key, each column takes its latest non-NULL write in ``order``.

    Adds ``last_ts`` (the first order column of the latest write) and
    ``n_writes``.
    """
    pos = F.struct(*order)
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), pos)).alias(c) for c in cols]
    return writes.groupBy(*keys).agg(*aggs, F.max(pos)[order[0]].alias("last_ts"),
                                     F.count(F.lit(1)).alias("n_writes"))


def latest_by_key(log: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per key, the whole latest write in ``order`` (NULL values replace earlier ones)."""
    pos = F.struct(*order)
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), pos).alias("w")
    out = log.groupBy(*keys).agg(latest, F.count(F.lit(1)).alias("n_writes"))
    return out.select(*keys, *[F.col(f"w.{c}").alias(c) for c in cols], "n_writes")
