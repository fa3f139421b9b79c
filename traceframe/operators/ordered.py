"""Ordered scans that stay parallel when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key into
one task.  Transcripts and hook events are keyed by file or session, and one
hot session may hold a large share of all rows, so the scans here split each
key into *chunks* (a coarse, monotone function of the order, e.g. a byte range
of the file or an hour of event time):

1. the scan runs inside each ``(key, chunk)`` window partition;
2. one summary row per ``(key, chunk)`` (a count, or the last written value)
   is aggregated with map-side partial aggregation;
3. a window over the small summary table carries results across chunks;
4. the carry joins back on ``(key, chunk)``; AQE broadcasts it when it is
   small at run time and shuffles it otherwise.

Key and chunk are one struct column, on which windows, summaries and joins are
partitioned alike, so the rows themselves are shuffled once.  Keys may contain
NULL: structs with NULL in the same fields are equal.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_CHUNK = "__chunk"


def chunk_of(keys: Sequence[str], chunk: Column) -> Column:
    """The struct of ``keys`` and ``chunk`` (as ``at``) by which the scans partition rows."""
    return F.struct(*keys, chunk.alias("at"))


def _before(keys: Sequence[str]) -> WindowSpec:
    """All earlier chunks of the same key, in a table with one row per chunk."""
    return Window.partitionBy(*[F.col(_CHUNK)[k] for k in keys]).orderBy(F.col(_CHUNK)["at"]).rowsBetween(Window.unboundedPreceding, -1)


def row_number_chunked(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       chunk: Column | str, out: str) -> DataFrame:
    """Add ``out`` = 1-based row number per ``keys`` in ``order``.

    ``chunk`` must be non-decreasing along ``order`` within a key.  It can name
    a column of :func:`chunk_of` by which ``df`` is partitioned already; the
    result then doesn't have that column.
    """
    d = df.withColumnRenamed(chunk, _CHUNK) if isinstance(chunk, str) else df.withColumn(_CHUNK, chunk_of(keys, chunk))
    d = d.withColumn("__rowno", F.row_number().over(Window.partitionBy(_CHUNK).orderBy(*order)))
    counts = d.groupBy(_CHUNK).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(_CHUNK, F.coalesce(F.sum("__n").over(_before(keys)), F.lit(0)).alias("__off"))
    joined = d.join(offsets, _CHUNK, "left")
    return (joined.withColumn(out, (F.col("__off") + F.col("__rowno")).cast("bigint"))
            .drop("__off", "__rowno", _CHUNK))


def carry_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
               values: Mapping[str, Column], inclusive: bool = True) -> DataFrame:
    """Add, for each name in ``values``, the latest non-NULL value of its column.

    For every row, ``values[name]`` is evaluated on all rows of the same key;
    the new column ``name`` holds the value of the latest row at (``inclusive``)
    or strictly before the current row in ``order`` whose value is not NULL.
    Rows that write nothing evaluate to NULL.  Wrap payloads that may be NULL
    in a struct so that "wrote NULL" and "wrote nothing" stay distinct.
    """
    names = list(values)
    tmp = {n: f"__v_{n}" for n in names}
    d = df.withColumn(_CHUNK, chunk_of(keys, chunk)).withColumns({tmp[n]: values[n] for n in names})
    end = 0 if inclusive else -1
    w = Window.partitionBy(_CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    d = d.withColumns({f"__in_{n}": F.last(tmp[n], ignorenulls=True).over(w) for n in names})
    pos = F.struct(*order)
    summary = d.groupBy(_CHUNK).agg(
        *[F.max_by(F.col(tmp[n]), F.when(F.col(tmp[n]).isNotNull(), pos)).alias(f"__c_{n}")
          for n in names])
    carry = summary.select(_CHUNK, *[F.last(f"__c_{n}", ignorenulls=True).over(_before(keys)).alias(f"__p_{n}") for n in names])
    joined = d.join(carry, _CHUNK, "left")
    joined = joined.withColumns({n: F.coalesce(F.col(f"__in_{n}"), F.col(f"__p_{n}")) for n in names})
    drop = [_CHUNK] + [tmp[n] for n in names] + [f"__in_{n}" for n in names] + [f"__p_{n}" for n in names]
    return joined.drop(*drop)


def time_chunk(ts: str | Column, seconds: int) -> Column:
    """Chunk number of a timestamp: whole ``seconds``-long periods since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000))


def value_chunk(v: str | Column, width: int) -> Column:
    """Chunk number of a non-negative number: ``v div width``."""
    c = F.col(v) if isinstance(v, str) else v
    return F.floor(c / F.lit(width))
