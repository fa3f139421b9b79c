"""What each document filter removes, alone and after others, for every order in which filters can run.

For each part of the corpus and range of row numbers, every filter keeps the
sorted list of the rows that fail it.  What a filter removes after others is its
list less the union of theirs.  Such sizes add up over the ranges, and as they
depend on which filters ran before but not on their order, 16 sets of
predecessors per filter answer for all 120 orders of five.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traceframe.llm.shingles import word_hashes
from traceframe.llm.words import utf8
from traceframe.plans.stage import materialize

RANGE_BITS = 16             # a list covers at most 2**16 rows
SYMBOLS = "#$%&*|"


def text_facts(text: str) -> Column:
    """Of the whole text (null: empty) its words, distinct words, code points, letters A-Z, and whether it holds a symbol."""
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS.encode())] = True

    @F.arrow_udf("struct<words:bigint,distinct_words:bigint,points:bigint,capitals:bigint,has_symbol:boolean>")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, bounds = utf8(texts)
            words, first = word_hashes(data, bounds, lower=False)
            pieces = [data[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.StructArray.from_arrays([
                pa.array(np.diff(first), pa.int64()),
                pa.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:])], pa.int64()),
                pa.array([np.count_nonzero((p & 0xC0) != 0x80) for p in pieces], pa.int64()),
                pa.array([np.count_nonzero((p >= 65) & (p <= 90)) for p in pieces], pa.int64()),
                pa.array([bool(symbol[p].any()) for p in pieces], pa.bool_()),
            ], ["words", "distinct_words", "points", "capitals", "has_symbol"])

    return compute(F.col(text))


def united(lists: list[np.ndarray]) -> np.ndarray:
    """All rows of sorted lists, each once; a stable sort finds the lists as runs and merges them galloping."""
    every = np.sort(np.concatenate(lists), kind="stable")
    return every[np.append(True, every[1:] != every[:-1])] if len(every) else every


def found_in(rows: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which of the sorted ``rows`` stand in the sorted list ``other``; each leaps to its place there."""
    at = np.searchsorted(other, rows)
    found = at < len(other)
    found[found] = other[at[found]] == rows[found]
    return found


def overlap_sizes(lists: list[np.ndarray], watched: list[np.ndarray]) -> Iterator[tuple[int, ...]]:
    """``(filter, before, removed, gone, *lost)`` for every filter and set of filters (as bits) that ran before it.

    ``gone`` counts what all of them remove together, ``lost`` what the filter
    itself removes of each ``watched`` list.
    """
    for before in range((1 << len(lists)) - 1):
        union = united([lists[0][:0], *(x for i, x in enumerate(lists) if before >> i & 1)])
        for i, rows in enumerate(lists):
            if not before >> i & 1:
                removed = rows[~found_in(rows, union)]
                yield i, before, len(removed), len(union) + len(removed), *(int(found_in(removed, w).sum()) for w in watched)


def filter_audit(rows: DataFrame, part: str, filters: dict[str, Column], watched: dict[str, Column]) -> DataFrame:
    """One row per ``part``, order of the filters and step: what the step's filter does to the part's rows.

    ``filters`` map a letter to the condition under which a row fails it,
    ``watched`` map a name to the rows whose loss counts; null is false.
    Columns: ``part, filter_order, step, kept, removed, redundant,
    unique_fails``, a count ``<name>_lost`` per watched kind, and ``shapley``,
    the rows that the filter removes summed over all orders.  A null part is
    the part ``''``; an empty table has no parts.
    """
    letters, kinds = list(filters), list(watched)
    k, lost = len(letters), [f"{name}_lost" for name in kinds]
    marks = F.array(*[F.when(c, F.lit(i)) for i, c in enumerate([*filters.values(), *watched.values()])])
    marked = materialize(rows.select(F.coalesce(F.col(part), F.lit("")).alias("part"), F.array_compact(marks).alias("lists"),
                                     F.monotonically_increasing_id().alias("row")))

    posts = (marked.select("part", F.shiftright("row", RANGE_BITS).alias("range"), "row", F.explode("lists").alias("list"))
             .repartition("part", "range").groupBy("part", "range", "list").agg(F.sort_array(F.collect_list("row")).alias("rows")))
    columns = ["filter", "before", "removed", "gone", *lost]

    def measure(group: pa.Table) -> pa.Table:
        held = dict(zip(group["list"].to_pylist(), (np.asarray(x.values) for x in group["rows"])))
        lists = [held.get(i, np.zeros(0, np.int64)) for i in range(k + len(kinds))]
        sizes = np.array(list(overlap_sizes(lists[:k], lists[k:])), np.int64)
        return pa.table({"part": pa.repeat(group["part"][0], len(sizes)), **{c: sizes[:, i] for i, c in enumerate(columns)}})

    schema = "part string, " + ", ".join(f"`{c}` bigint" for c in columns)
    sizes = posts.groupBy("part", "range").applyInArrow(measure, schema).groupBy("part", "filter", "before").agg(
        *[F.sum(c).alias(c) for c in columns[2:]])

    # Every part has every row of the report, also where nothing fails.
    cases = [(i, b) for i in range(k) for b in range(1 << k) if not b >> i & 1]
    case = F.explode(F.array(*[F.struct(F.lit(i).cast("bigint").alias("filter"), F.lit(b).cast("bigint").alias("before")) for i, b in cases]))
    parts = marked.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", "n", case.alias("case")).select("part", "n", "case.*")
    sizes = parts.join(sizes, ["part", "filter", "before"], "left").fillna(0, columns[2:])

    ran = F.bit_count("before")
    orders = sum((F.when(ran == r, F.lit(factorial(r) * factorial(k - 1 - r))).otherwise(0) for r in range(k)), F.lit(0))
    totals = sizes.groupBy("part", "filter").agg(
        F.max(F.when(ran == 0, F.col("removed"))).alias("fails"), F.max(F.when(ran == k - 1, F.col("removed"))).alias("unique_fails"),
        F.sum(F.col("removed") * orders).alias("shapley"))
    steps = [("".join(letters[i] for i in order), step + 1, order[step], sum(1 << i for i in order[:step]))
             for order in permutations(range(k)) for step in range(k)]
    steps = rows.sparkSession.createDataFrame(steps, "filter_order string, step int, filter long, before long")
    return (sizes.join(totals, ["part", "filter"]).join(steps, ["filter", "before"])
            .select("part", "filter_order", "step", (F.col("n") - F.col("gone")).alias("kept"), "removed",
                    (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails", *lost, "shapley"))


def repeats_earlier(rows: DataFrame, key: str, content: str) -> DataFrame:
    """``rows`` with ``is_repeat``: a row with a smaller ``key`` has the same ``content``; false for null keys.

    Each content's first row is looked up by content and key together, so the
    copies of one text are spread over all tasks.
    """
    first = rows.groupBy(F.col(content).alias("_content")).agg(F.min(key).alias("_least")).where("_least is not null")
    return (rows.join(first, (rows[content] == first["_content"]) & (rows[key] == first["_least"]), "left")
            .withColumn("is_repeat", F.col("_least").isNull() & F.col(key).isNotNull()).drop("_content", "_least"))
