"""License notices inside documents, by diagonal voting.

Every run of three words of a document is joined to the places of the same run
in known notices.  Runs of one copied notice all lie on one diagonal (place in
the document minus place in the notice), so each hit votes for its diagonal;
where words were added or left out the copy goes on along a neighbouring
diagonal, and such neighbours are merged into one span.  A span counts if
enough of the notice stands in it in the notice's own order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from traceframe.llm.words import blocks, find_words, hash_runs, hash_words, text_udf

RUN = 3                     # words hashed together
DRIFT = 6                   # most words between diagonals that are merged


@dataclass(frozen=True)
class Notice:
    """Words that name a license, and the part of their runs that has to stand in a document.

    A ``phrase`` counts only where all its words stand consecutively, and every
    such place counts.  A notice with a share of 1 has to stand consecutively too.
    """

    label: str
    words: str
    phrase: bool = False
    least_share: float = 0.7


#: Short phrases, and the sentences by which common licenses are granted.
NOTICES = (
    Notice("mit", "under the mit license", True),
    Notice("apache-2", "apache license version 2", True),
    Notice("cc-by-nc", "cc by nc", True),
    Notice("gpl-2", "gnu general public license version 2", least_share=1.0),
    Notice("gpl-3", "gnu general public license version 3", least_share=1.0),
    Notice("gpl", "under the terms of the gnu general public license as published by the free software foundation"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files"),
    Notice("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the "
                       "license at"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Notice("cc-by-4", "licensed under a creative commons attribution 4 0 international license"),
)


def run_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, runs of ``RUN`` words of each text, and the hashes of all runs in order."""
    words, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for data, bounds in blocks(texts):
        w = find_words(data, bounds)
        words.append(w.count)
        hashes.append(hash_runs(w, hash_words(w), RUN)[0].view(np.int64))
    n = np.concatenate(words)
    return n, np.maximum(n - RUN + 1, 0), np.concatenate(hashes)


def runs_of(text: str) -> Column:
    """``struct<n_words, runs>``: the text's number of words and the hashes of all its runs in order."""

    @text_udf("struct<n_words: bigint, runs: array<bigint>>")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            n, runs, hashes = run_hashes(texts)
            ends = pa.array(np.concatenate([[0], np.cumsum(runs)]), pa.int32())
            yield pa.StructArray.from_arrays([pa.array(n), pa.ListArray.from_arrays(ends, pa.array(hashes))],
                                             ["n_words", "runs"])

    return compute(F.col(text))


def notice_places(spark: SparkSession, notices: tuple[Notice, ...]) -> DataFrame:
    """One row per run of each notice: its hash, place, and what the notice asks for."""
    rows = []
    for i, notice in enumerate(notices):
        _, (runs,), hashes = run_hashes(pa.array([notice.words]))
        if not runs:
            raise ValueError(f"a notice needs at least {RUN} words: {notice.words!r}")
        rows += [(int(h), i, j, int(runs), notice.label, notice.phrase,
                  1.0 if notice.phrase else notice.least_share) for j, h in enumerate(hashes)]
    return spark.createDataFrame(rows, "run long, notice int, place int, runs int, label string, "
                                       "phrase boolean, least_share double")


def rising(places: Column) -> Column:
    """Length of the longest part of a list, gaps allowed, in which each number is larger than the one before.

    Of all rising parts of a length only the least last number matters; the
    next number takes the place of the first that is not smaller.
    """
    def add(ends: Column, p: Column) -> Column:
        return F.concat(F.filter(ends, lambda e: e < p), F.array(p), F.slice(F.filter(ends, lambda e: e >= p), F.lit(2), F.size(ends) + 1))

    return F.size(F.aggregate(places, F.array().cast("array<int>"), add))


def license_spans(docs: DataFrame, key: str, text: str = "text", notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_words`` and ``spans`` of the whole text.

    ``spans`` lists the notices found by first word: ``struct<first_word,
    last_word, label, phrase, share>``, where ``share`` is the part of the
    notice's runs that stand in the span.  It is empty where nothing is found,
    also for a null text.  Repeated rows and null keys are kept.
    """
    # Each document also carries one row that names no run, so that it stays when nothing is found.
    text_id = F.xxhash64(F.lit("text"), text)
    runs = (docs.select(F.col(key).alias("key"), text_id.alias("text_id"), runs_of(text).alias("found"))
            .select("key", "text_id", "found.n_words", F.posexplode_outer(
                F.concat(F.array(F.lit(None).cast("long")), "found.runs")).alias("at", "run")))
    about = ["runs", "label", "phrase", "least_share"]
    whole = F.col("phrase") | (F.col("least_share") >= 1)
    places = notice_places(docs.sparkSession, notices)
    marks = places.limit(0).unionByName(docs.sparkSession.createDataFrame([(None,) * 7], places.schema))
    hits = (runs.join(F.broadcast(places.union(marks)), runs["run"].eqNullSafe(places["run"]))
            .select("key", "text_id", "n_words", (F.col("at") - 1 - F.col("place")).alias("diagonal"),
                    "notice", "place", *about)
            .repartition("key", "text_id"))
    row = ["key", "text_id", "n_words"]
    votes = hits.groupBy(*row, "notice", *about, "diagonal").agg(
        F.count("*").alias("copies"), F.collect_set("place").alias("places"))
    along = Window.partitionBy("key", "text_id", "notice").orderBy("diagonal")
    apart = F.coalesce(whole | (F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT), F.lit(True))
    spans = (votes.withColumn("span", F.sum(apart.cast("int")).over(along))
             .groupBy(*row, "notice", *about, "span")
             .agg(F.max("copies").alias("copies"), F.flatten(F.collect_list(F.transform("places", lambda p: F.struct(
                 (F.col("diagonal") + p).alias("at"), (-p).alias("back"))))).alias("met"),
                  F.min(F.col("diagonal") + F.array_min("places")).alias("first_word"),
                  F.max(F.col("diagonal") + F.array_max("places") + RUN - 1).alias("last_word"))
             .withColumn("share", rising(F.transform(F.array_sort("met"), lambda m: -m["back"])) / F.col("runs")))
    counts = F.col("share") >= F.col("least_share")
    span = F.struct("first_word", "last_word", "label", "phrase", "share")
    found = spans.groupBy(*row).agg(
        F.max(F.when(F.col("notice").isNull(), F.col("copies"))).alias("copies"),
        F.sort_array(F.collect_list(F.when(F.col("notice").isNotNull() & counts, span))).alias("spans"))
    return (found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(F.col("key").alias(key), "n_words", "spans"))
