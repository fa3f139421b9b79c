"""Language, quality and toxicity models: held-out accuracy on sample documents, odd rows and exact segments."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from corpora import ODD, odd_documents
from traceframe.llm import jobs, language, quality, toxicity


def test_language_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    right = jobs.language_id(spark, root).where("held_out").join(truth, "doc_id").agg(
        F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_quality_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{root}/labels.parquet")
    right = jobs.quality_scores(spark, root).where("held_out").join(truth, "doc_id").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_toxicity_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    truth = spark.read.parquet(f"{root}/labels.parquet")
    got = jobs.toxicity_scores(spark, root).where("held_out").join(truth, "doc_id").groupBy("toxic", "predicted").count().collect()
    count = {(r.toxic, r.predicted): r["count"] for r in got}
    assert count[1, 1] > 0.85 * (count[1, 1] + count.get((1, 0), 0))
    assert count.get((0, 1), 0) < 0.02 * count[0, 0]


def test_odd_rows_and_missing_labels(spark):
    docs = odd_documents(spark, [(50 + i, t) for i, t in enumerate(["good day to you all"] * 9 + ["bad bad bad day"] * 9)])
    labels = spark.createDataFrame([(50 + i, int(i < 9), int(i >= 9)) for i in range(18)] + [(None, 1, 1), (4, None, None)],
                                   "doc_id long, quality int, toxic int")
    none = labels.where("false")
    for given in (labels, none):
        q = quality.train_quality_model(docs, given, "doc_id", "text", "quality")
        t = toxicity.train_toxicity_model(docs, given, "doc_id", "text", "toxic")
        got = toxicity.with_toxicity(quality.with_quality(docs, q, into="_key"), t, into="score").select("score.score", "_key").collect()
        assert len(got) == len(ODD) + 18 and all(0 <= v <= 1 for r in got for v in r)
    spoken = docs.withColumn("lang", F.when(F.col("doc_id") >= 50, F.lit("en")))
    model = language.train_language_model(spoken, spoken, "doc_id", "text", "lang")
    got = {r.doc_id: r.score.language for r in language.with_language(docs, model, into="score").collect()}
    assert got[1] == got[2] == got[3] == "und" and got[4] == got[6] == "en"
    assert language.train_language_model(docs, spoken.where("false"), "doc_id", "text", "lang") is None


def test_segments_are_the_maximal_ones():
    """Against the definition: take the best segment, then go on in what is left on both sides of it."""
    def best_first(scores, first):
        if not any(s > 0 for s in scores):
            return []
        sums = list(itertools.accumulate(scores, initial=0))
        a, b = max(itertools.combinations(range(len(sums)), 2), key=lambda p: (sums[p[1]] - sums[p[0]], p[0] - p[1]))
        return [*best_first(scores[:a], first), (first + a, first + b - 1, sums[b] - sums[a]), *best_first(scores[b:], first + b)]

    r = random.Random(3)
    for _ in range(200):
        scores = np.array([r.choice([-7, -3, -1, 2, 5]) + r.random() / 8 for _ in range(r.randrange(1, 25))])
        sums = np.concatenate([[0], np.cumsum(scores)])
        hits = np.flatnonzero(scores > 0)
        got = toxicity.maximal_segments(hits, sums[hits], sums[hits + 1])
        want = best_first(scores.tolist(), 0)
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert np.allclose([g[2] for g in got], [w[2] for w in want])


def test_words_are_counted_with_their_neighbours(spark):
    texts = [None, "", "One", "one two", "two one TWO", "one", "..."]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string").coalesce(1)
    got = {r.doc_id: r.found for r in docs.select("doc_id", toxicity.words_in_context("text").alias("found")).collect()}
    assert [len(got[i]) for i in range(len(texts))] == [0, 0, 1, 2, 3, 1, 0]
    one, two = (f.word for f in got[3])
    assert [f.word for f in got[4]] == [two, one, two] and got[2] == got[5]
    assert len({f.context for i in (2, 3, 4) for f in got[i]}) == 5     # "one two" ends two of the texts
