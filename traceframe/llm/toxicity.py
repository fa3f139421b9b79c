"""Toxic passages: maximum-scoring segments of word log-odds.

Each word that a labelled sample ties to toxic texts scores its log-odds under
a Dirichlet prior; every other word scores slightly below zero.  A linear scan
finds all maximal segments of a text, that is every passage whose words speak
for toxicity more than those around it.  How often chance gives a segment as
good follows an extreme-value law, which makes segments of short and long
texts comparable and turns a text's passages into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traceframe.llm.sampling import collected, labelled_sample
from traceframe.llm.words import blocks, find_words, hash_words, mix, text_udf

TRAINING_TEXTS = 12_000     # most texts to train on
PRIOR_SHARE = 0.05          # weight of the prior, as a share of the counted words
LEAST_Z = 3.0               # log-odds count if so many standard errors above zero,
LEAST_LOG_ODDS = 1.0        # and at least this high
CHANCE = 0.01               # a passage is significant if chance gives fewer than this many per text

Segment = tuple[int, int, float]


@dataclass
class ToxicityModel:
    terms: np.ndarray       # sorted hashes of the words that carry a score
    scores: np.ndarray
    other: float            # score of any other word, below zero
    slope: float = 1.0
    offset: float = 0.0


def maximal_segments(at: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[Segment]:
    """All maximal scoring segments ``(first, last, score)`` of one text, in order.

    ``at`` holds the positions of its positively scored words, ``left`` and
    ``right`` the sum of all scores before and after each of them.  Each word
    opens a segment; it is merged with earlier ones as long as that makes a
    better one, so each is looked at a constant number of times on average.
    """
    found: list[list] = []   # first word, last word, sum before, sum after, last segment with a smaller sum before
    for i, low, high in zip(at.tolist(), left.tolist(), right.tolist()):
        new = [i, i, low, high, -1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j = found[j][4]
            if j < 0 or found[j][3] >= new[3]:
                new[4] = j
                found.append(new)
                break
            new = [found[j][0], new[1], found[j][2], new[3], -1]
            del found[j:]
    return [(a, b, high - low) for a, b, low, high, _ in found]


def passages(model: ToxicityModel, texts: pa.Array) -> Iterator[tuple[int, list[Segment]]]:
    """Number of words and all maximal segments of each text."""
    for data, bounds in blocks(texts):
        w = find_words(data, bounds)
        hashes = hash_words(w)
        score = np.full(len(hashes), model.other)
        if len(model.terms):
            place = np.minimum(np.searchsorted(model.terms, hashes), len(model.terms) - 1)
            known = model.terms[place] == hashes
            score[known] = model.scores[place[known]]
        sums = np.concatenate([[0.0], np.cumsum(score)])
        hits = np.flatnonzero(score > 0)
        cut = np.searchsorted(hits, w.first)
        for i, n in enumerate(w.count.tolist()):
            own = hits[cut[i]:cut[i + 1]]
            yield n, maximal_segments(own - w.first[i], sums[own], sums[own + 1]) if len(own) else []


def surprise(words: int, segments: list[Segment]) -> float:
    """Natural log of how rarely chance gives passages as good as the significant ones; 0 if it often does.

    Scores are log-likelihood ratios, so chance gives a text of n words about
    n * exp(-s) segments of score s or more.
    """
    return sum(max(0.0, s - np.log(words)) for _, _, s in segments)


def log_odds(counts: DataFrame) -> DataFrame:
    """``z`` and both shares of each word from its ``toxic`` and ``clean`` counts; the prior is the whole sample."""
    totals = counts.agg(F.sum("toxic").alias("all_toxic"), F.sum("clean").alias("all_clean")).first()
    a, b = float(totals[0] or 0), float(totals[1] or 0)
    prior, all_prior = (F.col("toxic") + F.col("clean")) * PRIOR_SHARE, (a + b) * PRIOR_SHARE
    odds = lambda n, total: F.log((n + prior) / (total + all_prior - n - prior))
    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    return (counts.withColumn("delta", odds(F.col("toxic"), a) - odds(F.col("clean"), b))
            .withColumn("z", F.col("delta") / error)
            .withColumn("share_toxic", F.col("toxic") / max(a, 1.0)).withColumn("share_clean", F.col("clean") / max(b, 1.0)))


def words_in_context(text: str) -> Column:
    """Hashes of every word, and of it with its neighbours, as an array of structs; 0 stands beyond both ends of a text."""

    @text_udf("array<struct<word: bigint, context: bigint>>")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, words, contexts = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for data, bounds in blocks(texts):
                w = find_words(data, bounds)
                hashes = hash_words(w)
                before, after, filled = np.roll(hashes, 1), np.roll(hashes, -1), w.count > 0
                before[w.first[:-1][filled]] = 0
                after[w.first[1:][filled] - 1] = 0
                counts.append(w.count)
                words.append(hashes.view(np.int64))
                contexts.append(mix(mix(mix(before) + hashes) + after).view(np.int64))
            both = pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (words, contexts)], ["word", "context"])
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), both)

    return compute(F.col(text))


def train_toxicity_model(docs: DataFrame, labelled: DataFrame, key: str, text: str, label: str,
                         size: int = TRAINING_TEXTS) -> ToxicityModel | None:
    """Fit a model on at most ``size`` documents that ``labelled`` names by ``key`` and labels 0 or 1.

    Words are counted by Spark, once for each pair of neighbours, so that
    copied texts don't count again and again; those that toxic texts clearly
    prefer reach the model.  None if no document is labelled.
    """
    usable = labelled.where(F.col(label).isin(0, 1))
    shares = {r[0]: r[1] for r in usable.groupBy(label).count().collect()}
    sample = labelled_sample(docs, usable, key, text, label, size)
    if not shares:
        return None
    counts = (sample.select("_label", F.inline(words_in_context("text"))).distinct().groupBy("word")
              .agg(F.sum("_label").cast("double").alias("toxic"), F.sum(1 - F.col("_label")).cast("double").alias("clean")))
    terms = log_odds(counts).where((F.col("z") >= LEAST_Z) & (F.col("delta") >= LEAST_LOG_ODDS)).select("word", "delta", "share_toxic", "share_clean").collect()
    hashes = np.array([r.word for r in terms], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    rest = lambda name: 1 - min(0.99, sum(r[name] for r in terms))
    model = ToxicityModel(hashes[order], np.array([r.delta for r in terms])[order],
                          min(-0.005, float(np.log(rest("share_toxic") / rest("share_clean")))))
    rows = collected(sample, _measured(model, "text").alias("measured"))
    if not rows:
        return None
    y = np.array([r.label for r in rows], float)
    weight = np.array([shares[v] / max((y == v).sum(), 1) for v in y])
    model.slope, model.offset = calibrate(np.array([r.measured.surprise for r in rows]), y, weight / weight.sum())
    return model


def calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope (not negative) and offset of a logistic curve through labelled values, by Newton's method."""
    z = np.column_stack([np.log1p(x), np.ones(len(x))])
    b = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ b))
        ridge = 1e-4 * np.array([1.0, 0.1])
        h = (z * (weight * p * (1 - p))[:, None]).T @ z + np.diag(ridge)
        step = np.linalg.solve(h, z.T @ (weight * (y - p)) - ridge * b)
        b += np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return max(0.0, float(b[0])), float(b[1])


def _measured(model: ToxicityModel, text: str) -> Column:
    @text_udf("struct<surprise: double, passages: array<struct<first_word: int, last_word: int, score: double>>>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        passage = pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())])
        for texts in batches:
            surprises, kept = [], []
            for n, segments in passages(model, texts):
                surprises.append(surprise(n, segments))
                kept.append([s for s in segments if n * np.exp(-s[2]) < CHANCE])
            ends = np.concatenate([[0], np.cumsum([len(k) for k in kept])])
            flat = pa.array([dict(zip(("first_word", "last_word", "score"), s)) for k in kept for s in k], passage)
            yield pa.StructArray.from_arrays([pa.array(surprises, pa.float64()),
                                              pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)],
                                             ["surprise", "passages"])

    return measure(F.col(text))


def toxicity_of(model: ToxicityModel | None, text: str) -> Column:
    """``struct<score, passages>`` of the whole text.

    ``score`` is the probability that the text is toxic, and ``passages`` lists
    its significant toxic passages by the numbers of their first and last
    words.  A null text counts as empty; without a model every score is 0.
    """
    if model is None:
        none = F.array().cast("array<struct<first_word: int, last_word: int, score: double>>")
        return F.struct(F.lit(0.0).alias("score"), none.alias("passages"))
    found = _measured(model, text)
    score = 1 / (1 + F.exp(-(F.log1p(found["surprise"]) * model.slope + model.offset)))
    return F.struct(score.alias("score"), found["passages"].alias("passages"))


def with_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with the struct column ``into`` of :func:`toxicity_of`; a column of that name is replaced."""
    return docs.withColumn(into, toxicity_of(model, text))
