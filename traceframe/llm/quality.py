"""Quality classifier: gradient-boosted trees over statistics of whole documents.

Trees are grown in numpy on histograms of binned statistics of a bounded
labelled sample, and kept as flat arrays of split features, thresholds and
leaf values, so that a batch of documents walks down all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traceframe.llm.sampling import collected, labelled_sample
from traceframe.llm.words import blocks, find_words, hash_runs, hash_words, text_udf

TRAINING_TEXTS = 12_000     # most texts to train on
BINS = 64
DEPTH = 4

#: Groups of byte values whose share of the text is a statistic.
BYTE_GROUPS = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "blank": [9, 32],
               "line_end": [10, 13], "stop": b".?", "comma": b",;:", "exclamation": b"!", "bar": b"|",
               "quote": b"\"'()[]", "other_sign": b"#$%&*+-/<=>@\\^_`{}~", "non_ascii": range(128, 256)}
STATISTICS = [*BYTE_GROUPS, "log_bytes", "log_words", "word_bytes", "distinct_words", "distinct_runs",
              "same_as_last", "long_words", "one_byte_words", "words_per_line"]


def share_distinct(text: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Per text, distinct values by number of values; 1 without any."""
    order = np.lexsort((values, text)) if len(values) else np.zeros(0, np.int64)
    t, v = text[order], values[order]
    new = np.ones(len(t), bool)
    new[1:] = (t[1:] != t[:-1]) | (v[1:] != v[:-1])
    held = np.bincount(t, minlength=n)
    return np.where(held, np.bincount(t[new], minlength=n) / np.maximum(held, 1), 1.0)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; all 0 or 1 for an empty one."""
    group = np.full(256, len(BYTE_GROUPS), np.int64)
    for i, values in enumerate(BYTE_GROUPS.values()):
        group[list(values)] = i
    out = [np.zeros((0, len(STATISTICS)), np.float32)]
    for data, bounds in blocks(texts):
        n, sizes = len(bounds) - 1, np.diff(bounds)
        width = len(BYTE_GROUPS) + 1
        owner = np.repeat(np.arange(n) * width, sizes)
        counts = np.bincount(owner + group[data], minlength=n * width).reshape(n, width)
        w = find_words(data, bounds)
        hashes, words = hash_words(w), w.count
        runs, at = hash_runs(w, hashes, 3)
        length = w.end - w.start
        repeated = np.zeros(len(hashes), bool)
        repeated[1:] = (hashes[1:] == hashes[:-1]) & (w.text[1:] == w.text[:-1])
        per_word = lambda x: np.bincount(w.text, x, n) / np.maximum(words, 1)
        out.append(np.column_stack([
            counts[:, :-1] / np.maximum(sizes, 1)[:, None], np.log1p(sizes), np.log1p(words), per_word(length),
            share_distinct(w.text, hashes, n), share_distinct(w.text[at], runs, n), per_word(repeated),
            per_word(length > 12), per_word(length == 1),
            words / (1 + counts[:, list(BYTE_GROUPS).index("line_end")])]).astype(np.float32))
    return np.concatenate(out)


@dataclass
class QualityModel:
    """Complete binary trees, one per row: node i has children 2i + 1 and 2i + 2; ``leaves`` follow the last level."""

    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, threshold, leaves in zip(self.feature, self.threshold, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaves[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, trees: int = 60, rate: float = 0.2,
        smoothing: float = 2.0) -> QualityModel:
    """Boost ``trees`` trees of logistic loss; each level splits all its nodes on histograms of gradients."""
    n, columns = x.shape
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1])).astype(np.float32) for j in range(columns)]
    binned = np.stack([np.searchsorted(e, x[:, j], "left") for j, e in enumerate(edges)], 1)
    share = np.clip(np.average(y, weights=weight), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    total, inner, out = np.full(n, start), (1 << DEPTH) - 1, []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, curve = weight * (y - p), weight * p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf, np.float32)
        node = np.zeros(n, np.int64)
        for level in range(DEPTH):
            width, first = 1 << level, (1 << level) - 1
            best = np.full(width, 1e-9)
            split = np.full((width, 2), [0, BINS])
            for j in range(columns):
                cell = (node - first) * BINS + binned[:, j]
                g = np.bincount(cell, gradient, width * BINS).reshape(width, BINS)
                h = np.bincount(cell, curve, width * BINS).reshape(width, BINS)
                gl, hl = g.cumsum(1), h.cumsum(1)
                ga, ha = gl[:, -1:], hl[:, -1:]
                gain = gl ** 2 / (hl + smoothing) + (ga - gl) ** 2 / (ha - hl + smoothing) - ga ** 2 / (ha + smoothing)
                gain[:, len(edges[j]):] = 0
                at = gain.argmax(1)
                top = gain[np.arange(width), at]
                better = top > best
                best[better], split[better] = top[better], np.column_stack([np.full(width, j), at])[better]
            for k in range(width):
                j, at = split[k]
                if at < BINS:
                    feature[first + k], threshold[first + k] = j, edges[j][at]
            node = 2 * node + 1 + (x[np.arange(n), feature[node]] > threshold[node])
        leaf = node - inner
        leaves = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, curve, inner + 1) + smoothing)
        total += leaves[leaf]
        out.append((feature, threshold, leaves))
    return QualityModel(*(np.stack(a) for a in zip(*out)), start)


def statistics_of(text: str) -> Column:
    """The text's ``STATISTICS`` as an array."""

    @text_udf("array<float>")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            x = statistics(texts)
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))

    return compute(F.col(text))


def train_quality_model(docs: DataFrame, labelled: DataFrame, key: str, text: str, label: str,
                        size: int = TRAINING_TEXTS) -> QualityModel | None:
    """Fit a model on at most ``size`` documents that ``labelled`` names by ``key`` and labels 0 or 1.

    The sample holds about as many documents of each label; their weights
    restore the labels' real shares.  None if no document is labelled.
    """
    usable = labelled.where(F.col(label).isin(0, 1))
    shares = {r[0]: r[1] for r in usable.groupBy(label).count().collect()}
    rows = collected(labelled_sample(docs, usable, key, text, label, size), statistics_of("text").alias("statistics"))
    if not rows:
        return None
    y = np.array([r.label for r in rows], float)
    drawn = {v: max((y == v).sum(), 1) for v in shares}
    weight = np.array([shares[v] / drawn[v] for v in y]) * len(y) / sum(shares.values())
    return fit(np.array([r.statistics for r in rows], np.float32), y, weight)


def quality_of(model: QualityModel | None, text: str) -> Column:
    """Probability that the whole text has label 1; 0.5 without a model.  A null text counts as empty."""
    if model is None:
        return F.lit(0.5)

    @text_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.probability(statistics(texts)))

    return score(F.col(text))


def with_quality(docs: DataFrame, model: QualityModel | None, text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with the column ``into`` of :func:`quality_of`; a column of that name is replaced."""
    return docs.withColumn(into, quality_of(model, text))
