"""Language identification with a convolutional network over bytes.

Filters of two, three and four bytes slide over fixed-length windows of the
lower-cased UTF-8 text; each filter keeps its strongest response in the window
(max pooling), and a softmax layer turns these into language probabilities.
The network is trained in numpy on a bounded sample of labelled texts.  All
windows of a text are scored and their logits averaged, so a text's length is
not limited.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traceframe.llm.sampling import labelled_sample
from traceframe.llm.words import LOWER, blocks, text_udf, utf8

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8                 # of each width
TRAINING_TEXTS = 4000       # most texts to train on
TRAINING_PIECES = 6000      # most pieces to train on, drawn from all over these texts
PIECE_CHARS = 2048
WINDOWS_AT_ONCE = 128
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``filters[width][offset]`` is the weight of each byte value for each filter."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that cover each text, one per column, and the index of their texts.

    The last window of a text ends with the text; a text shorter than a window
    is filled up with blanks, and an empty text has no window.
    """
    sizes = np.diff(bounds)
    per_text = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    start = np.minimum(nth * WINDOW, np.maximum(sizes[text] - WINDOW, 0)) + bounds[:-1][text]
    at = np.arange(WINDOW)[:, None] + start
    past = at >= bounds[1:][text]
    at[past] = 0
    bytes_ = LOWER[data[at]] if len(text) else np.zeros((WINDOW, 0), np.uint8)
    bytes_[past] = 32
    return bytes_, text


class Scorer:
    """Applies a model; weights of neighbouring bytes are added up beforehand, in one table over byte pairs."""

    def __init__(self, m: LanguageModel):
        self.model = m
        pair = lambda a, b: (a[:, None] + b[None]).reshape(1 << 16, -1)
        two, three, four = (m.filters[w] for w in WIDTHS)
        self.pairs = np.concatenate([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])], 1)
        self.third, self.last_pair = three[2], pair(four[2], four[3])

    def logits(self, x: np.ndarray) -> np.ndarray:
        """Logits of each window (column of ``x``)."""
        out, n = [], FILTERS
        for i in range(0, x.shape[1], WINDOWS_AT_ONCE):
            b = x[:, i:i + WINDOWS_AT_ONCE]
            code = (b[:-1].astype(np.uint16) << 8) | b[1:]
            first = self.pairs[code]
            pooled = np.concatenate([
                first[..., :n].max(0),
                (first[:-1, :, n:2 * n] + self.third[b[2:]]).max(0),
                (first[:-2, :, 2 * n:] + self.last_pair[code[2:]]).max(0)], 1)
            out.append(np.maximum(pooled + self.model.bias, 0) @ self.model.out + self.model.out_bias)
        return np.concatenate(out) if out else np.zeros((0, len(self.model.languages)), np.float32)

    def probabilities(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Softmax of each text's mean logits."""
        x, text = windows(data, bounds)
        logits = self.logits(x)
        n = len(bounds) - 1
        held = np.bincount(text, minlength=n)
        mean = np.stack([np.bincount(text, logits[:, j], n) for j in range(logits.shape[1])], 1) / np.maximum(held, 1)[:, None]
        e = np.exp(mean - mean.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)


def fit(texts: list[str], labels: list[str], epochs: int = 3, batch: int = 64, rate: float = 0.01) -> LanguageModel:
    """Train the network on windows of ``texts`` with Adam; the same input gives the same model."""
    languages = sorted(set(labels))
    x, text = windows(*utf8(pa.array(texts)))
    y = np.array([languages.index(v) for v in labels])[text]
    rng = np.random.default_rng(11)
    total = FILTERS * len(WIDTHS)
    params = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    params += [np.zeros(total, np.float32), rng.normal(0, 0.2, (total, len(languages))).astype(np.float32),
               np.zeros(len(languages), np.float32)]
    mean, square, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    lanes = np.arange(FILTERS)
    for _ in range(epochs):
        order = rng.permutation(x.shape[1])
        for i in range(0, len(order), batch):
            b, target = x[:, order[i:i + batch]], y[order[i:i + batch]]
            n = b.shape[1]
            pooled, best = [], []
            for w, p in zip(WIDTHS, params):
                response = sum(p[j][b[j:WINDOW - w + 1 + j]] for j in range(w))
                best.append(response.argmax(0))
                pooled.append(np.take_along_axis(response, best[-1][None], 0)[0])
            hidden = np.maximum(np.concatenate(pooled, 1) + params[3], 0)
            z = hidden @ params[4] + params[5]
            p = np.exp(z - z.max(1, keepdims=True))
            error = p / p.sum(1, keepdims=True)
            error[np.arange(n), target] -= 1
            error /= n
            back = (error @ params[4].T) * (hidden > 0)
            grads = []
            for k, w in enumerate(WIDTHS):
                g = np.zeros_like(params[k])
                share = back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(w):
                    np.add.at(g[j], (b[best[k] + j, np.arange(n)[:, None]], lanes), share)
                grads.append(g)
            grads += [back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for q, g, m, s in zip(params, grads, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                q -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return LanguageModel(languages, dict(zip(WIDTHS, params)), *params[3:])


def train_language_model(docs: DataFrame, labelled: DataFrame, key: str, text: str, language: str,
                         size: int = TRAINING_TEXTS) -> LanguageModel | None:
    """Fit a model on the texts of at most ``size`` rows of ``labelled``, which names documents by ``key``.

    The whole texts are cut into pieces, of which a pseudo-random choice is
    learned if they are more than ``TRAINING_PIECES``.  None if no piece has a letter.
    """
    usable = labelled_sample(docs, labelled, key, text, language, size)
    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(PIECE_CHARS))
    pieces = (usable.select("_key", F.col("_label").cast("string").alias("label"), "text", F.explode(starts).alias("start"))
              .select("_key", "label", "start", F.substring("text", F.col("start"), F.lit(PIECE_CHARS)).alias("piece"))
              .where(F.col("piece").rlike(r"\p{L}")).distinct())
    rows = pieces.orderBy(F.xxhash64("_key", "start"), "label", "piece").limit(TRAINING_PIECES).collect()
    return fit([r.piece for r in rows], [r.label for r in rows]) if rows else None


def language_of(model: LanguageModel | None, text: str) -> Column:
    """``struct<language, score>`` of the whole text: the likeliest language of the model and its probability.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text without a model.
    """
    unknown = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @text_udf("struct<language: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(model)
        names = pa.array(model.languages)
        for texts in batches:
            p = np.concatenate([np.zeros((0, len(names))), *(scorer.probabilities(*b) for b in blocks(texts))])
            yield pa.StructArray.from_arrays([names.take(pa.array(p.argmax(1))), pa.array(p.max(1).astype(float))],
                                             ["language", "score"])

    return F.when(F.col(text).rlike(r"\p{L}"), predict(F.col(text))).otherwise(unknown)


def with_language(docs: DataFrame, model: LanguageModel | None, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with the struct column ``into`` of :func:`language_of`; a column of that name is replaced."""
    return docs.withColumn(into, language_of(model, text))
