"""Words between blanks, and runs of them, hashed in memory that grows with the number of words only.

Blanks are the space and the characters from tab to carriage return.  Texts are
read in pieces of fixed length; a word that reaches over the end of a piece is
carried into the next, so one very long text or word needs no more room than
its hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from traceframe.llm.words import LOWER, mix, utf8

RUN = 5                     # words in a row that make one shingle
PIECE = 1 << 20             # bytes hashed at a time
#: Most texts, and bytes of text, handed to a Python worker at a time.
BATCH_ROWS, BATCH_BYTES = "1000", "16m"

BLANK = np.zeros(256, bool)
BLANK[[32, *range(9, 14)]] = True
_CODES = np.random.default_rng(12).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand texts to Python in small batches for the jobs that run inside, then restore the session's settings."""
    wanted = {"spark.sql.execution.arrow.maxRecordsPerBatch": BATCH_ROWS, "spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(PIECE + 1, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def word_hashes(data: np.ndarray, bounds: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and the index of each text's first word; A-Z count as a-z if ``lower``.

    Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``.
    """
    up, down = _powers()
    sums, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    held = None             # sum, length and start of a word that reaches the end of the piece before
    for at in range(0, len(data), PIECE):
        piece = data[at:at + PIECE]
        piece = LOWER[piece] if lower else piece
        inside = np.append(~BLANK[piece], False)
        begins = np.zeros(len(inside), bool)
        begins[bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, at + len(piece))] - at] = True
        opens = inside & (begins | ~np.append(False, inside[:-1]))
        closes = np.append(False, inside[:-1]) & (begins | ~inside)
        start, end = np.flatnonzero(opens), np.flatnonzero(closes)
        total = np.append(np.uint64(0), np.cumsum(_CODES[piece] * up[:len(piece)]))
        word, length = (total[end] - total[start]) * down[start], end - start
        start = start + at
        if held is not None and inside[0] and not begins[0]:
            word[:1] = held[0] + np.uint64(pow(_BASE, held[1], 1 << 64)) * word[:1]
            length[0] += held[1]
            start[0] = held[2]
        elif held is not None:
            word, length, start = np.append(held[0], word), np.append(held[1], length), np.append(held[2], start)
        held = None
        if inside[len(piece) - 1]:
            held = word[-1:], int(length[-1]), int(start[-1])
            word, start = word[:-1], start[:-1]
        sums.append(word)
        starts.append(start)
    if held is not None:
        sums.append(held[0])
        starts.append(np.array([held[2]], np.int64))
    return mix(np.concatenate(sums)), np.searchsorted(np.concatenate(starts), bounds)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct runs of five lower-cased words of each text, hashed and ascending.

    A text of fewer words has its whole sequence as its only run, a text
    without words has none.
    """
    words, first = word_hashes(*utf8(texts), lower=True)
    runs = np.full(max(len(words) - RUN + 1, 0), RUN, np.uint64)
    for j in range(RUN):
        runs = _follow(runs, words[j:j + len(runs)])
    runs = mix(runs)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= RUN:
            yield np.unique(runs[a:b - RUN + 1])
        elif b > a:
            run = np.array([b - a], np.uint64)
            for word in words[a:b]:
                run = _follow(run, word)
            yield mix(run)
        else:
            yield runs[:0]


def _follow(run: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of runs with one more word each."""
    run = (run + word) * np.uint64(_BASE)
    return run ^ (run >> np.uint64(29))
