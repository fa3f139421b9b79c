"""Words of UTF-8 text, found and hashed for whole Arrow batches at once.

A word is a longest run of ASCII digits, ASCII letters and non-ASCII
characters, after A-Z are lower-cased.  Every byte of a non-ASCII character is
128 or more, so words can be found byte by byte, without decoding the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True

#: Bytes of text worked on at a time; a longer text is worked on alone.
BLOCK_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


#: Texts handed to a Python worker at a time, where the session keeps Spark's default of ten thousand rows, and their bytes.
BATCH_ROWS, BATCH_BYTES = 1000, "16m"


def text_udf(kind: str):
    """``arrow_udf`` for functions of texts, which are long: batches are kept small, so that workers stay small."""
    conf = SparkSession.active().conf
    if conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10000":
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return F.arrow_udf(kind)


@dataclass
class Words:
    """Words of a block of texts; positions are bytes of ``data``, which holds the lower-cased texts end to end."""

    data: np.ndarray    # uint8
    bounds: np.ndarray  # text i is data[bounds[i]:bounds[i + 1]]
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray    # index of the text that each word stands in
    first: np.ndarray   # text i has words first[i] to first[i + 1]

    @property
    def count(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end and the position where each text begins, without copying; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(bounds[-1] - bounds[0])
    if not size:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8, size, int(bounds[0])), bounds - bounds[0]


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``utf8`` of consecutive runs of texts of at most ``limit`` bytes together, or of one longer text."""
    data, bounds = utf8(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + limit, "right")) - 1)
        yield data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i]
        i = j


def find_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Words of the texts that ``data`` holds end to end."""
    data = LOWER[data]
    inside = IN_WORD[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    begins = bounds[:-1][np.diff(bounds) > 0]
    opens[begins] = inside[begins]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[bounds[1:][np.diff(bounds) > 0] - 1] = inside[bounds[1:][np.diff(bounds) > 0] - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(start, bounds)
    return Words(data, bounds, start, end, np.repeat(np.arange(len(bounds) - 1), np.diff(first)), first)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every bit of the result depends on every bit of the input."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, kept for blocks of the usual size."""
    if len(_powers[0]) >= n:
        return _powers[0][:n], _powers[1][:n]
    out = []
    for base in (_MULTIPLIER, _INVERSE):
        p = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    if n <= BLOCK_BYTES + 1:
        _powers[:] = out
    return out[0][:n], out[1][:n]


def hash_words(w: Words) -> np.ndarray:
    """A 64-bit hash of each word, from running sums of byte codes times powers of a fixed multiplier."""
    if not len(w.start):
        return np.zeros(0, np.uint64)
    up, down = _powers_to(len(w.data) + 1)
    sums = np.zeros(len(w.data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[w.data] * up[:-1], out=sums[1:])
    return mix((sums[w.end] - sums[w.start]) * down[w.start])


def hash_runs(w: Words, words: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``k`` words of a text, and the index of each run's first word."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.zeros(n, np.uint64)
    for j in range(k):
        h = (h + words[j:j + n]) * _MULTIPLIER
        h ^= h >> np.uint64(29)
    at = np.flatnonzero(w.text[:n] == w.text[k - 1:])
    return mix(h[at]), at
