"""Token counts of whole texts, as a tokenizer's own library gives them.

A huge text is encoded in overlapping chunks.  A chunk that begins or ends
inside a word has wrong tokens there, but as soon as both chunks begin words at
the same places, all that follows is the same in both, and in the whole text:
the counts are spliced there.  Where an overlap shows no such place it is
widened.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from traceframe.llm.words import text_udf

CHUNK = 16_384              # characters encoded at once
OVERLAP = 512               # characters that neighbouring chunks share at first
AGREEING = 3                # words in a row that have to begin alike in both chunks
#: A worker keeps counts of pieces of text up to this length, and starts anew when it knows so many.
KNOWN_CHARS, MOST_KNOWN = 64, 400_000


class TokenCounter:
    """Counts tokens with the tokenizer that ``spec``, the text of its JSON file, describes."""

    def __init__(self, spec: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Vocabularies that mark the ends of words drop the blanks between them, so what stands between blanks can be
        # encoded on its own, and only once.
        self.drops_blanks = bool(json.loads(spec)["model"].get("end_of_word_suffix"))
        self.known: dict[str, int] = {}
        self.chunk, self.overlap = chunk, overlap

    def words(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Where each word begins, in characters, and its number of tokens."""
        if self.drops_blanks:
            pieces = text.replace("\n", " ").split(" ")
            counts = self.counts(pieces)
            return np.append(0, np.cumsum([len(p) + 1 for p in pieces[:-1]])).astype(np.int64), np.array(counts)
        found = self.tokenizer.encode(text, add_special_tokens=False)
        if not found.ids:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        word = [-i - 1 if w is None else w for i, w in enumerate(found.word_ids)]
        first = np.flatnonzero(np.diff(word, prepend=word[0] - 1))
        return np.array([found.offsets[i][0] for i in first]), np.diff(first, append=len(word))

    def counts(self, pieces: list[str]) -> list[int]:
        """Number of tokens of each piece."""
        if len(self.known) > MOST_KNOWN:
            self.known.clear()
        long = {}
        if new := [p for p in set(pieces) if p not in self.known]:
            for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                (self.known if len(piece) <= KNOWN_CHARS else long)[piece] = len(found)
        if long:
            return [long[p] if p in long else self.known[p] for p in pieces]
        return list(map(self.known.__getitem__, pieces))

    def count(self, text: str) -> int:
        """Number of tokens of the whole text."""
        if len(text) <= self.chunk:
            if self.drops_blanks:
                return sum(self.counts(text.replace("\n", " ").split(" ")))
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        total, counted = 0, 0               # tokens so far, and the place up to which they reach
        begin, end = 0, self.chunk
        starts, tokens = self.words(text[:end])
        while end < len(text):
            overlap, place = self.overlap, None
            while place is None and overlap < end - begin and len(starts) > AGREEING + 1:
                after = end - overlap
                more, more_tokens = self.words(text[after:after + self.chunk + overlap])
                place = common_start(starts, tokens, more + after, more_tokens)
                overlap *= 2
            if place is None:               # not even the whole chunk aligns: encode it again with as much again
                end = min(len(text), 2 * end - begin)
                starts, tokens = self.words(text[begin:end])
                starts = starts + begin
                continue
            total += int(tokens[(starts >= counted) & (starts < place)].sum())
            counted, begin, end = place, after, min(len(text), after + self.chunk + overlap // 2)
            starts, tokens = more + after, more_tokens
        return total + int(tokens[starts >= counted].sum())


def common_start(left: np.ndarray, left_tokens: np.ndarray, right: np.ndarray, right_tokens: np.ndarray) -> int | None:
    """First place from which ``AGREEING`` words begin alike and have as many tokens in both chunks.

    The first words of the right chunk and the last of the left one may be cut
    and don't count.
    """
    left, left_tokens, right, right_tokens = left[:-2], left_tokens[:-2], right[1:], right_tokens[1:]
    _, i, j = np.intersect1d(left, right, return_indices=True)
    fits = (i + AGREEING <= len(left)) & (j + AGREEING <= len(right))
    i, j = i[fits], j[fits]
    same = np.ones(len(i), bool)
    for k in range(AGREEING):
        same &= (left[i + k] == right[j + k]) & (left_tokens[i + k] == right_tokens[j + k])
    return int(left[i[same][0]]) if same.any() else None


@lru_cache(maxsize=2)
def token_counter(spec: str) -> TokenCounter:
    """The counter of a tokenizer, made once in each worker."""
    return TokenCounter(spec)


def with_token_count(docs: DataFrame, tokenizer_file: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the column ``into``: tokens of the whole text by the library's defaults, without added ones.

    Special strings inside a text count as one token each; a null text has
    none.  A column named ``into`` is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    @text_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = token_counter(spec.value)
        for texts in batches:
            yield pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return docs.withColumn(into, count(F.col(text)))
