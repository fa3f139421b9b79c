"""Byte-pair encoding and decoding with a public vocabulary, without its library.

Works with vocabularies whose words end in a suffix and whose text is
lower-cased and split at white space, as their JSON file states.  New words of
a batch are encoded together: an index maps each mergeable pair to all places
where it occurs, ranks are applied in ascending order, each to all its places,
and only the lists of neighbouring pairs are updated.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traceframe.llm.words import LOWER, blocks, text_udf, utf8

#: A worker keeps what it has encoded, and starts anew when it knows so many pieces of text.
MOST_KNOWN = 300_000
#: Bytes of text encoded together, or one longer text.
BATCH_BYTES = 4 << 20


# Kinds of bytes for cutting texts into pieces: letters, signs that always part from letters, and apostrophes,
# which do so only after a letter; everything else is left to the vocabulary's own pattern.
_LETTER, _SIGN, _APOSTROPHE = 1, 2, 3
_KIND = np.zeros(256, np.uint8)
_KIND[33:127] = _SIGN
_KIND[48:58] = 0
_KIND[65:91] = _KIND[97:123] = _LETTER
_KIND[39] = _APOSTROPHE
_BLANKED = LOWER.copy()
_BLANKED[10] = 32


def pieces_of(data: np.ndarray, bounds: np.ndarray) -> list[list[str]]:
    """Each text cut at blanks, line ends and between letters and signs, A-Z lower-cased.

    The vocabulary's pattern never spans such a place, so pieces can be encoded
    on their own, and far fewer of them differ than of whole words with signs.
    """
    kind = _KIND[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
    kind[accented] = kind[accented + 1] = _LETTER   # U+00C0 to U+00FF but for the signs of times and division
    cut = np.zeros(len(data), bool)
    last, this = kind[:-1], kind[1:]
    cut[1:] = ((last == _LETTER) & (this >= _SIGN)) | ((last == _SIGN) & (this == _LETTER))
    places = np.flatnonzero(cut)
    at = np.concatenate([places, bounds[1:-1]])
    marks = np.concatenate([np.full(len(places), 32, np.uint8), np.full(len(bounds) - 2, 10, np.uint8)])
    return [t.split(" ") for t in np.insert(_BLANKED[data], at, marks).tobytes().decode().split("\n")]


def byte_letters() -> list[str]:
    """The printable character that stands for each byte value: itself where printable, else the next from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Merges:
    """Mergeable pairs of a vocabulary, by rank; a token's merges all rank after the one that makes it."""

    def __init__(self, pairs: list[tuple[int, int]], made: list[int]):
        self.left, self.right = (np.array(x, np.int64) for x in zip(*pairs))
        self.made = np.array(made, np.int64)
        born = np.full(max(self.left.max(), self.right.max(), self.made.max()) + 1, -1)
        born[self.made] = np.arange(len(pairs))
        if len(set(made)) < len(made) or (np.maximum(born[self.left], born[self.right]) >= np.arange(len(pairs))).any():
            raise ValueError("the merges are not in the order in which they were learned")
        keys = self.left << 32 | self.right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; -1 where it can't be merged."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], -1)


class PairIndex:
    """Symbols of many words in a row, and for each rank the places where its pair stands."""

    def __init__(self, merges: Merges, symbols: np.ndarray, starts: np.ndarray):
        self.merges, self.symbols, self.starts = merges, symbols, starts
        places = np.arange(len(symbols))
        self.before, self.after = places - 1, places + 1
        self.before[starts] = -1
        self.after[np.append(starts[1:], len(symbols)) - 1] = -1
        self.places: dict[int, list[int]] = {}
        self.active: list[int] = []
        self.add(places[self.after >= 0])

    def add(self, at: np.ndarray) -> None:
        """List the pairs that begin at these places, where they can be merged."""
        rank = self.merges.ranks(self.symbols[at], self.symbols[self.after[at]])
        order = np.argsort(rank, kind="stable")[np.count_nonzero(rank < 0):]
        found, begins = np.unique(rank[order], return_index=True)
        listed, cuts = at[order].tolist(), [*begins.tolist(), len(order)]
        for r, a, b in zip(found.tolist(), cuts, cuts[1:]):
            if r in self.places:
                self.places[r] += listed[a:b]
            else:
                self.places[r] = listed[a:b]
                heappush(self.active, r)

    def merge_all(self) -> None:
        """Apply ranks in ascending order, each to all places of its pair, until no pair is left."""
        symbols, before, after, merges = self.symbols, self.before, self.after, self.merges
        while self.active:
            rank = heappop(self.active)
            left, right = merges.left[rank], merges.right[rank]
            i = np.array(self.places.pop(rank))
            i = i[(symbols[i] == left) & (after[i] >= 0)]
            i = i[symbols[after[i]] == right]
            if left == right:  # in a row of equal symbols, pairs are taken from the left
                taken, free = -1, []
                for x in np.unique(i).tolist():
                    if x != taken:
                        free.append(x)
                        taken = after[x]
                i = np.array(free, np.int64)
            if not len(i):
                continue
            j = after[i]
            k = after[j]
            symbols[i], symbols[j], after[i] = merges.made[rank], -1, k
            inner = k >= 0
            before[k[inner]] = i[inner]
            ahead = before[i]
            self.add(np.concatenate([i[inner], ahead[ahead >= 0]]))

    def encoded(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word begins."""
        left = self.symbols >= 0
        return self.symbols[left], np.append(0, np.cumsum(left))[self.starts]


class WordBpe:
    """Encoder and decoder for the vocabulary that a tokenizer's JSON text describes."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        suffix = model["end_of_word_suffix"]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not suffix or kinds != ["NFC", "Replace", "Lowercase"] or spec["decoder"]:
            raise ValueError("not a vocabulary of lower-cased words with an end-of-word suffix")
        vocabulary = model["vocab"]
        letters = byte_letters()
        self.inner, self.final = (np.array([vocabulary[c + s] for c in letters]) for s in ("", suffix))
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        self.merges = Merges([(vocabulary[a], vocabulary[b]) for a, b in pairs], [vocabulary[a + b] for a, b in pairs])
        self.word = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        self.at_special = regex.compile("(" + "|".join(regex.escape(t.decode()) for t in self.special) + ")")
        self.token = dict.fromkeys(range(len(vocabulary)), "") | {i: t for t, i in vocabulary.items()}
        self.token |= {i: t.decode() for t, i in self.special.items()}
        self.pieces: dict[str, bytes] = {}

    def words_of(self, piece: str) -> list[str]:
        """Normalised words of a piece of text."""
        if piece.isascii():
            return [piece] if piece.isalpha() else self.word.findall(piece)
        piece = unicodedata.normalize("NFC", piece)
        # Letter by letter: a sigma at a word's end is lower-cased like any other.
        return self.word.findall(piece.lower() if "Σ" not in piece else "".join(c.lower() for c in piece))

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces that are not known yet."""
        split = {p: self.words_of(p) for p in pieces}
        new = list({w for words in split.values() for w in words})
        known: dict[str, bytes] = {}
        if new:
            raw = [w.encode() for w in new]
            ends = np.cumsum([len(b) for b in raw])
            data = np.frombuffer(b"".join(raw), np.uint8)
            symbols = self.inner[data]
            symbols[ends - 1] = self.final[data[ends - 1]]
            index = PairIndex(self.merges, symbols, np.append(0, ends[:-1]))
            index.merge_all()
            ids, starts = index.encoded()
            packed, cuts = ids.astype("<u4").tobytes(), [*(starts * 4).tolist(), len(ids) * 4]
            known.update((w, packed[a:b]) for w, a, b in zip(new, cuts, cuts[1:]))
        for p, words in split.items():
            self.pieces[p] = known[words[0]] if len(words) == 1 else b"".join(map(known.__getitem__, words))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null is empty."""
        for data, bounds in blocks(texts, BATCH_BYTES):
            if any(s in bytes(data) for s in self.special):
                yield from (self._with_special(bytes(data[a:b]).decode()) for a, b in zip(bounds[:-1], bounds[1:]))
            else:
                yield from self._without_special(data, bounds)

    def _with_special(self, text: str) -> bytes:
        """Ids of a text that may hold special strings, which stand as they are for one id each."""
        parts = self.at_special.split(text)
        ids = [i for part in parts[::2] for i in self._without_special(*utf8(pa.array([part])))]
        return ids[0] + b"".join(self.special[s.encode()].to_bytes(4, "little") + i for s, i in zip(parts[1::2], ids[1:]))

    def _without_special(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[bytes]:
        if len(self.pieces) > MOST_KNOWN:
            self.pieces.clear()
        split = pieces_of(data, bounds)
        self.learn([p for p in set().union(*split) if p not in self.pieces])
        for pieces in split:
            yield b"".join(map(self.pieces.__getitem__, pieces))

    def decode(self, ids: bytes) -> str:
        """Tokens of the ids, joined by blanks."""
        return " ".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def word_bpe(spec: str) -> WordBpe:
    """The codec of a vocabulary, made once in each worker."""
    return WordBpe(spec)


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def encoded(spark: SparkSession, text: str, tokenizer_file: str) -> Column:
    """Token ids of the whole text as the tokenizer's library gives them, without added special tokens.

    Special strings inside the text get their own ids.  A null text counts as
    empty and has no ids.
    """
    spec = _shared(spark, tokenizer_file)

    @text_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = word_bpe(spec.value)
        for texts in batches:
            ids = [np.zeros(0, "<i4"), *(np.frombuffer(i, "<i4") for i in bpe.encode(texts))]
            yield pa.ListArray.from_arrays(pa.array(np.cumsum([len(i) for i in ids]), pa.int32()), pa.array(np.concatenate(ids)))

    return encode(F.col(text))


def decoded(spark: SparkSession, ids: str, tokenizer_file: str) -> Column:
    """Text that the tokenizer's library decodes from an array of ids, special tokens included; null gives an empty text."""
    spec = _shared(spark, tokenizer_file)

    @text_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = word_bpe(spec.value)
        for arrays in batches:
            yield pa.array([bpe.decode(np.array(a.as_py() or [], "<u4").tobytes()) for a in arrays], pa.string())

    return decode(F.col(ids))


def with_round_trip(docs: DataFrame, tokenizer_file: str, text: str = "text", into: str = "tokens",
                    keep_ids: bool = False) -> DataFrame:
    """``docs`` with the struct column ``into``: number of ids of the text, and SHA-256 digests of both directions.

    ``ids_sha256`` is taken over the ids as little-endian unsigned 32-bit
    integers, ``decoded_sha256`` over the text decoded from them, in UTF-8.  The
    ids themselves follow as ``ids`` if ``keep_ids`` is set.  A column named
    ``into`` is replaced.
    """
    spec = _shared(docs.sparkSession, tokenizer_file)
    kinds = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}

    @text_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string" + ", ids: array<int>" * keep_ids + ">")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = word_bpe(spec.value)
        for texts in batches:
            rows, kept = [], [b""]
            for ids in bpe.encode(texts):
                rows.append((len(ids) // 4, _sha256(ids), _sha256(bpe.decode(ids).encode())))
                if keep_ids:
                    kept.append(ids)
            columns = [pa.array(v, kind) for v, kind in zip(zip(*rows) if rows else ((),) * 3, kinds.values())]
            if keep_ids:
                ends = pa.array(np.cumsum([len(i) // 4 for i in kept]), pa.int32())
                columns.append(pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(kept), "<i4"))))
            yield pa.StructArray.from_arrays(columns, [*kinds, *["ids"] * keep_ids])

    return docs.withColumn(into, both(F.col(text)))


def _shared(spark: SparkSession, tokenizer_file: str) -> Broadcast[str]:
    """The tokenizer's file, read where the job is planned and sent to every executor."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())
