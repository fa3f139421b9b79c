"""Benchmark passages inside documents.

The words of every test question or answer are cut into windows of consecutive
words.  Workers read the windows from files sorted by hash, which they map into
memory, so test sets may be of any size.  The windows whose hashes occur in a
block of documents go into an Aho-Corasick automaton that scans the documents
they occur in.  Places found are mapped back to characters of the original text.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traceframe.llm.words import IN_WORD, LOWER, blocks, find_words, hash_runs, hash_words, text_udf

WINDOW_WORDS = 13
FILE_BYTES = 1 << 26        # windows written to one file, or one longer window
AUTOMATON_BYTES = 1 << 21   # windows in one automaton, which takes about 40 times as much memory

_NORMAL = np.where(IN_WORD[LOWER], LOWER, 32).astype(np.uint8).tobytes()
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOUND = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("passages", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
_FOUND_TYPE = ("struct<n_words: bigint, n_hit: bigint, items: array<string>, "
               "passages: array<struct<start: bigint, end: bigint>>>")
_folders = []               # of window files; removed when Python ends


def normalise(text: bytes) -> bytes:
    """The text's lower-cased words with one blank before and after each."""
    return b" %b " % b" ".join(text.translate(_NORMAL).split())


def windows_of(items: Iterable[tuple[str | None, str]], width: int) -> Iterator[tuple[int, bytes, str | None]]:
    """``(number of words, window, id)`` of all windows of ``(id, text)`` items."""
    for name, text in items:
        words = normalise(text.encode()).split()
        for i in range(max(1, len(words) - width + 1) if words else 0):
            window = words[i:i + width]
            yield len(window), b" %b " % b" ".join(window), name


def window_table(windows: list[tuple[int, bytes, str | None]]) -> pa.Table:
    """``(hash, window, item)`` in the order of hashes."""
    parts = defaultdict(list)
    for n, window, name in windows:
        parts[n].append((window, name))
    tables = []
    for n, rows in parts.items():
        texts = pa.array([r[0] for r in rows], pa.large_binary())
        hashes = []
        for data, bounds in blocks(texts):
            w = find_words(data, bounds)
            hashes.append(hash_runs(w, hash_words(w), n)[0])
        tables.append(pa.table({"hash": np.concatenate(hashes), "window": texts, "item": pa.array([r[1] for r in rows], pa.large_string())}))
    return pa.concat_tables(tables).sort_by("hash").combine_chunks()


def share_windows(spark: SparkSession, items: Iterable[tuple[str | None, str]], width: int) -> tuple[list[str], list[int]]:
    """Hand all windows to the workers: names of the files that hold them, and the numbers of words they have."""
    folder = tempfile.TemporaryDirectory(prefix="windows-")
    _folders.append(folder)
    names, lengths, held, size = [], set(), [], 0

    def write() -> None:
        names.append(f"{uuid.uuid4().hex}.arrow")
        path, table = os.path.join(folder.name, names[-1]), window_table(held)
        with pa.OSFile(path, "wb") as sink, pa.ipc.new_file(sink, table.schema) as out:
            out.write_table(table)
        spark.sparkContext.addFile(path)

    for row in windows_of(items, width):
        if held and size + len(row[1]) > FILE_BYTES:
            write()
            held, size = [], 0
        held.append(row)
        size += len(row[1])
        lengths.add(row[0])
    if held:
        write()
    return names, sorted(lengths)


def automata(windows: pa.Table) -> Iterator[ahocorasick.Automaton]:
    """Automata of bounded size that hold all ``windows``; each yields its number of words and its items' ids."""
    owners, size = defaultdict(set), 0
    for window, name in zip(windows["window"].to_pylist(), windows["item"].to_pylist()):
        if window not in owners:
            if owners and size + len(window) > AUTOMATON_BYTES:
                yield automaton(owners)
                owners, size = defaultdict(set), 0
            size += len(window)
        owners[window].add(name)
    if owners:
        yield automaton(owners)


def automaton(owners: dict[bytes, set[str | None]]) -> ahocorasick.Automaton:
    """Automaton of windows with their items' ids; one character stands for one byte."""
    found = ahocorasick.Automaton()
    for window, names in owners.items():
        found.add_word(window.decode("latin-1"), (window.count(b" ") - 1, names))
    found.make_automaton()
    return found


class Hits:
    """Words of one text that stand in any window, and the items with such windows."""

    def __init__(self, text: bytes) -> None:
        self.text, words = text, normalise(text)
        self.words = words.decode("latin-1")
        self.blanks = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
        self.change = np.zeros(len(self.blanks), np.int64)
        self.items = set()

    def scan(self, found: ahocorasick.Automaton) -> None:
        """Add every occurrence of the automaton's windows."""
        matches = list(found.iter(self.words))
        last = np.searchsorted(self.blanks, np.array([end for end, _ in matches], np.int64))
        np.add.at(self.change, last - np.array([n for _, (n, _) in matches], np.int64), 1)
        np.add.at(self.change, last, -1)
        for names in {id(names): names for _, (_, names) in matches}.values():
            self.items |= names

    def result(self) -> dict:
        """Words, words hit, items, and where the hit words stand in the text, in characters."""
        hit = self.change.cumsum()[:-1] > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
        places = [m.span() for m in _WORD.finditer(self.text.decode())] if len(edges) else []
        return {"n_words": len(hit), "n_hit": int(hit.sum()), "items": sorted(self.items - {None}),
                "passages": [{"start": places[a][0], "end": places[b - 1][1]} for a, b in edges.reshape(-1, 2)]}


def search_block(files: list[pa.Table], lengths: list[int], data: np.ndarray, bounds: np.ndarray) -> list[dict]:
    """The result for each text that ``data`` holds end to end."""
    w = find_words(data, bounds)
    words = hash_words(w)
    runs = [hash_runs(w, words, n) for n in lengths]
    hashes = np.concatenate([np.zeros(0, np.uint64), *(h for h, _ in runs)])
    text = np.concatenate([np.zeros(0, np.int64), *(w.text[at] for _, at in runs)])
    hits = {}
    for windows in files:
        known = windows["hash"].chunk(0).to_numpy()
        same = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
        if not same.any():
            continue
        wanted = np.unique(hashes[same])
        first, end = np.searchsorted(known, wanted), np.searchsorted(known, wanted, "right")
        rows = np.repeat(end - np.cumsum(end - first), end - first) + np.arange((end - first).sum())
        touched = np.unique(text[same]).tolist()
        for found in automata(windows.take(rows)):
            for i in touched:
                if i not in hits:
                    hits[i] = Hits(data[bounds[i]:bounds[i + 1]].tobytes())
                hits[i].scan(found)
    return [hits[i].result() if i in hits else {"n_words": n, "n_hit": 0, "items": [], "passages": []}
            for i, n in enumerate(w.count.tolist())]


def is_contaminated(found: Column) -> Column:
    """Whether at least one word in twenty stands in a benchmark passage."""
    return (found["n_hit"] > 0) & (found["n_hit"] * 20 >= found["n_words"])


def contamination_of(items: DataFrame, item_key: str, item_text: str, text: str, width: int = WINDOW_WORDS) -> Column:
    """``struct<n_words, n_hit, items, passages>`` of the whole text.

    A window is ``width`` consecutive words of an item, or the whole item if it
    has fewer.  ``n_hit`` counts the document's words inside any window that
    occurs in it, ``items`` lists the ids of items with such windows, sorted as
    text, and ``passages`` where they stand, in characters.  A null text has no
    words.  Words of items without an id are hit, too; only ``items`` can't name them.
    """
    usable = items.where(F.col(item_text).isNotNull())
    rows = usable.select(F.col(item_key).cast("string"), F.col(item_text)).toLocalIterator()
    names, lengths = share_windows(items.sparkSession, rows, width)

    @text_udf(_FOUND_TYPE)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        files = [pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).read_all() for name in names]
        for texts in batches:
            yield pa.array([r for data, bounds in blocks(texts) for r in search_block(files, lengths, data, bounds)], _FOUND)

    return search(F.col(text))


def with_contamination(docs: DataFrame, items: DataFrame, item_key: str, item_text: str, text: str = "text",
                       into: str = "contamination", width: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with the struct column ``into`` of :func:`contamination_of`; a column of that name is replaced."""
    return docs.withColumn(into, contamination_of(items, item_key, item_text, text, width))
