"""Operators that look at each document on its own, against plain Python and the tokenizers' library."""

import hashlib
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpora import ODD, odd_documents, prose, words
from traceframe.llm import bpe, decontamination, licenses, token_counts

SPECIAL = [(20, "a<|endoftext|>b <|ENDOFTEXT|>"), (21, "It's 'tis !'s ΣΑΣ İ é, ×a÷"), (22, "aaaa aaa &&&a%%% 1234")]


def brute_contamination(items, text, width=13):
    doc, hit, found = words(text), set(), set()
    for name, item in items:
        own = words(item)
        for i in range(max(1, len(own) - width + 1) if own else 0):
            window = own[i:i + width]
            for j in range(len(doc) - len(window) + 1):
                if doc[j:j + len(window)] == window:
                    found |= {str(name)} if name is not None else set()
                    hit.update(range(j, j + len(window)))
    return len(doc), len(hit), sorted(found)


def test_contamination_equals_brute_force(spark):
    item = prose(1, 20)
    items = [(1, item), (2, "Short item"), (3, None), (4, ""), (None, "word"), (10, prose(1, 14))]
    more = [(30, f"Before, {item.upper()}! after"), (31, "a short ITEM"), (32, " ".join(item.split()[:12]))]
    found = decontamination.with_contamination(
        odd_documents(spark, more), spark.createDataFrame(items, "item_id long, text string"), "item_id", "text", into="score")
    got = found.select("doc_id", "text", "score.*").collect()
    assert len(got) == len(ODD) + len(more)
    for r in got:
        assert (r.n_words, r.n_hit, r.items) == brute_contamination(items, r.text), r.doc_id
    place = next(r for r in got if r.doc_id == 30)
    assert place.text[place.passages[0].start:place.passages[0].end] == item.upper()


def test_contamination_by_words_of_any_letters(spark):
    items = [(1, "Et voilà, Århus"), (2, "хорошо Работа 堠"), (3, " ".join(f"à{i} х{i}" for i in range(10))), (4, " .,!")]
    docs = [(i, f"before {text} after") for i, text in items]
    got = decontamination.with_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"),
        "item_id", "text").select("text", "contamination.*").collect()
    assert sorted(r.n_hit for r in got) == [0, 3, 3, 20]
    for r in got:
        assert (r.n_words, r.n_hit, r["items"]) == brute_contamination(items, r.text), r.text


def test_contamination_by_items_of_many_files(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "FILE_BYTES", 2000)
    items = [(i, prose(i, 5 + i)) for i in range(30)] + [(100, prose(29, 34))]
    more = [(i, f"{prose(i, 5 + i)} between {prose(29 - i, 34 - i)}") for i in range(30)]
    table = spark.createDataFrame(items, "item_id long, text string")
    assert len(decontamination.share_windows(spark, [(str(i), item) for i, item in items], 13)[0]) > 5
    got = decontamination.with_contamination(odd_documents(spark, more), table, "item_id", "text").select("text", "contamination.*")
    for r in got.collect():
        assert (r.n_words, r.n_hit, r["items"]) == brute_contamination(items, r.text)


def test_windows_are_dealt_into_small_automata(monkeypatch):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 200)
    item = prose(3, 60)
    windows = decontamination.window_table(list(decontamination.windows_of([("a", item), ("b", item)], 13)))
    hits, found = decontamination.Hits(f"x {item} y".encode()), list(decontamination.automata(windows))
    for one in found:
        hits.scan(one)
    assert len(found) > 10 and hits.result()["n_hit"] == 60 and hits.items == {"a", "b"}


def test_contamination_without_items(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    got = decontamination.with_contamination(odd_documents(spark), none, "item_id", "text").select("contamination.n_hit").distinct()
    assert [r[0] for r in got.collect()] == [0]


def test_license_phrases_and_notices(spark):
    more = [(40, "Released under the MIT License. CC BY-NC! under the mit license"), (41, "under the mit, license"),
            (42, "Permission is hereby granted, free of charge, to any other person obtaining a copy of this software and "
                 "associated documentation files"),
            (43, "GNU General Public License, version 3")]
    got = licenses.license_spans(odd_documents(spark, more), "doc_id", "text").collect()
    assert len(got) == len(ODD) + len(more)
    spans = {r.doc_id: [(s.first_word, s.label, s.phrase) for s in r.spans] for r in got}
    assert spans[40] == [(1, "mit", True), (5, "cc-by-nc", True), (8, "mit", True)]
    assert spans[41] == [(0, "mit", True)]
    assert spans[42] == [(0, "mit", False)] and spans[43] == [(0, "gpl-3", False)]
    assert all(not spans[i] for i, _ in ODD)
    assert sorted(r.n_words for r in got if r.doc_id is None) == [0, 2]


APACHE, GPL = "Apache License, Version 2", "GNU General Public License, Version 3"
GRANT = "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"


@pytest.mark.parametrize("text,labels", [
    (f"{APACHE} / {GPL}", {"apache-2", "gpl-3"}), (f"{GPL} / {APACHE}", {"apache-2", "gpl-3"}),
    (GRANT, {"bsd"}), (GRANT.replace("binary", "any binary"), {"bsd"}),
    (" ".join(" ".join(GRANT.split()[i:i + 4]) for i in range(16, -1, -4)), set())])
def test_notices_stand_in_their_own_order(spark, text, labels):
    got = licenses.license_spans(spark.createDataFrame([(1, text)], "doc_id long, text string"), "doc_id").first()
    assert {s.label for s in got.spans} == labels


def test_longest_rising_part(spark):
    r = random.Random(5)
    lists = [[r.randrange(8) for _ in range(r.randrange(8))] for _ in range(60)]
    rises = lambda part: all(a < b for a, b in zip(part, part[1:]))
    want = [max(n for n in range(len(x) + 1) if any(map(rises, itertools.combinations(x, n)))) for x in lists]
    got = spark.createDataFrame(list(enumerate(lists)), "i int, x array<int>").select("i", licenses.rising(F.col("x"))).collect()
    assert [n for _, n in sorted(got)] == want


def test_bpe_and_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    docs = token_counts.with_token_count(odd_documents(spark, SPECIAL), path, into="score")
    docs = bpe.with_round_trip(docs, path, into="_key", keep_ids=True)
    for r in docs.withColumn("back", bpe.decoded(spark, "_key.ids", path)).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        assert (r["_key"].ids, r.score, r.back) == (ids, len(ids), back), r.doc_id
        assert r["_key"].decoded_sha256 == hashlib.sha256(back.encode()).hexdigest()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("chunk,overlap", [(120, 10), (1000, 40)])
def test_spliced_counts_equal_whole_counts(name, chunk, overlap):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        counter = token_counts.TokenCounter(f.read(), chunk, overlap)
    for text in [prose(1, 700), "a" * 3000, " " * 900, "it's I'LL don't 's " * 60, "é 日本語 " * 90, "x<|endoftext|>y " * 80]:
        assert counter.count(text) == len(counter.tokenizer.encode(text, add_special_tokens=False)), text[:20]


def test_empty_tables(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    none = odd_documents(spark).where("false")
    assert bpe.with_round_trip(none, path).count() == token_counts.with_token_count(none, path).count() == 0
    assert licenses.license_spans(none, "doc_id").where(F.size("spans") > 0).count() == 0


def test_long_texts_without_blanks_are_counted_in_linear_time():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        counter = token_counts.TokenCounter(f.read())
    encoded = []
    encode = counter.tokenizer.encode_batch_fast

    class Watched:
        """The tokenizer, with a record of how many characters it was given."""

        def encode_batch_fast(self, texts, **options):
            encoded.append(sum(map(len, texts)))
            return encode(texts, **options)

    text = "".join(random.Random(5).choices("abcdefgh", k=400_000))
    library, counter.tokenizer = counter.tokenizer, Watched()
    assert counter.count(text + " and more words") == len(library.encode(text + " and more words", add_special_tokens=False))
    assert sum(encoded) < 4 * len(text) and sum(map(len, counter.known)) < 1000
