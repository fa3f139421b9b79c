"""Operators over words between blanks, against brute force."""

import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpora import odd_documents, prose
from traceframe.llm import filter_audit, jobs, ngram_join, shingles

BETWEEN_BLANKS = re.compile(r"[^\x20\x09-\x0D]+")


def ascii_lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def runs(text):
    w = BETWEEN_BLANKS.findall(ascii_lower(text))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def brute_components(docs):
    """``[(n, least key)]`` of documents (key, text), all pairs compared."""
    sets, root = [runs(t) for _, t in docs], list(range(len(docs)))
    for i, j in itertools.combinations(range(len(docs)), 2):
        if root[i] != root[j] and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            root = [root[i] if r == root[j] else r for r in root]
    least = defaultdict(lambda: None)
    for (key, _), r in zip(docs, root):
        least[r] = key if least[r] is None else least[r] if key is None else min(key, least[r])
    return [(len(s), least[r]) for s, r in zip(sets, root)]


def changed_copies(r, base, n, most):
    """Copies of a list of words with up to ``most`` words replaced, some cut at the end."""
    for _ in range(n):
        copy = base[:]
        for _ in range(r.randrange(most + 1)):
            copy[r.randrange(len(copy))] = f"changed{r.random()}"
        yield " ".join(copy[:len(copy) - r.randrange(most + 1)])


def test_words_are_hashed_alike_in_any_piece(monkeypatch):
    texts = ["", "one", "one two\tTWO\r\nthree", " a  b ", "é ж x", "long" * 40 + " end", "x", "one"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    bounds = np.cumsum([0, *(len(t.encode()) for t in texts)])
    want = [BETWEEN_BLANKS.findall(t) for t in texts]
    seen = []
    for piece in (1 << 20, 64, 7, 1):
        monkeypatch.setattr(shingles, "PIECE", piece)
        shingles._powers.cache_clear()
        hashes, first = shingles.word_hashes(data, bounds, lower=False)
        assert np.diff(first).tolist() == [len(w) for w in want]
        seen.append(hashes.tolist())
    shingles._powers.cache_clear()
    assert all(s == seen[0] for s in seen)
    assert len(set(seen[0])) == len({w for ws in want for w in ws})


def corpus():
    r, more = random.Random(8), []
    quoted = prose("quoted", 60)
    for g, (length, copies, most) in enumerate([(4, 3, 1), (5, 3, 1), (9, 6, 1), (30, 8, 2), (120, 12, 7), (400, 25, 16), (100, 40, 4)]):
        more += [(1000 * (g + 1) + i, t) for i, t in enumerate(changed_copies(r, prose(g, length).split(), copies, most))]
    more += [(20_000 + i, f"{quoted} {prose(f'own {i}', 40)}") for i in range(40)]
    return more


@pytest.mark.parametrize("tile", [1 << 21, 600])
def test_ngram_join_equals_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(ngram_join, "TILE", tile)       # the small one deals groups over several tiles
    docs = odd_documents(spark, corpus())
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = ngram_join.join_by_ngrams(docs, "doc_id").collect()
    want = [(key, *w) for (key, _), w in zip(rows, brute_components(rows))]
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in got)
    assert ngram_join.join_by_ngrams(docs.where("false"), "doc_id").count() == 0


def test_similar_sets_connect_what_all_pairs_do():
    r = random.Random(3)
    for _ in range(30):
        base = [set(r.sample(range(1 << 40), r.choice([3, 40, 70, 300]))) for _ in range(4)]
        sets = []
        for _ in range(60):
            s = set(r.choice(base))
            for x in r.sample(sorted(s), len(s) * r.randrange(20) // 100):
                s.remove(x)
            sets.append(np.array(sorted(s | set(r.sample(range(1 << 40), r.randrange(5)))), np.uint64))
        roots = []
        for links in (ngram_join.similar_sets(sets, np.arange(60)),
                      [(i, j) for i, j in itertools.combinations(range(60), 2)
                       if 5 * len(np.intersect1d(sets[i], sets[j])) >= 4 * len(np.union1d(sets[i], sets[j]))]):
            root = list(range(60))
            for i, j in links:
                a, b = sorted((root[i], root[j]))
                root = [a if x == b else x for x in root]
            roots.append(root)
        assert roots[0] == roots[1]


def brute_audit(docs, labels):
    """Rows of the audit, filters applied one after the other to each part."""
    texts, parts = defaultdict(list), defaultdict(list)
    for d in docs:
        if d.doc_id is not None:
            texts[d.text or ""].append(d.doc_id)
    for d in docs:
        t, w = d.text or "", BETWEEN_BLANKS.findall(d.text or "")
        fails = {"A": len(w) < 100, "B": 100 * len(set(w)) < 80 * len(w), "C": 100 * sum("A" <= c <= "Z" for c in t) > 10 * len(t),
                 "D": any(c in t for c in "#$%&*|"), "E": d.doc_id is not None and min(texts[t]) < d.doc_id}
        parts[d.lang or ""].append(({f for f in fails if fails[f]}, *labels.get(d.doc_id, (None, None))))
    orders = ["".join(o) for o in itertools.permutations("ABCDE")]
    out = []
    for part, rows in parts.items():
        shapley, steps = defaultdict(int), []
        for order in orders:
            left = rows
            for step, f in enumerate(order, 1):
                removed, left = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                shapley[f] += len(removed)
                steps.append((part, order, step, len(left), len(removed), sum(f in r[0] for r in rows) - len(removed),
                              sum(r[0] == {f} for r in rows), sum(r[1] == 1 for r in removed), sum(r[2] == 1 for r in removed)))
        out += [(*s, shapley[s[1][s[2] - 1]]) for s in steps]
    return sorted(out)


def test_filter_audit_equals_filters_in_turn(spark, tmp_path):
    r, root = random.Random(1), str(tmp_path)
    pool = [None, "", prose(1, 99), prose(2, 300, 5000), prose(3, 300, 50), "ABC def " * 60, f"{prose(4, 200, 9000)} 100%", "#", "É Ж",
            f"{prose(5, 150, 9000)} x"]
    docs = [(i, r.choice(pool), r.choice(["en", "de", None, ""])) for i in range(400)] + [(None, pool[3], "en"), (7, pool[3], "fr"), (7, pool[3], "fr")]
    labels = [(i, r.choice([0, 1, None]), r.choice([0, 1, None])) for i in range(0, 400, 3)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    got = sorted(tuple(x) for x in jobs.filter_audit(spark, root).collect())
    docs = spark.read.parquet(f"{root}/documents.parquet").collect()
    assert got == brute_audit(docs, {i: (q, t) for i, q, t in labels})


def test_filter_audit_without_rows_or_failures(spark):
    docs = odd_documents(spark)
    never = {"X": F.lit(False), "Y": F.lit(None).cast("boolean")}
    assert filter_audit.filter_audit(docs.where("false"), "_key", never, {}).count() == 0
    got = filter_audit.filter_audit(docs, "_key", never, {}).collect()
    assert [tuple(r) for r in sorted(got)] == [("x", o, s, docs.count(), 0, 0, 0, 0) for o in ("XY", "YX") for s in (1, 2)]



def test_text_facts(spark):
    got = spark.createDataFrame([("Aa aa\taa É%",), (None,)], "t string").select(filter_audit.text_facts("t").alias("f")).select("f.*").collect()
    assert [tuple(r) for r in got] == [(4, 3, 11, 1, True), (0, 0, 0, 0, False)]
