"""Operators that compare documents or vectors with each other, against brute force."""

import itertools
import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from corpora import ODD, odd_documents, prose, words
from traceframe.llm import near_duplicates, neighbours, sharding
from traceframe.llm.components import components


def brute_classes(texts):
    """Least index of each text's class, with links of 0.8 or more between sets of five words in a row."""
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    root = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if (texts[i] or "") == (texts[j] or "") or (sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])):
            a, b = sorted((root[i], root[j]))
            root = [a if r == b else r for r in root]
    return root


def test_near_duplicates_equal_brute_force(spark):
    r, more = random.Random(5), []
    for g in range(12):
        base = prose(g, 120).split()
        for i in range(g):
            copy = base[:]
            for _ in range(r.randrange(5)):
                copy[r.randrange(len(copy))] = "changed"
            more.append((100 * (g + 1) + i, " ".join(copy)))
    docs = odd_documents(spark, more)
    got = near_duplicates.near_duplicates(docs, "doc_id").collect()
    rows = [*ODD, *more]
    want = defaultdict(set)
    for (key, _), root in zip(rows, brute_classes([t for _, t in rows])):
        want[root].add(key)
    found = defaultdict(set)
    for row in got:
        found[row.class_text].add(row.doc_id)
    assert len(got) == len(rows)
    assert sorted(map(repr, want.values())) == sorted(map(repr, found.values()))
    kept = near_duplicates.without_near_duplicates(docs, "doc_id")
    assert kept.count() == len(want) and kept.columns == docs.columns


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    names, a = rng.integers(1, 1 << 62, 40, dtype=np.uint64), rng.uniform(0.2, 3, 40)
    b = a * rng.uniform(0.5, 1.5, 40)
    x, y = near_duplicates.dart_minhash(np.repeat([0, 1], 40), np.tile(names, 2), np.concatenate([a, b]), 2, 4000)
    assert abs((x == y).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_components_of_a_chain_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def least_capacity(sizes, shards):
    """Smallest largest part over all ways to cut a short list."""
    cuts = itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
    return min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes)))) for c in cuts)


def test_cuts_are_minimax(spark):
    r = random.Random(2)
    for _ in range(4):
        sizes = [r.randrange(1, 50) for _ in range(12)]
        keys = sorted(r.randrange(-2 ** 63, 2 ** 63) for _ in sizes)
        cuts = sharding.minimax_cuts(spark.createDataFrame(list(zip(keys, sizes)), "group long, size long"), 4)
        held = [sum(s for k, s in zip(keys, sizes) if sum(k >= c for c in cuts) == i) for i in range(4)]
        assert max(held) == least_capacity(sizes, 4)


def test_shards_keep_copies_together(spark):
    more = [(1000 + i, prose(i % 60, 20)) for i in range(300)]
    got = sharding.shard_documents(odd_documents(spark, more), "doc_id", "text", 8).collect()
    assert len(got) == len(ODD) + len(more)
    text, slots, shards = dict(more), defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        if r.doc_id in text:
            shards[text[r.doc_id]].add(r.shard)
            assert r.size == len(text[r.doc_id]) + 1 and r.text_crc32 == zlib.crc32(text[r.doc_id].encode())
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(odd_documents(spark).where("false"), "doc_id", "text").count() == 0


def test_neighbours_of_odd_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(900, 16)) * rng.uniform(0.5, 2, (900, 1)))]
    same = vectors[20][1]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, [1.0]), (None, same),
           *((i, same) for i in range(910, 940))]
    index = neighbours.build_index(spark.createDataFrame([*vectors, *odd], "id long, v array<double>"), "id", "v")
    got = neighbours.search(index, F.col("id") % 20 == 0, 20).collect()
    table = {i: np.array(v) for i, v in [*vectors, *odd[6:]]}
    ids = np.array(sorted(table))
    all_ = np.stack([table[i] for i in ids])
    found = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found[r.query_id].append(r.id)
        assert abs(r.score - table[r.query_id] @ table[r.id]) < 1e-9
    right = 0
    for q in ids[ids % 20 == 0]:
        score = (all_ * table[q]).sum(1)
        score[ids == q] = -np.inf
        right += len(set(ids[np.lexsort((ids, -score))[:20]]) & set(found[q]))
    assert set(found) == set(ids[ids % 20 == 0].tolist()) and right >= 0.9 * 20 * len(found)


def test_repeated_rows_have_different_neighbours(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(6).normal(size=(60, 8)))]
    found = []
    for table in (rows, rows + rows[:5] * 3):
        index = neighbours.build_index(spark.createDataFrame(table, "id long, v array<double>"), "id", "v")
        found.append(sorted((r.query_id, r.rank, r.id) for r in neighbours.search(index, F.col("id") < 3, 20).collect()))
    assert found[0] == found[1] and len({(q, i) for q, _, i in found[1]}) == 60


def test_vectors_are_searched_among_those_of_their_length(spark):
    rng = np.random.default_rng(7)
    rows = [(i, rng.normal(size=3 + i % 2).tolist()) for i in range(50)] + [(99, [1.0])]
    index = neighbours.build_index(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    got = neighbours.search(index, F.col("id") >= 0, 60).collect()
    assert {(r.query_id, r.id) for r in got} == {(a, b) for a in range(50) for b in range(50) if a != b and a % 2 == b % 2}


def test_copies_of_a_vector_leave_room_for_others():
    ids = np.arange(1000)
    x = np.where(ids[:, None] < 700, [1.0, 0.0], np.column_stack([np.full(1000, 2.0), ids]))
    near = np.where(ids[:, None] < 700, [0, 1, 2], [2, 1, 0])
    found = neighbours.search_block(ids, x, near, np.array([5]), x[5:6], near[5:6], 20)
    assert [(i, score) for _, i, score in found] == [(i, 2.0) for i in range(700, 720)]


def test_pipeline_keeps_columns_and_shrinks(spark, data_dir):
    root, docs = f"{data_dir}/sf0.001", None
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns, name
        assert kept.join(docs, "doc_id", "left_anti").count() == 0, name
    assert 0 < corpus_pipeline.run(spark, root).count() < docs.count()


def test_pipeline_keeps_documents_without_labels(spark, tmp_path):
    docs = odd_documents(spark)
    for i, labels in enumerate([[], [(4, None, None)], [(12345, 1, 0), (12346, 0, 1), (12347, 1, 0), (12348, 0, 0)]]):
        root = str(tmp_path / str(i))
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
        assert corpus_pipeline.good_quality(spark, docs, root).count() == len(ODD)
        assert corpus_pipeline.not_toxic(spark, docs, root).count() == len(ODD)
