"""Merkle manifests against a plain tree built in Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from corpora import odd_documents
from traceframe.llm import jobs, manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """Root of a list of digests, and per leaf its siblings from the bottom up as (before, after)."""
    paths, nodes, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            run = a // 16 * 16
            paths[i].append(("".join(nodes[run:a]), "".join(nodes[a + 1:run + 16])))
        nodes, at = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)], [a // 16 for a in at]
    return nodes[0], paths


def brute(rows):
    """``{(key, leaf): [(subroot, root, path)]}`` of rows (group, key, leaf)."""
    groups = defaultdict(list)
    for group, key, leaf in rows:
        groups[group].append((key is not None, key or 0, leaf, key))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = []
    for g in order:
        groups[g].sort(key=lambda r: r[:3])
        subroots.append(tree([r[2] for r in groups[g]]))
    root, above = tree([s for s, _ in subroots])
    out = defaultdict(list)
    for g, (subroot, paths), up in zip(order, subroots, above):
        for (*_, leaf, key), path in zip(groups[g], paths):
            out[key, leaf].append((subroot, root, path + up))
    return out


def test_manifest_equals_a_plain_tree(spark):
    rows = [(g, i, f"text {g} {i}") for g, n in ((None, 1), ("", 2), ("a", 16), ("b", 17), ("Ж", 4500), ("é", 257)) for i in range(n)]
    rows += [("b", None, None), ("b", 3, "text b 3"), ("b", 3, "another")]
    docs = spark.createDataFrame(rows, "g string, hash long, path string")
    got = manifest.manifest(docs, "hash", "g", manifest.row_digest(F.col("hash"), F.col("path")),
                            F.when(F.col("hash") == 5, F.lit("0" * 64))).collect()
    want = brute([(g, k, row_digest(k, t)) for g, k, t in rows])
    assert len(got) == len(rows)
    for r in got:
        path = [(p.before, p.after) for p in r.path]
        assert (r.subroot, r.root, path) in want[r.hash, r.leaf]
        folded = "0" * 64 if r.hash == 5 else r.leaf
        for before, after in path:
            folded = sha(before + folded + after)
        assert r.folded_root == folded and r.verified == (r.hash != 5)


def test_empty_and_single_row_manifests(spark):
    docs = odd_documents(spark)
    leaf = manifest.row_digest(F.col("doc_id"), F.col("text"))
    assert manifest.manifest(docs.where("false"), "doc_id", "_key", leaf).count() == 0
    only = manifest.manifest(docs.where("doc_id = 4"), "doc_id", "_key", leaf).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.path == []
    assert manifest.manifest(docs, "doc_id", "_key", leaf).where("verified").count() == docs.count()


@pytest.mark.parametrize("text", ["ÀÉ Straße İ ABC", "PLAIN Z", "", None])
def test_only_ascii_letters_are_lowered(spark, text):
    got = spark.createDataFrame([(text,)], "t string").select(manifest.ascii_lower(F.col("t"))).first()[0]
    assert got == (None if text is None else "".join(c.lower() if c.isascii() else c for c in text))


def test_manifest_job_finds_changed_documents(spark, data_dir):
    import zlib
    root = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet").collect()
    got = jobs.manifest_check(spark, root).collect()
    want = brute([(d.source, d.doc_id, row_digest(d.doc_id, d.source, d.lang, d.n_chars, d.text)) for d in docs])
    changed = {d.doc_id for d in docs if d.doc_id is not None and zlib.crc32(str(d.doc_id).encode()) % 5 == 0
               and d.text and any("A" <= c <= "Z" for c in d.text)}
    assert len(got) == len(docs)
    for r in got:
        assert any((r.subroot, r.root) == w[:2] and r.proof_sha256 == sha("".join(a + b for a, b in w[2])) for w in want[r.doc_id, r.leaf])
        assert r.verified == (r.doc_id not in changed)
