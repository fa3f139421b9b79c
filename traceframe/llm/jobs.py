"""Corpus jobs: each takes ``(spark, root)`` and runs one operator over whole tables of the store at ``root``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traceframe.llm import (bpe, decontamination, language, licenses, manifest, near_duplicates, neighbours, ngram_join,
                            quality, sharding, token_counts, toxicity)
from traceframe.llm import filter_audit as audit
from traceframe.llm.sampling import in_fold
from traceframe.llm.shingles import small_batches
from traceframe.plans.stage import materialize
from traceframe.sources.tables import read_table

QUALITY_LEAST = 0.7         # documents that score less are of low quality
TOXICITY_MOST = 0.3         # documents that score this or more are toxic
CONTEXT_TOKENS = 2048       # documents with more tokens do not fit into one context
SHORT_WORDS = 100           # documents with fewer words are short


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; the others are ``held_out``."""
    docs = read_table(spark, root, "documents")
    model = language.train_language_model(docs, docs.where(~in_fold("doc_id", 3, 1)), "doc_id", "text", "lang")
    return (language.with_language(docs.select("doc_id", "text"), model)
            .select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), F.col("language.language").alias("lang_pred"),
                    F.col("language.score").alias("score")))


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    """The three quarters of the labels that models learn from."""
    return read_table(spark, root, "labels").where(~in_fold("doc_id", 4, 2))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels; the others are ``held_out``."""
    docs = read_table(spark, root, "documents")
    model = quality.train_quality_model(docs, training_labels(spark, root), "doc_id", "text", "quality")
    return (quality.with_quality(docs.select("doc_id", "text"), model)
            .select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), F.col("quality").alias("score"),
                    (F.col("quality") >= QUALITY_LEAST).cast("int").alias("predicted")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; the others are ``held_out``."""
    docs = read_table(spark, root, "documents")
    model = toxicity.train_toxicity_model(docs, training_labels(spark, root), "doc_id", "text", "toxic")
    return (toxicity.with_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), F.col("toxicity.score").alias("score"),
                    (F.col("toxicity.score") >= TOXICITY_MOST).cast("int").alias("predicted"),
                    F.col("toxicity.passages").alias("passages")))


def shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, with equal texts in one shard."""
    return (sharding.shard_documents(read_table(spark, root, "documents"), "doc_id", "text", 8)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of every document: where the phrases stand, and the labels of both."""
    found = licenses.license_spans(read_table(spark, root, "documents"), "doc_id", "text")
    phrases = F.filter("spans", lambda s: s["phrase"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda s: s["first_word"])).cast("long").alias("first_word"),
        F.array_max(F.transform(phrases, lambda s: s["first_word"])).cast("long").alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))


def decontamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in benchmark passages; it is contaminated if they are a twentieth or more."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.with_contamination(docs, read_table(spark, root, "benchmark"), "item_id", "text")
    return found.select(
        "doc_id", "contamination.n_words", "contamination.n_hit",
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("contamination")).alias("contaminated"), "contamination.passages")


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def bpe_round_trip(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return bpe.with_round_trip(docs, tokenizer_file or default_tokenizer()).select("doc_id", "tokens.*")


def token_counts_report(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of ``CONTEXT_TOKENS``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return (token_counts.with_token_count(docs, tokenizer_file or default_tokenizer())
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                    (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")))


def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-duplicates of every document, named after its least ``doc_id``."""
    return (near_duplicates.near_duplicates(read_table(spark, root, "documents"), "doc_id", "text")
            .select("doc_id", "class_id", "class_size"))


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product, among all others."""
    index = neighbours.build_index(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    if not index:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return neighbours.search(index, F.col("id") % 20 == 0, 20).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def manifest_check(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of all documents by source, checked against a copy in which a fifth of the texts lost their capitals."""
    docs = read_table(spark, root, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    copy = manifest.row_digest(*map(F.col, fields), manifest.ascii_lower(F.col("text")))
    found = manifest.manifest(docs, "doc_id", "source", manifest.row_digest(*map(F.col, [*fields, "text"])), F.when(changed, copy))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
                        "folded_root", "verified")


def ngram_components(spark: SparkSession, root: str) -> DataFrame:
    """Documents connected by links of 80 % shared runs of five words, each with the least ``doc_id`` it is connected to."""
    return ngram_join.join_by_ngrams(read_table(spark, root, "documents"), "doc_id", "text")


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five common filters remove of each language, in every order, and the good and toxic documents that go with it.

    A: short texts.  B: repetitive ones.  C: many capitals.  D: code or markup
    signs.  E: copies of an earlier document.
    """
    docs = read_table(spark, root, "documents")
    with small_batches(spark):
        facts = materialize(docs.select("doc_id", "lang", F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("content"),
                                        audit.text_facts("text").alias("f")).select("doc_id", "lang", "content", "f.*"))
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = audit.repeats_earlier(facts, "doc_id", "content").join(labels, "doc_id", "left")
    words, points = F.col("words"), F.col("points")
    return audit.filter_audit(rows, "lang", {
        "A": words < SHORT_WORDS, "B": 100 * F.col("distinct_words") < 80 * words, "C": 100 * F.col("capitals") > 10 * points,
        "D": F.col("has_symbol"), "E": F.col("is_repeat"),
    }, {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1})
