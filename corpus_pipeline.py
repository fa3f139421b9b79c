"""From raw documents to token ids: each stage reads what the one before it kept.

The store's ``documents`` lose what is of low quality, toxic, a near-duplicate
or contaminated with benchmark passages; what is left is encoded for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traceframe.llm import bpe, decontamination, jobs, near_duplicates, quality, toxicity
from traceframe.plans.stage import materialize
from traceframe.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject; all of them if no label is there to train on."""
    model = quality.train_quality_model(docs, jobs.training_labels(spark, sf_dir), "doc_id", "text", "quality")
    if model is None:
        return docs
    return docs.where(quality.quality_of(model, "text") >= jobs.QUALITY_LEAST)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose passages don't make them toxic; all of them if no label is there to train on."""
    model = toxicity.train_toxicity_model(docs, jobs.training_labels(spark, sf_dir), "doc_id", "text", "toxic")
    return docs.where(toxicity.toxicity_of(model, "text")["score"] < jobs.TOXICITY_MOST)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs, "doc_id", "text")


def not_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which benchmark passages make up less than a twentieth of the words."""
    found = decontamination.contamination_of(read_table(spark, sf_dir, "benchmark"), "item_id", "text", "text")
    return docs.where(~decontamination.is_contaminated(found))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in place of its text, with digests that prove the way there and back."""
    tokens = bpe.with_round_trip(docs.select("doc_id", "lang", "source", "text"), jobs.default_tokenizer(), keep_ids=True)
    return tokens.select("doc_id", "lang", "source", F.col("tokens.*"))


STAGES = [
    ("quality", good_quality),
    ("toxicity", not_toxic),
    ("near_duplicates", distinct_documents),
    ("decontamination", not_contaminated),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of the store at ``sf_dir``; each is written as Parquet before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
