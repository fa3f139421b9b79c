"""Bounded, repeatable samples of labelled texts to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to fold ``fold`` of ``folds``: CRC-32 of the key as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds == fold


def labelled_sample(docs: DataFrame, labelled: DataFrame, key: str, text: str, label: str, size: int) -> DataFrame:
    """``(_key, _label, text)`` of the documents that at most ``size`` rows of ``labelled`` name by ``key``.

    Labels get about as many rows each.  Labelled rows are ranked by a
    pseudo-random arrival time that comes earlier the rarer their label, and
    the first ``size`` are kept, so the same tables always give the same
    sample.  Rows without a key or label are never taken.  Only keys and
    labels are ranked; the sample, bounded by ``size``, is then broadcast to
    the documents, which are neither sorted nor shuffled.
    """
    known = (labelled.where(F.col(key).isNotNull() & F.col(label).isNotNull())
             .select(F.col(key).alias("_key"), F.col(label).alias("_label")))
    counts = known.groupBy(F.col("_label").alias("_of")).agg(F.count("*").alias("_count"))
    uniform = (F.shiftrightunsigned(F.xxhash64("_key"), 11) + 0.5) / F.lit(float(1 << 53))
    chosen = (known.join(counts, F.col("_label") == F.col("_of"))
              .select("_key", "_label", (-F.log(uniform) * F.col("_count")).alias("_arrival"))
              .orderBy("_arrival", "_key", "_label").limit(size).select("_key", "_label"))
    texts = docs.select(F.col(key).alias("_document"), F.col(text).alias("text"))
    return texts.join(F.broadcast(chosen), F.col("_document") == F.col("_key")).drop("_document")


def collected(sample: DataFrame, *payload: Column) -> list[Row]:
    """``(key, label, *payload)`` of a sample in key order, one row per key (the least, where a key repeats)."""
    rows = (sample.select("_key", F.struct(F.col("_label").alias("label"), *payload).alias("_row"))
            .groupBy("_key").agg(F.min("_row").alias("_row")).select("_key", "_row.*").collect())
    return sorted(rows, key=lambda r: str(r[0]))
