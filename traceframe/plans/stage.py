"""Materialised stages: cut the lineage of a shared intermediate table.

The ordered scans of :mod:`traceframe.operators.ordered` each add a window,
an aggregate and a join, and a stage used by several later steps would be
recomputed in each of them.  ``materialize`` writes such a stage once as a
Parquet table into the session's checkpoint folder (``spark.checkpoint.dir``,
a shared file system on a cluster) and reads it back, so later plans start
from the written rows and survive lost executors.

Parquet rather than ``Dataset.checkpoint``: RDD checkpoints store whole rows
uncompressed, while a zstd-compressed columnar stage is smaller, and later
steps read only the columns they use, with filters pushed into the scan.
A session on one machine gets a temporary folder where none is set; on a cluster
without a checkpoint folder the stage stays lazy and Spark recomputes it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None on a cluster that names none."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if sc.master == "local" or sc.master.startswith("local["):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once as a Parquet stage in the checkpoint folder, or ``df`` itself without one."""
    spark = df.sparkSession
    base = checkpoint_dir(spark)
    if base is None:
        return df
    path = f"{base.rstrip('/')}/stages/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    # The schema is known, so the read skips inferring it from file footers.
    return spark.read.schema(df.schema).parquet(path)


def together(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Results of ``steps`` that don't need each other, run at the same time.

    A small stage leaves most of a cluster idle while it is planned and
    committed; the stages of the other steps use it meanwhile.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        return [running.result() for running in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]
