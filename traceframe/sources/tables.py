"""Named input tables of a trace store folder.

A folder holds one Parquet dataset per table (``<root>/<name>.parquet``):

``transcript_lines``     one row per line read from a transcript file
``hook_events``          one row per hook invocation (JSON payload)
``feedback_invocations`` one row per run of a feedback slash command
``project_settings``     one row per project directory (tracing switch)
``state_entries``        top-level entries of the tracer's state file
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("transcript_lines", "hook_events", "feedback_invocations", "project_settings", "state_entries")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the store at ``root``."""
    return spark.read.parquet(table_path(root, name))


def transcript_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "transcript_lines")


def hook_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hook_events")


def feedback_invocations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feedback_invocations")


def project_settings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "project_settings")


def state_entries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "state_entries")
