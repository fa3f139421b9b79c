"""Tracer state entries: per-session checkpoints, progress, pruning.

The tracer's state file maps session ids to ``{last_line, turn_count,
updated, ...}`` and keeps reserved entries (keys starting with ``_``), e.g.
``_active_by_cwd``.  Snapshots of it arrive as ``state_entries`` rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traceframe import config
from traceframe.functions import json as J


def latest_entries(state: DataFrame) -> DataFrame:
    """Each entry at its latest snapshot (copies of one snapshot are identical)."""
    return state.groupBy("entry_key").agg(F.max_by("entry_json", "snapshot_at").alias("entry_json"),
                                          F.max("snapshot_at").alias("snapshot_at"))


def session_entries(state: DataFrame) -> DataFrame:
    """Entries read as checkpoints; reserved or malformed entries get the defaults."""
    e = latest_entries(state).withColumn("v", J.parse_json_strict("entry_json"))
    v = F.col("v")
    is_session = (~F.col("entry_key").startswith("_") & J.is_json_object_text(F.col("entry_json"), v)
                  & (J.kind(v, "$.last_line") == "NUMBER"))
    e = e.withColumn("is_session", F.coalesce(is_session, F.lit(False)))
    s = F.col("is_session")
    return e.select(
        "entry_key", "is_session",
        F.when(s, J.number_at(v, "$.last_line")).otherwise(F.lit(-1)).cast("bigint").alias("last_line"),
        F.when(s, F.coalesce(J.number_at(v, "$.turn_count"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
        .alias("turn_count"),
        F.when(s, J.iso_timestamp(J.string_at(v, "$.updated"))).alias("updated"),
        F.when(s, J.text_at(v, "$.last_substantive_trace_id")).alias("last_substantive_trace_id"),
        F.when(s, J.text_at(v, "$.current_trace_id")).alias("current_trace_id"))


def checkpoints(state: DataFrame) -> DataFrame:
    """``session_id, last_line, turn_count, updated`` of entries that count as sessions."""
    return (session_entries(state).filter("is_session")
            .select(F.col("entry_key").alias("session_id"), "last_line", "turn_count", "updated"))


def with_checkpoint(df: DataFrame, cps: DataFrame) -> DataFrame:
    """Left-join checkpoints on ``session_id``; sessions without one start at -1 / 0."""
    j = df.join(cps, "session_id", "left")
    return (j.withColumn("last_line", F.coalesce("last_line", F.lit(-1)).cast("bigint"))
            .withColumn("turn_count", F.coalesce("turn_count", F.lit(0)).cast("bigint")))


def prune(state: DataFrame, now: datetime | None = None, ttl_hours: int = config.SESSION_TTL_HOURS) -> DataFrame:
    """Session entries with ``kept`` = updated at or after ``now - ttl`` (missing updated = epoch).

    ``now`` defaults to the latest snapshot time in the table.
    """
    se = session_entries(state).filter("is_session")
    if now is not None:
        now_col = F.lit(now).cast("timestamp")
    else:
        now_col = state.agg(F.max("snapshot_at")).scalar()
    updated = F.coalesce("updated", F.lit("1970-01-01 00:00:00").cast("timestamp"))
    kept = updated >= now_col - F.expr(f"INTERVAL {ttl_hours} HOURS")
    return se.select("entry_key", "updated", kept.alias("kept"))


def cwd_map(state: DataFrame) -> DataFrame:
    """Mappings ``cwd -> session_id`` of the ``_active_by_cwd`` entry at its latest snapshot."""
    e = latest_entries(state).filter(F.col("entry_key") == "_active_by_cwd")
    m = F.try_variant_get(J.parse_json_strict("entry_json"), "$", "map<string,string>")
    return e.select(F.explode(m).alias("cwd", "session_id"))
