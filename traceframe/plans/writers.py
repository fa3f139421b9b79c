"""Writers of the ingest and scoring tables.

Each writer recomputes its tables from the whole input it is given and
replaces what it wrote before, so a rerun on the same input leaves the
written rows unchanged.

Large tables are laid out by a stable hash bucket of the session rather
than one folder per session: a session's rows always land in the same
partition folder (so later jobs prune to the sessions they need), while the
number of folders stays bounded however many sessions exist.  Inside a
bucket, rows are sorted by file and line so that row groups carry tight
min/max statistics for ``file_path`` and ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traceframe import config
from traceframe.operators.ordered import time_chunk, value_chunk
from traceframe.plans import scoring
from traceframe.plans.model import EventModel, TranscriptModel
from traceframe.sources import hook_events as H
from traceframe.sources import transcripts

SESSION_BUCKETS = 256


def session_bucket(col: str = "session_id", n: int = SESSION_BUCKETS) -> Column:
    """Stable bucket of a session id in ``[0, n)`` (xxHash64; NULL ids share one bucket)."""
    return F.pmod(F.xxhash64(F.coalesce(F.col(col), F.lit(""))), F.lit(n)).cast("int")


def _write_bucketed(df: DataFrame, path: str, sort: list[str], chunk: Column, n: int) -> None:
    """Replace the whole table; ``chunk`` splits a session, so that several tasks write a long one."""
    out = df.withColumn("session_bucket", session_bucket("session_id", n))
    (out.repartition("session_bucket", chunk).sortWithinPartitions("session_bucket", *sort)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("session_bucket").parquet(path))


def write_transcript_ingest(spark: SparkSession, root: str, out: str, n_buckets: int = SESSION_BUCKETS) -> None:
    """Write ``out/lines`` (every numbered line) and ``out/quarantine`` (lines that are not JSON objects).

    Both tables are partitioned by the session bucket and replaced whole, so
    a line that was cut and later finished leaves the quarantine.
    """
    chunk = value_chunk("line_no", config.LINE_CHUNK_LINES)
    m = TranscriptModel.load(spark, root)
    lines = m.parsed.select("session_id", "agent_id", "file_path", "line_no", "raw", "valid", "msg_type", "ts")
    _write_bucketed(lines, f"{out}/lines", ["file_path", "line_no"], chunk, n_buckets)
    _write_bucketed(transcripts.quarantine(m.parsed), f"{out}/quarantine", ["file_path", "line_no"], chunk, n_buckets)


def write_hook_event_ingest(spark: SparkSession, root: str, out: str, n_buckets: int = SESSION_BUCKETS) -> None:
    """Write ``out/events`` (typed events, one row per event id) and ``out/quarantine``
    (rejected payloads with event id and reason)."""
    m = EventModel.load(spark, root)
    _write_bucketed(m.events.select(*H.TYPED_COLUMNS), f"{out}/events", ["session_id", "received_at", "event_id"],
                    time_chunk("received_at", config.EVENT_CHUNK_SECONDS), n_buckets)
    (H.quarantine(m.parsed).repartition("event_id").sortWithinPartitions("event_id")
     .write.mode("overwrite").parquet(f"{out}/quarantine"))


def write_score_table(spark: SparkSession, root: str, out: str) -> None:
    """Write the current scores keyed by score id to ``out``.

    Runs that fail to parse or resolve to no target produce no write, so
    they leave no row.  The table is small (one row per scored target) and
    is replaced whole.
    """
    t = scoring.score_table(spark, root)
    t.repartition("score_id").sortWithinPartitions("score_id").write.mode("overwrite").parquet(out)
