"""Tracer-state jobs: checkpoints, incremental reads, progress, pruning.

Every function takes ``(spark, root)`` and returns a DataFrame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traceframe.operators import checkpoints as C
from traceframe.plans.model import TranscriptModel
from traceframe.plans.transcripts import TRANSCRIPT_INGEST_SQL, TURNS_SQL
from traceframe.sources import tables
from traceframe.sources import transcripts as S


def session_entries(spark: SparkSession, root: str) -> DataFrame:
    """State entries read as checkpoints, with defaults."""
    return C.session_entries(tables.state_entries(spark, root))


def _main_sessions(m: TranscriptModel) -> DataFrame:
    return m.lines.select("session_id").distinct()


def incremental_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each main transcript above the tracer's checkpoint."""
    m = TranscriptModel.load(spark, root, main_only=True)
    cps = C.checkpoints(tables.state_entries(spark, root))
    lines = C.with_checkpoint(m.indexed, cps)
    return (lines.filter(F.col("line_no") > F.col("last_line"))
            .select("session_id", "line_no", "raw", F.col("last_line").alias("checkpoint")))


def skip_to_end(spark: SparkSession, root: str) -> DataFrame:
    """Start position of each main transcript; never-seen sessions skip to the end."""
    m = TranscriptModel.load(spark, root, main_only=True)
    ends = S.end_lines(m.lines, m.read_once).select("session_id", "end_line")
    cps = C.checkpoints(tables.state_entries(spark, root))
    j = C.with_checkpoint(ends, cps)
    start = F.when((F.col("last_line") == -1) & (F.col("end_line") > 0), F.col("end_line")).otherwise(F.col("last_line"))
    return j.select("session_id", "last_line", "end_line", start.alias("start_line"),
                    (start != F.col("last_line")).alias("skipped"))


def _new_turns(m: TranscriptModel, cps: DataFrame) -> DataFrame:
    from traceframe import config
    from traceframe.operators.ordered import row_number_chunked, value_chunk

    t = C.with_checkpoint(m.turns, cps).filter(F.col("turn_key") > F.col("last_line"))
    # The checkpoint belongs to the session, so numbering continues per session.
    t = row_number_chunked(t, ["session_id"], ["turn_key"], value_chunk("turn_key", config.LINE_CHUNK_LINES), "rank")
    return t.withColumn("new_turn_number", (F.col("turn_count") + F.col("rank")).cast("bigint"))


def turn_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Numbers of the turns not yet traced, continuing after the stored turn count."""
    m = TranscriptModel.load(spark, root, main_only=True)
    cps = C.checkpoints(tables.state_entries(spark, root))
    return _new_turns(m, cps).select("session_id", "turn_key", F.col("new_turn_number").alias("turn_number"))


def _progress(spark: SparkSession, root: str) -> DataFrame:
    m = TranscriptModel.load(spark, root, main_only=True)
    cps = C.checkpoints(tables.state_entries(spark, root))
    new_lines = (C.with_checkpoint(m.parsed, cps).filter(F.col("line_no") > F.col("last_line"))
                 .groupBy("session_id").agg(F.max("line_no").alias("max_new"), F.count(F.lit(1)).alias("n_new"),
                                            F.max("ts").alias("max_ts")))
    emitted = _new_turns(m, cps).groupBy("session_id").agg(F.count(F.lit(1)).alias("emitted"))
    s = C.with_checkpoint(_main_sessions(m), cps)
    s = s.join(new_lines, "session_id", "left").join(emitted, "session_id", "left")
    return s.withColumn("emitted", F.coalesce("emitted", F.lit(0)).cast("bigint"))


def next_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """Checkpoint after a trace-building run: advanced only if a turn was emitted."""
    s = _progress(spark, root)
    adv = F.col("emitted") > 0
    return s.select("session_id", F.col("last_line").alias("old_last_line"),
                    F.when(adv, F.col("max_new")).otherwise(F.col("last_line")).cast("bigint").alias("last_line"),
                    F.when(adv, F.col("turn_count") + F.col("emitted")).otherwise(F.col("turn_count"))
                    .cast("bigint").alias("turn_count"), "emitted")


def session_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per session: lines read, turns traced, time of the last run."""
    s = _progress(spark, root)
    adv = F.col("emitted") > 0
    return s.select("session_id",
                    F.when(adv, F.col("max_new")).otherwise(F.col("last_line")).cast("bigint").alias("last_line"),
                    F.when(adv, F.col("turn_count") + F.col("emitted")).otherwise(F.col("turn_count"))
                    .cast("bigint").alias("turn_count"),
                    F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new_lines"),
                    F.when(adv, F.col("max_ts")).otherwise(F.col("updated")).alias("updated"))


def session_prune(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Session entries kept or dropped by the 24-hour idle rule."""
    return C.prune(tables.state_entries(spark, root), now)


def cwd_gc(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Working-directory mappings kept only where their session survived pruning."""
    state = tables.state_entries(spark, root)
    kept = C.prune(state, now).filter("kept").select(F.col("entry_key").alias("session_id"),
                                                      F.lit(True).alias("k"))
    m = C.cwd_map(state).join(kept, "session_id", "left")
    return m.select("cwd", "session_id", F.coalesce("k", F.lit(False)).alias("kept"))

# Reference SQL (DuckDB, input tables as views under their names) stating
# what the state jobs return; the test suite compares the jobs with it.

_NUM = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"
# Every entry at its key's latest snapshot, with the checkpoint fields read from it.
_LATEST_ENTRIES_SQL = f"""
WITH d AS (SELECT DISTINCT entry_key, snapshot_at, entry_json FROM state_entries),
l AS (SELECT * FROM d QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY entry_key)),
j AS (SELECT *, CASE WHEN json_valid(entry_json) AND json_type(entry_json) = 'OBJECT' THEN entry_json END AS o FROM l),
s AS (SELECT *, NOT starts_with(entry_key, '_') AND coalesce(json_type(o, '$.last_line') IN {_NUM}, false) AS is_session
      FROM j)
SELECT entry_key, snapshot_at, entry_json, is_session,
  CASE WHEN is_session THEN trunc(json_extract(o, '$.last_line')::DOUBLE)::BIGINT ELSE -1 END AS last_line,
  CASE WHEN is_session AND json_type(o, '$.turn_count') IN {_NUM}
       THEN trunc(json_extract(o, '$.turn_count')::DOUBLE)::BIGINT ELSE 0 END AS turn_count,
  CASE WHEN is_session THEN try_cast(try_cast(nullif(CASE WHEN json_type(o, '$.updated') = 'VARCHAR'
       THEN json_extract_string(o, '$.updated') END, '') AS TIMESTAMPTZ) AS TIMESTAMP) END AS updated,
  CASE WHEN is_session THEN json_extract_string(o, '$.last_substantive_trace_id') END AS last_substantive_trace_id,
  CASE WHEN is_session THEN json_extract_string(o, '$.current_trace_id') END AS current_trace_id
FROM s
"""
# State entries read as session checkpoints.
SESSION_ENTRIES_SQL = f"""
SELECT entry_key, is_session, last_line, turn_count, updated, last_substantive_trace_id, current_trace_id
FROM ({_LATEST_ENTRIES_SQL})
"""
# Session entries kept by the 24-hour rule, now = latest snapshot.
SESSION_PRUNE_SQL = f"""
WITH e AS ({_LATEST_ENTRIES_SQL}), n AS (SELECT max(snapshot_at) AS now FROM state_entries)
SELECT entry_key, updated, coalesce(updated, TIMESTAMP '1970-01-01') >= n.now - INTERVAL 24 HOURS AS kept
FROM e, n WHERE is_session
"""
# cwd mappings whose session survives the prune.
CWD_GC_SQL = f"""
WITH p AS ({SESSION_PRUNE_SQL}),
m AS (SELECT entry_json FROM ({_LATEST_ENTRIES_SQL}) WHERE entry_key = '_active_by_cwd'),
kv AS (SELECT e.key AS cwd, json_extract_string(e.value, '$') AS session_id FROM m, json_each(m.entry_json) e)
SELECT kv.cwd, kv.session_id, coalesce(p.kept, false) AS kept FROM kv LEFT JOIN p ON p.entry_key = kv.session_id
"""
# Checkpoint of every session that has a main file.
_MAIN_CHECKPOINTS_SQL = f"""
WITH s AS (SELECT DISTINCT session_id FROM transcript_lines
           WHERE NOT regexp_matches(file_path, '(?:^|/)agent-[^/]*\\.jsonl$')),
e AS (SELECT * FROM ({_LATEST_ENTRIES_SQL}) WHERE is_session)
SELECT s.session_id, coalesce(e.last_line, -1) AS last_line, coalesce(e.turn_count, 0) AS turn_count, e.updated
FROM s LEFT JOIN e ON e.entry_key = s.session_id
"""
# Main-file lines above the session's checkpoint.
INCREMENTAL_LINES_SQL = f"""
SELECT i.session_id, i.line_no, i.raw, c.last_line AS checkpoint
FROM ({TRANSCRIPT_INGEST_SQL}) i JOIN ({_MAIN_CHECKPOINTS_SQL}) c ON i.session_id = c.session_id
WHERE i.agent_id IS NULL AND i.line_no > c.last_line
"""
# Start line for sessions never seen: skip to the end unless the log has one line.
SKIP_TO_END_SQL = f"""
WITH c AS ({_MAIN_CHECKPOINTS_SQL}),
e AS (SELECT session_id, max(line_no) AS end_line FROM ({TRANSCRIPT_INGEST_SQL}) WHERE agent_id IS NULL
      GROUP BY session_id),
j AS (SELECT c.session_id, c.last_line, coalesce(e.end_line, -1)::BIGINT AS end_line FROM c LEFT JOIN e USING (session_id))
SELECT session_id, last_line, end_line,
  CASE WHEN last_line = -1 AND end_line > 0 THEN end_line ELSE last_line END AS start_line,
  (CASE WHEN last_line = -1 AND end_line > 0 THEN end_line ELSE last_line END) <> last_line AS skipped
FROM j
"""
# Turns above the checkpoint, numbered after the stored turn count.
TURN_NUMBERS_SQL = f"""
WITH c AS ({_MAIN_CHECKPOINTS_SQL}),
t AS (SELECT t.session_id, t.turn_key, c.turn_count FROM ({TURNS_SQL}) t JOIN c USING (session_id)
      WHERE t.agent_id IS NULL AND t.turn_key > c.last_line)
SELECT session_id, turn_key,
  (turn_count + row_number() OVER (PARTITION BY session_id ORDER BY turn_key))::BIGINT AS turn_number
FROM t
"""
_PROGRESS_SQL = f"""
WITH c AS ({_MAIN_CHECKPOINTS_SQL}),
n AS (SELECT session_id, count(*) AS n_new, max(line_no) AS max_line, max(ts) AS max_ts
      FROM ({INCREMENTAL_LINES_SQL.replace('i.raw,', 'i.raw, i.ts,')}) GROUP BY session_id),
t AS (SELECT session_id, count(*) AS emitted FROM ({TURN_NUMBERS_SQL}) GROUP BY session_id)
SELECT c.session_id, c.last_line AS old_last_line, c.turn_count AS old_turn_count, c.updated AS old_updated,
  coalesce(t.emitted, 0)::BIGINT AS emitted, coalesce(n.n_new, 0)::BIGINT AS n_new_lines, n.max_line, n.max_ts
FROM c LEFT JOIN n USING (session_id) LEFT JOIN t USING (session_id)
"""
# Checkpoint after a trace-building run: advances only if a turn was emitted.
NEXT_CHECKPOINT_SQL = f"""
SELECT session_id, old_last_line, CASE WHEN emitted > 0 THEN max_line ELSE old_last_line END AS last_line,
  CASE WHEN emitted > 0 THEN old_turn_count + emitted ELSE old_turn_count END AS turn_count, emitted
FROM ({_PROGRESS_SQL})
"""
# How far tracing got per session.
SESSION_PROGRESS_SQL = f"""
SELECT session_id, CASE WHEN emitted > 0 THEN max_line ELSE old_last_line END AS last_line,
  CASE WHEN emitted > 0 THEN old_turn_count + emitted ELSE old_turn_count END AS turn_count, n_new_lines,
  CASE WHEN emitted > 0 THEN max_ts ELSE old_updated END AS updated
FROM ({_PROGRESS_SQL})
"""
