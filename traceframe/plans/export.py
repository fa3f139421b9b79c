"""Export jobs: the records a tracing backend receives, and how they are shaped.

Generation output and metadata, usage, display names, emission order, size
caps, sampling, masking, embedded media and the trace records themselves.
Every function takes ``(spark, root)`` and returns a DataFrame; writers take
a DataFrame and a path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traceframe import config
from traceframe.functions import text as T
from traceframe.operators import export as X
from traceframe.operators import lifecycle as L
from traceframe.operators import messages
from traceframe.plans.events import FLAGGED_EVENTS_SQL
from traceframe.plans.model import EventModel, TranscriptModel
from traceframe.plans.transcripts import (_GENERATIONS_BY_FILE_SQL, _TURNS_BY_FILE_SQL, BOUNDED_LINES_SQL,
                                          GENERATIONS_SQL, TOOL_CALLS_SQL, TURNS_SQL)

GEN_KEY = ["session_id", "agent_id", "turn_key", "call_index"]


def generation_output(spark: SparkSession, root: str) -> DataFrame:
    """JSON output record of every generation."""
    g = TranscriptModel.load(spark, root).generations
    return g.select(*GEN_KEY, X.generation_output(g).alias("output"))


def generation_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Stop reason, end time, thinking flag and non-zero cache counters of every generation."""
    g = TranscriptModel.load(spark, root).generations
    return g.select(*GEN_KEY, *[c.alias(k) for k, c in X.generation_metadata_cols().items()])


def usage_details(spark: SparkSession, root: str) -> DataFrame:
    """Token usage of every generation: input, output and total only where positive."""
    g = TranscriptModel.load(spark, root).generations
    return g.select(*GEN_KEY, *[c.cast("bigint").alias(k) for k, c in X.usage_details().items()])


def _names(m: TranscriptModel, prefix: str) -> DataFrame:
    return X.observation_names(m.main_turns, m.main_generations, m.main_tool_calls, prefix)


def observation_names(spark: SparkSession, root: str, prefix: str = config.DEFAULT_PREFIX) -> DataFrame:
    """Display names of trace, generation and tool records of main transcripts."""
    return _names(TranscriptModel.load(spark, root), prefix)


def emission_order(spark: SparkSession, root: str) -> DataFrame:
    """Rank of every record in the per-session export order."""
    m = TranscriptModel.load(spark, root)
    return X.emission_order(m.main_turns, m.main_generations, m.main_tool_calls, m.chunk_lines)


def generation_records(m: TranscriptModel) -> DataFrame:
    """One record per main-file generation: input (turn prompt), output and metadata JSON."""
    g = m.main_generations
    t = m.main_turns.select("file_path", "turn_key", "user_text")
    rec = g.select("session_id", "file_path", "turn_key", "call_index", "blocks", "text", "thinking",
                   "stop_reason", "end_ts", "cache_read", "cache_creation")
    rec = rec.select("session_id", "file_path", "turn_key", "call_index",
                     X.generation_output(rec).alias("output"), X.generation_metadata_json().alias("metadata"))
    return rec.join(t, ["file_path", "turn_key"], "left").select(
        "session_id", "turn_key", "call_index", F.col("user_text").alias("input"), "output", "metadata")


def cap_record_size(spark: SparkSession, root: str, limit: int = config.MAX_RECORD_BYTES) -> DataFrame:
    """Generation records with their largest fields replaced by a marker while over ``limit`` bytes."""
    recs = generation_records(TranscriptModel.load(spark, root))
    return X.cap_record_size(recs, limit).select("session_id", "turn_key", "call_index", "input", "output",
                                                 "metadata", "capped_fields")


def drop_oversize(spark: SparkSession, root: str, limit: int = config.MAX_RECORD_BYTES) -> DataFrame:
    """Capped records that fit in ``limit`` bytes, with their size."""
    recs = generation_records(TranscriptModel.load(spark, root))
    capped = X.cap_record_size(recs, limit)
    return capped.filter(F.col("size_bytes") <= F.lit(limit)).select("session_id", "turn_key", "call_index",
                                                                     "size_bytes")


def _result_values(m: TranscriptModel) -> DataFrame:
    res = messages.content_blocks(m.classified.filter(F.col("kind") == "tool_result"))
    return (res.filter((F.col("btype") == "tool_result") & F.col("result_text").isNotNull())
            .select("file_path", "line_no", F.col("block_pos").cast("int").alias("block_pos"),
                    F.col("result_text").alias("text")))


def extract_media(spark: SparkSession, root: str) -> DataFrame:
    """Media table: every tool result that is a whole base64 data URI."""
    media = X.media_values(_result_values(TranscriptModel.load(spark, root)))
    return media.select("file_path", "line_no", "block_pos", "content_type", "n_bytes", "sha256")


def media_replaced_results(spark: SparkSession, root: str) -> DataFrame:
    """Tool result texts as exported: media values replaced by a reference to their media row."""
    return X.replace_media(_result_values(TranscriptModel.load(spark, root)))


def mask_fields(spark: SparkSession, root: str, mask: Callable[[Column], Column] | None = None,
                py_mask: Callable[[str], str] | None = None) -> DataFrame:
    """Tool call input and output after the mask (default: user names in home paths)."""
    c = TranscriptModel.load(spark, root).tool_calls
    out = X.mask_columns(c, ("input", "output"), mask=mask, py_mask=py_mask)
    return out.select("session_id", "agent_id", "turn_key", "call_index", "pos", "input_out", "output_out")


def trace_sample(spark: SparkSession, root: str, rate: float | None = 0.5) -> DataFrame:
    """Main-file generations of the traces kept at sampling ``rate``."""
    g = TranscriptModel.load(spark, root).main_generations
    key = F.concat_ws(":", F.col("session_id"), F.col("turn_key").cast("string"))
    return X.sample_traces(g, rate, key).select("session_id", "turn_key", "call_index")


def trace_records_of(m: TranscriptModel, prefix: str = config.DEFAULT_PREFIX) -> DataFrame:
    t = m.main_turns
    return t.select(
        "session_id", "turn_key",
        F.concat(F.lit(f"{prefix} - Turn "), F.col("turn_number").cast("string")).alias("name"),
        F.col("user_text").alias("input"), F.col("final_text").alias("output"),
        F.array(F.lit(prefix)).alias("tags"), T.basename("file_path").alias("transcript"),
        "turn_number", "is_complete", "user_ts")


def trace_records(spark: SparkSession, root: str, prefix: str = config.DEFAULT_PREFIX) -> DataFrame:
    """One trace record per answered main-session turn."""
    return trace_records_of(TranscriptModel.load(spark, root), prefix).drop("user_ts")


def write_trace_records(records: DataFrame, path: str) -> None:
    """Write trace records partitioned by day of the prompt.

    Dynamic partition overwrite replaces only the days present in
    ``records``, so a rerun writes the same records again instead of adding
    copies.  Rows are spread by turn, not by day, so one busy day is written
    by many tasks.
    """
    out = records.withColumn("day", F.to_date("user_ts"))
    (out.repartition("session_id", "turn_key").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def tool_spans(spark: SparkSession, root: str) -> DataFrame:
    """Main-file tool calls with the start time recorded by their latest pre-tool event."""
    calls = TranscriptModel.load(spark, root).main_tool_calls
    pre = L.latest_pre_tool(EventModel.load(spark, root).events)
    j = calls.join(pre, ["session_id", "tool_use_id"], "left")
    return j.select("session_id", "turn_key", "call_index", "pos", "tool_use_id",
                    F.col("pre_ts").alias("start_ts"), F.col("result_ts").alias("end_ts"), "duration_ms")


def tool_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Metadata of every tool span: id, duration if known, result time, subagent id if any."""
    c = TranscriptModel.load(spark, root).tool_calls
    return c.select("session_id", F.col("agent_id").alias("agent_id_file"), "turn_key", "call_index", "pos",
                    F.col("tool_use_id").alias("tool_id"), "duration_ms", F.col("result_ts").alias("ts"),
                    T.nonempty("result_agent_id").alias("agent_id"))


def tool_usage_summary(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per tool name: calls, results, errors, timed calls and approximate p50/p95 run time."""
    calls = TranscriptModel.load(spark, root).tool_calls
    em = EventModel.load(spark, root)
    d = L.tool_durations(em.turned)
    first = d.groupBy("session_id", "tool_use_id").agg(
        F.min_by("duration_ms", F.struct("end_ts", "event_id")).alias("run_ms"))
    j = calls.join(first, ["session_id", "tool_use_id"], "left")
    pct = F.percentile_approx("run_ms", [0.5, 0.95], accuracy)
    agg = j.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count(F.when(F.col("has_result"), 1)).alias("n_with_result"),
        F.count(F.when(F.col("is_error"), 1)).alias("n_error"),
        F.count("run_ms").alias("n_timed"), pct.alias("p"))
    return agg.select("name", "n_calls", "n_with_result", "n_error", "n_timed",
                      F.col("p")[0].cast("bigint").alias("p50_ms"), F.col("p")[1].cast("bigint").alias("p95_ms"))


def truncate_nested(spark: SparkSession, root: str, n: int = config.MAX_TEXT_CHARS) -> DataFrame:
    """Post-tool input and response JSON with every string value cut to ``n`` code points."""
    events = EventModel.load(spark, root).events.filter(F.col("hook_event_name") == "PostToolUse")
    return events.select("event_id", X.truncate_json_strings("tool_input", n).alias("tool_input_out"),
                         X.truncate_json_strings("tool_response", n).alias("tool_response_out"))


# Reference SQL (DuckDB, input tables as views under their names) stating
# what some export jobs return; the test suite compares the jobs with it.

# Main-file tool calls with the time of their latest pre-tool event.
TOOL_SPANS_SQL = f"""
WITH c AS (SELECT * FROM ({TOOL_CALLS_SQL}) WHERE agent_id IS NULL),
f AS ({FLAGGED_EVENTS_SQL}),
p AS (SELECT session_id, tool_use_id, arg_max(received_at, (received_at, event_id)) AS pre_ts FROM f
      WHERE hook_event_name = 'PreToolUse' GROUP BY ALL)
SELECT c.session_id, c.turn_key, c.call_index, c.pos, c.tool_use_id, p.pre_ts AS start_ts, c.result_ts AS end_ts,
  c.duration_ms
FROM c LEFT JOIN p ON p.session_id = c.session_id AND p.tool_use_id = c.tool_use_id
"""

# Token usage per generation in trace form.
USAGE_DETAILS_SQL = f"""
SELECT session_id, agent_id, turn_key, call_index,
  CASE WHEN input_tokens > 0 THEN input_tokens END AS input,
  CASE WHEN output_tokens > 0 THEN output_tokens END AS output,
  CASE WHEN coalesce(input_tokens, 0) > 0 OR coalesce(output_tokens, 0) > 0
       THEN coalesce(input_tokens, 0) + coalesce(output_tokens, 0) END AS total
FROM ({GENERATIONS_SQL})
"""

# Display names of traces, generations and tool spans of main files.
OBSERVATION_NAMES_SQL = f"""
SELECT session_id, turn_key, 'trace' AS kind, 0 AS pos, 'Agent - Turn ' || turn_number::VARCHAR AS name
FROM ({TURNS_SQL}) WHERE agent_id IS NULL
UNION ALL
SELECT session_id, turn_key, 'generation', call_index,
  CASE WHEN call_total > 1 THEN 'LLM Call ' || call_index::VARCHAR || '/' || call_total::VARCHAR ELSE 'Agent Response' END
FROM ({GENERATIONS_SQL}) WHERE agent_id IS NULL
UNION ALL
SELECT session_id, turn_key, 'tool', 1000 * call_index + pos, 'Tool: ' || coalesce(name, '')
FROM ({TOOL_CALLS_SQL}) WHERE agent_id IS NULL
"""

# Metadata of every tool span.
TOOL_METADATA_SQL = f"""
SELECT session_id, agent_id AS agent_id_file, turn_key, call_index, pos, tool_use_id AS tool_id, duration_ms,
  result_ts AS ts, nullif(result_agent_id, '') AS agent_id
FROM ({TOOL_CALLS_SQL})
"""

# One trace record per answered main-file turn.
TRACE_RECORDS_SQL = f"""
WITH t AS ({_TURNS_BY_FILE_SQL})
SELECT session_id, turn_key, 'Agent - Turn ' || turn_number::VARCHAR AS name, user_text AS input,
  final_text AS output, ['Agent'] AS tags, regexp_replace(file_path, '^.*/', '') AS transcript, turn_number, is_complete
FROM t WHERE agent_id IS NULL
"""

# Stable export order of main-file records per session.
EMISSION_ORDER_SQL = f"""
WITH r AS (
  SELECT session_id, turn_key, 'trace' AS kind, 0 AS pos, 0 AS a, 0 AS b, 0 AS c FROM ({TURNS_SQL}) WHERE agent_id IS NULL
  UNION ALL
  SELECT session_id, turn_key, 'generation', call_index, 1, call_index, -1 FROM ({GENERATIONS_SQL}) WHERE agent_id IS NULL
  UNION ALL
  SELECT session_id, turn_key, 'tool', 1000 * call_index + pos, 1, call_index, pos FROM ({TOOL_CALLS_SQL})
  WHERE agent_id IS NULL)
SELECT session_id, turn_key, kind, pos::INTEGER AS pos,
  row_number() OVER (PARTITION BY session_id ORDER BY turn_key, a, b, c) AS rank
FROM r
"""

# Tool inputs and outputs with home-folder user names masked.
MASK_FIELDS_SQL = f"""
SELECT session_id, agent_id, turn_key, call_index, pos,
  regexp_replace(input, '/home/[^/{config.WS[1:-1]}]+', '/home/<user>', 'g') AS input_out,
  regexp_replace(output, '/home/[^/{config.WS[1:-1]}]+', '/home/<user>', 'g') AS output_out
FROM ({TOOL_CALLS_SQL})
"""

# Metadata of each generation: stop reason, end time, thinking flag, non-zero cache counters.
GENERATION_METADATA_SQL = f"""
WITH g AS ({_GENERATIONS_BY_FILE_SQL}),
c AS (
  SELECT file_path, turn_key, json_extract_string(raw, '$.message.id') AS msg_id,
    arg_max_null(TRY_CAST(json_extract_string(raw, '$.message.usage.cache_read_input_tokens') AS BIGINT), line_no) AS cr,
    arg_max_null(TRY_CAST(json_extract_string(raw, '$.message.usage.cache_creation_input_tokens') AS BIGINT), line_no) AS cc
  FROM ({BOUNDED_LINES_SQL}) WHERE kind = 'assistant' AND turn_key IS NOT NULL GROUP BY ALL)
SELECT g.session_id, g.agent_id, g.turn_key, g.call_index, coalesce(g.stop_reason, '') AS stop_reason,
  g.end_ts AS ended, CASE WHEN g.thinking IS NOT NULL THEN 'true' ELSE 'false' END AS has_thinking,
  nullif(c.cr, 0) AS cache_read, nullif(c.cc, 0) AS cache_creation
FROM g JOIN c ON c.file_path = g.file_path AND c.turn_key = g.turn_key AND c.msg_id IS NOT DISTINCT FROM g.msg_id
"""
