"""Transcript jobs: ingest, numbering, classification, turns, generations, tool calls.

Every function takes ``(spark, root)`` — ``root`` is the folder of the trace
store (see :mod:`traceframe.sources.tables`) — and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traceframe import config
from traceframe.functions import json as J
from traceframe.functions import text as T
from traceframe.operators import messages
from traceframe.operators import turns as turn_ops
from traceframe.plans.model import TranscriptModel
from traceframe.sources import tables, transcripts

GEN_KEY = ["session_id", "agent_id", "turn_key", "call_index"]


def transcript_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Numbered lines that are not JSON objects, with reason malformed / not_object."""
    m = TranscriptModel.load(spark, root)
    return transcripts.quarantine(m.read_once)


def transcript_end_line(spark: SparkSession, root: str) -> DataFrame:
    """Per file: last line index (-1 if none counted), line count, invalid count."""
    m = TranscriptModel.load(spark, root)
    return transcripts.end_lines(m.lines, m.read_once)


def message_classification(spark: SparkSession, root: str) -> DataFrame:
    """Kind of every valid line: human, tool_result, assistant or other."""
    m = TranscriptModel.load(spark, root)
    return messages.classify(m.read_once).filter("valid").select("file_path", "line_no", "session_id", "kind")


def classify_messages_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Kind of every valid line under the older role/content fallback rule."""
    m = TranscriptModel.load(spark, root)
    return messages.classify_legacy(m.read_once).select("file_path", "line_no", "role", "kind")


def turn_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Turn key and opener flag of every valid line."""
    m = TranscriptModel.load(spark, root)
    return m.bounded.select("file_path", "line_no", "session_id", "kind", "turn_key", "is_opener")


def generations(spark: SparkSession, root: str) -> DataFrame:
    """Streamed assistant chunks merged into one row per model response."""
    m = TranscriptModel.load(spark, root)
    return m.generations.select(
        "session_id", "agent_id", "turn_key", "call_index", "call_total", "msg_id", "model", "text",
        "thinking", "input_tokens", "output_tokens", "stop_reason", "start_ts", "end_ts", "n_tool_uses")


def turns(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per answered turn of every transcript (main and subagent)."""
    m = TranscriptModel.load(spark, root)
    return m.turns.select("session_id", "agent_id", "turn_key", "turn_number", "user_text", "user_ts",
                          "n_calls", "final_text", "is_complete")


def tool_calls(spark: SparkSession, root: str) -> DataFrame:
    """Every tool use paired with its first result in the turn."""
    m = TranscriptModel.load(spark, root)
    return m.tool_calls.select("session_id", "agent_id", "turn_key", "call_index", "pos", "tool_use_id",
                               "name", "input", "output", "result_ts", "duration_ms", "result_agent_id")


def tools_per_generation(spark: SparkSession, root: str) -> DataFrame:
    """Names and ids of the tools each generation called, in block order."""
    m = TranscriptModel.load(spark, root)
    uses = F.filter("blocks", lambda x: x["btype"] == "tool_use")
    return m.generations.select(
        *GEN_KEY,
        F.transform(uses, lambda x: x["tool_name"]).alias("tool_names"),
        F.transform(uses, lambda x: x["tool_id"]).alias("tool_ids"))


def last_turn(spark: SparkSession, root: str) -> DataFrame:
    """The last answered turn of each main session transcript."""
    m = TranscriptModel.load(spark, root, main_only=True)
    t = m.turns
    best = t.groupBy("session_id").agg(
        F.max_by(F.struct("turn_key", "turn_number", "n_calls", "is_complete"), "turn_key").alias("t"))
    return best.select("session_id", "t.turn_key", "t.turn_number", "t.n_calls", "t.is_complete")


def user_text(spark: SparkSession, root: str) -> DataFrame:
    """Prompt text of every turn opener: cut strings, JSON text for block arrays."""
    m = TranscriptModel.load(spark, root)
    return turn_ops.openers(m.classified, m.spans).select("file_path", "turn_key", F.col("user_text").alias("text"),
                                             "is_string")


def tool_result_text(spark: SparkSession, root: str) -> DataFrame:
    """Every tool result block flattened to text."""
    m = TranscriptModel.load(spark, root)
    res = messages.content_blocks(messages.classify(m.read_once).filter("valid and kind = 'tool_result'"))
    return (res.filter(F.col("btype") == "tool_result")
            .select("file_path", "line_no", F.col("block_pos").cast("int").alias("block_pos"), "tool_use_id",
                    F.col("result_text").alias("text")))


def truncate_text(spark: SparkSession, root: str, n: int = config.MAX_TEXT_CHARS) -> DataFrame:
    """Tool result texts cut to ``n`` code points with a marker."""
    r = tool_result_text(spark, root).filter(F.col("text").isNotNull())
    return r.select("file_path", "line_no", "block_pos", T.truncate("text", n).alias("out"),
                    T.was_truncated("text", n).alias("was_cut"))


def strip_model_suffix(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw model names of assistant chunks with the date suffix removed."""
    m = TranscriptModel.load(spark, root)
    a = (messages.classify(m.read_once).filter("valid and kind = 'assistant'")
         .select(J.string_at(F.col("v"), "$.message.model").alias("model_raw"))
         .filter(F.col("model_raw").isNotNull()))
    return (a.groupBy("model_raw").agg(F.count(F.lit(1)).alias("n_chunks"))
            .select("model_raw", T.strip_model_suffix("model_raw").alias("model"), "n_chunks"))


def session_usage_totals(spark: SparkSession, root: str) -> DataFrame:
    """Token usage per session and model over all generations."""
    m = TranscriptModel.load(spark, root)
    g = m.generations
    return g.groupBy("session_id", "model").agg(
        F.count(F.lit(1)).alias("n_generations"),
        F.count_distinct(F.coalesce("agent_id", F.lit("")), "turn_key").alias("n_turns"),
        F.sum(F.coalesce("input_tokens", F.lit(0))).cast("bigint").alias("input_tokens"),
        F.sum(F.coalesce("output_tokens", F.lit(0))).cast("bigint").alias("output_tokens"))


def turn_latency(spark: SparkSession, root: str) -> DataFrame:
    """Response times of every answered main-file turn.

    Seconds from the prompt to the start of the first generation and to the
    end of the last one, with the last generation's model, the number of
    model calls and completeness: the figures to watch latency per model and
    day.  Times the transcript lacks give NULL.
    """
    m = TranscriptModel.load(spark, root, main_only=True)
    g = m.generations.groupBy("file_path", "turn_key").agg(
        F.min_by("start_ts", "call_index").alias("first_start"),
        F.max_by(F.struct("end_ts", "model"), "call_index").alias("last"))
    t = m.turns.join(g, ["file_path", "turn_key"], "inner")

    def secs(a: str, b: str) -> F.Column:
        return ((F.unix_micros(b) - F.unix_micros(a)) / F.lit(1_000_000.0)).cast("double")

    return t.select("session_id", "turn_key", "turn_number", "user_ts", F.col("last.model").alias("model"),
                    "n_calls", secs("user_ts", "first_start").alias("first_response_s"),
                    secs("user_ts", "last.end_ts").alias("total_s"), "is_complete")


def model_usage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Token use per UTC day (of the generation's start) and model, main and subagent files.

    ``cache_read_share`` = cached input tokens over all input tokens (fresh
    plus cached) of the group, NULL when the group read no input at all.
    """
    g = TranscriptModel.load(spark, root).generations
    cr = F.coalesce("cache_read", F.lit(0))
    agg = g.groupBy(F.to_date("start_ts").alias("day"), "model").agg(
        F.count(F.lit(1)).alias("n_generations"),
        F.sum(F.coalesce("input_tokens", F.lit(0))).cast("bigint").alias("input_tokens"),
        F.sum(F.coalesce("output_tokens", F.lit(0))).cast("bigint").alias("output_tokens"),
        F.sum(cr).cast("bigint").alias("cache_read_tokens"))
    total_in = F.col("input_tokens") + F.col("cache_read_tokens")
    share = F.when(total_in > 0, F.col("cache_read_tokens") / total_in)
    return agg.select("day", "model", "n_generations", "input_tokens", "output_tokens", "cache_read_tokens",
                      share.cast("double").alias("cache_read_share"))


def safe_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Per main transcript: last line safe to consume, and how many trailing lines are held back."""
    m = TranscriptModel.load(spark, root, main_only=True)
    p = m.read_once
    s = p.groupBy("session_id").agg(
        F.max(F.when(F.col("valid"), F.col("line_no"))).alias("wm"), F.max("line_no").alias("end"))
    files = m.lines.select("session_id").distinct()
    out = files.join(s, "session_id", "left")
    wm = F.coalesce("wm", F.lit(-1)).cast("bigint")
    return out.select("session_id", wm.alias("watermark"),
                      (F.coalesce("end", F.lit(-1)) - wm).cast("bigint").alias("held_back"))


def non_feedback_turns(spark: SparkSession, root: str, namespace: str = config.DEFAULT_NAMESPACE) -> DataFrame:
    """Main-file turns whose prompt is not a feedback command, renumbered."""
    from traceframe.operators.ordered import row_number_chunked, value_chunk

    m = TranscriptModel.load(spark, root, main_only=True)
    t = m.turns.withColumn("is_fb", F.col("is_string") & T.is_feedback_command("prompt_text", namespace))
    # Rank every turn of the session, then the kept ones: the difference is the
    # number of feedback turns before a kept turn.
    chunk = value_chunk("turn_key", m.chunk_lines)
    t = row_number_chunked(t, ["session_id"], ["turn_key"], chunk, "all_rank")
    keep = row_number_chunked(t.filter(~F.col("is_fb")), ["session_id"], ["turn_key"], chunk, "tn")
    before = (F.col("all_rank") - F.col("tn")).cast("bigint")
    return keep.select("session_id", "turn_key", F.col("tn").cast("int").alias("turn_number"),
                       before.alias("n_feedback_before"))


def launching_calls(m: TranscriptModel) -> DataFrame:
    """Per session and subagent id, the first main-file tool call ``p`` whose result names the subagent."""
    return (m.main_tool_calls.filter(F.col("result_agent_id").isNotNull())
            .groupBy("session_id", F.col("result_agent_id").alias("agent_id"))
            .agg(F.min(F.struct("turn_key", "call_index", "pos", "tool_use_id", "file_path")).alias("p")))


def subagent_files(m: TranscriptModel) -> DataFrame:
    """``session_id, file_path, agent_id`` of every subagent transcript."""
    return (m.lines.select("session_id", "file_path").distinct()
            .withColumn("agent_id", transcripts.agent_id_of("file_path")).filter(F.col("agent_id").isNotNull()))


def subagent_tree(spark: SparkSession, root: str) -> DataFrame:
    """Each subagent transcript with its parent tool call and the size of its own turn tree."""
    m = TranscriptModel.load(spark, root)
    sub_t = m.turns.filter(F.col("agent_id").isNotNull()).groupBy("file_path").agg(F.count(F.lit(1)).alias("n_turns"))
    sub_g = m.generations.filter(F.col("agent_id").isNotNull()).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_generations"))
    sub_c = m.tool_calls.filter(F.col("agent_id").isNotNull()).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_tool_calls"))
    out = (subagent_files(m).join(sub_t, "file_path", "left").join(sub_g, "file_path", "left")
           .join(sub_c, "file_path", "left").join(launching_calls(m), ["session_id", "agent_id"], "left"))
    return out.select("session_id", "agent_id", F.col("p.turn_key").alias("parent_turn_key"),
                      F.col("p.tool_use_id").alias("parent_tool_use_id"),
                      F.coalesce("n_turns", F.lit(0)).cast("bigint").alias("n_turns"),
                      F.coalesce("n_generations", F.lit(0)).cast("bigint").alias("n_generations"),
                      F.coalesce("n_tool_calls", F.lit(0)).cast("bigint").alias("n_tool_calls"))


def transcript_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Whole ingest: repeats dropped, usable lines numbered per file and parsed, with a validity flag."""
    m = TranscriptModel.load(spark, root)
    return m.read_once.select("session_id", "agent_id", "file_path", "line_no", "raw", "valid", "msg_type", "ts")


# Reference SQL (DuckDB, input tables as views under their names) stating
# what the transcript jobs return, written independently of the Spark plans;
# the test suite compares the jobs with it.

# Numbered lines: blank rows dropped, the longest text per (file, position)
# kept, line_no the rank by position, validity = the text is one JSON object.
TRANSCRIPT_INGEST_SQL = f"""
WITH nb AS (
  SELECT * FROM transcript_lines WHERE NOT regexp_full_match(raw, '{config.WS}*')),
best AS (
  SELECT *, row_number() OVER (PARTITION BY file_path, byte_pos ORDER BY length(raw) DESC, raw DESC, session_id DESC) AS k
  FROM nb),
n AS (
  SELECT session_id, file_path, byte_pos, raw,
         row_number() OVER (PARTITION BY file_path ORDER BY byte_pos) - 1 AS line_no
  FROM best WHERE k = 1),
j AS (
  SELECT *, CASE WHEN json_valid(raw) THEN raw END AS j0 FROM n),
p AS (
  SELECT *, coalesce(json_type(j0) = 'OBJECT', false) AS valid FROM j)
SELECT session_id,
  nullif(regexp_extract(file_path, '(?:^|/)agent-([^/]*)\\.jsonl$', 1), '') AS agent_id,
  file_path, line_no, raw, valid,
  CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END AS msg_type,
  try_cast(try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) AS TIMESTAMP) AS ts
FROM (SELECT *, CASE WHEN valid THEN j0 END AS j FROM p)
"""

# Valid lines with their message kind.
_CLASSIFIED_SQL = f"""
WITH i AS ({TRANSCRIPT_INGEST_SQL}),
v AS (SELECT * FROM i WHERE valid),
c AS (
  SELECT *, json_type(raw, '$.message.content') AS ck FROM v)
SELECT *,
  CASE WHEN msg_type = 'assistant' THEN 'assistant'
       WHEN msg_type = 'user' THEN
         CASE WHEN ck = 'VARCHAR' THEN 'human'
              WHEN ck = 'ARRAY' THEN
                CASE WHEN list_contains(json_extract_string(raw, '$.message.content[*].type'), 'tool_result')
                     THEN 'tool_result' ELSE 'human' END
              ELSE 'other' END
       ELSE 'other' END AS kind
FROM c
"""

MESSAGE_CLASSIFICATION_SQL = f"""
SELECT file_path, line_no, session_id, kind FROM ({_CLASSIFIED_SQL})
"""

# Turn openers (first human line, missing/null promptId, or a promptId that
# differs from the previous human line's) and the running turn key.
BOUNDED_LINES_SQL = f"""
WITH c AS ({_CLASSIFIED_SQL}),
h AS (
  SELECT file_path, line_no,
    CASE WHEN json_type(raw, '$.promptId') IN ('NULL') OR json_type(raw, '$.promptId') IS NULL THEN NULL
         ELSE json_extract(raw, '$.promptId')::VARCHAR END AS pid,
    row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS hn
  FROM c WHERE kind = 'human'),
hp AS (
  SELECT *, lag(pid) OVER (PARTITION BY file_path ORDER BY line_no) AS ppid FROM h),
o AS (
  SELECT file_path, line_no, (hn = 1 OR pid IS NULL OR ppid IS NULL OR pid <> ppid) AS is_opener FROM hp)
SELECT c.*, coalesce(o.is_opener, false) AS is_opener,
  max(CASE WHEN o.is_opener THEN c.line_no END) OVER (PARTITION BY c.file_path ORDER BY c.line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS turn_key
FROM c LEFT JOIN o ON c.file_path = o.file_path AND c.line_no = o.line_no
"""

TURN_BOUNDARIES_SQL = f"""
SELECT file_path, line_no, session_id, kind, turn_key, is_opener FROM ({BOUNDED_LINES_SQL})
"""

# Content blocks of assistant chunks in (line, block) order per response, with
# the position of each block after runs of adjacent text blocks are merged.
_GENERATION_BLOCKS_SQL = f"""
WITH b AS ({BOUNDED_LINES_SQL}),
a AS (
  SELECT session_id, agent_id, file_path, turn_key, line_no, ts, raw,
    json_extract_string(raw, '$.message.id') AS msg_id, ck
  FROM b WHERE kind = 'assistant' AND turn_key IS NOT NULL),
blk AS (
  SELECT a.*, unnest(json_extract(raw, '$.message.content[*]')) AS blk,
         generate_subscripts(json_extract(raw, '$.message.content[*]'), 1) - 1 AS bpos
  FROM a WHERE ck = 'ARRAY'
  UNION ALL
  SELECT a.*, NULL::JSON AS blk, 0 AS bpos FROM a WHERE ck = 'VARCHAR'),
t AS (
  SELECT *, CASE WHEN blk IS NOT NULL AND json_type(blk, '$.type') = 'VARCHAR'
                 THEN json_extract_string(blk, '$.type') END AS btype FROM blk),
o AS (
  SELECT *,
    row_number() OVER (PARTITION BY file_path, turn_key, msg_id ORDER BY line_no, bpos) AS k,
    coalesce(lag(btype) OVER (PARTITION BY file_path, turn_key, msg_id ORDER BY line_no, bpos) = 'text', false) AS prev_text
  FROM t),
m AS (
  SELECT *, sum(CASE WHEN btype = 'text' AND prev_text THEN 0 ELSE 1 END)
      OVER (PARTITION BY file_path, turn_key, msg_id ORDER BY line_no, bpos ROWS UNBOUNDED PRECEDING) - 1 AS mpos
  FROM o)
SELECT * FROM m
"""

_MERGED_BLOCKS_SQL = f"""
SELECT file_path, turn_key, msg_id, mpos, min(btype) AS btype,
  string_agg(coalesce(json_extract_string(blk, '$.text'), ''), '' ORDER BY line_no, bpos) AS text,
  min(CASE WHEN btype = 'tool_use' THEN json_extract_string(blk, '$.id') END) AS tool_id,
  min(CASE WHEN btype = 'tool_use' THEN json_extract_string(blk, '$.name') END) AS tool_name,
  min(CASE WHEN btype = 'tool_use' THEN json_extract(blk, '$.input')::VARCHAR END) AS input
FROM ({_GENERATION_BLOCKS_SQL}) GROUP BY file_path, turn_key, msg_id, mpos
"""

# One row per model response of a turn (with its file).
_GENERATIONS_BY_FILE_SQL = f"""
WITH b AS ({BOUNDED_LINES_SQL}),
a AS (
  SELECT session_id, agent_id, file_path, turn_key, line_no, ts, raw,
    json_extract_string(raw, '$.message.id') AS msg_id
  FROM b WHERE kind = 'assistant' AND turn_key IS NOT NULL),
g AS (
  SELECT file_path, turn_key, msg_id, min(session_id) AS session_id, min(agent_id) AS agent_id,
    min(line_no) AS first_line,
    arg_min_null(json_extract_string(raw, '$.message.model'), line_no) AS model_raw,
    arg_max_null(TRY_CAST(json_extract_string(raw, '$.message.usage.input_tokens') AS BIGINT), line_no) AS input_tokens,
    arg_max_null(TRY_CAST(json_extract_string(raw, '$.message.usage.output_tokens') AS BIGINT), line_no) AS output_tokens,
    arg_max_null(json_extract_string(raw, '$.message.stop_reason'), line_no) AS stop_reason,
    arg_min_null(ts, line_no) AS start_ts, arg_max_null(ts, line_no) AS end_ts
  FROM a GROUP BY file_path, turn_key, msg_id),
c AS ({_GENERATION_BLOCKS_SQL}),
tx AS (
  SELECT file_path, turn_key, msg_id,
    string_agg(text, chr(10) ORDER BY mpos) FILTER (WHERE btype = 'text') AS text,
    count(*) FILTER (WHERE btype = 'tool_use') AS n_tool_uses
  FROM ({_MERGED_BLOCKS_SQL}) GROUP BY file_path, turn_key, msg_id),
th AS (
  SELECT file_path, turn_key, msg_id,
    nullif(string_agg(coalesce(json_extract_string(blk, '$.thinking'), ''), chr(10) ORDER BY line_no, bpos)
           FILTER (WHERE btype = 'thinking'), '') AS thinking
  FROM c GROUP BY file_path, turn_key, msg_id)
SELECT g.session_id, g.agent_id, g.turn_key,
  CAST(row_number() OVER (PARTITION BY g.file_path, g.turn_key ORDER BY g.first_line) AS INTEGER) AS call_index,
  CAST(count(*) OVER (PARTITION BY g.file_path, g.turn_key) AS INTEGER) AS call_total,
  g.msg_id, regexp_replace(g.model_raw, '-[0-9]{{8}}$', '') AS model,
  coalesce(tx.text, '') AS text, th.thinking, g.input_tokens, g.output_tokens, g.stop_reason,
  g.start_ts, g.end_ts, CAST(coalesce(tx.n_tool_uses, 0) AS INTEGER) AS n_tool_uses, g.file_path
FROM g LEFT JOIN tx ON g.file_path = tx.file_path AND g.turn_key = tx.turn_key AND g.msg_id IS NOT DISTINCT FROM tx.msg_id
LEFT JOIN th ON g.file_path = th.file_path AND g.turn_key = th.turn_key AND g.msg_id IS NOT DISTINCT FROM th.msg_id
"""

# One row per model response of a turn.
GENERATIONS_SQL = f"""
SELECT * EXCLUDE (file_path) FROM ({_GENERATIONS_BY_FILE_SQL})
"""

# Text cut to 50 000 code points with the marker naming the cut count.
_MARK = "chr(10) || chr(10) || '[...truncated, ' || (length({x}) - 50000)::VARCHAR || ' more chars]'"

def _cut(x: str) -> str:
    return f"CASE WHEN length({x}) > 50000 THEN substring({x}, 1, 50000) || {_MARK.format(x=x)} ELSE {x} END"

# One row per answered turn (with its file).
_TURNS_BY_FILE_SQL = f"""
WITH b AS ({BOUNDED_LINES_SQL}),
op AS (
  SELECT session_id, agent_id, file_path, line_no AS turn_key, ts AS user_ts,
    CASE WHEN ck = 'VARCHAR' THEN {_cut("json_extract_string(raw, '$.message.content')")}
         WHEN ck = 'ARRAY' THEN json_extract(raw, '$.message.content')::VARCHAR END AS user_text
  FROM b WHERE is_opener),
lo AS (SELECT file_path, max(line_no) AS last_opener FROM b WHERE is_opener GROUP BY file_path),
ch AS (
  SELECT file_path, turn_key,
    bool_or(coalesce(json_extract_string(raw, '$.message.stop_reason') = 'end_turn', false)) AS any_end,
    bool_or(json_exists(raw, '$.message.stop_reason')) AS any_key
  FROM b WHERE kind = 'assistant' AND turn_key IS NOT NULL GROUP BY file_path, turn_key),
g AS ({_GENERATIONS_BY_FILE_SQL}),
pg AS (
  SELECT file_path AS f2, turn_key AS t2, max(call_index) AS n_calls, arg_max(text, call_index) AS final_raw
  FROM g GROUP BY file_path, turn_key),
j AS (
  SELECT op.*, ch.any_end, ch.any_key, lo.last_opener FROM op
  JOIN ch ON op.file_path = ch.file_path AND op.turn_key = ch.turn_key
  JOIN lo ON op.file_path = lo.file_path)
SELECT j.session_id, j.agent_id, j.turn_key,
  CAST(row_number() OVER (PARTITION BY j.file_path ORDER BY j.turn_key) AS INTEGER) AS turn_number,
  j.user_text, j.user_ts, CAST(pg.n_calls AS INTEGER) AS n_calls, {_cut("pg.final_raw")} AS final_text,
  (j.any_end OR (j.turn_key <> j.last_opener AND NOT j.any_key)) AS is_complete, j.file_path
FROM j JOIN pg ON j.file_path = pg.f2 AND j.turn_key = pg.t2
"""

# One row per answered turn.
TURNS_SQL = f"""
SELECT * EXCLUDE (file_path) FROM ({_TURNS_BY_FILE_SQL})
"""

# Tool uses with the first result of their id in the same turn.
TOOL_CALLS_SQL = f"""
WITH c AS ({_GENERATION_BLOCKS_SQL}),
mb AS ({_MERGED_BLOCKS_SQL}),
g AS ({_GENERATIONS_BY_FILE_SQL}),
uses AS (
  SELECT mb.file_path, mb.turn_key, mb.msg_id, mb.mpos AS pos, mb.tool_id, mb.tool_name, mb.input
  FROM mb WHERE btype = 'tool_use'),
b AS ({BOUNDED_LINES_SQL}),
rl AS (
  SELECT file_path, turn_key, line_no, ts, raw,
    unnest(json_extract(raw, '$.message.content[*]')) AS blk,
    generate_subscripts(json_extract(raw, '$.message.content[*]'), 1) AS bpos
  FROM b WHERE kind = 'tool_result' AND turn_key IS NOT NULL),
r AS (
  SELECT *, json_extract_string(blk, '$.tool_use_id') AS rid,
    CASE WHEN json_type(blk, '$.content') = 'VARCHAR' THEN json_extract_string(blk, '$.content')
         WHEN json_type(blk, '$.content') = 'ARRAY' THEN
           coalesce(array_to_string(list_transform(
             list_filter(json_extract(blk, '$.content[*]'), lambda x: json_extract_string(x, '$.type') = 'text'),
             lambda x: coalesce(json_extract_string(x, '$.text'), '')), ' '), '') END AS output,
    TRY_CAST(json_extract_string(raw, '$.toolUseResult.durationMs') AS BIGINT) AS duration_ms,
    json_extract_string(raw, '$.toolUseResult.agentId') AS result_agent_id,
    row_number() OVER (PARTITION BY file_path, turn_key, json_extract_string(blk, '$.tool_use_id')
                       ORDER BY line_no, bpos) AS k
  FROM rl WHERE json_extract_string(blk, '$.type') = 'tool_result'),
fr AS (SELECT * FROM r WHERE k = 1 AND rid IS NOT NULL)
SELECT g.session_id, g.agent_id, g.turn_key, g.call_index, CAST(u.pos AS INTEGER) AS pos,
  u.tool_id AS tool_use_id, u.tool_name AS name, u.input, fr.output, fr.ts AS result_ts,
  fr.duration_ms, fr.result_agent_id
FROM uses u
JOIN g ON u.file_path = g.file_path AND u.turn_key = g.turn_key AND u.msg_id IS NOT DISTINCT FROM g.msg_id
LEFT JOIN fr ON u.file_path = fr.file_path AND u.turn_key = fr.turn_key AND u.tool_id = fr.rid
"""

# Numbered lines that are not JSON objects, with the reason.
TRANSCRIPT_QUARANTINE_SQL = f"""
SELECT session_id, file_path, line_no, raw,
  CASE WHEN json_valid(raw) THEN 'not_object' ELSE 'malformed' END AS reason
FROM ({TRANSCRIPT_INGEST_SQL}) WHERE NOT valid
"""

# Per file: last line index (-1 without counted lines), line and invalid counts.
TRANSCRIPT_END_LINE_SQL = f"""
WITH f AS (SELECT file_path, min(session_id) AS session_id FROM transcript_lines GROUP BY file_path),
s AS (SELECT file_path, max(line_no) AS e, count(*) AS n, count(*) FILTER (WHERE NOT valid) AS bad
      FROM ({TRANSCRIPT_INGEST_SQL}) GROUP BY file_path)
SELECT f.file_path, f.session_id, coalesce(s.e, -1)::BIGINT AS end_line, coalesce(s.n, 0)::BIGINT AS n_lines,
  coalesce(s.bad, 0)::BIGINT AS n_invalid
FROM f LEFT JOIN s USING (file_path)
"""

# Prompt text of every turn opener.
USER_TEXT_SQL = f"""
SELECT file_path, line_no AS turn_key,
  CASE WHEN ck = 'VARCHAR' THEN {_cut("json_extract_string(raw, '$.message.content')")}
       WHEN ck = 'ARRAY' THEN json_extract(raw, '$.message.content')::VARCHAR END AS text,
  ck = 'VARCHAR' AS is_string
FROM ({BOUNDED_LINES_SQL}) WHERE is_opener
"""

# Tool result blocks flattened to text.
TOOL_RESULT_TEXT_SQL = f"""
WITH r AS (
  SELECT file_path, line_no, unnest(json_extract(raw, '$.message.content[*]')) AS blk,
         generate_subscripts(json_extract(raw, '$.message.content[*]'), 1) - 1 AS block_pos
  FROM ({_CLASSIFIED_SQL}) WHERE kind = 'tool_result')
SELECT file_path, line_no, block_pos::INTEGER AS block_pos, json_extract_string(blk, '$.tool_use_id') AS tool_use_id,
  CASE WHEN json_type(blk, '$.content') = 'VARCHAR' THEN json_extract_string(blk, '$.content')
       WHEN json_type(blk, '$.content') = 'ARRAY' THEN
         coalesce(array_to_string(list_transform(
           list_filter(json_extract(blk, '$.content[*]'), lambda x: json_extract_string(x, '$.type') = 'text'),
           lambda x: coalesce(json_extract_string(x, '$.text'), '')), ' '), '') END AS text
FROM r WHERE json_extract_string(blk, '$.type') = 'tool_result'
"""

# Last answered turn of each main session file.
LAST_TURN_SQL = f"""
SELECT session_id, arg_max(turn_key, turn_key) AS turn_key, arg_max(turn_number, turn_key) AS turn_number,
  arg_max(n_calls, turn_key) AS n_calls, arg_max(is_complete, turn_key) AS is_complete
FROM ({TURNS_SQL}) WHERE agent_id IS NULL GROUP BY session_id
"""

# Token usage per session and normalised model.
SESSION_USAGE_TOTALS_SQL = f"""
SELECT session_id, model, count(*) AS n_generations,
  count(DISTINCT (coalesce(agent_id, ''), turn_key)) AS n_turns,
  sum(coalesce(input_tokens, 0))::BIGINT AS input_tokens, sum(coalesce(output_tokens, 0))::BIGINT AS output_tokens
FROM ({GENERATIONS_SQL}) GROUP BY session_id, model
"""

# Distinct raw model names of assistant chunks with the date suffix removed.
STRIP_MODEL_SUFFIX_SQL = f"""
SELECT json_extract_string(raw, '$.message.model') AS model_raw,
  regexp_replace(json_extract_string(raw, '$.message.model'), '-[0-9]{{8}}$', '') AS model, count(*) AS n_chunks
FROM ({_CLASSIFIED_SQL})
WHERE kind = 'assistant' AND json_type(raw, '$.message.model') = 'VARCHAR'
GROUP BY ALL
"""

# Last safe line of each main file: trailing lines that are not JSON objects are held back.
SAFE_WATERMARK_SQL = f"""
WITH i AS ({TRANSCRIPT_INGEST_SQL})
SELECT session_id, coalesce(max(line_no) FILTER (WHERE valid), -1)::BIGINT AS watermark,
  (coalesce(max(line_no), -1) - coalesce(max(line_no) FILTER (WHERE valid), -1))::BIGINT AS held_back
FROM i WHERE agent_id IS NULL GROUP BY session_id
"""

# Names and ids of the tools each generation called, in merged block order.
TOOLS_PER_GENERATION_SQL = f"""
WITH mb AS ({_MERGED_BLOCKS_SQL}),
t AS (SELECT file_path, turn_key, msg_id, list(tool_name ORDER BY mpos) AS names, list(tool_id ORDER BY mpos) AS ids
      FROM mb WHERE btype = 'tool_use' GROUP BY ALL),
g AS ({_GENERATIONS_BY_FILE_SQL})
SELECT g.session_id, g.agent_id, g.turn_key, g.call_index, coalesce(t.names, []) AS tool_names,
  coalesce(t.ids, []) AS tool_ids
FROM g LEFT JOIN t ON g.file_path = t.file_path AND g.turn_key = t.turn_key AND g.msg_id IS NOT DISTINCT FROM t.msg_id
"""

# Main-file turns whose prompt is not a feedback command, re-numbered per session.
NON_FEEDBACK_TURNS_SQL = f"""
WITH t AS (SELECT * FROM ({TURNS_SQL}) WHERE agent_id IS NULL),
o AS (
  SELECT b.file_path, b.line_no AS turn_key,
    coalesce(b.ck = 'VARCHAR'
      AND regexp_matches(json_extract_string(b.raw, '$.message.content'),
                         '^{config.WS}*/(?:tracing:)?(feedback|journey)(?:{config.WS}|\\z)'), false) AS fb,
    b.session_id
  FROM ({BOUNDED_LINES_SQL}) b WHERE b.is_opener),
k AS (
  SELECT t.session_id, t.turn_key, coalesce(o.fb, false) AS fb
  FROM t LEFT JOIN (SELECT * FROM o) o
    ON o.turn_key = t.turn_key AND o.session_id = t.session_id
       AND NOT regexp_matches(o.file_path, '(?:^|/)agent-[^/]*\\.jsonl$')),
r AS (
  SELECT *, count(*) FILTER (WHERE fb) OVER (PARTITION BY session_id ORDER BY turn_key
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS nfb
  FROM k)
SELECT session_id, turn_key,
  row_number() OVER (PARTITION BY session_id ORDER BY turn_key)::INTEGER AS turn_number,
  coalesce(nfb, 0)::BIGINT AS n_feedback_before
FROM r WHERE NOT fb
"""

# Tool result texts cut to 50 000 code points.
TRUNCATE_TEXT_SQL = f"""
SELECT file_path, line_no, block_pos, {_cut("text")} AS out, length(text) > 50000 AS was_cut
FROM ({TOOL_RESULT_TEXT_SQL}) WHERE text IS NOT NULL
"""

# Older classification: role from type or message role, content from message or top level.
CLASSIFY_MESSAGES_LEGACY_SQL = f"""
WITH c AS (
  SELECT file_path, line_no, raw,
    CASE WHEN msg_type IN ('user', 'assistant') THEN msg_type
         WHEN json_type(raw, '$.message.role') = 'VARCHAR' THEN json_extract_string(raw, '$.message.role') END AS role,
    CASE WHEN coalesce(json_type(raw, '$.message.content'), 'NULL') <> 'NULL' THEN '$.message.content'
         ELSE '$.content' END AS cpath
  FROM ({TRANSCRIPT_INGEST_SQL}) WHERE valid),
t AS (
  SELECT *, role = 'user' AND coalesce(CASE WHEN cpath = '$.message.content'
      THEN json_type(raw, '$.message.content') = 'ARRAY'
           AND list_contains(json_extract_string(raw, '$.message.content[*].type'), 'tool_result')
      ELSE json_type(raw, '$.content') = 'ARRAY'
           AND list_contains(json_extract_string(raw, '$.content[*].type'), 'tool_result') END, false) AS is_tool
  FROM c)
SELECT file_path, line_no, role,
  CASE WHEN role = 'assistant' THEN 'assistant' WHEN is_tool THEN 'tool_result' WHEN role = 'user' THEN 'human'
       ELSE 'other' END AS kind
FROM t
"""

# Each subagent file with its parent tool call and the size of its own turn tree.
SUBAGENT_TREE_SQL = f"""
WITH f AS (SELECT DISTINCT session_id, file_path,
             nullif(regexp_extract(file_path, '(?:^|/)agent-([^/]*)\\.jsonl$', 1), '') AS agent_id
           FROM transcript_lines),
sub AS (SELECT * FROM f WHERE agent_id IS NOT NULL),
tc AS ({TOOL_CALLS_SQL}),
p AS (SELECT session_id, result_agent_id AS agent_id,
        arg_min((turn_key, tool_use_id), (turn_key, call_index, pos)) AS pp
      FROM tc WHERE agent_id IS NULL AND result_agent_id IS NOT NULL GROUP BY ALL),
nt AS (SELECT file_path, count(*) AS n FROM ({_TURNS_BY_FILE_SQL}) GROUP BY file_path),
ng AS (SELECT file_path, count(*) AS n FROM ({_GENERATIONS_BY_FILE_SQL}) GROUP BY file_path),
nc AS (SELECT g.file_path, count(*) AS n FROM tc
       JOIN (SELECT DISTINCT session_id, agent_id, file_path FROM ({_GENERATIONS_BY_FILE_SQL})) g
       ON g.session_id = tc.session_id AND g.agent_id IS NOT DISTINCT FROM tc.agent_id GROUP BY g.file_path)
SELECT sub.session_id, sub.agent_id, p.pp[1] AS parent_turn_key, p.pp[2] AS parent_tool_use_id,
  coalesce(nt.n, 0)::BIGINT AS n_turns, coalesce(ng.n, 0)::BIGINT AS n_generations, coalesce(nc.n, 0)::BIGINT AS n_tool_calls
FROM sub LEFT JOIN p ON p.session_id = sub.session_id AND p.agent_id = sub.agent_id
LEFT JOIN nt USING (file_path) LEFT JOIN ng USING (file_path) LEFT JOIN nc USING (file_path)
"""

# Response times of answered main-file turns.
TURN_LATENCY_SQL = f"""
WITH t AS (SELECT * FROM ({_TURNS_BY_FILE_SQL}) WHERE agent_id IS NULL),
g AS (SELECT file_path, turn_key, arg_min_null(start_ts, call_index) AS fs, arg_max_null(end_ts, call_index) AS le,
        arg_max_null(model, call_index) AS model
      FROM ({_GENERATIONS_BY_FILE_SQL}) GROUP BY file_path, turn_key)
SELECT t.session_id, t.turn_key, t.turn_number, t.user_ts, g.model, t.n_calls,
  (epoch_us(g.fs) - epoch_us(t.user_ts)) / 1000000.0 AS first_response_s,
  (epoch_us(g.le) - epoch_us(t.user_ts)) / 1000000.0 AS total_s, t.is_complete
FROM t JOIN g USING (file_path, turn_key)
"""


# Token use per day and model.
MODEL_USAGE_DAILY_SQL = f"""
WITH g AS ({_GENERATIONS_BY_FILE_SQL}),
c AS (
  SELECT file_path, turn_key, json_extract_string(raw, '$.message.id') AS msg_id,
    arg_max_null(TRY_CAST(json_extract_string(raw, '$.message.usage.cache_read_input_tokens') AS BIGINT), line_no) AS cr
  FROM ({BOUNDED_LINES_SQL}) WHERE kind = 'assistant' AND turn_key IS NOT NULL GROUP BY ALL),
j AS (SELECT g.*, c.cr FROM g JOIN c ON c.file_path = g.file_path AND c.turn_key = g.turn_key
      AND c.msg_id IS NOT DISTINCT FROM g.msg_id),
a AS (SELECT CAST(start_ts AS DATE) AS day, model, count(*) AS n_generations,
        sum(coalesce(input_tokens, 0))::BIGINT AS input_tokens, sum(coalesce(output_tokens, 0))::BIGINT AS output_tokens,
        sum(coalesce(cr, 0))::BIGINT AS cache_read_tokens
      FROM j GROUP BY ALL)
SELECT *, CASE WHEN input_tokens + cache_read_tokens > 0
               THEN cache_read_tokens / (input_tokens + cache_read_tokens) END AS cache_read_share
FROM a
"""
