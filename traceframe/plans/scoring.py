"""Scoring jobs: parse feedback runs, resolve targets, keep current scores.

Every function takes ``(spark, root)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traceframe import config
from traceframe.functions import text as T
from traceframe.operators import scores as S
from traceframe.plans.events import FLAGGED_EVENTS_SQL, PROMPT_LIFECYCLE_SQL
from traceframe.plans.model import EventModel, TranscriptModel
from traceframe.plans.sessions import closing_generations
from traceframe.plans.traces import TURN, trace_outputs, traces_of
from traceframe.sources import tables


def parse_feedback_args(spark: SparkSession, root: str) -> DataFrame:
    """Direction and comment of every feedback run, or the parse error."""
    return S.parse_args(tables.feedback_invocations(spark, root))


def feedback_targets(spark: SparkSession, root: str) -> DataFrame:
    """Turn or session each feedback run scores, resolved as of the run."""
    m = EventModel.load(spark, root)
    return S.resolve_targets(tables.feedback_invocations(spark, root), m.flagged, m.lifecycle, m.chunk_seconds)


def score_writes(spark: SparkSession, root: str) -> DataFrame:
    """Append-only log of score writes."""
    inv = tables.feedback_invocations(spark, root)
    m = EventModel.load(spark, root)
    return S.score_writes(inv, S.resolve_targets(inv, m.flagged, m.lifecycle, m.chunk_seconds))


def current_scores_of(invocations: DataFrame, flagged: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Current scores of the feedback runs ``invocations`` resolved against flagged events and their prompts' outcomes."""
    return S.current_scores(S.score_writes(invocations, S.resolve_targets(invocations, flagged, lifecycle)))


def score_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current value of each score: the last write per (name, target) wins."""
    cur = S.current_scores(score_writes(spark, root))
    return cur.select("name", "session_id", "prompt_event_id", "value", "comment", "invocation_id", "invoked_at")


def feedback_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Current scores with the number of writes each target received."""
    cur = S.current_scores(score_writes(spark, root))
    return cur.select("name", "session_id", "prompt_event_id", "value", "comment",
                      F.col("invoked_at").alias("scored_at"), "n_writes")


def trace_scores(scores: DataFrame, traces: DataFrame) -> DataFrame:
    """Current ``scores`` keyed by their deterministic id; a turn's score names its trace among ``traces``."""
    answered = traces.filter(F.col("prompt_event_id").isNotNull()).select("prompt_event_id", "turn_key")
    cur = S.with_score_ids(scores.join(answered, "prompt_event_id", "left"))
    return cur.select("score_id", "name", "target_id", "session_id", "prompt_event_id", "value", "comment",
                      F.col("invoked_at").alias("scored_at"), "n_writes")


def score_table(spark: SparkSession, root: str) -> DataFrame:
    """Current scores of a store; see :func:`trace_scores`."""
    m = EventModel.load(spark, root)
    traces = traces_of(TranscriptModel.load(spark, root, main_only=True), m)
    return trace_scores(current_scores_of(tables.feedback_invocations(spark, root), m.flagged, m.lifecycle), traces)


def scored_turns(spark: SparkSession, root: str) -> DataFrame:
    """Every current turn score with the prompt, final answer, model and tool use of the turn it scores.

    A score whose turn the transcripts lack stays, with the turn's columns NULL.
    """
    m, tm = EventModel.load(spark, root), TranscriptModel.load(spark, root, main_only=True).staged()
    scores = (current_scores_of(tables.feedback_invocations(spark, root), m.flagged, m.lifecycle)
              .filter(F.col("name") == config.TURN_SCORE)
              .select("session_id", "prompt_event_id", "value", "comment", F.col("invoked_at").alias("scored_at")))
    traces = traces_of(tm, m).filter(F.col("prompt_event_id").isNotNull()).select("prompt_event_id", *TURN)
    models = tm.generations.groupBy(*TURN).agg(F.max_by("model", "call_index").alias("model"))
    tools = tm.tool_calls.groupBy(*TURN).agg(F.count(F.lit(1)).alias("n_tools"))
    turn = (traces.join(trace_outputs(tm, closing_generations(tm, m)), TURN).join(models, TURN, "left").join(tools, TURN, "left")
            .withColumn("n_tool_calls", F.coalesce("n_tools", F.lit(0)).cast("bigint")))
    return (scores.join(m.lifecycle.select("prompt_event_id", "prompt", "status"), "prompt_event_id", "left")
            .join(turn, "prompt_event_id", "left")
            .select("session_id", "prompt_event_id", "value", "comment", "scored_at", "prompt", "status", "turn_key", "output",
                    "model", "n_tool_calls", "is_complete"))


def score_id(spark: SparkSession, root: str) -> DataFrame:
    """Score id of every session-scope target (sessions scored by a resolved journey run)."""
    t = feedback_targets(spark, root).filter((F.col("outcome") == "ok") & (F.col("command") == "journey"))
    s = t.select("session_id").distinct()
    return s.select("session_id", F.lit(config.SESSION_SCORE).alias("name"),
                    T.score_id("session_id", F.lit(config.SESSION_SCORE)).alias("score_id"))


def feedback_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily approval of the current turn scores."""
    cur = feedback_scoring(spark, root).filter(F.col("name") == config.TURN_SCORE)
    return cur.groupBy(F.to_date("scored_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_scores"), F.avg("value").cast("double").alias("approval"),
        F.sum("value").cast("bigint").alias("net"),
        F.sum(F.when(F.col("value") == 1, 1).otherwise(0)).cast("bigint").alias("n_up"),
        F.sum(F.when(F.col("value") == -1, 1).otherwise(0)).cast("bigint").alias("n_down"))


def session_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Per session: the session score (0 if none) and its current turn scores."""
    m = EventModel.load(spark, root)
    sessions = m.events.select("session_id").distinct()
    cur = feedback_scoring(spark, root)
    per = cur.groupBy("session_id").agg(
        F.max(F.when(F.col("name") == config.SESSION_SCORE, F.col("value"))).alias("sv"),
        F.sum(F.when(F.col("name") == config.TURN_SCORE, 1).otherwise(0)).alias("nt"),
        F.sum(F.when(F.col("name") == config.TURN_SCORE, F.col("value")).otherwise(0)).alias("tn"))
    j = sessions.join(per, "session_id", "left")
    return j.select("session_id", F.coalesce("sv", F.lit(0)).cast("int").alias("value"),
                    F.col("sv").isNotNull().alias("scored"),
                    F.coalesce("nt", F.lit(0)).cast("bigint").alias("n_turn_scores"),
                    F.coalesce("tn", F.lit(0)).cast("bigint").alias("turn_net"))


# Reference SQL (DuckDB) for parse_feedback_args: trim Unicode white space,
# first token up/down in any case, the trimmed rest is the comment.
_UWS = ("[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
        "\\x{202F}\\x{205F}\\x{3000}]")
_NOT_UWS = "[^" + _UWS[1:]
PARSE_FEEDBACK_ARGS_SQL = f"""
WITH s AS (
  SELECT invocation_id, regexp_replace(coalesce(args, ''), '^{_UWS}+|{_UWS}+$', '', 'g') AS s
  FROM feedback_invocations),
t AS (
  SELECT invocation_id, s,
    regexp_extract(s, '^({_NOT_UWS}+)', 1) AS tok,
    regexp_replace(regexp_extract(s, '(?s)^{_NOT_UWS}+{_UWS}+(.*)$', 1), '^{_UWS}+|{_UWS}+$', '', 'g') AS rest
  FROM s),
e AS (
  SELECT *, CASE WHEN s = '' THEN 'missing direction'
                 WHEN lower(tok) NOT IN ('up', 'down') THEN 'unknown direction ''' || tok || '''' END AS error
  FROM t)
SELECT invocation_id,
  CASE WHEN error IS NULL THEN lower(tok) END AS direction,
  CASE WHEN error IS NULL THEN nullif(rest, '') END AS comment,
  error
FROM e
"""

# Each feedback run resolved as of its time: cwd -> owning session -> last substantive prompt.
FEEDBACK_TARGETS_SQL = f"""
WITH f AS ({FLAGGED_EVENTS_SQL}),
ev AS (SELECT cwd, session_id, received_at, event_id, is_claim FROM f
       WHERE cwd IS NOT NULL AND (is_claim OR hook_event_name = 'SessionEnd')),
lc AS (SELECT * FROM ({PROMPT_LIFECYCLE_SQL})
       WHERE status IN ('completed', 'interrupted_by_prompt', 'interrupted_by_session_end')),
own AS (
  SELECT i.invocation_id, i.command, i.cwd, i.invoked_at,
    (SELECT arg_max(e.session_id, (e.received_at, e.event_id)) FROM ev e
     WHERE e.cwd = i.cwd AND e.is_claim AND e.received_at <= i.invoked_at) AS claimer,
    (SELECT max((e.received_at, e.event_id)) FROM ev e
     WHERE e.cwd = i.cwd AND e.is_claim AND e.received_at <= i.invoked_at) AS claim_pos
  FROM feedback_invocations i),
act AS (
  SELECT *, CASE WHEN claimer IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM ev e WHERE e.cwd = own.cwd AND NOT e.is_claim AND e.session_id = own.claimer
        AND (e.received_at, e.event_id) > own.claim_pos AND e.received_at <= own.invoked_at)
    THEN claimer END AS sid
  FROM own),
res AS (
  SELECT act.*,
    (SELECT arg_max(l.prompt_event_id, (l.closed_at, l.closer_event_id)) FROM lc l
     WHERE l.session_id = act.sid AND l.closed_at <= act.invoked_at) AS pid
  FROM act)
SELECT invocation_id, command,
  CASE WHEN sid IS NULL THEN 'no_session' WHEN pid IS NULL THEN 'no_substantive_turn' ELSE 'ok' END AS outcome,
  sid AS session_id, pid AS prompt_event_id
FROM res
"""
# Score writes: parsed runs with a direction and a resolved target.
_SCORE_WRITES_SQL = f"""
SELECT CASE WHEN t.command = 'feedback' THEN 'turn_feedback' ELSE 'session_feedback' END AS name,
  t.session_id, CASE WHEN t.command = 'feedback' THEN t.prompt_event_id END AS prompt_event_id,
  (CASE WHEN a.direction = 'up' THEN 1 ELSE -1 END)::INTEGER AS value, a.comment, i.invocation_id, i.invoked_at
FROM ({FEEDBACK_TARGETS_SQL}) t JOIN ({PARSE_FEEDBACK_ARGS_SQL}) a USING (invocation_id)
JOIN feedback_invocations i USING (invocation_id)
WHERE t.outcome = 'ok' AND a.direction IS NOT NULL
"""
_CURRENT_SCORES_SQL = f"""
SELECT name, session_id, prompt_event_id,
  arg_max_null(value, (invoked_at, invocation_id)) AS value, arg_max_null(comment, (invoked_at, invocation_id)) AS comment,
  arg_max(invocation_id, (invoked_at, invocation_id)) AS invocation_id, max(invoked_at) AS invoked_at, count(*) AS n_writes
FROM ({_SCORE_WRITES_SQL}) GROUP BY name, session_id, prompt_event_id
"""
# Current value of each score: the last write wins, comment included.
SCORE_UPSERT_SQL = f"""
SELECT name, session_id, prompt_event_id, value, comment, invocation_id, invoked_at FROM ({_CURRENT_SCORES_SQL})
"""
# Current scores with the number of writes each target received.
FEEDBACK_SCORING_SQL = f"""
SELECT name, session_id, prompt_event_id, value, comment, invoked_at AS scored_at, n_writes FROM ({_CURRENT_SCORES_SQL})
"""
# Daily approval of current turn scores.
FEEDBACK_TREND_SQL = f"""
SELECT CAST(invoked_at AS DATE) AS day, count(*) AS n_scores, avg(value)::DOUBLE AS approval,
  sum(value)::BIGINT AS net, count(*) FILTER (WHERE value = 1) AS n_up, count(*) FILTER (WHERE value = -1) AS n_down
FROM ({_CURRENT_SCORES_SQL}) WHERE name = 'turn_feedback' GROUP BY 1
"""
# Per session: its session score (0 if none) and its current turn scores.
SESSION_FEEDBACK_SQL = f"""
WITH s AS (SELECT DISTINCT session_id FROM ({FLAGGED_EVENTS_SQL})),
c AS ({_CURRENT_SCORES_SQL}),
p AS (SELECT session_id, max(value) FILTER (WHERE name = 'session_feedback') AS sv,
        count(*) FILTER (WHERE name = 'turn_feedback') AS nt,
        sum(value) FILTER (WHERE name = 'turn_feedback') AS tn
      FROM c GROUP BY session_id)
SELECT s.session_id, coalesce(p.sv, 0)::INTEGER AS value, p.sv IS NOT NULL AS scored,
  coalesce(p.nt, 0)::BIGINT AS n_turn_scores, coalesce(p.tn, 0)::BIGINT AS turn_net
FROM s LEFT JOIN p USING (session_id)
"""
# Score id of every session scored by a resolved journey run.
SCORE_ID_SQL = f"""
WITH s AS (SELECT DISTINCT session_id FROM ({FEEDBACK_TARGETS_SQL}) WHERE outcome = 'ok' AND command = 'journey')
SELECT session_id, 'session_feedback' AS name,
  regexp_replace(left(sha256(session_id || ':session_feedback'), 32),
                 '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})(.{{12}})$', '\\1-\\2-\\3-\\4-\\5') AS score_id
FROM s
"""
