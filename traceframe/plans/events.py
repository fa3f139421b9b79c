"""Hook-event jobs: ingest, lifecycle outcomes, cwd ownership, tool timing, state.

Every function takes ``(spark, root)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traceframe import config
from traceframe.functions import text as T
from traceframe.operators import lifecycle as L
from traceframe.plans.model import EventModel
from traceframe.sources import hook_events as H
from traceframe.sources import tables


def hook_event_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Usable hook events, one per event id, with the typed columns."""
    return EventModel.load(spark, root).events.select(*H.TYPED_COLUMNS)


def hook_event_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unusable hook payloads with the reason."""
    return H.quarantine(EventModel.load(spark, root).parsed)


def hook_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid events and distinct sessions per event name."""
    e = EventModel.load(spark, root).events
    return e.groupBy("hook_event_name").agg(F.count(F.lit(1)).alias("n_events"),
                                            F.count_distinct("session_id").alias("n_sessions"))


def feedback_commands(spark: SparkSession, root: str, namespace: str = config.DEFAULT_NAMESPACE) -> DataFrame:
    """Prompt events flagged as feedback / journey slash commands."""
    e = EventModel.load(spark, root).events.filter(F.col("hook_event_name") == "UserPromptSubmit")
    return e.select("event_id", "session_id", T.is_feedback_command("prompt", namespace).alias("is_feedback"),
                    T.feedback_command_name("prompt", namespace).alias("command"))


def main_agent_events(spark: SparkSession, root: str) -> DataFrame:
    """All events except prompt and post-tool events sent on behalf of subagents."""
    e = EventModel.load(spark, root).events
    return L.main_agent_events(e).select("event_id", "session_id", "hook_event_name")


def valid_stops(spark: SparkSession, root: str) -> DataFrame:
    """Stop events that trigger trace building."""
    f = EventModel.load(spark, root).flagged.filter("is_valid_stop")
    return f.select("event_id", "session_id", "received_at", "transcript_path", "last_assistant_message")


def turn_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of each real prompt."""
    lc = EventModel.load(spark, root).lifecycle
    return lc.select("prompt_event_id", "session_id", "prompt_no", "opened_at", "status", "closed_at")


def last_substantive(spark: SparkSession, root: str) -> DataFrame:
    """Per session, the last prompt that feedback may score."""
    return L.last_substantive(EventModel.load(spark, root).lifecycle)


def active_by_cwd(spark: SparkSession, root: str) -> DataFrame:
    """Owner session of each working directory at the end of the log."""
    return L.active_by_cwd(EventModel.load(spark, root).flagged)


def tool_durations(spark: SparkSession, root: str) -> DataFrame:
    """Pre/post tool pairing and run time of each main-agent tool run."""
    m = EventModel.load(spark, root)
    return L.tool_durations(m.turned)


def compaction_spans(spark: SparkSession, root: str) -> DataFrame:
    """One span per context compaction."""
    m = EventModel.load(spark, root)
    return L.compaction_spans(m.flagged, m.lifecycle, m.chunk_seconds)


def subagent_spans(spark: SparkSession, root: str) -> DataFrame:
    """Deferred agent tool spans of finished subagents."""
    return L.subagent_spans(EventModel.load(spark, root).turned)


def session_state(spark: SparkSession, root: str) -> DataFrame:
    """Final tracer state per session folded from the whole event log."""
    m = EventModel.load(spark, root)
    return L.session_state(m.flagged, m.lifecycle)


def path_basename(spark: SparkSession, root: str) -> DataFrame:
    """File name of every transcript path named by hook events."""
    e = EventModel.load(spark, root).events
    paths = (e.select(F.col("transcript_path").alias("path"))
             .unionByName(e.select(F.col("agent_transcript_path").alias("path")))
             .filter(F.col("path").isNotNull()).distinct())
    return paths.select("path", T.basename("path").alias("name"))


def failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily count of failed turns by error text."""
    lc = EventModel.load(spark, root).lifecycle.filter(F.col("status") == "failed")
    return lc.groupBy(F.to_date("closed_at").alias("day"), F.col("closer_error").alias("error")).agg(
        F.count(F.lit(1)).alias("n_failed"), F.count_distinct("session_id").alias("n_sessions"))


def status_message() -> Column:
    """Why a prompt of the lifecycle was not completed: the error with its details, or the user's interrupt."""
    error = F.when(T.nonempty("closer_error_details").isNotNull(),
                   F.concat(F.col("closer_error"), F.lit(": "), F.col("closer_error_details"))
                   ).otherwise(F.col("closer_error"))
    return (F.when(F.col("status") == "failed", error)
            .when(F.col("status").isin("interrupted_by_prompt", "interrupted_by_session_end"), F.lit("User interrupt")))


def trace_upsert(spark: SparkSession, root: str, prefix: str = config.DEFAULT_PREFIX) -> DataFrame:
    """Current record of each turn trace after merging its partial writes."""
    from traceframe.operators.upsert import merge_partial_writes

    lc = EventModel.load(spark, root).lifecycle
    create = lc.select(
        "prompt_event_id", "session_id", F.col("opened_at").alias("ts"), F.lit(0).alias("seq"),
        F.concat(F.lit(f"{prefix} - Turn "), F.col("prompt_no").cast("string")).alias("name"),
        F.col("prompt").alias("input"), F.lit(None).cast("string").alias("output"),
        F.lit(None).cast("string").alias("level"), F.lit(None).cast("string").alias("status_message"),
        F.array(F.lit(prefix)).alias("tags"))
    st = F.col("status")
    interrupted = st.isin("interrupted_by_prompt", "interrupted_by_session_end")
    close = lc.filter(st != "open").select(
        "prompt_event_id", "session_id", F.col("closed_at").alias("ts"), F.lit(1).alias("seq"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("input"),
        F.when(st == "completed", F.col("closer_message")).alias("output"),
        F.when(st == "failed", F.lit("error")).alias("level"),
        status_message().alias("status_message"),
        F.when(interrupted, F.array(F.lit(prefix), F.lit("interrupted"))).alias("tags"))
    merged = merge_partial_writes(create.unionByName(close), ["prompt_event_id"], ["ts", "seq"],
                                  ["session_id", "name", "input", "output", "level", "status_message", "tags"])
    return merged.select("prompt_event_id", "session_id", "name", "input", "output", "level", "status_message",
                         F.col("last_ts").alias("updated_at"), "tags")


def ingestion_policy_of(settings: DataFrame) -> DataFrame:
    """Tracing decision per project row: override true/false wins, else default ``all``."""
    o = F.lower(T.trim_ws("trace_override"))
    d = F.lower(T.trim_ws("user_default"))
    decided = o.isin("true", "false")
    return settings.select("cwd", F.when(decided, o == "true").otherwise(F.coalesce(d == "all", F.lit(False)))
                           .alias("traced"),
                           F.when(decided, F.lit("override")).otherwise(F.lit("default")).alias("rule"))


def ingestion_policy(spark: SparkSession, root: str) -> DataFrame:
    """Whether each project's sessions are traced, and which rule decided."""
    return ingestion_policy_of(tables.project_settings(spark, root))


def traced_sessions(spark: SparkSession, root: str, default_mode: str | None = None) -> DataFrame:
    """Sessions whose project setting allows tracing (cwd of the first event that names one)."""
    return traced_sessions_of(EventModel.load(spark, root).events, tables.project_settings(spark, root), default_mode)


def traced_sessions_of(e: DataFrame, settings: DataFrame, default_mode: str | None = None) -> DataFrame:
    """``session_id, cwd, traced`` of every session of the events ``e``."""
    sessions = e.groupBy("session_id").agg(
        F.min_by("cwd", F.when(F.col("cwd").isNotNull(), F.struct(*L.ORDER))).alias("cwd"))
    policy = ingestion_policy_of(settings)
    fallback = F.lit(default_mode is not None and default_mode.strip().lower() == "all")
    j = sessions.join(policy, "cwd", "left")
    return j.select("session_id", "cwd", F.coalesce("traced", fallback).alias("traced"))


# Reference SQL (DuckDB, tables as views under their names) stating what some
# of the jobs above return; the test suite compares the jobs with it.

# Usable hook events: one per event id, payload a JSON object with a non-empty
# string event name and a session id (session_id, else sessionId).
VALID_EVENTS_SQL = """
WITH d AS (SELECT DISTINCT event_id, received_at, payload FROM hook_events),
o AS (SELECT * FROM d WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
e AS (
  SELECT event_id, received_at, payload,
    CASE WHEN json_type(payload, '$.hook_event_name') = 'VARCHAR'
         THEN json_extract_string(payload, '$.hook_event_name') END AS hook_event_name,
    coalesce(
      nullif(CASE WHEN json_type(payload, '$.session_id') = 'VARCHAR'
                  THEN json_extract_string(payload, '$.session_id') END, ''),
      nullif(CASE WHEN json_type(payload, '$.sessionId') = 'VARCHAR'
                  THEN json_extract_string(payload, '$.sessionId') END, '')) AS session_id
  FROM o)
SELECT * FROM e WHERE coalesce(hook_event_name, '') <> '' AND session_id IS NOT NULL
"""

HOOK_EVENT_COUNTS_SQL = f"""
WITH v AS ({VALID_EVENTS_SQL})
SELECT hook_event_name, count(*) AS n_events, count(DISTINCT session_id) AS n_sessions
FROM v GROUP BY hook_event_name
"""

MAIN_AGENT_EVENTS_SQL = f"""
WITH v AS ({VALID_EVENTS_SQL}),
a AS (SELECT *,
        coalesce(nullif(json_extract_string(payload, '$.agent_id'), ''),
                 nullif(json_extract_string(payload, '$.agent_type'), '')) IS NOT NULL AS sub
      FROM v)
SELECT event_id, session_id, hook_event_name FROM a
WHERE NOT (hook_event_name IN ('UserPromptSubmit', 'PostToolUse') AND sub)
"""

VALID_STOPS_SQL = f"""
WITH v AS ({VALID_EVENTS_SQL})
SELECT event_id, session_id, received_at,
       json_extract_string(payload, '$.transcript_path') AS transcript_path,
       json_extract_string(payload, '$.last_assistant_message') AS last_assistant_message
FROM v
WHERE hook_event_name = 'Stop'
  AND coalesce(TRY_CAST(json_extract(payload, '$.stop_hook_active') AS BOOLEAN), false) = false
  AND coalesce(json_extract_string(payload, '$.transcript_path'), '') <> ''
"""

PATH_BASENAME_SQL = f"""
WITH v AS ({VALID_EVENTS_SQL}),
p AS (SELECT json_extract_string(payload, '$.transcript_path') AS path FROM v
      UNION SELECT json_extract_string(payload, '$.agent_transcript_path') FROM v)
SELECT path, regexp_replace(path, '^.*/', '') AS name FROM p WHERE path IS NOT NULL
"""

# Tracing decision per project: an override of true/false wins, else the
# owner's default 'all' means traced.  White space is Unicode White_Space.
_UWS = ("[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
        "\\x{202F}\\x{205F}\\x{3000}]")
INGESTION_POLICY_SQL = f"""
WITH s AS (
  SELECT cwd,
    lower(regexp_replace(trace_override, '^{_UWS}+|{_UWS}+$', '', 'g')) AS o,
    lower(regexp_replace(user_default, '^{_UWS}+|{_UWS}+$', '', 'g')) AS d
  FROM project_settings)
SELECT cwd,
  CASE WHEN o IN ('true', 'false') THEN o = 'true' ELSE coalesce(d = 'all', false) END AS traced,
  CASE WHEN o IN ('true', 'false') THEN 'override' ELSE 'default' END AS rule
FROM s
"""

_WS = config.WS
# Typed fields and lifecycle flags of usable events.
FLAGGED_EVENTS_SQL = f"""
WITH v AS ({VALID_EVENTS_SQL}),
t AS (
  SELECT event_id, received_at, session_id, hook_event_name,
    json_extract_string(payload, '$.cwd') AS cwd,
    json_extract_string(payload, '$.prompt') AS prompt,
    json_extract_string(payload, '$.tool_use_id') AS tool_use_id,
    json_extract_string(payload, '$.tool_name') AS tool_name,
    json_extract_string(payload, '$.transcript_path') AS transcript_path,
    json_extract_string(payload, '$.agent_transcript_path') AS agent_transcript_path,
    json_extract_string(payload, '$.agent_id') AS agent_id,
    json_extract_string(payload, '$.agent_type') AS agent_type,
    json_extract_string(payload, '$.trigger') AS trigger,
    json_extract_string(payload, '$.compact_summary') AS compact_summary,
    CASE WHEN json_type(payload, '$.tool_response.agentId') = 'VARCHAR'
         THEN json_extract_string(payload, '$.tool_response.agentId') END AS response_agent_id,
    coalesce(TRY_CAST(json_extract(payload, '$.stop_hook_active') AS BOOLEAN), false) AS stop_active,
    coalesce(nullif(json_extract_string(payload, '$.agent_id'), ''),
             nullif(json_extract_string(payload, '$.agent_type'), '')) IS NOT NULL AS sub
  FROM v),
f AS (
  SELECT *,
    hook_event_name = 'UserPromptSubmit' AND NOT sub AS is_claim,
    coalesce(regexp_matches(prompt, '^{_WS}*/(?:tracing:)?(feedback|journey)(?:{_WS}|\\z)'), false) AS fb,
    hook_event_name = 'Stop' AND NOT stop_active AND coalesce(transcript_path, '') <> '' AS is_valid_stop
  FROM t)
SELECT *, is_claim AND NOT fb AS is_real_prompt,
  CASE WHEN is_claim AND NOT fb THEN 'prompt' WHEN is_valid_stop THEN 'stop'
       WHEN hook_event_name = 'StopFailure' THEN 'failure' WHEN hook_event_name = 'SessionEnd' THEN 'end' END AS lc_kind
FROM f
"""
_FEEDBACK_MATCH_SQL = f"""
SELECT event_id, session_id,
  coalesce(regexp_matches(prompt, '^{_WS}*/(?:tracing:)?(feedback|journey)(?:{_WS}|\\z)'), false) AS is_feedback,
  regexp_extract(prompt, '^{_WS}*/(?:tracing:)?(feedback|journey)(?:{_WS}|\\z)', 1) AS cmd0
FROM ({FLAGGED_EVENTS_SQL}) WHERE hook_event_name = 'UserPromptSubmit'
"""
# Prompt events flagged as feedback / journey commands (default namespace).
FEEDBACK_COMMANDS_SQL = f"""
SELECT event_id, session_id, is_feedback, CASE WHEN is_feedback THEN cmd0 END AS command FROM ({_FEEDBACK_MATCH_SQL})
"""
# Outcome of each real prompt by the next lifecycle event of its session.
PROMPT_LIFECYCLE_SQL = f"""
WITH lc AS (SELECT * FROM ({FLAGGED_EVENTS_SQL}) WHERE lc_kind IS NOT NULL),
n AS (
  SELECT *, lead(lc_kind) OVER w AS nk, lead(received_at) OVER w AS nts, lead(event_id) OVER w AS nid
  FROM lc WINDOW w AS (PARTITION BY session_id ORDER BY received_at, event_id)),
p AS (SELECT * FROM n WHERE lc_kind = 'prompt')
SELECT event_id AS prompt_event_id, session_id,
  row_number() OVER (PARTITION BY session_id ORDER BY received_at, event_id) AS prompt_no,
  received_at AS opened_at,
  CASE nk WHEN 'stop' THEN 'completed' WHEN 'failure' THEN 'failed' WHEN 'prompt' THEN 'interrupted_by_prompt'
          WHEN 'end' THEN 'interrupted_by_session_end' ELSE 'open' END AS status,
  nts AS closed_at, nid AS closer_event_id
FROM p
"""
# Outcome of each real prompt.
TURN_LIFECYCLE_SQL = f"""
SELECT prompt_event_id, session_id, prompt_no, opened_at, status, closed_at FROM ({PROMPT_LIFECYCLE_SQL})
"""
# Per session, the substantive prompt closed last.
LAST_SUBSTANTIVE_SQL = f"""
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY closed_at DESC, closer_event_id DESC) AS k
  FROM ({PROMPT_LIFECYCLE_SQL})
  WHERE status IN ('completed', 'interrupted_by_prompt', 'interrupted_by_session_end'))
SELECT session_id, prompt_event_id, prompt_no, closed_at FROM s WHERE k = 1
"""
# Sequential replay of claims and releases per cwd, as window functions.
ACTIVE_BY_CWD_SQL = f"""
WITH e AS (
  SELECT * FROM ({FLAGGED_EVENTS_SQL})
  WHERE cwd IS NOT NULL AND (is_claim OR hook_event_name = 'SessionEnd')),
o AS (
  SELECT *,
    last_value(CASE WHEN is_claim THEN session_id END IGNORE NULLS) OVER w AS claim_owner,
    last_value(CASE WHEN is_claim THEN received_at END IGNORE NULLS) OVER w AS claim_ts,
    count(CASE WHEN is_claim THEN 1 END) OVER w AS claim_no,
    row_number() OVER (PARTITION BY cwd ORDER BY received_at DESC, event_id DESC) AS from_end
  FROM e WINDOW w AS (PARTITION BY cwd ORDER BY received_at, event_id ROWS UNBOUNDED PRECEDING)),
r AS (
  SELECT cwd, claim_no, bool_or(NOT is_claim AND session_id = claim_owner) AS rel
  FROM o WHERE claim_no > 0 GROUP BY cwd, claim_no)
SELECT o.cwd, CASE WHEN r.rel THEN NULL ELSE o.claim_owner END AS owner, o.claim_ts AS claimed_at, r.rel AS released
FROM o JOIN r ON o.cwd = r.cwd AND o.claim_no = r.claim_no
WHERE o.from_end = 1
"""
# Turn start for post-tool events, and the latest pre-tool event since then.
TOOL_DURATIONS_SQL = f"""
WITH f AS ({FLAGGED_EVENTS_SQL}),
post AS (SELECT * FROM f WHERE hook_event_name = 'PostToolUse' AND NOT sub),
ts AS (
  SELECT post.event_id,
    (SELECT max((p.received_at, p.event_id)) FROM f p
     WHERE p.session_id = post.session_id AND p.is_real_prompt
       AND (p.received_at, p.event_id) <= (post.received_at, post.event_id)) AS turn_start
  FROM post),
pre AS (
  SELECT post.event_id,
    (SELECT max((q.received_at, q.event_id)) FROM f q JOIN ts ON ts.event_id = post.event_id
     WHERE q.session_id = post.session_id AND q.hook_event_name = 'PreToolUse'
       AND q.tool_use_id = post.tool_use_id
       AND (q.received_at, q.event_id) <= (post.received_at, post.event_id)
       AND (ts.turn_start IS NULL OR (q.received_at, q.event_id) > ts.turn_start)) AS pre_pos
  FROM post)
SELECT post.event_id, post.session_id, post.tool_use_id, post.tool_name,
  coalesce(pre.pre_pos[1], post.received_at) AS start_ts, post.received_at AS end_ts,
  (epoch_ms(post.received_at) - epoch_ms(coalesce(pre.pre_pos[1], post.received_at)))::BIGINT AS duration_ms
FROM post JOIN pre ON post.event_id = pre.event_id
"""
# Final state per session.
SESSION_STATE_SQL = f"""
WITH f AS ({FLAGGED_EVENTS_SQL}),
lc AS ({PROMPT_LIFECYCLE_SQL}),
ls AS ({LAST_SUBSTANTIVE_SQL}),
base AS (
  SELECT session_id, max(received_at) AS updated, bool_or(hook_event_name = 'SessionEnd') AS ended,
    max((received_at, event_id)) FILTER (WHERE is_valid_stop) AS last_stop
  FROM f GROUP BY session_id),
pend AS (
  SELECT p.session_id, count(*) AS n FROM f p
  WHERE p.hook_event_name = 'PreToolUse' AND NOT EXISTS (
    SELECT 1 FROM f q WHERE q.session_id = p.session_id AND q.hook_event_name = 'PostToolUse'
      AND q.tool_use_id = p.tool_use_id AND (q.received_at, q.event_id) > (p.received_at, p.event_id))
  GROUP BY p.session_id),
subs AS (
  SELECT s.session_id, count(*) AS n FROM f s JOIN base b ON s.session_id = b.session_id
  WHERE s.hook_event_name = 'SubagentStop' AND coalesce(s.agent_transcript_path, '') <> ''
    AND (b.last_stop IS NULL OR (s.received_at, s.event_id) > b.last_stop)
  GROUP BY s.session_id),
l AS (
  SELECT session_id, count(*) AS n, max(CASE WHEN status = 'open' THEN prompt_event_id END) AS open_id
  FROM lc GROUP BY session_id)
SELECT base.session_id, coalesce(l.n, 0)::BIGINT AS n_real_prompts, l.open_id AS open_prompt_event_id,
  ls.prompt_event_id AS last_substantive_prompt_event_id,
  coalesce(pend.n, 0)::BIGINT AS pending_tool_starts, coalesce(subs.n, 0)::BIGINT AS pending_subagents,
  base.ended, base.updated
FROM base LEFT JOIN l USING (session_id) LEFT JOIN ls USING (session_id)
LEFT JOIN pend USING (session_id) LEFT JOIN subs USING (session_id)
"""

# Unusable hook payloads with the first reason that applies.
HOOK_EVENT_QUARANTINE_SQL = f"""
WITH d AS (SELECT DISTINCT event_id, received_at, payload FROM hook_events),
j AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM d),
o AS (SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS obj FROM j),
k AS (
  SELECT *,
    CASE WHEN json_type(obj, '$.hook_event_name') = 'VARCHAR' THEN json_extract_string(obj, '$.hook_event_name') END AS nm,
    coalesce(
      nullif(CASE WHEN json_type(obj, '$.session_id') = 'VARCHAR' THEN json_extract_string(obj, '$.session_id') END, ''),
      nullif(CASE WHEN json_type(obj, '$.sessionId') = 'VARCHAR' THEN json_extract_string(obj, '$.sessionId') END, '')) AS sid
  FROM o)
SELECT event_id, received_at, payload,
  CASE WHEN j IS NULL THEN 'malformed' WHEN obj IS NULL THEN 'not_object'
       WHEN coalesce(nm, '') = '' THEN 'no_event_name' WHEN sid IS NULL THEN 'no_session' END AS reason
FROM k WHERE j IS NULL OR obj IS NULL OR coalesce(nm, '') = '' OR sid IS NULL
"""

# Sessions whose project setting allows tracing (cwd of the session's first event naming one).
TRACED_SESSIONS_SQL = f"""
WITH f AS ({FLAGGED_EVENTS_SQL}),
s AS (SELECT session_id, arg_min(cwd, (received_at, event_id)) FILTER (WHERE cwd IS NOT NULL) AS cwd
      FROM f GROUP BY session_id),
p AS ({INGESTION_POLICY_SQL})
SELECT s.session_id, s.cwd, coalesce(p.traced, false) AS traced FROM s LEFT JOIN p ON p.cwd = s.cwd
"""

# Daily failed prompts by error text.
FAILURE_SUMMARY_SQL = f"""
WITH l AS ({PROMPT_LIFECYCLE_SQL}), f AS ({FLAGGED_EVENTS_SQL})
SELECT CAST(l.closed_at AS DATE) AS day, json_extract_string(h.payload, '$.error') AS error,
  count(*) AS n_failed, count(DISTINCT l.session_id) AS n_sessions
FROM l JOIN (SELECT DISTINCT event_id, payload FROM hook_events) h ON h.event_id = l.closer_event_id
WHERE l.status = 'failed' GROUP BY ALL
"""

# Merged partial writes of each turn trace.
TRACE_UPSERT_SQL = f"""
WITH l AS ({PROMPT_LIFECYCLE_SQL}),
p AS (SELECT DISTINCT event_id, payload FROM hook_events),
j AS (
  SELECT l.*, json_extract_string(po.payload, '$.prompt') AS prompt,
    json_extract_string(pc.payload, '$.last_assistant_message') AS msg,
    json_extract_string(pc.payload, '$.error') AS err, json_extract_string(pc.payload, '$.error_details') AS det
  FROM l JOIN p po ON po.event_id = l.prompt_event_id LEFT JOIN p pc ON pc.event_id = l.closer_event_id)
SELECT prompt_event_id, session_id, 'Agent - Turn ' || prompt_no::VARCHAR AS name, prompt AS input,
  CASE WHEN status = 'completed' THEN msg END AS output,
  CASE WHEN status = 'failed' THEN 'error' END AS level,
  CASE WHEN status = 'failed' THEN CASE WHEN coalesce(det, '') = '' THEN err ELSE err || ': ' || det END
       WHEN status LIKE 'interrupted%' THEN 'User interrupt' END AS status_message,
  coalesce(closed_at, opened_at) AS updated_at,
  CASE WHEN status LIKE 'interrupted%' THEN ['Agent', 'interrupted'] ELSE ['Agent'] END AS tags
FROM j
"""

# Usable hook events with their typed columns.
HOOK_EVENT_INGEST_SQL = f"""
SELECT event_id, received_at, session_id, hook_event_name,
  json_extract_string(payload, '$.cwd') AS cwd, json_extract_string(payload, '$.transcript_path') AS transcript_path,
  json_extract_string(payload, '$.agent_id') AS agent_id, json_extract_string(payload, '$.agent_type') AS agent_type,
  json_extract_string(payload, '$.prompt') AS prompt, json_extract_string(payload, '$.tool_name') AS tool_name,
  json_extract_string(payload, '$.tool_use_id') AS tool_use_id,
  CASE WHEN json_type(payload, '$.tool_input') <> 'NULL' THEN json_extract(payload, '$.tool_input')::VARCHAR END AS tool_input,
  CASE WHEN json_type(payload, '$.tool_response') <> 'NULL' THEN json_extract(payload, '$.tool_response')::VARCHAR END AS tool_response,
  TRY_CAST(json_extract(payload, '$.stop_hook_active') AS BOOLEAN) AS stop_hook_active,
  json_extract_string(payload, '$.last_assistant_message') AS last_assistant_message,
  json_extract_string(payload, '$.agent_transcript_path') AS agent_transcript_path,
  json_extract_string(payload, '$.error') AS error, json_extract_string(payload, '$.error_details') AS error_details,
  json_extract_string(payload, '$.trigger') AS trigger, json_extract_string(payload, '$.compact_summary') AS compact_summary,
  json_extract_string(payload, '$.reason') AS reason
FROM ({VALID_EVENTS_SQL})
"""

# One span per compaction, timed from its pre-compaction event and attached to the open prompt.
COMPACTION_SPANS_SQL = f"""
WITH f AS ({FLAGGED_EVENTS_SQL}),
c AS (SELECT *, lag((received_at, event_id)) OVER (PARTITION BY session_id ORDER BY received_at, event_id) AS prev_post
      FROM f WHERE hook_event_name = 'PostCompact'),
l AS ({PROMPT_LIFECYCLE_SQL}),
s AS (
  SELECT c.*,
    (SELECT max((p.received_at, p.event_id)) FROM f p WHERE p.session_id = c.session_id
       AND p.hook_event_name = 'PreCompact' AND (p.received_at, p.event_id) < (c.received_at, c.event_id)
       AND (c.prev_post IS NULL OR (p.received_at, p.event_id) > c.prev_post)) AS pre,
    (SELECT arg_max(l.prompt_event_id, (l.opened_at, l.prompt_event_id)) FROM l
     WHERE l.session_id = c.session_id AND l.opened_at <= c.received_at
       AND (l.closed_at IS NULL OR l.closed_at >= c.received_at)) AS parent
  FROM c)
SELECT event_id, session_id, coalesce(pre[1], received_at) AS start_ts, received_at AS end_ts, trigger,
  compact_summary AS summary, parent AS parent_prompt_event_id, parent IS NULL AS standalone
FROM s
"""

# Finished subagents linked to the tool run that launched them in the same turn.
SUBAGENT_SPANS_SQL = f"""
WITH f AS ({FLAGGED_EVENTS_SQL}),
ft AS (
  SELECT *, last_value(CASE WHEN is_real_prompt THEN event_id END IGNORE NULLS)
              OVER (PARTITION BY session_id ORDER BY received_at, event_id ROWS UNBOUNDED PRECEDING) AS turn
  FROM f),
m AS (
  SELECT session_id, turn, response_agent_id AS agent_id,
    arg_max((tool_use_id, received_at), (received_at, event_id)) AS t
  FROM ft WHERE hook_event_name = 'PostToolUse' AND NOT sub AND response_agent_id IS NOT NULL AND turn IS NOT NULL
  GROUP BY ALL),
pre AS (SELECT session_id, tool_use_id, max(received_at) AS pre_ts FROM f WHERE hook_event_name = 'PreToolUse'
        GROUP BY ALL),
s AS (SELECT * FROM ft WHERE hook_event_name = 'SubagentStop' AND coalesce(agent_transcript_path, '') <> ''
        AND turn IS NOT NULL)
SELECT s.event_id AS subagent_event_id, s.session_id, s.turn AS prompt_event_id, s.agent_id, m.t[1] AS tool_use_id,
  'Tool: Agent (' || coalesce(nullif(s.agent_type, ''), 'Agent') || ')' AS name,
  coalesce(pre.pre_ts, m.t[2]) AS start_ts, m.t[2] AS end_ts
FROM s JOIN m ON m.session_id = s.session_id AND m.turn = s.turn AND m.agent_id = s.agent_id
LEFT JOIN pre ON pre.session_id = s.session_id AND pre.tool_use_id = m.t[1]
"""
