"""Jobs that join transcripts with hook events: session overview, subagent files,
recovered interrupted turns and closing generations.

Every function takes ``(spark, root)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traceframe import config
from traceframe.functions import text as T
from traceframe.operators import turns as turn_ops
from traceframe.operators.asof import asof_match
from traceframe.operators.ordered import carry_last
from traceframe.plans.events import FLAGGED_EVENTS_SQL, PROMPT_LIFECYCLE_SQL, VALID_EVENTS_SQL
from traceframe.plans.model import EventModel, TranscriptModel
from traceframe.plans.stage import materialize
from traceframe.plans.transcripts import GENERATIONS_SQL, SUBAGENT_TREE_SQL, TRANSCRIPT_INGEST_SQL, TURNS_SQL
from traceframe.sources import transcripts

INTERRUPTED = ("interrupted_by_prompt", "interrupted_by_session_end")

CATALOG_COUNTS = ("n_lines", "n_invalid", "n_subagent_files", "n_turns", "n_events", "n_completed", "n_failed",
                  "n_interrupted")


def _part(df: DataFrame, **cols) -> DataFrame:
    """One source of the catalog: its counts, every other count 0, its time range."""
    sel = [F.col("session_id")]
    for c in CATALOG_COUNTS:
        sel.append((cols[c] if c in cols else F.lit(0)).cast("bigint").alias(c))
    for c in ("first_ts", "last_ts"):
        sel.append((cols[c] if c in cols else F.lit(None)).cast("timestamp").alias(c))
    return df.select(*sel)


def session_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One overview row per session of the transcripts or the event log.

    Every source contributes partial counts per session; one union and one
    ``groupBy`` (combined map-side) add them up, instead of a chain of outer
    joins on the session key.
    """
    tm, em = TranscriptModel.load(spark, root), EventModel.load(spark, root)
    main = tm.parsed.filter(F.col("agent_id").isNull())
    parts = [
        _part(tm.lines),
        _part(main, n_lines=F.lit(1), n_invalid=F.when(~F.col("valid"), 1).otherwise(0)),
        _part(tm.lines.filter(transcripts.agent_id_of("file_path").isNotNull())
              .select("session_id", "file_path").distinct(), n_subagent_files=F.lit(1)),
        _part(tm.main_turns, n_turns=F.lit(1)),
        _part(tm.parsed.filter(F.col("valid")), first_ts=F.col("ts"), last_ts=F.col("ts")),
        _part(em.events, n_events=F.lit(1), first_ts=F.col("received_at"), last_ts=F.col("received_at")),
        _part(em.lifecycle, n_completed=F.when(F.col("status") == "completed", 1).otherwise(0),
              n_failed=F.when(F.col("status") == "failed", 1).otherwise(0),
              n_interrupted=F.when(F.col("status").isin(*INTERRUPTED), 1).otherwise(0)),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("session_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in CATALOG_COUNTS],
                                       F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def subagent_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Subagent files announced by subagent-stop events, whether they arrived, and their size."""
    tm, em = TranscriptModel.load(spark, root), EventModel.load(spark, root)
    ann = (em.events.filter((F.col("hook_event_name") == "SubagentStop")
                            & T.nonempty("agent_transcript_path").isNotNull())
           .select("session_id", "agent_id", "agent_transcript_path").distinct())
    files = tm.lines.groupBy("file_path").agg(F.lit(True).alias("found"))
    sizes = tm.parsed.groupBy("file_path").agg(F.count(F.lit(1)).alias("n"))
    stats = files.join(sizes, "file_path", "left").withColumnRenamed("file_path", "agent_transcript_path")
    j = ann.join(stats, "agent_transcript_path", "left")
    return j.select("session_id", "agent_id", "agent_transcript_path",
                    F.coalesce("found", F.lit(False)).alias("found"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n_lines"))


def subagent_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per subagent type: runs, runs that a known tool call launched, turns, model calls and tokens.

    A run is one agent id of a session's transcripts; its type comes from the
    latest stop event that names one run, and is ``Agent`` where none does.
    """
    tm, em = TranscriptModel.load(spark, root), EventModel.load(spark, root)
    run = ["session_id", "agent_id"]
    runs = tm.indexed.filter(F.col("agent_id").isNotNull()).select(*run).distinct()
    types = (em.events.filter(F.col("hook_event_name") == "SubagentStop").groupBy(*run)
             .agg(F.max(F.struct("received_at", "event_id", "agent_type"))["agent_type"].alias("agent_type")))
    launched = (tm.main_tool_calls.select("session_id", F.col("result_agent_id").alias("agent_id"))
                .filter(F.col("agent_id").isNotNull()).distinct().withColumn("launched", F.lit(1)))
    turns = tm.turns.filter(F.col("agent_id").isNotNull()).groupBy(*run).agg(F.count("*").alias("n_turns"))
    calls = tm.generations.filter(F.col("agent_id").isNotNull()).groupBy(*run).agg(
        F.count("*").alias("n_generations"), F.sum("input_tokens").alias("input_tokens"),
        F.sum("output_tokens").alias("output_tokens"))
    every = runs
    for part in (types, launched, turns, calls):
        every = every.join(part, run, "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    return (every.groupBy(F.coalesce(T.nonempty("agent_type"), F.lit("Agent")).alias("agent_type"))
            .agg(F.count("*").alias("n_runs"), F.count("launched").alias("n_launched"), total("n_turns"), total("n_generations"),
                 total("input_tokens"), total("output_tokens")))


def prompt_turns(lifecycle: DataFrame, main_turns: DataFrame,
                 slack_seconds: int = config.PROMPT_MATCH_SLACK_SECONDS) -> DataFrame:
    """Match each real prompt to the main transcript turn it started.

    The turn is the session's latest main-file turn whose ``user_ts`` is at
    or before the prompt's close (or the end of the log while it is open) and
    not more than ``slack_seconds`` before the prompt was received.  Adds
    ``turn`` (struct of the turn's key, number, final text and ``user_ts``).
    """
    probe = F.coalesce(F.col("closed_at"), F.lit("9999-12-31 00:00:00").cast("timestamp"))
    payload = F.struct("turn_key", "turn_number", "final_text", "user_ts", "file_path")
    m = asof_match(lifecycle, probe, main_turns, F.col("user_ts"), ["session_id"], payload, "turn",
                   row_tie=F.col("turn_key"))
    ok = F.col("turn.user_ts") >= F.col("opened_at") - F.expr(f"INTERVAL {int(slack_seconds)} SECONDS")
    return m.withColumn("turn", F.when(ok, F.col("turn")))


def interrupted_turns(spark: SparkSession, root: str) -> DataFrame:
    """Transcript turns of prompts interrupted by a new prompt or by session end."""
    tm, em = TranscriptModel.load(spark, root), EventModel.load(spark, root)
    lc = em.lifecycle.filter(F.col("status").isin(*INTERRUPTED))
    m = prompt_turns(lc, tm.main_turns).filter(F.col("turn").isNotNull())
    return m.select("prompt_event_id", "session_id", F.col("turn.turn_key").alias("turn_key"),
                    F.col("turn.turn_number").alias("turn_number"), F.col("turn.final_text").alias("final_text"),
                    "status", F.lit("warning").alias("level"))


def synthetic_generations(spark: SparkSession, root: str) -> DataFrame:
    """Closing generation of turns that ended on tool calls, taken from the stop event's final message."""
    return closing_generations(TranscriptModel.load(spark, root), EventModel.load(spark, root)).drop("file_path")


def closing_generations(tm: TranscriptModel, em: EventModel) -> DataFrame:
    """One generation per main-file turn that ended on tool calls and was then stopped with a final message.

    The stop is the session's first one at or after the turn's last timed
    line; it has to come before the next turn begins.
    """
    b = tm.bounded.filter(F.col("agent_id").isNull() & F.col("turn_key").isNotNull())
    last_line = b.groupBy("file_path", "turn_key").agg(F.max_by("ts", F.when(F.col("ts").isNotNull(), F.col("line_no"))).alias("last_ts"))
    gens = tm.main_generations
    last_gen = gens.groupBy("file_path", "turn_key").agg(
        F.max_by(F.struct("call_total", "n_tool_uses", "model", "end_ts"), "call_index").alias("g"))
    res_ts = (turn_ops.tool_results(tm.classified.filter(F.col("agent_id").isNull()), tm.spans).filter(F.col("turn_key").isNotNull()).groupBy("file_path", "turn_key").agg(F.max("ts").alias("result_ts")))
    t = (tm.main_turns.select("session_id", "file_path", "turn_key", "user_ts")
         .join(last_line, ["file_path", "turn_key"], "left").join(last_gen, ["file_path", "turn_key"], "inner")
         .join(res_ts, ["file_path", "turn_key"], "left"))
    t = t.filter(F.col("g.n_tool_uses") > 0)
    # The next turn's prompt time, as a carry over the turns in descending order.
    nxt = tm.main_turns.select("file_path", "turn_key", "user_ts", (-F.col("turn_key")).alias("__desc"))
    nxt = carry_last(nxt, ["file_path"], ["__desc"], F.floor(F.col("__desc") / F.lit(tm.chunk_lines)),
                     {"__next": F.struct(F.col("user_ts").alias("ts"))}, inclusive=False)
    nxt = nxt.select("file_path", "turn_key", F.col("__next.ts").alias("next_user_ts"))
    t = materialize(t.join(nxt, ["file_path", "turn_key"], "left"))
    stops = (em.events.filter((F.col("hook_event_name") == "Stop")
                              & ~F.coalesce(F.col("stop_hook_active"), F.lit(False))))
    t = asof_match(t, F.col("last_ts"), stops, F.col("received_at"), ["session_id"],
                   F.struct(F.col("received_at").alias("ts"), F.col("last_assistant_message").alias("msg")),
                   "stop", direction="forward", row_tie=F.col("event_id"))
    before_next = F.col("next_user_ts").isNull() | (F.col("stop.ts") < F.col("next_user_ts"))
    t = materialize(t.filter(F.col("stop").isNotNull() & before_next & T.nonempty("stop.msg").isNotNull()))
    posts = em.events.filter(F.col("hook_event_name") == "PostToolUse")
    t = asof_match(t, F.col("stop.ts"), posts, F.col("received_at"), ["session_id"], F.col("received_at"),
                   "post_ts", row_tie=F.col("event_id"))
    post = F.when(F.col("post_ts") >= F.col("user_ts"), F.col("post_ts"))
    return t.select("session_id", "file_path", "turn_key", (F.col("g.call_total") + 1).cast("int").alias("call_index"),
                    F.col("stop.msg").alias("text"), F.col("g.model").alias("model"),
                    F.lit(0).cast("bigint").alias("input_tokens"), F.lit(0).cast("bigint").alias("output_tokens"),
                    F.coalesce(post, F.col("result_ts"), F.col("g.end_ts")).alias("start_ts"),
                    F.col("stop.ts").alias("end_ts"))


# Reference SQL (DuckDB, input tables as views under their names) stating
# what some session jobs return; the test suite compares the jobs with it.

# Subagent transcript files announced by subagent-stop events.
SUBAGENT_TRANSCRIPTS_SQL = f"""
WITH f AS ({FLAGGED_EVENTS_SQL}),
s AS (SELECT DISTINCT session_id, agent_id, agent_transcript_path FROM f
      WHERE hook_event_name = 'SubagentStop' AND coalesce(agent_transcript_path, '') <> ''),
n AS (SELECT file_path, count(*) AS n FROM ({TRANSCRIPT_INGEST_SQL}) GROUP BY file_path),
fp AS (SELECT DISTINCT file_path FROM transcript_lines)
SELECT s.session_id, s.agent_id, s.agent_transcript_path, fp.file_path IS NOT NULL AS found,
  coalesce(n.n, 0)::BIGINT AS n_lines
FROM s LEFT JOIN fp ON fp.file_path = s.agent_transcript_path LEFT JOIN n ON n.file_path = s.agent_transcript_path
"""

# One overview row per session.
SESSION_CATALOG_SQL = f"""
WITH i AS ({TRANSCRIPT_INGEST_SQL}),
v AS ({VALID_EVENTS_SQL}),
l AS ({PROMPT_LIFECYCLE_SQL}),
s AS (SELECT session_id FROM transcript_lines UNION SELECT session_id FROM v),
ln AS (SELECT session_id, count(*) FILTER (WHERE agent_id IS NULL) AS n_lines,
         count(*) FILTER (WHERE agent_id IS NULL AND NOT valid) AS n_invalid, min(ts) AS t0, max(ts) AS t1
       FROM i GROUP BY session_id),
sf AS (SELECT session_id, count(DISTINCT file_path) AS n FROM transcript_lines
       WHERE regexp_matches(file_path, '(?:^|/)agent-[^/]*\\.jsonl$') GROUP BY session_id),
tn AS (SELECT session_id, count(*) AS n FROM ({TURNS_SQL}) WHERE agent_id IS NULL GROUP BY session_id),
ev AS (SELECT session_id, count(*) AS n, min(received_at) AS t0, max(received_at) AS t1 FROM v GROUP BY session_id),
lc AS (SELECT session_id, count(*) FILTER (WHERE status = 'completed') AS c, count(*) FILTER (WHERE status = 'failed') AS f,
         count(*) FILTER (WHERE status LIKE 'interrupted%') AS it FROM l GROUP BY session_id)
SELECT s.session_id, coalesce(ln.n_lines, 0)::BIGINT AS n_lines, coalesce(ln.n_invalid, 0)::BIGINT AS n_invalid,
  coalesce(sf.n, 0)::BIGINT AS n_subagent_files, coalesce(tn.n, 0)::BIGINT AS n_turns, coalesce(ev.n, 0)::BIGINT AS n_events,
  coalesce(lc.c, 0)::BIGINT AS n_completed, coalesce(lc.f, 0)::BIGINT AS n_failed, coalesce(lc.it, 0)::BIGINT AS n_interrupted,
  least(ln.t0, ev.t0) AS first_ts, greatest(ln.t1, ev.t1) AS last_ts
FROM s LEFT JOIN ln USING (session_id) LEFT JOIN sf USING (session_id) LEFT JOIN tn USING (session_id)
LEFT JOIN ev USING (session_id) LEFT JOIN lc USING (session_id)
"""

# Turns cut off by a new prompt or by session end, matched to their transcript turn.
INTERRUPTED_TURNS_SQL = f"""
WITH l AS (SELECT * FROM ({PROMPT_LIFECYCLE_SQL}) WHERE status IN ('interrupted_by_prompt', 'interrupted_by_session_end')),
t AS (SELECT * FROM ({TURNS_SQL}) WHERE agent_id IS NULL),
m AS (
  SELECT l.prompt_event_id, l.session_id, l.status,
    (SELECT arg_max((t.turn_key, t.turn_number, t.final_text), (t.user_ts, t.turn_key)) FROM t
     WHERE t.session_id = l.session_id AND t.user_ts <= l.closed_at
       AND t.user_ts >= l.opened_at - INTERVAL 5 SECONDS) AS tt
  FROM l)
SELECT prompt_event_id, session_id, tt[1] AS turn_key, tt[2] AS turn_number, tt[3] AS final_text, status,
  'warning' AS level
FROM m WHERE tt IS NOT NULL
"""

# Runs, turns, model calls and tokens per subagent type.
SUBAGENT_USAGE_SQL = f"""
WITH r AS (SELECT DISTINCT session_id, agent_id FROM ({TRANSCRIPT_INGEST_SQL}) WHERE agent_id IS NOT NULL),
ty AS (SELECT DISTINCT ON (session_id, agent_id) session_id, agent_id, agent_type FROM ({FLAGGED_EVENTS_SQL})
       WHERE hook_event_name = 'SubagentStop' ORDER BY session_id, agent_id, received_at DESC, event_id DESC),
la AS (SELECT DISTINCT session_id, agent_id FROM ({SUBAGENT_TREE_SQL}) WHERE parent_turn_key IS NOT NULL),
tn AS (SELECT session_id, agent_id, count(*) AS n FROM ({TURNS_SQL}) GROUP BY ALL),
ge AS (SELECT session_id, agent_id, count(*) AS n, sum(input_tokens) AS i, sum(output_tokens) AS o
       FROM ({GENERATIONS_SQL}) GROUP BY ALL)
SELECT coalesce(nullif(ty.agent_type, ''), 'Agent') AS agent_type, count(*) AS n_runs, count(la.agent_id) AS n_launched,
  coalesce(sum(tn.n), 0)::BIGINT AS n_turns, coalesce(sum(ge.n), 0)::BIGINT AS n_generations,
  coalesce(sum(ge.i), 0)::BIGINT AS input_tokens, coalesce(sum(ge.o), 0)::BIGINT AS output_tokens
FROM r LEFT JOIN ty USING (session_id, agent_id) LEFT JOIN la USING (session_id, agent_id)
LEFT JOIN tn USING (session_id, agent_id) LEFT JOIN ge USING (session_id, agent_id) GROUP BY 1
"""
