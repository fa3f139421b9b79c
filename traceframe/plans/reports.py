"""Reports for those who run the agent: where turns spend their time, what compactions gain, how users judge the work.

Every function named like a job takes ``(spark, root)`` and returns a
DataFrame; writers take a DataFrame and a path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from traceframe import config
from traceframe.functions import text as T
from traceframe.operators import lifecycle as L
from traceframe.operators.asof import asof_match
from traceframe.operators.ordered import carry_last, time_chunk
from traceframe.plans.events import COMPACTION_SPANS_SQL, FEEDBACK_COMMANDS_SQL, FLAGGED_EVENTS_SQL, PROMPT_LIFECYCLE_SQL, traced_sessions_of
from traceframe.plans.export import GENERATION_METADATA_SQL, TOOL_SPANS_SQL
from traceframe.plans.model import EventModel, TranscriptModel
from traceframe.plans.scoring import FEEDBACK_SCORING_SQL, FEEDBACK_TARGETS_SQL, current_scores_of, feedback_targets
from traceframe.plans.stage import materialize
from traceframe.plans.traces import TURN, ledger_of, traces_and_closing, traces_of
from traceframe.plans.transcripts import (_GENERATIONS_BY_FILE_SQL, _TURNS_BY_FILE_SQL, BOUNDED_LINES_SQL, GENERATIONS_SQL,
                                          TOOL_CALLS_SQL)
from traceframe.sources import tables

TYPED_WITHIN_SECONDS = 10   # a feedback run starts at most so long after its command was typed


def disjoint(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cut spans ``(begins, ends)`` so that those of the same keys cover the same time without overlapping."""
    earlier = Window.partitionBy(*keys).orderBy("begins", "ends").rowsBetween(Window.unboundedPreceding, -1)
    return (spans.withColumn("begins", F.greatest("begins", F.max("ends").over(earlier)))
            .filter(F.col("begins") < F.col("ends")))


def time_split(turns: DataFrame, tools: DataFrame, compactions: DataFrame) -> DataFrame:
    """Milliseconds of each turn in tools, in subagents, in compactions outside tools, and in neither.

    ``turns`` last from ``begins`` to ``ends``; ``tools`` name their turn and
    whether they are ``in_agent``, ``compactions`` their session.  The time that compactions
    take up to any moment is a running sum, so each end of a turn or tool looks up one
    compaction, and a busy session's turns are never paired with all of its compactions.
    """
    length = F.col("ends") - F.col("begins")
    lasting = turns.filter(length > 0)
    timed = tools.filter(F.col("begins") < F.col("ends"))      # greatest and least would skip unknown times
    inside = timed.join(lasting.select(*TURN, "session_id", F.col("begins").alias("from"), F.col("ends").alias("to")), TURN).select(
        *TURN, "session_id", "in_agent", F.greatest("begins", "from").alias("begins"), F.least("ends", "to").alias("ends"))
    busy = materialize(disjoint(inside, TURN))
    agents = disjoint(inside.filter("in_agent"), TURN).groupBy(*TURN).agg(F.sum(length).alias("agent_ms"))

    before = Window.partitionBy("session_id").orderBy("begins").rowsBetween(Window.unboundedPreceding, -1)
    paused = disjoint(compactions, ["session_id"]).withColumn("before", F.coalesce(F.sum(length).over(before), F.lit(0)))
    edge = lambda spans, sign: spans.select(*TURN, "session_id", F.explode(F.array(
        F.struct(F.col("begins").alias("at"), F.lit(-sign).alias("sign")),
        F.struct(F.col("ends").alias("at"), F.lit(sign).alias("sign")))).alias("edge")).select(*TURN, "session_id", "edge.*")
    edges = asof_match(edge(lasting, 1).unionByName(edge(busy, -1)), F.timestamp_millis("at"), paused, F.timestamp_millis("begins"),
                       ["session_id"], F.struct("begins", "ends", "before"), "last")
    so_far = F.coalesce(F.col("last.before") + F.least("at", "last.ends") - F.col("last.begins"), F.lit(0))

    known = F.col("begins").isNotNull() & F.col("ends").isNotNull()
    of_turn = lambda c: F.when(known, F.coalesce(c, F.lit(0))).cast("bigint").alias(c)
    return (turns.join(busy.groupBy(*TURN).agg(F.sum(length).alias("tool_ms")), TURN, "left").join(agents, TURN, "left")
            .join(edges.groupBy(*TURN).agg(F.sum(F.col("sign") * so_far).alias("compaction_ms")), TURN, "left")
            .select("session_id", "turn_key", F.greatest(F.when(known, length), F.when(known, 0)).cast("bigint").alias("total_ms"),
                    of_turn("tool_ms"), of_turn("agent_ms"), of_turn("compaction_ms"))
            .withColumn("other_ms", F.col("total_ms") - F.col("tool_ms") - F.col("compaction_ms")))


def turn_time_split(spark: SparkSession, root: str) -> DataFrame:
    """Where the time of each main-file turn went; runs that overlap count once.

    A turn lasts from its prompt to the last end of its model calls and tools.
    All columns are NULL where either is unknown, and 0 where the turn takes no time.
    """
    tm, em = TranscriptModel.load(spark, root, main_only=True), EventModel.load(spark, root)
    tools = materialize(tm.tool_calls.join(L.latest_pre_tool(em.events), ["session_id", "tool_use_id"], "left").select(
        *TURN, F.unix_millis("pre_ts").alias("begins"), F.unix_millis("result_ts").alias("ends"),
        F.col("result_agent_id").isNotNull().alias("in_agent")))
    ends = (tm.generations.select(*TURN, F.unix_millis("end_ts").alias("ends")).unionByName(tools.select(*TURN, "ends"))
            .groupBy(*TURN).agg(F.max("ends").alias("ends")))
    turns = materialize(tm.turns.select("session_id", *TURN, F.unix_millis("user_ts").alias("begins")).join(ends, TURN, "left"))
    compactions = L.compaction_spans(em.flagged, em.lifecycle, em.chunk_seconds).select(
        "session_id", F.unix_millis("start_ts").alias("begins"), F.unix_millis("end_ts").alias("ends"))
    return time_split(turns, tools, compactions)


def compaction_effect(spark: SparkSession, root: str) -> DataFrame:
    """Context size before and after each compaction, and how many model calls followed until the next.

    A session's compactions cut its model calls into stretches.  The size
    before is that of the last call in the stretch before a compaction, the
    size after that of the first call behind it; NULL where a stretch is empty.
    """
    tm, em = TranscriptModel.load(spark, root, main_only=True), EventModel.load(spark, root)
    spans = materialize(L.compaction_spans(em.flagged, em.lifecycle, em.chunk_seconds).select("event_id", "session_id", "trigger", "end_ts"))
    size = F.col("input_tokens") + F.coalesce("cache_read", F.lit(0)) + F.coalesce("cache_creation", F.lit(0))
    calls = tm.generations.filter(F.col("start_ts").isNotNull() & size.isNotNull()).select(
        "session_id", "start_ts", "turn_key", "call_index", size.alias("size"))
    place = F.struct("start_ts", "turn_key", "call_index")
    stretches = materialize(
        asof_match(calls, F.col("start_ts"), spans, F.col("end_ts"), ["session_id"], F.col("event_id"), "since", row_tie=F.col("event_id"))
        .groupBy("session_id", "since").agg(F.min_by("size", place).alias("first_size"), F.max_by("size", place).alias("last_size"),
                                            F.count(F.lit(1)).alias("n_calls")))
    spans = carry_last(spans, ["session_id"], ["end_ts", "event_id"], time_chunk("end_ts", em.chunk_seconds),
                       {"previous": F.col("event_id")}, inclusive=False)
    before = stretches.select(F.col("session_id").alias("in_session"), "since", F.col("last_size").alias("context_before"))
    after = stretches.select(F.col("since").alias("event_id"), F.col("first_size").alias("context_after"), "n_calls")
    return (spans.join(before, (F.col("session_id") == F.col("in_session")) & F.col("previous").eqNullSafe(F.col("since")), "left")
            .join(after, "event_id", "left")
            .select("event_id", "session_id", "trigger", "context_before", "context_after",
                    (F.col("context_before") - F.col("context_after")).alias("freed"),
                    F.coalesce("n_calls", F.lit(0)).cast("bigint").alias("n_calls_after")))


def feedback_audit(spark: SparkSession, root: str, within: int = TYPED_WITHIN_SECONDS) -> DataFrame:
    """Each feedback run beside the session in which its command was typed.

    Runs know only their working directory, so sessions that share one can
    take each other's scores.  The typed prompt is the latest with the run's
    command, at most ``within`` seconds before it, in its directory or one above.
    """
    em = EventModel.load(spark, root)
    command = T.feedback_command_name("prompt", em.namespace)
    typed = em.flagged.filter("is_feedback").select(F.col("cwd").alias("folder"), command.alias("command"), "received_at", "event_id", "session_id")
    steps = F.split("cwd", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    runs = tables.feedback_invocations(spark, root).filter(F.col("cwd").isNotNull()).select(
        "invocation_id", "invoked_at", "command", F.explode(above).alias("folder"))
    found = asof_match(runs, F.col("invoked_at"), typed, F.col("received_at"), ["folder", "command"],
                       F.struct("received_at", "event_id", "session_id"), "typed", row_tie=F.col("event_id"))
    recent = F.col("typed.received_at") >= F.col("invoked_at") - F.make_dt_interval(secs=F.lit(within))
    found = found.filter(recent).groupBy("invocation_id").agg(F.max("typed").alias("typed"))
    scored = F.when(F.col("outcome") == "ok", F.col("session_id"))
    verdict = (F.when(F.col("typed").isNull(), "unknown").when(scored.isNull(), "lost")
               .when(scored == F.col("typed.session_id"), "right").otherwise("wrong_session"))
    return feedback_targets(spark, root).join(found, "invocation_id", "left").select(
        "invocation_id", F.col("typed.event_id").alias("typed_event_id"), F.col("typed.session_id").alias("typed_session_id"),
        scored.alias("scored_session_id"), verdict.alias("verdict"))


def with_scores(spark: SparkSession, root: str, em: EventModel, traces: DataFrame) -> DataFrame:
    """``traces`` with the current ``score`` of each, NULL where there is none."""
    scores = (current_scores_of(tables.feedback_invocations(spark, root), em.flagged, em.lifecycle)
              .filter(F.col("name") == config.TURN_SCORE).select("prompt_event_id", F.col("value").alias("score")))
    return traces.join(scores, "prompt_event_id", "left")


def feedback_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Approval by the model that gave the last answer, by tool and by outcome, with the unscored turns beside it.

    Turns of all sessions count, traced or not, once in each row.  A turn
    without tools counts under the tool NULL.
    """
    tm, em = TranscriptModel.load(spark, root, main_only=True).staged(), EventModel.load(spark, root).staged()
    turns = materialize(with_scores(spark, root, em, traces_of(tm, em)).select(*TURN, "status", "score"))
    models = tm.generations.groupBy(*TURN).agg(F.max_by("model", "call_index").alias("value"))
    tools = tm.tool_calls.select(*TURN, F.col("name").alias("value")).distinct()
    part = lambda name, rows, value: rows.select(F.lit(name).alias("dimension"), F.col(value).alias("value"), "score")
    every = (part("model", turns.join(models, TURN, "left"), "value").unionByName(part("tool", turns.join(tools, TURN, "left"), "value"))
             .unionByName(part("status", turns, "status")))
    return every.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("n_turns"), F.count("score").alias("n_scored"), F.count_if(F.col("score") == 1).alias("n_up"),
        F.count_if(F.col("score") == -1).alias("n_down"), F.avg("score").alias("approval"),
        F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("net"))


def project_report(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, turns, outcomes, tokens and feedback of each project and week (its Monday, in UTC).

    Projects that don't allow tracing have their rows, too.  Every turn counts in exactly one row.
    """
    tm, em = TranscriptModel.load(spark, root).staged(), EventModel.load(spark, root).staged()
    projects = traced_sessions_of(em.events, tables.project_settings(spark, root))
    turns = with_scores(spark, root, em, ledger_of(tm, em, *traces_and_closing(tm, em))).join(projects, "session_id", "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    status = F.col("status")
    return turns.groupBy("cwd", F.coalesce("traced", F.lit(False)).alias("traced"), F.date_trunc("week", "user_ts").cast("date").alias("week")).agg(
        F.count_distinct("session_id").alias("n_sessions"), F.count(F.lit(1)).alias("n_turns"),
        F.count_if(status == "completed").alias("n_completed"), F.count_if(status == "failed").alias("n_failed"),
        F.count_if(status.startswith("interrupted")).alias("n_interrupted"),
        *[total(c).alias(c) for c in ("input_tokens", "output_tokens", "subagent_tokens")],
        F.count("score").alias("n_scored"), total("score").alias("net_feedback"))


def write_project_report(report: DataFrame, path: str) -> None:
    """Write the report by week; a rerun replaces the weeks it covers and leaves the others."""
    (report.repartition("week").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("week").parquet(path))


# Time of each turn, cut at every start and end of a run; each piece is tool, compaction or other time.
TURN_TIME_SPLIT_SQL = f"""
WITH tools AS (
  SELECT s.session_id, s.turn_key, epoch_ms(s.start_ts) AS a, epoch_ms(s.end_ts) AS b, c.result_agent_id IS NOT NULL AS ag
  FROM ({TOOL_SPANS_SQL}) s JOIN ({TOOL_CALLS_SQL}) c USING (session_id, turn_key, call_index, pos) WHERE c.agent_id IS NULL),
g AS (SELECT file_path, turn_key, epoch_ms(max(end_ts)) AS b FROM ({_GENERATIONS_BY_FILE_SQL}) GROUP BY ALL),
l AS (SELECT session_id, turn_key, max(b) AS b FROM tools GROUP BY ALL),
t AS (SELECT u.session_id, u.turn_key, epoch_ms(u.user_ts) AS a, greatest(g.b, l.b) AS b
      FROM ({_TURNS_BY_FILE_SQL}) u LEFT JOIN g USING (file_path, turn_key) LEFT JOIN l USING (session_id, turn_key) WHERE u.agent_id IS NULL),
comp AS (SELECT session_id, epoch_ms(start_ts) AS a, epoch_ms(end_ts) AS b FROM ({COMPACTION_SPANS_SQL})),
runs AS (
  SELECT t.session_id, t.turn_key, greatest(r.a, t.a) AS a, least(r.b, t.b) AS b, r.kind FROM t JOIN (
    SELECT session_id, turn_key, a, b, CASE WHEN ag THEN 'agent' ELSE 'tool' END AS kind FROM tools WHERE a < b) r USING (session_id, turn_key)
  UNION ALL
  SELECT t.session_id, t.turn_key, greatest(c.a, t.a), least(c.b, t.b), 'compaction' FROM t JOIN comp c USING (session_id)),
r AS (SELECT * FROM runs WHERE a < b),
cuts AS (SELECT DISTINCT session_id, turn_key, p FROM (
  SELECT session_id, turn_key, a AS p FROM r UNION ALL SELECT session_id, turn_key, b FROM r)),
pieces AS (SELECT *, lead(p) OVER (PARTITION BY session_id, turn_key ORDER BY p) AS q FROM cuts),
k AS (
  SELECT x.session_id, x.turn_key, x.p, x.q, bool_or(r.kind <> 'compaction') AS tool, bool_or(r.kind = 'agent') AS agent
  FROM pieces x JOIN r ON r.session_id = x.session_id AND r.turn_key = x.turn_key AND r.a <= x.p AND r.b >= x.q GROUP BY ALL),
s AS (
  SELECT session_id, turn_key, sum(q - p) FILTER (WHERE tool) AS tool_ms, sum(q - p) FILTER (WHERE agent) AS agent_ms,
    sum(q - p) FILTER (WHERE NOT tool) AS compaction_ms FROM k GROUP BY ALL)
SELECT t.session_id, t.turn_key, greatest(b - a, 0 * (a + b)) AS total_ms, (coalesce(tool_ms, 0) + 0 * (a + b))::BIGINT AS tool_ms,
  (coalesce(agent_ms, 0) + 0 * (a + b))::BIGINT AS agent_ms, (coalesce(compaction_ms, 0) + 0 * (a + b))::BIGINT AS compaction_ms,
  (greatest(b - a, 0 * (a + b)) - coalesce(tool_ms, 0) - coalesce(compaction_ms, 0))::BIGINT AS other_ms
FROM t LEFT JOIN s USING (session_id, turn_key)
"""

# Model calls numbered by the compactions that lie before them.
COMPACTION_EFFECT_SQL = f"""
WITH c AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY end_ts, event_id) AS n FROM ({COMPACTION_SPANS_SQL})),
g AS (
  SELECT session_id, turn_key, call_index, start_ts, input_tokens + coalesce(m.cache_read, 0) + coalesce(m.cache_creation, 0) AS size
  FROM ({GENERATIONS_SQL}) g JOIN (SELECT * FROM ({GENERATION_METADATA_SQL}) WHERE agent_id IS NULL) m USING (session_id, turn_key, call_index)
  WHERE g.agent_id IS NULL AND start_ts IS NOT NULL AND input_tokens IS NOT NULL),
k AS (SELECT g.*, (SELECT count(*) FROM c WHERE c.session_id = g.session_id AND c.end_ts <= g.start_ts) AS n FROM g),
s AS (SELECT session_id, n, arg_min(size, (start_ts, turn_key, call_index)) AS lo, arg_max(size, (start_ts, turn_key, call_index)) AS hi,
        count(*) AS calls FROM k GROUP BY ALL)
SELECT c.event_id, c.session_id, c.trigger, b.hi AS context_before, a.lo AS context_after, b.hi - a.lo AS freed,
  coalesce(a.calls, 0) AS n_calls_after
FROM c LEFT JOIN s b ON b.session_id = c.session_id AND b.n = c.n - 1 LEFT JOIN s a ON a.session_id = c.session_id AND a.n = c.n
"""

# The session a feedback command was typed in beside the one that got the score.
FEEDBACK_AUDIT_SQL = f"""
WITH p AS (SELECT f.event_id, f.session_id, f.cwd, f.received_at, c.command
           FROM ({FLAGGED_EVENTS_SQL}) f JOIN ({FEEDBACK_COMMANDS_SQL}) c USING (event_id) WHERE f.is_claim AND c.is_feedback),
r AS (
  SELECT i.invocation_id, max((p.received_at, p.event_id, p.session_id)) AS typed
  FROM feedback_invocations i JOIN p ON p.command = i.command AND p.received_at BETWEEN i.invoked_at - INTERVAL 10 SECONDS AND i.invoked_at
    AND (i.cwd = p.cwd OR starts_with(i.cwd, p.cwd || '/')) GROUP BY ALL),
t AS (SELECT invocation_id, CASE WHEN outcome = 'ok' THEN session_id END AS scored FROM ({FEEDBACK_TARGETS_SQL}))
SELECT invocation_id, typed[2] AS typed_event_id, typed[3] AS typed_session_id, scored AS scored_session_id,
  CASE WHEN typed IS NULL THEN 'unknown' WHEN scored IS NULL THEN 'lost' WHEN scored = typed[3] THEN 'right' ELSE 'wrong_session' END AS verdict
FROM t LEFT JOIN r USING (invocation_id)
"""

# Turn scores by model, tool and outcome.
FEEDBACK_BREAKDOWN_SQL = f"""
WITH l AS ({PROMPT_LIFECYCLE_SQL}),
o AS (
  SELECT file_path, line_no AS turn_key, CASE WHEN ck = 'VARCHAR' THEN json_extract_string(raw, '$.message.content') ELSE array_to_string(
    list_transform(list_filter(json_extract(raw, '$.message.content[*]'), lambda x: json_extract_string(x, '$.type') = 'text'),
                   lambda x: json_extract_string(x, '$.text')), chr(10)) END AS prompt
  FROM ({BOUNDED_LINES_SQL}) WHERE is_opener),
t AS (
  SELECT u.session_id, u.file_path, u.turn_key, u.user_ts,
    (SELECT arg_max(l.prompt_event_id, (l.opened_at, l.prompt_event_id)) FROM l
     WHERE l.session_id = u.session_id AND l.opened_at <= u.user_ts) AS latest
  FROM ({_TURNS_BY_FILE_SQL}) u JOIN o USING (file_path, turn_key) WHERE u.agent_id IS NULL
    AND NOT coalesce(regexp_matches(o.prompt, '^{config.WS}*/(?:tracing:)?(feedback|journey)(?:{config.WS}|\\z)'), false)),
a AS (SELECT session_id, file_path, turn_key,
        CASE WHEN row_number() OVER (PARTITION BY latest ORDER BY user_ts, turn_key) = 1 THEN latest END AS prompt_event_id FROM t),
s AS (SELECT prompt_event_id, value AS score FROM ({FEEDBACK_SCORING_SQL}) WHERE name = 'turn_feedback'),
x AS (SELECT a.*, l.status, s.score FROM a LEFT JOIN l USING (prompt_event_id) LEFT JOIN s USING (prompt_event_id)),
m AS (SELECT file_path, turn_key, arg_max_null(model, call_index) AS model FROM ({_GENERATIONS_BY_FILE_SQL}) GROUP BY ALL),
c AS (SELECT DISTINCT session_id, turn_key, name FROM ({TOOL_CALLS_SQL}) WHERE agent_id IS NULL),
e AS (
  SELECT 'model' AS dimension, model AS value, score FROM x LEFT JOIN m USING (file_path, turn_key) UNION ALL
  SELECT 'tool', name, score FROM x LEFT JOIN c USING (session_id, turn_key) UNION ALL
  SELECT 'status', status, score FROM x)
SELECT dimension, value, count(*) AS n_turns, count(score) AS n_scored, count(*) FILTER (WHERE score = 1) AS n_up,
  count(*) FILTER (WHERE score = -1) AS n_down, avg(score)::DOUBLE AS approval, coalesce(sum(score), 0)::BIGINT AS net
FROM e GROUP BY dimension, value
"""
