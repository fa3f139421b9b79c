"""Per-session folds of hook events: turn lifecycle, cwd ownership, tool timing.

Events of a session are ordered by ``(received_at, event_id)``.  The tracer's
read-modify-write of its state file becomes ordered scans over that order
(see :mod:`traceframe.operators.ordered`), so every rule below is a window
or an aggregate, never a per-event loop.

Lifecycle events are real prompts (main-agent ``UserPromptSubmit`` that is
not a feedback command), valid ``Stop`` events, ``StopFailure`` and
``SessionEnd``.  The outcome of a prompt is decided by the next lifecycle
event of its session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traceframe import config
from traceframe.functions import text as T
from traceframe.operators.ordered import carry_last, row_number_chunked, time_chunk

ORDER = ["received_at", "event_id"]

STATUS_BY_CLOSER = {"stop": "completed", "failure": "failed", "prompt": "interrupted_by_prompt",
                    "end": "interrupted_by_session_end"}
SUBSTANTIVE = ("completed", "interrupted_by_prompt", "interrupted_by_session_end")


def _chunk(seconds: int = config.EVENT_CHUNK_SECONDS) -> Column:
    return time_chunk("received_at", seconds)


def is_subagent_event() -> Column:
    """Sent on behalf of a subagent: non-empty ``agent_id`` or ``agent_type``."""
    return F.coalesce(T.nonempty("agent_id"), T.nonempty("agent_type")).isNotNull()


def main_agent_events(events: DataFrame) -> DataFrame:
    """Drop UserPromptSubmit and PostToolUse events sent on behalf of subagents."""
    dropped = F.col("hook_event_name").isin("UserPromptSubmit", "PostToolUse") & is_subagent_event()
    return events.filter(~dropped)


def with_flags(events: DataFrame, namespace: str = config.DEFAULT_NAMESPACE) -> DataFrame:
    """Add ``is_claim`` (main-agent prompt), ``is_feedback``, ``is_real_prompt``, ``is_valid_stop``
    and ``lc_kind`` (lifecycle kind: prompt, stop, failure, end or NULL)."""
    name = F.col("hook_event_name")
    claim = (name == "UserPromptSubmit") & ~is_subagent_event()
    feedback = T.is_feedback_command("prompt", namespace)
    valid_stop = ((name == "Stop") & ~F.coalesce(F.col("stop_hook_active"), F.lit(False))
                  & T.nonempty("transcript_path").isNotNull())
    d = events.withColumns({"is_claim": claim, "is_feedback": claim & feedback,
                            "is_real_prompt": claim & ~feedback, "is_valid_stop": valid_stop})
    kind = (F.when(F.col("is_real_prompt"), F.lit("prompt"))
            .when(F.col("is_valid_stop"), F.lit("stop"))
            .when(name == "StopFailure", F.lit("failure"))
            .when(name == "SessionEnd", F.lit("end")))
    return d.withColumn("lc_kind", kind)


def status_of(closer_kind: str) -> Column:
    """Outcome of a prompt by the kind of the lifecycle event that follows it."""
    return F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in STATUS_BY_CLOSER.items() for x in kv]), F.col(closer_kind)), F.lit("open"))


def turn_lifecycle(flagged: DataFrame, chunk_seconds: int = config.EVENT_CHUNK_SECONDS) -> DataFrame:
    """One row per real prompt with its outcome.

    Columns: ``prompt_event_id, session_id, prompt_no, opened_at, prompt,
    cwd, status, closed_at, closer_event_id, closer_message, closer_error,
    closer_error_details``.
    """
    lc = flagged.filter(F.col("lc_kind").isNotNull())
    prev = carry_last(lc, ["session_id"], ORDER, _chunk(chunk_seconds),
                      {"__prev": F.struct(F.col("lc_kind").alias("k"), F.col("event_id").alias("id"))},
                      inclusive=False)
    closers = (prev.filter(F.col("__prev.k") == "prompt")
               .select(F.col("__prev.id").alias("prompt_event_id"),
                       F.col("lc_kind").alias("closer_kind"), F.col("received_at").alias("closed_at"),
                       F.col("event_id").alias("closer_event_id"),
                       F.col("last_assistant_message").alias("closer_message"),
                       F.col("error").alias("closer_error"), F.col("error_details").alias("closer_error_details")))
    prompts = lc.filter(F.col("lc_kind") == "prompt")
    prompts = row_number_chunked(prompts, ["session_id"], ORDER, _chunk(chunk_seconds), "prompt_no")
    prompts = prompts.select(F.col("event_id").alias("prompt_event_id"), "session_id", "prompt_no",
                             F.col("received_at").alias("opened_at"), "prompt", "cwd")
    out = prompts.join(closers, "prompt_event_id", "left").withColumn("status", status_of("closer_kind"))
    return out.drop("closer_kind")


def last_substantive(lifecycle: DataFrame) -> DataFrame:
    """Per session, the substantive prompt closed last (by closed_at, then closing event id)."""
    s = lifecycle.filter(F.col("status").isin(*SUBSTANTIVE))
    best = s.groupBy("session_id").agg(
        F.max_by(F.struct("prompt_event_id", "prompt_no", "closed_at"),
                 F.struct("closed_at", "closer_event_id")).alias("b"))
    return best.select("session_id", "b.prompt_event_id", "b.prompt_no", "b.closed_at")


def active_by_cwd(flagged: DataFrame) -> DataFrame:
    """Owner of each working directory after the last event.

    Claims are main-agent prompts (feedback prompts too), last writer wins; a
    SessionEnd releases the cwd only if its session is the current owner.
    With claims and releases both per cwd, the final owner is the last claim
    unless a SessionEnd of the same session follows it.
    """
    e = flagged.filter(F.col("cwd").isNotNull())
    claims = e.filter("is_claim")
    last_claim = claims.groupBy("cwd").agg(
        F.max_by(F.struct("session_id", "received_at", "event_id"), F.struct(*ORDER)).alias("c"))
    ends = (e.filter(F.col("hook_event_name") == "SessionEnd")
            .select(F.col("cwd").alias("end_cwd"), F.col("session_id").alias("end_session"),
                    F.struct(*ORDER).alias("end_pos")))
    j = last_claim.join(ends, (F.col("cwd") == F.col("end_cwd")) &
                        (F.col("end_session") == F.col("c.session_id")) &
                        (F.col("end_pos") > F.struct(F.col("c.received_at"), F.col("c.event_id"))), "left")
    rel = j.groupBy("cwd").agg(F.first("c").alias("c"),
                               F.bool_or(F.col("end_pos").isNotNull()).alias("released"))
    return rel.select("cwd", F.when(~F.col("released"), F.col("c.session_id")).alias("owner"),
                      F.col("c.received_at").alias("claimed_at"), "released")


def event_turns(flagged: DataFrame, chunk_seconds: int = config.EVENT_CHUNK_SECONDS) -> DataFrame:
    """Add ``turn_prompt_id``: the session's latest real prompt at or before each event."""
    return carry_last(flagged, ["session_id"], ORDER, _chunk(chunk_seconds),
                      {"turn_prompt_id": F.when(F.col("is_real_prompt"), F.col("event_id"))})


def tool_durations(turned: DataFrame) -> DataFrame:
    """Time each main-agent PostToolUse from the latest PreToolUse of the same tool id in its turn."""
    name = F.col("hook_event_name")
    pre_post = main_agent_events(turned).filter(name.isin("PreToolUse", "PostToolUse"))
    keyed = pre_post.filter(F.col("tool_use_id").isNotNull())
    # A tool id has a few events in a turn, so one plain window holds them.
    so_far = Window.partitionBy("session_id", "tool_use_id", "turn_prompt_id").orderBy(*ORDER)
    c = keyed.withColumn("pre_ts", F.last(F.when(name == "PreToolUse", F.col("received_at")), ignorenulls=True).over(so_far))
    posts = c.filter(name == "PostToolUse").unionByName(
        pre_post.filter((name == "PostToolUse") & F.col("tool_use_id").isNull())
        .withColumn("pre_ts", F.lit(None).cast("timestamp")))
    start = F.coalesce("pre_ts", "received_at")
    dur = (F.unix_micros("received_at") - F.unix_micros(start)) / F.lit(1000)
    return posts.select("event_id", "session_id", "tool_use_id", "tool_name", start.alias("start_ts"),
                        F.col("received_at").alias("end_ts"), F.floor(dur).cast("bigint").alias("duration_ms"))


def compaction_spans(flagged: DataFrame, lifecycle: DataFrame,
                     chunk_seconds: int = config.EVENT_CHUNK_SECONDS) -> DataFrame:
    """One span per PostCompact, started by the latest PreCompact since the previous PostCompact,
    attached to the real prompt open at that time."""
    name = F.col("hook_event_name")
    e = flagged.filter(name.isin("PreCompact", "PostCompact") | F.col("lc_kind").isNotNull())
    pos = F.struct(*ORDER)
    c = carry_last(e, ["session_id"], ORDER, _chunk(chunk_seconds), {
        "last_pre": F.when(name == "PreCompact", F.struct(F.col("received_at").alias("ts"), pos.alias("p"))),
        "last_post": F.when(name == "PostCompact", pos),
        "last_lc": F.when(F.col("lc_kind").isNotNull(),
                          F.struct(F.col("lc_kind").alias("k"), F.col("event_id").alias("id"))),
    }, inclusive=False)
    posts = c.filter(name == "PostCompact")
    has_pre = F.col("last_pre").isNotNull() & (F.col("last_post").isNull() | (F.col("last_pre.p") > F.col("last_post")))
    parent = F.when(F.col("last_lc.k") == "prompt", F.col("last_lc.id"))
    return posts.select(
        "event_id", "session_id",
        F.when(has_pre, F.col("last_pre.ts")).otherwise(F.col("received_at")).alias("start_ts"),
        F.col("received_at").alias("end_ts"), "trigger", F.col("compact_summary").alias("summary"),
        parent.alias("parent_prompt_event_id"), parent.isNull().alias("standalone"))


def latest_pre_tool(events: DataFrame) -> DataFrame:
    """Per (session, tool_use_id): received_at of the latest PreToolUse."""
    pre = events.filter((F.col("hook_event_name") == "PreToolUse") & F.col("tool_use_id").isNotNull())
    return pre.groupBy("session_id", "tool_use_id").agg(
        F.max_by("received_at", F.struct(*ORDER)).alias("pre_ts"))


def subagent_spans(turned: DataFrame) -> DataFrame:
    """Deferred agent tool spans: each finished subagent linked to the tool run that launched it."""
    name = F.col("hook_event_name")
    posts = main_agent_events(turned).filter((name == "PostToolUse") & F.col("response_agent_id").isNotNull()
                                             & F.col("turn_prompt_id").isNotNull())
    tool_map = posts.groupBy("session_id", "turn_prompt_id", F.col("response_agent_id").alias("agent_id")).agg(
        F.max_by(F.struct("tool_use_id", F.col("received_at").alias("post_ts")), F.struct(*ORDER)).alias("m"))
    stops = turned.filter((name == "SubagentStop") & T.nonempty("agent_transcript_path").isNotNull()
                          & F.col("turn_prompt_id").isNotNull())
    j = stops.join(tool_map, ["session_id", "turn_prompt_id", "agent_id"], "inner")
    pre = latest_pre_tool(turned).select(F.col("session_id").alias("pre_session"),
                                         F.col("tool_use_id").alias("pre_tool"), "pre_ts")
    j = j.join(pre, (F.col("session_id") == F.col("pre_session")) & (F.col("m.tool_use_id") == F.col("pre_tool")),
               "left")
    t = F.coalesce(T.nonempty("agent_type"), F.lit("Agent"))
    return j.select(F.col("event_id").alias("subagent_event_id"), "session_id",
                    F.col("turn_prompt_id").alias("prompt_event_id"), "agent_id",
                    F.col("m.tool_use_id").alias("tool_use_id"),
                    F.concat(F.lit("Tool: Agent ("), t, F.lit(")")).alias("name"),
                    F.coalesce("pre_ts", "m.post_ts").alias("start_ts"), F.col("m.post_ts").alias("end_ts"))


def prompt_state(lifecycle: DataFrame) -> DataFrame:
    """Per session its number of real prompts, the open one, and the one that feedback may score."""
    counts = lifecycle.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_real_prompts"),
        F.max(F.when(F.col("status") == "open", F.col("prompt_event_id"))).alias("open_prompt_event_id"))
    return counts.join(last_substantive(lifecycle).select(
        "session_id", F.col("prompt_event_id").alias("last_substantive_prompt_event_id")), "session_id", "left")


def session_state(flagged: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Final per-session tracer state folded from the whole event log."""
    name = F.col("hook_event_name")
    pos = F.struct(*ORDER)
    base = flagged.groupBy("session_id").agg(
        F.max("received_at").alias("updated"),
        F.bool_or(name == "SessionEnd").alias("ended"),
        F.max(F.when(F.col("is_valid_stop"), pos)).alias("last_stop"))
    last_post = (flagged.filter((name == "PostToolUse") & F.col("tool_use_id").isNotNull())
                 .groupBy("session_id", "tool_use_id").agg(F.max(pos).alias("post_pos")))
    pre = flagged.filter(name == "PreToolUse").select("session_id", "tool_use_id", pos.alias("pre_pos"))
    pend = (pre.join(last_post, ["session_id", "tool_use_id"], "left")
            .filter(F.col("post_pos").isNull() | (F.col("post_pos") < F.col("pre_pos")))
            .groupBy("session_id").agg(F.count(F.lit(1)).alias("pending_tool_starts")))
    subs = (flagged.filter((name == "SubagentStop") & T.nonempty("agent_transcript_path").isNotNull())
            .select("session_id", pos.alias("sub_pos"))
            .join(base.select("session_id", "last_stop"), "session_id", "left")
            .filter(F.col("last_stop").isNull() | (F.col("sub_pos") > F.col("last_stop")))
            .groupBy("session_id").agg(F.count(F.lit(1)).alias("pending_subagents")))
    out = (base.join(prompt_state(lifecycle), "session_id", "left")
           .join(pend, "session_id", "left").join(subs, "session_id", "left"))
    return out.select("session_id", F.coalesce("n_real_prompts", F.lit(0)).cast("bigint").alias("n_real_prompts"),
                      "open_prompt_event_id", "last_substantive_prompt_event_id",
                      F.coalesce("pending_tool_starts", F.lit(0)).cast("bigint").alias("pending_tool_starts"),
                      F.coalesce("pending_subagents", F.lit(0)).cast("bigint").alias("pending_subagents"),
                      "ended", "updated")
