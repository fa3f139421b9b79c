"""Summaries of a session's hook events by hour, and the session's state put together from them.

A summary holds what later hours may need of an hour: its first and last
lifecycle event, what is still pending at its end, and counts.  Hours are merged
in order, so an event that arrives late changes the summary of its own hour and
no other.  The merged tables equal those of :mod:`traceframe.operators.lifecycle`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traceframe.functions import text as T
from traceframe.operators import lifecycle as L

HOUR = ["session_id", "hour"]
#: Columns of ``with_flags`` that the summaries read.
FLAGGED = [*HOUR, *L.ORDER, "hook_event_name", "lc_kind", "is_real_prompt", "is_valid_stop", "prompt", "cwd", "tool_use_id",
           "agent_transcript_path", "last_assistant_message", "error", "error_details"]


def _after(events: Column, last: Column) -> Column:
    """Number of positions in the list ``events`` that come after ``last``, all if that is null."""
    return F.size(F.filter(events, lambda p: last.isNull() | (p > last)))


def hour_summaries(flagged: DataFrame) -> DataFrame:
    """One row per session and hour of ``flagged`` events (see ``with_flags``) that have an ``hour``."""
    name, pos = F.col("hook_event_name"), F.struct(*L.ORDER)
    lifecycle = F.when(F.col("lc_kind").isNotNull(), F.struct(*L.ORDER, "lc_kind", "last_assistant_message", "error", "error_details"))
    subagent = (name == "SubagentStop") & T.nonempty("agent_transcript_path").isNotNull()
    hours = flagged.groupBy(*HOUR).agg(
        F.max("received_at").alias("updated"), F.bool_or(name == "SessionEnd").alias("ended"), F.min(lifecycle).alias("first_event"),
        F.count_if("is_real_prompt").alias("n_prompts"), F.max(F.when(F.col("is_valid_stop"), pos)).alias("last_stop"),
        F.collect_list(F.when(subagent, pos)).alias("subagents"))
    return hours.withColumn("n_subagents", _after(F.col("subagents"), F.col("last_stop"))).drop("subagents")


def hour_prompts(flagged: DataFrame) -> DataFrame:
    """Real prompts, numbered within their hour, with the event ``closer`` that follows in the same hour, if any."""
    hour = Window.partitionBy(*HOUR).orderBy(*L.ORDER)
    events = flagged.filter("lc_kind is not null").withColumns({
        "closer": F.lead(F.struct(*L.ORDER, "lc_kind", "last_assistant_message", "error", "error_details")).over(hour),
        "nth": F.count_if("is_real_prompt").over(hour)})
    return events.filter("is_real_prompt").select(
        *HOUR, F.col("event_id").alias("prompt_event_id"), "nth", F.col("received_at").alias("opened_at"), "prompt", "cwd", "closer")


def hour_tools(flagged: DataFrame) -> DataFrame:
    """Per session, hour and tool use id: whether the tool ended in the hour, and starts after that."""
    name, pos = F.col("hook_event_name"), F.struct(*L.ORDER)
    tools = flagged.filter(name.isin("PreToolUse", "PostToolUse")).groupBy(*HOUR, "tool_use_id").agg(
        F.max(F.when((name == "PostToolUse") & F.col("tool_use_id").isNotNull(), pos)).alias("last_end"),
        F.collect_list(F.when(name == "PreToolUse", pos)).alias("starts"))
    return tools.select(*HOUR, "tool_use_id", F.col("last_end").isNotNull().alias("ended"), _after(F.col("starts"), F.col("last_end")).alias("n_started"))


def merged_lifecycle(hours: DataFrame, prompts: DataFrame) -> DataFrame:
    """The table of ``turn_lifecycle``: prompts that their own hour leaves open are closed by the next hour with a lifecycle event."""
    session = Window.partitionBy("session_id").orderBy("hour")
    around = hours.select(*HOUR, F.coalesce(F.sum("n_prompts").over(session.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
                          F.first("first_event", ignorenulls=True).over(session.rowsBetween(1, Window.unboundedFollowing)).alias("next_event"))
    p = prompts.join(around, HOUR).withColumn("closer", F.coalesce("closer", "next_event"))
    return p.select("prompt_event_id", "session_id", (F.col("before") + F.col("nth")).alias("prompt_no"), "opened_at", "prompt", "cwd",
                    F.col("closer.received_at").alias("closed_at"), F.col("closer.event_id").alias("closer_event_id"),
                    F.col("closer.last_assistant_message").alias("closer_message"), F.col("closer.error").alias("closer_error"),
                    F.col("closer.error_details").alias("closer_error_details"), L.status_of("closer.lc_kind").alias("status"))


def _pending(rows: DataFrame, keys: list[str], ended: Column, count: str) -> DataFrame:
    """Sum of ``count`` per session over the hours from the last one on in which a key ``ended``."""
    last = F.max(F.when(ended, F.col("hour"))).over(Window.partitionBy(*keys))
    return rows.withColumn("_last", last).filter("_last is null or hour >= _last").groupBy("session_id").agg(F.sum(count).alias(count))


def merged_state(hours: DataFrame, tools: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """The table of ``session_state``."""
    base = hours.groupBy("session_id").agg(F.max("updated").alias("updated"), F.bool_or("ended").alias("ended"))
    subagents = _pending(hours, ["session_id"], F.col("last_stop").isNotNull(), "n_subagents")
    starts = _pending(tools, ["session_id", "tool_use_id"], F.col("ended"), "n_started")
    return (base.join(L.prompt_state(lifecycle), "session_id", "left").join(starts, "session_id", "left").join(subagents, "session_id", "left")
            .select("session_id", F.coalesce("n_real_prompts", F.lit(0)).cast("bigint").alias("n_real_prompts"), "open_prompt_event_id",
                    "last_substantive_prompt_event_id", F.coalesce("n_started", F.lit(0)).cast("bigint").alias("pending_tool_starts"),
                    F.coalesce("n_subagents", F.lit(0)).cast("bigint").alias("pending_subagents"), "ended", "updated"))
