"""Hook events: parse payloads, drop repeated deliveries, type the event kinds.

A hook event is one invocation of the agent host's lifecycle hooks; its JSON
payload names the event (``hook_event_name``) and the session.  Copies of one
``event_id`` are identical and count once.  Payloads that are not JSON
objects, or lack an event name or a session id, go to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traceframe.functions import json as J

STRING_FIELDS = ("cwd", "transcript_path", "agent_id", "agent_type", "prompt", "tool_name", "tool_use_id",
                 "last_assistant_message", "agent_transcript_path", "error", "error_details", "trigger",
                 "compact_summary", "reason")
JSON_FIELDS = ("tool_input", "tool_response")

TYPED_COLUMNS = ("event_id", "received_at", "session_id", "hook_event_name", "cwd", "transcript_path", "agent_id",
                 "agent_type", "prompt", "tool_name", "tool_use_id", "tool_input", "tool_response",
                 "stop_hook_active", "last_assistant_message", "agent_transcript_path", "error", "error_details",
                 "trigger", "compact_summary", "reason")
_TYPES = {"event_id": "bigint", "received_at": "timestamp", "stop_hook_active": "boolean"}
#: Schema of the table of :func:`typed`.
TYPED_SCHEMA = ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in (*TYPED_COLUMNS, "response_agent_id"))


def dedupe(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` (repeated deliveries are identical copies)."""
    return events.dropDuplicates(["event_id"])


def parse(events: DataFrame, distinct: bool = True) -> DataFrame:
    """Distinct events with ``v`` (VARIANT), ``reject_reason`` (NULL when usable) and typed fields.

    ``distinct=False`` skips the de-duplication, for input that is already
    distinct (a stream de-duplicates with its own state).
    """
    J.accept_repeated_keys(events.sparkSession)
    d = (dedupe(events) if distinct else events).withColumn("v", J.parse_json_strict("payload"))
    v = F.col("v")
    is_obj = J.is_json_object_text(F.col("payload"), v)
    name = J.string_at(v, "$.hook_event_name")
    sid = F.coalesce(F.nullif(J.string_at(v, "$.session_id"), F.lit("")),
                     F.nullif(J.string_at(v, "$.sessionId"), F.lit("")))
    reason = (F.when(v.isNull(), F.lit("malformed"))
              .when(~is_obj, F.lit("not_object"))
              .when(F.coalesce(name, F.lit("")) == "", F.lit("no_event_name"))
              .when(sid.isNull(), F.lit("no_session")))
    d = d.withColumn("reject_reason", reason)
    cols = {"session_id": sid, "hook_event_name": name}
    for f in STRING_FIELDS:
        cols[f] = J.text_at(v, f"$.{f}")
    for f in JSON_FIELDS:
        cols[f] = J.json_text_at(F.col("payload"), f"$.{f}", J.kind(v, f"$.{f}"))
    cols["stop_hook_active"] = F.try_variant_get(v, "$.stop_hook_active", "boolean")
    cols["response_agent_id"] = J.string_at(v, "$.tool_response.agentId")
    return d.withColumns(cols)


def typed(parsed: DataFrame) -> DataFrame:
    """Usable events with the typed columns (plus ``response_agent_id``)."""
    return parsed.filter(F.col("reject_reason").isNull()).select(*TYPED_COLUMNS, "response_agent_id")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Unusable payloads with the first reason that applies."""
    return (parsed.filter(F.col("reject_reason").isNotNull())
            .select("event_id", "received_at", "payload", F.col("reject_reason").alias("reason")))
