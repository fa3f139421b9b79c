"""Feedback scores: parse commands, resolve their targets as of run time, upsert.

A ``/feedback up|down [comment]`` run scores the last substantive turn of the
session that owns the run's working directory; ``/journey`` scores the
session.  Both lookups are *as of* the run: Spark has no as-of join, so each
run is placed into the ordered event streams (per cwd, then per session) and
reads the running value there (:func:`traceframe.operators.ordered.carry_last`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traceframe import config
from traceframe.functions import text as T
from traceframe.operators.lifecycle import SUBSTANTIVE
from traceframe.operators.ordered import carry_last, time_chunk
from traceframe.operators.upsert import latest_by_key

_ORDER = ["ts", "prio", "id"]


def parse_args(invocations: DataFrame) -> DataFrame:
    """``invocation_id, direction, comment, error`` of every feedback run."""
    p = T.parse_feedback_args("args")
    return invocations.select("invocation_id", p["direction"].alias("direction"), p["comment"].alias("comment"),
                              p["error"].alias("error"))


def resolve_targets(invocations: DataFrame, flagged: DataFrame, lifecycle: DataFrame,
                    chunk_seconds: int = config.EVENT_CHUNK_SECONDS) -> DataFrame:
    """``invocation_id, command, outcome, session_id, prompt_event_id`` for every run.

    Hop 1 (per cwd): owner = latest claim at or before the run, unless a
    SessionEnd of the owner followed the claim.  Hop 2 (per session): the
    substantive prompt closed last at or before the run.
    """
    chunk = time_chunk("ts", chunk_seconds)
    ev = (flagged.filter(F.col("cwd").isNotNull() & (F.col("is_claim") | (F.col("hook_event_name") == "SessionEnd")))
          .select("cwd", F.col("received_at").alias("ts"), F.lit(0).alias("prio"), F.col("event_id").alias("id"),
                  "session_id", "is_claim", F.lit(None).cast("string").alias("command")))
    q = invocations.select("cwd", F.col("invoked_at").alias("ts"), F.lit(1).alias("prio"),
                           F.col("invocation_id").alias("id"), F.lit(None).cast("string").alias("session_id"),
                           F.lit(False).alias("is_claim"), "command")
    a = ev.unionByName(q)
    a = carry_last(a, ["cwd"], _ORDER, chunk,
                   {"owner": F.when(F.col("is_claim"), F.struct("session_id", "ts", "prio", "id"))})
    releases = (F.col("prio") == 0) & ~F.col("is_claim") & (F.col("session_id") == F.col("owner.session_id"))
    a = carry_last(a, ["cwd"], _ORDER, chunk, {"last_rel": F.when(releases, F.struct(*_ORDER))})
    owner_pos = F.struct(F.col("owner.ts"), F.col("owner.prio"), F.col("owner.id"))
    released = F.col("last_rel").isNotNull() & (F.col("last_rel") > owner_pos)
    runs = (a.filter(F.col("prio") == 1)
            .select(F.col("id").alias("invocation_id"), "command", "ts",
                    F.when(~F.coalesce(released, F.lit(False)), F.col("owner.session_id")).alias("session_id")))

    closes = (lifecycle.filter(F.col("status").isin(*SUBSTANTIVE))
              .select("session_id", F.col("closed_at").alias("ts"), F.lit(0).alias("prio"),
                      F.col("closer_event_id").alias("id"), "prompt_event_id"))
    qb = runs.filter(F.col("session_id").isNotNull()).select(
        "session_id", "ts", F.lit(1).alias("prio"), F.col("invocation_id").alias("id"),
        F.lit(None).cast("bigint").alias("prompt_event_id"))
    b = carry_last(closes.unionByName(qb), ["session_id"], _ORDER, chunk,
                   {"ls": F.when(F.col("prio") == 0, F.struct("prompt_event_id"))})
    found = b.filter(F.col("prio") == 1).select(F.col("id").alias("invocation_id"),
                                                F.col("ls.prompt_event_id").alias("found_prompt"))
    out = runs.join(found, "invocation_id", "left")
    outcome = (F.when(F.col("session_id").isNull(), F.lit("no_session"))
               .when(F.col("found_prompt").isNull(), F.lit("no_substantive_turn"))
               .otherwise(F.lit("ok")))
    return out.select("invocation_id", "command", outcome.alias("outcome"), "session_id",
                      F.col("found_prompt").alias("prompt_event_id"))


def score_writes(invocations: DataFrame, targets: DataFrame) -> DataFrame:
    """The append-only log of score writes: runs with a direction and a resolved target."""
    args = parse_args(invocations)
    runs = invocations.select("invocation_id", "invoked_at")
    w = (targets.filter(F.col("outcome") == "ok").join(args, "invocation_id").join(runs, "invocation_id")
         .filter(F.col("direction").isNotNull()))
    is_turn = F.col("command") == "feedback"
    return w.select(
        F.when(is_turn, F.lit(config.TURN_SCORE)).otherwise(F.lit(config.SESSION_SCORE)).alias("name"),
        "session_id", F.when(is_turn, F.col("prompt_event_id")).alias("prompt_event_id"),
        T.direction_value("direction").cast("int").alias("value"), "comment", "invocation_id", "invoked_at")


def current_scores(writes: DataFrame) -> DataFrame:
    """One row per (name, session_id, prompt_event_id): the last write wins, comment included."""
    cur = latest_by_key(writes, ["name", "session_id", "prompt_event_id"], ["invoked_at", "invocation_id"],
                        ["value", "comment", "invocation_id", "invoked_at"])
    return cur


def with_score_ids(scores: DataFrame) -> DataFrame:
    """Add ``target_id`` (trace id of the turn, or the session id) and ``score_id``.

    ``turn_key`` is the transcript turn of the scored prompt; a prompt without
    one has no trace, and its score keeps an id of its own.
    """
    turn = F.coalesce(F.col("turn_key").cast("string"), F.concat(F.lit("prompt "), F.col("prompt_event_id").cast("string")))
    target = F.when(F.col("name") == config.TURN_SCORE, T.trace_id("session_id", turn)).otherwise(F.col("session_id"))
    return scores.withColumn("target_id", target).withColumn("score_id", T.score_id("target_id", "name"))
