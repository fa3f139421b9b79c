"""Turns and traces under the rules of the tracer's older script, and how they map to the present ones.

The older rules open a turn at every human line, group model output by another
rule and keep other texts, models and tool results (see
:func:`traceframe.operators.turns.legacy_lines`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from traceframe import config
from traceframe.functions import text as T
from traceframe.operators import turns as O
from traceframe.operators.ordered import row_number_chunked, value_chunk
from traceframe.plans.model import TranscriptModel
from traceframe.plans.stage import materialize

TOKENS = ["input_tokens", "output_tokens", "cache_read_input_tokens", "cache_creation_input_tokens"]


def _turns(m: TranscriptModel, turned: DataFrame, groups: DataFrame) -> DataFrame:
    openers = turned.filter(F.col("kind") == "human").select("session_id", "agent_id", "file_path", "turn_key", F.col("ts").alias("user_ts"))
    return O.legacy_turns(groups, openers, m.chunk_lines)


def turns_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Answered turns of every transcript under the older rules."""
    m = TranscriptModel.load(spark, root)
    lines = materialize(O.legacy_lines(m.read_once).drop("duration_ms", "results"))
    turned = O.in_legacy_turns(lines, m.chunk_lines)
    return _turns(m, turned, O.legacy_groups(turned))


def legacy_export(spark: SparkSession, root: str, model: str = config.DEFAULT_MODEL) -> DataFrame:
    """All records that the older script writes: a row per model response, and one per tool use below it (``pos`` from 0).

    Responses have text, model and tokens; tool uses have the turn's last
    result of their id.  ``model`` stands for responses that name none.
    """
    m = TranscriptModel.load(spark, root)
    turned = O.in_legacy_turns(materialize(O.legacy_lines(m.read_once, model)), m.chunk_lines)
    groups = materialize(O.legacy_groups(turned))
    turns = _turns(m, turned, groups)
    groups = groups.join(turns.select("file_path", "turn_key", "turn_number"), ["file_path", "turn_key"])
    responses = groups.select("file_path", "turn_number", "call_index", F.lit(None).cast("int").alias("pos"), "text", "model", *TOKENS)
    uses = groups.select("file_path", "turn_key", "turn_number", "call_index", F.posexplode("tools").alias("pos", "tool"))
    tools = (uses.select("file_path", "turn_key", "turn_number", "call_index", "pos", F.coalesce("tool.name", F.lit("unknown")).alias("name"),
                         "tool.tool_use_id").join(O.legacy_tool_results(turned), ["file_path", "turn_key", "tool_use_id"], "left"))
    return responses.unionByName(tools.drop("turn_key"), allowMissingColumns=True).select(
        "file_path", "turn_number", "call_index", "pos", "text", "model", *TOKENS, "name", "tool_use_id", "result_ts", "duration_ms", "output")


def legacy_trace_map(spark: SparkSession, root: str) -> DataFrame:
    """For every trace of the older script, which read main transcripts only, the trace that takes its place.

    ``change`` tells what became of it: ``lost`` (no answered turn holds its
    prompt), ``feedback`` (its turn is a feedback command and no trace any
    more), ``merged`` (other old traces went into the same turn) or ``same``.
    """
    m = TranscriptModel.load(spark, root, main_only=True)
    turned = O.in_legacy_turns(O.legacy_lines(m.parsed), m.chunk_lines)
    old = _turns(m, turned, O.legacy_groups(turned)).select("file_path", F.col("turn_number").alias("old_turn_number"), "session_id", F.col("turn_key").alias("opener_line"))
    now = m.main_turns.select("session_id", "file_path", "turn_key", T.is_feedback_command("prompt_text").alias("is_feedback"))
    numbered = row_number_chunked(now.filter("not is_feedback"), ["session_id"], ["turn_key"], value_chunk("turn_key", m.chunk_lines), "turn_number")
    turns = now.join(numbered.select("file_path", "turn_key", "turn_number"), ["file_path", "turn_key"], "left").drop("session_id")
    place = m.bounded.select("file_path", F.col("line_no").alias("opener_line"), "turn_key").join(turns, ["file_path", "turn_key"])
    found = old.join(place, ["file_path", "opener_line"], "left")
    together = F.count("turn_key").over(Window.partitionBy("file_path", "turn_key"))
    change = (F.when(F.col("turn_key").isNull(), "lost").when(F.col("is_feedback"), "feedback").when(together > 1, "merged").otherwise("same"))
    return found.select("file_path", "old_turn_number", "session_id", "opener_line", "turn_key",
                        F.col("turn_number").cast("int").alias("turn_number"), change.alias("change"))
