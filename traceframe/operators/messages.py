"""Messages: classify parsed transcript lines and unpack their content blocks.

A line of type ``user`` is a *human* prompt when its content is a string or
an array without ``tool_result`` blocks, a *tool result* when the array has at
least one; ``assistant`` lines are streamed chunks of a model response;
everything else is *other*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traceframe.functions import json as J

CONTENT = "$.message.content"


def _has_block_type(blocks: Column, block_type: str) -> Column:
    return F.exists(blocks, lambda b: F.try_variant_get(b, "$.type", "string") == F.lit(block_type))


def classify(parsed: DataFrame) -> DataFrame:
    """Parsed lines with ``kind`` (human, tool_result, assistant, other) and message fields.

    Adds ``content_kind`` (JSON kind of ``message.content``), ``prompt_id``
    (NULL when absent or JSON null) and ``msg_id``.
    """
    v = F.col("v")
    d = parsed.withColumn("content_kind", J.kind(v, CONTENT))
    blocks = J.array_at(v, CONTENT)
    user_kind = (F.when(F.col("content_kind") == "STRING", F.lit("human"))
                 .when(F.col("content_kind") == "ARRAY",
                       F.when(_has_block_type(blocks, "tool_result"), F.lit("tool_result"))
                       .otherwise(F.lit("human")))
                 .otherwise(F.lit("other")))
    kind = (F.when(F.col("msg_type") == "assistant", F.lit("assistant"))
            .when(F.col("msg_type") == "user", user_kind)
            .otherwise(F.lit("other")))
    return (d.withColumn("kind", kind)
            .withColumn("prompt_id", F.when(F.col("kind") == "human", J.text_at(v, "$.promptId")))
            .withColumn("msg_id", F.when(F.col("kind") == "assistant", J.text_at(v, "$.message.id"))))


def classify_legacy(parsed: DataFrame) -> DataFrame:
    """Older rule: role from ``type`` (user/assistant) else ``message.role``;
    content from ``message.content`` else top-level ``content``."""
    v = F.col("v")
    d = parsed.filter(F.col("valid"))
    role = (F.when(F.col("msg_type").isin("user", "assistant"), F.col("msg_type"))
            .otherwise(J.string_at(v, "$.message.role")))
    msg_content = J.get(v, CONTENT)
    has_msg_content = msg_content.isNotNull() & ~F.is_variant_null(msg_content)
    content_path_blocks = F.when(has_msg_content, J.array_at(v, CONTENT)).otherwise(J.array_at(v, "$.content"))
    is_tool = (role == "user") & F.coalesce(_has_block_type(content_path_blocks, "tool_result"), F.lit(False))
    kind = (F.when(role == "assistant", F.lit("assistant"))
            .when(is_tool, F.lit("tool_result"))
            .when(role == "user", F.lit("human"))
            .otherwise(F.lit("other")))
    return d.withColumn("role", role).withColumn("kind", kind)


def content_blocks(classified: DataFrame) -> DataFrame:
    """One row per content block of user and assistant lines.

    ``block_pos`` is the 0-based index in ``message.content``.  A bare-string
    assistant content is one block of type NULL (it is not text).  Columns:
    ``btype, text, thinking, tool_id, tool_name, input, tool_use_id,
    result_text, is_error``.
    """
    v = F.col("v")
    arr = J.array_at(v, CONTENT)
    bare = F.when((F.col("kind") == "assistant") & (F.col("content_kind") == "STRING"),
                  F.array(J.get(v, CONTENT)))
    d = (classified.filter(F.col("kind").isin("human", "tool_result", "assistant"))
         .withColumn("__blocks", F.coalesce(arr, bare)))
    d = d.select("*", F.posexplode("__blocks").alias("block_pos", "b")).drop("__blocks")
    b = F.col("b")
    is_bare = F.col("content_kind") == "STRING"
    btype = F.when(is_bare, F.lit(None).cast("string")).otherwise(J.string_at(b, "$.type"))
    input_path = F.concat(F.lit("$.message.content["), F.col("block_pos").cast("string"), F.lit("].input"))
    return (d.withColumn("btype", btype)
            .withColumn("text", F.when(F.col("btype") == "text", J.text_at(b, "$.text")))
            .withColumn("thinking", F.when(F.col("btype") == "thinking", J.text_at(b, "$.thinking")))
            .withColumn("tool_id", F.when(F.col("btype") == "tool_use", J.text_at(b, "$.id")))
            .withColumn("tool_name", F.when(F.col("btype") == "tool_use", J.text_at(b, "$.name")))
            .withColumn("input", F.when(F.col("btype") == "tool_use",
                                        J.json_text_at(F.col("raw"), input_path, J.kind(b, "$.input"))))
            .withColumn("tool_use_id", F.when(F.col("btype") == "tool_result", J.text_at(b, "$.tool_use_id")))
            .withColumn("result_text", F.when(F.col("btype") == "tool_result", result_text(b)))
            .withColumn("is_error", F.when(F.col("btype") == "tool_result",
                                           F.coalesce(F.try_variant_get(b, "$.is_error", "boolean"),
                                                      F.lit(False)))))


def result_text(block: Column) -> Column:
    """Text of a tool result block: string content as is; array content = text
    parts joined by one space (``''`` if none); NULL otherwise."""
    k = J.kind(block, "$.content")
    parts = J.array_at(block, "$.content")
    texts = F.transform(
        F.filter(parts, lambda p: F.try_variant_get(p, "$.type", "string") == F.lit("text")),
        lambda p: F.coalesce(F.try_variant_get(p, "$.text", "string"), F.lit("")))
    return (F.when(k == "STRING", F.try_variant_get(block, "$.content", "string"))
            .when(k == "ARRAY", F.array_join(texts, " ")))
