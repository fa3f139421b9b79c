"""Turns, generations and tool calls of transcripts.

* **Turn boundaries.**  A human line opens a turn iff it is the file's first
  human line, its ``promptId`` is absent/null, or it differs from the
  ``promptId`` of the previous human line.  ``turn_key`` is the line number
  of the latest opener at or before a line (NULL before the first opener).
* **Generations.**  Assistant chunks of a turn grouped by ``message.id``
  (chunks without id form one group), blocks concatenated in line order with
  adjacent text blocks merged.
* **Turns.**  One row per turn with at least one assistant chunk.
* **Tool calls.**  Each ``tool_use`` block joined to the first
  ``tool_result`` with its id in the same turn.

Everything is keyed by ``file_path`` (one transcript: a session's main file or
one subagent run); ``session_id`` and ``agent_id`` are carried along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traceframe import config
from traceframe.functions import json as J
from traceframe.functions import text as T
from traceframe.operators.export import truncate_json_strings
from traceframe.operators.messages import CONTENT, classify_legacy, content_blocks
from traceframe.operators.ordered import carry_last, row_number_chunked, value_chunk

SPAN = 1024                 # lines that look for their turn in one short list

BLOCK_TYPE = ("array<struct<btype:string,text:string,thinking:string,"
              "tool_id:string,tool_name:string,input:string>>")


def turn_spans(classified: DataFrame, chunk_lines: int = config.LINE_CHUNK_LINES) -> DataFrame:
    """``(file_path, span, turns)``: the turns, by their first line, that lines of each ``SPAN`` of a file can belong to.

    Only the prompt ids of human lines are scanned in order; the result has a
    row per span of lines, so lines can be given their turns by one plain join.
    """
    humans = classified.filter(F.col("kind") == "human").select("file_path", "line_no", "prompt_id")
    prev = carry_last(humans, ["file_path"], ["line_no"], value_chunk("line_no", chunk_lines),
                      {"__prev": F.struct(F.col("prompt_id").alias("pid"))}, inclusive=False)
    pid, ppid = F.col("prompt_id"), F.col("__prev.pid")
    openers = prev.filter(F.col("__prev").isNull() | pid.isNull() | ppid.isNull() | (pid != ppid))
    held = openers.groupBy("file_path", value_chunk("line_no", SPAN).alias("span")).agg(F.sort_array(F.collect_list("line_no")).alias("own"))
    ends = classified.groupBy("file_path").agg(value_chunk(F.max("line_no"), SPAN).alias("end"))
    file, last = Window.partitionBy("file_path").orderBy("span"), F.element_at("own", -1)
    held = held.withColumns({"before": F.lag(last).over(file), "next": F.lead("span").over(file), "last": last}).join(ends, "file_path")
    first = F.struct("span", F.array_compact(F.concat(F.array("before"), "own")).alias("turns"))
    # Spans in which no turn begins go on with the last one before them.
    until = F.coalesce(F.col("next") - 1, "end")
    after = F.when(until > F.col("span"), F.transform(F.sequence(F.col("span") + 1, until), lambda i: F.struct(i.alias("span"), F.array("last").alias("turns"))))
    rows = F.when(after.isNull(), F.array(first)).otherwise(F.concat(F.array(first), after))
    return held.select("file_path", F.explode(rows).alias("row")).select("file_path", "row.*")


def turn_boundaries(classified: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``is_opener`` and ``turn_key`` to classified (valid) lines; ``spans`` are those of :func:`turn_spans`."""
    d = classified.withColumn("span", value_chunk("line_no", SPAN)).join(spans, ["file_path", "span"], "left")
    turn = F.array_max(F.filter("turns", lambda t: t <= F.col("line_no")))
    return d.withColumn("turn_key", turn).withColumn("is_opener", F.coalesce(F.col("turn_key") == F.col("line_no"), F.lit(False))).drop("span", "turns")


def _line_blocks() -> Column:
    """Blocks of an assistant line as ``BLOCK_TYPE`` (a bare string is one non-text block)."""
    v = F.col("v")
    arr = J.array_at(v, CONTENT)

    def block(b, i):
        btype = J.string_at(b, "$.type")
        path = F.concat(F.lit("$.message.content["), i.cast("string"), F.lit("].input"))
        return F.struct(
            btype.alias("btype"),
            F.when(btype == "text", F.coalesce(J.text_at(b, "$.text"), F.lit(""))).alias("text"),
            F.when(btype == "thinking", F.coalesce(J.text_at(b, "$.thinking"), F.lit(""))).alias("thinking"),
            F.when(btype == "tool_use", J.text_at(b, "$.id")).alias("tool_id"),
            F.when(btype == "tool_use", J.text_at(b, "$.name")).alias("tool_name"),
            F.when(btype == "tool_use", J.json_text_at(F.col("raw"), path, J.kind(b, "$.input"))).alias("input"),
        )

    bare = F.array(F.struct(*[F.lit(None).cast("string").alias(n)
                              for n in ("btype", "text", "thinking", "tool_id", "tool_name", "input")]))
    return (F.when(F.col("content_kind") == "ARRAY", F.transform(arr, block))
            .when(F.col("content_kind") == "STRING", bare)
            .otherwise(F.array().cast(BLOCK_TYPE)))


def _merge_adjacent_text(blocks: Column) -> Column:
    """Concatenate runs of adjacent text blocks (no separator); other blocks break a run.

    The places where runs begin are found first and each run is sliced out
    once, so the work grows with the number of blocks.
    """
    is_text = lambda i: F.coalesce(F.get(blocks, i)["btype"] == "text", F.lit(False))
    places = F.when(F.size(blocks) > 0, F.sequence(F.lit(0), F.size(blocks) - 1)).otherwise(F.array().cast("array<int>"))
    starts = F.filter(places, lambda i: (i == 0) | ~is_text(i) | ~is_text(i - 1))

    def run(start, nth):
        first = F.get(blocks, start)
        texts = F.transform(F.slice(blocks, start + 1, F.coalesce(F.get(starts, nth + 1), F.size(blocks)) - start),
                            lambda b: b["text"])
        whole = F.when(~F.exists(texts, lambda t: t.isNull()), F.array_join(texts, ""))
        return F.when(is_text(start), F.struct(F.lit("text").alias("btype"), whole.alias("text"), *[
            F.lit(None).cast("string").alias(x) for x in ("thinking", "tool_id", "tool_name", "input")])).otherwise(first)

    return F.transform(starts, run)


def generations(classified: DataFrame, spans: DataFrame) -> DataFrame:
    """One row per model response of a turn.

    This and the following operators take from valid lines what they need
    before they look up the lines' turns, as that can move every row.

    Columns: ``session_id, agent_id, file_path, turn_key, call_index,
    call_total, msg_id, model, model_raw, text, thinking, input_tokens,
    output_tokens, cache_read, cache_creation, stop_reason, start_ts, end_ts,
    n_tool_uses, blocks, first_line, any_end_turn, any_stop_key``.
    """
    v = F.col("v")
    chunks = (classified.filter(F.col("kind") == "assistant")
              .select("session_id", "agent_id", "file_path", "line_no", "msg_id", "ts",
                      J.text_at(v, "$.message.model").alias("model_raw"),
                      J.long_at(v, "$.message.usage.input_tokens").alias("input_tokens"),
                      J.long_at(v, "$.message.usage.output_tokens").alias("output_tokens"),
                      J.long_at(v, "$.message.usage.cache_read_input_tokens").alias("cache_read"),
                      J.long_at(v, "$.message.usage.cache_creation_input_tokens").alias("cache_creation"),
                      J.text_at(v, "$.message.stop_reason").alias("stop_reason"),
                      J.is_present(v, "$.message.stop_reason").alias("has_stop_key"),
                      _line_blocks().alias("line_blocks")))
    last = F.struct("input_tokens", "output_tokens", "cache_read", "cache_creation", "stop_reason")
    # One shuffle by turn serves the merge per message id, the call numbering
    # per turn and the per-turn summaries built on top; a turn's chunks are a
    # bounded share of its file, so a long session still spreads over tasks.
    chunks = turn_boundaries(chunks, spans).filter(F.col("turn_key").isNotNull()).repartition("file_path", "turn_key")
    g = (chunks.groupBy("file_path", "turn_key", "msg_id")
         .agg(F.min("session_id").alias("session_id"), F.min("agent_id").alias("agent_id"),
              F.min("line_no").alias("first_line"),
              F.min_by("model_raw", "line_no").alias("model_raw"),
              F.max_by(last, "line_no").alias("last"),
              F.min_by("ts", "line_no").alias("start_ts"),
              F.max_by("ts", "line_no").alias("end_ts"),
              F.coalesce(F.bool_or(F.col("stop_reason") == "end_turn"), F.lit(False)).alias("any_end_turn"),
              F.bool_or("has_stop_key").alias("any_stop_key"),
              F.array_sort(F.collect_list(F.struct("line_no", "line_blocks"))).alias("parts")))
    raw_blocks = F.flatten(F.transform("parts", lambda p: p["line_blocks"]))
    g = g.withColumn("raw_blocks", raw_blocks).withColumn("blocks", _merge_adjacent_text(F.col("raw_blocks")))
    text = F.array_join(F.transform(F.filter("blocks", lambda b: b["btype"] == "text"), lambda b: b["text"]), "\n")
    thinking = F.nullif(F.array_join(F.transform(F.filter("raw_blocks", lambda b: b["btype"] == "thinking"),
                                                 lambda b: b["thinking"]), "\n"), F.lit(""))
    w = Window.partitionBy("file_path", "turn_key")
    g = (g.withColumn("call_index", F.row_number().over(w.orderBy("first_line")).cast("int"))
         .withColumn("call_total", F.count(F.lit(1)).over(w).cast("int")))
    return g.select(
        "session_id", "agent_id", "file_path", "turn_key", "call_index", "call_total", "msg_id",
        T.strip_model_suffix("model_raw").alias("model"), "model_raw",
        text.alias("text"), thinking.alias("thinking"),
        F.col("last.input_tokens").alias("input_tokens"), F.col("last.output_tokens").alias("output_tokens"),
        F.col("last.cache_read").alias("cache_read"), F.col("last.cache_creation").alias("cache_creation"),
        F.col("last.stop_reason").alias("stop_reason"), "start_ts", "end_ts",
        F.size(F.filter("blocks", lambda b: b["btype"] == "tool_use")).cast("int").alias("n_tool_uses"),
        "blocks", "first_line", "any_end_turn", "any_stop_key")


def user_content_text(n: int = config.MAX_TEXT_CHARS) -> Column:
    """Opener content as sent to a trace: a string cut to ``n``; an array as JSON text."""
    v = F.col("v")
    return (F.when(F.col("content_kind") == "STRING", T.truncate(J.text_at(v, CONTENT), n))
            .when(F.col("content_kind") == "ARRAY", J.json_text_at(F.col("raw"), CONTENT)))


def prompt_text() -> Column:
    """Opener content as typed: a string as it is, of an array its text blocks joined by line ends."""
    v = F.col("v")
    texts = F.transform(F.filter(J.array_at(v, CONTENT), lambda b: F.try_variant_get(b, "$.type", "string") == "text"),
                        lambda b: F.coalesce(J.text_at(b, "$.text"), F.lit("")))
    return F.when(F.col("content_kind") == "ARRAY", F.array_join(texts, "\n")).otherwise(J.text_at(v, CONTENT))


def openers(classified: DataFrame, spans: DataFrame) -> DataFrame:
    """Turn openers with ``user_text``, ``prompt_text``, ``is_string`` and ``user_ts``."""
    humans = classified.filter(F.col("kind") == "human").select(
        "session_id", "agent_id", "file_path", "line_no", user_content_text().alias("user_text"),
        (F.col("content_kind") == "STRING").alias("is_string"), prompt_text().alias("prompt_text"), F.col("ts").alias("user_ts"))
    return turn_boundaries(humans, spans).filter("is_opener").select(
        "session_id", "agent_id", "file_path", "turn_key", "user_text", "is_string", "prompt_text", "user_ts")


def answers(gens: DataFrame) -> DataFrame:
    """Per turn its number of model calls, the last one's text, and what their stop reasons say."""
    return gens.groupBy("file_path", "turn_key").agg(
        F.count(F.lit(1)).cast("int").alias("n_calls"), F.max_by("text", "call_index").alias("final_raw"),
        F.bool_or("any_end_turn").alias("any_end"), F.bool_or("any_stop_key").alias("any_key"))


def opened_turns(indexed: DataFrame, classified: DataFrame, spans: DataFrame, gens: DataFrame) -> DataFrame:
    """One row per turn that lines open, answered or not, placed by position in the file instead of line number.

    ``start`` is the byte position of the opening line and ``n_lines`` the
    number of counted lines up to the next turn.  Lines before the first turn
    are a row of their own with ``start`` -1.  Rows of consecutive pieces of a
    file can be put together by :func:`joined_turns`.
    """
    places = (turn_boundaries(classified.filter(F.col("kind") == "human").select("file_path", "line_no", "byte_pos"), spans).filter("is_opener")
              .select("file_path", "turn_key", F.col("byte_pos").alias("start")))
    ends = indexed.groupBy("file_path").agg((F.max("line_no") + 1).alias("end_line"))
    next_turn = F.lead("turn_key").over(Window.partitionBy("file_path").orderBy("turn_key"))
    lengths = places.withColumn("next", next_turn).join(ends, "file_path").select(
        "file_path", "turn_key", "start", (F.coalesce("next", "end_line") - F.col("turn_key")).alias("n_lines"))
    heads = ends.join(places.groupBy("file_path").agg(F.min("turn_key").alias("first")), "file_path", "left").select(
        "file_path", F.lit(-1).cast("bigint").alias("start"), F.coalesce("first", "end_line").alias("n_lines"))
    opened = (openers(classified, spans).join(lengths, ["file_path", "turn_key"]).join(answers(gens), ["file_path", "turn_key"], "left")
              .withColumn("final_text", T.truncate("final_raw")).drop("final_raw", "turn_key"))
    return opened.unionByName(heads, allowMissingColumns=True)


def joined_turns(opened: DataFrame) -> DataFrame:
    """The table of :func:`turns` from rows of :func:`opened_turns` that cover whole files."""
    file = Window.partitionBy("file_path")
    before = file.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    t = opened.withColumns({"turn_key": F.coalesce(F.sum("n_lines").over(before), F.lit(0)), "last_start": F.max("start").over(file)})
    t = t.filter("n_calls is not null").withColumn("turn_number", F.row_number().over(file.orderBy("start")))
    complete = F.col("any_end") | ((F.col("start") != F.col("last_start")) & ~F.col("any_key"))
    return t.select("session_id", "agent_id", "file_path", "turn_key", "turn_number", "user_text", "user_ts", "n_calls", "final_text",
                    complete.alias("is_complete"), "prompt_text", "is_string")


def turns(classified: DataFrame, spans: DataFrame, gens: DataFrame, chunk_lines: int = config.LINE_CHUNK_LINES) -> DataFrame:
    """One row per answered turn.

    Columns: ``session_id, agent_id, file_path, turn_key, turn_number,
    user_text, user_ts, n_calls, final_text, is_complete, prompt_text,
    is_string``.  ``is_complete``: some chunk ended with ``end_turn``, or the
    turn is not the file's last opened turn and no chunk has a ``stop_reason``
    key at all.
    """
    op = openers(classified, spans)
    last_open = op.groupBy("file_path").agg(F.max("turn_key").alias("last_opener"))
    t = op.join(answers(gens), ["file_path", "turn_key"], "inner").join(last_open, "file_path", "left")
    complete = F.col("any_end") | ((F.col("turn_key") != F.col("last_opener")) & ~F.col("any_key"))
    t = t.withColumn("is_complete", complete).withColumn("final_text", T.truncate("final_raw"))
    t = row_number_chunked(t, ["file_path"], ["turn_key"], value_chunk("turn_key", chunk_lines), "turn_number")
    return t.select("session_id", "agent_id", "file_path", "turn_key",
                    F.col("turn_number").cast("int").alias("turn_number"),
                    "user_text", "user_ts", "n_calls", "final_text", "is_complete",
                    "prompt_text", "is_string")


def tool_results(classified: DataFrame, spans: DataFrame) -> DataFrame:
    """Tool result blocks of tool-result lines, with their line's timing fields."""
    v = F.col("v")
    res = content_blocks(classified.filter(F.col("kind") == "tool_result"))
    res = (res.filter(F.col("btype") == "tool_result")
           .select("session_id", "agent_id", "file_path", "line_no", "block_pos",
                   "tool_use_id", "result_text", "is_error", "ts",
                   J.long_at(v, "$.toolUseResult.durationMs").alias("duration_ms"),
                   J.text_at(v, "$.toolUseResult.agentId").alias("result_agent_id")))
    return turn_boundaries(res, spans)


def tool_calls(classified: DataFrame, spans: DataFrame, gens: DataFrame) -> DataFrame:
    """Every tool use of a generation, left-joined to the first result with its id in the turn.

    Columns: ``session_id, agent_id, file_path, turn_key, call_index, pos,
    tool_use_id, name, input, output, result_ts, duration_ms,
    result_agent_id, has_result, is_error``.
    """
    uses = (gens.select("session_id", "agent_id", "file_path", "turn_key", "call_index",
                        F.posexplode("blocks").alias("pos", "b"))
            .filter(F.col("b.btype") == "tool_use")
            .select("session_id", "agent_id", "file_path", "turn_key", "call_index",
                    F.col("pos").cast("int").alias("pos"),
                    F.col("b.tool_id").alias("tool_use_id"), F.col("b.tool_name").alias("name"),
                    F.col("b.input").alias("input")))
    res = tool_results(classified, spans).filter(F.col("turn_key").isNotNull() & F.col("tool_use_id").isNotNull())
    first = (res.groupBy("file_path", "turn_key", "tool_use_id")
             .agg(F.min_by(F.struct(F.col("result_text").alias("output"), F.col("ts").alias("result_ts"),
                                    "duration_ms", "result_agent_id", "is_error"),
                           F.struct("line_no", "block_pos")).alias("r")))
    j = uses.join(first, ["file_path", "turn_key", "tool_use_id"], "left")
    return j.select("session_id", "agent_id", "file_path", "turn_key", "call_index", "pos", "tool_use_id",
                    "name", "input", F.col("r.output").alias("output"), F.col("r.result_ts").alias("result_ts"),
                    F.col("r.duration_ms").alias("duration_ms"), F.col("r.result_agent_id").alias("result_agent_id"),
                    F.col("r").isNotNull().alias("has_result"),
                    F.coalesce(F.col("r.is_error"), F.lit(False)).alias("is_error"))


def legacy_lines(parsed: DataFrame, model: str = config.DEFAULT_MODEL) -> DataFrame:
    """What the older rules take from each line, so that later steps need neither its text nor its parsed value.

    ``kind`` is the role of the line.  Assistant lines have ``msg_id``, their
    text parts, bare strings included, as ``texts``, their tool uses as
    ``tools``, and ``last``: model, ``model`` where they name none, and tokens.
    Tool result lines have ``results``, one for each tool use id.
    """
    v, content, kind = F.col("v"), F.col("content"), F.col("kind")
    inner = J.get(v, CONTENT)
    in_message = inner.isNotNull() & ~F.is_variant_null(inner)
    c = classify_legacy(parsed).select(
        "file_path", "session_id", "agent_id", "line_no", "raw", "kind", "ts", "v",
        F.when(in_message, inner).otherwise(J.get(v, "$.content")).alias("content"),
        F.when(in_message, F.lit(CONTENT)).otherwise(F.lit("$.content")).alias("content_path"))

    parts = F.when(J.kind(content) == "STRING", F.array(content)).otherwise(J.array_at(content, "$"))
    texts = F.transform(parts, lambda b: F.when(J.string_at(b, "$.type") == "text", J.text_at(b, "$.text")).otherwise(J.string_at(b, "$")))
    tools = F.filter(F.transform(J.array_at(content, "$"), lambda b: F.struct(
        (J.string_at(b, "$.type") == "tool_use").alias("is_tool"), J.text_at(b, "$.name").alias("name"), J.text_at(b, "$.id").alias("tool_use_id"))),
        lambda b: b["is_tool"])
    tokens = ["input_tokens", "output_tokens", "cache_read_input_tokens", "cache_creation_input_tokens"]
    used = [F.when(J.number_at(v, f"$.message.usage.{t}") > 0, J.number_at(v, f"$.message.usage.{t}")).alias(t) for t in tokens]

    def result(b, at):
        path = F.concat("content_path", F.lit("["), at.cast("string"), F.lit("].content"))
        is_text = J.kind(b, "$.content") == "STRING"
        return F.struct(F.when(J.string_at(b, "$.type") == "tool_result", J.text_at(b, "$.tool_use_id")).alias("tool_use_id"), at.alias("at"),
                        F.when(is_text, J.text_at(b, "$.content")).alias("text"), F.when(~F.coalesce(is_text, F.lit(False)), J.json_text_at("raw", path)).alias("json"))

    results = F.filter(F.transform(J.array_at(content, "$"), result), lambda r: r["tool_use_id"].isNotNull())
    of = lambda role, value, name: F.when(kind == role, value).alias(name)
    return c.select(
        "file_path", "session_id", "agent_id", "line_no", "kind", "ts",
        of("assistant", F.nullif(J.string_at(v, "$.message.id"), F.lit("")), "msg_id"),
        of("assistant", F.coalesce(texts, F.array().cast("array<string>")), "texts"),
        of("assistant", F.coalesce(tools, F.array().cast("array<struct<is_tool:boolean,name:string,tool_use_id:string>>")), "tools"),
        of("assistant", F.struct(F.coalesce(F.nullif(J.text_at(v, "$.message.model"), F.lit("")), F.lit(model)).alias("model"), *used), "last"),
        of("tool_result", J.long_at(v, "$.toolUseResult.durationMs"), "duration_ms"), of("tool_result", results, "results"))


def in_legacy_turns(lines: DataFrame, chunk_lines: int = config.LINE_CHUNK_LINES) -> DataFrame:
    """Lines of :func:`legacy_lines` with their turn: every human line opens one, and ``turn_key`` is its line number."""
    return carry_last(lines, ["file_path"], ["line_no"], value_chunk("line_no", chunk_lines),
                      {"turn_key": F.when(F.col("kind") == "human", F.col("line_no"))}).filter(F.col("turn_key").isNotNull())


def legacy_groups(turned: DataFrame, n: int = config.MAX_TEXT_CHARS) -> DataFrame:
    """One row per group of assistant lines (see :func:`in_legacy_turns`), numbered within its turn.

    Lines of a turn with one message id are a group, and a line without an id
    joins the group that began last before it, or begins the first.  Text is
    every text part joined by line ends without the empty ones; model and
    tokens are the last line's, unchanged.  ``tools`` are the group's tool uses.
    """
    # One shuffle by turn serves the groups, their texts and numbers, and what is counted per turn.
    chunks = turned.filter(F.col("kind") == "assistant").repartition("file_path", "turn_key")
    turn = Window.partitionBy("file_path", "turn_key")
    begins = F.when(F.col("msg_id").isNotNull(), F.min("line_no").over(Window.partitionBy("file_path", "turn_key", "msg_id")))
    chunks = chunks.withColumn("begins", begins).withColumn(
        "group", F.coalesce("begins", F.max("begins").over(turn.orderBy("line_no")), F.min("line_no").over(turn)))
    g = chunks.groupBy("file_path", "turn_key", "group").agg(
        F.min("session_id").alias("session_id"), F.min("agent_id").alias("agent_id"), F.max_by("last", "line_no").alias("last"),
        F.array_sort(F.collect_list(F.struct("line_no", "texts", "tools"))).alias("parts"))
    every = F.filter(F.flatten(F.col("parts.texts")), lambda t: t != "")
    return g.select("session_id", "agent_id", "file_path", "turn_key", F.row_number().over(turn.orderBy("group")).alias("call_index"),
                    T.truncate(F.array_join(every, "\n"), n).alias("text"), "last.*", F.flatten(F.col("parts.tools")).alias("tools"))


def legacy_tool_results(turned: DataFrame, n: int = config.MAX_TEXT_CHARS) -> DataFrame:
    """The turn's last result of each tool use id: ``result_ts, duration_ms`` and its content as ``output``.

    A text is cut as a whole; of an array, kept as JSON text, each string is cut.
    """
    results = turned.filter(F.col("kind") == "tool_result").select("file_path", "turn_key", "line_no", "ts", "duration_ms", F.explode("results").alias("r"))
    last = results.groupBy("file_path", "turn_key", F.col("r.tool_use_id").alias("tool_use_id")).agg(F.max_by(
        F.struct(F.col("ts").alias("result_ts"), "duration_ms", "r.text", "r.json"), F.struct("line_no", "r.at")).alias("r"))
    return last.select("file_path", "turn_key", "tool_use_id", "r.result_ts", "r.duration_ms",
                       F.coalesce(T.truncate("r.text", n), truncate_json_strings("r.json", n)).alias("output"))


def legacy_turns(groups: DataFrame, openers: DataFrame, chunk_lines: int = config.LINE_CHUNK_LINES) -> DataFrame:
    """One row per answered turn of :func:`legacy_groups`, with its number, last text and last model."""
    per_turn = groups.groupBy("file_path", "turn_key").agg(
        F.count(F.lit(1)).cast("int").alias("n_calls"), F.max_by(F.struct("text", "model"), "call_index").alias("last"))
    t = openers.join(per_turn, ["file_path", "turn_key"])
    t = row_number_chunked(t, ["file_path"], ["turn_key"], value_chunk("turn_key", chunk_lines), "turn_number")
    return t.select("session_id", "agent_id", "file_path", "turn_key", F.col("turn_number").cast("int").alias("turn_number"),
                    "user_ts", "n_calls", F.col("last.text").alias("final_text"), F.col("last.model").alias("model"))
