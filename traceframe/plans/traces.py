"""Traces: answered main-session turns with the prompts they answer, the span tree below them, and reports on both.

A turn whose prompt is a feedback command is no trace.  Every function named
like a job takes ``(spark, root)`` and returns a DataFrame; writers take a
DataFrame and a path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traceframe import config
from traceframe.functions import text as T
from traceframe.operators import export as X
from traceframe.operators import lifecycle as L
from traceframe.operators.asof import asof_match
from traceframe.operators.ordered import row_number_chunked, value_chunk
from traceframe.plans.events import status_message, traced_sessions_of
from traceframe.plans.model import EventModel, TranscriptModel
from traceframe.plans.sessions import closing_generations
from traceframe.plans.stage import materialize, together
from traceframe.plans.transcripts import launching_calls, subagent_files
from traceframe.sources import tables, transcripts

TURN = ["file_path", "turn_key"]
TOKENS = ["input_tokens", "output_tokens", "cache_read", "cache_creation"]
TREE = ["id", "trace_id", "parent_id", "session_id", "kind", "name", "start_ts", "end_ts", "model", "input_tokens",
        "output_tokens", "level", "status_message", "input", "output", "metadata"]


def traces_of(tm: TranscriptModel, em: EventModel, traced: DataFrame | None = None) -> DataFrame:
    """Every trace, numbered within its session, with the prompt event it answers.

    That is the session's latest real prompt at or before the turn's own
    prompt line; where turns share one, only the first of them has it.
    ``traced`` (see ``traced_sessions``) leaves only the sessions it allows.
    Columns: ``session_id, file_path, turn_key, user_ts, turn_number,
    prompt_event_id, status, status_message``.
    """
    turns = tm.main_turns.filter(~T.is_feedback_command("prompt_text", em.namespace)).select("session_id", *TURN, "user_ts")
    if traced is not None:
        turns = turns.join(traced.filter("traced").select("session_id"), "session_id", "left_semi")
    prompt = F.struct("prompt_event_id", "status", status_message().alias("status_message"))
    m = asof_match(turns, F.col("user_ts"), em.lifecycle, F.col("opened_at"), ["session_id"], prompt, "prompt",
                   row_tie=F.col("prompt_event_id"))
    m = materialize(m)
    place = F.struct("user_ts", "turn_key", "file_path")
    first = (m.filter(F.col("prompt").isNotNull()).groupBy(F.col("prompt.prompt_event_id").alias("answered"))
             .agg(F.min(place).alias("first")))
    m = m.join(first, F.col("prompt.prompt_event_id") == F.col("answered"), "left")
    m = m.withColumn("prompt", F.when(place == F.col("first"), F.col("prompt")))
    m = row_number_chunked(m, ["session_id"], ["turn_key"], value_chunk("turn_key", tm.chunk_lines), "turn_number")
    return materialize(m.select("session_id", *TURN, "user_ts", F.col("turn_number").cast("int").alias("turn_number"), "prompt.*"))


def trace_outputs(tm: TranscriptModel, closing: DataFrame) -> DataFrame:
    """Final answer and completeness of every main-file turn; a closing generation's text is the later answer."""
    last = closing.select(*TURN, T.truncate("text").alias("closing_text"))
    return tm.main_turns.join(last, TURN, "left").select(
        *TURN, F.coalesce("closing_text", "final_text").alias("output"), "is_complete")


def traces_and_closing(tm: TranscriptModel, em: EventModel, traced: DataFrame | None = None) -> list[DataFrame]:
    """The tables of :func:`traces_of` and ``closing_generations``, staged at the same time."""
    return together(tm.lines.sparkSession, lambda: traces_of(tm, em, traced), lambda: materialize(closing_generations(tm, em)))


def ledger_of(tm: TranscriptModel, em: EventModel, traces: DataFrame, closing: DataFrame) -> DataFrame:
    """``traces`` (see :func:`traces_of`) with final answer, models and token usage, launched subagents included.

    ``closing`` are the staged ``closing_generations``.
    """
    subagents = (subagent_files(tm).join(launching_calls(tm), ["session_id", "agent_id"])
                 .select(F.col("file_path").alias("subagent_file"), F.col("p.file_path").alias("file_path"), F.col("p.turn_key").alias("turn_key")))
    calls = (tm.main_generations.select(*TURN, "model", *TOKENS)
             .unionByName(closing.select(*TURN, "model", *TOKENS[:2]), allowMissingColumns=True)
             .withColumn("in_subagent", F.lit(False)))
    calls = calls.unionByName(
        tm.generations.select(F.col("file_path").alias("subagent_file"), "model", *TOKENS).join(subagents, "subagent_file")
        .select(*TURN, "model", *TOKENS, F.lit(True).alias("in_subagent")))
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).cast("bigint")
    both = F.coalesce("input_tokens", F.lit(0)) + F.coalesce("output_tokens", F.lit(0))
    usage = calls.groupBy(*TURN).agg(
        F.count(F.lit(1)).alias("n_generations"), F.array_sort(F.collect_set("model")).alias("models"),
        total("input_tokens").alias("input_tokens"), total("output_tokens").alias("output_tokens"),
        total("cache_read").alias("cache_read_tokens"), total("cache_creation").alias("cache_creation_tokens"),
        total(F.when(F.col("in_subagent"), both)).alias("subagent_tokens"))
    launched = subagents.groupBy(*TURN).agg(F.count(F.lit(1)).alias("n_subagents"))
    return (traces.join(usage, TURN, "left").join(launched, TURN, "left").join(trace_outputs(tm, closing), TURN, "left")
            .withColumn("n_subagents", F.coalesce("n_subagents", F.lit(0)).cast("bigint")))


def trace_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row per exported trace: outcome, final answer, models and token usage, launched subagents included."""
    tm, em = TranscriptModel.load(spark, root).staged(), EventModel.load(spark, root).staged()
    return ledger_of(tm, em, *traces_and_closing(tm, em, traced_sessions_of(em.events, tables.project_settings(spark, root)))).select(
        "session_id", "turn_key", "turn_number", "user_ts", "status", "status_message", "output", "n_subagents", "n_generations", "models",
        "input_tokens", "output_tokens", "cache_read_tokens", "cache_creation_tokens", "subagent_tokens")


def live_traces_of(tm: TranscriptModel, em: EventModel, traced: DataFrame) -> DataFrame:
    """Every trace of the ledger, and every real prompt of a traced session that no transcript line answers yet.

    A prompt has its row as soon as its event is there, with the outcome and the
    answer that the closing event tells; once its turn appears in a transcript,
    the turn's row takes its place.
    """
    traces, closing = traces_and_closing(tm, em, traced)
    closed = em.lifecycle.select("prompt_event_id", "closed_at")
    answered = (ledger_of(tm, em, traces, closing).join(closed, "prompt_event_id", "left")
                .join(tm.main_turns.select(*TURN, F.col("user_text").alias("input")), TURN))
    waiting = (em.lifecycle.join(traced.filter("traced").select("session_id"), "session_id", "left_semi")
               .join(traces.select("prompt_event_id"), "prompt_event_id", "left_anti")
               .select("session_id", "prompt_event_id", "status", status_message().alias("status_message"), "closed_at",
                       F.col("prompt").alias("input"), F.when(F.col("status") == "completed", F.col("closer_message")).alias("output")))
    columns = ["session_id", "turn_key", "prompt_event_id", "turn_number", "status", "status_message", "closed_at", "input", "output",
               "n_generations", "input_tokens", "output_tokens"]
    return answered.select(*columns).unionByName(waiting, allowMissingColumns=True).select(*columns)


def trace_gaps(spark: SparkSession, root: str) -> DataFrame:
    """What only one side knows: prompts, turns, subagent runs and tool runs missing from events or transcripts."""
    tm, em = TranscriptModel.load(spark, root).staged(), EventModel.load(spark, root).staged()
    traces = traces_of(tm, em)
    named = (em.events.filter((F.col("hook_event_name") == "SubagentStop") & T.nonempty("agent_transcript_path").isNotNull())
             .select("session_id", F.col("agent_transcript_path").alias("file_path")))
    posts = L.main_agent_events(em.events).filter((F.col("hook_event_name") == "PostToolUse") & F.col("tool_use_id").isNotNull())
    gaps = {
        "prompt_without_turn": em.lifecycle.filter(F.col("status") == "completed")
        .join(traces.select("prompt_event_id"), "prompt_event_id", "left_anti").select("session_id", F.col("prompt_event_id").alias("ref")),
        "turn_without_prompt": traces.filter(F.col("prompt_event_id").isNull()).select("session_id", F.col("turn_key").alias("ref")),
        "subagent_without_transcript": named.join(tm.lines.select("file_path"), "file_path", "left_anti")
        .select("session_id", F.col("file_path").alias("ref")),
        "transcript_without_stop": tm.parsed.filter(F.col("agent_id").isNotNull())
        .join(named.select("file_path"), "file_path", "left_anti").select("session_id", F.col("file_path").alias("ref")),
        "tool_without_call": posts.join(tm.tool_calls.select("session_id", "tool_use_id"), ["session_id", "tool_use_id"], "left_anti")
        .select("session_id", F.col("tool_use_id").alias("ref")),
    }
    every = None
    for kind, rows in gaps.items():
        part = rows.select("session_id", F.lit(kind).alias("kind"), F.col("ref").cast("string").alias("ref"))
        every = part if every is None else every.unionByName(part)
    return every.distinct()


def turn_spans(tm: TranscriptModel, em: EventModel, prefix: str = config.DEFAULT_PREFIX) -> DataFrame:
    """One row per turn, model call and tool call of every transcript, main and subagent.

    ``output`` is plain text; ``exported`` is what a trace record holds: a
    generation's JSON record, and a reference in place of embedded media.
    """
    t = tm.turns.select(*TURN, "turn_number", "user_text", "user_ts", "final_text", "is_complete")
    turns = t.select(*TURN, "turn_number", F.lit("turn").alias("kind"), F.col("user_ts").alias("start_ts"),
                     F.col("user_text").alias("input"), F.col("final_text").alias("output"), F.col("final_text").alias("exported"),
                     F.to_json(F.struct(T.basename("file_path").alias("transcript"), "is_complete")).alias("metadata"))
    gens = tm.generations
    generations = gens.select(
        *TURN, F.lit("generation").alias("kind"), "call_index", X.generation_name(prefix).alias("name"), "start_ts", "end_ts",
        T.truncate("text").alias("output"), X.generation_output(gens).alias("exported"), "model", "input_tokens",
        "output_tokens", X.generation_metadata_json().alias("metadata")
    ).join(t.select(*TURN, "turn_number", F.col("user_text").alias("input")), TURN)
    tools = (tm.tool_calls.join(t.select(*TURN, "turn_number"), TURN)
             .join(L.latest_pre_tool(em.events), ["session_id", "tool_use_id"], "left").select(
        *TURN, "turn_number", F.lit("tool").alias("kind"), "call_index", "pos", X.tool_name().alias("name"),
        F.col("pre_ts").alias("start_ts"), F.col("result_ts").alias("end_ts"), X.truncate_json_strings("input").alias("input"),
        T.truncate("output").alias("output"), T.truncate(X.without_media("output")).alias("exported"),
        F.to_json(F.struct(F.col("tool_use_id").alias("tool_id"), "duration_ms",
                           T.nonempty("result_agent_id").alias("agent_id"))).alias("metadata")))
    return turns.unionByName(generations, allowMissingColumns=True).unionByName(tools, allowMissingColumns=True)


def subagent_runs(tm: TranscriptModel, em: EventModel) -> DataFrame:
    """Subagent runs that stop events announce, with type, times and the tool call ``p`` that launched each.

    The type is that of the run's latest stop event, ``Agent`` where it names none.
    """
    run = ["session_id", "agent_id", "agent_transcript_path"]
    stops = em.events.filter((F.col("hook_event_name") == "SubagentStop") & T.nonempty("agent_transcript_path").isNotNull())
    runs = stops.groupBy(*run).agg(
        F.max(F.struct("received_at", "event_id", "agent_type")).alias("last"))
    calls = launching_calls(tm).withColumnRenamed("agent_id", "launched")
    return (runs.withColumn("launched", transcripts.agent_id_of("agent_transcript_path")).join(calls, ["session_id", "launched"], "left")
            .select(*run, F.coalesce(T.nonempty("last.agent_type"), F.lit("Agent")).alias("agent_type"),
                    F.col("last.received_at").alias("stopped_at"), "p"))


def _subagent_name(kind: Column) -> Column:
    return (F.when(kind == "turn", F.concat(F.lit("Subagent Turn "), F.col("turn_number").cast("string")))
            .otherwise(F.col("name")))


def subagent_export(spark: SparkSession, root: str) -> DataFrame:
    """Every subagent run that left a transcript, as a tree: the run, its turns, their model calls and tools."""
    tm, em = TranscriptModel.load(spark, root).staged(), EventModel.load(spark, root).staged()
    usable = tm.parsed.filter("valid").select(F.col("file_path").alias("agent_transcript_path"))
    runs = subagent_runs(tm, em).join(usable, "agent_transcript_path", "left_semi")
    run = ["session_id", "agent_id", "agent_transcript_path", F.col("p.turn_key").alias("parent_turn_key")]
    top = runs.select(*run, F.lit("run").alias("kind"), F.concat("agent_type", F.lit(" Subagent")).alias("name"))
    spans = turn_spans(tm, em).withColumnRenamed("file_path", "agent_transcript_path").drop("turn_key")
    below = runs.select(*run).join(spans, "agent_transcript_path").withColumn("name", _subagent_name(F.col("kind")))
    return top.unionByName(below, allowMissingColumns=True).select(
        "session_id", "agent_id", "agent_transcript_path", "kind", "turn_number", "call_index", "pos", "parent_turn_key",
        "name", "input", "output", "model", "input_tokens", "output_tokens")


def observations(spark: SparkSession, root: str, prefix: str = config.DEFAULT_PREFIX) -> DataFrame:
    """The whole span tree of all sessions whose project allows tracing; see :func:`observations_of`."""
    tm, em = TranscriptModel.load(spark, root).staged(), EventModel.load(spark, root).staged()
    return observations_of(tm, em, traced_sessions_of(em.events, tables.project_settings(spark, root)), prefix)


def _placed(spans: DataFrame, trace: Column, turn: Column, above: Column) -> DataFrame:
    """Give spans their ids: ``turn`` is the id of a span's turn, which hangs below ``above``."""
    kind, call = F.col("kind"), T.observation_id(turn, "generation", "call_index")
    return spans.withColumns({
        "trace_id": trace,
        "id": F.when(kind == "turn", turn).when(kind == "generation", call)
        .otherwise(T.observation_id(turn, "tool", "call_index", "pos")),
        "parent_id": F.when(kind == "turn", above).when(kind == "generation", turn).otherwise(call)})


def tree_parts(tm: TranscriptModel, em: EventModel, traced: DataFrame | None = None, prefix: str = config.DEFAULT_PREFIX) -> list[DataFrame]:
    """The traces, closing generations and spans that :func:`observations_of` puts together, staged at the same time."""
    found, spans = together(tm.lines.sparkSession, lambda: traces_and_closing(tm, em, traced), lambda: materialize(turn_spans(tm, em, prefix)))
    return [*found, spans]


def observations_of(tm: TranscriptModel, em: EventModel, traced: DataFrame | None = None,
                    prefix: str = config.DEFAULT_PREFIX, parts: list[DataFrame] | None = None) -> DataFrame:
    """Traces with their generations, tool calls, subagent runs and context compactions (columns ``TREE``).

    Generations hang below their trace and tools below their generation.  A
    subagent run hangs below the tool call that launched it, with its own
    turns, generations and tools below; a run or compaction that belongs to
    no trace begins one of its own.  Every parent is a row of the result, and
    ids depend on the data alone, so a rerun writes the same records.
    ``parts`` are those of :func:`tree_parts`, if the caller has them.
    """
    traces, closing, spans = parts or tree_parts(tm, em, traced, prefix)
    tid, none = T.trace_id("session_id", "turn_key"), F.lit(None).cast("string")
    answers = trace_outputs(tm, closing).select(*TURN, F.col("output").alias("answer"))
    is_turn = F.col("kind") == "turn"
    main = _placed(spans.drop("turn_number").join(traces, TURN).join(answers, TURN, "left"), tid, tid, none).withColumns({
        "name": F.when(is_turn, F.concat(F.lit(f"{prefix} - Turn "), F.col("turn_number").cast("string"))).otherwise(F.col("name")),
        "output": F.when(is_turn, F.col("answer")).otherwise(F.col("exported")),
        "level": F.when(is_turn, F.when(F.col("status") == "failed", "error").when(F.col("status").startswith("interrupted"), "warning")),
        "status_message": F.when(is_turn, F.col("status_message")),
        "kind": F.when(is_turn, F.lit("trace")).otherwise(F.col("kind"))})
    closed = closing.join(traces.select(*TURN), TURN, "left_semi").select(
        T.observation_id(tid, "generation", "call_index").alias("id"), tid.alias("trace_id"), tid.alias("parent_id"), "session_id",
        F.lit("generation").alias("kind"), F.lit(f"{prefix} Response").alias("name"), "start_ts", "end_ts", "model", "input_tokens",
        "output_tokens", F.to_json(F.struct(F.lit("assistant").alias("role"), T.truncate("text").alias("text"))).alias("output"))

    launched_in = traces.select(F.col("file_path").alias("from_file"), F.col("turn_key").alias("from_turn"), tid.alias("from_trace"))
    runs = subagent_runs(tm, em)
    if traced is not None:
        runs = runs.join(traced.filter("traced").select("session_id"), "session_id", "left_semi")
    run_id = T.observation_id("session_id", "subagent", "agent_id", "agent_transcript_path")
    runs = materialize(runs.join(launched_in, (F.col("p.file_path") == F.col("from_file")) & (F.col("p.turn_key") == F.col("from_turn")), "left")
            .withColumn("run_id", run_id).withColumn("run_trace", F.coalesce("from_trace", "run_id")))
    tops = runs.select(
        F.col("run_id").alias("id"), F.col("run_trace").alias("trace_id"),
        F.when(F.col("from_trace").isNotNull(), T.observation_id("from_trace", "tool", "p.call_index", "p.pos")).alias("parent_id"),
        "session_id", F.lit("subagent").alias("kind"), F.concat("agent_type", F.lit(" Subagent")).alias("name"),
        F.col("stopped_at").alias("end_ts"), F.to_json(F.struct("agent_id", F.col("p.tool_use_id").alias("tool_use_id"))).alias("metadata"))
    inside = spans.join(runs.select("session_id", "run_id", "run_trace", F.col("agent_transcript_path").alias("file_path")), "file_path")
    inside = (_placed(inside, F.col("run_trace"), T.observation_id("run_id", "turn", "turn_key"), F.col("run_id"))
              .withColumn("output", F.col("exported")).withColumn("name", _subagent_name(F.col("kind"))))

    comp = L.compaction_spans(em.flagged, em.lifecycle, em.chunk_seconds)
    if traced is not None:
        comp = comp.join(traced.filter("traced").select("session_id"), "session_id", "left_semi")
    comp = comp.join(traces.filter(F.col("prompt_event_id").isNotNull()).select(
        F.col("prompt_event_id").alias("parent_prompt_event_id"), tid.alias("from_trace")), "parent_prompt_event_id", "left")
    own = T.observation_id("session_id", "compaction", "event_id")
    compactions = comp.select(
        own.alias("id"), F.coalesce("from_trace", own).alias("trace_id"), F.col("from_trace").alias("parent_id"), "session_id",
        F.lit("compaction").alias("kind"), F.lit("Context compaction").alias("name"), "start_ts", "end_ts",
        F.col("trigger").alias("input"), F.col("summary").alias("output"), F.to_json(F.struct("standalone")).alias("metadata"))
    tree = main.select(*TREE)
    for part in (closed, tops, inside.select(*[c for c in TREE if c in inside.columns]), compactions):
        tree = tree.unionByName(part, allowMissingColumns=True)
    return tree


def write_observations(obs: DataFrame, path: str) -> None:
    """Write the span tree as Parquet, one folder per kind.

    Dynamic partition overwrite makes a rerun replace the kinds it writes;
    rows are spread by id, so one busy session is written by many tasks.
    """
    (obs.repartition("id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("kind").parquet(path))
