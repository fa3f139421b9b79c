"""Trace reports and the span tree over one small session; all of its chat turns are made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from conftest import rows
from traceframe.plans import export, reports, scoring, traces

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
MAIN, AGENT = "/p/s1.jsonl", "/p/agent-a1.jsonl"


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def user(ts, content, **more):
    return {"type": "user", "timestamp": at(ts).isoformat(), "message": {"role": "user", "content": content}, **more}


def answer(ts, mid, model, tokens, stop, *blocks):
    usage = dict(zip(("input_tokens", "output_tokens"), tokens))
    return {"type": "assistant", "timestamp": at(ts).isoformat(), "message": {
        "id": mid, "role": "assistant", "model": model, "usage": usage, "stop_reason": stop, "content": list(blocks)}}


def text(t):
    return {"type": "text", "text": t}


# Tool inputs as agents write them: a text cut inside an emoji, and numbers that a double cannot hold.
ODD = r'"cut":"a \ud83d","n":[12345678901234567890.123456789,1e400]'
SHORT, LONG = "{" + ODD + "}", "{" + ODD + ',"long":"' + "x" * 50_001 + '"}'
CUT = LONG[:-3] + r"\n\n[...truncated, 1 more chars]" + '"}'


def written(x):
    """JSON text of a made-up line or event, with the odd inputs in place of their names."""
    return json.dumps(x).replace('"SHORT"', SHORT).replace('"LONG"', LONG)


def exact(text):
    return json.loads(text, parse_float=str)


LINES = {
    MAIN: [
        user(0, "first"),
        answer(2, "m1", "atlas-1", (10, 5), "tool_use", text("let me ask"), {"type": "tool_use", "id": "t1", "name": "Agent", "input": "LONG"}),
        user(10, [{"type": "tool_result", "tool_use_id": "t1", "content": "data:text/plain;base64,aGk="}], toolUseResult={"agentId": "a1"}),
        user(20, [text("/feedback up")]),
        answer(21, "m2", "atlas-1", (1, 1), "end_turn", text("noted")),
        user(30, "second"),
        answer(31, "m3", "atlas-1", (1, 1), "end_turn", text("bye")),
    ],
    AGENT: [user(3, "go"), answer(4, "m4", "atlas-2", (7, 3), "end_turn", text("went"))],
}
EVENTS = [
    (-1, {"hook_event_name": "UserPromptSubmit", "prompt": "first"}),
    (5, {"hook_event_name": "SubagentStop", "agent_id": "a1", "agent_type": "Explore", "agent_transcript_path": AGENT}),
    (10, {"hook_event_name": "PostToolUse", "tool_use_id": "t1", "tool_name": "Agent", "tool_input": "SHORT", "tool_response": "LONG"}),
    (12, {"hook_event_name": "Stop", "transcript_path": MAIN, "last_assistant_message": "done"}),
    (29, {"hook_event_name": "UserPromptSubmit", "prompt": "second"}),
    (32, {"hook_event_name": "StopFailure", "error": "boom"}),
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))
    lines = [("s1", path, i * 10, written(x), T0) for path, xs in LINES.items() for i, x in enumerate(xs)]
    events = [(i + 1, at(ts), at(ts), written({"session_id": "s1", "cwd": "/w", **e})) for i, (ts, e) in enumerate(EVENTS)]
    for name, data, schema in [
        ("transcript_lines", lines, "session_id string, file_path string, byte_pos bigint, raw string, ingested_at timestamp"),
        ("hook_events", events, "event_id bigint, received_at timestamp, ingested_at timestamp, payload string"),
        ("project_settings", [("/w", "true", None, T0)], "cwd string, trace_override string, user_default string, updated_at timestamp"),
        ("feedback_invocations", [(1, at(20), "/w", "feedback", "up")],
         "invocation_id bigint, invoked_at timestamp, cwd string, command string, args string"),
    ]:
        spark.createDataFrame(data, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_ledger_counts_closing_generations_and_subagents(spark, store):
    got = rows(traces.trace_ledger(spark, store).drop("user_ts", "cache_read_tokens", "cache_creation_tokens"))
    assert got == [
        ("s1", 0, 1, "completed", None, "done", 1, 3, ("atlas-1", "atlas-2"), 17, 8, 10),
        ("s1", 5, 2, "failed", "boom", "bye", 0, 1, ("atlas-1",), 1, 1, 0)]


def test_both_sides_know_everything(spark, store):
    assert rows(traces.trace_gaps(spark, store)) == []


def test_long_values_are_cut_and_others_kept_exactly(spark, store):
    got = export.truncate_nested(spark, store).first()
    assert (exact(got.tool_input_out), exact(got.tool_response_out)) == (exact(SHORT), exact(CUT))


def test_scored_turn(spark, store):
    got = rows(scoring.scored_turns(spark, store).drop("scored_at"))
    assert got == [("s1", 1, 1, None, "first", "completed", 0, "done", "atlas-1", 1, False)]


def test_weekly_report_counts_every_trace_and_replaces_only_its_weeks(spark, store, tmp_path):
    report = reports.project_report(spark, store)
    monday = dt.date(2025, 12, 29)
    assert rows(report) == [("/w", True, monday, 1, 2, 1, 1, 0, 18, 9, 10, 1, 1)]
    out, other = str(tmp_path / "report"), report.withColumn("week", F.lit(dt.date(2025, 12, 22)))
    for part in (report, other, report):
        reports.write_project_report(part, out)
    assert rows(spark.read.parquet(out), ["week", "n_turns"]) == [(dt.date(2025, 12, 22), 2), (monday, 2)]


def test_tree_hangs_together_and_scores_name_its_traces(spark, store):
    tree = {r["id"]: r for r in traces.observations(spark, store).collect()}
    name = lambda i: i and tree[i]["name"]
    assert sorted((r["name"], name(r["parent_id"]) or "") for r in tree.values()) == [
        ("Agent - Turn 1", ""), ("Agent - Turn 2", ""), ("Agent Response", "Agent - Turn 1"), ("Agent Response", "Agent - Turn 1"),
        ("Agent Response", "Agent - Turn 2"), ("Agent Response", "Subagent Turn 1"), ("Explore Subagent", "Tool: Agent"),
        ("Subagent Turn 1", "Explore Subagent"), ("Tool: Agent", "Agent Response")]
    assert all(r["trace_id"] in tree for r in tree.values())
    assert {r["name"]: r["level"] for r in tree.values() if r["kind"] == "trace"} == {"Agent - Turn 1": None, "Agent - Turn 2": "error"}
    assert next(r["output"] for r in tree.values() if r["kind"] == "tool").startswith("[media text/plain sha256=")
    assert next(exact(r["input"]) for r in tree.values() if r["kind"] == "tool") == exact(CUT)
    score = scoring.score_table(spark, store).first()
    assert name(score["target_id"]) == "Agent - Turn 1"
