"""Export under the older script's rules, over small transcripts made up for the test."""

import datetime as dt
import json

import pytest

from conftest import rows
from traceframe.operators import turns as O
from traceframe.plans import legacy
from traceframe.plans.model import TranscriptModel

T0 = dt.datetime(2026, 1, 1)


def user(content, **more):
    return {"type": "user", "timestamp": "2026-01-01T00:00:09Z", "message": {"content": content}, **more}


def chunk(mid, *content, model="atlas-1-20250101", **usage):
    message = {"id": mid, "model": model, "usage": usage, "content": list(content)}
    return {"type": "assistant", "message": {k: v for k, v in message.items() if v is not None}}


def text(t):
    return {"type": "text", "text": t}


def use(i, name="Read"):
    return {"type": "tool_use", "id": i, "input": {}, **({"name": name} if name else {})}


def result(i, content):
    return user([{"type": "tool_result", "tool_use_id": i, "content": content}], toolUseResult={"durationMs": len(content)})


MAIN, AGENT = "/p/s1.jsonl", "/p/s1/subagents/agent-a1.jsonl"
LINES = {
    MAIN: [
        chunk("m0", text("before any prompt")),
        user("first", promptId="p1"),
        chunk(None, text("no id yet")),
        chunk("m1", text("one"), input_tokens=5, output_tokens=2),
        chunk("m2", use("t1"), use("t2", None), model=None),
        chunk("m1", text(""), text("more"), input_tokens=7, output_tokens=0),
        chunk("", "bare", use("t1")),
        result("t1", "old"),
        result("t1", [text("x" * 50_003)]),
        user("go on", promptId="p1"),
        {"type": "other", "message": {"role": "assistant"}, "content": "top"},
        user("never answered", promptId="p2"),
        user("/feedback up", promptId="p3"),
        chunk("m3", text("noted")),
        user("last", promptId="p4"),
        chunk("m4", text("bye")),
    ],
    AGENT: [user("task"), chunk("m5", text("done"))],
}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("older"))
    lines = [("s1", path, 10 * i, json.dumps(x), T0) for path, xs in LINES.items() for i, x in enumerate(xs) for _ in range(1 + i % 2)]
    spark.createDataFrame(lines, "session_id string, file_path string, byte_pos long, raw string, ingested_at timestamp").write.parquet(
        f"{root}/transcript_lines.parquet")
    return root


def test_lines_without_id_join_the_group_that_began_last(spark, store):
    got = legacy.legacy_export(spark, store).where("pos is null").drop("pos", "name", "tool_use_id", "result_ts", "duration_ms", "output")
    model = "atlas-1-20250101"
    assert rows(got) == sorted([
        (MAIN, 1, 1, "no id yet", model, None, None, None, None),
        (MAIN, 1, 2, "one\nmore", model, 7, None, None, None),
        (MAIN, 1, 3, "bare", model, None, None, None, None),    # m2 began after m1, whose chunk stands before this line
        (MAIN, 2, 1, "top", "agent", None, None, None, None),
        (MAIN, 3, 1, "noted", model, None, None, None, None),
        (MAIN, 4, 1, "bye", model, None, None, None, None),
        (AGENT, 1, 1, "done", model, None, None, None, None)], key=repr)


def test_tools_have_the_last_result(spark, store):
    got = legacy.legacy_export(spark, store).where("pos is not null").orderBy("pos").collect()
    assert [(r.turn_number, r.call_index, r.pos, r.name, r.tool_use_id, r.duration_ms, r.text, r.model) for r in got] == [
        (1, 3, 0, "Read", "t1", 1, None, None), (1, 3, 1, "unknown", "t2", None, None, None), (1, 3, 2, "Read", "t1", 1, None, None)]
    cut = [{"type": "text", "text": "x" * 50_000 + "\n\n[...truncated, 3 more chars]"}]
    assert json.loads(got[0].output) == json.loads(got[2].output) == cut and got[1].output is None
    assert got[0].result_ts == dt.datetime(2026, 1, 1, 0, 0, 9)


def test_turns_use_the_same_groups(spark, store):
    got = rows(legacy.turns_legacy(spark, store).drop("user_ts"))
    assert got == sorted([("s1", None, MAIN, 1, 1, 3, "bare", "atlas-1-20250101"), ("s1", None, MAIN, 9, 2, 1, "top", "agent"),
                          ("s1", None, MAIN, 12, 3, 1, "noted", "atlas-1-20250101"), ("s1", None, MAIN, 14, 4, 1, "bye", "atlas-1-20250101"),
                          ("s1", "a1", AGENT, 0, 1, 1, "done", "atlas-1-20250101")], key=repr)


def test_old_traces_find_their_successors(spark, store):
    assert rows(legacy.legacy_trace_map(spark, store)) == [
        (MAIN, 1, "s1", 1, 1, 1, "merged"), (MAIN, 2, "s1", 9, 1, 1, "merged"), (MAIN, 3, "s1", 12, 12, None, "feedback"),
        (MAIN, 4, "s1", 14, 14, 2, "same")]


def test_lines_keep_only_what_the_rules_take(spark, store):
    lines = O.legacy_lines(TranscriptModel.load(spark, store).read_once)
    assert not {"raw", "v", "content"} & set(lines.columns)
