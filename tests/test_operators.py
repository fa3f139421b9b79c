"""Operators on small rows built here, checked against brute-force Python."""

import base64
import datetime as dt
import hashlib
import json
import random
import re

from pyspark.sql import functions as F

from conftest import rows
from traceframe import config
from traceframe.functions import text as T
from traceframe.operators import export as X
from traceframe.operators.asof import asof_match
from traceframe.operators.ordered import carry_last, row_number_chunked, value_chunk
from traceframe.plans.model import EventModel, TranscriptModel
from traceframe.sources import transcripts

TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def line(type_, content, ts_s, **extra):
    msg = {"role": type_, "content": content}
    msg.update(extra.pop("message", {}))
    d = {"type": type_, "timestamp": (TS + dt.timedelta(seconds=ts_s)).isoformat().replace("+00:00", "Z"),
         "message": msg}
    d.update(extra)
    return json.dumps(d)


def lines_df(spark, raws, path="/p/s1.jsonl", session="s1"):
    data = [(session, path, i * 10, r, TS) for i, r in enumerate(raws)]
    return spark.createDataFrame(data, "session_id string, file_path string, byte_pos bigint, raw string, "
                                       "ingested_at timestamp")


def test_row_number_chunked_matches_sort(spark):
    random.seed(7)
    data = [(random.choice(["a", "b", None]), random.randrange(0, 50)) for _ in range(300)]
    data = list({(k, v) for k, v in data})
    df = spark.createDataFrame(data, "k string, v bigint")
    out = row_number_chunked(df, ["k"], ["v"], value_chunk("v", 7), "rn")
    want = []
    for k in {d[0] for d in data}:
        vs = sorted(v for kk, v in data if kk == k)
        want += [(k, v, i + 1) for i, v in enumerate(vs)]
    assert rows(out, ["k", "v", "rn"]) == sorted(want, key=repr)


def test_carry_last_matches_scan(spark):
    random.seed(3)
    data = [("k", i, random.choice([None, None, i * 10])) for i in range(200)]
    df = spark.createDataFrame(data, "k string, o bigint, x bigint")
    out = carry_last(df, ["k"], ["o"], value_chunk("o", 13), {"c": F.col("x")}, inclusive=False)
    last, want = None, []
    for k, o, x in data:
        want.append((o, last))
        if x is not None:
            last = x
    assert rows(out, ["o", "c"]) == sorted(want, key=repr)


def times_shuffled(df, column, capsys):
    """How many shuffles move ``column`` where no table is small enough to be broadcast."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df.explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out, re.M)
    return sum(bool(re.search(rf"\b{column}#", columns)) for columns in moved)


def test_ordered_scans_shuffle_rows_once(spark, capsys):
    df = spark.range(40).select((F.col("id") % 3).alias("k"), "id", F.md5(F.col("id").cast("string")).alias("payload"))
    assert times_shuffled(row_number_chunked(df, ["k"], ["id"], value_chunk("id", 5), "n"), "payload", capsys) == 1
    assert times_shuffled(carry_last(df, ["k"], ["id"], value_chunk("id", 5), {"c": F.col("id")}), "payload", capsys) == 1


def test_whole_lines_are_not_shuffled_for_their_turns(spark, capsys):
    m = TranscriptModel(lines_df(spark, [line("user", "question", 0), line("assistant", [{"type": "text", "text": "answer"}], 1)]))
    assert [times_shuffled(df, "raw", capsys) for df in (m.generations, m.turns, m.tool_calls)] == [0, 0, 0]


def test_staged_events_are_parsed_once(spark, capsys):
    event = (1, TS, TS, '{"session_id": "s", "hook_event_name": "Stop"}')
    em = EventModel(spark.createDataFrame([event, event], "event_id long, received_at timestamp, ingested_at timestamp, payload string")).staged()
    em.events.explain()
    assert "from_json" not in capsys.readouterr().out and rows(em.events, ["session_id", "hook_event_name"]) == [("s", "Stop")]


def test_index_lines_blank_repeat_and_cut(spark):
    # Made-up transcript rows: a blank line, a repeated line and a cut line
    # that was finished later at the same byte position.
    data = [("s", "/f.jsonl", 0, '{"a":1}', TS), ("s", "/f.jsonl", 8, "   ", TS),
            ("s", "/f.jsonl", 12, '{"b":', TS), ("s", "/f.jsonl", 12, '{"b":2}', TS),
            ("s", "/f.jsonl", 20, '{"c":3}', TS), ("s", "/f.jsonl", 20, '{"c":3}', TS)]
    df = spark.createDataFrame(data, "session_id string, file_path string, byte_pos bigint, raw string, "
                                     "ingested_at timestamp")
    out = transcripts.index_lines(df, chunk_bytes=10)
    assert rows(out, ["line_no", "raw"]) == [(0, '{"a":1}'), (1, '{"b":2}'), (2, '{"c":3}')]


def test_strict_json_rejects_trailing_text(spark):
    raws = ['{"type":"user"}', '{"type":"user"} x', '[1,2]', 'nope', '"str"']
    p = transcripts.parse_lines(transcripts.index_lines(lines_df(spark, raws)))
    got = {r["raw"]: r["valid"] for r in p.collect()}
    assert got == {'{"type":"user"}': True, '{"type":"user"} x': False, '[1,2]': False, 'nope': False,
                   '"str"': False}
    q = transcripts.quarantine(p)
    assert {r["raw"]: r["reason"] for r in q.collect()} == {
        '{"type":"user"} x': "malformed", '[1,2]': "not_object", 'nope': "malformed", '"str"': "not_object"}


def test_turns_generations_and_tool_calls(spark):
    raws = [
        line("user", "first question", 0, promptId="p1"),
        line("assistant", [{"type": "text", "text": "Hel"}], 1, message={"id": "m1", "model": "m-20250101"}),
        line("assistant", [{"type": "text", "text": "lo"},
                           {"type": "tool_use", "id": "t1", "name": "Read", "input": {"z": 1, "a": 2}}], 2,
             message={"id": "m1", "stop_reason": "tool_use"}),
        line("user", [{"type": "tool_result", "tool_use_id": "t1", "content": [{"type": "text", "text": "ok"}]}],
             3, toolUseResult={"durationMs": 0}),
        line("user", "same prompt continued", 4, promptId="p1"),
        line("assistant", [{"type": "text", "text": "done"}], 5, message={"id": "m2", "stop_reason": "end_turn"}),
        line("user", "second question", 6, promptId="p2"),
        line("assistant", [{"type": "text", "text": "partial"}], 7, message={"id": "m3", "stop_reason": None}),
    ]
    m = TranscriptModel(lines_df(spark, raws), chunk_lines=2)
    t = rows(m.turns, ["turn_key", "turn_number", "n_calls", "final_text", "is_complete", "user_text"])
    assert t == [(0, 1, 2, "done", True, "first question"), (6, 2, 1, "partial", False, "second question")]
    g = rows(m.generations, ["turn_key", "call_index", "call_total", "text", "model", "n_tool_uses"])
    assert g == [(0, 1, 2, "Hello", "m", 1), (0, 2, 2, "done", None, 0), (6, 1, 1, "partial", None, 0)]
    c = m.tool_calls.collect()
    assert len(c) == 1 and c[0]["output"] == "ok" and c[0]["duration_ms"] == 0
    assert json.loads(c[0]["input"]) == {"z": 1, "a": 2} and c[0]["input"].index('"z"') < c[0]["input"].index('"a"')


def test_text_functions(spark):
    df = spark.createDataFrame([("m-20250101",), ("m-2025010",), ("m-20250101\n",), ("x" * 12,)], "s string")
    out = df.select(T.strip_model_suffix("s").alias("a"), T.truncate("s", 10).alias("b")).collect()
    assert [r["a"] for r in out] == ["m", "m-2025010", "m-20250101\n", "x" * 12]
    assert out[3]["b"] == "x" * 10 + "\n\n[...truncated, 2 more chars]"
    fb = spark.createDataFrame([("/feedback up",), ("  /tracing:journey",), ("/Feedback",), ("/feedbacks",),
                                ("x /feedback",), ("　/feedback\tgood",), (None,)], "p string")
    got = [r[0] for r in fb.select(T.is_feedback_command("p")).collect()]
    assert got == [True, True, False, False, False, True, False]


def test_parse_feedback_args(spark):
    df = spark.createDataFrame([("  UP  great\n job  ",), ("sideways",), ("",), (None,), ("down",)], "a string")
    got = [tuple(r[0]) for r in df.select(T.parse_feedback_args("a")).collect()]
    assert got == [("up", "great\n job", None), (None, None, "unknown direction 'sideways'"),
                   (None, None, "missing direction"), (None, None, "missing direction"), ("down", None, None)]


def test_asof_backward_and_forward(spark):
    p = spark.createDataFrame([("a", 1, TS + dt.timedelta(seconds=5)), ("a", 2, TS + dt.timedelta(seconds=10)),
                               ("b", 3, None)], "k string, id int, ts timestamp")
    r = spark.createDataFrame([("a", 10, TS + dt.timedelta(seconds=5)), ("a", 11, TS + dt.timedelta(seconds=7)),
                               ("a", 12, TS + dt.timedelta(seconds=1))], "k string, eid int, ts timestamp")
    back = asof_match(p, F.col("ts"), r, F.col("ts"), ["k"], F.col("eid"), "m", "backward", F.col("eid"))
    fwd = asof_match(p, F.col("ts"), r, F.col("ts"), ["k"], F.col("eid"), "m", "forward", F.col("eid"))
    assert rows(back, ["id", "m"]) == [(1, 10), (2, 11), (3, None)]
    assert rows(fwd, ["id", "m"]) == [(1, 10), (2, None), (3, None)]


def test_cap_record_size_brute_force(spark):
    data = [("s", 1, 1, "i" * 50, json.dumps({"t": "o" * 80}), json.dumps({"m": "x" * 10})),
            ("s", 1, 2, "small", json.dumps({"t": "o"}), json.dumps({"m": 1}))]
    df = spark.createDataFrame(data, "session_id string, turn_key bigint, call_index int, input string, "
                                     "output string, metadata string")
    out = {r["call_index"]: r for r in X.cap_record_size(df, limit=100).collect()}

    def brute(i, o, m, limit):
        parts = {"input": json.dumps(i), "output": o, "metadata": m}
        size = len(('{"input":%s,"output":%s,"metadata":%s}' % (parts["input"], o, m)).encode())
        capped = []
        for name in sorted(parts, key=lambda n: (-len(parts[n].encode()), ["input", "output", "metadata"].index(n))):
            if size > limit:
                capped.append(name)
                size -= len(parts[name].encode())
        return capped

    for _, _, ci, i, o, m in data:
        assert out[ci]["capped_fields"] == brute(i, o, m, 100)
    assert out[1]["output"] == config.SIZE_CAP_MARKER


def test_media_values_match_python(spark):
    payload = base64.b64encode(b"\x89PNG-bytes-here").decode()
    vals = [("f", 1, 0, f"data:image/png;base64,{payload}"), ("f", 2, 0, "see data:image/png;base64,AAAA"),
            ("f", 3, 0, "data:text/plain;base64,QUJDRA")]
    df = spark.createDataFrame(vals, "file_path string, line_no bigint, block_pos int, text string")
    got = {r["line_no"]: r for r in X.media_values(df).collect()}
    assert set(got) == {1, 3}
    assert got[1]["n_bytes"] == len(b"\x89PNG-bytes-here")
    assert got[1]["sha256"] == base64.b64encode(hashlib.sha256(b"\x89PNG-bytes-here").digest()).decode()
    assert got[3]["n_bytes"] == 4
    replaced = {r["line_no"]: r["text"] for r in X.replace_media(df).collect()}
    assert replaced[2] == vals[1][3] and replaced[1].startswith("[media image/png sha256=")


def test_truncate_json_strings(spark):
    doc = {"k" * 20: ["a" * 30, {"n": 1, "b": True, "z": None, "s": "short"}]}
    df = spark.createDataFrame([(json.dumps(doc),), ('{"s":"tiny"}',), (None,)], "j string")
    out = [r[0] for r in df.select(X.truncate_json_strings("j", 10)).collect()]
    cut = "a" * 10 + "\n\n[...truncated, 20 more chars]"
    assert json.loads(out[0]) == {"k" * 20: [cut, {"n": 1, "b": True, "z": None, "s": "short"}]}
    assert json.loads(out[1]) == {"s": "tiny"} and out[2] is None
    short = [r[0] for r in df.select(X.truncate_json_strings("j", 1000)).collect()]
    assert short[:2] == [json.dumps(doc), '{"s":"tiny"}']


def test_sample_traces_is_whole_and_near_rate(spark):
    df = spark.range(4000).select((F.col("id") % 2000).alias("turn_key"), F.col("id").alias("call_index"))
    key = F.col("turn_key").cast("string")
    kept = X.sample_traces(df, 0.3, key)
    per = {r[0]: r[1] for r in kept.groupBy("turn_key").count().collect()}
    assert all(v == 2 for v in per.values())
    assert abs(len(per) / 2000 - 0.3) <= 3 * (0.3 * 0.7 / 2000) ** 0.5 + 0.01
    assert X.sample_traces(df, 0.0, key).count() == 0
    assert X.sample_traces(df, None, key).count() == 4000
    assert X.sample_traces(df, float("nan"), key).count() == 4000
