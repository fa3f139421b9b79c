"""Lines, payloads and blocks at the edges: glued and repeated JSON, times without a date, many blocks, odd paths."""

import json

from pyspark.sql import functions as F

from traceframe.functions import json as J
from traceframe.operators import export
from traceframe.operators.turns import BLOCK_TYPE, _merge_adjacent_text
from traceframe.sources import transcripts


def test_only_single_json_values_are_valid(spark):
    J.accept_repeated_keys(spark)
    cases = {'{"a":1}': "1", ' {"a":1,"a":2} ': "2", '{"a":1}{"a":2}': None, '{"a":1},{"a":2}': None, '{"a":1} x': None, "": None,
             '{"a":': None, '{"a":1}][{"a":2}': None, '{"a":1}}': None, "{'a':1}": None, '{"a":NaN}': None}
    df = spark.createDataFrame([(c,) for c in cases], "raw string").withColumn("v", J.parse_json_strict("raw"))
    got = df.select("raw", J.text_at(F.col("v"), "$.a")).collect()
    assert {r[0]: r[1] for r in got} == cases
    assert df.where("raw = ''").first().v is None


def test_strings_of_any_length_are_read(spark):
    raw = json.dumps({"type": "user", "message": {"content": "x" * 21_000_000}})
    lines = spark.createDataFrame([("s", "/s.jsonl", 0, raw, None)], "session_id string, file_path string, byte_pos long, raw string, ingested_at timestamp")
    parsed = transcripts.parse_lines(transcripts.index_lines(lines))
    assert parsed.select("valid", F.length(J.text_at("v", "$.message.content"))).first() == (True, 21_000_000)


# Values as agents write them when they cut a text inside an emoji, and numbers that a double cannot hold; made up for the test.
ODD_VALUES = r'{"cut":"a \ud83d","n":[12345678901234567890.123456789,1e400,-2.5E-7,0.10,7],"t":"é \u00e9 3e5, 4.5","e-9":{}}'


def test_json_text_keeps_digits_and_escapes(spark):
    raw = f'{{"x": 1.0, "v": {ODD_VALUES}, "s": "1e400"}}'
    got = spark.createDataFrame([(raw,)], "r string").select(J.json_text_at("r", "$.v"), J.json_text_at("r", "$.s"), J.json_text_at("r", "$.x")).first()
    read = lambda text: json.loads(text, parse_float=str, parse_int=str)
    assert read(got[0]) == read(ODD_VALUES) and got[1:] == ("1e400", "1.0")


def test_cut_changes_long_values_only():
    marker = r"\n\n[...truncated, {} more chars]"
    emoji = r"\ud83d\ude00\n\"\\56789"     # nine characters
    for n, text, want in [
        (12, ODD_VALUES, ODD_VALUES),
        (10, '{"long key, long key" : "short", "b":"0123456789ab"}', '{"long key, long key" : "short", "b":"0123456789' + marker.format(2) + '"}'),
        (9, f'["{emoji}", 1e400]', f'["{emoji}", 1e400]'),
        (9, rf'["{emoji}\u00e9b\ud83d", 1e400]', f'["{emoji}{marker.format(3)}", 1e400]'),
        (2, 'no "json', 'no "json'),
    ]:
        assert export.cut_json_strings(text, n) == want


def test_times_need_a_date(spark):
    texts = ["2026-02-01T10:00:00Z", "2026-02-01", "12:30", "", "soon", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(J.iso_timestamp(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in got] == [True, True, False, False, False, False]


def test_adjacent_texts_are_merged(spark):
    kinds = ["text", "text", "tool_use", "text", "thinking", "text", "text", "text"]
    rows = [([(k, str(i), None, None, None, None) for i, k in enumerate(kinds)],), ([],), ([("text", None, *[None] * 4)],)]
    df = spark.createDataFrame(rows, f"b {BLOCK_TYPE}").select(_merge_adjacent_text(F.col("b")).alias("b"))
    got = [[(b.btype, b.text) for b in r.b] for r in df.collect()]
    assert got == [[("text", "01"), ("tool_use", "2"), ("text", "3"), ("thinking", "4"), ("text", "567")], [], [("text", None)]]


def test_tools_follow_their_own_call_from_any_position(spark):
    turns = spark.createDataFrame([("s", 0, 1)], "session_id string, turn_key long, turn_number int")
    calls = spark.createDataFrame([("s", 0, 1, 2), ("s", 0, 2, 2)], "session_id string, turn_key long, call_index int, call_total int")
    tools = spark.createDataFrame([("s", 0, 1, p, "t") for p in (3, 1001)] + [("s", 0, 2, 1, "t")],
                                  "session_id string, turn_key long, call_index int, pos int, name string")
    got = export.emission_order(turns, calls, tools).orderBy("rank").collect()
    assert [(r.kind, r.pos) for r in got] == [("trace", 0), ("generation", 1), ("tool", 1003), ("tool", 2001), ("generation", 2),
                                              ("tool", 2001)]


def test_paths_of_read_files_are_plain(spark, tmp_path):
    folder = tmp_path / "my dir+100%"
    folder.mkdir()
    (folder / "s1.jsonl").write_text(json.dumps({"type": "user"}) + "\n")
    row = transcripts.read_jsonl_files(spark, str(folder)).first()
    assert (row.session_id, row.file_path) == ("s1", str(folder / "s1.jsonl"))
