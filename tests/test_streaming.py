"""Streams that stop and restart give the tables of the one-shot jobs; the transcripts are made up for the test."""

import datetime as dt
import json
import random
import threading

import pytest

from conftest import rows
from traceframe.plans import traces, transcripts
from traceframe.plans.model import TranscriptModel

T0 = dt.datetime(2026, 1, 1)
TURNS = ["file_path", "session_id", "agent_id", "turn_key", "turn_number", "user_text", "user_ts", "n_calls", "final_text", "is_complete"]


def transcript(path, n_turns, seed):
    """Rows of a file: turns of a few lines, some continued, unanswered or with blank and broken lines between."""
    r, out = random.Random(seed), []

    def add(x):
        out.append(("s" + path[2], path, 10 * len(out), x if isinstance(x, str) else json.dumps(x), T0))
    for t in range(n_turns):
        for _ in range(r.choice([1, 1, 2])):
            add({"type": "user", "promptId": f"p{t - r.randrange(2)}", "message": {"content": f"{path} prompt {t}"}})
        for c in range(r.randrange(4)):
            add(r.choice(["", " ", '{"cut', "null"]) if r.random() < 0.2 else "{}")
            stop = r.choice([{}, {"stop_reason": None}, {"stop_reason": "end_turn"}])
            add({"type": "assistant", "message": {"id": f"m{t}.{c // 2}", "content": [{"type": "text", "text": f"{t} {c}"}], **stop}})
    return out


def hook(i, minutes, name, session="s1", late=0, **payload):
    at = T0 + dt.timedelta(minutes=minutes)
    raw = {"session_id": session, "hook_event_name": name, "cwd": "/w", "transcript_path": "/t", **payload}
    return i, at, at + dt.timedelta(minutes=late), json.dumps(raw)


def test_parts_of_the_span_tree_are_staged_at_the_same_time(spark, monkeypatch):
    met = threading.Barrier(3, timeout=60)
    for name in ("traces_of", "closing_generations", "turn_spans"):
        monkeypatch.setattr(traces, name, lambda *_: met.wait() >= 0 and spark.range(1))
    assert len(traces.tree_parts(TranscriptModel(spark.range(1)), None)) == 3
