"""Table-driven rules: score ids, feedback-command matching, argument parsing, tracing policy."""

import hashlib
import uuid

from pyspark.sql import functions as F

from traceframe.functions import text as T
from traceframe.plans.events import ingestion_policy_of

def test_score_ids_are_hashes_of_target_and_name(spark):
    """The first half of the SHA-256 of both, written as a UUID; one value is fixed, as stored scores have it."""
    pairs = [(t, n) for t in ("s-1", "s-10", "Žluťoučký:kůň", "") for n in ("turn_feedback", "session_feedback", "0")]
    got = spark.createDataFrame(pairs, "t string, n string").select("t", "n", T.score_id("t", "n").alias("id")).collect()
    for r in got:
        assert r.id == str(uuid.UUID(bytes=hashlib.sha256(f"{r.t}:{r.n}".encode()).digest()[:16]))
    known = spark.range(1).select(T.score_id(F.lit("abc123def456"), F.lit("session_feedback"))).first()[0]
    assert known == "f2aae6eb-fa2c-0d8e-4f3e-d6733c056074"


NAMESPACE = "robot"

# A prompt, and the feedback command that it is; made up for the test.
PROMPTS = [
    ("/journey", "journey"), ("/feedback\tdown\nthe tests still fail", "feedback"), ("\n \u2003/robot:journey  up", "journey"),
    ("\u00a0/feedback\u3000up", "feedback"), ("/robot:feedback", "feedback"),
    ("/feedbacks up", None), ("/journey-x", None), ("/Journey up", None), ("/robots:feedback up", None), ("/robot:", None),
    ("fix it, then /journey up", None), ("feedback up", None), ("//feedback", None), ("/ feedback", None), (" ", None), (None, None),
]


def test_prompts_that_are_feedback_commands(spark):
    df = spark.createDataFrame([(p,) for p, _ in PROMPTS], "p string")
    got = df.select(T.is_feedback_command("p", NAMESPACE), T.feedback_command_name("p", NAMESPACE)).collect()
    assert [tuple(r) for r in got] == [(name is not None, name) for _, name in PROMPTS]


# Argument text, and its direction, comment and error.
ARGUMENTS = [
    (None, (None, None, "missing direction")), ("\u2003\n", (None, None, "missing direction")),
    ("\tdOwN\n", ("down", None, None)), ("uP it\nworks  now\u00a0", ("up", "it\nworks  now", None)),
    ("down\u3000slow", ("down", "slow", None)), ("Upwards ok", (None, None, "unknown direction 'Upwards'")),
    ("+1", (None, None, "unknown direction '+1'")), ("up,down", (None, None, "unknown direction 'up,down'")),
]


def test_arguments_of_feedback_runs(spark):
    df = spark.createDataFrame([(a,) for a, _ in ARGUMENTS], "a string")
    assert [tuple(r[0]) for r in df.select(T.parse_feedback_args("a")).collect()] == [want for _, want in ARGUMENTS]


def test_tracing_policy(spark):
    """A switch of true or false decides; after anything else, only a default of ``all`` traces the project."""
    switches = {"\u00a0True\n": True, "fAlse ": False, "0": None, "t rue": None, "\t": None, None: None}
    defaults = {"aLl\u2003": True, "a ll": False, "none": False, " ": False, None: False}
    cases = [(f"/{i}/{j}", s, d) for i, s in enumerate(switches) for j, d in enumerate(defaults)]
    got = {r.cwd: (r.traced, r.rule) for r in ingestion_policy_of(
        spark.createDataFrame(cases, "cwd string, trace_override string, user_default string")).collect()}
    for cwd, s, d in cases:
        decided = switches[s] is not None
        assert got[cwd] == (switches[s] if decided else defaults[d], "override" if decided else "default"), (s, d)
