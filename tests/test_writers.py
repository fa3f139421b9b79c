"""Written ingest and score tables: layout, content and rerun idempotence."""

import os

from conftest import rows
from traceframe.functions import text as T
from traceframe.plans import events, scoring, transcripts
from traceframe.plans.writers import write_hook_event_ingest, write_score_table, write_transcript_ingest


def _snapshot(spark, path):
    df = spark.read.parquet(path)
    return rows(df)


def test_transcript_ingest_written_and_rerun_unchanged(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    out = str(tmp_path / "ingest")
    write_transcript_ingest(spark, root, out, n_buckets=8)
    lines1, quar1 = _snapshot(spark, f"{out}/lines"), _snapshot(spark, f"{out}/quarantine")
    write_transcript_ingest(spark, root, out, n_buckets=8)
    assert _snapshot(spark, f"{out}/lines") == lines1
    assert _snapshot(spark, f"{out}/quarantine") == quar1
    assert all(d.startswith("session_bucket=") for d in os.listdir(f"{out}/lines") if not d.startswith(("_", ".")))
    want = transcripts.transcript_ingest(spark, root)
    got = spark.read.parquet(f"{out}/lines").drop("session_bucket")
    assert rows(got, want.columns) == rows(want)
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.filter("reason not in ('malformed', 'not_object')").count() == 0
    assert q.count() == want.filter("not valid").count()


def test_hook_event_ingest_written_once_per_event(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    out = str(tmp_path / "events")
    write_hook_event_ingest(spark, root, out, n_buckets=8)
    write_hook_event_ingest(spark, root, out, n_buckets=8)
    ev = spark.read.parquet(f"{out}/events")
    assert ev.count() == ev.select("event_id").distinct().count()
    assert ev.count() == events.hook_event_ingest(spark, root).count()
    q = spark.read.parquet(f"{out}/quarantine")
    assert rows(q, ["event_id", "reason"]) == rows(events.hook_event_quarantine(spark, root), ["event_id", "reason"])


def test_turn_scores_name_traces(spark, data_dir):
    """Nearly all scored prompts of the sample have a transcript turn, whose trace id the score carries."""
    root = f"{data_dir}/sf0.01"
    scores = scoring.score_table(spark, root).filter("name = 'turn_feedback'")
    traces = transcripts.turns(spark, root).filter("agent_id is null").select(T.trace_id("session_id", "turn_key").alias("target_id"))
    assert scores.join(traces, "target_id").count() >= 0.8 * scores.count() > 0


def test_score_table_keyed_by_id_and_rerun_unchanged(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    out = str(tmp_path / "scores")
    write_score_table(spark, root, out)
    first = _snapshot(spark, out)
    write_score_table(spark, root, out)
    assert _snapshot(spark, out) == first
    t = spark.read.parquet(out)
    assert t.count() == t.select("score_id").distinct().count()
    assert t.count() == scoring.feedback_scoring(spark, root).count()
