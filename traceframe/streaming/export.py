"""Traces kept current as transcript lines and hook events arrive.

:func:`trace_export_stream` keeps the whole span tree and the scores,
:func:`live_trace_stream` one row per trace, from the moment its prompt is sent.
Both build the sessions anew that a micro-batch touches.  Tables in a job's
folder, written per batch:

``lines/``                      every arrival
``built/``                      the sessions that the batch built, also those that are no longer traced
``observations/``, ``traces/``  their span trees, and the prompt that each trace answers
``live/``                       their rows of live traces
``scores/``                     all current scores
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from traceframe.operators import lifecycle as L
from traceframe.plans import scoring, traces
from traceframe.plans.events import traced_sessions_of
from traceframe.plans.model import EventModel, TranscriptModel
from traceframe.plans.stage import materialize, together
from traceframe.sources import hook_events as H
from traceframe.streaming import events, jobs


def _current(spark: SparkSession, out: str, table: str) -> DataFrame:
    """Rows of each session from the last batch that built it."""
    newest = jobs.read_batches(spark, f"{out}/built").groupBy("session_id").agg(F.max("batch").alias("batch"))
    return jobs.read_batches(spark, f"{out}/{table}").join(newest, ["session_id", "batch"], "left_semi").drop("bucket", "batch")


def current_observations(spark: SparkSession, out: str) -> DataFrame:
    """The span tree of all sessions, as ``observations`` gives it for the rows read so far."""
    return _current(spark, out, "observations")


def latest_scores(spark: SparkSession, out: str) -> DataFrame:
    """Current scores as the last batch wrote them; a turn's score names its trace in the tree."""
    every = jobs.read_batches(spark, f"{out}/scores")
    return every.filter(F.col("batch") == every.agg(F.max("batch")).first()[0]).drop("batch")


def current_live_traces(spark: SparkSession, out: str) -> DataFrame:
    """Rows of :func:`live_trace_stream` for the lines and events read so far."""
    return _current(spark, out, "live")


def _session_stream(lines: DataFrame, out: str, checkpoint: str, events_out: str, n_buckets: int, available_now: bool,
                    build: Callable[[TranscriptModel, EventModel], dict[str, DataFrame]],
                    score: Callable[[], DataFrame] | None = None) -> StreamingQuery:
    """Write the tables that ``build`` gives for all sessions with new lines, or new events in ``events_out``.

    ``score``, if given, resolves the current scores of all sessions meanwhile.
    """
    stored = lines.sparkSession.readStream.schema("session_id string").parquet(f"{events_out}/events").select("session_id")
    arrivals = lines.unionByName(stored, allowMissingColumns=True)

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        rows = df.withColumn("bucket", jobs.bucket("session_id", n_buckets))
        sessions, _ = together(spark, lambda: materialize(rows.select("session_id", "bucket").distinct()),
                               lambda: jobs.write_batch(rows.filter("raw is not null"), f"{out}/lines", batch_id))
        touched = [r[0] for r in sessions.select("bucket").distinct().collect()]
        if not touched:
            return

        def of_sessions(path: str, schema: str) -> DataFrame:
            rows = jobs.read_batches(spark, path, touched, f"{schema}, bucket int")
            return rows.join(sessions.select("session_id"), "session_id", "left_semi").drop("bucket", "batch")

        def write_sessions() -> None:
            tm = TranscriptModel(of_sessions(f"{out}/lines", jobs.LINE_SCHEMA))
            em = EventModel.from_events(of_sessions(f"{events_out}/events", H.TYPED_SCHEMA))
            together(spark, tm.staged, lambda: em.lifecycle)
            write = lambda table, rows: jobs.write_batch(rows.withColumn("bucket", jobs.bucket("session_id", n_buckets)), f"{out}/{table}", batch_id)
            together(spark, *[partial(write, table, rows) for table, rows in build(tm, em).items()])
            jobs.write_batch(sessions.select("session_id"), f"{out}/built", batch_id, None)

        if score is None:
            write_sessions()
        else:
            scores = together(spark, score, write_sessions)[0]
            jobs.write_batch(scoring.trace_scores(scores, _current(spark, out, "traces")), f"{out}/scores", batch_id, None)

    return jobs.start(arrivals, batch, checkpoint, available_now)


def live_trace_stream(lines: DataFrame, out: str, checkpoint: str, events_out: str, settings: DataFrame,
                      n_buckets: int = jobs.N_BUCKETS, available_now: bool = True) -> StreamingQuery:
    """Keep one row per trace: it appears with its prompt's event and is completed by the event that ends the turn.

    See :func:`traceframe.plans.traces.live_traces_of`; events are those that
    ``event_stream`` stores in ``events_out``.
    """
    def build(tm: TranscriptModel, em: EventModel) -> dict[str, DataFrame]:
        return {"live": traces.live_traces_of(tm, em, traced_sessions_of(em.events, settings))}

    return _session_stream(lines, out, checkpoint, events_out, n_buckets, available_now, build)


def trace_export_stream(lines: DataFrame, out: str, checkpoint: str, events_out: str, invocations: DataFrame,
                        settings: DataFrame | None = None, n_buckets: int = jobs.N_BUCKETS, available_now: bool = True) -> StreamingQuery:
    """Keep the trace trees of all sessions and all scores.

    Events are those that ``event_stream`` stores in ``events_out``.  Feedback
    runs come from ``invocations``; ``settings``, if given, decide which
    projects are traced.  A directory can pass between any two sessions, so
    scores are resolved over the claims of all sessions, which are narrow.
    """
    spark = lines.sparkSession

    def build(tm: TranscriptModel, em: EventModel) -> dict[str, DataFrame]:
        traced = None if settings is None else traced_sessions_of(em.events, settings)
        parts = traces.tree_parts(tm, em, traced)
        return {"observations": traces.observations_of(tm, em, traced, parts=parts), "traces": parts[0].select("session_id", "turn_key", "prompt_event_id")}

    def score() -> DataFrame:
        claims = L.with_flags(jobs.read_batches(spark, f"{events_out}/events", schema=H.TYPED_SCHEMA))
        return materialize(scoring.current_scores_of(invocations, claims, events.current_lifecycle(spark, events_out)))

    return _session_stream(lines, out, checkpoint, events_out, n_buckets, available_now, build, score)
