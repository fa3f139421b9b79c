"""Hook events and session states kept current as events arrive.

Tables in the job's folder, written per micro-batch so that a repeated batch
replaces its own rows:

``events/``      typed events, each once
``quarantine/``  rejected payloads with the reason
``hours/``       summaries of the sessions' hours that the batch touched
``prompts/``     real prompts of those hours
``tools/``       tool starts and ends of those hours
``clock/``       newest arrival and longest delay of the batch, and the hours of its events

A batch reads its own events and those stored for the same hours.  The newest
summary of an hour counts; :func:`current_lifecycle` and :func:`current_state`
merge them.  A batch writes its events last, so that streams which follow them find all
that belongs to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from traceframe import config
from traceframe.operators import hourly
from traceframe.operators import lifecycle as L
from traceframe.operators.ordered import time_chunk
from traceframe.plans.stage import materialize, together
from traceframe.sources import hook_events as H
from traceframe.streaming import jobs


#: Schema of ``events/``.
STORED = f"{H.TYPED_SCHEMA}, ingested_at timestamp, hour bigint, bucket int"


def _stored(spark: SparkSession, path: str, hours: list[int], batch_id: int, schema: str = "event_id bigint, hour bigint") -> DataFrame:
    """Rows of earlier batches of the given hours; a batch's files cover little time, so most are skipped."""
    return jobs.read_batches(spark, path, schema=schema).filter((F.col("batch") < batch_id) & F.col("hour").isin(hours))


def event_stream(raw: DataFrame, out: str, checkpoint: str, n_buckets: int = jobs.N_BUCKETS, available_now: bool = True) -> StreamingQuery:
    """Ingest ``raw``, a stream of ``hook_events`` rows, into the folder ``out``.

    Copies of an event have its time, so they are looked for in its hour only,
    and a first delivery is kept however late it comes.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        arrived = df.withColumn("hour", time_chunk("received_at", config.EVENT_CHUNK_SECONDS))
        delay = F.max(F.unix_micros("ingested_at") - F.unix_micros("received_at"))
        clock = arrived.agg(F.max("ingested_at").alias("seen"), delay.alias("delay"), F.collect_set("hour").alias("hours"))
        jobs.write_batch(clock, f"{out}/clock", batch_id, None)
        hours = spark.read.schema("hours array<bigint>").parquet(f"{out}/clock/batch={batch_id}").first().hours
        if not hours:
            return
        new = arrived.dropDuplicates(["event_id"])
        if batch_id:
            known = [_stored(spark, f"{out}/{table}", hours, batch_id).select("event_id") for table in ("events", "quarantine")]
            new = new.join(known[0].union(known[1]), "event_id", "left_anti")
        # Only rejected events need their payload again.
        parsed = materialize(H.parse(new, distinct=False).select(
            *H.TYPED_COLUMNS, "response_agent_id", "ingested_at", "hour", jobs.bucket("session_id", n_buckets).alias("bucket"),
            "reject_reason", F.when(F.col("reject_reason").isNotNull(), F.col("payload")).alias("payload")))
        usable, rejected = parsed.filter("reject_reason is null").drop("reject_reason", "payload"), parsed.filter("reject_reason is not null")

        touched = usable.select(*hourly.HOUR).distinct()
        events = usable
        if batch_id:
            events = events.unionByName(_stored(spark, f"{out}/events", hours, batch_id, STORED).drop("batch").join(touched, hourly.HOUR, "left_semi"))
        flagged = materialize(L.with_flags(events).select(*hourly.FLAGGED))
        together(spark,
                 lambda: jobs.write_batch(rejected.select("event_id", "received_at", "payload", F.col("reject_reason").alias("reason"), "hour"), f"{out}/quarantine", batch_id, None),
                 lambda: jobs.write_batch(hourly.hour_summaries(flagged), f"{out}/hours", batch_id, None),
                 lambda: jobs.write_batch(hourly.hour_prompts(flagged), f"{out}/prompts", batch_id, None),
                 lambda: jobs.write_batch(hourly.hour_tools(flagged), f"{out}/tools", batch_id, None))
        jobs.write_batch(usable, f"{out}/events", batch_id)

    return jobs.start(raw, batch, checkpoint, available_now)


def _newest(spark: SparkSession, out: str) -> tuple[DataFrame, ...]:
    """The hours, prompts and tools of the newest summary of each hour."""
    hours, prompts, tools = (jobs.read_batches(spark, f"{out}/{table}") for table in ("hours", "prompts", "tools"))
    newest = materialize(hours.groupBy(*hourly.HOUR).agg(F.max("batch").alias("batch")))
    return tuple(table.join(newest, [*hourly.HOUR, "batch"], "left_semi") for table in (hours, prompts, tools))


def current_lifecycle(spark: SparkSession, out: str) -> DataFrame:
    """Outcome of every real prompt among the events read so far."""
    hours, prompts, _ = _newest(spark, out)
    return hourly.merged_lifecycle(hours, prompts)


def current_state(spark: SparkSession, out: str, least_wait_hours: int = config.SESSION_TTL_HOURS) -> DataFrame:
    """State of every session, with ``final`` once no event of it can be expected any more.

    That is when the newest arrival of any session lies further behind the
    session's last event than the longest delay seen in all data, and than
    ``least_wait_hours``.  Idle sessions so become final as others go on.
    """
    hours, prompts, tools = _newest(spark, out)
    clock = jobs.read_batches(spark, f"{out}/clock").agg(F.max("seen").alias("seen"), F.max("delay").alias("delay")).first()
    wait = max(clock.delay or 0, least_wait_hours * 3_600_000_000)
    state = hourly.merged_state(hours, tools, materialize(hourly.merged_lifecycle(hours, prompts)))
    return state.withColumn("final", F.unix_micros("updated") + wait < F.unix_micros(F.lit(clock.seen)))
