"""Lazily built tables of one trace store, shared by the jobs in this package.

``TranscriptModel`` chains the transcript operators (index, parse, classify,
turn boundaries, generations, turns, tool calls); ``EventModel`` chains the
hook-event operators.  Each property is a lazy DataFrame; nothing runs until a
job asks for a result.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traceframe import config
from traceframe.operators import lifecycle, messages, turns
from traceframe.plans.stage import materialize, together
from traceframe.sources import hook_events, tables, transcripts


class TranscriptModel:
    def __init__(self, lines: DataFrame, chunk_bytes: int = config.LINE_CHUNK_BYTES,
                 chunk_lines: int = config.LINE_CHUNK_LINES, main_only: bool = False):
        if main_only:
            lines = lines.filter(transcripts.agent_id_of("file_path").isNull())
        self.lines = lines
        self.chunk_bytes = chunk_bytes
        self.chunk_lines = chunk_lines

    @classmethod
    def load(cls, spark: SparkSession, root: str, **kw) -> "TranscriptModel":
        return cls(tables.transcript_lines(spark, root), **kw)

    @cached_property
    def indexed(self) -> DataFrame:
        return transcripts.index_lines(self.lines, self.chunk_bytes)

    @cached_property
    def read_once(self) -> DataFrame:
        """Numbered and parsed lines for jobs that pass over them once; nothing is staged."""
        return transcripts.parse_lines(self.indexed)

    @cached_property
    def parsed(self) -> DataFrame:
        """Numbered, parsed and classified lines, staged for all that read them."""
        return materialize(messages.classify(self.read_once))

    @cached_property
    def classified(self) -> DataFrame:
        return self.parsed.filter("valid")

    @cached_property
    def spans(self) -> DataFrame:
        return materialize(turns.turn_spans(self.classified, self.chunk_lines))

    @cached_property
    def bounded(self) -> DataFrame:
        return turns.turn_boundaries(self.classified, self.spans)

    @cached_property
    def generations(self) -> DataFrame:
        return turns.generations(self.classified, self.spans)

    @cached_property
    def turns(self) -> DataFrame:
        return turns.turns(self.classified, self.spans, self.generations, self.chunk_lines)

    @cached_property
    def tool_calls(self) -> DataFrame:
        return turns.tool_calls(self.classified, self.spans, self.generations)

    def staged(self) -> "TranscriptModel":
        """Write generations, turns and tool calls once, for jobs that read them several times."""
        self.__dict__["generations"] = materialize(self.generations)
        self.__dict__["turns"], self.__dict__["tool_calls"] = together(
            self.lines.sparkSession, lambda: materialize(self.turns), lambda: materialize(self.tool_calls))
        return self

    @cached_property
    def main_turns(self) -> DataFrame:
        return self.turns.filter(F.col("agent_id").isNull())

    @cached_property
    def main_generations(self) -> DataFrame:
        return self.generations.filter(F.col("agent_id").isNull())

    @cached_property
    def main_tool_calls(self) -> DataFrame:
        return self.tool_calls.filter(F.col("agent_id").isNull())

    @cached_property
    def main_parsed(self) -> DataFrame:
        return self.parsed.filter(F.col("agent_id").isNull())


class EventModel:
    """Hook events of one store: parsed, typed, flagged, lifecycle."""

    def __init__(self, events: DataFrame, namespace: str = config.DEFAULT_NAMESPACE,
                 chunk_seconds: int = config.EVENT_CHUNK_SECONDS):
        self.raw = events
        self.namespace = namespace
        self.chunk_seconds = chunk_seconds

    @classmethod
    def load(cls, spark: SparkSession, root: str, **kw) -> "EventModel":
        return cls(tables.hook_events(spark, root), **kw)

    @classmethod
    def from_events(cls, typed: DataFrame, **kw) -> "EventModel":
        """Model over events that are already distinct and typed (see ``hook_events.typed``)."""
        m = cls(typed, **kw)
        m.__dict__["events"] = typed
        return m

    @cached_property
    def parsed(self) -> DataFrame:
        return hook_events.parse(self.raw)

    @cached_property
    def events(self) -> DataFrame:
        return hook_events.typed(self.parsed)

    def staged(self) -> "EventModel":
        """Parse the events once, for jobs that read them several times."""
        self.__dict__["events"] = hook_events.typed(materialize(self.parsed.select(*hook_events.TYPED_COLUMNS, "response_agent_id", "reject_reason")))
        return self

    @cached_property
    def flagged(self) -> DataFrame:
        return materialize(lifecycle.with_flags(self.events, self.namespace))

    @cached_property
    def lifecycle(self) -> DataFrame:
        return materialize(lifecycle.turn_lifecycle(self.flagged, self.chunk_seconds))

    @cached_property
    def turned(self) -> DataFrame:
        return lifecycle.event_turns(self.flagged, self.chunk_seconds)
