"""Transcript lines: de-duplicate, number and parse.

Input rows (``session_id, file_path, byte_pos, raw, ingested_at``) are lines
as a collector received them: blank lines, repeats, cut last lines that were
later finished at the same position, malformed and non-object JSON.

``index_lines`` numbers the usable lines of each file: blank lines do not
count, a position keeps its longest text, and ``line_no`` is the 0-based rank
by ``byte_pos`` within the file.  ``parse_lines`` adds the parsed VARIANT and
the top-level fields every later operator needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traceframe import config
from traceframe.functions import json as J
from traceframe.operators.ordered import chunk_of, row_number_chunked, value_chunk

BLANK = f"^{config.WS}*$"
AGENT_FILE = r"(?:^|/)agent-([^/]*)\.jsonl$"


def agent_id_of(file_path) -> F.Column:
    """Subagent id from a file name ``agent-<id>.jsonl``; NULL for main files."""
    c = F.col(file_path) if isinstance(file_path, str) else file_path
    return F.nullif(F.regexp_extract(c, AGENT_FILE, 1), F.lit(""))


def index_lines(lines: DataFrame, chunk_bytes: int = config.LINE_CHUNK_BYTES) -> DataFrame:
    """Number the non-blank lines of each file.

    Returns ``session_id, agent_id, file_path, byte_pos, line_no, raw,
    first_ingested_at``.  One shuffle on ``(file_path, byte range)`` serves the
    de-duplication and the numbering, so one growing file is spread over many
    tasks.
    """
    chunk = "__bchunk"
    nb = (lines.filter(~F.col("raw").rlike(BLANK))
          .withColumn(chunk, chunk_of(["file_path"], value_chunk("byte_pos", chunk_bytes)))
          .repartition(chunk))
    best = (nb.groupBy(chunk, "byte_pos")
            .agg(F.max(F.struct(F.length("raw").alias("n"), F.col("raw"), F.col("session_id"))).alias("b"),
                 F.min("ingested_at").alias("first_ingested_at"))
            .select(F.col(chunk)["file_path"].alias("file_path"), chunk, "byte_pos", "first_ingested_at",
                    F.col("b.raw").alias("raw"), F.col("b.session_id").alias("session_id")))
    numbered = row_number_chunked(best, ["file_path"], ["byte_pos"], chunk, "__rn")
    return numbered.select(
        "session_id", agent_id_of("file_path").alias("agent_id"), "file_path", "byte_pos",
        (F.col("__rn") - 1).alias("line_no"), "raw", "first_ingested_at")


def parse_lines(indexed: DataFrame) -> DataFrame:
    """Add ``v`` (VARIANT or NULL), ``valid``, ``msg_type``, ``ts`` and the JSON kind of ``raw``."""
    J.accept_repeated_keys(indexed.sparkSession)
    v = J.parse_json_strict("raw")
    d = indexed.withColumn("v", v)
    valid = J.is_json_object_text(F.col("raw"), F.col("v"))
    return (d.withColumn("valid", valid)
            .withColumn("msg_type", F.when(F.col("valid"), J.string_at(F.col("v"), "$.type")))
            .withColumn("ts", F.when(F.col("valid"), J.iso_timestamp(J.string_at(F.col("v"), "$.timestamp")))))


def ingest(lines: DataFrame, chunk_bytes: int = config.LINE_CHUNK_BYTES) -> DataFrame:
    """Indexed and parsed lines in the published shape (no VARIANT column)."""
    p = parse_lines(index_lines(lines, chunk_bytes))
    return p.select("session_id", "agent_id", "file_path", "line_no", "raw", "valid", "msg_type", "ts")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Numbered lines that are not JSON objects, with reason ``malformed`` or ``not_object``."""
    bad = parsed.filter(~F.col("valid"))
    reason = F.when(F.col("v").isNull(), F.lit("malformed")).otherwise(F.lit("not_object"))
    return bad.select("session_id", "file_path", "line_no", "raw", reason.alias("reason"))


def end_lines(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file: last line index (-1 without counted lines), line count and invalid count."""
    files = lines.groupBy("file_path").agg(F.min("session_id").alias("session_id"))
    stats = parsed.groupBy("file_path").agg(
        F.max("line_no").alias("end_line"), F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(~F.col("valid"), 1).otherwise(0)).alias("n_invalid"))
    out = files.join(stats, "file_path", "left")
    return out.select(
        "file_path", "session_id",
        F.coalesce("end_line", F.lit(-1)).cast("bigint").alias("end_line"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_invalid", F.lit(0)).cast("bigint").alias("n_invalid"))


def read_jsonl_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read transcript JSONL files as ``transcript_lines`` rows.

    ``session_id`` is taken from the path (``<session>.jsonl`` or
    ``<session>/subagents/agent-<id>.jsonl``).  The text source exposes no
    line offsets, so ``byte_pos`` is the start of the file split plus the row
    number inside it: unique and increasing along the file.
    """
    df = (spark.read.option("lineSep", "\n").text(paths)
          .select(F.col("value").alias("raw"),
                  F.col("_metadata.file_path").alias("file_path"),
                  F.col("_metadata.file_block_start").alias("block_start"),
                  F.col("_metadata.file_modification_time").alias("ingested_at"),
                  F.monotonically_increasing_id().alias("mid")))
    from pyspark.sql import Window
    w = Window.partitionBy("file_path", "block_start")
    df = df.withColumn("byte_pos", F.col("block_start") + F.col("mid") - F.min("mid").over(w))
    # The path column is URL-encoded, but a plus sign in it stands for itself.
    path = F.url_decode(F.replace(F.regexp_replace("file_path", "^file:(//)?", ""), F.lit("+"), F.lit("%2B")))
    sess = F.coalesce(
        F.nullif(F.regexp_extract(path, r"([^/]+)/subagents/agent-[^/]*\.jsonl$", 1), F.lit("")),
        F.regexp_extract(path, r"([^/]+)\.jsonl$", 1))
    return df.select(sess.alias("session_id"), path.alias("file_path"), "byte_pos", "raw", "ingested_at")
