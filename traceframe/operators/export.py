"""Export records: trace/generation/tool records, names, size caps, sampling, masking, media.

These operators shape turns, generations and tool calls into the records a
tracing backend receives.  All of them are column expressions over one row,
except the media table (an explode) and the emission order (a ranked scan).
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from traceframe import config
from traceframe.functions import json as J
from traceframe.functions import text as T
from traceframe.operators.ordered import row_number_chunked, value_chunk


def tool_list(blocks: str | Column = "blocks") -> Column:
    """``[{name, id}]`` of the tool-use blocks in block order."""
    b = F.col(blocks) if isinstance(blocks, str) else blocks
    return F.transform(F.filter(b, lambda x: x["btype"] == "tool_use"),
                       lambda x: F.struct(x["tool_name"].alias("name"), x["tool_id"].alias("id")))


def generation_output(gens: DataFrame, n: int = config.MAX_TEXT_CHARS) -> Column:
    """JSON output record: role, cut text, cut thinking if any, tool calls if any.

    ``to_json`` drops NULL fields, which gives the optional keys.
    """
    tools = tool_list()
    return F.to_json(F.struct(
        F.lit("assistant").alias("role"),
        T.truncate("text", n).alias("text"),
        T.truncate("thinking", n).alias("thinking"),
        F.when(F.size(tools) > 0, tools).alias("tool_calls")))


def generation_metadata_cols() -> dict[str, Column]:
    """Metadata fields of a generation record."""
    return {
        "stop_reason": F.coalesce(F.col("stop_reason"), F.lit("")),
        "ended": F.col("end_ts"),
        "has_thinking": F.when(F.col("thinking").isNotNull(), F.lit("true")).otherwise(F.lit("false")),
        "cache_read": F.nullif(F.col("cache_read"), F.lit(0)),
        "cache_creation": F.nullif(F.col("cache_creation"), F.lit(0)),
    }


def generation_metadata_json() -> Column:
    return F.to_json(F.struct(*[c.alias(k) for k, c in generation_metadata_cols().items()]))


def usage_details() -> dict[str, Column]:
    """Input, output and total tokens, each only where positive."""
    i, o = F.col("input_tokens"), F.col("output_tokens")
    pos_i, pos_o = F.coalesce(i > 0, F.lit(False)), F.coalesce(o > 0, F.lit(False))
    return {"input": F.when(pos_i, i), "output": F.when(pos_o, o),
            "total": F.when(pos_i | pos_o, F.coalesce(i, F.lit(0)) + F.coalesce(o, F.lit(0)))}


def generation_name(prefix: str = config.DEFAULT_PREFIX) -> Column:
    """Display name of a generation: its place among the turn's model calls, if there are several."""
    nth = F.concat(F.lit("LLM Call "), F.col("call_index").cast("string"), F.lit("/"), F.col("call_total").cast("string"))
    return F.when(F.col("call_total") > 1, nth).otherwise(F.lit(f"{prefix} Response"))


def tool_name() -> Column:
    """Display name of a tool call."""
    return F.concat(F.lit("Tool: "), F.coalesce("name", F.lit("")))


def observation_names(turns: DataFrame, gens: DataFrame, calls: DataFrame,
                      prefix: str = config.DEFAULT_PREFIX) -> DataFrame:
    """``session_id, turn_key, kind, pos, name`` of trace, generation and tool records."""
    return _named_records(turns, gens, calls, prefix).drop("call_index", "tool_pos")


def _named_records(turns: DataFrame, gens: DataFrame, calls: DataFrame, prefix: str) -> DataFrame:
    """Records of :func:`observation_names` with the model call they belong to and a tool's place in it."""
    none = F.lit(0)
    tr = turns.select("session_id", "turn_key", F.lit("trace").alias("kind"), F.lit(0).alias("pos"),
                      F.concat(F.lit(f"{prefix} - Turn "), F.col("turn_number").cast("string")).alias("name"), none.alias("call_index"),
                      none.alias("tool_pos"))
    ge = gens.select("session_id", "turn_key", F.lit("generation").alias("kind"),
                     F.col("call_index").cast("int").alias("pos"), generation_name(prefix).alias("name"), "call_index",
                     none.alias("tool_pos"))
    to = calls.select("session_id", "turn_key", F.lit("tool").alias("kind"),
                      (F.col("call_index") * 1000 + F.col("pos")).cast("int").alias("pos"),
                      tool_name().alias("name"), "call_index",
                      F.col("pos").alias("tool_pos"))
    return tr.unionByName(ge).unionByName(to)


def emission_order(turns: DataFrame, gens: DataFrame, calls: DataFrame,
                   chunk_lines: int = config.LINE_CHUNK_LINES) -> DataFrame:
    """Rank records per session: by turn, trace first, each generation followed by its tools."""
    d = _named_records(turns, gens, calls, config.DEFAULT_PREFIX).withColumn("is_tool", F.col("kind") == "tool")
    d = row_number_chunked(d, ["session_id"], ["turn_key", "call_index", "is_tool", "tool_pos"],
                           value_chunk("turn_key", chunk_lines), "rank")
    return d.select("session_id", "turn_key", "kind", "pos", "rank")


def _lit_json(s: Column) -> Column:
    return F.coalesce(J.json_string_literal(s), F.lit("null"))


def cap_record_size(records: DataFrame, limit: int = config.MAX_RECORD_BYTES) -> DataFrame:
    """Replace the largest fields of records over ``limit`` bytes by a marker.

    ``records`` has string columns ``input`` (plain text), ``output`` and
    ``metadata`` (JSON texts).  The record is the JSON object of the three;
    fields are visited by decreasing own JSON size and replaced while the
    running size is over the limit.  Adds ``capped_fields`` and ``size_bytes``
    (the size with the markers in place).
    """
    parts = {"input": _lit_json(F.col("input")), "output": F.coalesce("output", F.lit("null")),
             "metadata": F.coalesce("metadata", F.lit("null"))}

    def record(p: dict[str, Column]) -> Column:
        return F.concat(F.lit('{"input":'), p["input"], F.lit(',"output":'), p["output"],
                        F.lit(',"metadata":'), p["metadata"], F.lit("}"))

    size = F.octet_length(record(parts))
    fields = F.array(*[F.struct((-F.octet_length(parts[n])).alias("neg"), F.lit(i).alias("i"), F.lit(n).alias("name"),
                                F.octet_length(parts[n]).alias("size"))
                       for i, n in enumerate(("input", "output", "metadata"))])
    init = F.struct(size.cast("bigint").alias("size"), F.array().cast("array<string>").alias("names"))

    def step(acc, f):
        over = acc["size"] > F.lit(limit)
        return F.struct(F.when(over, acc["size"] - f["size"]).otherwise(acc["size"]).alias("size"),
                        F.when(over, F.concat(acc["names"], F.array(f["name"]))).otherwise(acc["names"]).alias("names"))

    capped = F.aggregate(F.array_sort(fields), init, step)["names"]
    d = records.withColumn("capped_fields", capped)
    marker = F.lit(config.SIZE_CAP_MARKER)
    out = {n: F.when(F.array_contains("capped_fields", n), marker).otherwise(F.col(n)) for n in parts}
    d = d.withColumns(out)
    final = {"input": _lit_json(F.col("input")),
             "output": F.when(F.array_contains("capped_fields", "output"), _lit_json(F.col("output")))
             .otherwise(F.coalesce("output", F.lit("null"))),
             "metadata": F.when(F.array_contains("capped_fields", "metadata"), _lit_json(F.col("metadata")))
             .otherwise(F.coalesce("metadata", F.lit("null")))}
    return d.withColumn("size_bytes", F.octet_length(record(final)).cast("bigint"))


def sample_traces(records: DataFrame, rate: float | None, key: Column) -> DataFrame:
    """Keep every record of a kept trace; a trace is kept by a fixed function of its key.

    ``rate`` NULL, NaN, below 0 or above 1 keeps all; 0 keeps none.
    """
    if rate is None or rate != rate or rate < 0 or rate > 1:
        return records
    if rate == 0:
        return records.filter(F.lit(False))
    return records.filter(T.sample_fraction(key) < F.lit(float(rate)))


def mask_columns(df: DataFrame, cols: tuple[str, ...] = ("input", "output"),
                 mask: Callable[[Column], Column] | None = None,
                 py_mask: Callable[[str], str] | None = None) -> DataFrame:
    """Apply a mask to ``cols`` (``<col>_out``); NULL stays NULL.

    ``mask`` is a column function (runs in the JVM); ``py_mask`` a Python
    function on text, applied in Arrow batches: when it raises on a record,
    every masked field of that record becomes the failure marker.
    """
    if py_mask is None:
        m = mask or T.default_mask
        return df.withColumns({f"{c}_out": m(F.col(c)) for c in cols})
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    schema = Ty.StructType([Ty.StructField(f"{c}_out", Ty.StringType()) for c in cols])

    def _apply(*series):
        rows = []
        for values in zip(*series):
            try:
                rows.append([None if v is None else py_mask(v) for v in values])
            except Exception:
                rows.append([config.MASK_FAILED_MARKER] * len(values))
        return pd.DataFrame(rows, columns=[f"{c}_out" for c in cols])

    _apply.__annotations__ = {"series": pd.Series, "return": pd.DataFrame}
    _apply = pandas_udf(_apply, schema)

    out = _apply(*[F.col(c) for c in cols])
    return df.withColumn("__masked", out).withColumns({f"{c}_out": F.col(f"__masked.{c}_out") for c in cols}) \
        .drop("__masked")


DATA_URI = r"(?s)^data:([^;,]+);base64,(.*)$"


def media_values(values: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows whose whole text is a base64 data URI, with ``content_type, n_bytes, sha256``.

    Characters outside the base64 alphabet are ignored; a final group of one
    character carries no byte, of two or three characters one or two bytes.
    """
    t = F.col(text_col)
    m = values.filter(t.rlike(DATA_URI))
    return m.select("*", *[c.alias(k) for k, c in _media_columns(t).items()])


def _media_columns(t: Column) -> dict[str, Column]:
    """Content type, size and digest of the bytes in a base64 data URI."""
    payload = F.regexp_replace(F.regexp_extract(t, DATA_URI, 2), "[^A-Za-z0-9+/]", "")
    n = F.length(payload)
    usable = F.substring(payload, F.lit(1), n - F.when(n % 4 == 1, 1).otherwise(0))
    un = F.length(usable)
    pad = F.repeat(F.lit("="), (F.lit(4) - un % 4) % 4)
    decoded = F.unbase64(F.concat(usable, pad))
    nbytes = (F.floor(n / 4) * 3 + F.when(n % 4 == 2, 1).when(n % 4 == 3, 2).otherwise(0)).cast("bigint")
    return {"content_type": F.regexp_extract(t, DATA_URI, 1), "n_bytes": nbytes,
            "sha256": F.base64(F.unhex(F.sha2(decoded, 256)))}


def media_reference(content_type: Column, sha256: Column) -> Column:
    """Token that replaces an embedded data URI in an exported record."""
    return F.concat(F.lit("[media "), content_type, F.lit(" sha256="), sha256, F.lit("]"))


def without_media(text: str | Column) -> Column:
    """``text``, or the media reference token where it is one whole base64 data URI."""
    t = F.col(text) if isinstance(text, str) else text
    media = _media_columns(t)
    return F.when(t.rlike(DATA_URI), media_reference(media["content_type"], media["sha256"])).otherwise(t)


def replace_media(values: DataFrame, text_col: str = "text") -> DataFrame:
    """``values`` with every whole-text data URI replaced by its media reference token.

    Adds ``is_media``; the media rows themselves come from :func:`media_values`.
    """
    media = media_values(values, text_col).select(*values.columns, "content_type", "sha256")
    plain = values.filter(~F.coalesce(F.col(text_col).rlike(DATA_URI), F.lit(False)))
    swapped = media.withColumn(text_col, media_reference(F.col("content_type"), F.col("sha256")))
    return (swapped.drop("content_type", "sha256").withColumn("is_media", F.lit(True))
            .unionByName(plain.withColumn("is_media", F.lit(False))))


_LITERAL = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"', re.DOTALL)
_KEY_END = re.compile(r"[ \t\r\n]*:")
# An escape stands for one character, also a pair of surrogates.
_ESCAPE = re.compile(r"\\(?:u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|.)", re.DOTALL)


def cut_json_strings(text: str, n: int) -> str:
    """``text`` with every string value over ``n`` characters cut in place; all else stays as it is written.

    The text is searched for string literals, not parsed, so numbers, escapes
    and white space elsewhere keep every byte.
    """
    def cut(literal: re.Match) -> str:
        if literal.end() - literal.start() - 2 <= n or _KEY_END.match(text, literal.end()):
            return literal[0]
        body = literal[0][1:-1]
        more = len(body) - sum(len(e[0]) - 1 for e in _ESCAPE.finditer(body)) - n
        if more <= 0:
            return literal[0]
        end = n
        for escape in _ESCAPE.finditer(body):
            if escape.start() >= end:
                break
            end += len(escape[0]) - 1
        marker = json.dumps(config.TRUNCATION_MARKER_FMT.format(n=more))[1:-1]
        return f'"{body[:end]}{marker}"'

    return _LITERAL.sub(cut, text)


def truncate_json_strings(json_text: str | Column, n: int = config.MAX_TEXT_CHARS) -> Column:
    """JSON text with every string value, at any depth, cut to ``n`` code points; see :func:`cut_json_strings`.

    A JSON text of at most ``n`` characters cannot hold a longer string.  Spark
    runs a Python function on every row, so such texts are handed over as null.
    """
    @F.arrow_udf("string")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else cut_json_strings(t, n) for t in texts.to_pylist()], pa.string())

    t = F.col(json_text) if isinstance(json_text, str) else json_text
    return F.coalesce(compute(F.when(F.char_length(t) > F.lit(n), t)), t)
