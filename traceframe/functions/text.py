"""Scalar ``Column -> Column`` functions on text, ids and numbers.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from traceframe import config


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def strip_model_suffix(model: str | Column) -> Column:
    """Remove a final ``-`` plus exactly eight ASCII digits at the very end.

    ``\\z`` anchors at the true end: ``$`` would also match before a final
    newline, and a model name ending in a newline must stay as it is.
    """
    return F.regexp_replace(_c(model), r"-[0-9]{8}\z", "")


def truncate(text: str | Column, n: int = config.MAX_TEXT_CHARS) -> Column:
    """Cut ``text`` to ``n`` code points plus a marker stating how many were cut."""
    t = _c(text)
    ln = F.char_length(t)
    head, tail = config.TRUNCATION_MARKER_FMT.split("{n}")
    cut = F.concat(F.substring(t, 1, n), F.lit(head), (ln - F.lit(n)).cast("string"), F.lit(tail))
    return F.when(ln > F.lit(n), cut).otherwise(t)


def was_truncated(text: str | Column, n: int = config.MAX_TEXT_CHARS) -> Column:
    return F.char_length(_c(text)) > F.lit(n)


def trim_ws(s: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's ``trim`` only strips spaces)."""
    return F.regexp_replace(_c(s), f"^{config.WS}+|{config.WS}+$", "")


def feedback_command_pattern(namespace: str = config.DEFAULT_NAMESPACE) -> str:
    """Regular expression of a feedback or journey slash command at the start of a prompt."""
    ns = re.escape(namespace) if namespace else ""
    prefix = f"(?:{ns}:)?" if ns else ""
    return f"^{config.WS}*/{prefix}(feedback|journey)(?:{config.WS}|\\z)"


def is_feedback_command(prompt: str | Column, namespace: str = config.DEFAULT_NAMESPACE) -> Column:
    """True if ``prompt`` starts with ``/feedback`` or ``/journey`` (optionally namespaced)."""
    p = _c(prompt)
    return F.coalesce(p.rlike(feedback_command_pattern(namespace)), F.lit(False))


def feedback_command_name(prompt: str | Column, namespace: str = config.DEFAULT_NAMESPACE) -> Column:
    """``feedback`` or ``journey`` for a feedback command, else NULL."""
    p = _c(prompt)
    return F.when(is_feedback_command(p, namespace),
                  F.regexp_extract(p, feedback_command_pattern(namespace), 1))


def parse_feedback_args(args: str | Column) -> Column:
    """Parse feedback arguments into ``struct<direction, comment, error>``.

    The text is trimmed; its first token must be ``up`` or ``down`` in any
    case.  The rest, trimmed, is the comment (inner white space and line breaks
    kept).  Errors: ``missing direction`` and ``unknown direction '<token>'``.
    """
    s = trim_ws(F.coalesce(_c(args), F.lit("")))
    token = F.regexp_extract(s, f"^({config.NOT_WS}+)", 1)
    rest = F.regexp_extract(s, f"(?s)^{config.NOT_WS}+{config.WS}+(.*)$", 1)
    low = F.lower(token)
    ok = low.isin("up", "down")
    error = (F.when(s == "", F.lit("missing direction"))
             .when(~ok, F.concat(F.lit("unknown direction '"), token, F.lit("'"))))
    comment = F.nullif(trim_ws(rest), F.lit(""))
    return F.struct(
        F.when(error.isNull(), low).alias("direction"),
        F.when(error.isNull(), comment).alias("comment"),
        error.alias("error"),
    )


def direction_value(direction: str | Column) -> Column:
    """+1 for ``up``, -1 for ``down``."""
    d = _c(direction)
    return F.when(d == "up", F.lit(1)).when(d == "down", F.lit(-1))


def uuid_from_text(text: str | Column) -> Column:
    """First 16 bytes of SHA-256 of the UTF-8 text, as 8-4-4-4-12 lower-case hex."""
    h = F.substring(F.sha2(_c(text), 256), 1, 32)
    return F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


def score_id(target_id: str | Column, name: str | Column) -> Column:
    """Deterministic score id of a target and a score name (``target:name``)."""
    return uuid_from_text(F.concat(_c(target_id), F.lit(":"), _c(name)))


def trace_id(session_id: str | Column, turn_ref: str | Column) -> Column:
    """Deterministic trace id of a turn: the same turn always gets the same id."""
    return uuid_from_text(F.concat(F.lit("trace:"), _c(session_id), F.lit(":"), _c(turn_ref).cast("string")))


def observation_id(trace: str | Column, kind: str, *parts: str | Column) -> Column:
    """Deterministic id of an observation below a trace."""
    cols = [F.lit("obs"), _c(trace), F.lit(kind), *[_c(p).cast("string") for p in parts]]
    return uuid_from_text(F.concat_ws(":", *cols))


def basename(path: str | Column) -> Column:
    """Part after the last ``/``; the whole path without one; ``''`` if it ends with ``/``."""
    return F.substring_index(_c(path), "/", -1)


def nonempty(s: str | Column) -> Column:
    """``s`` unless it is NULL or empty."""
    return F.nullif(_c(s), F.lit(""))


def default_mask(s: str | Column) -> Column:
    """Replace ``/home/<name>`` (up to the next ``/`` or white space) by ``/home/<user>``."""
    return F.regexp_replace(_c(s), f"/home/[^/\\s{config.WS[1:-1]}]+", "/home/<user>")


def sample_fraction(key: str | Column) -> Column:
    """Fixed pseudo-random number in [0, 1) derived from ``key`` alone."""
    h = F.conv(F.substring(F.sha2(_c(key).cast("string"), 256), 1, 8), 16, 10).cast("double")
    return h / F.lit(4294967296.0)
