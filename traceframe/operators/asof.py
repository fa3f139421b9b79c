"""As-of matches between two time-ordered tables of the same session.

"The latest row of B at or before each row of A" (or the first at or after)
is a union of both tables into one order per session followed by an ordered
carry (:func:`traceframe.operators.ordered.carry_last`).  Unlike a range
join on the session key it never pairs all rows of a busy session with each
other, and it stays parallel because the carry works in time chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traceframe import config
from traceframe.operators.ordered import carry_last

_O, _SIDE, _TIE, _P = "__asof_o", "__asof_side", "__asof_tie", "__asof_p"


def asof_match(probes: DataFrame, probe_ts: Column, rows: DataFrame, row_ts: Column, keys: Sequence[str],
               payload: Column, out: str, direction: str = "backward", row_tie: Column | None = None,
               chunk_seconds: int = config.EVENT_CHUNK_SECONDS) -> DataFrame:
    """Add ``out`` to ``probes``: ``payload`` of the matched row of ``rows`` (NULL if none).

    ``backward`` matches the latest row with ``row_ts <= probe_ts``,
    ``forward`` the earliest with ``row_ts >= probe_ts``; a row at exactly
    the probe time matches.  Rows at the same time are ordered by the
    numeric ``row_tie`` (the larger wins backward, the smaller forward).
    Probes with a NULL time match nothing.
    """
    keys = list(keys)
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    sign = 1 if direction == "backward" else -1
    tie = F.lit(0).cast("bigint") if row_tie is None else row_tie.cast("bigint")
    r = rows.select(*keys, (F.unix_micros(row_ts) * F.lit(sign)).alias(_O), F.lit(0).alias(_SIDE),
                    (tie * F.lit(sign)).alias(_TIE), payload.alias(_P)).filter(F.col(_O).isNotNull())
    ptype = r.schema[_P].dataType
    timed = probe_ts.isNotNull()
    p = probes.filter(timed).withColumns({_O: F.unix_micros(probe_ts) * F.lit(sign), _SIDE: F.lit(1),
                                          _TIE: F.lit(None).cast("bigint"), _P: F.lit(None).cast(ptype)})
    u = p.unionByName(r, allowMissingColumns=True)
    chunk = F.floor(F.col(_O) / F.lit(chunk_seconds * 1_000_000))
    c = carry_last(u, keys, [_O, _SIDE, _TIE], chunk, {out: F.when(F.col(_SIDE) == 0, F.col(_P))})
    matched = c.filter(F.col(_SIDE) == 1).drop(_O, _SIDE, _TIE, _P)
    untimed = probes.filter(~timed | timed.isNull()).withColumn(out, F.lit(None).cast(ptype))
    return matched.unionByName(untimed)
