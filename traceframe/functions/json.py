"""Column functions over JSON text and VARIANT values.

Transcript lines and hook payloads are free-form JSON whose fields may be
absent, JSON ``null`` or of an unexpected type.  They are parsed once into a
VARIANT and read with typed, failure-tolerant accessors; ``from_json`` with a
fixed schema would merge "absent" and "null", so it is not used.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_OBJECT_START = "^[ \\t\\r\\n]*\\{"

#: Strings of any length are read; Spark's other parser stops at 20 million characters.
_STRICT = {"maxStringLen": str(2**31 - 1), "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
_END = "end of text \x01"

# Numbers that lose digits when Spark copies JSON text: long decimals and exponents.
_ROUNDED = r"[:\[,][ \t\r\n]*-?(?:[0-9][0-9.]{15,}|[0-9.]+[eE][+-]?[0-9])"
# How each part of such a number is spelled in digits, as whole numbers are copied as they are: what the part looks
# like, its digits, and the part itself.  Only the first digit is a 9, so the spelling can always be told apart.
_SPELLING = [
    (r"(?<=[0-9])\.(?=[0-9])", "9170264835017264", "."),
    (r"(?<!\\u[0-9a-fA-F]{1,3})(?<=[0-9])e(?=[0-9+-])", "9280375146028375", "e"),
    (r"(?<!\\u[0-9a-fA-F]{1,3})(?<=[0-9])E(?=[0-9+-])", "9310486257031486", "E"),
    (r"(?<=9280375146028375|9310486257031486)\+", "9420517368042517", "+"),
    (r"(?<=9280375146028375|9310486257031486)-", "9530628471053628", "-"),
    (r"(?<=[:\[, \t\r\n-])(?=[0-9])", "9640731582064731", ""),
]


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def parse_json_strict(raw: str | Column) -> Column:
    """VARIANT of ``raw`` if it is one complete JSON value, else NULL.

    Spark's parser stops after the first value and ignores what follows.  The
    text is therefore read as the first element of an array with an end mark as
    its second, which is only reached if nothing but ``raw`` stands before it.
    """
    both = F.from_json(F.concat(F.lit("["), _c(raw), F.lit(f",{json.dumps(_END)}]")), "array<variant>", _STRICT)
    return F.when((F.size(both) == 2) & (F.try_variant_get(both[1], "$", "string") == _END), both[0])


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session parse objects that repeat a key; the last value counts, as JSON readers commonly have it."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_json_object_text(raw: str | Column, parsed: Column) -> Column:
    """True if ``raw`` (with VARIANT ``parsed``) is a JSON object."""
    return parsed.isNotNull() & _c(raw).rlike(_OBJECT_START)


def get(v: Column, path: str) -> Column:
    """Sub-VARIANT at ``path``; NULL if absent, a VARIANT null if JSON null."""
    return F.try_variant_get(v, path, "variant")


def is_present(v: Column, path: str) -> Column:
    """True if the key at ``path`` exists (a JSON null counts as present)."""
    return get(v, path).isNotNull()


def kind(v: Column, path: str = "$") -> Column:
    """JSON kind at ``path``: OBJECT, ARRAY, STRING, NUMBER, BOOLEAN, NULL, or NULL if absent."""
    x = get(v, path)
    s = F.schema_of_variant(x)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(F.try_variant_get(v, path, "array<variant>").isNotNull(), F.lit("ARRAY"))
            .when(s.startswith("OBJECT"), F.lit("OBJECT"))
            .when(s == "STRING", F.lit("STRING"))
            .when(s == "BOOLEAN", F.lit("BOOLEAN"))
            .when(s == "VOID", F.lit("NULL"))
            .when(s.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"), F.lit("NUMBER"))
            .otherwise(F.lit("OTHER")))


def string_at(v: Column, path: str) -> Column:
    """The value at ``path`` if it is a JSON string, else NULL."""
    return F.when(kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def text_at(v: Column, path: str) -> Column:
    """The value at ``path`` as text: strings as is, other scalars as their JSON text."""
    return F.try_variant_get(v, path, "string")


def number_at(v: Column, path: str) -> Column:
    """The value at ``path`` as BIGINT if it is a JSON number, else NULL."""
    return F.when(kind(v, path) == "NUMBER", F.try_variant_get(v, path, "double").cast("bigint"))


def long_at(v: Column, path: str) -> Column:
    """The value at ``path`` cast to BIGINT, NULL if absent or not convertible."""
    return F.try_variant_get(v, path, "bigint")


def array_at(v: Column, path: str) -> Column:
    """The value at ``path`` as ``array<variant>`` if it is an array, else NULL."""
    return F.try_variant_get(v, path, "array<variant>")


def json_text_at(raw: str | Column, path: str | Column, value_kind: Column | None = None) -> Column:
    """JSON text of the value at ``path`` of ``raw``, keys in written order.

    ``get_json_object`` returns a string value without its quotes; when
    ``value_kind`` (see :func:`kind`) says STRING, the value is quoted again so
    that the result is always JSON text; without a kind the text isn't searched.  Numbers keep all their digits.
    """
    r = _c(raw)
    p = F.lit(path) if isinstance(path, str) else path
    spelled = r
    for pattern, digits, _ in _SPELLING:
        spelled = F.regexp_replace(spelled, pattern, digits)
    exact = F.call_function("get_json_object", spelled, p)
    for _, digits, part in _SPELLING:
        exact = F.replace(exact, F.lit(digits), F.lit(part))
    val = F.when(r.rlike(_ROUNDED), exact).otherwise(F.call_function("get_json_object", r, p))
    if value_kind is None:
        return val
    return F.when(value_kind == "STRING", json_string_literal(val)).when(value_kind.isNotNull(), val)


def json_string_literal(s: Column) -> Column:
    """``s`` as a JSON string literal (quoted and escaped); NULL stays NULL."""
    j = F.to_json(F.array(s))
    return F.when(s.isNotNull(), F.substring(j, F.lit(2), F.length(j) - F.lit(2)))


def iso_timestamp(s: Column) -> Column:
    """ISO-8601 text to TIMESTAMP; NULL if unparsable or without a date."""
    return F.when(s.rlike(r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.try_to_timestamp(s))
