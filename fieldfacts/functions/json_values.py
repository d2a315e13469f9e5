"""Polymorphic answer values.

An answer's ``value`` is JSON text: a string, a number, a list or a list of matrix
instances. Parsing to a variant keeps the JSON type, so the string "1" and the
number 1 stay different, and ``to_json`` gives a canonical text to compare.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON integer grammar: the only numbers that match an option by value.
_INTEGER = r"^\s*-?(0|[1-9][0-9]*)\s*$"


# The parser's own extensions to JSON, all off.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def whole_json(text: Column, kind: str) -> Column:
    """``text`` parsed as ``kind``, or NULL unless it is one JSON value with nothing after it.

    The parser stops after the first value of a text. Inside brackets the rest is either
    malformed or a further element.
    """
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>", STRICT)
    return F.when(F.size(found) == 1, F.get(found, F.lit(0)))


def parsed(text: Column) -> Column:
    """JSON text as a variant; NULL when the text is not JSON."""
    return F.try_parse_json(text)


def canonical(text: Column) -> Column:
    """Compact canonical JSON text, for exact value comparison."""
    return F.to_json(F.try_parse_json(text))


def is_json_string(text: Column) -> Column:
    return F.schema_of_variant(F.try_parse_json(text)) == F.lit("STRING")


def is_json_integer(text: Column) -> Column:
    return text.rlike(_INTEGER) & F.try_parse_json(text).isNotNull()


def is_json_list(text: Column) -> Column:
    return F.schema_of_variant(F.try_parse_json(text)).startswith("ARRAY")


def display_text(variant: Column, raw_text: Column) -> Column:
    """How an answer is shown: strings unquoted, anything else as its JSON text.

    Numbers keep the text they were written with (``9.0`` stays ``9.0``), so the
    text comes from ``raw_text``; the variant only tells the JSON type.
    """
    kind = F.schema_of_variant(variant)
    return (F.when(variant.isNull(), F.lit(None).cast("string"))
             .when(kind == F.lit("STRING"), F.try_variant_get(variant, "$", "string"))
             .when(F.is_variant_null(variant), F.lit("null"))
             .otherwise(F.trim(raw_text)))


def json_text(variant: Column, raw_text: Column) -> Column:
    """Compact JSON text of a value: a string quoted, anything else as written."""
    kind = F.schema_of_variant(variant)
    return (F.when(variant.isNull(), F.lit(None).cast("string"))
             .when(kind == F.lit("STRING"), F.to_json(variant))
             .when(F.is_variant_null(variant), F.lit("null"))
             .otherwise(F.trim(raw_text)))


def list_elements(variant: Column, raw_text: Column) -> Column:
    """Elements of a JSON list as ``struct<v variant, t string>`` (value and its text)."""
    vs = F.try_variant_get(variant, "$", "array<variant>")
    ts = F.from_json(raw_text, "array<string>")
    return F.transform(vs, lambda e, i: F.struct(e.alias("v"), F.get(ts, i).alias("t")))


def decoded_text(variant: Column, raw_text: Column | None = None) -> Column:
    """A JSON text field decoded: the string itself, NULL for JSON null, else its JSON text.

    With ``raw_text`` other values keep the text they were written with;
    without it they are rendered from the variant.
    """
    kind = F.schema_of_variant(variant)
    other = F.to_json(variant) if raw_text is None else F.trim(raw_text)
    return (F.when(variant.isNull() | F.is_variant_null(variant), F.lit(None).cast("string"))
             .when(kind == F.lit("STRING"), F.try_variant_get(variant, "$", "string"))
             .otherwise(other))
