"""Reading JSON feed lines with Spark's JSON parser.

One ``from_json`` call per line parses the known fields as VARIANT values, so
the kind each value had in the text (integer, number, string, ...) is known
and a value of the wrong kind can be refused instead of silently converted.
The bare token ``NaN`` is accepted as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schemas import FEED_FIELDS

# Options of Spark's JSON parser that keep it to standard JSON (plus NaN).
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Text of a line holding one JSON object: braces at both ends, white space around.
OBJECT_TEXT = r"(?s)^\s*\{.*\}\s*$"
_ONE_BRACE = r"^[^}]*+\}\s*$"
_END_MARK = "end of line"


def is_blank(body: str | Column) -> Column:
    """True for an empty line or one of white space only."""
    body = F.col(body) if isinstance(body, str) else body
    return body.rlike(r"^\s*$")


def _variant_schema(fields) -> str:
    cols = ", ".join(f"`{name}` VARIANT" for name, _ in fields)
    return f"{cols}, `_corrupt_record` STRING"


def parse_object_fields(body: str | Column, fields=FEED_FIELDS) -> Column:
    """Struct of the named fields as VARIANT, plus ``_corrupt_record``."""
    body = F.col(body) if isinstance(body, str) else body
    return F.from_json(body, _variant_schema(fields), JSON_OPTIONS)


def is_json_object(body: Column, parsed: Column) -> Column:
    """True when the line holds exactly one JSON object."""
    return (
        parsed.isNotNull()
        & parsed["_corrupt_record"].isNull()
        & body.rlike(OBJECT_TEXT)
        & holds_one_value(body)
    )


def holds_one_value(body: Column) -> Column:
    """Whether nothing follows the JSON object that the line begins with.

    That is so if the line's only closing brace ends it, as in most lines.
    Others are read as an array before an end mark, which must then be the
    second of two elements.
    """
    marked = F.from_json(F.concat(F.lit("["), body, F.lit(f',"{_END_MARK}"]')), "ARRAY<VARIANT>", JSON_OPTIONS)
    ends = (F.size(marked) == 2) & (F.try_variant_get(F.get(marked, F.lit(1)), "$", "string") == _END_MARK)
    return F.when(body.rlike(_ONE_BRACE), F.lit(True)).otherwise(F.coalesce(ends, F.lit(False)))


def _typed_value(value: Column, spark_type: str) -> tuple[Column, Column]:
    """The value as ``spark_type`` when its JSON kind fits, and a wrong-kind flag."""
    kind = F.schema_of_variant(value)
    if spark_type == "bigint":
        fits = kind.isin(*_INTEGER_TYPES)
    elif spark_type == "double":
        fits = kind.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    elif spark_type == "boolean":
        fits = kind == "BOOLEAN"
    else:
        fits = kind == "STRING"
    present = value.isNotNull() & (kind != "VOID")
    typed = F.when(present & fits, F.try_variant_get(value, "$", spark_type))
    if spark_type == "double":
        # Of the tokens that are no JSON numbers only NaN is accepted.
        infinite = F.coalesce(F.abs(typed) == float("inf"), F.lit(False))
        return F.when(~infinite, typed), present & (~fits | infinite)
    return typed, present & ~fits


def typed_feed_columns(body: Column, parsed: Column, fields=FEED_FIELDS) -> list[Column]:
    """Typed field columns, ``_corrupt_record`` and ``is_object`` from a parsed line.

    ``parsed`` is :func:`parse_object_fields` of ``body``, projected once
    beforehand so each line is parsed once. A line that is not one JSON
    object gives NULL fields and keeps the line in ``_corrupt_record``; so
    does an object with a value of the wrong kind, whose field is then NULL.
    Missing keys and JSON nulls give NULL.
    """
    is_object = is_json_object(body, parsed)
    values, any_wrong = [], F.lit(False)
    for name, spark_type in fields:
        typed, bad = _typed_value(parsed[name], spark_type)
        values.append(F.when(is_object, typed).alias(name))
        any_wrong = any_wrong | F.coalesce(bad, F.lit(False))
    corrupt = F.when(~is_object | any_wrong, body)
    return values + [corrupt.alias("_corrupt_record"), is_object.alias("is_object")]


def value_kind(value: Column, raw_text: Column) -> Column:
    """JSON kind of a VARIANT value: integer, number, string, boolean, null, object or array.

    ``raw_text`` is the value as Spark's parser renders it as text; it tells a
    number written with a fraction (``1.0``) from an integer.
    """
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "VOID", "null")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.isin(*_INTEGER_TYPES), "integer")
        .when(kind.startswith("DECIMAL") & kind.endswith(",0)") & ~raw_text.rlike("[.eE]"), "integer")
        .otherwise("number")
    )


def parse_object_map(body: str | Column) -> Column:
    """The top-level keys of a JSON object line as a MAP of VARIANT values; NULL if not an object."""
    body = F.col(body) if isinstance(body, str) else body
    return F.from_json(body, "MAP<STRING, VARIANT>", JSON_OPTIONS)


def object_entries(body: str | Column, as_variant: Column | None = None) -> Column:
    """Array of distinct (key, kind) structs of the top-level keys of a JSON object line.

    ``as_variant`` is :func:`parse_object_map` of ``body`` when the caller
    already has it; the line's numbers are read once more as text to tell
    ``1.0`` from ``1``.
    """
    body = F.col(body) if isinstance(body, str) else body
    if as_variant is None:
        as_variant = parse_object_map(body)
    as_text = F.from_json(body, "MAP<STRING, STRING>", JSON_OPTIONS)
    pairs = F.arrays_zip(F.map_entries(as_variant).alias("v"), F.map_entries(as_text).alias("t"))
    entries = F.transform(
        pairs,
        lambda p: F.struct(
            p["v"]["key"].alias("key"),
            value_kind(p["v"]["value"], p["t"]["value"]).alias("kind"),
        ),
    )
    return F.array_distinct(entries)
