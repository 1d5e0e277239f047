"""Typed extraction of JSON message fields, evaluated inside the JVM.

Each message body is parsed once with ``from_json`` into variant-typed
fields; the variant keeps the JSON type of every value (a JSON ``3`` is an
integer, ``3.0`` a decimal, ``"3"`` a string), which lets each field be
accepted or rejected on its written type rather than on what a cast would
coerce it to.  Malformed bodies and bodies that are not a JSON object land in
the corrupt-record column, so "is an object" is known without a second parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT_COLUMN = "_corrupt_record"

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_KINDS = ("FLOAT", "DOUBLE")


def utf8_text(value: Column) -> Column:
    """Bytes read as UTF-8 text; invalid byte sequences become U+FFFD (only invalid bodies are rewritten)."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.make_valid_utf8(text))


def parse_object(text: Column, fields: list[str]) -> Column:
    """Parse JSON text into a struct of variant fields plus the corrupt-record column.

    The struct is NULL for empty input; ``_corrupt_record`` is set when the text
    is malformed or its top-level value is not an object.
    """
    schema = ", ".join(f"`{name}` variant" for name in fields) + f", {CORRUPT_COLUMN} string"
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(text, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN, **strict})


# JSON's insignificant whitespace.
JSON_WHITESPACE = " \t\n\r"


def is_object(parsed: Column, text: Column) -> Column:
    """True when ``parse_object`` saw a JSON object and nothing follows it.

    The parser stops after the first complete value, so text after the
    object is caught by requiring the body to end with the object's ``}``.
    A body with several ``}`` could still hold a second value; it must be one
    element of an array that is written around it.
    """
    ends_with_brace = F.rtrim(text, F.lit(JSON_WHITESPACE)).endswith("}")
    one_brace = F.length(text) - F.length(F.replace(text, F.lit("}"), F.lit(""))) == 1
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2, F.lit(False))
    return parsed.isNotNull() & parsed[CORRUPT_COLUMN].isNull() & ends_with_brace & F.when(one_brace, True).otherwise(alone)


def json_kind(v: Column) -> Column:
    """Spark's name for the JSON type of a variant value (STRING, BIGINT, DECIMAL(p,s), ...)."""
    return F.schema_of_variant(v)


def is_json_number(v: Column) -> Column:
    kind = json_kind(v)
    return kind.isin(*_INTEGER_KINDS, *_FLOAT_KINDS) | kind.startswith("DECIMAL")


def text_or_number(v: Column, body: Column, name: str) -> Column:
    """A JSON string as is, a JSON number as its text, anything else NULL.

    Variants keep a number's value but not how it was written (``7.0``, ``1e3``), so fractions and exponents are looked up in
    ``body`` behind the field's ``name``: the text that has this value.
    """
    text, kind = F.try_variant_get(v, "$", "string"), json_kind(v)
    written = F.regexp_extract_all(body, F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda x: x.try_cast("double") == F.try_variant_get(v, "$", "double"))
    return F.when((kind == "STRING") | kind.isin(*_INTEGER_KINDS), text).when(is_json_number(v), F.coalesce(F.get(same, F.lit(0)), text))


def int32(v: Column) -> Column:
    """A JSON integer that fits in 32 bits; decimals, text and larger integers give NULL."""
    return F.when(json_kind(v).isin(*_INTEGER_KINDS), F.try_variant_get(v, "$", "int"))


def double_or_nan_text(v: Column) -> Column:
    """A JSON number as double; the text "NaN" as NaN; anything else NULL."""
    as_text = F.try_variant_get(v, "$", "string")
    return (
        F.when(is_json_number(v), F.try_variant_get(v, "$", "double"))
        .when((json_kind(v) == "STRING") & (as_text == "NaN"), F.lit(float("nan")))
    )
