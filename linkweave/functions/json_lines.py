"""Strict parsing of JSON Lines.

Spark's JSON reader is too permissive for potentially corrupt exports: it ignores trailing text
after an object and explodes a top-level array into multiple rows. This module accepts a line only
if it is exactly one JSON object, and an invalid value affects only its own field.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    from_json,
    left,
    length,
    lit,
    lower,
    rtrim,
    schema_of_variant,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

BLANK = "blank"
MALFORMED = "malformed"
MISTYPED = "mistyped"
LOADED = "loaded"

_END_MARK = "_end_of_line"
_ERROR = "_unreadable_line"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR,
}


def is_blank(line: Column) -> Column:
    return btrim(line, lit(" \t")) == ""


def is_json_object(line: Column) -> Column:
    """Return whether the line is exactly one complete JSON object."""
    return _parse_json_object(line, [], lambda _: lit(True)).isNotNull()


def parse_line(line: Column, schema: StructType) -> Column:
    """Parse a line into a struct with the fields of ``schema`` and a ``status`` field.

    The status is ``BLANK``, ``MALFORMED`` (not exactly one JSON object), ``MISTYPED`` (an integer
    field has a non-integer or out-of-range value) or ``LOADED``. Only lines that fail the typed
    parse are reparsed using variants, which preserve each value's original JSON type.
    """

    def build_result(values: Iterable[Column], status: Column) -> Column:
        aliased_cols = (value.alias(name) for value, name in zip(values, schema.names))
        return struct(*aliased_cols, status.alias("status"))

    def build_result_if_valid(parsed: Column) -> Column:
        result = build_result((parsed[name] for name in schema.names), lit(LOADED))
        return when(parsed[_ERROR].isNull(), result)

    def cast_variant_fields(parsed: Column) -> Column:
        values, status = [], lit(LOADED)
        for field in schema:
            value = raw_value = parsed[field.name]
            if _is_integer(field):
                value_type = schema_of_variant(raw_value)
                value = when(value_type == "BIGINT", raw_value.try_cast(field.dataType))
                status = when(
                    (value_type != "VOID") & value.isNull(), MISTYPED
                ).otherwise(status)
            values.append(value)
        return build_result(values, status)

    lenient_fields = [
        StructField(f.name, VariantType()) if _is_integer(f) else f for f in schema
    ]
    null_values = (lit(None).cast(field.dataType) for field in schema)
    return coalesce(
        _parse_json_object(line, schema.fields, build_result_if_valid),
        # Spark ignores syntax errors inside a requested field, so validate the syntax separately.
        when(
            is_json_object(line),
            _parse_json_object(line, lenient_fields, cast_variant_fields),
        ),
        build_result(null_values, when(is_blank(line), BLANK).otherwise(MALFORMED)),
    )


def _is_integer(field: StructField) -> bool:
    return isinstance(field.dataType, IntegralType)


def _parse_json_object(
    line: Column, fields: list[StructField], func: Callable[[Column], Column]
) -> Column:
    """Parse ``fields`` and apply ``func``, or return null if the line isn't exactly one object.

    A sentinel field containing the line's hash is inserted before the last brace. The parser
    reaches it only if that brace closes the line's first and only object.
    """
    text = rtrim(line, lit(" \t\r"))
    sentinel = xxhash64(line).cast("string")
    body = rtrim(left(text, length(text) - 1), lit(" \t"))
    separator = when(body.endswith("{"), "").otherwise(",")
    tagged_json = concat(body, separator, lit(f'"{_END_MARK}":"'), sentinel, lit('"}'))
    extra_fields = [StructField(name, StringType()) for name in (_END_MARK, _ERROR)]
    parsed = from_json(
        when(text.endswith("}"), tagged_json),
        StructType(fields + extra_fields),
        _JSON_OPTIONS,
    )
    # Transforming a one-element array binds the struct to a variable, so it is parsed only once.
    return transform(
        array(parsed), lambda row: when(row[_END_MARK] == sentinel, func(row))
    )[0]


def infer_value_type(variant_schema: Column) -> Column:
    """Infer a JSON value's Spark type from its ``schema_of_variant``; return null for JSON null."""
    return (
        when(variant_schema.isin("BIGINT", "BOOLEAN", "STRING"), lower(variant_schema))
        .when(variant_schema.startswith("ARRAY"), "array")
        .when(variant_schema.startswith("OBJECT"), "struct")
        .when(variant_schema != "VOID", "double")
    )
