"""Strict JSON parsing into structs or variants, and typed accessors for variants.

:func:`with_typed_json` parses directly into a fixed schema and ignores other fields, but rejects the whole document
on a single type mismatch. :func:`with_json` builds a variant, at about three times the cost. Casting the variant
to a schema loses only the mismatched values, and a variant distinguishes null fields from missing ones.

Spark's parsers stop after the first value, so they would parse ``502 Bad Gateway`` as a number. Both functions
therefore wrap the input in an array next to a *sentinel* that the input cannot contain: its own hash. The input is
exactly one JSON value if the sentinel is parsed at the expected position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from barloom.functions.logic import prevent_filter_pushdown

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

_LONG_EXPONENT = r"(?=[-\d.]{16})-?(?:0|[1-9]\d*+)(?:\.\d++)?[eE][+-]?\d++(?!\s*+:)"
_OTHER_TOKEN = rf'"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_LONG_EXPONENT})[-+.\deE]++'


def quote_long_exponents(text: Column) -> Column:
    """Quote high-precision JSON numbers in scientific notation, which a variant would round to doubles."""
    return regexp_replace(
        text, rf"\G((?:{_OTHER_TOKEN})*+)({_LONG_EXPONENT})", '$1"$2"'
    )


def with_typed_json(
    df: DataFrame, input_col: str, output_col: str, fields_ddl: str
) -> DataFrame:
    """Parse the JSON in ``input_col`` into the struct ``output_col``, with ``fields_ddl`` given as ``a: type, ...``.

    The result is null unless the input is exactly one object whose declared fields are missing, null or correctly typed.
    """
    sentinel = xxhash64(input_col)
    sentinel_json = concat(lit('{"_seal":'), sentinel.cast("string"), lit("}"))
    wrapped = concat(
        lit('{"values":['),
        sentinel_json,
        lit(","),
        input_col,
        lit(","),
        sentinel_json,
        lit("]}"),
    )
    parsed = from_json(
        wrapped,
        f"struct<values: array<struct<{fields_ddl}, _seal: bigint>>, misfit: string>",
        _STRICT_JSON_OPTIONS,
    )
    values = col(output_col)["values"]
    is_valid = col(output_col)["misfit"].isNull() & (
        values["_seal"] == array(sentinel, lit(None), sentinel)
    )
    value = when(is_valid, get(values, 1).dropFields("_seal"))
    return df.withColumn(output_col, parsed).withColumn(
        output_col, prevent_filter_pushdown(value)
    )


def with_json(df: DataFrame, input_col: Column | str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into the variant ``output_col``, which is null unless the input is exactly one JSON value.

    With the required session settings, duplicate keys resolve to their last value.
    """
    sentinel = xxhash64(input_col)
    parsed = try_parse_json(
        concat(lit("["), input_col, lit(","), sentinel.cast("string"), lit("]"))
    )
    is_valid = try_variant_get(output_col, "$[1]", "bigint") == sentinel
    value = when(is_valid, try_variant_get(output_col, "$[0]", "variant"))
    return df.withColumn(output_col, parsed).withColumn(
        output_col, prevent_filter_pushdown(value)
    )


def get_json_field(value: Column | str, *path: str, schema: str = "variant") -> Column:
    """Return the field at ``path``, cast to ``schema``. A variant result is null only if the field is missing."""
    return try_variant_get(value, "$" + "".join(f'["{name}"]' for name in path), schema)


def json_type(value: Column) -> Column:
    """Return ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``; SQL null for a missing value."""
    # Identify non-object types by their first character. Objects are most of the data, so avoid serializing them.
    types_by_prefix = {
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    type_map = create_map(
        *(lit(text) for pair in types_by_prefix.items() for text in pair)
    )
    type_name = try_element_at(type_map, substring(to_json(value), 1, 1))
    is_object = value.try_cast("struct<_any: string>").isNotNull()
    return when(is_object, "object").when(
        value.isNotNull(), coalesce(type_name, lit("number"))
    )


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Return the value of a JSON integer that fits in 32 bits, or null otherwise."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def error_envelope(error: Column) -> Column:
    """Serialize an error for storage as the compact JSON ``{"error": ...}``."""
    return to_json(struct(error.alias("error")), {"ignoreNullFields": "false"})
