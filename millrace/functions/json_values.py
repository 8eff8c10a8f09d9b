"""Strict JSON parsing and accessors built on Spark's variant type.

A variant preserves distinctions that semi-structured records need and typed columns lose: a missing
field is SQL null while a JSON null is a value, and ``"7"``, ``7`` and ``7.0`` are all distinct.
These functions also handle values wrapped by :mod:`millrace.functions.json_limits`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    lit,
    octet_length,
    schema_of_variant,
    substring_index,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from millrace.functions.json_limits import (
    MIN_OVER_LIMIT_LENGTH,
    parse_json_fallback,
    unwrap,
    wrap_numbers,
    extract_wrapped_number,
)

_OPENS_OBJECT = r"\A[ \t\r\n]*+\{"


def with_json(
    df: DataFrame,
    name: str,
    text: Column,
    objects_only: bool = False,
    exact_numbers: bool = True,
) -> DataFrame:
    """Parse ``text`` into the variant column ``name``, which is null unless the entire text is strict JSON.

    Duplicate keys resolve to the last value. Spark supports this only through a session config, which
    this function enables. Without ``exact_numbers``, some numbers are reformatted or rounded.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parser stops after the first value and ignores trailing content. An object whose only
    # closing brace ends the text has no trailing content. Other text is parsed as [text,sentinel];
    # finding the sentinel at index 1 confirms that the text was exactly one complete value.
    num_bytes = octet_length(text)
    is_flat = text.startswith("{") & (
        octet_length(substring_index(text, "}", 1)) == num_bytes - 1
    )
    needs_sentinel = ~col("_is_flat") & (
        text.rlike(_OPENS_OBJECT) if objects_only else lit(True)
    )
    sentinel = xxhash64(text).cast("string")
    prepared = wrap_numbers(text) if exact_numbers else text
    value = when(col("_is_flat"), try_parse_json(prepared)).when(
        try_variant_get("_sealed", "$[1]", "string") == sentinel,
        try_variant_get("_sealed", "$[0]", "variant"),
    )
    return (
        df.withColumn("_is_flat", is_flat & (num_bytes < MIN_OVER_LIMIT_LENGTH))
        .withColumn(
            "_sealed",
            when(
                needs_sentinel,
                concat(lit("["), prepared, lit(',"'), sentinel, lit('"]')),
            ),
        )
        .withColumn(
            "_sealed",
            coalesce(try_parse_json("_sealed"), parse_json_fallback("_sealed")),
        )
        # The generator blocks predicate pushdown, so filters reuse its result instead of parsing again.
        .withColumn(name, explode(array(value)))
        .drop("_is_flat", "_sealed")
    )


def with_json_object(
    df: DataFrame, name: str, text: Column, exact_numbers: bool = False
) -> DataFrame:
    """Like :func:`with_json`, but anything other than an object yields null without being parsed."""
    return with_json(df, name, text, True, exact_numbers)


def render(value: Column | str) -> Column:
    """Serialize a variant, or a map or struct of variants, to compact JSON with variant keys sorted."""
    return unwrap(to_json(value, {"ignoreNullFields": "true"}))


def may_contain_key(text: Column, key: str) -> Column:
    """Cheaply prefilter JSON text for a plain ASCII key; false only if the key is definitely absent."""
    return text.contains(f'"{key}"') | text.contains("\\u00")


def member(value: Column | str, key: str) -> Column:
    """Return an object's top-level field, or SQL null if it is missing or the value is not an object."""
    return try_variant_get(value, f'$["{key}"]', "variant")


def as_string(value: Column | str, path: str = "$") -> Column:
    """Return the text of a JSON string, or null for any other type."""
    # Any JSON type can be cast to string, but only a JSON string can be cast to binary.
    return try_variant_get(value, path, "binary").cast("string")


def as_integer(value: Column) -> Column:
    """Return a JSON number as a bigint if it fits 64 bits and has no decimal point or exponent; otherwise null."""
    integer = when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))
    return integer.when(extract_wrapped_number(value) == "-0", 0)


def as_double(value: Column) -> Column:
    """Convert a JSON number to the nearest double; other types follow Spark's cast rules."""
    return coalesce(
        value.try_cast("double"), extract_wrapped_number(value).try_cast("double")
    )


def as_array(value: Column | str) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return try_variant_get(value, "$", "array<variant>")


def as_members(value: Column | str) -> Column:
    """Return the fields of a JSON object as a map, or null for any other type."""
    return try_variant_get(value, "$", "map<string,variant>")


def string_member(value: Column | str, key: str) -> Column:
    """Return an object's field if it is a string; otherwise null."""
    return as_string(value, f'$["{key}"]')


def is_object(value: Column | str) -> Column:
    """Return whether the value is a JSON object; never null."""
    return (
        try_variant_get(value, "$", "struct<>").isNotNull()
        & extract_wrapped_number(value).isNull()
    )


def json_kind(value: Column | str) -> Column:
    """Return the JSON type name, or SQL null if the value is missing.

    The name is one of ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``.
    """
    json_types = {
        "VOID": "null",
        "BOOL": "boolean",
        "BIGI": "number",
        "DECI": "number",
        "DOUB": "number",
        "STRI": "string",
        "ARRA": "array",
        "OBJE": "object",
    }
    type_by_prefix = create_map(
        *[lit(text) for pair in json_types.items() for text in pair]
    )
    json_type = try_element_at(type_by_prefix, schema_of_variant(value).substr(1, 4))
    return when(extract_wrapped_number(value).isNotNull(), "number").otherwise(
        json_type
    )


def is_falsy(value: Column) -> Column:
    """Return whether a value is false, JSON null, zero or empty; SQL null if it is missing."""
    # Serialization normalizes every zero that is not wrapped to 0, 0.0 or -0.0.
    is_empty = to_json(value).isin(
        "false", "null", '""', "[]", "{}", "0", "0.0", "-0.0"
    )
    return coalesce(
        extract_wrapped_number(value).rlike(r"\A-?[0.]++(?![1-9])"), is_empty
    )
