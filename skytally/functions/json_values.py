"""Strict parsing of untrusted JSON.

Values are parsed as variants, which preserve their JSON type and distinguish a missing key (SQL
null) from an explicit `null` (variant null). A value of the wrong JSON type is read as null, such
as `true` for a speed or `[]` for a callsign.
"""

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    lit,
    rint,
    schema_of_variant,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DataType, DoubleType, LongType, StringType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate key instead of rejecting the whole JSON document.

    This is only available as a session setting and is read at execution time, so it is left set.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(text: Column, fields: str) -> Column:
    """Parse top-level `fields` into a struct. Null unless the text is exactly one JSON object."""
    return _parse_with_sentinel(
        text, f"struct<{fields}, seal: variant>", lambda value: value["seal"]
    )


def parse_object_as_map(text: Column) -> Column:
    """Parse top-level keys into a variant map. Null unless the text is exactly one JSON object."""
    parsed = _parse_with_sentinel(
        text, "variant", lambda v: try_variant_get(v, "$.seal", "variant")
    )
    return parsed.try_cast("map<string, variant>")


def _parse_with_sentinel(
    text: Column, data_type: str, get_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse one JSON value and reject trailing content, which `from_json` would silently ignore.

    The text is parsed as the first element of a two-element array. The second is a sentinel holding
    the text's hash, which ends up at index 1 only if nothing else follows the first value.
    """
    sentinel = xxhash64(text).cast("string")
    envelope = concat(lit('{"values":['), text, lit(',{"seal":'), sentinel, lit("}]}"))
    parsed = from_json(
        envelope, f"values array<{data_type}>, broken string", _STRICT_JSON_OPTIONS
    )

    def extract_value(result: Column) -> Column:
        sentinel_matches = to_json(get_sentinel(get(result["values"], 1))) == sentinel
        return when(
            result["broken"].isNull() & sentinel_matches, get(result["values"], 0)
        )

    return get(transform(F.array(parsed), extract_value), 0)


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    lookup = create_map(*(lit(name) for pair in type_names.items() for name in pair))
    return coalesce(try_element_at(lookup, spark_type), lit("number"))


def get_array_element(array: Column, index: int) -> Column:
    """Return a JSON array element, or null if out of bounds or the value is not an array."""
    return try_variant_get(array, f"$[{index}]", "variant")


def cast_json_value(value: Column, data_type: DataType) -> Column:
    """Cast a JSON value to string, double, long or boolean, returning null on a type mismatch."""
    if isinstance(data_type, StringType):
        return when(schema_of_variant(value) == "STRING", value.try_cast("string"))
    # Serialized strings keep their quotes, so they fail every conversion below.
    serialized = to_json(value)
    if isinstance(data_type, DoubleType):
        return serialized.try_cast("double")
    if isinstance(data_type, LongType):
        as_double = serialized.try_cast("double")
        long_from_double = when(
            as_double == rint(as_double), as_double.try_cast("long")
        )
        return coalesce(serialized.try_cast("long"), long_from_double)
    if isinstance(data_type, BooleanType):
        return when(serialized == "true", True).when(serialized == "false", False)
    raise TypeError(f"cannot read JSON values as {data_type.simpleString()}")
