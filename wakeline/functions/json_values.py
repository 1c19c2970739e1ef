"""Strict JSON parsing that detects type mismatches instead of coercing values.

Spark's schema-based parser coerces any value to a string for string fields, and its casts coerce
strings to numbers. Parsing a value as a VARIANT preserves its JSON type for validation.
"""

from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructField, StructType

_CORRUPT_RECORD_COLUMN = "_unread"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_object(text: Column, fields: Iterable[StructField]) -> Column:
    """Parse ``fields`` from the leading JSON object in ``text``. Check it with ``is_parsed``."""
    return F.from_json(
        text,
        StructType([*fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]),
        _STRICT_JSON_OPTIONS,
    )


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in variants for the rest of the session, keeping the last value.

    By default, Spark rejects the whole JSON string if any object in it has duplicate keys. There is
    no per-call option.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_parsed(parsed: Column) -> Column:
    """Return whether ``parse_object`` found a complete object whose values match the schema."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def object_keys(text: Column) -> Column:
    """Return the top-level keys of the leading JSON object in ``text``, or null if there is none."""
    return F.map_keys(F.from_json(text, "map<string, string>", _STRICT_JSON_OPTIONS))


def to_json_object(fields: Iterable[Column | str]) -> Column:
    """Serialize ``fields`` to a JSON object, preserving their order and including nulls."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def variant_as_array(value: Column) -> Column:
    """Cast a variant to an array of variants, or null if it is not a JSON array."""
    return value.try_cast("array<variant>")


def variant_as_type(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, or null on a type mismatch. Any number matches double."""
    if isinstance(data_type, StringType):
        # Only string variants can be cast to binary, which is faster than inspecting the type.
        return value.try_cast("binary").cast(data_type)
    actual_type = F.schema_of_variant(value)
    if isinstance(data_type, DoubleType):
        type_matches = F.substring_index(actual_type, "(", 1).isin(
            "DECIMAL", "DOUBLE", "BIGINT"
        )
    else:
        type_matches = actual_type == data_type.simpleString().upper()
    return F.when(type_matches, value.try_cast(data_type))


def is_present(value: Column) -> Column:
    """Return whether a variant is neither SQL NULL nor the JSON literal ``null``."""
    return value.isNotNull() & ~F.is_variant_null(value)
