"""Strict parsing of externally supplied JSON payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object. Null input returns false.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the text is parsed
    as the first element of an array whose second element must be a sentinel that the input cannot forge.
    """
    sentinel = F.md5(text)
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.coalesce(
        text.rlike(r"^[ \t\r\n]*+\{") & (F.get(elements, 1) == sentinel), F.lit(False)
    )


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object using `schema`. Declare a field as variant if its original JSON type matters."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def variant_to_long(field: Column) -> Column:
    """Cast a variant holding a JSON integer or an ASCII digit string to long. Return null otherwise or on overflow."""
    data_type = F.schema_of_variant(field)
    text = field.try_cast("string")
    return F.when(
        (data_type == "BIGINT") | ((data_type == "STRING") & text.rlike(r"^[0-9]+\z")),
        text.try_cast("bigint"),
    )


def variant_to_string_array(field: Column) -> Column:
    """Return the string elements of a variant, or null if it is not a JSON array."""
    strings = F.filter(
        field.try_cast("array<variant>"),
        lambda value: F.schema_of_variant(value) == "STRING",
    )
    return strings.cast("array<string>")
