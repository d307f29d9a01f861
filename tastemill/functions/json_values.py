"""Strict JSON parsing that preserves the JSON type of each value.

``from_json`` alone is permissive: it ignores text after the first value and coerces ``7`` to ``"7"``.
Validation must distinguish these cases, so fields are parsed as variants and cast only if their type matches.
A missing field is SQL null; a JSON ``null`` is a variant null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def record_type(*fields: str) -> str:
    """Return a DDL struct schema whose ``fields`` are variants, so each can hold any JSON value."""
    return "struct<" + ", ".join(f"`{field}` variant" for field in fields) + ">"


def _is_single_json_value(text: Column, bracket: str) -> Column:
    """Check that ``text`` is a single JSON value starting with ``bracket``, with no trailing content."""
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"end":0}'))
    return text.rlike(rf"^\s*\{bracket}") & (
        F.json_object_keys(wrapped) == F.array(F.lit("value"), F.lit("end"))
    )


def parse_object(text: Column, schema: str) -> Column:
    """Parse ``text`` with a struct or map ``schema``. Returns null unless it is exactly one JSON object.

    For duplicate keys, a struct keeps the last value, while a map keeps every entry in order.
    """
    # With an array schema, from_json returns null for malformed input rather than a struct of nulls.
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>", _STRICT_JSON_OPTIONS
    )
    return F.when(_is_single_json_value(text, "{"), F.get(parsed, 0))


def parse_objects(text: Column, schema: str) -> Column:
    """Parse ``text`` as an array of ``schema``. Non-object elements become null; non-array input returns null."""
    parsed_array = F.from_json(text, f"array<{schema}>", _STRICT_JSON_OPTIONS)
    # Blank out string literals so that only actual objects start with a brace.
    masked_text = F.regexp_replace(text, r'"(?:[^"\\]++|\\.)*+"', '""')
    parsed_per_element = F.zip_with(
        F.from_json(text, "array<string>", _STRICT_JSON_OPTIONS),
        F.from_json(masked_text, "array<string>", _STRICT_JSON_OPTIONS),
        lambda raw, masked: F.when(masked.startswith("{"), parse_object(raw, schema)),
    )
    return F.when(
        _is_single_json_value(text, "["), F.coalesce(parsed_array, parsed_per_element)
    )


def is_non_null(value: Column) -> Column:
    """Check that a field is present and not JSON ``null``."""
    return value.isNotNull() & ~F.is_variant_null(value)


def as_string(value: Column) -> Column:
    """Return the decoded text of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Cast a 64-bit JSON integer (no fraction or exponent) to bigint. Returns null for anything else."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Cast a JSON number to double. Returns null for any other type, including numeric strings and booleans."""
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def as_string_array(value: Column) -> Column:
    """Cast a possibly empty JSON array of strings to ``array<string>``. Returns null for anything else."""
    all_strings = F.forall(
        value.try_cast("array<variant>"), lambda element: as_string(element).isNotNull()
    )
    return F.when(all_strings, value.try_cast("array<string>"))
