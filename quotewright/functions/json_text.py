"""Strict validation and lenient field access for JSON text.

Spark's parser stops after the first value and ignores trailing content. To detect trailing content,
the text is parsed as the first element of an array that ends in a sentinel. The sentinel is a hash
of the text, so the text cannot contain it.
"""

from collections.abc import Mapping

from quotewright.functions.columns import comma_separated
from quotewright.functions.numbers import finite_or_null

TIMESTAMP_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
TIMESTAMP_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_PADDED_NUMBER_PATTERN = (
    r"^[ \t\r\n]*-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?[ \t\r\n]*\z"
)
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def parse_with_sentinel(payload: str, fields: Mapping[str, str]) -> str:
    """Parse UTF-8 bytes as an object with the given keys and types. Pass the result to `unwrap_single_object`."""
    schema = (
        "array<struct<"
        + comma_separated(f"`{key}`: {data_type}" for key, data_type in fields.items())
        + ", _end: string>>"
    )
    text = f"string({payload})"
    # Producers emit NaN, Infinity and -Infinity. Reject +Infinity, +INF and -INF, which the parser also accepts.
    needs_inf_check = f"contains({text}, 'INF') OR contains({text}, '+Inf')"
    has_invalid_inf = f"({needs_inf_check}) AND regexp_replace({text}, r'{_STRING_PATTERN}', '') RLIKE 'INF|[+]Inf'"
    wrapped_json = f"""concat('[', try_validate_utf8({text}), ',{{"_end":"', sha2({payload}, 256), '"}}]')"""
    return f"from_json(IF({has_invalid_inf}, NULL, {wrapped_json}), '{schema}', map('allowSingleQuotes', 'false'))"


def unwrap_single_object(parsed: str, payload: str) -> str:
    """Return the object from `parse_with_sentinel`, or null unless the payload was exactly one JSON object."""
    return f"IF(size({parsed}) = 2 AND get({parsed}, 1)._end = sha2({payload}, 256), get({parsed}, 0), NULL)"


def string_field(variant: str) -> str:
    """Extract a JSON string, or null for any other value."""
    return f"IF(schema_of_variant({variant}) = 'STRING', string({variant}), NULL)"


def number_field(variant: str) -> str:
    """Extract a finite JSON number, or null for any other value.

    Strings, NaN and infinities are quoted when serialized to JSON, so the cast succeeds only for numbers.
    """
    return f"try_cast(to_json({variant}) AS DOUBLE)"


def decimal_field(variant: str, payload: str, key: str, data_type: str) -> str:
    """Extract a JSON number rounded from its original digits, or null for any other value or on overflow.

    A variant stores a number with an exponent or over 38 digits as a double, so it is reparsed from the payload.
    """
    reparsed = f"from_json(string({payload}), '`{key}` {data_type}').`{key}`"
    is_inexact = f"schema_of_variant({variant}) = 'DOUBLE' AND abs(try_cast({variant} AS DOUBLE)) BETWEEN 1e-40 AND 1e40"
    return f"IF({is_inexact}, {reparsed}, try_cast(to_json({variant}) AS {data_type}))"


def integer_field(variant: str) -> str:
    """Extract a 64-bit integer written without a fraction or exponent, or null for any other value."""
    return f"IF(schema_of_variant({variant}) = 'BIGINT', bigint({variant}), NULL)"


def is_valid_json(text: str) -> str:
    """Check whether the text is exactly one strictly valid JSON value. Null yields false."""
    options = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    parsed = f"""from_json(concat('[', {text}, ',"', sha2({text}, 256), '"]'), 'array<string>', {options})"""
    return f"coalesce({text} RLIKE r'{_PADDED_NUMBER_PATTERN}' OR slice({parsed}, 2, 2) = array(sha2({text}, 256)), false)"


def parse_number(text: str) -> str:
    """Parse the text as a double, or return null unless it is exactly one finite JSON number."""
    return f"IF({text} RLIKE r'{_PADDED_NUMBER_PATTERN}', {finite_or_null(f'try_cast({text} AS DOUBLE)')}, NULL)"


def encode_object(fields: Mapping[str, str], timestamp_format: str) -> str:
    """Serialize the fields as a UTF-8 encoded JSON object, with timestamps in UTC."""
    struct_args = comma_separated(f"'{key}', {value}" for key, value in fields.items())
    options = f"""map('timestampFormat', "{timestamp_format}", 'timeZone', 'UTC', 'ignoreNullFields', 'false')"""
    return f"binary(to_json(named_struct({struct_args}), {options}))"
