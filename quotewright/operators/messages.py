"""Encode and decode quotes and rules as JSON messages. Supports batch and streaming DataFrames.

Decoding never fails. A payload that is not a single UTF-8 JSON object decodes to all nulls, and a
missing, mistyped, NaN or infinite field becomes null without affecting the other fields.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from quotewright.functions import json_text
from quotewright.functions.columns import evaluate_once, extend, project
from quotewright.functions.numbers import finite_or_null
from quotewright.functions.times import parse_timestamp
from quotewright.schemas import PRICE_KEYS

SUBMISSION_ORDER = ("submitted_at", "submission_id")

# The variant type preserves each value's JSON type and original digits.
_QUOTE_FIELDS = {
    "date": "string",
    **dict.fromkeys([*PRICE_KEYS.values(), "volume", "name"], "variant"),
}
_RULE_FIELDS = {
    **dict.fromkeys(
        ["name", "priceTypeConfig", "conditionConfig", "priceConfig"], "variant"
    ),
    "timestampConfig": "string",
}


def decode_quotes(messages: DataFrame) -> DataFrame:
    """Add the typed quote columns and the parsed `fields` struct, which is null for malformed payloads."""
    return extend(
        _parse_payloads(messages, _QUOTE_FIELDS),
        symbol=json_text.string_field("fields.name"),
        quote_time=parse_timestamp("fields.date"),
        **{
            column: json_text.number_field(f"fields.{key}")
            for column, key in PRICE_KEYS.items()
        },
        volume=json_text.integer_field("fields.volume"),
    )


def decode_rules(messages: DataFrame) -> DataFrame:
    """Add the typed rule columns and the parsed `fields` struct, which is null for malformed payloads."""
    return extend(
        _parse_payloads(messages, _RULE_FIELDS),
        symbol=json_text.string_field("fields.name"),
        price_type=json_text.string_field("fields.priceTypeConfig"),
        condition_text=json_text.string_field("fields.conditionConfig"),
        threshold=json_text.number_field("fields.priceConfig"),
        rule_time=parse_timestamp("fields.timestampConfig"),
    )


def encode_quotes(quotes: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Encode each quote as a JSON `payload`, keeping `passthrough_columns`."""
    prices = {key: finite_or_null(column) for column, key in PRICE_KEYS.items()}
    fields = {"date": "quote_time", **prices, "volume": "volume", "name": "symbol"}
    return project(
        quotes,
        *passthrough_columns,
        payload=json_text.encode_object(fields, json_text.TIMESTAMP_MICROS_FORMAT),
    )


def encode_rules(rules: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Encode each rule as a JSON `payload`, keeping `passthrough_columns`. Times are truncated to milliseconds."""
    fields = {
        "name": "symbol",
        "priceConfig": finite_or_null("threshold"),
        "timestampConfig": "rule_time",
    }
    return project(
        rules,
        *passthrough_columns,
        payload=json_text.encode_object(fields, json_text.TIMESTAMP_MILLIS_FORMAT),
    )


def validate_submissions(submissions: DataFrame) -> DataFrame:
    """Convert form submissions to rules, with `accepted` false where the text is not a single JSON value.

    Valid JSON that is not a finite number produces a rule with a null threshold.
    """
    return project(
        submissions,
        "submission_id",
        "symbol",
        threshold=json_text.parse_number("entry_text"),
        rule_time="submitted_at",
        accepted=json_text.is_valid_json("entry_text"),
    )


def encode_submissions(validated: DataFrame) -> DataFrame:
    """Encode each accepted submission as a rule message, keeping the SUBMISSION_ORDER columns."""
    return encode_rules(
        validated.filter("accepted"), "submission_id", "rule_time AS submitted_at"
    )


def decode_submissions(messages: DataFrame) -> DataFrame:
    """Decode the rule messages published for submissions."""
    columns = ("submission_id", "topic", "partition_no", "symbol", "threshold")
    return project(decode_rules(messages), *columns, time_text="fields.timestampConfig")


def _parse_payloads(messages: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    parsed = evaluate_once(
        messages, _marked=json_text.parse_with_sentinel("payload", field_types)
    )
    return extend(
        parsed, fields=json_text.unwrap_single_object("_marked", "payload")
    ).drop("_marked")
