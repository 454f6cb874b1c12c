"""Data quality and completeness checks for the input feeds."""

from pyspark.sql import DataFrame

from quotewright.functions.columns import aggregate, extend, project
from quotewright.functions.numbers import finite_or_null, is_finite
from quotewright.functions.times import utc_day, utc_hour
from quotewright.operators.measures import Lag
from quotewright.operators.series import Series
from quotewright.schemas import MESSAGE_POSITION, PRICE_COLUMNS
from quotewright.sources.scratch import materialise

_PARTITION_KEYS = ("feed", "partition_no")
_OFFSET_BLOCK_BITS = 10


def union_feeds(quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """Union quotes and rules, tagging each row with its source `feed`. Missing columns are filled with nulls."""
    return extend(quotes, feed="'quotes'").unionByName(
        extend(rules, feed="'rules'"), allowMissingColumns=True
    )


def hourly_deliveries(message_log: DataFrame) -> DataFrame:
    """Aggregate deliveries, distinct messages, offset range and payload bytes by feed, partition and hour."""
    messages = aggregate(
        message_log,
        ["feed", *MESSAGE_POSITION, f"{utc_hour('arrived_at')} AS hour_start"],
        copies="count(*)",
        size="coalesce(max(octet_length(payload)), 0)",
    )
    return aggregate(
        messages,
        [*_PARTITION_KEYS, "hour_start"],
        deliveries="sum(copies)",
        messages="count(*)",
        first_offset="min(offset_no)",
        last_offset="max(offset_no)",
        payload_bytes="sum(size)",
        empty_messages="count_if(size = 0)",
    )


def offset_gaps(message_log: DataFrame) -> DataFrame:
    """Find the missing offset ranges in each feed's partitions.

    A single partition can hold much of a topic, so its offsets are grouped into fixed-size blocks.
    Each block is reduced to its internal gaps and boundary offsets, and only these summaries are
    sorted across the partition.
    """

    def build_gap_expr(prev_offset: str, next_message: str) -> str:
        return f"struct({prev_offset} + 1 AS first_missing, {next_message}.offset_no - 1 AS last_missing, {next_message}.arrived_at)"

    def drop_empty_gaps(gaps: str) -> str:
        return f"filter({gaps}, gap -> gap.first_missing <= gap.last_missing)"

    blocks = aggregate(
        message_log,
        [*_PARTITION_KEYS, f"shiftright(offset_no, {_OFFSET_BLOCK_BITS}) AS block_no"],
        seen="sort_array(collect_set(struct(offset_no, arrived_at)))",
    )
    block_summaries = project(
        blocks,
        *_PARTITION_KEYS,
        "block_no",
        opening="seen[0]",
        closing="element_at(seen, -1).offset_no",
        gaps=drop_empty_gaps(
            f"transform(seen, (message, n) -> {build_gap_expr('get(seen, n - 1).offset_no', 'message')})"
        ),
    )
    with_prev_offset = (
        Series.split(materialise(block_summaries), _PARTITION_KEYS, ["block_no"])
        .rolling(before=Lag("closing"))
        .rows()
    )
    leading_gap = drop_empty_gaps(f"array({build_gap_expr('before', 'opening')})")
    return project(
        project(
            with_prev_offset, *_PARTITION_KEYS, f"inline(concat({leading_gap}, gaps))"
        ),
        *_PARTITION_KEYS,
        "first_missing",
        "last_missing",
        missing_count="last_missing - first_missing + 1",
        resumed_at="arrived_at",
    )


def with_verdict(quotes: DataFrame) -> DataFrame:
    """Add `verdict`: the first validation check each quote fails, or 'ok'."""
    has_non_positive_price = " OR ".join(
        f"{finite_or_null(price_col)} <= 0" for price_col in PRICE_COLUMNS
    )
    verdict = f"""CASE
        WHEN symbol IS NULL OR symbol = '' THEN 'no_symbol'
        WHEN quote_time IS NULL THEN 'no_time'
        WHEN {finite_or_null("close_price")} IS NULL THEN 'no_close'
        WHEN {has_non_positive_price} THEN 'bad_price'
        WHEN {is_finite("high_price")} AND {is_finite("low_price")}
             AND (close_price > high_price OR close_price < low_price) THEN 'bad_range'
        WHEN volume < 0 THEN 'bad_volume'
        ELSE 'ok' END"""
    return extend(quotes, verdict=verdict)


def daily_verdicts(classified_quotes: DataFrame) -> DataFrame:
    """Aggregate quote count, distinct symbol count and minimum quote id by arrival day and verdict."""
    return aggregate(
        classified_quotes,
        [f"{utc_day('arrived_at')} AS arrival_day", "verdict"],
        quote_count="count(*)",
        symbol_count="count(DISTINCT symbol)",
        first_quote_id="min(quote_id)",
    )
