"""Union quotes and rules into one event stream, so that a micro-batch contains both."""

from pyspark.sql import DataFrame, SparkSession

from quotewright import schemas
from quotewright.functions.columns import project
from quotewright.functions.numbers import is_finite
from quotewright.operators.audit import union_feeds
from quotewright.sources.topics import folder_stream

PRICED_EVENT = f"symbol IS NOT NULL AND {is_finite('price')}"


def event_stream(spark: SparkSession, quotes: str, rules: str) -> DataFrame:
    """Read typed rows from the quote and rule directories as a single event stream."""
    return as_events(
        folder_stream(spark, quotes, schemas.QUOTES),
        folder_stream(spark, rules, schemas.RULES),
    )


def as_events(quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """Union quotes and rules under a common schema: feed, id, symbol, price, event time and arrival time."""
    return union_feeds(
        project(
            quotes,
            "symbol",
            "arrived_at",
            row_id="quote_id",
            price="close_price",
            event_time="quote_time",
        ),
        project(
            rules,
            "symbol",
            "arrived_at",
            row_id="rule_id",
            price="threshold",
            event_time="rule_time",
        ),
    )


def select_quotes(events: DataFrame, *extra_columns: str) -> DataFrame:
    df = events.filter("feed = 'quotes'")
    return project(
        df,
        "symbol",
        *extra_columns,
        quote_id="row_id",
        close_price="price",
        quote_time="event_time",
    )


def select_rules(events: DataFrame, *extra_columns: str) -> DataFrame:
    df = events.filter("feed = 'rules'")
    return project(
        df,
        "symbol",
        *extra_columns,
        rule_id="row_id",
        threshold="price",
        rule_time="event_time",
    )
