"""Filter and order the quote and price tables into price series."""

from pyspark.sql import DataFrame

from quotewright.functions.columns import project
from quotewright.functions.numbers import clip, finite_or_null, is_finite
from quotewright.operators.days import latest_per_day
from quotewright.operators.measures import Lag
from quotewright.operators.series import Series

IS_PRICED_QUOTE = f"symbol IS NOT NULL AND {is_finite('close_price')}"
IS_TIMED_QUOTE = f"{IS_PRICED_QUOTE} AND quote_time IS NOT NULL"
IS_PRICED_RULE = f"symbol IS NOT NULL AND {is_finite('threshold')}"

TICK_COLUMNS = ("quote_id", "symbol", "quote_time", "close_price")
TICK_ORDER = ("quote_time", "quote_id")

# Daily returns are clipped to this magnitude, so a stock split or a bad price cannot dominate.
RETURN_LIMIT = 0.2
MIN_RETURNS = 30


def valid_ticks(quotes: DataFrame) -> DataFrame:
    """Select TICK_COLUMNS from quotes that have a symbol, a timestamp and a finite close."""
    return project(quotes.filter(IS_TIMED_QUOTE), *TICK_COLUMNS)


def tick_series(quotes: DataFrame) -> Series:
    """Return each symbol's closes ordered by quote time, keeping duplicates."""
    return Series.split(valid_ticks(quotes), ["symbol"], TICK_ORDER)


def loaded_price_series(prices: DataFrame) -> Series:
    """Return daily prices without deduplicating dates. Non-finite prices become null."""
    cleaned = project(
        prices, "price_id", "symbol", "price_date", price=finite_or_null("price")
    )
    return Series.split(cleaned, ["symbol"], ["price_date", "price_id"])


def daily_series(prices: DataFrame) -> Series:
    """Return the last loaded finite, positive price per symbol and day. Series length is bounded by the date range."""
    valid_prices = prices.filter(f"price > 0 AND {is_finite('price')}")
    return latest_per_day(valid_prices, "price_date", ["price_id"]).drop("price_id")


def clipped_return(price: str, base_price: str) -> str:
    """Build a SQL expression for the simple return from `base_price` to `price`, clipped to +/-RETURN_LIMIT."""
    return clip(f"({price} / {base_price} - 1)", -RETURN_LIMIT, RETURN_LIMIT)


def with_returns(daily: Series) -> DataFrame:
    """Add `daily_return` relative to the previous row. It is null for each symbol's first row."""
    lagged = daily.rolling(_before=Lag("price")).rows()
    return project(
        lagged,
        "symbol",
        "price_date",
        "price",
        daily_return=clipped_return("price", "_before"),
    )


def daily_returns(daily: Series) -> DataFrame:
    """Return the rows with a non-null `daily_return`."""
    return with_returns(daily).filter("daily_return IS NOT NULL")
