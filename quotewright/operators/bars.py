"""Aggregate quotes into price bars."""

from pyspark.sql import DataFrame

from quotewright.functions.columns import aggregate, struct
from quotewright.functions.numbers import finite_or_null
from quotewright.functions.times import utc_day
from quotewright.operators import measures
from quotewright.operators.prices import TICK_ORDER, IS_TIMED_QUOTE
from quotewright.operators.series import Series

TRADED_VOLUME = "sum(greatest(volume, 0))"


def first_quote_value(expr: str) -> str:
    return f"min_by({expr}, {struct(TICK_ORDER)})"


def last_quote_value(expr: str) -> str:
    return f"max_by({expr}, {struct(TICK_ORDER)})"


def to_daily_bars(quotes: DataFrame) -> DataFrame:
    """Build one OHLCV bar per symbol and UTC day. A missing open, high or low falls back to the quote's close."""

    def coalesce_with_close(price_col: str) -> str:
        return f"coalesce({finite_or_null(price_col)}, close_price)"

    return aggregate(
        quotes.filter(IS_TIMED_QUOTE),
        ["symbol", f"{utc_day('quote_time')} AS trade_date"],
        open_price=first_quote_value(coalesce_with_close("open_price")),
        high_price=f"max({coalesce_with_close('high_price')})",
        low_price=f"min({coalesce_with_close('low_price')})",
        close_price=last_quote_value("close_price"),
        volume=TRADED_VOLUME,
        vwap=f"try_divide(sum(close_price * greatest(volume, 0)), {TRADED_VOLUME})",
        quote_count="count(*)",
    )


def downsample(series: Series, max_points: int) -> DataFrame:
    """Downsample each tick series to at most `max_points` buckets of near-equal size, keeping their min and max."""
    if max_points < 1:
        raise ValueError("a chart needs at least one point")
    numbered_ticks = (
        series.running(_position=measures.count()).with_length("_length").rows()
    )
    return aggregate(
        numbered_ticks,
        [*series.by, f"int({max_points} * (_position - 1) DIV _length) AS bucket"],
        quote_count="count(*)",
        first_time="min(quote_time)",
        last_time="max(quote_time)",
        min_close="min(close_price)",
        max_close="max(close_price)",
        last_close="max_by(close_price, _position)",
    )
