"""Cross-sectional metrics over all symbols."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewright.functions.columns import aggregate, extend, latest_by_key, project
from quotewright.operators.indicators import (
    CHANGE_MICROS,
    Indicator,
    add_indicators,
    derive,
    window_count,
    window_sum,
)
from quotewright.operators.measures import Lag
from quotewright.operators.series import Series
from quotewright.sources.scratch import materialise


def screen_symbols(daily: Series, indicators: dict[str, Indicator]) -> DataFrame:
    """Return each symbol's latest row with its indicators and `rsi_rank`, where 1 is the highest RSI.

    RSI has only 10,001 possible values, so ranks are computed from a histogram to avoid a global sort.
    """
    with_indicators = add_indicators(daily, "price", **indicators).rows()
    latest_rows = materialise(
        latest_by_key(
            with_indicators,
            ["symbol"],
            "price_date",
            ["price_date", "price", *indicators],
        )
    )
    histogram = aggregate(
        latest_rows.filter("rsi IS NOT NULL"), ["rsi"], symbols="count(*)"
    )
    ranks = project(
        histogram, "rsi", rsi_rank="sum(symbols) OVER (ORDER BY rsi DESC) - symbols + 1"
    )
    return project(
        latest_rows.join(F.broadcast(ranks), "rsi", "left"),
        *latest_rows.columns,
        "rsi_rank",
    )


def compute_breadth(daily: Series, sma_period: int) -> DataFrame:
    """Count advancing, declining, unchanged and above-SMA symbols per day, and add the advance-decline line."""
    price_sum = window_sum(sma_period)
    price_count = window_count(sma_period)
    is_above_sma = derive(
        f"_micros * {price_count} > {price_sum}", price_sum, price_count
    )
    daily_counts = aggregate(
        add_indicators(daily, "price", change=CHANGE_MICROS, above=is_above_sma).rows(),
        ["price_date"],
        symbols="count(*)",
        risers="count_if(change > 0)",
        fallers="count_if(change < 0)",
        unchanged="count_if(change = 0)",
        above_sma="count_if(above)",
    )
    # The unpartitioned window is safe: it has one row per calendar day, regardless of the symbol count.
    return extend(
        daily_counts, advance_decline="sum(risers - fallers) OVER (ORDER BY price_date)"
    )


def rank_top_movers(daily: Series, top_n: int) -> DataFrame:
    """Return the `top_n` gainers and losers for each day.

    Spark pushes the limit on `place` below the shuffle, so few rows per day are shuffled.
    """
    ratios = extend(
        daily.rolling(before=Lag("price")).rows(), price_ratio="price / before"
    ).filter("price_ratio != 1")
    movers = extend(ratios, side="IF(price_ratio > 1, 'gainer', 'loser')")
    order_by = "IF(price_ratio > 1, -price_ratio, price_ratio), symbol"
    ranked = extend(
        movers,
        place=f"row_number() OVER (PARTITION BY price_date, side ORDER BY {order_by})",
    )
    return project(
        ranked.filter(f"place <= {top_n}"),
        "price_date",
        "side",
        "place",
        "symbol",
        "price",
        "price_ratio",
    )
