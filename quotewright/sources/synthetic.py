"""Synthetic prices for trying out the indicators."""

from datetime import date

from pyspark.sql import DataFrame

from quotewright.functions.columns import project

_LOWEST_CENTS, _HIGHEST_CENTS = 1_000, 10_000


def random_prices(
    symbols: DataFrame, seed: int, start_date: date, num_days: int
) -> DataFrame:
    """Generate a uniformly distributed price from 10 to 100 for each distinct `symbol` and calendar day.

    Prices are derived from a hash of seed, symbol and day, so they are deterministic across runs and task retries.
    """
    if num_days < 1:
        raise ValueError("the number of days must be at least 1")
    dates_expr = f"explode(sequence(DATE '{start_date}', date_add(DATE '{start_date}', {num_days - 1})))"
    cents_expr = f"{_LOWEST_CENTS} + pmod(xxhash64({int(seed)}L, symbol, day), {_HIGHEST_CENTS - _LOWEST_CENTS + 1})"
    symbol_dates = project(
        symbols.select("symbol").distinct(), "symbol", day=dates_expr
    )
    return project(
        symbol_dates, "symbol", price_date="string(day)", price=f"({cents_expr}) / 100D"
    )
