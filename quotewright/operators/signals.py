"""Trading signals and backtests built on the indicators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotewright.functions.columns import aggregate, extend, comma_separated, project
from quotewright.operators import measures
from quotewright.operators.indicators import (
    add_indicators,
    derive,
    moving_mean,
    recent_moves,
    rolling_rsi,
    trend,
)
from quotewright.operators.measures import Lag
from quotewright.operators.series import Series


def find_crossovers(
    series: Series, price_column: str, fast_period: int, slow_period: int
) -> DataFrame:
    """Return the rows where the fast moving average crosses the slow one, labelled 'buy' or 'sell'.

    Rows where the averages are equal are skipped, so touching without crossing produces no signal.
    """
    with_trend = add_indicators(
        series,
        price_column,
        fast_sma=moving_mean(fast_period),
        slow_sma=moving_mean(slow_period),
        _side=trend(fast_period, slow_period),
    )
    df = with_trend.running(
        _side_before=measures.last("nullif(_side, 0)", exclusive=True)
    ).rows()
    signals = extend(
        df.filter("_side = -_side_before"), direction="IF(_side > 0, 'buy', 'sell')"
    )
    return signals.drop("_side", "_side_before")


def backtest(daily: Series, strategies: Sequence[tuple[int, int]]) -> DataFrame:
    """Backtest holding each symbol only while its fast SMA is above its slow SMA, ignoring trading costs.

    A position opens at the close that triggers the signal, so it earns the next row's return. All
    strategies are evaluated in one pass, with equity tracked as a cumulative sum of log returns.
    """
    if not strategies:
        raise ValueError("name at least one strategy")
    periods = dict(enumerate(dict.fromkeys(strategies)))
    series = add_indicators(
        daily, "price", **{f"side_{n}": trend(*pair) for n, pair in periods.items()}
    )
    series = series.rolling(
        before=Lag("price"), **{f"held_{n}": Lag(f"side_{n}") for n in periods}
    )
    series = series.running(
        **{
            f"equity_{n}": measures.total(f"IF(held_{n} = 1, ln(price / before), 0)")
            for n in periods
        }
    )
    series = series.running(
        **{f"peak_{n}": measures.greatest(f"equity_{n}") for n in periods}
    )
    result_structs = comma_separated(
        f"""struct({fast} AS fast_period, {slow} AS slow_period,
            exp(max_by(equity_{n}, price_date)) AS final_equity,
            exp(min(equity_{n} - peak_{n})) AS worst_ratio,
            count_if(side_{n} = 1 AND NOT held_{n} <=> 1) AS entries)"""
        for n, (fast, slow) in periods.items()
    )
    per_symbol = aggregate(
        series.rows(),
        ["symbol"],
        outcomes=f"array({result_structs})",
        hold_equity="max_by(price, price_date) / min_by(price, price_date)",
    )
    return project(per_symbol, "symbol", "inline_outer(outcomes)", "hold_equity")


def find_zone_episodes(
    daily: Series, period: int, oversold: int, overbought: int
) -> DataFrame:
    """Find maximal runs of consecutive rows where the rolling RSI stays overbought or stays oversold."""
    gains, abs_changes = recent_moves(period)
    zone_expr = f"""CASE WHEN 100 * {gains} >= {overbought} * {abs_changes} THEN 'overbought'
                    WHEN 100 * {gains} <= {oversold} * {abs_changes} THEN 'oversold' END"""
    series = add_indicators(
        daily, "price", zone=derive(zone_expr, gains, abs_changes)
    ).rolling(zone_before=Lag("zone"))
    runs = aggregate(
        series.running(run_no=measures.count("NOT zone <=> zone_before")).rows(),
        ["symbol", "run_no"],
        first_date="min(price_date)",
        last_date="max(price_date)",
        zone="max(zone)",
        row_count="count(*)",
    )
    flagged = extend(runs, ongoing="run_no = max(run_no) OVER (PARTITION BY symbol)")
    return flagged.filter("zone IS NOT NULL").drop("run_no")


def forward_returns_by_rsi(daily: Series, period: int, horizon: int) -> DataFrame:
    """Summarise forward returns over `horizon` rows for each ten-point bucket of the rolling RSI.

    A price that is off by 10x distorts the arithmetic mean; in the geometric mean the spike and its reversal cancel.
    """
    if horizon < 1:
        raise ValueError("the horizon must be at least one row")
    series = add_indicators(daily, "price", rsi=rolling_rsi(period))
    lagged = series.rolling(
        rsi_then=Lag("rsi", horizon), price_then=Lag("price", horizon)
    ).rows()
    return aggregate(
        lagged.filter("rsi_then IS NOT NULL"),
        ["least(90, 10 * int(rsi_then / 10)) AS rsi_from"],
        observations="count(*)",
        rose="count_if(price > price_then)",
        fell="count_if(price < price_then)",
        mean_return="avg(price / price_then - 1)",
        geometric_mean_return="expm1(avg(ln(price) - ln(price_then)))",
    )
