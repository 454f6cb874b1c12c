"""Jobs for signals, bars and market-wide summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quotewright.operators import bars, market, risk, signals, similarity
from quotewright.operators.indicators import RSI_PERIOD, SMA_PERIOD
from quotewright.operators.prices import daily_returns, daily_series, tick_series
from quotewright.sources.tables import load, output_table


def sma_crossover_signals(
    spark: SparkSession, data_dir: str, *, fast_period: int = 3, slow_period: int = 12
) -> DataFrame:
    """Return buy and sell signals where the fast SMA of live quotes crosses the slow SMA."""
    series = tick_series(load(spark, data_dir, "live_quotes"))
    return signals.find_crossovers(series, "close_price", fast_period, slow_period)


def crossover_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    fast_periods: Sequence[int] = (3, 10, 50),
    slow_periods: Sequence[int] = (12, 50, 200),
) -> DataFrame:
    """Backtest each fast/slow period pair on every daily series against a buy-and-hold baseline."""
    strategies = list(zip(fast_periods, slow_periods, strict=True))
    return signals.backtest(
        daily_series(load(spark, data_dir, "daily_prices")), strategies
    )


def rsi_zone_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    period: int = RSI_PERIOD,
    oversold: int = 30,
    overbought: int = 70,
) -> DataFrame:
    """Find runs of consecutive days on which a symbol's rolling RSI was overbought or oversold."""
    return signals.find_zone_episodes(
        daily_series(load(spark, data_dir, "daily_prices")),
        period,
        oversold,
        overbought,
    )


def rsi_forward_returns(
    spark: SparkSession, data_dir: str, *, period: int = RSI_PERIOD, horizon: int = 5
) -> DataFrame:
    """Aggregate forward returns by daily RSI bucket to test whether overbought and oversold levels are predictive."""
    return signals.forward_returns_by_rsi(
        daily_series(load(spark, data_dir, "daily_prices")), period, horizon
    )


def market_breadth(
    spark: SparkSession, data_dir: str, *, sma_period: int = SMA_PERIOD
) -> DataFrame:
    """Count the symbols that advanced, declined or closed above their SMA on each day."""
    return market.compute_breadth(
        daily_series(load(spark, data_dir, "daily_prices")), sma_period
    )


def top_movers(spark: SparkSession, data_dir: str, *, places: int = 10) -> DataFrame:
    """Rank the top gainers and losers for each day."""
    return market.rank_top_movers(
        daily_series(load(spark, data_dir, "daily_prices")), places
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta from daily returns to separate idiosyncratic from market-wide moves."""
    return risk.compute_betas(daily_series(load(spark, data_dir, "daily_prices")))


def value_at_risk(
    spark: SparkSession, data_dir: str, *, history: int = 250, tail_percent: int = 5
) -> DataFrame:
    """Compute each symbol's historical one-day value at risk and expected shortfall, and flag VaR breaches."""
    return risk.compute_historical_risk(
        daily_series(load(spark, data_dir, "daily_prices")), history, tail_percent
    )


def daily_bars(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write daily OHLCV bars and VWAP for each symbol."""
    return output_table(spark, output).replace(
        bars.to_daily_bars(load(spark, data_dir, "live_quotes"))
    )


def chart_downsample(
    spark: SparkSession, data_dir: str, *, points: int = 100
) -> DataFrame:
    """Downsample each symbol's live closes to at most `points` chart points, preserving minima and maxima."""
    return bars.downsample(tick_series(load(spark, data_dir, "live_quotes")), points)


def comovement_groups(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.6
) -> DataFrame:
    """Group symbols into connected components by the similarity of their daily returns."""
    return similarity.find_connected_components(
        daily_returns(daily_series(load(spark, data_dir, "daily_prices"))), threshold
    )


def approx_similar_symbols(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.7,
    miss_rate: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Find symbol pairs with similar daily returns using locality-sensitive hashing, which may miss a few pairs."""
    returns = daily_returns(daily_series(load(spark, data_dir, "daily_prices")))
    return similarity.find_similar_pairs(returns, threshold, miss_rate, seed)
