"""Indicator jobs over daily prices, live quotes and the archive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotewright import schemas
from quotewright.functions.columns import aggregate, comma_separated, project
from quotewright.functions.numbers import is_finite
from quotewright.operators import indicators, market, refresh
from quotewright.operators.archive import close_series, range_indicators
from quotewright.operators.indicators import (
    EMA_PERIOD,
    RSI_PERIOD,
    SMA_PERIOD,
    add_indicators,
)
from quotewright.operators.prices import (
    TICK_ORDER,
    daily_series,
    loaded_price_series,
    tick_series,
)
from quotewright.operators.series import Series
from quotewright.sources.archive import read_archive
from quotewright.sources.database import COLUMNS, TABLE_NAME
from quotewright.sources.scratch import materialise_to_parquet
from quotewright.sources.synthetic import random_prices
from quotewright.sources.tables import Table, load, resolve_table_path, output_table

DAYS_ABOVE_AVERAGE = """
SELECT symbol, left(price_date, 7) AS month_text, count(*) AS row_count,
       count_if(round(price, 6) > sma) AS above_count, min(sma) AS min_sma, max(sma) AS max_sma
FROM sma
GROUP BY symbol, left(price_date, 7)
"""

_INDICATOR_TABLE_SCHEMA = (
    f"{schemas.DAILY_PRICES}, cma double, sma double, ema double, rsi double"
)
_YEAR = "coalesce(try_cast(left(price_date, 4) AS INT), 0)"


def _compute_price_indicators(
    spark: SparkSession, data_dir: str, **wanted: indicators.Indicator
) -> DataFrame:
    return add_indicators(
        loaded_price_series(load(spark, data_dir, "daily_prices")), "price", **wanted
    ).rows()


def _compute_tick_indicators(
    spark: SparkSession, data_dir: str, **wanted: indicators.Indicator
) -> DataFrame:
    return add_indicators(
        tick_series(load(spark, data_dir, "live_quotes")), "close_price", **wanted
    ).rows()


def _load_daily_series(spark: SparkSession, data_dir: str) -> Series:
    return daily_series(load(spark, data_dir, "daily_prices"))


def cma(spark: SparkSession, data_dir: str, *, output: str | None = None) -> DataFrame:
    """Write daily prices with the cumulative moving average per symbol."""
    return output_table(spark, output).replace(
        _compute_price_indicators(spark, data_dir, cma=indicators.cma())
    )


def sma(
    spark: SparkSession,
    data_dir: str,
    *,
    period: int = SMA_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Write daily prices with the simple moving average over each symbol's last `period` rows."""
    return output_table(spark, output).replace(
        _compute_price_indicators(spark, data_dir, sma=indicators.sma(period))
    )


def ema(
    spark: SparkSession,
    data_dir: str,
    *,
    period: int = EMA_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Write daily prices with the weight-normalised exponential moving average."""
    return output_table(spark, output).replace(
        _compute_price_indicators(spark, data_dir, ema=indicators.ema(period))
    )


def rsi(
    spark: SparkSession,
    data_dir: str,
    *,
    period: int = RSI_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Write daily prices with the relative strength index over each symbol's full history."""
    return output_table(spark, output).replace(
        _compute_price_indicators(spark, data_dir, rsi=indicators.rsi(period))
    )


def indicator_table(
    spark: SparkSession,
    data_dir: str,
    *,
    sma_period: int = SMA_PERIOD,
    ema_period: int = EMA_PERIOD,
    rsi_period: int = RSI_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Write the CMA, SMA, EMA and RSI for every live quote that has a symbol, timestamp and close."""
    indicator_specs = indicators.standard_indicators(sma_period, ema_period, rsi_period)
    return output_table(spark, output).replace(
        _compute_tick_indicators(spark, data_dir, **indicator_specs)
    )


def single_series_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard indicators over all live quotes as one series, for a single-instrument feed."""
    quotes = load(spark, data_dir, "live_quotes").filter(
        f"quote_time IS NOT NULL AND {is_finite('close_price')}"
    )
    series = Series.split(
        project(quotes, "quote_id", "quote_time", "close_price"), [], TICK_ORDER
    )
    return add_indicators(
        series,
        "close_price",
        session_index=indicators.POSITION,
        **indicators.standard_indicators(),
    ).rows()


def archive_indicators(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    archive: str | None = None,
    table: str = TABLE_NAME,
    columns: Sequence[str] = COLUMNS,
    sma_period: int = SMA_PERIOD,
    ema_period: int = EMA_PERIOD,
    rsi_period: int = RSI_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Validate the archive's schema and write the standard indicators for each symbol's daily closes.

    `archive` can be a directory or JDBC URL holding the output of any ingestion job.
    For a database, `table` and `columns` specify the source table and column names.
    """
    indicator_specs = indicators.standard_indicators(sma_period, ema_period, rsi_period)
    bars = read_archive(
        spark, resolve_table_path(data_dir, "quote_archive", archive), table, columns
    )
    return output_table(spark, output).replace(
        add_indicators(close_series(bars), "close_price", **indicator_specs).rows()
    )


def archive_range_indicators(
    spark: SparkSession, data_dir: str, *, period: int = 14
) -> DataFrame:
    """Compute the average true range, stochastic oscillator and on-balance volume from archived bars."""
    return range_indicators(load(spark, data_dir, "quote_archive"), period)


def rsi_components(
    spark: SparkSession, data_dir: str, *, period: int = RSI_PERIOD
) -> DataFrame:
    """Return each live quote's RSI components: position, change, gain, loss, mean gain and loss, and their ratio."""
    return _compute_tick_indicators(spark, data_dir, **indicators.rsi_steps(period))


def ema_recursive(
    spark: SparkSession, data_dir: str, *, period: int = EMA_PERIOD
) -> DataFrame:
    """Compute the recursive exponential moving average of live quotes, seeded with the first close."""
    return _compute_tick_indicators(
        spark, data_dir, ema=indicators.recursive_ema(period)
    )


def rsi_rolling(
    spark: SparkSession, data_dir: str, *, period: int = RSI_PERIOD
) -> DataFrame:
    """Compute the RSI of live quotes over a rolling window of `period` price changes."""
    return _compute_tick_indicators(spark, data_dir, rsi=indicators.rolling_rsi(period))


def rsi_wilder(
    spark: SparkSession, data_dir: str, *, period: int = RSI_PERIOD
) -> DataFrame:
    """Compute the RSI of live quotes with Wilder's smoothing, as used by charting tools."""
    return indicators.add_wilder_rsi(
        tick_series(load(spark, data_dir, "live_quotes")), "close_price", period
    ).rows()


def indicator_sql_view(
    spark: SparkSession,
    data_dir: str,
    *,
    sql: str = DAYS_ABOVE_AVERAGE,
    period: int = SMA_PERIOD,
) -> DataFrame:
    """Run `sql` against the `sma` temp view. By default, count the days above the SMA per symbol and month."""
    averages = _compute_price_indicators(spark, data_dir, sma=indicators.sma(period))
    averages.drop("price_id").createOrReplaceTempView("sma")
    return spark.sql(sql)


def indicator_period_sweep(
    spark: SparkSession, data_dir: str, *, periods: Sequence[int] = (3, 10, 50, 200)
) -> DataFrame:
    """Compute the SMA and EMA of daily prices for several periods, reusing one ordering of the rows."""
    if not periods:
        raise ValueError("name at least one period")
    periods = list(dict.fromkeys(periods))
    indicator_specs = {f"sma_{n}": indicators.sma(n) for n in periods} | {
        f"ema_{n}": indicators.ema(n) for n in periods
    }
    wide_df = add_indicators(
        _load_daily_series(spark, data_dir), "price", **indicator_specs
    ).rows()
    stack_args = comma_separated(f"{n}, sma_{n}, ema_{n}" for n in periods)
    return project(
        wide_df,
        "symbol",
        "price_date",
        f"stack({len(periods)}, {stack_args}) AS (period, sma, ema)",
    )


def indicator_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest daily indicators, ranked by relative strength."""
    return market.screen_symbols(
        _load_daily_series(spark, data_dir), indicators.standard_indicators()
    )


def macd(
    spark: SparkSession,
    data_dir: str,
    *,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
) -> DataFrame:
    """Compute the moving average convergence/divergence of daily prices, with signal line and histogram."""
    return indicators.add_macd(
        _load_daily_series(spark, data_dir), "price", fast, slow, signal
    ).rows()


def bollinger_bands(
    spark: SparkSession, data_dir: str, *, period: int = 20, width: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands at `width` standard deviations around the moving average of daily prices."""
    return add_indicators(
        _load_daily_series(spark, data_dir),
        "price",
        **indicators.bollinger_bands(period, width),
    ).rows()


def _compute_indicator_upserts(table: Table, prices: DataFrame) -> DataFrame:
    return refresh.compute_upserts(
        table.read_or_empty(_INDICATOR_TABLE_SCHEMA),
        prices,
        indicators.standard_indicators(),
    )


def _merge(table: Table, prices: DataFrame) -> None:
    """Upsert the indicators for a computed batch of prices.

    If the table exists, the batch is materialised first because it is read twice, once just for its symbols.
    """
    table.upsert(
        _compute_indicator_upserts(
            table, materialise_to_parquet(prices) if table.exists() else prices
        ),
        refresh.DAY_KEY,
        year=_YEAR,
    )


def merge_prices(spark: SparkSession, *, prices: str, output: str) -> DataFrame:
    """Upsert a batch of daily prices into a stored indicator table and return the changed rows."""
    table = Table(spark, output)
    # Materialise the changes first, because the upsert overwrites the rows they are computed from.
    upserts = materialise_to_parquet(
        _compute_indicator_upserts(table, load(spark, None, "daily_prices", prices))
    )
    table.upsert(upserts, refresh.DAY_KEY, year=_YEAR)
    return upserts


def indicator_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    new_from: date = date(2024, 3, 1),
    output: str | None = None,
) -> DataFrame:
    """Write indicators for the original prices dated before `new_from`, then upsert new days and corrections."""
    prices = load(spark, data_dir, "daily_prices").filter(is_finite("price"))
    first_version_exprs = {
        "price_id": "min(price_id)",
        "price": "min_by(price, price_id)",
    }
    table = output_table(spark, output)
    initial_load = materialise_to_parquet(
        aggregate(
            prices.filter(f"price_date < '{new_from}'"),
            refresh.DAY_KEY,
            **first_version_exprs,
        )
    )
    _merge(table, initial_load)
    _merge(table, prices.join(initial_load, "price_id", "left_anti"))
    return table.read_or_empty(_INDICATOR_TABLE_SCHEMA).drop("price_id")


def price_series_table(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = 0,
    first_day: date = date(2023, 1, 1),
    days: int = 100,
) -> DataFrame:
    """Generate seeded synthetic prices for every symbol in `daily_prices` over `days` consecutive days."""
    return random_prices(load(spark, data_dir, "daily_prices"), seed, first_day, days)
