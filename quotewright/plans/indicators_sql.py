"""SQL equivalents of the indicator jobs."""

from quotewright.plans.common_sql import (
    DAILY_SERIES,
    STANDARD_INDICATORS,
    QUALIFY_LATEST_ARCHIVED,
    QUALIFY_LATEST_PRICE,
    RS_HUNDREDTHS,
    RSI,
    RUNNING_WINDOW,
    TICK_SERIES,
    ema,
    last_rows,
    mean,
    round_ratio,
    series,
)

_LOADED_PRICE_SERIES = series(
    "SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM daily_prices",
    "price",
    "price_date, price_id",
)
_PRICE_COLUMNS = "price_id, symbol, price_date, price"
_TICK_COLUMNS = "quote_id, symbol, quote_time, close_price"

CUMULATIVE_AVERAGE = f"SELECT {_PRICE_COLUMNS}, {mean(RUNNING_WINDOW)} AS cma FROM {_LOADED_PRICE_SERIES}"
SIMPLE_AVERAGE = (
    f"SELECT {_PRICE_COLUMNS}, {mean(last_rows(3))} AS sma FROM {_LOADED_PRICE_SERIES}"
)
EXPONENTIAL_AVERAGE = (
    f"SELECT {_PRICE_COLUMNS}, {ema(12)} AS ema FROM {_LOADED_PRICE_SERIES}"
)
RELATIVE_STRENGTH = f"SELECT {_PRICE_COLUMNS}, {RSI} AS rsi FROM {_LOADED_PRICE_SERIES}"
INDICATOR_TABLE = f"SELECT {_TICK_COLUMNS}, {STANDARD_INDICATORS} FROM {TICK_SERIES}"

_SINGLE_SERIES_TICKS = "SELECT * REPLACE ('' AS symbol) FROM live_quotes WHERE quote_time IS NOT NULL AND isfinite(close_price)"
SINGLE_SERIES_INDICATORS = f"""
SELECT quote_id, quote_time, close_price, n AS session_index, {STANDARD_INDICATORS}
FROM {series(_SINGLE_SERIES_TICKS, "close_price", "quote_time, quote_id")}
"""

_ARCHIVED_CLOSES = f"FROM quote_archive WHERE trade_date IS NOT NULL AND close_price IS NOT NULL {QUALIFY_LATEST_ARCHIVED}"
ARCHIVE_INDICATORS = f"""
SELECT archive_id, symbol, trade_date, close_price, {STANDARD_INDICATORS}
FROM {series(_ARCHIVED_CLOSES, "close_price", "trade_date")}
"""

RSI_COMPONENTS = f"""
SELECT {_TICK_COLUMNS}, n AS session_index, d / 1e6 AS price_change,
       CASE WHEN d >= 0 THEN d / 1e6 END AS gain,
       CASE WHEN d < 0 THEN -d / 1e6 END AS loss,
       CASE WHEN n > 14 THEN avg(d) FILTER (d >= 0) {RUNNING_WINDOW} / 1e6 END AS avg_gain,
       CASE WHEN n > 14 THEN avg(-d) FILTER (d < 0) {RUNNING_WINDOW} / 1e6 END AS avg_loss,
       {RS_HUNDREDTHS} / 100 AS rs
FROM {TICK_SERIES}
"""

EMA_RECURSIVE = f"""
SELECT {_TICK_COLUMNS}, list_reduce(list(x) {last_rows(360)}, lambda before, newer: (11 * before + 2 * newer) / 13) AS ema
FROM {TICK_SERIES}
"""

_GAIN_SUM = f"sum(greatest(d, 0)) {last_rows(14)}"
_ABS_CHANGE_SUM = f"sum(abs(d)) {last_rows(14)}"
RSI_ROLLING = f"""
SELECT {_TICK_COLUMNS}, CASE WHEN n > 14 THEN {round_ratio(f"10000 * {_GAIN_SUM}", _ABS_CHANGE_SUM)} / 100 END AS rsi FROM {TICK_SERIES}
"""

MONTHLY_DAYS_ABOVE_AVERAGE = f"""
SELECT symbol, left(price_date, 7) AS month_text, count(*) AS row_count,
       count(*) FILTER (m / 1e6 > sma) AS above_count, min(sma) AS min_sma, max(sma) AS max_sma
FROM (SELECT *, {mean(last_rows(3))} AS sma FROM {_LOADED_PRICE_SERIES})
GROUP BY ALL
"""

INDICATOR_PERIOD_SWEEP = "\nUNION ALL\n".join(
    f"SELECT symbol, price_date, {period} AS period, {mean(last_rows(period))} AS sma, {ema(period)} AS ema FROM {DAILY_SERIES}"
    for period in (3, 10, 50, 200)
)

INDICATOR_REFRESH = f"""
SELECT symbol, price_date, price, {STANDARD_INDICATORS}
FROM {series(f"FROM daily_prices WHERE isfinite(price) {QUALIFY_LATEST_PRICE}", "price", "price_date")}
"""

INDICATOR_SCREEN = f"""
SELECT *, CASE WHEN rsi IS NOT NULL THEN rank() OVER (ORDER BY rsi DESC NULLS LAST) END AS rsi_rank
FROM (
    SELECT symbol, price_date, price, {STANDARD_INDICATORS} FROM {DAILY_SERIES}
    QUALIFY n = max(n) OVER (PARTITION BY symbol))
"""

MACD = f"""
SELECT *, macd - signal_line AS histogram
FROM (
    SELECT symbol, price_date, price, macd, {ema(9, "macd")} AS signal_line
    FROM (SELECT *, {ema(12)} - {ema(26)} AS macd FROM {DAILY_SERIES}))
"""

BOLLINGER_BANDS = f"""
SELECT symbol, price_date, price, middle_band,
       middle_band + 2 * spread AS upper_band, middle_band - 2 * spread AS lower_band
FROM (SELECT *, avg(x) {last_rows(20)} AS middle_band, stddev_pop(x) {last_rows(20)} AS spread FROM {DAILY_SERIES})
"""

ARCHIVE_RANGE_INDICATORS = f"""
WITH days AS (
    SELECT *, row_number() OVER w AS n, lag(close_price) OVER w AS previous,
           greatest(high_price, low_price, close_price) AS high, least(high_price, low_price, close_price) AS low
    FROM (FROM quote_archive
          WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close_price IS NOT NULL {QUALIFY_LATEST_ARCHIVED})
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
SELECT symbol, trade_date, close_price, true_range, avg(true_range) {last_rows(14)} AS atr,
       100 * (close_price - min(low) {last_rows(14)})
           / nullif(max(high) {last_rows(14)} - min(low) {last_rows(14)}, 0) AS stochastic,
       coalesce(sum(sign(close_price - previous) * greatest(volume, 0)) {RUNNING_WINDOW}, 0)::BIGINT AS obv
FROM (SELECT *, greatest(high, previous) - least(low, previous) AS true_range FROM days)
"""
