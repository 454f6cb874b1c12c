"""SQL equivalents of the signal, bar and market jobs."""

from quotewright.plans.common_sql import (
    DAILY_SERIES,
    RUNNING_WINDOW,
    TICK_SERIES,
    TICKS,
    last_rows,
    round_ratio,
    utc_day,
)

SMA_CROSSOVER_SIGNALS = f"""
WITH sums AS (SELECT *, sum(m) {last_rows(3)} AS fast, sum(m) {last_rows(12)} AS slow FROM {TICK_SERIES})
SELECT quote_id, symbol, quote_time, close_price, fast / 3e6 AS fast_sma, slow / 12e6 AS slow_sma,
       CASE WHEN 4 * fast > slow THEN 'buy' ELSE 'sell' END AS direction
FROM sums
WHERE n >= 12 AND 4 * fast != slow
QUALIFY direction != lag(direction) {RUNNING_WINDOW}
"""

CROSSOVER_BACKTEST = "\nUNION ALL\n".join(f"""(
WITH signals AS (
    SELECT *, n >= {slow} AND {slow} * sum(m) {last_rows(fast)} > {fast} * sum(m) {last_rows(slow)} AS is_long
    FROM {DAILY_SERIES}),
steps AS (SELECT *, lag(is_long, 1, false) {RUNNING_WINDOW} AS was_long, x / lag(x) {RUNNING_WINDOW} AS growth FROM signals),
curve AS (SELECT *, product(CASE WHEN was_long THEN growth ELSE 1 END) {RUNNING_WINDOW} AS equity FROM steps)
SELECT symbol, {fast} AS fast_period, {slow} AS slow_period, arg_max(equity, n) AS final_equity,
       min(equity / peak) AS worst_ratio, count(*) FILTER (is_long AND NOT was_long) AS entries,
       arg_max(x, n) / arg_min(x, n) AS hold_equity
FROM (SELECT *, max(equity) {RUNNING_WINDOW} AS peak FROM curve)
GROUP BY symbol)""" for fast, slow in ((3, 12), (10, 50), (50, 200)))

RSI_ZONE_EPISODES = f"""
WITH sums AS (
    SELECT *, sum(greatest(d, 0)) {last_rows(14)} AS rises, sum(abs(d)) {last_rows(14)} AS moves,
           n = max(n) OVER (PARTITION BY symbol) AS is_last
    FROM {DAILY_SERIES}),
zones AS (
    SELECT *, CASE WHEN 10 * rises >= 7 * moves THEN 'overbought'
                   WHEN 10 * rises <= 3 * moves THEN 'oversold' END AS zone
    FROM sums WHERE n >= 15 AND moves > 0)
SELECT symbol, min(price_date) AS first_date, max(price_date) AS last_date, zone,
       count(*) AS row_count, bool_or(is_last) AS ongoing
FROM (SELECT *, n - row_number() OVER (PARTITION BY symbol, zone ORDER BY n) AS run FROM zones WHERE zone IS NOT NULL)
GROUP BY symbol, zone, run
"""

_ROLLING_RSI = round_ratio(
    f"10000 * sum(greatest(d, 0)) {last_rows(14)}", f"sum(abs(d)) {last_rows(14)}"
)
RSI_FORWARD_RETURNS = f"""
SELECT least(90, rsi // 1000 * 10)::INT AS rsi_from, count(*) AS observations,
       count(*) FILTER (later > x) AS rose, count(*) FILTER (later < x) AS fell,
       avg(later / x - 1) AS mean_return, geomean(later / x) - 1 AS geometric_mean_return
FROM (SELECT n, x, lead(x, 5) {RUNNING_WINDOW} AS later, {_ROLLING_RSI} AS rsi FROM {DAILY_SERIES})
WHERE n > 14 AND rsi IS NOT NULL AND later IS NOT NULL
GROUP BY 1
"""

MARKET_BREADTH = f"""
SELECT *, (sum(risers - fallers) OVER (ORDER BY price_date))::BIGINT AS advance_decline
FROM (
    SELECT price_date, count(*) AS symbols, count(*) FILTER (d > 0) AS risers, count(*) FILTER (d < 0) AS fallers,
           count(*) FILTER (d = 0) AS unchanged, count(*) FILTER (above) AS above_sma
    FROM (SELECT *, m * count(*) {last_rows(3)} > sum(m) {last_rows(3)} AS above FROM {DAILY_SERIES})
    GROUP BY price_date)
"""

TOP_MOVERS = f"""
WITH ratios AS (SELECT *, x / lag(x) {RUNNING_WINDOW} AS price_ratio FROM {DAILY_SERIES}),
places AS (
    SELECT *, 'gainer' AS side, row_number() OVER (PARTITION BY price_date ORDER BY price_ratio DESC, symbol) AS place
    FROM ratios WHERE price_ratio > 1
    UNION ALL
    SELECT *, 'loser', row_number() OVER (PARTITION BY price_date ORDER BY price_ratio, symbol)
    FROM ratios WHERE price_ratio < 1)
SELECT price_date, side, place::INT AS place, symbol, price, price_ratio FROM places WHERE place <= 10
"""

DAILY_BARS = f"""
SELECT symbol, {utc_day("quote_time")} AS trade_date,
       first(if(isfinite(open_price), open_price, close_price) ORDER BY quote_time, quote_id) AS open_price,
       max(if(isfinite(high_price), high_price, close_price)) AS high_price,
       min(if(isfinite(low_price), low_price, close_price)) AS low_price,
       last(close_price ORDER BY quote_time, quote_id) AS close_price,
       coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS volume,
       sum(close_price * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS vwap,
       count(*) AS quote_count
{TICKS}
GROUP BY 1, 2
"""

CHART_DOWNSAMPLE = f"""
SELECT symbol, bucket::INT AS bucket, count(*) AS quote_count,
       min(quote_time) AS first_time, max(quote_time) AS last_time,
       min(x) AS min_close, max(x) AS max_close, arg_max(x, n) AS last_close
FROM (SELECT *, 100 * (n - 1) // count(*) OVER (PARTITION BY symbol) AS bucket FROM {TICK_SERIES})
GROUP BY 1, 2
"""

_RATIOS = f"(SELECT *, x / lag(x) {RUNNING_WINDOW} AS price_ratio FROM {DAILY_SERIES})"

MARKET_BETA = f"""
WITH returns AS (
    SELECT *, CASE WHEN n > 1 THEN greatest(-0.2, least(0.2, price_ratio - 1)) END AS own FROM {_RATIOS})
SELECT symbol, count(own) AS return_count,
       CASE WHEN stddev_pop(market) >= 1e-7 THEN regr_slope(own, market) END AS beta,
       CASE WHEN stddev_pop(market) >= 1e-7 THEN regr_intercept(own, market) END AS alpha,
       CASE WHEN least(stddev_pop(market), stddev_pop(own)) >= 1e-7 THEN corr(own, market) END AS correlation
FROM (SELECT *, CASE WHEN n > 1 THEN avg(own) OVER (PARTITION BY price_date) END AS market FROM returns)
GROUP BY symbol
"""

VALUE_AT_RISK = f"""
SELECT symbol, price_date, price_ratio, least(greatest(n - 2, 0), 250)::INT AS history_count,
       history[(history_count + 19) // 20] AS var_ratio,
       list_avg(history[:(history_count + 19) // 20]) AS shortfall_ratio, price_ratio < var_ratio AS breached
FROM (
    SELECT *, list_sort(list(price_ratio) OVER earlier) AS history FROM {_RATIOS}
    WINDOW earlier AS (PARTITION BY symbol ORDER BY n ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING))
"""
