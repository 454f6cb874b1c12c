"""Shared fragments for the reference SQL queries.

Each job module has a companion `*_sql` module that defines its expected results as plain DuckDB SQL over
the input tables. These queries are not designed to scale; the tests compare job output against them.
"""


def micros(price: str) -> str:
    """Return SQL for a price in integer micros (millionths), rounded from its shortest decimal representation."""
    return f"({price}::VARCHAR::DECIMAL(28, 6) * 1000000)::HUGEINT"


def round_ratio(numerator: str, denominator: str) -> str:
    """Return SQL that divides two integers and rounds to an integer, with ties away from zero."""
    return f"(sign({numerator}) * ((2 * abs({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0)))"


def last_rows(count: int) -> str:
    """Return the OVER clause for a sliding window of `count` rows per symbol, ordered by row number `n`."""
    return f"OVER (PARTITION BY symbol ORDER BY n ROWS {count - 1} PRECEDING)"


RUNNING_WINDOW = "OVER (PARTITION BY symbol ORDER BY n)"


def series(source_query: str, price: str, order_by: str) -> str:
    """Return a subquery adding the per-symbol row number `n`, price `x`, price in micros `m` and its change `d`."""
    return f"""(
    SELECT *, row_number() OVER w AS n, m - lag(m) OVER w AS d
    FROM (SELECT *, {price}::DOUBLE AS x, {micros(price)} AS m FROM ({source_query}))
    WINDOW w AS (PARTITION BY symbol ORDER BY {order_by}))"""


def ema(period: int, value: str = "x") -> str:
    """Return SQL for the weight-normalised EMA, omitting rows whose weight is negligible in double precision."""
    ratio = f"(1 - 2 / {period + 1})"
    window = last_rows(30 * period)
    values = f"list({value}) FILTER ({value} IS NOT NULL) {window}"
    return (
        f"list_reduce({values}, lambda so_far, newer: so_far * {ratio} + newer)"
        f" * (1 - {ratio}) / (1 - pow({ratio}, count({value}) {window}))"
    )


def mean(window: str) -> str:
    """Return SQL for the exact mean price over a window, rounded to two decimals."""
    return f"{round_ratio(f'sum(m) {window}', f'10000 * count(m) {window}')} / 100"


RS_HUNDREDTHS = (
    "CASE WHEN n > 14 THEN "
    + round_ratio(
        f"100 * sum(d) FILTER (d >= 0) {RUNNING_WINDOW} * count(d) FILTER (d < 0) {RUNNING_WINDOW}",
        f"sum(-d) FILTER (d < 0) {RUNNING_WINDOW} * count(d) FILTER (d >= 0) {RUNNING_WINDOW}",
    )
    + " END"
)
RSI = f"{round_ratio(f'10000 * {RS_HUNDREDTHS}', f'100 + {RS_HUNDREDTHS}')} / 100"
STANDARD_INDICATORS = f"{mean(RUNNING_WINDOW)} AS cma, {mean(last_rows(3))} AS sma, {ema(12)} AS ema, {RSI} AS rsi"

TICKS = "FROM live_quotes WHERE symbol IS NOT NULL AND quote_time IS NOT NULL AND isfinite(close_price)"
TICK_SERIES = series(TICKS, "close_price", "quote_time, quote_id")

QUALIFY_LATEST_PRICE = (
    "QUALIFY price_id = max(price_id) OVER (PARTITION BY symbol, price_date)"
)
QUALIFY_LATEST_ARCHIVED = (
    "QUALIFY archive_id = max(archive_id) OVER (PARTITION BY symbol, trade_date)"
)
DAILY_SERIES = series(
    f"FROM daily_prices WHERE price > 0 AND isfinite(price) {QUALIFY_LATEST_PRICE}",
    "price",
    "price_date",
)

MATCH_CONDITION = "q.symbol = r.symbol AND isfinite(close_price) AND isfinite(threshold) AND close_price >= threshold"
MATCHES = f"""(
    SELECT q.*, r.* EXCLUDE (symbol, arrived_at), r.arrived_at AS rule_arrived_at
    FROM live_quotes q JOIN alert_rules r ON {MATCH_CONDITION})"""
MATCH_COLUMNS = (
    "quote_id, rule_id, symbol, quote_time, close_price, threshold, rule_time"
)


def utc_day(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})::DATE"


def utc_hour(timestamp: str) -> str:
    return f"timezone('UTC', date_trunc('hour', timezone('UTC', {timestamp})))"
