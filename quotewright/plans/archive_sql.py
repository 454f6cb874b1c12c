"""Reference SQL queries for the archive jobs."""

from quotewright.plans.common_sql import (
    QUALIFY_LATEST_ARCHIVED,
    QUALIFY_LATEST_PRICE,
    TICKS,
    micros,
    utc_day,
)
from quotewright.schemas import PRICE_COLUMNS

_ROUNDED_PRICES = ", ".join(
    f"if(isfinite({c}), {c}, NULL)::VARCHAR::DECIMAL(38, 6) AS {c}"
    for c in PRICE_COLUMNS
)
_NARROWED_PRICES = ", ".join(f"{c}::DECIMAL(10, 6)" for c in PRICE_COLUMNS)
_PRICES_IN_RANGE = " AND ".join(
    f"coalesce(abs({c}) < 10000, true)" for c in PRICE_COLUMNS
)

ARCHIVE_APPEND = f"""
SELECT archive_id, NULL::BIGINT AS quote_id, * EXCLUDE (archive_id) FROM quote_archive
UNION ALL
SELECT (SELECT coalesce(max(archive_id), 0) FROM quote_archive) + row_number() OVER (ORDER BY arrived_at, quote_id),
       quote_id, symbol, {utc_day("quote_time")}, {_NARROWED_PRICES}, volume::INT
FROM (SELECT * REPLACE ({_ROUNDED_PRICES}) FROM live_quotes)
WHERE {_PRICES_IN_RANGE} AND coalesce(volume BETWEEN -2147483648 AND 2147483647, true)
"""

ARCHIVE_DEDUP = """
SELECT min(archive_id) AS archive_id, * EXCLUDE (archive_id), count(*) AS copy_count FROM quote_archive GROUP BY ALL
"""

ARCHIVE_UPSERT = f"""
WITH target AS (FROM quote_archive WHERE symbol IS NOT NULL AND trade_date IS NOT NULL {QUALIFY_LATEST_ARCHIVED}),
live AS (
    SELECT symbol, {utc_day("quote_time")} AS trade_date, close_price::VARCHAR::DECIMAL(38, 6) AS live_close
    {TICKS} AND abs(TRY_CAST(close_price::VARCHAR AS DECIMAL(38, 6))) < 10000
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY quote_time DESC, quote_id DESC) = 1)
SELECT symbol, trade_date, coalesce(live_close, target.close_price)::DECIMAL(10, 6) AS close_price, archive_id,
       CASE WHEN archive_id IS NULL THEN 'inserted'
            WHEN live_close IS NOT NULL AND live_close IS DISTINCT FROM target.close_price THEN 'updated'
            ELSE 'kept' END AS outcome
FROM target FULL JOIN live USING (symbol, trade_date)
"""

ARCHIVE_RECONCILE = f"""
WITH archived AS (
    SELECT symbol, strftime(trade_date, '%Y-%m-%d') AS price_date, {micros("close_price")} AS a
    FROM quote_archive WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close_price IS NOT NULL
    {QUALIFY_LATEST_ARCHIVED}),
priced AS (SELECT symbol, price_date, {micros("price")} AS p FROM daily_prices WHERE isfinite(price) {QUALIFY_LATEST_PRICE})
SELECT symbol, count(*) FILTER (abs(a - p) <= 5000) AS agreeing, count(*) FILTER (abs(a - p) > 5000) AS differing,
       count(*) FILTER (p IS NULL) AS only_archive, count(*) FILTER (a IS NULL) AS only_prices,
       max(abs(a - p)) / 1e6 AS max_difference
FROM archived FULL JOIN priced USING (symbol, price_date)
GROUP BY symbol
"""

ARCHIVE_MISSING_SESSIONS = """
WITH calendar AS (SELECT DISTINCT trade_date AS day FROM quote_archive),
steps AS (
    SELECT symbol, trade_date, lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS before
    FROM quote_archive WHERE symbol IS NOT NULL AND trade_date IS NOT NULL)
SELECT symbol, min(day) AS first_missing, max(day) AS last_missing, count(*) AS missing_count
FROM steps JOIN calendar ON day > before AND day < trade_date
GROUP BY symbol, trade_date
"""

ARCHIVE_ADJUSTED_BARS = f"""
SELECT symbol, trade_date, factor, open_price * factor AS adj_open, high_price * factor AS adj_high,
       low_price * factor AS adj_low, adj_close::DOUBLE AS adj_close,
       factor / lag(factor) OVER (PARTITION BY symbol ORDER BY trade_date) AS factor_step
FROM (
    SELECT *, adj_close::DOUBLE / close_price::DOUBLE AS factor FROM quote_archive
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0 AND adj_close > 0
    {QUALIFY_LATEST_ARCHIVED})
"""
