"""SQL queries for the expected output of the streaming services after a full replay."""

from quotewright.plans.common_sql import (
    STANDARD_INDICATORS,
    MATCH_COLUMNS,
    MATCHES,
    TICKS,
    series,
    utc_day,
    utc_hour,
)
from quotewright.plans.quality_sql import MESSAGES

MESSAGES_AFTER_JOINING = f"""
SELECT feed, partition_no, offset_no, arrived_at, octet_length(payload) AS payload_bytes
FROM {MESSAGES}
QUALIFY coalesce(
    offset_no > max(offset_no) FILTER (arrived_at < TIMESTAMPTZ '2024-03-11 00:00:00+00')
        OVER (PARTITION BY feed, partition_no),
    true)
"""

MATCHES_ON_ARRIVAL = f"SELECT {MATCH_COLUMNS}, greatest(arrived_at, rule_arrived_at) AS matched_at FROM {MATCHES}"

MATCHES_WITHIN_LIFETIME = f"""
SELECT {MATCH_COLUMNS} FROM {MATCHES}
WHERE quote_time >= arrived_at - INTERVAL 24 HOURS AND rule_time >= rule_arrived_at - INTERVAL 24 HOURS
  AND quote_time BETWEEN rule_time AND rule_time + INTERVAL 48 HOURS
"""

_CLASSIFIED_EVENTS = f"""
WITH events AS (
    SELECT 'quotes' AS feed, quote_id AS row_id, symbol, close_price AS price, quote_time AS event_time,
           {utc_day("arrived_at")} AS batch_day
    FROM live_quotes
    UNION ALL
    SELECT 'rules', rule_id, symbol, threshold, rule_time, {utc_day("arrived_at")} FROM alert_rules),
usable AS (FROM events WHERE symbol IS NOT NULL AND isfinite(price)),
batches AS (
    SELECT batch_day, max(epoch_us(event_time)) FILTER (feed = 'quotes') - 86400000000 AS quote_mark,
           max(epoch_us(event_time)) FILTER (feed = 'rules') - 1000000 AS rule_mark
    FROM (SELECT DISTINCT batch_day FROM events) LEFT JOIN usable USING (batch_day)
    GROUP BY batch_day),
marks AS (
    SELECT batch_day, max(quote_mark) OVER w AS q, max(rule_mark) OVER w AS r FROM batches
    WINDOW w AS (ORDER BY batch_day ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)),
classified AS (
    SELECT usable.*, CASE WHEN q + r IS NOT NULL THEN make_timestamptz(least(q, r) // 1000 * 1000) END AS cutoff
    FROM usable JOIN marks USING (batch_day))
"""

LATE_ROWS = f"""
{_CLASSIFIED_EVENTS}
SELECT feed, row_id, symbol, event_time, batch_day, cutoff FROM classified WHERE event_time <= cutoff
"""

TIMELY_MATCH_COUNTS = f"""
{_CLASSIFIED_EVENTS}, kept AS (FROM classified WHERE NOT coalesce(event_time <= cutoff, false))
SELECT greatest(q.batch_day, r.batch_day) AS batch_day, r.row_id AS rule_id, r.symbol,
       count(*) AS new_matches, max(q.event_time) AS newest_quote_time
FROM kept q JOIN kept r ON q.feed = 'quotes' AND r.feed = 'rules' AND q.symbol = r.symbol AND q.price >= r.price
GROUP BY 1, 2, 3
"""

RULES_REACHED_PER_QUOTE = f"""
SELECT quote_id, symbol, quote_time, close_price, count(*) AS rule_count, max(threshold) AS top_threshold,
       last(rule_id ORDER BY threshold, rule_id) AS top_rule_id
FROM {MATCHES}
GROUP BY ALL
"""

RULES_FIRED_ONCE = f"""
SELECT rule_id, symbol, threshold, quote_id, close_price, arrived_at AS fired_at
FROM {MATCHES}
WHERE arrived_at > rule_arrived_at
QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY arrived_at, quote_id) = 1
"""

_PRICED_QUOTES = "FROM live_quotes WHERE symbol IS NOT NULL AND isfinite(close_price)"
INDICATORS_BY_ARRIVAL = f"""
SELECT quote_id, symbol, close_price, {STANDARD_INDICATORS} FROM {series(_PRICED_QUOTES, "close_price", "arrived_at, quote_id")}
"""

HOURLY_BARS = f"""
SELECT symbol, {utc_hour("quote_time")} AS hour_start,
       first(close_price ORDER BY quote_time, quote_id) AS first_close,
       last(close_price ORDER BY quote_time, quote_id) AS last_close,
       min(close_price) AS min_close, max(close_price) AS max_close,
       coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS volume, count(*) AS quote_count
{TICKS} AND arrived_at <= quote_time + INTERVAL 24 HOURS
GROUP BY 1, 2
"""

FIRST_ARRIVALS = """
SELECT * EXCLUDE (quote_id, arrived_at), min(arrived_at) AS first_arrived_at FROM live_quotes GROUP BY ALL
"""

QUOTE_BOARD = f"""
WITH closes AS (
    SELECT symbol, quote_time, close_price {TICKS}
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY quote_time DESC, quote_id DESC) = 1),
thresholds AS (
    SELECT symbol, rule_time, if(isfinite(threshold), threshold, NULL) AS threshold
    FROM alert_rules WHERE symbol IS NOT NULL AND rule_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY rule_time DESC, rule_id DESC) = 1)
SELECT symbol, quote_time, close_price, rule_time, threshold, close_price >= threshold AS reached
FROM closes FULL JOIN thresholds USING (symbol)
"""

FEED_SESSIONS = """
WITH silences AS (
    SELECT *,
           arrived_at > lag(arrived_at) OVER (PARTITION BY symbol ORDER BY arrived_at) + INTERVAL 60 MINUTES AS starts
    FROM live_quotes WHERE symbol IS NOT NULL)
SELECT symbol, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival, count(*) AS quote_count
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY symbol ORDER BY arrived_at) AS session_no FROM silences)
GROUP BY symbol, session_no
"""
