"""Reference SQL queries for the batch alert jobs."""

from quotewright.plans.common_sql import (
    MATCH_COLUMNS,
    MATCHES,
    MATCH_CONDITION,
    RUNNING_WINDOW,
    TICK_SERIES,
    ema,
    last_rows,
    mean,
)

_NEWEST_FIRST = (
    "quote_time DESC NULLS LAST, rule_time DESC NULLS LAST, quote_id DESC, rule_id DESC"
)

THRESHOLD_MATCHES = f"""
SELECT quote_id, rule_id, * EXCLUDE (quote_id, rule_id, arrived_at, rule_arrived_at) FROM {MATCHES}
"""

LATEST_ALERT = f"SELECT {MATCH_COLUMNS} FROM {MATCHES} ORDER BY {_NEWEST_FIRST} LIMIT 1"

RULE_MATCH_COUNTS = f"""
SELECT rule_id, r.symbol, count(quote_id) AS match_count, count(*) FILTER (quote_time < rule_time) AS earlier_count,
       min(quote_time) AS first_match_time, max(quote_time) AS last_match_time
FROM alert_rules r LEFT JOIN live_quotes q ON {MATCH_CONDITION}
GROUP BY ALL
"""

RULE_FIRST_TRIGGER = f"""
SELECT rule_id, r.symbol, threshold, rule_time, quote_id, quote_time, close_price,
       (epoch_us(quote_time) - epoch_us(rule_time)) / 1e6 AS wait_seconds
FROM alert_rules r LEFT JOIN live_quotes q ON {MATCH_CONDITION} AND quote_time >= rule_time
WHERE r.symbol IS NOT NULL AND rule_time IS NOT NULL AND isfinite(threshold)
QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY quote_time, quote_id) = 1
"""

CURRENT_THRESHOLD_MATCHES = f"""
WITH terms AS (
    SELECT rule_id, lead(rule_time) OVER (PARTITION BY symbol ORDER BY rule_time, rule_id) AS replaced_at
    FROM alert_rules WHERE rule_time IS NOT NULL)
SELECT {MATCH_COLUMNS}
FROM {MATCHES} JOIN terms USING (rule_id)
WHERE quote_time >= rule_time AND (replaced_at IS NULL OR quote_time < replaced_at)
"""

STALE_RULE_MATCHES = f"""
WITH r AS (
    SELECT *, lead(rule_time) OVER (PARTITION BY symbol ORDER BY rule_time, rule_id) AS superseded_at
    FROM alert_rules WHERE symbol IS NOT NULL AND rule_time IS NOT NULL)
SELECT rule_id, r.symbol, threshold, rule_time, superseded_at,
       count(quote_id) AS stale_matches, max(quote_time) AS last_stale_time
FROM r LEFT JOIN live_quotes q ON {MATCH_CONDITION} AND quote_time >= superseded_at
WHERE superseded_at IS NOT NULL AND isfinite(threshold)
GROUP BY ALL
"""

THRESHOLD_CROSSINGS = f"""
SELECT {MATCH_COLUMNS}, previous_close
FROM {MATCHES} JOIN (SELECT quote_id, lag(x) {RUNNING_WINDOW} AS previous_close FROM {TICK_SERIES}) USING (quote_id)
WHERE quote_time >= rule_time AND previous_close < threshold
"""

PENDING_RULES = f"""
WITH closes AS (
    SELECT symbol, max(close_price) AS max_close,
           last(close_price ORDER BY quote_time NULLS FIRST, quote_id) AS last_close
    FROM live_quotes WHERE isfinite(close_price) GROUP BY symbol)
SELECT rule_id, symbol, threshold, max_close, last_close, threshold - last_close AS distance
FROM alert_rules LEFT JOIN closes USING (symbol)
WHERE symbol IS NOT NULL AND isfinite(threshold) AND rule_id NOT IN (SELECT rule_id FROM {MATCHES})
"""

ALERTS_WITH_INDICATORS = f"""
WITH trends AS (SELECT quote_id, {mean(last_rows(3))} AS sma, {ema(12)} AS ema FROM {TICK_SERIES})
SELECT quote_id, symbol, quote_time, close_price, rule_id, threshold, sma, ema
FROM {MATCHES} JOIN trends USING (quote_id)
QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY rule_time DESC NULLS LAST, rule_id DESC) = 1
"""
