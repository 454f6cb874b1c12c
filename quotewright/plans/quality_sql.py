"""SQL equivalents of the data quality jobs."""

from quotewright.plans.common_sql import utc_day, utc_hour
from quotewright.schemas import PRICE_COLUMNS

MESSAGES = """(
    SELECT *, count(*) AS copies
    FROM (SELECT 'quotes' AS feed, * FROM quote_messages UNION ALL SELECT 'rules', * FROM rule_messages)
    GROUP BY ALL)"""

INGEST_AUDIT = f"""
SELECT feed, partition_no, {utc_hour("arrived_at")} AS hour_start, sum(copies)::BIGINT AS deliveries,
       count(*) AS messages, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (payload IS NULL OR octet_length(payload) = 0) AS empty_messages
FROM {MESSAGES}
GROUP BY ALL
"""

OFFSET_GAP_AUDIT = f"""
SELECT feed, partition_no, before + 1 AS first_missing, offset_no - 1 AS last_missing,
       offset_no - before - 1 AS missing_count, arrived_at AS resumed_at
FROM (SELECT *, lag(offset_no) OVER (PARTITION BY feed, partition_no ORDER BY offset_no) AS before FROM {MESSAGES})
WHERE offset_no - before > 1
"""

_NOT_POSITIVE = " OR ".join(
    f"isfinite({column}) AND {column} <= 0" for column in PRICE_COLUMNS
)
QUOTE_QUALITY_REPORT = f"""
SELECT {utc_day("arrived_at")} AS arrival_day,
       CASE WHEN coalesce(symbol, '') = '' THEN 'no_symbol'
            WHEN quote_time IS NULL THEN 'no_time'
            WHEN NOT coalesce(isfinite(close_price), false) THEN 'no_close'
            WHEN {_NOT_POSITIVE} THEN 'bad_price'
            WHEN isfinite(high_price) AND isfinite(low_price)
                 AND close_price NOT BETWEEN low_price AND high_price THEN 'bad_range'
            WHEN volume < 0 THEN 'bad_volume'
            ELSE 'ok' END AS verdict,
       count(*) AS quote_count, count(DISTINCT symbol) AS symbol_count, min(quote_id) AS first_quote_id
FROM live_quotes
GROUP BY ALL
"""
