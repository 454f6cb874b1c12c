"""Table and message schemas as Spark DDL strings."""

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "adj_close")

# Map each price column to its field name in quote messages and CSV headers.
PRICE_KEYS = {
    "open_price": "open",
    "high_price": "high",
    "low_price": "low",
    "close_price": "close",
    "adj_close": "adjClose",
}

QUOTE_COLUMNS = ("symbol", "quote_time", *PRICE_COLUMNS, "volume")
RULE_COLUMNS = ("symbol", "price_type", "condition_text", "threshold", "rule_time")
BAR_COLUMNS = ("symbol", "trade_date", *PRICE_COLUMNS, "volume")
MESSAGE_POSITION = ("partition_no", "offset_no")
LINE_KEY = ("file_id", "line_no")

ARCHIVE_PRICE = "decimal(10,6)"

# Archive column types before and after type widening.
NARROW_TYPES = {**dict.fromkeys(PRICE_COLUMNS, ARCHIVE_PRICE), "volume": "int"}
WIDE_TYPES = {**dict.fromkeys(PRICE_COLUMNS, "decimal(18,6)"), "volume": "bigint"}

QUOTES = (
    "quote_id bigint, symbol string, quote_time timestamp, open_price double, high_price double, "
    "low_price double, close_price double, adj_close double, volume bigint, arrived_at timestamp"
)
RULES = (
    "rule_id bigint, symbol string, price_type string, condition_text string, threshold double, "
    "rule_time timestamp, arrived_at timestamp"
)
MESSAGES = "offset_no bigint, partition_no bigint, topic string, arrived_at timestamp, payload binary"
SUBMISSIONS = (
    "submission_id bigint, symbol string, submitted_at timestamp, entry_text string"
)
DAILY_PRICES = "price_id bigint, symbol string, price_date string, price double"
BAR = "symbol string, trade_date date, " + ", ".join(
    f"{column} {data_type}" for column, data_type in NARROW_TYPES.items()
)
ARCHIVE = f"archive_id bigint, {BAR}"
FILES = "file_id bigint, file_name string, symbol string"
FILE_LINES = "file_id bigint, line_no bigint, line_text string"

TABLES = {
    "live_quotes": QUOTES,
    "alert_rules": RULES,
    "quote_messages": MESSAGES,
    "rule_messages": MESSAGES,
    "threshold_submissions": SUBMISSIONS,
    "daily_prices": DAILY_PRICES,
    "quote_archive": ARCHIVE,
    "quote_files": FILES,
    "quote_file_lines": FILE_LINES,
}
