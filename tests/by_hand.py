"""Pure Python reference implementations of the parsers and series selection, used to verify Spark results."""

import csv
import json
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from tests.support import read_table

PRICE_KEYS = ("open", "high", "low", "close", "adjClose")


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def round_to_six_decimals(value: float | Decimal) -> Decimal:
    return Decimal(str(value)).quantize(
        Decimal("0.000001"), ROUND_HALF_UP, Context(prec=400)
    )


def json_object(payload: bytes | None) -> dict | None:
    try:
        value = json.loads(
            (payload or b"").decode(),
            parse_float=Decimal,
            parse_constant=lambda _: None,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def text(value: object) -> str | None:
    return value if isinstance(value, str) else None


def number(value: object) -> float | None:
    return (
        float(value)
        if type(value) in (int, Decimal) and math.isfinite(Decimal(value))
        else None
    )


def parse_int64(value: object) -> int | None:
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def parse_timestamp(value: object) -> datetime | None:
    try:
        parsed = datetime.fromisoformat(text(value) or "")
    except ValueError:
        return None
    if len(value) == 10:
        return parsed.replace(tzinfo=UTC)
    return parsed.astimezone(UTC) if parsed.tzinfo else None


def deduplicate_messages(data_dir: str, table: str) -> dict[tuple[int, int], dict]:
    return {
        (row["partition_no"], row["offset_no"]): row
        for row in read_table(data_dir, table)
    }


def to_archive_row(
    fields: dict | None, price_limit: int = 10_000, volume_limit: int = 2**31
) -> tuple | str:
    """Convert a parsed quote to an archive row, or return its rejection reason."""
    if fields is None:
        return "malformed"
    prices = [
        None if number(fields.get(key)) is None else round_to_six_decimals(fields[key])
        for key in PRICE_KEYS
    ]
    volume = parse_int64(fields.get("volume"))
    timestamp = parse_timestamp(fields.get("date"))
    if any(price is not None and abs(price) >= price_limit for price in prices):
        return "price_overflow"
    if volume is not None and not -volume_limit <= volume < volume_limit:
        return "volume_overflow"
    return (text(fields.get("name")), timestamp and timestamp.date(), *prices, volume)


def read_csv_quotes(data_dir: str) -> Iterator[tuple[int, int, dict | None]]:
    """Yield (file_id, line_no, quote) per data line; quote is None if the line has more fields than the header."""
    symbols = {
        row["file_id"]: row["symbol"] for row in read_table(data_dir, "quote_files")
    }
    lines = {}
    for row in read_table(data_dir, "quote_file_lines"):
        stripped_line = row["line_text"].lstrip("\N{BYTE ORDER MARK}").rstrip("\r")
        lines[row["file_id"], row["line_no"]] = next(csv.reader([stripped_line]))
    for (file_id, line_no), fields in lines.items():
        header = lines.get((file_id, 1))
        if file_id not in symbols or header is None or fields in ([], header):
            continue
        record = defaultdict(str, zip(header, fields))
        quote = {"date": record["date"] or None, "name": symbols[file_id]}
        for key in PRICE_KEYS:
            quote[key] = (
                Decimal(record[key])
                if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e\d+)? *", record[key])
                else None
            )
        quote["volume"] = (
            int(record["volume"])
            if re.fullmatch(r" *[+-]?\d+ *", record["volume"])
            else None
        )
        yield file_id, line_no, quote if len(fields) <= len(header) else None


def load_tick_series(
    data_dir: str,
) -> dict[str, list[tuple[int, str, datetime, float]]]:
    """Return each symbol's valid quotes as (id, symbol, time, close) tuples, ordered by time and ID."""
    series = defaultdict(list)
    for row in read_table(data_dir, "live_quotes"):
        if (
            row["symbol"] is not None
            and row["quote_time"]
            and is_finite(row["close_price"])
        ):
            series[row["symbol"]].append(
                (row["quote_id"], row["symbol"], row["quote_time"], row["close_price"])
            )
    return {
        symbol: sorted(ticks, key=lambda tick: (tick[2], tick[0]))
        for symbol, ticks in series.items()
    }


def load_daily_series(data_dir: str) -> dict[str, dict[str, float]]:
    """Return the most recently loaded positive price for each symbol and day, in date order."""
    series = defaultdict(dict)
    for row in sorted(
        read_table(data_dir, "daily_prices"),
        key=lambda row: (row["price_date"], row["price_id"]),
    ):
        if is_finite(row["price"]) and row["price"] > 0:
            series[row["symbol"]][row["price_date"]] = row["price"]
    return series


def clip_return(value: float) -> float:
    return max(-0.2, min(0.2, value))


def compute_daily_returns(data_dir: str) -> dict[str, dict[str, float]]:
    """Compute clipped daily returns for symbols that have at least 30 returns."""
    return {
        symbol: {
            day: clip_return(prices[day] / prev_price - 1)
            for day, prev_price in zip(list(prices)[1:], prices.values())
        }
        for symbol, prices in load_daily_series(data_dir).items()
        if len(prices) > 30
    }


def to_utc_date(timestamp: datetime) -> date:
    return timestamp.astimezone(UTC).date()
