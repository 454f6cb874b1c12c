"""UTC date and timestamp arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_WITH_ZONE_PATTERN = (
    "T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)"
)


def epoch_day(timestamp: str) -> str:
    """Return the number of UTC days from the Unix epoch to a timestamp."""
    return f"int(floor(unix_seconds({timestamp}) / 86400))"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date({epoch_day(timestamp)})"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"


def elapsed_micros(start: str, end: str) -> str:
    """Return the microseconds elapsed from `start` to `end`."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def timestamp_from_micros(microseconds: int | None) -> str:
    """Build a timestamp literal from epoch microseconds. None yields a null timestamp."""
    return (
        "timestamp(NULL)"
        if microseconds is None
        else f"timestamp_micros({microseconds})"
    )


def timestamp_literal(text: str) -> str:
    """Build a timestamp literal from an ISO-8601 string, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    since_epoch = parsed.replace(tzinfo=parsed.tzinfo or UTC) - datetime.fromtimestamp(
        0, UTC
    )
    return timestamp_from_micros(since_epoch // timedelta(microseconds=1))


def parse_timestamp(text: str) -> str:
    """Parse an ISO-8601 timestamp with Z or an offset, or a date as midnight UTC. Anything else yields null."""
    with_seconds = f"""CASE substr({text}, 17, 1)
        WHEN ':' THEN {text} WHEN '' THEN concat({text}, 'T00:00:00Z') ELSE overlay({text}, ':00', 17, 0) END"""
    return rf"IF({text} RLIKE r'^{_DATE_PATTERN}({_TIME_WITH_ZONE_PATTERN})?\z', try_cast({with_seconds} AS TIMESTAMP), NULL)"


def format_utc(timestamp: str) -> str:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss in UTC, appending six fractional digits if they are nonzero."""
    seconds = f"string(timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00'))"
    fraction = f"pmod(unix_micros({timestamp}), {SECOND})"
    return f"concat({seconds}, IF({fraction} = 0, '', concat('.', lpad(string({fraction}), 6, '0'))))"
