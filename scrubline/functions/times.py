"""SQL expressions for date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

_DAY_MILLIS = 86_400_000


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_millis({timestamp}) / {_DAY_MILLIS})))"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"


def utc_text(timestamp: str) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC."""
    millis = f"pmod(unix_millis({timestamp}), {_DAY_MILLIS})"
    hms = f"{millis} DIV 3600000, {millis} DIV 60000 % 60, {millis} DIV 1000 % 60"
    parts = f"{hms}, {millis} % 1000"
    return f"concat(string({utc_date(timestamp)}), format_string(' %02d:%02d:%02d.%03d', {parts}))"


def add_duration(timestamp: str, duration: timedelta) -> str:
    """Add exactly ``duration`` to a timestamp; interval arithmetic would be affected by DST."""
    return f"timestamp_micros(unix_micros({timestamp}) + {duration // timedelta(microseconds=1)}L)"
