"""UTC date and time window helpers for epoch milliseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def to_epoch_ms(timestamp: str) -> int:
    """Convert an ISO 8601 date or datetime to epoch milliseconds, assuming UTC if it has no time zone."""
    parsed = datetime.fromisoformat(timestamp)
    parsed = parsed.replace(tzinfo=parsed.tzinfo or UTC)
    return (parsed - datetime.fromtimestamp(0, UTC)) // timedelta(milliseconds=1)


def epoch_day(ms: str) -> str:
    """Return days since the epoch using floor division, so that -1 ms is day -1."""
    return f"(({ms} - pmod({ms}, {DAY_MS})) div {DAY_MS})"


def utc_day(ms: str = "timestamp_ms") -> str:
    return f"date_from_unix_date(int({epoch_day(ms)}))"


def day_start_ms(day: str = "day") -> str:
    return f"(unix_date({day}) * {DAY_MS}L)"


def day_end_ms(day: str = "day") -> str:
    """Return the last millisecond of a day."""
    return f"({day_start_ms(day)} + {DAY_MS - 1})"


def is_day_boundary(ms: str) -> str:
    """Check whether a timestamp is at midnight or 1 ms before it, where off-by-one window errors show up."""
    return f"pmod({ms}, {DAY_MS}) IN (0, {DAY_MS - 1})"


def overlaps_window(
    first_ms: str,
    last_ms: str,
    start: str = "window_start_ms",
    end: str = "window_end_ms",
) -> str:
    """Check whether a time range overlaps a window. Bounds are inclusive, and a null bound is unbounded."""
    return f"(coalesce({last_ms} >= {start}, true) AND coalesce({first_ms} <= {end}, true))"


def in_window(
    ms: str, start: str = "window_start_ms", end: str = "window_end_ms"
) -> str:
    return overlaps_window(ms, ms, start, end)


def day_in_window(
    day: str, start: str = "window_start_ms", end: str = "window_end_ms"
) -> str:
    """Check whether a day is fully contained in a window."""
    return f"({in_window(day_start_ms(day), start, end)} AND {in_window(day_end_ms(day), start, end)})"
