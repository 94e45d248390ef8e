"""Human-readable formatting of numbers and binary values for reports."""

from coldtrail.functions.sql import string_literal
from coldtrail.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, utc_day

_DECIMAL_UNITS = {"TB": 10**12, "GB": 10**9, "MB": 10**6, "kB": 10**3}


def _coalesce_na(text: str) -> str:
    return f"coalesce({text}, 'n/a')"


def format_message(template: str, *values: str) -> str:
    """Substitute a value for each ``%s`` in ``template``, rendering nulls as ``n/a``."""
    return f"format_string({', '.join([string_literal(template), *(_coalesce_na(f'string({v})') for v in values)])})"


def format_utc_minute(ms: str) -> str:
    """Format epoch milliseconds in UTC, e.g. ``2025-01-04 06:05``; null for null input."""
    hour_minute = (
        f"pmod({ms}, {DAY_MS}) div {HOUR_MS}, pmod({ms}, {HOUR_MS}) div {MINUTE_MS}"
    )
    return f"concat(string({utc_day(ms)}), format_string(' %02d:%02d', {hour_minute}))"


def format_duration(seconds: str) -> str:
    """Format a duration, e.g. ``7.0s``, ``1m 05s`` or ``2h 03m``."""
    whole_seconds = f"bigint({seconds})"
    return f"""CASE
        WHEN {seconds} IS NULL THEN 'n/a'
        WHEN {seconds} < 60 THEN format_string('%.1fs', double({seconds}))
        WHEN {seconds} < 3600 THEN format_string('%dm %02ds', {whole_seconds} div 60, {whole_seconds} % 60)
        ELSE format_string('%dh %02dm', {whole_seconds} div 3600, {whole_seconds} % 3600 div 60) END"""


def format_thousands(number: str) -> str:
    return _coalesce_na(f"format_number({number}, 0)")


def format_bytes(size: str) -> str:
    """Format a byte count in the largest decimal unit that fits, e.g. ``1.50 GB``."""
    unit_cases = " ".join(
        f"WHEN abs({size}) >= {factor} THEN concat(format_number({size} / {factor}, 2), ' {unit}')"
        for unit, factor in _DECIMAL_UNITS.items()
    )
    return _coalesce_na(
        f"CASE {unit_cases} ELSE concat(format_number({size}, 0), ' B') END"
    )


def format_usd(amount: str) -> str:
    return _coalesce_na(f"concat('$', format_number({amount}, 2))")


def decode_utf8_lossy(data: str) -> str:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return f"make_valid_utf8(string({data}))"


def base64_single_line(data: str) -> str:
    """Encode as padded base64, removing the line breaks that Spark inserts into long values."""
    line_breaks = string_literal("\r\n")
    return f"translate(base64({data}), {line_breaks}, '')"
