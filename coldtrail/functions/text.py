"""Strict parsers for text produced by external tools."""

from coldtrail.functions.sql import listed, string_literal

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _anchor_pattern(pattern: str) -> str:
    return string_literal(rf"(?s)\A(?:{pattern})\z")


def full_match(text: str, pattern: str) -> str:
    """Check whether the entire text matches ``pattern``. A dot matches any character, including newlines."""
    return f"({text} RLIKE {_anchor_pattern(pattern)})"


def extract_group(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from a full match, or an empty string if there is no match."""
    return f"regexp_extract({text}, {_anchor_pattern(pattern)}, {group})"


def extract_number(
    text: str, pattern: str, group: int = 1, data_type: str = "BIGINT"
) -> str:
    """Cast the result of :func:`extract_group` to a number; null if there is no match or it is out of range."""
    return f"try_cast({extract_group(text, pattern, group)} AS {data_type})"


def trim_trailing_whitespace(line: str) -> str:
    whitespace = string_literal(" \t\r")
    return f"trim(TRAILING {whitespace} FROM {line})"


def clean_terminal_line(line: str) -> str:
    """Strip ANSI colour codes and trailing whitespace from a line of terminal output."""
    ansi_pattern = string_literal(r"\x1b\[[0-9;]*m")
    return trim_trailing_whitespace(f"regexp_replace({line}, {ansi_pattern}, '')")


def parse_strict_json(text: str, schema: str) -> str:
    """Generate exactly one value: the parsed document, or null unless the entire text is valid JSON.

    ``from_json`` alone returns partial results for a truncated document and ignores trailing content after a
    complete one. Wrapping the text in an envelope that must close properly rejects both. The result is a
    generator expression, which stops the optimizer from repeating the parse in every downstream filter.
    """
    options = listed(item for option in _STRICT_JSON_OPTIONS.items() for item in option)
    envelope = f"""concat('{{"documents":[', {text}, '],"closed":true}}')"""
    envelope_schema = string_literal(
        f"documents ARRAY<{schema}>, closed BOOLEAN, corrupt STRING"
    )
    is_valid = (
        "parsed.closed AND parsed.corrupt IS NULL AND array_size(parsed.documents) = 1"
    )
    return f"""explode(transform(
        array(from_json({envelope}, {envelope_schema}, map({options}))),
        parsed -> if({is_valid}, parsed.documents[0], NULL)))"""
