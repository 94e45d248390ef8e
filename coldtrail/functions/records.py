"""Expressions over a record's ``timestamp_ms``, ``record_key``, ``record_value`` and ``headers`` columns."""

from coldtrail.functions.binary import (
    byte_length,
    hex_to_bigint,
    from_little_endian,
    to_little_endian,
)
from coldtrail.functions.sql import array_length, array_sum, listed, string_literal

# Metadata headers added by backups and restores to trace a record to its source. They are not part of its content.
ORIGINAL_OFFSET = "x-original-offset"
ORIGINAL_TIMESTAMP = "x-original-timestamp"
SOURCE_PARTITION = "x-source-partition"
SOURCE_CLUSTER = "x-source-cluster"
METADATA_HEADERS = (
    ORIGINAL_OFFSET,
    ORIGINAL_TIMESTAMP,
    SOURCE_PARTITION,
    SOURCE_CLUSTER,
)

CREATE_TIME = 0

# Sizes of a frame's fixed fields (length, timestamp, offset, key and value lengths, header count) and of a
# header's two length fields.
_FRAME_FIELDS_BYTES = 4 + 8 + 8 + 4 + 4 + 2
_HEADER_FIELDS_BYTES = 2 + 4


def header(key: str) -> str:
    """Return the value of the last header with the given key."""
    position_from_end = (
        f"int(array_position(reverse(headers.key), {string_literal(key)}))"
    )
    return f"get(headers, array_size(headers) - {position_from_end}).value"


def header_equals(key: str, number: str, size: int) -> str:
    """Check whether a metadata header equals ``number``, using a null-safe comparison that never returns null."""
    return f"({header(key)} <=> {to_little_endian(number, size)})"


def source_offset() -> str:
    """Return the source offset of an archived or restored record; null if its header is missing or malformed."""
    return from_little_endian(header(ORIGINAL_OFFSET), 8)


def user_headers() -> str:
    return f"coalesce(filter(headers, h -> h.key NOT IN ({listed(METADATA_HEADERS)})), array())"


def has_duplicate_headers() -> str:
    return (
        f"({array_length('array_distinct(headers.key)')} < {array_length('headers')})"
    )


def schema_id(value: str = "record_value") -> str:
    """Extract the id from Schema Registry wire format (a zero byte, then four big-endian bytes); otherwise null."""
    is_wire_format = f"octet_length({value}) >= 5 AND substr({value}, 1, 1) = X'00'"
    return f"if({is_wire_format}, {hex_to_bigint(f'hex(substr({value}, 2, 4))')}, NULL)"


def data_bytes() -> str:
    return f"({byte_length('record_key')} + {byte_length('record_value')})"


def record_size() -> str:
    """Return a record's size in a write batch: key and value bytes, plus header key characters and value bytes."""
    header_sizes = (
        f"transform(headers, h -> char_length(h.key) + {byte_length('h.value')})"
    )
    return f"({data_bytes()} + {array_sum(header_sizes)})"


def archive_frame_size() -> str:
    """Compute the size of a source record's archive frame, including metadata headers, without serializing it."""
    metadata_bytes = sum(
        _HEADER_FIELDS_BYTES + len(key) + 8
        for key in (ORIGINAL_OFFSET, ORIGINAL_TIMESTAMP)
    )
    header_sizes = [
        byte_length(f"array_join(CAST(headers.{field} AS ARRAY<STRING>), '')")
        for field in ("key", "value")
    ]
    header_overhead = f"{_HEADER_FIELDS_BYTES}L * {array_length('headers')}"
    return f"({_FRAME_FIELDS_BYTES + metadata_bytes} + {data_bytes()} + {header_overhead} + {' + '.join(header_sizes)})"
