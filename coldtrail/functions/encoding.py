"""Record serialization. Numbers and headers go through hex because ANSI mode has no cast; keys and values do not."""

from coldtrail.functions.binary import big_endian_hex
from coldtrail.functions.records import user_headers


def _length_prefix(data: str) -> str:
    """Encode the length as four bytes in hex, using -1 for null to distinguish it from empty."""
    return big_endian_hex(f"coalesce(octet_length({data}), -1)", 4)


def canonical_bytes(offset: str = "record_offset") -> str:
    """Serialize a record to the canonical form used to compare source, archived and restored records.

    The encoding covers the partition, source offset, timestamp, key, value and the user headers in order.
    """
    fixed_fields = [
        big_endian_hex("partition_no", 4),
        big_endian_hex(offset, 8),
        big_endian_hex("timestamp_ms", 8),
    ]
    header_hex = f"concat_ws('', {_length_prefix('h.key')}, hex(h.key), {_length_prefix('h.value')}, hex(h.value))"
    headers = [
        big_endian_hex(f"array_size({user_headers()})", 4),
        f"transform({user_headers()}, h -> {header_hex})",
    ]
    return f"""concat(
        unhex(concat({", ".join(fixed_fields)}, {_length_prefix("record_key")})), coalesce(record_key, X''),
        unhex({_length_prefix("record_value")}), coalesce(record_value, X''),
        unhex(concat_ws('', {", ".join(headers)})))"""


def record_sha256(offset: str = "record_offset") -> str:
    return f"sha2({canonical_bytes(offset)}, 256)"


def record_hash(offset: str = "record_offset") -> str:
    """Return :func:`record_sha256` as a 32-byte binary digest."""
    return f"unhex({record_sha256(offset)})"


def chained_sha256(hashes: str, order_by: str) -> str:
    """Aggregate a group's hashes into the SHA-256 of their ordered concatenation."""
    return f"sha2(listagg({hashes}) WITHIN GROUP (ORDER BY {order_by}), 256)"
