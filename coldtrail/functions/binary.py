"""Convert fixed-width signed integers to and from bytes, via hex because ANSI mode forbids the direct cast."""

_LOW_NIBBLE_MASK = f"{0x0F0F0F0F0F0F0F0F}L"


def _swap_nibbles(number: str) -> str:
    """Swap the nibbles of each byte, undoing the swap caused by reversing a hex string to change byte order."""
    return f"(shiftleft({number} & {_LOW_NIBBLE_MASK}, 4) | (shiftrightunsigned({number}, 4) & {_LOW_NIBBLE_MASK}))"


def big_endian_hex(number: str, size: int) -> str:
    low_bytes = number if size == 8 else f"{number} & {(1 << 8 * size) - 1}L"
    return f"lpad(hex({low_bytes}), {2 * size}, '0')"


def little_endian_hex(number: str, size: int) -> str:
    return f"rpad(reverse(hex({_swap_nibbles(f'bigint({number})')})), {2 * size}, '0')"


def to_little_endian(number: str, size: int) -> str:
    return f"unhex({little_endian_hex(number, size)})"


def hex_to_bigint(digits: str) -> str:
    """Parse up to 16 hex digits as a bigint. Only a 16-digit input can produce a negative value."""
    return f"bigint(conv({digits}, 16, -10))"


def from_little_endian(data: str, size: int) -> str:
    """Decode a signed little-endian integer of exactly ``size`` bytes; null for any other length."""
    unused_bits = 64 - 8 * size
    number = _swap_nibbles(
        hex_to_bigint(f"reverse(hex(if(octet_length({data}) = {size}, {data}, NULL)))")
    )
    return f"shiftright(shiftleft({number}, {unused_bits}), {unused_bits})"


def byte_length(data: str) -> str:
    """Return the length in bytes, or 0 for null."""
    return f"coalesce(bigint(octet_length({data})), 0)"


def lower_hex(data: str) -> str:
    return f"lower(hex({data}))"


def invert_middle_byte(data: str) -> str:
    """Flip every bit of the byte at index ``floor(length / 2)``. Empty input is returned unchanged."""
    middle = f"int(octet_length({data}) div 2)"
    inverted = to_little_endian(
        f"255 - {hex_to_bigint(f'hex(substr({data}, {middle} + 1, 1))')}", 1
    )
    modified = (
        f"concat(substr({data}, 1, {middle}), {inverted}, substr({data}, {middle} + 2))"
    )
    return f"if(octet_length({data}) = 0, {data}, {modified})"
