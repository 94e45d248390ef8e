"""Where the standard Kafka producer puts a key."""

from coldtrail.functions.binary import hex_to_bigint

# Parameters of 32-bit MurmurHash2, with the seed that the producer uses.
SEED = 0x9747B28C
MULTIPLIER = 0x5BD1E995

_UINT32_MASK = 0xFFFFFFFF


def _multiply_uint32(word: str) -> str:
    """An unsigned word times the 31-bit multiplier fits a bigint, so ANSI mode sees no overflow."""
    return f"((({word}) * {MULTIPLIER}L) & {_UINT32_MASK}L)"


def _xor_shift(word: str, bits: int) -> str:
    return f"({word} ^ shiftright({word}, {bits}))"


def _word(data: str, index: str) -> str:
    """The little-endian word number ``index``; bytes past the end count as 0."""
    highest_first = ", ".join(
        f"substr({data}, 4 * {index} + {byte}, 1)" for byte in (4, 3, 2, 1)
    )
    return hex_to_bigint(f"hex(concat({highest_first}))")


def murmur2(data: str) -> str:
    """The hash of binary data as an unsigned 32-bit number; null for null."""
    length = f"octet_length({data})"
    whole_words = f"int({length} div 4)"
    words = f"transform(array_repeat(0, {whole_words}), (slot, i) -> {_multiply_uint32(_word(data, 'i'))})"
    mix = f"(state, word) -> {_multiply_uint32('state')} ^ {_multiply_uint32(_xor_shift('word', 24))}"
    tail = f"if({length} % 4 = 0, state, {_multiply_uint32(f'state ^ {_word(data, whole_words)}')})"
    mixed = f"aggregate({words}, {SEED}L ^ {length}, {mix}, state -> {tail})"
    return f"transform(array({mixed}), state -> {_xor_shift(_multiply_uint32(_xor_shift('state', 13)), 15)})[0]"


def partition_for_key(key: str, partition_count: str) -> str:
    return f"int(({murmur2(key)} & {_UINT32_MASK >> 1}) % {partition_count})"
