"""Vectorized reads of binary records: one NumPy operation per field instead of one Python call per value."""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa

NULL_LENGTH = -1
_PADDING = bytes(8)
_MAX_VARINT_BYTES = 10


class Cursors:
    """Track one read position per record in a shared buffer.

    Read methods take the indices of the records to read from. Reading past the end of a record clears its
    ``ok`` flag; further reads from that record are safe but return undefined values.
    """

    def __init__(self, chunks: list[bytes], starts: np.ndarray, ends: np.ndarray):
        self._data = b"".join([*chunks, _PADDING])
        self._position = np.array(starts, np.int64)
        self._end = np.asarray(ends, np.int64)
        self.ok = np.ones(len(starts), bool)

    def remaining(self, rows: np.ndarray) -> np.ndarray:
        return self._end[rows] - self._position[rows]

    def require(self, rows: np.ndarray, condition: np.ndarray) -> None:
        self.ok[rows[~condition]] = False

    def advance(self, rows: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Advance by ``sizes`` bytes and return the previous positions."""
        starts = self._position[rows]
        in_bounds = (sizes >= 0) & (sizes <= self._end[rows] - starts)
        self.require(rows, in_bounds)
        self._position[rows] = starts + np.where(in_bounds, sizes, 0)
        return starts

    def number(self, rows: np.ndarray, dtype: str) -> np.ndarray:
        size = np.dtype(dtype).itemsize
        strided_view = np.ndarray(
            len(self._data) - size + 1, dtype, self._data, strides=(1,)
        )
        return strided_view[self.advance(rows, size)]

    def varint(self, rows: np.ndarray) -> np.ndarray:
        """Read a zigzag-encoded variable-length integer from each record."""
        raw = np.zeros(len(rows), np.uint64)
        pending = np.arange(len(rows))
        for index in range(_MAX_VARINT_BYTES):
            byte = self.number(rows[pending], "u1")
            raw[pending] |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * index)
            pending = pending[byte >= 0x80]
            if not len(pending):
                break
        self.ok[rows[pending]] = False
        return (raw >> np.uint64(1)).astype(np.int64) ^ -(raw & np.uint64(1)).astype(
            np.int64
        )

    def spans(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Skip byte strings and return their (start, length) pairs. A negative length means null."""
        lengths = lengths.astype(np.int64)
        starts = self.advance(rows, np.maximum(lengths, 0))
        return np.column_stack([starts, np.where(self.ok[rows], lengths, NULL_LENGTH)])

    def gather(self, spans: np.ndarray) -> pa.Array:
        """Return the bytes of each span as a binary array. Spans must be in buffer order."""
        if not len(spans):
            return pa.array([], pa.binary())
        starts, lengths = spans[:, 0], spans[:, 1]
        offsets = np.column_stack([starts, starts + np.maximum(lengths, 0)]).ravel()
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._data)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return spans_and_gaps.take(
            pa.array(np.arange(len(spans)) * 2, mask=lengths < 0)
        ).cast(pa.binary())

    def require_utf8(self, rows: np.ndarray, spans: np.ndarray) -> None:
        values = self.gather(spans)
        try:
            values.cast(pa.string())
        except pa.ArrowInvalid:
            raw_values = values.fill_null(b"").to_pylist()
            self.require(
                rows,
                np.array(
                    [raw.decode(errors="ignore").encode() == raw for raw in raw_values]
                ),
            )


def get_binary_buffer(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Return zero-copy views of an Arrow binary column's data buffer and value offsets."""
    width = 8 if values.type in (pa.large_binary(), pa.large_string()) else 4
    _, offsets, data = values.buffers()
    return memoryview(data or b""), np.frombuffer(
        offsets, f"i{width}", len(values) + 1, width * values.offset
    )


def get_contiguous_bytes(values: pa.Array) -> memoryview:
    """Return a zero-copy view of the concatenated values of an Arrow binary column."""
    data, offsets = get_binary_buffer(values)
    return data[offsets[0] : offsets[-1]]


def sha256_per_value(values: pa.Array) -> pa.Array:
    data, offsets = get_binary_buffer(values)
    return pa.array(
        [
            hashlib.sha256(data[start:end]).digest()
            for start, end in pairwise(offsets.tolist())
        ],
        pa.binary(),
    )
