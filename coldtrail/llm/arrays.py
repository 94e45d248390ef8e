"""NumPy helpers for ragged arrays and sparse matrices within a single batch."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# An odd base for polynomial hashes, and the multipliers of the SplitMix64 finalizer.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_MAX_GATHER_CELLS = 1 << 18


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the run index and the position within that run for each element of consecutive runs."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def to_list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def pack_binary_array(lengths: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack each run of values into one binary value, which Spark transfers far more cheaply than an array."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())],
    )


def unpack_binary_array(
    packed: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into run lengths and values. Inverse of :func:`pack_binary_array`."""
    packed = packed.cast(pa.binary())
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(packed) + 1, 4 * packed.offset)
    return np.diff(offsets) // dtype.itemsize, np.frombuffer(
        memoryview(data or b"")[offsets[0] : offsets[-1]], dtype
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def lookup_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on all input bits."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


class SpanHasher:
    """Compute a 64-bit polynomial hash of any span of a sequence in constant time. Equal spans hash equally."""

    def __init__(self, values: np.ndarray):
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(values) + 1, base, np.uint64))

        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            (values.astype(np.uint64) + np.uint64(1)) * compute_powers(_HASH_BASE)[:-1],
            out=self._sums[1:],
        )
        self._inverses = compute_powers(pow(_HASH_BASE, -1, 1 << 64))

    def __call__(
        self, starts: np.ndarray, ends: np.ndarray, kind: int = 0
    ) -> np.ndarray:
        """Hash each span ``[start, end)``. ``kind`` is a salt that separates e.g. prefix from suffix hashes."""
        return mix(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
            + np.uint64(kind << 56)
        )


@dataclass(frozen=True)
class Sparse:
    """A sparse matrix in coordinate (COO) format. Entries may be in any order, and duplicates are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @cached_property
    def T(self) -> "Sparse":
        return Sparse(self.columns, self.rows, self.values, self.shape[::-1])

    @cached_property
    def _rectangles(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Group rows by their number of entries, so that each group can use a batched matrix multiplication."""
        lengths = np.bincount(self.rows, minlength=self.shape[0])
        offsets = lengths_to_offsets(lengths)
        entries_by_row = np.argsort(self.rows, kind="stable")
        rows_by_length = np.argsort(lengths, kind="stable")[
            np.count_nonzero(lengths == 0) :
        ]
        groups = []
        for rows in np.split(rows_by_length, run_starts(lengths[rows_by_length]))[1:]:
            entries = entries_by_row[offsets[rows, None] + np.arange(lengths[rows[0]])]
            groups.append(
                (rows, self.columns[entries], self.values[entries][:, None, :])
            )
        return groups

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        if dense.ndim == 1:
            return np.bincount(
                self.rows, self.values * dense[self.columns], self.shape[0]
            ).astype(dense.dtype)
        product = np.zeros((self.shape[0], dense.shape[1]), dense.dtype)
        for rows, columns, values in self._rectangles:
            chunk_size = 1 + _MAX_GATHER_CELLS // (
                1 + columns.shape[1] * dense.shape[1]
            )
            for start in range(0, len(rows), chunk_size):
                chunk = slice(start, start + chunk_size)
                product[rows[chunk]] = (values[chunk] @ dense[columns[chunk]])[:, 0]
        return product
