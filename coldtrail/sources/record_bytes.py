"""Binary serialization of record batches, for tasks that already hash or compress them.

Variable-length header lists are encoded with Arrow compute kernels. Doing this in Spark requires a higher-order
function, which would disable whole-stage code generation for the stage, including its processing of record values.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coldtrail.functions.records import (
    METADATA_HEADERS,
    ORIGINAL_OFFSET,
    ORIGINAL_TIMESTAMP,
)
from coldtrail.sources.cursors import NULL_LENGTH

#: Input columns for the two encodings, in addition to the offset.
CONTENT_COLUMNS = (
    "partition_no",
    "timestamp_ms",
    "record_key",
    "record_value",
    "headers",
)
_MAX_UINT16 = 0xFFFF

Records = pa.RecordBatch | Mapping[str, pa.Array]


def _numbers(values: pa.Array | np.ndarray, dtype: str) -> pa.Array:
    packed = np.asarray(values).astype(dtype)
    return pa.Array.from_buffers(
        pa.binary(packed.itemsize), len(packed), [None, pa.py_buffer(packed)]
    )


def _length_prefixed(values: pa.Array, dtype: str) -> tuple[pa.Array, pa.Array]:
    return _numbers(pc.binary_length(values).fill_null(NULL_LENGTH), dtype), values


def _concat_binary(*parts: pa.Array | pa.Scalar) -> pa.Array:
    return pc.binary_join_element_wise(
        *(part.cast(pa.binary()) for part in parts), b"", null_handling="replace"
    )


def _concat_headers_per_record(counts: np.ndarray, headers: pa.Array) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)).astype(np.int32), headers
        ),
        b"",
    )


def _flatten_headers(records: Records) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return the header count per record, and the flattened header keys and values."""
    return (
        records["headers"].value_lengths().fill_null(0).to_numpy(),
        *records["headers"].flatten().flatten(),
    )


def encode_canonical_records(
    records: Records, offset_column: str = "record_offset"
) -> pa.Array:
    """Encode records to the same bytes as :func:`coldtrail.functions.encoding.canonical_bytes`."""
    counts, keys, values = _flatten_headers(records)
    is_user_header = ~np.asarray(
        pc.is_in(keys, pa.array([*METADATA_HEADERS, None], keys.type))
    )
    counts = np.bincount(
        np.repeat(np.arange(len(counts)), counts)[is_user_header], minlength=len(counts)
    )
    return _concat_binary(
        _numbers(records["partition_no"], ">i4"),
        _numbers(records[offset_column], ">i8"),
        _numbers(records["timestamp_ms"], ">i8"),
        *_length_prefixed(records["record_key"], ">i4"),
        *_length_prefixed(records["record_value"], ">i4"),
        _numbers(counts, ">i4"),
        _concat_headers_per_record(
            counts,
            _concat_binary(
                *_length_prefixed(keys.filter(is_user_header), ">i4"),
                *_length_prefixed(values.filter(is_user_header), ">i4"),
            ),
        ),
    )


def encode_archive_frames(records: Records) -> pa.Array:
    """Encode source records as archive frames, appending each record's offset and timestamp as its last two headers."""
    counts, keys, values = _flatten_headers(records)
    offsets, timestamps = (
        _numbers(records[name], "<i8") for name in ("record_offset", "timestamp_ms")
    )
    metadata_headers = {ORIGINAL_OFFSET: offsets, ORIGINAL_TIMESTAMP: timestamps}
    keys = keys.fill_null("")
    if (
        max(
            counts.max(initial=0) + len(metadata_headers),
            pc.binary_length(keys).to_numpy().max(initial=0),
        )
        > _MAX_UINT16
    ):
        raise ValueError(
            "a record has a header key or a number of headers that does not fit 2 bytes"
        )
    fields = [
        timestamps,
        offsets,
        *_length_prefixed(records["record_key"], "<i4"),
        *_length_prefixed(records["record_value"], "<i4"),
        _numbers(counts + len(metadata_headers), "<u2"),
        _concat_headers_per_record(
            counts,
            _concat_binary(
                *_length_prefixed(keys, "<u2"), *_length_prefixed(values, "<i4")
            ),
        ),
    ]
    for key, header_values in metadata_headers.items():
        fields += [
            *_length_prefixed(pa.repeat(key, len(counts)), "<u2"),
            *_length_prefixed(header_values, "<i4"),
        ]
    return _concat_binary(
        _numbers(
            sum(pc.binary_length(field).fill_null(0).to_numpy() for field in fields),
            "<u4",
        ),
        *fields,
    )
