"""Binary format of archive objects, and decoding of objects into rows.

An object consists of a header, a compressed payload of frames and a footer; all numbers are little-endian. A frame
contains its length (u32), timestamp and offset (i64), key and value (i32 length, negative for null, then the bytes),
a header count (u16), and each header's key (u16 length) and value. Frames are built by
:func:`coldtrail.sources.record_bytes.encode_archive_frames`.

Decoding is all-or-nothing per object. A payload larger than one batch is therefore decompressed twice, in chunks:
once to validate it and once to extract its frames. Memory usage does not grow with object size.
"""

import hashlib
import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from coldtrail.sources.cursors import (
    NULL_LENGTH,
    Cursors,
    sha256_per_value,
    get_contiguous_bytes,
)
from coldtrail.sources.files import Files, FileView, AtomicFile
from coldtrail.sources.record_bytes import encode_canonical_records

# Object layout constants. The header contains the magic bytes, version, codec, two padding bytes, record count, and
# first and last offsets. The footer contains the CRC-32 of all preceding bytes and the trailing magic bytes.
START_MARK, END_MARK = b"KBAK", b"BKAE"
VERSION = 1
UNCOMPRESSED, ZSTD = 0, 1
HEADER_LAYOUT = "<4sBBxxqqq"
FOOTER_LAYOUT = "<I4s"
HEADER_BYTES = struct.calcsize(HEADER_LAYOUT)
FOOTER_BYTES = struct.calcsize(FOOTER_LAYOUT)
ZSTD_LEVEL = 3

READABLE = "readable"

#: Maximum frame size. Each frame must be fully buffered, so an object with a larger frame is treated as unreadable.
HELD_PAYLOAD_BYTES = 256 << 20
# zstd's compression ratio is at most 32,768:1, so this bounds the output of a single decompress call.
_FEED_BYTES = 4096
_MIN_FRAME_BYTES = 30
_MIN_HEADER_BYTES = 6
_VALUE_PREFIX_BYTES = 5
# Parsing and copying the fields of small frames takes about 10x their size in memory, which workers do not release.
_BATCH_BYTES = 2 << 20

OBJECT_COLUMNS = {
    "status": pa.string(),
    "actual_bytes": pa.int64(),
    "actual_sha256": pa.string(),
    "header_records": pa.int64(),
    "header_first_offset": pa.int64(),
    "header_last_offset": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_sha256": pa.string(),
}
FRAME_COLUMNS = {
    "frame_no": pa.int32(),
    "record_offset": pa.int64(),
    "previous_offset": pa.int64(),
    "timestamp_ms": pa.int64(),
    "record_key": pa.binary(),
    "record_value": pa.binary(),
    "headers": pa.list_(pa.struct([("key", pa.string()), ("value", pa.binary())])),
    "record_bytes": pa.int64(),
    "value_start": pa.binary(),
    "record_hash": pa.binary(),
}

ObjectContent = memoryview | FileView


class ObjectWriter:
    """Streaming writer that compresses frames into one object. Without a ``file``, only computes size and checksum."""

    RESULT = "compressed_size BIGINT, sha256 STRING"

    def __init__(
        self,
        file: AtomicFile | None,
        records: int,
        first_offset: int,
        last_offset: int,
        payload_bytes: int,
    ):
        self._file = file
        self._digest = hashlib.sha256()
        self._crc = 0
        self._size = 0
        self._compressor = zstandard.ZstdCompressor(level=ZSTD_LEVEL).compressobj(
            size=payload_bytes
        )
        self._append(
            struct.pack(
                HEADER_LAYOUT,
                START_MARK,
                VERSION,
                ZSTD,
                records,
                first_offset,
                last_offset,
            )
        )

    def _append(self, data: bytes) -> None:
        self._crc, self._size = zlib.crc32(data, self._crc), self._size + len(data)
        self._digest.update(data)
        if self._file:
            self._file.write(data)

    def add_payload(self, payload: bytes | memoryview) -> None:
        self._append(self._compressor.compress(payload))

    def write(self, rows: pa.RecordBatch) -> None:
        self.add_payload(get_contiguous_bytes(rows["data"]))

    def close(self) -> tuple[int, str]:
        self._append(self._compressor.flush())
        self._append(struct.pack(FOOTER_LAYOUT, self._crc, END_MARK))
        if self._file:
            self._file.commit()
        return self._size, self._digest.hexdigest()


def iter_payload_chunks(content: ObjectContent) -> Iterator[memoryview]:
    """Yield the uncompressed payload of a readable object in chunks of complete frames."""
    return (
        chunk.payload
        for chunk in _ParsedObject(content, zstandard.ZstdDecompressor()).pieces()
    )


class _CorruptPayloadError(Exception):
    pass


class _FrameChunk(NamedTuple):
    """Consecutive complete frames of a payload, with the count and last offset of the preceding frames."""

    payload: memoryview
    frame_ends: np.ndarray
    frames_before: int
    offset_before: int


def _sha256(blocks: Iterable[memoryview]) -> str:
    digest = hashlib.sha256()
    for block in blocks:
        digest.update(block)
    return digest.hexdigest()


def _decompress(
    blocks: Iterable[memoryview], decompressor: zstandard.ZstdDecompressor
) -> Iterator[bytes]:
    """Decompress one or more complete zstd frames. Raises on truncated input or trailing bytes."""
    stream = decompressor.decompressobj()
    for data in (
        block[pos : pos + _FEED_BYTES]
        for block in blocks
        for pos in range(0, len(block), _FEED_BYTES)
    ):
        while data:
            stream = decompressor.decompressobj() if stream.eof else stream
            yield stream.decompress(data)
            data = stream.unused_data
    if not stream.eof:
        raise _CorruptPayloadError


def _find_frame_ends(payload: bytes) -> list[int]:
    """Return the end position of each complete frame."""
    read_length = struct.Struct("<I").unpack_from
    ends, position, size = [], 0, len(payload)
    while position + 4 <= size:
        length = 4 + read_length(payload, position)[0]
        if not _MIN_FRAME_BYTES <= length <= HELD_PAYLOAD_BYTES:
            raise _CorruptPayloadError
        position += length
        ends.append(position)
    return ends[:-1] if position > size else ends


def _split_on_frame_boundaries(
    chunks: Iterable[bytes | memoryview],
) -> Iterator[_FrameChunk]:
    """Re-chunk a payload on frame boundaries. Raises unless the frame lengths sum to exactly the payload size."""
    buffer = []
    buffered_bytes = 0
    flush_threshold = _BATCH_BYTES
    frame_count = 0
    last_offset = 0
    for chunk in chain(filter(len, chunks), [b""]):
        buffer.append(chunk)
        buffered_bytes += len(chunk)
        if buffered_bytes >= flush_threshold or not chunk:
            payload = b"".join(buffer)
            bounds = [0, *_find_frame_ends(payload)]
            if bounds[-1]:
                yield _FrameChunk(
                    memoryview(payload)[: bounds[-1]],
                    np.array(bounds[1:]),
                    frame_count,
                    last_offset,
                )
                frame_count = frame_count + len(bounds) - 1
                last_offset = struct.unpack_from("<Iqq", payload, bounds[-2])[2]
            buffer = [payload[bounds[-1] :]]
            buffered_bytes = buffered_bytes - bounds[-1]
            flush_threshold = max(_BATCH_BYTES, 2 * buffered_bytes)
    if buffered_bytes:
        raise _CorruptPayloadError


class _ParsedObject:
    """A stored object, parsed up to the first validation failure. Attribute names match ``OBJECT_COLUMNS``."""

    header_records = header_first_offset = header_last_offset = payload_bytes = None

    def __init__(
        self, content: ObjectContent, decompressor: zstandard.ZstdDecompressor
    ):
        self._content = content
        self._decompressor = decompressor
        self.actual_bytes = len(content)
        #: The buffered payload, or ``None`` if it is valid but too large to keep in memory.
        self.held: list[_FrameChunk] | None = []
        self.status = self._open()

    def _blocks(self, start: int = 0, spare: int = 0) -> Iterator[memoryview]:
        end = self.actual_bytes - spare
        return (
            self._content[pos : min(pos + _BATCH_BYTES, end)]
            for pos in range(start, end, _BATCH_BYTES)
        )

    def _open(self) -> str:
        if self.actual_bytes < HEADER_BYTES + FOOTER_BYTES:
            return "too_short"
        start_magic, version, self._codec, *header_fields = struct.unpack(
            HEADER_LAYOUT, self._content[:HEADER_BYTES]
        )
        crc, end_magic = struct.unpack(FOOTER_LAYOUT, self._content[-FOOTER_BYTES:])
        if (start_magic, end_magic) != (START_MARK, END_MARK):
            return "bad_magic"
        if version != VERSION:
            return "bad_version"
        if crc != reduce(
            lambda acc, block: zlib.crc32(block, acc),
            self._blocks(spare=FOOTER_BYTES),
            0,
        ):
            return "bad_crc"
        self.header_records, self.header_first_offset, self.header_last_offset = (
            header_fields
        )
        if self._codec not in (UNCOMPRESSED, ZSTD):
            return "bad_codec"
        try:
            self.payload_bytes, self.held = self._read_through()
        except (_CorruptPayloadError, zstandard.ZstdError):
            return "bad_payload"
        return READABLE

    def _read_pieces(self) -> Iterator[_FrameChunk]:
        body = self._blocks(HEADER_BYTES, FOOTER_BYTES)
        return _split_on_frame_boundaries(
            _decompress(body, self._decompressor) if self._codec == ZSTD else body
        )

    def _read_through(self) -> tuple[int, list[_FrameChunk] | None]:
        """Return the payload size, and its chunks if they fit in one batch. Larger payloads are validated here."""
        size, chunks = 0, []
        for chunk in self._read_pieces():
            size += len(chunk.payload)
            chunks.append(chunk)
            while size > _BATCH_BYTES and chunks:
                if len(_FrameBatch([(0, chunks.pop())]).spoiled):
                    raise _CorruptPayloadError
        return size, chunks if size <= _BATCH_BYTES else None

    def pieces(self) -> Iterable[_FrameChunk]:
        return self._read_pieces() if self.held is None else self.held

    @cached_property
    def actual_sha256(self) -> str:
        return _sha256(self._blocks())

    @cached_property
    def payload_sha256(self) -> str | None:
        return (
            _sha256(chunk.payload for chunk in self.pieces())
            if self.status == READABLE
            else None
        )


class _FrameBatch:
    """Vectorized frame parser for ``(object index, chunk)`` pairs. One malformed frame invalidates its whole object."""

    def __init__(
        self,
        indexed_chunks: list[tuple[int, _FrameChunk]],
        object_rows: pa.RecordBatch | None = None,
    ):
        chunks = [chunk for _, chunk in indexed_chunks]
        self._owners = object_rows
        counts = np.array([len(chunk.frame_ends) for chunk in chunks], np.int64)
        first_rows = np.cumsum(counts) - counts

        def repeat_per_frame(values: Iterable[int]) -> np.ndarray:
            return np.repeat(np.fromiter(values, np.int64), counts)

        self.owner = repeat_per_frame(
            object_index for object_index, _ in indexed_chunks
        )
        self._ends = np.concatenate(
            [counts[:0], *(chunk.frame_ends for chunk in chunks)]
        )
        self._ends += repeat_per_frame(
            np.cumsum([0, *(len(chunk.payload) for chunk in chunks)])[:-1]
        )
        starts = np.concatenate([[0], self._ends])[:-1] + 4
        self._cursors = cursors = Cursors(
            [chunk.payload for chunk in chunks], starts, self._ends
        )

        rows = np.arange(len(self.owner))
        self._frame_no = (
            rows
            + 1
            + repeat_per_frame(chunk.frames_before for chunk in chunks)
            - repeat_per_frame(first_rows)
        )
        self._timestamps = cursors.number(rows, "<i8")
        self._offsets = cursors.number(rows, "<i8")
        self._previous_offsets = np.roll(self._offsets, 1)
        self._previous_offsets[first_rows] = [chunk.offset_before for chunk in chunks]
        self._keys = cursors.spans(rows, cursors.number(rows, "<i4"))
        self._values = cursors.spans(rows, cursors.number(rows, "<i4"))
        self._locate_headers(rows)
        cursors.require(rows, cursors.remaining(rows) == 0)
        self.spoiled = np.unique(self.owner[~cursors.ok])
        self._sound = rows[~np.isin(self.owner, self.spoiled)]

    def _locate_headers(self, rows: np.ndarray) -> None:
        cursors = self._cursors
        counts = cursors.number(rows, "<u2").astype(np.int64)
        cursors.require(rows, counts * _MIN_HEADER_BYTES <= cursors.remaining(rows))
        self._header_counts = counts = np.where(cursors.ok, counts, 0)
        self._first_header = np.cumsum(counts) - counts
        self._header_keys, self._header_values = np.full(
            (2, counts.sum(), 2), NULL_LENGTH, np.int64
        )
        for index in range(counts.max(initial=0)):
            rows = rows[counts[rows] > index]
            slots = self._first_header[rows] + index
            self._header_keys[slots] = cursors.spans(rows, cursors.number(rows, "<u2"))
            cursors.require_utf8(rows, self._header_keys[slots])
            self._header_values[slots] = cursors.spans(
                rows, cursors.number(rows, "<i4")
            )

    def slices(self) -> list[np.ndarray]:
        """Return the frame indices of readable objects, in slices of bounded size regardless of object size."""
        split_points = (
            np.flatnonzero(np.diff(self._ends[self._sound] // _BATCH_BYTES)) + 1
        )
        return [rows for rows in np.split(self._sound, split_points) if len(rows)]

    def frame_no(self, rows: np.ndarray) -> pa.Array:
        return pa.array(self._frame_no[rows], pa.int32())

    def record_offset(self, rows: np.ndarray) -> pa.Array:
        return pa.array(self._offsets[rows])

    def previous_offset(self, rows: np.ndarray) -> pa.Array:
        return pa.array(self._previous_offsets[rows], mask=self._frame_no[rows] == 1)

    def timestamp_ms(self, rows: np.ndarray) -> pa.Array:
        return pa.array(self._timestamps[rows])

    def record_key(self, rows: np.ndarray) -> pa.Array:
        return self._cursors.gather(self._keys[rows])

    def record_value(self, rows: np.ndarray) -> pa.Array:
        return self._cursors.gather(self._values[rows])

    def value_start(self, rows: np.ndarray) -> pa.Array:
        """Return the prefix of each value needed to extract its schema ID."""
        starts, lengths = self._values[rows].T
        return self._cursors.gather(
            np.column_stack([starts, np.minimum(lengths, _VALUE_PREFIX_BYTES)])
        )

    def _header_slots(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return these frames' indices into the flat header arrays, and the list offsets that group them by frame."""
        counts = self._header_counts[rows]
        list_offsets = np.concatenate([[0], np.cumsum(counts)])
        return (
            np.arange(list_offsets[-1])
            + np.repeat(self._first_header[rows] - list_offsets[:-1], counts),
            list_offsets,
        )

    def record_bytes(self, rows: np.ndarray) -> pa.Array:
        """Compute the same size as :func:`coldtrail.functions.records.record_size` without sending data to the JVM."""
        slots, list_offsets = self._header_slots(rows)
        key_lengths = pc.utf8_length(
            self._cursors.gather(self._header_keys[slots]).view(pa.string())
        ).to_numpy()
        header_sizes = np.diff(
            np.cumsum(
                np.append(0, key_lengths + self._header_values[slots, 1].clip(0))
            )[list_offsets]
        )
        return pa.array(
            self._keys[rows, 1].clip(0) + self._values[rows, 1].clip(0) + header_sizes
        )

    def headers(self, rows: np.ndarray) -> pa.Array:
        slots, list_offsets = self._header_slots(rows)
        keys = self._cursors.gather(self._header_keys[slots]).view(pa.string())
        values = self._cursors.gather(self._header_values[slots])
        pairs = pa.StructArray.from_arrays([keys, values], ["key", "value"])
        return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), pairs)

    def record_hash(self, rows: np.ndarray) -> pa.Array:
        """Hash each record's canonical bytes. Requires a ``partition_no`` column in ``object_rows``."""
        names = (
            "record_offset",
            "timestamp_ms",
            "record_key",
            "record_value",
            "headers",
        )
        records = {name: getattr(self, name)(rows) for name in names}
        records["partition_no"] = self._owners["partition_no"].take(self.owner[rows])
        return sha256_per_value(encode_canonical_records(records))


def _open_object_groups(
    contents: Iterable[ObjectContent | None],
) -> Iterator[dict[int, _ParsedObject]]:
    """Yield size-bounded groups of parsed objects, keyed by row index. An object too large to buffer ends its group."""
    decompressor = zstandard.ZstdDecompressor()
    group = {}
    buffered_bytes = 0
    for row_index, content in enumerate(contents):
        if content is not None:
            group[row_index] = obj = _ParsedObject(content, decompressor)
            buffered_bytes += max(obj.actual_bytes, obj.payload_bytes or 0)
            if buffered_bytes >= _BATCH_BYTES or obj.held is None:
                yield group
                group, buffered_bytes = {}, 0
    if group:
        yield group


def _iter_frame_batches(
    group: dict[int, _ParsedObject], object_rows: pa.RecordBatch
) -> Iterator[_FrameBatch]:
    """Yield one batch for all buffered payloads, which finalizes every status, then one per unbuffered chunk."""
    objects = list(group.values())
    frames = _FrameBatch(
        [
            (index, chunk)
            for index, obj in enumerate(objects)
            for chunk in obj.held or []
        ],
        object_rows,
    )
    for index in frames.spoiled:
        objects[index].status = "bad_payload"
    yield frames
    if objects[-1].held is None:
        yield from (
            _FrameBatch([(len(objects) - 1, chunk)], object_rows)
            for chunk in objects[-1].pieces()
        )


def _split_column_types(
    columns: Sequence[str],
) -> tuple[dict[str, pa.DataType], dict[str, pa.DataType]]:
    object_columns = {
        name: OBJECT_COLUMNS[name] for name in columns if name in OBJECT_COLUMNS
    }
    return object_columns, {
        name: FRAME_COLUMNS[name] for name in columns if name not in object_columns
    }


def decode_contents(
    object_rows: pa.RecordBatch,
    contents: Iterable[ObjectContent | None],
    columns: Sequence[str],
    keep_frameless: bool,
) -> Iterator[pa.RecordBatch]:
    """Task-side implementation of :func:`decode_objects`. ``object_rows`` has one row per item in ``contents``."""
    object_columns, frame_columns = _split_column_types(columns)
    names = [*object_rows.column_names, *object_columns, *frame_columns]
    for group in _open_object_groups(contents):
        group_rows = pa.record_batch(
            [column.take(list(group)) for column in object_rows.columns],
            object_rows.column_names,
        )
        for frames in _iter_frame_batches(group, group_rows):
            metadata_arrays = (
                pa.array([getattr(obj, name) for obj in group.values()], data_type)
                for name, data_type in object_columns.items()
            )
            object_arrays = [*group_rows.columns, *metadata_arrays]
            for rows in frames.slices():
                frame_arrays = (getattr(frames, name)(rows) for name in frame_columns)
                yield pa.record_batch(
                    [
                        *(array.take(frames.owner[rows]) for array in object_arrays),
                        *frame_arrays,
                    ],
                    names,
                )
        is_frameless = [
            obj.status != READABLE or not obj.payload_bytes for obj in group.values()
        ]
        if keep_frameless and any(is_frameless):
            frame_arrays = (
                pa.nulls(sum(is_frameless), data_type)
                for data_type in frame_columns.values()
            )
            yield pa.record_batch(
                [
                    *(array.filter(is_frameless) for array in object_arrays),
                    *frame_arrays,
                ],
                names,
            )


def contents_of(
    rows: pa.RecordBatch, files: Files | None
) -> Iterator[ObjectContent | None]:
    """Lazily yield each row's object: from ``files`` by ``object_key`` if given, else from the ``content`` column."""
    if files:
        return (key and files.view(key) for key in rows["object_key"].to_pylist())
    return (
        memoryview(scalar.as_buffer()) if scalar.is_valid else None
        for scalar in rows["content"]
    )


def decode_objects(
    objects: DataFrame,
    columns: Sequence[str],
    keep_frameless: bool = False,
    uri: str | None = None,
) -> DataFrame:
    """Explode each object into one row per frame, replacing ``object_key`` and ``content`` with ``columns``.

    Corrupt data never raises: an unreadable object has no frames. With ``keep_frameless``, an object without frames
    produces one row with null frame columns. If a folder ``uri`` is given, tasks read each object from it by key.
    Rows without content are dropped.
    """
    passthrough_schema = objects.drop("object_key", "content").schema

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = uri and Files(uri)
        for batch in batches:
            yield from decode_contents(
                batch.select(passthrough_schema.names),
                contents_of(batch, files),
                columns,
                keep_frameless,
            )

    object_columns, frame_columns = _split_column_types(columns)
    decoded_schema = from_arrow_schema(pa.schema(object_columns | frame_columns))
    return objects.mapInArrow(
        decode_batches, StructType([*passthrough_schema, *decoded_schema])
    )
