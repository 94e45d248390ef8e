"""Stream each group's bytes, in order, into a hash, a compressor or a file.

Spark handles the shuffle and sort. Python only does what Spark has no built-in for: feeding the sorted rows to a
sink, batch by batch, so that a whole group is never held in memory.
"""

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from coldtrail.functions.sql import named_columns, string_literal
from coldtrail.sources.cursors import get_binary_buffer, get_contiguous_bytes
from coldtrail.sources.files import Files
from coldtrail.sources.folder import Folder, repartition_by_workload

# A 64-offset bucket with more than FLOOD_ROWS rows is skewed by duplicates. Only the largest MAX_FLOODS buckets are
# handled; any others are too small to matter.
FLOOD_ROWS = 4096
MAX_FLOODS = 100_000

# Escaping and null placeholder for values in Hive-style partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Sink(Protocol):
    """Consumes the rows of one group."""

    def write(self, rows: Any) -> None:
        """Consume the next slice of a batch, or of its encoded form."""

    def close(self) -> tuple:
        """Finalize the sink and return the group's result."""


class PlainRows:
    """A batch's bytes and a few narrow columns as Python objects, which are far cheaper to slice into many small groups."""

    def __init__(self, data: pa.Array, *columns: pa.Array):
        self._data, byte_offsets = get_binary_buffer(data)
        self._edges = byte_offsets.tolist()
        self._columns = [
            column.to_numpy(zero_copy_only=False).tolist() for column in columns
        ]

    def __getitem__(self, part: slice) -> tuple:
        """Return the concatenated bytes of the sliced rows, followed by one list per column."""
        data = self._data[self._edges[part.start] : self._edges[part.stop]]
        return data, *[column[part] for column in self._columns]


Encoder = Callable[[pa.RecordBatch], pa.RecordBatch | PlainRows]


def split_heavy_duplicates(
    records: DataFrame, keys: Sequence[str], offset: str
) -> tuple[DataFrame, DataFrame]:
    """Split records into regular rows and skewed rows, whose offset buckets have too many duplicates for one task.

    Skew is detected from keys and offsets alone. Usually there is none, and adaptive query execution eliminates both
    joins and the second scan.
    """
    bucket_column = named_columns(_stretch=f"shiftright({offset}, 6)")
    join_keys = [*keys, "_stretch"]
    bucket_sizes = records.groupBy(*keys, *bucket_column).count()
    skewed_buckets = F.broadcast(
        bucket_sizes.where(f"count > {FLOOD_ROWS}")
        .orderBy(F.desc("count"), *join_keys)
        .limit(MAX_FLOODS)
    )
    bucketed = records.select("*", *bucket_column)
    regular, skewed = (
        bucketed.join(skewed_buckets, join_keys, join_type).select(*records.columns)
        for join_type in ("left_anti", "left_semi")
    )
    return regular, skewed


def collapse_heavy_duplicates(
    records: DataFrame, keys: Sequence[str], offset: str
) -> DataFrame:
    """Deduplicate the records in skewed offset buckets, leaving all other rows unchanged."""
    regular, skewed = split_heavy_duplicates(records, keys, offset)
    return regular.union(skewed.dropDuplicates([*keys, offset]))


def _differs_from_previous(rows: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    differs = np.arange(len(rows)) == 0
    for name in columns:
        current = rows[name][1:]
        previous = rows[name][:-1]
        unequal = pc.coalesce(
            pc.not_equal(current, previous),
            pc.xor(current.is_null(), previous.is_null()),
        )
        differs[1:] |= unequal.to_numpy(zero_copy_only=False)
    return differs


def shuffle_and_write_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sink_factory: Callable[..., Sink],
    result_ddl: str,
    sink_arg_columns: Sequence[str] = (),
    encode: Encoder = lambda batch: batch,
    weighty: bool = False,
) -> DataFrame:
    """Repartition by ``keys`` and apply :func:`write_sorted_groups`. Set ``weighty`` for small, costly-to-process rows."""
    partitioned = (
        repartition_by_workload(rows, *keys) if weighty else rows.repartition(*keys)
    )
    return write_sorted_groups(
        partitioned, keys, order, sink_factory, result_ddl, sink_arg_columns, encode
    )


def write_sorted_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sink_factory: Callable[..., Sink],
    result_ddl: str,
    sink_arg_columns: Sequence[str],
    encode: Encoder,
) -> DataFrame:
    """Sort within each partition and write each group's rows, through ``encode``, to a sink of its own.

    ``sink_factory`` is called with the group's values of ``sink_arg_columns``. Rows are deduplicated on ``keys`` and
    ``order``. The result has one row per sink: the keys, the sink arguments and the columns of ``result_ddl``.
    """
    result_schema = StructType.fromDDL(result_ddl)
    group_columns = list(dict.fromkeys([*keys, *sink_arg_columns]))
    result_type = to_arrow_type(result_schema)
    sort_columns = [*keys, *order]

    def build_result_batch(
        group_headers: pa.RecordBatch, results: list[tuple]
    ) -> pa.RecordBatch:
        columns = [
            *group_headers[: len(results)].columns,
            *pa.array(results, result_type).flatten(),
        ]
        return pa.record_batch(columns, [*group_columns, *result_schema.names])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Carried across batches as lists of at most one row: the last row seen, and the first row of the open group.
        sink, last_row, open_header = None, [], []
        for batch in filter(len, batches):
            sort_keys = pa.concat_batches([*last_row, batch.select(sort_columns)])
            is_group_start = _differs_from_previous(sort_keys, keys)[len(last_row) :]
            if not (
                is_distinct := is_group_start
                | _differs_from_previous(sort_keys, order)[len(last_row) :]
            ).all():
                batch = batch.filter(is_distinct)
                is_group_start = is_group_start[is_distinct]
            group_starts = np.flatnonzero(is_group_start)
            encoded = encode(batch)
            results = []
            group_headers = pa.concat_batches(
                [*open_header, batch.select(group_columns).take(group_starts)]
            )
            arg_values = [
                group_headers[name][len(open_header) :].to_pylist()
                for name in sink_arg_columns
            ]
            boundaries = [*group_starts.tolist(), len(batch)]
            if boundaries[0]:
                sink.write(encoded[0 : boundaries[0]])
            for (start, end), *sink_args in zip(pairwise(boundaries), *arg_values):
                if sink:
                    results.append(sink.close())
                sink = sink_factory(*sink_args)
                sink.write(encoded[start:end])
            yield build_result_batch(group_headers, results)
            last_row, open_header = [sort_keys[-1:]], [group_headers[-1:]]
        if sink:
            yield build_result_batch(*open_header, [sink.close()])

    sorted_rows = rows.sortWithinPartitions(*sort_columns)
    return sorted_rows.mapInArrow(
        process_partition,
        StructType([*rows.select(*group_columns).schema, *result_schema]),
    )


class HashingFileSink:
    """Base class for sinks that write one file and return its size and SHA-256."""

    RESULT = "size_bytes BIGINT, sha256 STRING"

    def __init__(self, files: Files, key: str):
        self._file = files.create(key)
        self._digest = hashlib.sha256()
        self._size = 0

    def append(self, chunk: bytes | memoryview) -> None:
        self._file.write(chunk)
        self._digest.update(chunk)
        self._size += len(chunk)

    def close(self) -> tuple[int, str]:
        self._file.commit()
        return self._size, self._digest.hexdigest()


class _TextFileSink(HashingFileSink):
    def __init__(self, files: Files, key: str, head: str, separator: str, tail: str):
        super().__init__(files, key)
        self._to_skip = len(separator.encode())
        self._tail = tail
        self.append(head.encode())

    def write(self, rows: pa.RecordBatch) -> None:
        self.append(get_contiguous_bytes(rows["data"])[self._to_skip :])
        self._to_skip = 0

    def close(self) -> tuple[int, str]:
        self.append(self._tail.encode())
        return super().close()


def write_text_files(
    parts: DataFrame,
    folder: Folder,
    file_path: str,
    order: Sequence[str],
    text: str,
    *,
    keys: Sequence[str] = (),
    head: str = "''",
    separator: str = "\n",
    tail: str = "\n",
) -> DataFrame:
    """Write one file per ``file_path``: ``head``, the rows' ``text`` joined by ``separator``, and ``tail``.

    ``file_path``, ``order``, ``text`` and ``head`` are SQL expressions. The files are written lazily, when the
    result is evaluated. It has one row per file: ``keys``, ``file_path``, ``size_bytes`` and ``sha256``.
    """
    uri = folder.uri

    def create_file_sink(key: str, header: str, *_: object) -> Sink:
        return _TextFileSink(Files(uri), key, header, separator, tail)

    # The final sort column is a unique tiebreaker, so rows that tie on all the others are not deduplicated.
    sort_exprs = {
        f"_order_{index}": value
        for index, value in enumerate([*order, "monotonically_increasing_id()"])
    }
    data = f"binary(concat({string_literal(separator)}, coalesce({text}, '')))"
    lines = parts.select(
        *keys, *named_columns(file_path=file_path, _head=head, data=data, **sort_exprs)
    )
    sink_arg_columns = ["file_path", "_head", *keys]
    # Writing a file costs far more than its few rows suggest, so adaptive query execution would coalesce all files into one task.
    written = shuffle_and_write_groups(
        lines,
        ["file_path"],
        [*sort_exprs],
        create_file_sink,
        HashingFileSink.RESULT,
        sink_arg_columns,
        weighty=True,
    )
    return written.select(*keys, "file_path", "size_bytes", "sha256")


class _ParquetFileSink:
    def __init__(self, files: Files, key: str):
        self._file, self._writer = files.create(key), None

    def write(self, rows: pa.RecordBatch) -> None:
        if self._writer is None:
            self._writer = pq.ParquetWriter(
                self._file.stream, rows.schema, compression="zstd", store_schema=False
            )
        self._writer.write_batch(rows)

    def close(self) -> tuple[int]:
        self._writer.close()
        size = self._file.stream.tell()
        self._file.commit()
        return (size,)


def _format_partition_dir(column: str, value: str | int | None) -> str:
    text = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", "" if value is None else str(value)
    )
    return f"{column}={text or _HIVE_DEFAULT_PARTITION}"


def write_partitioned(
    rows: DataFrame,
    folder: Folder,
    keys: Sequence[str],
    offset: str,
    offsets_per_file: int,
) -> None:
    """Write a new Parquet table partitioned by the string or integer ``keys``, deduplicated and sorted by offset.

    Intended for tables with very many small partitions, where Spark's own writer incurs an expensive file setup per
    partition, followed by sequential renames on the driver. Here, tasks write each file directly to a deterministic
    final path, so retries are idempotent. Files therefore appear one by one rather than atomically, and the folder
    should be part of a version that is published afterwards.
    """
    if folder.names():
        raise FileExistsError(f"the table folder {folder.uri} is not empty")
    uri = folder.uri
    file_keys = ["_file_no", *keys]
    data_columns = rows.drop(*keys).columns

    def create_file_sink(file_no: int, *partition_values: str | int | None) -> Sink:
        path_segments = [
            *map(_format_partition_dir, keys, partition_values),
            f"part-{file_no:020d}.zstd.parquet",
        ]
        return _ParquetFileSink(Files(uri), "/".join(path_segments))

    def select_data_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.select(data_columns)

    bucketed = rows.select(
        "*", *named_columns(_file_no=f"{offset} div {offsets_per_file}")
    )
    shuffle_and_write_groups(
        bucketed,
        file_keys,
        [offset],
        create_file_sink,
        "size_bytes BIGINT",
        file_keys,
        select_data_columns,
    ).count()
    folder.files.write("_SUCCESS", b"")
