"""Tests for peak memory use in Python workers. All objects and files, including the corrupt ones, are synthetic."""

import random
import tracemalloc

import pyarrow as pa
import pytest

from coldtrail.operators.hazards import HAZARD_COLUMNS
from coldtrail.operators.object_checks import HEADER_COLUMNS
from coldtrail.queries.archives import object_decode_check, time_window_hazards
from coldtrail.queries.restores import live_cluster_restore
from coldtrail.sources import folder, object_format
from coldtrail.sources.archive import RECORD_COLUMNS
from coldtrail.workspace import scratch_scope
from tests.building import make_backup_rows, record
from tests.model.formats import (
    frame,
    encode_archive_object,
    with_bookkeeping,
    build_archive_object,
)

COLUMN_PROJECTIONS = {
    "whole records": ["status", *RECORD_COLUMNS],
    "framing": [
        "status",
        *HEADER_COLUMNS,
        "frame_no",
        "record_offset",
        "previous_offset",
        "timestamp_ms",
        "headers",
    ],
    "hazards": HAZARD_COLUMNS,
    "days": ["timestamp_ms"],
}
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
OBJECTS = 120
OBJECT_BYTES = 100_000
DAY_MS = 86_400_000


def decoded(contents, columns):
    object_metadata = pa.record_batch({"partition_no": [0] * len(contents)})
    return object_format.decode_contents(
        object_metadata, contents, columns, keep_frameless=False
    )


def measure_peak_memory(func):
    """Call `func` and return its result along with the peak bytes allocated by Python and NumPy."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_multi_batch_object_is_decoded_incrementally(monkeypatch):
    monkeypatch.setattr(object_format, "_BATCH_BYTES", 1 << 16)
    records = [record(offset, value=bytes(160)) for offset in range(30_000)]
    content = memoryview(encode_archive_object(records, codec=0))
    columns = ["record_offset", "record_hash"]
    offsets = [
        offset
        for batch in decoded([content], columns)
        for offset in batch["record_offset"].to_pylist()
    ]
    assert offsets == list(range(len(records)))
    frame_count, peak_bytes = measure_peak_memory(
        lambda: sum(map(len, decoded([content], columns)))
    )
    assert frame_count == len(records) and peak_bytes < len(content) / 4
    corrupt_tail_object = build_archive_object(
        b"".join(map(frame, records))[:-2] + b"\x01\x00", codec=0
    )
    assert not list(decoded([memoryview(corrupt_tail_object)], columns))


def test_large_object_file_is_read_in_blocks(out):
    content = bytes(range(256)) * (1 << 16)
    out.files.write("object", content)
    tail, peak_bytes = measure_peak_memory(lambda: bytes(out.files.view("object")[-8:]))
    assert tail == content[-8:] and peak_bytes < len(content) / 8


def test_manifests_are_emitted_in_small_batches(out):
    out.files.write("manifest", bytes(1 << 20))
    read_files = folder._make_file_transform(
        out.uri, ["key"], "text", pa.binary(), folder.Files.read
    )
    batch_sizes = [
        len(batch)
        for batch in read_files(iter([pa.record_batch({"key": ["manifest"] * 20})]))
    ]
    assert sum(batch_sizes) == 20 and max(batch_sizes) <= 4


@pytest.mark.parametrize("read", COLUMN_PROJECTIONS)
def test_many_small_objects_are_decoded_with_bounded_memory(read):
    content = memoryview(
        encode_archive_object(
            [with_bookkeeping(record(offset, value=bytes(100))) for offset in range(50)]
        )
    )
    frame_count, peak_bytes = measure_peak_memory(
        lambda: sum(map(len, decoded([content] * 2500, COLUMN_PROJECTIONS[read])))
    )
    assert frame_count == 125_000 and peak_bytes < 32 << 20


def test_wide_records_are_emitted_in_small_batches():
    content = memoryview(
        encode_archive_object(
            [record(offset, value=bytes(2000)) for offset in range(100)]
        )
    )
    batch_sizes = [
        (len(batch), batch.nbytes)
        for batch in decoded([content] * 100, COLUMN_PROJECTIONS["whole records"])
    ]
    assert (
        sum(row_count for row_count, _ in batch_sizes) == 10_000
        and max(nbytes for _, nbytes in batch_sizes) < 4 << 20
    )


@pytest.fixture
def bulky_archive(data_dir):
    """Build an archive of objects with incompressible values. Each has three records, and the second is a day late."""
    payload = random.Random(0).randbytes(OBJECT_BYTES)
    timestamps = (DAY_MS, 0, DAY_MS)
    objects = [
        [
            record(3 * n + index, ts, value=payload)
            for index, ts in enumerate(timestamps)
        ]
        for n in range(OBJECTS)
    ]
    return data_dir(**make_backup_rows("t", objects))


@pytest.fixture
def largest_batch(monkeypatch, tmp_path):
    """Return a function that reports the size in bytes of the largest batch Spark has passed to the decoder."""
    sizes_path = tmp_path / "batch sizes"
    original_contents_of = object_format.contents_of

    def spy_contents_of(rows, files):
        with sizes_path.open("a") as sizes_file:
            sizes_file.write(f"{rows.nbytes}\n")
        return original_contents_of(rows, files)

    monkeypatch.setattr(object_format, "contents_of", spy_contents_of)
    return lambda: max(map(int, sizes_path.read_text().split()))


def test_decode_check_limits_worker_input_batch_size(
    spark, bulky_archive, largest_batch
):
    results = (
        object_decode_check(spark, bulky_archive)
        .select("status", "records", "header_matches")
        .collect()
    )
    assert results == [("readable", 3, True)] * OBJECTS and largest_batch() < 3 << 20


def test_batch_size_limit_resets_on_scope_exit_and_respects_session_config(
    spark, bulky_archive, largest_batch, setting
):
    with scratch_scope():
        object_decode_check(spark, bulky_archive)
    assert (
        largest_batch() < 3 << 20 and spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None
    )
    with setting(MAX_BATCH_BYTES_KEY, "5m"):
        with scratch_scope():
            object_decode_check(spark, bulky_archive)
        assert (
            4 << 20 < largest_batch() < 6 << 20
            and spark.conf.get(MAX_BATCH_BYTES_KEY) == "5m"
        )


def test_hazard_scan_limits_worker_input_batch_size(
    spark, bulky_archive, largest_batch
):
    hazards = (
        time_window_hazards(spark, bulky_archive)
        .select("record_offset", "side")
        .collect()
    )
    assert (
        sorted(hazards) == [(3 * n + 1, "before") for n in range(OBJECTS)]
        and largest_batch() < 3 << 20
    )


def test_replay_limits_worker_input_batch_size(spark, bulky_archive, largest_batch):
    (schedule,) = live_cluster_restore(spark, bulky_archive).collect()
    assert (schedule.records, schedule.skipped_objects) == (
        3 * OBJECTS,
        0,
    ) and largest_batch() < 3 << 20
