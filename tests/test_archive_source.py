"""Tests for the archive data source and for decoding objects too large to buffer. All corruption is synthetic."""

import json
import tracemalloc

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import datasource as api

from coldtrail.sources import files, object_format
from coldtrail.sources.archive_source import ArchiveReader, read_archive
from tests.building import make_backup_rows, record
from tests.compare import assert_rows
from tests.model.formats import canonical, frame, sha256_hex, build_archive_object

# The middle object has a late record between two on-time records, so its first and last timestamps do not bound it.
OBJECTS = [
    [record(0, 10), record(1, 11)],
    [record(2, 20), record(3, 5), record(4, 21)],
    [record(5, 30)],
]


@pytest.fixture
def archive(out):
    """Write two backups. Only the manifest of ``a/b`` includes min/max timestamps."""
    for topic in ("a/b", "t"):
        backup_rows = make_backup_rows(topic, OBJECTS, sealed=False)
        manifest = json.loads(backup_rows["backup_sets"][0]["manifest"])
        for entry, records in zip(
            manifest["topics"][0]["partitions"][0]["segments"],
            OBJECTS * (topic == "a/b"),
        ):
            entry |= {
                "min_timestamp": min(item.ts for item in records),
                "max_timestamp": max(item.ts for item in records),
            }
        out.files.write(f"backups/{topic}/manifest.json", json.dumps(manifest).encode())
        for key, *_, content in backup_rows["store_objects"]:
            out.files.write(key, content)
    return out


@pytest.mark.parametrize(
    "filters, opened",
    [
        ([api.EqualTo(("record_offset",), 3)], "a/b/2 t/2"),
        (
            [api.In(("record_offset",), (1, None, 5)), api.EqualTo(("topic",), "t")],
            "t/0 t/5",
        ),
        (
            [
                api.GreaterThan(("record_offset",), 1),
                api.LessThan(("record_offset",), 5),
            ],
            "a/b/2 t/2",
        ),
        ([api.LessThanOrEqual(("timestamp_ms",), 5)], "a/b/2 t/0 t/2 t/5"),
        ([api.GreaterThanOrEqual(("partition_no",), 1)], ""),
        (
            [
                api.Not(api.EqualTo(("record_offset",), 5)),
                api.EqualTo(("backup_id",), "t"),
            ],
            "t/0 t/2 t/5",
        ),
    ],
)
def test_filter_pushdown_skips_non_matching_objects(archive, filters, opened):
    reader = ArchiveReader(archive.uri, skip_damaged=False)
    assert reader.pushFilters(filters) == filters
    assert [
        key.removeprefix("backups/")
        for task in reader.partitions()
        for key in task.keys
    ] == opened.split()


def test_query_reads_only_matching_objects_and_rejects_bad_checksums(archive):
    content = archive.files.read("backups/t/0")
    archive.files.write("backups/t/0", content[:9] + b"?" + content[10:])
    records_df = read_archive(archive, "record_offset = 3").select(
        "backup_id", "record_offset", "record_value"
    )
    assert_rows(records_df, [("a/b", 3, b"v"), ("t", 3, b"v")])
    with pytest.raises(Exception, match="backups/t/0 is missing or damaged: bad_crc"):
        read_archive(archive).collect()
    early_df = read_archive(
        archive, "topic = 't' AND timestamp_ms < 21", skip_damaged=True
    )
    assert_rows(early_df.select("record_offset"), [(2,), (3,)])


def test_filters_do_not_leak_between_queries(archive):
    records_df = read_archive(archive)
    assert [records_df.where("record_offset = 5").count(), records_df.count()] == [
        2,
        12,
    ]
    assert (
        records_df.where("record_offset = 0")
        .union(records_df.where("record_offset = 5"))
        .count()
        == 4
    )


def decoded(content, columns):
    return object_format.decode_contents(
        pa.record_batch({"partition_no": [0]}), [content], columns, True
    )


@pytest.mark.parametrize("codec", [0, 1])
def test_payload_over_buffer_limit_is_decoded_incrementally(out, monkeypatch, codec):
    monkeypatch.setattr(files, "HELD_FILE_BYTES", 1000)
    for name, size in {
        "HELD_PAYLOAD_BYTES": 1 << 20,
        "_BATCH_BYTES": 1 << 18,
        "_FEED_BYTES": 32,
    }.items():
        monkeypatch.setattr(object_format, name, size)
    records = [record(2 * index, value=bytes(50_000)) for index in range(1000)]
    payload = b"".join(map(frame, records))
    corrupt_payload = payload[:-2] + b"\x01\x00"
    for name, body in {
        "sound": payload,
        "spoiled": corrupt_payload,
        "cut": payload[:-1],
    }.items():
        out.files.write(
            name,
            build_archive_object(
                zstandard.compress(body) if codec else body, codec=codec
            ),
        )

    tracemalloc.start()
    columns = [
        "payload_sha256",
        "frame_no",
        "record_offset",
        "previous_offset",
        "record_hash",
    ]
    rows = [
        tuple(row.values())
        for batch in decoded(out.files.view("sound"), columns)
        for row in batch.to_pylist()
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    payload_hash = sha256_hex(payload)
    record_hashes = (bytes.fromhex(sha256_hex(canonical(item))) for item in records)
    assert rows == [
        (0, payload_hash, n + 1, 2 * n, 2 * n - 2 if n else None, record_hash)
        for n, record_hash in enumerate(record_hashes)
    ]
    assert peak_bytes < len(payload) / 8
    for name in ("spoiled", "cut"):
        (batch,) = decoded(out.files.view(name), ["status", "frame_no"])
        assert batch.to_pylist() == [
            {"partition_no": 0, "status": "bad_payload", "frame_no": None}
        ]
