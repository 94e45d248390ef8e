"""Tests that file-backed objects are hashed, copied and merged within the tasks that read them."""

import random
import tracemalloc

import pytest

from coldtrail.plans.compaction import compact
from coldtrail.plans.outputs import copy_archive
from coldtrail.plans.sealing import seal
from coldtrail.sources import files
from coldtrail.sources.archive import Archive, ObjectFolder, ObjectTable
from coldtrail.sources.folder import Folder
from coldtrail.sources.tables import Tables
from tests.building import make_backup_rows, record
from tests.compare import assert_rows
from tests.model.formats import encode_archive_object, sha256_hex, with_bookkeeping

STORED_OBJECTS = {
    "backups/t/a": b"first",
    "backups/t/empty": b"",
    "backups/t/../é.gz": b"not gzip",
}
RECORDS = [record(offset) for offset in range(9)]


@pytest.fixture(params=["table", "folder"])
def store(request, frame, out):
    if request.param == "table":
        return ObjectTable(
            frame(
                "store_objects",
                [(key, "working", None, data) for key, data in STORED_OBJECTS.items()],
            )
        )
    for key, data in STORED_OBJECTS.items():
        (out / "source").files.write(key, data)
    return ObjectFolder(out / "source")


def test_fingerprint_distinguishes_empty_from_missing_objects(frame, store):
    keys = [*STORED_OBJECTS, "backups/t/a", "backups/t/gone", "backups/t", None]
    fingerprints_df = store.fingerprint(
        frame("object_key STRING", [(key,) for key in keys])
    )
    expected_by_key = {
        key: (len(data), sha256_hex(data)) for key, data in STORED_OBJECTS.items()
    }
    assert_rows(
        fingerprints_df,
        [(key, *expected_by_key.get(key, (None, None))) for key in keys],
    )


def test_copy_skips_missing_objects_and_never_overwrites(frame, store, out):
    (existing_key, empty_key, special_key), target = STORED_OBJECTS, out / "target"
    target.files.write(existing_key, b"older")
    keys_df = frame(
        "object_key STRING", [(existing_key,), (empty_key,), ("backups/t/gone",)]
    )
    assert_rows(store.copy(target, keys_df), [(existing_key, False), (empty_key, True)])
    assert_rows(
        store.copy(target),
        [(existing_key, False), (empty_key, False), (special_key, True)],
    )
    assert {key: target.files.read(key) for key in STORED_OBJECTS} == STORED_OBJECTS | {
        existing_key: b"older"
    }


def test_hash_and_copy_stream_files_with_bounded_memory(out, monkeypatch):
    monkeypatch.setattr(files, "_BLOCK_BYTES", 1 << 16)
    data = random.Random(0).randbytes((4 << 20) + 1)
    source = (out / "source").files
    target = (out / "target").files
    source.write("large", data)
    tracemalloc.start()
    try:
        copied = target.copy_absent(source, "large")
        fingerprint = target.fingerprint("large")
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        copied
        and fingerprint == (len(data), sha256_hex(data))
        and peak_bytes < len(data) / 8
    )


def test_compact_and_seal_do_not_load_file_content_into_rows(
    spark, data_dir, out, monkeypatch
):
    tables = Tables.in_folder(
        spark,
        data_dir(**make_backup_rows("t", [RECORDS[:2], RECORDS[2:3], RECORDS[3:]])),
    )
    copy_archive(Archive.working(tables), out / "small").count()
    uncompacted_archive = Archive.discovered(out / "small")
    monkeypatch.delattr(Folder, "with_content")
    assert_rows(
        compact(uncompacted_archive, tables.topic_catalog, out / "large").select(
            "merged_objects", "records"
        ),
        [(3, 9)],
    )

    receipts_df = seal(
        Archive.discovered(out / "large"), out / "sealed", out / "receipts"
    )
    assert_rows(
        receipts_df.select("action", "copied_objects", "verified"),
        [("copied", 1, True)],
    )
    merged_object = (out / "sealed").files.read(
        f"backups/t/topics/t/partition=0/merged-{0:020}.bin.zst"
    )
    assert merged_object == encode_archive_object(list(map(with_bookkeeping, RECORDS)))
