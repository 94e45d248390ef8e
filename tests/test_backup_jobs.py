"""Tests for the persisted output of the jobs that write, verify, seal and prune archives."""

import json
import os
import random
import shutil

import pyarrow.parquet as pq
import pytest

from coldtrail.cli import COMMANDS
from coldtrail.operators.archive_retention import plan_by_size
from coldtrail.plans import archive_audit, exports
from coldtrail.plans.baseline import Baseline
from coldtrail.queries import archives, source
from coldtrail.sources.archive import Archive
from coldtrail.sources.tables import Tables
from coldtrail.sources.versions import VersionedStore
from tests.awkward.documents import READING_SCHEMAS
from tests.building import make_backup_rows, make_log_row, record
from tests.compare import assert_rows, collect_rows
from tests.model import get_reference_model
from tests.model import archives as archive_model
from tests.model import source as source_model
from tests.model.estate import CUT, DatasetModel
from tests.model.formats import (
    encode_avro_value,
    encode_archive_object,
    sha256_hex,
    decode_archive_object,
    with_bookkeeping,
)

RECORDS = [
    record(offset, ts) for offset, ts in enumerate([5, 1, 7, 8, 9, 9, CUT, CUT + 1])
]
OBJECTS = [RECORDS[:3], RECORDS[3:5], RECORDS[5:6], RECORDS[6:]]
TOPIC = {
    "log_records": [make_log_row("t", item) for item in RECORDS],
    "partition_marks": [("t", 0, "baseline", 0, 8), ("t", 1, "baseline", 4, 4)],
    "topic_catalog": [
        ("t", 2, [("retention.ms", "-1", None), ("unset", None, None)], 300, None)
    ],
}


def latest(path):
    return sorted(path.glob("v0*"))[-1]


def contents(path):
    return {
        str(file.relative_to(path)): file.read_bytes()
        for file in path.rglob("*")
        if file.is_file()
    }


def gate_lines(version_dir):
    return [
        line
        for file in (version_dir / "gate_lines").glob("part-*")
        for line in file.read_text().splitlines()
    ]


def test_baseline_is_stored_with_profiles_and_fully_replaced_on_rerun(
    spark, awkward, data_dir, out, out_path
):
    source.source_baseline(spark, awkward.folder, out.uri)
    assert_rows(
        VersionedStore(out).read("partition_profile"),
        source_model.partition_profile(awkward),
    )
    assert_rows(
        VersionedStore(out).read("watermarks"),
        [(*key, *watermarks) for key, watermarks in awkward.marks().items()],
    )
    assert (
        "GATE baseline.sound.a-1-2.segment_counts: PASS - no violations"
        in gate_lines(latest(out_path))
    )

    source.source_baseline(spark, data_dir(**TOPIC), out.uri)
    assert_rows(
        Baseline.stored_in(out).days.select("topic", "records"), [("t", 6), ("t", 2)]
    )
    assert_rows(
        VersionedStore(out).read("topic_settings"),
        [("t", "retention.ms", "-1", None), ("t", "unset", None, None)],
    )


def test_jobs_use_stored_baseline_when_source_log_is_missing(
    spark, awkward, out, tmp_path
):
    source.source_baseline(spark, awkward.folder, out.uri)
    dir_without_log = str(
        shutil.copytree(
            awkward.folder,
            tmp_path / "tables",
            ignore=shutil.ignore_patterns("log_records*"),
        )
    )
    for name in ("prune_gate", "prune_check", "verify_restore", "restore_drill"):
        assert_rows(
            COMMANDS[name](spark, dir_without_log, baseline_dir=out.uri),
            get_reference_model(COMMANDS[name])(awkward),
        )


def test_bounded_scan_writes_deduplicated_records_within_watermarks(
    spark, data_dir, out, out_path
):
    rows = TOPIC["log_records"]
    source.bounded_log_scan(
        spark,
        data_dir(
            log_records=rows + rows[:4], partition_marks=[("t", 0, "baseline", 2, 6)]
        ),
        out.uri,
    )
    assert_rows(
        spark.read.parquet(str(latest(out_path) / "records/topic=t/partition_no=0")),
        [row[2:] for row in rows[2:6]],
    )


def test_size_based_retention_respects_keep_newest(spark, data_dir):
    entries_df = Archive.working(
        Tables.in_folder(spark, data_dir(**make_backup_rows("t", OBJECTS)))
    ).entries
    plan_df = plan_by_size(entries_df, cap_bytes=0, keep_newest=2).select(
        "start_offset", "fate"
    )
    assert_rows(
        plan_df, [(0, "pruned"), (3, "pruned"), (5, "kept_newest"), (6, "kept_newest")]
    )


def test_reloading_a_backup_overwrites_only_its_own_rows(spark, data_dir, out):
    backup_a, backup_b = (
        make_backup_rows(topic, OBJECTS[:2])["backup_sets"][0] for topic in "ab"
    )
    archives.manifest_load(spark, data_dir(backup_sets=[backup_a, backup_b]), out.uri)
    truncated_manifest = backup_a["manifest"][:-3]
    entries_df = archives.manifest_load(
        spark,
        data_dir(backup_sets=[backup_a | {"manifest": truncated_manifest}]),
        out.uri,
    )
    assert_rows(entries_df.select("backup_id", "start_offset"), [("b", 0), ("b", 3)])
    assert_rows(
        archive_audit.read_catalog_table(out, "quarantine"), [("a", truncated_manifest)]
    )


def test_directory_archive_matches_table_archive(spark, data_dir, out):
    backup_rows = make_backup_rows("t", OBJECTS, sealed=False)
    archive_dir = out / "archive"
    backup_rows["store_objects"][1:3] = [
        ("backups/t/5", "working", None, b""),
        ("backups/gone/a/b/c/d/e", "working", None, b"x"),
    ]
    for key, *_, content in [
        *backup_rows["store_objects"],
        ("backups/t/manifest.json", backup_rows["backup_sets"][0]["manifest"].encode()),
    ]:
        archive_dir.files.write(key, content)
    dataset = DatasetModel(data_dir(**backup_rows))
    for name in (
        "manifest_load",
        "object_checksum_check",
        "stray_objects",
        "archive_record_scan",
    ):
        assert_rows(
            getattr(archives, name)(spark, "unused", archive_dir=archive_dir.uri),
            getattr(archive_model, name)(dataset),
        )

    scanned_df = archives.archive_record_scan(
        spark,
        "unused",
        (out / "scan").uri,
        archive_dir.uri,
        first_offset=2,
        last_offset=4,
    )
    assert_rows(scanned_df.select("record_offset"), [(2,)])
    assert_rows(
        VersionedStore(out / "scan").read("quarantine"),
        [("t", 0, 3, "backups/t/3", "missing")],
    )


def test_manifest_bounds_repair_preserves_other_fields(spark, awkward, out, out_path):
    archives.manifest_bounds_repair(spark, awkward.folder, out.uri)
    manifest_json = (latest(out_path) / "backups/sound.a-1-2/manifest.json").read_text()
    assert VersionedStore(out).read("anchors").where(
        "backup_id = 'sound.a-1-2'"
    ).first().sha256 == sha256_hex(manifest_json)
    repaired = json.loads(manifest_json)
    for entry in (
        entry
        for partition in repaired["topics"][1]["partitions"]
        for entry in partition["segments"]
    ):
        assert (entry["start_timestamp"], entry["end_timestamp"]) == (
            entry.pop("min_timestamp"),
            entry.pop("max_timestamp"),
        )
        entry.update(
            start_timestamp=entry.pop("first_timestamp"),
            end_timestamp=entry.pop("last_timestamp"),
        )
    assert repaired == json.loads(awkward.working["sound.a-1-2"].text)


def test_readings_are_upserted_and_removed_from_quarantine_once_decoded(
    spark, data_dir, out
):
    readings = [
        record(
            offset,
            value=encode_avro_value(
                5, READING_SCHEMAS[5], eventTime=0, deviceId=f"d{offset}"
            ),
        )
        for offset in range(3)
    ]
    assert archives.archive_to_table(
        spark, data_dir(**make_backup_rows("t", [readings[:2]])), out.uri
    ).isEmpty()
    registry_rows = [(5, "source", None, json.dumps(READING_SCHEMAS[5]))]
    readings_df = archives.archive_to_table(
        spark,
        data_dir(
            **make_backup_rows("t", [readings[1:]]), registry_schemas=registry_rows
        ),
        out.uri,
    )
    assert_rows(
        readings_df.select("record_offset", "device_id"), [(1, "d1"), (2, "d2")]
    )
    assert_rows(
        exports.read_quarantined_values(out),
        [("t", 0, 0, 5, "unknown_id", readings[0].value)],
    )


def test_readable_export_redacts_payloads_and_validates_objects(
    spark, awkward, out, out_path
):
    archives.readable_archive_export(spark, awkward.folder, out.uri)
    exported_rows = [
        json.loads(line)
        for file in (latest(out_path) / "records").glob("part-*")
        for line in file.read_bytes().splitlines()
    ]
    valid_readings = [
        row["reading"] for row in exported_rows if row["backup_id"] == "sound.a-1-2"
    ]
    assert valid_readings and all(
        reading["rawPayload"] == "<3 bytes>" and "voltageV" in reading
        for reading in valid_readings
    )
    passed_by_backup = dict(
        collect_rows(VersionedStore(out).read("gates").select("backup_id", "passed"))
    )
    assert passed_by_backup["sound.a-1-2"] and not passed_by_backup["vacant"]
