"""Tests for the stored output and resume behavior of restores, replays and the end-to-end procedure."""

import json

import pytest
from pyspark import TaskContext

from coldtrail.operators.restore_checks import (
    sample_evenly,
    extract_record_metadata,
    decode_sampled_records,
)
from coldtrail.plans import procedure, replay, restore
from coldtrail.plans.restore import read_restored_table
from coldtrail.policy import DEFAULT_POLICY, Policy
from coldtrail.queries import archives, restores
from coldtrail.sources.archive import Archive, ObjectTable
from coldtrail.sources.tables import Tables
from coldtrail.sources.versions import VersionedStore
from tests.building import make_backup_rows, make_log_row, record
from tests.compare import assert_rows
from tests.model.estate import AUDIT_WINDOW, DAY, INSTANT
from tests.model.formats import with_bookkeeping

AUDIT_START = AUDIT_WINDOW[0]
AUDIT_RECORDS = [
    record(
        offset,
        AUDIT_START + offset - 11,
        None,
        b"v%d" % offset,
        [("h", None), ("h", b"")],
    )
    for offset in range(10, 16)
]
BOUNDARY_SPANNING_OBJECTS = [
    [record(0, INSTANT - 1)],
    [record(1, INSTANT), record(2, INSTANT - 2), record(3, INSTANT + DAY)],
]


def test_audit_restore_preserves_records_and_rejects_existing_topic(
    spark, data_dir, out
):
    backup_rows = make_backup_rows(
        "t", [AUDIT_RECORDS[:3], AUDIT_RECORDS[3:5], AUDIT_RECORDS[5:]]
    )
    backup_rows["store_objects"] = [
        row for row in backup_rows["store_objects"] if row[0] != "backups/t/13"
    ]
    tables_dir = data_dir(**backup_rows)
    restores.audit_restore(spark, tables_dir, out.uri)
    expected = [
        (
            "t-audit",
            0,
            target_offset,
            rec.offset,
            rec.ts,
            0,
            rec.key,
            rec.value,
            [{"key": k, "value": v} for k, v in rec.headers],
        )
        for target_offset, rec in enumerate(
            with_bookkeeping(AUDIT_RECORDS[index]) for index in (1, 2, 5)
        )
    ]
    assert_rows(read_restored_table(out), expected)
    assert_rows(
        read_restored_table(out, "skipped"),
        [("t-audit", 0, 13, "backups/t/13", "missing")],
    )
    topic = read_restored_table(out, "topics").first()
    assert (topic.window_start_ms, topic.window_end_ms) == AUDIT_WINDOW
    assert topic.settings == {"retention.ms": "-1", "retention.bytes": "-1"}
    with pytest.raises(FileExistsError, match="t-audit"):
        restores.audit_restore(spark, tables_dir, out.uri)


def test_as_at_restore_overwrites_only_its_target_topic(spark, data_dir, out):
    tables_dir = data_dir(**make_backup_rows("t", BOUNDARY_SPANNING_OBJECTS))
    restores.full_restore(spark, tables_dir, out.uri)
    for _ in range(2):
        restores.as_at_restore(spark, tables_dir, out.uri)
    assert_rows(
        read_restored_table(out).groupBy("target_topic").count(),
        [("t-full", 4), ("t-asat", 1)],
    )
    assert_rows(
        read_restored_table(out, "missed").select("target_topic", "source_offset"),
        [("t-asat", 2)],
    )
    with pytest.raises(FileExistsError, match="t-full"):
        restores.full_restore(spark, tables_dir, out.uri)


def test_unpadded_restore_misses_no_records_after_bounds_repair(spark, data_dir, out):
    tables_dir = data_dir(
        **make_backup_rows("t", BOUNDARY_SPANNING_OBJECTS, sealed=False)
    )
    archives.manifest_bounds_repair(spark, tables_dir, (out / "repair").uri)
    repaired_backups = Archive.discovered(
        VersionedStore(out / "repair").latest()
    ).backups
    archive = Archive(
        repaired_backups, ObjectTable(Tables.in_folder(spark, tables_dir).store_objects)
    )
    assert_rows(
        restore.as_at_restore(archive, out / "target", DEFAULT_POLICY).select(
            "restored", "missed"
        ),
        [(2, 0)],
    )


def test_restore_plan_lists_objects_to_rehydrate(spark, data_dir, out):
    restores.restore_plan(
        spark,
        data_dir(**make_backup_rows("t", [AUDIT_RECORDS[:1], AUDIT_RECORDS[1:]])),
        out.uri,
    )
    assert_rows(
        VersionedStore(out).read("objects").select("object_key"), [("backups/t/11",)]
    )


def test_verify_restore_writes_differing_days_and_reports_duplicate_headers(
    spark, data_dir, out
):
    tables_dir = data_dir(
        log_records=[make_log_row("t", rec) for rec in AUDIT_RECORDS],
        restore_runs=[(1, "t", "t", "copy")],
        restored_records=[
            make_log_row(1, with_bookkeeping(rec)) for rec in AUDIT_RECORDS[1:]
        ],
    )
    assert (
        restores.verify_restore(spark, tables_dir, out.uri).first().offsets_increasing
    )
    assert_rows(
        VersionedStore(out)
        .read("differing_days")
        .select("source_records", "restored", "status"),
        [(1, 0, "unexplained")],
    )
    findings_df = spark.read.text((VersionedStore(out).latest() / "findings").uri)
    assert_rows(
        findings_df,
        [("FINDING restore 1, partition 0: 5 records repeat a header key",)],
    )


def test_translated_offsets_are_upserted(spark, data_dir, out):
    restored_rows = [
        make_log_row(1, with_bookkeeping(rec)._replace(offset=index))
        for index, rec in enumerate(AUDIT_RECORDS)
    ]
    for commits in ({"a": 11, "b": 12}, {"b": 99}):
        commit_rows = [
            (group, "source", "t", 0, offset, 0) for group, offset in commits.items()
        ]
        tables_dir = data_dir(
            restore_runs=[(1, "t", "t", "copy")],
            restored_records=restored_rows,
            group_commits=commit_rows,
        )
        translated_df = restores.group_offset_translation(spark, tables_dir, out.uri)
    assert_rows(translated_df, [(1, "a", 0, 11, 1, "exact"), (1, "b", 0, 99, 6, "end")])


class FakeInMemoryCluster:
    """Fake single-partition cluster that can fail partway through a given wave."""

    def __init__(self, frame, failing_wave=None):
        self.frame = frame
        self.failing_wave = failing_wave
        self.waves = []

    def send(self, records, batch_bytes):
        self.waves.append(records.collect())
        self.batch_bytes = batch_bytes
        if len(self.waves) == self.failing_wave:
            self.waves[-1].pop()
            raise ConnectionError

    def fetch(self, topics):
        sent_rows = enumerate(row for wave in self.waves for row in wave)
        return self.frame(
            "log_records",
            [
                make_log_row(row.topic, record(offset, headers=map(tuple, row.headers)))
                for offset, row in sent_rows
            ],
        )


def test_replay_throttles_resumes_and_resets_groups_from_delivered_records(
    spark, frame, data_dir, out, out_path
):
    backup_rows = make_backup_rows("t", [[record(offset) for offset in range(10, 22)]])
    backup_rows["backup_sets"][0]["group_snapshot"] = json.dumps(
        {"groups": [{"group_id": "g", "offsets": {"t": {"0": 19}}}]}
    )
    archive = Archive.sealed(Tables.in_folder(spark, data_dir(**backup_rows)))
    cluster = FakeInMemoryCluster(frame, failing_wave=2)
    pauses = []
    replay_kwargs = {
        "policy": Policy(batch_records=2),
        "cluster": cluster,
        "bytes_per_second": 12,
        "pause": pauses.append,
    }
    with pytest.raises(ConnectionError):
        replay.replay(archive, out, **replay_kwargs)
    assert replay.replay(archive, out, **replay_kwargs).first().status == "acknowledged"

    sent_offsets = [[row.source_offset for row in wave] for wave in cluster.waves]
    assert sent_offsets == [[10, 11, 12, 13], [14, 15, 16], [17], [18, 19, 20, 21]]
    assert cluster.batch_bytes == 2 * (55 + 80) + 61
    assert len(pauses) == 3 and all(
        0 < pause <= replay.WAVE_SECONDS for pause in pauses
    )
    assert (
        VersionedStore(out / "group_resets").latest().files.read("groups/g.csv")
        == b"t-restored,0,9\n"
    )
    with pytest.raises(FileExistsError):
        replay.replay(archive, out / "second", **replay_kwargs)


class FakeFileBackedCluster:
    """Fake cluster backed by a file that tasks append to. A task's first attempt fails right after sending offset 13."""

    def __init__(self, frame, path):
        self.frame, self.path = frame, path
        path.touch()

    def send(self, records, batch_bytes):
        path = self.path

        def append_offsets(batches):
            for offset in (
                offset
                for batch in batches
                for offset in batch["source_offset"].to_pylist()
            ):
                with path.open("a") as log_file:
                    log_file.write(f"{offset}\n")
                if offset == 13 and TaskContext.get().attemptNumber() == 0:
                    raise ConnectionError
            yield from ()

        records.mapInArrow(append_offsets, "unused INT").collect()

    def fetch(self, topics):
        sent_records = enumerate(
            with_bookkeeping(record(int(offset)))
            for offset in self.path.read_text().split()
        )
        return self.frame(
            "log_records",
            [
                make_log_row("t-restored", rec._replace(offset=index))
                for index, rec in sent_records
            ],
        )


def test_task_failure_during_send_produces_no_duplicates(
    spark, frame, data_dir, out, tmp_path
):
    archive = Archive.sealed(
        Tables.in_folder(
            spark, data_dir(**make_backup_rows("t", [list(map(record, range(10, 18)))]))
        )
    )
    cluster = FakeFileBackedCluster(frame, tmp_path / "sent")
    assert (
        replay.replay(archive, out, Policy(batch_records=4), cluster).first().status
        == "acknowledged"
    )
    assert list(map(int, cluster.path.read_text().split())) == list(range(10, 18))
    ledger_df = VersionedStore(VersionedStore(out / "waves").latest() / "ledger").read(
        "batches"
    )
    assert_rows(
        ledger_df.select("batch_no", "outcome"),
        [(n, outcome) for n in (0, 1) for outcome in ("aborted", "committed")],
    )


def test_replay_rejects_topics_with_skipped_objects_or_oversized_batches(
    spark, frame, data_dir, out
):
    backups = [
        make_backup_rows(topic, [[record(0)], [record(1)]])
        for topic in ("whole", "holed", "gone")
    ]
    backups.append(make_backup_rows("large", [[record(0, value=bytes(900))]]))
    missing_keys = ("backups/holed/1", "backups/gone/0", "backups/gone/1")
    tables_dir = data_dir(
        backup_sets=[row for backup in backups for row in backup["backup_sets"]],
        store_objects=[
            row
            for backup in backups
            for row in backup["store_objects"]
            if row[0] not in missing_keys
        ],
    )
    cluster = FakeInMemoryCluster(frame)
    archive = Archive.sealed(Tables.in_folder(spark, tables_dir))
    schedule_df = replay.replay(archive, out, Policy(max_message_bytes=900), cluster)
    expected = [
        ("whole-restored", 2, 0, 0, "acknowledged"),
        ("holed-restored", 1, 1, 0, "refused"),
        ("gone-restored", 0, 2, 0, "refused"),
        ("large-restored", 1, 0, 1, "refused"),
    ]
    assert_rows(
        schedule_df.select(
            "target_topic", "records", "skipped_objects", "oversized_batches", "status"
        ),
        expected,
    )
    assert {row.topic for wave in cluster.waves for row in wave} == {"whole-restored"}
