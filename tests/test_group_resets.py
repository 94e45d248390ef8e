"""Tests for resetting consumer group offsets on a fake cluster and validating the resets recorded in the tables."""

import json

from coldtrail.plans import replay
from coldtrail.plans.group_resets import reset_groups
from coldtrail.policy import DEFAULT_POLICY
from coldtrail.queries import restores
from coldtrail.sources.archive import Archive
from coldtrail.sources.tables import Tables
from coldtrail.sources.versions import VersionedStore
from tests.building import make_backup_rows, make_log_row, record
from tests.compare import assert_rows
from tests.model.formats import with_bookkeeping
from tests.test_restore_jobs import FakeInMemoryCluster


class FakeConsumerGroups:
    """In-memory fake of a cluster's consumer groups. Offset commits for ``active`` groups are ignored."""

    def __init__(self, *active):
        self.active, self.offsets = set(active), {}

    def commit(self, group_id, offsets):
        if group_id not in self.active:
            self.offsets.setdefault(group_id, {}).update(offsets)

    def committed(self, group_id):
        return self.offsets.get(group_id, {})


def snapshot(**offsets):
    return json.dumps(
        {
            "groups": [
                {"group_id": group_id, "offsets": {"t": {"0": offset}}}
                for group_id, offset in offsets.items()
            ]
        }
    )


def test_failed_resets_are_classified_counted_and_written_to_csv(spark, data_dir, out):
    restored = [
        with_bookkeeping(record(10 + offset))._replace(offset=offset)
        for offset in (0, 1, 2, 2, 4, 5)
    ]
    commits = {"right": 2, "early": 0, "late": 5, "beyond": 12, "unset": -1}
    tables_dir = data_dir(
        backup_sets=[
            {
                "backup_id": "t",
                "topic": "t",
                "group_snapshot": snapshot(**dict.fromkeys(commits, 12)),
            }
        ],
        restore_runs=[
            (1, "t", "t", "copy", *[None] * 4, "right"),
            (2, "t", "t", "no-groups"),
        ],
        restored_records=[make_log_row(1, rec) for rec in restored],
        group_commits=[
            (group, "target", "copy", 0, offset, 0) for group, offset in commits.items()
        ],
    )
    result_df = restores.group_reset_check(spark, tables_dir, out.uri)
    expected = [
        ("right", "applied", 0, 0),
        ("early", "behind", 0, 2),
        ("late", "ahead", 2, 0),
        ("beyond", "out_of_range", 3, 0),
        ("unset", "not_reset", 0, 0),
    ]
    assert_rows(
        result_df.select("group_id", "outcome", "records_skipped", "records_reread"),
        expected,
    )
    assert_rows(
        VersionedStore(out).read("gates").select("restore_id", "passed"), [(1, False)]
    )
    groups_dir = VersionedStore(out).latest() / "groups"
    assert groups_dir.names() == ["beyond.csv", "early.csv", "late.csv", "unset.csv"]
    assert groups_dir.files.read("late.csv") == b"copy,0,2\n"


def test_rerun_retries_rejected_resets_and_skips_verified_ones(frame, out):
    partition_schema = "target_topic STRING, partition_no INT"
    snapshot_offsets_df = frame(
        f"{partition_schema}, group_id STRING, snapshot_offset BIGINT",
        [("c", 0, "idle", 11), ("c", 0, "busy", 99)],
    )
    offset_mapping_df = frame(
        f"{partition_schema}, target_offset BIGINT, source_offset BIGINT",
        [("c", 0, offset, 10 + offset) for offset in range(4)],
    )
    groups = FakeConsumerGroups("busy")
    reset_groups(snapshot_offsets_df, offset_mapping_df, out, groups)
    assert (
        groups.offsets == {"idle": {("c", 0): 1}}
        and not VersionedStore(out).read("gates").first().passed
    )

    groups.offsets["idle"]["c", 0], groups.active = 3, set()
    reset_groups(snapshot_offsets_df, offset_mapping_df, out)
    assert (VersionedStore(out).latest() / "groups").names() == ["busy.csv"]
    for _ in range(2):
        reset_groups(snapshot_offsets_df, offset_mapping_df, out, groups)
        assert groups.offsets == {"idle": {("c", 0): 3}, "busy": {("c", 0): 4}}
        assert VersionedStore(out).read("gates").first().passed


def test_replay_resets_consumer_groups_on_completion(spark, frame, data_dir, out):
    backup_rows = make_backup_rows("t", [list(map(record, range(10, 14)))])
    groups = FakeConsumerGroups()
    backup_rows["backup_sets"][0]["group_snapshot"] = snapshot(g=13)
    archive = Archive.sealed(Tables.in_folder(spark, data_dir(**backup_rows)))
    replay.replay(
        archive,
        out,
        DEFAULT_POLICY,
        FakeInMemoryCluster(frame),
        pause=lambda seconds: None,
        groups=groups,
    )
    assert groups.offsets == {"g": {("t-restored", 0): 3}}
