"""Tests for jobs that read each other's output, including their gates and exit codes. All corruption is synthetic."""

import json
from collections import defaultdict
from dataclasses import replace

import pytest

from coldtrail import cli
from coldtrail.plans.restore import read_restored_table
from coldtrail.policy import DEFAULT_POLICY, Policy
from coldtrail.queries import restores, retention, source
from coldtrail.sources.versions import VersionedStore
from tests.awkward.documents import CLEAN_REPORT, READING_SCHEMAS
from tests.building import make_backup_rows, make_log_row, record
from tests.compare import assert_rows, collect_rows
from tests.model.estate import AUDIT_DAYS, CUT, DAY, NOW
from tests.model.formats import encode_avro_value, sha256_hex, with_bookkeeping

GROUP = DEFAULT_POLICY.required_group
# Three segments of two records each. A 30-day retention period deletes the first two segments (200 bytes in total).
TIMESTAMPS = [
    AUDIT_DAYS[0],
    AUDIT_DAYS[0] + DAY,
    CUT - 9 * DAY,
    CUT - 5 * DAY,
    CUT + DAY,
    NOW,
]


def make_log_dirs_json(topic, size):
    return json.dumps(
        {
            "brokers": [
                {
                    "logDirs": [
                        {"partitions": [{"partition": f"{topic}-0", "size": size}]}
                    ]
                }
            ]
        }
    )


def make_valid_topic(topic="t", timestamps=TIMESTAMPS, run_id=7):
    """Build input rows for a topic that passes every gate, from the baseline to the post-deletion broker report."""
    values = {
        ts: encode_avro_value(5, READING_SCHEMAS[5], eventTime=ts, deviceId="d")
        for ts in timestamps
    }
    records = [
        record(offset, ts, value=values[ts]) for offset, ts in enumerate(timestamps)
    ]
    tables = make_backup_rows(topic, [records[:2], records[2:4], records[4:]])
    manifest = json.loads(tables["backup_sets"][0]["manifest"])
    manifest["topics"][0] |= {
        "original_partition_count": 1,
        "configurations": {"retention.ms": "-1"},
    }
    manifest_json = json.dumps(manifest)
    snapshot_json = json.dumps(
        {"groups": [{"group_id": GROUP, "offsets": {topic: {"0": 5}}}]}
    )
    tables["backup_sets"][0].update(
        manifest=manifest_json,
        sealed_manifest=manifest_json,
        anchor_sha256=sha256_hex(manifest_json),
        group_snapshot=snapshot_json,
        run_id=run_id,
    )
    start_offsets = {"baseline": 0, "scanned": 0, "gate": 0, "after": 4}
    return tables | {
        "log_records": [make_log_row(topic, item) for item in records],
        "topic_catalog": [(topic, 1, [("retention.ms", "-1", None)], 200, None)],
        "partition_marks": [
            (topic, 0, stage, start, 6) for stage, start in start_offsets.items()
        ],
        "broker_files": [
            (f"{topic}-0/{base_offset:020}.log", stage, 100, None)
            for stage, start in start_offsets.items()
            for base_offset in range(start, 6, 2)
        ],
        "group_commits": [(GROUP, "source", topic, 0, 5, 0)],
        "registry_schemas": [
            (5, name, None, json.dumps(READING_SCHEMAS[5]))
            for name in ("source", "target")
        ],
        "restore_runs": [(run_id, topic, topic, "copy")],
        "evidence_files": [(run_id, f"validate/{topic}.txt", "\n".join(CLEAN_REPORT))],
        "log_dir_reports": [
            (run_id, "gate", make_log_dirs_json(topic, 300)),
            (run_id, "after", make_log_dirs_json(topic, 100)),
        ],
    }


def make_valid_topics(*names):
    return {
        name: make_valid_topic(name, run_id=index) for index, name in enumerate(names)
    }


def merge_topic_tables(topics):
    tables = defaultdict(list)
    for name, rows in (table for topic in topics for table in topic.items()):
        tables[name] += [row for row in rows if row not in tables[name]]
    return tables


def gate_lines(version_dir):
    return [
        row.value
        for row in version_dir.spark.read.text(
            (version_dir / "gate_lines").uri
        ).collect()
    ]


def status(*args):
    return cli.main([*map(str, args), "--show", "0"])


def test_change_is_not_ready_when_prune_gate_fails(spark, data_dir):
    topics = make_valid_topics("sound", "missing", "corrupt", "unlocked", "drifted")
    topics["ambiguous"] = make_valid_topic(
        "ambiguous", [*TIMESTAMPS[:3], CUT - 1, *TIMESTAMPS[4:]]
    )
    topics["missing"]["store_objects"].pop()
    topics["corrupt"]["store_objects"][-1] = (
        *topics["corrupt"]["store_objects"][-1][:3],
        b"damage",
    )
    key, bucket, _, content = topics["unlocked"]["store_objects"].pop()
    topics["unlocked"]["store_objects"].append((key, bucket, None, content))
    topics["drifted"]["broker_files"].append(
        (f"drifted-0/{6:020}.log", "gate", 0, None)
    )
    expected_reasons = {
        "missing": "backups/missing/4: missing",
        "corrupt": "backups/corrupt/4: size_mismatch",
        "unlocked": "backups/unlocked/4: ok, not locked",
        "drifted": "topic changed since the baseline",
        "ambiguous": "segments too close to the cut",
    }
    input_dir = data_dir(**merge_topic_tables(topics.values()))
    summary = {
        row.topic: row for row in retention.change_record(spark, input_dir).collect()
    }
    assert {topic for topic, row in summary.items() if row.ready} == {"sound"}
    assert all(
        reason in summary[topic].open_points
        for topic, reason in expected_reasons.items()
    )


def test_retention_change_stops_at_first_failed_step_and_is_idempotent(
    spark, data_dir, out
):
    topics = make_valid_topics("sound", "gate", "prune_check", "reclaim", "consumers")
    topics["prediction"] = make_valid_topic(
        "prediction", [*TIMESTAMPS[:3], CUT - DAY // 2, *TIMESTAMPS[4:]]
    )
    topics["gate"]["store_objects"].pop()
    topics["prune_check"]["partition_marks"].append(("prune_check", 0, "after", 5, 6))
    topics["reclaim"]["log_dir_reports"][-1] = (
        3,
        "after",
        make_log_dirs_json("reclaim", 101),
    )
    topics["consumers"]["group_commits"] = [
        (GROUP, "source", "consumers", 0, 5, 0, "OFFSET_OUT_OF_RANGE")
    ]
    input_dir = data_dir(**merge_topic_tables(topics.values()))
    new_retention_ms = str(30 * DAY)
    expected = [
        ("sound", 200, 0, 0, None, new_retention_ms),
        ("gate", 200, 0, 0, "gate", "-1"),
        ("prediction", 100, 1, 100, "prediction", "-1"),
        *(
            (step, 200, 0, 0, step, new_retention_ms)
            for step in ("prune_check", "reclaim", "consumers")
        ),
    ]
    for now_ms, expected_change_count in ((NOW, 4), (NOW + 1, 0)):
        assert_rows(
            retention.retention_change_run(
                spark, input_dir, out.uri, Policy(now_ms=now_ms)
            ),
            expected,
        )
        assert (
            VersionedStore(out / "catalog").read("changes").count()
            == expected_change_count
        )
    assert set(
        collect_rows(
            VersionedStore(out / "catalog")
            .read("topic_catalog")
            .select("changed_at_ms")
        )
    ) == {(NOW,), (None,)}
    assert sorted(
        line
        for line in gate_lines(VersionedStore(out / "runs").latest())
        if "change.prediction." in line
    ) == [
        "GATE retention_change.prediction.gate: PASS - no violations",
        "GATE retention_change.prediction.prediction: FAIL - partition 0, segment 2 is now deleted too",
    ]


def test_broker_reclaim_check_sets_exit_code(data_dir, out):
    input_dir = data_dir(**make_valid_topic())
    assert status("broker_reclaim_check", input_dir) == 0
    assert (
        status(
            "broker_reclaim_check", input_dir, "--retention-days", 36, "--out", out.uri
        )
        == 1
    )
    detail = "run 7: from 300 to 100 bytes, 100 predicted to go: more"
    assert gate_lines(VersionedStore(out).latest()) == [
        f"GATE broker_reclaim.t.reclaim: FAIL - {detail}"
    ]


def test_oversized_batches_fail_plan_and_block_restore_when_fit_is_required(
    data_dir, out
):
    input_dir = data_dir(**make_valid_topic())
    low_limit_args = ("--max-message-bytes", 1000)
    assert [
        status("restore_plan", input_dir, *limit_args)
        for limit_args in ((), low_limit_args)
    ] == [0, 1]
    assert status("audit_restore", input_dir, "--require-batch-fit") == 0
    assert (
        status(
            "audit_restore",
            input_dir,
            "--require-batch-fit",
            *low_limit_args,
            "--out",
            out.uri,
        )
        == 1
    )
    assert (
        read_restored_table(out).isEmpty()
        and "batch_fit: FAIL" in gate_lines(VersionedStore(out).latest())[0]
    )


def test_restore_and_verification_use_same_object_selection_rule(spark, data_dir):
    records = [record(0, 5 * DAY), record(1, DAY), record(2, 5 * DAY)]
    backup_rows = make_backup_rows("t", [records])
    manifest = json.loads(backup_rows["backup_sets"][0]["manifest"])
    manifest["topics"][0]["partitions"][0]["segments"][0] |= {
        "min_timestamp": DAY,
        "max_timestamp": 5 * DAY,
    }
    backup_rows["backup_sets"][0]["manifest"] = json.dumps(manifest)
    log_rows = [make_log_row("t", with_bookkeeping(item)) for item in records]
    restore_runs = [(1, "t", "t", "copy", DAY, 2 * DAY - 1)]
    input_dir = data_dir(**backup_rows, log_records=log_rows, restore_runs=restore_runs)
    for ignore_bounds, expected_status in ((False, "unexplained"), (True, "explained")):
        comparison_df = restores.restore_day_compare(
            spark, input_dir, replace(DEFAULT_POLICY, ignore_true_bounds=ignore_bounds)
        )
        assert_rows(comparison_df.select("status"), [(expected_status,)])
