"""Reference models for the final state of the streaming jobs."""

import json
from copy import copy

from tests.building import make_manifest_entry
from tests.model import backups
from tests.model.estate import PAD, BackupCopy, bounds, group_by, size, traced
from tests.model.formats import (
    canonical,
    digest,
    encode_archive_object,
    sha256_hex,
    with_bookkeeping,
)
from tests.model.segment_rules import predictions
from tests.model.source import day_groups, compute_lateness


def stream_incremental_backup(estate):
    for key, records in estate.log.items():
        valid_object_counts = frozenset(range(1, len(records) + 1))
        yield (
            *key,
            len(records),
            records[0].offset,
            records[-1].offset,
            *bounds(r.ts for r in records),
            digest(records),
            valid_object_counts,
        )


def build_full_backup(estate, topic):
    """Build a locked backup of all records in a topic, with one object per partition."""
    records_by_partition = {
        partition: records
        for (name, partition), records in estate.log.items()
        if name == topic
    }
    contents = {
        partition: encode_archive_object(list(map(with_bookkeeping, records)))
        for partition, records in records_by_partition.items()
    }
    topic_manifest = {
        "name": topic,
        "original_partition_count": estate.catalog[topic]["partition_count"],
        "configurations": {
            item["name"]: item["value"]
            for item in estate.catalog[topic]["configs"] or []
        },
        "partitions": [
            {
                "partition_id": p,
                "segments": [
                    make_manifest_entry(str(p), records_by_partition[p], contents[p])
                ],
            }
            for p in records_by_partition
        ],
    }
    groups = [
        {
            "group_id": group,
            "offsets": {
                topic: {partition: offset for (_, partition), offset in group_positions}
            },
        }
        for group, group_positions in group_by(
            estate.positions(topic).items(), lambda position: position[0][0]
        ).items()
    ]
    manifest_json = json.dumps({"topics": [topic_manifest]})
    snapshot_json = json.dumps({"groups": groups})
    row = {
        "backup_id": topic,
        "topic": topic,
        "anchor_sha256": sha256_hex(manifest_json),
        "group_snapshot": snapshot_json,
    }
    return BackupCopy(
        row | {"start_offsets": None},
        manifest_json,
        {f"backups/{p}": (contents[p], "locked") for p in records_by_partition},
    )


def stream_daily_stats(estate):
    for key, records in day_groups(estate):
        offset_range = records[0].offset, records[-1].offset
        yield *key, len(records), *bounds(r.ts for r in records), *offset_range, sum(
            size(r.value) for r in records
        )


def stream_late_records(estate):
    for key, records in estate.log.items():
        yield from (
            (*key, r.offset, r.ts, max_ts, lateness, lateness > PAD)
            for r, max_ts, lateness in compute_lateness(records)
            if lateness
        )


def stream_restore_dedup(estate):
    for key, records in estate.restored.items():
        first_by_offset = {
            record.offset: (target_offset, record)
            for target_offset, record in reversed(traced(records))
        }
        yield from (
            (*key, r.offset, target_offset, r.ts, sha256_hex(canonical(r)))
            for target_offset, r in first_by_offset.values()
        )


def stream_backup_lag_alert(estate):
    predicted_starts = {
        prediction.key: prediction.start for prediction in predictions(estate)
    }
    for (topic, partition), records in estate.log.items():
        entries = (
            estate.main[topic].partitions.get(partition, [])
            if topic in estate.main
            else []
        )
        last_archived_offset, predicted_start = bounds(
            entry.end_offset for entry in entries
        )[1], predicted_starts.get((topic, partition))
        unarchived = [
            record
            for record in records
            if last_archived_offset is None or record.offset > last_archived_offset
        ]
        at_risk_count = sum(
            predicted_start is not None and record.offset < predicted_start
            for record in unarchived
        )
        lag_stats = (
            len(unarchived),
            bounds(record.ts for record in unarchived)[0],
            at_risk_count,
        )
        alert = (
            "behind_retention" if at_risk_count else "lagging" if unarchived else "ok"
        )
        yield topic, partition, records[
            -1
        ].offset, last_archived_offset, predicted_start, *lag_stats, alert
