"""Reference model for planning and verifying a reduction in topic retention."""

from fractions import Fraction

from tests.model.backups import all_checksums_match, compute_backup_flags
from tests.model.estate import CUT, DAY, MARGIN, NOW, bounds, group_by, parsed
from tests.model.segment_rules import (
    again,
    ambiguous,
    behind,
    drift,
    predictions,
    compare_group_snapshot,
    evaluate_topic_gates,
    total_size,
)


def group_by_topic(partition_predictions):
    return group_by(partition_predictions, lambda prediction: prediction.topic).items()


def get_sealed_entries(estate, topic, partition):
    return (
        estate.main_sealed[topic].partitions.get(partition, [])
        if topic in estate.main
        else []
    )


def reach(entries, first_offset, last_offset):
    return (
        bool(entries)
        and entries[0].start_offset <= first_offset
        and max(e.end_offset for e in entries) >= last_offset
    )


def segment_fate(estate):
    for p in predictions(estate):
        status_by_base = {s.base: "blocked" for s in p.blocked} | {
            s.base: "deleted" for s in p.deleted
        }
        for s in p.segments:
            wait_ms = s.max_ts + MARGIN - CUT if ambiguous(s) else None
            yield *p.key, s.base, s.size, s.max_ts, status_by_base.get(
                s.base, "kept"
            ), ambiguous(s), wait_ms


def retention_prediction(estate):
    for p in predictions(estate):
        yield (
            *(
                *p.key,
                p.start,
                not p.kept,
                len(p.deleted),
                total_size(p.deleted),
                len(p.lost),
            ),
            *(
                bounds(record.ts for record in p.lost)[1],
                len(p.kept),
                total_size(p.kept),
            ),
            *((p.kept[0].min_ts, p.kept[0].max_ts) if p.kept else (None, None)),
            len(again(p, CUT + MARGIN).deleted) == len(p.deleted),
        )


def staged_retention_plan(estate):
    for topic, partitions in group_by_topic(predictions(estate)):
        prev_freed_bytes = 0
        for retention_days in (180, 90, 30):
            stage_predictions = [
                again(p, NOW - retention_days * DAY) for p in partitions
            ]
            freed_bytes, deleted_records = sum(
                total_size(p.deleted) for p in stage_predictions
            ), [record for p in stage_predictions for record in p.lost]
            backed_up_flags = [
                any(
                    e.start_offset <= r.offset <= e.end_offset
                    for e in get_sealed_entries(estate, topic, r.partition)
                )
                for r in deleted_records
            ]
            yield (
                *(
                    topic,
                    retention_days,
                    freed_bytes,
                    len(deleted_records),
                    sum(total_size(p.kept) for p in stage_predictions),
                    freed_bytes - prev_freed_bytes,
                ),
                sum(not p.kept for p in stage_predictions),
                len(
                    {
                        group
                        for p in stage_predictions
                        for group, *_ in behind(estate, p)
                    }
                ),
                backed_up_flags.count(False),
            )
            prev_freed_bytes = freed_bytes


def retention_pins(estate):
    for p in predictions(estate):
        if p.kept:
            blocker = max(p.kept[0].records, key=lambda record: record.ts, default=None)
            timestamps = [record.ts for segment in p.kept for record in segment.records]
            blocker_fields = (
                (
                    blocker.ts,
                    blocker.offset,
                    None if blocker.key is None else blocker.key.hex(),
                )
                if blocker
                else (None,) * 3
            )
            retained_stats = (
                len(p.blocked),
                total_size(p.blocked),
                sum(ts < CUT for ts in timestamps),
                bounds(timestamps)[0],
            )
            yield *p.key, p.kept[0].base, *blocker_fields, bool(
                blocker
            ) and blocker.ts > NOW, *retained_stats


def retention_for_size_target(estate):
    for topic, partitions in group_by_topic(predictions(estate)):
        total_bytes = sum(total_size(p.segments) for p in partitions)
        for retention_days in range(365, 0, -1):
            candidate_predictions = [
                again(p, NOW - retention_days * DAY) for p in partitions
            ]
            retained_bytes = sum(total_size(p.kept) for p in candidate_predictions)
            if retained_bytes <= total_bytes // 2:
                break
        yield topic, total_bytes, total_bytes // 2, (
            retention_days if retained_bytes <= total_bytes // 2 else None
        ), retained_bytes, sum(not p.kept for p in candidate_predictions)


def topic_drift(estate):
    return drift(estate)


def consumer_impact(estate):
    for p in predictions(estate):
        for group, offset, acknowledged in behind(estate, p):
            lost_count = sum(
                offset <= record.offset < p.start
                for record in estate.log.get(p.key, [])
            )
            yield group, *p.key, offset, p.start, lost_count, acknowledged


def consumer_out_of_range(estate):
    watermarks = estate.marks("after")
    commits = estate.latest_commits()
    for group_topic, commit_keys in group_by(
        (key for key in commits if key[1:] in watermarks), lambda key: key[:2]
    ).items():
        skipped_offsets = {
            key: watermarks[key[1:]][0] - commits[key][0]["committed_offset"]
            for key in commit_keys
        }
        below_log_start = {key for key in commit_keys if skipped_offsets[key] > 0}
        errored = {
            key
            for key in commit_keys
            if any(row["resume_error"] == "OFFSET_OUT_OF_RANGE" for row in commits[key])
        }
        outcome = (
            "mismatch"
            if below_log_start != errored
            else "surfaced" if below_log_start else "clean"
        )
        counts = map(
            len,
            (
                commit_keys,
                below_log_start,
                errored,
                below_log_start - errored,
                errored - below_log_start,
            ),
        )
        yield *group_topic, *counts, sum(
            skipped_offsets[key] for key in below_log_start
        ), outcome


def group_snapshot_check(estate):
    return (
        row
        for backup in estate.working.values()
        for row in compare_group_snapshot(estate, backup)
    )


def prune_gate(estate):
    for topic in estate.catalog:
        flags = (False,) * 4
        if topic in estate.main:
            working, sealed, watermarks = (
                estate.main[topic],
                estate.main_sealed[topic],
                estate.marks_of(topic, "gate"),
            )
            flags = (
                all(compute_backup_flags(estate, working)),
                working.anchored and sealed.anchored,
                bool(sealed.entries)
                and all_checksums_match(sealed)
                and all(e.lock_mode is not None for e in sealed.entries),
                set(sealed.partitions) == set(watermarks)
                and not any(
                    sealed.ranges(partition, "gaps") for partition in watermarks
                )
                and all(
                    reach(sealed.partitions[p], low, high - 1)
                    for p, (low, high) in watermarks.items()
                ),
            )
        flags += evaluate_topic_gates(estate, topic)
        yield topic, *flags, all(flags)


def prune_check(estate):
    watermarks = estate.marks("after")
    for topic, partitions in group_by_topic(
        p for p in predictions(estate) if p.key in watermarks
    ):
        remaining_sizes = {
            p.key: {s.base: s.size for s in estate.segments("after").get(p.key, [])}
            for p in partitions
        }
        bytes_before = sum(total_size(p.segments) for p in partitions)
        bytes_after = sum(sum(s.values()) for s in remaining_sizes.values())
        deleted_segments = [
            segment
            for p in partitions
            for segment in p.segments
            if segment.base not in remaining_sizes[p.key]
        ]
        flags = (
            all(watermarks[p.key][0] == p.start for p in partitions),
            all(
                set(remaining_sizes[p.key]) == {segment.base for segment in p.kept}
                for p in partitions
            ),
            bytes_before - bytes_after
            == sum(total_size(p.deleted) for p in partitions),
            bool(deleted_segments)
            and all(
                record.ts < CUT
                for segment in deleted_segments
                for record in segment.records
            ),
            all(
                reach(get_sealed_entries(estate, *p.key), p.low, p.start - 1)
                for p in partitions
            ),
        )
        reclaimed_pct = (
            float(round(Fraction(100 * (bytes_before - bytes_after), bytes_before), 2))
            if bytes_before
            else None
        )
        yield topic, bytes_before, bytes_after, reclaimed_pct, sum(
            p.start - p.low for p in partitions
        ), *flags, all(flags)


def broker_reclaim_check(estate):
    predicted_bytes = {
        topic: sum(total_size(p.deleted) for p in partitions)
        for topic, partitions in group_by_topic(predictions(estate))
    }
    replica_rows = [
        (
            report["run_id"],
            replica["partition"].rpartition("-")[0],
            report["stage"],
            replica["size"],
        )
        for report in estate.rows("log_dir_reports")
        for line in report["content"].split("\n")
        if line.startswith("{")
        for broker in (parsed(line) or {}).get("brokers") or []
        for log_dir in broker.get("logDirs") or []
        for replica in log_dir.get("partitions") or []
    ]
    for (run_id, topic), topic_rows in group_by(
        replica_rows, lambda row: row[:2]
    ).items():
        sizes = {
            stage: sum(row[3] for row in stage_rows)
            for stage, stage_rows in group_by(topic_rows, lambda row: row[2]).items()
        }
        freed_bytes = sizes["gate"] - sizes["after"] if len(sizes) == 2 else None
        expected_bytes = predicted_bytes.get(topic)
        if freed_bytes is None or expected_bytes is None:
            status = "unreported" if freed_bytes is None else "unpredicted"
        else:
            status = (
                "match"
                if freed_bytes == expected_bytes
                else "more" if freed_bytes > expected_bytes else "less"
            )
        yield run_id, topic, sizes.get("gate"), sizes.get(
            "after"
        ), freed_bytes, expected_bytes, status, status == "match"


def retention_change_run(estate):
    passed_gate, passed_prune_check = (
        {row[0] for row in check(estate) if row[-1]}
        for check in (prune_gate, prune_check)
    )
    reclaims_by_topic = group_by(broker_reclaim_check(estate), lambda row: row[1])
    mismatched_topics = {
        row[1] for row in consumer_out_of_range(estate) if row[-1] == "mismatch"
    }
    for topic, row in estate.catalog.items():
        current_predictions = [p for p in predictions(estate) if p.topic == topic]
        approved_predictions = [again(p, CUT - DAY) for p in current_predictions]
        newly_expired = [
            s
            for approved, current in zip(approved_predictions, current_predictions)
            for s in current.deleted[len(approved.deleted) :]
        ]
        failures = {
            "gate": topic not in passed_gate,
            "prediction": bool(newly_expired),
            "prune_check": topic not in passed_prune_check,
            "reclaim": topic not in reclaims_by_topic
            or not all(reclaim[-1] for reclaim in reclaims_by_topic[topic]),
            "consumers": topic in mismatched_topics,
        }
        failed_step = next((step for step, failed in failures.items() if failed), None)
        original_retention_ms = {
            config["name"]: config["value"] for config in row["configs"] or []
        }.get("retention.ms")
        retention_ms = (
            original_retention_ms
            if failed_step in ("gate", "prediction")
            else str(30 * DAY)
        )
        yield topic, sum(total_size(p.deleted) for p in approved_predictions), len(
            newly_expired
        ), total_size(newly_expired), failed_step, retention_ms
