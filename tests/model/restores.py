"""Reference model for restores and restore verification."""

from collections import Counter
from copy import copy as shallow_copy
from itertools import batched, pairwise

from tests.model.archives import checksum_status, diff_records
from tests.model.estate import (
    AUDIT_DAYS,
    AUDIT_WINDOW,
    DAY,
    INSTANT,
    PAD,
    bounds,
    group_by_partition_day,
    millis_to_date,
    group_by,
    identical,
    inside,
    overlaps_window,
    size,
    get_day_bounds,
    traced,
)
from tests.model.formats import (
    decode_avro_value,
    canonical,
    digest,
    decode_int_header,
    schema_id,
    sha256_hex,
)
from tests.model.schemas import schema_resolution_check


def record_size(record):
    return (
        size(record.key)
        + size(record.value)
        + sum(len(key) + size(value) for key, value in record.headers)
    )


def flatten_partitions(partitions):
    return [record for records in partitions.values() for record in records]


def get_restored_partitions(estate, run):
    return {
        partition: records
        for (restore_id, partition), records in estate.restored.items()
        if restore_id == run.restore_id
    }


def restore_plan(estate):
    for topic, backup in estate.main_sealed.items():
        if backup.entries:
            selected = [
                entry
                for entry in backup.entries
                if overlaps_window(AUDIT_WINDOW, entry)
            ]
            totals = sum(e.compressed_size or 0 for e in selected), sum(
                e.record_count for e in selected
            )
            max_record_bytes = max(
                (record_size(record) for _, record in backup.archived), default=0
            )
            batch_bytes = 250 * (max_record_bytes + 80) + 61
            yield topic, len(selected), len(backup.entries) - len(
                selected
            ), *totals, max_record_bytes, batch_bytes, batch_bytes <= 1048588


def audit_restore(estate):
    for topic, backup in estate.main_sealed.items():
        for partition, records in backup.restore(AUDIT_WINDOW).items():
            for target_offset, r in enumerate(records):
                yield f"{topic}-audit", partition, target_offset, r.offset, r.ts, sha256_hex(
                    canonical(r)
                ), inside(
                    r.ts, AUDIT_DAYS
                )


def as_at_restore(estate):
    window = INSTANT - 30 * DAY, INSTANT - 1
    for topic, backup in estate.main_sealed.items():
        restored = flatten_partitions(backup.restore(window))
        restored_offsets = {(record.partition, record.offset) for record in restored}
        restored_by_day = group_by_partition_day(restored)
        for key, archived in group_by_partition_day(
            record for _, record in backup.archived if inside(record.ts, window)
        ).items():
            missing, actual = {
                (record.partition, record.offset) for record in archived
            } - restored_offsets, restored_by_day.get(key, [])
            yield f"{topic}-asat", *key, len(actual), len(missing), bounds(
                r.ts for r in actual
            )[1], digest(actual)


def full_restore(estate):
    for topic, backup in estate.main_sealed.items():
        restored = backup.restore()
        for partition, entries in backup.partitions.items():
            records = restored.get(partition, [])
            group_offsets = ",".join(
                f"{group}={sum(record.offset < offset for record in records)}"
                for (group, group_partition), offset in sorted(backup.snapshot.items())
                if group_partition == partition and offset >= 0
            )
            summary = (
                len(records),
                *bounds(record.offset for record in records),
                digest(records),
            )
            yield f"{topic}-full", partition, *summary, sum(
                entry.status != "readable" for entry in entries
            ), group_offsets


def live_cluster_restore(estate):
    for topic, backup in estate.main_sealed.items():
        restored, rows = backup.restore(), []
        for partition, entries in backup.partitions.items():
            records, skipped = restored.get(partition, []), sum(
                entry.status != "readable" for entry in entries
            )
            batch_sizes = [
                61 + sum(record_size(record) + 80 for record in batch)
                for batch in batched(records, 250)
            ]
            if records or skipped:
                oversized = sum(batch_bytes > 1048588 for batch_bytes in batch_sizes)
                rows.append(
                    (
                        partition,
                        len(records),
                        len(batch_sizes),
                        sum(batch_sizes),
                        oversized,
                        0,
                        skipped,
                    )
                )
        status = (
            "refused"
            if any(oversized or skipped for *_, oversized, _, skipped in rows)
            else "planned"
        )
        yield from ((f"{topic}-restored", *row, status) for row in rows)


def restore_drill(estate):
    for topic, backup in estate.main_sealed.items():
        days = sorted(
            {millis_to_date(record.ts) for record in estate.records_of(topic)}
        )
        for label, index in (
            {"oldest": 0, "middle": len(days) // 2, "newest": -1}.items()
            if days
            else ()
        ):
            day, window = days[index], get_day_bounds(days[index], PAD)
            source, restored = (
                group_by_partition_day(
                    record for record in records if millis_to_date(record.ts) == day
                )
                for records in (
                    estate.records_of(topic),
                    flatten_partitions(backup.restore(window)),
                )
            )
            mismatches = sum(
                digest(source.get(key)) != digest(restored.get(key))
                for key in {*source, *restored}
            )
            objects_read = sum(
                overlaps_window(window, entry) for entry in backup.entries
            )
            yield topic, label, day, len(flatten_partitions(source)), len(
                flatten_partitions(restored)
            ), mismatches, objects_read, not mismatches


def restore_record_checks(estate):
    for run in estate.runs:
        for partition, records in get_restored_partitions(estate, run).items():
            traced_records = [record for _, record in traced(records)]
            yield (
                *(
                    run.restore_id,
                    partition,
                    len(records),
                    sum(record.ts_type != 0 for record in records),
                ),
                *(
                    sum(
                        len(dict(record.headers)) < len(record.headers)
                        for record in records
                    ),
                    len(records) - len(traced_records),
                ),
                sum(
                    curr.offset <= prev.offset
                    for prev, curr in pairwise(traced_records)
                ),
                sum(
                    decode_int_header(record, "x-original-timestamp") != record.ts
                    for record in traced_records
                ),
                sum(
                    decode_int_header(record, "x-source-partition", 4)
                    not in (None, partition)
                    for record in traced_records
                ),
                sum(
                    not inside(record.ts, (run.window_start_ms, run.window_end_ms))
                    for record in traced_records
                ),
            )


def restore_day_compare(estate):
    for run in estate.runs:
        window, source = (
            run.window_start_ms,
            run.window_end_ms,
        ), group_by_partition_day(estate.records_of(run.topic))
        restored = group_by_partition_day(
            record
            for _, record in traced(
                flatten_partitions(get_restored_partitions(estate, run))
            )
        )
        archived = (
            estate.working[run.backup_id].archived
            if run.backup_id in estate.working
            else []
        )
        missing_counts = Counter(
            (r.partition, millis_to_date(r.ts))
            for e, r in archived
            if inside(r.ts, window) and not overlaps_window(window, e)
        )
        for key in {*source, *restored}:
            expected = source.get(key, [])
            actual = restored.get(key, [])
            is_full_day = all(inside(bound, window) for bound in get_day_bounds(key[1]))
            if not is_full_day:
                status = "unexplained" if len(actual) > len(expected) else "edge"
            elif digest(expected) == digest(actual):
                status = "same"
            else:
                status = (
                    "explained"
                    if len(expected) - len(actual) == missing_counts[key] > 0
                    else "unexplained"
                )
            if is_full_day or actual:
                must_match = is_full_day and inside(
                    key[1], (run.exact_from, run.exact_to)
                )
                yield run.restore_id, *key, len(expected), len(actual), missing_counts[
                    key
                ], status, must_match


def restore_record_diff(estate):
    for run in estate.runs:
        window, restored = (
            run.window_start_ms,
            run.window_end_ms,
        ), get_restored_partitions(estate, run)
        source = group_by(
            (r for r in estate.records_of(run.topic) if inside(r.ts, window)),
            lambda r: r.partition,
        )
        for partition in {*source, *restored}:
            traced_records = [
                record for _, record in traced(restored.get(partition, []))
            ]
            yield from (
                (run.restore_id, partition, *diff)
                for diff in diff_records(source.get(partition, []), traced_records)
            )


def restore_pad_recovery(estate):
    for run in (run for run in estate.runs if run.exact_from or run.exact_to):
        window = run.window_start_ms, run.window_end_ms
        exact_window = (
            run.exact_from and get_day_bounds(run.exact_from)[0],
            run.exact_to and get_day_bounds(run.exact_to)[1],
        )
        archived = (
            estate.working[run.backup_id].archived
            if run.backup_id in estate.working
            else []
        )
        recovered_flags = [
            overlaps_window(window, e) and inside(r.ts, window)
            for e, r in archived
            if inside(r.ts, exact_window) and not overlaps_window(exact_window, e)
        ]
        yield run.restore_id, len(recovered_flags), recovered_flags.count(
            True
        ), recovered_flags.count(False)


def restore_sample_decode(estate, sample_size=500):
    for key, records in estate.restored.items():
        sampled = traced(records)[:: max(1, len(records) // sample_size)]
        for target_offset, record in [
            pair for pair in sampled if schema_id(pair[1]) is not None
        ][:sample_size]:
            if fields := decode_avro_value(record, estate.target):
                outcome = (
                    "ok" if fields["eventTime"] == record.ts else "time_mismatch"
                ), fields["eventTime"]
            else:
                outcome = (
                    "decode_error"
                    if schema_id(record) in estate.target
                    else "unknown_id"
                ), None
            yield *key, target_offset, schema_id(record), *outcome


def target_end(records):
    return records[-1].offset + 1 if records else 0


def group_offset_mapping(estate):
    for run in estate.runs:
        snapshot = (
            estate.working[run.backup_id].snapshot
            if run.backup_id in estate.working
            else {}
        )
        for partition, (_, high_watermark) in (
            estate.marks_of(run.topic).items() if run.group_id is not None else ()
        ):
            records = estate.restored.get((run.restore_id, partition), [])
            source_offset = snapshot.get((run.group_id, partition))
            target_offset = estate.positions(run.target_topic, "target").get(
                (run.group_id, partition)
            )
            original_offset = {
                position: record.offset for position, record in traced(records)
            }.get(target_offset)
            if source_offset is None or target_offset is None:
                result = "missing", False
            else:
                result = (
                    ("at_end", target_offset == target_end(records))
                    if source_offset == high_watermark
                    else ("record", original_offset == source_offset)
                )
            yield run.restore_id, partition, source_offset, target_offset, original_offset, *result


def group_offset_translation(estate):
    for run in estate.runs:
        for (group, partition), offset in estate.positions(run.topic).items():
            records = estate.restored.get((run.restore_id, partition), [])
            unconsumed = (
                (target_offset, "exact" if r.offset == offset else "next")
                for target_offset, r in traced(records)
                if r.offset >= offset
            )
            yield run.restore_id, group, partition, offset, *next(
                unconsumed, (target_end(records), "end")
            )


def group_reset_check(estate):
    for run in (
        run
        for run in estate.runs
        if run.group_id is not None and run.backup_id in estate.working
    ):
        target_commits = estate.positions(run.target_topic, "target")
        for (group, partition), offset in estate.working[
            run.backup_id
        ].snapshot.items():
            if offset is None or offset < 0:
                continue
            records, committed = estate.restored.get(
                (run.restore_id, partition), []
            ), target_commits.get((group, partition))
            unconsumed = (
                (target_offset, "exact" if r.offset == offset else "next")
                for target_offset, r in traced(records)
                if r.offset >= offset
            )
            planned, match_type = next(unconsumed, (target_end(records), "end"))
            if committed is None:
                result = "not_reset", 0, 0
            elif committed > planned:
                outcome = (
                    "ahead" if committed <= target_end(records) else "out_of_range"
                )
                result = (
                    outcome,
                    sum(planned <= r.offset < committed for r in records),
                    0,
                )
            else:
                outcome = "applied" if committed == planned else "behind"
                result = (
                    outcome,
                    0,
                    sum(committed <= r.offset < planned for r in records),
                )
            yield run.restore_id, group, run.target_topic, partition, offset, committed, planned, match_type, *result


def verify_restore(estate):
    checks = (
        restore_record_checks,
        restore_day_compare,
        restore_sample_decode,
        schema_resolution_check,
        group_offset_mapping,
    )
    results = [group_by(check(estate), lambda row: row[0]) for check in checks]
    for run in estate.runs:
        counters, days, samples, schemas, groups = (
            result.get(run.restore_id, []) for result in results
        )
        (
            record_count,
            wrong_ts_type,
            _,
            untraced,
            out_of_order,
            wrong_ts,
            wrong_partition,
            outside_window,
        ) = (sum(row[i] for row in counters) for i in range(2, 10))
        flags = (
            untraced + out_of_order + wrong_partition == 0,
            wrong_ts_type + wrong_ts == 0,
            outside_window == 0,
            record_count > 0
            and all(status == "same" for *_, status, must_match in days if must_match),
            all(status != "unexplained" for *_, status, _ in days),
            bool(samples) and all(outcome == "ok" for *_, outcome, _ in samples),
            bool(schemas) and all(row[-1] for row in schemas),
            (
                None
                if run.group_id is None
                else bool(groups) and all(row[-1] for row in groups)
            ),
        )
        yield run.restore_id, record_count, *flags, False not in flags


def find_restore_blocker(estate, backup, window):
    if backup is None or not backup.anchored:
        return "anchor"
    if any(
        e.status != "readable" or checksum_status(e, e.content) != "ok"
        for e in backup.entries
        if overlaps_window(window, e)
    ):
        return "objects"
    for registry_id in {
        schema_id(record) for record in flatten_partitions(backup.restore(window))
    } - {None}:
        source_schema = estate.source.get(registry_id)
        if not identical(source_schema, estate.target.get(registry_id, source_schema)):
            return "schemas"
    max_record_bytes = max(
        (record_size(record) for _, record in backup.archived), default=0
    )
    return "batch_fit" if 250 * (max_record_bytes + 80) + 61 > 1048588 else None


def restore_request_run(estate):
    check_names = "offsets_increasing create_time_preserved inside_window days_match differences_explained".split()
    check_names += ["samples_decode", "schemas_resolve"]
    for run in estate.runs:
        backup, window = estate.sealed.get(run.backup_id), (
            run.window_start_ms,
            run.window_end_ms,
        )
        if failed_step := find_restore_blocker(estate, backup, window):
            yield run.restore_id, failed_step, None, None, None
            continue
        restored_estate = shallow_copy(estate)
        restored_estate.runs, restored_estate.target = [
            run
        ], estate.source | estate.target
        restored_estate.restored = {
            (run.restore_id, partition): [
                record._replace(offset=target_offset)
                for target_offset, record in enumerate(records)
            ]
            for partition, records in backup.restore(window).items()
        }
        ((_, restored_count, *flags),) = verify_restore(restored_estate)
        failed_checks = ",".join(
            sorted(name for name, passed in zip(check_names, flags) if not passed)
        )
        mismatches = sum(
            must_match and status != "same"
            for *_, status, must_match in restore_day_compare(restored_estate)
        )
        yield run.restore_id, (
            "verify" if failed_checks else None
        ), restored_count, failed_checks, mismatches
