"""Reference models for queries that write, verify, seal and prune archives."""

from itertools import pairwise

from tests.model import archives, source
from tests.model.estate import (
    AUDIT_DAYS,
    CUT,
    INSTANT,
    PAD,
    BackupCopy,
    bounds,
    group_by_partition_day,
    group_by,
    inside,
)
from tests.model.formats import (
    canonical,
    digest,
    frame,
    encode_archive_object,
    schema_id,
    sha256_hex,
    with_bookkeeping,
)
from tests.model.segment_rules import (
    predictions,
    compare_group_snapshot,
    evaluate_topic_gates,
)


def in_range(estate):
    for (topic, partition), (low, high) in estate.marks().items():
        if topic in estate.catalog:
            yield topic, partition, [
                r
                for r in estate.log.get((topic, partition), [])
                if low <= r.offset < high
            ]


def snapshot_backup(estate):
    for topic, partition, records in in_range(estate):
        max_bytes = max(estate.catalog[topic]["object_max_bytes"] or 0, 0) or 134217728
        bytes_written = 0
        batches = {}
        for record in map(with_bookkeeping, records):
            batches.setdefault(bytes_written // max_bytes, []).append(record)
            bytes_written += len(frame(record))
        for batch in batches.values():
            payload = b"".join(map(frame, batch))
            content = encode_archive_object(batch)
            stats = (
                batch[0].offset,
                batch[-1].offset,
                len(batch),
                *bounds(record.ts for record in batch),
            )
            yield topic, partition, *stats, len(payload), sha256_hex(payload), len(
                content
            ), sha256_hex(content)


def backup_since_instant(estate):
    for topic, partition, records in in_range(estate):
        if matching_offsets := [
            record.offset for record in records if record.ts >= INSTANT
        ]:
            archived = [
                record for record in records if record.offset >= matching_offsets[0]
            ]
            min_ts = min(record.ts for record in archived)
            early_count = sum(record.ts < INSTANT for record in archived)
            yield (
                topic,
                partition,
                matching_offsets[0],
                archived[-1].offset,
                len(archived),
                early_count,
                min_ts,
                min_ts >= INSTANT - PAD,
                digest(archived),
            )


def all_checksums_match(backup):
    return all(
        archives.checksum_status(entry, entry.content) == "ok"
        for entry in backup.entries
    )


def compute_backup_flags(estate, backup):
    if backup.listing is None:
        return (False,) * 9
    coverage_flags = [row[-1] for row in archives.compute_coverage(estate, backup)]
    records = [record for _, record in backup.archived]
    is_contiguous = all(
        b.offset == a.offset + 1
        for a, b in pairwise(records)
        if a.partition == b.partition
    )
    has_required_group = backup.backup_id != backup.topic or any(
        group == "billing-rollup" for group, _ in backup.snapshot
    )
    return (
        True,
        bool(coverage_flags) and all(coverage_flags),
        not any(
            backup.ranges(partition, kind)
            for partition in backup.partitions
            for kind in ("gaps", "pruned")
        ),
        (backup.listing.get("configurations") or {}).get("retention.ms") == "-1"
        and backup.listing.get("original_partition_count")
        == len(estate.marks_of(backup.topic)),
        all_checksums_match(backup),
        all(map(archives.header_matches, backup.entries)) and is_contiguous,
        archives.count_bad_headers(records) == (0, 0),
        all(
            row[-1] in ("same", "partial")
            for row in archives.compare_content_by_day(estate, backup)
        ),
        all(row[-1] == "same" for row in compare_group_snapshot(estate, backup))
        and has_required_group,
    )


def verify_backup(estate):
    for backup_id, backup in estate.working.items():
        flags = compute_backup_flags(estate, backup)
        yield backup_id, *flags, all(flags)


def seal_backup(estate):
    bucket = estate.bucket("sealed")
    for row in estate.rows("backup_sets"):
        backup = estate.working[row["backup_id"]]
        missing_objects = {
            entry.object_key: (entry.content, "locked")
            for entry in backup.entries
            if entry.object_key not in bucket
        }
        unlocked_count = sum(
            entry.object_key in bucket and bucket[entry.object_key][1] is None
            for entry in backup.entries
        )
        if not (backup.anchored and backup.entries and all_checksums_match(backup)):
            yield backup.backup_id, "refused", 0, 0, unlocked_count, False
            continue
        had_manifest = backup.sealed_manifest is not None
        sealed_backup = BackupCopy(
            row,
            backup.sealed_manifest if had_manifest else backup.text,
            bucket | missing_objects,
        )
        checksums_match = all(
            entry.content is not None and sha256_hex(entry.content) == entry.sha256
            for entry in sealed_backup.entries
        )
        copy_stats = len(missing_objects), sum(
            len(content) for content, _ in missing_objects.values()
        )
        action = "skipped" if had_manifest and not missing_objects else "copied"
        yield backup.backup_id, action, *copy_stats, unlocked_count, not unlocked_count and sealed_backup.anchored and checksums_match


def seal_lock_check(estate):
    for backup_id, backup in estate.sealed.items():
        objects = {
            key: obj
            for key, obj in estate.bucket("sealed").items()
            if key.startswith(f"backups/{backup_id}/")
        }
        locked_keys = {
            key for key, (_, mode) in objects.items() if mode == "GOVERNANCE"
        }
        unlocked_bytes = sum(
            len(content)
            for key, (content, _) in objects.items()
            if key not in locked_keys
        )
        missing_count = sum(entry.object_key not in objects for entry in backup.entries)
        unprotected_records = sum(
            entry.record_count
            for entry in backup.entries
            if entry.object_key not in locked_keys
        )
        yield backup_id, len(objects), len(
            locked_keys
        ), unlocked_bytes, missing_count, unprotected_records, len(locked_keys) == len(
            objects
        ) > 0


def is_entry_retained(entry, entries, source_records):
    expected_records = [
        record
        for record in source_records
        if entry.start_offset <= record.offset <= entry.end_offset
    ]
    archived_by_offset = group_by(entry.records, lambda record: record.offset)
    return (
        archives.checksum_status(entry, entry.content) == "ok"
        and archives.header_matches(entry)
        and archives.count_bad_headers(entry.records) == (0, 0)
        and all(
            o is entry
            or o.end_offset < entry.start_offset
            or o.start_offset > entry.end_offset
            for o in entries
        )
        and all(
            list(map(canonical, archived_by_offset.get(record.offset, [])))
            == [canonical(record)]
            for record in expected_records
        )
    )


def archive_repair(estate):
    for topic, backup in estate.main.items():
        watermarks, source_by_day, objects = (
            estate.marks_of(topic),
            group_by_partition_day(estate.records_of(topic)),
            [],
        )
        for partition in {*watermarks, *backup.partitions}:
            entries, records = backup.partitions.get(partition, []), estate.log.get(
                (topic, partition), []
            )
            retained_entries = [
                entry for entry in entries if is_entry_retained(entry, entries, records)
            ]
            retained_or_pruned = [
                *map(vars, retained_entries),
                *backup.ranges(partition, "pruned"),
            ]
            skip_ranges = [
                (item["start_offset"], item["end_offset"])
                for item in retained_or_pruned
            ]
            low, high = watermarks.get(partition, (0, 0))
            expected = (
                record
                for record in records
                if backup.starts.get(partition, low) <= record.offset < high
            )
            objects += [
                (entry.start_offset, False, entry.records) for entry in retained_entries
            ]
            objects += [
                (r.offset, True, [r])
                for r in expected
                if not any(inside(r.offset, skip_range) for skip_range in skip_ranges)
            ]
        repaired_by_day = group_by_partition_day(
            record
            for *_, batch in sorted(objects, key=lambda item: item[0])
            for record in batch
        )
        backfilled_by_day = group_by_partition_day(
            record for _, is_new, batch in objects if is_new for record in batch
        )
        for key in {*source_by_day, *repaired_by_day}:
            repaired = repaired_by_day.get(key, [])
            backfill_count = len(backfilled_by_day.get(key, []))
            yield topic, *key, len(repaired) - backfill_count, backfill_count, digest(
                repaired
            ), digest(repaired) == digest(source_by_day.get(key))


def archive_compaction(estate):
    for backup_id, backup in estate.working.items():
        max_bytes = (
            max(estate.catalog.get(backup.topic, {}).get("object_max_bytes") or 0, 0)
            or 134217728
        )
        for partition, entries in backup.partitions.items():
            merge_groups, previous = {}, None
            for entry in entries:
                if (
                    entry.status != "readable"
                    or archives.checksum_status(entry, entry.content) != "ok"
                ):
                    previous = None
                    continue
                if previous is None or entry.start_offset != previous.end_offset + 1:
                    run_start, bytes_written = entry.start_offset, 0
                merge_groups.setdefault(
                    (run_start, bytes_written // max_bytes), []
                ).append(entry)
                previous = entry
                bytes_written = bytes_written + sum(
                    len(frame(record)) for record in entry.records
                )
            for group in merge_groups.values():
                records = [record for entry in group for record in entry.records]
                payload = b"".join(map(frame, records))
                offset_range = (group[0].start_offset, group[-1].end_offset)
                stats = (
                    len(group),
                    len(records),
                    *bounds(record.ts for record in records),
                    len(payload),
                    sha256_hex(payload),
                )
                yield backup_id, partition, *offset_range, *stats, len(
                    encode_archive_object(records)
                )


def age(entry):
    return entry.end_timestamp if entry.uploaded_at is None else entry.uploaded_at


def archive_prune_by_size(estate):
    for backup_id, backup in estate.working.items():
        remaining_bytes = backup.total("compressed_size")
        max_bytes = backup.total("compressed_size") // 2
        pruned = []
        for entry in sorted(
            backup.entries, key=lambda e: (age(e), e.partition, e.start_offset)
        ):
            if remaining_bytes > max_bytes:
                pruned.append(entry)
                remaining_bytes -= entry.compressed_size or 0
        for partition, entries in group_by(
            pruned, lambda entry: entry.partition
        ).items():
            runs = []
            for entry in sorted(entries, key=lambda e: e.start_offset):
                if not runs or runs[-1][-1].end_offset + 1 != entry.start_offset:
                    runs.append([])
                runs[-1].append(entry)
            for run in runs:
                freed_bytes = sum(entry.compressed_size or 0 for entry in run)
                yield backup_id, partition, run[0].start_offset, run[
                    -1
                ].end_offset, len(run), freed_bytes, max_bytes, remaining_bytes


def archive_prune_by_age(estate):
    for backup_id, backup in estate.working.items():
        for partition, entries in backup.partitions.items():
            for e in entries:
                action = (
                    "kept_young"
                    if age(e) >= CUT
                    else "kept_newest" if e is entries[-1] else "pruned"
                )
                age_basis = "record" if e.uploaded_at is None else "upload"
                yield backup_id, partition, e.start_offset, e.end_offset, age(
                    e
                ), age_basis, action, e.compressed_size or 0


def end_to_end_run(estate):
    valid_topics = {row[0] for row in source.baseline_gates(estate) if row[-1]}
    archived_by_topic = group_by(in_range(estate), lambda partition: partition[0])
    for topic in estate.catalog:
        records = estate.records_of(topic)
        schema_ids = {schema_id(record) for record in records}
        if topic not in valid_topics:
            yield topic, "baseline", None, None, None
        elif not schema_ids or not schema_ids <= set(estate.source):
            yield topic, "schema_export", None, None, None
        elif sum(len(archived) for *_, archived in archived_by_topic[topic]) < len(
            records
        ):
            yield topic, "verify", None, None, None
        elif not all(evaluate_topic_gates(estate, topic)):
            yield topic, "prune_gate", len(records), None, None
        else:
            deletable_count = sum(
                len(p.lost) for p in predictions(estate) if p.topic == topic
            )
            yield topic, None, len(records), deletable_count, sum(
                inside(record.ts, AUDIT_DAYS) for record in records
            )
