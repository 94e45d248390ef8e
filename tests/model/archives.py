"""Reference models for queries that inspect the contents of stored archives."""

import base64
from collections import Counter
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from itertools import groupby, pairwise

from tests.model.estate import (
    AUDIT_DAYS,
    PAD,
    bounds,
    group_by_partition_day,
    millis_to_date,
    group_by,
    parsed,
    get_day_bounds,
)
from tests.model.formats import (
    decode_avro_value,
    canonical,
    digest,
    decode_int_header,
    schema_id,
    sha256_hex,
    user_headers,
)

ENTRY_FIELDS = "start_timestamp end_timestamp record_count uncompressed_size compressed_size sha256 uploaded_at"
READING_FIELDS = (
    "seq activePowerW reactivePowerVar voltageV frequencyHz stateOfChargePct exportLimitW "
    "status firmwareVersion gridZone"
)


def millis_to_datetime(ts):
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=ts)


def all_entries(dataset):
    return (
        ((backup_id, entry.partition, entry.start_offset), entry)
        for backup_id, backup in dataset.working.items()
        for entry in backup.entries
    )


def manifest_load(dataset):
    for key, entry in all_entries(dataset):
        yield *key, entry.end_offset, entry.object_key, *(
            getattr(entry, field) for field in ENTRY_FIELDS.split()
        )


def compression_ratio(backup):
    return float(
        round(
            Fraction(
                backup.total("uncompressed_size"),
                max(backup.total("compressed_size"), 1),
            ),
            3,
        )
    )


def manifest_summary(dataset):
    for backup_id, backup in dataset.working.items():
        raw_bytes = backup.total("uncompressed_size")
        seconds = backup.elapsed_seconds or 0
        totals = (
            len(backup.entries),
            backup.total("record_count"),
            raw_bytes,
            backup.total("compressed_size"),
        )
        yield backup_id, *totals, compression_ratio(backup), (
            round(raw_bytes / seconds / 1e6, 1) if seconds > 0 else None
        )


def archive_coverage(dataset):
    def with_range_label(*timestamps):
        return *timestamps, (
            "empty"
            if None in timestamps
            else " to ".join(
                f"{millis_to_datetime(ts):%Y-%m-%d %H:%M}" for ts in timestamps
            )
        )

    for backup_id, backup in dataset.working.items():
        counts, earliest, latest = [], [], []
        for partition, entries in backup.partitions.items():
            totals = sum(e.record_count for e in entries), sum(
                e.compressed_size or 0 for e in entries
            )
            counts.append(
                (
                    len(entries),
                    *totals,
                    *(
                        len(backup.ranges(partition, kind))
                        for kind in ("gaps", "pruned")
                    ),
                )
            )
            earliest.append(bounds(e.start_timestamp for e in entries)[0])
            latest.append(bounds(e.end_timestamp for e in entries)[1])
            offsets = (
                (entries[0].start_offset, entries[-1].end_offset)
                if entries
                else (None, None)
            )
            yield backup_id, partition, *counts[-1], *offsets, *with_range_label(
                earliest[-1], latest[-1]
            )
        if counts:
            timestamps = (
                bounds(filter(None, earliest))[0],
                bounds(filter(None, latest))[1],
            )
            yield backup_id, -1, *map(sum, zip(*counts)), None, None, *with_range_label(
                *timestamps
            )


def compute_coverage(dataset, backup, skip=0):
    watermarks = dataset.marks_of(backup.topic)
    for partition in {*watermarks, *backup.partitions}:
        entries = backup.partitions.get(partition, [])[skip:]
        low, high = watermarks.get(partition, (None, None))
        expected_range = backup.starts.get(partition, low), (
            None if high is None else high - 1
        )
        archived_range = (
            (entries[0].start_offset, entries[-1].end_offset)
            if entries
            else (None, None)
        )
        discontinuities = sum(
            b.start_offset != a.end_offset + 1 for a, b in pairwise(entries)
        )
        count_mismatches = sum(
            e.record_count != e.end_offset - e.start_offset + 1 for e in entries
        )
        is_covered = (
            discontinuities == count_mismatches == 0
            and archived_range == expected_range
            and None not in archived_range
        )
        yield (
            backup.backup_id,
            partition,
            *expected_range,
            *archived_range,
            sum(e.record_count for e in entries),
            discontinuities,
            count_mismatches,
            is_covered,
        )


def manifest_coverage_check(dataset):
    return (
        row
        for backup in dataset.working.values()
        for row in compute_coverage(dataset, backup)
    )


def _find_offset_gaps(backup, partition, first, high):
    kind_by_cause = {None: "segments", "pruned": "pruned", "gap": "gaps"}
    ranges = [
        (r["start_offset"], r["end_offset"], cause)
        for cause, kind in kind_by_cause.items()
        for r in backup.ranges(partition, kind)
    ]

    def get_cause(interval):
        return next(
            (cause for start, end, cause in ranges if start <= interval[0] <= end),
            "unexplained",
        )

    boundaries = {
        first,
        high,
        *(offset for start, end, _ in ranges for offset in (start, end + 1)),
    }
    for cause, intervals in groupby(
        pairwise(sorted(offset for offset in boundaries if first <= offset <= high)),
        get_cause,
    ):
        intervals = list(intervals)
        if cause:
            yield intervals[0][0], intervals[-1][1] - 1, intervals[-1][1] - intervals[
                0
            ][0], cause


def manifest_holes(dataset):
    for backup_id, backup in dataset.working.items():
        for partition, (low, high) in dataset.marks_of(backup.topic).items():
            yield from (
                (backup_id, partition, *gap)
                for gap in _find_offset_gaps(
                    backup, partition, backup.starts.get(partition, low), high
                )
            )


def manifest_anchor_check(dataset):
    for bucket, backups in (("working", dataset.working), ("sealed", dataset.sealed)):
        for backup_id, backup in backups.items():
            if backup.text is None:
                yield backup_id, bucket, None, None, "no_manifest"
            else:
                status = (
                    "no_anchor"
                    if backup.anchor_sha256 is None
                    else "intact" if backup.anchored else "changed"
                )
                yield backup_id, bucket, sha256_hex(backup.text), len(
                    backup.text.encode()
                ), status


def topic_config_check(dataset):
    for backup_id, backup in dataset.working.items():
        live_configs = {
            c["name"]: (c["value"], c["source"])
            for c in dataset.catalog.get(backup.topic, {}).get("configs") or []
        }
        captured_configs = (backup.listing or {}).get("configurations") or {}
        for config_key in {*live_configs, *captured_configs}:
            (live_value, source), captured_value = live_configs.get(
                config_key, (None, None)
            ), captured_configs.get(config_key)
            mismatch_status = (
                "not_captured"
                if captured_value is None
                else "only_captured" if live_value is None else "different"
            )
            yield backup_id, config_key, live_value, source, captured_value, (
                "same" if live_value == captured_value else mismatch_status
            )


def start_offsets_check(dataset):
    for backup_id, backup in dataset.working.items():
        for partition in (
            dataset.marks_of(backup.topic) if backup.since_ms is not None else ()
        ):
            expected_offset = bounds(
                r.offset
                for r in dataset.log.get((backup.topic, partition), [])
                if r.ts >= backup.since_ms
            )[0]
            earliest_ts = bounds(
                e.start_timestamp for e in backup.partitions.get(partition, [])
            )[0]
            requested_offset = backup.starts.get(partition)
            within_padding = (
                earliest_ts is not None and earliest_ts >= backup.since_ms - PAD
            )
            yield backup_id, partition, requested_offset, expected_offset, requested_offset == expected_offset, earliest_ts, within_padding


def checksum_status(entry, content):
    if content is None:
        return "missing"
    if entry.compressed_size not in (None, len(content)):
        return "size_mismatch"
    return (
        "no_checksum"
        if not entry.sha256
        else "ok" if entry.sha256 == sha256_hex(content) else "sha_mismatch"
    )


def object_checksum_check(dataset):
    for bucket, backups in (("working", dataset.working), ("sealed", dataset.sealed)):
        for backup_id, backup in backups.items():
            for entry in backup.entries:
                actual = (
                    (None, None)
                    if entry.content is None
                    else (len(entry.content), sha256_hex(entry.content))
                )
                yield backup_id, bucket, entry.object_key, *actual, checksum_status(
                    entry, entry.content
                )


def header_matches(entry):
    expected_header = entry.record_count, entry.start_offset, entry.end_offset
    return entry.header == expected_header and len(entry.records) == entry.record_count


def count_bad_headers(records):
    return (
        sum(
            decode_int_header(record, "x-original-offset") != record.offset
            for record in records
        ),
        sum(
            decode_int_header(record, "x-original-timestamp") != record.ts
            for record in records
        ),
    )


def object_decode_check(dataset):
    for key, entry in all_entries(dataset):
        discontinuities = sum(
            b.offset != a.offset + 1 for a, b in pairwise(entry.records)
        )
        metrics = (
            len(entry.records),
            header_matches(entry),
            discontinuities,
            *count_bad_headers(entry.records),
        )
        yield *key, entry.status, *(
            metrics if entry.status == "readable" else [None] * 5
        )


def archive_record_scan(dataset):
    for key, entry in all_entries(dataset):
        for position, r in enumerate(entry.records, 1):
            content = None if r.key is None else r.key.hex(), (
                None if r.value is None else len(r.value)
            )
            yield *key, position, r.offset, r.ts, *content, len(r.headers), sha256_hex(
                canonical(r)
            )


def compare_content_by_day(dataset, backup):
    source_by_day = group_by_partition_day(dataset.records_of(backup.topic))
    archived_by_day = group_by_partition_day(record for _, record in backup.archived)
    for partition, day in {*source_by_day, *archived_by_day}:
        expected = source_by_day.get((partition, day), [])
        actual = archived_by_day.get((partition, day), [])
        start_offset = backup.starts.get(
            partition, dataset.marks().get((backup.topic, partition), [0])[0]
        )
        if not expected:
            status = "not_in_source"
        elif expected[0].offset >= start_offset:
            status = "same" if digest(expected) == digest(actual) else "differs"
        else:
            status = "excess" if len(actual) > len(expected) else "partial"
        yield backup.backup_id, partition, day, len(expected), len(actual), digest(
            actual
        ), status


def archive_content_compare(dataset):
    return (
        row
        for backup in dataset.working.values()
        for row in compare_content_by_day(dataset, backup)
    )


def diff_records(source, target):
    source_by_offset = {record.offset: record for record in source}
    target_by_offset = group_by(target, lambda r: r.offset)
    for offset in {*source_by_offset, *target_by_offset}:
        original, copies = source_by_offset.get(offset), target_by_offset.get(
            offset, []
        )
        problems = {
            "missing": not copies,
            "unexpected": not original,
            "altered": original
            and any(canonical(record) != canonical(original) for record in copies),
            "duplicated": len(copies) > 1,
        }
        if problem := next(filter(problems.get, problems), None):
            yield offset, problem, len(copies), original and original.ts


def archive_record_diff(dataset):
    for backup_id, backup in dataset.working.items():
        for partition, entries in backup.partitions.items():
            first, last = (
                bounds(e.start_offset for e in entries)[0],
                bounds(e.end_offset for e in entries)[1],
            )
            records = dataset.log.get((backup.topic, partition), []) if entries else []
            source = [record for record in records if first <= record.offset <= last]
            archived = [record for entry in entries for record in entry.records]
            yield from (
                (backup_id, partition, *difference)
                for difference in diff_records(source, archived)
            )


def time_window_hazards(dataset):
    for key, e in all_entries(dataset):
        for position, r in enumerate(e.records, 1):
            if not e.start_timestamp <= r.ts <= e.end_timestamp:
                side = "before" if r.ts < e.start_timestamp else "after"
                yield *key, position, r.offset, r.ts, e.start_timestamp, e.end_timestamp, side


def busiest_hazard_day(dataset):
    for backup_id, backup in dataset.working.items():
        if missed_by_day := Counter(
            millis_to_date(r.ts)
            for e, r in backup.archived
            if millis_to_date(e.start_timestamp) > millis_to_date(r.ts)
        ):
            day = max(sorted(missed_by_day), key=missed_by_day.get)
            yield backup_id, day, missed_by_day[day], missed_by_day.total(), len(
                missed_by_day
            )


def unpadded_window_loss(dataset):
    for backup_id, backup in dataset.working.items():
        for day, entry_record_pairs in group_by(
            backup.archived, lambda pair: millis_to_date(pair[1].ts)
        ).items():
            start, end = get_day_bounds(day)
            required_pads = [
                max(0, entry.start_timestamp - end, start - entry.end_timestamp)
                for entry, _ in entry_record_pairs
            ]
            missed_unpadded = sum(pad > 0 for pad in required_pads)
            missed_padded = sum(pad > PAD for pad in required_pads)
            if missed_unpadded:
                yield backup_id, day, len(
                    entry_record_pairs
                ), missed_unpadded, missed_padded, missed_unpadded - missed_padded, max(
                    required_pads
                )


def manifest_bounds_repair(dataset):
    for key, entry in all_entries(dataset):
        manifest_bounds, actual_bounds = (
            entry.start_timestamp,
            entry.end_timestamp,
        ), bounds(r.ts for r in entry.records)
        out_of_bounds_count = sum(
            not manifest_bounds[0] <= record.ts <= manifest_bounds[1]
            for record in entry.records
        )
        result = (
            (
                "exact" if manifest_bounds == actual_bounds else "repaired",
                out_of_bounds_count,
            )
            if entry.records
            else ("unknown", None)
        )
        yield *key, *manifest_bounds, *actual_bounds, *result


def archive_to_table(dataset):
    for topic, backup in dataset.main_sealed.items():
        for record in (
            record for records in backup.restore().values() for record in records
        ):
            if fields := decode_avro_value(record, dataset.source):
                payload = fields.get("rawPayload")
                yield (
                    *(topic, record.partition, record.offset, schema_id(record)),
                    *(
                        fields.get("deviceId"),
                        fields.get("siteId"),
                        millis_to_datetime(fields["eventTime"]),
                    ),
                    *map(fields.get, READING_FIELDS.split()),
                    *(
                        None if payload is None else len(payload),
                        fields["eventTime"] == record.ts,
                    ),
                )


def readable_archive_export(dataset):
    for backup_id, backup in dataset.main_sealed.items():
        entries = backup.partitions.get(0, [])
        matching_entries = [
            entry
            for entry in entries
            if entry.start_timestamp <= AUDIT_DAYS[0] <= entry.end_timestamp
        ]
        for entry in (matching_entries or entries[len(entries) // 2 :])[:1]:
            for position, r in enumerate(entry.records[:20], 1):
                formatted_headers = [
                    k if v is None else f"{k}={base64.b64encode(v).decode()}"
                    for k, v in user_headers(r)
                ]
                fields = decode_avro_value(r, dataset.source) or {}
                yield (
                    *(
                        backup_id,
                        position,
                        r.offset,
                        r.ts,
                        None if r.key is None else r.key.decode(errors="replace"),
                    ),
                    *(
                        decode_int_header(r, "x-original-offset"),
                        ",".join(formatted_headers),
                    ),
                    *(schema_id(r) if fields else None, fields.get("deviceId")),
                    (
                        f"<{len(fields['rawPayload'])} bytes>"
                        if "rawPayload" in fields
                        else None
                    ),
                )


def stray_objects(dataset):
    for bucket, backups in (("working", dataset.working), ("sealed", dataset.sealed)):
        topics = [
            topic
            for backup in backups.values()
            for topic in (parsed(backup.text) or {}).get("topics", [])
        ]
        keys = {
            entry["key"]
            for topic in topics
            for partition in topic["partitions"]
            for entry in partition["segments"]
        }
        referenced_keys = {
            key if key.startswith("backups/") else "backups/" + key for key in keys
        }
        yield from (
            (bucket, key, len(content))
            for key, (content, _) in dataset.bucket(bucket).items()
            if key not in referenced_keys
        )


def topic_history(dataset):
    for topic in {*(name for name, _ in dataset.log), *dataset.main_sealed}:
        log_start_offsets = {
            partition: low
            for partition, (low, _) in dataset.marks_of(topic, "after").items()
        }
        merged = {
            (r.partition, r.offset): r
            for r in dataset.records_of(topic)
            if r.offset >= log_start_offsets.get(r.partition, 0)
        }
        for _, record in (
            dataset.main_sealed[topic].archived if topic in dataset.main_sealed else ()
        ):
            if record.offset < log_start_offsets.get(record.partition, 0):
                merged.setdefault((record.partition, record.offset), record)
        history_by_day = group_by_partition_day(merged[key] for key in sorted(merged))
        source_by_day = group_by_partition_day(dataset.records_of(topic))
        for key in {*history_by_day, *source_by_day}:
            actual, expected = history_by_day.get(key, []), source_by_day.get(key, [])
            live_count = sum(
                record.offset >= log_start_offsets.get(record.partition, 0)
                for record in actual
            )
            missing_count = sum(
                (record.partition, record.offset) not in merged for record in expected
            )
            yield topic, *key, live_count, len(actual) - live_count, digest(
                actual
            ), missing_count, digest(actual) == digest(expected)
