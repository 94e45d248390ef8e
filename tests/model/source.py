"""Reference models for the source log and broker jobs."""

import hashlib
from collections import Counter
from itertools import pairwise

from tests.model.estate import (
    DAY,
    HOUR,
    NOW,
    PAD,
    bounds,
    group_by_partition_day,
    group_by,
    parsed,
    size,
)
from tests.model.formats import canonical, digest, murmur2, schema_id, sha256_hex


def compute_lateness(records):
    """Yield each record with the maximum timestamp seen before it and its lateness in milliseconds."""
    max_ts = None
    for record in records:
        yield record, max_ts, 0 if max_ts is None else max(max_ts - record.ts, 0)
        max_ts = record.ts if max_ts is None else max(max_ts, record.ts)


def day_groups(estate):
    for (topic, _), records in estate.log.items():
        for (partition, day), day_records in group_by_partition_day(records).items():
            yield (topic, partition, day), day_records


def source_baseline(estate):
    for key, records in day_groups(estate):
        yield *key, len(records), *bounds(r.ts for r in records), records[
            0
        ].offset, records[-1].offset, digest(records)


def chunked_digest(estate):
    for key, records in day_groups(estate):
        chunks = group_by(records, lambda record: record.offset // 65536).values()
        leaves = [
            b"".join(hashlib.sha256(canonical(record)).digest() for record in chunk)
            for chunk in chunks
        ]
        yield *key, len(records), len(chunks), sha256_hex(
            b"".join(hashlib.sha256(leaf).digest() for leaf in leaves)
        )


def baseline_gates(estate):
    for topic in estate.catalog:
        watermarks, records_by_partition = estate.marks_of(topic), group_by(
            estate.records_of(topic), lambda r: r.partition
        )
        segments_by_partition = {
            p: segments
            for (name, p), segments in estate.segments().items()
            if name == topic
        }
        checks = (
            watermarks == estate.marks_of(topic, "scanned"),
            set(records_by_partition) <= set(watermarks)
            and all(
                len(records_by_partition.get(p, [])) == high - low
                for p, (low, high) in watermarks.items()
            ),
            all(
                b.offset == a.offset + 1
                for records in records_by_partition.values()
                for a, b in pairwise(records)
            ),
            all(
                r.ts_type == 0 and schema_id(r) is not None
                for r in estate.records_of(topic)
            ),
            all(
                s.index_ts == s.max_ts
                for segments in segments_by_partition.values()
                for s in segments[:-1]
            ),
            set(records_by_partition) <= set(segments_by_partition),
        )
        yield topic, *checks, all(checks)


def bounded_log_scan(estate):
    row_counts = Counter(
        (row["topic"], row["partition_no"], row["record_offset"])
        for row in estate.rows("log_records")
    )
    for key, (low, high) in estate.marks().items():
        records = estate.log.get(key, [])
        in_range = [record for record in records if low <= record.offset < high]
        yield (
            *(*key, low, high, len(in_range)),
            sum(row_counts[*key, record.offset] - 1 for record in in_range),
            len(records) - len(in_range),
            in_range[-1].offset if in_range else None,
            sum(size(record.key) + size(record.value) for record in in_range),
            high > low and not any(record.offset >= high - 1 for record in records),
        )


def partition_profile(estate):
    for key, records in estate.log.items():
        schema_ids = [schema_id(record) for record in records]
        yield (
            *(*key, len(records)),
            sum(b.offset != a.offset + 1 for a, b in pairwise(records)),
            sum(lateness > 0 for _, _, lateness in compute_lateness(records)),
            sum(record.ts_type != 0 for record in records),
            schema_ids.count(None),
            *bounds(record.ts for record in records),
            sum(record.ts > NOW for record in records),
            ",".join(map(str, sorted(set(schema_ids) - {None}))),
        )


def offset_gaps(estate):
    for key in {*estate.log, *estate.marks()}:
        records = estate.log.get(key, [])
        gaps = [
            (a.offset + 1, b.offset - 1, "inner", a.ts, b.ts)
            for a, b in pairwise(records)
        ]
        if key in estate.marks():
            low, high = estate.marks()[key]
            if records:
                gaps.append((low, records[0].offset - 1, "head", None, records[0].ts))
                gaps.append(
                    (records[-1].offset + 1, high - 1, "tail", records[-1].ts, None)
                )
            else:
                gaps.append((low, high - 1, "all", None, None))
        yield from (
            (*key, start, end, end - start + 1, *rest)
            for start, end, *rest in gaps
            if start <= end
        )


def late_arrival_profile(estate):
    for key, records in estate.log.items():
        lateness_by_offset = {
            record.offset: lateness
            for record, _, lateness in compute_lateness(records)
            if lateness
        }
        max_lateness = max(lateness_by_offset.values(), default=0)
        yield (
            *(
                *key,
                len(records),
                len(lateness_by_offset),
                sum(lateness > PAD for lateness in lateness_by_offset.values()),
            ),
            *(
                max_lateness,
                -(-max_lateness // HOUR),
                min(
                    (
                        offset
                        for offset, lateness in lateness_by_offset.items()
                        if lateness == max_lateness
                    ),
                    default=None,
                ),
            ),
            sum(
                record.offset not in lateness_by_offset
                and record.ts % DAY in (0, DAY - 1)
                for record in records
            ),
            sum(size(record.value) for record in records),
        )


def offsets_for_time(estate):
    for key, records in estate.log.items():
        for days in (30, 60, 90, 180):
            if first := next(
                (record for record in records if record.ts >= NOW - days * DAY), None
            ):
                yield *key, days, first.offset, first.ts, sum(
                    record.offset >= first.offset for record in records
                )


def key_placement(estate):
    for topic, row in estate.catalog.items():
        records = estate.records_of(topic)
        keys = {record.key for record in records} - {None}
        expected_partitions = {
            key: (murmur2(key) & 0x7FFFFFFF) % row["partition_count"] for key in keys
        }
        for partition in range(row["partition_count"]):
            partition_records = [
                record for record in records if record.partition == partition
            ]
            yield (
                *(
                    topic,
                    partition,
                    list(expected_partitions.values()).count(partition),
                ),
                sum(
                    expected_partitions.get(record.key) == partition
                    for record in records
                ),
                *(
                    len(partition_records),
                    sum(record.key is None for record in partition_records),
                ),
                sum(
                    expected_partitions.get(record.key, partition) != partition
                    for record in partition_records
                ),
            )


def broker_segment_inventory(estate):
    for stage in {row["stage"] for row in estate.rows("broker_files")}:
        for key, segments in estate.segments(stage).items():
            yield from (
                (
                    stage,
                    *key,
                    s.base,
                    s.size,
                    s.next_base,
                    s is segments[-1],
                    s.index_ts,
                )
                for s in segments
            )


def broker_segment_stats(estate):
    for key, segments in estate.segments().items():
        for s in segments:
            record_stats = (
                len(s.records),
                *bounds(record.offset for record in s.records),
                s.min_ts,
                s.max_ts,
            )
            yield *key, s.base, s.size, s is segments[
                -1
            ], *record_stats, s.index_ts, s.index_ts == s.max_ts


def broker_size_check(estate):
    for (run_id, path), content in estate.evidence.items():
        if path == "baseline/log-dirs.txt":
            reports = [
                parsed(line) or {}
                for line in content.split("\n")
                if line.startswith("{")
            ]
            log_dirs = [
                d
                for report in reports
                for b in report.get("brokers") or []
                for d in b.get("logDirs") or []
            ]
            replicas = [
                replica
                for log_dir in log_dirs
                for replica in log_dir.get("partitions") or []
            ]
            for topic, topic_replicas in group_by(
                replicas, lambda replica: replica["partition"].rpartition("-")[0]
            ).items():
                reported_bytes = sum(replica["size"] for replica in topic_replicas)
                disk_bytes = sum(
                    s.size
                    for key, segments in estate.segments().items()
                    if key[0] == topic
                    for s in segments
                )
                yield run_id, topic, len(
                    {replica["partition"] for replica in topic_replicas}
                ), reported_bytes, disk_bytes, reported_bytes == disk_bytes
