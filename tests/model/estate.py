"""In-memory representation of the input tables, plus constants and helpers shared by the reference models."""

import json
import re
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from functools import cache
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.model.formats import (
    Record,
    decode_int_header,
    sha256_hex,
    decode_archive_object,
)

HOUR, DAY = 3_600_000, 86_400_000
PAD, MARGIN = 72 * HOUR, 900_000


def ms(text):
    return int(datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp()) * 1000


NOW = ms("2025-10-01T06:00")
CUT = ms("2025-09-01T06:00")
INSTANT = ms("2025-07-03T06:00")
AUDIT_DAYS = ms("2025-01-04"), ms("2025-02-03") - 1
AUDIT_WINDOW = ms("2025-01-01"), ms("2025-02-06") - 1


def millis_to_date(ts):
    return date(1970, 1, 1) + timedelta(ts // DAY)


def get_day_bounds(day, pad=0):
    start = (day - date(1970, 1, 1)).days * DAY
    return start - pad, start + DAY - 1 + pad


def inside(value, window):
    start, end = window
    return (start is None or value >= start) and (end is None or value <= end)


def overlaps_window(window, entry):
    start, end = window
    return not (
        start is not None
        and entry.end_timestamp < start
        or end is not None
        and entry.start_timestamp > end
    )


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def group_by_partition_day(records):
    return group_by(
        records, lambda record: (record.partition, millis_to_date(record.ts))
    )


def bounds(values):
    values = list(values)
    return min(values, default=None), max(values, default=None)


def size(data):
    return len(data or b"")


def parsed(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def identical(left, right):
    if left is None or right is None:
        return False
    schema_texts = left["schema_text"], right["schema_text"]
    left_json, right_json = (
        json.dumps(parsed(text), sort_keys=True) for text in schema_texts
    )
    return schema_texts[0] == schema_texts[1] or left_json == right_json != "null"


def _row_to_record(row, offset_col):
    headers = tuple((header["key"], header["value"]) for header in row["headers"] or ())
    fields = (
        row["timestamp_ms"],
        row["record_key"],
        row["record_value"],
        headers,
        row["timestamp_type"],
    )
    return Record(row["partition_no"], row[offset_col], *fields)


def _group_records_by_partition(rows, key_col, offset_col):
    groups = group_by(rows, lambda row: (row[key_col], row["partition_no"]))
    return {
        key: sorted(
            {_row_to_record(row, offset_col) for row in rows}, key=lambda r: r.offset
        )
        for key, rows in groups.items()
    }


def traced(records):
    """Return (target offset, record with its source offset) pairs, skipping records that have no source offset."""
    pairs = (
        (record, decode_int_header(record, "x-original-offset")) for record in records
    )
    return [
        (record.offset, record._replace(offset=source_offset))
        for record, source_offset in pairs
        if source_offset is not None
    ]


class BackupCopy:
    """The working or sealed copy of a single backup."""

    def __init__(self, row, text, objects):
        self.__dict__.update(row)
        self.text = text
        self.anchored = text is not None and sha256_hex(text) == row["anchor_sha256"]
        topics = (parsed(text) or {}).get("topics") or []
        self.listing = next(
            (topic for topic in topics if topic["name"] == row["topic"]), None
        )
        self.listed = {
            p["partition_id"]: p for p in (self.listing or {}).get("partitions") or []
        }
        self.partitions = {
            partition: sorted(
                (self._entry(partition, e, objects) for e in p["segments"] or []),
                key=lambda e: e.start_offset,
            )
            for partition, p in self.listed.items()
        }
        self.entries = [
            entry for entries in self.partitions.values() for entry in entries
        ]
        self.archived = [
            (entry, record) for entry in self.entries for record in entry.records
        ]
        lines = (
            line.strip().split(":") for line in (row["start_offsets"] or "").split("\n")
        )
        self.starts = {
            int(f[1]): int(f[2])
            for f in lines
            if len(f) == 3 and f[1].isdigit() and f[2].isdigit()
        }
        self.snapshot = {
            (group["group_id"], int(partition)): offset
            for group in (parsed(row["group_snapshot"]) or {}).get("groups") or []
            for partition, offset in group["offsets"].get(row["topic"], {}).items()
        }

    @staticmethod
    def _entry(partition, fields, objects):
        entry = SimpleNamespace(
            **dict.fromkeys(
                ["uncompressed_size", "compressed_size", "sha256", "uploaded_at"]
            )
            | fields
        )
        entry.partition = partition
        entry.object_key = (
            entry.key if entry.key.startswith("backups/") else "backups/" + entry.key
        )
        entry.content, entry.lock_mode = objects.get(entry.object_key, (None, None))
        entry.status, entry.header, entry.records = decode_archive_object(
            entry.content, partition
        )
        return entry

    def total(self, field):
        return sum(getattr(entry, field) or 0 for entry in self.entries)

    def ranges(self, partition, kind):
        return self.listed.get(partition, {}).get(kind) or []

    def restore(self, window=(None, None)):
        """Return the restored records for each partition, deduplicated and sorted by source offset."""
        deduplicated = {}
        for entry, record in self.archived:
            if overlaps_window(window, entry) and inside(record.ts, window):
                deduplicated.setdefault((record.partition, record.offset), record)
        return group_by(
            (deduplicated[key] for key in sorted(deduplicated)),
            lambda record: record.partition,
        )


class DatasetModel:
    def __init__(self, folder):
        self.folder = str(folder)
        self.log = _group_records_by_partition(
            self.rows("log_records"), "topic", "record_offset"
        )
        self.restored = _group_records_by_partition(
            self.rows("restored_records"), "restore_id", "target_offset"
        )
        self.catalog = {row["topic"]: row for row in self.rows("topic_catalog")}
        self.runs = [SimpleNamespace(**row) for row in self.rows("restore_runs")]
        self.evidence = {
            (row["run_id"], row["file_path"]): row["content"]
            for row in self.rows("evidence_files")
        }
        self.source, self.target = (
            {
                row["schema_id"]: row
                for row in self.rows("registry_schemas")
                if row["registry"] == registry
            }
            for registry in ("source", "target")
        )
        self.working, self.sealed = (
            {
                row["backup_id"]: BackupCopy(
                    row, row[manifest_col], self.bucket(bucket)
                )
                for row in self.rows("backup_sets")
            }
            for manifest_col, bucket in (
                ("manifest", "working"),
                ("sealed_manifest", "sealed"),
            )
        )
        self.main = {
            backup_id: backup
            for backup_id, backup in self.working.items()
            if backup_id == backup.topic
        }
        self.main_sealed = {
            backup_id: self.sealed[backup_id] for backup_id in self.main
        }

    @cache
    def rows(self, table):
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    @cache
    def bucket(self, name):
        rows = (row for row in self.rows("store_objects") if row["bucket_name"] == name)
        return {row["object_key"]: (row["content"], row["lock_mode"]) for row in rows}

    @cache
    def records_of(self, topic):
        return [
            record
            for (name, _), records in self.log.items()
            if name == topic
            for record in records
        ]

    @cache
    def marks(self, stage="baseline"):
        stage_rows = (
            row for row in self.rows("partition_marks") if row["stage"] == stage
        )
        return {
            key: (
                max(row["low_offset"] for row in rows),
                max(row["high_offset"] for row in rows),
            )
            for key, rows in group_by(
                stage_rows, lambda row: (row["topic"], row["partition_no"])
            ).items()
        }

    def marks_of(self, topic, stage="baseline"):
        return {
            partition: watermarks
            for (name, partition), watermarks in self.marks(stage).items()
            if name == topic
        }

    @cache
    def segments(self, stage="baseline"):
        """Return each partition's log segments, with their records, sorted by base offset."""
        files = {
            row["file_path"]: row
            for row in self.rows("broker_files")
            if row["stage"] == stage
        }
        segments_by_partition = defaultdict(list)
        for path in sorted(files):
            if match := re.fullmatch(r"([^/]+)-(\d+)/(\d{20})\.log", path):
                time_index = (
                    files.get(path[:-3] + "timeindex", {}).get("content") or b""
                )
                index_entries = [
                    time_index[pos : pos + 12]
                    for pos in range(0, len(time_index) - 11, 12)
                    if any(time_index[pos : pos + 12])
                ]
                index_ts = (
                    int.from_bytes(index_entries[-1][:8], signed=True)
                    if index_entries
                    else None
                )
                segment = SimpleNamespace(
                    base=int(match[3]),
                    size=files[path]["size_bytes"],
                    index_ts=index_ts,
                    records=[],
                )
                segments_by_partition[match[1], int(match[2])].append(segment)
        for key, segments in segments_by_partition.items():
            for record in self.log.get(key, []):
                ([s for s in segments if s.base <= record.offset] or segments[:1])[
                    -1
                ].records.append(record)
            for segment, next_segment in zip(segments, [*segments[1:], None]):
                segment.next_base = next_segment and next_segment.base
                segment.min_ts, segment.max_ts = bounds(
                    record.ts for record in segment.records
                )
        return dict(segments_by_partition)

    @cache
    def latest_commits(self, side="source"):
        """Return the latest commits per group and partition, including ties, unless their offset is negative."""
        commits = (row for row in self.rows("group_commits") if row["side"] == side)
        latest = {}
        for key, rows in group_by(
            commits, lambda row: (row["group_id"], row["topic"], row["partition_no"])
        ).items():
            by_time_and_offset = group_by(
                rows, lambda row: (row["committed_at"], row["committed_offset"])
            )
            if max(by_time_and_offset)[1] >= 0:
                latest[key] = by_time_and_offset[max(by_time_and_offset)]
        return latest

    def positions(self, topic, side="source"):
        return {
            (group, partition): rows[0]["committed_offset"]
            for (group, name, partition), rows in self.latest_commits(side).items()
            if name == topic
        }
