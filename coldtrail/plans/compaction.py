"""Compact an archive's small objects into large ones, since requests and storage tier transitions are billed per object.

Payloads are concatenated byte for byte, so no source log is needed and no records are deserialized in the JVM. The
output is a new archive; the input archive is not modified.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame

from coldtrail.functions.display import format_message
from coldtrail.functions.sql import named_columns, total
from coldtrail.operators.archiving import (
    DEFAULT_OBJECT_BYTES,
    OBJECT_HEADER,
    object_limits,
)
from coldtrail.operators.folds import write_sorted_groups
from coldtrail.operators.gates import evaluate_gates, verdicts
from coldtrail.operators.manifest_edits import ENTRIES, ManifestRows
from coldtrail.operators.object_checks import CHECKSUM_STATUS
from coldtrail.plans.outputs import (
    record_anchors,
    record_gates,
    write_backup_text_files,
)
from coldtrail.sources.archive import Archive
from coldtrail.sources.files import Files, AtomicFile
from coldtrail.sources.folder import Folder, repartition_by_workload
from coldtrail.sources.manifests import (
    BACKUP_PARTITION_KEYS,
    ENTRY_KEYS,
    KEY_PREFIX,
    SNAPSHOT_FILE,
)
from coldtrail.sources.object_format import (
    READABLE,
    ObjectWriter,
    contents_of,
    iter_payload_chunks,
)

_MERGED_KEY_TEMPLATE = KEY_PREFIX + "%s/topics/%s/partition=%d/merged-%020d.bin.zst"
_TIME_BOUNDS = {"min_ts": "min(timestamp_ms)", "max_ts": "max(timestamp_ms)"}


class _ObjectMergeSink:
    """Concatenates the payloads of source objects into one new object and computes the SHA-256 of the input payloads."""

    def __init__(self, source: Files | None, file: AtomicFile, *header: int):
        self._source = source
        self._writer = ObjectWriter(file, *header)
        self._digest = hashlib.sha256()

    def write(self, batch: pa.RecordBatch) -> None:
        for content in filter(None, contents_of(batch, self._source)):
            for payload in iter_payload_chunks(content):
                self._writer.add_payload(payload)
                self._digest.update(payload)

    def close(self) -> tuple[int, str, str]:
        return *self._writer.close(), self._digest.hexdigest()


def plan_merges(archive: Archive, topic_catalog: DataFrame) -> DataFrame:
    """Return each manifest entry with its object's statistics and, if valid, the ``merged_start`` of its target object.

    Contiguous runs of valid entries (no offset gaps or overlaps) are split at multiples of the topic's object size.
    """
    object_columns = [
        "actual_bytes",
        "actual_sha256",
        "payload_bytes",
        "frame_no",
        "timestamp_ms",
    ]
    partition_window = (
        "OVER (PARTITION BY backup_id, partition_no ORDER BY start_offset)"
    )
    run_window = (
        "OVER (PARTITION BY backup_id, partition_no, stretch ORDER BY start_offset)"
    )
    is_contiguous = f"sound AND lag(sound) {partition_window} AND start_offset = try_add(lag(end_offset) {partition_window}, 1)"
    bin_index = f"(sum(payload_bytes) {run_window} - payload_bytes) div coalesce(object_max_bytes, {DEFAULT_OBJECT_BYTES})"
    merged_start = "if(sound, min(start_offset) OVER (PARTITION BY backup_id, partition_no, stretch, number), NULL)"
    return (
        archive.per_object(object_columns, **_TIME_BOUNDS)
        .join(object_limits(topic_catalog), "topic", "left")
        .select(
            "*",
            *named_columns(
                checksum=CHECKSUM_STATUS,
                sound=f"checksum = 'ok' AND status = '{READABLE}'",
            ),
        )
        .select("*", *named_columns(opens_stretch=f"({is_contiguous}) IS NOT TRUE"))
        .select(
            "*", *named_columns(stretch=f"sum(int(opens_stretch)) {partition_window}")
        )
        .select("*", *named_columns(number=bin_index))
        .select("*", *named_columns(merged_start=merged_start))
        .drop("opens_stretch", "stretch", "number")
    )


def _write_merged_objects(
    archive: Archive, valid_entries: DataFrame, out: Folder
) -> DataFrame:
    """Return one manifest entry per merged object. The objects are written when the result is evaluated.

    File-backed objects are opened by the task that merges them, so only their keys are shuffled. Table-backed objects
    are shuffled compressed. An object deleted since planning is skipped, which makes verification of the copy fail.
    """
    source_uri = archive.store.uri
    target_uri = out.uri
    merge_keys = [*BACKUP_PARTITION_KEYS, "merged_start"]
    entries = valid_entries.groupBy(*merge_keys, "topic").agg(
        *named_columns(
            key=f"format_string('{_MERGED_KEY_TEMPLATE}', backup_id, topic, partition_no, merged_start)",
            end_offset="max_by(end_offset, start_offset)",
            start_timestamp="min_by(start_timestamp, start_offset)",
            end_timestamp="max_by(end_timestamp, start_offset)",
            min_timestamp="min(min_ts)",
            max_timestamp="max(max_ts)",
            record_count="sum(records)",
            uncompressed_size="sum(payload_bytes)",
            uploaded_at="max(uploaded_at)",
            merged_objects="count(*)",
        )
    )
    entries = entries.select("*", *named_columns(start_offset="merged_start"))
    headers = entries.select(*merge_keys, "key", *OBJECT_HEADER)
    parts = valid_entries.select(
        *merge_keys,
        "object_key",
        "compressed_size",
        *named_columns(part="start_offset"),
    ).join(headers, merge_keys)
    parts = (parts if source_uri else archive.store.fetch(parts)).drop(
        *merge_keys, "compressed_size"
    )
    repartitioned = repartition_by_workload(
        parts,
        "key",
        work_bytes=valid_entries.selectExpr(total("actual_bytes")).first()[0],
    )

    def open_sink(key: str, *header: int) -> _ObjectMergeSink:
        return _ObjectMergeSink(
            source_uri and Files(source_uri), Files(target_uri).create(key), *header
        )

    result_schema = f"{ObjectWriter.RESULT}, joined_sha256 STRING"
    written = write_sorted_groups(
        repartitioned,
        ["key"],
        ["part"],
        open_sink,
        result_schema,
        ["key", *OBJECT_HEADER],
        lambda rows: rows,
    )
    written = written.select("key", "compressed_size", "sha256", "joined_sha256")
    return entries.join(written, "key").drop("merged_start", "topic")


def compact(archive: Archive, topic_catalog: DataFrame, out: Folder) -> DataFrame:
    """Write a compacted copy of an archive to an empty folder, verify it, and return statistics per merged object.

    Invalid entries are copied unchanged and listed in the ``carried_over`` table. Manifests are written after their
    objects, and anchors are recorded only for backups whose merged payloads are byte-identical to the originals.
    """
    if out.names():
        raise FileExistsError(
            f"the folder {out.uri} for the compacted archive is not empty"
        )
    plan = out.write("plan", plan_merges(archive, topic_catalog))
    merged = out.write(
        "merged", _write_merged_objects(archive, plan.where("sound"), out)
    )
    invalid_entries = out.write(
        "carried_over",
        plan.where("NOT sound").select(*ENTRY_KEYS, "object_key", "checksum", "status"),
    )
    copy_receipts = archive.store.copy(
        out, invalid_entries.select("object_key").distinct()
    )
    copy_receipts.union(
        write_backup_text_files(archive.backups, out, group_snapshot=SNAPSHOT_FILE)
    ).count()
    manifests = ManifestRows.of(archive.backups).without_entries(plan.where("sound"))
    manifests = manifests.adding(
        ENTRIES, merged.drop("merged_objects", "joined_sha256")
    )
    manifest_receipts = out.write("manifests", manifests.write(out))

    backups = archive.backups.select("backup_id", "topic")
    compacted = Archive.in_folder(out, backups)
    entries = compacted.entries.join(
        merged.select(*ENTRY_KEYS, "merged_objects", "joined_sha256"), ENTRY_KEYS
    )
    object_columns = [
        "actual_bytes",
        "actual_sha256",
        "payload_bytes",
        "payload_sha256",
        "frame_no",
        "timestamp_ms",
    ]
    object_stats = out.write(
        "objects", compacted.per_object(object_columns, entries=entries, **_TIME_BOUNDS)
    )
    evidence = evaluate_gates(
        object_stats,
        "backup_id",
        format_message(
            "%s is %s and holds %s of %s records",
            "object_key",
            "status",
            "records",
            "record_count",
        ),
        objects_match=f"{CHECKSUM_STATUS} = 'ok'",
        records_kept="payload_sha256 = joined_sha256 AND records = record_count",
    )
    gate_results = verdicts(
        backups, "backup_id", ["objects_match", "records_kept"], [evidence]
    )
    verified_backups = (
        record_gates(out, gate_results, "backup_id", "compaction")
        .where("passed")
        .join(manifest_receipts, "backup_id")
    )
    anchor_columns = named_columns(anchor_sha256="sha256", manifest_bytes="size_bytes")
    record_anchors(out, verified_backups.select("backup_id", "topic", *anchor_columns))
    summary_columns = [
        "end_offset",
        "merged_objects",
        "records",
        *_TIME_BOUNDS,
        "payload_bytes",
        "payload_sha256",
    ]
    return object_stats.select(
        *ENTRY_KEYS, *summary_columns, *named_columns(object_bytes="actual_bytes")
    )
