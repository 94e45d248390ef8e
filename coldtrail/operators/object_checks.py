"""Verify stored objects against their manifests and the source log, without trusting the writer or the store."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from coldtrail.functions.binary import lower_hex
from coldtrail.functions.encoding import record_hash, record_sha256
from coldtrail.functions.records import (
    ORIGINAL_OFFSET,
    ORIGINAL_TIMESTAMP,
    header_equals,
)
from coldtrail.functions.sql import named_columns
from coldtrail.operators.digest_trees import DigestTree, build_range_nodes
from coldtrail.operators.digests import with_day
from coldtrail.operators.hazards import TIMESTAMP_BOUND_COLUMNS, HAZARD_COLUMNS
from coldtrail.operators.manifest_checks import compute_partition_totals
from coldtrail.operators.ordered import explode_ranges_by_chunk, join_ranges
from coldtrail.sources.archive import ARCHIVE_ORDER, RECORD_COLUMNS, Archive
from coldtrail.sources.manifests import (
    BACKUP_PARTITION_KEYS,
    ENTRY_KEYS,
    get_referenced_object_keys,
)
from coldtrail.sources.object_format import READABLE
from coldtrail.sources.tables import PARTITION, RECORD_KEYS
from coldtrail.workspace import broadcast_if_small, materialize

BACKUP_DAY_KEY = [*BACKUP_PARTITION_KEYS, "day"]
RECORD_HASH = record_hash()

CHECKSUM_STATUS = """CASE
    WHEN actual_bytes IS NULL THEN 'missing'
    WHEN compressed_size != actual_bytes THEN 'size_mismatch'
    WHEN coalesce(sha256, '') = '' THEN 'no_checksum'
    WHEN sha256 != actual_sha256 THEN 'sha_mismatch'
    ELSE 'ok' END"""

HEADER_COLUMNS = ["header_records", "header_first_offset", "header_last_offset"]
_FRAME_ERROR_CONDITIONS = {
    "offset_breaks": "frame_no > 1 AND NOT try_add(previous_offset, 1) <=> record_offset",
    "bad_offset_headers": f"NOT {header_equals(ORIGINAL_OFFSET, 'record_offset', 8)}",
    "bad_timestamp_headers": f"NOT {header_equals(ORIGINAL_TIMESTAMP, 'timestamp_ms', 8)}",
}
_HEADER_MATCHES = f"""status = '{READABLE}' AND header_records = record_count AND records = record_count
                      AND header_first_offset = start_offset AND header_last_offset = end_offset"""


def checksums(archive: Archive, entries: DataFrame | None = None) -> DataFrame:
    """Return each entry with its object's actual size, hash and checksum ``status``, without decoding it."""
    fingerprints_df = archive.store.fingerprint(
        archive.entries if entries is None else entries
    )
    return fingerprints_df.select("*", *named_columns(status=CHECKSUM_STATUS))


def stray_objects(archive: Archive) -> DataFrame:
    """Find orphaned objects, which incur storage costs but are not referenced by any manifest under any topic."""
    return archive.store.inventory().join(
        get_referenced_object_keys(archive.backups), "object_key", "left_anti"
    )


def inspect_objects(archive: Archive) -> DataFrame:
    """Decode each entry's object and count its frame errors by type."""
    columns = [
        *HEADER_COLUMNS,
        "frame_no",
        "record_offset",
        "previous_offset",
        "timestamp_ms",
        "headers",
    ]
    inspected_df = archive.per_object(
        columns,
        **{
            name: f"count_if({condition})"
            for name, condition in _FRAME_ERROR_CONDITIONS.items()
        },
    )
    return inspected_df.select("*", *named_columns(header_matches=_HEADER_MATCHES))


class ArchiveInspection(NamedTuple):
    #: Same as :func:`inspect_objects`, plus each object's actual size, hash, and first and last offset.
    objects: DataFrame
    #: One row per frame: entry keys, entry timestamp bounds, frame number, offset, timestamp and ``record_hash``.
    frames: DataFrame

    def tree(self) -> DigestTree:
        """Build the digest tree for each backup, partition and day."""
        range_nodes_df = build_range_nodes(
            with_day(self.frames), BACKUP_DAY_KEY, order=ARCHIVE_ORDER
        )
        return DigestTree.above(materialize(range_nodes_df), BACKUP_DAY_KEY)


def inspect_archive(archive: Archive) -> ArchiveInspection:
    """Collect object-level and frame-level results, reading and decoding each object only once.

    Records are hashed in the task that decodes them, so keys and values never reach the JVM or a shuffle.
    """
    object_cols = ["status", "actual_bytes", "actual_sha256", *HEADER_COLUMNS]
    frame_cols = [*HAZARD_COLUMNS, "record_hash"]
    decoded_df = archive.records(
        [*object_cols, *frame_cols, "previous_offset", "headers"],
        [*ENTRY_KEYS, *TIMESTAMP_BOUND_COLUMNS],
        keep_frameless=True,
    )
    frames_df = materialize(
        decoded_df.select(
            *ENTRY_KEYS,
            *TIMESTAMP_BOUND_COLUMNS,
            *object_cols,
            *frame_cols,
            *named_columns(**_FRAME_ERROR_CONDITIONS),
        )
    )
    agg_cols = named_columns(
        first_offset="min_by(record_offset, frame_no)",
        last_offset="max_by(record_offset, frame_no)",
        records="count(frame_no)",
        **{name: f"count_if({name})" for name in _FRAME_ERROR_CONDITIONS},
    )
    object_stats_df = frames_df.groupBy(*ENTRY_KEYS, *object_cols).agg(*agg_cols)
    objects_df = archive.entries.join(object_stats_df, ENTRY_KEYS, "left").fillna(
        {"status": "missing"}
    )
    records_df = frames_df.where("frame_no IS NOT NULL").select(
        *ENTRY_KEYS, *TIMESTAMP_BOUND_COLUMNS, *frame_cols
    )
    return ArchiveInspection(
        objects_df.select("*", *named_columns(header_matches=_HEADER_MATCHES)),
        records_df,
    )


def build_decode_report(inspected_df: DataFrame) -> DataFrame:
    """Return each entry's decode ``status`` and counters. Counters are null unless the object is readable."""
    counter_cols = ["records", "header_matches", *_FRAME_ERROR_CONDITIONS]
    counter_exprs = {
        name: f"if(status = '{READABLE}', {name}, NULL)" for name in counter_cols
    }
    return inspected_df.select(*ENTRY_KEYS, "status", *named_columns(**counter_exprs))


def aggregate_decode_counters(decode_report_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`build_decode_report` per backup and partition."""
    object_aggs = named_columns(
        objects="count(*)",
        missing_objects="count_if(status = 'missing')",
        unreadable_objects=f"count_if(status NOT IN ('missing', '{READABLE}'))",
        header_mismatches="count_if(NOT header_matches)",
    )
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("records", *_FRAME_ERROR_CONDITIONS)
    }
    return decode_report_df.groupBy(*BACKUP_PARTITION_KEYS).agg(
        *object_aggs, *named_columns(**sum_exprs)
    )


def overlaps_offset_range(
    start_expr: str, end_expr: str, first_offset: int | None, last_offset: int | None
) -> str:
    """Return a SQL predicate for whether ``[start_expr, end_expr]`` overlaps an offset range; ``None`` means unbounded."""
    lower_condition = (
        "true" if first_offset is None else f"{end_expr} >= {first_offset}"
    )
    upper_condition = (
        "true" if last_offset is None else f"{start_expr} <= {last_offset}"
    )
    return f"({lower_condition} AND {upper_condition})"


def describe_records(archive: Archive, entries: DataFrame) -> DataFrame:
    """Return a summary and hash of each archived record. Objects with no records report only their ``status``."""
    frames_df = archive.records(
        ["status", *RECORD_COLUMNS], entries=entries, keep_frameless=True
    )
    summary_cols = named_columns(
        key_hex=lower_hex("record_key"),
        value_bytes="bigint(octet_length(record_value))",
        header_count="array_size(headers)",
        record_sha256=record_sha256(),
    )
    return frames_df.select(
        *ENTRY_KEYS,
        "status",
        "frame_no",
        "record_offset",
        "timestamp_ms",
        *summary_cols,
    )


def find_unusable_objects(
    entries: DataFrame, decoded_df: DataFrame, keys: Sequence[str] = ENTRY_KEYS
) -> DataFrame:
    """Find entries whose object is missing from ``decoded_df`` or has an unreadable ``status`` there."""
    statuses_df = decoded_df.select(*keys, "status").distinct()
    entry_statuses_df = entries.join(statuses_df, list(keys), "left").fillna(
        {"status": "missing"}
    )
    return entry_statuses_df.where(f"status != '{READABLE}'").select(
        *keys, "object_key", *named_columns(reason="status")
    )


def compare_daily_digests(
    backups_df: DataFrame,
    archived_days_df: DataFrame,
    source_days_df: DataFrame,
    expected_df: DataFrame,
) -> DataFrame:
    """Compare each archive's daily digests with those of the source.

    A day that begins before the archive's start offset is necessarily partial, so it is only checked for excess records.
    """
    source_df = backups_df.join(source_days_df, "topic").select(
        *BACKUP_DAY_KEY,
        "first_offset",
        *named_columns(source_records="records", source_digest="digest"),
    )
    archived_df = archived_days_df.select(
        *BACKUP_DAY_KEY,
        *named_columns(archived_records="records", archive_digest="digest"),
    )
    status_expr = """CASE
        WHEN source_records = 0 THEN 'not_in_source'
        WHEN first_offset >= coalesce(expected_first, 0) THEN if(archive_digest <=> source_digest, 'same', 'differs')
        ELSE if(archived_records > source_records, 'excess', 'partial') END"""
    return (
        source_df.join(archived_df, BACKUP_DAY_KEY, "full")
        .fillna(0, ["source_records", "archived_records"])
        .join(expected_df, BACKUP_PARTITION_KEYS, "left")
        .select(
            *BACKUP_DAY_KEY,
            "source_records",
            "archived_records",
            "archive_digest",
            *named_columns(status=status_expr),
        )
    )


def hash_source_records(log_df: DataFrame, *columns: str) -> DataFrame:
    return log_df.select(
        *RECORD_KEYS,
        *columns,
        *named_columns(source_ts="timestamp_ms", source=RECORD_HASH),
    )


def find_mismatched_records(
    source_df: DataFrame, copies_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find offsets where :func:`hash_source_records` and the ``record_hash`` values in ``copies_df`` do not match one-to-one."""
    agg_cols = named_columns(
        problem="""CASE
            WHEN count(record_hash) = 0 THEN 'missing'
            WHEN max(source) IS NULL THEN 'unexpected'
            WHEN min(record_hash) != max(source) OR max(record_hash) != max(source) THEN 'altered'
            WHEN count(record_hash) > 1 THEN 'duplicated' END""",
        copies="count(record_hash)",
        source_ts="max(source_ts)",
    )
    # Group by offset first: the aggregation is sort-based, and the offset alone resolves nearly every comparison.
    compared_df = (
        source_df.unionByName(copies_df, allowMissingColumns=True)
        .groupBy("record_offset", *keys)
        .agg(*agg_cols)
    )
    return compared_df.where("problem IS NOT NULL").select(
        *keys, "record_offset", "problem", "copies", "source_ts"
    )


def diff_archived_records(archive: Archive, log_df: DataFrame) -> DataFrame:
    """Find missing, unexpected, altered and duplicated records within an archive's declared offset ranges.

    Records are shuffled as hashes rather than payloads. A range join matches each source record only to the
    backups that cover its offset, regardless of how many backups its topic has.
    """
    range_cols = ("first_offset", "archived_to")
    ranges_df = compute_partition_totals(archive.partitions).select(
        "backup_id", *PARTITION, *range_cols
    )
    ranges_df = broadcast_if_small(
        materialize(
            explode_ranges_by_chunk(
                log_df, "record_offset", ranges_df, *range_cols, PARTITION
            )
        )
    )
    source_df = join_ranges(
        hash_source_records(log_df), "record_offset", ranges_df, *range_cols, PARTITION
    )
    archived_df = archive.records(
        ["record_offset", "record_hash"], BACKUP_PARTITION_KEYS
    )
    return find_mismatched_records(source_df, archived_df, BACKUP_PARTITION_KEYS)
