"""Restore archived records into new topics, deduplicated and in source order.

Objects are decoded once. A narrow projection of the frames identifies the offsets to restore, which determines the
base target offset of every chunk in a partition. Nearly all chunks have no gaps or duplicates, so a record's target
offset can be derived from its source offset and the record is written by the task that reads it. Only the remaining
chunks are shuffled, and no task processes a whole partition.
"""

from pyspark.sql import DataFrame

from coldtrail.functions.records import CREATE_TIME
from coldtrail.functions.sql import named_columns, string_literal, total
from coldtrail.functions.times import in_window, overlaps_window, utc_day
from coldtrail.operators.offset_sets import WORD_START, count_below, offset_set
from coldtrail.operators.ordered import chunk_id_expr
from coldtrail.policy import Policy, TimeWindow
from coldtrail.sources.archive import ARCHIVE_ORDER, RECORD_COLUMNS, Archive
from coldtrail.sources.manifests import snapshot_offsets
from coldtrail.workspace import broadcast_if_small, materialize

TARGET_PARTITION_KEY = ["target_topic", "partition_no"]
TARGET_ENTRY_KEY = [*TARGET_PARTITION_KEY, "start_offset"]
_TARGET_CHUNK_KEY = [*TARGET_PARTITION_KEY, "_chunk"]
WINDOW_COLUMNS = ["window_start_ms", "window_end_ms"]
EXACT_DAY_COLUMNS = ["exact_from", "exact_to"]
REQUEST_COLUMNS = [
    "backup_id",
    "topic",
    "target_topic",
    *WINDOW_COLUMNS,
    *EXACT_DAY_COLUMNS,
]

#: Disable retention on restored topics so that their old records do not expire again.
INFINITE_RETENTION_CONFIG = "map('retention.ms', '-1', 'retention.bytes', '-1')"

# Maximum Kafka protocol overhead in bytes, per record and per batch.
RECORD_OVERHEAD, BATCH_OVERHEAD = 80, 61


def entry_selection_predicate(policy: Policy, *window_bounds: str) -> str:
    """Return the SQL predicate for whether a window selects an entry. Shared by restores and their missing-record checks."""
    if policy.ignore_true_bounds:
        return overlaps_window("start_timestamp", "end_timestamp", *window_bounds)
    return overlaps_window(
        "coalesce(min_timestamp, start_timestamp)",
        "coalesce(max_timestamp, end_timestamp)",
        *window_bounds,
    )


def build_restore_requests(
    backups: DataFrame,
    suffix: str,
    window: TimeWindow,
    exact_days: TimeWindow = TimeWindow(),
) -> DataFrame:
    """Build one request per backup to restore ``window`` into a topic named after the source topic plus ``suffix``.

    Days that are fully covered by the window and fall within ``exact_days`` must match the source.
    """
    bounds = dict(
        zip(
            [*WINDOW_COLUMNS, *EXACT_DAY_COLUMNS],
            [*window.bounds, *map(utc_day, exact_days.bounds)],
        )
    )
    return backups.select(
        "backup_id",
        "topic",
        *named_columns(target_topic=f"topic || {string_literal(suffix)}", **bounds),
    )


def build_audit_requests(backups: DataFrame, policy: Policy) -> DataFrame:
    return build_restore_requests(
        backups, "-audit", policy.audit_window, policy.audit_days
    )


def get_requested_entries(
    archive: Archive, requests: DataFrame, policy: Policy
) -> DataFrame:
    """Return all entries of each request's backup, with a ``selected`` flag for those that the window selects."""
    entries = archive.entries.join(
        requests.select("backup_id", "target_topic", *WINDOW_COLUMNS), "backup_id"
    )
    return entries.select(
        "*", *named_columns(selected=entry_selection_predicate(policy))
    )


def decode_window_frames(archive: Archive, selected_entries: DataFrame) -> DataFrame:
    """Decode the frames ``inside`` the window, keeping at least one row per object found to report its ``status``."""
    frames = archive.records(
        ["status", *RECORD_COLUMNS],
        [*TARGET_ENTRY_KEY, *WINDOW_COLUMNS],
        selected_entries,
        keep_frameless=True,
    )
    flagged_df = frames.select(
        "*",
        *named_columns(inside=f"frame_no IS NOT NULL AND {in_window('timestamp_ms')}"),
    )
    return flagged_df.where("inside OR coalesce(frame_no, 1) = 1").drop(*WINDOW_COLUMNS)


def index_frames(frames: DataFrame) -> DataFrame:
    """Index frames by object and ``day``, recording the object's ``status`` and the set and range of its in-window offsets."""
    with_day_df = frames.select(
        "*", *named_columns(day=f"if(inside, {utc_day()}, NULL)")
    )
    offset_expr = "if(inside, record_offset, NULL)"
    range_aggs = {
        "frames": "count_if(inside)",
        "first_offset": f"min({offset_expr})",
        "last_offset": f"max({offset_expr})",
    }
    return offset_set(
        with_day_df, [*TARGET_ENTRY_KEY, "status", "day"], offset_expr, **range_aggs
    )


def _compute_chunk_base_offsets(frame_index: DataFrame) -> DataFrame:
    """Map each chunk's source ``first_offset`` to its target ``base``; ``unbroken`` chunks have no gaps or duplicates."""
    range_aggs = named_columns(
        frames="sum(frames)",
        first_offset="min(first_offset)",
        last_offset="max(last_offset)",
    )
    bitmap_words = frame_index.where("word IS NOT NULL").select(
        "*", *named_columns(_chunk=chunk_id_expr(frame_index.sparkSession, WORD_START))
    )
    chunk_columns = named_columns(
        base=f"sum(size) OVER (PARTITION BY {', '.join(TARGET_PARTITION_KEY)} ORDER BY _chunk) - size",
        unbroken="size = frames AND size = last_offset - first_offset + 1",
    )
    return (
        bitmap_words.repartition(*_TARGET_CHUNK_KEY)
        .groupBy(*_TARGET_CHUNK_KEY, "word")
        .agg(*range_aggs, *named_columns(bits="bit_or(bits)"))
        .groupBy(*_TARGET_CHUNK_KEY)
        .agg(*range_aggs, *named_columns(size="sum(bit_count(bits))"))
        .select(*_TARGET_CHUNK_KEY, "first_offset", *chunk_columns)
    )


def reassign_offsets(frames: DataFrame, frame_index: DataFrame) -> DataFrame:
    """Assign consecutive target offsets from 0 to the in-window records, using the output of :func:`index_frames`.

    Records are deduplicated by source offset, keeping the first in archive order.
    """
    chunked_df = frames.where("inside").select(
        "*", *named_columns(_chunk=chunk_id_expr(frames.sparkSession, "record_offset"))
    )
    with_base_df = chunked_df.join(
        broadcast_if_small(materialize(_compute_chunk_base_offsets(frame_index))),
        _TARGET_CHUNK_KEY,
    )
    contiguous_df = with_base_df.where("unbroken").select(
        "*", *named_columns(number="record_offset - first_offset")
    )
    over_clause = f"OVER (PARTITION BY {', '.join(_TARGET_CHUNK_KEY)} ORDER BY record_offset, {', '.join(ARCHIVE_ORDER)})"
    deduplicated_df = (
        with_base_df.where("NOT unbroken")
        .select(
            "*",
            *named_columns(
                repeated=f"record_offset <=> lag(record_offset) {over_clause}"
            ),
        )
        .where("NOT repeated")
        .select(
            *with_base_df.columns,
            *named_columns(number=f"row_number() {over_clause} - 1"),
        )
    )
    return contiguous_df.union(deduplicated_df).selectExpr(
        *TARGET_PARTITION_KEY,
        "base + number AS target_offset",
        "record_offset AS source_offset",
        "timestamp_ms",
        f"{CREATE_TIME} AS timestamp_type",
        "record_key",
        "record_value",
        "headers",
    )


def build_target_configs(archive: Archive, requests: DataFrame) -> DataFrame:
    """Add the target's partition count and settings to each request, using the backed-up config with infinite retention."""
    settings = f"""map_zip_with(
        coalesce(listing.configurations, map()), {INFINITE_RETENTION_CONFIG}, (name, captured, forced) -> nvl(forced, captured))"""
    partition_count = "greatest(listing.original_partition_count, array_max(listing.partitions.partition_id) + 1)"
    topic_configs = archive.listings.select(
        "backup_id", *named_columns(partition_count=partition_count, settings=settings)
    )
    return requests.select(*REQUEST_COLUMNS).join(topic_configs, "backup_id")


def compute_resume_offsets(
    backups: DataFrame, requests: DataFrame, restored_offsets: DataFrame
) -> DataFrame:
    """Translate consumer group snapshot offsets to target offsets, so each group resumes after the records it has consumed."""
    snapshots = (
        snapshot_offsets(backups)
        .where("snapshot_offset >= 0")
        .join(requests, "backup_id")
        .select(*TARGET_PARTITION_KEY, "group_id", "snapshot_offset")
    )
    return count_below(
        snapshots,
        "snapshot_offset",
        restored_offsets,
        TARGET_PARTITION_KEY,
        "target_offset",
    )


def with_batch_fit(max_record_sizes: DataFrame, policy: Policy) -> DataFrame:
    """Add the worst-case write batch size based on ``max_record_bytes``, and whether it fits the message size limit."""
    batch_columns = named_columns(
        batch_bytes=f"{policy.batch_records} * (max_record_bytes + {RECORD_OVERHEAD}) + {BATCH_OVERHEAD}",
        batch_fits=f"batch_bytes <= {policy.max_message_bytes}",
    )
    return max_record_sizes.fillna(0, ["max_record_bytes"]).select("*", *batch_columns)


def estimate_restore_size(
    archive: Archive, entries: DataFrame, policy: Policy
) -> DataFrame:
    """Estimate how much data a restore fetches per backup, and whether a worst-case batch fits the message size limit."""
    fetch_totals = entries.groupBy("backup_id").agg(
        *named_columns(
            selected_objects="count_if(selected)",
            skipped_objects="count_if(NOT selected)",
            selected_bytes=total("compressed_size", "selected"),
            selected_records=total("record_count", "selected"),
        )
    )
    record_sizes = archive.records(["record_bytes"], ["backup_id"])
    max_record_sizes = record_sizes.groupBy("backup_id").agg(
        *named_columns(max_record_bytes="max(record_bytes)")
    )
    return with_batch_fit(
        fetch_totals.join(max_record_sizes, "backup_id", "left"), policy
    )
