"""Build a topic's full history as one table: the sealed archive below the log start offset, then the live log."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from coldtrail.functions.records import user_headers
from coldtrail.functions.sql import named_columns
from coldtrail.operators.digests import (
    compute_daily_digests,
    compute_record_digests,
    with_day,
)
from coldtrail.operators.log_profile import offset_gaps, watermarks, deduplicate_records
from coldtrail.operators.object_checks import find_unusable_objects
from coldtrail.operators.offset_sets import members, offset_set
from coldtrail.plans.baseline import Baseline
from coldtrail.sources.archive import ARCHIVE_ORDER, RECORD_COLUMNS, Archive
from coldtrail.sources.folder import Folder
from coldtrail.sources.tables import PARTITION, RECORD_KEYS, Tables
from coldtrail.sources.versions import VersionedStore
from coldtrail.workspace import (
    broadcast_if_small,
    materialize,
    materialize_all,
    write_tables,
)

PARTITION_DAY_KEY = [*PARTITION, "day"]
_ORIGIN_CONDITIONS = {
    "from_live": "origin = 'live'",
    "from_archive": "origin = 'archive'",
}


def _to_history_schema(records: DataFrame, origin: str) -> DataFrame:
    content_columns = ["timestamp_ms", "record_key", "record_value"]
    return records.select(
        *RECORD_KEYS,
        *content_columns,
        *named_columns(headers=user_headers(), origin=f"'{origin}'"),
    )


def _deduplicate_frames(frames: DataFrame) -> DataFrame:
    """Keep the first frame per offset, in archive order. Duplicates are identified using key columns only."""
    rank = named_columns(
        rank=f"row_number() OVER (PARTITION BY {', '.join(RECORD_KEYS)} ORDER BY {', '.join(ARCHIVE_ORDER)})"
    )
    frame_keys = [*PARTITION, *ARCHIVE_ORDER]
    duplicates = materialize(frames.select(*frame_keys, *rank).where("rank > 1"))
    return frames.join(broadcast_if_small(duplicates), frame_keys, "left_anti")


def _write_history(
    tables: Tables, sealed_archive: Archive, version: Folder
) -> DataFrame:
    """Write the ``history`` table, and list any required objects that are unusable in ``unusable_objects``."""
    log_starts = watermarks(tables.partition_marks, "after").select(
        *PARTITION, *named_columns(log_start="low_offset")
    )
    log_starts = broadcast_if_small(log_starts)
    live_records = tables.log_records.join(log_starts, PARTITION, "left").where(
        "record_offset >= coalesce(log_start, 0)"
    )
    # An object's actual offsets may differ from its manifest entry, so entries above the log start are read too.
    entries = sealed_archive.entries.join(log_starts, PARTITION, "left").fillna(
        0, ["log_start"]
    )
    entry_keys = [*PARTITION, "start_offset"]
    frames = sealed_archive.records(
        ["status", *RECORD_COLUMNS],
        [*entry_keys, "log_start"],
        entries,
        keep_frameless=True,
    )
    frames = frames.where(
        "record_offset < log_start OR coalesce(frame_no, 1) = 1"
    ).persist(StorageLevel.DISK_ONLY)
    try:
        archived_records = _deduplicate_frames(
            frames.where("record_offset < log_start")
        )
        return write_tables(
            version,
            history=_to_history_schema(archived_records, "archive").union(
                _to_history_schema(deduplicate_records(live_records), "live")
            ),
            unusable_objects=find_unusable_objects(
                entries.where("start_offset < log_start"), frames, entry_keys
            ),
        )["history"]
    finally:
        frames.unpersist()


def _find_lost_offsets(log_records: DataFrame, history: DataFrame) -> DataFrame:
    """Per partition, day and bitmap word, count the ``logged`` offsets and set ``bits`` for those not in the history."""
    history_bitmaps = offset_set(history, PARTITION).withColumnRenamed("bits", "held")
    bitmaps = offset_set(with_day(log_records), PARTITION_DAY_KEY).join(
        history_bitmaps, [*PARTITION, "word"], "left"
    )
    return bitmaps.select(
        *PARTITION_DAY_KEY,
        "word",
        *named_columns(logged="bit_count(bits)", bits="bits & ~coalesce(held, 0)"),
    )


def _compare_days(
    history_digests: DataFrame, source_digests: DataFrame, lost_bitmaps: DataFrame
) -> DataFrame:
    expected = source_digests.select(
        *PARTITION_DAY_KEY, *named_columns(source_records="records", expected="digest")
    )
    lost_counts = lost_bitmaps.groupBy(*PARTITION_DAY_KEY).agg(
        *named_columns(logged="sum(logged)", lost="sum(bit_count(bits))")
    )
    shortfall = (
        "if(logged < source_records, source_records - from_live - from_archive, 0)"
    )
    result_columns = named_columns(
        lost=f"greatest(lost, {shortfall})", complete="(digest = expected) IS TRUE"
    )
    days = (
        history_digests.join(expected, PARTITION_DAY_KEY, "full")
        .join(lost_counts, PARTITION_DAY_KEY, "left")
        .fillna(0)
    )
    return days.select(
        *PARTITION_DAY_KEY, *_ORIGIN_CONDITIONS, "digest", *result_columns
    )


def assemble_history(
    tables: Tables,
    sealed_archive: Archive,
    out: Folder,
    baseline: Baseline | None = None,
) -> DataFrame:
    """Replace the history in ``out``, and reconcile each day against the log or a stored ``baseline``.

    ``lost_offsets`` lists the log records missing from the history. For days that exist only in the baseline,
    the loss is the difference in record counts, and ``offset_gaps`` lists the missing offsets.
    """
    with VersionedStore(out).publish() as version:
        history = _write_history(tables, sealed_archive.main(), version)
        history_digests, source_digests, lost_bitmaps = materialize_all(
            compute_record_digests(
                with_day(history), PARTITION_DAY_KEY, **_ORIGIN_CONDITIONS
            ),
            baseline.days if baseline else compute_daily_digests(tables.log_records),
            _find_lost_offsets(tables.log_records, history),
        )
        offset_bounds = named_columns(
            low_offset="min(first_offset)", high_offset="max(last_offset) + 1"
        )
        return write_tables(
            version,
            days=_compare_days(history_digests, source_digests, lost_bitmaps),
            lost_offsets=members(lost_bitmaps.drop("logged"), "record_offset"),
            offset_gaps=offset_gaps(
                history, source_digests.groupBy(*PARTITION).agg(*offset_bounds)
            ),
        )["days"]
