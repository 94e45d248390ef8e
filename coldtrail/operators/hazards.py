"""Detect records that a time-window restore can silently skip.

Manifests store the timestamps of each object's first and last record. A late-arriving record can fall outside
these bounds, so a restore that prunes objects by them may never read the object that contains it.
"""

from pyspark.sql import DataFrame

from coldtrail.functions.sql import named_columns, total
from coldtrail.functions.times import day_end_ms, day_start_ms
from coldtrail.operators.digests import with_day
from coldtrail.policy import Policy
from coldtrail.sources.archive import Archive
from coldtrail.sources.manifests import BACKUP_PARTITION_KEYS, ENTRY_KEYS

TIMESTAMP_BOUND_COLUMNS = ["start_timestamp", "end_timestamp"]
OUTSIDE_BOUNDS = "(timestamp_ms < start_timestamp OR timestamp_ms > end_timestamp)"
HAZARD_COLUMNS = ["frame_no", "record_offset", "timestamp_ms"]


def label_out_of_bounds_frames(frames_df: DataFrame) -> DataFrame:
    """Return frames outside their entry's timestamp bounds, with ``side`` set to ``before`` or ``after``."""
    return frames_df.where(OUTSIDE_BOUNDS).select(
        *BACKUP_PARTITION_KEYS,
        *named_columns(entry_start="start_offset"),
        *HAZARD_COLUMNS,
        *TIMESTAMP_BOUND_COLUMNS,
        *named_columns(side="if(timestamp_ms < start_timestamp, 'before', 'after')"),
    )


def hazards(archive: Archive, entries_df: DataFrame | None = None) -> DataFrame:
    return label_out_of_bounds_frames(
        archive.records(
            HAZARD_COLUMNS, [*ENTRY_KEYS, *TIMESTAMP_BOUND_COLUMNS], entries_df
        )
    )


def count_records_by_entry_day(archive: Archive) -> DataFrame:
    """Count ``records`` per manifest entry and day, keeping the entry's timestamp bounds."""
    frames_df = with_day(
        archive.records(["timestamp_ms"], [*ENTRY_KEYS, *TIMESTAMP_BOUND_COLUMNS])
    )
    return frames_df.groupBy(*ENTRY_KEYS, *TIMESTAMP_BOUND_COLUMNS, "day").agg(
        *named_columns(records="count(*)")
    )


def compute_daily_restore_misses(
    daily_counts_df: DataFrame, policy: Policy
) -> DataFrame:
    """Count the records a single-day restore misses with and without padding, from :func:`count_records_by_entry_day`."""
    padding_expr = f"greatest(0, start_timestamp - {day_end_ms()}, {day_start_ms()} - end_timestamp)"
    return daily_counts_df.groupBy("backup_id", "day").agg(
        *named_columns(
            records="sum(records)",
            hidden=total("records", f"start_timestamp > {day_end_ms()}"),
            lost_unpadded=total("records", f"{padding_expr} > 0"),
            lost_padded=total("records", f"{padding_expr} > {policy.lateness_ms}"),
            needed_pad_ms=f"max({padding_expr})",
        )
    )


def filter_days_needing_padding(daily_misses_df: DataFrame) -> DataFrame:
    """Filter :func:`compute_daily_restore_misses` to the days that need a padded restore window."""
    return daily_misses_df.where("needed_pad_ms > 0").selectExpr(
        "backup_id",
        "day",
        "records",
        "lost_unpadded",
        "lost_padded",
        "lost_unpadded - lost_padded AS saved_by_pad",
        "needed_pad_ms",
    )


def find_most_affected_day(daily_misses_df: DataFrame) -> DataFrame:
    """Return each backup's day with the most records in objects that start on a later day; ties go to the earliest."""
    agg_cols = named_columns(
        day="min_by(day, struct(-hidden, day))",
        hidden_records="max(hidden)",
        hidden_total="sum(hidden)",
        days_affected="count(*)",
    )
    return daily_misses_df.where("hidden > 0").groupBy("backup_id").agg(*agg_cols)


def compute_actual_bounds(archive: Archive) -> DataFrame:
    """Return each entry with its object's minimum and maximum timestamp and its out-of-bounds record count."""
    object_stats_df = archive.per_object(
        ["frame_no", "timestamp_ms"],
        keep=TIMESTAMP_BOUND_COLUMNS,
        min_ts="min(timestamp_ms)",
        max_ts="max(timestamp_ms)",
        outside_records=f"sum(bigint({OUTSIDE_BOUNDS}))",
    )
    return object_stats_df.select(
        *ENTRY_KEYS, *TIMESTAMP_BOUND_COLUMNS, "min_ts", "max_ts", "outside_records"
    )
