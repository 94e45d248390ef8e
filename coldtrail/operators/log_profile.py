"""Profile the source log: bounds, offset gaps, lateness and key placement.

A fetch can redeliver records. The profiling functions project the log to the columns they need before
deduplicating, so record values are not shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coldtrail.functions.partitioner import partition_for_key
from coldtrail.functions.records import CREATE_TIME, data_bytes, schema_id
from coldtrail.functions.sql import named_columns, string_literal, total
from coldtrail.functions.times import HOUR_MS, is_day_boundary
from coldtrail.operators.offset_sets import count_offsets_from, offset_set
from coldtrail.operators.ordered import (
    as_of_join,
    greatest,
    least,
    last_non_null_measure,
    with_running_aggregates,
)
from coldtrail.policy import Policy
from coldtrail.sources.tables import PARTITION, RECORD_KEYS
from coldtrail.workspace import broadcast_if_small, materialize

LOOKBACK_DAYS = (30, 60, 90, 180)
PRECEDING_RECORD_MEASURES = {
    "clock_ts": greatest("timestamp_ms"),
    "previous_offset": greatest("record_offset"),
}

_TIME_CHUNK_BITS = 20
_WITHIN_WATERMARKS = "(record_offset >= low_offset AND record_offset < high_offset)"


def watermarks(partition_marks_df: DataFrame, stage: str = "baseline") -> DataFrame:
    """Return each partition's maximum ``low_offset`` and ``high_offset`` across all polls of a stage."""
    polls_df = partition_marks_df.where(f"stage = {string_literal(stage)}")
    return polls_df.groupBy(*PARTITION).agg(
        *named_columns(low_offset="max(low_offset)", high_offset="max(high_offset)")
    )


def select_distinct_records(
    log_df: DataFrame, *columns: str, **derived_exprs: str
) -> DataFrame:
    """Select the record identity columns plus the given and derived columns, and drop duplicate rows."""
    return log_df.select(
        *RECORD_KEYS, *columns, *named_columns(**derived_exprs)
    ).distinct()


def deduplicate_records(log_df: DataFrame) -> DataFrame:
    """Deduplicate full records. Duplicates are found by ``RECORD_KEYS`` alone, so usually only their values are shuffled."""
    duplicates_df = broadcast_if_small(
        materialize(log_df.groupBy(*RECORD_KEYS).count().where("count > 1"))
    )
    return log_df.join(duplicates_df, RECORD_KEYS, "left_anti").union(
        log_df.join(duplicates_df, RECORD_KEYS, "left_semi").dropDuplicates(RECORD_KEYS)
    )


def filter_by_topics(log_df: DataFrame, topics_df: DataFrame) -> DataFrame:
    return log_df.join(
        broadcast_if_small(topics_df.select("topic")), "topic", "left_semi"
    )


def filter_within_watermarks(log_df: DataFrame, watermarks_df: DataFrame) -> DataFrame:
    """Keep rows with offsets in ``[low_offset, high_offset)``, adding any other columns of ``watermarks_df``."""
    return (
        log_df.join(broadcast_if_small(watermarks_df), PARTITION)
        .where(_WITHIN_WATERMARKS)
        .drop("low_offset", "high_offset")
    )


def summarize_bounded_scan(log_df: DataFrame, watermarks_df: DataFrame) -> DataFrame:
    """Summarize each partition's scan between its watermarks, and flag scans that stalled before the end."""
    deliveries_df = log_df.groupBy(*RECORD_KEYS).agg(
        *named_columns(copies="count(*)", size=f"max({data_bytes()})")
    )
    agg_cols = named_columns(
        records=f"count_if({_WITHIN_WATERMARKS})",
        redelivered=total("copies - 1", _WITHIN_WATERMARKS),
        outside_range=f"count_if(NOT {_WITHIN_WATERMARKS})",
        last_offset=f"max(record_offset) FILTER (WHERE {_WITHIN_WATERMARKS})",
        data_bytes=total("size", _WITHIN_WATERMARKS),
        reached_end="bool_or(record_offset >= high_offset - 1)",
    )
    scan_stats_df = (
        deliveries_df.join(broadcast_if_small(watermarks_df), PARTITION)
        .groupBy(*PARTITION)
        .agg(*agg_cols)
    )
    return (
        watermarks_df.join(scan_stats_df, PARTITION, "left")
        .fillna(0, ["records", "redelivered", "outside_range", "data_bytes"])
        .select(
            "*",
            *named_columns(
                stalled="high_offset > low_offset AND reached_end IS NOT TRUE"
            ),
        )
        .drop("reached_end")
    )


def with_lateness(records_df: DataFrame) -> DataFrame:
    """Add ``clock_ts``, the maximum timestamp at any lower offset, and ``lateness_ms`` (0 if on time)."""
    running_max_df = with_running_aggregates(
        records_df, PARTITION, "record_offset", clock_ts=greatest("timestamp_ms")
    )
    return running_max_df.select(
        "*",
        *named_columns(
            lateness_ms="if(clock_ts > timestamp_ms, clock_ts - timestamp_ms, 0)"
        ),
    )


def select_profile_records(log_df: DataFrame) -> DataFrame:
    return select_distinct_records(
        log_df, "timestamp_ms", "timestamp_type", schema_id=schema_id()
    )


def build_health_aggregates(policy: Policy) -> dict[str, str]:
    """Return aggregates for any subset of a partition's :func:`select_profile_records`; needs :data:`PRECEDING_RECORD_MEASURES`."""
    return {
        "records": "count(*)",
        "offset_gaps": "count_if(record_offset - previous_offset > 1)",
        "backwards_steps": "count_if(timestamp_ms < clock_ts)",
        "non_create_time": f"count_if(timestamp_type != {CREATE_TIME})",
        "bad_magic": "count_if(schema_id IS NULL)",
        "min_ts": "min(timestamp_ms)",
        "max_ts": "max(timestamp_ms)",
        "future_records": f"count_if(timestamp_ms > {policy.now_ms})",
    }


def merge_partial_profiles(partial_profiles_df: DataFrame, policy: Policy) -> DataFrame:
    """Roll up :func:`build_health_aggregates` results, grouped by ``schema_id`` or finer, to one row per partition."""
    bound_functions = {"min_ts": "min", "max_ts": "max"}
    merge_exprs = {
        name: f"{bound_functions.get(name, 'sum')}({name})"
        for name in build_health_aggregates(policy)
    }
    schema_ids_expr = "array_join(sort_array(collect_set(schema_id)), ',')"
    return partial_profiles_df.groupBy(*PARTITION).agg(
        *named_columns(**merge_exprs, schema_ids=schema_ids_expr)
    )


def partition_profile(log_df: DataFrame, policy: Policy) -> DataFrame:
    """Profile each partition's offset gaps, out-of-order timestamps, unexpected formats, time range and schema IDs."""
    records_df = with_running_aggregates(
        select_profile_records(log_df),
        PARTITION,
        "record_offset",
        **PRECEDING_RECORD_MEASURES,
    )
    return merge_partial_profiles(
        records_df.groupBy(*PARTITION, "schema_id").agg(
            *named_columns(**build_health_aggregates(policy))
        ),
        policy,
    )


def offset_gaps(log_df: DataFrame, watermarks_df: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive records, and between the records and the watermarks."""
    previous_measures = {
        "before_offset": greatest("record_offset"),
        "before_ts": last_non_null_measure("timestamp_ms"),
    }
    inner_gaps_df = with_running_aggregates(
        select_distinct_records(log_df, "timestamp_ms"),
        PARTITION,
        "record_offset",
        **previous_measures,
    ).select(
        *PARTITION,
        *named_columns(
            gap_start="before_offset + 1", gap_end="record_offset - 1", kind="'inner'"
        ),
        "before_ts",
        *named_columns(after_ts="timestamp_ms"),
    )
    bounds_df = log_df.groupBy(*PARTITION).agg(
        *named_columns(
            first_offset="min(record_offset)",
            first_ts="min_by(timestamp_ms, record_offset)",
            last_offset="max(record_offset)",
            last_ts="max_by(timestamp_ms, record_offset)",
        )
    )
    boundary_gaps_df = watermarks_df.join(bounds_df, PARTITION, "left").selectExpr(
        *PARTITION,
        """stack(3,
            low_offset, first_offset - 1, 'head', NULL, first_ts,
            try_add(last_offset, 1), high_offset - 1, 'tail', last_ts, NULL,
            if(first_offset IS NULL, low_offset, NULL), high_offset - 1, 'all', NULL, NULL
        ) AS (gap_start, gap_end, kind, before_ts, after_ts)""",
    )
    gaps_df = inner_gaps_df.unionByName(boundary_gaps_df).where("gap_start <= gap_end")
    missing_count_cols = named_columns(missing="gap_end - gap_start + 1")
    return gaps_df.select(
        *PARTITION,
        "gap_start",
        "gap_end",
        *missing_count_cols,
        "kind",
        "before_ts",
        "after_ts",
    )


def late_arrival_profile(log_df: DataFrame, policy: Policy) -> DataFrame:
    """Compute each partition's late-arrival statistics and the padding its restore windows require."""
    records_df = with_lateness(
        select_distinct_records(
            log_df, "timestamp_ms", value_bytes="octet_length(record_value)"
        )
    )
    lateness_sort_key = "if(lateness_ms > 0, struct(lateness_ms, -record_offset), NULL)"
    return records_df.groupBy(*PARTITION).agg(
        *named_columns(
            records="count(*)",
            late_records="count_if(lateness_ms > 0)",
            beyond_pad=f"count_if(lateness_ms > {policy.lateness_ms})",
            max_lateness_ms="max(lateness_ms)",
            pad_hours=f"max(lateness_ms) div {HOUR_MS} + int(max(lateness_ms) % {HOUR_MS} > 0)",
            worst_offset=f"max_by(record_offset, {lateness_sort_key})",
            boundary_records=f"count_if(lateness_ms = 0 AND {is_day_boundary('timestamp_ms')})",
            value_bytes=total("value_bytes"),
        )
    )


def start_offsets(log_df: DataFrame, since_ms: int) -> DataFrame:
    """Return each partition's lowest offset with a timestamp at or after ``since_ms``, omitting partitions with none."""
    filtered_df = log_df.where(f"timestamp_ms >= {since_ms}")
    return filtered_df.groupBy(*PARTITION).agg(
        *named_columns(start_offset="min(record_offset)")
    )


def with_start_offset(
    lookups_df: DataFrame, timestamp_col: str, log_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the start offset for each row's partition and timestamp, as in :func:`start_offsets`."""
    earliest_df = lookups_df.groupBy(*PARTITION).agg(
        *named_columns(earliest=f"min({timestamp_col})")
    )
    offsets_by_timestamp_df = (
        log_df.join(broadcast_if_small(earliest_df), PARTITION)
        .where("timestamp_ms >= earliest")
        .groupBy(*PARTITION, "timestamp_ms")
        .agg(*named_columns(record_offset="min(record_offset)"))
    )
    measures = {output_col: least("record_offset")}
    return as_of_join(
        lookups_df,
        f"~{timestamp_col}",
        offsets_by_timestamp_df,
        "~timestamp_ms",
        PARTITION,
        _TIME_CHUNK_BITS,
        **measures,
    )


def offsets_for_time(
    log_df: DataFrame, policy: Policy, lookback_days: Sequence[int] = LOOKBACK_DAYS
) -> DataFrame:
    """Return the start offset, its timestamp and the record count from that offset, per lookback period and partition."""
    start_exprs = {}
    for days in lookback_days:
        filter_clause = f"FILTER (WHERE timestamp_ms >= {policy.days_ago(days)})"
        start_exprs[f"back_{days}"] = f"""struct(
            {days} AS days_back, min(record_offset) {filter_clause} AS start_offset,
            min_by(timestamp_ms, record_offset) {filter_clause} AS start_ts)"""
    start_offsets_df = (
        log_df.where(f"timestamp_ms >= {policy.days_ago(max(lookback_days))}")
        .groupBy(*PARTITION)
        .agg(*named_columns(**start_exprs))
        .selectExpr(*PARTITION, f"inline(array({', '.join(start_exprs)}))")
        .where("start_offset IS NOT NULL")
    )
    bitmaps_df = offset_set(log_df, PARTITION).join(
        broadcast_if_small(materialize(start_offsets_df)), PARTITION
    )
    return bitmaps_df.groupBy(*start_offsets_df.columns).agg(
        *named_columns(records_from=f"sum({count_offsets_from('start_offset')})")
    )


def count_records_by_key(log_df: DataFrame) -> DataFrame:
    """Count ``records`` per partition and key. Hot keys are pre-aggregated across many tasks to limit skew."""
    return (
        select_distinct_records(log_df, "record_key")
        .groupBy(*PARTITION, "record_key")
        .agg(*named_columns(records="count(*)"))
    )


def key_placement(log_df: DataFrame, topic_catalog_df: DataFrame) -> DataFrame:
    """Compare the keys and records that the default partitioner assigns to each partition with its actual records."""
    topics_df = topic_catalog_df.select("topic", "partition_count")
    expected_partition_cols = named_columns(
        home=partition_for_key("record_key", "partition_count")
    )
    placements_df = (
        count_records_by_key(log_df)
        .join(broadcast_if_small(topics_df), "topic")
        .select(
            "topic",
            "record_key",
            "records",
            *named_columns(actual="partition_no"),
            *expected_partition_cols,
        )
        .selectExpr(
            "*", "stack(2, home, true, actual, false) AS (partition_no, as_home)"
        )
    )
    counts_df = placements_df.groupBy(*PARTITION).agg(
        *named_columns(
            home_keys="count(DISTINCT if(as_home, record_key, NULL))",
            home_records=total("records", "as_home"),
            records=total("records", "NOT as_home"),
            keyless=total("records", "NOT as_home AND record_key IS NULL"),
            misplaced=total("records", "NOT as_home AND home != actual"),
        )
    )
    all_partitions_df = topics_df.selectExpr(
        "topic", "explode(sequence(0, partition_count - 1)) AS partition_no"
    )
    return all_partitions_df.join(counts_df, PARTITION, "left").fillna(0)
