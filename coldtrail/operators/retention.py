"""Predict what the broker deletes when a topic's retention is lowered.

The broker deletes whole segments, oldest first, and stops at the first one that is not eligible. A segment is therefore
deleted once the cutoff passes the maximum timestamp in it *and in every preceding segment*. This running maximum is
the segment's ``expires_ts``, so any retention setting can be evaluated with a simple filter.
"""

from pyspark.sql import DataFrame

from coldtrail.functions.binary import lower_hex
from coldtrail.functions.sql import MAX_BIGINT, listed, named_columns, total
from coldtrail.functions.times import DAY_MS
from coldtrail.operators.log_profile import select_distinct_records
from coldtrail.operators.ordered import greatest, with_running_aggregates
from coldtrail.operators.segments import (
    SEGMENT_KEY,
    assign_segments,
    aggregate_segment_stats,
)
from coldtrail.policy import Policy
from coldtrail.sources.tables import PARTITION
from coldtrail.workspace import materialize

MAX_RETENTION_DAYS = 365


def compute_segment_expiry(
    segment_stats: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Add ``own_expires_ts`` and ``expires_ts`` to the segments of partitions that have watermarks.

    Empty segments and segments that extend past the high watermark never expire. ``segment_stats`` is read
    twice, so it should be materialized.
    """
    below_high_watermark = "active OR next_base_offset <= high_offset"
    own_expiry = named_columns(
        own_expires_ts=f"coalesce(if({below_high_watermark}, max_ts, NULL), {MAX_BIGINT})"
    )
    segments = segment_stats.join(watermarks, PARTITION).select("*", *own_expiry)
    return with_running_aggregates(
        segments,
        PARTITION,
        "base_offset",
        inclusive=True,
        expires_ts=greatest("own_expires_ts"),
    )


def classify_segments(
    expiry_df: DataFrame, policy: Policy, *extra_columns: str
) -> DataFrame:
    """Classify each segment as deleted, kept or blocked by an older one, and flag those within the margin of the cutoff."""
    cutoff_ms = policy.cut_ms
    margin_ms = policy.margin_ms
    is_ambiguous = f"coalesce(max_ts BETWEEN {cutoff_ms - margin_ms} AND {cutoff_ms + margin_ms}, false)"
    outcome_columns = named_columns(
        fate=f"""CASE WHEN expires_ts < {cutoff_ms} THEN 'deleted'
                      WHEN own_expires_ts < {cutoff_ms} THEN 'blocked' ELSE 'kept' END""",
        ambiguous=is_ambiguous,
        wait_ms=f"if({is_ambiguous}, max_ts + {margin_ms} - {cutoff_ms}, NULL)",
    )
    return expiry_df.select(
        *SEGMENT_KEY, "log_bytes", "max_ts", *outcome_columns, *extra_columns
    )


def _build_post_prune_aggregates(cutoff_ms: str | int) -> dict[str, str]:
    """Return aggregate expressions over a partition's segments that describe its state after pruning at ``cutoff_ms``."""
    is_deleted = f"expires_ts < {cutoff_ms}"
    is_retained = f"expires_ts >= {cutoff_ms}"
    return {
        "predicted_log_start": f"coalesce(min(base_offset) FILTER (WHERE {is_retained}), max(high_offset))",
        "emptied": f"count_if({is_retained}) = 0",
        "deleted_segments": f"count_if({is_deleted})",
        "deleted_bytes": total("log_bytes", is_deleted),
        "deleted_records": total("records", is_deleted),
        "deleted_max_ts": f"max(max_ts) FILTER (WHERE {is_deleted})",
        "kept_segments": f"count_if({is_retained})",
        "kept_bytes": total("log_bytes", is_retained),
        "first_kept_min_ts": f"min_by(min_ts, base_offset) FILTER (WHERE {is_retained})",
        "first_kept_max_ts": f"min_by(max_ts, base_offset) FILTER (WHERE {is_retained})",
    }


def prediction(expiry_df: DataFrame, policy: Policy) -> DataFrame:
    """Predict each partition's new log start offset and deletions; ``stable`` if a slightly later cutoff has the same result."""
    cutoff_ms = policy.cut_ms
    is_stable = f"count_if(expires_ts >= {cutoff_ms} AND expires_ts < {cutoff_ms + policy.margin_ms}) = 0"
    return expiry_df.groupBy(*PARTITION).agg(
        *named_columns(**_build_post_prune_aggregates(cutoff_ms), stable=is_stable)
    )


def compute_topic_totals(predictions: DataFrame) -> DataFrame:
    counters = [
        "deleted_segments",
        "deleted_bytes",
        "deleted_records",
        "kept_segments",
        "kept_bytes",
    ]
    sum_aggs = {name: f"sum({name})" for name in counters}
    flag_aggs = {
        "emptied_partitions": "count_if(emptied)",
        "stable": "bool_and(stable)",
    }
    return predictions.groupBy("topic").agg(*named_columns(**sum_aggs, **flag_aggs))


def prediction_changes(
    previous_outcomes: DataFrame, current_outcomes: DataFrame
) -> DataFrame:
    """Return the segments deleted by exactly one of two predictions, with their ``log_bytes`` from that prediction."""
    previous_df, current_df = (
        df.where("fate = 'deleted'").select(
            *SEGMENT_KEY, *named_columns(**{size_column: "log_bytes"})
        )
        for df, size_column in (
            (previous_outcomes, "before"),
            (current_outcomes, "now"),
        )
    )
    diff_columns = named_columns(
        deleted_before="before IS NOT NULL",
        deleted_now="now IS NOT NULL",
        log_bytes="nvl(before, now)",
    )
    return (
        previous_df.join(current_df, SEGMENT_KEY, "full")
        .select(*SEGMENT_KEY, *diff_columns)
        .where("deleted_before != deleted_now")
    )


def compute_sizes_before_after_prune(reported_sizes: DataFrame) -> DataFrame:
    """Sum the broker-reported bytes before and after pruning, per run and partition. Unreported sizes are null."""
    stages = {"bytes_before": "gate", "bytes_after": "after"}
    size_aggs = {
        name: f"sum(size) FILTER (WHERE stage = '{stage}')"
        for name, stage in stages.items()
    }
    before_after_df = reported_sizes.where(f"stage IN ({listed(stages.values())})")
    return before_after_df.groupBy("run_id", "topic", "partition").agg(
        *named_columns(**size_aggs)
    )


def reclaim(sizes: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compare each topic's reclaimed bytes, derived from :func:`compute_sizes_before_after_prune`, with the prediction."""
    status = """CASE WHEN reclaimed_bytes IS NULL THEN 'unreported' WHEN predicted_bytes IS NULL THEN 'unpredicted'
                     WHEN reclaimed_bytes = predicted_bytes THEN 'match'
                     WHEN reclaimed_bytes > predicted_bytes THEN 'more' ELSE 'less' END"""
    return (
        sizes.groupBy("run_id", "topic")
        .agg(
            *named_columns(
                bytes_before="sum(bytes_before)", bytes_after="sum(bytes_after)"
            )
        )
        .join(compute_topic_totals(predictions), "topic", "left")
        .select(
            "*",
            *named_columns(
                reclaimed_bytes="bytes_before - bytes_after",
                predicted_bytes="deleted_bytes",
            ),
        )
        .select(
            "run_id",
            "topic",
            "bytes_before",
            "bytes_after",
            "reclaimed_bytes",
            "predicted_bytes",
        )
        .select("*", *named_columns(status=status, passed="status = 'match'"))
    )


def build_staged_retention_plan(
    log: DataFrame,
    broker_files: DataFrame,
    watermarks: DataFrame,
    committed_offsets: DataFrame,
    sealed_entries: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Report the bytes freed per topic and retention stage, plus blockers: lagging consumer groups and unarchived records."""
    archived_ranges = sealed_entries.select(*PARTITION, "start_offset", "end_offset")
    records = select_distinct_records(log, "timestamp_ms")
    records = assign_segments(
        records, broker_files, archived_ranges, saved_to=greatest("end_offset")
    )
    unprotected_count = "count_if((record_offset <= saved_to) IS NOT TRUE)"
    expiry_df = compute_segment_expiry(
        materialize(
            aggregate_segment_stats(
                records, broker_files, unprotected=unprotected_count
            )
        ),
        watermarks,
    )

    stage_keys = ["topic", "retention_days"]
    cutoff_expr = f"{policy.now_ms} - retention_days * {DAY_MS}L"
    partition_totals = materialize(
        expiry_df.selectExpr(
            "*", f"explode(array({listed(policy.retention_stages)})) AS retention_days"
        )
        .groupBy(*stage_keys, "partition_no")
        .agg(
            *named_columns(
                **_build_post_prune_aggregates(cutoff_expr),
                unprotected=total("unprotected", f"expires_ts < {cutoff_expr}"),
            )
        )
    )
    lagging_group_counts = (
        committed_offsets.join(partition_totals, PARTITION)
        .where("committed_offset < predicted_log_start")
        .groupBy(*stage_keys)
        .agg(*named_columns(groups_behind="count(DISTINCT group_id)"))
    )
    sum_aggs = {
        name: f"sum({name})"
        for name in ("deleted_bytes", "deleted_records", "kept_bytes")
    }
    topic_totals = partition_totals.groupBy(*stage_keys).agg(
        *named_columns(
            **sum_aggs,
            emptied_partitions="count_if(emptied)",
            unprotected_records="sum(unprotected)",
        )
    )
    step_bytes = "deleted_bytes - lag(deleted_bytes, 1, 0) OVER (PARTITION BY topic ORDER BY retention_days DESC)"
    return (
        topic_totals.join(lagging_group_counts, stage_keys, "left")
        .fillna(0, ["groups_behind"])
        .select(
            *stage_keys,
            *sum_aggs,
            *named_columns(step_bytes=step_bytes),
            "emptied_partitions",
            "groups_behind",
            "unprotected_records",
        )
    )


def find_retention_blockers(
    log: DataFrame, broker_files: DataFrame, watermarks: DataFrame, policy: Policy
) -> DataFrame:
    """Find the record that blocks segment deletion in each partition, and summarize the expired data retained as a result."""
    cutoff_ms = policy.cut_ms
    segment_stats = aggregate_segment_stats(
        assign_segments(
            select_distinct_records(log, "timestamp_ms", "record_key"), broker_files
        ),
        broker_files,
        overdue=f"count_if(timestamp_ms < {cutoff_ms})",
        newest="max(struct(timestamp_ms, -record_offset AS negated_offset, record_key))",
    )
    is_blocked = f"own_expires_ts < {cutoff_ms}"
    retained_aggs = {
        "blocked_segments": f"count_if({is_blocked})",
        "blocked_bytes": total("log_bytes", is_blocked),
        "overdue_records": total("overdue"),
        "oldest_retained_ts": "min(min_ts)",
    }
    blocker_columns = named_columns(
        pin_ts="pin.timestamp_ms",
        pin_offset="-pin.negated_offset",
        pin_key_hex=lower_hex("pin.record_key"),
        future_pin=f"coalesce(pin.timestamp_ms > {policy.now_ms}, false)",
    )
    return (
        compute_segment_expiry(materialize(segment_stats), watermarks)
        .where(f"expires_ts >= {cutoff_ms}")
        .groupBy(*PARTITION)
        .agg(
            *named_columns(
                pin_base="min(base_offset)",
                pin="min_by(newest, base_offset)",
                **retained_aggs,
            )
        )
        .select(*PARTITION, "pin_base", *blocker_columns, *retained_aggs)
    )


def find_retention_for_target_size(
    expiry_df: DataFrame, policy: Policy, target_percent: int = 50
) -> DataFrame:
    """Find the longest retention, in whole days, that shrinks each topic to at most ``target_percent`` of its size.

    Segments are grouped by the longest retention that still deletes them, which avoids iterating over candidates.
    """
    now_ms = policy.now_ms
    min_expiry_ms = policy.days_ago(MAX_RETENTION_DAYS + 1)
    age_ms = f"{now_ms} - least(greatest(expires_ts, {min_expiry_ms}), {now_ms})"
    age_buckets = expiry_df.groupBy(
        "topic", *named_columns(days=f"({age_ms} - 1) div {DAY_MS}")
    ).agg(*named_columns(log_bytes="sum(log_bytes)", last_segments="count_if(active)"))
    over_days_desc = "OVER (PARTITION BY topic ORDER BY days DESC)"
    cumulative_df = age_buckets.select(
        "topic",
        "days",
        *named_columns(
            total_bytes="sum(log_bytes) OVER (PARTITION BY topic)",
            deleted_bytes=f"sum(if(days > 0, log_bytes, 0)) {over_days_desc}",
            emptied=f"sum(if(days > 0, last_segments, 0)) {over_days_desc}",
        ),
    ).select(
        "*", *named_columns(target_bytes=f"total_bytes * {target_percent} div 100")
    )

    meets_target = "days > 0 AND total_bytes - deleted_bytes <= target_bytes"
    already_within_target = "total_bytes <= target_bytes"

    def value_at_selected_retention(column: str) -> str:
        """Return SQL for ``column`` at the longest retention that meets the target, or at the shortest if none does.

        Relies on ``column`` being non-decreasing as the retention gets shorter.
        """
        at_max_retention = (
            f"coalesce(max({column}) FILTER (WHERE days = {MAX_RETENTION_DAYS}), 0)"
        )
        return f"if({already_within_target}, {at_max_retention}, coalesce(min({column}) FILTER (WHERE {meets_target}), max({column})))"

    return cumulative_df.groupBy("topic", "total_bytes", "target_bytes").agg(
        *named_columns(
            retention_days=f"int(if({already_within_target}, {MAX_RETENTION_DAYS}, max(days) FILTER (WHERE {meets_target})))",
            kept_bytes=f"total_bytes - {value_at_selected_retention('deleted_bytes')}",
            emptied_partitions=value_at_selected_retention("emptied"),
        )
    )
