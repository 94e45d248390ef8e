"""Consumer group offsets: committed positions, the impact of a retention cut, and resume offsets after a restore."""

from pyspark.sql import DataFrame

from coldtrail.functions.sql import named_columns, string_literal, total
from coldtrail.operators.offset_sets import count_below, offset_set
from coldtrail.operators.ordered import as_of_join, least
from coldtrail.sources.manifests import snapshot_offsets
from coldtrail.sources.tables import PARTITION, RESTORED_PARTITION_KEYS
from coldtrail.workspace import broadcast_if_small, materialize

OUT_OF_RANGE_ERROR = "OFFSET_OUT_OF_RANGE"


def positions(group_commits: DataFrame, side: str = "source") -> DataFrame:
    """Return each group's latest ``committed_offset`` per partition, and whether resuming from it ``errored``.

    Ties on commit time are broken by the highest offset. A negative latest offset means no position and is dropped.
    """
    errored_expr = f"resume_error <=> '{OUT_OF_RANGE_ERROR}'"
    return (
        group_commits.where(f"side = {string_literal(side)}")
        .groupBy("group_id", *PARTITION)
        .agg(
            *named_columns(
                latest=f"max(struct(committed_at, committed_offset, {errored_expr} AS errored))"
            )
        )
        .select("group_id", *PARTITION, "latest.committed_offset", "latest.errored")
        .where("committed_offset >= 0")
    )


def groups_behind(
    group_positions: DataFrame,
    predicted_log_starts: DataFrame,
    topic_catalog: DataFrame,
) -> DataFrame:
    """Return the positions below the predicted log start, and whether each group acknowledged the retention cut."""
    acked_groups_expr = "transform(split(acked_groups, ','), item -> trim(item))"
    return (
        group_positions.join(predicted_log_starts, PARTITION)
        .where("committed_offset < predicted_log_start")
        .join(topic_catalog.select("topic", "acked_groups"), "topic", "left")
        .select(
            "group_id",
            *PARTITION,
            "committed_offset",
            "predicted_log_start",
            *named_columns(
                acknowledged=f"array_contains({acked_groups_expr}, group_id) IS TRUE"
            ),
        )
    )


def with_skipped_record_counts(lagging_groups: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``records_lost``, the number of records each group would skip, to the output of :func:`groups_behind`."""
    bounds_expr = (
        "stack(2, committed_offset, -1, predicted_log_start, 1) AS (bound, sign)"
    )
    bounds = materialize(lagging_groups).selectExpr("*", bounds_expr)
    bound_counts = count_below(
        bounds, "bound", offset_set(log, PARTITION), PARTITION, "below"
    )
    lost_counts = bound_counts.groupBy(*lagging_groups.columns).agg(
        *named_columns(records_lost="sum(sign * below)")
    )
    return lost_counts.select(
        *lagging_groups.drop("acknowledged").columns, "records_lost", "acknowledged"
    )


def out_of_range(group_positions: DataFrame, watermarks_after: DataFrame) -> DataFrame:
    """Check that positions below the new log start, and only those, raised an error instead of skipping silently."""
    is_below_start = "committed_offset < low_offset"
    count_aggs = named_columns(
        positions="count(*)",
        below=f"count_if({is_below_start})",
        errored="count_if(errored)",
        silent=f"count_if({is_below_start} AND NOT errored)",
        spurious=f"count_if(errored AND NOT {is_below_start})",
        offsets_skipped=total("low_offset - committed_offset", is_below_start),
    )
    outcome_expr = """CASE WHEN below + errored = 0 THEN 'clean'
                      WHEN silent + spurious = 0 THEN 'surfaced' ELSE 'mismatch' END"""
    group_counts = (
        group_positions.join(watermarks_after, PARTITION)
        .groupBy("group_id", "topic")
        .agg(*count_aggs)
    )
    return group_counts.select("*", *named_columns(outcome=outcome_expr))


def check_group_snapshots(backups: DataFrame, group_positions: DataFrame) -> DataFrame:
    """Reconcile the offsets in each backup's group snapshot with the live offsets, using a full outer join."""
    join_keys = ["backup_id", "group_id", "partition_no"]
    live_offsets = backups.join(group_positions, "topic").select(
        *join_keys, *named_columns(live_offset="committed_offset")
    )
    status_expr = """CASE WHEN live_offset IS NULL THEN 'only_snapshot' WHEN snapshot_offset IS NULL THEN 'only_live'
                     WHEN live_offset = snapshot_offset THEN 'same' ELSE 'different' END"""
    return (
        snapshot_offsets(backups)
        .join(live_offsets, join_keys, "full")
        .select("*", *named_columns(status=status_expr))
    )


def _select_offset_pairs(
    restored: DataFrame, keys: list[str] = RESTORED_PARTITION_KEYS
) -> DataFrame:
    """Select the keys, ``target_offset`` and ``source_offset`` (as ``found_offset``, null for untraced records)."""
    return restored.select(
        *keys, "target_offset", *named_columns(found_offset="source_offset")
    )


def _with_target_end(
    df: DataFrame, restored: DataFrame, keys: list[str] = RESTORED_PARTITION_KEYS
) -> DataFrame:
    end_offsets = restored.groupBy(*keys).agg(
        *named_columns(target_end="max(target_offset) + 1")
    )
    return df.join(end_offsets, keys, "left").fillna(0, ["target_end"])


def check_offset_mapping(
    restore_runs: DataFrame,
    restored: DataFrame,
    backups: DataFrame,
    group_commits: DataFrame,
    watermarks: DataFrame,
) -> DataFrame:
    """Check that the consumer group migrated by each restore resumes at exactly the record where it stopped."""
    target_positions = positions(group_commits, "target").select(
        "group_id",
        "partition_no",
        *named_columns(target_topic="topic", target_offset="committed_offset"),
    )
    migrated = materialize(
        restore_runs.where("group_id IS NOT NULL")
        .join(watermarks, "topic")
        .join(
            snapshot_offsets(backups), ["backup_id", "group_id", "partition_no"], "left"
        )
        .join(target_positions, ["group_id", "target_topic", "partition_no"], "left")
        .select(
            *RESTORED_PARTITION_KEYS,
            *named_columns(source_offset="snapshot_offset"),
            "target_offset",
            "high_offset",
        )
    )
    join_keys = [*RESTORED_PARTITION_KEYS, "target_offset"]
    offset_pairs = _select_offset_pairs(
        restored.join(broadcast_if_small(migrated), join_keys, "left_semi")
    ).distinct()
    rule_expr = """CASE WHEN source_offset IS NULL OR target_offset IS NULL THEN 'missing'
                   WHEN source_offset = high_offset THEN 'at_end' ELSE 'record' END"""
    ok_expr = """CASE rule WHEN 'at_end' THEN target_offset = target_end
                      WHEN 'record' THEN found_offset <=> source_offset ELSE false END"""
    return _with_target_end(
        migrated.join(offset_pairs, join_keys, "left"), restored
    ).select(
        *RESTORED_PARTITION_KEYS,
        "source_offset",
        "target_offset",
        "found_offset",
        *named_columns(rule=rule_expr, ok=ok_expr),
    )


def with_resume_offsets(
    source_positions: DataFrame, restored: DataFrame, keys: list[str]
) -> DataFrame:
    """Add the offset at which a consumer that stopped at ``source_offset`` resumes in the restored partition.

    This is the minimum target offset among its unread records, so none are skipped even if the restore
    reordered or duplicated records.
    """
    offset_map = (
        _select_offset_pairs(restored, keys)
        .groupBy(*keys, "found_offset")
        .agg(
            *named_columns(
                unread="struct(min(target_offset) AS target_offset, found_offset)"
            )
        )
        .where("found_offset IS NOT NULL")
    )
    matched = as_of_join(
        source_positions,
        "~source_offset",
        offset_map,
        "~found_offset",
        keys,
        resume=least("unread"),
    )
    resume_cols = named_columns(
        target_offset="coalesce(resume.target_offset, target_end)",
        match_kind="""CASE WHEN resume IS NULL THEN 'end'
                           WHEN resume.found_offset = source_offset THEN 'exact' ELSE 'next' END""",
    )
    return _with_target_end(matched, restored, keys).select(
        *source_positions.columns, *resume_cols
    )


def classify_reset_outcomes(
    reset_plan: DataFrame, restored: DataFrame, keys: list[str]
) -> DataFrame:
    """Classify distinct rows from :func:`with_resume_offsets` by their group's actual ``committed_offset``, if any.

    The ``outcome`` is ``applied``, ``not_reset``, ``behind``, ``ahead``, or ``out_of_range`` (past the partition's
    end offset). ``records_skipped`` and ``records_reread`` count the restored records between the two offsets.
    """
    bounds_expr = "stack(2, target_offset, -1, coalesce(committed_offset, target_offset), 1) AS (bound, sign)"
    bounds = materialize(_with_target_end(reset_plan, restored, keys)).selectExpr(
        "*", bounds_expr
    )
    bound_counts = count_below(
        bounds, "bound", offset_set(restored, keys, "target_offset"), keys, "below"
    )
    outcome_cols = named_columns(
        outcome="""CASE WHEN committed_offset IS NULL THEN 'not_reset'
                        WHEN committed_offset = target_offset THEN 'applied'
                        WHEN committed_offset > target_end THEN 'out_of_range'
                        WHEN committed_offset > target_offset THEN 'ahead' ELSE 'behind' END""",
        records_skipped="greatest(lead, 0)",
        records_reread="greatest(-lead, 0)",
    )
    record_deltas = bound_counts.groupBy(*reset_plan.columns, "target_end").agg(
        *named_columns(lead="sum(sign * below)")
    )
    return record_deltas.select(*reset_plan.columns, *outcome_cols)


def offset_translation(
    restore_runs: DataFrame, restored: DataFrame, group_positions: DataFrame
) -> DataFrame:
    """Translate each group's committed offsets on a restore's source topic to resume offsets on the restored topic."""
    groups = restore_runs.select("restore_id", "topic").join(group_positions, "topic")
    source_positions = groups.select(
        "restore_id",
        "group_id",
        "partition_no",
        *named_columns(source_offset="committed_offset"),
    )
    return with_resume_offsets(source_positions, restored, RESTORED_PARTITION_KEYS)
