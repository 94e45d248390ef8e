"""Archive retention: select the objects to prune, either by age or to meet a size cap."""

from pyspark.sql import DataFrame

from coldtrail.functions.sql import named_columns
from coldtrail.sources.manifests import BACKUP_PARTITION_KEYS, ENTRY_KEYS

IS_PRUNED = "fate = 'pruned'"


def _with_age_timestamp(entries: DataFrame) -> DataFrame:
    """Add ``age_ts``, preferring the upload time so that a backfill of old records is not pruned immediately."""
    age_cols = named_columns(
        age_ts="coalesce(uploaded_at, end_timestamp)",
        age_basis="if(uploaded_at IS NULL, 'record', 'upload')",
        compressed_bytes="coalesce(compressed_size, 0)",
    )
    return entries.select(*ENTRY_KEYS, "end_offset", "object_key", *age_cols)


def plan_by_age(entries: DataFrame, cutoff_ms: int, keep_newest: int = 1) -> DataFrame:
    """Assign each entry a ``fate``, pruning those older than the cutoff except the latest ``keep_newest`` per partition."""
    recency_rank = "row_number() OVER (PARTITION BY backup_id, partition_no ORDER BY start_offset DESC)"
    fate_expr = f"""CASE WHEN (age_ts < {cutoff_ms}) IS NOT TRUE THEN 'kept_young'
                    WHEN {recency_rank} <= {keep_newest} THEN 'kept_newest' ELSE 'pruned' END"""
    return _with_age_timestamp(entries).select("*", *named_columns(fate=fate_expr))


def plan_by_size(
    entries: DataFrame, cap_bytes: int | None = None, keep_newest: int = 0
) -> DataFrame:
    """Assign each entry a ``fate``, pruning oldest first until each backup fits within the size cap.

    ``cap_bytes`` defaults to half of each backup's size.
    """
    by_backup = "PARTITION BY backup_id"
    recency_rank = (
        f"row_number() OVER ({by_backup}, partition_no ORDER BY start_offset DESC)"
    )
    backup_bytes = f"sum(compressed_bytes) OVER ({by_backup})"
    preceding_frame = "ORDER BY age_ts, partition_no, start_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    freed_bytes = f"coalesce(sum(if(newest, 0, compressed_bytes)) OVER ({by_backup} {preceding_frame}), 0)"
    fate_expr = "CASE WHEN remaining <= cap_bytes THEN 'kept_young' WHEN newest THEN 'kept_newest' ELSE 'pruned' END"
    cap_expr = f"{backup_bytes} div 2" if cap_bytes is None else f"bigint({cap_bytes})"
    return (
        _with_age_timestamp(entries)
        .select(
            "*",
            *named_columns(
                newest=f"{recency_rank} <= {keep_newest}" if keep_newest else "false"
            ),
        )
        .select(
            "*",
            *named_columns(
                cap_bytes=cap_expr, remaining=f"{backup_bytes} - {freed_bytes}"
            ),
        )
        .select("*", *named_columns(fate=fate_expr))
        .select(
            "*",
            *named_columns(
                bytes_after=f"sum(if({IS_PRUNED}, 0, compressed_bytes)) OVER ({by_backup})"
            ),
        )
        .drop("newest", "remaining")
    )


def pruned_ranges(plan: DataFrame, *backup_columns: str) -> DataFrame:
    """Merge a plan's adjacent pruned entries into contiguous offset ranges."""
    offset_window = "OVER (PARTITION BY backup_id, partition_no ORDER BY start_offset)"
    range_aggs = named_columns(
        start_offset="min(start_offset)",
        end_offset="max_by(end_offset, start_offset)",
        objects="count(*)",
        pruned_bytes="sum(compressed_bytes)",
        **{name: f"max({name})" for name in backup_columns},
    )
    return (
        plan.where(IS_PRUNED)
        .select(
            "*",
            *named_columns(
                opens=f"NOT lag(end_offset) {offset_window} <=> start_offset - 1"
            ),
        )
        .select("*", *named_columns(range_no=f"sum(int(opens)) {offset_window}"))
        .groupBy(*BACKUP_PARTITION_KEYS, "range_no")
        .agg(*range_aggs)
        .drop("range_no")
    )
