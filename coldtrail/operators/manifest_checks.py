"""Checks that use manifest metadata without reading any stored objects.

Each manifest is a single document, so windows and arrays over its entries are bounded by the document's size.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from coldtrail.functions.display import format_utc_minute
from coldtrail.functions.sql import (
    MAX_BIGINT,
    array_length,
    array_sum,
    divide_half_even,
    named_columns,
)
from coldtrail.operators.log_profile import with_start_offset
from coldtrail.policy import Policy
from coldtrail.sources import manifests
from coldtrail.sources.manifests import BACKUP_PARTITION_KEYS
from coldtrail.workspace import materialize

ALL_PARTITIONS = -1
_RANGE_KINDS = ("expected", "entries", "pruned", "gaps")


def _sums(entries_expr: str) -> dict[str, str]:
    return {
        "objects": f"bigint({array_length(entries_expr)})",
        "records": array_sum(f"{entries_expr}.record_count"),
        "uncompressed_bytes": array_sum(f"{entries_expr}.uncompressed_size"),
        "compressed_bytes": array_sum(f"{entries_expr}.compressed_size"),
    }


def compute_partition_totals(partitions_df: DataFrame) -> DataFrame:
    """Compute each manifest partition's counts, sizes and bounds from its entries array, without a shuffle."""
    next_starts_expr = "slice(entries.start_offset, 2, array_size(entries))"
    break_flags_expr = f"zip_with({next_starts_expr}, entries.end_offset, (next, last) -> int(next - 1 != last))"
    miscount_flags_expr = "transform(entries, e -> int(e.record_count - 1 != e.end_offset - e.start_offset))"
    total_cols = named_columns(
        **_sums("entries"),
        gaps="bigint(array_size(gaps))",
        pruned_ranges="bigint(array_size(pruned))",
        first_offset="get(entries, 0).start_offset",
        last_offset="try_element_at(entries, -1).end_offset",
        archived_to="array_max(entries.end_offset)",
        earliest_ts="array_min(entries.start_timestamp)",
        latest_ts="array_max(entries.end_timestamp)",
        breaks=array_sum(break_flags_expr),
        miscounted=array_sum(miscount_flags_expr),
    )
    return partitions_df.select("backup_id", "topic", "partition_no", *total_cols)


def compute_backup_totals(backups_df: DataFrame, *columns: str) -> DataFrame:
    """Return each backup's object, record and byte totals and ``compression_ratio``, plus the given ``columns``."""
    all_entries_expr = "flatten(array_compact(listing.partitions.segments))"
    ratio_expr = divide_half_even(
        "uncompressed_bytes", "greatest(compressed_bytes, 1)", 3
    )
    listings_df = manifests.listings(backups_df, *columns)
    totals_df = listings_df.select(
        "backup_id", "topic", *columns, *named_columns(**_sums(all_entries_expr))
    )
    return totals_df.select("*", *named_columns(compression_ratio=ratio_expr))


def summary(backups_df: DataFrame) -> DataFrame:
    """Summarize each backup's size, compression ratio and throughput."""
    throughput_expr = "if(elapsed_seconds > 0, bround(uncompressed_bytes / elapsed_seconds / 1e6, 1), NULL)"
    totals_df = compute_backup_totals(backups_df, "elapsed_seconds")
    return totals_df.select("*", *named_columns(mb_per_s=throughput_expr)).drop(
        "topic", "elapsed_seconds"
    )


def compute_coverage(partitions_df: DataFrame) -> DataFrame:
    """Compute each archive's offset and time coverage per partition, with a rollup row as partition -1.

    A timestamp bound of 0 means "not set" and is excluded from the overall time span.
    """
    is_rollup = "grouping(partition_no) = 1"
    sum_exprs = {
        name: f"sum({name})"
        for name in ("objects", "records", "compressed_bytes", "gaps", "pruned_ranges")
    }
    bound_cols = named_columns(
        first_offset=f"if({is_rollup}, NULL, min(first_offset))",
        last_offset=f"if({is_rollup}, NULL, max(last_offset))",
        earliest_ts=f"if({is_rollup}, min(nullif(earliest_ts, 0)), min(earliest_ts))",
        latest_ts=f"if({is_rollup}, max(nullif(latest_ts, 0)), max(latest_ts))",
    )
    span_expr = f"coalesce({format_utc_minute('earliest_ts')} || ' to ' || {format_utc_minute('latest_ts')}, 'empty')"
    return (
        compute_partition_totals(partitions_df)
        .groupingSets([BACKUP_PARTITION_KEYS, ["backup_id"]], *BACKUP_PARTITION_KEYS)
        .agg(*named_columns(**sum_exprs), *bound_cols)
        .fillna(ALL_PARTITIONS, ["partition_no"])
        .select("*", *named_columns(span_text=span_expr))
    )


def compute_expected_offsets(
    backups_df: DataFrame, watermarks_df: DataFrame
) -> DataFrame:
    """Return each backup partition's expected range, from the requested offset (or log start) to the high watermark."""
    return (
        backups_df.select("backup_id", "topic")
        .join(watermarks_df, "topic")
        .join(manifests.parse_start_offsets(backups_df), BACKUP_PARTITION_KEYS, "full")
        .select(
            *BACKUP_PARTITION_KEYS,
            *named_columns(
                expected_first="coalesce(requested_offset, low_offset)",
                expected_last="high_offset - 1",
            ),
        )
    )


def check_coverage(partitions_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Check that each partition's entries are contiguous and cover exactly the expected offset range."""
    counter_cols = ["records", "breaks", "miscounted"]
    actual_df = compute_partition_totals(partitions_df).select(
        *BACKUP_PARTITION_KEYS, "first_offset", "last_offset", *counter_cols
    )
    is_covered = "breaks + miscounted = 0 AND first_offset = expected_first AND last_offset = expected_last"
    return (
        expected_df.join(actual_df, BACKUP_PARTITION_KEYS, "full")
        .where("expected_last IS NOT NULL OR records IS NOT NULL")
        .fillna(0, counter_cols)
        .select("*", *named_columns(covered=f"({is_covered}) IS TRUE"))
    )


def find_missing_offset_ranges(
    partitions_df: DataFrame, expected_df: DataFrame
) -> DataFrame:
    """Find expected offset ranges that no entry covers, classified as pruned, a recorded gap or unexplained."""
    range_arrays_sql = ", ".join(
        f"transform({kind}, r -> struct('{kind}' AS kind, r.start_offset AS first, r.end_offset AS last))"
        for kind in _RANGE_KINDS[1:]
    )
    return _sweep_range_endpoints(
        expected_df,
        BACKUP_PARTITION_KEYS,
        [
            partitions_df.selectExpr(
                *BACKUP_PARTITION_KEYS, f"inline(concat({range_arrays_sql}))"
            )
        ],
    )


def find_uncovered_ranges(
    expected_df: DataFrame, keys: Sequence[str], **ranges_by_kind: DataFrame
) -> DataFrame:
    """Like :func:`find_missing_offset_ranges`, with ``entries``, ``pruned`` and ``gaps`` as rows of start and end offsets."""
    range_dfs = [
        df.selectExpr(*keys, f"'{kind}'", "start_offset", "end_offset")
        for kind, df in ranges_by_kind.items()
    ]
    return _sweep_range_endpoints(expected_df, keys, range_dfs)


def _sweep_range_endpoints(
    expected_df: DataFrame, keys: Sequence[str], range_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Find uncovered ranges with a sweep line that counts the open ranges of each kind at every endpoint.

    The cost is independent of range width, and the endpoints of adjacent ranges cancel out before the sort.
    """
    expected_ranges_df = expected_df.select(
        *keys,
        *named_columns(kind="'expected'", first="expected_first", last="expected_last"),
    )
    endpoints_expr = f"stack(2, first, 1, least(last, {MAX_BIGINT - 1}) + 1, -1) AS (hole_start, step)"
    window_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY hole_start)"
    is_open = {kind: f"sum({kind}) {window_clause} > 0" for kind in _RANGE_KINDS}
    cause_expr = f"""CASE WHEN {is_open["entries"]} OR NOT {is_open["expected"]} THEN NULL
                     WHEN {is_open["pruned"]} THEN 'pruned' WHEN {is_open["gaps"]} THEN 'gap'
                     ELSE 'unexplained' END"""
    return (
        reduce(DataFrame.union, range_dfs, expected_ranges_df)
        .where("first <= last")
        .selectExpr(*keys, "kind", endpoints_expr)
        .groupBy(*keys, "hole_start")
        .agg(
            *named_columns(
                **{kind: f"sum(if(kind = '{kind}', step, 0))" for kind in _RANGE_KINDS}
            )
        )
        .where(" OR ".join(f"{kind} != 0" for kind in _RANGE_KINDS))
        .select("*", *named_columns(cause=cause_expr))
        .select("*", *named_columns(continues=f"cause <=> lag(cause) {window_clause}"))
        .where("NOT continues")
        .select("*", *named_columns(hole_end=f"lead(hole_start) {window_clause} - 1"))
        .where("cause IS NOT NULL")
        .select(
            *keys,
            "hole_start",
            "hole_end",
            *named_columns(missing="hole_end - hole_start + 1"),
            "cause",
        )
    )


def check_manifest_anchors(backup_sets_df: DataFrame) -> DataFrame:
    """Check that the working and sealed manifests still match the hash recorded at verification."""
    copies_expr = (
        "stack(2, 'working', manifest, 'sealed', sealed_manifest) AS (copy_name, text)"
    )
    check_cols = named_columns(
        manifest_sha256="sha2(text, 256)",
        manifest_bytes="bigint(octet_length(text))",
        status="""CASE WHEN text IS NULL THEN 'no_manifest' WHEN anchor_sha256 IS NULL THEN 'no_anchor'
                       WHEN manifest_sha256 = anchor_sha256 THEN 'intact' ELSE 'changed' END""",
    )
    return backup_sets_df.selectExpr("backup_id", "anchor_sha256", copies_expr).select(
        "backup_id", "copy_name", *check_cols
    )


def explode_live_configs(topic_catalog_df: DataFrame) -> DataFrame:
    return topic_catalog_df.selectExpr(
        "topic", "inline(configs) AS (setting, live_value, live_source)"
    )


def check_topic_configs(
    backups_df: DataFrame, topic_catalog_df: DataFrame
) -> DataFrame:
    """Compare the topic configuration captured by each backup with the live configuration."""
    live_df = (
        backups_df.select("backup_id", "topic")
        .join(explode_live_configs(topic_catalog_df), "topic")
        .drop("topic")
    )
    captured_df = manifests.explode_topic_configs(manifests.listings(backups_df))
    status_expr = """CASE WHEN live_value <=> captured_value THEN 'same' WHEN captured_value IS NULL THEN 'not_captured'
                     WHEN live_value IS NULL THEN 'only_captured' ELSE 'different' END"""
    return live_df.join(captured_df, ["backup_id", "setting"], "full").select(
        "*", *named_columns(status=status_expr)
    )


def start_offsets_check(
    backups_df: DataFrame, log_df: DataFrame, watermarks_df: DataFrame, policy: Policy
) -> DataFrame:
    """Check that partial backups requested the correct offsets for ``since_ms`` and that their data starts there."""
    partial_backups_df = backups_df.where("since_ms IS NOT NULL")
    lookups_df = materialize(
        partial_backups_df.join(watermarks_df, "topic").select(
            "topic", *BACKUP_PARTITION_KEYS, "since_ms"
        )
    )
    totals_df = compute_partition_totals(
        manifests.partitions(manifests.listings(partial_backups_df))
    )
    return (
        with_start_offset(lookups_df, "since_ms", log_df, "correct_offset")
        .join(
            manifests.parse_start_offsets(partial_backups_df),
            BACKUP_PARTITION_KEYS,
            "left",
        )
        .join(
            totals_df.select(*BACKUP_PARTITION_KEYS, "earliest_ts"),
            BACKUP_PARTITION_KEYS,
            "left",
        )
        .selectExpr(
            *BACKUP_PARTITION_KEYS,
            "requested_offset",
            "correct_offset",
            "requested_offset <=> correct_offset AS offset_ok",
            "earliest_ts",
            f"(earliest_ts >= since_ms - {policy.lateness_ms}) IS TRUE AS starts_at_instant",
        )
    )
