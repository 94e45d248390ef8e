"""Validate restored topics against the source, matching records on the source offset in their headers.

Most checks need only the output of :func:`extract_record_metadata`, which a job can materialize once and reuse.
"""

from pyspark.sql import DataFrame

from coldtrail.functions.binary import from_little_endian
from coldtrail.functions.encoding import record_hash
from coldtrail.functions.records import (
    CREATE_TIME,
    ORIGINAL_OFFSET,
    ORIGINAL_TIMESTAMP,
    SOURCE_PARTITION,
    has_duplicate_headers,
    header,
    header_equals,
    schema_id,
    source_offset,
)
from coldtrail.functions.sql import MAX_BIGINT, named_columns, total
from coldtrail.functions.times import (
    day_end_ms,
    day_in_window,
    day_start_ms,
    in_window,
    overlaps_window,
    utc_day,
)
from coldtrail.operators.digest_trees import DigestTree, build_range_nodes
from coldtrail.operators.digests import with_day
from coldtrail.operators.hazards import TIMESTAMP_BOUND_COLUMNS, hazards
from coldtrail.operators.object_checks import (
    RECORD_HASH,
    find_mismatched_records,
    hash_source_records,
)
from coldtrail.operators.offset_sets import offset_set
from coldtrail.operators.ordered import (
    last_non_null_measure,
    with_running_aggregates,
    sum_measure,
)
from coldtrail.operators.restoring import WINDOW_COLUMNS, entry_selection_predicate
from coldtrail.policy import Policy
from coldtrail.sources.archive import Archive
from coldtrail.sources.avro import decode_values
from coldtrail.sources.manifests import BACKUP_PARTITION_KEYS, ENTRY_KEYS
from coldtrail.sources.tables import RESTORED_PARTITION_KEYS
from coldtrail.workspace import broadcast_size_expr, broadcast_if_small, materialize

SAMPLE_SIZE = 500
RESTORED_DAY_KEY = [*RESTORED_PARTITION_KEYS, "day"]
TARGET_OFFSET_KEY = [*RESTORED_PARTITION_KEYS, "target_offset"]
HAS_SOURCE_OFFSET = f"(octet_length({header(ORIGINAL_OFFSET)}) <=> 8)"

_IN_EXACT_DAYS = in_window("day", "exact_from", "exact_to")
_TIMESTAMPS_IN_WINDOW_COUNT = (
    f"array_size(filter(stamps, stamp -> {in_window('stamp')}))"
)


def extract_record_metadata(restored_df: DataFrame) -> DataFrame:
    """Reduce restored records to metadata: ``source_offset`` (null if missing), ``record_hash``, schema ID and error flags."""
    metadata_columns = named_columns(
        record_hash=record_hash("source_offset"),
        schema_id=schema_id(),
        doubled_headers=has_duplicate_headers(),
        ts_header_mismatch=f"NOT {header_equals(ORIGINAL_TIMESTAMP, 'timestamp_ms', 8)}",
        partition_mismatch=f"{from_little_endian(header(SOURCE_PARTITION), 4)} != partition_no",
    )
    with_offset_df = restored_df.select(
        "*", *named_columns(source_offset=source_offset())
    )
    return with_offset_df.select(
        *TARGET_OFFSET_KEY,
        "timestamp_ms",
        "timestamp_type",
        "source_offset",
        *metadata_columns,
    )


def record_checks(restore_runs: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Count the records that fail each metadata check, per restored partition."""
    error_flags = ["ts_header_mismatch", "partition_mismatch", "outside_window"]
    records = (
        metadata_df.join(
            broadcast_if_small(restore_runs.select("restore_id", *WINDOW_COLUMNS)),
            "restore_id",
        )
        .select("*", *named_columns(outside_window=f"NOT {in_window('timestamp_ms')}"))
        .select(
            *TARGET_OFFSET_KEY,
            "timestamp_type",
            "source_offset",
            "doubled_headers",
            *error_flags,
        )
        .distinct()
    )
    counters = named_columns(
        records="count(*)",
        non_create_time=f"count_if(timestamp_type != {CREATE_TIME})",
        doubled_headers="count_if(doubled_headers)",
        missing_header="count_if(source_offset IS NULL)",
        not_increasing="count_if(source_offset <= previous_offset)",
        **{
            name: f"count_if(source_offset IS NOT NULL AND {name})"
            for name in error_flags
        },
    )
    lagged_df = with_running_aggregates(
        records,
        RESTORED_PARTITION_KEYS,
        "target_offset",
        previous_offset=last_non_null_measure("source_offset"),
    )
    return lagged_df.groupBy(*RESTORED_PARTITION_KEYS).agg(*counters)


def _join_restores_by_day(
    restore_runs: DataFrame, daily_df: DataFrame, join_key: str, day_predicate: str
) -> DataFrame:
    """Join rows to restore runs on ``join_key``, keeping only runs for which the row's ``day`` satisfies ``day_predicate``."""
    restore_days = (
        daily_df.select(join_key, "day")
        .distinct()
        .join(restore_runs, join_key)
        .where(day_predicate)
    )
    return daily_df.join(restore_days, [join_key, "day"])


def collect_out_of_bounds_timestamps(
    restore_runs: DataFrame, archive: Archive, stored_hazards: DataFrame | None = None
) -> DataFrame:
    """Collect timestamps outside their entry's bounds into ``stamps``, per entry and day, for the restored backups.

    Only these records can be missed by a windowed restore. They are decoded from the archive unless
    ``stored_hazards`` from an earlier verification is provided.
    """
    entries = archive.entries.join(restore_runs, "backup_id", "left_semi")
    hazards_df = with_day(
        hazards(archive, entries) if stored_hazards is None else stored_hazards
    )
    by_entry_day = hazards_df.groupBy(
        *BACKUP_PARTITION_KEYS, *named_columns(start_offset="entry_start"), "day"
    )
    bounds = entries.select(
        *ENTRY_KEYS, *TIMESTAMP_BOUND_COLUMNS, "min_timestamp", "max_timestamp"
    )
    return materialize(
        by_entry_day.agg(*named_columns(stamps="collect_list(timestamp_ms)")).join(
            bounds, ENTRY_KEYS
        )
    )


def predicted_missing(
    restore_runs: DataFrame,
    archive: Archive,
    policy: Policy,
    stored_hazards: DataFrame | None = None,
) -> DataFrame:
    """Count the in-window records whose entry the window does not select, per restore, partition and day."""
    windowed_runs = restore_runs.where(
        "window_start_ms IS NOT NULL OR window_end_ms IS NOT NULL"
    )
    timestamps_df = collect_out_of_bounds_timestamps(
        windowed_runs, archive, stored_hazards
    )
    candidates = _join_restores_by_day(
        windowed_runs,
        timestamps_df,
        "backup_id",
        overlaps_window(day_start_ms(), day_end_ms()),
    )
    missing_count = named_columns(
        predicted_missing=f"sum({_TIMESTAMPS_IN_WINDOW_COUNT})"
    )
    return (
        candidates.where(f"NOT {entry_selection_predicate(policy)}")
        .groupBy(*RESTORED_DAY_KEY)
        .agg(*missing_count)
    )


def compute_padding_recovery(
    restore_runs: DataFrame, archive: Archive, policy: Policy
) -> DataFrame:
    """For each restore with exact days, count the records an unpadded window would miss and how many the padding recovers."""
    exact_runs = restore_runs.where("exact_from IS NOT NULL OR exact_to IS NOT NULL")
    needs_padding = f"NOT {entry_selection_predicate(policy, day_start_ms('exact_from'), day_end_ms('exact_to'))}"
    counts = named_columns(
        needing_pad="sum(array_size(stamps))",
        recovered_by_pad=total(
            _TIMESTAMPS_IN_WINDOW_COUNT, entry_selection_predicate(policy)
        ),
        still_missing="needing_pad - recovered_by_pad",
    )
    missed_df = _join_restores_by_day(
        exact_runs,
        collect_out_of_bounds_timestamps(exact_runs, archive),
        "backup_id",
        _IN_EXACT_DAYS,
    ).where(needs_padding)
    return (
        exact_runs.select("restore_id")
        .join(missed_df.groupBy("restore_id").agg(*counts), "restore_id", "left")
        .fillna(0)
    )


def build_restored_digest_tree(metadata_df: DataFrame) -> DigestTree:
    """Build a digest tree per restored day over the records with a source offset, in target offset order."""
    with_offset_df = with_day(metadata_df.where("source_offset IS NOT NULL"))
    range_nodes = build_range_nodes(
        with_offset_df, RESTORED_DAY_KEY, "source_offset", ["target_offset"]
    )
    return DigestTree.above(materialize(range_nodes), RESTORED_DAY_KEY)


def filter_to_restore_date_range(
    log: DataFrame, restore_runs: DataFrame, restored_df: DataFrame
) -> DataFrame:
    """Filter each topic's records to the date range spanned by its restore windows and restored records.

    The overall bounds are pushed down to the scan as literals, so validating one month does not read a whole year.
    """
    restored_bounds = restored_df.groupBy("restore_id").agg(
        *named_columns(min_ts="min(timestamp_ms)", max_ts="max(timestamp_ms)")
    )
    bound_aggs = named_columns(
        from_ms=f"min(least(coalesce(window_start_ms, {~MAX_BIGINT}L), {day_start_ms(utc_day('min_ts'))}))",
        to_ms=f"max(greatest(coalesce(window_end_ms, {MAX_BIGINT}L), {day_end_ms(utc_day('max_ts'))}))",
    )
    topic_bounds = materialize(
        restore_runs.join(restored_bounds, "restore_id", "left")
        .groupBy("topic")
        .agg(*bound_aggs)
    )
    overall_bounds = topic_bounds.selectExpr(
        broadcast_size_expr(topic_bounds), "nvl(min(from_ms), 0)", "nvl(max(to_ms), 0)"
    )
    broadcast_size, start_ms, end_ms = overall_bounds.collect()[0]
    prefiltered_df = log.where(log["timestamp_ms"].between(start_ms, end_ms)).join(
        broadcast_if_small(topic_bounds, broadcast_size), "topic"
    )
    return prefiltered_df.where("timestamp_ms BETWEEN from_ms AND to_ms")


def compare_daily_roots(
    restore_runs: DataFrame,
    restored_roots: DataFrame,
    source_roots: DataFrame,
    missing_counts: DataFrame,
) -> DataFrame:
    """Compare restored and source root digests per day, and check whether the predicted ``missing_counts`` explain a shortfall.

    A day that the window only partly covers is an ``edge``: it may have fewer records than the source, but never more.
    """
    is_full_day = day_in_window("day")
    source_day_keys = ["topic", "partition_no", "day"]
    status = f"""CASE
        WHEN NOT {is_full_day} THEN if(restored > source_records, 'unexplained', 'edge')
        WHEN digest = restored_digest THEN 'same'
        WHEN source_records - restored = predicted_missing AND predicted_missing > 0 THEN 'explained'
        ELSE 'unexplained' END"""
    count_columns = ["source_records", "restored", "predicted_missing"]
    restored_days = restored_roots.select(
        *RESTORED_DAY_KEY, *named_columns(restored="records", restored_digest="digest")
    )
    return (
        _join_restores_by_day(restore_runs, source_roots, "topic", is_full_day)
        .select(*RESTORED_DAY_KEY)
        .join(restored_days, RESTORED_DAY_KEY, "full")
        .join(missing_counts, RESTORED_DAY_KEY, "left")
        .join(restore_runs, "restore_id")
        .join(
            source_roots.select(
                *source_day_keys, "digest", *named_columns(source_records="records")
            ),
            source_day_keys,
            "left",
        )
        .fillna(0, count_columns)
        .select(
            *RESTORED_DAY_KEY,
            *count_columns,
            *named_columns(
                status=status, must_match=f"{is_full_day} AND {_IN_EXACT_DAYS}"
            ),
        )
    )


def diff_restored_records(
    restore_runs: DataFrame, restored_df: DataFrame, log: DataFrame
) -> DataFrame:
    """Find in-window records that are missing from a restore, and restored records that are extra, modified or duplicated.

    A source record is only joined to the restores whose window overlaps its day.
    """
    candidate_days = (
        with_day(log).select("topic", "day").distinct().join(restore_runs, "topic")
    )
    overlapping_days = candidate_days.where(
        overlaps_window(day_start_ms(), day_end_ms())
    ).select("restore_id", "topic", "day", *WINDOW_COLUMNS)
    restore_days = broadcast_if_small(materialize(overlapping_days))
    source_hashes = hash_source_records(
        with_day(log).join(restore_days, ["topic", "day"], "left_semi"), "day"
    )
    expected_df = source_hashes.join(restore_days, ["topic", "day"]).where(
        in_window("source_ts")
    )
    actual_df = (
        restored_df.where(HAS_SOURCE_OFFSET)
        .join(broadcast_if_small(restore_runs), "restore_id", "left_semi")
        .select("*", *named_columns(record_offset=source_offset()))
        .select(
            *TARGET_OFFSET_KEY, "record_offset", *named_columns(record_hash=RECORD_HASH)
        )
        .distinct()
    )
    return find_mismatched_records(expected_df, actual_df, RESTORED_PARTITION_KEYS)


def sample_evenly(
    restored_df: DataFrame, metadata_df: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Sample up to ``sample_size`` evenly spaced records with a source offset and schema ID from each restored partition.

    Offsets are selected without reading record values. The stride leaves fewer than ``2 * sample_size`` offsets per
    partition, and only those records are fetched and ranked.
    """
    strides = materialize(
        offset_set(metadata_df, RESTORED_PARTITION_KEYS, "target_offset")
        .groupBy(*RESTORED_PARTITION_KEYS)
        .agg(
            *named_columns(
                stride=f"greatest(1, sum(bit_count(bits)) div {sample_size})"
            )
        )
    )
    candidate_offsets = (
        metadata_df.where("source_offset IS NOT NULL")
        .select(*TARGET_OFFSET_KEY)
        .distinct()
    )
    numbered_df = with_running_aggregates(
        candidate_offsets,
        RESTORED_PARTITION_KEYS,
        "target_offset",
        number=sum_measure("1"),
    )
    with_stride_df = numbered_df.join(
        broadcast_if_small(strides), RESTORED_PARTITION_KEYS
    )
    sampled_offsets = with_stride_df.where("number % stride = 0").select(
        *TARGET_OFFSET_KEY
    )
    return (
        restored_df.join(
            broadcast_if_small(materialize(sampled_offsets)),
            TARGET_OFFSET_KEY,
            "left_semi",
        )
        .where(f"{schema_id()} IS NOT NULL")
        .select(*TARGET_OFFSET_KEY, "timestamp_ms", "record_value")
        .distinct()
        .select(
            "*",
            *named_columns(
                rank="row_number() OVER (PARTITION BY restore_id, partition_no ORDER BY target_offset)"
            ),
        )
        .where(f"rank <= {sample_size}")
        .drop("rank")
    )


def decode_sampled_records(
    sample_df: DataFrame, target_schemas: DataFrame
) -> DataFrame:
    """Decode a sample using the target schema registry. A wrong schema causes a decode error or an event time mismatch."""
    decoded_df = decode_values(sample_df, target_schemas, "eventTime BIGINT")
    outcome = (
        "coalesce(decode_error, if(eventTime <=> timestamp_ms, 'ok', 'time_mismatch'))"
    )
    return decoded_df.select(
        *TARGET_OFFSET_KEY,
        "schema_id",
        *named_columns(outcome=outcome, event_time_ms="eventTime"),
    )


def check_schema_resolution(
    metadata_df: DataFrame, registry_comparison: DataFrame
) -> DataFrame:
    """Check that each schema ID in a restore resolves to the same schema in both registries.

    Records without a source offset are ignored.
    """
    return (
        metadata_df.where("source_offset IS NOT NULL AND schema_id IS NOT NULL")
        .transform(offset_set, [*RESTORED_PARTITION_KEYS, "schema_id"], "target_offset")
        .groupBy("restore_id", "schema_id")
        .agg(*named_columns(records="sum(bit_count(bits))"))
        .join(registry_comparison, "schema_id", "left")
        .fillna(False)
        .select(
            "restore_id", "schema_id", "records", "in_source", "in_target", "identical"
        )
    )
