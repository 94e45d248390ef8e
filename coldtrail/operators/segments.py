"""Parse broker segment file listings and compute per-segment record statistics."""

from pyspark.sql import DataFrame

from coldtrail.functions.binary import hex_to_bigint
from coldtrail.functions.sql import named_columns, string_literal, total
from coldtrail.functions.text import full_match
from coldtrail.operators.offset_sets import offset_bitmask, offset_set
from coldtrail.operators.ordered import (
    Measure,
    as_of_join,
    greatest,
    least,
    with_running_aggregates,
)
from coldtrail.sources.tables import PARTITION, RECORD_KEYS
from coldtrail.workspace import broadcast_if_small

SEGMENT_KEY = [*PARTITION, "base_offset"]

#: Aggregate expressions that compute a segment's statistics from its records.
SEGMENT_AGGREGATES = {
    "records": "count(*)",
    "first_offset": "min(record_offset)",
    "last_offset": "max(record_offset)",
    "min_ts": "min(timestamp_ms)",
    "max_ts": "max(timestamp_ms)",
}

_INDEX_ENTRY_BYTES = 12


def _files(broker_files: DataFrame, extension: str, **columns: str) -> DataFrame:
    """Select and parse paths matching ``TOPIC-PARTITION/BASE.extension``. Topic names may contain dashes and digits."""
    path_pattern = rf"[^/]+-[0-9]+/[0-9]{{20}}\.{extension}"
    dir_name = "substring_index(file_path, '/', 1)"
    partition_no = f"substring_index({dir_name}, '-', -1)"
    key_columns = named_columns(
        topic=f"left({dir_name}, length({dir_name}) - length({partition_no}) - 1)",
        partition_no=f"try_cast({partition_no} AS INT)",
        base_offset="try_cast(left(substring_index(file_path, '/', -1), 20) AS BIGINT)",
    )
    matching_files = broker_files.where(
        f"endswith(file_path, '.{extension}') AND {full_match('file_path', path_pattern)}"
    )
    return matching_files.select(
        "stage", *key_columns, *named_columns(**columns)
    ).dropna(subset=["partition_no", "base_offset"])


def _last_index_timestamp(content_column: str) -> str:
    """Return SQL for the timestamp of the last time index entry, ignoring the broker's preallocated zero padding."""
    entry_hex_digits = 2 * _INDEX_ENTRY_BYTES
    entries_hex = f"hex(substr({content_column}, 1, length({content_column}) - length({content_column}) % {_INDEX_ENTRY_BYTES}))"
    last_nonzero_pos = f"nullif(length(trim(TRAILING '0' FROM {entries_hex})), 0) - 1"
    entry_start = (
        f"int(({last_nonzero_pos}) div {entry_hex_digits}) * {_INDEX_ENTRY_BYTES} + 1"
    )
    return hex_to_bigint(f"hex(substr({content_column}, {entry_start}, 8))")


def filter_by_stage(df: DataFrame, stage: str) -> DataFrame:
    return df.where(f"stage = {string_literal(stage)}")


def list_segment_files(broker_files: DataFrame) -> DataFrame:
    """Return the ``stage``, partition, ``base_offset`` and ``log_bytes`` of every segment."""
    return _files(broker_files, "log", log_bytes="size_bytes")


def build_segment_chain(broker_files: DataFrame) -> DataFrame:
    """Return segments with their ``next_base_offset``, flagging the last one in each partition as ``active``."""
    measures = {"next_base_offset": least("base_offset")}
    chained = with_running_aggregates(
        list_segment_files(broker_files),
        ["stage", *PARTITION],
        "~base_offset",
        **measures,
    )
    return chained.select("*", *named_columns(active="next_base_offset IS NULL"))


def build_segment_inventory(broker_files: DataFrame) -> DataFrame:
    """Return the segment chain with the maximum timestamp from each segment's time index."""
    time_indexes = _files(
        broker_files, "timeindex", index_max_ts=_last_index_timestamp("content")
    )
    return build_segment_chain(broker_files).join(
        time_indexes, ["stage", *SEGMENT_KEY], "left"
    )


def assign_segments(
    records: DataFrame,
    broker_files: DataFrame,
    facts: DataFrame | None = None,
    **earlier: Measure,
) -> DataFrame:
    """Add the ``base_offset`` of each record's baseline segment, or null if its partition has no segments.

    Records below the lowest base offset are assigned to the first segment. The same as-of join can compute the
    ``earlier`` measures over preceding records and over optional ``facts`` rows, effective from their ``start_offset``.
    """
    segments = list_segment_files(filter_by_stage(broker_files, "baseline"))
    boundaries = segments.select(
        *PARTITION, *named_columns(start_offset="base_offset", _base="base_offset")
    ).unionByName(
        segments.groupBy(*PARTITION).agg(
            *named_columns(start_offset="0L", _base="min(base_offset)")
        )
    )
    boundaries = (
        boundaries
        if facts is None
        else boundaries.unionByName(facts, allowMissingColumns=True)
    )
    return as_of_join(
        records,
        "record_offset",
        boundaries,
        "start_offset",
        PARTITION,
        base_offset=greatest("_base"),
        **earlier,
    )


def build_baseline_inventory(broker_files: DataFrame) -> DataFrame:
    return build_segment_inventory(filter_by_stage(broker_files, "baseline")).drop(
        "stage"
    )


def with_segment_stats(inventory: DataFrame, stats: DataFrame) -> DataFrame:
    """Join :data:`SEGMENT_AGGREGATES` results to each segment and flag whether its time index matches ``max_ts``."""
    joined = inventory.join(stats, SEGMENT_KEY, "left").fillna(0, ["records"])
    return joined.select("*", *named_columns(index_matches="index_max_ts <=> max_ts"))


def merge_partial_segment_stats(partial_stats: DataFrame) -> DataFrame:
    """Merge partial :data:`SEGMENT_AGGREGATES` results into one row per segment."""
    merge_exprs = {
        name: f"{aggregate.partition('(')[0]}({name})"
        for name, aggregate in SEGMENT_AGGREGATES.items()
    }
    return partial_stats.groupBy(*SEGMENT_KEY).agg(
        *named_columns(**merge_exprs | {"records": "sum(records)"})
    )


def aggregate_segment_stats(
    assigned_records: DataFrame, broker_files: DataFrame, **extra_aggregates: str
) -> DataFrame:
    """Compute :data:`SEGMENT_AGGREGATES` and ``extra_aggregates`` over the records of every baseline segment."""
    stats = assigned_records.groupBy(*SEGMENT_KEY).agg(
        *named_columns(**SEGMENT_AGGREGATES, **extra_aggregates)
    )
    return with_segment_stats(build_baseline_inventory(broker_files), stats)


def segment_stats(log: DataFrame, broker_files: DataFrame) -> DataFrame:
    """Compute the statistics of :func:`aggregate_segment_stats` from the raw log, which may contain duplicates.

    Records are pre-aggregated map-side into blocks of at most 64 offsets that never cross a segment boundary. Min, max
    and offset bitmasks are unaffected by duplicates, so only the blocks are shuffled and assigned to segments.
    """
    base_offset_bitmaps = offset_set(
        list_segment_files(filter_by_stage(broker_files, "baseline")),
        PARTITION,
        "base_offset",
    )
    base_offset_rank = "bit_count(shiftleft(bits, 63 - int(record_offset & 63)))"
    aggregates = SEGMENT_AGGREGATES | {
        "records": f"bit_count(bit_or({offset_bitmask('record_offset')}))"
    }
    block_stats = (
        log.select(
            *RECORD_KEYS,
            "timestamp_ms",
            *named_columns(word="shiftright(record_offset, 6)"),
        )
        .join(broadcast_if_small(base_offset_bitmaps), [*PARTITION, "word"], "left")
        .groupBy(*PARTITION, "word", *named_columns(bases_passed=base_offset_rank))
        .agg(*named_columns(**aggregates, record_offset="min(record_offset)"))
    )
    stats = merge_partial_segment_stats(assign_segments(block_stats, broker_files))
    return with_segment_stats(build_baseline_inventory(broker_files), stats)


def check_broker_sizes(reported_sizes: DataFrame, broker_files: DataFrame) -> DataFrame:
    """Reconcile broker-reported partition sizes with the total size of the segment files, per run and topic."""
    files_by_topic = list_segment_files(
        filter_by_stage(broker_files, "baseline")
    ).groupBy("topic")
    reported_totals = named_columns(
        reported_partitions="count(DISTINCT partition)", reported_bytes=total("size")
    )
    return (
        reported_sizes.groupBy("run_id", "topic")
        .agg(*reported_totals)
        .join(
            files_by_topic.agg(*named_columns(file_bytes="sum(log_bytes)")),
            "topic",
            "left",
        )
        .fillna(0, ["file_bytes"])
        .select(
            "run_id",
            "topic",
            "reported_partitions",
            "reported_bytes",
            "file_bytes",
            *named_columns(sizes_match="reported_bytes = file_bytes"),
        )
    )


def detect_topic_drift(
    broker_files: DataFrame, partition_marks: DataFrame
) -> DataFrame:
    """Return the segments and watermarks that differ between the baseline and prune gate stages."""
    segment_sizes = list_segment_files(broker_files).select(
        "stage", *SEGMENT_KEY, *named_columns(item="'segment'", value="log_bytes")
    )
    watermark_values = partition_marks.selectExpr(
        "stage",
        *PARTITION,
        "-1L AS base_offset",
        "stack(2, 'low', low_offset, 'high', high_offset) AS (item, value)",
    )
    pivot_exprs = {
        f"{stage}_value": f"max(value) FILTER (WHERE stage = '{stage}')"
        for stage in ("baseline", "gate")
    }
    change_kind = "CASE WHEN baseline_value IS NULL THEN 'added' WHEN gate_value IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        segment_sizes.unionByName(watermark_values)
        .where("stage IN ('baseline', 'gate')")
        .groupBy(*PARTITION, "item", "base_offset")
        .agg(*named_columns(**pivot_exprs))
        .where("NOT baseline_value <=> gate_value")
        .select("*", *named_columns(change_kind=change_kind))
    )
