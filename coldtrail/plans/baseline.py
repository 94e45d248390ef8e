"""Capture and validate a baseline of the source data before any changes are made."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coldtrail.functions.display import format_message
from coldtrail.functions.sql import named_columns
from coldtrail.operators import log_profile, segments
from coldtrail.operators.digest_trees import DigestTree, build_leaves, build_range_nodes
from coldtrail.operators.digests import (
    PARTITION_DAY,
    compute_daily_digests_and_tree,
    with_day,
)
from coldtrail.operators.folds import write_partitioned
from coldtrail.operators.gates import evaluate_gates, verdicts
from coldtrail.operators.log_profile import watermarks
from coldtrail.operators.manifest_checks import explode_live_configs
from coldtrail.plans.outputs import record_gates
from coldtrail.policy import Policy
from coldtrail.sources.folder import Folder
from coldtrail.sources.tables import PARTITION, Tables
from coldtrail.sources.versions import VersionedStore
from coldtrail.workspace import (
    materialize,
    materialize_all,
    run_concurrently,
    write_tables,
)

BASELINE_GATES = (
    "stable_watermarks",
    "count_equals_offsets",
    "contiguous_offsets",
    "create_time_and_wire_format",
    "time_index_matches",
    "segment_counts",
)
OFFSETS_PER_FILE = 262_144


@dataclass(frozen=True)
class Baseline:
    """A stored baseline: daily digests, their digest trees, per-segment statistics and gate results."""

    days: DataFrame
    tree: DigestTree
    segment_stats: DataFrame
    gates: DataFrame

    @classmethod
    def stored_in(cls, folder: Folder) -> "Baseline":
        store = VersionedStore(folder)
        tree = DigestTree(store.read("tree_roots"), store.read("tree_ranges"))
        return cls(
            store.read("days"),
            tree,
            store.read("broker_segment_stats"),
            store.read("gates"),
        )


def open_baseline(spark: SparkSession, path: str | None) -> Baseline | None:
    return None if path is None else Baseline.stored_in(Folder.at(spark, path))


def build_source_digest_tree(log: DataFrame) -> DigestTree:
    """Build reference digest trees from the log. Once retention is lowered, only a stored baseline can provide them."""
    range_nodes = build_range_nodes(
        build_leaves(with_day(log), *PARTITION_DAY), PARTITION_DAY
    )
    return DigestTree.above(materialize(range_nodes), PARTITION_DAY)


def evaluate_baseline_gates(
    tables: Tables, profile: DataFrame, segment_stats: DataFrame
) -> DataFrame:
    """Check that the log did not change during the scan, was read completely, and has the expected formats."""
    watermarks_before = watermarks(tables.partition_marks)
    watermarks_after = watermarks(tables.partition_marks, "scanned").toDF(
        *PARTITION, "low_after", "high_after"
    )
    segment_record_counts = segment_stats.groupBy(*PARTITION).agg(
        *named_columns(in_segments="sum(records)")
    )
    partitions = (
        watermarks_before.join(watermarks_after, PARTITION, "full")
        .join(profile, PARTITION, "full")
        .join(segment_record_counts, PARTITION, "left")
        .fillna(
            0, ["records", "offset_gaps", "non_create_time", "bad_magic", "in_segments"]
        )
    )
    evidence = [
        evaluate_gates(
            partitions,
            "topic",
            format_message(
                "partition %s: watermarks %s..%s, then %s..%s, %s records (%s in segments), %s gaps, "
                "%s without create time, %s without schema id",
                "partition_no",
                "low_offset",
                "high_offset",
                "low_after",
                "high_after",
                "records",
                "in_segments",
                "offset_gaps",
                "non_create_time",
                "bad_magic",
            ),
            stable_watermarks="low_offset <=> low_after AND high_offset <=> high_after",
            count_equals_offsets="records = coalesce(high_offset - low_offset, 0)",
            contiguous_offsets="offset_gaps = 0",
            create_time_and_wire_format="non_create_time + bad_magic = 0",
            segment_counts="in_segments = records",
        ),
        evaluate_gates(
            segment_stats,
            "topic",
            format_message(
                "partition %s, segment %s: index says %s, records say %s",
                "partition_no",
                "base_offset",
                "index_max_ts",
                "max_ts",
            ),
            time_index_matches="active OR index_matches",
        ),
    ]
    return verdicts(
        tables.topic_catalog.select("topic"), "topic", BASELINE_GATES, evidence
    )


def _profile_and_validate(
    tables: Tables, version: Folder, policy: Policy
) -> tuple[DataFrame, DataFrame]:
    """Write the partition profile, segment statistics and gate results. The first two share a sort, so use one pass."""
    records = log_profile.select_profile_records(tables.log_records)
    partial_stats = (
        segments.assign_segments(
            records, tables.broker_files, **log_profile.PRECEDING_RECORD_MEASURES
        )
        .groupBy(*segments.SEGMENT_KEY, "schema_id")
        .agg(
            *named_columns(
                **segments.SEGMENT_AGGREGATES
                | log_profile.build_health_aggregates(policy)
            )
        )
    )
    partial_stats, inventory = materialize_all(
        partial_stats, segments.build_baseline_inventory(tables.broker_files)
    )
    segment_stats = segments.with_segment_stats(
        inventory, segments.merge_partial_segment_stats(partial_stats)
    )
    profile, segment_stats = write_tables(
        version,
        partition_profile=log_profile.merge_partial_profiles(partial_stats, policy),
        broker_segment_stats=segment_stats,
    ).values()
    return segment_stats, record_gates(
        version,
        evaluate_baseline_gates(tables, profile, segment_stats),
        "topic",
        "baseline",
    )


def _write_digests(log: DataFrame, version: Folder) -> tuple[DataFrame, DigestTree]:
    daily_digests, tree = compute_daily_digests_and_tree(log)
    daily_digests, *tree_levels = write_tables(
        version, days=daily_digests, tree_roots=tree.roots, tree_ranges=tree.ranges
    ).values()
    return daily_digests, DigestTree(*tree_levels)


def write_baseline(tables: Tables, version: Folder, policy: Policy) -> Baseline:
    """Write digests, profiles, watermarks, topic settings and gate results into an empty folder."""
    (segment_stats, gates), (daily_digests, tree), *_ = run_concurrently(
        tables.spark,
        lambda: _profile_and_validate(tables, version, policy),
        lambda: _write_digests(tables.log_records, version),
        lambda: version.write("watermarks", watermarks(tables.partition_marks)),
        lambda: version.write(
            "topic_settings", explode_live_configs(tables.topic_catalog)
        ),
    )
    return Baseline(daily_digests, tree, segment_stats, gates)


def publish_baseline(tables: Tables, out: Folder, policy: Policy) -> Baseline:
    """Replace the baseline in ``out``. Readers see the previous version until the new one is complete."""
    with VersionedStore(out).publish() as version:
        return write_baseline(tables, version, policy)


def check_baseline(tables: Tables, out: Folder, policy: Policy) -> DataFrame:
    """Evaluate the baseline gates without computing digests, which avoids shuffling record values."""
    with VersionedStore(out).publish() as version:
        return _profile_and_validate(tables, version, policy)[1]


def write_bounded_scan(tables: Tables, out: Folder) -> DataFrame:
    """Write the deduplicated records within each partition's watermarks and return a scan report."""
    offset_bounds = watermarks(tables.partition_marks)
    records = log_profile.deduplicate_records(
        log_profile.filter_within_watermarks(tables.log_records, offset_bounds)
    )
    with VersionedStore(out).publish() as version:
        report, _ = run_concurrently(
            tables.spark,
            lambda: version.write(
                "report",
                log_profile.summarize_bounded_scan(tables.log_records, offset_bounds),
            ),
            lambda: write_partitioned(
                records,
                version / "records",
                PARTITION,
                "record_offset",
                OFFSETS_PER_FILE,
            ),
        )
    return report
