"""Queries over the source Kafka log and its broker segment files."""

from pyspark.sql import DataFrame, SparkSession

from coldtrail.operators import digests, log_profile, segments
from coldtrail.operators.evidence import get_reported_partition_sizes
from coldtrail.plans import baseline
from coldtrail.policy import DEFAULT_POLICY, Policy
from coldtrail.sources import trees
from coldtrail.sources.folder import Folder
from coldtrail.sources.tables import PARTITION, Tables
from coldtrail.workspace import resolve_output_folder


def source_baseline(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish a baseline of the log before any changes: record count, bounds and digest per partition and day."""
    return baseline.publish_baseline(
        Tables.in_folder(spark, data_dir), resolve_output_folder(spark, out), policy
    ).days


def baseline_gates(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the validation checks on each topic's baseline."""
    tables = Tables.in_folder(spark, data_dir)
    return baseline.check_baseline(
        tables, resolve_output_folder(spark, out), policy
    ).drop("details")


def bounded_log_scan(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each partition's records between its low and high watermarks, and detect stalled reads."""
    tables = Tables.in_folder(spark, data_dir, checked=True)
    return baseline.write_bounded_scan(tables, resolve_output_folder(spark, out))


def chunked_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a hash tree digest per partition and day, so that a large day can be hashed in parallel."""
    log_df = Tables.in_folder(spark, data_dir).log_records
    return digests.compute_tree_digests(digests.with_day(log_df), [*PARTITION, "day"])


def partition_profile(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Profile each partition: offset gaps, out-of-order timestamps, unexpected formats and schema IDs."""
    return log_profile.partition_profile(
        Tables.in_folder(spark, data_dir).log_records, policy
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the log, with the timestamps before and after each gap."""
    tables = Tables.in_folder(spark, data_dir)
    return log_profile.offset_gaps(
        tables.log_records, log_profile.watermarks(tables.partition_marks)
    )


def late_arrival_profile(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Measure lateness and count day-boundary records per partition, to size the padding of restore windows."""
    return log_profile.late_arrival_profile(
        Tables.in_folder(spark, data_dir).log_records, policy
    )


def offsets_for_time(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Look up offsets by timestamp, for partial backups and time-based consumer group resets."""
    return log_profile.offsets_for_time(
        Tables.in_folder(spark, data_dir).log_records, policy
    )


def key_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each key's partition under the default partitioner, and count the records in other partitions."""
    tables = Tables.in_folder(spark, data_dir)
    return log_profile.key_placement(tables.log_records, tables.topic_catalog)


def broker_segment_inventory(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """List broker segments with sizes and index timestamps, from ``log_dir`` if given or else ``broker_files``."""
    if log_dir is not None:
        return segments.build_segment_inventory(
            trees.broker_files(Folder.at(spark, log_dir), "baseline")
        )
    return segments.build_segment_inventory(
        Tables.in_folder(spark, data_dir).broker_files
    )


def broker_segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record statistics per broker segment, and check its max timestamp against its time index."""
    tables = Tables.in_folder(spark, data_dir)
    stats_df = segments.segment_stats(tables.log_records, tables.broker_files)
    return stats_df.select(
        *segments.SEGMENT_KEY,
        "log_bytes",
        "active",
        *segments.SEGMENT_AGGREGATES,
        "index_max_ts",
        "index_matches"
    )


def broker_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare broker-reported topic sizes with the total size of their segment files."""
    tables = Tables.in_folder(spark, data_dir)
    return segments.check_broker_sizes(
        get_reported_partition_sizes(tables.evidence_files), tables.broker_files
    )
