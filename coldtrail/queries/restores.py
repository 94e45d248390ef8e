"""Queries for restoring from sealed archives and verifying the results."""

from pyspark.sql import DataFrame, SparkSession

from coldtrail.operators import restore_checks
from coldtrail.operators.restore_checks import extract_record_metadata
from coldtrail.plans import (
    group_resets,
    replay,
    restore,
    restore_requests,
    restore_verification,
)
from coldtrail.plans.baseline import open_baseline
from coldtrail.plans.restore_verification import RestoreSource
from coldtrail.policy import DEFAULT_POLICY, Policy
from coldtrail.sources.archive import Archive, Copies, load_sealed_archive
from coldtrail.sources.folder import Folder
from coldtrail.sources.kafka import KafkaCluster
from coldtrail.sources.tables import Tables
from coldtrail.sources.versions import VersionedStore
from coldtrail.workspace import resolve_output_folder


def _load_sealed_archive(
    spark: SparkSession, data_dir: str, archive_dir: str | None
) -> Archive:
    return load_sealed_archive(Tables.in_folder(spark, data_dir), archive_dir).main()


def _load_archive_copies(tables: Tables, archive_dir: str | None) -> Copies:
    """Load both copies from the tables, or use ``archive_dir`` both to restore and to explain missing records."""
    return (
        Copies.of(tables)
        if archive_dir is None
        else Copies(*[load_sealed_archive(tables, archive_dir)] * 2)
    )


def restore_plan(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    archive_dir: str | None = None,
) -> DataFrame:
    """Plan an audit restore without running it: report what to fetch and whether write batches fit the size limit."""
    return restore.plan_audit_restore(
        _load_sealed_archive(spark, data_dir, archive_dir),
        resolve_output_folder(spark, out),
        policy,
    )


def audit_restore(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    archive_dir: str | None = None,
) -> DataFrame:
    """Restore a month of historical data into new topics, padding the window to include late records."""
    return restore.audit_restore(
        _load_sealed_archive(spark, data_dir, archive_dir),
        resolve_output_folder(spark, out),
        policy,
    )


def as_at_restore(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    archive_dir: str | None = None,
) -> DataFrame:
    """Run a point-in-time restore of a month and report the records missed because of the manifest's time bounds."""
    return restore.as_at_restore(
        _load_sealed_archive(spark, data_dir, archive_dir),
        resolve_output_folder(spark, out),
        policy,
    )


def full_restore(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    archive_dir: str | None = None,
) -> DataFrame:
    """Restore entire backups into new topics and migrate the consumer group offsets."""
    return restore.full_restore(
        _load_sealed_archive(spark, data_dir, archive_dir),
        resolve_output_folder(spark, out),
        policy,
    )


def restore_request_run(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    archive_dir: str | None = None,
    baseline_dir: str | None = None,
) -> DataFrame:
    """Process each restore request: check the manifest anchor, objects, schemas and batch sizes, restore and verify."""
    tables = Tables.in_folder(spark, data_dir)
    baseline = open_baseline(spark, baseline_dir)
    copies = _load_archive_copies(tables, archive_dir)
    return restore_requests.process_restore_requests(
        tables, copies, resolve_output_folder(spark, out), policy, baseline
    )


def live_cluster_restore(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    bootstrap_servers: str | None = None,
    bytes_per_second: int = replay.DEFAULT_BYTES_PER_SECOND,
    archive_dir: str | None = None,
) -> DataFrame:
    """Prepare a rate-limited replay into Kafka; if ``bootstrap_servers`` is set, run it and reset consumer groups."""
    archive = _load_sealed_archive(spark, data_dir, archive_dir)
    output_folder = resolve_output_folder(spark, out)
    if bootstrap_servers is None:
        return replay.replay(
            archive, output_folder, policy, bytes_per_second=bytes_per_second
        )
    cluster = KafkaCluster(
        spark, bootstrap_servers, max_message_bytes=policy.max_message_bytes
    )
    with cluster.groups() as groups:
        return replay.replay(
            archive, output_folder, policy, cluster, bytes_per_second, groups=groups
        )


def restore_drill(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    baseline_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Restore each topic's oldest, middle and newest day, and compare them with the source."""
    tables = Tables.in_folder(spark, data_dir)
    baseline = open_baseline(spark, baseline_dir)
    archive = _load_sealed_archive(spark, data_dir, archive_dir)
    return restore.restore_drill(
        archive, tables, resolve_output_folder(spark, out), policy, baseline
    )


def verify_restore(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    baseline_dir: str | None = None,
    archive_dir: str | None = None,
    restore_dir: str | None = None,
    verification_dir: str | None = None,
) -> DataFrame:
    """Verify that each restored topic matches the source data, using the log or a stored baseline."""
    tables = Tables.in_folder(spark, data_dir)
    hazards_df = None
    if restore_dir is not None:
        tables = restore_verification.with_target_restores(
            tables, Folder.at(spark, restore_dir), policy
        )
    if verification_dir is not None:
        hazards_df = VersionedStore(Folder.at(spark, verification_dir)).read(
            "time_window_hazards"
        )
    restore_source = RestoreSource(
        _load_archive_copies(tables, archive_dir).working,
        policy,
        open_baseline(spark, baseline_dir),
        hazards_df,
    )
    results_df = restore_verification.verify_restores(
        tables, resolve_output_folder(spark, out), restore_source
    ).drop("details")
    if restore_dir is None:
        return results_df
    return tables.restore_runs.select("restore_id", "target_topic").join(
        results_df, "restore_id"
    )


def restore_record_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each restored record's metadata: source offset, timestamp and whether it is in the restore window."""
    tables = Tables.in_folder(spark, data_dir)
    return restore_checks.record_checks(
        tables.restore_runs, extract_record_metadata(tables.restored_records)
    )


def restore_day_compare(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare restored topics with the source per day, and report the cause of any missing records."""
    tables = Tables.in_folder(spark, data_dir)
    expected = restore_verification.Expectation.of(
        tables, RestoreSource(Archive.working(tables), policy)
    )
    restored_digests = restore_checks.build_restored_digest_tree(
        extract_record_metadata(tables.restored_records)
    )
    return restore_verification.compare_days(tables, restored_digests, expected)


def restore_record_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing, unexpected, modified or duplicate records that caused a daily comparison to fail."""
    tables = Tables.in_folder(spark, data_dir)
    return restore_checks.diff_restored_records(
        tables.restore_runs, tables.restored_records, tables.log_records
    )


def restore_pad_recovery(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the records in each restore's requested days that would have been missed without window padding."""
    tables = Tables.in_folder(spark, data_dir)
    return restore_checks.compute_padding_recovery(
        tables.restore_runs, Archive.working(tables), policy
    )


def restore_sample_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode an evenly spaced sample of each restored partition using the restore schema registry."""
    tables = Tables.in_folder(spark, data_dir)
    return restore_verification.decode_sample(
        tables, extract_record_metadata(tables.restored_records)
    )


def group_offset_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that a consumer group migrated by a restore resumes at the record where it stopped."""
    tables = Tables.in_folder(spark, data_dir)
    return restore_verification.map_group_offsets(
        tables, extract_record_metadata(tables.restored_records), tables.backup_sets
    )


def group_reset_check(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Verify that every consumer group of a restored backup was reset, and count records it would skip or reprocess."""
    return group_resets.check_resets(
        Tables.in_folder(spark, data_dir), resolve_output_folder(spark, out)
    )


def group_offset_translation(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Translate all groups' live offsets to restored topic offsets, to repoint consumers after a rollback."""
    tables = Tables.in_folder(spark, data_dir)
    return restore_verification.translate_group_offsets(
        tables, resolve_output_folder(spark, out)
    )
