"""Archive inspection queries. If ``archive_dir`` is set, the archive is read from that folder instead of the tables."""

from pyspark.sql import DataFrame, SparkSession

from coldtrail.operators import hazards, manifest_checks, object_checks
from coldtrail.operators.digests import compute_archive_digests, compute_daily_digests
from coldtrail.operators.log_profile import watermarks
from coldtrail.operators.schemas import registry
from coldtrail.plans import archive_audit, exports, history
from coldtrail.plans.baseline import open_baseline
from coldtrail.policy import DEFAULT_POLICY, Policy
from coldtrail.sources.archive import Archive, load_sealed_archive, working_archive
from coldtrail.sources.tables import Tables
from coldtrail.workspace import resolve_output_folder, run_concurrently


def _open_working_archive(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> Archive:
    return working_archive(Tables.in_folder(spark, data_dir), archive_dir)


def _open_archive_copies(
    spark: SparkSession, data_dir: str, archive_dir: str | None
) -> dict[str, Archive]:
    copies = {"working": _open_working_archive(spark, data_dir, archive_dir)}
    return (
        copies
        if archive_dir
        else copies | {"sealed": Archive.sealed(Tables.in_folder(spark, data_dir))}
    )


def _get_expected_offsets(archive: Archive, tables: Tables) -> DataFrame:
    return manifest_checks.compute_expected_offsets(
        archive.backups, watermarks(tables.partition_marks)
    )


def manifest_load(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Flatten nested manifests into catalog tables and return the table of object entries."""
    catalog_folder = resolve_output_folder(spark, out)
    archive_audit.load_manifests(
        _open_working_archive(spark, data_dir, archive_dir), catalog_folder
    )
    return archive_audit.read_catalog_table(catalog_folder, "entries")


def manifest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each backup's object count, record count, size, compression ratio and throughput."""
    return manifest_checks.summary(Tables.in_folder(spark, data_dir).backup_sets)


def archive_coverage(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Return the offset and timestamp ranges each archive covers, per partition and overall."""
    return manifest_checks.compute_coverage(
        _open_working_archive(spark, data_dir, archive_dir).partitions
    )


def manifest_coverage_check(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Check that each manifest covers a contiguous range from its start offset to the high watermark."""
    archive = _open_working_archive(spark, data_dir, archive_dir)
    tables = Tables.in_folder(spark, data_dir)
    return manifest_checks.check_coverage(
        archive.partitions, _get_expected_offsets(archive, tables)
    )


def manifest_holes(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Find each archive's missing offset ranges and classify them as pruned, recorded gaps or silent data loss."""
    archive = _open_working_archive(spark, data_dir, archive_dir)
    tables = Tables.in_folder(spark, data_dir)
    return manifest_checks.find_missing_offset_ranges(
        archive.partitions, _get_expected_offsets(archive, tables)
    )


def manifest_anchor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect manifests that changed after verification, in both the working and sealed copies."""
    return manifest_checks.check_manifest_anchors(
        Tables.in_folder(spark, data_dir).backup_sets
    )


def topic_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the topic config captured in each backup with the live config."""
    tables = Tables.in_folder(spark, data_dir)
    return manifest_checks.check_topic_configs(tables.backup_sets, tables.topic_catalog)


def start_offsets_check(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check that partial backups requested the correct start offsets and begin at their start timestamp."""
    tables = Tables.in_folder(spark, data_dir)
    watermarks_df = watermarks(tables.partition_marks)
    return manifest_checks.start_offsets_check(
        tables.backup_sets, tables.log_records, watermarks_df, policy
    )


def object_checksum_check(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Verify the checksum of every object in both copies against its manifest, without decoding."""
    return archive_audit.check_checksums(
        _open_archive_copies(spark, data_dir, archive_dir),
        resolve_output_folder(spark, out),
    )


def stray_objects(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Find objects in either copy that no manifest references; they incur storage costs but are never restored."""
    return archive_audit.find_orphaned_objects(
        _open_archive_copies(spark, data_dir, archive_dir)
    )


def object_decode_check(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Decode every object and validate its framing, header, offsets and record metadata headers."""
    return archive_audit.check_decoding(
        _open_working_archive(spark, data_dir, archive_dir),
        resolve_output_folder(spark, out),
    )


def archive_record_scan(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    archive_dir: str | None = None,
    first_offset: int | None = None,
    last_offset: int | None = None,
) -> DataFrame:
    """Read archive objects as a table of records, independently of the tool that wrote them."""
    archive = _open_working_archive(spark, data_dir, archive_dir)
    return archive_audit.scan_records(
        archive, resolve_output_folder(spark, out), first_offset, last_offset
    )


def archive_content_compare(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Compare each archive's decoded content with the source, per partition and day."""
    archive = _open_working_archive(spark, data_dir, archive_dir)
    tables = Tables.in_folder(spark, data_dir)
    archive_digests, source_digests = run_concurrently(
        spark,
        lambda: compute_archive_digests(archive, object_checks.BACKUP_DAY_KEY),
        lambda: compute_daily_digests(tables.log_records),
    )
    return object_checks.compare_daily_digests(
        archive.backups,
        archive_digests,
        source_digests,
        _get_expected_offsets(archive, tables),
    )


def archive_record_diff(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Find the missing, unexpected, modified or duplicate records that caused a content check to fail."""
    log_df = Tables.in_folder(spark, data_dir).log_records
    return object_checks.diff_archived_records(
        _open_working_archive(spark, data_dir, archive_dir), log_df
    )


def time_window_hazards(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Find archived records outside their object's time bounds, which a time-window restore may silently skip."""
    return archive_audit.write_out_of_bounds_records(
        _open_working_archive(spark, data_dir, archive_dir),
        resolve_output_folder(spark, out),
    )


def busiest_hazard_day(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """For each backup, find the day on which an unpadded one-day restore would skip the most late records."""
    return hazards.find_most_affected_day(
        hazards.compute_daily_restore_misses(
            hazards.count_records_by_entry_day(_open_working_archive(spark, data_dir)),
            policy,
        )
    )


def unpadded_window_loss(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report what each one-day restore would miss without padding, and whether the standard padding is enough."""
    return hazards.filter_days_needing_padding(
        hazards.compute_daily_restore_misses(
            hazards.count_records_by_entry_day(_open_working_archive(spark, data_dir)),
            policy,
        )
    )


def manifest_bounds_repair(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Write manifests with each object's actual time bounds, so that time-window restores need no padding."""
    return archive_audit.repair_bounds(
        _open_working_archive(spark, data_dir, archive_dir),
        resolve_output_folder(spark, out),
    )


def archive_to_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Decode the sealed device readings into one typed table that spans schema versions."""
    tables = Tables.in_folder(spark, data_dir)
    output_folder = resolve_output_folder(spark, out)
    exports.load_readings(
        Archive.sealed(tables).main(),
        registry(tables.registry_schemas, "source"),
        output_folder,
    )
    return exports.read_readings_table(output_folder)


def readable_archive_export(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Export one object's first records as redacted JSON to show that sealed archives are readable standalone."""
    tables = Tables.in_folder(spark, data_dir)
    output_folder = resolve_output_folder(spark, out)
    archive = Archive.sealed(tables).main()
    schemas = registry(tables.registry_schemas, "source")
    return exports.export_readable(
        archive, schemas, output_folder, policy.audit_days.start_ms
    ).drop("reading")


def topic_history(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    archive_dir: str | None = None,
    baseline_dir: str | None = None,
) -> DataFrame:
    """After pruning, write each topic's full history from the sealed archive and live log, and verify completeness."""
    tables = Tables.in_folder(spark, data_dir)
    baseline = open_baseline(spark, baseline_dir)
    return history.assemble_history(
        tables,
        load_sealed_archive(tables, archive_dir),
        resolve_output_folder(spark, out),
        baseline,
    )
