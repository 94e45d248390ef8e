"""Archive topics as size-rolled, compressed objects with a manifest."""

from pyspark.sql import DataFrame

from coldtrail.functions.display import format_message
from coldtrail.functions.sql import named_columns
from coldtrail.operators import archiving
from coldtrail.operators.consumers import positions
from coldtrail.operators.digests import (
    compute_archive_digests,
    compare_digests,
    compute_daily_digests,
    with_day,
)
from coldtrail.operators.gates import evaluate_gates, verdicts
from coldtrail.operators.log_profile import (
    start_offsets,
    watermarks,
    filter_within_watermarks,
)
from coldtrail.plans.outputs import record_anchors, record_gates
from coldtrail.policy import Policy
from coldtrail.sources.archive import Archive
from coldtrail.sources.folder import Folder
from coldtrail.sources.tables import PARTITION, Tables
from coldtrail.sources.versions import VersionedStore
from coldtrail.workspace import run_concurrently


def select_snapshot_records(
    tables: Tables, offset_bounds: DataFrame | None = None
) -> DataFrame:
    """Return catalog topic records within ``offset_bounds`` (default: baseline watermarks), with object size limits."""
    offset_bounds = (
        watermarks(tables.partition_marks) if offset_bounds is None else offset_bounds
    )
    return filter_within_watermarks(
        tables.log_records,
        offset_bounds.join(archiving.object_limits(tables.topic_catalog), "topic"),
    )


def write_backup(
    tables: Tables,
    folder: Folder,
    policy: Policy,
    offset_bounds: DataFrame | None = None,
) -> Archive:
    """Back up every catalog topic within ``offset_bounds`` to an empty folder and return the archive.

    Objects are written first, then manifests, then anchors (manifest hashes), so an interrupted run cannot be
    mistaken for a complete backup.
    """
    if folder.names():
        raise FileExistsError(f"the backup folder {folder.uri} is not empty")
    catalog = tables.topic_catalog
    offset_bounds = (
        watermarks(tables.partition_marks) if offset_bounds is None else offset_bounds
    )
    records = select_snapshot_records(tables, offset_bounds)
    objects, _ = run_concurrently(
        tables.spark,
        lambda: folder.write(
            "objects",
            archiving.pack_objects(records, archiving.plan_objects(records), folder),
        ),
        archiving.write_group_snapshots(
            catalog, positions(tables.group_commits), folder
        ).count,
    )
    entries = offset_bounds.join(objects, PARTITION, "left").select(
        "*", *named_columns(uploaded_at=f"{policy.now_ms}L")
    )
    anchors = archiving.write_manifests(
        archiving.captured_topics(catalog), entries, folder, policy.now_ms
    )
    return Archive.in_folder(folder, record_anchors(folder, anchors))


def open_backup(folder: Folder, topics: DataFrame | None = None) -> Archive:
    """Open an archive written by :func:`write_backup`, optionally filtered to ``topics``."""
    anchors = folder.read("anchors")
    return Archive.in_folder(
        folder,
        anchors if topics is None else anchors.join(topics, "topic", "left_semi"),
    )


def describe_objects(archive: Archive) -> DataFrame:
    """Decode each stored object and return its actual offset and timestamp ranges, record count, sizes and hashes."""
    fingerprint_columns = [
        "payload_bytes",
        "payload_sha256",
        "actual_bytes",
        "actual_sha256",
    ]
    object_stats = archive.per_object(
        [*fingerprint_columns, "frame_no", "record_offset", "timestamp_ms"],
        first_offset="min(record_offset)",
        last_offset="max(record_offset)",
        min_ts="min(timestamp_ms)",
        max_ts="max(timestamp_ms)",
    )
    return object_stats.select(
        *PARTITION,
        *named_columns(start_offset="first_offset", end_offset="last_offset"),
        "records",
        "min_ts",
        "max_ts",
        "payload_bytes",
        "payload_sha256",
        *named_columns(object_bytes="actual_bytes", object_sha256="actual_sha256"),
    )


def _validate_covered_days(
    tables: Tables, archive: Archive, offset_bounds: DataFrame
) -> DataFrame:
    """Compare archive and source digests for the days that fall entirely within ``offset_bounds``."""
    day_key = [*PARTITION, "day"]
    covered_days = (
        with_day(tables.log_records)
        .groupBy(*day_key)
        .agg(
            *named_columns(
                first_offset="min(record_offset)", last_offset="max(record_offset)"
            )
        )
        .join(offset_bounds, PARTITION)
        .where("first_offset >= low_offset AND last_offset < high_offset")
    )
    source_digests = compute_daily_digests(
        filter_within_watermarks(tables.log_records, offset_bounds)
    )
    archive_digests = compute_archive_digests(archive, day_key)
    comparison = compare_digests(source_digests, archive_digests, day_key).join(
        covered_days, day_key, "left_semi"
    )
    evidence = evaluate_gates(
        comparison,
        "topic",
        format_message("partition %s differs on %s", "partition_no", "day"),
        days_match="same",
    )
    return verdicts(
        tables.topic_catalog.select("topic"), "topic", ["days_match"], [evidence]
    )


def backup_since(tables: Tables, out: Folder, policy: Policy) -> DataFrame:
    """Back up each partition from its first record at or after ``policy.instant_ms`` and return a summary.

    Records are selected by offset, so late-arriving records with earlier timestamps are included.
    """
    since_ms = policy.instant_ms
    baseline_watermarks = watermarks(tables.partition_marks).join(
        tables.topic_catalog, "topic", "left_semi"
    )
    first_offsets = start_offsets(
        filter_within_watermarks(tables.log_records, baseline_watermarks), since_ms
    )
    with VersionedStore(out).publish() as version:
        partition_starts = baseline_watermarks.join(
            first_offsets, PARTITION, "left"
        ).select("*", *named_columns(since_ms=f"{since_ms}L"))
        partition_starts = version.write("start_offsets", partition_starts)
        offset_bounds = partition_starts.dropna().select(
            *PARTITION, *named_columns(low_offset="start_offset"), "high_offset"
        )
        archive = write_backup(tables, version / "archive", policy, offset_bounds)
        is_before_start = f"timestamp_ms < {since_ms}"
        partition_digests, *_ = run_concurrently(
            tables.spark,
            lambda: version.write(
                "partitions",
                compute_archive_digests(
                    archive, PARTITION, records_before_instant=is_before_start
                ),
            ),
            lambda: record_gates(
                version,
                _validate_covered_days(tables, archive, offset_bounds),
                "topic",
                "backup_since",
            ),
            lambda: version.write(
                "without_start",
                partition_starts.where("start_offset IS NULL").select(*PARTITION),
            ),
        )
    return partition_digests.selectExpr(
        *PARTITION,
        "first_offset AS start_offset",
        "last_offset",
        "records",
        "records_before_instant",
        "min_ts",
        f"min_ts >= {since_ms - policy.lateness_ms} AS starts_at_instant",
        "digest",
    )
