"""Jobs that catalog, inspect and repair stored archives."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from coldtrail.functions.sql import named_columns, string_literal
from coldtrail.operators import hazards, object_checks
from coldtrail.operators.manifest_edits import with_true_bounds
from coldtrail.sources import manifests
from coldtrail.sources.archive import Archive
from coldtrail.sources.folder import Folder
from coldtrail.sources.manifests import ENTRY_KEYS
from coldtrail.sources.versions import VersionedStore
from coldtrail.workspace import materialize, write_tables

CATALOG_ENTRY_COLUMNS = [
    *ENTRY_KEYS,
    "end_offset",
    "object_key",
    "start_timestamp",
    "end_timestamp",
    "record_count",
    "uncompressed_size",
    "compressed_size",
    "sha256",
    "uploaded_at",
]


def load_manifests(archive: Archive, catalog: Folder) -> None:
    """Load manifests into flat catalog tables. Reloading a backup replaces only that backup's rows."""
    archive = archive.parsed()
    invalid_listings = archive.listings.where("NOT valid")
    with VersionedStore(catalog).publish(whole=False) as version:
        write_tables(
            version,
            backups=archive.listings.select(
                "backup_id", "topic", "valid", "listing.original_partition_count"
            ),
            entries=archive.entries.select(*CATALOG_ENTRY_COLUMNS),
            gaps=manifests.explode_recorded_ranges(archive.partitions, "gaps"),
            pruned=manifests.explode_recorded_ranges(archive.partitions, "pruned"),
            settings=manifests.explode_topic_configs(archive.listings),
            quarantine=archive.backups.join(
                invalid_listings, "backup_id", "left_semi"
            ).select("backup_id", "manifest"),
        )


def read_catalog_table(catalog: Folder, table_name: str) -> DataFrame:
    """Read a table written by :func:`load_manifests`, using the latest load of each backup."""
    return VersionedStore(catalog).read_by_key(
        table_name, ["backup_id"], claims="backups"
    )


def _run_check_on_copies(
    copies: dict[str, Archive], check: Callable[[Archive], DataFrame]
) -> DataFrame:
    results = (
        check(archive).select(*named_columns(bucket_name=string_literal(name)), "*")
        for name, archive in copies.items()
    )
    return reduce(DataFrame.unionByName, results)


def find_orphaned_objects(copies: dict[str, Archive]) -> DataFrame:
    return _run_check_on_copies(copies, object_checks.stray_objects)


def check_checksums(copies: dict[str, Archive], out: Folder) -> DataFrame:
    """Verify each copy's object checksums against its manifests, and write the results and a list of orphaned objects."""
    results = _run_check_on_copies(copies, object_checks.checksums)
    results = results.select(
        "backup_id",
        "bucket_name",
        "object_key",
        "actual_bytes",
        "actual_sha256",
        "status",
    )
    with VersionedStore(out).publish() as version:
        return write_tables(
            version, checksums=results, stray_objects=find_orphaned_objects(copies)
        )["checksums"]


def check_decoding(archive: Archive, out: Folder) -> DataFrame:
    """Decode every object and write a per-object report and per-partition totals."""
    with VersionedStore(out).publish() as version:
        report = version.write(
            "objects",
            object_checks.build_decode_report(object_checks.inspect_objects(archive)),
        )
        version.write("partitions", object_checks.aggregate_decode_counters(report))
    return report


def scan_records(
    archive: Archive,
    out: Folder,
    first_offset: int | None = None,
    last_offset: int | None = None,
) -> DataFrame:
    """List the archived records in an offset range, and quarantine unreadable objects.

    Objects outside the range are not opened. For keys, values and headers use :meth:`Archive.records`.
    """
    entries = archive.entries.where(
        object_checks.overlaps_offset_range(
            "start_offset", "end_offset", first_offset, last_offset
        )
    )
    with VersionedStore(out).publish() as version:
        frames = version.write(
            "frames", object_checks.describe_records(archive, entries)
        )
        version.write(
            "quarantine", object_checks.find_unusable_objects(entries, frames)
        )
    in_range = object_checks.overlaps_offset_range(
        "record_offset", "record_offset", first_offset, last_offset
    )
    records = frames.where(f"frame_no IS NOT NULL AND {in_range}")
    return records.drop("status").withColumnRenamed("start_offset", "entry_start")


def write_out_of_bounds_records(archive: Archive, out: Folder) -> DataFrame:
    with VersionedStore(out).publish() as version:
        return version.write("time_window_hazards", hazards.hazards(archive))


def repair_bounds(archive: Archive, out: Folder) -> DataFrame:
    """Write manifest copies with corrected timestamp bounds, record their hashes, and compare with the originals."""
    with VersionedStore(out).publish() as version:
        actual_bounds = materialize(hazards.compute_actual_bounds(archive))
        version.write(
            "anchors", with_true_bounds(archive.backups, actual_bounds).write(version)
        )
        repaired_archive = Archive.in_folder(
            version, archive.backups.select("backup_id", "topic")
        )
    stored_bounds = repaired_archive.entries.select(
        *ENTRY_KEYS, *named_columns(min_ts="min_timestamp", max_ts="max_timestamp")
    )
    known_bounds = stored_bounds.join(
        actual_bounds.where("min_ts IS NOT NULL"), ENTRY_KEYS, "left_semi"
    )
    status = """CASE WHEN min_ts IS NULL THEN 'unknown'
                     WHEN min_ts = start_timestamp AND max_ts = end_timestamp THEN 'exact' ELSE 'repaired' END"""
    comparison = actual_bounds.drop("min_ts", "max_ts").join(
        known_bounds, ENTRY_KEYS, "left"
    )
    return comparison.select(
        *ENTRY_KEYS,
        *hazards.TIMESTAMP_BOUND_COLUMNS,
        "min_ts",
        "max_ts",
        *named_columns(status=status),
        "outside_records",
    )
