"""Copy validated backups to write-once storage and verify each copy against its manifest anchor.

Sealing only adds files. The manifest is written last, so the next run can resume an interrupted copy.
Locking is left to the object store: point the sealed folder at a bucket with a default retention rule,
then verify the locks against the store's lock listing.
"""

from pyspark.sql import DataFrame

from coldtrail.functions.sql import named_columns, total
from coldtrail.operators import locks
from coldtrail.operators.gates import verdicts
from coldtrail.operators.object_checks import checksums
from coldtrail.plans.outputs import copy_archive, record_gates, write_backup_text_files
from coldtrail.sources.archive import Archive
from coldtrail.sources.folder import Folder
from coldtrail.sources.manifests import (
    ANCHOR_FILE,
    MANIFEST_FILE,
    SNAPSHOT_FILE,
    backup_file_key_expr,
    is_anchored,
)
from coldtrail.sources.versions import VersionedStore
from coldtrail.workspace import materialize


def _get_object_states(
    working: Archive, sealed: Folder, unlocked_objects: DataFrame | None
) -> DataFrame:
    """Return each working object's checksum ``status`` and whether its sealed copy is ``absent`` or ``unlocked``."""
    checksum_results = checksums(working).select(
        "backup_id", "object_key", "status", "actual_bytes"
    )
    states = sealed.with_size(checksum_results, "object_key").select(
        "*", *named_columns(absent="stored_bytes IS NULL")
    )
    if unlocked_objects is None:
        return states.select("*", *named_columns(unlocked="false"))
    return states.join(
        unlocked_objects.select("object_key", *named_columns(unlocked="true")),
        "object_key",
        "left",
    )


def _decide_seal_actions(
    working: Archive, sealed: Folder, states: DataFrame
) -> DataFrame:
    backup_stats = states.groupBy("backup_id").agg(
        *named_columns(
            sound="bool_and(status = 'ok')",
            absent_objects="count_if(absent)",
            absent_bytes=total("actual_bytes", "absent"),
            unlocked_objects="count_if(unlocked AND NOT absent)",
        )
    )
    backups = working.backups.select(
        "backup_id",
        "topic",
        "anchor_sha256",
        *named_columns(
            anchored=is_anchored(), file_key=backup_file_key_expr(MANIFEST_FILE)
        )
    )
    decision_columns = named_columns(
        action="""CASE WHEN (anchored AND sound) IS NOT TRUE THEN 'refused'
                       WHEN stored_bytes IS NOT NULL AND absent_objects = 0 THEN 'skipped' ELSE 'copied' END""",
        copied_objects="if(action = 'copied', absent_objects, 0)",
        copied_bytes="if(action = 'copied', absent_bytes, 0)",
        unlocked_objects="coalesce(unlocked_objects, 0)",
    )
    backups_with_stats = sealed.with_size(backups, "file_key").join(
        backup_stats, "backup_id", "left"
    )
    return backups_with_stats.select(
        "backup_id", "topic", "anchor_sha256", *decision_columns
    )


def _verify_sealed_copies(
    decisions: DataFrame, sealed: Folder, count_records: bool
) -> DataFrame:
    """Rehash the sealed files and add a ``verified`` column, plus ``archived_records`` if ``count_records`` is set."""
    sealed_archive = Archive.in_folder(
        sealed, decisions.where("action != 'refused' AND unlocked_objects = 0")
    )
    if count_records:
        object_stats = materialize(
            sealed_archive.per_object(["actual_sha256", "frame_no"])
        )
        record_counts = object_stats.groupBy("backup_id").agg(
            *named_columns(archived_records="sum(records)")
        )
        decisions = decisions.join(record_counts, "backup_id", "left")
    else:
        object_stats = checksums(sealed_archive)
    checksum_failures = object_stats.where("(actual_sha256 = sha256) IS NOT TRUE")
    valid_backups = sealed_archive.backups.where(is_anchored()).join(
        checksum_failures, "backup_id", "left_anti"
    )
    result = decisions.join(
        valid_backups.select("backup_id", *named_columns(verified="true")),
        "backup_id",
        "left",
    )
    return result.fillna(False, ["verified"])


def import_sealed_archive(source: Archive, sealed: Folder) -> None:
    """Copy an externally sealed archive and its anchors into the sealed folder unchanged, skipping existing files."""
    anchors = write_backup_text_files(
        source.backups.where("manifest IS NOT NULL"), sealed, anchor_sha256=ANCHOR_FILE
    )
    copy_archive(source, sealed).union(anchors).count()


def seal(
    working: Archive,
    sealed: Folder,
    receipts: Folder,
    unlocked_objects: DataFrame | None = None,
    count_records: bool = False,
) -> DataFrame:
    """Seal every backup whose manifest is anchored and whose objects match it. Return one receipt per backup.

    ``unlocked_objects`` lists the ``object_key`` of sealed objects that the store reports as not locked. If
    ``count_records`` is set, the verification pass also decodes the copy and counts its records.
    """
    states = materialize(_get_object_states(working, sealed, unlocked_objects))
    decisions = materialize(_decide_seal_actions(working, sealed, states))
    to_copy = decisions.where("action = 'copied'")
    backups = working.backups.join(to_copy, "backup_id", "left_semi")
    missing = states.where("absent").join(to_copy, "backup_id", "left_semi")
    objects = working.store.copy(
        sealed,
        missing.select(
            "object_key", *named_columns(compressed_size="actual_bytes")
        ).distinct(),
    )
    objects.union(
        write_backup_text_files(
            backups, sealed, group_snapshot=SNAPSHOT_FILE, anchor_sha256=ANCHOR_FILE
        )
    ).count()
    write_backup_text_files(backups, sealed, manifest=MANIFEST_FILE).count()
    with VersionedStore(receipts).publish() as version:
        return version.write(
            "receipts", _verify_sealed_copies(decisions, sealed, count_records)
        )


def check_locks(
    sealed: Archive, out: Folder, mode: str, listing: DataFrame | None = None
) -> DataFrame:
    """Check that each backup's sealed files are all locked in ``mode``, and write their lock status as evidence."""
    with VersionedStore(out).publish() as version:
        lock_status = version.write(
            "locks", locks.get_object_lock_status(sealed, mode, listing)
        )
        evidence = locks.build_lock_evidence(sealed, lock_status, "all_locked")
        backup_verdicts = verdicts(
            sealed.backups.select("backup_id"), "backup_id", ["all_locked"], [evidence]
        )
        record_gates(version, backup_verdicts, "backup_id", "seal_locks")
        return version.write("backups", locks.build_lock_report(sealed, lock_status))
