"""Apply retention to an archive. The prune plan is always written, but only applied when ``execute`` is set.

The input archive is never modified. Pruning runs on a copy, which can then be swapped in.
"""

from pyspark.sql import DataFrame

from coldtrail.functions.display import format_message
from coldtrail.functions.sql import named_columns
from coldtrail.operators import archive_retention
from coldtrail.operators.archive_retention import IS_PRUNED, pruned_ranges
from coldtrail.operators.gates import evaluate_gates, verdicts
from coldtrail.operators.manifest_checks import find_missing_offset_ranges
from coldtrail.operators.manifest_edits import without_pruned
from coldtrail.plans.outputs import copy_archive, record_gates
from coldtrail.policy import Policy
from coldtrail.sources.archive import Archive
from coldtrail.sources.folder import Folder
from coldtrail.sources.manifests import (
    BACKUP_PARTITION_KEYS,
    ENTRY_KEYS,
    get_referenced_object_keys,
)
from coldtrail.sources.versions import VersionedStore
from coldtrail.workspace import materialize


def _validate_offset_coverage(plan: DataFrame, pruned_archive: Archive) -> DataFrame:
    """Check that every offset covered before pruning is still covered by an entry or is recorded as missing."""
    expected_ranges = plan.select(
        *BACKUP_PARTITION_KEYS,
        *named_columns(expected_first="start_offset", expected_last="end_offset"),
    )
    evidence = evaluate_gates(
        find_missing_offset_ranges(pruned_archive.partitions, expected_ranges),
        "backup_id",
        format_message(
            "partition %s lost %s..%s", "partition_no", "hole_start", "hole_end"
        ),
        no_new_holes="cause != 'unexplained'",
    )
    return verdicts(
        pruned_archive.backups.select("backup_id"),
        "backup_id",
        ["no_new_holes"],
        [evidence],
    )


def _prune_copy(
    archive: Archive,
    plan: DataFrame,
    ranges: DataFrame,
    out: Folder,
    **prune_metadata: str,
) -> None:
    """Prune a copy of the archive, rewriting and validating manifests first so none references a deleted object."""
    with VersionedStore(out).publish() as version:
        copy_folder = version / "archive"
        copied_objects = materialize(copy_archive(archive, copy_folder))
        affected_backups = archive.backups.join(ranges, "backup_id", "left_semi")
        version.write(
            "anchors",
            without_pruned(
                affected_backups, plan.where(IS_PRUNED), ranges, **prune_metadata
            ).write(copy_folder),
        )
        pruned_archive = Archive.in_folder(
            copy_folder, archive.backups.select("backup_id", "topic")
        )
        valid_backups = record_gates(
            version,
            _validate_offset_coverage(plan, pruned_archive),
            "backup_id",
            "archive_prune",
        ).where("passed")
        pruned_entries = plan.where(IS_PRUNED).join(
            valid_backups, "backup_id", "left_semi"
        )
        unreferenced_objects = pruned_entries.join(
            get_referenced_object_keys(pruned_archive.backups),
            "object_key",
            "left_anti",
        )
        copy_folder.unstore(
            copied_objects.join(unreferenced_objects, "object_key", "left_semi"),
            "object_key",
        )


def _write_prune_plan(
    plan: DataFrame, out: Folder, *backup_columns: str
) -> tuple[DataFrame, DataFrame]:
    with VersionedStore(out).publish() as version:
        plan = version.write("entries", plan)
        return plan, version.write("ranges", pruned_ranges(plan, *backup_columns))


def prune_by_size(
    archive: Archive,
    out: Folder,
    policy: Policy,
    cap_bytes: int | None = None,
    keep_newest: int = 0,
    execute: bool = False,
) -> DataFrame:
    """Prune each backup's oldest objects to fit ``cap_bytes`` (default: half its size); return the pruned ranges."""
    plan = archive_retention.plan_by_size(archive.entries, cap_bytes, keep_newest)
    plan, ranges = _write_prune_plan(plan, out / "plan", "cap_bytes", "bytes_after")
    if execute:
        _prune_copy(
            archive,
            plan,
            ranges,
            out / "pruned",
            reason="'size'",
            pruned_at=f"{policy.now_ms}L",
        )
    return ranges


def prune_by_age(
    archive: Archive,
    out: Folder,
    policy: Policy,
    max_age_days: int = 30,
    before_ms: int | None = None,
    keep_newest: int = 1,
    execute: bool = False,
) -> DataFrame:
    """Prune objects older than ``max_age_days``, or ``before_ms`` if given; return each entry's retention decision."""
    cutoff_ms = policy.days_ago(max_age_days) if before_ms is None else before_ms
    plan, ranges = _write_prune_plan(
        archive_retention.plan_by_age(archive.entries, cutoff_ms, keep_newest),
        out / "plan",
    )
    if execute:
        prune_metadata = {
            "reason": "'age'",
            "pruned_at": f"{policy.now_ms}L",
            "cutoff_timestamp": f"{cutoff_ms}L",
        }
        _prune_copy(archive, plan, ranges, out / "pruned", **prune_metadata)
    return plan.select(
        *ENTRY_KEYS, "end_offset", "age_ts", "age_basis", "fate", "compressed_bytes"
    )
