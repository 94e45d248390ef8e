"""Check that retention locks cover every object in a backup's sealed folder, and report what is still deletable."""

from pyspark.sql import DataFrame

from coldtrail.functions.display import format_message
from coldtrail.functions.sql import named_columns, string_literal, total
from coldtrail.operators.gates import evaluate_gates
from coldtrail.sources.archive import Archive
from coldtrail.sources.manifests import KEY_PREFIX


def get_object_lock_status(
    sealed_archive: Archive, lock_mode: str, listing_df: DataFrame | None = None
) -> DataFrame:
    """List all objects in each backup's folder, even unreferenced ones, and flag those ``locked`` in ``lock_mode``.

    If provided, ``listing_df`` (``object_key``, ``lock_mode``) overrides the lock modes reported by the store. Objects
    that it omits or lists with conflicting modes are treated as unlocked.
    """
    objects_df = sealed_archive.store.everything()
    if listing_df is not None:
        consistent_mode_expr = "if(count(lock_mode) = count(*) AND min(lock_mode) = max(lock_mode), min(lock_mode), NULL)"
        lock_modes_df = listing_df.groupBy("object_key").agg(
            *named_columns(lock_mode=consistent_mode_expr)
        )
        objects_df = objects_df.drop("lock_mode").join(
            lock_modes_df, "object_key", "left"
        )
    # Backup IDs can contain slashes, so match each object key on all of its parent prefixes.
    prefixes_expr = "explode(transform(sequence(1, size(parts) - 1), depth -> array_join(slice(parts, 1, depth), '/')))"
    return (
        objects_df.where(f"startswith(object_key, '{KEY_PREFIX}')")
        .select(
            "*",
            *named_columns(
                parts=f"split(substr(object_key, {len(KEY_PREFIX) + 1}), '/')"
            ),
        )
        .where("size(parts) > 1")
        .select(
            *named_columns(backup_id=prefixes_expr),
            *objects_df.columns,
            *named_columns(locked=f"lock_mode <=> {string_literal(lock_mode)}"),
        )
        .join(sealed_archive.backups, "backup_id", "left_semi")
    )


def build_lock_report(sealed_archive: Archive, locks_df: DataFrame) -> DataFrame:
    """Summarize :func:`get_object_lock_status` per backup and count the records in missing or unlocked objects."""
    object_aggs = named_columns(
        objects="count(*)",
        locked="count_if(locked)",
        exposed_bytes=total("stored_bytes", "NOT locked"),
    )
    exposed_records_expr = total("record_count", "locked IS NOT TRUE")
    entry_aggs = named_columns(
        missing_objects="count_if(locked IS NULL)", exposed_records=exposed_records_expr
    )
    entries_df = sealed_archive.entries.join(
        locks_df, ["backup_id", "object_key"], "left"
    )
    return (
        sealed_archive.backups.select("backup_id")
        .join(locks_df.groupBy("backup_id").agg(*object_aggs), "backup_id", "left")
        .join(entries_df.groupBy("backup_id").agg(*entry_aggs), "backup_id", "left")
        .fillna(0)
        .select("*", *named_columns(all_locked="objects > 0 AND locked = objects"))
    )


def build_lock_evidence(
    sealed_archive: Archive, locks_df: DataFrame, gate: str
) -> DataFrame:
    """Build evidence for a gate that requires each backup's folder to be non-empty and fully locked."""
    empty_backups_df = sealed_archive.backups.join(locks_df, "backup_id", "left_anti")
    violation_expr = format_message(
        "%s is %s", "object_key", "coalesce('locked as ' || lock_mode, 'not locked')"
    )
    return evaluate_gates(
        locks_df, "backup_id", violation_expr, **{gate: "locked"}
    ).union(
        evaluate_gates(
            empty_backups_df,
            "backup_id",
            "'the sealed folder is empty'",
            **{gate: "false"},
        )
    )
