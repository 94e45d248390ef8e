"""Restore archived records into new topics.

A target is a folder of restored topics. Each restore adds a version containing the tables ``topics``
(window and settings), ``records`` and ``skipped``. The version becomes visible only after all of them are written.
"""

import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from coldtrail.functions.display import format_message
from coldtrail.functions.encoding import record_sha256
from coldtrail.functions.sql import named_columns
from coldtrail.functions.times import day_end_ms, day_start_ms, in_window
from coldtrail.operators import restoring
from coldtrail.operators.digests import (
    compare_digests,
    compute_record_digests,
    with_day,
)
from coldtrail.operators.gates import evaluate_gates, verdicts
from coldtrail.operators.object_checks import find_unusable_objects
from coldtrail.operators.offset_sets import merged
from coldtrail.operators.restoring import TARGET_ENTRY_KEY, TARGET_PARTITION_KEY
from coldtrail.plans.baseline import Baseline
from coldtrail.plans.outputs import record_gates
from coldtrail.policy import Policy, TimeWindow
from coldtrail.sources.archive import Archive
from coldtrail.sources.folder import Folder
from coldtrail.sources.tables import PARTITION, Tables
from coldtrail.sources.versions import VersionedStore
from coldtrail.workspace import (
    broadcast_if_small,
    materialize,
    run_concurrently,
    write_tables,
)

TARGET_DAY_KEY = [*TARGET_PARTITION_KEY, "day"]


@dataclass(frozen=True)
class RestoreResult:
    """The output of one restore. ``entries`` lists all candidate entries; ``index`` summarizes each object's decoded records."""

    entries: DataFrame
    records: DataFrame
    index: DataFrame
    skipped: DataFrame

    @property
    def offsets(self) -> DataFrame:
        """The set of restored source offsets."""
        return merged(self.index, TARGET_PARTITION_KEY)

    def digests(self, keys: list[str]) -> DataFrame:
        return compute_record_digests(with_day(self.records), keys, "source_offset")


def read_restored_table(target: Folder, table_name: str = "records") -> DataFrame:
    """Read a table from a target, using the latest restore of each topic."""
    return VersionedStore(target).read_by_key(
        table_name, ["target_topic"], claims="topics"
    )


def raise_if_topics_exist(
    target: Folder, requests: DataFrame, replacing_job: str | None = None
) -> None:
    """Raise if a requested topic exists, unless ``replacing_job`` created it. A restore never appends."""
    if VersionedStore(target).latest() is None:
        return
    existing = read_restored_table(target, "topics")
    existing = (
        existing
        if replacing_job is None
        else existing.where(existing["job"] != replacing_job)
    )
    if conflict := existing.join(requests, "target_topic", "left_semi").first():
        raise FileExistsError(
            f"topic {conflict.target_topic} already exists in {target.uri}"
        )


def write_restore(
    archive: Archive, requests: DataFrame, version: Folder, job: str, policy: Policy
) -> RestoreResult:
    """Restore the requested windows into an empty folder, decoding only the selected objects, once each."""
    topic_configs = restoring.build_target_configs(archive, requests).select(
        "*", *named_columns(job=f"'{job}'")
    )
    written_tables = write_tables(
        version,
        entries=restoring.get_requested_entries(archive, requests, policy),
        topics=topic_configs,
    )
    selected_entries = written_tables["entries"].where("selected")
    # Persist frames on executor disks until offsets are assigned; if an executor is lost, its frames are decoded again.
    frames = restoring.decode_window_frames(archive, selected_entries).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        index = materialize(restoring.index_frames(frames))
        written_tables |= write_tables(
            version,
            records=restoring.reassign_offsets(frames, index),
            skipped=find_unusable_objects(selected_entries, index, TARGET_ENTRY_KEY),
        )
    finally:
        frames.unpersist()
    return RestoreResult(
        written_tables["entries"],
        written_tables["records"],
        index,
        written_tables["skipped"],
    )


def build_batch_fit_evidence(
    batch_sizes: DataFrame, key_col: str, policy: Policy
) -> DataFrame:
    template = f"{policy.batch_records} records of %s bytes need %s of the {policy.max_message_bytes} bytes allowed"
    return evaluate_gates(
        batch_sizes,
        key_col,
        format_message(template, "max_record_bytes", "batch_bytes"),
        batch_fit="batch_fits",
    )


def _write_plan(
    archive: Archive, requests: DataFrame, version: Folder, policy: Policy
) -> DataFrame:
    """Write a restore's size estimate, the objects to rehydrate from cold storage, and the ``batch_fit`` gate result."""
    entries = restoring.get_requested_entries(archive, requests, policy)
    required_objects = entries.where("selected").select(
        "backup_id", "object_key", "compressed_size"
    )
    plan = write_tables(
        version,
        plan=restoring.estimate_restore_size(archive, entries, policy),
        objects=required_objects,
    )["plan"]
    evidence = build_batch_fit_evidence(plan, "backup_id", policy)
    gate_results = verdicts(
        plan.select("backup_id"), "backup_id", ["batch_fit"], [evidence]
    )
    record_gates(version, gate_results, "backup_id", "restore_plan")
    return plan


def plan_audit_restore(archive: Archive, out: Folder, policy: Policy) -> DataFrame:
    """Estimate the size of the audit restore without running it."""
    with VersionedStore(out).publish() as version:
        return _write_plan(
            archive,
            restoring.build_audit_requests(archive.backups, policy),
            version,
            policy,
        )


def _filter_eligible_requests(
    archive: Archive, requests: DataFrame, version: Folder, policy: Policy
) -> DataFrame:
    """Return the requests to run. Tables accept records of any size, so batch size is checked only if the policy requires it."""
    if not policy.require_batch_fit:
        return requests
    oversized_backups = _write_plan(archive, requests, version, policy).where(
        "NOT batch_fits"
    )
    return requests.join(oversized_backups, "backup_id", "left_anti")


def audit_restore(archive: Archive, target: Folder, policy: Policy) -> DataFrame:
    """Restore the audit days, padded for late-arriving records, and list the restored records."""
    requests = restoring.build_audit_requests(archive.backups, policy)
    raise_if_topics_exist(target, requests)
    with VersionedStore(target).publish(whole=False) as version:
        requests = _filter_eligible_requests(archive, requests, version, policy)
        records = write_restore(archive, requests, version, "audit", policy).records
    audit_cols = named_columns(
        record_sha256=record_sha256("source_offset"),
        in_audit_days=in_window("timestamp_ms", *policy.audit_days.bounds),
    )
    return records.select(
        *TARGET_PARTITION_KEY,
        "target_offset",
        "source_offset",
        "timestamp_ms",
        *audit_cols,
    )


def _count_missed_records_by_day(
    archive: Archive, restore: RestoreResult, window: TimeWindow, version: Folder
) -> DataFrame:
    """Write the archived records in the window that were not restored, and count them per partition and day.

    Missed records can only be in unselected objects, so no object is decoded twice.
    """
    record_key = [*TARGET_PARTITION_KEY, "source_offset"]
    unselected_records = materialize(
        archive.records(
            ["record_offset", "timestamp_ms"],
            TARGET_PARTITION_KEY,
            restore.entries.where("NOT selected"),
        )
        .where(in_window("timestamp_ms", *window.bounds))
        .transform(with_day)
        .groupBy(*TARGET_DAY_KEY, *named_columns(source_offset="record_offset"))
        .agg(*named_columns(timestamp_ms="min(timestamp_ms)"))
        .join(restore.records.select(*record_key, "target_offset"), record_key, "left")
    )
    version.write(
        "missed",
        unselected_records.where("target_offset IS NULL").drop("target_offset"),
    )
    restored_days = restore.index.where("day IS NOT NULL").select(
        *TARGET_DAY_KEY, *named_columns(target_offset="0L")
    )
    all_days = unselected_records.select(*restored_days.columns).union(restored_days)
    return all_days.groupBy(*TARGET_DAY_KEY).agg(
        *named_columns(missed="count_if(target_offset IS NULL)")
    )


def as_at_restore(archive: Archive, target: Folder, policy: Policy) -> DataFrame:
    """Run a point-in-time restore of the days before a cutoff, and count per day the records missed by object pruning."""
    window = policy.as_at_window
    requests = restoring.build_restore_requests(archive.backups, "-asat", window)
    raise_if_topics_exist(target, requests, replacing_job="as_at")
    with VersionedStore(target).publish(whole=False) as version:
        restore = write_restore(
            archive,
            _filter_eligible_requests(archive, requests, version, policy),
            version,
            "as_at",
            policy,
        )
        missed_counts = _count_missed_records_by_day(archive, restore, window, version)
    daily_summary = missed_counts.join(
        restore.digests(TARGET_DAY_KEY), TARGET_DAY_KEY, "left"
    )
    return daily_summary.select(
        *TARGET_DAY_KEY,
        *named_columns(restored="coalesce(records, 0)"),
        "missed",
        "max_ts",
        "digest",
    )


def write_full_restore(
    archive: Archive, requests: DataFrame, version: Folder, policy: Policy
) -> tuple[RestoreResult, DataFrame]:
    """Restore all records, and only then write each consumer group's resume offsets."""
    restore = write_restore(archive, requests, version, "full", policy)
    resume_offsets = restoring.compute_resume_offsets(
        archive.backups, requests, restore.offsets
    )
    return restore, version.write("group_offsets", resume_offsets)


def full_restore(archive: Archive, target: Folder, policy: Policy) -> DataFrame:
    """Restore entire backups with their consumer group offsets, and summarize each restored partition."""
    requests = restoring.build_restore_requests(archive.backups, "-full", TimeWindow())
    raise_if_topics_exist(target, requests)
    with VersionedStore(target).publish(whole=False) as version:
        requests = _filter_eligible_requests(archive, requests, version, policy)
        restore, group_offsets = write_full_restore(archive, requests, version, policy)
    group_offsets_expr = "listagg(group_id || '=' || target_offset, ',') WITHIN GROUP (ORDER BY group_id)"
    summary_cols = named_columns(
        records="coalesce(records, 0)",
        first_source_offset="first_offset",
        last_source_offset="last_offset",
        digest="digest",
        skipped_objects="coalesce(skipped, 0)",
        group_offsets="coalesce(groups, '')",
    )
    return (
        archive.partitions.join(requests, "backup_id")
        .join(restore.digests(TARGET_PARTITION_KEY), TARGET_PARTITION_KEY, "left")
        .join(
            restore.skipped.groupBy(*TARGET_PARTITION_KEY).agg(
                *named_columns(skipped="count(*)")
            ),
            TARGET_PARTITION_KEY,
            "left",
        )
        .join(
            group_offsets.groupBy(*TARGET_PARTITION_KEY).agg(
                *named_columns(groups=group_offsets_expr)
            ),
            TARGET_PARTITION_KEY,
            "left",
        )
        .select(*TARGET_PARTITION_KEY, *summary_cols)
    )


def _build_drill_requests(
    archive: Archive, source_by_day: DataFrame, policy: Policy
) -> DataFrame:
    """Build one request each for the oldest, middle and newest day of every backed-up topic."""
    days = source_by_day.select("topic", "day").distinct()
    ranked_days = days.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY topic ORDER BY day) - 1 AS day_no",
        "count(*) OVER (PARTITION BY topic) AS days",
    )
    sample_expr = "stack(3, 'oldest', 0L, 'middle', days div 2, 'newest', days - 1) AS (pick, picked_no)"
    request_cols = named_columns(
        target_topic="topic || '-drill-' || pick",
        window_start_ms=f"{day_start_ms()} - {policy.lateness_ms}",
        window_end_ms=f"{day_end_ms()} + {policy.lateness_ms}",
        exact_from="day",
        exact_to="day",
    )
    sampled_days = (
        ranked_days.selectExpr("*", sample_expr)
        .where("day_no = picked_no")
        .join(archive.backups, "topic")
    )
    return sampled_days.select("backup_id", "topic", "pick", "day", *request_cols)


def restore_drill(
    archive: Archive,
    tables: Tables,
    out: Folder,
    policy: Policy,
    baseline: Baseline | None = None,
) -> DataFrame:
    """Restore three days of each topic into scratch topics, and compare them with the source log or its ``baseline``."""
    start_time = time.monotonic()
    source_by_day = baseline.days if baseline else with_day(tables.log_records)
    requests = broadcast_if_small(
        materialize(_build_drill_requests(archive, source_by_day, policy))
    )

    def compute_source_digests() -> DataFrame:
        sampled_source = source_by_day.join(requests, ["topic", "day"], "left_semi")
        daily_digests = (
            sampled_source
            if baseline
            else compute_record_digests(sampled_source, [*PARTITION, "day"])
        )
        return materialize(daily_digests.join(requests, ["topic", "day"]))

    with VersionedStore(out).publish() as version:
        restore, source_digests = run_concurrently(
            out.spark,
            lambda: write_restore(archive, requests, version, "drill", policy),
            compute_source_digests,
        )
        sampled_day_records = with_day(restore.records).join(
            requests, ["target_topic", "day"], "left_semi"
        )
        restored_digests = compute_record_digests(
            sampled_day_records, TARGET_PARTITION_KEY, "source_offset"
        )
        agg_exprs = {
            "source_records": "sum(source_records)",
            "restored": "sum(copied_records)",
            "differing_partitions": "count_if(NOT same)",
        }
        comparison = (
            compare_digests(source_digests, restored_digests, TARGET_PARTITION_KEY)
            .groupBy("target_topic")
            .agg(*named_columns(**agg_exprs))
        )
        object_counts = restore.entries.groupBy("target_topic").agg(
            *named_columns(objects_read="count_if(selected)")
        )
        results = (
            comparison.join(requests, "target_topic")
            .join(object_counts, "target_topic", "left")
            .fillna(0)
        )
        results = results.select(
            "topic",
            "pick",
            "day",
            *agg_exprs,
            "objects_read",
            *named_columns(passed="differing_partitions = 0"),
        )
        results = version.write("results", results)
        version.files.write(
            "timings.tsv",
            f"restore-drill\t{int(time.monotonic() - start_time)}\tDONE\n".encode(),
        )
    return results
