"""Queries for lowering broker retention and assessing the impact on consumers."""

from pyspark.sql import DataFrame, SparkSession

from coldtrail.operators import consumers, retention, segments
from coldtrail.operators.log_profile import watermarks
from coldtrail.plans import change_records, retention_change, retention_run
from coldtrail.plans.baseline import open_baseline
from coldtrail.plans.retention_change import Prediction, get_baseline_expiry
from coldtrail.policy import DEFAULT_POLICY, Policy
from coldtrail.sources.archive import Copies, load_sealed_archive
from coldtrail.sources.folder import Folder
from coldtrail.sources.tables import Tables
from coldtrail.workspace import (
    resolve_input_folder,
    resolve_output_folder,
    create_scratch_folder,
)


def _load_or_compute_prediction(
    tables: Tables, policy: Policy, gate_dir: str | None, baseline_dir: str | None
) -> Prediction:
    """Load the approved prediction from ``gate_dir`` if set; otherwise compute a new one."""
    if gate_dir is not None:
        return Prediction.stored_in(Folder.at(tables.spark, gate_dir))
    return retention_change.predict_pruning(
        tables,
        create_scratch_folder(tables.spark),
        policy,
        open_baseline(tables.spark, baseline_dir),
    )


def segment_fate(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Classify each segment as deleted, blocked or kept under the new retention, and flag those near the cutoff."""
    return retention.classify_segments(
        get_baseline_expiry(Tables.in_folder(spark, data_dir)), policy
    )


def retention_prediction(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Predict each partition's new log start offset and the bytes and records reclaimed."""
    return retention_change.predict_pruning(
        Tables.in_folder(spark, data_dir), resolve_output_folder(spark, out), policy
    ).partitions


def staged_retention_plan(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Plan a staged retention reduction, with the savings and stop conditions for each stage."""
    tables = Tables.in_folder(spark, data_dir)
    return change_records.build_staged_plan(tables, load_sealed_archive(tables), policy)


def retention_pins(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find the record that blocks segment deletion in each partition, and the data retained because of it."""
    tables = Tables.in_folder(spark, data_dir)
    return retention.find_retention_blockers(
        tables.log_records,
        tables.broker_files,
        watermarks(tables.partition_marks),
        policy,
    )


def retention_for_size_target(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    target_percent: int = 50,
) -> DataFrame:
    """Find the longest retention that shrinks each topic to ``target_percent`` percent of its size."""
    expiry_df = get_baseline_expiry(Tables.in_folder(spark, data_dir))
    return retention.find_retention_for_target_size(expiry_df, policy, target_percent)


def topic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect segment and watermark changes since the baseline; any change invalidates the prediction."""
    tables = Tables.in_folder(spark, data_dir)
    return segments.detect_topic_drift(tables.broker_files, tables.partition_marks)


def consumer_impact(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find consumer groups that pruning would leave below the log start offset, and count the records they'd lose."""
    tables = Tables.in_folder(spark, data_dir)
    lagging_groups_df = retention_change.find_groups_behind_cutoff(
        tables, retention.prediction(get_baseline_expiry(tables), policy)
    )
    return consumers.with_skipped_record_counts(lagging_groups_df, tables.log_records)


def consumer_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """After pruning, check that consumers got an out-of-range error if and only if below the log start offset."""
    tables = Tables.in_folder(spark, data_dir)
    watermarks_df = watermarks(tables.partition_marks, "after")
    return consumers.out_of_range(
        consumers.positions(tables.group_commits), watermarks_df
    )


def group_snapshot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each backup's consumer group snapshot with the offsets committed on the source."""
    tables = Tables.in_folder(spark, data_dir)
    return consumers.check_group_snapshots(
        tables.backup_sets, consumers.positions(tables.group_commits)
    )


def prune_gate(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    baseline_dir: str | None = None,
    archive_dir: str | None = None,
    sealed_dir: str | None = None,
    verification_dir: str | None = None,
    locks: str | None = None,
    approve: bool = False,
) -> DataFrame:
    """Determine whether each topic's retention can be safely lowered."""
    tables = Tables.in_folder(spark, data_dir)
    baseline = open_baseline(spark, baseline_dir)
    copies = Copies.of(tables, archive_dir, sealed_dir, locks)
    verification_folder = resolve_input_folder(spark, verification_dir)
    output_folder = resolve_output_folder(spark, out)
    return retention_change.prune_gate(
        tables, copies, output_folder, policy, baseline, verification_folder, approve
    ).drop("details")


def prune_check(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    baseline_dir: str | None = None,
    archive_dir: str | None = None,
    gate_dir: str | None = None,
) -> DataFrame:
    """Verify that the broker deleted exactly the predicted data, and that the sealed backup contains it."""
    tables = Tables.in_folder(spark, data_dir)
    prediction = _load_or_compute_prediction(tables, policy, gate_dir, baseline_dir)
    sealed_archive = load_sealed_archive(tables, archive_dir)
    return retention_change.prune_check(
        tables, prediction, sealed_archive, resolve_output_folder(spark, out), policy
    ).drop("details")


def broker_reclaim_check(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    baseline_dir: str | None = None,
    gate_dir: str | None = None,
) -> DataFrame:
    """Compare broker-reported sizes before and after pruning with the predicted deleted bytes."""
    tables = Tables.in_folder(spark, data_dir)
    prediction = _load_or_compute_prediction(tables, policy, gate_dir, baseline_dir)
    return retention_change.check_reclaimed_bytes(
        tables, prediction, resolve_output_folder(spark, out)
    )


def retention_change_run(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    baseline_dir: str | None = None,
    archive_dir: str | None = None,
    sealed_dir: str | None = None,
    verification_dir: str | None = None,
    gate_dir: str | None = None,
    locks: str | None = None,
) -> DataFrame:
    """Apply an approved change: rerun the prune gate, reject a changed prediction, lower retention and verify."""
    tables = Tables.in_folder(spark, data_dir)
    baseline = open_baseline(spark, baseline_dir)
    copies = Copies.of(tables, archive_dir, sealed_dir, locks)
    verification_folder = resolve_input_folder(spark, verification_dir)
    approved_prediction = (
        None if gate_dir is None else Prediction.stored_in(Folder.at(spark, gate_dir))
    )
    output_folder = resolve_output_folder(spark, out)
    return retention_run.run_retention_change(
        tables,
        copies,
        output_folder,
        policy,
        approved_prediction,
        baseline,
        verification_folder,
    )


def change_record(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    verification_dir: str | None = None,
    baseline_dir: str | None = None,
    archive_dir: str | None = None,
    sealed_dir: str | None = None,
    locks: str | None = None,
) -> DataFrame:
    """Assemble the information needed to review and approve each topic's retention change."""
    tables = Tables.in_folder(spark, data_dir)
    baseline = open_baseline(spark, baseline_dir)
    copies = Copies.of(tables, archive_dir, sealed_dir, locks)
    verification_folder = resolve_input_folder(spark, verification_dir)
    change_inputs = change_records.ChangeInputs(copies, baseline, verification_folder)
    return change_records.assemble_change_records(
        tables, change_inputs, resolve_output_folder(spark, out), policy
    )
