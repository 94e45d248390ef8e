"""Predict the effect of lowering a topic's retention, gate the change, and validate the broker's deletions."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from coldtrail.functions.display import format_message, format_utc_minute
from coldtrail.functions.sql import divide_half_even, named_columns, total
from coldtrail.operators import consumers, locks, retention, segments
from coldtrail.operators.evidence import parse_partition_sizes
from coldtrail.operators.gates import failed_gates, evaluate_gates, verdicts
from coldtrail.operators.log_profile import watermarks
from coldtrail.operators.manifest_checks import compute_partition_totals
from coldtrail.operators.object_checks import checksums
from coldtrail.operators.segments import SEGMENT_KEY
from coldtrail.plans.backup_verification import read_stored_verdicts, verify_backups
from coldtrail.plans.baseline import Baseline
from coldtrail.plans.outputs import record_gates
from coldtrail.policy import Policy
from coldtrail.sources.archive import Archive, Copies
from coldtrail.sources.folder import Folder
from coldtrail.sources.manifests import is_anchored
from coldtrail.sources.tables import PARTITION, Tables
from coldtrail.sources.versions import VersionedStore
from coldtrail.workspace import materialize, run_concurrently, write_tables

ARCHIVE_GATES = ("backup_verified", "anchor_intact", "sealed_verified", "backup_covers")
TOPIC_GATES = (
    "topic_unchanged",
    "unambiguous",
    "newest_survives",
    "none_emptied",
    "consumers_acked",
)
PRUNE_CHECKS = (
    "log_start_matches",
    "segments_match",
    "bytes_match",
    "only_old_deleted",
    "backup_covers",
)
# Subfolder where a prune gate rerun keeps the approved prediction alongside its own.
_APPROVED = "approved"


class Prediction(NamedTuple):
    """Stored prediction for a retention cutoff: each segment's classification and each partition's outcome."""

    segments: DataFrame
    partitions: DataFrame

    @classmethod
    def stored_in(cls, folder: Folder) -> "Prediction":
        """Load the approved prediction from a prune gate folder, or the latest one from a prediction folder."""
        latest = VersionedStore(folder).latest()
        if latest and _APPROVED in latest.names():
            return cls(*map((latest / _APPROVED).read, cls._fields))
        return cls(*map(VersionedStore(folder).read, cls._fields))


def _evaluate_topic_gates(
    rows: DataFrame, template: str, *values: str, **conditions: str
) -> DataFrame:
    return evaluate_gates(
        rows, "topic", format_message(template, *values), **conditions
    )


def get_baseline_expiry(tables: Tables, baseline: Baseline | None = None) -> DataFrame:
    """Compute each baseline segment's expiry from the stored ``baseline``, or from the log if none is given."""
    if baseline is None:
        stats = materialize(
            segments.segment_stats(tables.log_records, tables.broker_files)
        )
    else:
        stats = baseline.segment_stats
    return retention.compute_segment_expiry(stats, watermarks(tables.partition_marks))


def find_groups_behind_cutoff(
    tables: Tables, predicted_partitions: DataFrame
) -> DataFrame:
    return consumers.groups_behind(
        consumers.positions(tables.group_commits),
        predicted_partitions,
        tables.topic_catalog,
    )


def write_prediction(expiry: DataFrame, version: Folder, policy: Policy) -> Prediction:
    """Write the segment classifications and the per-partition and per-topic predictions."""
    classified_segments = retention.classify_segments(expiry, policy, "min_ts")
    outcomes = retention.prediction(expiry, policy)
    prediction = Prediction(
        **write_tables(version, segments=classified_segments, partitions=outcomes)
    )
    version.write("topics", retention.compute_topic_totals(prediction.partitions))
    return prediction


def predict_pruning(
    tables: Tables, out: Folder, policy: Policy, baseline: Baseline | None = None
) -> Prediction:
    with VersionedStore(out).publish() as version:
        return write_prediction(get_baseline_expiry(tables, baseline), version, policy)


def build_topic_evidence(
    tables: Tables, version: Folder, policy: Policy, baseline: Baseline | None = None
) -> list[DataFrame]:
    """Build evidence for :data:`TOPIC_GATES`, and write the prediction and consumer inventory for the approver."""
    classified_segments, predicted_partitions = write_prediction(
        get_baseline_expiry(tables, baseline), version, policy
    )
    lagging_groups = find_groups_behind_cutoff(tables, predicted_partitions)
    inventory = consumers.positions(tables.group_commits).join(
        lagging_groups, ["group_id", *PARTITION, "committed_offset"], "left"
    )
    inventory = version.write("consumers", inventory.drop("errored"))
    timestamps = (
        baseline.days
        if baseline
        else tables.log_records.withColumnRenamed("timestamp_ms", "max_ts")
    )
    max_timestamps = timestamps.groupBy("topic").agg(
        *named_columns(max_ts="max(max_ts)")
    )
    return [
        _evaluate_topic_gates(
            segments.detect_topic_drift(tables.broker_files, tables.partition_marks),
            "partition %s: %s %s from %s to %s",
            "partition_no",
            "item",
            "change_kind",
            "baseline_value",
            "gate_value",
            topic_unchanged="false",
        ),
        _evaluate_topic_gates(
            classified_segments,
            "partition %s, segment %s is too close to the cut: wait %s ms",
            "partition_no",
            "base_offset",
            "wait_ms",
            unambiguous="NOT ambiguous",
        ),
        _evaluate_topic_gates(
            tables.topic_catalog.join(max_timestamps, "topic", "left"),
            "the newest record is from %s",
            format_utc_minute("max_ts"),
            newest_survives=f"max_ts > {policy.cut_ms + policy.margin_ms}",
        ),
        _evaluate_topic_gates(
            predicted_partitions,
            "partition %s would be emptied",
            "partition_no",
            none_emptied="NOT emptied",
        ),
        _evaluate_topic_gates(
            inventory,
            "group %s is at %s in partition %s, which would start at %s",
            "group_id",
            "committed_offset",
            "partition_no",
            "predicted_log_start",
            consumers_acked="acknowledged IS NOT FALSE",
        ),
    ]


def _build_sealed_evidence(
    tables: Tables, working: Archive, sealed: Archive
) -> list[DataFrame]:
    unlocked_objects = sealed.store.unlocked().select(
        "object_key", *named_columns(unlocked="true")
    )
    anchors = working.backups.select("topic", "anchor_sha256")
    return [
        _evaluate_topic_gates(
            tables.topic_catalog.join(sealed.backups, "topic", "left_anti"),
            "the topic has no sealed main backup",
            **dict.fromkeys(ARCHIVE_GATES[1:], "false"),
        ),
        _evaluate_topic_gates(
            working.backups,
            "the working manifest is not anchored",
            anchor_intact=is_anchored(),
        ),
        _evaluate_topic_gates(
            sealed.backups.drop("anchor_sha256").join(anchors, "topic", "left"),
            "the sealed manifest is not anchored",
            anchor_intact=is_anchored(),
        ),
        _evaluate_topic_gates(
            checksums(sealed).join(unlocked_objects, "object_key", "left"),
            "%s: %s%s",
            "object_key",
            "status",
            "if(unlocked, ', not locked', '')",
            sealed_verified="status = 'ok' AND unlocked IS NULL",
        ),
        _evaluate_topic_gates(
            compute_partition_totals(sealed.partitions).join(
                watermarks(tables.partition_marks, "gate"), PARTITION, "full"
            ),
            "partition %s: sealed %s..%s with %s gaps, watermarks %s and %s",
            "partition_no",
            "first_offset",
            "archived_to",
            "gaps",
            "low_offset",
            "high_offset",
            backup_covers="gaps = 0 AND first_offset <= low_offset AND archived_to >= high_offset - 1",
        ),
    ]


def build_prediction_change_evidence(changes: DataFrame, gate: str) -> DataFrame:
    change_expr = "if(deleted_now, 'is now deleted too', 'is no longer deleted')"
    return _evaluate_topic_gates(
        changes,
        "partition %s, segment %s %s",
        "partition_no",
        "base_offset",
        change_expr,
        **{gate: "false"},
    )


def prune_gate(
    tables: Tables,
    copies: Copies,
    out: Folder,
    policy: Policy,
    baseline: Baseline | None = None,
    verification: Folder | None = None,
    approve: bool = False,
) -> DataFrame:
    """Decide for each topic whether its retention may be lowered. Nothing outside ``out`` is modified.

    Pass a stored ``verification`` of the same manifests to avoid decoding the backups again. The first run's prediction
    is treated as approved. A rerun writes the segments that differ from it to ``prediction_changes`` and records a gate
    that fails on any difference. Set ``approve`` to make the current run's prediction the approved one.
    """
    approved = (
        Prediction.stored_in(out)
        if VersionedStore(out).latest() and not approve
        else None
    )
    working = copies.working.main()
    sealed = copies.sealed.main()
    topics = tables.topic_catalog.select("topic")

    def get_backup_verdicts() -> DataFrame:
        if verification:
            return read_stored_verdicts(verification, working.backups)
        return verify_backups(
            working, tables, version / "verification", policy, baseline
        )

    with VersionedStore(out).publish() as version:
        backup_verdicts, evidence = run_concurrently(
            tables.spark,
            get_backup_verdicts,
            lambda: build_topic_evidence(tables, version, policy, baseline)
            + _build_sealed_evidence(tables, working, sealed),
        )
        if copies.locks is not None:
            lock_status = version.write(
                "locks",
                locks.get_object_lock_status(sealed, policy.lock_mode, copies.locks),
            )
            lock_evidence = locks.build_lock_evidence(
                sealed, lock_status, "sealed_verified"
            )
            evidence.append(lock_evidence.withColumnRenamed("backup_id", "topic"))
        if approved:
            write_tables(version / _APPROVED, **approved._asdict())
            changes = retention.prediction_changes(
                approved.segments, version.read("segments")
            )
            change_evidence = build_prediction_change_evidence(
                version.write("prediction_changes", changes), "prediction_unchanged"
            )
            rerun_verdicts = verdicts(
                topics, "topic", ["prediction_unchanged"], [change_evidence]
            )
            record_gates(version / "rerun", rerun_verdicts, "topic", "prune_gate")
        backup_verdicts = backup_verdicts.withColumnRenamed("backup_id", "topic")
        evidence.append(
            _evaluate_topic_gates(
                backup_verdicts,
                "the backup fails %s",
                failed_gates(),
                backup_verified="passed",
            )
        )
        gates_requiring_evidence = ["backup_verified", "sealed_verified"]
        topic_verdicts = verdicts(
            topics,
            "topic",
            ARCHIVE_GATES + TOPIC_GATES,
            evidence,
            need_evidence=gates_requiring_evidence,
        )
        return record_gates(version, topic_verdicts, "topic", "prune_gate")


def _summarize_pruned_partitions(
    tables: Tables, prediction: Prediction, sealed: Archive
) -> DataFrame:
    """Return the predicted outcome, actual outcome and sealed offset range of each partition observed after pruning."""
    remaining_segments = segments.list_segment_files(
        segments.filter_by_stage(tables.broker_files, "after")
    )
    joined = prediction.segments.join(
        remaining_segments.select(*SEGMENT_KEY, *named_columns(size_after="log_bytes")),
        SEGMENT_KEY,
        "full",
    )
    actual_outcomes = joined.groupBy(*PARTITION).agg(
        *named_columns(
            bytes_before=total("log_bytes"),
            bytes_after=total("size_after"),
            unexpected_segments="count_if(((fate != 'deleted') IS TRUE) = (size_after IS NULL))",
            removed_segments="count_if(size_after IS NULL)",
            removed_max_ts="max(max_ts) FILTER (WHERE size_after IS NULL)",
            oldest_retained_ts="min(min_ts) FILTER (WHERE size_after IS NOT NULL)",
        )
    )
    sealed_totals = compute_partition_totals(sealed.main().partitions)
    return (
        prediction.partitions.select(*PARTITION, "predicted_log_start", "deleted_bytes")
        .join(watermarks(tables.partition_marks), PARTITION)
        .join(
            watermarks(tables.partition_marks, "after").toDF(
                *PARTITION, "low_after", "high_after"
            ),
            PARTITION,
        )
        .join(actual_outcomes, PARTITION)
        .join(
            sealed_totals.select(
                *PARTITION,
                *named_columns(sealed_from="first_offset", sealed_to="archived_to"),
            ),
            PARTITION,
            "left",
        )
    )


def prune_check(
    tables: Tables, prediction: Prediction, sealed: Archive, out: Folder, policy: Policy
) -> DataFrame:
    """Verify that the broker deleted exactly the predicted segments and that the sealed backup covers them."""
    with VersionedStore(out).publish() as version:
        partitions = version.write(
            "partitions", _summarize_pruned_partitions(tables, prediction, sealed)
        )
        sum_exprs = {
            name: f"sum({name})"
            for name in (
                "bytes_before",
                "bytes_after",
                "deleted_bytes",
                "removed_segments",
            )
        }
        reclaimed_pct = divide_half_even(
            "100 * (sum(bytes_before) - sum(bytes_after))", "sum(bytes_before)", 2
        )
        topics = partitions.groupBy("topic").agg(
            *named_columns(
                **sum_exprs,
                reclaimed_pct=reclaimed_pct,
                offsets_removed="sum(predicted_log_start - low_offset)",
            )
        )
        evidence = [
            _evaluate_topic_gates(
                partitions,
                "partition %s: starts at %s (predicted %s), %s unexpected segments, deleted up to %s, sealed %s..%s",
                "partition_no",
                "low_after",
                "predicted_log_start",
                "unexpected_segments",
                format_utc_minute("removed_max_ts"),
                "sealed_from",
                "sealed_to",
                log_start_matches="low_after = predicted_log_start",
                segments_match="unexpected_segments = 0",
                only_old_deleted=f"removed_max_ts IS NULL OR removed_max_ts < {policy.cut_ms}",
                backup_covers="sealed_from <= low_offset AND sealed_to >= predicted_log_start - 1",
            ),
            _evaluate_topic_gates(
                topics,
                "%s segments and %s bytes were removed, %s bytes predicted",
                "removed_segments",
                "bytes_before - bytes_after",
                "deleted_bytes",
                bytes_match="bytes_before - bytes_after = deleted_bytes",
                only_old_deleted="removed_segments > 0",
            ),
        ]
        topic_verdicts = verdicts(
            topics.drop("deleted_bytes", "removed_segments"),
            "topic",
            PRUNE_CHECKS,
            evidence,
        )
        return record_gates(version, topic_verdicts, "topic", "prune_check")


def check_reclaimed_bytes(
    tables: Tables, prediction: Prediction, out: Folder
) -> DataFrame:
    """Check, per run and topic, that the brokers report freeing exactly the predicted number of bytes."""
    with VersionedStore(out).publish() as version:
        partitions = version.write(
            "partitions",
            retention.compute_sizes_before_after_prune(
                parse_partition_sizes(tables.log_dir_reports)
            ),
        )
        topics = version.write(
            "topics", retention.reclaim(partitions, prediction.partitions)
        )
        evidence = [build_reclaim_evidence(topics)]
        topic_verdicts = verdicts(
            topics.select("topic").distinct(), "topic", ["reclaim"], evidence
        )
        record_gates(version, topic_verdicts, "topic", "broker_reclaim")
    return topics


def build_reclaim_evidence(reclaim_results: DataFrame) -> DataFrame:
    detail_columns = [
        "run_id",
        "bytes_before",
        "bytes_after",
        "predicted_bytes",
        "status",
    ]
    return _evaluate_topic_gates(
        reclaim_results,
        "run %s: from %s to %s bytes, %s predicted to go: %s",
        *detail_columns,
        reclaim="passed",
    )
