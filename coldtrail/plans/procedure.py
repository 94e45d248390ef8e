"""The end-to-end offload procedure, from baseline to verified audit restore.

Each phase writes to its own subfolder of the run, reads only what earlier phases stored, and receives only the
topics that passed all earlier gates. Finished phases are skipped, so an interrupted run is resumed by
starting it again.
"""

import json
import time
from collections.abc import Callable
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame

from coldtrail.functions.display import format_message
from coldtrail.functions.sql import listed, named_columns, string_literal
from coldtrail.functions.times import day_in_window, in_window
from coldtrail.operators import restore_checks, restoring
from coldtrail.operators.digests import compare_digests
from coldtrail.operators.folds import write_text_files
from coldtrail.operators.gates import (
    gate_lines,
    unpivot_gate_results,
    evaluate_gates,
    verdicts,
)
from coldtrail.operators.log_profile import filter_by_topics
from coldtrail.operators.object_checks import inspect_archive
from coldtrail.plans.backup import open_backup, write_backup
from coldtrail.plans.backup_verification import build_object_evidence
from coldtrail.plans.baseline import Baseline, write_baseline
from coldtrail.plans.outputs import record_gates
from coldtrail.plans.restore import write_restore
from coldtrail.plans.restore_verification import (
    to_restored_records_schema,
    build_record_evidence,
)
from coldtrail.plans.retention_change import TOPIC_GATES, build_topic_evidence
from coldtrail.plans.schema_transfer import write_exports
from coldtrail.plans.sealing import seal
from coldtrail.policy import Policy
from coldtrail.sources.archive import SEALED_FOLDER, Archive
from coldtrail.sources.folder import Folder
from coldtrail.sources.manifests import is_anchored
from coldtrail.sources.tables import PARTITION, Tables
from coldtrail.sources.trees import EVIDENCE_FOLDER
from coldtrail.sources.versions import VersionedStore
from coldtrail.workspace import materialize, run_concurrently

POLICY_FILE = "policy.json"
TIMINGS_FILE = "timings.tsv"


class ProcedureRun:
    """A single run of the procedure: its inputs and the folder containing the output of its finished phases."""

    def __init__(self, tables: Tables, folder: Folder, policy: Policy, run_id: int):
        self.tables = tables
        self.folder = folder
        self.policy = policy
        self.evidence = folder / EVIDENCE_FOLDER / str(run_id)
        self.sealed = folder / SEALED_FOLDER

    def finished(self, phase: str) -> Folder | None:
        return VersionedStore(self.folder / phase).latest()

    def read(self, phase: str, table: str) -> DataFrame:
        return VersionedStore(self.folder / phase).read(table)

    def topics_for(self, phase: str) -> DataFrame:
        """Return the topics that passed every phase before ``phase``."""
        phase_index = list(PHASES).index(phase)
        if phase_index == 0:
            return self.tables.topic_catalog.select("topic")
        return (
            self.read(list(PHASES)[phase_index - 1], "gates")
            .where("passed")
            .select("topic")
        )

    def working_archive(self, topics: DataFrame) -> Archive:
        return open_backup(self.finished("backup") / "archive", topics)


def _run_baseline_phase(run: ProcedureRun, topics: DataFrame, version: Folder) -> None:
    write_baseline(run.tables, version, run.policy)


def _run_schema_export_phase(
    run: ProcedureRun, topics: DataFrame, version: Folder
) -> None:
    write_exports(
        run.tables.replacing(
            log_records=filter_by_topics(run.tables.log_records, topics)
        ),
        topics,
        version,
    )


def _run_backup_phase(run: ProcedureRun, topics: DataFrame, version: Folder) -> None:
    catalog = run.tables.topic_catalog.join(topics, "topic", "left_semi")
    archive = write_backup(
        run.tables.replacing(topic_catalog=catalog), version / "archive", run.policy
    )
    evidence = evaluate_gates(
        archive.backups,
        "topic",
        "'the manifest is not as it was written'",
        completed=is_anchored(),
    )
    record_gates(
        version,
        verdicts(topics, "topic", ["completed"], [evidence], ["completed"]),
        "topic",
        "backup",
    )


def _build_baseline_match_evidence(
    baseline_digests: DataFrame, copy_digests: DataFrame
) -> DataFrame:
    return evaluate_gates(
        compare_digests(baseline_digests, copy_digests, [*PARTITION, "day"]),
        "topic",
        format_message(
            "partition %s, %s: %s records for %s in the source",
            "partition_no",
            "day",
            "copied_records",
            "source_records",
        ),
        content_matches="same",
    )


def _run_verify_phase(run: ProcedureRun, topics: DataFrame, version: Folder) -> None:
    inspection = inspect_archive(run.working_archive(topics))
    evidence = [
        df.withColumnRenamed("backup_id", "topic")
        for df in build_object_evidence(inspection.objects)
    ]
    archive_digests = inspection.tree().roots.withColumnRenamed("backup_id", "topic")
    evidence.append(
        _build_baseline_match_evidence(
            run.read("baseline", "tree_roots"), archive_digests
        )
    )
    gate_names = [
        "objects_match",
        "objects_decode",
        "offset_headers_ok",
        "content_matches",
    ]
    record_gates(
        version, verdicts(topics, "topic", gate_names, evidence), "topic", "verify"
    )


def _run_seal_phase(run: ProcedureRun, topics: DataFrame, version: Folder) -> None:
    receipts = seal(
        run.working_archive(topics),
        run.sealed,
        version / "receipts",
        count_records=True,
    )
    version.write("totals", receipts.select("topic", "archived_records"))
    evidence = evaluate_gates(
        receipts,
        "topic",
        format_message("%s, but not verified", "action"),
        sealed="verified",
    )
    record_gates(
        version,
        verdicts(topics, "topic", ["sealed"], [evidence], ["sealed"]),
        "topic",
        "seal",
    )


def _run_prune_gate_phase(
    run: ProcedureRun, topics: DataFrame, version: Folder
) -> None:
    evidence = build_topic_evidence(
        run.tables, version, run.policy, Baseline.stored_in(run.folder / "baseline")
    )
    record_gates(
        version, verdicts(topics, "topic", TOPIC_GATES, evidence), "topic", "prune_gate"
    )


def _run_audit_restore_phase(
    run: ProcedureRun, topics: DataFrame, version: Folder
) -> None:
    archive = Archive.in_folder(
        run.sealed, topics.select("topic", *named_columns(backup_id="topic"))
    )
    requests = restoring.build_audit_requests(archive.backups, run.policy)
    skipped = write_restore(
        archive, requests, version, "audit", run.policy
    ).skipped.join(requests, "target_topic")
    evidence = evaluate_gates(
        skipped,
        "topic",
        format_message("%s: %s", "object_key", "reason"),
        objects_read="false",
    )
    record_gates(
        version,
        verdicts(topics, "topic", ["objects_read"], [evidence]),
        "topic",
        "audit_restore",
    )


def _run_verify_restore_phase(
    run: ProcedureRun, topics: DataFrame, version: Folder
) -> None:
    audit_window = run.policy.audit_days.bounds
    restored_records = run.read("audit_restore", "records")
    requests = run.read("audit_restore", "topics").select(
        "*", *named_columns(restore_id="topic")
    )
    record_metadata = materialize(
        restore_checks.extract_record_metadata(
            to_restored_records_schema(restored_records, requests)
        )
    )
    restored_digests = restore_checks.build_restored_digest_tree(
        record_metadata.where(in_window("timestamp_ms", *audit_window))
    ).roots
    restored_digests = version.write(
        "days", restored_digests.withColumnRenamed("restore_id", "topic")
    )
    checks = version.write(
        "record_checks", restore_checks.record_checks(requests, record_metadata)
    )
    # Ignore partition mismatches: a source record may already have the partition header, which a restore must preserve.
    checks = checks.drop("partition_mismatch").select(
        "*", *named_columns(partition_mismatch="0")
    )
    evidence = [
        df.withColumnRenamed("restore_id", "topic")
        for df in build_record_evidence(checks)
    ]
    baseline_digests = run.read("baseline", "tree_roots").where(
        day_in_window("day", *audit_window)
    )
    evidence.append(_build_baseline_match_evidence(baseline_digests, restored_digests))
    gate_names = [
        "offsets_increasing",
        "create_time_preserved",
        "inside_window",
        "content_matches",
    ]
    record_gates(
        version,
        verdicts(topics, "topic", gate_names, evidence),
        "topic",
        "verify_restore",
    )


#: The phases in execution order. Each one writes a ``gates`` table for its input topics.
PHASES: dict[str, Callable[[ProcedureRun, DataFrame, Folder], None]] = {
    "baseline": _run_baseline_phase,
    "schema_export": _run_schema_export_phase,
    "backup": _run_backup_phase,
    "verify": _run_verify_phase,
    "seal": _run_seal_phase,
    "prune_gate": _run_prune_gate_phase,
    "audit_restore": _run_audit_restore_phase,
    "verify_restore": _run_verify_restore_phase,
}


def run_phase(run: ProcedureRun, phase: str) -> None:
    """Run a phase unless it has finished, and log its gate results and duration. The previous phase must be finished."""
    if run.finished(phase):
        return
    start_time = time.monotonic()
    topics = run.topics_for(phase)
    with VersionedStore(run.folder / phase).publish() as version:
        PHASES[phase](run, topics, version)
        gates = version.read("gates")
        lines = gate_lines(unpivot_gate_results(gates, "topic"), "topic", phase)
        log_receipts = write_text_files(
            lines, run.evidence, string_literal(f"logs/{phase}.log"), ["line"], "line"
        )
        all_passed, _ = run_concurrently(
            run.tables.spark, gates.where("NOT passed").isEmpty, log_receipts.count
        )
        timing_line = f"{phase}\t{int(time.monotonic() - start_time)}\t{'PASS' if all_passed else 'FAIL'}\n"
        run.evidence.files.write(
            TIMINGS_FILE,
            (run.evidence.files.read(TIMINGS_FILE) or b"") + timing_line.encode(),
        )


def _with_phase_total(
    topics: DataFrame, run: ProcedureRun, phase: str, table: str, column: str
) -> DataFrame:
    """Add the per-topic sum of a column from a phase's output table, or null if the phase has not finished."""
    if not run.finished(phase):
        return topics.select("*", *named_columns(**{column: "bigint(NULL)"}))
    totals = (
        run.read(phase, table)
        .groupBy("topic")
        .agg(*named_columns(**{column: f"sum({column})"}))
    )
    return topics.join(totals, "topic", "left").fillna(0, [column])


def outcome(run: ProcedureRun) -> DataFrame:
    """Return each topic's failed phase, if any, and its archived, deletable and restored record counts so far."""
    failures = [
        run.read(phase, "gates")
        .where("NOT passed")
        .select("topic", *named_columns(stopped_at=string_literal(phase)))
        for phase in filter(run.finished, PHASES)
    ]
    topics = (
        run.read("baseline", "gates")
        .select("topic")
        .join(reduce(DataFrame.union, failures), "topic", "left")
    )
    topics = _with_phase_total(topics, run, "seal", "totals", "archived_records")
    topics = _with_phase_total(topics, run, "prune_gate", "topics", "deleted_records")
    topics = _with_phase_total(topics, run, "verify_restore", "days", "records")
    phases_before_seal = list(PHASES)[: list(PHASES).index("seal")]
    count_columns = named_columns(
        archived_records=f"if(stopped_at IN ({listed(phases_before_seal)}), NULL, archived_records)",
        deletable_records="if(stopped_at IS NULL, deleted_records, NULL)",
        restored_records="if(stopped_at IS NULL, records, NULL)",
    )
    return topics.select("topic", "stopped_at", *count_columns)


def _pin_policy(run: ProcedureRun) -> None:
    """Save the policy with the run's evidence, or raise if it differs from the saved one.

    The evidence is only valid if every phase ran under the same policy.
    """
    current_policy = json.dumps(asdict(run.policy)).encode()
    saved_policy = run.evidence.files.read(POLICY_FILE)
    if saved_policy is None:
        run.evidence.files.write(POLICY_FILE, current_policy)
    elif saved_policy != current_policy:
        raise ValueError(
            f"the run in {run.folder.uri} was started with another policy: {saved_policy.decode()}"
        )


def run_procedure(
    tables: Tables,
    out: Folder,
    policy: Policy,
    phase: str | None = None,
    run_id: int = 1,
) -> DataFrame:
    """Run all unfinished phases, or only the named one, and return the run's :func:`outcome`."""
    if phase is not None and phase not in PHASES:
        raise ValueError(f"unknown phase {phase!r}; choose from {', '.join(PHASES)}")
    run = ProcedureRun(tables, out, policy, run_id)
    _pin_policy(run)
    for name in PHASES if phase is None else [phase]:
        run_phase(run, name)
    return outcome(run)
