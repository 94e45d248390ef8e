"""Decide whether an incremental backup allows lowering retention, using the same jobs as any other backup."""

import posixpath

from pyspark.sql import DataFrame

from coldtrail.functions.display import format_message
from coldtrail.functions.sql import named_columns
from coldtrail.operators.gates import failed_gates, evaluate_gates, verdicts
from coldtrail.plans.backup_verification import verify_backups
from coldtrail.plans.baseline import Baseline
from coldtrail.plans.outputs import record_gates
from coldtrail.plans.retention_change import prune_gate
from coldtrail.plans.sealing import seal
from coldtrail.policy import Policy
from coldtrail.sources.archive import SEALED_FOLDER, Archive, Copies
from coldtrail.sources.folder import Folder
from coldtrail.sources.manifests import snapshot_offsets
from coldtrail.sources.versions import VersionedStore
from coldtrail.streaming.incremental_backup import IncrementalBackup
from coldtrail.streaming.runner import results
from coldtrail.workspace import run_concurrently


def get_sealed_folder(backup: IncrementalBackup) -> Folder:
    """Return the sealed folder of the last completed run. Sealed manifests are immutable, so each run has its own."""
    return (
        backup.out
        / SEALED_FOLDER
        / posixpath.basename(results(backup.out).latest().uri)
    )


def evaluate_offload_readiness(
    backup: IncrementalBackup, policy: Policy, baseline: Baseline | None = None
) -> DataFrame:
    """Verify every catalog topic's backup, seal those that pass, and run the prune gate on them.

    Returns one row per topic with its failed checks and gates. ``sealed_records`` and ``failed_gates`` are null for
    topics that were not sealed. Each step's gate results are written to a new version of the ``decisions`` folder.
    """
    tables = backup.tables
    working = backup.archive()
    sealed_folder = get_sealed_folder(backup)
    with VersionedStore(backup.out / "decisions").publish() as version:
        verification = version / "verification"
        backup_verdicts = verify_backups(
            working, tables, verification, policy, baseline
        )
        valid_backups = working.backups.join(
            backup_verdicts.where("passed"), "backup_id", "left_semi"
        )
        receipts = seal(
            Archive(valid_backups, working.store),
            sealed_folder,
            version / "receipts",
            count_records=True,
        )
        seal_evidence = evaluate_gates(
            receipts,
            "topic",
            format_message("%s, but not verified", "action"),
            sealed="verified",
        )
        seal_verdicts = verdicts(
            valid_backups.select("topic"), "topic", ["sealed"], [seal_evidence]
        )
        copies = Copies(
            working,
            Archive.in_folder(
                sealed_folder, valid_backups.select("backup_id", "topic")
            ),
        )
        candidate_tables = tables.replacing(
            topic_catalog=tables.topic_catalog.join(valid_backups, "topic", "left_semi")
        )
        gate_verdicts, _ = run_concurrently(
            tables.spark,
            lambda: prune_gate(
                candidate_tables,
                copies,
                version / "prune_gate",
                policy,
                baseline,
                verification,
            ),
            lambda: record_gates(version / "seal", seal_verdicts, "topic", "seal"),
        )
    objects_by_topic = VersionedStore(verification).read("objects").groupBy("topic")
    offsets_by_topic = snapshot_offsets(working.backups).groupBy(
        *named_columns(topic="backup_id")
    )
    return (
        tables.topic_catalog.select("topic")
        .join(
            objects_by_topic.agg(
                *named_columns(records="sum(records)", objects="count(*)")
            ),
            "topic",
            "left",
        )
        .join(
            offsets_by_topic.agg(*named_columns(snapshot_offsets="count(*)")),
            "topic",
            "left",
        )
        .fillna(0)
        .select("topic", "records", "snapshot_offsets", "objects")
        .join(
            backup_verdicts.select(
                *named_columns(topic="backup_id", failed_checks=failed_gates())
            ),
            "topic",
        )
        .join(
            receipts.select("topic", *named_columns(sealed_records="archived_records")),
            "topic",
            "left",
        )
        .join(
            gate_verdicts.select("topic", *named_columns(failed_gates=failed_gates())),
            "topic",
            "left",
        )
    )
