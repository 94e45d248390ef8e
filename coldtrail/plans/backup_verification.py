"""Verify backups independently of the tool that wrote them."""

from functools import reduce

from pyspark.sql import DataFrame

from coldtrail.functions.display import format_message
from coldtrail.functions.sql import named_columns, string_literal
from coldtrail.operators import consumers, hazards, manifest_checks, object_checks
from coldtrail.operators.digest_trees import DigestTree, differing_ranges
from coldtrail.operators.digests import PARTITION_DAY
from coldtrail.operators.gates import evaluate_gates, verdicts
from coldtrail.operators.log_profile import filter_by_topics, watermarks
from coldtrail.operators.object_checks import BACKUP_DAY_KEY
from coldtrail.plans.baseline import Baseline, build_source_digest_tree
from coldtrail.plans.outputs import record_gates
from coldtrail.policy import Policy
from coldtrail.sources.archive import Archive
from coldtrail.sources.folder import Folder
from coldtrail.sources.manifests import is_anchored, snapshot_offsets
from coldtrail.sources.tables import Tables
from coldtrail.sources.versions import VersionedStore
from coldtrail.workspace import materialize, run_concurrently, write_tables

BACKUP_GATES = (
    "topic_listed",
    "covers",
    "no_gaps_or_pruned",
    "config_captured",
    "objects_match",
    "objects_decode",
    "offset_headers_ok",
    "content_matches",
    "snapshot_matches",
)
DECODING_GATES = ("objects_decode", "offset_headers_ok", "content_matches")


def _evaluate_backup_gates(
    rows: DataFrame, template: str, *format_args: str, **conditions: str
) -> DataFrame:
    return evaluate_gates(
        rows, "backup_id", format_message(template, *format_args), **conditions
    )


def _build_manifest_evidence(
    archive: Archive, offset_bounds: DataFrame, expected_offsets: DataFrame
) -> list[DataFrame]:
    partition_counts = offset_bounds.groupBy("topic").agg(
        *named_columns(partitions="count(*)")
    )
    retention_expr = "listing.configurations['retention.ms']"
    return [
        _evaluate_backup_gates(
            archive.listings.where("listing IS NULL"),
            "no valid manifest lists topic %s",
            "topic",
            **dict.fromkeys(BACKUP_GATES, "false"),
        ),
        _evaluate_backup_gates(
            manifest_checks.check_coverage(archive.partitions, expected_offsets),
            "partition %s holds %s..%s of %s..%s, with %s breaks and %s miscounted entries",
            "partition_no",
            "first_offset",
            "last_offset",
            "expected_first",
            "expected_last",
            "breaks",
            "miscounted",
            covers="covered",
        ),
        _evaluate_backup_gates(
            archive.partitions,
            "partition %s has %s gaps and %s pruned ranges",
            "partition_no",
            "array_size(gaps)",
            "array_size(pruned)",
            no_gaps_or_pruned="array_size(gaps) + array_size(pruned) = 0",
        ),
        _evaluate_backup_gates(
            archive.listings.join(partition_counts, "topic", "left"),
            "retention.ms is %s, and %s of %s partitions are captured",
            retention_expr,
            "listing.original_partition_count",
            "partitions",
            config_captured=f"{retention_expr} = '-1' AND listing.original_partition_count = coalesce(partitions, 0)",
        ),
    ]


def _build_snapshot_evidence(
    backups: DataFrame, group_commits: DataFrame, policy: Policy
) -> list[DataFrame]:
    offset_evidence = _evaluate_backup_gates(
        consumers.check_group_snapshots(backups, consumers.positions(group_commits)),
        "group %s, partition %s: snapshot %s, live %s",
        "group_id",
        "partition_no",
        "snapshot_offset",
        "live_offset",
        snapshot_matches="status = 'same'",
    )
    if not policy.required_group:
        return [offset_evidence]
    group_literal = string_literal(policy.required_group)
    group_offsets = snapshot_offsets(backups).where(f"group_id = {group_literal}")
    backups_missing_group = backups.where("backup_id = topic").join(
        group_offsets, "backup_id", "left_anti"
    )
    return [
        offset_evidence,
        _evaluate_backup_gates(
            backups_missing_group,
            "the snapshot lacks group %s",
            group_literal,
            snapshot_matches="false",
        ),
    ]


def build_checksum_evidence(
    fingerprinted_entries: DataFrame, key_column: str = "backup_id"
) -> DataFrame:
    """Evaluate the ``objects_match`` gate on entries that include their object's actual size and hash."""
    status = object_checks.CHECKSUM_STATUS
    return evaluate_gates(
        fingerprinted_entries,
        key_column,
        format_message("%s: %s", "object_key", status),
        objects_match=f"{status} = 'ok'",
    )


def build_object_evidence(inspected_objects: DataFrame) -> list[DataFrame]:
    """Evaluate the checksum, decoding and offset/timestamp header gates on inspected objects."""
    prev_last_offset = "lag(last_offset) OVER (PARTITION BY backup_id, partition_no ORDER BY start_offset)"
    return [
        build_checksum_evidence(inspected_objects),
        _evaluate_backup_gates(
            inspected_objects,
            "%s: %s, %s records where the manifest says %s",
            "object_key",
            "status",
            "records",
            "record_count",
            objects_decode="header_matches",
        ),
        _evaluate_backup_gates(
            inspected_objects.where("records > 0").select(
                "*", *named_columns(offset_before=prev_last_offset)
            ),
            "%s: starts at %s after %s, %s offset breaks, %s bad offset and %s bad timestamp headers",
            "object_key",
            "first_offset",
            "offset_before",
            "offset_breaks",
            "bad_offset_headers",
            "bad_timestamp_headers",
            objects_decode="offset_breaks = 0 AND (offset_before IS NULL OR try_add(offset_before, 1) = first_offset)",
            offset_headers_ok="bad_offset_headers + bad_timestamp_headers = 0",
        ),
    ]


def _build_content_evidence(differing_days: DataFrame) -> DataFrame:
    return _evaluate_backup_gates(
        differing_days,
        "partition %s, %s: %s, with %s records in the source and %s archived",
        "partition_no",
        "day",
        "status",
        "source_records",
        "archived_records",
        content_matches="false",
    )


def _record_anchors(backups: DataFrame, version: Folder) -> None:
    """Write each manifest's hash and validate it against the previously recorded hash, if any."""
    anchor_columns = named_columns(
        anchor_sha256="sha2(manifest, 256)",
        manifest_bytes="bigint(octet_length(manifest))",
    )
    version.write("anchors", backups.select("backup_id", *anchor_columns))
    anchored_backups = backups.where("anchor_sha256 IS NOT NULL")
    evidence = _evaluate_backup_gates(
        anchored_backups,
        "the manifest no longer hashes to %s",
        "anchor_sha256",
        anchor_intact=is_anchored(),
    )
    gate_results = verdicts(
        backups.select("backup_id"), "backup_id", ["anchor_intact"], [evidence]
    )
    record_gates(version / "anchor", gate_results, "backup_id", "verify_backup")


def verify_backups(
    archive: Archive,
    tables: Tables,
    out: Folder,
    policy: Policy,
    baseline: Baseline | None = None,
    checksums_only: bool = False,
) -> DataFrame:
    """Evaluate :data:`BACKUP_GATES` for every backup. Corrupt data fails gates but never aborts the job.

    Each object is read once, and only record hashes are shuffled. Days that differ from the source are written to
    ``differing_days``, and the mismatched offset ranges to ``differing_ranges``.

    ``checksums_only`` skips decoding and the gates that require it. Passing a stored ``baseline`` avoids rereading the
    log. The manifest hash check (``anchor_intact``) is written separately from the other gates.
    """
    archive = archive.parsed()
    offset_bounds = watermarks(tables.partition_marks)
    expected_offsets = manifest_checks.compute_expected_offsets(
        archive.backups, offset_bounds
    )
    gates = [
        gate for gate in BACKUP_GATES if not (checksums_only and gate in DECODING_GATES)
    ]

    def build_metadata_evidence() -> DataFrame:
        evidence = _build_manifest_evidence(archive, offset_bounds, expected_offsets)
        evidence += _build_snapshot_evidence(
            archive.backups, tables.group_commits, policy
        )
        return materialize(reduce(DataFrame.unionByName, evidence))

    def write_gate_results(evidence: list[DataFrame]) -> DataFrame:
        gate_results = verdicts(
            archive.backups.select("backup_id"),
            "backup_id",
            gates,
            evidence,
            ["covers"],
        )
        return record_gates(version, gate_results, "backup_id", "verify_backup")

    def scan_archive() -> DigestTree:
        inspection = object_checks.inspect_archive(archive)
        reports = {
            "time_window_hazards": hazards.label_out_of_bounds_frames(
                inspection.frames
            ),
            "objects": inspection.objects,
        }
        return run_concurrently(
            tables.spark, inspection.tree, lambda: write_tables(version, **reports)
        )[0]

    def get_source_tree() -> DigestTree:
        return (
            baseline.tree
            if baseline
            else build_source_digest_tree(
                filter_by_topics(tables.log_records, archive.backups)
            )
        )

    with VersionedStore(out).publish() as version:
        metadata_tasks = build_metadata_evidence, lambda: _record_anchors(
            archive.backups, version
        )
        if checksums_only:
            metadata_evidence, _ = run_concurrently(tables.spark, *metadata_tasks)
            return write_gate_results(
                [
                    metadata_evidence,
                    build_checksum_evidence(archive.store.fingerprint(archive.entries)),
                ]
            )
        archive_tree, source_tree, metadata_evidence, _ = run_concurrently(
            tables.spark, scan_archive, get_source_tree, *metadata_tasks
        )
        comparison = object_checks.compare_daily_digests(
            archive.backups, archive_tree.roots, source_tree.roots, expected_offsets
        )
        differing_days = comparison.where("status NOT IN ('same', 'partial')").drop(
            "archive_digest"
        )
        differing_days = version.write("differing_days", differing_days)
        days_with_topic = differing_days.join(
            archive.backups.select("backup_id", "topic"), "backup_id"
        )
        ranges = differing_ranges(
            days_with_topic, source_tree, PARTITION_DAY, archive_tree, BACKUP_DAY_KEY
        )
        return run_concurrently(
            tables.spark,
            lambda: write_gate_results(
                [
                    metadata_evidence,
                    *build_object_evidence(version.read("objects")),
                    _build_content_evidence(differing_days),
                ]
            ),
            lambda: version.write("differing_ranges", ranges),
        )[0]


def read_stored_verdicts(verification_folder: Folder, backups: DataFrame) -> DataFrame:
    """Read the gate results of a full :func:`verify_backups` run, excluding backups whose manifest has since changed."""
    store = VersionedStore(verification_folder)
    gates = store.read("gates")
    if not set(DECODING_GATES) <= set(gates.columns):
        raise ValueError(
            f"the verification in {verification_folder.uri} only compared checksums"
        )
    current_hashes = backups.select(
        "backup_id", *named_columns(anchor_sha256="sha2(manifest, 256)")
    )
    return gates.join(
        store.read("anchors").join(current_hashes, current_hashes.columns),
        "backup_id",
        "left_semi",
    )
