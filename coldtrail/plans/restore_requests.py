"""Process restore requests end to end: validate the sealed copy, restore it, and verify the output."""

from pyspark.sql import DataFrame

from coldtrail.functions.display import format_message
from coldtrail.functions.records import schema_id
from coldtrail.functions.sql import named_columns
from coldtrail.functions.times import in_window
from coldtrail.operators import restoring, schemas
from coldtrail.operators.folds import write_text_files
from coldtrail.operators.gates import (
    failed_gates,
    gate_lines,
    unpivot_gate_results,
    evaluate_gates,
    stop_at_first_failure,
    verdicts,
)
from coldtrail.operators.object_checks import CHECKSUM_STATUS
from coldtrail.plans.baseline import Baseline
from coldtrail.plans.outputs import record_gates
from coldtrail.plans.restore import (
    build_batch_fit_evidence,
    raise_if_topics_exist,
    write_restore,
)
from coldtrail.plans.restore_verification import (
    RestoreSource,
    to_restored_records_schema,
    verify_restores,
)
from coldtrail.policy import Policy
from coldtrail.sources.archive import ARCHIVE_ORDER, Archive, Copies
from coldtrail.sources.folder import Folder
from coldtrail.sources.manifests import ENTRY_KEYS, is_anchored
from coldtrail.sources.object_format import READABLE
from coldtrail.sources.tables import Tables
from coldtrail.sources.trees import EVIDENCE_FOLDER
from coldtrail.sources.versions import VersionedStore
from coldtrail.workspace import materialize, materialize_all

PHASE = "restore_request"
STEPS = ("anchor", "objects", "schemas", "batch_fit", "verify")


def _inspect_entries(
    sealed_archive: Archive, entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the entries with their object status, and the frame metadata without payloads.

    Each object is decoded once here, regardless of how many requests reference its backup.
    """
    object_cols = ["status", "actual_bytes", "actual_sha256"]
    columns = [
        *object_cols,
        "frame_no",
        "record_offset",
        "timestamp_ms",
        "record_bytes",
        "value_start",
    ]
    frames = sealed_archive.records(columns, ENTRY_KEYS, entries, keep_frameless=True)
    frames = materialize(
        frames.select("*", *named_columns(schema_id=schema_id("value_start"))).drop(
            "value_start"
        )
    )
    object_stats = frames.groupBy(*ENTRY_KEYS, *object_cols).agg(
        *named_columns(max_record_bytes="max(record_bytes)")
    )
    return entries.join(object_stats, ENTRY_KEYS, "left"), frames.where(
        "frame_no IS NOT NULL"
    )


def _run_pre_restore_checks(
    tables: Tables, sealed_archive: Archive, requests: DataFrame, policy: Policy
) -> tuple[list[DataFrame], DataFrame]:
    """Return gate evidence for the pre-restore steps, and the schema IDs required by each request's records."""
    backups = sealed_archive.backups.select(
        "backup_id", *named_columns(anchored=is_anchored())
    )
    requested_backups = requests.join(backups, "backup_id", "left")
    anchored_requests = requested_backups.where("anchored")
    objects, frames = _inspect_entries(
        sealed_archive,
        sealed_archive.entries.join(anchored_requests, "backup_id", "left_semi"),
    )
    selected_entries = restoring.get_requested_entries(
        sealed_archive, anchored_requests, policy
    ).where("selected")
    selected_entries = selected_entries.select(*ENTRY_KEYS, "target_topic").join(
        requests.drop("backup_id", "topic"), "target_topic"
    )
    required_schema_ids = (
        frames.join(selected_entries, ENTRY_KEYS)
        .where(in_window("timestamp_ms"))
        .groupBy("restore_id", "partition_no", "record_offset")
        .agg(
            *named_columns(
                schema_id=f"min_by(schema_id, struct({', '.join(ARCHIVE_ORDER)}))"
            )
        )
        .select("restore_id", "schema_id")
    )
    objects, required_schema_ids = materialize_all(
        objects, required_schema_ids.dropna().distinct()
    )
    max_record_sizes = objects.groupBy("backup_id").agg(
        *named_columns(max_record_bytes="max(max_record_bytes)")
    )
    evidence = [
        evaluate_gates(
            requested_backups,
            "restore_id",
            format_message("%s is not sealed as anchored", "backup_id"),
            anchor="anchored",
        ),
        evaluate_gates(
            selected_entries.join(objects, ENTRY_KEYS),
            "restore_id",
            format_message("%s: %s, %s", "object_key", CHECKSUM_STATUS, "status"),
            objects=f"{CHECKSUM_STATUS} = 'ok' AND status = '{READABLE}'",
        ),
        evaluate_gates(
            required_schema_ids.join(
                schemas.registry_agreement(tables.registry_schemas), "schema_id", "left"
            ),
            "restore_id",
            format_message(
                "id %s is %s",
                "schema_id",
                "if(in_source, 'another schema in the target', 'not in the source')",
            ),
            schemas="in_source AND (identical OR NOT in_target)",
        ),
        build_batch_fit_evidence(
            restoring.with_batch_fit(max_record_sizes, policy).join(
                requests, "backup_id"
            ),
            "restore_id",
            policy,
        ),
    ]
    return evidence, required_schema_ids


def _import_schemas(
    registry_schemas: DataFrame, required_schema_ids: DataFrame, version: Folder
) -> DataFrame:
    """Write a copy of the target registry with the required schemas added, and return both registries."""
    source, target = (
        schemas.registry(registry_schemas, name) for name in ("source", "target")
    )
    missing_schemas = source.join(required_schema_ids, "schema_id", "left_semi").join(
        target, "schema_id", "left_anti"
    )
    updated_target = version.write(
        "registry", target.unionByName(missing_schemas)
    ).select("*", *named_columns(registry="'target'"))
    return registry_schemas.where("registry = 'source'").unionByName(updated_target)


def _write_request_logs(
    gate_results: DataFrame, requests: DataFrame, backup_sets: DataFrame, out: Folder
) -> None:
    """Write one log per request to the folder of the run that created its backup."""
    runs = requests.join(
        backup_sets.select("backup_id", "run_id").dropna(), "backup_id"
    )
    lines = gate_lines(
        unpivot_gate_results(gate_results, "restore_id"), "restore_id", PHASE
    ).join(runs, "restore_id")
    log_path_expr = f"concat(run_id, '/logs/{PHASE}-', restore_id, '.log')"
    write_text_files(
        lines, out / EVIDENCE_FOLDER, log_path_expr, ["line"], "line"
    ).count()


def process_restore_requests(
    tables: Tables,
    copies: Copies,
    target: Folder,
    policy: Policy,
    baseline: Baseline | None = None,
) -> DataFrame:
    """Run :data:`STEPS` for each row of ``restore_runs``, stopping at the first failed step.

    A request is restored into the topic ``TARGET_TOPIC.RESTORE_ID`` only if it passes every step before ``verify``.
    """
    sealed_archive = copies.sealed.parsed()
    override_cols = named_columns(
        target_topic="concat(target_topic, '.', restore_id)", group_id="string(NULL)"
    )
    requests = tables.restore_runs.select(
        *tables.restore_runs.drop("target_topic", "group_id").columns, *override_cols
    )
    raise_if_topics_exist(target, requests)
    evidence, required_schema_ids = _run_pre_restore_checks(
        tables, sealed_archive, requests, policy
    )
    evidence = materialize_all(*(df.dropna() for df in evidence))
    restore_ids = requests.select("restore_id")
    passed_prechecks = verdicts(restore_ids, "restore_id", STEPS[:-1], evidence).where(
        "passed"
    )
    eligible_requests = materialize(
        requests.join(passed_prechecks, "restore_id", "left_semi")
    )

    with VersionedStore(target).publish(whole=False) as version:
        registries = _import_schemas(
            tables.registry_schemas,
            required_schema_ids.join(eligible_requests, "restore_id", "left_semi"),
            version,
        )
        records = to_restored_records_schema(
            write_restore(
                sealed_archive, eligible_requests, version, "request", policy
            ).records,
            eligible_requests,
        )
        restored_tables = tables.replacing(
            restore_runs=eligible_requests,
            restored_records=records,
            registry_schemas=registries,
        )
        verification = verify_restores(
            restored_tables,
            version / "verification",
            RestoreSource(copies.working, policy, baseline),
        )
        evidence.append(
            evaluate_gates(
                verification,
                "restore_id",
                format_message("fails %s", failed_gates()),
                verify="passed",
            )
        )
        gate_results = stop_at_first_failure(
            verdicts(restore_ids, "restore_id", STEPS, evidence), STEPS
        )
        gate_results = record_gates(version, gate_results, "restore_id", PHASE)
        _write_request_logs(gate_results, requests, tables.backup_sets, target)

    differing_days = VersionedStore(version / "verification").read("differing_days")
    differing_days = differing_days.where("must_match").groupBy("restore_id").count()
    outcome_cols = named_columns(
        restored="records",
        failed_checks=failed_gates(),
        differing_days="coalesce(count, 0)",
    )
    outcomes = verification.join(differing_days, "restore_id", "left").select(
        "restore_id", *outcome_cols
    )
    return gate_results.select("restore_id", "stopped_at").join(
        outcomes, "restore_id", "left"
    )
