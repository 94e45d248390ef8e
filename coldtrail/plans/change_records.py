"""Build the change record that an approver signs before a topic's retention is reduced."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from coldtrail.functions.display import format_bytes, format_message, format_thousands
from coldtrail.functions.sql import named_columns, string_literal
from coldtrail.operators import consumers, retention
from coldtrail.operators.evidence import parse_validation_reports
from coldtrail.operators.gates import unpivot_gate_results
from coldtrail.operators.log_profile import watermarks
from coldtrail.plans.baseline import Baseline
from coldtrail.plans.reports import Section, write_documents
from coldtrail.plans.retention_change import prune_gate
from coldtrail.plans.schema_transfer import write_exports
from coldtrail.policy import Policy
from coldtrail.sources.archive import Archive, Copies
from coldtrail.sources.folder import Folder
from coldtrail.sources.tables import Tables
from coldtrail.sources.versions import VersionedStore
from coldtrail.workspace import run_concurrently, write_tables

# Failure message for each prune gate check.
GATE_FAILURE_MESSAGES = {
    "backup_verified": "backup not verified",
    "anchor_intact": "manifest anchor missing or changed",
    "sealed_verified": "sealed objects missing, damaged or not locked",
    "backup_covers": "sealed backup does not cover the topic",
    "topic_unchanged": "topic changed since the baseline",
    "unambiguous": "segments too close to the cut",
    "newest_survives": "no record would survive",
    "none_emptied": "partitions would be emptied",
    "consumers_acked": "consumer groups not acknowledged",
}
# Additional SQL conditions required for approval, keyed by their failure message.
REQUIREMENTS = {
    "validation report missing or not clean": "validated",
    "schemas not exported": "schema_export_sha256 IS NOT NULL",
    "records not in the sealed backup": "unprotected_records = 0",
}


class ChangeInputs(NamedTuple):
    """Inputs to a change record. The baseline and verification are recomputed if not provided."""

    copies: Copies
    baseline: Baseline | None = None
    verification: Folder | None = None


def build_staged_plan(
    tables: Tables, sealed_archive: Archive, policy: Policy
) -> DataFrame:
    return retention.build_staged_retention_plan(
        tables.log_records,
        tables.broker_files,
        watermarks(tables.partition_marks),
        consumers.positions(tables.group_commits),
        sealed_archive.main().entries,
        policy,
    )


def _get_validation_status(
    tables: Tables, working_archive: Archive, verification_gates: DataFrame
) -> DataFrame:
    """Return the anchor and the backup tool's validation result for each main backup.

    Archives not created by an external tool have no validation report, so they fall back to the verification result.
    """
    main_backups = working_archive.main().backups
    if "run_id" in main_backups.columns:
        reports = main_backups.join(
            parse_validation_reports(tables.evidence_files),
            ["run_id", "backup_id"],
            "left",
        )
    else:
        fallback_reports = verification_gates.select(
            "topic", "passed", *named_columns(result_line="'see verification'")
        )
        reports = main_backups.join(fallback_reports, "topic", "left")
    return reports.select(
        "topic", "result_line", *named_columns(validated="passed"), "anchor_sha256"
    )


def _build_gate_attachments(
    tables: Tables, inputs: ChangeInputs, out: Folder, policy: Policy
) -> dict[str, DataFrame]:
    """Return the prune gate results, plus the verification results and consumer inventory they are based on."""
    copies, baseline, verification = inputs
    gates = prune_gate(tables, copies, out, policy, baseline, verification)
    verification_gates = VersionedStore(
        verification or VersionedStore(out).latest() / "verification"
    ).read("gates")
    groups = VersionedStore(out).read("consumers").groupBy("topic", "group_id")
    agg_exprs = named_columns(
        partitions="count(*)",
        behind="count(acknowledged)",
        acknowledged="bool_and(acknowledged)",
    )
    verification_gates = verification_gates.withColumnRenamed("backup_id", "topic")
    return {
        "gates": gates,
        "verification": verification_gates,
        "consumers": groups.agg(*agg_exprs),
    }


def _build_attachments(
    tables: Tables, inputs: ChangeInputs, version: Folder, policy: Policy
) -> dict[str, DataFrame]:
    def export_schemas() -> DataFrame:
        write_exports(tables, tables.topic_catalog, version / "schema_export")
        return (version / "schema_export").read("receipts")

    gate_attachments, exports, stages = run_concurrently(
        tables.spark,
        lambda: _build_gate_attachments(tables, inputs, version / "prune_gate", policy),
        export_schemas,
        lambda: version.write(
            "stages", build_staged_plan(tables, inputs.copies.sealed, policy)
        ),
    )
    validation_status = _get_validation_status(
        tables, inputs.copies.working, gate_attachments["verification"]
    )
    written_tables = write_tables(
        version,
        watermarks=watermarks(tables.partition_marks),
        paperwork=validation_status,
    )
    return written_tables | gate_attachments | {"exports": exports, "stages": stages}


def _build_summary(
    topics: DataFrame, attachments: dict[str, DataFrame], policy: Policy
) -> DataFrame:
    final_stage = attachments["stages"].where(
        f"retention_days = {policy.retention_days}"
    )
    per_topic_dfs = [
        attachments["watermarks"]
        .groupBy("topic")
        .agg(
            *named_columns(
                partitions="count(*)", offsets="sum(high_offset - low_offset)"
            )
        ),
        attachments["paperwork"].drop("result_line"),
        attachments["gates"].select(
            "topic",
            "anchor_intact",
            *named_columns(verified="backup_verified", gate_passed="passed"),
            "details",
        ),
        attachments["exports"].select(
            "topic", *named_columns(schema_export_sha256="sha256")
        ),
        attachments["consumers"]
        .groupBy("topic")
        .agg(
            *named_columns(
                consumer_groups="count(*)",
                unacknowledged_groups="count_if(NOT acknowledged)",
            )
        ),
        final_stage.drop("retention_days", "step_bytes"),
    ]
    for df in per_topic_dfs:
        topics = topics.join(df, "topic", "left")
    failure_exprs = [
        f"{string_literal(message)} || ' (' || details[{string_literal(gate)}] || ')'"
        for gate, message in GATE_FAILURE_MESSAGES.items()
    ]
    failure_exprs += [
        f"if({condition}, NULL, {string_literal(message)})"
        for message, condition in REQUIREMENTS.items()
    ]
    headline = format_message(
        f"{policy.retention_days} days of retention free %s of %s (%s of %s records) "
        "and overtake %s of %s consumer groups",
        format_bytes("deleted_bytes"),
        format_bytes("(deleted_bytes + kept_bytes)"),
        format_thousands("deleted_records"),
        format_thousands("offsets"),
        "groups_behind",
        "consumer_groups",
    )
    open_points = f"concat_ws('; ', {', '.join(failure_exprs)})"
    status_columns = named_columns(
        headline=headline,
        open_points=open_points,
        ready="gate_passed AND open_points = ''",
    )
    return topics.fillna(0).fillna(False).select("*", *status_columns).drop("details")


def _build_sections(attachments: dict[str, DataFrame]) -> dict[str, Section]:
    gate_item = format_message(
        "`%s`: %s - %s", "gate", "if(passed, 'PASS', 'FAIL')", "detail"
    )
    return {
        "Prune gate": Section(
            unpivot_gate_results(attachments["gates"], "topic"), "gate", gate_item
        ),
        "Watermarks": Section(
            attachments["watermarks"],
            "format_string('%010d', partition_no)",
            format_message(
                "partition %s: log start %s, high watermark %s",
                "partition_no",
                "low_offset",
                "high_offset",
            ),
        ),
        "Validation and anchor": Section(
            attachments["paperwork"],
            "''",
            format_message(
                "%s (clean: %s); anchor `%s`",
                "result_line",
                "validated",
                "anchor_sha256",
            ),
        ),
        "Independent verification": Section(
            unpivot_gate_results(attachments["verification"], "topic"),
            "gate",
            gate_item,
        ),
        "Schema export": Section(
            attachments["exports"],
            "''",
            format_message("%s, SHA-256 `%s`", "file_path", "sha256"),
        ),
        "Consumer groups": Section(
            attachments["consumers"],
            "group_id",
            format_message(
                "%s: behind the cut in %s of %s partitions, acknowledged: %s",
                "group_id",
                "behind",
                "partitions",
                "acknowledged",
            ),
        ),
        "Staged plan": Section(
            attachments["stages"],
            "format_string('%010d', 1000000000 - retention_days)",
            format_message(
                "%s days: frees a further %s, keeps %s; %s groups behind, %s records unprotected",
                "retention_days",
                format_bytes("step_bytes"),
                format_bytes("kept_bytes"),
                "groups_behind",
                format_thousands("unprotected_records"),
            ),
        ),
    }


def assemble_change_records(
    tables: Tables, inputs: ChangeInputs, out: Folder, policy: Policy
) -> DataFrame:
    """Write one document per topic with its attachments as tables, and return one summary row per topic.

    A topic is ``ready`` only if it passes the prune gate and all :data:`REQUIREMENTS`.
    """
    with VersionedStore(out).publish() as version:
        attachments = _build_attachments(tables, inputs, version, policy)
        summary = version.write(
            "summary",
            _build_summary(tables.topic_catalog.select("topic"), attachments, policy),
        )
        title = format_message(
            "# Change record for %s\n\n%s.\n\nOpen points: %s.",
            "topic",
            "headline",
            "if(ready, 'none', open_points)",
        )
        documents = write_documents(
            summary,
            "topic",
            title,
            _build_sections(attachments),
            version,
            "'topics/' || topic || '.md'",
        )
        version.write("documents", documents)
    return summary
