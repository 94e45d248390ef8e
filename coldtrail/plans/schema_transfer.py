"""Export and import an archive's schemas so that its values deserialize identically wherever they are restored."""

from pyspark.sql import DataFrame

from coldtrail.functions.display import format_message
from coldtrail.functions.sql import named_columns
from coldtrail.functions.text import parse_strict_json
from coldtrail.operators import schemas
from coldtrail.operators.folds import write_text_files
from coldtrail.operators.gates import evaluate_gates, verdicts
from coldtrail.operators.schemas import TOPIC_SCHEMA
from coldtrail.plans.outputs import record_gates
from coldtrail.sources.folder import Folder
from coldtrail.sources.tables import Tables
from coldtrail.sources.versions import VersionedStore
from coldtrail.workspace import materialize, run_concurrently

EXPORT_SCHEMA = """MAP<STRING, STRUCT<
    id: BIGINT, schemaType: STRING, schema: STRING,
    references: ARRAY<STRUCT<name: STRING, subject: STRING, version: INT>>,
    subjects: ARRAY<STRUCT<subject: STRING, version: INT>>>>"""


def write_exports(tables: Tables, topics: DataFrame, version: Folder) -> DataFrame:
    """Write one JSON file per topic whose schema IDs are all registered, plus ``receipts`` and ``gates`` for ``topics``."""
    source_registry = schemas.registry(tables.registry_schemas, "source")
    plan = version.write(
        "schemas",
        schemas.export_plan(
            materialize(schemas.used_ids(tables.log_records)), source_registry
        ),
    )
    json_entry_expr = """'"' || schema_id || '":' || to_json(struct(
        schema_id AS id, schema_type AS schemaType, schema_text AS schema, refs AS `references`, subjects))"""
    receipts = write_text_files(
        plan.where("exported"),
        version,
        "'exports/' || topic || '.json'",
        ["schema_id"],
        json_entry_expr,
        keys=["topic"],
        head="'{'",
        separator=",\n",
        tail="}\n",
    )
    evidence = evaluate_gates(
        plan,
        "topic",
        format_message("id %s is not in the registry", "schema_id"),
        exported="found",
    )
    topic_verdicts = verdicts(
        topics.select("topic"),
        "topic",
        ["exported"],
        [evidence],
        need_evidence=["exported"],
    )
    run_concurrently(
        tables.spark,
        lambda: version.write("receipts", receipts),
        lambda: record_gates(version, topic_verdicts, "topic", "schema_export"),
    )
    return plan


def export_schemas(tables: Tables, out: Folder) -> DataFrame:
    """Export the schemas of every topic in the log or the catalog, replacing the previous exports in ``out``."""
    topics = (
        tables.log_records.select("topic")
        .union(tables.topic_catalog.select("topic"))
        .distinct()
    )
    with VersionedStore(out).publish() as version:
        return write_exports(tables, topics, version)


def read_exports(folder: Folder) -> DataFrame:
    """Read each topic's schemas from the latest exports. Evaluation fails if a file's checksum differs from its receipt."""
    store = VersionedStore(folder)
    receipts = store.read("receipts")
    verified_content_expr = "if(sha2(content, 256) <=> sha256, string(content), raise_error('export changed: ' || file_path))"
    return (
        store.latest()
        .with_content(receipts, "file_path")
        .select(
            "topic",
            *named_columns(
                export=parse_strict_json(verified_content_expr, EXPORT_SCHEMA)
            )
        )
        .selectExpr(
            "topic",
            "inline(map_values(export)) AS (schema_id, schema_type, schema_text, refs, subjects)",
        )
    )


def import_schemas(
    exports: DataFrame, target_registry: DataFrame, out: Folder
) -> DataFrame:
    """Merge exports into a copy of the target registry, preserving schema IDs, and report which IDs resolve afterwards."""
    with VersionedStore(out).publish() as version:
        plan = version.write(
            "plan", schemas.import_plan(materialize(exports), target_registry)
        )
        registrations = (
            plan.where("action = 'import'")
            .selectExpr("schema_id", "inline(subjects)")
            .distinct()
        )
        merged_registry, _ = run_concurrently(
            out.spark,
            lambda: version.write(
                "registry", schemas.merged_registry(plan, target_registry)
            ),
            lambda: version.write(
                "imported", registrations.orderBy("subject", "version")
            ),
        )
    comparison = schemas.agreement(
        plan.select("schema_id", "schema_text").distinct(), merged_registry
    )
    result = plan.join(comparison, "schema_id")
    return result.select(
        *TOPIC_SCHEMA,
        "action",
        "subject_versions",
        *named_columns(resolves_after="identical")
    )
