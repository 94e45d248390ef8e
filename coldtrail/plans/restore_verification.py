"""Reconcile restored topics with the source data and check that every difference is explained."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.functions.display import format_message
from coldtrail.functions.sql import named_columns, string_literal
from coldtrail.operators import consumers, restore_checks, schemas
from coldtrail.operators.digest_trees import DigestTree, differing_ranges
from coldtrail.operators.digests import PARTITION_DAY
from coldtrail.operators.gates import evaluate_gates, verdicts
from coldtrail.operators.log_profile import watermarks
from coldtrail.operators.restore_checks import RESTORED_DAY_KEY
from coldtrail.plans.baseline import Baseline, build_source_digest_tree
from coldtrail.plans.outputs import record_gates
from coldtrail.plans.restore import read_restored_table
from coldtrail.policy import Policy
from coldtrail.sources.archive import Archive
from coldtrail.sources.folder import Folder
from coldtrail.sources.tables import Tables
from coldtrail.sources.versions import VersionedStore
from coldtrail.workspace import (
    broadcast_if_small,
    in_background,
    materialize,
    run_concurrently,
)

RESTORE_GATES = (
    "offsets_increasing",
    "create_time_preserved",
    "inside_window",
    "days_match",
    "differences_explained",
    "samples_decode",
    "schemas_resolve",
    "group_mapped",
)
GROUP_OFFSET_KEY = ["restore_id", "group_id", "partition_no"]


@dataclass(frozen=True)
class RestoreSource:
    """The source of the restores. A precomputed ``baseline`` avoids a log scan, and precomputed ``hazards`` an archive scan."""

    archive: Archive
    policy: Policy
    baseline: Baseline | None = None
    hazards: DataFrame | None = None


def _evaluate_restore_gates(
    df: DataFrame, template: str, *value_exprs: str, **conditions: str
) -> DataFrame:
    return evaluate_gates(
        df, "restore_id", format_message(template, *value_exprs), **conditions
    )


def build_record_evidence(checks: DataFrame) -> list[DataFrame]:
    return [
        _evaluate_restore_gates(
            checks,
            "partition %s: %s records untraced, %s out of order, %s from another partition",
            "partition_no",
            "missing_header",
            "not_increasing",
            "partition_mismatch",
            offsets_increasing="missing_header + not_increasing + partition_mismatch = 0",
        ),
        _evaluate_restore_gates(
            checks,
            "partition %s: %s records without create time, %s restamped",
            "partition_no",
            "non_create_time",
            "ts_header_mismatch",
            create_time_preserved="non_create_time + ts_header_mismatch = 0",
        ),
        _evaluate_restore_gates(
            checks,
            "partition %s: %s records outside the window",
            "partition_no",
            "outside_window",
            inside_window="outside_window = 0",
        ),
    ]


def _check_records(
    tables: Tables, record_metadata: DataFrame, version: Folder
) -> DataFrame:
    checks = version.write(
        "record_checks",
        restore_checks.record_checks(tables.restore_runs, record_metadata),
    )
    finding_expr = format_message(
        "FINDING restore %s, partition %s: %s records repeat a header key",
        "restore_id",
        "partition_no",
        "doubled_headers",
    )
    checks.where("doubled_headers > 0").selectExpr(finding_expr).write.text(
        (version / "findings").uri
    )
    return checks


class Expectation(NamedTuple):
    """Reference data for verification: the source's daily digests and the records each window is predicted to miss."""

    source: DigestTree
    missing: DataFrame

    @classmethod
    def of(cls, tables: Tables, restore_source: RestoreSource) -> "Expectation":
        runs = tables.restore_runs

        def get_source_tree() -> DigestTree:
            if restore_source.baseline:
                return restore_source.baseline.tree
            return build_source_digest_tree(
                restore_checks.filter_to_restore_date_range(
                    tables.log_records, runs, tables.restored_records
                )
            )

        def predict_missing_records() -> DataFrame:
            return restore_checks.predicted_missing(
                runs,
                restore_source.archive,
                restore_source.policy,
                restore_source.hazards,
            )

        return cls(
            *run_concurrently(tables.spark, get_source_tree, predict_missing_records)
        )


def compare_days(
    tables: Tables, restored_tree: DigestTree, expected: Expectation
) -> DataFrame:
    return restore_checks.compare_daily_roots(
        tables.restore_runs,
        restored_tree.roots,
        expected.source.roots,
        expected.missing,
    )


def _build_day_evidence(
    tables: Tables, restored_tree: DigestTree, expected: Expectation, version: Folder
) -> DataFrame:
    differing_days = compare_days(tables, restored_tree, expected).where(
        "status IN ('explained', 'unexplained')"
    )
    differing_days = version.write("differing_days", differing_days)
    days_with_runs = differing_days.join(tables.restore_runs, "restore_id")
    offset_ranges = differing_ranges(
        days_with_runs, expected.source, PARTITION_DAY, restored_tree, RESTORED_DAY_KEY
    )
    version.write("differing_ranges", offset_ranges)
    return _evaluate_restore_gates(
        differing_days,
        "partition %s, %s: %s of %s records restored, %s predicted missing",
        "partition_no",
        "day",
        "restored",
        "source_records",
        "predicted_missing",
        days_match="NOT must_match",
        differences_explained="status = 'explained'",
    )


def decode_sample(tables: Tables, record_metadata: DataFrame) -> DataFrame:
    sample = restore_checks.sample_evenly(tables.restored_records, record_metadata)
    return restore_checks.decode_sampled_records(
        sample, schemas.registry(tables.registry_schemas, "target")
    )


def _build_sample_evidence(sample: DataFrame) -> DataFrame:
    message_args = (
        "partition %s, offset %s: %s",
        "partition_no",
        "target_offset",
        "outcome",
    )
    return materialize(
        _evaluate_restore_gates(sample, *message_args, samples_decode="outcome = 'ok'")
    )


def _build_schema_evidence(tables: Tables, record_metadata: DataFrame) -> DataFrame:
    schema_checks = restore_checks.check_schema_resolution(
        record_metadata, schemas.registry_agreement(tables.registry_schemas)
    )
    return materialize(
        _evaluate_restore_gates(
            schema_checks,
            "id %s differs between the registries",
            "schema_id",
            schemas_resolve="identical",
        )
    )


def map_group_offsets(
    tables: Tables, record_metadata: DataFrame, backups: DataFrame
) -> DataFrame:
    partition_watermarks = watermarks(tables.partition_marks)
    return consumers.check_offset_mapping(
        tables.restore_runs,
        record_metadata,
        backups,
        tables.group_commits,
        partition_watermarks,
    )


def _build_group_evidence(
    tables: Tables, record_metadata: DataFrame, backups: DataFrame
) -> DataFrame:
    mapping_evidence = _evaluate_restore_gates(
        map_group_offsets(tables, record_metadata, backups),
        "partition %s: stopped at source offset %s, resumes at target offset %s, which holds %s",
        "partition_no",
        "source_offset",
        "target_offset",
        "found_offset",
        group_mapped="ok",
    )
    no_group_evidence = _evaluate_restore_gates(
        tables.restore_runs.where("group_id IS NULL"), "", group_mapped="true"
    )
    return materialize(mapping_evidence.unionByName(no_group_evidence))


def verify_restores(
    tables: Tables, out: Folder, restore_source: RestoreSource
) -> DataFrame:
    """Evaluate :data:`RESTORE_GATES` for every restore; ``group_mapped`` is null if it has no consumer group.

    The restored records are scanned three times: for their time range, for per-record metadata and hashes, and for
    the sample. Only sampled record values are shuffled. Days that differ from the source are written to
    ``differing_days``, and the mismatched offset ranges to ``differing_ranges``.
    """
    expectation_task = in_background(
        tables.spark, lambda: Expectation.of(tables, restore_source)
    )
    with VersionedStore(out).publish() as version, expectation_task as get_expectation:
        record_metadata = materialize(
            restore_checks.extract_record_metadata(tables.restored_records)
        )
        checks, *evidence = run_concurrently(
            tables.spark,
            lambda: _check_records(tables, record_metadata, version),
            lambda: _build_day_evidence(
                tables,
                restore_checks.build_restored_digest_tree(record_metadata),
                get_expectation(),
                version,
            ),
            lambda: _build_sample_evidence(decode_sample(tables, record_metadata)),
            lambda: _build_schema_evidence(tables, record_metadata),
            lambda: _build_group_evidence(
                tables, record_metadata, restore_source.archive.backups
            ),
        )
        record_counts = checks.groupBy("restore_id").agg(
            *named_columns(records="sum(records)")
        )
        restores = (
            tables.restore_runs.select("restore_id", "group_id")
            .join(record_counts, "restore_id", "left")
            .fillna(0)
        )
        evidence += [
            *build_record_evidence(checks),
            _evaluate_restore_gates(
                restores, "nothing was restored", days_match="records > 0"
            ),
        ]
        gates_requiring_evidence = ["samples_decode", "schemas_resolve", "group_mapped"]
        gate_results = verdicts(
            restores,
            "restore_id",
            RESTORE_GATES,
            evidence,
            need_evidence=gates_requiring_evidence,
        )
        gate_results = gate_results.withColumn(
            "group_mapped", F.expr("nvl2(group_id, group_mapped, NULL)")
        ).drop("group_id")
        return record_gates(version, gate_results, "restore_id", "verify_restore")


def to_restored_records_schema(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Convert a target's records to the ``restored_records`` schema, so that lineage comes only from their headers."""
    records_with_restore_id = records.join(
        broadcast_if_small(runs.select("target_topic", "restore_id")), "target_topic"
    )
    return records_with_restore_id.drop("target_topic", "source_offset")


def with_target_restores(tables: Tables, target: Folder, policy: Policy) -> Tables:
    """Return ``tables`` with its restores replaced by the topics that this library restored into ``target``.

    A restore's ID is the hash of its topic name. A full restore must migrate the offsets of the policy's required group.
    """
    topics = read_restored_table(target, "topics")
    group_id_expr = (
        f"if(job = 'full', nullif({string_literal(policy.required_group)}, ''), NULL)"
    )
    runs = materialize(
        topics.select(
            "*",
            *named_columns(restore_id="xxhash64(target_topic)", group_id=group_id_expr),
        )
    )
    commits = tables.group_commits.where("side = 'source'")
    if not runs.where("job = 'full'").isEmpty():
        target_commits = named_columns(
            side="'target'", topic="target_topic", committed_offset="target_offset"
        )
        target_commits = read_restored_table(target, "group_offsets").select(
            "group_id", "partition_no", *target_commits
        )
        commits = commits.unionByName(target_commits, allowMissingColumns=True)
    records = to_restored_records_schema(read_restored_table(target), runs)
    return tables.replacing(
        restore_runs=runs, restored_records=records, group_commits=commits
    )


def translate_group_offsets(tables: Tables, out: Folder) -> DataFrame:
    """Upsert each consumer group's resume offsets for every restored topic, and return the stored table."""
    committed_offsets = consumers.positions(tables.group_commits)
    record_metadata = restore_checks.extract_record_metadata(tables.restored_records)
    translated_offsets = consumers.offset_translation(
        tables.restore_runs, record_metadata, committed_offsets
    )
    store = VersionedStore(out)
    store.upsert("group_offsets", translated_offsets, GROUP_OFFSET_KEY)
    return store.read_by_key("group_offsets", GROUP_OFFSET_KEY)
