"""Apply an approved retention change: rerun the prune gate, lower retention, and validate the broker's deletions.

The new settings are written to a copy of the catalog. The tool that manages the brokers applies them from there.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from coldtrail.functions.display import format_message
from coldtrail.functions.sql import named_columns, string_literal, total
from coldtrail.functions.times import DAY_MS
from coldtrail.operators import consumers, retention
from coldtrail.operators.gates import (
    failed_gates,
    evaluate_gates,
    stop_at_first_failure,
    verdicts,
)
from coldtrail.operators.log_profile import watermarks
from coldtrail.plans import retention_change
from coldtrail.plans.baseline import Baseline
from coldtrail.plans.outputs import record_gates
from coldtrail.plans.retention_change import Prediction
from coldtrail.policy import Policy
from coldtrail.sources.archive import Copies
from coldtrail.sources.folder import Folder
from coldtrail.sources.tables import Tables
from coldtrail.sources.versions import VersionedStore
from coldtrail.workspace import run_concurrently

STEPS = ("gate", "prediction", "prune_check", "reclaim", "consumers")
#: If no approval is stored, the change is assumed to have been approved this long before ``policy.now_ms``.
MAX_APPROVAL_AGE_MS = DAY_MS

_RETENTION_CONFIG_KEY = string_literal("retention.ms")
_RETENTION_VALUE_EXPR = (
    f"get(filter(configs, config -> config.name = {_RETENTION_CONFIG_KEY}), 0).value"
)


def lower_retention(
    catalog: DataFrame, eligible_topics: DataFrame, out: Folder, policy: Policy
) -> DataFrame:
    """Write and return a copy of the catalog with the policy's retention applied to ``eligible_topics``.

    A topic updated by an earlier run keeps its stored row, including ``changed_at_ms``, unless the target retention
    has changed. The ``changes`` table lists only the topics updated by this call.
    """
    store = VersionedStore(out)
    target_retention = string_literal(str(policy.retention_days * DAY_MS))
    current = catalog.select("*", *named_columns(changed_at_ms="bigint(NULL)"))
    if store.latest():
        previous_updates = store.read("topic_catalog").where(
            "changed_at_ms IS NOT NULL"
        )
        current = current.join(previous_updates, "topic", "left_anti").unionByName(
            previous_updates
        )
    to_update = current.join(eligible_topics, "topic", "left_semi").where(
        f"NOT {_RETENTION_VALUE_EXPR} <=> {target_retention}"
    )
    other_configs = f"filter(coalesce(configs, array()), config -> NOT config.name <=> {_RETENTION_CONFIG_KEY})"
    retention_config = f"struct({_RETENTION_CONFIG_KEY} AS name, {target_retention} AS value, 'DYNAMIC_TOPIC_CONFIG' AS source)"
    new_values = {
        "configs": f"concat({other_configs}, array({retention_config}))",
        "changed_at_ms": f"{policy.now_ms}L",
    }
    updated = to_update.select(
        *named_columns(**{name: name for name in to_update.columns} | new_values)
    )
    with store.publish() as version:
        version.write(
            "changes",
            to_update.select(
                "topic",
                *named_columns(before=_RETENTION_VALUE_EXPR, after=target_retention),
            ),
        )
        return version.write(
            "topic_catalog",
            current.join(to_update, "topic", "left_anti").unionByName(updated),
        )


def _build_failure_evidence(step_verdicts: DataFrame, step: str) -> DataFrame:
    return evaluate_gates(
        step_verdicts,
        "topic",
        format_message("fails %s", failed_gates()),
        **{step: "passed"},
    )


def _build_consumer_evidence(tables: Tables) -> DataFrame:
    outcomes = consumers.out_of_range(
        consumers.positions(tables.group_commits),
        watermarks(tables.partition_marks, "after"),
    )
    detail = format_message(
        "group %s: %s silent skips, %s errors without cause",
        "group_id",
        "silent",
        "spurious",
    )
    return evaluate_gates(outcomes, "topic", detail, consumers="outcome != 'mismatch'")


def run_retention_change(
    tables: Tables,
    copies: Copies,
    out: Folder,
    policy: Policy,
    approved: Prediction | None = None,
    baseline: Baseline | None = None,
    verification: Folder | None = None,
) -> DataFrame:
    """Run :data:`STEPS` for each topic, stopping at its first failure. Retention is lowered once the first two pass."""
    topics = tables.topic_catalog.select("topic")

    def get_approved_prediction() -> Prediction:
        if approved is None and VersionedStore(out / "approved").latest() is None:
            backdated_policy = replace(
                policy, now_ms=policy.now_ms - MAX_APPROVAL_AGE_MS
            )
            retention_change.predict_pruning(
                tables, out / "approved", backdated_policy, baseline
            )
        return approved or Prediction.stored_in(out / "approved")

    with VersionedStore(out / "runs").publish() as version:
        prediction, gate_verdicts = run_concurrently(
            tables.spark,
            get_approved_prediction,
            lambda: retention_change.prune_gate(
                tables, copies, version / "prune_gate", policy, baseline, verification
            ),
        )
        new_prediction = Prediction.stored_in(version / "prune_gate")
        changes = version.write(
            "changed_segments",
            retention.prediction_changes(prediction.segments, new_prediction.segments),
        )
        eligible_topics = gate_verdicts.where("passed").join(
            changes, "topic", "left_anti"
        )
        catalog = lower_retention(
            tables.topic_catalog, eligible_topics, out / "catalog", policy
        )
        check_verdicts, reclaim_results = run_concurrently(
            tables.spark,
            lambda: retention_change.prune_check(
                tables, prediction, copies.sealed, version / "prune_check", policy
            ),
            lambda: retention_change.check_reclaimed_bytes(
                tables, prediction, version / "reclaim"
            ),
        )
        evidence = [
            _build_failure_evidence(gate_verdicts, "gate"),
            retention_change.build_prediction_change_evidence(changes, "prediction"),
            _build_failure_evidence(check_verdicts, "prune_check"),
            retention_change.build_reclaim_evidence(reclaim_results),
            _build_consumer_evidence(tables),
        ]
        topic_verdicts = verdicts(
            topics,
            "topic",
            STEPS,
            evidence,
            need_evidence=["gate", "prune_check", "reclaim"],
        )
        topic_verdicts = record_gates(
            version,
            stop_at_first_failure(topic_verdicts, STEPS),
            "topic",
            "retention_change",
        )

    approved_totals = prediction.segments.groupBy("topic").agg(
        *named_columns(approved_bytes=total("log_bytes", "fate = 'deleted'"))
    )
    change_totals = changes.groupBy("topic").agg(
        *named_columns(changed_segments="count(*)", changed_bytes="sum(log_bytes)")
    )
    return (
        topics.join(approved_totals, "topic", "left")
        .join(change_totals, "topic", "left")
        .fillna(0)
        .join(topic_verdicts.select("topic", "stopped_at"), "topic")
        .join(
            catalog.select(
                "topic", *named_columns(retention_setting=_RETENTION_VALUE_EXPR)
            ),
            "topic",
        )
    )
