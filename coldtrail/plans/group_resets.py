"""Reset consumer group offsets on restored topics and verify the committed offsets.

A restore is only usable once its consumers resume at their first unread record. A reset can fail without affecting the
records, for example while a group still has active members, so the offsets are always read back from the cluster.
Resets that did not take effect fail the ``reset_applied`` gate.
"""

from itertools import groupby
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from coldtrail.functions.display import format_message
from coldtrail.functions.records import source_offset
from coldtrail.functions.sql import named_columns
from coldtrail.operators import consumers
from coldtrail.operators.folds import write_text_files
from coldtrail.operators.gates import evaluate_gates, verdicts
from coldtrail.operators.restoring import TARGET_PARTITION_KEY
from coldtrail.plans.outputs import record_gates
from coldtrail.sources.folder import Folder
from coldtrail.sources.manifests import snapshot_offsets
from coldtrail.sources.tables import RESTORED_PARTITION_KEYS, Tables
from coldtrail.sources.versions import VersionedStore
from coldtrail.workspace import broadcast_if_small, materialize, create_scratch_folder

GROUP_PARTITION_KEY = ["group_id", *TARGET_PARTITION_KEY]
_POSITIONS_SCHEMA = pa.schema(
    {
        "group_id": pa.string(),
        "target_topic": pa.string(),
        "partition_no": pa.int32(),
        "committed_offset": pa.int64(),
    }
)


class ConsumerGroupClient(Protocol):
    """Client for a cluster's consumer group offsets, such as :class:`coldtrail.sources.kafka.KafkaGroups`."""

    def commit(self, group_id: str, offsets: dict[tuple[str, int], int]) -> None:
        """Commit a group's offsets, keyed by topic and partition. A rejected commit does not raise."""

    def committed(self, group_id: str) -> dict[tuple[str, int], int]:
        """Return the group's current committed offsets."""


def _write_reset_files(planned_offsets: DataFrame, version: Folder) -> None:
    """Write one CSV file per group, for ``kafka-consumer-groups --reset-offsets --from-file``."""
    line_expr = "concat_ws(',', target_topic, partition_no, target_offset)"
    write_text_files(
        planned_offsets,
        version,
        "'groups/' || group_id || '.csv'",
        TARGET_PARTITION_KEY,
        line_expr,
    ).count()


def _write_reset_outcomes(
    subjects: DataFrame, subject_column: str, outcomes: DataFrame, version: Folder
) -> DataFrame:
    """Write the ``outcomes`` table, its gate results, and reset files for the resets not yet applied."""
    outcomes = version.write("outcomes", outcomes)
    detail_columns = (
        "group_id",
        "partition_no",
        "committed_offset",
        "target_offset",
        "outcome",
    )
    description = format_message(
        "group %s, partition %s stands at %s instead of %s: %s", *detail_columns
    )
    evidence = evaluate_gates(
        outcomes, subject_column, description, reset_applied="outcome = 'applied'"
    )
    record_gates(
        version,
        verdicts(subjects, subject_column, ["reset_applied"], [evidence]),
        subject_column,
        "group_reset",
    )
    _write_reset_files(outcomes.where("outcome != 'applied'"), version)
    return outcomes


def _commit_offsets(
    planned_offsets: DataFrame, group_client: ConsumerGroupClient
) -> DataFrame:
    """Commit the planned offsets and read them back.

    The driver processes one group at a time, and a group's size is bounded by the size of the cluster.
    """
    scratch_folder = create_scratch_folder(planned_offsets.sparkSession)
    rows = planned_offsets.orderBy("group_id").toLocalIterator()

    def write_positions(name: str, positions: list[tuple]) -> None:
        table = pa.Table.from_pylist(
            [dict(zip(_POSITIONS_SCHEMA.names, row)) for row in positions],
            _POSITIONS_SCHEMA,
        )
        pq.write_table(table, buffer := pa.BufferOutputStream())
        scratch_folder.files.write(f"{name}.parquet", buffer.getvalue())

    write_positions("none", [])
    for index, (group_id, group_rows) in enumerate(
        groupby(rows, lambda row: row.group_id)
    ):
        group_client.commit(
            group_id,
            {
                (row.target_topic, row.partition_no): row.target_offset
                for row in group_rows
            },
        )
        write_positions(
            f"group-{index}",
            [
                (group_id, *topic_partition, offset)
                for topic_partition, offset in group_client.committed(group_id).items()
            ],
        )
    return planned_offsets.sparkSession.read.schema(
        from_arrow_schema(_POSITIONS_SCHEMA)
    ).parquet(scratch_folder.uri)


def reset_groups(
    group_offsets: DataFrame,
    target_records: DataFrame,
    out: Folder,
    group_client: ConsumerGroupClient | None = None,
) -> None:
    """Translate ``group_offsets`` to resume offsets using the records actually on the target cluster, and commit them.

    Without a ``group_client``, the resets are only written to files. An offset verified by a previous call is never
    reset again, since its consumers may have advanced.
    """
    store = VersionedStore(out)
    previous_version = store.latest()
    source_offsets = group_offsets.select(
        *GROUP_PARTITION_KEY, *named_columns(source_offset="snapshot_offset")
    )
    with store.publish() as version:
        planned_offsets = version.write(
            "offsets",
            consumers.with_resume_offsets(
                source_offsets, target_records, TARGET_PARTITION_KEY
            ),
        )
        topics, already_applied = (
            planned_offsets.select("target_topic").distinct(),
            None,
        )
        if previous_version and "outcomes" in previous_version.names():
            already_applied = previous_version.read("outcomes").where(
                "outcome = 'applied'"
            )
            planned_offsets = planned_offsets.join(
                already_applied, GROUP_PARTITION_KEY, "left_anti"
            )
        if group_client is None:
            _write_reset_files(planned_offsets, version)
            if already_applied is not None:
                version.write("outcomes", already_applied)
            return
        with_committed = planned_offsets.join(
            _commit_offsets(planned_offsets, group_client), GROUP_PARTITION_KEY, "left"
        )
        outcomes = consumers.classify_reset_outcomes(
            with_committed, target_records, TARGET_PARTITION_KEY
        )
        _write_reset_outcomes(
            topics,
            "target_topic",
            (
                outcomes
                if already_applied is None
                else outcomes.unionByName(already_applied)
            ),
            version,
        )


def check_resets(tables: Tables, out: Folder) -> DataFrame:
    """For each restore that migrated a group, check that every group in its backup's snapshot is at its planned offset.

    The check uses each group's latest commit, so run it before the consumers are started.
    """
    runs = tables.restore_runs.where("group_id IS NOT NULL").select(
        "restore_id", "backup_id", "target_topic"
    )
    restored = tables.restored_records.join(
        broadcast_if_small(runs), "restore_id", "left_semi"
    )
    restored = materialize(
        restored.select(
            *RESTORED_PARTITION_KEYS,
            "target_offset",
            *named_columns(source_offset=source_offset()),
        )
    )
    target_positions = consumers.positions(
        tables.group_commits, "target"
    ).withColumnRenamed("topic", "target_topic")
    group_offsets = (
        runs.join(
            snapshot_offsets(tables.backup_sets).where("snapshot_offset >= 0"),
            "backup_id",
        )
        .join(target_positions, GROUP_PARTITION_KEY, "left")
        .select(
            "restore_id",
            *GROUP_PARTITION_KEY,
            *named_columns(source_offset="snapshot_offset"),
            "committed_offset",
        )
        .distinct()
    )
    planned_offsets = consumers.with_resume_offsets(
        group_offsets, restored, RESTORED_PARTITION_KEYS
    )
    with VersionedStore(out).publish() as version:
        outcomes = consumers.classify_reset_outcomes(
            planned_offsets, restored, RESTORED_PARTITION_KEYS
        )
        return _write_reset_outcomes(
            runs.select("restore_id"), "restore_id", outcomes, version
        )
