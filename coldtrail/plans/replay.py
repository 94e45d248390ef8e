"""Replay sealed backups into a live cluster in acknowledged, rate-limited, resumable waves.

Records are first restored to a table. A topic is rejected if any of its objects is unreadable or any of its batches
is too large. Each wave then sends a bounded slice of each remaining partition, in order. After a restart or a task
failure during a send (:mod:`send_ledger`), the replay resumes from the offsets already in the cluster, so no
duplicates are sent. The rate limit is enforced as an average over each wave.
"""

import time
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame

from coldtrail.functions.display import format_message
from coldtrail.functions.records import record_size, source_offset
from coldtrail.functions.sql import named_columns
from coldtrail.operators import restoring
from coldtrail.operators.gates import evaluate_gates, verdicts
from coldtrail.operators.ordered import with_running_aggregates, sum_measure
from coldtrail.operators.restoring import (
    BATCH_OVERHEAD,
    RECORD_OVERHEAD,
    TARGET_PARTITION_KEY,
)
from coldtrail.plans.group_resets import ConsumerGroupClient, reset_groups
from coldtrail.plans.outputs import record_gates
from coldtrail.plans.restore import RestoreResult, write_full_restore
from coldtrail.plans.send_ledger import SendAttempt
from coldtrail.policy import Policy, TimeWindow
from coldtrail.sources.archive import Archive
from coldtrail.sources.folder import Folder
from coldtrail.sources.versions import VersionedStore
from coldtrail.workspace import broadcast_if_small, materialize

DEFAULT_BYTES_PER_SECOND = 120_000_000
WAVE_SECONDS = 60
ATTEMPTS_PER_WAVE = 4

_PROGRESS_FILE = "waves-acknowledged"


class ReplayTarget(Protocol):
    """The target of a replay, such as :class:`coldtrail.sources.kafka.KafkaCluster`."""

    def send(self, records: DataFrame, batch_bytes: int) -> None:
        """Append log records in batches, preserving order within each task, and block until all are acknowledged."""

    def fetch(self, topics: DataFrame) -> DataFrame:
        """Return the log records in the given topics."""


def schedule_batches(records: DataFrame, policy: Policy, wave_bytes: int) -> DataFrame:
    """Split each partition into write batches and assign each batch to a ``wave``.

    Every partition is spread evenly across all waves so that the largest one does not become a straggler.
    Each wave contains about ``wave_bytes``, plus or minus one batch per partition.
    """
    batches = materialize(
        records.groupBy(
            *TARGET_PARTITION_KEY,
            *named_columns(batch_no=f"target_offset div {policy.batch_records}"),
        ).agg(
            *named_columns(
                records="count(*)",
                batch_bytes=f"sum({record_size()} + {RECORD_OVERHEAD}) + {BATCH_OVERHEAD}",
            )
        )
    )
    num_waves = -(
        -(batches.selectExpr("sum(batch_bytes)").first()[0] or 0) // wave_bytes
    )
    partition_sizes = batches.groupBy(*TARGET_PARTITION_KEY).agg(
        *named_columns(partition_bytes="sum(batch_bytes)")
    )
    running_totals = with_running_aggregates(
        batches,
        TARGET_PARTITION_KEY,
        "batch_no",
        bytes_before=sum_measure("batch_bytes"),
    )
    wave_cols = named_columns(wave=f"int(bytes_before / partition_bytes * {num_waves})")
    return running_totals.join(partition_sizes, TARGET_PARTITION_KEY).select(
        *batches.columns, *wave_cols
    )


def _summarize_schedule(
    restore: RestoreResult, batches: DataFrame, policy: Policy
) -> DataFrame:
    """Summarize the planned volume and blocking issues for each partition with records or skipped objects."""
    batch_stats = batches.groupBy(*TARGET_PARTITION_KEY).agg(
        *named_columns(
            records="sum(records)",
            batches="count(*)",
            wire_bytes="sum(batch_bytes)",
            oversized_batches=f"count_if(batch_bytes > {policy.max_message_bytes})",
            last_wave="max(wave)",
        )
    )
    skipped_counts = restore.skipped.groupBy(*TARGET_PARTITION_KEY).agg(
        *named_columns(skipped_objects="count(*)")
    )
    return batch_stats.join(skipped_counts, TARGET_PARTITION_KEY, "full").fillna(0)


def _prepare_replay(
    archive: Archive, version: Folder, policy: Policy, wave_bytes: int
) -> None:
    requests = restoring.build_restore_requests(
        archive.backups, "-restored", TimeWindow()
    )
    restore, _ = write_full_restore(archive, requests, version, policy)
    batches = version.write(
        "batches", schedule_batches(restore.records, policy, wave_bytes)
    )
    version.write("schedule", _summarize_schedule(restore, batches, policy))
    unlisted_topics = (
        archive.listings.where("listing IS NULL")
        .select("backup_id")
        .join(requests, "backup_id")
    )
    evidence = [
        evaluate_gates(
            unlisted_topics,
            "target_topic",
            "'no valid manifest lists the topic'",
            objects_read="false",
        ),
        evaluate_gates(
            restore.skipped,
            "target_topic",
            format_message("%s: %s", "object_key", "reason"),
            objects_read="false",
        ),
        evaluate_gates(
            batches,
            "target_topic",
            format_message(
                "partition %s, batch %s has %s bytes",
                "partition_no",
                "batch_no",
                "batch_bytes",
            ),
            batches_fit=f"batch_bytes <= {policy.max_message_bytes}",
        ),
    ]
    gate_results = verdicts(
        requests.select("target_topic"),
        "target_topic",
        ["objects_read", "batches_fit"],
        evidence,
    )
    record_gates(version, gate_results, "target_topic", "replay")


def _stage_waves(
    plan_version: Folder, batches: DataFrame, version: Folder, policy: Policy
) -> None:
    """Write the batches' records partitioned by wave, so that sending a wave reads only its own data."""
    batch_key = [*TARGET_PARTITION_KEY, "batch_no"]
    records = plan_version.read("records").select(
        "*", *named_columns(batch_no=f"target_offset div {policy.batch_records}")
    )
    scheduled_records = records.join(batches.select(*batch_key, "wave"), batch_key)
    version.write(
        "records", scheduled_records.hint("rebalance", "wave"), partition_by=["wave"]
    )


def _read_target_offsets(cluster: ReplayTarget, topics: DataFrame) -> DataFrame:
    """Return the partition, target offset and source offset of each record in the target topics."""
    offset_cols = named_columns(
        target_topic="topic",
        target_offset="record_offset",
        source_offset=source_offset(),
    )
    return materialize(
        cluster.fetch(topics.selectExpr("target_topic AS topic")).select(
            "partition_no", *offset_cols
        )
    )


def _compute_resume_positions(target_offsets: DataFrame) -> DataFrame:
    """Return each partition's highest delivered source offset. Records are sent in source order, so sending resumes after it."""
    return broadcast_if_small(
        materialize(
            target_offsets.groupBy(*TARGET_PARTITION_KEY).agg(
                *named_columns(arrived_to="max(source_offset)")
            )
        )
    )


def _send_wave(
    records: DataFrame,
    batches: DataFrame,
    batch_bytes: int,
    resume_positions: DataFrame,
    cluster: ReplayTarget,
    ledger: Folder,
) -> None:
    for _ in range(ATTEMPTS_PER_WAVE):
        attempt = SendAttempt(ledger)
        unsent_records = records.join(
            resume_positions, TARGET_PARTITION_KEY, "left"
        ).where("(source_offset <= arrived_to) IS NOT TRUE")
        cluster.send(
            attempt.guarded(unsent_records).withColumnRenamed("target_topic", "topic"),
            batch_bytes,
        )
        batches = attempt.settle(batches)
        if batches.isEmpty():
            return
        records = records.join(
            broadcast_if_small(batches), TARGET_PARTITION_KEY, "left_semi"
        )
        resume_positions = _compute_resume_positions(
            _read_target_offsets(cluster, batches.select("target_topic").distinct())
        )
    raise ConnectionError(
        f"a wave was broken off {ATTEMPTS_PER_WAVE} times; start the replay again to go on"
    )


def _send_waves(
    batches: DataFrame,
    staging_folder: Folder,
    target_offsets: DataFrame,
    cluster: ReplayTarget,
    bytes_per_second: int,
    pause: Callable[[float], None],
) -> None:
    resume_positions = _compute_resume_positions(target_offsets)
    next_wave = int(staging_folder.files.read(_PROGRESS_FILE) or 0)
    size_aggs = named_columns(size="sum(batch_bytes)", largest="max(batch_bytes)")
    pending_waves = (
        batches.where(f"wave >= {next_wave}").groupBy("wave").agg(*size_aggs)
    )
    for wave, wave_bytes, max_batch_bytes in pending_waves.orderBy("wave").collect():
        start_time = time.monotonic()
        wave_inputs = staging_folder.read(f"records/wave={wave}"), batches.where(
            f"wave = {wave}"
        )
        _send_wave(
            *wave_inputs,
            max_batch_bytes,
            resume_positions,
            cluster,
            staging_folder / "ledger",
        )
        staging_folder.files.write(_PROGRESS_FILE, str(wave + 1).encode())
        pause(max(0.0, wave_bytes / bytes_per_second - (time.monotonic() - start_time)))


def replay(
    archive: Archive,
    out: Folder,
    policy: Policy,
    cluster: ReplayTarget | None = None,
    bytes_per_second: int = DEFAULT_BYTES_PER_SECOND,
    pause: Callable[[float], None] = time.sleep,
    groups: ConsumerGroupClient | None = None,
) -> DataFrame:
    """Plan a replay and, if a ``cluster`` is given, execute it. Return the schedule per partition.

    The target topics must exist, be empty, and match the partition counts and settings in the ``topics`` table.
    Until sending starts, every call rebuilds the plan, so a repaired archive or a changed policy takes effect.
    Finally, the consumer ``groups`` are reset using the offsets read back from the cluster; see :func:`reset_groups`.
    """
    plan_store = VersionedStore(out / "prepared")
    staging_store = VersionedStore(out / "waves")
    if staging_store.latest() is None:
        with plan_store.publish() as version:
            _prepare_replay(archive, version, policy, bytes_per_second * WAVE_SECONDS)
    plan_version = plan_store.latest()
    eligible_topics = plan_version.read("gates").where("passed").select("target_topic")
    if cluster is not None and not eligible_topics.isEmpty():
        batches = plan_version.read("batches").join(eligible_topics, "target_topic")
        target_offsets = _read_target_offsets(cluster, eligible_topics)
        if staging_store.latest() is None:
            if not target_offsets.isEmpty():
                raise FileExistsError(
                    "a target topic already holds records; a replay never appends"
                )
            with staging_store.publish() as version:
                _stage_waves(plan_version, batches, version, policy)
        _send_waves(
            batches,
            staging_store.latest(),
            target_offsets,
            cluster,
            bytes_per_second,
            pause,
        )
        group_offsets = plan_version.read("group_offsets").join(
            eligible_topics, "target_topic"
        )
        reset_groups(
            group_offsets,
            _read_target_offsets(cluster, eligible_topics),
            out / "group_resets",
            groups,
        )
    topic_status = eligible_topics.select(
        "*", *named_columns(status="'planned'" if cluster is None else "'acknowledged'")
    )
    return (
        plan_version.read("schedule")
        .join(topic_status, "target_topic", "left")
        .fillna({"status": "refused"})
    )
