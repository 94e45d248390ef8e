"""Streaming queries that incrementally process a table's new files and return the resulting state.

The input table must be a folder. Each call processes the files added since the last call with the same ``out``,
then stops. To run continuously, pass an ``interval`` to the jobs in :mod:`coldtrail.streaming`.
"""

from pyspark.sql import DataFrame, SparkSession

from coldtrail.operators import retention
from coldtrail.operators.archiving import DEFAULT_OBJECT_BYTES
from coldtrail.operators.log_profile import watermarks
from coldtrail.plans.baseline import open_baseline
from coldtrail.plans.retention_change import get_baseline_expiry
from coldtrail.plans.stream_offload import evaluate_offload_readiness
from coldtrail.policy import DEFAULT_POLICY, Policy
from coldtrail.sources.archive import working_archive
from coldtrail.sources.folder import Folder
from coldtrail.sources.kafka import KafkaCluster
from coldtrail.sources.tables import Tables
from coldtrail.streaming import monitoring, restore_consumer
from coldtrail.streaming.incremental_backup import IncrementalBackup
from coldtrail.streaming.runner import read_table_stream
from coldtrail.workspace import resolve_output_folder


def _read_input_stream(
    spark: SparkSession, data_dir: str, table: str = "log_records"
) -> DataFrame:
    return read_table_stream(spark, table, f"{data_dir}/{table}.parquet")


def _run_backup(
    spark: SparkSession,
    data_dir: str,
    out: str | None,
    object_max_bytes: int,
    bootstrap_servers: str | None,
) -> IncrementalBackup:
    """Run one incremental backup from files or Kafka. Without a topic catalog, every topic in the files is archived."""
    tables = Tables.in_folder(spark, data_dir)
    if bootstrap_servers is None:
        stream_df = _read_input_stream(spark, data_dir)
        tables = (
            tables
            if "topic_catalog.parquet" in Folder.at(spark, data_dir).names()
            else None
        )
    else:
        cluster = KafkaCluster(spark, bootstrap_servers)
        topics_df = tables.topic_catalog.select("topic")
        watermarks_df = watermarks(tables.partition_marks).join(
            topics_df, "topic", "left_semi"
        )
        stream_df = cluster.follow(topics_df)
        tables = tables.replacing(log_records=cluster.scan(watermarks_df))
    backup = IncrementalBackup(
        resolve_output_folder(spark, out), tables, object_max_bytes
    )
    backup.run(stream_df)
    return backup


def follow_backup(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    object_max_bytes: int = DEFAULT_OBJECT_BYTES,
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """Append new log records to the archive in ``out/archive``."""
    return _run_backup(
        spark, data_dir, out, object_max_bytes, bootstrap_servers
    ).listed_partitions()


def follow_offload(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    baseline_dir: str | None = None,
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """Append new log records to an archive, verify and seal it, then check whether retention can be lowered."""
    backup = _run_backup(spark, data_dir, out, DEFAULT_OBJECT_BYTES, bootstrap_servers)
    return evaluate_offload_readiness(
        backup, policy, open_baseline(spark, baseline_dir)
    )


def follow_daily_stats(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update each partition's daily statistics with new log records."""
    output_folder = resolve_output_folder(spark, out)
    monitoring.track_daily_stats(
        _read_input_stream(spark, data_dir), output_folder
    ).awaitTermination()
    return monitoring.read_daily_stats(output_folder)


def follow_late_records(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Flag new log records that are late relative to the maximum event time seen in their partition."""
    output_folder = resolve_output_folder(spark, out)
    monitoring.track_late_records(
        _read_input_stream(spark, data_dir), output_folder, policy
    ).awaitTermination()
    return monitoring.late_records(output_folder)


def follow_backup_lag(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    archive_dir: str | None = None,
    baseline_dir: str | None = None,
    keep_horizons: bool = False,
) -> DataFrame:
    """Alert on partitions whose backup lags the log or does not cover the records that retention deletes next."""
    tables = Tables.in_folder(spark, data_dir)
    output_folder = resolve_output_folder(spark, out)
    if not keep_horizons:
        prediction_df = retention.prediction(
            get_baseline_expiry(tables, open_baseline(spark, baseline_dir)), policy
        )
        monitoring.publish_horizons(
            working_archive(tables, archive_dir).main(), prediction_df, output_folder
        )
    monitoring.track_backup_lag(
        _read_input_stream(spark, data_dir), output_folder
    ).awaitTermination()
    if not keep_horizons:
        monitoring.refresh_lag_alerts(output_folder)
    return monitoring.read_lag_alerts(output_folder)


def follow_restores(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deliver new records from the restored topics, deduplicated by source record."""
    output_folder = resolve_output_folder(spark, out)
    restore_consumer.deliver_once(
        _read_input_stream(spark, data_dir, "restored_records"), output_folder
    ).awaitTermination()
    return restore_consumer.delivered(output_folder)
