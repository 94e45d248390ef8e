"""Streaming jobs must match the batch result regardless of batching, duplicate deliveries, crashes and replays."""

import json
import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from coldtrail.functions.encoding import record_sha256
from coldtrail.operators import retention
from coldtrail.plans.retention_change import get_baseline_expiry
from coldtrail.policy import DEFAULT_POLICY
from coldtrail.queries import streams
from coldtrail.sources import versions
from coldtrail.sources.archive import Archive
from coldtrail.sources.kafka import KafkaCluster
from coldtrail.sources.tables import PARTITION, SCHEMAS, Tables
from coldtrail.sources.versions import VersionedStore
from coldtrail.streaming import deliveries, monitoring, restore_consumer, runner
from coldtrail.streaming.incremental_backup import IncrementalBackup
from tests.building import make_arrow_table, make_backup_rows, make_log_row, record
from tests.compare import assert_rows
from tests.model import streams as model
from tests.model.estate import traced
from tests.model.formats import sha256_hex, decode_archive_object, with_bookkeeping
from tests.plans import executed_plans
from tests.test_chained_jobs import gate_lines, make_valid_topics, merge_topic_tables


def write_input_batch(folder: Path, table: str, batch_no: int, rows: list) -> None:
    (folder / f"{table}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        folder / f"{table}.parquet" / f"{batch_no}.parquet",
    )


def simulate_crash_before_commit(out_path: Path, before_publishing: bool) -> None:
    """Delete the last checkpoint commit, and optionally the last publish marker, so Spark replays the micro-batch."""
    commits_dir = out_path / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    if before_publishing:
        sorted(out_path.glob("results/*/_COMPLETE"))[-1].unlink()


@pytest.fixture
def feed(spark, awkward, tmp_path, out, out_path):
    """Stream a table in three batches with duplicates, crashing at a different point in each of the first two."""

    def run(streaming_job, table="log_records", order_by=None):
        rng = random.Random(11)
        rows = rng.sample(awkward.rows(table), len(awkward.rows(table)))
        rows = sorted(rows, key=lambda row: row[order_by]) if order_by else rows
        batch_size = len(rows) // 3 + 1
        for batch_no in range(3):
            batch = rows[
                batch_no * batch_size : (batch_no + 1) * batch_size
            ] + rng.sample(rows[: batch_no * batch_size], 40 * batch_no)
            write_input_batch(tmp_path, table, batch_no, rng.sample(batch, len(batch)))
            result_df = streaming_job(spark, str(tmp_path), out.uri)
            if batch_no < 2:
                simulate_crash_before_commit(out_path, before_publishing=batch_no == 1)
        return result_df

    return run


def test_every_record_is_archived_exactly_once(feed, awkward, out):
    summary_df = feed(streams.follow_backup)
    assert_rows(
        IncrementalBackup(out).archived_partitions(),
        model.stream_incremental_backup(awkward),
    )
    assert_rows(
        summary_df.select("topic", "partition_no", "records"),
        [(*key, len(records)) for key, records in awkward.log.items()],
    )


def test_backup_buffers_records_after_gap_and_merges_late_records_in_order(
    spark, tmp_path, out, setting, monkeypatch
):
    def run_batch(*offsets):
        write_input_batch(
            tmp_path,
            "log_records",
            offsets[0],
            [make_log_row("t", records[offset]) for offset in offsets],
        )
        log_stream = runner.read_table_stream(
            spark, "log_records", str(tmp_path / "log_records.parquet")
        )
        backup.start(log_stream).awaitTermination()
        return sorted(row.record_offset for row in backup.log.held().collect())

    def read_manifest_objects(manifest):
        entries = json.loads(manifest)["topics"][0]["partitions"][0]["segments"]
        return [
            decode_archive_object(backup.folder.files.read(f"backups/{entry['key']}"))[
                2
            ]
            for entry in entries
        ]

    def build_expected_objects(*offsets_per_object):
        return [
            [with_bookkeeping(records[offset]) for offset in offsets]
            for offsets in offsets_per_object
        ]

    monkeypatch.setattr(versions, "FOLDED_TOGETHER", 2)
    records = [
        record(offset, headers=[("x-original-offset", b"own")]) for offset in range(12)
    ]
    backup = IncrementalBackup(out)
    with setting(runner.EXPIRY_SETTING, "true"):
        assert run_batch(2, 3, 5, 9) == [5, 9]
        assert run_batch(4, 7, 3) == [7, 9]
    assert (out / "results").names() == ["v00000002"] and backup.folder.files.read(
        "backups/t/manifest.json"
    ) is None
    backup.finish()
    first_manifest = backup.folder.files.read("backups/t/manifest.json")
    with executed_plans(spark) as plans:
        assert run_batch(8, 6, 0, 10) == [0, 6, 8]
    assert plans and "from_json" not in "".join(plans)
    backup.finish()
    second_manifest = backup.folder.files.read("backups/t/manifest.json")
    assert read_manifest_objects(first_manifest) == build_expected_objects(
        [2, 3], [4, 5], [7, 9]
    )
    assert read_manifest_objects(second_manifest) == build_expected_objects(
        [0], [2, 3], [4, 5], [6, 7, 8, 9], [10]
    )
    assert backup.folder.files.read("backups/t/manifest.sha256").decode() == sha256_hex(
        second_manifest
    )


def test_kafka_stream_is_verified_sealed_and_gated_per_topic(
    spark, data_dir, tmp_path, out, monkeypatch
):
    def fake_kafka_read(cluster, reader, **options):
        read_options.append(options)
        return reader.schema(SCHEMAS["log_records"]).parquet(
            f"{tmp_path}/log_records.parquet"
        )

    topics = make_valid_topics("sound", "holed", "drifted")
    read_options = []
    topics["holed"]["log_records"].pop(3)
    topics["drifted"]["broker_files"].append(
        (f"drifted-0/{6:020}.log", "gate", 0, None)
    )
    table_rows = merge_topic_tables(topics.values())
    write_input_batch(
        tmp_path,
        "log_records",
        0,
        table_rows.pop("log_records")[::-1] + [make_log_row("unknown", record(0))],
    )
    tables_dir = data_dir(**table_rows)
    monkeypatch.setattr(KafkaCluster, "_read", fake_kafka_read)
    decisions_df = streams.follow_offload(
        spark, tables_dir, out.uri, bootstrap_servers="made-up:9092"
    ).drop("objects")
    expected = [("sound", 6, 1, "", 6, ""), ("drifted", 6, 1, "", 6, "topic_unchanged")]
    assert_rows(
        decisions_df, [*expected, ("holed", 5, 1, "covers,objects_decode", None, None)]
    )
    assert (
        read_options[0]["subscribe"] == "drifted,holed,sound"
        and '"sound": {"0": 6}' in read_options[1]["endingOffsets"]
    )
    lines = gate_lines(
        VersionedStore(
            VersionedStore(out / "decisions").latest() / "prune_gate"
        ).latest()
    )
    assert "GATE prune_gate.sound.sealed_verified: PASS - no violations" in lines
    assert (out / "sealed/v00000002/backups").names() == ["drifted", "sound"]


def test_daily_stats_are_updated_by_late_records(feed, awkward):
    assert_rows(feed(streams.follow_daily_stats), model.stream_daily_stats(awkward))


def test_late_record_state_survives_restarts(feed, awkward):
    assert_rows(
        feed(streams.follow_late_records, order_by="record_offset"),
        model.stream_late_records(awkward),
    )


def test_backup_lag_is_measured_against_fixed_horizons(spark, feed, awkward, out):
    tables = Tables.in_folder(spark, awkward.folder)
    horizon_args = (
        Archive.working(tables).main(),
        retention.prediction(get_baseline_expiry(tables), DEFAULT_POLICY),
        out,
    )
    monitoring.publish_horizons(*horizon_args)
    assert_rows(
        feed(partial(streams.follow_backup_lag, keep_horizons=True)),
        model.stream_backup_lag_alert(awkward),
    )


def test_lag_alert_clears_when_backup_catches_up(
    spark, frame, data_dir, tmp_path, out, monkeypatch
):
    def publish_archived_offset(last_offset):
        tables = Tables.in_folder(
            spark, data_dir(**make_backup_rows("t", [[record(0), record(last_offset)]]))
        )
        prediction_df = frame(
            "topic STRING, partition_no INT, predicted_log_start BIGINT", [("t", 0, 4)]
        )
        monitoring.publish_horizons(Archive.working(tables), prediction_df, out)

    def run_lag_monitor(offsets):
        write_input_batch(
            tmp_path,
            "log_records",
            offsets[0],
            [make_log_row("t", record(offset, 100 + offset)) for offset in offsets],
        )
        return streams.follow_backup_lag(
            spark, str(tmp_path), out.uri, keep_horizons=True
        )

    monkeypatch.setattr(versions, "FOLDED_TOGETHER", 2)
    publish_archived_offset(1)
    assert_rows(
        run_lag_monitor(range(7)), [("t", 0, 6, 1, 4, 5, 102, 2, "behind_retention")]
    )
    publish_archived_offset(4)
    assert_rows(run_lag_monitor([6, 7]), [("t", 0, 7, 4, 4, 3, 105, 0, "lagging")])
    assert runner.results(out).read("unarchived").count() == 3
    publish_archived_offset(7)
    monitoring.refresh_lag_alerts(out)
    assert_rows(monitoring.read_lag_alerts(out), [("t", 0, 7, 7, 4, 0, None, 0, "ok")])


def test_deduplication_state_stays_bounded_for_contiguous_offsets(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(deliveries, "BLOCK_BITS", 2)
    monkeypatch.setattr(deliveries, "LANE_BITS", 2)
    for batch_no in range(3):
        offsets = range(max(100 * batch_no - 30, 0), 100 * batch_no + 100)
        write_input_batch(
            tmp_path,
            "log_records",
            batch_no,
            [make_log_row("t", record(offset)) for offset in offsets],
        )
    log_stream = runner.read_table_stream(
        spark, "log_records", str(tmp_path / "log_records.parquet"), 1
    )
    seen_offsets = []
    deduplicated_df = deliveries.deduplicate_deliveries(
        log_stream.select(*PARTITION, "record_offset"), PARTITION, "record_offset"
    )
    query = runner.start(
        deduplicated_df,
        out,
        lambda batch, _: seen_offsets.extend(
            row.record_offset for row in batch.collect()
        ),
    )
    query.awaitTermination()
    assert sorted(seen_offsets) == list(range(300))
    assert [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ] == [4, 4, 4]


def test_restored_records_are_delivered_once_or_quarantined(feed, awkward, out):
    delivered_df = feed(
        streams.follow_restores, "restored_records", order_by="target_offset"
    )
    id_columns = (
        "restore_id",
        "partition_no",
        "source_offset",
        "target_offset",
        "timestamp_ms",
    )
    assert_rows(
        delivered_df.selectExpr(*id_columns, record_sha256("source_offset")),
        model.stream_restore_dedup(awkward),
    )
    untraced_count = sum(
        len(records) - len(traced(records)) for records in awkward.restored.values()
    )
    assert restore_consumer.read_quarantine(out).count() == untraced_count > 0


def test_out_of_order_record_is_stored_separately_not_dropped(spark, tmp_path, out):
    for batch_no, offset_timestamps in enumerate(
        [[(0, 50), (2, 60)], [(1, 70), (0, 50)], [(1, 70), (3, 65)]]
    ):
        write_input_batch(
            tmp_path,
            "log_records",
            batch_no,
            [make_log_row("t", record(*pair)) for pair in offset_timestamps],
        )
        late_df = streams.follow_late_records(spark, str(tmp_path), out.uri)
    assert_rows(monitoring.read_out_of_order_records(out), [("t", 0, 1, 70, 2)])
    assert_rows(late_df, [("t", 0, 3, 65, 70, 5, False)])
