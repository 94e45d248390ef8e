"""Tests for predictions, exports, reports, estimates and the CLI."""

import json
import random

import pytest

from coldtrail import cli
from coldtrail.operators.costs import CostAssumptions
from coldtrail.operators.estimates import predict_durations
from coldtrail.plans import projections, schema_transfer
from coldtrail.policy import Policy
from coldtrail.queries import planning, retention, schemas
from coldtrail.sources.versions import VersionedStore
from tests.building import make_log_row, record
from tests.compare import assert_rows, collect_rows
from tests.model import backups as backup_model
from tests.model import planning as planning_model
from tests.model import retention as retention_model
from tests.model.estate import DAY, NOW, DatasetModel
from tests.model.formats import sha256_hex


def test_prune_gate_rerun_reports_prediction_changes(spark, data_dir, out):
    tables_dir = data_dir(
        log_records=[
            make_log_row("t", record(offset, NOW - age_days * DAY))
            for offset, age_days in enumerate([50, 25, 1])
        ],
        broker_files=[
            (f"t-0/{base_offset:020}.log", "baseline", 10, None)
            for base_offset in range(3)
        ],
        partition_marks=[("t", 0, "baseline", 0, 3)],
        group_commits=[("g", "source", "t", 0, 1, 0)],
    )
    retention.prune_gate(spark, tables_dir, out.uri)
    assert_rows(
        VersionedStore(out).read("topics").select("deleted_segments", "kept_bytes"),
        [(1, 20)],
    )
    retention.prune_gate(spark, tables_dir, out.uri, Policy(now_ms=NOW + 10 * DAY))
    assert_rows(
        VersionedStore(out).read("prediction_changes"), [("t", 0, 1, False, True, 10)]
    )
    assert_rows(VersionedStore(out).read("consumers"), [("g", "t", 0, 1, 2, False)])


def test_change_records_are_consistent_with_underlying_checks(spark, awkward, out):
    summary_df = retention.change_record(spark, awkward.folder, out.uri)
    verified_topics = {row[0] for row in backup_model.verify_backup(awkward) if row[-1]}
    deleted_bytes_by_topic = {
        row[0]: row[2]
        for row in retention_model.staged_retention_plan(awkward)
        if row[1] == 30
    }
    expected = [
        (
            topic,
            topic in verified_topics,
            deleted_bytes_by_topic.get(topic, 0),
            len(awkward.marks_of(topic)),
        )
        for topic in awkward.catalog
    ]
    assert_rows(
        summary_df.select("topic", "verified", "deleted_bytes", "partitions"), expected
    )
    prunable_topics = {row[0] for row in retention_model.prune_gate(awkward) if row[-1]}
    assert {row.topic for row in summary_df.where("ready").collect()} <= prunable_topics
    open_points = dict(collect_rows(summary_df.select("topic", "open_points")))
    assert open_points["sound.a-1-2"] == ""
    assert "consumer groups not acknowledged" in open_points["unacknowledged"]
    assert "schemas not exported" in open_points["foreign schemas"]
    assert "records not in the sealed backup" in open_points["no backup"]
    document = VersionedStore(out).latest().files.read("topics/sound.a-1-2.md").decode()
    assert (
        "Open points: none." in document
        and awkward.main["sound.a-1-2"].anchor_sha256 in document
    )
    assert (
        document.index("- 180 days")
        < document.index("- 90 days")
        < document.index("- 30 days")
    )


def test_schema_exports_match_receipts_and_import_is_idempotent(spark, awkward, out):
    schemas.schema_import(spark, awkward.folder, out.uri)
    export_store = VersionedStore(out / "exports")
    content = export_store.latest().files.read("exports/sound.a-1-2.json")
    assert {key: entry["schema"] for key, entry in json.loads(content).items()} == {
        str(schema_id): awkward.source[schema_id]["schema_text"] for schema_id in (3, 4)
    }
    assert (
        "sound.a-1-2",
        "exports/sound.a-1-2.json",
        len(content),
        sha256_hex(content),
    ) in collect_rows(export_store.read("receipts"))
    assert {"vacant", "foreign schemas"} <= {
        row.topic for row in export_store.read("gates").where("NOT passed").collect()
    }

    merged_registry_df = VersionedStore(out / "merged").read("registry")
    reimport_df = schema_transfer.import_schemas(
        schema_transfer.read_exports(out / "exports"), merged_registry_df, out / "again"
    )
    assert (
        merged_registry_df.count() > len(awkward.target)
        and reimport_df.where("action = 'import'").isEmpty()
    )
    assert_rows(
        VersionedStore(out / "again").read("registry"), collect_rows(merged_registry_df)
    )

    export_store.latest().files.write("exports/sound.a-1-2.json", b"{}")
    with pytest.raises(Exception, match="export changed"):
        schema_transfer.read_exports(out / "exports").collect()


def test_cost_assumptions_are_configurable(spark, awkward):
    assumptions = CostAssumptions(
        sizes_tb=(2,),
        compression_ratio=4,
        data_out_per_gb=0.1,
        private_link_per_gb=0.01,
    )
    costs_df = planning.cost_model(spark, awkward.folder, assumed=assumptions)
    assert_rows(
        costs_df.select("size_tb", "stored_gib", "data_out_usd").distinct(),
        [(2, 5e11 / 2**30, 220.0)],
    )
    assert planning.cost_model(
        spark, awkward.folder, assumed=CostAssumptions(region="south-2")
    ).isEmpty()


def test_sampled_archive_size_is_within_tolerance_with_rare_large_values(
    spark, data_dir
):
    rng, record_count = random.Random(5), 12_000
    values = [
        (
            rng.choice([rng.randbytes(20_000), bytes(20_000)])
            if offset % 300 == 7
            else rng.randbytes(offset // 200)
        )
        for offset in range(record_count)
    ]
    tables_dir = data_dir(
        log_records=[
            make_log_row("t", record(offset, value=value))
            for offset, value in enumerate(values)
        ],
        partition_marks=[("t", 0, "baseline", 0, record_count)],
        topic_catalog=[("t", 1, None, 1000, None)],
    )
    (exact,) = planning_model.compression_ratio_estimate(DatasetModel(tables_dir))
    estimate, rerun_estimate = (
        planning.compression_ratio_estimate(spark, tables_dir).first() for _ in range(2)
    )
    assert (
        estimate == rerun_estimate
        and estimate[:4] == exact[:4]
        and estimate.sampled_records < record_count / 4
    )
    assert estimate.stored_bytes == pytest.approx(exact[4], rel=0.1)


def make_backup_row(name, size, object_count, seconds):
    entries = [
        {"key": f"{i}", "start_offset": i, "uncompressed_size": size // object_count}
        for i in range(object_count)
    ]
    manifest = json.dumps(
        {
            "topics": [
                {"name": name, "partitions": [{"partition_id": 0, "segments": entries}]}
            ]
        }
    )
    return {
        "backup_id": name,
        "topic": name,
        "elapsed_seconds": seconds,
        "manifest": manifest,
    }


def test_saved_duration_model_predicts_unseen_backups(spark, frame, data_dir, out):
    def power_law_duration(size, object_count):
        return 0.01 * size**0.8 * object_count**0.3

    runs = [
        make_backup_row(f"b{size}-{n}", size, n, power_law_duration(size, n))
        for size in (600, 6000, 90_000)
        for n in (1, 3)
    ]
    planning.backup_duration_model(spark, data_dir(backup_sets=runs), out.uri)
    planned_df = frame("uncompressed_bytes BIGINT, objects BIGINT", [(10**9, 8)])
    assert_rows(
        predict_durations(planned_df, projections.load_duration_model(out)),
        [(10**9, 8, power_law_duration(10**9, 8))],
    )


@pytest.mark.parametrize(
    "seconds, expected",
    [([2.0, 8.0], [(4.0, 0.5), (4.0, 2.0)]), ([None, 0.0], [(None, None)] * 2)],
)
def test_duration_model_handles_insufficient_training_data(
    spark, data_dir, seconds, expected
):
    runs = [
        make_backup_row(name, 100, 1, elapsed) for name, elapsed in zip("ab", seconds)
    ]
    predictions_df = planning.backup_duration_model(spark, data_dir(backup_sets=runs))
    assert_rows(
        predictions_df.select("backup_id", "predicted_seconds", "slowdown"),
        [(name, *row) for name, row in zip("ab", expected)],
    )


def test_cli_passes_options_and_saves_result(spark, data_dir, tmp_path, capsys):
    tables_dir = data_dir(log_records=[make_log_row("t", record(0, DAY + 1))])
    output_path = str(tmp_path / "saved")
    assert (
        cli.main(
            [
                "partition_profile",
                tables_dir,
                "--now-ms",
                "1970-01-02",
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert "future_records" in capsys.readouterr().out
    assert spark.read.parquet(output_path).first().future_records == 1
