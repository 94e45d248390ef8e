"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from coldtrail.cli import COMMANDS
from coldtrail.operators.digests import compute_daily_digests
from coldtrail.plans.restore_verification import RestoreSource, verify_restores
from coldtrail.policy import DEFAULT_POLICY
from coldtrail.sources import object_format
from coldtrail.sources.archive import Archive
from coldtrail.sources.tables import Tables
from coldtrail.workspace import materialize
from tests.building import make_backup_rows, record
from tests.model.estate import AUDIT_WINDOW, INSTANT

RECORD_ORDERING_COMMANDS = [
    "partition_profile",
    "offset_gaps",
    "late_arrival_profile",
    "lateness_quantiles",
    "broker_segment_stats",
    "start_offsets_check",
    "restore_record_checks",
]


@pytest.fixture
def plan_of(capsys, setting):
    """Return a function that builds a DataFrame and captures its physical plan with auto-broadcast disabled."""

    def explain_plan(build_df):
        with setting("spark.sql.autoBroadcastJoinThreshold", -1), setting(
            "spark.sql.maxMetadataStringLength", 999
        ):
            build_df().explain()
        return capsys.readouterr().out

    return explain_plan


@pytest.mark.parametrize("name", RECORD_ORDERING_COMMANDS)
def test_windows_are_limited_to_one_chunk_or_one_row_per_chunk(
    spark, awkward, plan_of, name
):
    plan = plan_of(lambda: COMMANDS[name](spark, awkward.folder))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_chunk" in window for window in windows)
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|Python|Arrow", plan
    )


@pytest.mark.parametrize(
    "name", ["offset_gaps", "offsets_for_time", "key_placement", "broker_segment_stats"]
)
def test_record_value_column_is_pruned_when_unused(spark, awkward, plan_of, name):
    plan = plan_of(lambda: COMMANDS[name](spark, awkward.folder))
    assert "record_offset" in plan and "record_value" not in plan


def test_daily_digests_use_one_shuffle_and_one_python_pass_for_values(
    spark, awkward, setting
):
    with setting("spark.sql.maxMetadataStringLength", 999):
        digests_df = compute_daily_digests(
            Tables.in_folder(spark, awkward.folder).log_records
        )
        digests_df.collect()
        plan = (
            digests_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("== Initial Plan ==")[0]
        )
    assert (
        plan.count("MapInArrow")
        == plan.count("REPARTITION_BY_COL")
        == plan.count("record_value:binary")
        == 1
    )


def test_bucket_filter_is_pushed_down_and_decoding_avoids_shuffle(
    spark, awkward, plan_of
):
    plan = plan_of(Archive.sealed(Tables.in_folder(spark, awkward.folder)).records)
    assert (
        "EqualTo(bucket_name,sealed)" in plan
        and "Exchange hashpartitioning" not in plan
    )


def test_object_key_range_is_pushed_down_to_scan(spark, data_dir, plan_of):
    archive = Archive.sealed(
        Tables.in_folder(
            spark, data_dir(**make_backup_rows("t", [[record(n)] for n in range(9)]))
        )
    )
    plan = plan_of(
        lambda: archive.records(
            entries=archive.entries.where("start_offset BETWEEN 3 AND 5")
        )
    )
    assert (
        "GreaterThanOrEqual(object_key,backups/t/3), LessThanOrEqual(object_key,backups/t/5)"
        in plan
    )


@pytest.mark.parametrize(
    "name, decoded", [("audit_restore", 1), ("as_at_restore", 4), ("full_restore", 4)]
)
def test_objects_are_decoded_at_most_once(spark, data_dir, monkeypatch, name, decoded):
    decompress_calls = spark.sparkContext.accumulator(0)
    original_decompress = object_format._decompress

    def decompress_spy(*args):
        decompress_calls.add(1)
        return original_decompress(*args)

    monkeypatch.setattr(object_format, "_decompress", decompress_spy)
    timestamps = [0, AUDIT_WINDOW[0], INSTANT - 1, INSTANT]
    COMMANDS[name](
        spark,
        data_dir(
            **make_backup_rows(
                "t",
                [[record(*offset_and_ts)] for offset_and_ts in enumerate(timestamps)],
            )
        ),
    ).collect()
    assert decompress_calls.value == decoded


def test_verify_restores_scans_restored_records_three_times(spark, awkward, out):
    rows_read = spark.sparkContext.accumulator(0)
    tables = Tables.in_folder(spark, awkward.folder)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = tables.restored_records.mapInArrow(
        count_rows, tables.restored_records.schema
    )
    verify_restores(
        tables.replacing(restored_records=instrumented_df),
        out,
        RestoreSource(Archive.working(tables), DEFAULT_POLICY),
    )
    assert rows_read.value == 3 * len(awkward.rows("restored_records"))
