"""Tests for directory-partitioned tables that are written directly by Spark tasks."""

import pyarrow.parquet as pq
import pytest

from coldtrail.operators.folds import write_partitioned
from coldtrail.queries.source import bounded_log_scan
from coldtrail.sources.tables import PARTITION
from tests.building import make_log_row, record
from tests.plans import executed_plans

EDGE_CASE_TOPICS = ["t", "", "..", "a/b=c", "100% é", "{x}[y]^?*#:'\"\\\t"]


def test_write_partitioned_matches_spark_writer_layout_and_contents(
    frame, out, out_path
):
    records = [
        record(0, key=None),
        record(1, value=None),
        record(2**40, headers=[("é", None), ("b", b"")], partition=3),
    ]
    log_df = frame(
        "log_records",
        [make_log_row(topic, rec) for topic in EDGE_CASE_TOPICS for rec in records],
    )
    out.write("by_spark", log_df, partition_by=PARTITION)
    write_partitioned(log_df, out / "by_tasks", PARTITION, "record_offset", 100)

    def read_layout_and_contents(name):
        partition_dirs = {
            path.parent.relative_to(out_path / name)
            for path in (out_path / name).rglob("*.parquet")
        }
        return (
            partition_dirs,
            out.read(name).schema,
            sorted(map(repr, out.read(name).collect())),
        )

    assert read_layout_and_contents("by_tasks") == read_layout_and_contents("by_spark")
    with pytest.raises(FileExistsError):
        write_partitioned(log_df, out / "by_tasks", PARTITION, "record_offset", 100)


def test_large_partition_is_split_into_sorted_files(frame, out, out_path):
    log_df = frame(
        "log_records",
        [make_log_row("t", record(offset)) for offset in reversed(range(1000))] * 2,
    )
    write_partitioned(log_df, out, PARTITION, "record_offset", 600)
    offsets_per_file = [
        pq.ParquetFile(path).read()["record_offset"].to_pylist()
        for path in sorted(out_path.rglob("*.parquet"))
    ]
    assert offsets_per_file == [list(range(600)), list(range(600, 1000))]


def test_bounded_log_scan_avoids_driver_side_partition_commits(
    spark, data_dir, out, out_path
):
    tables_dir = data_dir(
        log_records=[make_log_row(topic, record(0)) for topic in "abc"],
        partition_marks=[(topic, 0, "baseline", 0, 1) for topic in "abc"],
    )
    with executed_plans(spark) as plans:
        bounded_log_scan(spark, tables_dir, out.uri)
    write_plans = [
        plan for plan in plans if "InsertIntoHadoopFsRelationCommand" in plan
    ]
    assert write_plans and not any("/records," in plan for plan in write_plans)
    assert len(list(out_path.glob("*/records/topic=*/partition_no=0/*.parquet"))) == 3
