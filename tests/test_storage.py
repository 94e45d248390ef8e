"""Tests for folders, versioned storage, scratch space and non-table inputs."""

import json
import struct
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest

from coldtrail import workspace
from coldtrail.operators.folds import write_text_files
from coldtrail.queries.source import bounded_log_scan, broker_segment_inventory
from coldtrail.sources import kafka, versions
from coldtrail.sources.folder import TASK_BYTES, repartition_by_workload
from coldtrail.sources.tables import check_schema
from coldtrail.sources.versions import VersionedStore
from tests.compare import assert_rows


def test_keys_cannot_escape_their_folder(out, out_path):
    keys = ["../up", "/rooted", "a//b", "a/./c", "%odd", "_hidden/.dot", "name.gz"]
    for key in keys:
        (out / "in").files.write(key, key.encode())
    assert [path.name for path in out_path.iterdir()] == ["in"]
    files_df = (out / "in").list_files(levels=2)
    assert_rows(
        (out / "in").with_content(files_df, "file_path"),
        [(key, len(key), key.encode()) for key in keys],
    )


def test_partially_written_file_is_not_visible(out):
    out.files.create("half").write(b"written")
    assert out.names() == [] and out.files.read("half") is None


def test_small_text_file_writes_are_distributed_across_tasks(spark, out):
    written_df = write_text_files(
        spark.range(40), out, "string(id)", [], "string(id * 2)"
    )
    assert (
        len({row[0] for row in written_df.selectExpr("spark_partition_id()").collect()})
        > 1
    )
    assert [out.files.read(str(file_id)) for file_id in range(40)] == [
        b"%d\n" % (2 * file_id) for file_id in range(40)
    ]


def test_rollback_deletes_only_newly_created_files(frame, out):
    out.files.write("old", b"kept")
    stored_df = workspace.materialize(
        out.store_absent(
            frame("key STRING, content BINARY", [("old", b"1"), ("new", b"2")]), "key"
        )
    )
    assert_rows(stored_df, [("old", False), ("new", True)])
    assert out.unstore(stored_df, "key") == 1
    assert out.names() == ["old"] and out.files.read("old") == b"kept"


def test_interrupted_write_leaves_previous_version_readable(spark, out):
    with VersionedStore(out).publish() as version:
        version.write("t", spark.range(1))
    with pytest.raises(InterruptedError), VersionedStore(out).publish() as version:
        version.write("t", spark.range(2))
        raise InterruptedError
    assert_rows(VersionedStore(out).read("t"), [(0,)])
    with VersionedStore(out).publish() as version:
        version.write("t", spark.range(5, 6))
    assert_rows(VersionedStore(out).read("t"), [(5,)])


def test_compaction_preserves_upserts(frame, out, monkeypatch):
    monkeypatch.setattr(versions, "FOLDED_TOGETHER", 2)
    for step in range(6):
        VersionedStore(out).upsert(
            "t", frame("k INT, v INT", [(-1, step), (step, step)]), ["k"]
        )
    assert [version.read("t").count() for version in VersionedStore(out).current()] == [
        3,
        5,
    ]
    assert_rows(
        VersionedStore(out).read_by_key("t", ["k"]),
        [(-1, 5), *((step, step) for step in range(6))],
    )


def test_appends_use_tiered_compaction(spark, out, monkeypatch):
    monkeypatch.setattr(versions, "FOLDED_TOGETHER", 3)
    version_counts = []
    for step in range(10):
        VersionedStore(out).append({"t": spark.range(step, step + 1, 1, 1)}, step)
        version_counts.append(len(VersionedStore(out).current()))
    assert (
        version_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
        and len(VersionedStore(out).superseded()) == 8
    )
    assert VersionedStore(out).ends_with(9)
    assert_rows(VersionedStore(out).read("t"), zip(range(10)))


def test_concurrent_writers_get_distinct_version_folders(out, monkeypatch):
    def publish(_):
        with VersionedStore(out).publish() as version:
            return version.uri

    monkeypatch.setattr(VersionedStore, "_numbers", lambda self: [])
    with ThreadPoolExecutor(8) as pool:
        assert len(set(pool.map(publish, range(40)))) == 40


def test_write_conflicting_with_concurrent_compaction_is_rejected(
    spark, out, monkeypatch
):
    monkeypatch.setattr(versions, "FOLDED_TOGETHER", 2)
    store = VersionedStore(out)
    store.append({"t": spark.range(1)})
    with pytest.raises(versions.ConcurrentWriteError), store.publish(whole=False):
        store.append({"t": spark.range(1, 2)})
    assert_rows(store.read("t"), [(0,), (1,)])


def test_expire_deletes_only_superseded_versions_written_by_coldtrail(out):
    (out / "v00000001").files.write("_COMPLETE", b'{"whole": true, "batch_id": null}')
    out.files.write("notes.txt", b"kept")
    for is_snapshot in (True, False, True, False):
        with VersionedStore(out).publish(is_snapshot):
            pass
    VersionedStore(out).expire()
    assert out.names() == ["notes.txt", "v00000001", "v00000004", "v00000005"]


def test_materialize_preserves_session_config(spark, setting):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    workspace.materialize_all(spark.range(1), spark.range(2))
    assert spark.conf.get(config_key, None) is None
    with setting(config_key, "false"):
        workspace.materialize(spark.range(1))
        assert spark.conf.get(config_key, None) == "false"


def test_partition_count_scales_with_workload_bytes(spark):
    assert [
        repartition_by_workload(
            spark.range(9), work_bytes=n * TASK_BYTES
        ).rdd.getNumPartitions()
        for n in (0, 300)
    ] == [4, 300]


def test_scratch_uses_checkpoint_dir_and_scope_cleans_up_only_its_own_folders(spark):
    outer = workspace.create_scratch_folder(spark)
    outer.files.write("a", b"")
    with workspace.scratch_scope():
        (inner,) = workspace.run_concurrently(
            spark, lambda: workspace.create_scratch_folder(spark)
        )
        inner.files.write("a", b"")
    assert spark.conf.get("spark.checkpoint.dir") in inner.uri
    assert (outer.names(), inner.names()) == (["a"], [])


def test_scratch_requires_shared_storage_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.create_scratch_folder(
            SimpleNamespace(
                conf={"spark.sql.warehouse.dir": "file:/local"}, sparkContext=context
            )
        )


def test_scratch_falls_back_to_warehouse_dir_without_checkpoint_dir(spark, tmp_path):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": f"file:{tmp_path}"}
    session = SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert workspace.create_scratch_folder(session).uri.startswith(f"file:{tmp_path}/")


def test_broadcasts_only_tables_within_size_limit(spark, monkeypatch, setting, capsys):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 1000)
    with setting("spark.sql.autoBroadcastJoinThreshold", -1):
        for value_expr, should_broadcast in (
            ("'short'", True),
            ("repeat('x', 400)", False),
            ("array(repeat('x', 400))", False),
        ):
            df = spark.range(3).selectExpr("id", f"{value_expr} AS value")
            spark.range(9).join(workspace.broadcast_if_small(df), "id").explain()
            assert ("BroadcastHashJoin" in capsys.readouterr().out) == should_broadcast


def test_log_scan_rejects_schema_mismatch(spark, tmp_path):
    spark.range(1).selectExpr("'t' AS topic", "id AS partition_no").write.parquet(
        str(tmp_path / "log_records.parquet")
    )
    spark.range(0).write.parquet(str(tmp_path / "partition_marks.parquet"))
    with pytest.raises(ValueError, match="should be"):
        bounded_log_scan(spark, str(tmp_path))


def test_segment_inventory_reads_broker_log_dir(spark, out, out_path):
    segment_prefix = "__offsets-1-12/" + "0" * 18
    files = {
        "00.log": b"abc",
        "00.timeindex": struct.pack(">qi", 77, 0) + bytes(30),
        "40.log": b"",
        "40.log.deleted": b"x",
    }
    for name, content in files.items():
        out.files.write(segment_prefix + name, content)
    expected = [
        ("baseline", "__offsets-1", 12, 0, 3, 40, False, 77),
        ("baseline", "__offsets-1", 12, 40, 0, None, True, None),
    ]
    assert_rows(
        broker_segment_inventory(spark, "unused", log_dir=str(out_path)), expected
    )


def test_connector_rows_convert_to_and_from_log_records(frame):
    connector_schema = """key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP,
                   timestampType INT, headers ARRAY<STRUCT<key: STRING, value: BINARY>>"""
    log_df = kafka.from_connector(
        frame(
            connector_schema,
            [(b"k", None, "t", 2, 9, datetime.fromtimestamp(1.5, UTC), 0, None)],
        )
    )
    check_schema(log_df.schema, "log_records")
    assert_rows(log_df, [("t", 2, 9, 1500, 0, b"k", None, None)])
    assert kafka.to_connector(log_df).columns == [
        "topic",
        "partition",
        "key",
        "value",
        "headers",
    ]


def test_watermarks_convert_to_connector_offset_options(frame):
    options = kafka.build_offset_range_options(
        frame(
            "partition_marks", [("t", 1, "baseline", 5, 9), ("t", 0, "baseline", 0, 0)]
        )
    )
    assert {name: json.loads(value) for name, value in options.items()} == {
        "assign": {"t": [0, 1]},
        "startingOffsets": {"t": {"0": 0, "1": 5}},
        "endingOffsets": {"t": {"0": 0, "1": 9}},
    }
