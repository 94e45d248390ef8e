"""Test that digest trees detect the same differences as flat digests and that large groups are sorted in runs.

All corruption is synthetic.
"""

import random
from itertools import product

import pytest

from coldtrail.operators import digests, folds
from coldtrail.operators.digest_trees import (
    RANGE_BITS,
    DigestTree,
    differing_ranges,
    build_leaves,
    build_range_nodes,
)
from coldtrail.plans.baseline import build_source_digest_tree
from coldtrail.queries import source
from coldtrail.sources.tables import PARTITION, SCHEMAS
from tests.building import make_log_row, record
from tests.compare import assert_rows, collect_rows
from tests.model.estate import DAY
from tests.model.formats import digest, with_bookkeeping
from tests.plans import executed_plans, find_operators

RANGE_SIZE = 1 << RANGE_BITS
# Two records in the first offset range, one in the next range, and one under a different branch node.
MULTI_RANGE_RECORDS = [record(offset) for offset in (0, 1, RANGE_SIZE, RANGE_SIZE**2)]


def build_digest_tree(frame, copies: list[list]) -> DigestTree:
    rows = [
        (*make_log_row(str(index), item), position)
        for index, records in enumerate(copies)
        for position, item in enumerate(records)
    ]
    leaves_df = build_leaves(
        frame(f"{SCHEMAS['log_records']}, at INT", rows), "topic", "at"
    )
    return DigestTree.above(
        build_range_nodes(leaves_df, ["topic"], order=["at"]), ["topic"]
    )


@pytest.mark.parametrize("flood_rows", [1, 100])
def test_root_digest_matches_source_only_for_same_records_in_same_order(
    frame, monkeypatch, flood_rows
):
    monkeypatch.setattr(folds, "FLOOD_ROWS", flood_rows)
    candidate_records = [*MULTI_RANGE_RECORDS, record(1, value=b"altered")]
    copies = [
        list(records)
        for size in range(1, 6)
        for records in product(candidate_records, repeat=size)
    ]
    (source_root,) = build_source_digest_tree(
        frame(
            "log_records", [make_log_row("t", item) for item in MULTI_RANGE_RECORDS * 2]
        )
    ).roots.collect()
    copy_roots = {
        int(row.topic): row for row in build_digest_tree(frame, copies).roots.collect()
    }
    assert [
        index for index, row in copy_roots.items() if row.digest == source_root.digest
    ] == [copies.index(MULTI_RANGE_RECORDS)]
    assert source_root.records == 4 and all(
        copy_roots[index].records == len(records)
        for index, records in enumerate(copies)
    )


def test_differing_ranges_reports_mismatches_only_for_requested_keys(frame):
    records = [
        record(range_index * RANGE_SIZE + delta)
        for range_index in range(6)
        for delta in (0, 1)
    ]
    corrupt_copy = [
        *records[:2],
        *records[4:5],
        *records[6:8],
        records[7],
        records[9],
        records[8],
        *records[10:],
        record(9 * RANGE_SIZE),
    ]
    source_tree = build_source_digest_tree(
        frame(
            "log_records",
            [make_log_row(topic, item) for topic in "01" for item in records],
        )
    )
    diff_df = differing_ranges(
        frame("topic STRING", ["0"]),
        source_tree,
        ["topic"],
        build_digest_tree(frame, [corrupt_copy, corrupt_copy]),
        ["topic"],
    )
    expected = [
        (1, 1, 2, 0, "missing"),
        (2, 1, 2, 1, "few"),
        (3, 1, 2, 3, "many"),
        (4, 1, 2, 2, "changed"),
    ]
    expected.append((9, 0, 0, 1, "unexpected"))
    assert_rows(
        diff_df,
        [
            ("0", range_index * RANGE_SIZE, range_index * RANGE_SIZE + span, *rest)
            for range_index, span, *rest in expected
        ],
    )


@pytest.fixture
def long_log(monkeypatch):
    """Return records for two days: a large one that spans many sorted runs, and a small one."""
    monkeypatch.setattr(digests, "LONG_GROUP_ROWS", 50)
    rng = random.Random(2)
    return [
        record(1500 * index, DAY * (index % 20 == 0), value=rng.randbytes(index % 40))
        for index in range(600)
    ]


def test_large_partition_is_sorted_in_bounded_runs(spark, frame, long_log):
    log_df = frame(
        "log_records",
        [make_log_row("t", item) for item in reversed(long_log + long_log[::7])],
    )
    with executed_plans(spark) as plans:
        digests_df = digests.compute_record_digests(
            log_df, PARTITION, late="timestamp_ms > 0"
        )
        assert_rows(
            digests_df,
            [("t", 0, 600, 0, DAY, 0, long_log[-1].offset, 30, digest(long_log))],
        )
    shuffle_keys = [
        arguments
        for columns, arguments in find_operators(plans, "Exchange")
        if "record_value" in columns
    ]
    assert shuffle_keys and all(
        "run_no" in keys or "record_offset" in keys for keys in shuffle_keys
    )
    runs_df = spark.read.parquet(*digests_df.inputFiles()).where("run_file IS NOT NULL")
    assert_rows(runs_df.selectExpr("count(*)", "max(records)"), [(14, 44)])


def test_baseline_tree_matches_tree_built_from_log(frame, long_log):
    log_df = frame("log_records", [make_log_row("t", item) for item in long_log * 2])
    daily_df, tree = digests.compute_daily_digests_and_tree(log_df)
    assert_rows(
        daily_df.select("digest"),
        [(digest([r for r in long_log if r.ts == ts]),) for ts in (0, DAY)],
    )
    for actual_df, expected_df in zip(tree, build_source_digest_tree(log_df)):
        assert_rows(actual_df.select(*expected_df.columns), collect_rows(expected_df))
