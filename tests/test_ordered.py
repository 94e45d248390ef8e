"""Compare the operators that parallelise order-dependent work with sequential reference implementations."""

import random

import pytest

from coldtrail import workspace
from coldtrail.operators import digests, folds
from coldtrail.operators.folds import collapse_heavy_duplicates, write_text_files
from coldtrail.operators.offset_sets import count_below, offset_set
from coldtrail.operators.ordered import (
    as_of_join,
    explode_ranges_by_chunk,
    greatest,
    join_ranges,
    least,
    last_non_null_measure,
    with_running_aggregates,
    sum_measure,
)
from coldtrail.sources.archive import Archive
from coldtrail.sources.tables import PARTITION, Tables
from tests.building import make_backup_rows, make_log_row, record
from tests.compare import assert_rows
from tests.model.estate import DAY, group_by_partition_day
from tests.model.formats import digest, sha256_hex

POSITIONS = [-(2**63), -65, -1, *range(0, 300, 3), 2**33, 2**63 - 1]


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.mark.parametrize("downwards, inclusive", [(False, False), (True, True)])
def test_running_aggregates_span_chunk_boundaries(frame, rng, downwards, inclusive):
    rows = [
        (key, pos, rng.choice([None, None, rng.randint(-9, 9)]))
        for key in "ab"
        for pos in POSITIONS
    ]
    expected = []
    for row in rows:
        preceding = [
            r
            for r in rows
            if r[0] == row[0] and (r[1] > row[1] if downwards else r[1] < row[1])
        ]
        values = [
            r[2]
            for r in [*preceding[:: -1 if downwards else 1], *[row] * inclusive]
            if r[2] is not None
        ]
        expected.append(
            (
                *row,
                max(values, default=None),
                min(values, default=None),
                sum(values),
                values[-1] if values else None,
            )
        )
    measures = {
        "most": greatest("v"),
        "fewest": least("v"),
        "added": sum_measure("v"),
        "latest": last_non_null_measure("v"),
    }
    df = frame("k STRING, at BIGINT, v INT", rng.sample(rows, len(rows)))
    assert_rows(
        with_running_aggregates(
            df, ["k"], "~at" if downwards else "at", inclusive=inclusive, **measures
        ),
        expected,
    )


def test_as_of_join_matches_equal_and_much_earlier_positions(frame):
    probes_df = frame("k INT, at BIGINT", [(1, 4), (1, 5), (1, 5), (1, 10**12), (2, 9)])
    facts_df = frame("k INT, since BIGINT", [(1, 5), (1, 700), (3, 0)])
    joined_df = as_of_join(
        probes_df, "at", facts_df, "since", ["k"], latest=greatest("since")
    )
    assert_rows(
        joined_df, [(1, 4, None), (1, 5, 5), (1, 5, 5), (1, 10**12, 700), (2, 9, None)]
    )


def test_range_join_handles_ranges_of_any_width(frame, rng):
    ranges = {(0, *rng.choices(POSITIONS, k=2)) for _ in range(40)} | {
        (0, -(2**63), 2**63 - 1),
        (1, 0, 9),
    }
    points_df = frame("k INT, at BIGINT", [(0, pos) for pos in POSITIONS])
    chunked_ranges_df = explode_ranges_by_chunk(
        points_df, "at", frame("k INT, lo BIGINT, hi BIGINT", ranges), "lo", "hi", ["k"]
    )
    expected = [
        (0, pos, lo, hi)
        for key, lo, hi in ranges
        for pos in POSITIONS
        if key == 0 and lo <= pos <= hi
    ]
    assert_rows(
        join_ranges(points_df, "at", chunked_ranges_df, "lo", "hi", ["k"]), expected
    )


def test_offset_sets_count_distinct_offsets(frame, rng):
    offsets = [*rng.choices(range(400), k=500), 63, 127, 2**40]
    probes = [
        (key, pos)
        for key in (0, 1)
        for pos in [*range(0, 420, 7), 64, 127, 128, 2**40, 2**41]
    ]
    offset_sets_df = offset_set(
        frame("k INT, o BIGINT", [(0, offset) for offset in offsets]), ["k"], "o"
    )
    expected = [
        (key, pos, 0 if key else sum(offset < pos for offset in set(offsets)))
        for key, pos in probes
    ]
    assert_rows(
        count_below(
            frame("k INT, at BIGINT", probes), "at", offset_sets_df, ["k"], "below"
        ),
        expected,
    )


@pytest.fixture
def records(rng):
    """Return records skewed towards a single day, with the rest spread over several other days."""
    return [
        record(
            offset,
            rng.choice([0, 0, 0, offset % 9 * DAY]),
            value=rng.randbytes(offset % 90),
        )
        for offset in range(700)
    ]


def expected_daily_rows(records):
    for (partition, day), day_records in group_by_partition_day(records).items():
        yield "t", partition, day, len(day_records), day_records[0].ts, day_records[
            0
        ].ts, day_records[0].offset, day_records[-1].offset, digest(day_records)


@pytest.mark.parametrize("flood_rows, batch_rows", [(10**6, 5), (90, 1)])
def test_digests_are_independent_of_row_order_duplicates_batch_size_and_skew(
    frame, rng, setting, records, monkeypatch, flood_rows, batch_rows
):
    rows = [make_log_row("t", rec) for rec in records + rng.choices(records, k=300)]
    log_df = frame("log_records", rng.sample(rows, len(rows)))
    monkeypatch.setattr(folds, "FLOOD_ROWS", flood_rows)
    monkeypatch.setattr(folds, "MAX_FLOODS", 2)
    monkeypatch.setattr(digests, "LONG_GROUP_ROWS", flood_rows)
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows):
        assert_rows(digests.compute_daily_digests(log_df), expected_daily_rows(records))


def test_archive_digests_are_unchanged_with_broadcast_disabled(
    spark, data_dir, setting, records, monkeypatch
):
    archive = Archive.working(
        Tables.in_folder(
            spark,
            data_dir(
                **make_backup_rows(
                    "t", [records[start : start + 100] for start in range(0, 700, 100)]
                )
            ),
        )
    )
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 0)
    with setting("spark.sql.autoBroadcastJoinThreshold", -1):
        assert_rows(
            digests.compute_archive_digests(archive, [*PARTITION, "day"]),
            expected_daily_rows(records),
        )


def test_heavily_duplicated_record_is_deduplicated_before_shuffle(frame):
    log_df = frame(
        "log_records",
        [make_log_row("t", record(5))] * 2 * folds.FLOOD_ROWS
        + [make_log_row("t", record(500))] * 2,
    )
    assert_rows(
        collapse_heavy_duplicates(log_df, PARTITION, "record_offset").select(
            "record_offset"
        ),
        [(5,), (500,), (500,)],
    )


def test_swapping_two_records_changes_tree_digest(frame):
    rows = [
        make_log_row(topic, record(offset, value=value))
        for topic, values in {"a": (b"1", b"2"), "b": (b"2", b"1")}.items()
        for offset, value in enumerate(values)
    ]
    assert (
        digests.compute_tree_digests(frame("log_records", rows), ["topic"])
        .select("tree_digest")
        .distinct()
        .count()
        == 2
    )


def test_write_text_files_preserves_order_across_batches(frame, rng, out, out_path):
    lines_df = frame("n INT", zip(rng.sample(range(600), 600)))
    receipts_df = write_text_files(
        lines_df,
        out,
        "'é/' || n % 2",
        ["n"],
        "string(n)",
        head="'['",
        separator=", ",
        tail="]",
    )
    expected_files = {
        f"é/{parity}": str(list(range(parity, 600, 2))) for parity in (0, 1)
    }
    assert_rows(
        receipts_df,
        [(name, len(text), sha256_hex(text)) for name, text in expected_files.items()],
    )
    assert {
        name: (out_path / name).read_text() for name in expected_files
    } == expected_files
