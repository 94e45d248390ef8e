"""Compare offset reassignment for restored records with a sort-and-enumerate reference implementation."""

import random

import pytest

from coldtrail import workspace
from coldtrail.operators.restoring import index_frames, reassign_offsets
from tests.compare import assert_rows

FRAMES_SCHEMA = """target_topic STRING, partition_no INT, start_offset BIGINT, frame_no INT, record_offset BIGINT,
    record_value BINARY, inside BOOLEAN, timestamp_ms BIGINT, status STRING, record_key BINARY,
    headers ARRAY<STRUCT<key: STRING, value: BINARY>>"""


def make_frame_rows(objects, outside=()):
    """Build frame rows from objects given as (partition, manifest start offset, record offsets) tuples."""
    return [
        (
            "t",
            partition,
            start_offset,
            frame_no,
            offset,
            b"%d/%d" % (start_offset, frame_no),
            offset not in outside,
            10**7 * frame_no,
        )
        for partition, start_offset, offsets in objects
        for frame_no, offset in enumerate(offsets, 1)
    ]


@pytest.mark.parametrize("broadcast_limit", [0, workspace.MAX_BROADCAST_BYTES])
def test_target_offsets_are_contiguous_despite_gaps_duplicates_and_overlaps(
    frame, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", broadcast_limit)
    objects = [
        (0, -70, range(-70, 200)),
        (0, 190, range(190, 400)),
        (0, 900, random.Random(0).sample(range(900, 1200), 300)),
        # The duplicate cancels out the gap, so the record count alone cannot detect either.
        (1, 0, [0, 1, 1, 3]),
        (1, 2**62, range(2**62, 2**62 + 130)),
    ]
    rows = make_frame_rows(objects, outside={0, 300, 301, 1000})
    expected = []
    for partition in (0, 1):
        first_value_by_offset = {
            row[4]: row[5] for row in reversed(rows) if row[1] == partition and row[6]
        }
        expected += [
            (partition, target_offset, *item)
            for target_offset, item in enumerate(sorted(first_value_by_offset.items()))
        ]
    frames_df = frame(FRAMES_SCHEMA, rows)
    records_df = reassign_offsets(frames_df, index_frames(frames_df))
    assert_rows(
        records_df.select(
            "partition_no", "target_offset", "source_offset", "record_value"
        ),
        expected,
    )


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by the exchanges in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    )


def test_only_chunk_with_offset_gap_is_shuffled(frame):
    frames_df = frame(
        FRAMES_SCHEMA, make_frame_rows([(0, 5, range(5, 3000))], outside={700})
    )
    records_df = reassign_offsets(frames_df, index_frames(frames_df))
    assert len(records_df.collect()) == 2994
    assert count_shuffled_rows(records_df._jdf.queryExecution().executedPlan()) == 63
