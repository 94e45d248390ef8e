"""Reference model of the broker's per-segment retention rule and the checks that depend on it."""

from functools import cache
from itertools import takewhile
from types import SimpleNamespace

from tests.model.estate import CUT, MARGIN


def total_size(segments):
    return sum(segment.size for segment in segments)


def predict_partition_retention(key, segments, watermarks, cutoff_ms):
    low, high = watermarks

    def is_deletable(segment):
        return (
            segment.max_ts is not None
            and segment.max_ts < cutoff_ms
            and (segment is segments[-1] or segment.next_base <= high)
        )

    deleted = list(takewhile(is_deletable, segments))
    retained = segments[len(deleted) :]
    prediction = SimpleNamespace(
        key=key,
        topic=key[0],
        partition=key[1],
        low=low,
        marks=watermarks,
        segments=segments,
    )
    prediction.deleted, prediction.kept, prediction.blocked = (
        deleted,
        retained,
        list(filter(is_deletable, retained)),
    )
    prediction.start = retained[0].base if retained else high
    prediction.lost = [record for segment in deleted for record in segment.records]
    return prediction


def again(prediction, cutoff_ms):
    return predict_partition_retention(
        prediction.key, prediction.segments, prediction.marks, cutoff_ms
    )


@cache
def predictions(estate):
    watermarks = estate.marks()
    return [
        predict_partition_retention(key, segments, watermarks[key], CUT)
        for key, segments in estate.segments().items()
        if key in watermarks
    ]


def ambiguous(segment):
    return segment.max_ts is not None and abs(segment.max_ts - CUT) <= MARGIN


def behind(estate, prediction):
    """Yield (group, offset, acknowledged) for each consumer group behind the predicted log start offset."""
    acked_groups_csv = estate.catalog.get(prediction.topic, {}).get("acked_groups")
    acked_groups = (
        []
        if acked_groups_csv is None
        else [item.strip(" ") for item in acked_groups_csv.split(",")]
    )
    for (group, partition), offset in estate.positions(prediction.topic).items():
        if partition == prediction.partition and offset < prediction.start:
            yield group, offset, group in acked_groups


@cache
def drift(estate):
    before, after = (
        {
            (*key, "segment", s.base): s.size
            for key, segments in estate.segments(stage).items()
            for s in segments
        }
        | {
            (*key, kind, -1): watermark
            for key, watermarks in estate.marks(stage).items()
            for kind, watermark in zip(("low", "high"), watermarks)
        }
        for stage in ("baseline", "gate")
    )
    return [
        (
            *key,
            before.get(key),
            after.get(key),
            "added" if key not in before else "changed" if key in after else "removed",
        )
        for key in {*before, *after}
        if before.get(key) != after.get(key)
    ]


def evaluate_topic_gates(estate, topic):
    topic_predictions = [
        prediction for prediction in predictions(estate) if prediction.topic == topic
    ]
    return (
        not any(row[0] == topic for row in drift(estate)),
        not any(
            ambiguous(segment)
            for prediction in topic_predictions
            for segment in prediction.segments
        ),
        any(record.ts > CUT + MARGIN for record in estate.records_of(topic)),
        all(prediction.kept for prediction in topic_predictions),
        all(
            acknowledged
            for prediction in topic_predictions
            for *_, acknowledged in behind(estate, prediction)
        ),
    )


def compare_group_snapshot(estate, backup):
    live_offsets = estate.positions(backup.topic)
    for key in {*live_offsets, *backup.snapshot}:
        snapshot_offset = backup.snapshot.get(key)
        live_offset = live_offsets.get(key)
        status = (
            "only_live"
            if snapshot_offset is None
            else (
                "only_snapshot"
                if live_offset is None
                else "same" if snapshot_offset == live_offset else "different"
            )
        )
        yield backup.backup_id, *key, snapshot_offset, live_offset, status
