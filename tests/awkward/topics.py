"""Generate a synthetic topic with its broker files, backups, restores and consumer groups."""

import json
import struct
from collections import namedtuple
from datetime import UTC, datetime
from itertools import batched

from tests.awkward.documents import READING_SCHEMAS, STATES
from tests.building import make_manifest_entry, make_log_row
from tests.model.estate import (
    AUDIT_WINDOW,
    CUT,
    DAY,
    HOUR,
    INSTANT,
    MARGIN,
    NOW,
    millis_to_date,
    inside,
    overlaps_window,
    get_day_bounds,
)
from tests.model.formats import (
    Record,
    encode_avro_value,
    frame,
    encode_archive_object,
    sha256_hex,
    with_bookkeeping,
    build_archive_object,
)

Bounds = namedtuple("Bounds", "start_timestamp end_timestamp")

GROUPS = ["billing-rollup", "Billing-Rollup", "prévision"]
EDGE_CASE_TIMESTAMPS = [
    0,
    -1,
    -DAY - 1,
    NOW,
    NOW + 1,
    NOW + 400 * DAY,
    CUT,
    CUT - 1,
    CUT - MARGIN,
    CUT + MARGIN,
    INSTANT,
    *AUDIT_WINDOW,
]
EDGE_CASE_HEADERS = [
    *[
        ("trace", b"\0" * 70),
        ("trace", None),
        ("clé🔑", b""),
        ("", b"x"),
        ("X-Original-Offset", b"1"),
    ],
    *[
        ("x-original-offset", b"short"),
        ("x-source-cluster", b"east"),
        ("x-source-partition", struct.pack("<i", -1)),
    ],
]


class TopicBuilder:
    """Adds the rows of one synthetic topic to the input tables.

    ``fault_rate`` is the probability of each random fault, and ``scenario`` names one fault that is always
    injected. With neither, the topic passes every validation gate.
    """

    def __init__(self, tables, rng, topic, run_id, fault_rate, scenario):
        self.tables = tables
        self.rng = rng
        self.topic = topic
        self.run_id = run_id
        self.dirt = fault_rate
        self.twist = scenario
        sizes = [
            1300 if scenario == "long" else 150,
            *(self.either(70, 0, 1) for _ in range(2)),
        ]
        sizes = {"vacant": [0, 0, 0], "stalled": [70, 0, 0]}.get(scenario, sizes)
        self.log = {
            partition: self.records(partition, count)
            for partition, count in enumerate(sizes)
        }
        self.marks = {
            partition: self.watermarks(records)
            for partition, records in self.log.items()
        }
        self.positions = {
            (group, p): rng.choice([rng.randint(*watermarks), watermarks[1]])
            for group in GROUPS
            for p, watermarks in self.marks.items()
        }

    def watermarks(self, records):
        low, high = (records[0].offset, records[-1].offset + 1) if records else (5, 5)
        return {"shifted": (low + 1, high + 1), "stalled": (low - 2, high + 3)}.get(
            self.twist, (low, high)
        )

    def flaw(self, weight=1.0):
        return self.rng.random() < self.dirt * weight

    def either(self, default, *alternatives, weight=1.0):
        return self.rng.choice(alternatives) if self.flaw(weight) else default

    def value(self, ts, offset):
        default_schema_id = 5 if self.twist == "new schema" else 3 + offset % 2
        schema_id = self.either(default_schema_id, *READING_SCHEMAS, weight=0.05)
        reading = self.rng.uniform(-5, 5)
        fields = dict.fromkeys(
            ["activePowerW", "reactivePowerVar", "voltageV", "frequencyHz", "tilt"],
            reading,
        )
        fields |= {
            name: self.rng.choice([None, reading])
            for name in ("stateOfChargePct", "exportLimitW")
        }
        fields |= {
            "deviceId": f"dé-{offset % 7}",
            "siteId": "",
            "firmwareVersion": "1.0",
            "gridZone": self.either("z", None),
        }
        fields |= {
            "eventTime": self.either(ts, ts + 1, weight=0.1),
            "seq": -offset,
            "status": STATES[offset % 4],
            "armed": True,
        }
        encoded = encode_avro_value(
            schema_id,
            READING_SCHEMAS[schema_id],
            **fields,
            rawPayload=self.rng.randbytes(self.either(3, 0, 5000, weight=0.1)),
        )
        foreign_values = [
            b"\0" + other_id.to_bytes(4) + b"\2" for other_id in (7, 8, 20, 26, 999)
        ]
        if self.twist == "foreign schemas":
            return foreign_values[offset % len(foreign_values)]
        return self.either(
            encoded,
            None,
            b"",
            encoded[:4],
            encoded[:5],
            encoded[:-2],
            encoded + b"more",
            b"text!",
            *foreign_values,
            weight=0.08,
        )

    def records(self, partition, count):
        offset = self.rng.choice(
            [0 if self.twist != "stalled" else 9, 65_500, 2**33 - 20]
        )
        records = []
        days = 300 if self.twist == "abandoned" else 360
        for i in range(count):
            base_ts = NOW - 361 * DAY + (i + 1) * days * DAY // count
            ts = self.rng.choice(
                [base_ts] * 8
                + [
                    base_ts - 70 * HOUR,
                    base_ts - 20 * DAY,
                    base_ts // DAY * DAY - i % 2,
                ]
            )
            ts = {17: base_ts, 18: base_ts - 9 * DAY}.get(i, ts)
            ts = self.either(ts, *EDGE_CASE_TIMESTAMPS, weight=0.1)
            ts = (
                {"pinned": NOW + DAY, "ambiguous": CUT + 1}.get(self.twist, ts)
                if i == 30
                else ts
            )
            key = self.either(
                b"k%d" % (i % 5), None, b"", self.rng.randbytes(self.rng.randrange(14))
            )
            headers = tuple(
                self.rng.choices(
                    EDGE_CASE_HEADERS[: None if self.flaw() else 5],
                    k=self.rng.randrange(3),
                )
            )
            records.append(
                Record(
                    partition,
                    offset,
                    ts,
                    key,
                    self.value(ts, offset),
                    headers,
                    int(self.flaw(0.02)),
                )
            )
            offset += self.either(1, 2, 200, 10**9, weight=0.05)
        return records

    def add_all(self):
        configs = [
            ("retention.ms", self.either("-1", "1"), "TOPIC"),
            ("note", None, None),
            ("Note", "x", "DEFAULT"),
        ]
        acknowledged_groups = self.either(
            " , ".join(GROUPS[self.twist == "unacknowledged" :]),
            None,
            "billing-rollup,,\tprévision",
        )
        if not self.flaw(0.5):
            limit = self.either(2000, None, 0, -5, 300)
            self.tables["topic_catalog"].append(
                (
                    self.topic,
                    self.either(3, 1, 5),
                    self.either(configs, None),
                    limit,
                    acknowledged_groups,
                )
            )
        for partition, records in self.log.items():
            self.tables["log_records"] += [
                make_log_row(self.topic, r)
                for r in records
                for _ in range(self.rng.choice([1] * 9 + [3]))
            ]
            self.add_broker(partition, records)
        for (group, partition), offset in self.positions.items():
            self.add_commits(group, "source", self.topic, partition, offset)
        if not self.flaw(0.3) and self.twist != "no backup":
            self.add_backup(self.topic)
        self.add_backup(
            self.topic + "-since", self.either(INSTANT, NOW + 500 * DAY, -5)
        )
        late_record_date = millis_to_date(self.log[0][18].ts if self.log[0] else 0)
        for i, window in enumerate(
            [(None, None), get_day_bounds(late_record_date), (None, INSTANT)]
        ):
            self.add_restore(self.run_id * 10 + i, window)

    def add_commits(self, group, side, topic, partition, offset):
        history = [
            (1, offset + 3),
            (2, offset - 1),
            (2, offset),
            (2, offset),
            *self.either([], [(3, -1)], [(3, 0)], weight=0.3),
        ]
        for day, committed_offset in history:
            error = self.rng.choice(
                [None, None, "OFFSET_OUT_OF_RANGE", "offset_out_of_range"]
            )
            self.tables["group_commits"].append(
                (
                    group,
                    side,
                    topic,
                    partition,
                    committed_offset,
                    datetime(2025, 9, day, tzinfo=UTC),
                    error,
                )
            )

    def add_broker(self, partition, records):
        low, high = self.marks[partition]
        segments = {
            batch[0].offset: max(record.ts for record in batch)
            for batch in batched(records, 12)
        } or {high: None}
        segments |= self.either({}, {high + 1: None}, {high: None})
        first_retained_offset = min(
            (base for base, ts in segments.items() if ts is None or ts >= CUT),
            default=high,
        )
        first_retained_offset += self.twist == "unacknowledged"
        for stage in ("baseline", "scanned", "gate", "after"):
            start = first_retained_offset if stage == "after" else low
            polls = self.either(
                [(start, high), (0, high), (start, high)],
                [],
                [(start + 2, high + 2)],
                [(0, high - 30)],
                weight=0.4,
            )
            self.tables["partition_marks"] += [
                (self.topic, partition, stage, *poll) for poll in polls
            ]
            for base, ts in segments.items():
                if (
                    stage != "scanned"
                    and base >= start
                    and not self.flaw(0.1)
                    and self.twist != "no segments"
                ):
                    stem, time_index = (
                        f"{self.topic}-{partition}/{base:020}",
                        b"" if ts is None else struct.pack(">qiqi", 1, 0, ts, 256),
                    )
                    time_index = self.either(
                        time_index + self.rng.choice([b"", bytes(24), b"\1\2"]),
                        None,
                        bytes(12),
                        time_index[:12],
                        weight=0.2,
                    )
                    files = [
                        (".log", 100 + base % 50 + self.flaw(0.1), None),
                        (".timeindex", 24, time_index),
                        (".log.deleted", 7, None),
                    ]
                    self.tables["broker_files"] += [
                        (stem + suffix, stage, size, content)
                        for suffix, size, content in files
                    ]

    def stored_object(self, records):
        if not self.flaw(0.5):
            return encode_archive_object(records)
        valid = encode_archive_object(records)
        payload = b"".join(map(frame, records))
        altered = records[0]._replace(key=b"other", ts=records[0].ts + 2 * DAY)
        return self.rng.choice(
            [
                *[
                    b"",
                    valid[:39],
                    valid[:-1],
                    valid[:40] + b"?" + valid[41:],
                    encode_archive_object(records, version=2),
                    encode_archive_object(records, codec=2),
                ],
                *[
                    build_archive_object(valid[32:-12]),
                    build_archive_object(payload[:-1], codec=0),
                    build_archive_object(
                        payload[:24] + b"\xff" * 3 + payload[27:], codec=0
                    ),
                ],
                *[
                    encode_archive_object(records, codec=0),
                    encode_archive_object(records, count=2**63),
                    encode_archive_object([]),
                    encode_archive_object(records[1:]),
                    encode_archive_object(records[::-1]),
                ],
                *[
                    encode_archive_object([*records, altered]),
                    encode_archive_object(
                        [
                            altered._replace(offset=altered.offset + 10**6, headers=()),
                            *records,
                        ]
                    ),
                ],
            ]
        )

    def add_objects(self, backup_id, partition, records):
        entries = []
        for start in range(0, len(records), 17):
            batch = [
                with_bookkeeping(record)
                for record in records[
                    start : start + self.either(17, 19, 60, weight=0.2)
                ]
            ]
            key = f"{backup_id}/p{partition}/{start}"
            content = self.stored_object(batch)
            entry = make_manifest_entry(
                (
                    self.rng.choice([key, "backups/" + key])
                    if backup_id != "backups"
                    else "backups/" + key
                ),
                batch,
                content,
            )
            entry |= self.rng.choice(
                [{}, {}, {"uploaded_at": CUT}, {"uploaded_at": CUT - 1}]
            )
            entry |= self.either(
                {},
                {"sha256": ""},
                {"sha256": None},
                {"compressed_size": None},
                {"compressed_size": 1},
                weight=0.2,
            )
            entries += self.either([entry], [], weight=0.2)
            for bucket, lock_mode in (
                ("working", None),
                ("sealed", self.either("COMPLIANCE", None, weight=0.1)),
            ):
                if not self.flaw(0.1) and (
                    bucket == "working" or backup_id == self.topic or start % 2
                ):
                    self.tables["store_objects"].append(
                        (
                            "backups/" + key,
                            bucket,
                            lock_mode,
                            self.either(content, content[::-1], weight=0.05),
                        )
                    )
        return self.rng.sample(entries, len(entries))

    def add_backup(self, backup_id, since=None):
        partitions = []
        offset_lines = ["WARN not an offset", f"{self.topic}:0:1", "a:b:1:2"]
        for partition, records in self.log.items():
            start = (
                0
                if since is None
                else next((r.offset for r in records if r.ts >= since), 2**40)
            )
            entries = self.add_objects(
                backup_id,
                partition,
                [record for record in records if record.offset >= start],
            )
            offset_lines.append(
                f" {self.topic}:{partition}:{self.either(start, '', start + 1)}\r"
            )
            low = self.marks[partition][0]
            ranges = {"gaps": (low + 10, low + 60), "pruned": (low, low + 25)}
            declared_ranges = {
                kind: [
                    {
                        "start_offset": start_offset,
                        "end_offset": end_offset,
                        "reason": "x",
                    }
                ]
                for kind, (start_offset, end_offset) in ranges.items()
                if self.flaw()
            }
            partitions += self.either(
                [{"partition_id": partition, "segments": entries, **declared_ranges}],
                [],
                weight=0.3,
            )
        topic_entry = {"name": self.topic, "partitions": partitions, "note": "kept"}
        topic_entry |= self.either(
            {
                "original_partition_count": 3,
                "configurations": {"retention.ms": "-1", "extra": ""},
            },
            {},
        )
        other_topic_entry = {
            "name": "foreign",
            "partitions": [{"partition_id": 9, "segments": []}],
        }
        manifest = json.dumps(
            {
                "backup_id": backup_id,
                "created_at": NOW,
                "topics": [other_topic_entry, topic_entry],
            },
            ensure_ascii=False,
        )
        offsets = {
            g: {
                str(p): self.either(self.positions[g, p], -1, 10**12, weight=0.3)
                for p in self.log
            }
            for g in GROUPS
        }
        snapshot = json.dumps(
            {
                "groups": [
                    {
                        "group_id": g,
                        "offsets": {self.topic: offsets[g], "foreign": {"0": 1}},
                    }
                    for g in GROUPS
                ]
            }
        )
        manifest_copies = [
            self.either(
                manifest,
                None,
                manifest[:-1],
                manifest + "}",
                manifest + " ",
                weight=0.5,
            )
            for _ in range(2)
        ]
        self.tables["backup_sets"].append(
            (
                *(
                    backup_id,
                    self.topic,
                    self.either(self.run_id, None),
                    2000,
                    self.either(self.rng.uniform(1e-4, 1e-2), None, 0.0),
                ),
                *(
                    (None, None, *manifest_copies)
                    if since is None
                    else (since, "\n".join(offset_lines), manifest_copies[0], None)
                ),
                *(
                    self.either(sha256_hex(manifest), None),
                    self.either(snapshot, None, snapshot[:-2]),
                ),
            )
        )

    def add_restore(self, restore_id, window):
        target_topic = f"copy-{restore_id}"
        group = GROUPS[0] if window == (None, None) or self.flaw() else None
        date_range = self.either(
            (None, None), (millis_to_date(INSTANT), None), (None, millis_to_date(0))
        )
        duration_seconds = self.either(10 ** self.rng.uniform(-5, -2), None, -1.0)
        self.tables["restore_runs"] += self.either(
            [
                (
                    restore_id,
                    self.topic,
                    self.topic,
                    target_topic,
                    *window,
                    *date_range,
                    group,
                    duration_seconds,
                )
            ],
            [],
            weight=0.2,
        )
        for partition, records in self.log.items():
            restored = []
            records = [
                r
                for batch in batched(records, 17)
                if overlaps_window(window, Bounds(batch[0].ts, batch[-1].ts))
                for r in batch
            ]
            for record in (
                with_bookkeeping(r)
                for r in records
                if inside(r.ts, window) or self.flaw(0.02)
            ):
                null_offset_record = record._replace(
                    headers=(*record.headers, ("x-original-offset", None))
                )
                faults = [
                    [],
                    [record, *restored[-3:]],
                    [null_offset_record],
                    [record._replace(ts=record.ts + 1)],
                    [record._replace(key=b"?")],
                ]
                restored += self.either([record], *faults, weight=0.1)
            for target_offset, record in enumerate(restored):
                self.tables["restored_records"] += [
                    make_log_row(restore_id, record._replace(offset=target_offset))
                ] * self.either(1, 2)
            if group:
                self.add_commits(
                    group,
                    "target",
                    target_topic,
                    partition,
                    sum(r.offset < self.positions[group, partition] for r in restored),
                )
