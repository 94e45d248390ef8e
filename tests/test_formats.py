"""Compare the vectorised decoders with field-by-field reference decoders. All corrupt input is synthetic."""

import json
import random

import pyarrow as pa
import pytest
import zstandard

from coldtrail.sources import object_format
from coldtrail.sources.archive import RECORD_COLUMNS
from coldtrail.sources.avro import decode_values
from coldtrail.sources.object_format import ObjectWriter, decode_objects
from tests.awkward.documents import READING_SCHEMAS, avro_schema
from tests.building import record
from tests.compare import assert_rows
from tests.model.formats import (
    decode_avro_value,
    encode_avro_value,
    frame as frame_bytes,
    encode_archive_object,
    decode_archive_object,
    varint,
    build_archive_object,
)

RECORDS = [
    record(7, -1, None, b"", [("é", None), ("b", b"2")]),
    record(8, 5, b"", None),
    record(9, 3, b"k", b"v" * 9, [("", b"")]),
]
PAYLOAD = b"".join(map(frame_bytes, RECORDS))
VALID_OBJECT = encode_archive_object(RECORDS)


def generate_mutations(data, count):
    rng = random.Random(3)
    for _ in range(count):
        mutated = bytearray(data)
        mutated[rng.randrange(len(data))] = rng.choice([0, 1, 2, 127, 128, 255])
        yield bytes(mutated)
    yield from (data[:size] for size in range(len(data)))


def test_decode_objects_reports_status_for_each_corruption_type(frame):
    multi_frame_zstd = zstandard.compress(PAYLOAD[:20]) + zstandard.ZstdCompressor(
        write_content_size=False
    ).compress(PAYLOAD[20:])
    cases = [
        *[
            ("readable", content)
            for content in (
                VALID_OBJECT,
                encode_archive_object(RECORDS, codec=0),
                encode_archive_object([]),
                encode_archive_object([], codec=0),
                build_archive_object(multi_frame_zstd),
            )
        ],
        *[
            ("too_short", b""),
            ("too_short", VALID_OBJECT[:39]),
            ("bad_magic", b"k" + VALID_OBJECT[1:]),
            ("bad_magic", VALID_OBJECT[:-1]),
        ],
        *[
            ("bad_version", encode_archive_object(RECORDS, version=2)),
            ("bad_crc", VALID_OBJECT[:9] + b"?" + VALID_OBJECT[10:]),
            ("bad_codec", encode_archive_object(RECORDS, codec=2)),
        ],
        *[
            ("bad_payload", build_archive_object(body))
            for body in (
                b"",
                PAYLOAD,
                VALID_OBJECT[32:-9],
                VALID_OBJECT[32:-8] + b"rest",
            )
        ],
        ("bad_payload", build_archive_object(PAYLOAD + b"\0", codec=0)),
    ]
    objects_df = frame(
        "n INT, content BINARY",
        [(case_id, content) for case_id, (_, content) in enumerate(cases)],
    )
    statuses_df = decode_objects(objects_df, ["status"], keep_frameless=True).distinct()
    assert_rows(
        statuses_df, [(case_id, status) for case_id, (status, _) in enumerate(cases)]
    )


@pytest.mark.parametrize("batch_bytes", [50, 2**20])
def test_malformed_frame_does_not_affect_other_objects(frame, monkeypatch, batch_bytes):
    monkeypatch.setattr(object_format, "_BATCH_BYTES", batch_bytes)
    contents = list(
        enumerate(
            build_archive_object(payload, codec=0)
            for payload in generate_mutations(PAYLOAD, 500)
        )
    )
    expected = [
        (
            object_id,
            frame_no,
            rec.offset,
            rec.ts,
            rec.key,
            rec.value,
            [{"key": k, "value": v} for k, v in rec.headers],
        )
        for object_id, content in contents
        for frame_no, rec in enumerate(decode_archive_object(content)[2], 1)
    ]
    assert 100 < len({row[0] for row in expected}) < 500
    assert_rows(
        decode_objects(frame("n INT, content BINARY", contents), RECORD_COLUMNS),
        expected,
    )


def test_object_writer_round_trips_through_reference_decoder(out):
    writer = ObjectWriter(out.files.create("object"), 3, 7, 9, len(PAYLOAD))
    for batch in (RECORDS[:1], [], RECORDS[1:]):
        writer.write(
            pa.record_batch(
                {"data": pa.array(list(map(frame_bytes, batch)), pa.binary())}
            )
        )
    size, _ = writer.close()
    assert decode_archive_object(out.files.read("object")) == (
        "readable",
        (3, 7, 9),
        RECORDS,
    ) and size == out.files.size("object")


def make_registry_df(frame, schemas):
    return frame(
        "schema_id BIGINT, schema_type STRING, schema_text STRING",
        [(i, None, json.dumps(s)) for i, s in schemas.items()],
    )


def test_corrupt_avro_decoding_matches_reference_decoder(frame):
    fields = dict.fromkeys(
        [
            "activePowerW",
            "reactivePowerVar",
            "voltageV",
            "frequencyHz",
            "tilt",
            "exportLimitW",
        ],
        1.5,
    )
    fields |= {
        "deviceId": "é",
        "siteId": "",
        "firmwareVersion": "1",
        "status": "FAULT",
        "armed": True,
        "rawPayload": b"\xff",
    }
    values = list(
        enumerate(
            generate_mutations(
                encode_avro_value(
                    4, READING_SCHEMAS[4], **fields, eventTime=-(2**63), seq=2**63 - 1
                ),
                600,
            )
        )
    )
    registry = {4: {"schema_type": None, "schema_text": json.dumps(READING_SCHEMAS[4])}}
    columns = [
        "deviceId",
        "eventTime",
        "seq",
        "exportLimitW",
        "status",
        "rawPayload",
        "gridZone",
    ]
    decoded_df = decode_values(
        frame("n INT, record_value BINARY", values),
        make_registry_df(frame, {4: READING_SCHEMAS[4]}),
    )
    expected = [
        (n, *map(decoded.get, columns))
        for n, value in values
        if (decoded := decode_avro_value(record(0, value=value), registry))
    ]
    assert 100 < len(expected) < 600
    assert_rows(
        decoded_df.where("decode_error IS NULL").select("n", *columns), expected
    )


def test_undecodable_values_are_retained_with_decode_error(frame):
    reused_enum_fields = {
        "was": {"type": "enum", "name": "plant.State", "symbols": ["A", "B"]},
        "status": ["null", "State"],
    }
    schemas = {
        1: avro_schema({"eventTime": "int"} | reused_enum_fields),
        2: avro_schema(
            {"eventTime": "long", "nested": {"type": "array", "items": "long"}}
        ),
        3: avro_schema({"seq": "long"}),
    }
    values = [
        b"\0" + schema_id.to_bytes(4) + varint(5) + varint(0) + varint(1) + varint(1)
        for schema_id in (1, 2, 3, 4)
    ]
    decoded_df = decode_values(
        frame("record_value BINARY", zip([*values, None])),
        make_registry_df(frame, schemas),
    )
    failures = zip(
        [*values[1:], None],
        ["decode_error", "decode_error", "unknown_id", "no_schema_id"],
    )
    expected = [(None, None, 5, "B"), *((*failure, None, None) for failure in failures)]
    assert_rows(
        decoded_df.select("record_value", "decode_error", "eventTime", "status"),
        expected,
    )
