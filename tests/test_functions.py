import random
import struct
from datetime import date
from fractions import Fraction

import pytest

from coldtrail.functions import binary, display, partitioner, records, text, times
from coldtrail.functions.encoding import canonical_bytes
from coldtrail.functions.sql import divide_half_even, string_literal
from coldtrail.policy import Policy, TimeWindow
from coldtrail.sources.record_bytes import (
    encode_archive_frames,
    encode_canonical_records,
)
from tests.building import make_arrow_table, make_log_row, record
from tests.compare import collect_rows
from tests.model import formats
from tests.model.estate import DAY, ms

EDGE_CASE_RECORDS = [
    record(0, -1, None, None),
    record(1, 0, b"", b""),
    record(
        2**40,
        2**62,
        b"\xff\0",
        b"x" * 70_000,
        [("a", b"1"), ("a", None), ("é", b"")],
        partition=2**31 - 1,
    ),
    record(
        3,
        5,
        headers=[
            ("x-source-cluster", b"east"),
            ("", b"2"),
            ("x-original-offset", None),
        ],
    ),
]


@pytest.fixture
def evaluate(frame):
    """Return a function that evaluates a SQL expression over a column ``x`` and collects the results."""
    return lambda sql, data_type, values: [
        row[0]
        for row in collect_rows(frame(f"x {data_type}", zip(values)).selectExpr(sql))
    ]


@pytest.mark.parametrize("size", [1, 2, 4, 8])
def test_little_endian_round_trips_boundary_values(evaluate, size):
    numbers = [0, 1, -1, 18, 2 ** (8 * size - 1) - 1, -(2 ** (8 * size - 1))]
    packed = [number.to_bytes(size, "little", signed=True) for number in numbers]
    assert evaluate(binary.to_little_endian("x", size), "BIGINT", numbers) == packed
    assert evaluate(binary.from_little_endian("x", size), "BINARY", packed) == numbers
    assert (
        evaluate(
            binary.from_little_endian("x", size), "BINARY", [None, b"", b"\xff" * 9]
        )
        == [None] * 3
    )


def test_invert_middle_byte_leaves_other_bytes_unchanged(evaluate):
    assert evaluate(
        binary.invert_middle_byte("x"), "BINARY", [b"", b"\0", b"\1\2\xff\4"]
    ) == [b"", b"\xff", b"\1\2\0\4"]


def test_timestamps_are_rounded_down_in_utc(evaluate):
    days = [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1), date(1970, 1, 2)]
    assert evaluate(times.utc_day("x"), "BIGINT", [-1, 0, DAY - 1, DAY]) == days
    assert evaluate(display.format_utc_minute("x"), "BIGINT", [-1, None]) == [
        "1969-12-31 23:59",
        None,
    ]


def test_window_bounds_are_inclusive_and_null_is_unbounded(evaluate):
    assert evaluate(
        times.in_window("x", *TimeWindow(1, 2).bounds), "BIGINT", range(4)
    ) == [False, True, True, False]
    assert evaluate(
        times.in_window("x", *TimeWindow(None, 0).padded(1).bounds),
        "BIGINT",
        [-9, 1, 2],
    ) == [True, True, False]


def test_policy_derives_windows_from_now_ms():
    policy = Policy(
        now_ms=times.to_epoch_ms("2024-03-31T01:00:00+02:00"),
        audit_months_ago=1,
        restore_days=2,
        retention_days=90,
    )
    assert policy.audit_days == TimeWindow(ms("2024-02-29"), ms("2024-03-02") - 1)
    assert policy.audit_window == TimeWindow(ms("2024-02-26"), ms("2024-03-05") - 1)
    assert policy.retention_stages == [180, 90]


def make_sliced_batch(log_records):
    """Return the records as a slice of a larger Arrow batch, which is how tasks often receive them."""
    return make_arrow_table(
        "log_records",
        [make_log_row("t", rec) for rec in [EDGE_CASE_RECORDS[-1], *log_records]],
    ).to_batches()[0][1:]


@pytest.mark.parametrize("generated_code", [False, True])
def test_record_encoding_matches_reference_encoder(frame, setting, generated_code):
    log_records = [
        *EDGE_CASE_RECORDS,
        record(3, headers=[(f"é{n}", b"\xff" * n) for n in range(300)]),
    ]
    expected_canonical = list(map(formats.canonical, log_records))
    expected_frames = [
        formats.frame(formats.with_bookkeeping(rec)) for rec in log_records
    ]
    with setting("spark.sql.codegen.wholeStage", generated_code):
        log_df = frame(
            "log_records", [make_log_row("t", rec) for rec in log_records]
        ).coalesce(1)
        encoded = collect_rows(
            log_df.selectExpr(canonical_bytes(), records.archive_frame_size())
        )
    assert encoded == list(zip(expected_canonical, map(len, expected_frames)))
    assert (
        encode_canonical_records(make_sliced_batch(log_records)).to_pylist()
        == expected_canonical
    )
    assert (
        encode_archive_frames(make_sliced_batch(log_records)).to_pylist()
        == expected_frames
    )
    assert (
        len(encode_canonical_records(make_sliced_batch([])))
        == len(encode_archive_frames(make_sliced_batch([])))
        == 0
    )


def test_encode_archive_frames_rejects_oversized_header_key():
    with pytest.raises(ValueError, match="does not fit"):
        encode_archive_frames(
            make_sliced_batch([record(0, headers=[("k" * 65_536, b"")])])
        )


def test_source_offset_uses_last_header_even_if_invalid(frame):
    first_header, second_header = (
        ("x-original-offset", struct.pack("<q", offset)) for offset in (7, -9)
    )
    header_lists = [
        [first_header, second_header],
        [first_header, ("x-original-offset", None)],
        [first_header, ("x-original-offset", b"1")],
        [("other", b"")],
        [],
    ]
    log_df = frame(
        "log_records",
        [make_log_row("t", record(0, headers=headers)) for headers in header_lists],
    )
    assert collect_rows(log_df.selectExpr(records.source_offset())) == [
        (-9,),
        (None,),
        (None,),
        (None,),
        (None,),
    ]


def test_schema_id_is_unsigned_and_requires_five_byte_prefix(evaluate):
    values = [
        b"\0\xff\xff\xff\xff",
        b"\0\0\0\0\3body",
        b"\0\0\0\3",
        b"\1\0\0\0\3",
        None,
    ]
    assert evaluate(records.schema_id("x"), "BINARY", values) == [
        2**32 - 1,
        3,
        None,
        None,
        None,
    ]


def test_murmur2_matches_kafka_producer(evaluate):
    known_hashes = {b"21": -973932308, b"foobar": -790332482, b"abc": 479470107}
    assert evaluate(partitioner.murmur2("x"), "BINARY", [*known_hashes, None]) == [
        *(n % 2**32 for n in known_hashes.values()),
        None,
    ]
    keys = [random.Random(size).randbytes(size) for size in range(40)] + [b"\xff" * 7]
    assert evaluate(partitioner.murmur2("x"), "BINARY", keys) == list(
        map(formats.murmur2, keys)
    )


def test_divide_half_even_rounds_ties_to_even(evaluate):
    pairs = [
        (1, 2000),
        (3, 2000),
        (5, 2000),
        (-1, 2000),
        (-3, 2000),
        (2, 3),
        (0, 7),
        (10**18 + 1, 2 * 10**15),
        (2001, 4 * 10**6),
    ]
    expected = [float(round(Fraction(*pair), 3)) for pair in pairs]
    assert evaluate(
        divide_half_even("x[0]", "x[1]", 3), "ARRAY<BIGINT>", [*pairs, (1, 0)]
    ) == [*expected, None]


def test_parse_strict_json_returns_null_for_invalid_documents(evaluate):
    invalid = [
        '{"a":1',
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1}]',
        '{"a":1},{"a":2}',
        "{'a':1}",
        '[{"a":1}]',
        "null",
        "",
        None,
    ]
    parsed = evaluate(
        text.parse_strict_json("x", "STRUCT<a: INT>"),
        "STRING",
        [' {"b":[{}],"a":1}\r', *invalid],
    )
    assert parsed == [{"a": 1}] + [None] * len(invalid)


def test_full_match_rejects_partial_matches(evaluate):
    assert evaluate(
        text.full_match("x", "a.b"), "STRING", ["a\rb", "a-b\n", " a-b"]
    ) == [True, False, False]


def test_string_literal_escapes_special_characters(evaluate):
    assert evaluate(string_literal("it's \\n \n é"), "INT", [0]) == ["it's \\n \n é"]


def test_display_functions_format_human_readable_values(evaluate):
    assert evaluate(
        display.format_duration("x"), "DOUBLE", [12.34, 65, 7399, None]
    ) == ["12.3s", "1m 05s", "2h 03m", "n/a"]
    assert evaluate(
        display.format_bytes("x"), "BIGINT", [999, 1500, 105_195_905_116, None]
    ) == ["999 B", "1.50 kB", "105.20 GB", "n/a"]
    assert evaluate(display.format_usd("x"), "DOUBLE", [1234.5, None]) == [
        "$1,234.50",
        "n/a",
    ]
    assert evaluate(
        display.format_message("%s of 9", display.format_thousands("x")),
        "BIGINT",
        [53_687_091],
    ) == ["53,687,091 of 9"]
