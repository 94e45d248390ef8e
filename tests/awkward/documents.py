"""Synthetic schema registries, evidence files and price pages."""

import json

STATES = ["ONLINE", "CURTAILED", "FAULT", "OFFLINE"]
FIELDS = {
    "deviceId": "string",
    "siteId": "string",
    "eventTime": {"type": "long", "logicalType": "timestamp-millis"},
    "seq": "long",
    **dict.fromkeys(
        ["activePowerW", "reactivePowerVar", "voltageV", "frequencyHz"], "double"
    ),
    "stateOfChargePct": ["null", "double"],
    "exportLimitW": ["double", "null"],
    "status": {"type": "enum", "name": "State", "symbols": STATES},
    "firmwareVersion": "string",
    "rawPayload": "bytes",
}


def avro_schema(fields):
    return {
        "type": "record",
        "name": "Relevé",
        "fields": [
            {"name": name, "type": avro_type} for name, avro_type in fields.items()
        ],
    }


READING_SCHEMAS = {
    3: avro_schema(FIELDS),
    4: avro_schema(
        {"gridZone": ["null", "string"], "armed": "boolean", "tilt": "float"}
        | dict(reversed(FIELDS.items()))
    ),
    5: avro_schema({"eventTime": "long", "deviceId": "string"}),
    6: avro_schema({"seq": "long", "eventTime": "long"}),
    4_000_000_000: avro_schema(FIELDS),
}


def _make_schema_row(schema_id, registry, schema_text, schema_type=None, refs=()):
    subjects = (
        [(f"s{schema_id}", 10), (f"s{schema_id}", 2), (f"S{schema_id}", 1)]
        if schema_id != 5
        else None
    )
    return (
        schema_id,
        registry,
        schema_type,
        schema_text,
        subjects,
        [("part", f"s{ref}", 2) for ref in refs] or None,
    )


def add_registries(tables):
    refs_by_id = {schema_id: [schema_id + 1] for schema_id in range(20, 29)} | {
        20: [21, 21, 24],
        29: [22, 29, 99],
    }
    tables["registry_schemas"] += [
        *(
            _make_schema_row(
                schema_id, "source", json.dumps(schema, ensure_ascii=False)
            )
            for schema_id, schema in READING_SCHEMAS.items()
        ),
        *(
            _make_schema_row(
                i,
                "target",
                json.dumps(READING_SCHEMAS[i], sort_keys=True, indent=1),
                "AVRO",
            )
            for i in (3, 4)
        ),
        _make_schema_row(6, "target", json.dumps(avro_schema({"eventTime": "long"}))),
        *(
            _make_schema_row(7, registry, "message Beat {}", "PROTOBUF")
            for registry in ("source", "target")
        ),
        *(
            _make_schema_row(8, registry, json.dumps(avro_schema({"seq": "long"})))
            for registry in ("source", "target")
        ),
        *(
            _make_schema_row(schema_id, "source", '{"max": 1}', "JSON", refs)
            for schema_id, refs in refs_by_id.items()
        ),
        _make_schema_row(20, "target", '{ "m\\u0061x":1 }', "JSON"),
        _make_schema_row(21, "target", '{"max": 1.0}', "JSON"),
        _make_schema_row(22, "target", '{"max": true}', "JSON"),
    ]


LOG_LINES = [
    *[
        "GATE a.b: PASS",
        "GATE a.b: PASS - fine - really  \r",
        "GATE a:c: \x1b[0;32mPASS\x1b[0m - ✓ x\ry\t",
    ],
    *[
        "GATE negative.x: PASS",
        "GATE negative.x: FAIL - PASS expected",
        "GATE B: FAIL",
        "GATE B: PASS - ",
    ],
    *[
        " GATE indented: FAIL",
        "GATE two words: FAIL",
        "GATE c: SKIPPED",
        "gate d: FAIL",
        "GATE e: PASSED",
        "",
    ],
    *[
        "FINDING slow disk",
        "FINDING Slow disk \r",
        "\x1b[1mFINDING  indented\x1b[m",
        "FINDING ",
        "FINDINGS none",
    ],
]
TIMING_LINES = [
    *(
        f"{phase}\t{seconds}\tPASS"
        for phase in ("a", "b", "")
        for seconds in (0, 59, 60, 3599, 3600, 360_061)
    ),
    *[
        "a\t007\tFAIL\r",
        "a\t1.5\tPASS",
        "a\t-1\tPASS",
        "b\t4",
        "b\t4\tPASS\textra",
        "c\t9\t",
        "",
    ],
]
STATS_LINES = [
    *(
        json.dumps({"Name": "broker", "CPUPerc": cpu, "MemUsage": memory})
        for cpu, memory in [
            ("7.50%", "1GiB / 2GiB"),
            ("--", "1024MiB / 2GiB"),
            ("701%", "-- / --"),
            ("3%", "9TiB"),
        ]
    ),
    *[
        '{"MemUsage": "12.5kB / 1GB"}',
        '{"Name": "idle", "MemUsage": "12"}\r',
        '{"Name": "idle"}',
        "{}",
    ],
    *[
        '{"Name": "cut", "CPUPerc": "900%"',
        '{"Name": "tail"} x',
        "{'Name': 'quoted'}",
        '[{"Name": "listed"}]',
        "7",
        "null",
    ],
]
CLEAN_REPORT = [
    *[
        "Segments Missing:   0",
        "Segments Corrupted: 0",
        "Data Gaps: 0",
        "Pruned Ranges: 00",
        "Missing Topics: 0",
    ],
    "Result: VALID",
]
INVALID_REPORT_LINES = [
    "Data Gaps: 10",
    "Data Gaps:3",
    "Result: VALID\r",
    "Result: VALID (mostly)",
    "Issues Found: 1",
    " Result: NO",
]
COUNTER_LINES = [
    'store_requests_total{api="putobject",node="n1"} %d',
    'store_requests_total{node="n 2",api="putobject"} %de+01',
    'store_requests_total{subapi="x",api="getobject"} %d.0E2',
    'store_requests_total{api="listbuckets"} %d',
    'store_requests_total{api="PutObject"} %d',
    'store_requests_total{api=""} %d\n\x1b[1mstore_requests_total{api="getobject"} 5',
    'store_requests_total{subapi="putobject"} %d',
    'store_requests_errors_total{api="putobject"} %d',
]


def _make_log_dir_lines(tables, topic):
    sizes = [
        {"partition": path.split("/")[0], "size": size}
        for path, stage, size, _ in tables["broker_files"]
        if stage == "baseline"
        and path.startswith(topic + "-")
        and path.endswith(".log")
    ]
    report = json.dumps(
        {"brokers": [{"logDirs": [{"partitions": sizes}]}, {"logDirs": []}]}
    )
    unknown_partition_report = json.dumps(
        {
            "brokers": [
                {"logDirs": [{"partitions": [{"partition": "no-such-0", "size": 5}]}]}
            ]
        }
    )
    return [
        "asking brokers",
        report,
        " " + report,
        report[:-1],
        unknown_partition_report,
    ]


def add_evidence(tables, rng):
    files = {(99, "notes/empty.txt"): []}
    for backup_id, topic, run_id, *_ in (
        row for row in tables["backup_sets"] if row[2] is not None
    ):
        for phase in rng.sample(
            ["20-a", "20-a-b", "30-B", "80-report", "90-emulator", "95-negative-tests"],
            4,
        ):
            files[run_id, f"logs/{phase}.log"] = rng.choices(
                LOG_LINES[: 3 if run_id == 0 else None], k=12
            )
            files[run_id, f"stats/{phase}.jsonl"] = rng.choices(STATS_LINES, k=8)
        files[run_id, "timings.tsv"] = rng.choices(TIMING_LINES, k=9)
        files[run_id, rng.choice(["SHA256SUMS", "Zebra", "é", "logs/old.log.bak"])] = [
            "GATE stale: FAIL"
        ]
        files[run_id, "baseline/log-dirs.txt"] = _make_log_dir_lines(tables, topic)
        invalid_report = CLEAN_REPORT[rng.choice([0, 0, 0, 2]) :] + rng.sample(
            INVALID_REPORT_LINES, 1
        )
        files[run_id, f"validate/{backup_id}.txt"] = (
            CLEAN_REPORT if run_id < 3 else invalid_report
        )
        for snapshot in ("before", "after")[: rng.choice([1, 2, 2, 2, 2])]:
            lines = rng.sample(COUNTER_LINES, rng.choice([0, 6, 8]))
            files[run_id, f"requests/{snapshot}/{backup_id}.txt"] = [
                line % rng.randrange(4) for line in lines
            ]
    tables["evidence_files"] += [
        (*key, "\n".join(lines)) for key, lines in files.items()
    ]


def add_log_dir_reports(tables):
    """Add broker log dir reports from before and after pruning: accurate in run 1, with wrong or missing sizes in run 2."""
    for stage in ("gate", "after"):
        actual_sizes = [
            {"partition": path.split("/")[0], "size": size, "isFuture": False}
            for path, file_stage, size, _ in tables["broker_files"]
            if file_stage == stage and path.endswith(".log")
        ]
        incorrect_sizes = [
            {"partition": name, "size": 2**33 * (stage == "gate")}
            for name in ("no-such-0", "backups-0")
        ]
        incorrect_sizes += [
            {"partition": f"only-{stage}-1", "size": 0},
            {"partition": "worn-0", "size": 9},
        ]
        for run_id, partitions in ((1, actual_sizes), (2, incorrect_sizes)):
            log_dirs = [
                {"partitions": partitions[::2]},
                {},
                {"partitions": partitions[1::2]},
            ]
            report = json.dumps({"brokers": [{"logDirs": log_dirs}]})
            tables["log_dir_reports"].append(
                (run_id, stage, f"asking\n{report}\r\n {report}\n{report[:-1]}")
            )


def _make_price_page(*items):
    field_names = "skuName", "meterName", "tierMinimumUnits", "retailPrice"
    return json.dumps({"Items": [dict(zip(field_names, item)) for item in items]})


def add_prices(tables):
    meters = enumerate(["Data Stored", "Write Operations", "Read Operations"], 1)
    standard_items = [
        (f"{tier} LRS", f"{tier} {meter}", 0, n / len(tier))
        for n, meter in meters
        for tier in ("Hot", "Cool", "COLD", "Archive")
    ]
    ignored_items = [
        ("Hot ZRS", "Data Stored", 0, 9),
        ("Hot LRS", "Data Stored", 50, 9),
        ("Archive LRS", "Priority Read Operations", 0, 9),
    ]
    tables["price_pages"] += [
        ("north-1", 1, _make_price_page(*standard_items)),
        (
            "north-1",
            2,
            _make_price_page(
                ("Cool LRS", "List and Create, Write Operations", 0.0, 2),
                *ignored_items,
            ),
        ),
        (
            "north-1",
            10,
            _make_price_page(
                ("Cold LRS", "Data Retrieval", 0, 7),
                ("Cold LRS", "Data Retrieval", 0, 0.25),
            ),
        ),
        (
            "north-1",
            10,
            _make_price_page(
                ("Cold LRS", "data stored", 0, 7),
                ("Cold LRS", "Data Retrieval", 0, 0.5),
            ),
        ),
        ("north-1", 11, _make_price_page(("Hot LRS", "Data Stored", 0, 9))[:-1]),
        ("south-2", 1, _make_price_page(*standard_items[:6])),
        ("void-3", 1, None),
    ]
