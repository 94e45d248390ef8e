"""Reference model for evidence file parsing and the fault injection drill."""

import re

from tests.model import archives
from tests.model.estate import (
    PAD,
    millis_to_date,
    group_by,
    identical,
    parsed,
    overlaps_window,
    get_day_bounds,
)
from tests.model.formats import sha256_hex
from tests.model.schemas import count_schema_ids
from tests.model.segment_rules import behind, predictions

BYTES_PER_UNIT = {
    "KiB": 2**10,
    "MiB": 2**20,
    "GiB": 2**30,
    "kB": 10**3,
    "MB": 10**6,
    "GB": 10**9,
}
VALIDATION_REPORT_LABELS = (
    "Segments Missing",
    "Segments Corrupted",
    "Data Gaps",
    "Pruned Ranges",
    "Missing Topics",
)


def files(estate, pattern):
    for (run_id, path), content in sorted(estate.evidence.items()):
        if match := re.fullmatch(pattern, path):
            yield run_id, match[1], content.split("\n")


def read_phase_logs(estate):
    for run_id, phase, lines in files(estate, r"logs/([^/]+)\.log"):
        yield run_id, phase, [
            re.sub("\x1b\\[[0-9;]*m", "", line).rstrip(" \t\r") for line in lines
        ]


def latest_gate_results(estate):
    for run_id, phase, lines in read_phase_logs(estate):
        attempts_by_gate = {}
        for line_number, line in enumerate(lines, 1):
            prefix, _, detail = line.partition(" - ")
            if match := re.fullmatch(r"GATE (\S+): (PASS|FAIL)", prefix):
                attempts_by_gate.setdefault(match[1], []).append(
                    (match[2], detail, line_number)
                )
        for gate, attempts in attempts_by_gate.items():
            yield run_id, phase, gate, *attempts[-1], len(attempts), any(
                status == "FAIL" for status, *_ in attempts
            )


def run_findings(estate):
    findings_by_run = {}
    for run_id, phase, lines in sorted(read_phase_logs(estate)):
        messages = [
            line.removeprefix("FINDING ")
            for line in lines
            if line.startswith("FINDING ")
        ]
        findings_by_run.setdefault(run_id, []).extend(
            (phase, msg, messages.count(msg)) for msg in dict.fromkeys(messages)
        )
    for run_id, rows in findings_by_run.items():
        for row_number, row in enumerate(rows, 1):
            yield run_id, *row, row_number, sum(
                any(other[1] == row[1] for other in run_rows)
                for run_rows in findings_by_run.values()
            )


def evidence_report(estate):
    gates_by_run, findings_by_run = (
        group_by(get_rows(estate), lambda row: row[0])
        for get_rows in (latest_gate_results, run_findings)
    )
    for run_id in {run_id for run_id, _ in estate.evidence}:
        gates_by_category = {"main": {}, "negative": {}, "setup": {}, "emulator": {}}
        for _, phase, gate, status, *_ in gates_by_run.get(run_id, []):
            category_by_phase = {
                "90-emulator": "emulator",
                "95-negative-tests": (
                    "negative" if gate.startswith("negative.") else "setup"
                ),
            }
            gates_by_category[category_by_phase.get(phase, "main")][
                f"{phase}/{gate}"
            ] = (status == "PASS")
        main, negative, setup, emulator = (
            (len(gates), sum(gates.values())) for gates in gates_by_category.values()
        )
        failed_gates = ",".join(
            sorted(
                name for name, passed in gates_by_category["main"].items() if not passed
            )
        )
        verdict = "PASS" if main[0] and not failed_gates else "FAIL"
        yield run_id, verdict, *main, failed_gates, *negative, *setup, emulator[
            0
        ] - emulator[1], len(findings_by_run.get(run_id, []))


def evidence_checksums(estate):
    included_keys = sorted(
        key
        for key in estate.evidence
        if key[1] not in ("SHA256SUMS", "timings.tsv", "logs/80-report.log")
    )
    for keys in group_by(included_keys, lambda key: key[0]).values():
        for line_number, key in enumerate(keys, 1):
            yield *key, len(estate.evidence[key].encode()), sha256_hex(
                estate.evidence[key]
            ), line_number


def phase_timings(estate):
    for run_id, _, lines in files(estate, r"(timings)\.tsv"):
        rows = [
            fields
            for fields in (line.split("\t") for line in lines)
            if len(fields) == 3 and fields[1].isdigit()
        ]
        for phase, attempts in group_by(rows, lambda fields: fields[0]).items():
            secs = int(attempts[-1][1])
            duration_text = (
                f"{secs}.0s"
                if secs < 60
                else (
                    f"{secs // 60}m {secs % 60:02}s"
                    if secs < 3600
                    else f"{secs // 3600}h {secs // 60 % 60:02}m"
                )
            )
            yield run_id, phase, secs, attempts[-1][2], len(attempts), sum(
                int(fields[1]) for fields in attempts
            ), duration_text


def peak_container_stats(estate):
    samples_by_container = {}
    for run_id, _, lines in files(estate, r"stats/([^/]+)\.jsonl"):
        for sample in (
            sample for sample in map(parsed, lines) if isinstance(sample, dict)
        ):
            cpu_match = re.match(r"(\d+\.?\d*)%", sample.get("CPUPerc", ""))
            mem_text = sample.get("MemUsage", "0B").split(" / ")[0]
            mem_match = re.match(r"(\d+\.?\d*)([A-Za-z]+)", mem_text)
            metrics = float(cpu_match[1]) if cpu_match else 0.0, (
                float(mem_match[1]) * BYTES_PER_UNIT.get(mem_match[2], 1)
                if mem_match
                else 0.0
            )
            samples_by_container.setdefault(
                (run_id, sample.get("Name", "?")), []
            ).append((*metrics, mem_text))
    for key, samples in samples_by_container.items():
        yield *key, len(samples), max(samples)[0], *max(
            reversed(samples), key=lambda sample: sample[1]
        )[1:]


def validation_report_check(estate):
    for run_id, backup_id, lines in files(estate, r"validate/(.+)\.txt"):
        result = next(
            (line for line in reversed(lines) if line.startswith("Result:")), None
        )
        counts_by_label = {
            match[1]: int(match[2])
            for line in lines
            if (match := re.fullmatch(r"(.*): +([0-9]+)", line))
        }
        counters = [counts_by_label.get(label) for label in VALIDATION_REPORT_LABELS]
        has_issues = any(line.startswith("Issues Found:") for line in lines)
        yield run_id, backup_id, result, *counters, has_issues, result == "Result: VALID" and counters == [
            0
        ] * 5 and not has_issues


def corrupt_content(content):
    if not content:
        return content
    corrupted = bytearray(content)
    corrupted[len(content) // 2] ^= 255
    return bytes(corrupted)


def fault_drill(estate):
    busiest_days = {row[0]: row[1] for row in archives.busiest_hazard_day(estate)}
    shifted_registry = {
        registry_id + 1: row for registry_id, row in estate.source.items()
    }
    for topic, backup in estate.main.items():
        lagging_groups = {
            (group, acknowledged)
            for p in predictions(estate)
            if p.topic == topic
            for group, _, acknowledged in behind(estate, p)
        }
        indexed_entries = [
            (index, entry)
            for entries in backup.partitions.values()
            for index, entry in enumerate(entries)
        ]
        day_entries = [
            entry
            for entry, record in backup.archived
            if millis_to_date(record.ts) == busiest_days.get(topic)
        ]
        schema_ids = count_schema_ids(estate.records_of(topic))
        violation_counts = {
            "gap": [
                sum(
                    not row[-1]
                    for row in archives.compute_coverage(estate, backup, skip)
                )
                for skip in (0, 1)
            ],
            "corruption": [
                sum(
                    archives.checksum_status(
                        e,
                        (
                            corrupt_content(e.content)
                            if index == corrupt_index
                            else e.content
                        ),
                    )
                    != "ok"
                    for index, e in indexed_entries
                )
                for corrupt_index in (None, 0)
            ],
            "schema_ids": [
                sum(
                    not identical(estate.source.get(i), target.get(i))
                    for i in schema_ids
                )
                for target in (estate.target, shifted_registry)
            ],
            "unacked_consumer": [
                sum(not acknowledged for _, acknowledged in lagging_groups),
                len(lagging_groups),
            ],
            "unpadded_window": [
                sum(
                    not overlaps_window(get_day_bounds(busiest_days[topic], pad), e)
                    for e in day_entries
                )
                for pad in (PAD, 0)
            ],
        }
        yield from (
            (topic, scenario, before, after, after > before)
            for scenario, (before, after) in violation_counts.items()
        )
