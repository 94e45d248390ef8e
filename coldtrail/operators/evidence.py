"""Parse the text artifacts produced by runs: phase logs, timings, resource samples, reports and counters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coldtrail.functions.display import format_duration
from coldtrail.functions.sql import listed, named_columns, string_literal
from coldtrail.functions.text import (
    extract_group,
    extract_number,
    full_match,
    clean_terminal_line,
    parse_strict_json,
    trim_trailing_whitespace,
)
from coldtrail.workspace import materialize

# Phases whose gates do not affect a run's verdict: negative tests, and a smoke test against an emulated store.
NEGATIVE_PHASE = "95-negative-tests"
EMULATOR_PHASE = "90-emulator"

CHECKSUM_FILE = "SHA256SUMS"
# Files that are still written to after the checksums have been computed.
CHECKSUM_EXCLUDED_FILES = (CHECKSUM_FILE, "timings.tsv", "logs/80-report.log")

# Counters in the backup tool's validation report, all of which must be 0.
VALIDATION_LABELS = (
    "Segments Missing",
    "Segments Corrupted",
    "Data Gaps",
    "Pruned Ranges",
    "Missing Topics",
)

# Bytes per memory unit in container statistics.
MEMORY_UNITS = {
    "KiB": 1024,
    "MiB": 1024**2,
    "GiB": 1024**3,
    "kB": 1000,
    "MB": 1000**2,
    "GB": 1000**3,
}

_LINES_EXPR = f"split(content, {string_literal(chr(10))})"
_DECIMAL_PATTERN = r"[0-9]+\.?[0-9]*|\.[0-9]+"


def _files(
    evidence: DataFrame, path_pattern: str, capture_names: Sequence[str]
) -> DataFrame:
    """Select the files matching ``path_pattern``, adding its capture groups as the columns ``capture_names``."""
    captures = {
        name: extract_group("file_path", path_pattern, group)
        for group, name in enumerate(capture_names, 1)
    }
    return evidence.where(full_match("file_path", path_pattern)).select(
        "*", *named_columns(**captures)
    )


def _explode_lines(
    evidence: DataFrame, path_pattern: str, *capture_names: str
) -> DataFrame:
    """Explode the matching files into one row per ``line``, with its zero-based ``position``."""
    files = _files(evidence, path_pattern, capture_names)
    return files.selectExpr(
        "run_id",
        "file_path",
        *capture_names,
        f"posexplode({_LINES_EXPR}) AS (position, line)",
    )


def _parse_log_lines(evidence: DataFrame) -> DataFrame:
    lines = _explode_lines(evidence, r"logs/([^/]+)\.log", "phase")
    return lines.select(
        "run_id",
        "phase",
        *named_columns(line_no="position + 1", line=clean_terminal_line("line")),
    )


def get_latest_gate_results(evidence: DataFrame) -> DataFrame:
    """Return each gate's latest result in its phase log, since reruns append to the same log."""
    pattern = r"GATE ((?U:\S+)): (PASS|FAIL)(?: - (.*))?"
    fields = {
        name: extract_group("line", pattern, group)
        for group, name in enumerate(("gate", "status", "detail"), 1)
    }
    aggregations = named_columns(
        status="max_by(status, line_no)",
        detail="max_by(detail, line_no)",
        line_no="max(line_no)",
        attempts="count(*)",
        ever_failed="bool_or(status = 'FAIL')",
    )
    gate_lines = (
        _parse_log_lines(evidence)
        .where(full_match("line", pattern))
        .select("*", *named_columns(**fields))
    )
    return gate_lines.groupBy("run_id", "phase", "gate").agg(*aggregations)


def get_distinct_findings(evidence: DataFrame) -> DataFrame:
    pattern = "FINDING (.*)"
    return (
        _parse_log_lines(evidence)
        .where(full_match("line", pattern))
        .groupBy(
            "run_id", "phase", *named_columns(finding=extract_group("line", pattern))
        )
        .agg(*named_columns(mentions="count(*)", first_line="min(line_no)"))
    )


def _rank_in_run(
    rows: DataFrame, bucket_column: str, order_column: str, rank_column: str
) -> DataFrame:
    """Number each run's rows from 1 by ``bucket_column``, then ``order_column``, sorting each bucket separately."""
    bucket_offsets = (
        rows.groupBy("run_id", bucket_column)
        .agg(*named_columns(size="count(*)"))
        .select(
            "run_id",
            bucket_column,
            *named_columns(
                before=f"sum(size) OVER (PARTITION BY run_id ORDER BY {bucket_column}) - size"
            ),
        )
    )
    rank = f"int(before + row_number() OVER (PARTITION BY run_id, {bucket_column} ORDER BY {order_column}))"
    return rows.join(bucket_offsets, ["run_id", bucket_column]).select(
        *rows.columns, *named_columns(**{rank_column: rank})
    )


def findings(evidence: DataFrame) -> DataFrame:
    """Return each run's distinct findings, numbered in order, with the number of runs each one appears in."""
    distinct_findings = get_distinct_findings(evidence)
    run_counts = distinct_findings.groupBy("finding").agg(
        *named_columns(runs_affected="count(DISTINCT run_id)")
    )
    ranked = _rank_in_run(distinct_findings, "phase", "first_line", "finding_no").join(
        run_counts, "finding"
    )
    return ranked.select(
        "run_id", "phase", "finding", "mentions", "finding_no", "runs_affected"
    )


def compute_run_verdicts(
    runs: DataFrame, gates: DataFrame, run_findings: DataFrame
) -> DataFrame:
    """Compute each run's verdict from its main gates, along with counts for the other gates."""
    is_main = f"phase NOT IN ({listed([NEGATIVE_PHASE, EMULATOR_PHASE])})"
    is_negative = f"phase = '{NEGATIVE_PHASE}' AND startswith(gate, 'negative.')"
    is_setup = f"phase = '{NEGATIVE_PHASE}' AND NOT startswith(gate, 'negative.')"
    passed = "status = 'PASS'"
    failed = "status = 'FAIL'"
    failed_names = (
        f"collect_list(phase || '/' || gate) FILTER (WHERE {is_main} AND {failed})"
    )
    aggregations = {
        "gates": f"count_if({is_main})",
        "gates_passed": f"count_if({is_main} AND {passed})",
        "failed_gates": f"array_join(sort_array({failed_names}), ',')",
        "negative_checks": f"count_if({is_negative})",
        "negative_passed": f"count_if({is_negative} AND {passed})",
        "setup_gates": f"count_if({is_setup})",
        "setup_passed": f"count_if({is_setup} AND {passed})",
        "emulator_failed": f"count_if(phase = '{EMULATOR_PHASE}' AND {failed})",
    }
    verdict = named_columns(
        verdict="if(gates > 0 AND gates_passed = gates, 'PASS', 'FAIL')"
    )
    return (
        runs.join(
            gates.groupBy("run_id").agg(*named_columns(**aggregations)),
            "run_id",
            "left",
        )
        .join(
            run_findings.groupBy("run_id").agg(*named_columns(findings="count(*)")),
            "run_id",
            "left",
        )
        .fillna(0)
        .fillna("")
        .select("run_id", *verdict, *aggregations, "findings")
    )


def parse_phase_timings(evidence: DataFrame) -> DataFrame:
    """Return each phase's latest wall-clock time and status, and the total time across all attempts."""
    pattern = r"([^\t]*)\t([0-9]+)\t([^\t]*)"
    fields = named_columns(
        phase=extract_group("line", pattern, 1),
        seconds=extract_number("line", pattern, 2),
        status=extract_group("line", pattern, 3),
    )
    aggregations = named_columns(
        seconds="max_by(seconds, position)",
        status="max_by(status, position)",
        attempts="count(*)",
        total_seconds="sum(seconds)",
    )
    timings = (
        _explode_lines(evidence, r"timings\.tsv")
        .select("*", *fields)
        .where("seconds IS NOT NULL")
    )
    return (
        timings.groupBy("run_id", "phase")
        .agg(*aggregations)
        .select("*", *named_columns(wall_clock=format_duration("seconds")))
    )


def compute_peak_resource_usage(evidence: DataFrame) -> DataFrame:
    """Compute peak sampled CPU and memory usage per run and container."""
    sample = parse_strict_json(
        "line", "STRUCT<Name: STRING, CPUPerc: STRING, MemUsage: STRING>"
    )
    memory_pattern = f"({_DECIMAL_PATTERN})([A-Za-z]+).*"
    bytes_per_unit = (
        f"map({listed(item for unit in MEMORY_UNITS.items() for item in unit)})"
    )
    amount = extract_number("memory_text", memory_pattern, 1, "DOUBLE")
    unit = extract_group("memory_text", memory_pattern, 2)
    cpu = extract_number(
        "sample.CPUPerc", rf"\s*([+-]?(?:{_DECIMAL_PATTERN}))\s*(?:%.*)?", 1, "DOUBLE"
    )
    usage_columns = named_columns(
        container="coalesce(sample.Name, '?')",
        cpu=f"coalesce({cpu}, 0)",
        memory_text="coalesce(substring_index(sample.MemUsage, ' / ', 1), '0B')",
        memory=f"coalesce({amount} * coalesce({bytes_per_unit}[{unit}], 1), 0)",
    )
    aggregations = named_columns(
        samples="count(*)",
        peak_cpu_pct="max(cpu)",
        peak_memory_bytes="max(memory)",
        peak_memory_text="max_by(memory_text, struct(memory, file_path, position))",
    )
    samples = (
        _explode_lines(evidence, r"stats/[^/]+\.jsonl")
        .select("*", *named_columns(sample=sample))
        .where("sample IS NOT NULL")
    )
    return (
        samples.select("*", *usage_columns)
        .groupBy("run_id", "container")
        .agg(*aggregations)
    )


def parse_validation_reports(evidence: DataFrame) -> DataFrame:
    """Parse the backup tool's validation reports strictly, since it reports even backups with recorded gaps as valid."""

    def find_last_line(pattern: str) -> str:
        return (
            f"try_element_at(filter(lines, line -> {full_match('line', pattern)}), -1)"
        )

    patterns = {
        label.lower().replace(" ", "_"): f"{label}: +([0-9]+)"
        for label in VALIDATION_LABELS
    }
    counters = {
        name: extract_number(find_last_line(pattern), pattern)
        for name, pattern in patterns.items()
    }
    is_valid = " AND ".join(
        [
            "result_line = 'Result: VALID'",
            "NOT has_issues",
            *(f"{name} = 0" for name in counters),
        ]
    )
    has_issues = "exists(lines, line -> startswith(line, 'Issues Found:'))"
    return (
        _files(evidence, r"validate/(.+)\.txt", ["backup_id"])
        .select("run_id", "backup_id", *named_columns(lines=_LINES_EXPR))
        .select(
            "run_id",
            "backup_id",
            *named_columns(
                result_line=find_last_line("Result:.*"),
                **counters,
                has_issues=has_issues,
            ),
        )
        .select("*", *named_columns(passed=f"({is_valid}) IS TRUE"))
    )


def get_reported_partition_sizes(evidence: DataFrame) -> DataFrame:
    """Apply :func:`parse_partition_sizes` to each run's baseline log-dirs report."""
    reports = evidence.where("file_path = 'baseline/log-dirs.txt'")
    return parse_partition_sizes(reports.select("run_id", "content"))


def parse_partition_sizes(reports: DataFrame) -> DataFrame:
    """Explode each report's ``content`` into one row per reported ``size``, with its ``partition`` and ``topic``."""
    schema = """STRUCT<brokers: ARRAY<STRUCT<logDirs: ARRAY<STRUCT<
        partitions: ARRAY<STRUCT<partition: STRING, size: BIGINT>>>>>>>"""
    passthrough_columns = reports.drop("content").columns
    return (
        reports.selectExpr(*passthrough_columns, f"explode({_LINES_EXPR}) AS line")
        .where("startswith(line, '{')")
        .select(
            *passthrough_columns,
            *named_columns(report=parse_strict_json("line", schema)),
        )
        .selectExpr(*passthrough_columns, "inline(report.brokers)")
        .selectExpr(*passthrough_columns, "inline(logDirs)")
        .selectExpr(*passthrough_columns, "inline(partitions)")
        .where("contains(partition, '-')")
        .select("*", *named_columns(topic=extract_group("partition", "(.*)-.*")))
    )


def parse_request_counters(evidence: DataFrame) -> DataFrame:
    """Parse every line of the object store's counter dumps; ``api`` is null on lines that are not request counters."""
    counter_pattern = r'store_requests_total\{(?:[^}]*?,\s*)??api="([^"]+)".* ([^ ]+)'
    lines = _explode_lines(
        evidence, r"requests/(before|after)/(.+)\.txt", "moment", "backup_id"
    )
    trimmed_line = trim_trailing_whitespace("line")
    fields = named_columns(
        api=f"nullif({extract_group(trimmed_line, counter_pattern, 1)}, '')",
        value=f"try_cast({extract_number(trimmed_line, counter_pattern, 2, 'DECIMAL(38, 0)')} AS BIGINT)",
    )
    return lines.select("run_id", "backup_id", "moment", *fields)


def compute_file_checksums(evidence: DataFrame) -> DataFrame:
    """Compute the size and SHA-256 of every file not in :data:`CHECKSUM_EXCLUDED_FILES`."""
    checksum_columns = named_columns(
        size_bytes="bigint(octet_length(content))", sha256="sha2(content, 256)"
    )
    included_files = evidence.where(
        f"file_path NOT IN ({listed(CHECKSUM_EXCLUDED_FILES)})"
    )
    return included_files.select("run_id", "file_path", *checksum_columns)


def with_line_numbers(checksums: DataFrame) -> DataFrame:
    """Add each file's ``line_no`` in its run's checksum list. Range partitioning spreads large runs across tasks."""
    partitioned = checksums.repartitionByRange("run_id", "file_path").selectExpr(
        "*", "spark_partition_id() AS slice"
    )
    return _rank_in_run(materialize(partitioned), "slice", "file_path", "line_no").drop(
        "slice"
    )
