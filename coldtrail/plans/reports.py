"""Generate run reports using only each run's evidence files."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.functions.display import format_message
from coldtrail.functions.sql import named_columns, string_literal
from coldtrail.operators import evidence as evidence_files
from coldtrail.operators.evidence import CHECKSUM_FILE
from coldtrail.operators.folds import write_text_files
from coldtrail.sources.folder import Folder
from coldtrail.sources.versions import VersionedStore
from coldtrail.workspace import write_tables

REPORT_FILE = "report.md"


def _run_file_path_expr(file_name: str) -> str:
    return f"'runs/' || run_id || '/{file_name}'"


def _write_inventories(checksums: DataFrame, folder: Folder) -> None:
    """Write one checksum file per run in ``sha256sum --check`` format."""
    lines = checksums.select(
        "run_id",
        *named_columns(listed="file_path", line="sha256 || '  ./' || file_path"),
    )
    write_text_files(
        lines, folder, _run_file_path_expr(CHECKSUM_FILE), ["listed"], "line"
    ).count()


def seal_evidence(evidence: DataFrame, out: Folder) -> DataFrame:
    """Replace each run's sorted checksum inventory and return its lines."""
    checksums = evidence_files.with_line_numbers(
        evidence_files.compute_file_checksums(evidence)
    )
    with VersionedStore(out).publish() as version:
        _write_inventories(checksums, version)
    return checksums


class Section(NamedTuple):
    """A list section of a document: its rows, plus SQL expressions for each item's string sort key and text."""

    rows: DataFrame
    order: str
    text: str


def write_documents(
    documents: DataFrame,
    key_col: str,
    title_expr: str,
    sections: dict[str, Section],
    folder: Folder,
    path_expr: str,
) -> DataFrame:
    """Lazily write one Markdown file per row of ``documents``; evaluating the returned file metadata triggers the writes."""
    blocks = [Section(documents, "''", title_expr)]
    for heading, section in sections.items():
        blocks += [
            Section(documents, "''", string_literal(f"\n## {heading}\n")),
            section._replace(text=f"'- ' || {section.text}"),
        ]
    block_lines = (
        block.rows.select(
            key_col,
            *named_columns(block=str(block_no), item=block.order, text=block.text),
        )
        for block_no, block in enumerate(blocks)
    )
    sort_cols = ["block", "item", "text"]
    return write_text_files(
        reduce(DataFrame.union, block_lines),
        folder,
        path_expr,
        sort_cols,
        "text",
        keys=[key_col],
    )


def _build_report_sections(
    gates: DataFrame, findings: DataFrame, timings: DataFrame, peaks: DataFrame
) -> dict[str, Section]:
    gate_expr = f"concat_ws(' - ', {format_message('%s `%s`: %s', 'phase', 'gate', 'status')}, nullif(detail, ''))"
    finding_expr = format_message("%s: %s", "phase", "finding")
    peak_expr = format_message(
        "%s: %s%% CPU, %s", "container", "peak_cpu_pct", "peak_memory_text"
    )
    return {
        "Gates by phase": Section(
            gates, "format_string('%s %010d', phase, line_no)", gate_expr
        ),
        "Findings": Section(
            findings, "format_string('%s %010d', phase, first_line)", finding_expr
        ),
        "Timings": Section(
            timings,
            "phase",
            format_message("%s: %s, %s", "phase", "wall_clock", "status"),
        ),
        "Peak resources": Section(peaks, "container", peak_expr),
    }


def write_run_reports(evidence: DataFrame, out: Folder) -> DataFrame:
    """Replace each run's report, write a checksum inventory of the report and evidence, and return the verdicts."""
    title_expr = format_message(
        "# Run %s: %s\n\n%s of %s main gates passed.",
        "run_id",
        "verdict",
        "gates_passed",
        "gates",
    )
    with VersionedStore(out).publish() as version:
        written_tables = write_tables(
            version,
            gates=evidence_files.get_latest_gate_results(evidence),
            findings=evidence_files.get_distinct_findings(evidence),
            timings=evidence_files.parse_phase_timings(evidence),
            peaks=evidence_files.compute_peak_resource_usage(evidence),
        )
        runs = evidence_files.compute_run_verdicts(
            evidence.select("run_id").distinct(),
            written_tables["gates"],
            written_tables["findings"],
        )
        runs = version.write("verdicts", runs)
        reports = write_documents(
            runs,
            "run_id",
            title_expr,
            _build_report_sections(**written_tables),
            version,
            _run_file_path_expr(REPORT_FILE),
        )
        reports = version.write("reports", reports).withColumn(
            "file_path", F.lit(REPORT_FILE)
        )
        evidence_checksums = evidence_files.compute_file_checksums(evidence).where(
            f"file_path != '{REPORT_FILE}'"
        )
        _write_inventories(evidence_checksums.unionByName(reports), version)
    return runs
