"""DuckDB SQL reference implementations of the queries in :mod:`coldtrail.queries.evidence`, used in tests."""

_EVIDENCE_CTES = r"""
lines AS (
    SELECT run_id, file_path, unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS number
    FROM (SELECT *, string_split(content, chr(10)) AS parts FROM evidence_files)),
log_lines AS (
    SELECT run_id, file_path[6:-5] AS phase, number,
        regexp_replace(regexp_replace(line, '\x1b\[[0-9;]*m', '', 'g'), '[ \t\r]+$', '') AS line
    FROM lines WHERE regexp_full_match(file_path, 'logs/[^/]+\.log')),
gates AS (
    SELECT run_id, phase, gate, arg_max(said, number) AS status, arg_max(remark, number) AS detail,
        max(number) AS line_no, count(*) AS attempts, bool_or(said = 'FAIL') AS ever_failed
    FROM (
        SELECT *, unnest(regexp_extract(line, '^GATE (\S+): (PASS|FAIL)(?: - (.*))?$', ['gate', 'said', 'remark']))
        FROM log_lines)
    WHERE gate != '' GROUP BY ALL),
findings AS (
    SELECT run_id, phase, substr(line, 9) AS finding, count(*) AS mentions, min(number) AS first_line
    FROM log_lines WHERE starts_with(line, 'FINDING ') GROUP BY ALL)"""


def _last_count_sql(label: str) -> str:
    return f"arg_max(try_cast(regexp_extract(line, '^{label}: +([0-9]+)$', 1) AS BIGINT), number)"


LATEST_GATE_RESULTS = f"WITH {_EVIDENCE_CTES} SELECT * FROM gates"

RUN_FINDINGS = f"""WITH {_EVIDENCE_CTES}
SELECT run_id, phase, finding, mentions,
    (row_number() OVER (PARTITION BY run_id ORDER BY phase, first_line))::INT AS finding_no,
    count(DISTINCT run_id) OVER (PARTITION BY finding) AS runs_affected
FROM findings"""

EVIDENCE_REPORT = f"""WITH {_EVIDENCE_CTES},
kinds AS (
    SELECT *, status = 'PASS' AS passed,
        CASE WHEN phase = '90-emulator' THEN 'emulator' WHEN phase != '95-negative-tests' THEN 'main'
             WHEN starts_with(gate, 'negative.') THEN 'negative' ELSE 'setup' END AS kind
    FROM gates)
SELECT run_id, if(bool_and(passed) FILTER (kind = 'main'), 'PASS', 'FAIL') AS verdict,
    count(*) FILTER (kind = 'main') AS gates, count(*) FILTER (kind = 'main' AND passed) AS gates_passed,
    coalesce(
        string_agg(phase || '/' || gate, ',' ORDER BY phase || '/' || gate) FILTER (kind = 'main' AND NOT passed),
        '') AS failed_gates,
    count(*) FILTER (kind = 'negative') AS negative_checks,
    count(*) FILTER (kind = 'negative' AND passed) AS negative_passed,
    count(*) FILTER (kind = 'setup') AS setup_gates, count(*) FILTER (kind = 'setup' AND passed) AS setup_passed,
    count(*) FILTER (kind = 'emulator' AND NOT passed) AS emulator_failed,
    (SELECT count(*) FROM findings WHERE findings.run_id = runs.run_id) AS findings
FROM (SELECT DISTINCT run_id FROM evidence_files) runs LEFT JOIN kinds USING (run_id) GROUP BY run_id"""

EVIDENCE_CHECKSUMS = """
SELECT run_id, file_path, strlen(content) AS size_bytes, sha256(content) AS sha256,
    (row_number() OVER (PARTITION BY run_id ORDER BY file_path))::INT AS line_no
FROM evidence_files WHERE file_path NOT IN ('SHA256SUMS', 'timings.tsv', 'logs/80-report.log')"""

PHASE_TIMINGS = f"""WITH {_EVIDENCE_CTES}
SELECT run_id, fields[1] AS phase, arg_max(fields[2], number)::BIGINT AS seconds,
    arg_max(fields[3], number) AS status, count(*) AS attempts, sum(fields[2]::BIGINT)::BIGINT AS total_seconds,
    CASE WHEN seconds < 60 THEN printf('%d.0s', seconds)
         WHEN seconds < 3600 THEN printf('%dm %02ds', seconds // 60, seconds % 60)
         ELSE printf('%dh %02dm', seconds // 3600, seconds // 60 % 60) END AS wall_clock
FROM (SELECT *, string_split(line, chr(9)) AS fields FROM lines WHERE file_path = 'timings.tsv')
WHERE len(fields) = 3 AND regexp_full_match(fields[2], '[0-9]+') GROUP BY run_id, phase"""

VALIDATION_REPORT_CHECK = f"""WITH {_EVIDENCE_CTES}
SELECT run_id, file_path[10:-5] AS backup_id,
    arg_max(line, number) FILTER (starts_with(line, 'Result:')) AS result_line,
    {_last_count_sql("Segments Missing")} AS segments_missing, {_last_count_sql("Segments Corrupted")} AS segments_corrupted,
    {_last_count_sql("Data Gaps")} AS data_gaps, {_last_count_sql("Pruned Ranges")} AS pruned_ranges,
    {_last_count_sql("Missing Topics")} AS missing_topics, bool_or(starts_with(line, 'Issues Found:')) AS has_issues,
    coalesce(result_line = 'Result: VALID' AND NOT has_issues
        AND segments_missing + segments_corrupted + data_gaps + pruned_ranges + missing_topics = 0, false) AS passed
FROM lines WHERE file_path LIKE 'validate/_%.txt' GROUP BY run_id, file_path"""
