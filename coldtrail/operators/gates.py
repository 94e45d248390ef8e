"""Quality gates: named checks that a topic, backup or restore must pass before the next step can run.

Each check produces a DataFrame. :func:`evaluate_gates` converts its rows into gate evidence, and :func:`verdicts`
aggregates all evidence into pass/fail results per subject, keeping the first few violations as failure details.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.functions.sql import listed, named_columns, string_literal

MAX_REPORTED_VIOLATIONS = 3


def evaluate_gates(
    rows: DataFrame, subject_col: str, description: str, **conditions: str
) -> DataFrame:
    """Return one row per input row and gate, with ``violation`` set to ``description`` unless the condition is true."""
    stack_args = ", ".join(
        f"{string_literal(gate)}, ({condition}) IS TRUE"
        for gate, condition in conditions.items()
    )
    evaluated_df = rows.selectExpr(
        "*", f"stack({len(conditions)}, {stack_args}) AS (_gate, _holds)"
    )
    return evaluated_df.select(
        subject_col,
        *named_columns(gate="_gate", violation=f"if(_holds, NULL, {description})"),
    )


def verdicts(
    subjects_df: DataFrame,
    subject_col: str,
    gates: Sequence[str],
    evidence_dfs: Sequence[DataFrame],
    need_evidence: Sequence[str] = (),
) -> DataFrame:
    """Return the subjects with one flag per gate, an overall ``passed`` flag and failure reasons in ``details``.

    A gate passes if it has no violations. Gates in ``need_evidence`` also fail if they have no evidence rows.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {subject_col}, gate ORDER BY violation NULLS LAST)"
    need_evidence_expr = f"CAST(array({listed(need_evidence)}) AS ARRAY<STRING>)"
    evidence_df = (
        reduce(DataFrame.unionByName, evidence_dfs)
        .where(f"violation IS NOT NULL OR array_contains({need_evidence_expr}, gate)")
        .select("*", *named_columns(rank=rank_expr))
        .where(f"rank <= {MAX_REPORTED_VIOLATIONS}")
        .groupBy(subject_col)
        .agg(
            *named_columns(
                seen="sort_array(collect_list(struct(rank, gate, violation)))"
            )
        )
    )
    failure_reason_lambda = f"""name -> coalesce(
        nullif(array_join(filter(seen, item -> item.gate = name).violation, '; '), ''),
        if(array_contains({need_evidence_expr}, name) AND array_contains(seen.gate, name) IS NOT TRUE, 'no evidence', NULL))"""
    gates_expr = f"array({listed(gates)})"
    details_df = subjects_df.join(evidence_df, subject_col, "left").select(
        *subjects_df.columns,
        *named_columns(
            details=f"map_from_arrays({gates_expr}, transform({gates_expr}, {failure_reason_lambda}))"
        ),
    )
    flag_exprs = {gate: f"details[{string_literal(gate)}] IS NULL" for gate in gates}
    return details_df.select(
        *subjects_df.columns,
        *named_columns(**flag_exprs, passed=" AND ".join(flag_exprs.values())),
        "details",
    )


def stop_at_first_failure(verdicts_df: DataFrame, gates: Sequence[str]) -> DataFrame:
    """Replace the gate flags of :func:`verdicts` with ``stopped_at``, the first failed gate; drop later gates' details."""
    gates_expr = f"array({listed(gates)})"
    stopped_at_cols = named_columns(
        stopped_at=f"get(filter({gates_expr}, gate -> details[gate] IS NOT NULL), 0)"
    )
    is_reached = f"(array_position({gates_expr}, gate) > array_position({gates_expr}, stopped_at)) IS NOT TRUE"
    stopped_df = verdicts_df.drop(*gates).select("*", *stopped_at_cols)
    return stopped_df.withColumn(
        "details", F.expr(f"map_filter(details, (gate, failure) -> {is_reached})")
    )


def failed_gates() -> str:
    """Return a SQL expression for the sorted, comma-separated names of a row's failed gates."""
    return "array_join(sort_array(map_keys(map_filter(details, (gate, failure) -> failure IS NOT NULL))), ',')"


def unpivot_gate_results(verdicts_df: DataFrame, subject_col: str) -> DataFrame:
    """Unpivot the output of :func:`verdicts` to one row per subject and gate."""
    exploded_df = verdicts_df.selectExpr(
        subject_col, "explode(details) AS (gate, failure)"
    )
    return exploded_df.select(
        subject_col,
        "gate",
        *named_columns(
            passed="failure IS NULL", detail="nvl(failure, 'no violations')"
        ),
    )


def gate_lines(results_df: DataFrame, subject_col: str, phase: str) -> DataFrame:
    """Format each result as ``GATE phase.subject.gate: PASS|FAIL - detail``, the input format for reports."""
    line_break_pattern = string_literal(r"\R")
    line_expr = f"""format_string(
        'GATE %s.%s.%s: %s - %s', {string_literal(phase)}, url_encode(string({subject_col})), gate,
        if(passed, 'PASS', 'FAIL'), regexp_replace(detail, {line_break_pattern}, ' '))"""
    return results_df.select(subject_col, *named_columns(line=line_expr))
