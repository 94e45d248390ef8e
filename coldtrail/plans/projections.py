"""Persist cost and duration projections for use in later planning."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame

from coldtrail.functions.display import format_message, format_usd
from coldtrail.functions.sql import named_columns
from coldtrail.operators import costs
from coldtrail.operators.estimates import (
    DurationModel,
    fit_duration_model,
    predict_durations,
)
from coldtrail.operators.manifest_checks import compute_backup_totals
from coldtrail.sources.folder import Folder
from coldtrail.sources.tables import Tables
from coldtrail.sources.versions import VersionedStore
from coldtrail.workspace import materialize

_MODEL_FILE = "coefficients.json"


def project_costs(
    tables: Tables, out: Folder, assumptions: costs.CostAssumptions
) -> DataFrame:
    """Write the cost table, with a human-readable summary per row, and the assumptions used to compute it."""
    request_stats = costs.summarize_backup_requests(
        tables.evidence_files, tables.backup_sets
    )
    projected_costs = costs.cost_model(
        request_stats, costs.build_price_table(tables.price_pages), assumptions
    )
    summary_expr = format_message(
        "%s a month, %s to read back",
        format_usd("monthly_usd"),
        format_usd("read_back_usd"),
    )
    with VersionedStore(out).publish() as version:
        version.files.write(
            "assumptions.json", json.dumps(asdict(assumptions)).encode()
        )
        return version.write(
            "costs", projected_costs.select("*", *named_columns(in_words=summary_expr))
        ).drop("in_words")


def train_duration_model(backup_sets: DataFrame, out: Folder) -> DataFrame:
    """Fit and save the duration model, and compare each backup's actual and predicted duration."""
    totals = compute_backup_totals(backup_sets, "elapsed_seconds").where(
        "uncompressed_bytes > 0"
    )
    backups = materialize(
        totals.select("backup_id", "uncompressed_bytes", "objects", "elapsed_seconds")
    )
    model = fit_duration_model(backups)
    if model:
        with VersionedStore(out).publish() as version:
            version.files.write(_MODEL_FILE, json.dumps(asdict(model)).encode())
    slowdown_cols = named_columns(
        slowdown="if(elapsed_seconds > 0, elapsed_seconds / predicted_seconds, NULL)"
    )
    return predict_durations(backups, model).select("*", *slowdown_cols)


def load_duration_model(out: Folder) -> DurationModel | None:
    """Load the latest fitted model, if any, for scoring planned backups with ``predict_durations``."""
    latest_version = VersionedStore(out).latest()
    return latest_version and DurationModel(
        **json.loads(latest_version.files.read(_MODEL_FILE))
    )
