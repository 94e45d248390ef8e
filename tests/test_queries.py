"""Compare each query with its brute-force reference model."""

import pytest

from coldtrail.cli import COMMANDS
from coldtrail.plans import restore_requests
from tests.compare import assert_columns, assert_rows
from tests.model import backups, get_reference_model, restores, retention, source

MODELLED_COMMANDS = [name for name in COMMANDS if get_reference_model(COMMANDS[name])]


@pytest.mark.parametrize("name", MODELLED_COMMANDS)
def test_query_matches_reference_model_on_edge_case_tables(spark, awkward, name):
    expected = list(get_reference_model(COMMANDS[name])(awkward))
    assert expected
    result_df = COMMANDS[name](spark, awkward.folder)
    assert_columns(result_df, name)
    assert_rows(result_df, expected)


@pytest.mark.parametrize(
    "name",
    """end_to_end_run restore_request_run verify_restore archive_compaction archive_repair cost_model
       backup_duration_model""".split(),
)
def test_query_returns_no_rows_on_empty_tables(spark, data_dir, name):
    assert_rows(COMMANDS[name](spark, data_dir()), [])


def test_only_separately_tested_commands_lack_reference_model():
    assert {
        name
        for name in set(COMMANDS) - set(MODELLED_COMMANDS)
        if not name.startswith("follow_")
    } == {"change_record"}


@pytest.mark.parametrize(
    "model",
    [
        source.baseline_gates,
        backups.verify_backup,
        retention.prune_gate,
        retention.prune_check,
        restores.verify_restore,
    ],
)
def test_edge_case_tables_cover_pass_and_fail_for_every_gate(awkward, model):
    flag_values = [
        set(column)
        for column in zip(*model(awkward))
        if any(isinstance(value, bool) for value in column)
    ]
    assert flag_values and all({True, False} <= values for values in flag_values)


def test_edge_case_tables_cover_failure_at_every_end_to_end_gate(awkward):
    failed_gates = {row[1] for row in backups.end_to_end_run(awkward)}
    assert failed_gates == {"baseline", "schema_export", "verify", "prune_gate", None}


def test_edge_case_tables_cover_failure_at_every_restore_request_and_retention_change_step(
    awkward,
):
    assert {row[1] for row in restores.restore_request_run(awkward)} == {
        *restore_requests.STEPS,
        None,
    }
    assert {row[4] for row in retention.retention_change_run(awkward)} >= {
        "gate",
        "reclaim",
        "consumers",
    }
    assert len({row[6] for row in retention.broker_reclaim_check(awkward)}) == 5
