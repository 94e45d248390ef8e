"""Command-line interface: ``python -m coldtrail QUERY DATA_DIR [options]``.

Each public function in :mod:`coldtrail.queries` is a subcommand, and its keyword arguments are the options.
The exit status is 1 if any gate failed, either in the result or only in the persisted gate results,
so that a scheduler can stop the pipeline.
"""

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Sequence
from types import NoneType

from pyspark.sql import DataFrame

from coldtrail.functions.times import to_epoch_ms
from coldtrail.plans.outputs import recorded_gates
from coldtrail.plans.procedure import PHASES
from coldtrail.queries import (
    archives,
    backups,
    evidence,
    planning,
    restores,
    retention,
    schemas,
    source,
    streams,
)
from coldtrail.session import build_session
from coldtrail.workspace import materialize, scratch_scope

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        source,
        backups,
        archives,
        retention,
        restores,
        schemas,
        evidence,
        planning,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

# Maps each status column of a result to the SQL predicate that indicates a failure.
FAILURE_CONDITIONS = {
    "passed": "NOT passed",
    "verified": "NOT verified",
    "ready": "NOT ready",
    "stopped_at": "stopped_at IS NOT NULL",
    "verdict": "verdict = 'FAIL'",
    "status": "status = 'refused'",
}

OPTION_HELP = {
    "out": "folder for what the job stores; without it, nothing is kept",
    "phase": "run only this phase: " + ", ".join(PHASES),
    "archive_dir": "read the archive from this folder of files instead of the tables",
    "sealed_dir": "the folder that seal_backup wrote, if it is not the archive's own",
    "verification_dir": "use what verify_backup stored here instead of decoding the archive again",
    "gate_dir": "judge by the prediction that prune_gate stored here",
    "restore_dir": "verify the topics that a restore wrote here instead of those in the tables",
    "run_id": "the number under which the run files its evidence",
    "baseline_dir": "use the baseline that source_baseline stored here instead of reading the log",
    "evidence_dir": "read evidence from the run folders RUN_ID/ in this folder instead of the table",
    "exports_dir": "use the exports that schema_export stored here",
    "log_dir": "list this broker log folder instead of reading the table",
    "checksums_only": "hash the objects, but decode nothing",
    "plan_only": "store the plan, but do not act on it",
    "cap_bytes": "the size that each backup may keep; by default half of what it has",
    "max_age_days": "give up objects older than this",
    "before_ms": "give up objects from before this instant instead",
    "first_offset": "the least offset to read",
    "last_offset": "the greatest offset to read",
    "target_percent": "the share of its size that each topic may keep",
    "sampled_objects": "about how many objects of each topic to compress",
    "object_max_bytes": "uncompressed size at which a new object begins",
    "bootstrap_servers": "the Kafka cluster to read from or send to",
    "locks": "the store's listing of the sealed files' locks, as JSON lines with object_key and lock_mode",
    "approve": "make this run's prediction the approved one, in place of the one that is stored",
    "keep_horizons": "count lag against the stored horizons instead of reading the manifests anew",
    "bytes_per_second": "the rate limit for sending",
}


def _instant(text: str) -> int:
    """Parse epoch milliseconds, or an ISO 8601 date or datetime, into epoch milliseconds."""
    return int(text) if text.lstrip("-").isdigit() else to_epoch_ms(text)


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    annotation: type,
    default: object,
    help_text: str,
) -> None:
    flag = "--" + name.replace("_", "-")
    if annotation is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
        return
    value_type = next(
        (
            type_arg
            for type_arg in typing.get_args(annotation)
            if type_arg is not NoneType
        ),
        annotation,
    )
    parser.add_argument(
        flag,
        type=_instant if name in ("now_ms", "before_ms") else value_type,
        nargs="+" if typing.get_origin(annotation) is tuple else None,
        default=default,
        help=help_text if default is None else f"{help_text} (default: {default})",
    )


def _options(command: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(command).parameters.values())[2:]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="coldtrail", description="Archive an event log and prove every step."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="QUERY")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument(
            "data_dir", help="folder with the input tables as NAME.parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="also write the whole result as a new Parquet table",
        )
        subparser.add_argument(
            "--master", help="such as local[8]; leave out under spark-submit"
        )
        for option in _options(command):
            if dataclasses.is_dataclass(option.default):
                for field in dataclasses.fields(option.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        field.default,
                        field.metadata["meaning"],
                    )
            else:
                _add_option(
                    subparser,
                    option.name,
                    option.annotation,
                    option.default,
                    OPTION_HELP[option.name],
                )
    return parser


def _value(option: inspect.Parameter, args: dict) -> object:
    if dataclasses.is_dataclass(option.default):
        return type(option.default)(
            **{
                field.name: args[field.name]
                for field in dataclasses.fields(option.default)
            }
        )
    return args[option.name]


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    command = COMMANDS[args.command]
    options = {option.name: _value(option, vars(args)) for option in _options(command)}
    with scratch_scope(), recorded_gates() as gate_dfs:
        result_df = materialize(
            command(build_session(args.master), args.data_dir, **options)
        )
        result_df.show(args.show, truncate=64)
        if args.save:
            result_df.write.parquet(args.save)
        failure_dfs = [
            result_df.where(condition)
            for column, condition in FAILURE_CONDITIONS.items()
            if column in result_df.columns
        ]
        failure_dfs += [gate_df.where("NOT passed") for gate_df in gate_dfs]
        return int(not all(df.isEmpty() for df in failure_dfs))
