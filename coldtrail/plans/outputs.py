"""Shared writers for gate results and file-based archives."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame

from coldtrail.functions.sql import named_columns
from coldtrail.operators.gates import gate_lines, unpivot_gate_results
from coldtrail.sources.archive import Archive
from coldtrail.sources.folder import Folder
from coldtrail.sources.manifests import (
    ANCHOR_FILE,
    MANIFEST_FILE,
    SNAPSHOT_FILE,
    backup_file_key_expr,
)
from coldtrail.workspace import materialize

_recorded_gates: ContextVar[list[DataFrame]] = ContextVar("recorded_gates")


def record_gates(
    folder: Folder, gate_results: DataFrame, subject_column: str, phase: str
) -> DataFrame:
    """Write gate results to the ``gates`` table and as ``GATE`` log lines, and return the written table."""
    gates = folder.write("gates", gate_results)
    gate_lines(
        unpivot_gate_results(gates, subject_column), subject_column, phase
    ).select("line").write.text((folder / "gate_lines").uri)
    _recorded_gates.get([]).append(gates)
    return gates


@contextmanager
def recorded_gates() -> Iterator[list[DataFrame]]:
    """Collect the tables written by :func:`record_gates` inside the block, including those a job does not return."""
    gate_tables: list[DataFrame] = []
    token = _recorded_gates.set(gate_tables)
    try:
        yield gate_tables
    finally:
        _recorded_gates.reset(token)


def record_anchors(folder: Folder, anchors: DataFrame) -> DataFrame:
    """Write each backup's ``anchor_sha256`` next to its manifest, and all anchors to the ``anchors`` table."""
    # Evaluating the anchors writes the manifests. Doing so in the same task would need a second Python worker per core.
    anchors = materialize(anchors)
    files = anchors.select(
        "*",
        *named_columns(
            file_key=backup_file_key_expr(ANCHOR_FILE), content="binary(anchor_sha256)"
        ),
    )
    return folder.write(
        "anchors", folder.store_absent(files, "file_key").select(*anchors.columns)
    )


def write_backup_text_files(
    backups: DataFrame, folder: Folder, **file_names: str
) -> DataFrame:
    """Write text columns to per-backup files, skipping nulls and existing files.

    The files are written when the returned receipts are evaluated.
    """
    stack_args = ", ".join(
        f"{backup_file_key_expr(name)}, binary({column})"
        for column, name in file_names.items()
    )
    text_files = backups.selectExpr(
        f"stack({len(file_names)}, {stack_args}) AS (object_key, content)"
    )
    return folder.store_absent(text_files.where("content IS NOT NULL"), "object_key")


def copy_archive(archive: Archive, folder: Folder) -> DataFrame:
    """Copy an archive's objects, manifests and snapshots to files. The copy runs when the returned receipts are evaluated."""
    with_manifest = archive.backups.where("manifest IS NOT NULL")
    text_receipts = write_backup_text_files(
        with_manifest, folder, manifest=MANIFEST_FILE, group_snapshot=SNAPSHOT_FILE
    )
    return archive.store.copy(folder).unionByName(text_receipts)
