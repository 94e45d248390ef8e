"""Shared scratch space and job control.

Intermediate results that several steps read are materialized as tables under ``spark.checkpoint.dir``. They survive
executor loss and give the optimizer accurate sizes for choosing join strategies.
"""

import atexit
import functools
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from coldtrail.sources.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 128 << 20
PYTHON_BATCH_BYTES = 2 << 20
# Per-row and per-field overhead in a broadcast hash table, excluding string and binary payloads.
_ROW_BYTES, _FIELD_BYTES = 32, 8
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PYTHON_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_scoped_scratch_folders: ContextVar[list[Folder]] = ContextVar("made_in_scope")
_unscoped_scratch_folders: list[Folder] = []
_scope_exit_stack: ContextVar[ExitStack] = ContextVar("held_in_scope")
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_lock = threading.Lock()


def _get_shared_root(spark: SparkSession) -> Folder:
    """``spark.checkpoint.dir``, or else a folder of the warehouse, as long as all executors can reach that."""
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return Folder.at(spark, checkpoint_dir)
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return Folder.at(spark, warehouse) / "coldtrail-scratch"


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Return a new, empty folder on shared storage, deleted when the enclosing :func:`scratch_scope` or program exits."""
    folder = _get_shared_root(spark) / f"coldtrail-{uuid.uuid4().hex}"
    _scoped_scratch_folders.get(_unscoped_scratch_folders).append(folder)
    return folder


def _delete_folders(made: list[Folder]) -> None:
    for folder in made:
        folder.files.delete_all()


atexit.register(_delete_folders, _unscoped_scratch_folders)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch folders created inside the block.

    DataFrames that read from them must be consumed before then. Also releases any :func:`limit_python_batches`
    limit set inside the block.
    """
    folders: list[Folder] = []
    token = _scoped_scratch_folders.set(folders)
    try:
        with ExitStack() as exit_stack:
            exit_stack.callback(
                _scope_exit_stack.reset, _scope_exit_stack.set(exit_stack)
            )
            yield
    finally:
        _scoped_scratch_folders.reset(token)
        _delete_folders(folders)


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder at ``path``, or a new scratch folder if ``path`` is None."""
    return create_scratch_folder(spark) if path is None else Folder.at(spark, path)


def resolve_input_folder(spark: SparkSession, path: str | None) -> Folder | None:
    return None if path is None else Folder.at(spark, path)


def _acquire_setting(spark: SparkSession, name: str, value: str) -> Callable[[], None]:
    """Set a reference-counted session config and return its release callback. Never overrides a user-set value."""
    with _setting_lock:
        if (
            is_managed := _setting_ref_counts[spark, name] > 0
            or spark.conf.get(name, None) is None
        ):
            _setting_ref_counts[spark, name] += 1
            spark.conf.set(name, value)

    def release() -> None:
        with _setting_lock:
            _setting_ref_counts[spark, name] -= is_managed
            if is_managed and not _setting_ref_counts[spark, name]:
                spark.conf.unset(name)

    return release


def limit_python_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to :data:`PYTHON_BATCH_BYTES`, plus at most one row.

    The setting is session-wide and read at execution time, so it stays in effect until the enclosing
    :func:`scratch_scope` or the program exits. A user-set value takes precedence.
    """
    if spark.conf.get(_PYTHON_BATCH_SETTING, None) in (None, str(PYTHON_BATCH_BYTES)):
        release = _acquire_setting(
            spark, _PYTHON_BATCH_SETTING, str(PYTHON_BATCH_BYTES)
        )
        if exit_stack := _scope_exit_stack.get(None):
            exit_stack.callback(release)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return a scan of the result.

    The stored table makes the upstream shuffle files redundant, so Spark is configured to delete them when the write
    completes instead of waiting for JVM garbage collection.
    """
    release = _acquire_setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return create_scratch_folder(rows.sparkSession).write("rows", rows)
    finally:
        release()


def broadcast_size_expr(rows: DataFrame) -> str:
    """Return a SQL aggregate expression that estimates the broadcast size of ``rows`` in bytes."""
    size_exprs = [f"{_ROW_BYTES + _FIELD_BYTES * len(rows.columns)}L"]
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"coalesce(octet_length(string(`{field.name}`)), 0)")
    return f"coalesce(sum({' + '.join(size_exprs)}), 0)"


def broadcast_if_small(rows: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``rows`` is small enough; otherwise joins fall back to a shuffle with skew handling.

    Use this on the small side of a join with records or objects. Without the hint, Spark learns the actual size only
    after it has started shuffling the large side. Measuring runs a job, so materialize expensive inputs first, or pass
    the result of :func:`broadcast_size_expr` as ``size``.
    """
    size = (
        rows.selectExpr(broadcast_size_expr(rows)).collect()[0][0]
        if size is None
        else size
    )
    return F.broadcast(rows) if size <= MAX_BROADCAST_BYTES else rows


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def in_background(
    spark: SparkSession, step: Callable[[], Any]
) -> Iterator[Callable[[], Any]]:
    """Run ``step`` in a background thread and yield a function that waits for its result."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(
            copy_context().run, inheritable_thread_target(spark)(step)
        ).result


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """:func:`materialize` independent tables concurrently."""
    return run_concurrently(
        tables[0].sparkSession,
        *(functools.partial(materialize, rows) for rows in tables),
    )


def write_tables(folder: Folder, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables concurrently and return a scan of each, keyed by name."""
    writes = [
        functools.partial(folder.write, name, rows) for name, rows in tables.items()
    ]
    return dict(zip(tables, run_concurrently(folder.spark, *writes)))
