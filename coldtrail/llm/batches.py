"""Helpers for vectorized text processing in bounded memory and for aggregating per-task results."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrail.llm.arrays import run_starts

SLICE_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 256
_CELLS_PER_BLOCK = 1 << 13
_TASKS_PER_CORE = 2
_TASK_BYTES = 256 << 20
_MAX_TASKS = 1 << 20


def slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group rows into consecutive slices whose sizes sum to about ``target_size``. A row is never split."""
    boundaries = [
        *run_starts((np.cumsum(sizes, dtype=np.int64) - sizes) // target_size).tolist(),
        len(sizes),
    ]
    return (slice(*pair) for pair in pairwise(boundaries))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    return slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        SLICE_BYTES,
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about :data:`SLICE_BYTES` of text."""
    return (
        batch[chunk] for batch in batches for chunk in iter_text_slices(batch[column])
    )


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to size-bounded slices of a text column in an Arrow UDF. Other columns stay in the JVM."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(texts[chunk]) for texts in batches for chunk in iter_text_slices(texts)
        )

    return F.arrow_udf(map_slices, return_type)(sanitize_text(text))


def coalesce_small_partitions(df: DataFrame) -> DataFrame:
    """Coalesce small partitions for tasks with large outputs, keeping each small enough to recompute cheaply."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    min_partitions = _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        min(max(estimated_bytes // _TASK_BYTES, min_partitions), _MAX_TASKS)
    )


def sum_arrays(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Sum a fixed-shape statistic over all rows. ``accumulate(total, batch)`` adds one batch to ``total`` in place.

    Each task keeps one partial sum. Partial sums are split into blocks and merged across tasks, so the driver
    collects only the final array, regardless of the number of tasks.
    """
    n_cells = int(np.prod(shape))

    def emit_nonzero(
        blocks: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        for start, block in blocks:
            if block.any():
                yield pa.record_batch({"start": [start], "cells": [block.tobytes()]})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_cells)
        for batch in batches:
            accumulate(total.reshape(shape), batch)
        yield from emit_nonzero(
            (i, total[i : i + _CELLS_PER_BLOCK])
            for i in range(0, n_cells, _CELLS_PER_BLOCK)
        )

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, block in zip(batch["start"].to_pylist(), batch["cells"]):
                totals[start] = totals.get(start, 0) + np.frombuffer(block.as_py())
        yield from emit_nonzero(totals.items())

    schema = "start BIGINT, cells BINARY"
    blocks_df = (
        coalesce_small_partitions(df)
        .mapInArrow(sum_partition, schema)
        .repartition("start")
        .mapInArrow(merge_blocks, schema)
    )
    result = np.zeros(n_cells)
    for start, block in blocks_df.collect():
        result[start : start + _CELLS_PER_BLOCK] = np.frombuffer(block)
    return result.reshape(shape)
