"""Deduplicate redelivered records in a stream, no matter how late they arrive.

A watermark would evict state for old records, and ``dropDuplicates`` without one keeps a state row per record. This
module stores the ranges of offsets seen instead, so the state for a gapless log stays a few bytes as the log grows.
Offset blocks are assigned round-robin to lanes (shards with their own state) to spread a hot partition across tasks.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from coldtrail.functions.sql import named_columns

BLOCK_BITS, LANE_BITS = 13, 8
# A new set of lanes starts every 2**_ERA_BITS offsets, which bounds per-lane state regardless of gaps in the log.
_ERA_BITS = 30


def _deduplicate_within_batches(stream: DataFrame, identity: list[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch, so that a heavily duplicated record does not inflate the shuffle."""

    def drop_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                batch.select(identity).append_column(
                    "row", pa.array(np.arange(len(batch)))
                )
            )
            first_rows = indexed.group_by(identity, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield (
                batch
                if len(first_rows) == len(batch)
                else batch.take(first_rows["row_min"].to_numpy())
            )

    return stream.mapInArrow(drop_duplicates, stream.schema)


def deduplicate_deliveries(
    stream: DataFrame, keys: Sequence[str], offset: str, order_by: str | None = None
) -> DataFrame:
    """Emit one row per ``keys`` and ``offset``. Within a micro-batch, keep the row with the lowest ``order_by`` value.

    Integer columns must not contain nulls, because they pass through pandas.
    """
    block_bits, lane_bits = BLOCK_BITS, LANE_BITS

    def select_new_rows(
        pdf: pd.DataFrame, bounds: np.ndarray
    ) -> tuple[pd.DataFrame, np.ndarray]:
        """Return the row and lane position of each unseen offset.

        A position is the offset with its lane bits removed, which makes a lane's blocks contiguous. Each partition
        has its own lanes, most with few rows, so rows are selected in NumPy and copied with a single ``take``.
        """
        order = (
            np.argsort(pdf[order_by].to_numpy(), kind="stable")
            if order_by
            else np.arange(len(pdf))
        )
        offsets, first_indices = np.unique(
            pdf[offset].to_numpy()[order], return_index=True
        )
        positions = offsets >> (block_bits + lane_bits) << block_bits | offsets % (
            1 << block_bits
        )
        is_new = np.searchsorted(bounds, positions, "right") % 2 == 0
        return (
            pdf if is_new.sum() == len(pdf) else pdf.take(order[first_indices[is_new]])
        ), positions[is_new]

    def deduplicate_group(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        # Alternating starts and ends of the seen ranges. Adjacent ranges merge as their shared bound cancels out.
        bounds = np.cumsum(
            np.frombuffer(zlib.decompress(state.get[0]) if state.exists else b"", "<i8")
        )
        results = [select_new_rows(pdf, bounds) for pdf in pdfs]
        new_rows, positions = (
            results[0]
            if len(results) == 1
            else select_new_rows(pd.concat(pdf for pdf, _ in results), bounds)
        )
        if len(new_rows):
            bounds = np.setxor1d(
                bounds,
                np.setxor1d(positions, positions + 1, assume_unique=True),
                assume_unique=True,
            )
            state.update(
                (zlib.compress(np.diff(bounds, prepend=0).astype("<i8").tobytes()),)
            )
            yield new_rows

    distinct_df = _deduplicate_within_batches(
        stream, [*keys, offset, order_by] if order_by else [*keys, offset]
    )
    era = f"shiftright({offset}, {_ERA_BITS})"
    lane = f"pmod(shiftright({offset}, {block_bits}), {1 << lane_bits})"
    sharded_df = distinct_df.select(
        "*", *named_columns(lane=f"shiftleft({era}, {lane_bits}) + {lane}")
    )
    grouped = sharded_df.groupBy(*keys, "lane")
    return grouped.applyInPandasWithState(
        deduplicate_group,
        sharded_df.schema,
        "borders BINARY",
        "append",
        GroupStateTimeout.NoTimeout,
    ).drop("lane")


def deduplicate_wide_deliveries(
    stream: DataFrame, keys: Sequence[str], offset: str, order_by: str | None = None
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Variant of :func:`deduplicate_deliveries` for wide rows that keeps the payload columns in the JVM.

    Returns a stream of all rows unioned with the deduplication keys of the first deliveries, and a function that
    selects the first deliveries from a materialized micro-batch of that stream.
    """
    dedup_keys = [*keys, offset, order_by] if order_by else [*keys, offset]
    first_keys_df = deduplicate_deliveries(
        stream.select(*dedup_keys), keys, offset, order_by
    ).select("*", *named_columns(_is_first="true"))

    def select_first_deliveries(batch_df: DataFrame) -> DataFrame:
        records_df = batch_df.where("_is_first IS NULL").dropDuplicates(dedup_keys)
        return records_df.join(
            batch_df.where("_is_first"), dedup_keys, "left_semi"
        ).select(*stream.columns)

    return (
        stream.unionByName(first_keys_df, allowMissingColumns=True),
        select_first_deliveries,
    )
