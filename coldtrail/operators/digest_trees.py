"""Verify that a copy has the same records in the same order as its source, using Merkle trees.

Each record is hashed where it is read, so only its leaf hash is shuffled. The leaves of a fixed offset range are hashed
into a node, and nodes into parent nodes, up to one root per group (e.g. per partition and day). Fan-out is limited to
a few thousand children per node, so groups can be arbitrarily large.

Trees are compared top-down. Matching roots verify the whole group; ranges are only compared under mismatched roots, to
locate the differences.
"""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from coldtrail.functions.encoding import chained_sha256, record_hash
from coldtrail.functions.sql import named_columns
from coldtrail.operators.folds import (
    PlainRows,
    shuffle_and_write_groups,
    split_heavy_duplicates,
)

#: A range spans 2 ** RANGE_BITS offsets. Persisted trees depend on this value.
RANGE_BITS = 12
#: Schema of a range node. ``opens`` and ``closes`` are the positions of its first and last record in the copy.
RANGE_NODE_SCHEMA = """records BIGINT, first_offset BIGINT, last_offset BIGINT, opens ARRAY<BIGINT>, closes ARRAY<BIGINT>,
                digest STRING"""


def build_leaves(
    records: DataFrame, *columns: str, offset: str = "record_offset"
) -> DataFrame:
    """Select each record's source offset, the given columns, and a ``record_hash`` in place of its content."""
    return records.select(
        offset, *columns, *named_columns(record_hash=record_hash(offset))
    )


class _RangeHasher:
    """Sink that hashes one range's leaves. Input columns are leaf hash, record count, offset, then the position."""

    def __init__(self) -> None:
        self._digest = hashlib.sha256()
        self._records = 0
        self._bounds = []
        self._opens = None
        self._closes = None

    def write(self, rows: tuple) -> None:
        hashes, record_counts, offsets, *position_columns = rows
        self._digest.update(hashes)
        self._records += sum(record_counts)
        self._bounds += min(offsets), max(offsets)
        self._opens, self._closes = self._opens or [
            column[0] for column in position_columns
        ], [column[-1] for column in position_columns]

    def close(self) -> tuple:
        return (
            self._records,
            min(self._bounds),
            max(self._bounds),
            self._opens,
            self._closes,
            self._digest.hexdigest(),
        )


def build_range_nodes(
    leaves: DataFrame,
    keys: Sequence[str],
    offset: str = "record_offset",
    order: Sequence[str] = (),
) -> DataFrame:
    """Build the lowest level of each group's tree from the output of :func:`build_leaves`.

    The ``order`` columns give a record's position in a copy; in a source, the position is the offset. Rows with the
    same position count as one record. Heavily duplicated offsets are pre-aggregated before the shuffle to avoid skew.
    """
    order = list(order or [offset])
    extra_order = [name for name in order if name != offset]
    regular, skewed = split_heavy_duplicates(
        leaves.select(*keys, offset, *extra_order, "record_hash"), keys, offset
    )
    aggregations = named_columns(
        **{name: f"min({name})" for name in extra_order},
        records=f"count(DISTINCT {', '.join(order)})",
        record_hash="max(record_hash)",
    )
    duplicate_marked_hash = named_columns(
        record_hash="if(records > 1, concat(record_hash, record_hash), record_hash)"
    )
    skewed = (
        skewed.groupBy(*keys, offset)
        .agg(*aggregations)
        .select(*keys, offset, *extra_order, *duplicate_marked_hash, "records")
    )
    rows = regular.select("*", *named_columns(records="1L")).union(skewed)
    bucketed = rows.select(
        "*", *named_columns(range_no=f"shiftright({offset}, {RANGE_BITS})")
    )

    def encode_batch(batch: pa.RecordBatch) -> PlainRows:
        return PlainRows(
            *(batch[name] for name in ("record_hash", "records", offset, *order))
        )

    return shuffle_and_write_groups(
        bucketed,
        ["range_no", *keys],
        order,
        _RangeHasher,
        RANGE_NODE_SCHEMA,
        encode=encode_batch,
    )


def _build_parent_nodes(
    nodes: DataFrame, keys: Sequence[str], parent_no_expr: str
) -> DataFrame:
    """Aggregate nodes into parents, hashing each child at its first and last position to detect interleaving."""
    endpoints = nodes.selectExpr(
        "*", "stack(2, opens, records, closes, 0L) AS (position, counted)"
    )
    aggregations = named_columns(
        records="sum(counted)",
        first_offset="min(first_offset)",
        last_offset="max(last_offset)",
        opens="min(position)",
        closes="max(position)",
        digest=chained_sha256("digest", "position"),
    )
    return endpoints.groupBy(*keys, *named_columns(range_no=parent_no_expr)).agg(
        *aggregations
    )


class DigestTree(NamedTuple):
    #: One row per group, with ``records``, ``first_offset``, ``last_offset`` and ``digest``.
    roots: DataFrame
    #: One row per group and ``range_no``, with the columns of :data:`RANGE_NODE_SCHEMA`.
    ranges: DataFrame

    @classmethod
    def above(cls, ranges: DataFrame, keys: Sequence[str]) -> "DigestTree":
        """Build a tree from its range nodes. If a group has a single range, that range is also its root."""
        flagged = ranges.select(
            "*",
            *named_columns(alone=f"count(*) OVER (PARTITION BY {', '.join(keys)}) = 1"),
        )
        branches = _build_parent_nodes(
            flagged.where("NOT alone"), keys, f"shiftright(range_no, {RANGE_BITS})"
        )
        root_columns = [*keys, "records", "first_offset", "last_offset", "digest"]
        return cls(
            flagged.where("alone")
            .select(*root_columns)
            .union(_build_parent_nodes(branches, keys, "0L").select(*root_columns)),
            ranges,
        )


def differing_ranges(
    mismatched_groups: DataFrame,
    source: DigestTree,
    source_keys: Sequence[str],
    copy: DigestTree,
    copy_keys: Sequence[str],
) -> DataFrame:
    """Return the ranges that differ between the source and the copy.

    ``mismatched_groups`` has one row, with the keys of both trees, for each group whose roots differ.

    A range's ``problem`` is ``missing``, ``unexpected``, ``few`` (too few records), ``many`` (too many records) or
    ``changed`` (different content or order). If a mismatched group has no differing ranges, all its ranges are intact
    but they are interleaved or out of order.
    """
    mismatched_groups = mismatched_groups.select(
        *dict.fromkeys([*copy_keys, *source_keys])
    )
    sides = []
    for side, tree, keys in (
        ("source", source, source_keys),
        ("copy", copy, copy_keys),
    ):
        node_struct = named_columns(
            **{side: "struct(records, first_offset, last_offset, digest)"}
        )
        sides.append(
            tree.ranges.join(mismatched_groups, list(keys)).select(
                *copy_keys, "range_no", *node_struct
            )
        )
    diff_columns = named_columns(
        first_offset="least(source.first_offset, copy.first_offset)",
        last_offset="greatest(source.last_offset, copy.last_offset)",
        source_records="coalesce(source.records, 0)",
        copied_records="coalesce(copy.records, 0)",
        problem="""CASE WHEN copy IS NULL THEN 'missing' WHEN source IS NULL THEN 'unexpected'
                        WHEN copy.records < source.records THEN 'few' WHEN copy.records > source.records THEN 'many'
                        ELSE 'changed' END""",
    )
    joined = sides[0].join(sides[1], [*copy_keys, "range_no"], "full")
    return joined.where("NOT source.digest <=> copy.digest").select(
        *copy_keys, *diff_columns
    )
