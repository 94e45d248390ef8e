"""The plain SHA-256 of records in order, which any other tool can work out too.

Such a hash is a chain, so one task has to see all of a group's bytes; but it need not sort them. A long group is cut
into runs of offsets, which are shuffled, sorted and written to shared storage by as many tasks as there are. The one
task then only streams those files into the hash. To compare two copies, :mod:`digest_trees` is far cheaper.
"""

import hashlib
import uuid
from collections.abc import Callable, Sequence
from itertools import groupby, zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from coldtrail.functions.encoding import chained_sha256, record_hash
from coldtrail.functions.sql import named_columns
from coldtrail.functions.times import utc_day
from coldtrail.operators.digest_trees import RANGE_BITS, RANGE_NODE_SCHEMA, DigestTree
from coldtrail.operators.folds import (
    PlainRows,
    shuffle_and_write_groups,
    collapse_heavy_duplicates,
)
from coldtrail.sources.archive import ARCHIVE_ORDER, Archive
from coldtrail.sources.cursors import sha256_per_value
from coldtrail.sources.files import Files
from coldtrail.sources.record_bytes import CONTENT_COLUMNS, encode_canonical_records
from coldtrail.sources.tables import PARTITION
from coldtrail.workspace import broadcast_if_small, materialize, create_scratch_folder

PARTITION_DAY = [*PARTITION, "day"]
TREE_CHUNK_OFFSETS = 65_536
#: A group with more rows than this is sorted in runs of 2 ** RUN_BITS offsets, which are whole ranges of a tree.
LONG_GROUP_ROWS = 65_536
RUN_BITS = RANGE_BITS + 4

# What is measured of each run, with the function that puts the measures of several together.
_METRIC_AGGREGATORS = {
    "records": sum,
    "min_ts": min,
    "max_ts": max,
    "first_offset": min,
    "last_offset": max,
}


class _Run:
    """Measures a run, and hashes its bytes or, given ``files``, stores them for :class:`_Chain`."""

    RETURNS = "digest STRING, run_file STRING"

    def __init__(self, files: Files | None):
        self._name = files and uuid.uuid4().hex
        self._digest = hashlib.sha256()
        self._parts = []
        self._file = files and files.create(self._name)

    @staticmethod
    def arrange(data: pa.Array, *columns: pa.Array) -> PlainRows:
        """The columns are the offsets, the timestamps, and the conditions to count."""
        return PlainRows(data, *columns)

    def write(self, rows: tuple) -> None:
        data, offsets, stamps, *conditions = rows
        (self._file.write if self._file else self._digest.update)(data)
        counts = [met.count(True) for met in conditions]
        self._parts.append(
            (
                len(offsets),
                min(stamps),
                max(stamps),
                min(offsets),
                max(offsets),
                *counts,
            )
        )

    def close(self) -> tuple:
        if self._file:
            self._file.commit()
        measured = zip_longest(
            _METRIC_AGGREGATORS.values(), zip(*self._parts), fillvalue=sum
        )
        digest = None if self._file else self._digest.hexdigest()
        return *[combine(own) for combine, own in measured], digest, self._name


class _RunWithRanges(_Run):
    """Also gives the ranges of the run's tree, while the records are at hand and in order."""

    RETURNS = (
        f"{_Run.RETURNS}, ranges ARRAY<STRUCT<range_no BIGINT, {RANGE_NODE_SCHEMA}>>"
    )

    def __init__(self, files: Files | None):
        super().__init__(files)
        self._leaves = []

    @staticmethod
    def arrange(data: pa.Array, *columns: pa.Array) -> PlainRows:
        return PlainRows(data, *columns, sha256_per_value(data))

    def write(self, rows: tuple) -> None:
        super().write(rows[:-1])
        self._leaves += zip(rows[1], rows[-1])

    def close(self) -> tuple:
        ranges = []
        for number, held in groupby(self._leaves, lambda leaf: leaf[0] >> RANGE_BITS):
            offsets, hashes = zip(*held)
            first = offsets[0]
            last = offsets[-1]
            digest = hashlib.sha256(b"".join(hashes)).hexdigest()
            ranges.append((number, len(offsets), first, last, [first], [last], digest))
        return *super().close(), ranges


class _ChainedHashSink:
    """Streams stored runs into one hash."""

    def __init__(self, files: Files):
        self._files = files
        self._digest = hashlib.sha256()

    def write(self, rows: pa.RecordBatch) -> None:
        for name in rows["run_file"].to_pylist():
            for block in self._files.blocks(name):
                self._digest.update(block)

    def close(self) -> tuple[str]:
        return (self._digest.hexdigest(),)


class _Runs(NamedTuple):
    """One row per run and, if some group has several, the function that turns them into one per group."""

    rows: DataFrame
    chain: Callable[[DataFrame], DataFrame] | None

    def stored(self) -> "_Runs":
        return self if self.chain else _Runs(materialize(self.rows), None)

    def groups(self) -> DataFrame:
        return (
            self.chain(self.rows)
            if self.chain
            else self.rows.drop("run_no", "run_file", "ranges")
        )


def _build_sorted_runs(
    records: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    offset: str,
    counted: dict[str, str],
    sizes: DataFrame | None = None,
    sink: type[_Run] = _Run,
) -> _Runs:
    """``sizes`` has the ``count`` of rows for some or all of the keys. It decides only who sorts, never a digest."""
    long = (records.groupBy(*keys).count() if sizes is None else sizes).where(
        f"count > {LONG_GROUP_ROWS}"
    )
    records = records.select(
        *dict.fromkeys([*keys, *order, offset, *CONTENT_COLUMNS]),
        *named_columns(**counted),
    )
    uri, run_no = None, "bigint(NULL)"
    if not long.isEmpty():
        uri, run_no = (
            create_scratch_folder(records.sparkSession).uri,
            f"nvl2(count, shiftright({order[0]}, {RUN_BITS}), NULL)",
        )
        records = (
            collapse_heavy_duplicates(records, keys, *order)
            if sizes is None
            else records
        )
        records = records.join(
            broadcast_if_small(materialize(long)), long.drop("count").columns, "left"
        )

    def encode(rows: pa.RecordBatch) -> PlainRows:
        measured = (rows[name] for name in (offset, "timestamp_ms", *counted))
        return sink.arrange(encode_canonical_records(rows, offset), *measured)

    def open_run(number: int | None) -> _Run:
        return sink(None if number is None else Files(uri))

    def chain(runs: DataFrame) -> DataFrame:
        files = runs.where("run_file IS NOT NULL").select(*keys, "run_no", "run_file")
        hashed = shuffle_and_write_groups(
            files,
            keys,
            ["run_no"],
            lambda: _ChainedHashSink(Files(uri)),
            "digest STRING",
            weighty=True,
        )
        totals = {
            name: f"{combine.__name__}({name})" for name, combine in measures.items()
        }
        return (
            runs.unionByName(hashed, True)
            .groupBy(*keys)
            .agg(*named_columns(**totals, digest="max(digest)"))
        )

    measures = _METRIC_AGGREGATORS | dict.fromkeys(counted, sum)
    returns = ", ".join([*(f"{name} BIGINT" for name in measures), sink.RETURNS])
    numbered = records.select("*", *named_columns(run_no=run_no))
    runs = shuffle_and_write_groups(
        numbered, [*keys, "run_no"], order, open_run, returns, ["run_no"], encode
    )
    return _Runs(materialize(runs), chain) if uri else _Runs(runs, None)


def with_day(records: DataFrame) -> DataFrame:
    return records.select("*", *named_columns(day=utc_day()))


def compute_record_digests(
    records: DataFrame,
    keys: Sequence[str],
    offset: str = "record_offset",
    **counted: str,
) -> DataFrame:
    """Count, time bounds, offset bounds, a count for each given condition, and digest of each group's records.

    ``offset`` names the source offset, which is also the order. Repeats count once.
    """
    return _build_sorted_runs(records, keys, [offset], offset, counted).groups()


def compute_daily_digests(log: DataFrame) -> DataFrame:
    """One digest per partition and UTC day."""
    return compute_record_digests(with_day(log), PARTITION_DAY)


def compute_daily_digests_and_tree(log: DataFrame) -> tuple[DataFrame, DigestTree]:
    """:func:`day_digests`, and the tree that copies of the log are compared with, from one read of the values."""
    offset = "record_offset"
    runs = _build_sorted_runs(
        with_day(log), PARTITION_DAY, [offset], offset, {}, sink=_RunWithRanges
    ).stored()
    return runs.groups(), DigestTree.above(
        runs.rows.selectExpr(*PARTITION_DAY, "inline(ranges)"), PARTITION_DAY
    )


def compute_archive_digests(
    archive: Archive,
    keys: Sequence[str],
    entries: DataFrame | None = None,
    keep: Sequence[str] = (),
    **counted: str,
) -> DataFrame:
    """:func:`record_digests` of an archive's frames in archive order, repeats included.

    ``keys`` are a partition, maybe with ``day``. Conditions may use the columns of ``entries`` that are to ``keep``.
    """
    entries = archive.entries if entries is None else entries
    partition = [key for key in keys if key != "day"]
    frames = with_day(
        archive.records(keep=[*partition, "start_offset", *keep], entries=entries)
    )
    sizes = entries.groupBy(*partition).agg(
        *named_columns(count="sum(double(record_count))")
    )
    return _build_sorted_runs(
        frames, keys, ARCHIVE_ORDER, "record_offset", counted, sizes
    ).groups()


def compare_digests(
    source: DataFrame, copy: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Per group of either side: ``source_records``, ``copied_records`` and whether they are the ``same``."""
    return (
        source.select(
            *keys, *named_columns(source_records="records", source_digest="digest")
        )
        .join(
            copy.select(*keys, "digest", *named_columns(copied_records="records")),
            list(keys),
            "full",
        )
        .select(
            *keys,
            "source_records",
            "copied_records",
            *named_columns(same="source_digest <=> digest"),
        )
        .fillna(0, ["source_records", "copied_records"])
    )


def compute_tree_digests(
    records: DataFrame, keys: Sequence[str], offset: str = "record_offset"
) -> DataFrame:
    """Per group, a digest of the digests of fixed offset ranges, in a form that other tools can work out too.

    Records are hashed where they are read, so 32 bytes per record are shuffled instead of its content. A range's
    hashes are 2 MB at most, so no step needs Python or holds much.
    """
    return (
        records.select(*keys, offset, *named_columns(leaf=record_hash(offset)))
        .distinct()
        .groupBy(*keys, *named_columns(range_no=f"{offset} div {TREE_CHUNK_OFFSETS}"))
        .agg(
            *named_columns(
                leaves="count(*)", branch=f"unhex({chained_sha256('leaf', offset)})"
            )
        )
        .groupBy(*keys)
        .agg(
            *named_columns(
                records="sum(leaves)",
                chunks="count(*)",
                tree_digest=chained_sha256("branch", "range_no"),
            )
        )
    )
