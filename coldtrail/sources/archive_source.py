"""A Spark data source for querying the records of an archive folder in place.

    read_archive(Folder.at(spark, "s3a://lake/archive"), where="topic = 'readings' AND record_offset = 4711")

Filters on backup, topic, partition, offset and timestamp are pushed down to prune manifest entries, and pruned objects
are never opened. Timestamp pruning uses only an object's actual min and max timestamps, so late records are not missed.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import datasource as api
from pyspark.sql.types import StructType

from coldtrail.sources.files import Files
from coldtrail.sources.folder import TASK_BYTES, Folder
from coldtrail.sources.manifests import KEY_PREFIX, MANIFEST_FILE
from coldtrail.sources.object_format import READABLE, decode_contents

_PARTITION_KEY_SCHEMA = pa.schema(
    [("backup_id", pa.string()), ("topic", pa.string()), ("partition_no", pa.int32())]
)
_RECORD_FIELDS = [
    "record_offset",
    "timestamp_ms",
    "record_key",
    "record_value",
    "headers",
]
# Estimated cost of opening an object, measured in bytes that could be read in the same time.
_OPEN_COST_BYTES = 256 << 10

# For each filter type, test whether any value in [low, high] could satisfy the filter with the given operand.
_PRUNING_PREDICATES = {
    api.EqualTo: lambda low, high, operand: low <= operand <= high,
    api.In: lambda low, high, operands: any(
        low <= operand <= high for operand in operands if operand is not None
    ),
    api.GreaterThan: lambda low, high, operand: high > operand,
    api.GreaterThanOrEqual: lambda low, high, operand: high >= operand,
    api.LessThan: lambda low, high, operand: low < operand,
    api.LessThanOrEqual: lambda low, high, operand: low <= operand,
}


@dataclass
class _ArchiveInputPartition(api.InputPartition):
    keys: list[str]
    owners: list[dict]


class ArchiveReader(api.DataSourceReader):
    def __init__(self, uri: str, skip_damaged: bool):
        self._uri = uri
        self._skip_damaged = skip_damaged
        self._filters = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        """Save the supported filters and return all filters to Spark, since pushdown only prunes whole objects."""
        self._filters = [
            condition for condition in filters if type(condition) in _PRUNING_PREDICATES
        ]
        return filters

    def _may_hold(self, **bounds: tuple) -> bool:
        applicable_filters = (
            condition for condition in self._filters if condition.attribute[0] in bounds
        )
        return all(
            _PRUNING_PREDICATES[type(condition)](
                *bounds[condition.attribute[0]], condition.value
            )
            for condition in applicable_filters
        )

    def _backups(self, files: Files, folder: str) -> Iterator[str]:
        """Recursively yield the backup IDs under ``folder``, without descending into folders that have a manifest."""
        for key, size in sorted(files.listing(folder)):
            if size is None:
                has_manifest = files.size(f"{key}/{MANIFEST_FILE}") is not None
                yield from (
                    [key.removeprefix(KEY_PREFIX)]
                    if has_manifest
                    else self._backups(files, key)
                )

    def _listings(self, files: Files, backup_id: str) -> list[dict]:
        """Return a list with at most the manifest's first topic, which is the topic the backup belongs to."""
        try:
            return (
                json.loads(files.read(f"{KEY_PREFIX}{backup_id}/{MANIFEST_FILE}")).get(
                    "topics"
                )
                or []
            )[:1]
        except ValueError as error:
            if self._skip_damaged:
                return []
            raise ValueError(
                f"the manifest of {backup_id} is not valid JSON"
            ) from error

    def wanted_entries(self) -> Iterator[tuple[dict, dict]]:
        """Yield ``(partition_key, entry)`` for each entry left after pruning, loading one manifest at a time."""
        files = Files(self._uri)
        for backup_id in self._backups(files, KEY_PREFIX.rstrip("/")):
            for listing in (
                self._listings(files, backup_id)
                if self._may_hold(backup_id=(backup_id, backup_id))
                else []
            ):
                for partition in listing.get("partitions") or []:
                    partition_key = dict(
                        zip(
                            _PARTITION_KEY_SCHEMA.names,
                            (backup_id, listing["name"], partition["partition_id"]),
                        )
                    )
                    if self._may_hold(
                        **{
                            name: (value, value)
                            for name, value in partition_key.items()
                        }
                    ):
                        yield from (
                            (partition_key, entry)
                            for entry in partition.get("segments") or []
                            if self._reaches(entry)
                        )

    def _reaches(self, entry: dict) -> bool:
        ts_bounds = entry.get("min_timestamp"), entry.get("max_timestamp")
        offset_bounds = entry["start_offset"], entry["end_offset"]
        return self._may_hold(
            record_offset=offset_bounds,
            timestamp_ms=(-math.inf, math.inf) if None in ts_bounds else ts_bounds,
        )

    def partitions(self) -> list[_ArchiveInputPartition]:
        splits = [_ArchiveInputPartition([], [])]
        split_bytes = 0
        for partition_key, entry in self.wanted_entries():
            if split_bytes >= TASK_BYTES:
                splits.append(_ArchiveInputPartition([], []))
                split_bytes = 0
            splits[-1].keys.append(KEY_PREFIX + entry["key"].removeprefix(KEY_PREFIX))
            splits[-1].owners.append(partition_key)
            split_bytes += _OPEN_COST_BYTES + (
                entry.get("compressed_size") or TASK_BYTES
            )
        return splits

    def read(self, partition: _ArchiveInputPartition) -> Iterator[pa.RecordBatch]:
        files = Files(self._uri)
        object_keys = pa.array(partition.keys, pa.string())
        metadata_batch = pa.RecordBatch.from_pylist(
            partition.owners, _PARTITION_KEY_SCHEMA
        ).append_column("key", object_keys)
        contents = (files.view(key) or memoryview(b"") for key in partition.keys)
        for batch in decode_contents(
            metadata_batch,
            contents,
            ["status", *_RECORD_FIELDS],
            keep_frameless=not self._skip_damaged,
        ):
            for row in (
                batch.filter(batch["record_offset"].is_null())
                .select(["key", "status"])
                .to_pylist()
            ):
                if row["status"] != READABLE:
                    raise ValueError(
                        f"{row['key']} is missing or damaged: {row['status']}"
                    )
            if batch["record_offset"].null_count < len(batch):
                yield batch.select([*_PARTITION_KEY_SCHEMA.names, *_RECORD_FIELDS])


class _ArchiveSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "coldtrail_archive"

    def schema(self) -> str:
        return """backup_id STRING, topic STRING, partition_no INT, record_offset BIGINT, timestamp_ms BIGINT,
                  record_key BINARY, record_value BINARY, headers ARRAY<STRUCT<key: STRING, value: BINARY>>"""

    def reader(self, schema: StructType) -> ArchiveReader:
        return ArchiveReader(
            self.options["path"], self.options["skipDamaged"] == "true"
        )


def read_archive(
    folder: Folder, where: Column | str = "true", skip_damaged: bool = False
) -> DataFrame:
    """Read the archived records in ``folder`` that match ``where``, which is also pushed down to prune objects.

    A missing or corrupt object never yields records, and fails the query unless ``skip_damaged`` is set.
    """
    folder.spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    folder.spark.dataSource.register(_ArchiveSource)
    records_df = (
        folder.spark.read.format(_ArchiveSource.name())
        .option("skipDamaged", skip_damaged)
        .load(folder.uri)
    )
    # Spark keeps one set of pushed filters per relation, so one downstream query's filters would leak into the next.
    # The nondeterministic filter prevents this by blocking further predicate pushdown.
    return records_df.where(where).where("spark_partition_id() >= 0")
