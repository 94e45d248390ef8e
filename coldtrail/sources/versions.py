"""Versioned outputs that are replaced or appended to atomically, without overwriting existing files.

Each run claims a new numbered subfolder and commits it by writing a completion marker last. Readers only see committed
versions, so an interrupted run leaves the previous state readable. Writers never share a folder, and a writer fails
instead of publishing if a concurrent compaction would silently drop changes.

Incremental versions are merged by tiered compaction. After n changes a reader opens about log n versions, and each
row has been rewritten about log n times.
"""

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coldtrail.functions.sql import named_columns
from coldtrail.functions.text import extract_number
from coldtrail.sources.folder import Folder
from coldtrail.workspace import write_tables

#: Compaction fan-in: the number of versions in one tier that are merged into a single version of the next.
FOLDED_TOGETHER = 16

_VERSION_NAME_PATTERN = r"v([0-9]{8})"
_CLAIM, _MARKER = "_CLAIMED", "_COMPLETE"

_claimed_by_process: set[str] = set()


class ConcurrentWriteError(RuntimeError):
    """Another writer published concurrently. This version was not committed, so the job is safe to retry."""


class _Version(NamedTuple):
    number: int
    #: The earliest version that this one replaces, or its own number if it replaces none.
    replaces_from: int
    tier: int
    batch_id: int | None


class VersionedStore:
    def __init__(self, folder: Folder):
        self.folder = folder

    def _numbers(self) -> list[int]:
        return [
            int(name[1:])
            for name in self.folder.names()
            if re.fullmatch(_VERSION_NAME_PATTERN, name)
        ]

    def _folder_of(self, number: int) -> Folder:
        return self.folder / f"v{number:08d}"

    def _in_force(self) -> Iterator[_Version]:
        """Yield the active versions, newest first, without reading the markers of superseded versions."""
        replaced_from = float("inf")
        for number in reversed(self._numbers()):
            if number < replaced_from and (
                marker := self._folder_of(number).files.read(_MARKER)
            ):
                metadata = json.loads(marker)
                replaced_from = metadata.get(
                    "replaces_from", 0 if metadata["whole"] else number
                )
                yield _Version(
                    number, replaced_from, metadata.get("tier", 0), metadata["batch_id"]
                )

    def latest(self) -> Folder | None:
        return next(
            (self._folder_of(version.number) for version in self._in_force()), None
        )

    def current(self) -> list[Folder]:
        """Return the version folders that make up the current state, newest first."""
        return [self._folder_of(version.number) for version in self._in_force()]

    def superseded(self) -> list[Folder]:
        """Return older version folders, committed or not, that readers no longer need and that can be expired."""
        active_numbers = {version.number for version in self._in_force()}
        return [
            self._folder_of(n)
            for n in self._numbers()
            if n < max(active_numbers, default=0) and n not in active_numbers
        ]

    def expire(self) -> None:
        """Delete superseded versions created by this process. No DataFrame may still depend on them."""
        for folder in self.superseded():
            if folder.uri in _claimed_by_process:
                folder.files.delete_all()
                _claimed_by_process.discard(folder.uri)

    def last_batch_id(self) -> int | None:
        return next((version.batch_id for version in self._in_force()), None)

    def ends_with(self, batch_id: int) -> bool:
        """Return whether this micro-batch was the last one published, which indicates a replay."""
        return self.last_batch_id() == batch_id

    @contextmanager
    def publish(
        self,
        whole: bool = True,
        batch_id: int | None = None,
        compacted: Sequence[_Version] = (),
    ) -> Iterator[Folder]:
        """Yield a new version folder to write to. It replaces all earlier versions if ``whole``, else ``compacted``."""
        number = next(
            n
            for n in count(max(self._numbers(), default=0) + 1)
            if self._folder_of(n).claim(_CLAIM)
        )
        _claimed_by_process.add(self._folder_of(number).uri)
        yield self._folder_of(number)
        marker = {"whole": whole, "batch_id": batch_id}
        if compacted:
            marker |= {
                "replaces_from": compacted[-1].replaces_from,
                "tier": compacted[-1].tier + 1,
            }
        other_versions = (
            ()
            if whole
            else (version for version in self._in_force() if version not in compacted)
        )
        replaces_from = marker.get("replaces_from", number)
        if any(
            other.replaces_from <= number and other.number >= replaces_from
            for other in other_versions
        ):
            raise ConcurrentWriteError(
                f"another job changed {self.folder.uri} while version {number} was written"
            )
        self._folder_of(number).files.write(_MARKER, json.dumps(marker).encode())

    def _numbered(
        self, table: str, versions: Sequence[_Version] | None = None
    ) -> DataFrame:
        folders = (
            self.current()
            if versions is None
            else [self._folder_of(version.number) for version in versions]
        )
        version_expr = extract_number(
            "_metadata.file_path", f".*/{_VERSION_NAME_PATTERN}/.*"
        )
        return self._read(table, folders).select(
            "*", *named_columns(_version=version_expr)
        )

    def _read(
        self, table: str, folders: Sequence[Folder], schema: str | None = None
    ) -> DataFrame:
        spark = self.folder.spark
        paths = [(folder / table).uri for folder in folders if table in folder.names()]
        if paths:
            return (spark.read.schema(schema) if schema else spark.read).parquet(*paths)
        if schema is None:
            raise FileNotFoundError(
                f"no table {table} has been published in {self.folder.uri}"
            )
        return spark.range(0).select(
            *(
                F.lit(None).cast(f.dataType).alias(f.name)
                for f in StructType.fromDDL(schema)
            )
        )

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Read all current rows of a snapshot or append-only table. With ``schema``, a missing table reads as empty."""
        return self._read(table, self.current(), schema)

    def read_latest(self, table: str, schema: str | None = None) -> DataFrame:
        """Like :meth:`read`, but read only the latest version."""
        return self._read(table, self.current()[:1], schema)

    def read_by_key(
        self, table: str, keys: Sequence[str], claims: str | None = None
    ) -> DataFrame:
        """Read each key's rows from the latest version that contains the key.

        ``claims`` optionally names another table that lists the keys each version covers, which lets a version
        delete all rows for a key.
        """
        if len(self.current()) <= 1:
            return self.read(table)
        return _filter_latest_version(
            self._numbered(table), self._numbered(claims or table), keys
        )

    def _due_for_folding(self) -> list[_Version]:
        """Return the versions due for compaction: the newest ones, whose tiers the next version would fill."""
        versions, to_compact, tier = list(self._in_force()), [], 0
        while (
            len(
                same_tier := list(
                    takewhile(lambda v: v.tier == tier, versions[len(to_compact) :])
                )
            )
            + 1
            >= FOLDED_TOGETHER
        ):
            to_compact, tier = to_compact + same_tier, tier + 1
        return to_compact

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``rows`` by ``keys``. ``table`` must be the only table in this store."""
        if to_compact := self._due_for_folding():
            existing_df = self._numbered(table, to_compact)
            rows = rows.unionByName(
                _filter_latest_version(existing_df, existing_df, keys).join(
                    rows, list(keys), "left_anti"
                )
            )
        with self.publish(False, batch_id, to_compact) as version:
            version.write(table, rows)

    def append(
        self,
        added: dict[str, DataFrame],
        batch_id: int | None = None,
        retention_filters: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
        **state: DataFrame,
    ) -> None:
        """Append rows to the ``added`` tables, and publish the ``state`` tables for :meth:`read_latest`.

        During compaction, a table's entry in ``retention_filters`` selects which of its existing rows are kept.
        """
        if to_compact := self._due_for_folding():
            folders = [self._folder_of(version.number) for version in to_compact]
            existing = {
                name: self._read(name, folders, df.schema.toDDL())
                for name, df in added.items()
            }
            existing |= {
                name: filter_fn(existing[name])
                for name, filter_fn in (retention_filters or {}).items()
            }
            added = {name: df.unionByName(existing[name]) for name, df in added.items()}
        with self.publish(False, batch_id, to_compact) as version:
            write_tables(version, **added, **state)


def _filter_latest_version(
    rows: DataFrame, claims: DataFrame, keys: Sequence[str]
) -> DataFrame:
    latest_versions_df = claims.groupBy(*keys).agg(
        *named_columns(_version="max(_version)")
    )
    return (
        rows.join(latest_versions_df, [*keys, "_version"], "left_semi")
        .select(*rows.columns)
        .drop("_version")
    )
