"""Append-only tables that track the contents of an incrementally written archive.

Each batch appends its new entries without reading earlier ones, so its cost does not grow with the archive. The JSON
manifests are streamed from the log at the end of a run.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from coldtrail.sources.folder import Folder
from coldtrail.sources.tables import PARTITION, SCHEMAS
from coldtrail.sources.versions import VersionedStore
from coldtrail.workspace import broadcast_if_small

_ENTRIES_SCHEMA = """
    topic STRING, partition_no INT, object_key STRING, start_offset BIGINT, end_offset BIGINT, start_timestamp BIGINT,
    end_timestamp BIGINT, min_timestamp BIGINT, max_timestamp BIGINT, record_count BIGINT, uncompressed_size BIGINT,
    compressed_size BIGINT, sha256 STRING, uploaded_at BIGINT"""
_FRONTIERS_SCHEMA = "topic STRING, partition_no INT, frontier BIGINT"
_BUFFERED_RECORDS_SCHEMA = f"{SCHEMAS['log_records']}, behind BOOLEAN"


class EntryLog:
    def __init__(self, store: VersionedStore):
        self._versions = store

    def entries(self) -> DataFrame:
        """Return one row per object, with the fields of its manifest entry."""
        return self._versions.read("entries", _ENTRIES_SCHEMA)

    def frontiers(self) -> DataFrame:
        """Return each partition's ``frontier``: the next offset after the last archived one."""
        return self._versions.read_latest("frontiers", _FRONTIERS_SCHEMA)

    def _still_held(self, buffered: DataFrame) -> DataFrame:
        with_frontier = buffered.join(broadcast_if_small(self.frontiers()), PARTITION)
        return with_frontier.where("behind OR record_offset >= frontier").drop(
            "frontier"
        )

    def held(self) -> DataFrame:
        """Return buffered, unarchived records: those past an offset gap or that arrived ``behind`` the frontier."""
        return self._still_held(self._versions.read("held", _BUFFERED_RECORDS_SCHEMA))

    def append(
        self,
        entries: DataFrame,
        buffered: DataFrame,
        frontiers: DataFrame,
        batch_id: int,
    ) -> None:
        """Atomically commit a batch's entries, buffered records and frontiers."""
        new_rows = {
            "entries": entries.select(*self.entries().columns),
            "held": buffered,
        }
        self._versions.append(
            new_rows, batch_id, {"held": self._still_held}, frontiers=frontiers
        )

    @contextmanager
    def checkpoint(self) -> Iterator[Folder]:
        """Yield a version that replaces the log, for writing all ``entries`` and ``frontiers`` with nothing buffered."""
        with self._versions.publish(batch_id=self._versions.last_batch_id()) as version:
            yield version
