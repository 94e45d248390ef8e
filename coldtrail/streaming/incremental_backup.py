"""Incrementally archive the live log in a format that verification, sealing and the prune gate accept.

The archive must be in offset order, but records can arrive out of order. Each partition therefore tracks a frontier
(the next expected offset), and a batch archives only the records that are contiguous from it. The rest are buffered,
since a later batch may fill the gap, and are flushed when the run ends. If a buffered record falls within an existing
object, that object is rewritten under a new name. Nothing is overwritten or deleted, so earlier manifests stay valid.
"""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coldtrail.functions.sql import named_columns
from coldtrail.operators import archiving
from coldtrail.operators.consumers import positions
from coldtrail.operators.digests import compute_archive_digests
from coldtrail.operators.folds import write_text_files
from coldtrail.operators.log_profile import filter_by_topics
from coldtrail.operators.ordered import as_of_join, greatest, last_non_null_measure
from coldtrail.sources.archive import RECORD_COLUMNS, Archive, ObjectFolder
from coldtrail.sources.entry_log import EntryLog
from coldtrail.sources.folder import Folder
from coldtrail.sources.manifests import ANCHOR_FILE, backup_file_key_expr
from coldtrail.sources.tables import PARTITION, RECORD_KEYS, Tables
from coldtrail.streaming.deliveries import deduplicate_wide_deliveries
from coldtrail.streaming.runner import results, start
from coldtrail.workspace import (
    broadcast_if_small,
    materialize,
    scratch_scope,
    write_tables,
)

ARCHIVE_FOLDER = "archive"
_OBJECT_KEYS = [*PARTITION, "start_offset"]
_RECORD_COLUMNS = [*RECORD_KEYS, "timestamp_ms", "record_key", "record_value"]
_ADDED_HEADER_COUNT = 2


def advance_frontiers(frontiers: DataFrame, records: DataFrame) -> DataFrame:
    """Return each partition's previous frontier (``had``) and new ``frontier``, the first missing offset at or after it.

    A new partition starts at its minimum offset.
    """
    min_offsets = records.groupBy(*PARTITION).agg(
        *named_columns(least="min(record_offset)")
    )
    previous = frontiers.join(min_offsets, PARTITION, "full").select(
        *PARTITION, *named_columns(had="coalesce(frontier, least)")
    )
    next_offsets = records.select(
        *PARTITION, *named_columns(record_offset="record_offset + 1")
    )
    missing = (
        next_offsets.union(previous)
        .join(records, RECORD_KEYS, "left_anti")
        .join(previous, PARTITION)
    )
    return (
        missing.where("record_offset >= had")
        .groupBy(*PARTITION, "had")
        .agg(*named_columns(frontier="min(record_offset)"))
    )


def find_covering_entries(entries: DataFrame, records: DataFrame) -> DataFrame:
    """Return the entries whose offset range contains at least one of the records. Entries must not overlap."""
    ranges = entries.select(
        *PARTITION, *named_columns(first="start_offset", last="end_offset")
    )
    measures = {"start_offset": greatest("first"), "end": last_non_null_measure("last")}
    matched = as_of_join(
        records.select(*RECORD_KEYS),
        "record_offset",
        ranges,
        "first",
        PARTITION,
        **measures,
    )
    return entries.join(
        matched.where("record_offset <= end").select(*_OBJECT_KEYS).distinct(),
        _OBJECT_KEYS,
        "left_semi",
    )


@dataclass(frozen=True)
class IncrementalBackup:
    """A streaming backup that stores its archive and checkpoint under ``out``.

    With ``tables``, it archives the catalog's topics using their configured object sizes, along with their settings
    and consumer groups. Otherwise it archives only records, for every topic in the stream.
    """

    out: Folder
    tables: Tables | None = None
    object_max_bytes: int = archiving.DEFAULT_OBJECT_BYTES

    @property
    def log(self) -> EntryLog:
        return EntryLog(results(self.out))

    @property
    def folder(self) -> Folder:
        return self.out / ARCHIVE_FOLDER

    def run(self, records: DataFrame) -> None:
        """Archive each available record exactly once, skipping those processed by earlier runs."""
        self.start(records).awaitTermination()
        self.finish()

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a run. Call :meth:`finish` once its query has terminated or been stopped."""
        stream, deduplicate_batch = deduplicate_wide_deliveries(
            records, PARTITION, "record_offset"
        )

        def append_batch(batch: DataFrame, batch_id: int) -> None:
            filtered = (
                filter_by_topics(batch, self.tables.topic_catalog)
                if self.tables
                else batch
            )
            self._append(materialize(deduplicate_batch(filtered)), batch_id)

        return start(stream, self.out, append_batch, interval)

    def _pack(self, records: DataFrame, barriers: DataFrame | None = None) -> DataFrame:
        max_bytes_expr = f"{self.object_max_bytes}L"
        if self.tables:
            topic_limits = self.tables.topic_catalog.selectExpr(
                "topic", "object_max_bytes AS wanted_bytes"
            )
            records = records.join(broadcast_if_small(topic_limits), "topic", "left")
            max_bytes_expr = f"if(wanted_bytes > 0, wanted_bytes, {max_bytes_expr})"
        plan = archiving.plan_objects(
            records.select("*", *named_columns(object_max_bytes=max_bytes_expr)),
            barriers,
        )
        packed = archiving.pack_objects(
            records, plan, self.folder, archiving.NAMED_BY_CONTENT
        )
        return packed.select("*", *named_columns(uploaded_at=f"{_now_ms()}L"))

    def _append(self, new_records: DataFrame, batch_id: int) -> None:
        """Write the objects, then append to the entry log. A replayed batch writes the same objects again."""
        pending = new_records.unionByName(self.log.held().drop("behind"))
        frontiers = materialize(
            advance_frontiers(self.log.frontiers(), pending.select(*RECORD_KEYS))
        )
        frontier_lookup = broadcast_if_small(frontiers)
        contiguous = pending.join(frontier_lookup, PARTITION).where(
            "record_offset >= had AND record_offset < frontier"
        )
        buffered = new_records.join(frontier_lookup, PARTITION).where(
            "record_offset < had OR record_offset >= frontier"
        )
        buffered = buffered.select(
            *new_records.columns, *named_columns(behind="record_offset < had")
        )
        self.log.append(
            self._pack(contiguous), buffered, frontiers.drop("had"), batch_id
        )

    def _records_of(self, entries: DataFrame) -> DataFrame:
        """Decode the objects' source records. Raise if any are missing, since the objects are about to be replaced."""
        frames = ObjectFolder(self.folder).decode(
            entries, PARTITION, RECORD_COLUMNS, keep_frameless=False
        )
        source_headers_expr = (
            f"slice(headers, 1, array_size(headers) - {_ADDED_HEADER_COUNT})"
        )
        records = materialize(
            frames.select(*_RECORD_COLUMNS, *named_columns(headers=source_headers_expr))
        )
        if records.count() != entries.selectExpr("sum(record_count)").first()[0]:
            raise RuntimeError(
                f"an object in {self.folder.uri} that late records belong into is missing or damaged"
            )
        return records

    def _with_held_records(self, version: Folder) -> DataFrame:
        """Flush buffered records and return all entries. Superseded entries are written to the ``replaced`` table."""
        entries = self.log.entries()
        buffered = self.log.held()
        if buffered.isEmpty():
            return entries
        replaced = version.write(
            "replaced", find_covering_entries(entries, buffered.where("behind"))
        )
        unchanged = entries.join(replaced, _OBJECT_KEYS, "left_anti")
        records = buffered.select(*_RECORD_COLUMNS, "headers")
        if not replaced.isEmpty():
            records = records.union(self._records_of(replaced))
        return unchanged.unionByName(
            self._pack(records, barriers=unchanged).select(*unchanged.columns)
        )

    def finish(self) -> None:
        """Finalize a run: flush buffered records, then write group snapshots, manifests and anchors. Safe to rerun."""
        with scratch_scope(), self.log.checkpoint() as version:
            entries = version.write("entries", self._with_held_records(version))
            topics = entries.select("topic").distinct()
            if self.tables:
                catalog = self.tables.topic_catalog
                topics = topics.join(
                    archiving.captured_topics(catalog), "topic", "full"
                )
                archiving.write_group_snapshots(
                    catalog, positions(self.tables.group_commits), self.folder
                ).count()
            anchors = write_tables(
                version,
                frontiers=entries.groupBy(*PARTITION).agg(
                    *named_columns(frontier="max(end_offset) + 1")
                ),
                anchors=archiving.write_manifests(
                    topics, entries, self.folder, _now_ms()
                ),
            )["anchors"]
            write_text_files(
                anchors,
                self.folder,
                backup_file_key_expr(ANCHOR_FILE),
                [],
                "anchor_sha256",
                tail="",
            ).count()

    def archive(self) -> Archive:
        """Return the archive as of the run that just finished."""
        return Archive.in_folder(
            self.folder, results(self.out).latest().read("anchors")
        )

    def listed_partitions(self) -> DataFrame:
        """Return per-partition archive statistics from the entry log."""
        aggregates = named_columns(
            objects="count(*)",
            records="sum(record_count)",
            first_offset="min(start_offset)",
            archived_to="max(end_offset)",
            compressed_bytes="sum(compressed_size)",
        )
        return self.log.entries().groupBy(*PARTITION).agg(*aggregates)

    def archived_partitions(self) -> DataFrame:
        """Decode every archived object and return per-partition statistics, including the object count."""
        archive = self.archive().parsed()
        object_counts = archive.entries.groupBy(*PARTITION).agg(
            *named_columns(objects="count(*)")
        )
        metric_columns = [
            "records",
            "first_offset",
            "last_offset",
            "min_ts",
            "max_ts",
            "digest",
            "objects",
        ]
        return (
            compute_archive_digests(archive, PARTITION)
            .join(object_counts, PARTITION)
            .select(*PARTITION, *metric_columns)
        )


def _now_ms() -> int:
    return time.time_ns() // 10**6
