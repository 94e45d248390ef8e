"""Access to archives, which consist of backup manifests and the object store that holds their data."""

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrail.functions.sql import listed, named_columns, total
from coldtrail.functions.text import extract_group, full_match
from coldtrail.sources import manifests
from coldtrail.sources.folder import Folder, repartition_by_workload
from coldtrail.sources.manifests import (
    ANCHOR_FILE,
    ENTRY_KEYS,
    KEY_PREFIX,
    MANIFEST_FILE,
    SNAPSHOT_FILE,
    backup_file_key_expr,
)
from coldtrail.sources.object_format import OBJECT_COLUMNS, decode_objects
from coldtrail.sources.tables import Tables
from coldtrail.workspace import (
    broadcast_size_expr,
    broadcast_if_small,
    limit_python_batches,
    materialize,
)

ARCHIVE_ORDER = ("start_offset", "frame_no")
RECORD_COLUMNS = (
    "frame_no",
    "record_offset",
    "timestamp_ms",
    "record_key",
    "record_value",
    "headers",
)
SEALED_FOLDER = "sealed"
MAX_KEY_RANGES = 64

_CHECKSUM_EXPRS = {
    "actual_bytes": "bigint(octet_length(content))",
    "actual_sha256": "sha2(content, 256)",
}
_BACKUP_FILES = {
    "anchor_sha256": ANCHOR_FILE,
    "start_offsets": manifests.START_OFFSETS_FILE,
    "group_snapshot": SNAPSHOT_FILE,
    "manifest": MANIFEST_FILE,
}
_PARTITION_FOLDER_DEPTH = 4
_MAX_OBJECT_BYTES = 2 << 30


class ObjectStore(Protocol):
    #: URI of the folder where tasks can open objects by key, or None if the store is not file-based.
    uri: str | None

    def inventory(self) -> DataFrame:
        """Return the ``object_key`` and ``stored_bytes`` of each object in the store."""

    def everything(self) -> DataFrame:
        """Return the :meth:`inventory` plus metadata files such as manifests, with ``lock_mode`` where known."""

    def unlocked(self) -> DataFrame:
        """Return the ``object_key`` of each object that the store reports as unlocked."""

    def fetch(self, rows: DataFrame) -> DataFrame:
        """Add each object's ``content`` to ``rows``, dropping rows whose ``object_key`` does not exist."""

    def fingerprint(self, rows: DataFrame) -> DataFrame:
        """Add each object's ``actual_bytes`` and ``actual_sha256`` to ``rows``; both are null for missing objects."""

    def copy(self, target: Folder, rows: DataFrame | None = None) -> DataFrame:
        """Copy the objects in ``rows`` (default: all), returning ``object_key`` and a ``created`` flag for each found.

        Keys must be unique. The copy is lazy and runs when the result is evaluated. Existing files are never modified.
        """

    def decode(
        self,
        rows: DataFrame,
        keep: Sequence[str],
        columns: Sequence[str],
        keep_frameless: bool,
    ) -> DataFrame:
        """Decode each row's object into frames with :func:`decode_objects`, passing through the ``keep`` columns."""


class ObjectTable:
    """Object store backed by a table with ``object_key``, ``content`` and ``lock_mode`` columns."""

    uri = None

    def __init__(self, objects: DataFrame):
        self.objects = objects

    def inventory(self) -> DataFrame:
        return self.everything().drop("lock_mode")

    def everything(self) -> DataFrame:
        return self.objects.selectExpr(
            "object_key", "bigint(octet_length(content)) AS stored_bytes", "lock_mode"
        )

    def contents(self) -> DataFrame:
        return self.objects.select("object_key", "content")

    def unlocked(self) -> DataFrame:
        return self.objects.where("lock_mode IS NULL").select("object_key")

    def fetch(self, rows: DataFrame) -> DataFrame:
        """Fetch object content, pushing down each folder's requested key range so the scan can skip other data."""
        bound_aggs = named_columns(low="min(low)", high="max(high)")
        key_ranges = (
            rows.select("*", *named_columns(low="object_key", high="object_key"))
            .groupBy(*named_columns(folder=extract_group("object_key", "(.*)/.*")))
            .agg(*bound_aggs, *named_columns(size=broadcast_size_expr(rows)))
            .select(
                "*",
                *named_columns(number=f"ntile({MAX_KEY_RANGES}) OVER (ORDER BY low)"),
            )
            .groupBy("number")
            .agg(*bound_aggs, *named_columns(size="sum(size)"))
            .collect()
        )
        key_filter = reduce(
            or_,
            (F.col("object_key").between(row.low, row.high) for row in key_ranges),
            F.lit(False),
        )
        lookup_df = broadcast_if_small(rows, sum(row["size"] for row in key_ranges))
        return self.contents().where(key_filter).join(lookup_df, "object_key")

    def fingerprint(self, rows: DataFrame) -> DataFrame:
        # Hash before the join to avoid shuffling the content.
        return rows.join(
            self.objects.select("object_key", *named_columns(**_CHECKSUM_EXPRS)),
            "object_key",
            "left",
        )

    def copy(self, target: Folder, rows: DataFrame | None = None) -> DataFrame:
        contents_df = (
            self.contents() if rows is None else self.fetch(rows.select("object_key"))
        )
        return target.store_absent(contents_df, "object_key")

    def decode(
        self,
        rows: DataFrame,
        keep: Sequence[str],
        columns: Sequence[str],
        keep_frameless: bool,
    ) -> DataFrame:
        # Limit worker memory: a worker buffers two batches of whole objects, by default up to 10,000 rows or 64 MB each.
        limit_python_batches(rows.sparkSession)
        return decode_objects(
            self.fetch(rows.select("object_key", *keep)), columns, keep_frameless
        )


class ObjectFolder:
    """Object store backed by files. Tasks open objects by key and decode, hash or copy them block by block."""

    def __init__(self, folder: Folder):
        self.folder, self.uri = folder, folder.uri

    def files(self) -> DataFrame:
        files_df = (self.folder / KEY_PREFIX.rstrip("/")).list_files(
            _PARTITION_FOLDER_DEPTH
        )
        return files_df.select(
            *named_columns(
                object_key=f"'{KEY_PREFIX}' || file_path", stored_bytes="size_bytes"
            )
        )

    def inventory(self) -> DataFrame:
        return self.files().where(
            f"substring_index(object_key, '/', -1) NOT IN ({listed(_BACKUP_FILES.values())})"
        )

    def everything(self) -> DataFrame:
        return self.files().select("*", *named_columns(lock_mode="string(NULL)"))

    def unlocked(self) -> DataFrame:
        """Return no rows, as files have no lock metadata. To check locks, pass a lock listing to :class:`Copies`."""
        return self.folder.spark.range(0).selectExpr("string(id) AS object_key")

    def fetch(self, rows: DataFrame) -> DataFrame:
        contents_df = self.folder.with_content(
            rows, "object_key", work_bytes=_sum_manifest_bytes(rows)
        )
        return contents_df.where("content IS NOT NULL")

    def fingerprint(self, rows: DataFrame) -> DataFrame:
        return self.folder.with_fingerprint(
            rows, "object_key", _sum_manifest_bytes(rows)
        )

    def copy(self, target: Folder, rows: DataFrame | None = None) -> DataFrame:
        if rows is None:
            rows = materialize(self.inventory()).withColumnRenamed(
                "stored_bytes", "compressed_size"
            )
        return target.copy_absent(
            self.folder,
            rows.select("object_key"),
            "object_key",
            _sum_manifest_bytes(rows),
        )

    def decode(
        self,
        rows: DataFrame,
        keep: Sequence[str],
        columns: Sequence[str],
        keep_frameless: bool,
    ) -> DataFrame:
        repartitioned_df = repartition_by_workload(
            rows.select("object_key", *keep), work_bytes=_sum_manifest_bytes(rows)
        )
        return decode_objects(repartitioned_df, columns, keep_frameless, self.uri)


def _sum_manifest_bytes(rows: DataFrame) -> int:
    """Sum the object sizes declared in manifest entries. Used only to choose the number of tasks."""
    if "compressed_size" not in rows.columns:
        return 0
    return rows.selectExpr(
        total("compressed_size", f"compressed_size BETWEEN 0 AND {_MAX_OBJECT_BYTES}")
    ).first()[0]


def _with_backup_files(folder: Folder, backups: DataFrame) -> DataFrame:
    """Load each backup's manifest and group snapshot from its files, plus its anchor and start offsets if not provided."""
    provided_columns = {"anchor_sha256", "start_offsets"} & set(backups.columns)
    key_exprs = {
        column: backup_file_key_expr(name)
        for column, name in _BACKUP_FILES.items()
        if column not in provided_columns
    }
    return folder.with_texts(backups.drop(*key_exprs), **key_exprs)


class Archive:
    """A single copy of a set of backups.

    ``backups`` must have ``backup_id``, ``topic`` and ``manifest`` (JSON text) columns. Some checks also use
    ``anchor_sha256``, ``start_offsets`` and ``group_snapshot``.
    """

    def __init__(
        self, backups: DataFrame, store: ObjectStore, listings: DataFrame | None = None
    ):
        self.backups = backups
        self.store = store
        self.listings = manifests.listings(backups) if listings is None else listings

    @classmethod
    def working(cls, tables: Tables) -> "Archive":
        return cls(
            tables.backup_sets,
            ObjectTable(tables.store_objects.where("bucket_name = 'working'")),
        )

    @classmethod
    def sealed(cls, tables: Tables) -> "Archive":
        backups = tables.backup_sets.drop("manifest").withColumnRenamed(
            "sealed_manifest", "manifest"
        )
        return cls(
            backups, ObjectTable(tables.store_objects.where("bucket_name = 'sealed'"))
        )

    @classmethod
    def in_folder(cls, folder: Folder, backups: DataFrame) -> "Archive":
        """Load the given ``backups`` with their current manifests, snapshots and objects from ``folder``."""
        return cls(
            materialize(_with_backup_files(folder, backups)), ObjectFolder(folder)
        )

    @classmethod
    def discovered(cls, folder: Folder) -> "Archive":
        """Discover every backup with a manifest in ``folder``, using the manifest's first topic as its topic."""
        store = ObjectFolder(folder)
        pattern = f"{KEY_PREFIX}(.+)/{MANIFEST_FILE}"
        manifests_df = store.files().where(full_match("object_key", pattern))
        manifests_df = _with_backup_files(
            folder,
            manifests_df.select(
                *named_columns(backup_id=extract_group("object_key", pattern))
            ),
        )
        topic_expr = (
            "coalesce(get_json_object(manifest, '$.topics[0].name'), backup_id)"
        )
        return cls(
            materialize(manifests_df.select("*", *named_columns(topic=topic_expr))),
            store,
        )

    def main(self) -> "Archive":
        """Filter to each topic's main backup, whose ``backup_id`` equals the topic name."""
        is_main = "backup_id = topic"
        return Archive(
            self.backups.where(is_main), self.store, self.listings.where(is_main)
        )

    def parsed(self) -> "Archive":
        """Return this archive with its parsed manifests materialized, for jobs that read them repeatedly."""
        return Archive(self.backups, self.store, materialize(self.listings))

    @cached_property
    def partitions(self) -> DataFrame:
        return manifests.partitions(self.listings)

    @cached_property
    def entries(self) -> DataFrame:
        return manifests.entries(self.partitions)

    def records(
        self,
        columns: Sequence[str] = RECORD_COLUMNS,
        keep: Sequence[str] = ENTRY_KEYS,
        entries: DataFrame | None = None,
        keep_frameless: bool = False,
    ) -> DataFrame:
        """Decode the readable objects in ``entries`` (default: all) into frames, passing through the ``keep`` columns."""
        return self.store.decode(
            self.entries if entries is None else entries, keep, columns, keep_frameless
        )

    def per_object(
        self,
        columns: Sequence[str],
        keep: Sequence[str] = (),
        entries: DataFrame | None = None,
        **aggregates: str,
    ) -> DataFrame:
        """Return every entry with its object's ``status``, object-level ``columns`` and aggregates over its frames.

        Frames are aggregated within the task that decodes the object, so they are never shuffled.
        """
        entries = self.entries if entries is None else entries
        frames_df = self.records(
            ["status", *columns], [*ENTRY_KEYS, *keep], entries, keep_frameless=True
        )
        object_columns = [name for name in columns if name in OBJECT_COLUMNS]
        stats_df = frames_df.groupBy(*ENTRY_KEYS, "status", *object_columns).agg(
            *named_columns(records="count(frame_no)", **aggregates)
        )
        return entries.join(stats_df, ENTRY_KEYS, "left").fillna({"status": "missing"})


class Copies(NamedTuple):
    """The working and sealed copies of the same backups, with an optional lock listing for the sealed copy."""

    working: Archive
    sealed: Archive
    locks: DataFrame | None = None

    @classmethod
    def of(
        cls,
        tables: Tables,
        archive_dir: str | None = None,
        sealed_dir: str | None = None,
        locks: str | None = None,
    ) -> "Copies":
        """Load both copies from the tables, or from the output folders of the backup and seal jobs.

        ``sealed_dir`` can be omitted if the seal job wrote to ``archive_dir``.
        """
        locks_df = read_lock_listing(tables.spark, locks)
        if archive_dir is None and sealed_dir is None:
            return cls(Archive.working(tables), Archive.sealed(tables), locks_df)
        if sealed_dir is None:
            sealed = Archive.discovered(
                Folder.at(tables.spark, archive_dir) / SEALED_FOLDER
            )
        else:
            sealed = load_sealed_archive(tables, sealed_dir)
        return cls(working_archive(tables, archive_dir), sealed, locks_df)


def read_lock_listing(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read object locks from JSON Lines with ``object_key`` and ``lock_mode``. Malformed lines never count as locks."""
    return (
        None
        if path is None
        else spark.read.json(
            path, "object_key STRING, lock_mode STRING", mode="DROPMALFORMED"
        )
    )


def _require_archive(folder: Folder) -> Archive:
    if KEY_PREFIX.rstrip("/") not in folder.names():
        raise FileNotFoundError(f"there is no archive in {folder.uri}")
    return Archive.discovered(folder)


def working_archive(tables: Tables, path: str | None = None) -> Archive:
    """Load the archive at ``path``, or the working copy from the tables if no path is given."""
    return (
        Archive.working(tables)
        if path is None
        else _require_archive(Folder.at(tables.spark, path))
    )


def load_sealed_archive(tables: Tables, path: str | None = None) -> Archive:
    """Load the archive at ``path``, preferring its sealed copy, or the sealed copy from the tables if no path is given."""
    if path is None:
        return Archive.sealed(tables)
    folder = Folder.at(tables.spark, path)
    return _require_archive(
        folder / SEALED_FOLDER if SEALED_FOLDER in folder.names() else folder
    )
