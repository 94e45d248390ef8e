"""A folder on shared storage that holds Parquet tables and plain files."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from coldtrail.sources.files import Files

TASK_BYTES = 64 << 20
_BATCH_BYTES = 2 << 20
_CHECKSUM_SCHEMA = StructType(
    [
        StructField("actual_bytes", LongType()),
        StructField("actual_sha256", StringType()),
    ]
)
_LISTING_SCHEMA = pa.schema([("file_path", pa.string()), ("size_bytes", pa.int64())])
_LISTING_DDL = "file_path STRING, size_bytes BIGINT"

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def repartition_by_workload(
    rows: DataFrame, *columns: str, work_bytes: int = 0
) -> DataFrame:
    """Repartition small rows that represent ``work_bytes`` of total work, which AQE would otherwise coalesce.

    Creates at least one task per core, and enough that no task handles much more than :data:`TASK_BYTES`.
    """
    num_partitions = max(
        -(-work_bytes // TASK_BYTES), rows.sparkSession.sparkContext.defaultParallelism
    )
    return rows.repartition(num_partitions, *columns)


@lru_cache(maxsize=1)
def _open_files(uri: str) -> Files:
    return Files(uri)


def _make_file_transform(
    uri: str,
    input_cols: list[str],
    output_col: str,
    dtype: pa.DataType,
    func: Callable[..., Any],
) -> BatchTransform:
    """Build a transform that adds ``func(files, *args)`` per row and drops ``content``, in size-bounded batches."""

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = Files(uri)
        for batch in batches:
            passthrough = batch.select(
                [name for name in batch.column_names if name != "content"]
            )
            results, buffered_bytes = [], 0
            for end, args in enumerate(
                zip(*(batch[name].to_pylist() for name in input_cols)), 1
            ):
                results.append(None if None in args else func(files, *args))
                buffered_bytes += (
                    len(results[-1]) if isinstance(results[-1], bytes) else 0
                )
                if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                    yield passthrough.slice(
                        end - len(results), len(results)
                    ).append_column(output_col, pa.array(results, dtype))
                    results, buffered_bytes = [], 0

    return transform


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Folder":
        """Resolve ``path`` as Spark would, so that tasks and table writes use the same location."""
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(spark, filesystem.makeQualified(hadoop_path).toString())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.uri}/{name}")

    @property
    def files(self) -> Files:
        return Files(self.uri)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        return sorted(key for key, _ in self.files.listing())

    def claim(self, name: str) -> bool:
        """Driver-side variant of :meth:`Files.claim` that also uses exclusive creation on remote file systems."""
        if self.uri.startswith("file:"):
            return self.files.claim(name)
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path((self / name).uri)
        filesystem = hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        try:
            filesystem.create(hadoop_path, False).close()
        except Py4JJavaError:
            if filesystem.exists(hadoop_path):
                return False
            raise
        return True

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a new Parquet table and return a DataFrame that reads it. Fails if the table already exists."""
        rows.write.parquet(
            (self / name).uri,
            "errorifexists",
            list(partition_by) or None,
            compression="zstd",
        )
        stored = self.spark.read.schema(rows.schema).parquet((self / name).uri)
        return stored.select(*rows.columns) if partition_by else stored

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet((self / name).uri)

    def list_files(self, levels: int = 1) -> DataFrame:
        """Recursively list the ``file_path`` and ``size_bytes`` of every file in the folder.

        Subfolders in the first ``levels`` levels are distributed across tasks. Unlike Spark's file sources,
        this includes empty files and names that start with an underscore.
        """
        uri = self.uri

        def make_lister(recursive: bool) -> BatchTransform:
            def expand_folders(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                files = Files(uri)
                for batch in batches:
                    yield batch.filter(batch["size_bytes"].is_valid())
                    for key in (
                        batch["file_path"]
                        .filter(batch["size_bytes"].is_null())
                        .to_pylist()
                    ):
                        entries = [
                            dict(zip(_LISTING_SCHEMA.names, item))
                            for item in files.listing(key, recursive)
                        ]
                        yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)

            return expand_folders

        root = self.spark.range(1).selectExpr(
            "string(NULL) AS file_path", "bigint(NULL) AS size_bytes"
        )
        paths = root.coalesce(1).mapInArrow(make_lister(False), _LISTING_DDL)
        for level in range(1, levels + 1):
            paths = repartition_by_workload(paths, "file_path").mapInArrow(
                make_lister(level == levels), _LISTING_DDL
            )
        return paths.where("size_bytes IS NOT NULL")

    def with_content(
        self,
        rows: DataFrame,
        key_col: str,
        spread_by: str | None = None,
        work_bytes: int = 0,
    ) -> DataFrame:
        """Add the ``content`` of the file named in ``key_col``; null if the file is missing or the key is null."""
        repartitioned = repartition_by_workload(
            rows, spread_by or key_col, work_bytes=work_bytes
        )
        return self._each_file(
            repartitioned, [key_col], "content", BinaryType(), Files.read
        )

    def with_texts(self, rows: DataFrame, **keys: str) -> DataFrame:
        """Add one column per keyword with the text of the file named by its SQL expression; null if missing."""
        uri = self.uri
        output_cols = list(keys)
        num_input_cols = len(rows.columns)

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for name in output_cols:
                batches = _make_file_transform(
                    uri, [f"_{name}"], name, pa.binary(), Files.read
                )(batches)
            return batches

        keyed = repartition_by_workload(
            rows.selectExpr("*", *(f"{key} AS _{name}" for name, key in keys.items()))
        )
        content_fields = (StructField(name, BinaryType()) for name in output_cols)
        loaded = keyed.mapInArrow(
            read_files, StructType([*keyed.schema, *content_fields])
        )
        return loaded.select(
            *loaded.columns[:num_input_cols],
            *(loaded[name].cast("string") for name in output_cols),
        )

    def with_size(self, rows: DataFrame, key_col: str) -> DataFrame:
        """Add the size of the file named in ``key_col`` as ``stored_bytes``; null if the file is missing."""
        return self._each_file(
            repartition_by_workload(rows, key_col),
            [key_col],
            "stored_bytes",
            LongType(),
            Files.size,
        )

    def with_fingerprint(
        self, rows: DataFrame, key_col: str, work_bytes: int = 0
    ) -> DataFrame:
        """Add the ``actual_bytes`` and ``actual_sha256`` of the file named in ``key_col``; null if it is missing."""
        hashed = self._each_file(
            repartition_by_workload(rows, work_bytes=work_bytes),
            [key_col],
            "_found",
            _CHECKSUM_SCHEMA,
            Files.fingerprint,
        )
        return hashed.select(*rows.columns, "_found.*")

    def copy_absent(
        self, source: "Folder", rows: DataFrame, key_col: str, work_bytes: int = 0
    ) -> DataFrame:
        """Like :meth:`store_absent`, but stream files of any size from ``source``. Drops rows with no source file."""
        source_uri = source.uri

        def copy_if_absent(files: Files, name: str) -> bool | None:
            return files.copy_absent(_open_files(source_uri), name)

        copied = self._each_file(
            repartition_by_workload(rows, work_bytes=work_bytes),
            [key_col],
            "created",
            BooleanType(),
            copy_if_absent,
        )
        return copied.where("created IS NOT NULL")

    def store_absent(self, rows: DataFrame, key_col: str) -> DataFrame:
        """Write each row's ``content`` unless its file exists, and flag new files in the ``created`` column.

        Writes are lazy: nothing is written until an action runs on the result.
        """

        def write_if_absent(files: Files, name: str, content: bytes) -> bool:
            is_missing = files.size(name) is None
            if is_missing:
                files.write(name, content)
            return is_missing

        return self._each_file(
            rows, [key_col, "content"], "created", BooleanType(), write_if_absent
        )

    def unstore(self, stored: DataFrame, key_col: str) -> int:
        """Roll back :meth:`store_absent` by deleting the files it created for these rows, and return their count."""
        return self._each_file(
            repartition_by_workload(stored.where("created"), key_col),
            [key_col],
            "gone",
            BooleanType(),
            Files.delete,
        ).count()

    def _each_file(
        self,
        rows: DataFrame,
        input_cols: list[str],
        output_col: str,
        dtype: DataType,
        func: Callable[..., Any],
    ) -> DataFrame:
        passthrough_fields = [field for field in rows.schema if field.name != "content"]
        transform = _make_file_transform(
            self.uri, input_cols, output_col, to_arrow_type(dtype), func
        )
        return rows.mapInArrow(
            transform, StructType([*passthrough_fields, StructField(output_col, dtype)])
        )
