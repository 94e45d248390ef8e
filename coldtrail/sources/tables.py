"""Input tables and their declared schemas."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RECORD_CONTENT_DDL = """
    timestamp_ms BIGINT, timestamp_type INT, record_key BINARY, record_value BINARY,
    headers ARRAY<STRUCT<key: STRING, value: BINARY>>"""

SCHEMAS = {
    "log_records": f"topic STRING, partition_no INT, record_offset BIGINT, {RECORD_CONTENT_DDL}",
    "topic_catalog": """
        topic STRING, partition_count INT, configs ARRAY<STRUCT<name: STRING, value: STRING, source: STRING>>,
        object_max_bytes BIGINT, acked_groups STRING""",
    "partition_marks": "topic STRING, partition_no INT, stage STRING, low_offset BIGINT, high_offset BIGINT",
    "broker_files": "file_path STRING, stage STRING, size_bytes BIGINT, content BINARY",
    "backup_sets": """
        backup_id STRING, topic STRING, run_id BIGINT, segment_max_bytes BIGINT, elapsed_seconds DOUBLE,
        since_ms BIGINT, start_offsets STRING, manifest STRING, sealed_manifest STRING, anchor_sha256 STRING,
        group_snapshot STRING""",
    "store_objects": "object_key STRING, bucket_name STRING, lock_mode STRING, content BINARY",
    "restore_runs": """
        restore_id BIGINT, backup_id STRING, topic STRING, target_topic STRING, window_start_ms BIGINT,
        window_end_ms BIGINT, exact_from DATE, exact_to DATE, group_id STRING, elapsed_seconds DOUBLE""",
    "restored_records": f"restore_id BIGINT, partition_no INT, target_offset BIGINT, {RECORD_CONTENT_DDL}",
    "group_commits": """
        group_id STRING, side STRING, topic STRING, partition_no INT, committed_offset BIGINT,
        committed_at TIMESTAMP, resume_error STRING""",
    "registry_schemas": """
        schema_id BIGINT, registry STRING, schema_type STRING, schema_text STRING,
        subjects ARRAY<STRUCT<subject: STRING, version: INT>>,
        refs ARRAY<STRUCT<name: STRING, subject: STRING, version: INT>>""",
    "evidence_files": "run_id BIGINT, file_path STRING, content STRING",
    "price_pages": "region_name STRING, page_no INT, body STRING",
    "log_dir_reports": "run_id BIGINT, stage STRING, content STRING",
}

PARTITION = ["topic", "partition_no"]
RECORD_KEYS = [*PARTITION, "record_offset"]
RESTORED_PARTITION_KEYS = ["restore_id", "partition_no"]


def check_schema(actual: StructType, table: str) -> None:
    """Raise if a declared column is missing or has the wrong type. An explicit-schema read would return nulls."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in StructType.fromDDL(SCHEMAS[table])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"{table}: " + "; ".join(mismatches))


class Tables:
    """Exposes the tables in :data:`SCHEMAS` as attributes, each loaded lazily on first access.

    Use ``Tables(spark, spark.table)`` to read from a catalog, or :meth:`in_folder` to read from Parquet files.
    """

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = open_table

    @classmethod
    def in_folder(
        cls, spark: SparkSession, data_dir: str, checked: bool = False
    ) -> "Tables":
        """Read tables from ``data_dir/NAME.parquet``, validating each stored schema first if ``checked`` is set."""

        def open_table(name: str) -> DataFrame:
            path = f"{data_dir}/{name}.parquet"
            if checked:
                check_schema(spark.read.parquet(path).schema, name)
            return spark.read.schema(SCHEMAS[name]).parquet(path)

        return cls(spark, open_table)

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with some tables overridden, for example by a Kafka scan or a folder of files."""
        return Tables(
            self.spark,
            lambda name: overrides[name] if name in overrides else getattr(self, name),
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        setattr(self, name, self._open_table(name))
        return getattr(self, name)
