"""Export archived data to open formats, using only the archive and the schemas."""

from pyspark.sql import DataFrame

from coldtrail.functions.display import format_message
from coldtrail.operators import readable
from coldtrail.operators.gates import evaluate_gates, verdicts
from coldtrail.operators.object_checks import HEADER_COLUMNS
from coldtrail.plans.outputs import record_gates
from coldtrail.sources.archive import Archive
from coldtrail.sources.folder import Folder
from coldtrail.sources.object_format import READABLE
from coldtrail.sources.tables import RECORD_KEYS
from coldtrail.sources.versions import VersionedStore
from coldtrail.workspace import materialize, run_concurrently

DEFAULT_EXPORT_LIMIT = 20


def load_readings(archive: Archive, schemas: DataFrame, out: Folder) -> None:
    """Upsert every archived record into ``out``, as a typed reading or as a quarantined value.

    Both are stored in one table, so a record that decodes on a later run is automatically removed from quarantine.
    """
    VersionedStore(out).upsert(
        "records", readable.decode_readings(archive, schemas), RECORD_KEYS
    )


def read_readings_table(out: Folder) -> DataFrame:
    records = VersionedStore(out).read_by_key("records", RECORD_KEYS)
    return records.where("decode_error IS NULL").drop("decode_error", "record_value")


def read_quarantined_values(out: Folder) -> DataFrame:
    records = VersionedStore(out).read_by_key("records", RECORD_KEYS)
    return records.where("decode_error IS NOT NULL").select(
        *RECORD_KEYS, "schema_id", "decode_error", "record_value"
    )


def _write_export_summary(
    archive: Archive, selected_entries: DataFrame, version: Folder
) -> None:
    object_stats = archive.per_object(
        [*HEADER_COLUMNS, "frame_no", "record_offset"],
        entries=selected_entries,
        first_offset="min_by(record_offset, frame_no)",
        last_offset="max_by(record_offset, frame_no)",
    )
    summary_columns = [
        "object_key",
        "status",
        *HEADER_COLUMNS,
        "records",
        "first_offset",
        "last_offset",
    ]
    evidence = evaluate_gates(
        version.write("summary", object_stats.select("backup_id", *summary_columns)),
        "backup_id",
        format_message(
            "%s is %s: its header says %s records, %s..%s, and it holds %s, %s..%s",
            *summary_columns,
        ),
        readable=f"""status = '{READABLE}' AND records = header_records
                     AND first_offset = header_first_offset AND last_offset = header_last_offset""",
    )
    gate_results = verdicts(
        archive.backups.select("backup_id"),
        "backup_id",
        ["readable"],
        [evidence],
        ["readable"],
    )
    record_gates(version, gate_results, "backup_id", "readable_archive")


def export_readable(
    archive: Archive,
    schemas: DataFrame,
    out: Folder,
    timestamp_ms: int,
    partition_no: int = 0,
    limit: int = DEFAULT_EXPORT_LIMIT,
) -> DataFrame:
    """Write the first ``limit`` records of one object per backup as redacted JSON Lines, and read them back."""
    selected_entries = materialize(
        readable.choose_entries(archive, partition_no, timestamp_ms)
    )
    records = readable.build_redacted_records(archive, selected_entries, schemas, limit)
    with VersionedStore(out).publish() as version:
        records_uri = (version / "records").uri
        run_concurrently(
            out.spark,
            lambda: records.write.json(records_uri, ignoreNullFields=False),
            lambda: _write_export_summary(archive, selected_entries, version),
        )
    return out.spark.read.schema(records.schema).json(records_uri)
