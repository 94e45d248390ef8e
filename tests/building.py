"""Build small input tables from Python rows."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldtrail.sources.tables import SCHEMAS
from tests.model.formats import (
    Record,
    frame,
    encode_archive_object,
    sha256_hex,
    with_bookkeeping,
)


def make_arrow_table(table_or_ddl: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples, filling missing columns with nulls."""
    schema = to_arrow_schema(
        StructType.fromDDL(SCHEMAS.get(table_or_ddl, table_or_ddl))
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def write_tables(folder: Path, **tables) -> Path:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def record(
    offset: int, ts: int = 0, key=b"k", value=b"v", headers=(), partition: int = 0
) -> Record:
    return Record(partition, offset, ts, key, value, tuple(headers))


def make_log_row(topic_or_restore_id: str | int, log_record: Record) -> tuple:
    """Build a ``log_records`` row for a topic, or a ``restored_records`` row for a restore ID."""
    headers = list(log_record.headers) or [None, []][log_record.offset % 2]
    return (
        topic_or_restore_id,
        log_record.partition,
        log_record.offset,
        log_record.ts,
        log_record.ts_type,
        log_record.key,
        log_record.value,
        headers,
    )


def make_manifest_entry(key: str, records: list[Record], content: bytes) -> dict:
    return {
        "key": key,
        "start_offset": records[0].offset,
        "end_offset": records[-1].offset,
        "start_timestamp": records[0].ts,
        "end_timestamp": records[-1].ts,
        "record_count": len(records),
        "uncompressed_size": sum(len(frame(r)) for r in records),
        "compressed_size": len(content),
        "sha256": sha256_hex(content),
    }


def make_backup_rows(
    topic: str, batches: list[list[Record]], sealed: bool = True
) -> dict[str, list]:
    """Build the ``backup_sets`` and ``store_objects`` rows for a valid main backup of partition 0."""
    contents = {
        f"backups/{topic}/{batch[0].offset}": encode_archive_object(
            list(map(with_bookkeeping, batch))
        )
        for batch in batches
    }
    entries = [
        make_manifest_entry(key, batch, content)
        for batch, (key, content) in zip(batches, contents.items())
    ]
    manifest = json.dumps(
        {
            "topics": [
                {
                    "name": topic,
                    "partitions": [{"partition_id": 0, "segments": entries}],
                }
            ]
        }
    )
    backup = {
        "backup_id": topic,
        "topic": topic,
        "manifest": manifest,
        "anchor_sha256": sha256_hex(manifest),
    }
    buckets = [("working", None), ("sealed", "COMPLIANCE")][: 1 + sealed]
    return {
        "backup_sets": [
            backup
            | {
                "sealed_manifest": manifest if sealed else None,
                "group_snapshot": '{"groups":[]}',
            }
        ],
        "store_objects": [
            (key, *bucket, content)
            for key, content in contents.items()
            for bucket in buckets
        ],
    }
