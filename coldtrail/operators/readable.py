"""Decode archived records into forms that people and other tools can read without knowing the archive format."""

from pyspark.sql import DataFrame

from coldtrail.functions.display import base64_single_line, decode_utf8_lossy
from coldtrail.functions.records import source_offset, user_headers
from coldtrail.functions.sql import named_columns
from coldtrail.sources import manifests
from coldtrail.sources.archive import ARCHIVE_ORDER, Archive
from coldtrail.sources.avro import decode_values
from coldtrail.sources.tables import PARTITION, RECORD_KEYS

# Maps each column of the readings table to a SQL expression over the decoded Avro fields.
READING_COLUMNS = {
    "device_id": "deviceId",
    "site_id": "siteId",
    "event_time": "timestamp_micros(try_multiply(eventTime, 1000))",
    "seq": "seq",
    "active_power_w": "activePowerW",
    "reactive_power_var": "reactivePowerVar",
    "voltage_v": "voltageV",
    "frequency_hz": "frequencyHz",
    "state_of_charge_pct": "stateOfChargePct",
    "export_limit_w": "exportLimitW",
    "status": "status",
    "firmware_version": "firmwareVersion",
    "grid_zone": "gridZone",
    "payload_bytes": "bigint(octet_length(rawPayload))",
    "event_time_matches": "eventTime <=> timestamp_ms",
}


def decode_readings(archive: Archive, schemas: DataFrame) -> DataFrame:
    """Decode archived records into deduplicated, typed readings. Failures keep their ``decode_error`` and raw value.

    Decoding runs before the deduplication shuffle, so raw payloads are never shuffled.
    """
    columns = ["frame_no", "record_offset", "timestamp_ms", "record_value"]
    decoded_df = decode_values(
        archive.records(columns, [*PARTITION, "start_offset"]), schemas
    )
    rank = f"row_number() OVER (PARTITION BY {', '.join(RECORD_KEYS)} ORDER BY {', '.join(ARCHIVE_ORDER)})"
    return (
        decoded_df.select(
            *RECORD_KEYS,
            *ARCHIVE_ORDER,
            "schema_id",
            *named_columns(**READING_COLUMNS),
            "decode_error",
            "record_value",
        )
        .select("*", *named_columns(rank=rank))
        .where("rank = 1")
        .drop("rank", *ARCHIVE_ORDER)
    )


def choose_entries(archive: Archive, partition_no: int, timestamp_ms: int) -> DataFrame:
    """For each backup, select the partition's first entry whose bounds contain ``timestamp_ms``, or else its middle entry."""
    matching_entries = f"filter(entries, e -> {timestamp_ms} BETWEEN e.start_timestamp AND e.end_timestamp)"
    selected_entry = f"array(coalesce(get({matching_entries}, 0), entries[int(array_size(entries) div 2)]))"
    partitions = archive.partitions.where(
        f"partition_no = {partition_no} AND array_size(entries) > 0"
    )
    return manifests.entries(
        partitions.select(
            "backup_id", *PARTITION, *named_columns(entries=selected_entry)
        )
    )


def build_redacted_records(
    archive: Archive, entries: DataFrame, schemas: DataFrame, limit: int
) -> DataFrame:
    """Format the first ``limit`` records of each entry's object for display, replacing the raw payload with its size.

    ``reading`` contains all decoded fields, and is null if the value fails to decode.
    """
    frames = archive.records(keep=["backup_id"], entries=entries).where(
        f"frame_no <= {limit}"
    )
    decoded_df = decode_values(frames, schemas)
    redacted_payload = "'<' || octet_length(rawPayload) || ' bytes>'"
    fields = decoded_df.drop(
        *frames.columns, "schema_id", "decode_error", "rawPayload"
    ).columns
    header_formatter = f"h -> concat_ws('=', h.key, {base64_single_line('h.value')})"
    display_columns = named_columns(
        key_text=decode_utf8_lossy("record_key"),
        original_offset=source_offset(),
        user_headers=f"array_join(transform({user_headers()}, {header_formatter}), ',')",
        schema_id="if(decode_error IS NULL, schema_id, NULL)",
        device_id="deviceId",
        raw_payload=redacted_payload,
        reading=f"if(decode_error IS NULL, struct({', '.join(fields)}, {redacted_payload} AS rawPayload), NULL)",
    )
    return decoded_df.select(
        "backup_id", "frame_no", "record_offset", "timestamp_ms", *display_columns
    )
