"""Parse manifests, start offsets and consumer group snapshots into flat tables."""

from pyspark.sql import DataFrame

from coldtrail.functions.sql import named_columns, string_literal
from coldtrail.functions.text import extract_number, parse_strict_json

KEY_PREFIX = "backups/"
MANIFEST_FILE = "manifest.json"
SNAPSHOT_FILE = "consumer-groups-snapshot.json"
ANCHOR_FILE = "manifest.sha256"
START_OFFSETS_FILE = "start-offsets.txt"

BACKUP_PARTITION_KEYS = ["backup_id", "partition_no"]
ENTRY_KEYS = [*BACKUP_PARTITION_KEYS, "start_offset"]

# start_offset comes first so that sorting entries puts them in archive order. start_timestamp and end_timestamp
# belong to the first and last record; only manifests written by this project have the true min and max timestamps.
_ENTRY_SCHEMA = """STRUCT<
    start_offset: BIGINT, end_offset: BIGINT, key: STRING, start_timestamp: BIGINT, end_timestamp: BIGINT,
    record_count: BIGINT, uncompressed_size: BIGINT, compressed_size: BIGINT, sha256: STRING,
    uploaded_at: BIGINT, min_timestamp: BIGINT, max_timestamp: BIGINT>"""
_RANGE_SCHEMA = "STRUCT<start_offset: BIGINT, end_offset: BIGINT, reason: STRING>"
MANIFEST_SCHEMA = f"""STRUCT<topics: ARRAY<STRUCT<
    name: STRING, original_partition_count: INT, configurations: MAP<STRING, STRING>,
    partitions: ARRAY<STRUCT<
        partition_id: INT, segments: ARRAY<{_ENTRY_SCHEMA}>,
        gaps: ARRAY<{_RANGE_SCHEMA}>, pruned: ARRAY<{_RANGE_SCHEMA}>>>>>>"""
SNAPSHOT_SCHEMA = "STRUCT<groups: ARRAY<STRUCT<group_id: STRING, offsets: MAP<STRING, MAP<STRING, BIGINT>>>>>"

_START_OFFSET_PATTERN = r"[^:]*:([0-9]+):([0-9]+)\s*"


def object_key(key: str) -> str:
    return (
        f"if(startswith({key}, '{KEY_PREFIX}'), {key}, concat('{KEY_PREFIX}', {key}))"
    )


def backup_file_key_expr(file_name: str) -> str:
    """Return a SQL expression for the key of a file in the root folder of each row's backup."""
    return f"concat('{KEY_PREFIX}', backup_id, '/{file_name}')"


def is_anchored(manifest_col: str = "manifest") -> str:
    return f"coalesce(sha2({manifest_col}, 256) = anchor_sha256, false)"


def listings(backups: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse each backup's manifest into a ``valid`` flag and the ``listing`` for the backup's topic (null if absent)."""
    output_cols = ["backup_id", "topic", *extra_cols]
    parsed = backups.select(
        *output_cols,
        *named_columns(parsed=parse_strict_json("manifest", MANIFEST_SCHEMA)),
    )
    topic_listing = "get(filter(parsed.topics, listed -> listed.name = topic), 0)"
    return parsed.select(
        *output_cols, *named_columns(valid="parsed IS NOT NULL", listing=topic_listing)
    )


def get_referenced_object_keys(backups: DataFrame) -> DataFrame:
    """Return the ``object_key`` of every entry across all topics of all manifests."""
    return (
        backups.select(
            *named_columns(parsed=parse_strict_json("manifest", MANIFEST_SCHEMA))
        )
        .selectExpr("inline(parsed.topics)")
        .selectExpr("inline(partitions)")
        .selectExpr("inline(segments)")
        .select(*named_columns(object_key=object_key("key")))
    )


def partitions(topic_listings: DataFrame) -> DataFrame:
    """Return one row per manifest partition, with its ``entries`` in archive order, ``gaps`` and ``pruned`` ranges."""
    return topic_listings.selectExpr(
        "backup_id", "topic", "inline(listing.partitions)"
    ).select(
        "backup_id",
        "topic",
        *named_columns(
            partition_no="partition_id",
            entries="sort_array(coalesce(segments, array()))",
            gaps="coalesce(gaps, array())",
            pruned="coalesce(pruned, array())",
        ),
    )


def entries(manifest_partitions: DataFrame) -> DataFrame:
    """Return one row per object referenced by a manifest."""
    exploded = manifest_partitions.selectExpr(
        "backup_id", "topic", "partition_no", "inline(entries)"
    )
    return exploded.select("*", *named_columns(object_key=object_key("key"))).drop(
        "key"
    )


def explode_recorded_ranges(
    manifest_partitions: DataFrame, range_col: str
) -> DataFrame:
    """Return one row per offset range in ``range_col``, which is either ``gaps`` or ``pruned``."""
    return manifest_partitions.selectExpr(
        *BACKUP_PARTITION_KEYS, f"inline({range_col})"
    )


def explode_topic_configs(topic_listings: DataFrame) -> DataFrame:
    return topic_listings.selectExpr(
        "backup_id", "explode(listing.configurations) AS (setting, captured_value)"
    )


def parse_start_offsets(backups: DataFrame) -> DataFrame:
    """Return each partition's requested start offset, taken from its last ``TOPIC:PARTITION:OFFSET`` line."""
    line_feed = string_literal("\n")
    lines = backups.selectExpr(
        "backup_id", f"posexplode(split(start_offsets, {line_feed})) AS (line_no, line)"
    )
    fields = named_columns(
        partition_no=extract_number("line", _START_OFFSET_PATTERN, 1, "INT"),
        requested_offset=extract_number("line", _START_OFFSET_PATTERN, 2),
    )
    return (
        lines.select("backup_id", "line_no", *fields)
        .dropna()
        .groupBy(*BACKUP_PARTITION_KEYS)
        .agg(*named_columns(requested_offset="max_by(requested_offset, line_no)"))
    )


def snapshot_offsets(backups: DataFrame) -> DataFrame:
    """Return the consumer group offsets that each backup recorded for its own topic."""
    return (
        backups.select(
            "backup_id",
            "topic",
            *named_columns(
                snapshot=parse_strict_json("group_snapshot", SNAPSHOT_SCHEMA)
            ),
        )
        .selectExpr("backup_id", "topic", "inline(snapshot.groups)")
        .selectExpr(
            "backup_id",
            "group_id",
            "explode(offsets[topic]) AS (number, snapshot_offset)",
        )
        .selectExpr(
            "backup_id",
            "group_id",
            "try_cast(number AS INT) AS partition_no",
            "snapshot_offset",
        )
        .dropna()
    )
