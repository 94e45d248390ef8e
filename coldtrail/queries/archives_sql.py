"""DuckDB SQL reference implementations of the manifest queries in :mod:`coldtrail.queries.archives`, used in tests."""

MANIFEST_CTES = """
copies AS (
    SELECT *, 'working' AS bucket_name, manifest AS text FROM backup_sets
    UNION ALL SELECT *, 'sealed', sealed_manifest FROM backup_sets),
listings AS (
    SELECT backup_id, topic, bucket_name, unnest(json_extract(if(json_valid(text), text, NULL), '$.topics[*]')) AS body
    FROM copies),
listed AS (
    SELECT backup_id, bucket_name, unnest(json_extract(body, '$.partitions[*]')) AS part
    FROM listings WHERE (body ->> 'name') = topic),
all_entries AS (
    SELECT *, if(starts_with(key, 'backups/'), key, 'backups/' || key) AS object_key
    FROM (
        SELECT backup_id, bucket_name, (part ->> 'partition_id')::INT AS partition_no,
            unnest(from_json(part -> 'segments', '[{
                "key": "VARCHAR", "start_offset": "BIGINT", "end_offset": "BIGINT", "start_timestamp": "BIGINT",
                "end_timestamp": "BIGINT", "record_count": "BIGINT", "uncompressed_size": "BIGINT",
                "compressed_size": "BIGINT", "sha256": "VARCHAR", "uploaded_at": "BIGINT"}]'), recursive := true)
        FROM listed)),
entries AS (FROM all_entries WHERE bucket_name = 'working')"""

MANIFEST_LOAD = f"""WITH {MANIFEST_CTES}
SELECT backup_id, partition_no, start_offset, end_offset, object_key, start_timestamp, end_timestamp,
    record_count, uncompressed_size, compressed_size, sha256, uploaded_at
FROM entries"""

MANIFEST_ANCHOR_CHECK = f"""WITH {MANIFEST_CTES}
SELECT backup_id, bucket_name AS copy_name, sha256(text) AS manifest_sha256, strlen(text) AS manifest_bytes,
    CASE WHEN text IS NULL THEN 'no_manifest' WHEN anchor_sha256 IS NULL THEN 'no_anchor'
         WHEN sha256(text) = anchor_sha256 THEN 'intact' ELSE 'changed' END AS status
FROM copies"""

TOPIC_CONFIG_CHECK = f"""WITH {MANIFEST_CTES},
live (backup_id, setting, live_value, live_source) AS (
    SELECT backup_id, unnest(configs, recursive := true) FROM backup_sets JOIN topic_catalog USING (topic)),
captured (backup_id, setting, captured_value) AS (
    SELECT backup_id, unnest(map_entries((body -> 'configurations')::MAP(VARCHAR, VARCHAR)), recursive := true)
    FROM listings WHERE bucket_name = 'working' AND (body ->> 'name') = topic)
SELECT *, CASE WHEN live_value IS NOT DISTINCT FROM captured_value THEN 'same'
               WHEN captured_value IS NULL THEN 'not_captured'
               WHEN live_value IS NULL THEN 'only_captured' ELSE 'different' END AS status
FROM live FULL JOIN captured USING (backup_id, setting)"""

OBJECT_CHECKSUM_CHECK = f"""WITH {MANIFEST_CTES}
SELECT backup_id, bucket_name, object_key, octet_length(content) AS actual_bytes, sha256(content) AS actual_sha256,
    CASE WHEN content IS NULL THEN 'missing' WHEN compressed_size != actual_bytes THEN 'size_mismatch'
         WHEN coalesce(e.sha256, '') = '' THEN 'no_checksum'
         WHEN e.sha256 != actual_sha256 THEN 'sha_mismatch' ELSE 'ok' END AS status
FROM all_entries e LEFT JOIN store_objects USING (bucket_name, object_key)"""
