"""DuckDB SQL reference implementations of selected queries in :mod:`coldtrail.queries.backups`, used in tests."""

from coldtrail.policy import DEFAULT_POLICY
from coldtrail.queries.archives_sql import MANIFEST_CTES

ARCHIVE_PRUNE_BY_AGE = f"""WITH {MANIFEST_CTES}
SELECT backup_id, partition_no, start_offset, end_offset, coalesce(uploaded_at, end_timestamp) AS age_ts,
    if(uploaded_at IS NULL, 'record', 'upload') AS age_basis,
    CASE WHEN age_ts >= {DEFAULT_POLICY.days_ago(30)} THEN 'kept_young'
         WHEN start_offset = max(start_offset) OVER (PARTITION BY backup_id, partition_no) THEN 'kept_newest'
         ELSE 'pruned' END AS fate,
    coalesce(compressed_size, 0) AS compressed_bytes
FROM entries"""

ARCHIVE_PRUNE_BY_SIZE = f"""WITH {MANIFEST_CTES},
pruned AS (
    SELECT *, coalesce(compressed_size, 0) AS size, sum(size) OVER (PARTITION BY backup_id) AS total
    FROM entries
    QUALIFY total + size - sum(size) OVER (
        PARTITION BY backup_id ORDER BY coalesce(uploaded_at, end_timestamp), partition_no, start_offset) > total // 2),
marked AS (
    SELECT *, total - sum(size) OVER (PARTITION BY backup_id) AS remaining,
        start_offset - 1 IS DISTINCT FROM lag(end_offset) OVER (
            PARTITION BY backup_id, partition_no ORDER BY start_offset) AS opens
    FROM pruned)
SELECT backup_id, partition_no, min(start_offset) AS start_offset, arg_max(end_offset, start_offset) AS end_offset,
    count(*) AS objects, sum(size)::BIGINT AS pruned_bytes, (total // 2)::BIGINT AS cap_bytes,
    remaining::BIGINT AS bytes_after
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY backup_id, partition_no ORDER BY start_offset) AS run FROM marked)
GROUP BY backup_id, partition_no, run, total, remaining"""

SEAL_LOCK_CHECK = f"""WITH {MANIFEST_CTES},
in_folder AS (
    SELECT backup_id, object_key, octet_length(content) AS size,
        lock_mode IS NOT DISTINCT FROM '{DEFAULT_POLICY.lock_mode}' AS is_locked
    FROM backup_sets JOIN store_objects ON starts_with(object_key, 'backups/' || backup_id || '/')
    WHERE bucket_name = 'sealed'),
stored AS (
    SELECT backup_id, count(object_key) AS objects, count(*) FILTER (is_locked) AS locked,
        coalesce(sum(size) FILTER (NOT is_locked), 0)::BIGINT AS exposed_bytes
    FROM backup_sets LEFT JOIN in_folder USING (backup_id) GROUP BY ALL),
named AS (
    SELECT backup_id, count(*) FILTER (is_locked IS NULL) AS missing,
        sum(record_count) FILTER (is_locked IS NOT TRUE) AS exposed
    FROM all_entries LEFT JOIN in_folder USING (backup_id, object_key) WHERE bucket_name = 'sealed' GROUP BY ALL)
SELECT stored.*, coalesce(missing, 0) AS missing_objects, coalesce(exposed, 0)::BIGINT AS exposed_records,
    objects > 0 AND locked = objects AS all_locked
FROM stored LEFT JOIN named USING (backup_id)"""
