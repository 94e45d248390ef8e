"""DuckDB SQL reference implementations of the queries in :mod:`coldtrail.queries.source`.

These favor readability over scalability. The tests compare each query's result with that of the SQL constant of
the same name.
"""

from coldtrail.policy import DEFAULT_POLICY

_NOW = DEFAULT_POLICY.now_ms
_PAD = DEFAULT_POLICY.lateness_ms


def _big_endian_sql(number: str, size: int) -> str:
    return f"unhex(right(lpad(hex(({number})::BIGINT), 16, '0'), {2 * size}))"


def _length_prefixed_sql(data: str) -> str:
    return f"{_big_endian_sql(f'coalesce(octet_length({data}), -1)', 4)} || coalesce({data}, ''::BLOB)"


LOG_CTES = """
records AS (
    SELECT *,
        DATE '1970-01-01' + floor(timestamp_ms / 86400000)::INT AS day,
        coalesce(octet_length(record_key), 0) + coalesce(octet_length(record_value), 0) AS size,
        CASE WHEN octet_length(record_value) >= 5 AND hex(record_value)[:2] = '00'
             THEN ('0x' || hex(record_value)[3:10])::BIGINT END AS schema_id,
        lag(record_offset) OVER in_order AS previous_offset,
        lag(timestamp_ms) OVER in_order AS previous_ts,
        max(timestamp_ms) OVER in_order - timestamp_ms AS lateness
    FROM (SELECT DISTINCT ON (topic, partition_no, record_offset) * FROM log_records)
    WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY record_offset)),
stage_marks AS (
    SELECT stage, topic, partition_no, max(low_offset) AS low_offset, max(high_offset) AS high_offset
    FROM partition_marks GROUP BY ALL),
marks AS (SELECT * EXCLUDE (stage) FROM stage_marks WHERE stage = 'baseline')"""

_CANONICAL_CTES = f"""{LOG_CTES},
with_user_headers AS (
    SELECT *, [h FOR h IN coalesce(headers, [])
               IF h.key NOT IN ('x-original-offset', 'x-original-timestamp', 'x-source-partition', 'x-source-cluster')
              ] AS own
    FROM records),
canonical AS (
    SELECT *,
        {_big_endian_sql("partition_no", 4)} || {_big_endian_sql("record_offset", 8)} || {_big_endian_sql("timestamp_ms", 8)}
        || {_length_prefixed_sql("record_key")} || {_length_prefixed_sql("record_value")} || {_big_endian_sql("len(own)", 4)}
        || unhex(coalesce(array_to_string(
               [hex({_length_prefixed_sql("encode(h.key)")} || {_length_prefixed_sql("h.value")}) FOR h IN own], ''), '')) AS content
    FROM with_user_headers)"""

SEGMENT_CTES = rf"""{LOG_CTES},
files AS (
    SELECT *, unnest(regexp_extract(file_path, '^([^/]+)-(\d+)/(\d{{20}})\.(\w+)$', ['topic', 'p', 'base', 'kind']))
    FROM broker_files),
indexes AS (
    SELECT stage, topic, p, base,
        [item FOR item IN regexp_extract_all(hex(content), '.{{24}}') IF item != repeat('0', 24)][-1][:16] AS digits
    FROM files WHERE kind = 'timeindex'),
segments AS (
    SELECT stage, topic, p::INT AS partition_no, base::BIGINT AS base_offset, size_bytes AS log_bytes,
        lead(base_offset) OVER (PARTITION BY stage, topic, p ORDER BY base) AS next_base_offset,
        next_base_offset IS NULL AS active,
        unhex(digits)::BIT::BIGINT AS index_max_ts
    FROM files LEFT JOIN indexes USING (stage, topic, p, base) WHERE kind = 'log'),
spans AS (
    SELECT *, base_offset = min(base_offset) OVER (PARTITION BY topic, partition_no) AS is_first
    FROM segments WHERE stage = 'baseline'),
segment_stats AS (
    SELECT s.*, count(record_offset) AS records, min(record_offset) AS first_offset,
        max(record_offset) AS last_offset, min(timestamp_ms) AS min_ts, max(timestamp_ms) AS max_ts
    FROM spans s LEFT JOIN records r ON r.topic = s.topic AND r.partition_no = s.partition_no
        AND record_offset >= if(is_first, 0, base_offset) AND coalesce(record_offset < next_base_offset, true)
    GROUP BY ALL)"""

SOURCE_BASELINE = f"""WITH {_CANONICAL_CTES}
SELECT topic, partition_no, day, count(*) AS records, min(timestamp_ms) AS min_ts, max(timestamp_ms) AS max_ts,
    min(record_offset) AS first_offset, max(record_offset) AS last_offset,
    sha256(unhex(string_agg(hex(content), '' ORDER BY record_offset))) AS digest
FROM canonical GROUP BY ALL"""

CHUNKED_DIGEST = f"""WITH {_CANONICAL_CTES},
chunks AS (
    SELECT topic, partition_no, day, record_offset // 65536 AS chunk, count(*) AS leaves,
        sha256(unhex(string_agg(sha256(content), '' ORDER BY record_offset))) AS digest
    FROM canonical GROUP BY ALL)
SELECT topic, partition_no, day, sum(leaves)::BIGINT AS records, count(*) AS chunks,
    sha256(unhex(string_agg(digest, '' ORDER BY chunk))) AS tree_digest
FROM chunks GROUP BY ALL"""

BOUNDED_LOG_SCAN = f"""WITH {LOG_CTES},
deliveries AS (SELECT topic, partition_no, record_offset, count(*) AS copies FROM log_records GROUP BY ALL),
marked AS (
    SELECT *, record_offset >= low_offset AND record_offset < high_offset AS in_range
    FROM marks LEFT JOIN (records JOIN deliveries USING (topic, partition_no, record_offset))
        USING (topic, partition_no))
SELECT topic, partition_no, low_offset, high_offset, count(*) FILTER (in_range) AS records,
    sum(if(in_range, copies - 1, 0))::BIGINT AS redelivered, count(*) FILTER (NOT in_range) AS outside_range,
    max(record_offset) FILTER (in_range) AS last_offset, sum(if(in_range, size, 0))::BIGINT AS data_bytes,
    high_offset > low_offset AND count(*) FILTER (record_offset >= high_offset - 1) = 0 AS stalled
FROM marked GROUP BY topic, partition_no, low_offset, high_offset"""

PARTITION_PROFILE = f"""WITH {LOG_CTES}
SELECT topic, partition_no, count(*) AS records,
    count(*) FILTER (record_offset != previous_offset + 1) AS offset_gaps,
    count(*) FILTER (lateness > 0) AS backwards_steps, count(*) FILTER (timestamp_type != 0) AS non_create_time,
    count(*) FILTER (schema_id IS NULL) AS bad_magic, min(timestamp_ms) AS min_ts, max(timestamp_ms) AS max_ts,
    count(*) FILTER (timestamp_ms > {_NOW}) AS future_records,
    coalesce(array_to_string(list_sort(list_distinct(list(schema_id))), ','), '') AS schema_ids
FROM records GROUP BY ALL"""

OFFSET_GAPS = f"""WITH {LOG_CTES},
ends AS (
    SELECT marks.*, min(record_offset) AS first_offset, arg_min(timestamp_ms, record_offset) AS first_ts,
        max(record_offset) AS last_offset, arg_max(timestamp_ms, record_offset) AS last_ts
    FROM marks LEFT JOIN records USING (topic, partition_no) GROUP BY ALL),
gaps (topic, partition_no, gap_start, gap_end, kind, before_ts, after_ts) AS (
    SELECT topic, partition_no, previous_offset + 1, record_offset - 1, 'inner', previous_ts, timestamp_ms FROM records
    UNION ALL SELECT topic, partition_no, low_offset, first_offset - 1, 'head', NULL, first_ts FROM ends
    UNION ALL SELECT topic, partition_no, last_offset + 1, high_offset - 1, 'tail', last_ts, NULL FROM ends
    UNION ALL SELECT topic, partition_no, low_offset, high_offset - 1, 'all', NULL, NULL FROM ends
              WHERE first_offset IS NULL)
SELECT topic, partition_no, gap_start, gap_end, gap_end - gap_start + 1 AS missing, kind, before_ts, after_ts
FROM gaps WHERE gap_start <= gap_end"""

LATE_ARRIVAL_PROFILE = f"""WITH {LOG_CTES}
SELECT topic, partition_no, count(*) AS records, count(*) FILTER (lateness > 0) AS late_records,
    count(*) FILTER (lateness > {_PAD}) AS beyond_pad, max(lateness) AS max_lateness_ms,
    (max(lateness) + 3599999) // 3600000 AS pad_hours,
    first(record_offset ORDER BY lateness DESC, record_offset) FILTER (lateness > 0) AS worst_offset,
    count(*) FILTER (lateness = 0 AND 0 IN (timestamp_ms % 86400000, (timestamp_ms + 1) % 86400000))
        AS boundary_records,
    coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
FROM records GROUP BY ALL"""

OFFSETS_FOR_TIME = f"""WITH {LOG_CTES},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY topic, partition_no ORDER BY record_offset DESC) AS following,
        unnest([30, 60, 90, 180]) AS days_back
    FROM records)
SELECT topic, partition_no, days_back, min(record_offset) AS start_offset,
    arg_min(timestamp_ms, record_offset) AS start_ts, max(following) AS records_from
FROM counted WHERE timestamp_ms >= {_NOW} - days_back * 86400000::BIGINT GROUP BY ALL"""

BROKER_SEGMENT_INVENTORY = f"WITH {SEGMENT_CTES} SELECT * FROM segments"

BROKER_SEGMENT_STATS = f"""WITH {SEGMENT_CTES}
SELECT topic, partition_no, base_offset, log_bytes, active, records, first_offset, last_offset, min_ts, max_ts,
    index_max_ts, index_max_ts IS NOT DISTINCT FROM max_ts AS index_matches
FROM segment_stats"""
