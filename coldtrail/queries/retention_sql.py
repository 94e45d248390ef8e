"""DuckDB SQL reference implementations of the queries in :mod:`coldtrail.queries.retention`, used in tests."""

from coldtrail.policy import DEFAULT_POLICY
from coldtrail.queries.source_sql import SEGMENT_CTES

_CUT = DEFAULT_POLICY.cut_ms
_MARGIN = DEFAULT_POLICY.margin_ms

_RETENTION_CTES = f"""{SEGMENT_CTES},
fates AS (
    SELECT *, coalesce(max_ts < {_CUT} AND (active OR next_base_offset <= high_offset), false) AS deletable,
        coalesce(max_ts < {_CUT + _MARGIN} AND (active OR next_base_offset <= high_offset), false) AS soon_deletable,
        bool_and(deletable) OVER oldest_first AS deleted, bool_and(soon_deletable) OVER oldest_first AS soon_deleted
    FROM segment_stats JOIN marks USING (topic, partition_no)
    WINDOW oldest_first AS (PARTITION BY topic, partition_no ORDER BY base_offset)),
prediction AS (
    SELECT topic, partition_no,
        coalesce(min(base_offset) FILTER (NOT deleted), max(high_offset)) AS predicted_log_start,
        bool_and(deleted) AS emptied, count(*) FILTER (deleted) AS deleted_segments,
        sum(if(deleted, log_bytes, 0))::BIGINT AS deleted_bytes,
        sum(if(deleted, records, 0))::BIGINT AS deleted_records, max(max_ts) FILTER (deleted) AS deleted_max_ts,
        count(*) FILTER (NOT deleted) AS kept_segments, sum(if(deleted, 0, log_bytes))::BIGINT AS kept_bytes,
        first(min_ts ORDER BY base_offset) FILTER (NOT deleted) AS first_kept_min_ts,
        first(max_ts ORDER BY base_offset) FILTER (NOT deleted) AS first_kept_max_ts,
        bool_and(deleted = soon_deleted) AS stable
    FROM fates GROUP BY ALL),
positions AS (
    SELECT group_id, topic, partition_no, committed_offset,
        count(*) FILTER (resume_error = 'OFFSET_OUT_OF_RANGE') > 0 AS met_error
    FROM (
        SELECT * FROM group_commits WHERE side = 'source'
        QUALIFY rank() OVER (
            PARTITION BY group_id, topic, partition_no ORDER BY committed_at DESC, committed_offset DESC) = 1)
    WHERE committed_offset >= 0 GROUP BY ALL)"""

SEGMENT_FATE = f"""WITH {_RETENTION_CTES}
SELECT topic, partition_no, base_offset, log_bytes, max_ts,
    CASE WHEN deleted THEN 'deleted' WHEN deletable THEN 'blocked' ELSE 'kept' END AS fate,
    coalesce(abs(max_ts - {_CUT}) <= {_MARGIN}, false) AS ambiguous,
    if(ambiguous, max_ts + {_MARGIN} - {_CUT}, NULL) AS wait_ms
FROM fates"""

RETENTION_PREDICTION = f"WITH {_RETENTION_CTES} SELECT * FROM prediction"

TOPIC_DRIFT = f"""WITH {SEGMENT_CTES},
items (stage, topic, partition_no, item, base_offset, amount) AS (
    SELECT stage, topic, partition_no, 'segment', base_offset, log_bytes FROM segments
    UNION ALL SELECT stage, topic, partition_no, 'low', -1, low_offset FROM stage_marks
    UNION ALL SELECT stage, topic, partition_no, 'high', -1, high_offset FROM stage_marks)
SELECT topic, partition_no, item, base_offset, b.amount AS baseline_value, g.amount AS gate_value,
    CASE WHEN b.amount IS NULL THEN 'added' WHEN g.amount IS NULL THEN 'removed' ELSE 'changed' END AS change_kind
FROM (FROM items WHERE stage = 'baseline') b
    FULL JOIN (FROM items WHERE stage = 'gate') g USING (topic, partition_no, item, base_offset)
WHERE b.amount IS DISTINCT FROM g.amount"""

CONSUMER_IMPACT = f"""WITH {_RETENTION_CTES}
SELECT group_id, topic, partition_no, committed_offset, predicted_log_start,
    (SELECT count(*) FROM records r
     WHERE r.topic = p.topic AND r.partition_no = p.partition_no
        AND record_offset >= committed_offset AND record_offset < predicted_log_start) AS records_lost,
    coalesce(list_contains([trim(item, ' ') FOR item IN string_split(acked_groups, ',')], group_id), false)
        AS acknowledged
FROM positions p JOIN prediction USING (topic, partition_no) LEFT JOIN topic_catalog USING (topic)
WHERE committed_offset < predicted_log_start"""

CONSUMER_OUT_OF_RANGE = f"""WITH {_RETENTION_CTES}
SELECT group_id, topic, count(*) AS positions, count(*) FILTER (committed_offset < low_offset) AS below,
    count(*) FILTER (met_error) AS errored,
    count(*) FILTER (committed_offset < low_offset AND NOT met_error) AS silent,
    count(*) FILTER (committed_offset >= low_offset AND met_error) AS spurious,
    sum(greatest(low_offset - committed_offset, 0))::BIGINT AS offsets_skipped,
    CASE WHEN below + errored = 0 THEN 'clean' WHEN silent + spurious = 0 THEN 'surfaced' ELSE 'mismatch' END AS outcome
FROM positions JOIN stage_marks USING (topic, partition_no) WHERE stage = 'after' GROUP BY group_id, topic"""
