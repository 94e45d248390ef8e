"""DuckDB SQL reference implementations of queries in :mod:`coldtrail.queries.restores`, used in tests."""

from coldtrail.functions.records import ORIGINAL_OFFSET

GROUP_RESET_CHECK = f"""
WITH marked AS (
    SELECT DISTINCT restore_id, partition_no, target_offset AS place,
        hex([h.value FOR h IN headers IF h.key = '{ORIGINAL_OFFSET}'][-1]) AS digits
    FROM restored_records),
restored AS (
    SELECT *,
        if(length(digits) = 16,
            TRY_CAST('0x' || array_to_string([substr(digits, n, 2) FOR n IN range(15, 0, -2)], '') AS UBIGINT),
            NULL)::HUGEINT AS bits,
        bits - (bits >> 63 << 64) AS found_offset
    FROM marked),
snapshots AS (
    SELECT backup_id, topic, unnest(from_json(
        if(json_valid(group_snapshot), group_snapshot, NULL),
        '{{"groups": [{{"group_id": "VARCHAR", "offsets": "MAP(VARCHAR, MAP(VARCHAR, BIGINT))"}}]}}').groups) AS noted
    FROM backup_sets),
stopped AS (
    SELECT DISTINCT restore_id, s.group_id, target_topic, TRY_CAST(item.key AS INTEGER) AS partition_no,
        item.value AS source_offset
    FROM (SELECT backup_id, noted.group_id, unnest(map_entries(noted.offsets[topic])) AS item FROM snapshots) s
        JOIN restore_runs r USING (backup_id)
    WHERE r.group_id IS NOT NULL AND s.group_id IS NOT NULL AND partition_no IS NOT NULL AND source_offset >= 0),
positions AS (
    SELECT group_id, topic AS target_topic, partition_no,
        first(committed_offset ORDER BY committed_at DESC, committed_offset DESC) AS latest
    FROM group_commits WHERE side = 'target' GROUP BY ALL),
planned AS (
    SELECT restore_id, group_id, target_topic, partition_no, source_offset,
        if(latest >= 0, latest, NULL) AS committed_offset, coalesce(max(place) + 1, 0) AS target_end,
        coalesce(min(place) FILTER (found_offset >= source_offset), max(place) + 1, 0) AS target_offset,
        arg_min(found_offset, place) FILTER (found_offset >= source_offset) AS next_unread
    FROM stopped LEFT JOIN positions USING (group_id, target_topic, partition_no)
        LEFT JOIN restored USING (restore_id, partition_no)
    GROUP BY ALL)
SELECT restore_id, group_id, target_topic, partition_no, source_offset, committed_offset, target_offset,
    CASE WHEN next_unread IS NULL THEN 'end' WHEN next_unread = source_offset THEN 'exact' ELSE 'next' END
        AS match_kind,
    CASE WHEN committed_offset IS NULL THEN 'not_reset' WHEN committed_offset = target_offset THEN 'applied'
         WHEN committed_offset > target_end THEN 'out_of_range'
         WHEN committed_offset > target_offset THEN 'ahead' ELSE 'behind' END AS outcome,
    count(*) FILTER (place >= target_offset AND place < committed_offset) AS records_skipped,
    count(*) FILTER (place >= committed_offset AND place < target_offset) AS records_reread
FROM planned LEFT JOIN restored USING (restore_id, partition_no)
GROUP BY ALL"""
