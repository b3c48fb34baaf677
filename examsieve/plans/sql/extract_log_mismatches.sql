-- uses: rebuild_responses
WITH slots AS (
    SELECT side, activity_id, item_position, content_item_id,
           list_sort(list(DISTINCT coalesce('=' || item_status, 'none'))) AS statuses,
           list_sort(list(DISTINCT coalesce(item_score::VARCHAR, 'none'))) AS scores,
           list_sort(list(DISTINCT coalesce(milliseconds_used::VARCHAR, 'none'))) AS times
    FROM (
        SELECT 'extract' AS side, * FROM responses
        UNION ALL BY NAME
        SELECT 'log' AS side, * FROM rebuild_responses
    )
    WHERE activity_id IS NOT NULL AND item_position IS NOT NULL AND content_item_id IS NOT NULL
    GROUP BY side, activity_id, item_position, content_item_id
    QUALIFY count(DISTINCT side) OVER (PARTITION BY activity_id) = 2
),
compared AS (
    SELECT activity_id, item_position, content_item_id, unnest([
               CASE WHEN l.side IS NULL THEN 'only_extract' END,
               CASE WHEN e.side IS NULL THEN 'only_log' END,
               CASE WHEN e.statuses <> l.statuses THEN 'status' END,
               CASE WHEN e.scores <> l.scores THEN 'score' END,
               CASE WHEN e.times <> l.times THEN 'time' END
           ]) AS kind
    FROM (FROM slots WHERE side = 'extract') e
    FULL JOIN (FROM slots WHERE side = 'log') l USING (activity_id, item_position, content_item_id)
)
SELECT * FROM compared WHERE kind IS NOT NULL
