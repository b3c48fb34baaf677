-- uses: rescored_responses, listed_items
-- Rescored rows keep their delivered score as well, so rescoring cannot turn two rows into copies.
WITH responses AS (
    SELECT * EXCLUDE (item)
    FROM rescored_responses
    WHERE raw_response IS NOT NULL AND item_section_position IS NOT NULL
),
listed AS (
    FROM ({{clean_responses}})
    WHERE content_item_name IN (SELECT content_item_name FROM listed_items)
       OR NOT EXISTS (FROM listed_items)
),
reported AS (
    SELECT count(DISTINCT activity_id) AS sittings, count(DISTINCT student_id) AS students,
           count(DISTINCT content_item_name) AS items, coalesce(sum(item_score), 0) AS score
    FROM listed
    WHERE NOT repeat_omitted
)
SELECT 'clean_responses' AS table_name, count(*) AS row_count,
       coalesce(sum(item_score), 0) AS score_sum
FROM listed
UNION ALL SELECT 'cleaning_funnel', 17, NULL
UNION ALL SELECT 'reject_ledger', count(*), NULL FROM ({{reject_ledger}})
UNION ALL SELECT 'activity_summary', sittings, score FROM reported
UNION ALL SELECT 'student_summary', students, score FROM reported
UNION ALL SELECT 'item_statistics', items, score FROM reported
UNION ALL SELECT unnest(['score', 'response', 'milliseconds']), students, NULL FROM reported
