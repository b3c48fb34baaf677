-- uses: distinct_responses, rebuild_responses
WITH flagged AS (
    SELECT *, EXISTS (
        FROM content_info c
        WHERE lower(c.content_item_name) = r.item AND interaction_tag ILIKE '%rationale%'
    ) AS rescored
    FROM distinct_responses r
),
logged AS (
    SELECT DISTINCT student_id, activity_id, item_position, content_item_id,
           lower(content_item_name) AS item, item_status, item_score
    FROM rebuild_responses
)
SELECT *, item_score AS extract_score FROM flagged WHERE NOT rescored
UNION ALL
SELECT r.* REPLACE (l.item_score AS item_score), r.item_score
FROM flagged r
JOIN logged l
  ON l.student_id = r.student_id AND l.activity_id = r.activity_id AND l.item = r.item
 AND l.item_position IS NOT DISTINCT FROM r.item_position
 AND l.content_item_id IS NOT DISTINCT FROM r.content_item_id
 AND l.item_status IS NOT DISTINCT FROM r.item_status
WHERE rescored
