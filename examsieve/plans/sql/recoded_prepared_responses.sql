-- uses: prepare_responses, disqualify_sittings, key_versions
WITH ranked AS (
    SELECT *,
           timestamp_created IS NOT NULL AND rank() OVER (
               PARTITION BY student_id, content_item_id
               ORDER BY timestamp_created NULLS LAST, activity_id, item_position NULLS LAST
           ) > 1 AS repeat_omitted
    FROM prepare_responses
    WHERE activity_id IN (SELECT activity_id FROM disqualify_sittings WHERE reason IS NULL)
),
judged AS (
    SELECT *,
           CASE WHEN content_item_id IN (SELECT content_item_id FROM key_versions WHERE is_superseded)
                     THEN 'old_key'
                WHEN repeat_omitted THEN 'repeat'
                WHEN milliseconds_used <= 5000 THEN 'too_fast' END AS omit_reason
    FROM ranked
)
SELECT j.* REPLACE (if(omit_reason IS NULL, j.response, '0') AS response,
                    if(omit_reason IS NULL, j.item_score, 0) AS item_score,
                    if(omit_reason IS NULL, j.item_status, 'omitted') AS item_status),
       omit_reason IS NULL AND j.response IS NOT NULL AS attempted,
       j.response AS orig_response, j.item_score AS orig_score
FROM judged j
