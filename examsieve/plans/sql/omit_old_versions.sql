-- uses: responses_in_sittings
WITH judged AS (
    SELECT *,
           CASE WHEN EXISTS (
                    FROM analyst_lists l
                    WHERE list_name = 'cutoff' AND r.timestamp_created < cutoff_date
                      AND if(l.content_item_name IS NULL, l.content_item_id = r.content_item_id,
                             lower(l.content_item_name) = r.item)
                ) THEN 'before_cutoff'
                WHEN content_item_id IN (
                    SELECT content_item_id FROM analyst_lists WHERE list_name = 'old_version'
                ) THEN 'listed_version' END AS omit_reason
    FROM responses_in_sittings r
)
SELECT student_id, activity_id, item_position, content_item_id, omit_reason,
       if(omit_reason IS NULL, raw_response, '0') AS response,
       if(omit_reason IS NULL, j.item_score, 0) AS item_score,
       if(omit_reason IS NULL, j.item_status, 'omitted') AS item_status,
       omit_reason IS NULL AND raw_response IS NOT NULL AS attempted,
       raw_response AS orig_response, j.item_score AS orig_score
FROM judged j
