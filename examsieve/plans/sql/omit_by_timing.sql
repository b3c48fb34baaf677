-- uses: distinct_responses
SELECT student_id, activity_id, item_position, content_item_id, milliseconds_used,
       CASE WHEN milliseconds_used <= 5000 THEN 'too_fast'
            WHEN milliseconds_used > 300000 THEN 'too_slow' END AS omit_reason,
       if(omit_reason IS NULL, raw_response, '0') AS response,
       if(omit_reason IS NULL, r.item_score, 0) AS item_score,
       if(omit_reason IS NULL, r.item_status, 'omitted') AS item_status,
       omit_reason IS NULL AND raw_response IS NOT NULL AS attempted,
       raw_response AS orig_response, r.item_score AS orig_score
FROM distinct_responses r
