-- uses: distinct_responses
SELECT student_id, activity_id, item_position, content_item_id, item_status,
       raw_response AS response, item_score
FROM distinct_responses
WHERE (item_status = 'responded' AND (raw_response IS NULL OR item_score IS NULL))
   OR (item_status = 'not-reached' AND (raw_response IS NOT NULL OR item_score IS NOT NULL))
   OR (item_status = 'omitted' AND (raw_response IS NOT NULL OR item_score = 1))
