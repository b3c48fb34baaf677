-- uses: rescored_responses
SELECT student_id, activity_id, item_position, content_item_id, item AS content_item_name,
       item_status, extract_score, item_score, rescored
FROM rescored_responses
