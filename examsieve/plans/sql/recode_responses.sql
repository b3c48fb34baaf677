-- uses: recoded_prepared_responses
SELECT student_id, activity_id, item_position, content_item_id, content_item_name, response,
       item_score, item_status, attempted, repeat_omitted, omit_reason, orig_response, orig_score
FROM recoded_prepared_responses
