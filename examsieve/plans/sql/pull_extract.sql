-- uses: rebuild_responses, select_cohort
SELECT student_id, activity_id, 'platform' AS source_system, '200' AS history_db_id, item_position,
       nullif(section_title, '') AS section_title, item_position AS item_section_position,
       content_item_id, nullif(content_item_name, '') AS content_item_name,
       nullif(interaction_type, '') AS interaction_type, milliseconds_used, is_scored,
       scored_response, nullif(raw_response, '') AS raw_response, item_status, field_test,
       item_score, item_submitted_timestamp, is_reviewed, milliseconds_review_total,
       milliseconds_review_explanation
FROM rebuild_responses
WHERE activity_id IN (SELECT activity_id FROM select_cohort)
