-- uses: distinct_responses, prepare_content, canonical_spellings
SELECT r.student_id, r.activity_id, item_position, section_title, item_section_position,
       r.content_item_id, item AS content_item_name, milliseconds_used, is_scored,
       sorted AS response, item_status, item_score, coalesce(enrollment_id, 0) AS enrollment_id,
       template_id, template_name, timestamp_created, timestamp_completed, tutor_mode,
       activity_status, max_points, correct_answer
FROM distinct_responses r
JOIN (SELECT DISTINCT * FROM activities) a
  ON a.student_id = r.student_id AND a.activity_id = r.activity_id
 AND a.history_db_id IS NOT DISTINCT FROM r.history_db_id
JOIN prepare_content c ON c.content_item_id = r.content_item_id AND c.content_item_name = item
LEFT JOIN canonical_spellings ON spelling = raw_response
