-- uses: distinct_responses
SELECT student_id, activity_id, item_position, content_item_id, item AS content_item_name,
       item_status, item_score
FROM distinct_responses r
WHERE content_item_id IS DISTINCT FROM -1 AND is_scored = 1
  AND NOT EXISTS (
      FROM analyst_lists l WHERE list_name = 'field_test' AND lower(l.content_item_name) = r.item
  )
