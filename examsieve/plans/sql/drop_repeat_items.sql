-- uses: responses_in_sittings
SELECT student_id, activity_id, item_position, content_item_id, timestamp_created, item_status,
       item_score
FROM responses_in_sittings
QUALIFY timestamp_created IS NULL OR content_item_id IS NULL OR rank() OVER (
    PARTITION BY student_id, content_item_id
    ORDER BY timestamp_created NULLS LAST, activity_id, item_position NULLS LAST
) = 1
