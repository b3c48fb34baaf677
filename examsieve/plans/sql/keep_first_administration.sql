-- uses: responses_in_sittings
SELECT student_id, activity_id, template_name, timestamp_created, item_position, content_item_id,
       item_score
FROM responses_in_sittings
QUALIFY timestamp_created IS NULL OR template_name IS NULL OR rank() OVER (
    PARTITION BY student_id, template_name ORDER BY timestamp_created NULLS LAST, activity_id
) = 1
