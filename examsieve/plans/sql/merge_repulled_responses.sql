-- uses: distinct_responses, newest_pulled_responses
SELECT student_id, activity_id, item_position, content_item_id, content_item_name, raw_response,
       item_score, milliseconds_used, pull_id
FROM (
    SELECT * FROM newest_pulled_responses
    UNION ALL BY NAME
    SELECT * FROM distinct_responses ANTI JOIN newest_pulled_responses USING (activity_id)
)
WHERE item_section_position IS NOT NULL AND raw_response IS NOT NULL
