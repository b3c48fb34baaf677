-- uses: distinct_responses
SELECT student_id, activity_id, item_position, content_item_id, item AS content_item_name,
       raw_response, item_score, interaction_tag, count_choices, correct_answer
FROM distinct_responses
JOIN (
    SELECT DISTINCT content_item_id, lower(content_item_name) AS item, interaction_tag,
           count_choices, correct_answer
    FROM content_info
    WHERE interaction_tag IN ('multiple-choice', 'multiple-select')
) USING (content_item_id, item)
