-- uses: distinct_responses, canonical_spellings
SELECT student_id, activity_id, item_position, content_item_id, raw_response,
       sorted AS response, ordered AS ordered_response
FROM distinct_responses
LEFT JOIN canonical_spellings ON spelling = raw_response
