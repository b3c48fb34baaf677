-- uses: clean_responses, listed_items
SELECT student_id, activity_id, item_position, content_item_name, ordinal, item_score, attempted,
       num_attempted, raw_correct
FROM clean_responses
LEFT JOIN listed_items USING (content_item_name)
WHERE times_listed IS NOT NULL OR NOT EXISTS (FROM listed_items)
