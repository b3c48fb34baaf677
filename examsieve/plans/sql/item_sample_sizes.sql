-- uses: clean_responses, prepare_responses
SELECT content_item_name, template_id, initial_count, count(*) FILTER (attempted) AS after_cleaning
FROM clean_responses
JOIN (
    SELECT content_item_name, count(DISTINCT student_id) AS initial_count
    FROM prepare_responses
    GROUP BY ALL
) USING (content_item_name)
GROUP BY ALL
