-- uses: prepare_responses
WITH items AS (
    SELECT content_item_name, count(DISTINCT correct_answer) AS declared,
           count(DISTINCT coalesce('=' || response, 'none')) FILTER (item_score = 1) AS observed
    FROM prepare_responses
    GROUP BY ALL
)
SELECT content_item_name, response, count(DISTINCT student_id) AS students,
       min(timestamp_created) AS first_date, max(timestamp_created) AS last_date
FROM prepare_responses
JOIN items USING (content_item_name)
WHERE item_score = 1 AND if((SELECT min(declared) FROM items) = 0, observed, declared) > 1
GROUP BY ALL
