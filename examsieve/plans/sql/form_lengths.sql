-- uses: prepare_responses
SELECT template_name, count(*) AS sittings, min(items) AS min_items,
       median(items)::DOUBLE AS median_items, max(items) AS num_questions,
       0.75::DOUBLE AS response_threshold
FROM (
    SELECT template_name, count(DISTINCT content_item_name) AS items
    FROM prepare_responses
    WHERE lower(activity_status) = 'completed' AND template_name IS NOT NULL
    GROUP BY template_name, activity_id
)
GROUP BY template_name
